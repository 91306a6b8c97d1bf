"""Order-dependent building blocks that stay distributed and skew-safe.

* ``dense_index`` numbers rows 0, 1, 2, ... in a global order without a single-partition
  window: rows are range-partitioned on the order, numbered inside each partition, and shifted
  by the sizes of the partitions before them (one small per-partition count).
* ``carry_forward`` gives each query row the values of the latest event at or before it within
  its key (an as-of lookup). It is a two-level scan: positions are cut into fixed-width
  buckets, the last event of every earlier bucket is carried in over a window of one row per
  (key, bucket), and the rest is a window inside one bucket. A key holding a third of all rows
  is therefore spread over many buckets and tasks.
* ``running_total`` adds up a value along each key in the same two levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bursar.session import cut_lineage


def dense_index(df: DataFrame, order: list[Column | str], name: str = "seq",
                start: int | Column = 0, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = ``start`` + the row's 0-based position in ``order``.

    Rows equal in every order column take consecutive positions in some order; callers that
    care give a unique order. The numbering is the same on any input partitioning. The
    numbered rows are checkpointed (one write of ``df``), so this runs a job when called.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    # Materialise once: a second evaluation could sample other range boundaries, and the
    # partition sizes must describe exactly the partitions the rows were numbered in.
    tagged = cut_lineage(tagged)
    # One row per partition: small and bounded by the partition count, safe to broadcast.
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    first = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (first + F.col("_off") + F.col("_row")).cast("bigint"))
            .drop("_pid", "_row", "_off"))


def carry_forward(events: DataFrame, queries: DataFrame, key: str, pos: str,
                  values: list[str], width: int = 4096) -> DataFrame:
    """``queries`` with ``values`` of the latest event with the same ``key`` and ``pos`` <=
    the query's ``pos``; NULL where there is none.

    ``pos`` is a bigint, ideally dense (from ``dense_index``), so that a bucket of ``width``
    positions holds at most ``width`` rows. Event values must not all be NULL.
    """
    bucket = F.floor(F.col(pos) / width).cast("bigint")
    packed = F.struct(*[F.col(v) for v in values])
    ev = events.select(key, pos, packed.alias("_v"), F.lit(0).alias("_q"))
    q_cols = [c for c in queries.columns]
    qs = queries.select(key, pos, F.lit(None).cast(ev.schema["_v"].dataType).alias("_v"),
                        F.lit(1).alias("_q"), F.struct(*[F.col(c) for c in q_cols]).alias("_row"))
    ev = ev.withColumn("_row", F.lit(None).cast(qs.schema["_row"].dataType))
    both = ev.unionByName(qs).withColumn("_b", bucket)

    # Level 1: the last event of each (key, bucket), then carried over earlier buckets.
    last_in_bucket = (both.filter(F.col("_q") == 0).groupBy(key, "_b")
                      .agg(F.max_by("_v", F.col(pos)).alias("_last")))
    query_buckets = both.filter(F.col("_q") == 1).select(key, "_b").distinct()
    per_bucket = query_buckets.join(last_in_bucket, [key, "_b"], "full")
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = per_bucket.select(key, "_b",
                                 F.last("_last", ignorenulls=True).over(earlier).alias("_in"))

    # Level 2: inside one bucket, events sort before queries at the same position.
    within = (Window.partitionBy(key, "_b").orderBy(F.col(pos), F.col("_q"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = both.withColumn("_here", F.last("_v", ignorenulls=True).over(within)) \
        .filter(F.col("_q") == 1)
    joined = scanned.join(carry_in, [key, "_b"], "left")
    found = F.coalesce(F.col("_here"), F.col("_in"))
    return joined.select(*[F.col(f"_row.{c}").alias(c) for c in q_cols],
                         *[found[v].alias(v) for v in values])


def running_total(df: DataFrame, key: str, pos: str, value: str, name: str,
                  width: int = 4096) -> DataFrame:
    """``df`` with ``name`` = the sum of ``value`` over the key's rows up to this one, by ``pos``.

    ``pos`` is a bigint without repeats within a key, ideally dense (from ``dense_index``). Sums
    run inside buckets of ``width`` positions; the totals of a key's earlier buckets, one row
    each, are carried in. NULL values count as 0.
    """
    cut = (df.withColumn("_b", F.floor(F.col(pos) / width).cast("bigint"))
           .withColumn("_value", F.coalesce(F.col(value), F.lit(0))))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = (cut.groupBy(key, "_b").agg(F.sum("_value").alias("_sum"))
               .select(key, "_b", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_in")))
    within = (Window.partitionBy(key, "_b").orderBy(pos)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (cut.withColumn("_here", F.sum("_value").over(within)).join(carried, [key, "_b"])
            .withColumn(name, F.col("_in") + F.col("_here"))
            .drop("_b", "_value", "_in", "_here"))
