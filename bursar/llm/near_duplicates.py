"""Documents whose word shingles overlap by a Jaccard similarity of 0.75 or more, linked to groups.

Shingles are put in one order for all documents, rare ones first. Similar documents share a shingle
among the first quarter of each, so only those are joined; a lane is all documents joined on one
shingle. What comes before it in a document is not shared, and documents that have too much of that
to be similar to any other are dropped from the lane. So a widespread passage brings only those
together that consist of little else. Candidate pairs are pruned by the Hamming distance of a short
bit sketch and then verified on the full sets.

Where many documents share a lane, each is first compared with one of them only, which is enough
to link a group of near copies. Members of such a lane that are still in different groups are
then compared in blocks by their bit sketches, so no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.llm.components import connected_components
from bursar.llm.shingles import shingle_sets
from bursar.llm.textio import keyed_text, mix, read_table
from bursar.session import cut_lineage

# Similarity threshold 3/4 as integers; a pair may then differ in at most (|A| + |B|) / 7 shingles.
SHARED, OF_UNION = 3, 4
SKETCH_BITS = 1024  # of a bit sketch; four times as many from that many shingles on, and so on
FLAG_BITS = 20  # hash prefixes that tell frequent shingles and candidate sets apart
FREQUENT = 32  # documents from which on a shingle counts as frequent
ALL_PAIRS = 8  # groups of one lane up to this size are paired fully
BLOCK_SETS = 256  # sets of a cluster that are verified in one task
HELD_ROWS = 1 << 18  # lane rows that a task holds before it pairs them


def _set_id(found: np.ndarray) -> int:
    """A hash of the set whose last six bits are its size class: sizes of similar sets differ by
    a factor of at most 4/3, so by one class."""
    total = found.sum(dtype=np.uint64, keepdims=True) * np.uint64(31)
    size_class = int(np.log(len(found)) / np.log(OF_UNION / SHARED) + 1e-9)
    return int(mix(total + np.bitwise_xor.reduce(found)).view(np.int64)[0]) & -64 | size_class


def _bit_sketch(found: np.ndarray) -> bytes:
    """Parity bits: each shingle flips one bit."""
    bits = SKETCH_BITS
    while len(found) >= bits:
        bits *= 4
    flips = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def _distances(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Hamming distances of bit sketches; the longer of two is folded onto the shorter."""
    out = np.zeros(len(left), dtype=np.int64)
    sizes = np.array([(len(a), len(b)) for a, b in zip(left, right)]).reshape(-1, 2)
    for size in np.unique(sizes, axis=0):
        at = np.flatnonzero((sizes == size).all(axis=1))
        short = int(size.min())
        folded = [np.bitwise_xor.reduce(np.frombuffer(b"".join([side[i] for i in at]), np.uint8)
                                        .reshape(len(at), -1, short), axis=1)
                  for side in (left, right)]
        out[at] = np.bitwise_count(folded[0] ^ folded[1]).sum(axis=1, dtype=np.int64)
    return out


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        far = _distances(batch["s_a"].to_pylist(), batch["s_b"].to_pylist())
        differ = batch["n_a"].to_numpy() + batch["n_b"].to_numpy()
        yield batch.select(["a", "b"]).filter(pa.array(7 * far <= differ))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, sketches = [], [], []
        for found in shingle_sets(batch["text"]):
            sizes.append(len(found))
            ids.append(_set_id(found) if len(found) else None)
            sketches.append(_bit_sketch(found))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["digest"], pa.array(sizes, pa.int64()),
             pa.array(ids, pa.int64()), pa.array(sketches, pa.binary())],
            ["doc_id", "digest", "n_shingles", "node", "sketch"])


def _frequent_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"]))
        found, counts = np.unique(np.concatenate(sets or [np.zeros(0, np.uint64)]),
                                  return_counts=True)
        often = counts >= 4
        yield pa.RecordBatch.from_arrays(
            [pa.array((found[often] >> np.uint64(64 - FLAG_BITS)).astype(np.int64)),
             pa.array(counts[often].astype(np.int64))], ["prefix", "n"])


def _flags(prefixes: DataFrame) -> np.ndarray:
    """Which of the 2**FLAG_BITS hash prefixes occur; this bounds what reaches the driver."""
    flags = np.zeros(1 << FLAG_BITS, dtype=bool)
    flags[[r[0] for r in prefixes.select("prefix").distinct().collect()]] = True
    return np.packbits(flags)


def _levels(prefixes: DataFrame) -> np.ndarray:
    """How frequent the shingles of each hash prefix are, as a power of two; 0 below ``FREQUENT``."""
    levels = np.zeros(1 << FLAG_BITS, dtype=np.uint8)
    for row in prefixes.select("prefix", F.floor(F.log2("n")).alias("level")).collect():
        levels[row["prefix"]] = row["level"]
    return levels


def _flagged(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    prefix = (hashes >> np.uint64(64 - FLAG_BITS)).astype(np.int64)
    return (packed[prefix >> 3] >> (7 - (prefix & 7)).astype(np.uint8)) & 1


def _joined_on(found: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles to join a set on, the rarest ones by the common order, and each one's excess.

    Similar sets share one of their first n / 4 + 1 shingles. Before the first that they share, i
    of one set and j of the other are not shared, so i + j is at most a seventh of both sizes.
    The excess 7i - n tells how much of that a set uses up: two add up to 0 or less.
    """
    level = levels[(found >> np.uint64(64 - FLAG_BITS)).astype(np.int64)]
    first = np.argsort(level, kind="stable")[:len(found) // 4 + 1]
    return found[first], 7 * np.arange(len(first)) - len(found)


def _lanes(levels: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets are joined once
        for batch in batches:
            lanes, excess = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            nodes, sizes = [], []
            for found in shingle_sets(batch["text"]):
                if len(found) and (node := _set_id(found)) not in seen:
                    seen.add(node)
                    own, used = _joined_on(found, levels)
                    lanes.append(own)
                    excess.append(used)
                    nodes.append(node)
                    sizes.append(len(own))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(lanes).view(np.int64)),
                 pa.array(np.concatenate(excess).astype(np.int32)),
                 pa.array(np.repeat(np.array(nodes, np.int64), np.array(sizes, np.int64)))],
                ["lane", "excess", "node"])
    return run


def _with_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of lanes, sorted by excess, without those that exceed what the lane's first leaves."""
    lane_before, least = None, 0
    for batch in batches:
        if not len(batch):
            continue
        lane, excess = batch["lane"].to_numpy(), batch["excess"].to_numpy()
        new = np.concatenate(([lane[0] != lane_before], lane[1:] != lane[:-1]))
        first = np.concatenate(([least], excess[new]))[np.cumsum(new)]
        lane_before, least = lane[-1], first[-1]
        yield batch.select(["lane", "node"]).filter(pa.array(excess + first <= 0))


def _pairs_of(lane: np.ndarray, node: np.ndarray, parted: int | None) -> pa.RecordBatch:
    """Candidates of sorted lane groups: all pairs of small groups; in larger ones every member
    with one hub. Members of larger ones are also listed by themselves, with their lane, and so are
    those of the lane ``parted``, which comes in parts.

    A lane's hub is its first member, the one with the fewest rare shingles of its own. So lanes
    with about the same members have few hubs, and a group of near copies gives few pairs."""
    new = np.concatenate(([True], (lane[1:] != lane[:-1]) | (node[1:] != node[:-1])))
    lane, node = lane[new], node[new]
    starts = np.flatnonzero(np.concatenate(([True], lane[1:] != lane[:-1])))
    sizes = np.diff(np.append(starts, len(lane)))
    size = np.repeat(sizes, sizes)
    left, right = [], []
    for step in range(1, ALL_PAIRS):
        at = np.flatnonzero((lane[step:] == lane[:-step]) & (size[step:] <= ALL_PAIRS))
        left.append(node[at])
        right.append(node[at + step])
    hub = np.repeat(starts, sizes)
    large = size > ALL_PAIRS if parted is None else (size > ALL_PAIRS) | (lane == parted)
    members, shared = pa.array(node[large]), pa.array(lane[large])
    left.append(node[hub[large]])
    right.append(node[large])
    a, b = np.concatenate(left), np.concatenate(right)
    a, b = np.minimum(a, b), np.maximum(a, b)
    alike = np.abs((a & 63) - (b & 63)) <= 1
    a, b = a[alike], b[alike]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    keep = (a != b) & np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))[:len(a)]
    return pa.RecordBatch.from_arrays(
        [pa.concat_arrays([pa.array(a[keep]), members]),
         pa.concat_arrays([pa.array(b[keep]), members]),
         pa.concat_arrays([pa.nulls(int(keep.sum()), pa.int64()), shared])], ["a", "b", "lane"])


def _pairs(held_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lane, node, parted = np.zeros(0, np.int64), np.zeros(0, np.int64), None
        for batch in batches:
            lane = np.concatenate((lane, batch["lane"].to_numpy()))
            node = np.concatenate((node, batch["node"].to_numpy()))
            if len(lane) < held_rows:
                continue
            cut = int(np.searchsorted(lane, lane[-1]))  # the last group may go on
            if cut:
                yield _pairs_of(lane[:cut], node[:cut], parted)
                lane, node = lane[cut:], node[cut:]
            elif len(lane) > 4 * held_rows:  # one huge group: its last members link the parts
                parted = int(lane[-1])
                yield _pairs_of(lane, node, parted)
                lane, node = lane[-ALL_PAIRS:], node[-ALL_PAIRS:]
        if len(lane):
            yield _pairs_of(lane, node, parted)
    return run


def _sets(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            nodes, sets = [], []
            for found in shingle_sets(batch["text"]):
                if len(found) and (node := _set_id(found)) not in seen \
                        and _flagged(wanted, np.array([node]).view(np.uint64))[0]:
                    seen.add(node)
                    nodes.append(node)
                    sets.append(found.tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes, pa.int64()), pa.array(sets, pa.binary())], ["node", "found"])
    return run


def _similar(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """The pairs of one block whose full sets are similar enough."""
    found = {node: np.frombuffer(value.as_buffer(), np.uint64)
             for node, value in zip(sets["node"].to_pylist(), sets["found"])}
    keep = []
    for a, b in zip(pairs["a"].to_pylist(), pairs["b"].to_pylist()):
        both = np.concatenate((found[a], found[b]))
        both.sort(kind="stable")
        shared = int(np.count_nonzero(both[1:] == both[:-1]))
        keep.append(OF_UNION * shared >= SHARED * (len(both) - shared))
    return pairs.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _in_blocks(pairs: DataFrame) -> DataFrame:
    """``pairs`` with a block: pairs of one cluster share it, so that a set travels once.
    Clusters of more than ``BLOCK_SETS`` sets are parted, and a block joins two parts."""
    clusters = connected_components(pairs)
    sizes = clusters.groupBy("component").agg(
        F.ceil(F.count("*") / BLOCK_SETS).alias("parts"))
    part = clusters.join(sizes, "component").select(
        "node", "component", F.pmod(F.xxhash64("node"), "parts").alias("part"))
    return (pairs.join(part.withColumnsRenamed({"node": "a", "part": "part_a"}), "a")
            .join(part.select(F.col("node").alias("b"), F.col("part").alias("part_b")), "b")
            .select("a", "b", F.xxhash64("component", F.least("part_a", "part_b"),
                                         F.greatest("part_a", "part_b")).alias("block")))


def _verified(text: DataFrame, close: DataFrame) -> DataFrame:
    """The pairs of ``close`` (a, b) that are similar on their full sets."""
    shift = F.shiftrightunsigned("node", 64 - FLAG_BITS)
    wanted = _flags(close.select(F.col("a").alias("node")).union(close.select("b"))
                    .select(shift.alias("prefix")))
    sets = text.mapInArrow(_sets(wanted), "node long, found binary").dropDuplicates(["node"])
    blocks = cut_lineage(_in_blocks(close))
    home = F.col("block").alias("home")
    members = blocks.select(home, F.col("a").alias("node")).union(
        blocks.select(home, "b")).distinct().join(sets, "node")
    return cut_lineage(blocks.groupBy("block").cogroup(members.groupBy("home")).applyInArrow(
        _similar, "a long, b long"))


def _close_across(members: pa.Table) -> pa.Table:
    """Pairs of one block that are in different groups and close by size and bit sketch."""
    sketches = [np.frombuffer(s, np.uint64) for s in members["sketch"].to_pylist()]
    short = min(map(len, sketches))
    bits = np.stack([np.bitwise_xor.reduce(s.reshape(-1, short)) for s in sketches])
    node, size, component, part = (
        members[c].to_numpy() for c in ("node", "n_shingles", "component", "part"))
    within = part.min() == part.max()  # else the block compares two parts with each other
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i in range(len(node) - 1):
        others = slice(i + 1, None)
        at = i + 1 + np.flatnonzero(
            (component[others] != component[i]) & (within | (part[others] != part[i]))
            & (np.minimum(size[others], size[i]) * OF_UNION
               >= np.maximum(size[others], size[i]) * SHARED))
        far = np.bitwise_count(bits[at] ^ bits[i]).sum(axis=1, dtype=np.int64)
        at = at[7 * far <= size[at] + size[i]]
        left.append(np.minimum(node[at], node[i]))
        right.append(np.maximum(node[at], node[i]))
    return pa.table({"a": np.concatenate(left), "b": np.concatenate(right)})


def _in_shared_blocks(members: DataFrame) -> DataFrame:
    """``members`` (lane, node, component) dealt to blocks in which members of different groups
    meet: block, node, component, part.

    Only members of about the same size meet. A lane that fills several blocks is often one group
    with a few others. The others go to every part of it, but its parts never meet each other.
    """
    # Sizes of similar sets differ by one class at most.
    own = F.col("node").bitwiseAND(63)
    members = members.withColumn("level", F.explode(F.array(own, own + 1)))
    groups = members.groupBy("lane", "level", "component").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("parity"),
        F.bit_xor(F.xxhash64("node", F.lit(1))).alias("parity_too"))
    several = F.col("n") > BLOCK_SETS
    rest = F.col("n") - F.col("main.n")
    # A passage fills many lanes with the same members, often on both levels: one is enough.
    mixed = (groups.groupBy("lane", "level")
             .agg(F.count("*").alias("groups"), F.max(F.struct("n", "component")).alias("main"),
                  F.sum("n").alias("n"), F.bit_xor("parity").alias("parity"),
                  F.bit_xor("parity_too").alias("parity_too"))
             .where("groups > 1").groupBy("n", "parity", "parity_too")
             .agg(F.min(F.struct("lane", "level", "main")).alias("first"))
             .select("first.*", "n").select(
        "lane", "level", F.when(several, F.col("main.component")).alias("main"),
        F.when(several, F.ceil(F.col("main.n") / BLOCK_SETS)).otherwise(0).alias("main_parts"),
        F.when(several, F.ceil(rest / BLOCK_SETS)).otherwise(1).alias("parts")))
    in_main = F.col("component").eqNullSafe(F.col("main"))
    place = F.xxhash64("node")
    dealt = members.join(mixed, ["lane", "level"]).withColumn(
        "part", F.when(in_main, F.pmod(place, F.greatest("main_parts", F.lit(1))))
        .otherwise(F.col("main_parts") + F.pmod(place, "parts"))).withColumn(
        "other", F.explode(F.sequence(F.when(in_main, F.col("main_parts")).otherwise(0),
                                      F.col("main_parts") + F.col("parts") - 1)))
    block = F.xxhash64("lane", "level", F.least("part", "other"), F.greatest("part", "other"))
    return dealt.select(block.alias("block"), "node", "component", "part")


def _across_groups(shared: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Close pairs between members of one lane (``shared``: lane, node) that ``links`` leave in
    different groups, compared in blocks of bounded size."""
    members = shared.distinct().join(connected_components(links), "node", "left").select(
        "lane", "node", F.coalesce("component", "node").alias("component"))
    return (_in_shared_blocks(members)
            .join(nodes.select("node", "n_shingles", "sketch"), "node")
            .groupBy("block").applyInArrow(_close_across, "a long, b long").distinct())


def similar_pairs(text: DataFrame, nodes: DataFrame, held_rows: int = HELD_ROWS) -> DataFrame:
    """Verified pairs (a, b) of different shingle sets, enough of them to link every group;
    ``nodes`` has the sets' sizes and sketches. A task pairs about ``held_rows`` lane rows at once,
    which bounds its memory and has no influence on the groups."""
    levels = _levels(text.mapInArrow(_frequent_prefixes, "prefix long, n long")
                     .groupBy("prefix").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT))
    paired = _pairs(held_rows)
    met = cut_lineage(text.mapInArrow(_lanes(levels), "lane long, excess int, node long")
                      .repartition("lane").sortWithinPartitions("lane", "excess", "node")
                      .mapInArrow(lambda rows: paired(_with_partners(rows)),
                                  "a long, b long, lane long"))
    candidates = met.where("lane IS NULL").select("a", "b").distinct()
    side = lambda s: nodes.select(*[F.col(c).alias(t) for c, t in
                                    [("node", s), ("n_shingles", f"n_{s}"), ("sketch", f"s_{s}")]])
    links = _verified(text, cut_lineage(
        candidates.join(side("a"), "a").join(side("b"), "b")
        .where(F.least("n_a", "n_b") * OF_UNION >= F.greatest("n_a", "n_b") * SHARED)
        .mapInArrow(_close, "a long, b long")))
    shared = met.where("lane IS NOT NULL").select("lane", F.col("a").alias("node"))
    missed = cut_lineage(_across_groups(shared, nodes, links))
    return links if missed.isEmpty() else links.union(_verified(text, missed))


def _grouped(docs: DataFrame, held_rows: int) -> tuple[DataFrame, DataFrame]:
    """Every row's doc_id, text digest, number of shingles and shingle set (node), and each set's
    group (component) with the set's smallest doc_id."""
    text = keyed_text(docs, "doc_id")
    described = cut_lineage(text.withColumn("digest", F.xxhash64("text")).mapInArrow(
        _describe, "doc_id long, digest long, n_shingles long, node long, sketch binary"))
    nodes = described.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"),
        F.first("sketch").alias("sketch"))
    groups = connected_components(similar_pairs(text, nodes, held_rows))
    return described.drop("sketch"), nodes.select("node", "first_id").join(
        groups, "node", "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("component"))


def near_duplicate_groups(docs: DataFrame, held_rows: int = HELD_ROWS) -> DataFrame:
    """Every row of ``docs`` with the group its text belongs to.

    Returns doc_id, n_shingles (distinct five-word shingles of the lower-cased text) and
    component_id, the smallest doc_id reachable over links of similarity 0.75 or more. Texts
    with the same shingles are linked. A null, empty or blank text has no shingles and only
    itself as group; a null doc_id never names a group. Repeated rows stay.
    """
    described, named = _grouped(docs, held_rows)
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_node = named.join(smallest, "component").select("node", "component_id")
    return described.join(by_node, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
        .alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of similar texts, with all its columns.

    The row with the smallest doc_id stays; null doc_ids come last, and of rows that share one any
    may stay. Null, empty and blank texts are in no group and all stay.
    """
    described, named = _grouped(docs, HELD_ROWS)
    rows = described.join(named.select("node", "component"), "node", "left")
    first = (rows.where("node IS NOT NULL").groupBy("component", "doc_id", "digest")
             .agg(F.count("*").alias("copies")).groupBy("component")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest",
                                 "copies")).alias("first"))
             .select("first.doc_id", "first.digest", "first.copies"))
    blank = rows.where("node IS NULL").select("doc_id", "digest", F.lit(1).alias("copies"))
    kept = cut_lineage(first.union(blank.distinct()).withColumnsRenamed(
        {"doc_id": "__id", "digest": "__digest", "copies": "__copies"}))
    digest = F.xxhash64(F.coalesce("text", F.lit("")))
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & (digest == F.col("__digest"))
    once = docs.join(kept.where("__copies = 1"), same, "left_semi")
    repeated = kept.where("__copies > 1")
    if repeated.isEmpty():
        return once
    return once.union(docs.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Group the near duplicates of the ``documents`` table."""
    return near_duplicate_groups(read_table(spark, path, "documents"))
