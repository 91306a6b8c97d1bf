"""Rates and means are rounded once, from the exact value."""

from decimal import Decimal

from pyspark.sql import functions as F

from bursar.functions.money import mean, rate


def test_values_just_below_a_half_round_down(spark):
    row = spark.createDataFrame([(Decimal("12344999.80"), Decimal("100000000.00"))],
                                "paid decimal(38,2), billed decimal(38,2)").select(
        rate(F.col("paid"), F.col("billed"), 2).alias("rate"),
        mean(F.col("paid"), F.lit(4000000), 2, 10).alias("mean")).first()
    assert row["rate"] == Decimal("12.34")
    assert row["mean"] == Decimal("3.09")
