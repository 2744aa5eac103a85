"""How many different customers ordered in a period, from summaries that serve any period.

A summary is a HyperLogLog sketch: a few kilobytes that tell how many
different customers were added, and that merge without counting anyone twice.
There is one for every day and for every run of 2, 4, 8, ... days that ends on
it, each merged from two of half its length.  Any period is covered by two
such runs, which may overlap, so its number needs two summaries and no orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.session import scratch_folder
from lodgemart.sources.sinks import write_snapshot
from lodgemart.sources.tables import read_table

# Of 2 ** 14 registers; the standard error is 0.8 %.
SKETCH_BITS = 14
LENGTHS = (1, 7, 30, 365)


def _moved(summaries: DataFrame, days: int) -> DataFrame:
    return summaries.withColumn("day", F.date_add("day", days))


def buyer_summaries(orders: DataFrame, longest: int, path: str) -> DataFrame:
    """Write the summaries of the orders, for periods of up to ``longest`` days, to ``path``, a new location.

    Columns: ``level`` (a run of 2 ** level days), ``day`` (its last) and ``buyers`` (the sketch).
    Runs may end after the last order, so periods that end then are served too.
    """
    daily = (orders.where(F.col("order_date").isNotNull()).groupBy(F.to_date("order_date").alias("day"))
             .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("buyers")))
    run = write_snapshot(daily, f"{path}/level=0")
    for level in range(1, longest.bit_length()):
        longer = run.unionByName(_moved(run, 2 ** (level - 1))).groupBy("day").agg(F.hll_union_agg("buyers").alias("buyers"))
        run = write_snapshot(longer, f"{path}/level={level}")
    return orders.sparkSession.read.parquet(path)


def buyers_by_period(summaries: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Different buyers in the last ``days`` days up to each ``day``, for each of ``lengths``.

    Every day from the first to the last order counts, days without orders included.
    """
    parts = []
    for length in lengths:
        level = length.bit_length() - 1
        run = summaries.where(F.col("level") == level).select("day", "buyers")
        parts += [part.withColumn("days", F.lit(length)) for part in (run, _moved(run, length - 2 ** level))]
    found = reduce(DataFrame.unionByName, parts).groupBy("day", "days").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers"))
    days = summaries.where("level = 0").agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = (days.select(F.explode(F.sequence("first", "last")).alias("day"))
                .withColumn("days", F.explode(F.array(*map(F.lit, lengths)))))
    return calendar.join(found, ["day", "days"], "left").select("day", "days", F.coalesce("buyers", F.lit(0.0)).alias("buyers"))


def buyers_by_period_query(spark: SparkSession, base: str) -> DataFrame:
    orders = read_table(spark, base, "shop_orders", ["customer_id", "order_date"])
    return buyers_by_period(buyer_summaries(orders, max(LENGTHS), scratch_folder(spark, "buyers")))


# The exact numbers, counted anew for each period.
BUYERS_BY_PERIOD_SQL = """
WITH o AS (SELECT DISTINCT CAST(order_date AS DATE) AS d, customer_id FROM shop_orders WHERE order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM o),
periods AS (SELECT day, unnest([1, 7, 30, 365]) AS days FROM days)
SELECT day, days, count(DISTINCT customer_id) AS buyers
FROM periods LEFT JOIN o ON d <= day AND d > day - days GROUP BY day, days
"""
