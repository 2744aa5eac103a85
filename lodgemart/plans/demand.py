"""How many rooms guests will want in the coming nights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart import DEFAULT_AS_OF
from lodgemart.functions.columns import as_of_literal, calendar_days
from lodgemart.operators.relational import nights_clipped
from lodgemart.sources.tables import read_table

COMING_NIGHTS = 90
PAST_NIGHTS = 364


def room_demand_forecast(rooms: DataFrame, bookings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Expected bookings per room structure and coming night.

    To the bookings on hand for a night come those that usually still arrive
    in the days that are left: the mean over the past 364 nights, whole weeks,
    of the bookings placed at most that many days ahead.  Bookings are counted
    once by how long before the night they were placed; a running total over
    those few counts then serves every coming night.  Bookings placed today
    are left out, as today is not over; those without a placement date count
    as on hand only.
    """
    today = F.to_date(as_of_literal(as_of))
    first, last = F.date_sub(today, PAST_NIGHTS), F.date_add(today, COMING_NIGHTS - 1)
    placed = F.to_date("booking_placement_date")
    structures = rooms.select(F.col("id").alias("room_id"), "structure_id")
    nights = (bookings.where((placed.isNull() | (placed < today)) & F.col("entry_date").isNotNull() & F.col("exit_date").isNotNull())
              .join(structures, "room_id")
              .select("structure_id", placed.alias("placed"),
                      F.explode(nights_clipped(F.col("entry_date"), F.col("exit_date"), first, last)).alias("night")))
    ahead = F.when(F.col("placed").isNotNull(), F.greatest(calendar_days(F.col("placed"), F.col("night")), F.lit(0)))
    coming = F.col("night") >= today
    # Days from today for coming nights, days from placement for past ones.
    counts = (nights.select("structure_id", F.when(coming, calendar_days(today, F.col("night"))).otherwise(ahead).alias("days"),
                            coming.alias("coming"))
              .where(F.col("days") < COMING_NIGHTS).groupBy("structure_id", "days")
              .agg(F.count_if("coming").alias("booked"), F.count_if(~F.col("coming")).alias("late")))
    grid = (structures.groupBy("structure_id").agg(F.count("*").alias("rooms"))
            .withColumn("days", F.explode(F.sequence(F.lit(0), F.lit(COMING_NIGHTS - 1)))))
    so_far = Window.partitionBy("structure_id").orderBy("days")
    usual = F.sum(F.coalesce("late", F.lit(0))).over(so_far) / F.lit(float(PAST_NIGHTS))
    return (grid.join(counts, ["structure_id", "days"], "left")
            .select("structure_id", F.date_add(today, F.col("days")).alias("night"), "rooms",
                    F.coalesce("booked", F.lit(0)).cast("bigint").alias("booked"), usual.alias("still_to_come"))
            .withColumn("expected", F.col("booked") + F.col("still_to_come")))


def room_demand_forecast_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return room_demand_forecast(
        read_table(spark, base, "rooms", ["id", "structure_id"]),
        read_table(spark, base, "bookings", ["room_id", "booking_placement_date", "entry_date", "exit_date"]), as_of)


ROOM_DEMAND_FORECAST_SQL = """
WITH stays AS (
  SELECT r.structure_id, CAST(b.booking_placement_date AS DATE) AS placed,
         CAST(b.entry_date AS DATE) AS entry, CAST(b.exit_date AS DATE) AS leaves
  FROM bookings b JOIN rooms r ON r.id = b.room_id
  WHERE b.booking_placement_date IS NULL OR CAST(b.booking_placement_date AS DATE) < DATE '2025-11-20'),
past AS (
  SELECT s.structure_id, s.placed, CAST(d AS DATE) AS night
  FROM stays s, generate_series(DATE '2024-11-21', DATE '2025-11-19', INTERVAL 1 DAY) t(d)
  WHERE s.placed IS NOT NULL AND s.entry <= d AND d < s.leaves),
grid AS (
  SELECT structure_id, rooms, CAST(h AS INTEGER) AS h, DATE '2025-11-20' + CAST(h AS INTEGER) AS night
  FROM (SELECT structure_id, count(*) AS rooms FROM rooms GROUP BY structure_id), range(90) t(h)),
known AS (
  SELECT g.*, (SELECT count(*) FROM stays s WHERE s.structure_id = g.structure_id AND s.entry <= g.night AND g.night < s.leaves) AS booked,
         (SELECT count(*) FROM past p WHERE p.structure_id = g.structure_id AND p.placed >= p.night - g.h) / 364.0 AS still_to_come
  FROM grid g)
SELECT structure_id, night, rooms, booked, CAST(still_to_come AS DOUBLE) AS still_to_come, booked + CAST(still_to_come AS DOUBLE) AS expected
FROM known
"""
