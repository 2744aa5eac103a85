"""Payments enriched with their booking's cost as they arrive.

Payments are deduplicated on their confirmation id in the state store and
joined to the (static) booking costs; the file sink commits each batch
exactly once, so a repeated payment is emitted once even across batches and
restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.columns import money
from lodgemart.plans.hotel import booking_costs, room_prices
from lodgemart.schema import BOOKING_PAYMENTS
from lodgemart.session import scratch_folder
from lodgemart.sources.tables import read_table, table_path
from lodgemart.streaming.common import read_stream


def stream_payment_deficits(spark: SparkSession, payments_path: str, bookings: DataFrame,
                            rooms: DataFrame, structures: DataFrame, work_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run to the end of what is available; return every enriched payment."""
    costs = (booking_costs(bookings.select("id", "room_id", "entry_date", "exit_date"),
                           room_prices(rooms, structures))
             .select(F.col("id").alias("__bid"), "booking_total_cost"))
    pays = (read_stream(spark, payments_path, BOOKING_PAYMENTS, max_files_per_trigger)
            .dropDuplicates(["confirmation_id"]))
    enriched = (pays.join(costs, pays["booking_id"] == costs["__bid"], "left")
                .select("confirmation_id", "booking_id", "amount_paid",
                        F.col("booking_total_cost").alias("booking_cost"),
                        money(F.col("booking_total_cost") - F.col("amount_paid")).alias("deficit")))
    out = f"{work_dir.rstrip('/')}/enriched"
    query = (enriched.writeStream.format("parquet").outputMode("append")
             .option("path", out)
             .option("checkpointLocation", f"{work_dir.rstrip('/')}/checkpoints/enriched")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(out)


def stream_payment_deficits_query(spark: SparkSession, base: str) -> DataFrame:
    return stream_payment_deficits(
        spark, table_path(base, "booking_payments"),
        read_table(spark, base, "bookings", ["id", "room_id", "entry_date", "exit_date"]),
        read_table(spark, base, "rooms", ["id", "structure_id"]),
        read_table(spark, base, "room_structures", ["structure_id", "day_price"]),
        scratch_folder(spark, "stream-payment-deficits"))


STREAM_PAYMENT_DEFICITS_SQL = """
WITH priced AS (
  SELECT b.id, CAST(s.day_price * date_diff('day', CAST(b.entry_date AS DATE), CAST(b.exit_date AS DATE))
                    AS DECIMAL(19,4)) AS cost
  FROM bookings b LEFT JOIN rooms r ON b.room_id = r.id LEFT JOIN room_structures s ON r.structure_id = s.structure_id)
SELECT p.confirmation_id, p.booking_id, p.amount_paid, c.cost AS booking_cost,
       CAST(c.cost - p.amount_paid AS DECIMAL(19,4)) AS deficit
FROM (SELECT DISTINCT * FROM booking_payments) p LEFT JOIN priced c ON c.id = p.booking_id
"""
