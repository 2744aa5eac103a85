"""Logging cancellations from a stream of booking updates.

Rows whose entry date is NULL are cancellations.  Booking ids are
deduplicated in the state store, so a booking is logged once however often
its update arrives or is replayed, and ids already in the existing log are
skipped.  Each batch stamps its rows with the time it is processed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.plans.sweep import MANAGEMENT, UNPAID
from lodgemart.schema import BOOKINGS
from lodgemart.session import scratch_folder
from lodgemart.sources.tables import read_table, table_path
from lodgemart.streaming.common import read_batches, read_stream, run_until_caught_up, write_batch

LOG_SCHEMA = "booking_id long, initiator string, reason string, cancel_date timestamp_ntz"


def stream_cancellations(spark: SparkSession, bookings_path: str, log: DataFrame, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Run to the end of what is available; return the rows appended to the
    cancellation log."""
    cancelled = (read_stream(spark, bookings_path, BOOKINGS, max_files_per_trigger)
                 .where(F.col("entry_date").isNull()).select("id").dropDuplicates(["id"]))
    known = log.select("booking_id")
    table = f"{work_dir.rstrip('/')}/log"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        now = dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S.%f")
        fresh = batch.join(known, batch["id"] == known["booking_id"], "left_anti")
        write_batch(fresh.select(F.col("id").alias("booking_id"), F.lit(MANAGEMENT).alias("initiator"),
                                 F.lit(UNPAID).alias("reason"),
                                 F.lit(now).cast("timestamp_ntz").alias("cancel_date")),
                    table, batch_id)

    run_until_caught_up(cancelled, work_dir, "cancellations", "append", each_batch)
    return read_batches(spark, table, LOG_SCHEMA).drop("batch")


def stream_cancellations_query(spark: SparkSession, base: str) -> DataFrame:
    return stream_cancellations(spark, table_path(base, "bookings"),
                                read_table(spark, base, "cancelled_bookings", ["booking_id"]),
                                scratch_folder(spark, "stream-cancellations"))


STREAM_CANCELLATIONS_IDS_SQL = """
SELECT DISTINCT b.id AS booking_id FROM bookings b WHERE b.entry_date IS NULL
  AND NOT EXISTS (SELECT 1 FROM cancelled_bookings c WHERE c.booking_id = b.id)
"""
