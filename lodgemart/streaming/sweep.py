"""The unpaid-booking sweep fed by a stream of payments.

Each micro-batch adds the booking ids it pays to a table of paid bookings
that persists across runs (a payment may come at any time before entry, so
paid ids are kept in a table, not in expiring state).  Once the stream has
caught up, bookings that are due and not in that table are cancelled.  A
payment arriving after a cancellation does not undo it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart import DEFAULT_AS_OF
from lodgemart.functions.columns import as_of_literal
from lodgemart.plans.sweep import cancelled_between, log_cancelled
from lodgemart.schema import BOOKING_PAYMENTS
from lodgemart.session import scratch_folder
from lodgemart.sources.sinks import write_once
from lodgemart.sources.tables import read_table, table_path
from lodgemart.streaming.common import read_batches, read_stream, run_until_caught_up, write_batch


def take_in_payments(spark: SparkSession, payments_path: str, work_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Add the booking ids of newly arrived payments to the paid table and
    return the whole paid table."""
    ids = (read_stream(spark, payments_path, BOOKING_PAYMENTS, max_files_per_trigger)
           .where(F.col("booking_id").isNotNull()).select("booking_id").dropDuplicates(["booking_id"]))
    table = f"{work_dir.rstrip('/')}/paid"

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table, batch_id)

    run_until_caught_up(ids, work_dir, "paid", "append", each_batch)
    return read_batches(spark, table, "booking_id long").select("booking_id").distinct()


def incremental_sweep(spark: SparkSession, bookings: DataFrame, payments_path: str, work_dir: str,
                      as_of=DEFAULT_AS_OF, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in new payments, then return the bookings cancelled at ``as_of``
    as ``(id, entry_date)`` -- their entry date before cancellation."""
    paid = take_in_payments(spark, payments_path, work_dir, max_files_per_trigger)
    t = as_of_literal(as_of)
    due = bookings.where(F.col("entry_date").isNotNull() & (F.to_date("entry_date") <= F.to_date(t)))
    return due.join(paid, due["id"] == paid["booking_id"], "left_anti").select("id", "entry_date")


def run_incremental_sweep(spark: SparkSession, bookings: DataFrame, payments_path: str,
                          log: DataFrame, work_dir: str, bookings_out: str, log_table: str,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """The sweep with its writes: bookings with both dates cleared for the
    cancelled rows, and one log row per newly cancelled booking.

    The log and the result follow from the bookings as written: a run that
    stopped after writing them logs the same cancellations when it runs
    again, whatever payments came in meanwhile."""
    cancelled = incremental_sweep(spark, bookings, payments_path, work_dir, as_of)
    ids = cancelled.select(F.col("id").alias("__gone"))
    flagged = bookings.join(ids, bookings["id"] == ids["__gone"], "left")
    null_ts = F.lit(None).cast("timestamp_ntz")
    swept = flagged.select(*[F.when(F.col("__gone").isNotNull(), null_ts).otherwise(F.col(c)).alias(c)
                             if c in ("entry_date", "exit_date") else F.col(c) for c in bookings.columns])
    cancelled = cancelled_between(bookings, write_once(swept, bookings_out))
    log_cancelled(cancelled, log, log_table, as_of)
    return cancelled


def incremental_sweep_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return incremental_sweep(spark, read_table(spark, base, "bookings", ["id", "entry_date"]),
                             table_path(base, "booking_payments"),
                             scratch_folder(spark, "incremental-sweep"), as_of)


INCREMENTAL_SWEEP_SQL = """
SELECT b.id, b.entry_date FROM bookings b
WHERE b.entry_date IS NOT NULL AND CAST(b.entry_date AS DATE) <= DATE '2025-11-20'
  AND NOT EXISTS (SELECT 1 FROM booking_payments p WHERE p.booking_id = b.id)
"""
