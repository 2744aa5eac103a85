"""The daily unpaid-booking sweep and its cancellation log.

A booking is *due and unpaid* on a day when it still holds an entry date,
its entry day is that day or earlier, and no payment row names it -- any
payment, whatever its amount, protects it.  The sweep clears both dates of
such bookings (the rows stay) and logs each new cancellation once as
``(booking_id, 'Management', 'Unpaid', run time)``.  Every write derives from
one input snapshot and one ``as_of``, so a retry reproduces the same state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart import DEFAULT_AS_OF
from lodgemart.functions.columns import as_of_literal, date_literal
from lodgemart.operators.relational import flag_membership
from lodgemart.sources.sinks import append_missing, path_exists, write_once
from lodgemart.sources.tables import read_table

MANAGEMENT = "Management"
UNPAID = "Unpaid"


def _due(bookings: DataFrame, as_of) -> "F.Column":
    t = as_of_literal(as_of)
    return F.col("entry_date").isNotNull() & (F.to_date(F.col("entry_date")) <= F.to_date(t))


def due_unpaid_bookings(bookings: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bookings due by the day of ``as_of`` with no payment row at all."""
    paid = payments.select("booking_id").where(F.col("booking_id").isNotNull()).distinct()
    due = bookings.where(_due(bookings, as_of))
    return (due.join(paid, due["id"] == paid["booking_id"], "left_anti")
            .select("id", "room_id", "client_id", "entry_date", "exit_date"))


def due_unpaid_bookings_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return due_unpaid_bookings(read_table(spark, base, "bookings"),
                               read_table(spark, base, "booking_payments", ["booking_id"]), as_of)


DUE_UNPAID_BOOKINGS_SQL = """
SELECT b.id, b.room_id, b.client_id, b.entry_date, b.exit_date FROM bookings b
WHERE b.entry_date IS NOT NULL
  AND CAST(b.entry_date AS DATE) <= DATE '2025-11-20'
  AND NOT EXISTS (SELECT 1 FROM booking_payments p WHERE p.booking_id = b.id)
"""


def cancel_unpaid_bookings(bookings: DataFrame, payments: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The bookings table after the sweep: due, unpaid rows get both dates
    cleared and ``cancelled_now`` true; no row is deleted.  Running it on its
    own output at the same ``as_of`` changes nothing."""
    flagged = flag_membership(bookings, "id", payments, "booking_id", "__paid")
    cancel = _due(bookings, as_of) & ~F.col("__paid")
    null_ts = F.lit(None).cast("timestamp_ntz")
    return flagged.select(
        "id", "room_id", "client_id", "booking_placement_date",
        F.when(cancel, null_ts).otherwise(F.col("entry_date")).alias("entry_date"),
        F.when(cancel, null_ts).otherwise(F.col("exit_date")).alias("exit_date"),
        cancel.alias("cancelled_now"))


def cancel_unpaid_bookings_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return cancel_unpaid_bookings(read_table(spark, base, "bookings"),
                                  read_table(spark, base, "booking_payments", ["booking_id"]), as_of)


CANCEL_UNPAID_BOOKINGS_SQL = """
WITH c AS (
  SELECT b.*, (b.entry_date IS NOT NULL AND CAST(b.entry_date AS DATE) <= DATE '2025-11-20'
               AND NOT EXISTS (SELECT 1 FROM booking_payments p WHERE p.booking_id = b.id)) AS cancel
  FROM bookings b)
SELECT id, room_id, client_id, booking_placement_date,
       CASE WHEN cancel THEN NULL ELSE entry_date END AS entry_date,
       CASE WHEN cancel THEN NULL ELSE exit_date END AS exit_date, cancel AS cancelled_now
FROM c
"""


def sweep_log_rows(cancelled_ids: DataFrame, log: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Log rows for cancelled booking ids not already in ``log``."""
    fresh = cancelled_ids.join(log.select("booking_id"),
                               cancelled_ids["id"] == log["booking_id"], "left_anti")
    return fresh.select(F.col("id").alias("booking_id"), F.lit(MANAGEMENT).alias("initiator"),
                        F.lit(UNPAID).alias("reason"), as_of_literal(as_of).alias("cancel_date"))


def cancelled_between(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(id, entry_date)`` of the bookings that hold an entry date in ``before`` and none in ``after``."""
    gone = after.where(F.col("entry_date").isNull()).select("id")
    return before.where(F.col("entry_date").isNotNull()).join(gone, "id", "left_semi").select("id", "entry_date")


def log_cancelled(cancelled: DataFrame, log: DataFrame, log_table: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Append a row for each cancelled booking that neither log holds yet; returns these rows."""
    batch = str(as_of).replace(" ", "T").replace(":", "")
    return append_missing(sweep_log_rows(cancelled.select("id"), log, as_of), log_table, batch, "booking_id")


def daily_unpaid_sweep(bookings: DataFrame, payments: DataFrame, log: DataFrame,
                       as_of=DEFAULT_AS_OF) -> DataFrame:
    """The log rows the daily job appends: one per booking it cancels that
    the log does not hold yet; none when nothing qualifies."""
    due = due_unpaid_bookings(bookings, payments, as_of).select("id")
    return sweep_log_rows(due, log, as_of)


def daily_unpaid_sweep_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return daily_unpaid_sweep(read_table(spark, base, "bookings"),
                              read_table(spark, base, "booking_payments", ["booking_id"]),
                              read_table(spark, base, "cancelled_bookings", ["booking_id"]), as_of)


DAILY_UNPAID_SWEEP_SQL = """
SELECT b.id AS booking_id, 'Management' AS initiator, 'Unpaid' AS reason,
       TIMESTAMP '2025-11-20 10:30:00' AS cancel_date
FROM bookings b
WHERE b.entry_date IS NOT NULL AND CAST(b.entry_date AS DATE) <= DATE '2025-11-20'
  AND NOT EXISTS (SELECT 1 FROM booking_payments p WHERE p.booking_id = b.id)
  AND NOT EXISTS (SELECT 1 FROM cancelled_bookings c WHERE c.booking_id = b.id)
"""


def run_daily_unpaid_sweep(bookings: DataFrame, payments: DataFrame, log: DataFrame,
                           bookings_out: str, log_table: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the scheduled job: write the swept bookings as a new snapshot and
    append the new log rows as the batch for ``as_of``.

    The log follows from the bookings as written, so both agree even if the
    job stopped in between and payments came in before it ran again.  A
    booking is logged unless the log or ``log_table`` holds it already.
    Returns the log rows that this run added.
    """
    swept = write_once(cancel_unpaid_bookings(bookings, payments, as_of).drop("cancelled_now"), bookings_out)
    return log_cancelled(cancelled_between(bookings, swept), log, log_table, as_of)


def sweep_backfill(bookings: DataFrame, payments: DataFrame, first_day: str = "2025-01-01",
                   last_day: str = "2025-06-15", run_time: str = "10:30:00") -> DataFrame:
    """Catch up on missed daily sweeps from ``first_day`` to ``last_day``.

    A run on day D sees the payments made by D at ``run_time`` (payments
    without a date always count) and cancels due bookings with none.  Because
    the visible payments only grow from one day to the next and a
    cancellation is never undone, a booking is cancelled on the first run
    that sees it due -- D* = max(first_day, entry day) -- or never.  So the
    backfill is one aggregate and one join instead of one job per day.
    """
    if str(first_day) > str(last_day):
        raise ValueError(f"first_day {first_day} is after last_day {last_day}")
    first, last = date_literal(first_day), date_literal(last_day)
    hh, mm, ss = (int(x) for x in run_time.split(":"))
    seconds = hh * 3600 + mm * 60 + ss
    pays = (payments.where(F.col("booking_id").isNotNull())
            .groupBy("booking_id")
            .agg(F.max(F.col("date_of_payment").isNull()).alias("__undated"),
                 F.min("date_of_payment").alias("__first_paid")))
    live = bookings.where(F.col("entry_date").isNotNull()).select("id", "entry_date")
    run_day = F.greatest(F.to_date(F.col("entry_date")), first)
    run_at = F.timestamp_add("SECOND", F.lit(seconds), run_day.cast("timestamp_ntz"))
    joined = live.join(pays, live["id"] == pays["booking_id"], "left")
    unpaid_then = (F.col("booking_id").isNull()
                   | (~F.col("__undated") & (F.col("__first_paid") > run_at)))
    return (joined.where((run_day <= last) & unpaid_then)
            .select(F.col("id").alias("booking_id"), "entry_date", run_at.alias("cancel_date")))


def sweep_backfill_query(spark: SparkSession, base: str, first_day: str = "2025-01-01",
                         last_day: str = "2025-06-15") -> DataFrame:
    return sweep_backfill(read_table(spark, base, "bookings", ["id", "entry_date"]),
                          read_table(spark, base, "booking_payments", ["booking_id", "date_of_payment"]),
                          first_day, last_day)


# Brute force: try every run day of the range and keep the first one that
# finds the booking due and without a visible payment.
SWEEP_BACKFILL_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day, CAST(d AS TIMESTAMP) + INTERVAL 630 MINUTE AS run_at
              FROM generate_series(DATE '2025-01-01', DATE '2025-06-15', INTERVAL 1 DAY) t(d)),
hits AS (
  SELECT b.id, b.entry_date, min(d.run_at) AS cancel_date
  FROM bookings b JOIN days d ON CAST(b.entry_date AS DATE) <= d.day
  WHERE b.entry_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM booking_payments p WHERE p.booking_id = b.id
                    AND (p.date_of_payment IS NULL OR p.date_of_payment <= d.run_at))
  GROUP BY b.id, b.entry_date)
SELECT id AS booking_id, entry_date, cancel_date FROM hits
"""


def run_sweep_backfill(bookings: DataFrame, payments: DataFrame, bookings_out: str,
                       log_table: str, first_day: str = "2025-01-01",
                       last_day: str = "2025-06-15", chunk_days: int = 31) -> DataFrame:
    """Backfill with resume: write the log, one folder per run day, and the
    bookings as the last run leaves them to ``bookings_out`` (a new location).

    The range is processed in chunks of ``chunk_days``.  After each chunk
    its log days, a snapshot of the bookings state and a progress marker
    are written beside the log (``<log_table>_state``).  A rerun after a
    stop starts at the first day not yet done, from the state the last
    finished chunk saved; the result is that of one uninterrupted run, since
    the closed form of ``sweep_backfill`` holds on any sub-range given the
    state at its start.  Returns the whole log.
    """
    spark = bookings.sparkSession
    state_dir = f"{log_table.rstrip('/')}_state"
    progress, states = f"{state_dir}/progress", f"{state_dir}/bookings"
    day = dt.date.fromisoformat(first_day)
    end = dt.date.fromisoformat(last_day)
    state = bookings
    done = None
    if path_exists(spark, progress):
        done = spark.read.parquet(progress).agg(F.max("done_through")).first()[0]
    if done is not None:
        day = max(day, done + dt.timedelta(days=1))
        state = spark.read.parquet(f"{states}/through={done.isoformat()}")
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        while day <= end:
            chunk_end = min(end, day + dt.timedelta(days=chunk_days - 1))
            cancelled = sweep_backfill(state, payments, day.isoformat(), chunk_end.isoformat())
            cancelled = cancelled.checkpoint(eager=True)
            # The job's own run-day folders: a chunk run again replaces them.
            (cancelled.select("booking_id", F.lit(MANAGEMENT).alias("initiator"),
                              F.lit(UNPAID).alias("reason"), "cancel_date",
                              F.to_date("cancel_date").alias("run_day"))
             .write.mode("overwrite").partitionBy("run_day").parquet(log_table))
            flagged = flag_membership(state, "id", cancelled, "booking_id", "__gone")
            null_ts = F.lit(None).cast("timestamp_ntz")
            swept = flagged.select(
                *[F.when(F.col("__gone"), null_ts).otherwise(F.col(c)).alias(c)
                  if c in ("entry_date", "exit_date") else F.col(c) for c in state.columns])
            state_path = f"{states}/through={chunk_end.isoformat()}"
            state = write_once(swept, state_path)
            write_once(spark.range(1).select(F.lit(chunk_end).alias("done_through")),
                       f"{progress}/through={chunk_end.isoformat()}")
            day = chunk_end + dt.timedelta(days=1)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    write_once(state, bookings_out)
    return spark.read.parquet(log_table)
