"""Booking balances kept current as payments stream in.

Payments are deduplicated on their confirmation id, then counted and summed
per booking in update mode: the state holds one running total per booking
with payments.  Each batch merges the totals it changed into the table
``totals`` and brings the table ``balances`` up to date: cost minus total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.plans.hotel import (
    BOOKING_BALANCES_SQL, balances_from_totals, booking_costs, room_prices,
)
from lodgemart.schema import BOOKING_PAYMENTS
from lodgemart.session import scratch_folder
from lodgemart.sources.tables import read_table, table_path
from lodgemart.streaming.common import VersionedTable, read_stream, run_until_caught_up


def stream_booking_balances(spark: SparkSession, payments_path: str, bookings: DataFrame,
                            rooms: DataFrame, structures: DataFrame, work_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Run to the end of what is available; return every booking's balance."""
    totals = (read_stream(spark, payments_path, BOOKING_PAYMENTS, max_files_per_trigger)
              .dropDuplicates(["confirmation_id"])
              .groupBy("booking_id")
              .agg(F.count(F.lit(1)).alias("payments"),
                   F.coalesce(F.sum("amount_paid"), F.lit(0)).alias("amount_paid_total")))
    costs = booking_costs(bookings.select("id", "room_id", "entry_date", "exit_date"),
                          room_prices(rooms, structures))
    work = work_dir.rstrip("/")
    paid = VersionedTable(spark, f"{work}/totals",
                          "booking_id long, payments long, amount_paid_total decimal(29,4)")
    balances = VersionedTable(spark, f"{work}/balances", balances_from_totals(costs, paid.read()).schema)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        balances.write(balances_from_totals(costs, paid.merge(batch, "booking_id", batch_id)), batch_id)

    run_until_caught_up(totals, work_dir, "balances", "update", each_batch)
    return balances_from_totals(costs, paid.read())


def stream_booking_balances_query(spark: SparkSession, base: str) -> DataFrame:
    return stream_booking_balances(
        spark, table_path(base, "booking_payments"),
        read_table(spark, base, "bookings", ["id", "room_id", "entry_date", "exit_date"]),
        read_table(spark, base, "rooms", ["id", "structure_id"]),
        read_table(spark, base, "room_structures", ["structure_id", "day_price"]),
        scratch_folder(spark, "stream-booking-balances"))


STREAM_BOOKING_BALANCES_SQL = BOOKING_BALANCES_SQL
