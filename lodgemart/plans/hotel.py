"""Hotel views and reports.

The hotel's computed columns -- a room's day price and availability, a
booking's status and total cost, a payment's deficit -- are derived here on
read, as of an explicit moment.  Prices always come from the current room
structure, so repricing a structure restates every cost.

Each job is a function of DataFrames; ``*_query(spark, base, ...)`` reads the
tables from ``base`` and runs it.  The ``*_SQL`` constants state the same
results in DuckDB SQL over tables of the same names, for tests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart import DEFAULT_AS_OF
from lodgemart.functions.columns import (
    as_of_literal, calendar_days, date_literal, money, month_start, norm_label,
)
from lodgemart.functions.status import availability_status, booking_status
from lodgemart.operators.relational import (
    distinct_rows, latest_per_key, lookup, nights_clipped,
)
from lodgemart.operators.intervals import interval_overlaps
from lodgemart.operators.running import previous_per_key, running_totals
from lodgemart.schema import DELETED_GUEST_ID
from lodgemart.sources.tables import read_table


# --------------------------------------------------------------------------
# Shared derivations
# --------------------------------------------------------------------------

def room_prices(rooms: DataFrame, structures: DataFrame) -> DataFrame:
    """``room_id -> structure_id, room_type, day_price`` for every room;
    NULL type and price when the structure is missing."""
    wanted = [c for c in ("room_type", "day_price") if c in structures.columns]
    return lookup(rooms.select(F.col("id").alias("room_id"), "structure_id"),
                  structures, "structure_id", "structure_id", wanted)


def booking_costs(bookings: DataFrame, prices: DataFrame) -> DataFrame:
    """Bookings with ``nights``, ``day_price`` and ``booking_total_cost``.

    Nights are midnights crossed; the cost is NULL when a date or the price
    is missing (so every cancelled booking costs NULL).
    """
    priced = lookup(bookings, prices, "room_id", "room_id", ["day_price"])
    nights = calendar_days(F.col("entry_date"), F.col("exit_date"))
    return (priced.withColumn("nights", nights.cast("int"))
            .withColumn("booking_total_cost", money(F.col("day_price") * F.col("nights"))))


# --------------------------------------------------------------------------
# Rooms
# --------------------------------------------------------------------------

def room_day_price(rooms: DataFrame, structures: DataFrame) -> DataFrame:
    """Every room with its structure's room type and day price."""
    return (lookup(rooms.select("id", "structure_id"), structures, "structure_id",
                   "structure_id", ["room_type", "day_price"])
            .select("id", "structure_id", "room_type", money(F.col("day_price")).alias("day_price")))


def room_day_price_query(spark: SparkSession, base: str) -> DataFrame:
    return room_day_price(read_table(spark, base, "rooms"),
                          read_table(spark, base, "room_structures"))


ROOM_DAY_PRICE_SQL = """
SELECT r.id, r.structure_id, s.room_type, CAST(s.day_price AS DECIMAL(19,4)) AS day_price
FROM rooms r LEFT JOIN room_structures s ON r.structure_id = s.structure_id
"""


def room_availability(rooms: DataFrame, bookings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each room's status judged on its latest booking.

    The latest booking has the greatest entry date, NULL entry dates last,
    ties to the highest id; a later booking therefore hides a current stay.
    """
    t = as_of_literal(as_of)
    latest = latest_per_key(
        bookings.where(F.col("room_id").isNotNull()), "room_id",
        order=[F.col("entry_date").isNotNull(), F.col("entry_date"), F.col("id")],
        carry=["id", "entry_date", "exit_date"])
    joined = rooms.select("id", "structure_id", "floor_location").join(
        latest, rooms["id"] == latest["room_id"], "left")
    return joined.select(
        "id", "structure_id", "floor_location",
        F.col("latest_id").alias("latest_booking_id"),
        availability_status(F.col("latest_entry_date"), F.col("latest_exit_date"), t)
        .alias("availability_status"))


def room_availability_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return room_availability(read_table(spark, base, "rooms"),
                             read_table(spark, base, "bookings", ["id", "room_id", "entry_date", "exit_date"]),
                             as_of)


ROOM_AVAILABILITY_SQL = """
WITH ranked AS (
  SELECT room_id, id, entry_date, exit_date,
         row_number() OVER (PARTITION BY room_id
                            ORDER BY entry_date DESC NULLS LAST, id DESC) AS rn
  FROM bookings WHERE room_id IS NOT NULL)
SELECT r.id, r.structure_id, r.floor_location, l.id AS latest_booking_id,
  CASE WHEN l.entry_date IS NULL THEN 'Available'
       WHEN TIMESTAMP '2025-11-20 10:30:00' > l.exit_date THEN 'Available'
       WHEN TIMESTAMP '2025-11-20 10:30:00' < l.exit_date
            AND TIMESTAMP '2025-11-20 10:30:00' < l.entry_date THEN 'Available'
       WHEN TIMESTAMP '2025-11-20 10:30:00' < l.exit_date THEN 'Booked' END AS availability_status
FROM rooms r LEFT JOIN ranked l ON l.room_id = r.id AND l.rn = 1
"""


def room_occupancy(rooms: DataFrame, bookings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each room is Booked when any stay covers ``as_of``, else Available."""
    t = as_of_literal(as_of)
    covering = (bookings.where((F.col("entry_date") <= t)
                               & (F.col("exit_date").isNull() | (t < F.col("exit_date"))))
                .groupBy("room_id").agg(F.count(F.lit(1)).alias("n")))
    joined = rooms.select("id").join(covering, rooms["id"] == covering["room_id"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return joined.select(
        "id", F.when(n > 0, F.lit("Booked")).otherwise(F.lit("Available")).alias("occupancy_status"),
        n.alias("covering_bookings"))


def room_occupancy_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return room_occupancy(read_table(spark, base, "rooms", ["id"]),
                          read_table(spark, base, "bookings", ["room_id", "entry_date", "exit_date"]),
                          as_of)


ROOM_OCCUPANCY_SQL = """
WITH cov AS (
  SELECT room_id, count(*) AS n FROM bookings
  WHERE entry_date <= TIMESTAMP '2025-11-20 10:30:00'
    AND (exit_date IS NULL OR TIMESTAMP '2025-11-20 10:30:00' < exit_date)
  GROUP BY room_id)
SELECT r.id, CASE WHEN coalesce(c.n, 0) > 0 THEN 'Booked' ELSE 'Available' END AS occupancy_status,
       CAST(coalesce(c.n, 0) AS BIGINT) AS covering_bookings
FROM rooms r LEFT JOIN cov c ON c.room_id = r.id
"""


# --------------------------------------------------------------------------
# Bookings
# --------------------------------------------------------------------------

def booking_report(bookings: DataFrame, rooms: DataFrame, structures: DataFrame,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every booking with nights, day price, total cost and status."""
    t = as_of_literal(as_of)
    costed = booking_costs(bookings, room_prices(rooms, structures))
    return costed.select(
        "id", "room_id", "client_id", "entry_date", "exit_date", "nights",
        money(F.col("day_price")).alias("day_price"),
        booking_status(F.col("entry_date"), F.col("exit_date"), t).alias("booking_status"),
        "booking_total_cost")


def booking_report_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return booking_report(
        read_table(spark, base, "bookings", ["id", "room_id", "client_id", "entry_date", "exit_date"]),
        read_table(spark, base, "rooms", ["id", "structure_id"]),
        read_table(spark, base, "room_structures", ["structure_id", "room_type", "day_price"]),
        as_of)


_COST_CTE = """
priced AS (
  SELECT b.*, s.day_price,
         date_diff('day', CAST(b.entry_date AS DATE), CAST(b.exit_date AS DATE)) AS nights
  FROM bookings b LEFT JOIN rooms r ON b.room_id = r.id
  LEFT JOIN room_structures s ON r.structure_id = s.structure_id),
costed AS (
  SELECT *, CAST(day_price * nights AS DECIMAL(19,4)) AS booking_total_cost FROM priced)
"""

BOOKING_REPORT_SQL = "WITH" + _COST_CTE + """
SELECT id, room_id, client_id, entry_date, exit_date, CAST(nights AS INTEGER) AS nights,
  CAST(day_price AS DECIMAL(19,4)) AS day_price,
  CASE WHEN entry_date IS NULL THEN 'Cancelled'
       WHEN TIMESTAMP '2025-11-20 10:30:00' < entry_date THEN 'Pending'
       WHEN entry_date <= TIMESTAMP '2025-11-20 10:30:00'
            AND TIMESTAMP '2025-11-20 10:30:00' <= exit_date THEN 'In-course'
       WHEN TIMESTAMP '2025-11-20 10:30:00' > exit_date THEN 'Done' END AS booking_status,
  booking_total_cost
FROM costed
"""


def booking_status_counts(bookings: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Bookings per status at ``as_of`` (a NULL status is its own row)."""
    t = as_of_literal(as_of)
    return (bookings.select(booking_status(F.col("entry_date"), F.col("exit_date"), t)
                            .alias("booking_status"))
            .groupBy("booking_status").agg(F.count(F.lit(1)).alias("bookings")))


def booking_status_counts_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return booking_status_counts(read_table(spark, base, "bookings", ["entry_date", "exit_date"]), as_of)


BOOKING_STATUS_COUNTS_SQL = """
SELECT CASE WHEN entry_date IS NULL THEN 'Cancelled'
       WHEN TIMESTAMP '2025-11-20 10:30:00' < entry_date THEN 'Pending'
       WHEN entry_date <= TIMESTAMP '2025-11-20 10:30:00'
            AND TIMESTAMP '2025-11-20 10:30:00' <= exit_date THEN 'In-course'
       WHEN TIMESTAMP '2025-11-20 10:30:00' > exit_date THEN 'Done' END AS booking_status,
  count(*) AS bookings
FROM bookings GROUP BY 1
"""


# --------------------------------------------------------------------------
# Payments
# --------------------------------------------------------------------------

def payment_deficits(payments: DataFrame, bookings: DataFrame, rooms: DataFrame,
                     structures: DataFrame) -> DataFrame:
    """Every distinct payment with its booking's cost and this row's deficit.

    The deficit is per payment row, not cumulative: other payments of the
    same booking do not change it, and an overpaying row is negative.
    """
    costs = booking_costs(bookings.select("id", "room_id", "entry_date", "exit_date"),
                          room_prices(rooms, structures))
    enriched = lookup(distinct_rows(payments), costs, "booking_id", "id", ["booking_total_cost"])
    return enriched.select(
        "confirmation_id", "booking_id", "client_id", "amount_paid", "date_of_payment",
        F.col("booking_total_cost").alias("booking_cost"),
        money(F.col("booking_total_cost") - F.col("amount_paid")).alias("deficit"))


def payment_deficits_query(spark: SparkSession, base: str) -> DataFrame:
    return payment_deficits(
        read_table(spark, base, "booking_payments"),
        read_table(spark, base, "bookings", ["id", "room_id", "entry_date", "exit_date"]),
        read_table(spark, base, "rooms", ["id", "structure_id"]),
        read_table(spark, base, "room_structures", ["structure_id", "day_price"]))


PAYMENT_DEFICITS_SQL = "WITH" + _COST_CTE + """,
pay AS (SELECT DISTINCT * FROM booking_payments)
SELECT p.confirmation_id, p.booking_id, p.client_id, p.amount_paid, p.date_of_payment,
       c.booking_total_cost AS booking_cost,
       CAST(c.booking_total_cost - p.amount_paid AS DECIMAL(19,4)) AS deficit
FROM pay p LEFT JOIN costed c ON c.id = p.booking_id
"""


def payment_totals(payments: DataFrame) -> DataFrame:
    """``booking_id -> payments, amount_paid_total`` over distinct rows."""
    return (distinct_rows(payments.select("confirmation_id", "booking_id", "amount_paid"))
            .groupBy("booking_id")
            .agg(F.count(F.lit(1)).alias("payments"),
                 money(F.coalesce(F.sum("amount_paid"), F.lit(0))).alias("amount_paid_total")))


def booking_balances(bookings: DataFrame, rooms: DataFrame, structures: DataFrame,
                     payments: DataFrame) -> DataFrame:
    """Every booking with its cost, total paid and outstanding amount."""
    costs = booking_costs(bookings.select("id", "room_id", "entry_date", "exit_date"),
                          room_prices(rooms, structures))
    return balances_from_totals(costs, payment_totals(payments))


def balances_from_totals(costs: DataFrame, totals: DataFrame) -> DataFrame:
    """Join per-booking payment totals to booking costs."""
    joined = costs.select("id", "booking_total_cost").join(
        totals, costs["id"] == totals["booking_id"], "left")
    paid = money(F.coalesce(F.col("amount_paid_total"), F.lit(0)))
    return joined.select(
        "id", "booking_total_cost",
        F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
        paid.alias("amount_paid_total"),
        money(F.col("booking_total_cost") - paid).alias("outstanding"))


def booking_balances_query(spark: SparkSession, base: str) -> DataFrame:
    return booking_balances(
        read_table(spark, base, "bookings", ["id", "room_id", "entry_date", "exit_date"]),
        read_table(spark, base, "rooms", ["id", "structure_id"]),
        read_table(spark, base, "room_structures", ["structure_id", "day_price"]),
        read_table(spark, base, "booking_payments"))


BOOKING_BALANCES_SQL = "WITH" + _COST_CTE + """,
tot AS (SELECT booking_id, count(*) AS payments, sum(amount_paid) AS amt
        FROM (SELECT DISTINCT * FROM booking_payments) GROUP BY booking_id)
SELECT c.id, c.booking_total_cost, CAST(coalesce(t.payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(t.amt, 0) AS DECIMAL(19,4)) AS amount_paid_total,
       CAST(c.booking_total_cost - coalesce(t.amt, 0) AS DECIMAL(19,4)) AS outstanding
FROM costed c LEFT JOIN tot t ON t.booking_id = c.id
"""


def payments_after_entry(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Payments made after check-in, with the calendar days late."""
    pay = distinct_rows(payments.select("confirmation_id", "booking_id", "date_of_payment"))
    b = bookings.select(F.col("id").alias("bid"), "entry_date")
    joined = pay.join(b, pay["booking_id"] == b["bid"], "inner")
    return (joined.where(F.col("date_of_payment") > F.col("entry_date"))
            .select("confirmation_id", "booking_id", "entry_date", "date_of_payment",
                    calendar_days(F.col("entry_date"), F.col("date_of_payment")).cast("int")
                    .alias("days_late")))


def payments_after_entry_query(spark: SparkSession, base: str) -> DataFrame:
    return payments_after_entry(read_table(spark, base, "booking_payments"),
                                read_table(spark, base, "bookings", ["id", "entry_date"]))


PAYMENTS_AFTER_ENTRY_SQL = """
SELECT p.confirmation_id, p.booking_id, b.entry_date, p.date_of_payment,
       CAST(date_diff('day', CAST(b.entry_date AS DATE), CAST(p.date_of_payment AS DATE)) AS INTEGER)
         AS days_late
FROM (SELECT DISTINCT * FROM booking_payments) p JOIN bookings b ON b.id = p.booking_id
WHERE p.date_of_payment > b.entry_date
"""


# --------------------------------------------------------------------------
# Guests
# --------------------------------------------------------------------------

def guest_history(guests: DataFrame, bookings: DataFrame, rooms: DataFrame,
                  structures: DataFrame, payments: DataFrame) -> DataFrame:
    """Per guest: bookings, cancellations, nights and cost of stays, paid.

    Bookings and payments are aggregated per guest before the join to
    guests, so only one row per guest crosses the shuffle.
    """
    costed = booking_costs(bookings.select("id", "room_id", "client_id", "entry_date", "exit_date"),
                           room_prices(rooms, structures))
    stay = (F.col("entry_date").isNotNull() & F.col("exit_date").isNotNull()
            & (F.col("entry_date") < F.col("exit_date")))
    per_guest = costed.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(F.col("entry_date").isNull(), 1)).alias("cancelled"),
        F.sum(F.when(stay, F.col("nights"))).alias("nights"),
        F.sum(F.when(stay, F.col("booking_total_cost"))).alias("total_cost"))
    paid = (distinct_rows(payments.select("confirmation_id", "client_id", "amount_paid")).where(F.col("client_id").isNotNull())
            .groupBy(F.col("client_id").alias("payer_id"))
            .agg(F.sum("amount_paid").alias("paid")))
    joined = (guests.select("id")
              .join(per_guest, guests["id"] == per_guest["client_id"], "left")
              .join(paid, F.col("id") == paid["payer_id"], "left"))
    return joined.select(
        "id",
        F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        F.coalesce(F.col("cancelled"), F.lit(0)).cast("bigint").alias("cancelled"),
        F.coalesce(F.col("nights"), F.lit(0)).cast("bigint").alias("nights"),
        money(F.coalesce(F.col("total_cost"), F.lit(0))).alias("total_cost"),
        money(F.coalesce(F.col("paid"), F.lit(0))).alias("paid"))


def guest_history_query(spark: SparkSession, base: str) -> DataFrame:
    return guest_history(
        read_table(spark, base, "guests", ["id"]),
        read_table(spark, base, "bookings", ["id", "room_id", "client_id", "entry_date", "exit_date"]),
        read_table(spark, base, "rooms", ["id", "structure_id"]),
        read_table(spark, base, "room_structures", ["structure_id", "day_price"]),
        read_table(spark, base, "booking_payments"))


GUEST_HISTORY_SQL = "WITH" + _COST_CTE + """,
per AS (
  SELECT client_id, count(*) AS bookings, count(*) FILTER (WHERE entry_date IS NULL) AS cancelled,
    sum(nights) FILTER (WHERE entry_date < exit_date) AS nights,
    sum(booking_total_cost) FILTER (WHERE entry_date < exit_date) AS total_cost
  FROM costed GROUP BY client_id),
paid AS (SELECT client_id, sum(amount_paid) AS paid
         FROM (SELECT DISTINCT * FROM booking_payments) GROUP BY client_id)
SELECT g.id, CAST(coalesce(p.bookings, 0) AS BIGINT) AS bookings,
       CAST(coalesce(p.cancelled, 0) AS BIGINT) AS cancelled,
       CAST(coalesce(p.nights, 0) AS BIGINT) AS nights,
       CAST(coalesce(p.total_cost, 0) AS DECIMAL(19,4)) AS total_cost,
       CAST(coalesce(q.paid, 0) AS DECIMAL(19,4)) AS paid
FROM guests g LEFT JOIN per p ON p.client_id = g.id LEFT JOIN paid q ON q.client_id = g.id
"""


# --------------------------------------------------------------------------
# Revenue and occupancy over time
# --------------------------------------------------------------------------

def monthly_room_revenue(bookings: DataFrame, rooms: DataFrame, structures: DataFrame) -> DataFrame:
    """Bookings, nights and revenue per entry month and room type."""
    # Only rooms whose structure exists count: inner joins on both hops.
    prices = (rooms.select(F.col("id").alias("rid"), "structure_id")
              .join(structures.select("structure_id", "room_type", "day_price"), "structure_id", "inner"))
    valid = bookings.where(F.col("entry_date").isNotNull() & F.col("exit_date").isNotNull()
                           & (F.col("entry_date") < F.col("exit_date")))
    joined = valid.join(prices, valid["room_id"] == prices["rid"], "inner")
    nights = calendar_days(F.col("entry_date"), F.col("exit_date"))
    return (joined.select(month_start(F.col("entry_date")).alias("month"),
                          norm_label(F.col("room_type")).alias("room_type"),
                          nights.alias("nights"),
                          (F.col("day_price") * nights).alias("revenue"))
            .groupBy("month", "room_type")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.sum("nights").cast("bigint").alias("nights"),
                 money(F.sum("revenue")).alias("revenue")))


def monthly_room_revenue_query(spark: SparkSession, base: str) -> DataFrame:
    return monthly_room_revenue(
        read_table(spark, base, "bookings", ["room_id", "entry_date", "exit_date"]),
        read_table(spark, base, "rooms", ["id", "structure_id"]),
        read_table(spark, base, "room_structures", ["structure_id", "room_type", "day_price"]))


MONTHLY_ROOM_REVENUE_SQL = """
WITH j AS (
  SELECT CAST(date_trunc('month', b.entry_date) AS DATE) AS month, lower(trim(s.room_type)) AS room_type,
         date_diff('day', CAST(b.entry_date AS DATE), CAST(b.exit_date AS DATE)) AS nights, s.day_price
  FROM bookings b JOIN rooms r ON b.room_id = r.id JOIN room_structures s ON r.structure_id = s.structure_id
  WHERE b.entry_date < b.exit_date)
SELECT month, room_type, count(*) AS bookings, CAST(sum(nights) AS BIGINT) AS nights,
       CAST(sum(day_price * nights) AS DECIMAL(19,4)) AS revenue
FROM j GROUP BY month, room_type
"""


def _month_bounds(first_month: str, last_month: str):
    first_day = F.to_date(F.lit(f"{first_month}-01"))
    last_day = F.last_day(F.to_date(F.lit(f"{last_month}-01")))
    return first_day, last_day


def monthly_occupancy_rate(rooms: DataFrame, structures: DataFrame, bookings: DataFrame,
                           first_month: str = "2025-01", last_month: str = "2025-12") -> DataFrame:
    """Share of available room-nights booked, per month and room type.

    Stays are expanded into their nights clipped to the month range, so a
    booking contributes at most one row per night of the range; overlapping
    stays of a room count a night once.
    """
    if first_month > last_month:
        raise ValueError(f"first_month {first_month} is after last_month {last_month}")
    first_day, last_day = _month_bounds(first_month, last_month)
    counted = (rooms.select(F.col("id").alias("room_id"), "structure_id")
               .join(structures.select("structure_id", "room_type"), "structure_id", "inner")
               .select("room_id", norm_label(F.col("room_type")).alias("room_type")))
    per_type = counted.groupBy("room_type").agg(F.count(F.lit(1)).alias("rooms"))
    grid = per_type.select(
        "room_type", "rooms",
        F.explode(F.sequence(first_day, F.trunc(last_day, "month"), F.expr("INTERVAL 1 MONTH")))
        .alias("month"))
    stays = bookings.where(F.col("entry_date").isNotNull() & F.col("exit_date").isNotNull())
    nights = (stays.join(counted, stays["room_id"] == counted["room_id"], "inner")
              .select(counted["room_id"], counted["room_type"],
                      F.explode(nights_clipped(F.col("entry_date"), F.col("exit_date"),
                                               first_day, last_day)).alias("night"))
              .distinct())
    booked = (nights.groupBy(F.trunc("night", "month").alias("month"), "room_type")
              .agg(F.count(F.lit(1)).alias("booked")))
    out = grid.join(booked, ["month", "room_type"], "left")
    available = (F.col("rooms") * F.dayofmonth(F.last_day("month"))).cast("bigint")
    booked_n = F.coalesce(F.col("booked"), F.lit(0)).cast("bigint")
    return out.select("month", "room_type", F.col("rooms").cast("bigint").alias("rooms"),
                      available.alias("available"), booked_n.alias("booked"),
                      (booked_n / available).cast("double").alias("occupancy"))


def monthly_occupancy_rate_query(spark: SparkSession, base: str, first_month: str = "2025-01",
                                 last_month: str = "2025-12") -> DataFrame:
    return monthly_occupancy_rate(
        read_table(spark, base, "rooms", ["id", "structure_id"]),
        read_table(spark, base, "room_structures", ["structure_id", "room_type", "day_price"]),
        read_table(spark, base, "bookings", ["room_id", "entry_date", "exit_date"]),
        first_month, last_month)


MONTHLY_OCCUPANCY_RATE_SQL = """
WITH counted AS (
  SELECT r.id AS room_id, lower(trim(s.room_type)) AS room_type
  FROM rooms r JOIN room_structures s ON r.structure_id = s.structure_id),
per_type AS (SELECT room_type, count(*) AS rooms FROM counted GROUP BY room_type),
months AS (SELECT CAST(m AS DATE) AS month
           FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(m)),
nights AS (
  SELECT DISTINCT c.room_id, c.room_type, CAST(n AS DATE) AS night
  FROM bookings b JOIN counted c ON b.room_id = c.room_id,
       generate_series(greatest(CAST(b.entry_date AS DATE), DATE '2025-01-01'),
                       least(CAST(b.exit_date AS DATE) - 1, DATE '2025-12-31'), INTERVAL 1 DAY) t(n)
  WHERE b.entry_date IS NOT NULL AND b.exit_date IS NOT NULL),
booked AS (SELECT CAST(date_trunc('month', night) AS DATE) AS month, room_type, count(*) AS booked
           FROM nights GROUP BY 1, 2)
SELECT m.month, p.room_type, CAST(p.rooms AS BIGINT) AS rooms,
       CAST(p.rooms * day(last_day(m.month)) AS BIGINT) AS available,
       CAST(coalesce(b.booked, 0) AS BIGINT) AS booked,
       CAST(coalesce(b.booked, 0) AS DOUBLE) / (p.rooms * day(last_day(m.month))) AS occupancy
FROM per_type p CROSS JOIN months m LEFT JOIN booked b ON b.month = m.month AND b.room_type = p.room_type
"""


def room_nights_by_day(bookings: DataFrame, start_date: str = "2025-01-01",
                       end_date: str = "2025-12-31") -> DataFrame:
    """Occupied rooms and booked nights for every night of a range."""
    if str(start_date) > str(end_date):
        raise ValueError(f"start_date {start_date} is after end_date {end_date}")
    spark = bookings.sparkSession
    first, last = date_literal(start_date), date_literal(end_date)
    stays = bookings.where(F.col("entry_date").isNotNull() & F.col("exit_date").isNotNull())
    nights = stays.select("room_id", F.explode(nights_clipped(
        F.col("entry_date"), F.col("exit_date"), first, last)).alias("night"))
    per_night = nights.groupBy("night").agg(
        F.countDistinct("room_id").alias("occupied_rooms"),
        F.count(F.lit(1)).alias("booked_nights"))
    calendar = spark.range(1).select(F.explode(F.sequence(first, last)).alias("night"))
    out = calendar.join(per_night, "night", "left")
    return out.select("night",
                      F.coalesce(F.col("occupied_rooms"), F.lit(0)).cast("bigint").alias("occupied_rooms"),
                      F.coalesce(F.col("booked_nights"), F.lit(0)).cast("bigint").alias("booked_nights"))


def room_nights_by_day_query(spark: SparkSession, base: str, start_date: str = "2025-01-01",
                             end_date: str = "2025-12-31") -> DataFrame:
    return room_nights_by_day(read_table(spark, base, "bookings", ["room_id", "entry_date", "exit_date"]),
                              start_date, end_date)


ROOM_NIGHTS_BY_DAY_SQL = """
WITH cal AS (SELECT CAST(d AS DATE) AS night
             FROM generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) t(d)),
n AS (
  SELECT b.room_id, CAST(d AS DATE) AS night
  FROM bookings b,
       generate_series(greatest(CAST(b.entry_date AS DATE), DATE '2025-01-01'),
                       least(CAST(b.exit_date AS DATE) - 1, DATE '2025-12-31'), INTERVAL 1 DAY) t(d)
  WHERE b.entry_date IS NOT NULL AND b.exit_date IS NOT NULL)
SELECT c.night, CAST(count(DISTINCT n.room_id) AS BIGINT) AS occupied_rooms,
       CAST(count(n.night) AS BIGINT) AS booked_nights
FROM cal c LEFT JOIN n ON n.night = c.night GROUP BY c.night
"""


def overlapping_bookings(bookings: DataFrame) -> DataFrame:
    """Pairs of stays of one room that overlap in time (a range join on
    (room, day), see ``interval_overlaps``; no all-pairs comparison)."""
    pairs = interval_overlaps(bookings, "room_id", "id", "entry_date", "exit_date")
    return pairs.select("room_id", F.col("first_id").alias("first_booking_id"),
                        F.col("second_id").alias("second_booking_id"), "overlap_start", "overlap_end")


def overlapping_bookings_query(spark: SparkSession, base: str) -> DataFrame:
    return overlapping_bookings(read_table(spark, base, "bookings",
                                           ["id", "room_id", "entry_date", "exit_date"]))


OVERLAPPING_BOOKINGS_SQL = """
WITH s AS (SELECT * FROM bookings
           WHERE entry_date IS NOT NULL AND exit_date IS NOT NULL AND entry_date < exit_date)
SELECT a.room_id, a.id AS first_booking_id, b.id AS second_booking_id,
       greatest(a.entry_date, b.entry_date) AS overlap_start,
       least(a.exit_date, b.exit_date) AS overlap_end
FROM s a JOIN s b ON a.room_id = b.room_id AND a.id < b.id
 AND a.entry_date < b.exit_date AND b.entry_date < a.exit_date
"""


# --------------------------------------------------------------------------
# Cancellation log
# --------------------------------------------------------------------------

def cancellation_summary(log: DataFrame) -> DataFrame:
    """Logged cancellations per month, normalised initiator and reason."""
    return (log.select(month_start(F.col("cancel_date")).alias("month"),
                       norm_label(F.col("initiator")).alias("initiator"), "reason")
            .groupBy("month", "initiator", "reason")
            .agg(F.count(F.lit(1)).alias("cancellations")))


def cancellation_summary_query(spark: SparkSession, base: str) -> DataFrame:
    return cancellation_summary(read_table(spark, base, "cancelled_bookings"))


CANCELLATION_SUMMARY_SQL = """
SELECT CAST(date_trunc('month', cancel_date) AS DATE) AS month, lower(trim(initiator)) AS initiator,
       reason, count(*) AS cancellations
FROM cancelled_bookings GROUP BY 1, 2, 3
"""


def cancellation_log_gaps(bookings: DataFrame, log: DataFrame) -> DataFrame:
    """Reconcile the log with bookings: cancelled but never logged, logged
    but still holding dates, and logged for an unknown booking."""
    b = bookings.select(F.col("id").alias("bid"), "entry_date")
    lg = log.select("booking_id", "initiator", "reason")
    not_logged = (b.where(F.col("entry_date").isNull())
                  .join(lg, F.col("bid") == lg["booking_id"], "left_anti")
                  .select(F.col("bid").alias("booking_id"), F.lit("not_logged").alias("gap"),
                          F.lit(None).cast("string").alias("initiator"),
                          F.lit(None).cast("string").alias("reason")))
    matched = lg.join(b, lg["booking_id"] == F.col("bid"), "left")
    logged = matched.where(F.col("bid").isNotNull() & F.col("entry_date").isNotNull()).select(
        "booking_id", F.lit("logged_not_cancelled").alias("gap"), "initiator", "reason")
    unknown = matched.where(F.col("bid").isNull()).select(
        "booking_id", F.lit("unknown_booking").alias("gap"), "initiator", "reason")
    return not_logged.unionByName(logged).unionByName(unknown)


def cancellation_log_gaps_query(spark: SparkSession, base: str) -> DataFrame:
    return cancellation_log_gaps(read_table(spark, base, "bookings", ["id", "entry_date"]),
                                 read_table(spark, base, "cancelled_bookings"))


CANCELLATION_LOG_GAPS_SQL = """
SELECT b.id AS booking_id, 'not_logged' AS gap, CAST(NULL AS VARCHAR) AS initiator,
       CAST(NULL AS VARCHAR) AS reason
FROM bookings b WHERE b.entry_date IS NULL
  AND NOT EXISTS (SELECT 1 FROM cancelled_bookings c WHERE c.booking_id = b.id)
UNION ALL
SELECT c.booking_id, 'logged_not_cancelled', c.initiator, c.reason
FROM cancelled_bookings c JOIN bookings b ON b.id = c.booking_id WHERE b.entry_date IS NOT NULL
UNION ALL
SELECT c.booking_id, 'unknown_booking', c.initiator, c.reason
FROM cancelled_bookings c WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.id = c.booking_id)
"""


# --------------------------------------------------------------------------
# Payment ledger
# --------------------------------------------------------------------------

def payment_ledger(payments: DataFrame, bookings: DataFrame, rooms: DataFrame,
                   structures: DataFrame) -> DataFrame:
    """Every distinct payment with the booking's paid total up to and
    including it and the balance left after it.

    The cumulative view beside the per-row deficit: payments of a booking
    are taken in payment order (undated payments first, ties by
    confirmation id).  The running totals are skew-safe (see
    ``running_totals``): a booking with a huge number of payments is split
    over many tasks rather than sorted in one.
    """
    costs = booking_costs(bookings.select("id", "room_id", "entry_date", "exit_date"),
                          room_prices(rooms, structures))
    order = [F.col("date_of_payment").asc_nulls_first(), F.col("confirmation_id").asc_nulls_first(),
             F.col("amount_paid").asc_nulls_first(), F.col("client_id").asc_nulls_first()]
    running = running_totals(distinct_rows(payments), "booking_id", order, "amount_paid",
                             "payment_number", "paid_to_date")
    enriched = lookup(running, costs, "booking_id", "id", ["booking_total_cost"])
    return enriched.select(
        "confirmation_id", "booking_id", F.col("payment_number").cast("int").alias("payment_number"),
        "date_of_payment", "amount_paid", money(F.col("paid_to_date")).alias("paid_to_date"),
        F.col("booking_total_cost").alias("booking_cost"),
        money(F.col("booking_total_cost") - F.col("paid_to_date")).alias("balance_after"))


def payment_ledger_query(spark: SparkSession, base: str) -> DataFrame:
    return payment_ledger(
        read_table(spark, base, "booking_payments"),
        read_table(spark, base, "bookings", ["id", "room_id", "entry_date", "exit_date"]),
        read_table(spark, base, "rooms", ["id", "structure_id"]),
        read_table(spark, base, "room_structures", ["structure_id", "day_price"]))


PAYMENT_LEDGER_SQL = "WITH" + _COST_CTE + """,
pay AS (SELECT DISTINCT * FROM booking_payments),
run AS (
  SELECT confirmation_id, booking_id, date_of_payment, amount_paid,
    CAST(row_number() OVER w AS INTEGER) AS payment_number,
    CAST(coalesce(sum(amount_paid) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)
         AS DECIMAL(19,4)) AS paid_to_date
  FROM pay WINDOW w AS (PARTITION BY booking_id ORDER BY date_of_payment NULLS FIRST,
                        confirmation_id NULLS FIRST, amount_paid NULLS FIRST, client_id NULLS FIRST))
SELECT r.confirmation_id, r.booking_id, r.payment_number, r.date_of_payment, r.amount_paid, r.paid_to_date,
       c.booking_total_cost AS booking_cost,
       CAST(c.booking_total_cost - r.paid_to_date AS DECIMAL(19,4)) AS balance_after
FROM run r LEFT JOIN costed c ON c.id = r.booking_id
"""


# --------------------------------------------------------------------------
# Booking lead times and repricing
# --------------------------------------------------------------------------

def booking_lead_times(bookings: DataFrame) -> DataFrame:
    """How far ahead bookings are placed, per entry month.

    Over bookings with both a placement and an entry date: lead = calendar
    days from the placement day to the entry day.  One row per entry month:
    bookings, average, least and greatest lead, and ``late_placements``,
    bookings recorded as placed after their entry day.
    """
    lead = calendar_days(F.col("booking_placement_date"), F.col("entry_date"))
    valid = bookings.where(F.col("booking_placement_date").isNotNull() & F.col("entry_date").isNotNull())
    return (valid.select(month_start(F.col("entry_date")).alias("month"), lead.alias("lead"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.avg("lead").cast("double").alias("avg_lead_days"),
                 F.min("lead").cast("int").alias("min_lead_days"),
                 F.max("lead").cast("int").alias("max_lead_days"),
                 F.count(F.when(F.col("lead") < 0, 1)).alias("late_placements")))


def booking_lead_times_query(spark: SparkSession, base: str) -> DataFrame:
    return booking_lead_times(read_table(spark, base, "bookings",
                                         ["booking_placement_date", "entry_date"]))


BOOKING_LEAD_TIMES_SQL = """
WITH l AS (SELECT CAST(date_trunc('month', entry_date) AS DATE) AS month,
                  date_diff('day', CAST(booking_placement_date AS DATE), CAST(entry_date AS DATE)) AS lead
           FROM bookings WHERE booking_placement_date IS NOT NULL AND entry_date IS NOT NULL)
SELECT month, count(*) AS bookings, CAST(avg(lead) AS DOUBLE) AS avg_lead_days,
       CAST(min(lead) AS INTEGER) AS min_lead_days, CAST(max(lead) AS INTEGER) AS max_lead_days,
       count(*) FILTER (WHERE lead < 0) AS late_placements
FROM l GROUP BY month
"""


def uniform_day_prices(structures: DataFrame, factor: str = "1.05") -> DataFrame:
    """New day prices for every structure: today's price times ``factor``,
    rounded to the money scale."""
    return structures.select("structure_id", money(F.round(
        F.col("day_price") * F.lit(Decimal(str(factor))), 4)).alias("day_price"))


def restate_booking_costs(bookings: DataFrame, rooms: DataFrame, structures: DataFrame,
                          new_prices: DataFrame) -> DataFrame:
    """Bookings whose total cost changes under new structure day prices.

    Costs follow current prices, so a price change restates every past
    booking of the structure.  ``new_prices`` holds ``(structure_id,
    day_price)`` with unique ids; ids unknown to ``structures`` are ignored.
    One row per booking with both costs known and different.
    """
    old = booking_costs(bookings.select("id", "room_id", "entry_date", "exit_date"),
                        room_prices(rooms, structures))
    changed = (new_prices.select("structure_id", F.col("day_price").alias("new_price"))
               .join(structures.select("structure_id"), "structure_id", "inner"))
    per_room = rooms.select(F.col("id").alias("rid"), "structure_id").join(changed, "structure_id", "inner")
    joined = old.join(per_room, old["room_id"] == per_room["rid"], "inner")
    new_cost = money(F.col("new_price") * F.col("nights"))
    return (joined.where(F.col("booking_total_cost").isNotNull() & new_cost.isNotNull()
                         & (F.col("booking_total_cost") != new_cost))
            .select("id", "structure_id", F.col("booking_total_cost").alias("old_cost"),
                    new_cost.alias("new_cost")))


def restate_booking_costs_query(spark: SparkSession, base: str, factor: str = "1.05") -> DataFrame:
    structures = read_table(spark, base, "room_structures", ["structure_id", "day_price"])
    return restate_booking_costs(
        read_table(spark, base, "bookings", ["id", "room_id", "entry_date", "exit_date"]),
        read_table(spark, base, "rooms", ["id", "structure_id"]), structures,
        uniform_day_prices(structures, factor))


RESTATE_BOOKING_COSTS_SQL = "WITH" + _COST_CTE + """,
np AS (SELECT structure_id, CAST(round(day_price * 1.05, 4) AS DECIMAL(19,4)) AS new_price
       FROM room_structures),
j AS (SELECT c.id, r.structure_id, c.booking_total_cost AS old_cost,
             CAST(np.new_price * c.nights AS DECIMAL(19,4)) AS new_cost
      FROM costed c JOIN rooms r ON c.room_id = r.id JOIN np ON np.structure_id = r.structure_id)
SELECT * FROM j WHERE old_cost IS NOT NULL AND new_cost IS NOT NULL AND old_cost <> new_cost
"""


def guest_stay_overlaps(bookings: DataFrame) -> DataFrame:
    """Guests holding two stays at once -- a likely double booking or a
    shared account.

    Pairs of bookings of one guest whose stays overlap (touching ends do
    not), with both rooms; the placeholder guest of deleted accounts is left
    out, since its bookings belong to many people.
    """
    guests_only = bookings.where(F.col("client_id") != DELETED_GUEST_ID)
    pairs = interval_overlaps(guests_only, "client_id", "id", "entry_date", "exit_date")
    rooms_of = bookings.select(F.col("id").alias("__bid"), F.col("room_id").alias("__room"))
    first = rooms_of.select(F.col("__bid").alias("first_id"), F.col("__room").alias("first_room_id"))
    second = rooms_of.select(F.col("__bid").alias("second_id"), F.col("__room").alias("second_room_id"))
    return (pairs.join(first, "first_id", "left").join(second, "second_id", "left")
            .select("client_id", F.col("first_id").alias("first_booking_id"),
                    F.col("second_id").alias("second_booking_id"), "first_room_id", "second_room_id",
                    "overlap_start", "overlap_end"))


def guest_stay_overlaps_query(spark: SparkSession, base: str) -> DataFrame:
    return guest_stay_overlaps(read_table(spark, base, "bookings",
                                          ["id", "room_id", "client_id", "entry_date", "exit_date"]))


GUEST_STAY_OVERLAPS_SQL = """
WITH s AS (SELECT * FROM bookings WHERE entry_date IS NOT NULL AND exit_date IS NOT NULL
           AND entry_date < exit_date AND client_id IS NOT NULL AND client_id <> -1)
SELECT a.client_id, a.id AS first_booking_id, b.id AS second_booking_id, a.room_id AS first_room_id,
       b.room_id AS second_room_id, greatest(a.entry_date, b.entry_date) AS overlap_start,
       least(a.exit_date, b.exit_date) AS overlap_end
FROM s a JOIN s b ON a.client_id = b.client_id AND a.id < b.id
 AND a.entry_date < b.exit_date AND b.entry_date < a.exit_date
"""


def room_turnaround(bookings: DataFrame, cleaning_minutes: int = 180) -> DataFrame:
    """Time between one stay's exit and the next stay's entry in each room.

    Stays are bookings with both dates and entry before exit, taken per room
    in entry order (ties by id).  One row per stay that has a previous stay
    in its room: the previous booking and its exit, the turnaround in
    minutes (negative when the stays overlap) and ``short_turnaround`` when
    it is under ``cleaning_minutes``.  The previous stay is found skew-safe
    (``previous_per_key``), so a room with a great many stays is not one task.
    """
    stays = bookings.where(F.col("room_id").isNotNull() & F.col("entry_date").isNotNull()
                           & F.col("exit_date").isNotNull() & (F.col("entry_date") < F.col("exit_date")))
    ordered = previous_per_key(stays.select("id", "room_id", "entry_date", "exit_date"), "room_id",
                               [F.col("entry_date"), F.col("id")], ["id", "exit_date"])
    minutes = (F.timestamp_diff("MICROSECOND", F.col("previous_exit_date"), F.col("entry_date"))
               / F.lit(60_000_000.0))
    return (ordered.where(F.col("previous_id").isNotNull())
            .select("room_id", F.col("id").alias("booking_id"),
                    F.col("previous_id").alias("previous_booking_id"),
                    F.col("previous_exit_date").alias("previous_exit"), "entry_date",
                    minutes.cast("double").alias("turnaround_minutes"),
                    (minutes < cleaning_minutes).alias("short_turnaround")))


def room_turnaround_query(spark: SparkSession, base: str, cleaning_minutes: int = 180) -> DataFrame:
    return room_turnaround(read_table(spark, base, "bookings", ["id", "room_id", "entry_date", "exit_date"]),
                           cleaning_minutes)


ROOM_TURNAROUND_SQL = """
WITH s AS (SELECT id, room_id, entry_date, exit_date FROM bookings
           WHERE room_id IS NOT NULL AND entry_date IS NOT NULL AND exit_date IS NOT NULL
             AND entry_date < exit_date),
o AS (SELECT *, lag(id) OVER w AS prev_id, lag(exit_date) OVER w AS prev_exit
      FROM s WINDOW w AS (PARTITION BY room_id ORDER BY entry_date, id))
SELECT room_id, id AS booking_id, prev_id AS previous_booking_id, prev_exit AS previous_exit, entry_date,
       CAST(epoch_us(entry_date) - epoch_us(prev_exit) AS DOUBLE) / 60000000.0 AS turnaround_minutes,
       (CAST(epoch_us(entry_date) - epoch_us(prev_exit) AS DOUBLE) / 60000000.0) < 180 AS short_turnaround
FROM o WHERE prev_id IS NOT NULL
"""


def repeat_guest_rate(bookings: DataFrame) -> DataFrame:
    """Share of arriving guests who stayed before, per arrival month.

    Stays are bookings with an entry date and a guest (the placeholder guest
    of deleted accounts left out).  A guest arrives in each month one of
    their stays enters; they are returning in that month when an earlier
    month holds one of their stays.  One row per month with arrivals:
    arriving_guests, returning_guests and repeat_rate.  Built from a grouped
    minimum per guest and distinct guest-months, so a guest with many stays
    is combined map-side rather than sorted in one task.
    """
    stays = (bookings.where(F.col("entry_date").isNotNull() & F.col("client_id").isNotNull()
                            & (F.col("client_id") != DELETED_GUEST_ID))
             .select("client_id", month_start(F.col("entry_date")).alias("month")))
    first = stays.groupBy("client_id").agg(F.min("month").alias("first_month"))
    arrivals = stays.distinct().join(first, "client_id", "inner")
    per = arrivals.groupBy("month").agg(
        F.count(F.lit(1)).alias("arriving_guests"),
        F.count(F.when(F.col("first_month") < F.col("month"), 1)).alias("returning_guests"))
    return per.select("month", "arriving_guests", "returning_guests",
                      (F.col("returning_guests") / F.col("arriving_guests")).cast("double")
                      .alias("repeat_rate"))


def repeat_guest_rate_query(spark: SparkSession, base: str) -> DataFrame:
    return repeat_guest_rate(read_table(spark, base, "bookings", ["client_id", "entry_date"]))


REPEAT_GUEST_RATE_SQL = """
WITH s AS (SELECT DISTINCT client_id, CAST(date_trunc('month', entry_date) AS DATE) AS month FROM bookings
           WHERE entry_date IS NOT NULL AND client_id IS NOT NULL AND client_id <> -1),
f AS (SELECT client_id, min(month) AS first_month FROM s GROUP BY client_id)
SELECT s.month, count(*) AS arriving_guests, count(*) FILTER (WHERE f.first_month < s.month) AS returning_guests,
       CAST(count(*) FILTER (WHERE f.first_month < s.month) AS DOUBLE) / count(*) AS repeat_rate
FROM s JOIN f ON f.client_id = s.client_id GROUP BY s.month
"""
