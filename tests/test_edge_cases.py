"""Boundary cases on small, made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodgemart.functions.columns import add_years, concat_text
from lodgemart.operators.integrity import domain_condition
from lodgemart.plans import hotel, shop, sweep

ENTRY = dt.datetime(2024, 3, 10, 14, 0)
EXIT = dt.datetime(2024, 3, 12, 11, 0)
SEC = dt.timedelta(seconds=1)

BOOKING_SCHEMA = ("id long, room_id long, client_id long, booking_placement_date timestamp_ntz, "
                  "entry_date timestamp_ntz, exit_date timestamp_ntz")


def bookings(spark, rows):
    return spark.createDataFrame([(i, r, 1, None, e, x) for i, r, e, x in rows], BOOKING_SCHEMA)


def rooms(spark, ids):
    return spark.createDataFrame([(i, 1, "First-Floor") for i in ids],
                                 "id long, structure_id long, floor_location string")


def ts(v):
    return v.strftime("%Y-%m-%d %H:%M:%S")


@pytest.mark.parametrize("as_of,entry,exit_,status,latest,any_", [
    (ENTRY - SEC, ENTRY, EXIT, "Pending", "Available", "Available"),
    (ENTRY, ENTRY, EXIT, "In-course", "Booked", "Booked"),
    (EXIT, ENTRY, EXIT, "In-course", None, "Available"),
    (EXIT + SEC, ENTRY, EXIT, "Done", "Available", "Available"),
    (ENTRY, None, None, "Cancelled", "Available", "Available"),
    (ENTRY - SEC, ENTRY, None, "Pending", None, "Available"),
    (ENTRY + SEC, ENTRY, None, None, None, "Booked"),
])
def test_stay_statuses(spark, as_of, entry, exit_, status, latest, any_):
    b = bookings(spark, [(100, 1, entry, exit_)])
    r = rooms(spark, [1])
    assert hotel.booking_status_counts(b, ts(as_of)).first().booking_status == status
    assert hotel.room_availability(r, b, ts(as_of)).first().availability_status == latest
    assert hotel.room_occupancy(r, b, ts(as_of)).first().occupancy_status == any_


def test_later_booking_hides_current_stay(spark):
    b = bookings(spark, [(100, 1, ENTRY, EXIT), (103, 1, EXIT + dt.timedelta(days=5), EXIT + dt.timedelta(days=6))])
    r = rooms(spark, [1, 2])
    mid = ts(ENTRY + dt.timedelta(hours=3))
    avail = {x.id: x.availability_status for x in hotel.room_availability(r, b, mid).collect()}
    occ = {x.id: x.occupancy_status for x in hotel.room_occupancy(r, b, mid).collect()}
    assert avail == {1: "Available", 2: "Available"}
    assert occ == {1: "Booked", 2: "Available"}


def test_cost_counts_midnights_and_deficit_is_per_row(spark):
    b = bookings(spark, [(100, 1, ENTRY, EXIT), (103, 1, dt.datetime(2024, 3, 20, 8), dt.datetime(2024, 3, 20, 20))])
    r = rooms(spark, [1])
    s = spark.createDataFrame([(1, "Single", Decimal("100.50"))], "structure_id long, room_type string, day_price decimal(19,4)")
    costs = {x.id: x.booking_total_cost for x in hotel.booking_report(b, r, s).collect()}
    assert costs == {100: Decimal("201.0000"), 103: Decimal("0.0000")}
    pays = spark.createDataFrame(
        [(1, 100, 1, Decimal(50), None), (2, 100, 1, Decimal(200), None), (3, 100, 1, Decimal(250), None),
         (4, 100, 1, None, None)],
        "confirmation_id long, booking_id long, client_id long, amount_paid decimal(19,4), date_of_payment timestamp_ntz")
    deficits = {x.confirmation_id: x.deficit for x in hotel.payment_deficits(pays, b, r, s).collect()}
    assert deficits == {1: Decimal("151.0000"), 2: Decimal("1.0000"), 3: Decimal("-49.0000"), 4: None}


def test_order_status_edges(spark):
    as_of = "2024-03-10 10:30:00"
    rows = [(1, dt.datetime(2024, 3, 10, 15)), (2, dt.datetime(2024, 3, 10, 10, 30)),
            (3, dt.datetime(2024, 3, 10)), (4, dt.datetime(2024, 3, 9, 23, 59)), (5, None)]
    o = spark.createDataFrame([(i, 1, 1, 1, "Transfer", None, d) for i, d in rows],
                              "order_id long, customer_id long, product_id long, product_quantity int, "
                              "payment_means string, order_date timestamp_ntz, delivery_date timestamp_ntz")
    p = spark.createDataFrame([(1, Decimal(1))], "product_id long, unit_price decimal(19,4)")
    got = {x.order_id: x.order_status for x in shop.order_report(o, p, as_of).collect()}
    assert got == {1: "Pending", 2: "In-Transit", 3: "In-Transit", 4: "Delivered", 5: "Delivered"}


def test_age_ignores_birthdays(spark):
    c = spark.createDataFrame([(1, dt.datetime(2000, 12, 31))], "customer_id long, date_of_birth timestamp_ntz")
    assert shop.customer_age(c, "2024-01-01 00:00:00").first().current_age == 24


def test_variant_birth_and_email(spark):
    df = spark.createDataFrame([(dt.datetime(1972, 2, 29), None)], "d timestamp_ntz, e string")
    row = df.select(add_years(F.col("d"), 1).alias("d"), concat_text(F.lit("1"), F.col("e")).alias("e")).first()
    assert row.d == dt.datetime(1973, 2, 28) and row.e == "1"


def test_gender_domain_ignores_case_and_trailing_blanks(spark):
    df = spark.createDataFrame([("m ",), ("X",), (None,), (" f",)], "g string")
    bad = [r.g for r in df.where(domain_condition("g", ("M", "F"))).collect()]
    assert sorted(bad) == [" f", "X"]


def test_sweep_cases_and_idempotence(spark):
    as_of = "2024-03-10 10:30:00"
    b = bookings(spark, [
        (100, 1, dt.datetime(2024, 3, 10, 14), dt.datetime(2024, 3, 11, 11)),  # today, unpaid
        (103, 1, dt.datetime(2024, 3, 11, 14), dt.datetime(2024, 3, 12, 11)),  # tomorrow
        (106, 1, dt.datetime(2024, 3, 1, 14), dt.datetime(2024, 3, 2, 11)),    # paid 0.01
        (109, 1, dt.datetime(2024, 2, 1, 14), dt.datetime(2024, 2, 2, 11)),    # finished, unpaid
    ])
    pays = spark.createDataFrame([(1, 106, 1, Decimal("0.01"), None)],
                                 "confirmation_id long, booking_id long, client_id long, "
                                 "amount_paid decimal(19,4), date_of_payment timestamp_ntz")
    log = spark.createDataFrame([], "booking_id long, initiator string, reason string, cancel_date timestamp_ntz")
    first = sweep.cancel_unpaid_bookings(b, pays, as_of)
    assert sorted(r.id for r in first.where("cancelled_now").collect()) == [100, 109]
    again = sweep.cancel_unpaid_bookings(first.drop("cancelled_now"), pays, as_of)
    assert again.where("cancelled_now").count() == 0
    logged = sweep.daily_unpaid_sweep(b, pays, log, as_of)
    assert sorted(r.booking_id for r in logged.collect()) == [100, 109]
    assert sweep.daily_unpaid_sweep(first.drop("cancelled_now"), pays, logged, as_of).count() == 0


def test_stock_batches(spark):
    products = spark.createDataFrame([(1, 100), (2, 1)], "product_id long, quantity int")
    orders = spark.createDataFrame(
        [(10, 1, 1, 2, None, None, None), (11, 1, 1, 3, None, None, None), (12, 1, 2, 5, None, None, None)],
        "order_id long, customer_id long, product_id long, product_quantity int, payment_means string, "
        "order_date timestamp_ntz, delivery_date timestamp_ntz")
    purchases = spark.createDataFrame([(1, 1, 10), (2, None, 7)],
                                      "transaction_id long, product_id long, quantity_purchased int")
    got = {r.product_id: r.quantity for r in shop.stock_on_hand(products, orders, purchases).collect()}
    assert got == {1: 105, 2: -4}
    step = shop.restock_products(shop.deduct_ordered_stock(products, orders), purchases)
    assert {r.product_id: r.quantity for r in step.collect()} == got


def test_fifty_orders_against_fifty_products(spark):
    from lodgemart.seed.orders import generate_orders, split_orders

    customers = spark.range(1, 301).select(F.col("id").alias("customer_id"))
    products = spark.range(1, 51).select(F.col("id").alias("product_id"))
    orders = generate_orders(customers, "2024-03-10 10:30:00")
    rows = orders.collect()
    assert sorted(r.product_id for r in rows) == list(range(2, 52))
    assert sorted(r.order_id for r in rows) == list(range(100, 150))
    assert {r.product_quantity for r in rows} == {2}
    assert {str(r.order_date) for r in rows} == {"2024-03-03 10:30:00"}
    assert {str(r.delivery_date) for r in rows} == {"2024-03-24 10:30:00"}
    _, bad = split_orders(orders, customers, products)
    assert [(r.product_id, r.violations) for r in bad.collect()] == [(51, ["foreign_key:product_id"])]
    bumped = generate_orders(customers, "2024-03-10 10:30:00", ids=(100, 110), bump=(105, 120))
    assert {r.customer_id: r.product_quantity for r in bumped.collect()} == {
        c: (3 if c >= 105 else 2) for c in range(100, 111)}


def test_reversed_ranges_are_refused(spark):
    b = bookings(spark, [(100, 1, ENTRY, EXIT)])
    with pytest.raises(ValueError):
        hotel.room_nights_by_day(b, "2025-02-01", "2025-01-01")
    with pytest.raises(ValueError):
        hotel.monthly_occupancy_rate(rooms(spark, [1]), b, b, "2025-03", "2025-01")
    with pytest.raises(ValueError):
        sweep.sweep_backfill(b, b, "2025-02-01", "2025-01-01")


def test_one_night_range(spark):
    b = bookings(spark, [(100, 1, dt.datetime(2025, 1, 1, 14), dt.datetime(2025, 1, 3, 11)),
                         (103, 1, dt.datetime(2025, 1, 2, 14), dt.datetime(2025, 1, 4, 11))])
    got = [(str(r.night), r.occupied_rooms, r.booked_nights)
           for r in hotel.room_nights_by_day(b, "2025-01-02", "2025-01-02").collect()]
    assert got == [("2025-01-02", 1, 2)]
