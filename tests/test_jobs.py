"""Jobs that write: retries are safe, batches apply once, snapshots freeze."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from lodgemart.operators.integrity import ValidationError
from lodgemart.plans import feed, quality, shop, sweep
from lodgemart.schema import BOOKING_PAYMENTS, BOOKINGS
from lodgemart.sources.tables import read_table
from lodgemart.streaming import sweep as stream_sweep
from tests.conftest import data_dir

BASE = "sf0.001"


def test_daily_sweep_rerun_changes_nothing(spark, scratch_dir):
    base = data_dir(BASE)
    b, p, log = (read_table(spark, base, n) for n in ("bookings", "booking_payments", "cancelled_bookings"))
    out_b, log_t = os.path.join(scratch_dir, "b1"), os.path.join(scratch_dir, "log")
    first = sweep.run_daily_unpaid_sweep(b, p, log, out_b, log_t)
    n_first = first.count()
    assert n_first == sweep.daily_unpaid_sweep(b, p, log).count() > 0
    # Retry of the same run rewrites the same log batch.
    sweep.run_daily_unpaid_sweep(b, p, log, os.path.join(scratch_dir, "b1-retry"), log_t)
    assert spark.read.parquet(log_t).count() == n_first
    swept = spark.read.parquet(out_b)
    assert sweep.due_unpaid_bookings(swept, p).count() == 0
    full_log = log.unionByName(spark.read.parquet(log_t).drop("batch"))
    assert sweep.daily_unpaid_sweep(swept, p, full_log).count() == 0


def test_sweep_runs_again_with_any_inputs(spark, scratch_dir):
    base = data_dir(BASE)
    b, p, log = (read_table(spark, base, n) for n in ("bookings", "booking_payments", "cancelled_bookings"))
    out_b, log_t = os.path.join(scratch_dir, "again"), os.path.join(scratch_dir, "again-log")
    logged = sorted(r.booking_id for r in sweep.run_daily_unpaid_sweep(b, p, log, out_b, log_t).collect())
    swept = spark.read.parquet(out_b)
    full_log = log.unionByName(spark.read.parquet(log_t).drop("batch"))
    for bookings, so_far in ((b, log), (swept, log), (b, full_log), (swept, full_log)):
        sweep.run_daily_unpaid_sweep(bookings, p, so_far, out_b, log_t)
        assert sorted(r.booking_id for r in spark.read.parquet(log_t).collect()) == logged


def test_sweep_continues_after_a_stop_between_its_writes(spark, scratch_dir):
    base = data_dir(BASE)
    b, p, log = (read_table(spark, base, n) for n in ("bookings", "booking_payments", "cancelled_bookings"))
    log_t, out_b = os.path.join(scratch_dir, "stopped-log"), os.path.join(scratch_dir, "stopped")
    os.makedirs(os.path.join(log_t, "batch=2025-11-20T103000", "_temporary"))
    once = sweep.run_daily_unpaid_sweep(b, p, log, out_b, log_t)
    assert once.count() == sweep.daily_unpaid_sweep(b, p, log).count() == spark.read.parquet(log_t).count()


@pytest.mark.parametrize("streamed", [False, True])
def test_a_payment_between_a_stop_and_the_retry(spark, scratch_dir, streamed):
    """The bookings were written, the log was not; then a payment for a cancelled booking came in."""
    day = datetime.datetime(2025, 11, 1, 14)
    bookings = spark.createDataFrame([(n, 1, 1, None, day, day) for n in (100, 103, 106)], BOOKINGS.schema)
    log = spark.createDataFrame([], "booking_id long")
    pay_dir, out, log_t = (os.path.join(scratch_dir, name) for name in ("pays", "out", "log"))

    def pay(number, booking_id):
        row = spark.createDataFrame([(number, booking_id, 1, None, None)], BOOKING_PAYMENTS.schema)
        row.write.mode("append").parquet(pay_dir)

    def run(log_table, bookings=bookings, out=out):
        if streamed:
            return stream_sweep.run_incremental_sweep(spark, bookings, pay_dir, log, f"{scratch_dir}/w", out, log_table)
        return sweep.run_daily_unpaid_sweep(bookings, spark.read.parquet(pay_dir), log, out, log_table)

    pay(1, 103)
    run(os.path.join(scratch_dir, "lost-log"))
    pay(2, 100)
    run(log_t)
    cancelled = {r.id for r in spark.read.parquet(out).collect() if r.entry_date is None}
    assert cancelled == {r.booking_id for r in spark.read.parquet(log_t).collect()} == {100, 106}
    assert run(log_t, spark.read.parquet(out), os.path.join(scratch_dir, "second")).count() == 0
    assert spark.read.parquet(log_t).count() == 2


def test_second_sweep_adds_nothing(spark, scratch_dir):
    base = data_dir(BASE)
    b, p, log = (read_table(spark, base, n) for n in ("bookings", "booking_payments", "cancelled_bookings"))
    out, log_t = os.path.join(scratch_dir, "first"), os.path.join(scratch_dir, "first-log")
    assert sweep.run_daily_unpaid_sweep(b, p, log, out, log_t).count() > 0
    assert sweep.run_daily_unpaid_sweep(spark.read.parquet(out), p, log, out + "-2", log_t).count() == 0


def test_stock_batch_remembers_where_it_wrote(spark, scratch_dir):
    products = spark.createDataFrame([(1, 5)], "product_id long, quantity int")
    deltas = spark.createDataFrame([(1, 2)], "product_id long, delta long")
    log = os.path.join(scratch_dir, "applied-at")
    shop.run_stock_batch(products, deltas, "d-1", log, os.path.join(scratch_dir, "stock-1"))
    again = shop.run_stock_batch(products, deltas, "d-1", log, os.path.join(scratch_dir, "stock-2"))
    assert [r.quantity for r in again.collect()] == [7]


def test_snapshot_keeps_costs_after_reprice(spark, scratch_dir):
    base = data_dir(BASE)
    orders = read_table(spark, base, "shop_orders")
    products = read_table(spark, base, "products")
    snap = shop.snapshot_orders(orders, products, os.path.join(scratch_dir, "snap"))
    before = snap.agg(F.sum("order_cost")).first()[0]
    repriced = shop.run_reprice(products, shop.uniform_reprice(products, "2"),
                                os.path.join(scratch_dir, "products"))
    assert spark.read.parquet(os.path.join(scratch_dir, "snap")).agg(F.sum("order_cost")).first()[0] == before
    assert shop.order_report(orders, repriced).agg(F.sum("order_cost")).first()[0] == 2 * before


def test_stock_batch_applies_once(spark, scratch_dir):
    base = data_dir(BASE)
    products = read_table(spark, base, "products", ["product_id", "quantity"])
    deltas = shop.purchase_deltas(read_table(spark, base, "purchases"))
    log, out = os.path.join(scratch_dir, "applied"), os.path.join(scratch_dir, "stock")
    once = shop.run_stock_batch(products, deltas, "p-1", log, out).collect()
    twice = shop.run_stock_batch(spark.read.parquet(out), deltas, "p-1", log, out).collect()
    assert sorted(once) == sorted(twice)
    want = shop.restock_products(products, read_table(spark, base, "purchases")).collect()
    assert sorted((r.product_id, r.quantity) for r in once) == sorted((r.product_id, r.quantity) for r in want)


def test_feed_rerun_appends_nothing_twice(spark, scratch_dir):
    base = data_dir(BASE)
    f, o, c, p = (read_table(spark, base, n) for n in ("order_feed", "shop_orders", "customers", "products"))
    state = os.path.join(scratch_dir, "state")
    first = feed.run_ingest_order_feed(f, o, c, p, state, os.path.join(scratch_dir, "p1"), "b1").collect()
    retry = feed.run_ingest_order_feed(f, o, c, p, state, os.path.join(scratch_dir, "p1r"), "b1").collect()
    assert sorted(first) == sorted(retry)
    second = feed.run_ingest_order_feed(f, o, c, p, state, os.path.join(scratch_dir, "p2"), "b2").collect()
    assert len(first) > 0 and len(second) == 0
    stock = {r.product_id: r.quantity for r in spark.read.parquet(os.path.join(scratch_dir, "p1")).collect()}
    opening = {r.product_id: r.quantity for r in p.collect()}
    sold = {}
    for r in first:
        sold[r.product_id] = sold.get(r.product_id, 0) + r.product_quantity
    assert all(stock[k] == opening[k] - sold.get(k, 0) for k in opening)


def test_validated_load_fails_before_writing(spark, scratch_dir):
    base = data_dir("odd")
    parents = {"rooms": read_table(spark, base, "rooms"), "guests": read_table(spark, base, "guests")}
    acc, qua = os.path.join(scratch_dir, "acc"), os.path.join(scratch_dir, "qua")
    with pytest.raises(ValidationError):
        quality.run_validated_load(read_table(spark, base, "bookings"), BOOKINGS, parents, acc, qua, "fail")
    assert not os.path.exists(acc)
    good, bad = quality.run_validated_load(read_table(spark, base, "bookings"), BOOKINGS, parents, acc, qua)
    assert good.count() + bad.count() == read_table(spark, base, "bookings").distinct().count()


def test_backfill_writes_each_run_day(spark, scratch_dir):
    base = data_dir(BASE)
    b, p = read_table(spark, base, "bookings"), read_table(spark, base, "booking_payments")
    log_t = os.path.join(scratch_dir, "log")
    log = sweep.run_sweep_backfill(b, p, os.path.join(scratch_dir, "b"), log_t)
    rows = sorted((r.booking_id, r.cancel_date) for r in log.collect())
    days = {r.run_day for r in log.select("run_day").distinct().collect()}
    want = sorted((r.booking_id, r.cancel_date) for r in sweep.sweep_backfill(b, p).collect())
    assert rows == want
    # A stop after the first chunks, then a resume, ends in the same state.
    log2 = os.path.join(scratch_dir, "log2")
    sweep.run_sweep_backfill(b, p, os.path.join(scratch_dir, "b2"), log2, last_day="2025-02-20",
                             chunk_days=10)
    resumed = sweep.run_sweep_backfill(b, p, os.path.join(scratch_dir, "b3"), log2, chunk_days=10)
    assert sorted((r.booking_id, r.cancel_date) for r in resumed.collect()) == want
    left = spark.read.parquet(os.path.join(scratch_dir, "b3"))
    assert sorted(tuple(r) for r in left.collect()) == sorted(
        tuple(r) for r in spark.read.parquet(os.path.join(scratch_dir, "b")).collect())
    assert all(str(d) >= "2025-01-01" and str(d) <= "2025-06-15" for d in days)
