"""Streams stopped and restarted part-way must end equal to the batch jobs."""

import os

import pytest
from pyspark.sql import functions as F

from lodgemart.plans import feed, hotel, shop, sweep
from lodgemart.sources.tables import read_table
from lodgemart.streaming import balances, cancellations, orders_feed, payments, stock
from lodgemart.streaming import sweep as stream_sweep
from tests.compare import normalise
from tests.conftest import data_dir

BASE = "sf0.001"


def split_table(spark, name, folder, parts=4, repeat_first=True):
    """Write ``name`` as ``parts`` files (plus a replay of the first part
    when ``repeat_first``) and return (folder, list of files in order)."""
    df = read_table(spark, data_dir(BASE), name).withColumn("__part", F.monotonically_increasing_id() % parts)
    out = os.path.join(folder, name)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"{name}-staging-{i}")
        df.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("overwrite").parquet(p)
        paths.append(p)
    if repeat_first:
        paths.append(paths[0])
    os.makedirs(out, exist_ok=True)
    return out, paths


def deliver(src_dirs, dest, start):
    """Copy the files of ``src_dirs`` into ``dest`` as new files."""
    n = start
    for d in src_dirs:
        for f in sorted(os.listdir(d)):
            if f.endswith(".parquet"):
                with open(os.path.join(d, f), "rb") as r, open(os.path.join(dest, f"part-{n:04d}.parquet"), "wb") as w:
                    w.write(r.read())
                n += 1
    return n


def same(a, b):
    return normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.collect()])


def test_stream_stock_survives_restart(spark, scratch_dir):
    base = data_dir(BASE)
    orders_dir, order_parts = split_table(spark, "shop_orders", scratch_dir)
    purch_dir, purch_parts = split_table(spark, "purchases", scratch_dir, repeat_first=False)
    products = read_table(spark, base, "products", ["product_id", "quantity"])
    work = os.path.join(scratch_dir, "work")
    n = deliver(order_parts[:2], orders_dir, 0)
    m = deliver(purch_parts[:1], purch_dir, 0)
    stock.stream_stock(spark, products, orders_dir, purch_dir, work, max_files_per_trigger=1)
    deliver(order_parts[2:], orders_dir, n)
    deliver(purch_parts[1:], purch_dir, m)
    got = stock.stream_stock(spark, products, orders_dir, purch_dir, work, max_files_per_trigger=1)
    want = shop.stock_on_hand_query(spark, base).select("product_id", "quantity")
    assert same(got, want)
    versions = [name for name in os.listdir(os.path.join(work, "stock")) if name.startswith("version=")]
    assert len(versions) == 2  # one for each run, however many batches it had
    newest = max(versions, key=lambda name: int(name.removeprefix("version=")))
    assert same(spark.read.parquet(os.path.join(work, "stock", newest)), want)


def test_stream_balances_and_deficits_survive_restart(spark, scratch_dir):
    base = data_dir(BASE)
    pay_dir, parts = split_table(spark, "booking_payments", scratch_dir)
    args = (read_table(spark, base, "bookings"), read_table(spark, base, "rooms"),
            read_table(spark, base, "room_structures"))
    work_b, work_d = os.path.join(scratch_dir, "wb"), os.path.join(scratch_dir, "wd")
    n = deliver(parts[:2], pay_dir, 0)
    balances.stream_booking_balances(spark, pay_dir, *args, work_b, max_files_per_trigger=1)
    payments.stream_payment_deficits(spark, pay_dir, *args, work_d, max_files_per_trigger=1)
    deliver(parts[2:], pay_dir, n)
    got_b = balances.stream_booking_balances(spark, pay_dir, *args, work_b, max_files_per_trigger=1)
    got_d = payments.stream_payment_deficits(spark, pay_dir, *args, work_d, max_files_per_trigger=1)
    assert same(got_b, hotel.booking_balances_query(spark, base))
    want_d = hotel.payment_deficits_query(spark, base).select(
        "confirmation_id", "booking_id", "amount_paid", "booking_cost", "deficit")
    assert same(got_d, want_d)


def test_incremental_sweep_matches_due_unpaid(spark, scratch_dir):
    base = data_dir(BASE)
    pay_dir, parts = split_table(spark, "booking_payments", scratch_dir)
    work = os.path.join(scratch_dir, "w")
    bookings = read_table(spark, base, "bookings")
    n = deliver(parts[:1], pay_dir, 0)
    stream_sweep.take_in_payments(spark, pay_dir, work)
    deliver(parts[1:], pay_dir, n)
    got = stream_sweep.incremental_sweep(spark, bookings, pay_dir, work)
    want = sweep.due_unpaid_bookings_query(spark, base).select("id", "entry_date")
    assert same(got, want)


def test_stream_cancellations_logs_each_booking_once(spark, scratch_dir):
    base = data_dir(BASE)
    b_dir, parts = split_table(spark, "bookings", scratch_dir)
    work = os.path.join(scratch_dir, "w")
    log = read_table(spark, base, "cancelled_bookings")
    n = deliver(parts[:2], b_dir, 0)
    cancellations.stream_cancellations(spark, b_dir, log, work, max_files_per_trigger=1)
    deliver(parts[2:], b_dir, n)
    got = cancellations.stream_cancellations(spark, b_dir, log, work, max_files_per_trigger=1)
    ids = [r.booking_id for r in got.collect()]
    assert len(ids) == len(set(ids))
    b = read_table(spark, base, "bookings")
    want = (b.where(F.col("entry_date").isNull()).select("id")
            .join(log, b["id"] == log["booking_id"], "left_anti"))
    assert sorted(ids) == sorted(r.id for r in want.collect())
    assert {r.initiator for r in got.collect()} <= {"Management"}


def test_stream_order_feed_keeps_ids_across_restarts(spark, scratch_dir):
    base = data_dir(BASE)
    f_dir, parts = split_table(spark, "order_feed", scratch_dir)
    work = os.path.join(scratch_dir, "w")
    tables = (read_table(spark, base, "shop_orders"), read_table(spark, base, "customers"),
              read_table(spark, base, "products"))
    n = deliver(parts[:2], f_dir, 0)
    first, _ = orders_feed.stream_order_feed(spark, f_dir, *tables, work, max_files_per_trigger=1)
    first_ids = {r.feed_id: r.order_id for r in first.collect()}
    deliver(parts[2:], f_dir, n)
    got, quarantine = orders_feed.stream_order_feed(spark, f_dir, *tables, work, max_files_per_trigger=1)
    rows = got.collect()
    ids = [r.order_id for r in rows]
    assert len(ids) == len(set(ids))
    assert min(ids) > tables[0].agg(F.max("order_id")).first()[0]
    assert all(first_ids[r.feed_id] == r.order_id for r in rows if r.feed_id in first_ids)
    want = feed.ingest_order_feed_query(spark, base)
    assert same(got.drop("order_id"), want.drop("order_id"))
    stock = {r.product_id: r.quantity for r in orders_feed.stock_after_feed(spark, tables[2], work).collect()}
    sold = {}
    for r in rows:
        sold[r.product_id] = sold.get(r.product_id, 0) + r.product_quantity
    assert stock == {r.product_id: r.quantity - sold.get(r.product_id, 0) for r in tables[2].collect()}
    assert quarantine.select("feed_id").distinct().count() == feed.order_feed_quarantine_query(spark, base).count()
