"""Writing variants of the delete, re-key, renumber and validation jobs."""

import os

import pytest
from pyspark.sql import functions as F

from lodgemart.operators.referential import RestrictViolation
from lodgemart.plans import maintenance as m
from lodgemart.plans import quality
from lodgemart.sources.tables import read_table
from lodgemart.streaming import sweep as stream_sweep
from lodgemart.plans import sweep
from tests.conftest import data_dir

BASE = "sf0.001"


def read(spark, *names):
    return [read_table(spark, data_dir(BASE), n) for n in names]


def test_delete_customers_writes_all_three_tables(spark, scratch_dir):
    customers, orders, addresses = read(spark, "customers", "shop_orders", "customer_addresses")
    deleted = customers.select(F.col("customer_id").alias("key")).orderBy("key").limit(10)
    out = {n: os.path.join(scratch_dir, n) for n in ("customers", "shop_orders", "customer_addresses")}
    m.run_delete_customers(customers, orders, addresses, deleted, out)
    gone = {r.key for r in deleted.collect()}
    assert not {r.customer_id for r in spark.read.parquet(out["customers"]).collect()} & gone
    assert not {r.customer_id for r in spark.read.parquet(out["shop_orders"]).collect()} & gone
    left = spark.read.parquet(out["customer_addresses"])
    assert left.count() == addresses.count()
    assert not {r.customer_id for r in left.collect()} & gone


def test_delete_guests_repoints_and_nulls(spark, scratch_dir):
    guests, bookings, payments = read(spark, "guests", "bookings", "booking_payments")
    deleted = spark.createDataFrame([(r.client_id,) for r in bookings.limit(5).collect()], "key long")
    out = {n: os.path.join(scratch_dir, n) for n in ("guests", "bookings", "booking_payments")}
    m.run_delete_guests(guests, bookings, payments, deleted, out)
    gone = {r.key for r in deleted.collect()} - {-1}
    b = spark.read.parquet(out["bookings"])
    assert b.count() == bookings.count()
    assert not {r.client_id for r in b.collect()} & gone
    assert not {r.client_id for r in spark.read.parquet(out["booking_payments"]).collect()} & gone
    assert spark.read.parquet(out["guests"]).where(F.col("id") == -1).count() == 1


def test_refused_product_delete_writes_nothing(spark, scratch_dir):
    products, orders, purchases = read(spark, "products", "shop_orders", "purchases")
    out = {"products": os.path.join(scratch_dir, "p"), "purchases": os.path.join(scratch_dir, "u")}
    blocking = m.run_delete_products(products, orders, purchases,
                                     spark.createDataFrame([(1,)], "key long"), out)
    assert blocking.count() == 1 and not os.path.exists(out["products"])
    unsold = m.unsold_products(products, orders)
    assert m.run_delete_products(products, orders, purchases, unsold, out).count() == 0
    assert spark.read.parquet(out["products"]).count() == products.count() - unsold.count()


def test_rekey_writes_every_referring_table(spark, scratch_dir):
    products, orders, purchases = read(spark, "products", "shop_orders", "purchases")
    key_map = m.fresh_key_block(products)
    out = {n: os.path.join(scratch_dir, n) for n in ("products", "shop_orders", "purchases")}
    m.run_rekey_products(products, orders, purchases, key_map, out)
    new_ids = {r.new_id for r in key_map.collect()}
    assert {r.product_id for r in spark.read.parquet(out["products"]).collect()} == new_ids
    mapping = {r.old_id: r.new_id for r in key_map.collect()}
    before = {r.order_id: r.product_id for r in orders.distinct().collect()}
    after = {r.order_id: r.product_id for r in spark.read.parquet(out["shop_orders"]).collect()}
    assert after == {k: mapping.get(v, v) for k, v in before.items()}
    bought = {r.transaction_id: r.product_id for r in purchases.collect()}
    rebought = {r.transaction_id: r.product_id for r in spark.read.parquet(out["purchases"]).collect()}
    assert rebought == {k: mapping.get(v, v) for k, v in bought.items()}


def test_renumber_rewrites_children_and_keeps_last_id(spark, scratch_dir):
    bookings, payments, log = read(spark, "bookings", "booking_payments", "cancelled_bookings")
    out = {n: os.path.join(scratch_dir, n) for n in
           ("bookings", "booking_payments", "cancelled_bookings", "identity")}
    mapping = {r.old_id: r.new_id for r in m.run_renumber_bookings(bookings, payments, log, out).collect()}
    ids = {r.id for r in spark.read.parquet(out["bookings"]).collect()}
    assert ids == set(mapping.values())
    for r in spark.read.parquet(out["booking_payments"]).collect():
        assert r.booking_id in ids or r.booking_id not in mapping
    assert spark.read.parquet(out["identity"]).first().last_id == max(mapping.values())


def test_restricted_delete_refuses_or_deletes(spark, scratch_dir):
    names = ("room_structures", "rooms", "bookings", "booking_payments", "cancelled_bookings",
             "products", "shop_orders")
    tables = dict(zip(names, read(spark, *names)))
    refused = spark.createDataFrame([("products", 1)], "parent_table string, key long")
    with pytest.raises(RestrictViolation):
        quality.run_restricted_delete(tables, refused, {"products": os.path.join(scratch_dir, "p")})
    assert not os.path.exists(os.path.join(scratch_dir, "p"))
    free = spark.createDataFrame([("products", 10 ** 12)], "parent_table string, key long")
    quality.run_restricted_delete(tables, free, {"products": os.path.join(scratch_dir, "p")})
    assert spark.read.parquet(os.path.join(scratch_dir, "p")).count() == tables["products"].count()


def test_validate_all_splits_every_table(spark, scratch_dir):
    from lodgemart.schema import ALL_TABLES
    tables = {s.name: read_table(spark, data_dir("odd"), s.name) for s in ALL_TABLES}
    written = quality.run_validate_all(tables, scratch_dir)
    for name, (acc, qua) in written.items():
        total = spark.read.parquet(acc).count() + spark.read.parquet(qua).count()
        assert total == tables[name].distinct().count(), name


def test_incremental_sweep_job_writes_bookings_and_log(spark, scratch_dir):
    base = data_dir(BASE)
    bookings, log = read(spark, "bookings", "cancelled_bookings")
    out_b, log_t = os.path.join(scratch_dir, "b"), os.path.join(scratch_dir, "log")
    cancelled = stream_sweep.run_incremental_sweep(
        spark, bookings, os.path.join(base, "booking_payments.parquet"), log,
        os.path.join(scratch_dir, "w"), out_b, log_t)
    payments = read_table(spark, base, "booking_payments")
    assert sweep.due_unpaid_bookings(spark.read.parquet(out_b), payments).count() == 0
    logged = {r.booking_id for r in spark.read.parquet(log_t).collect()}
    already = {r.booking_id for r in log.collect()}
    assert logged == {r.id for r in cancelled.collect()} - already


def test_merge_duplicate_guests_repoints_children(spark, scratch_dir):
    guests, bookings, payments = read(spark, "guests", "bookings", "booking_payments")
    out = {n: os.path.join(scratch_dir, n) for n in ("guests", "bookings", "booking_payments")}
    merged = {r.id: r.kept_id for r in m.run_merge_duplicate_guests(guests, bookings, payments, out).collect()}
    left = {r.id for r in spark.read.parquet(out["guests"]).collect()}
    assert not left & set(merged)
    for r in spark.read.parquet(out["bookings"]).collect():
        assert r.client_id not in merged
    assert spark.read.parquet(out["bookings"]).count() == bookings.count()
