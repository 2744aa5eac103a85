"""Batches appended to a shop: ids continue, references follow, retries add nothing."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from lodgemart.operators.identity import range_partitions
from lodgemart.schema import SPECS
from lodgemart.seed import extension
from lodgemart.seed.products import load_products
from lodgemart.sources.sinks import write_once

DAY = dt.datetime(2025, 1, 1)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SPECS[name].schema)


def customer(number, last_name="Ade"):
    return (number, "Ife", None, last_name, "F", DAY, "555", "a@example.com", DAY)


@pytest.fixture
def stored(spark):
    return {"customers": table(spark, "customers", [customer(7)]),
            "customer_addresses": table(spark, "customer_addresses", []),
            "products": table(spark, "products", [(3, "Lamp", Decimal(5), 10)]),
            "shop_orders": table(spark, "shop_orders", []), "purchases": table(spark, "purchases", [(200, 3, 1)])}


@pytest.fixture
def batch(spark):
    return {"customers": table(spark, "customers", [customer(1), customer(2, None), customer(3)]),
            "customer_addresses": table(spark, "customer_addresses", [(i, "Main Street", "Ede", "Osun", "NG") for i in (2, 3)]),
            "products": table(spark, "products", [(1, "Cup", Decimal(2), 100), (2, None, Decimal(2), 101), (3, "Pot", Decimal(4), 102)]),
            "shop_orders": table(spark, "shop_orders", [(100 + i, c, p, 2, "Transfer", DAY, None)
                                                        for i, (c, p) in enumerate([(1, 3), (2, 2), (3, 1)])])}


def appended(spark, stored, folder, name):
    return sorted(tuple(row) for row in extension.with_appended(stored[name], folder, name).collect())


def test_batches_continue_ids_and_carry_references(spark, scratch_dir, stored, batch):
    shop = os.path.join(scratch_dir, "shop")
    first = extension.run_extend_shop(batch, stored, shop, 1)
    found = {(r.table_name, r.batch_id): (r.stored_id, r.violations) for r in first.collect()}
    assert found == {
        ("customers", 1): (8, []), ("customers", 2): (None, ["not_null:last_name"]), ("customers", 3): (9, []),
        ("products", 1): (4, []), ("products", 2): (None, ["not_null:product_name"]), ("products", 3): (5, []),
        ("customer_addresses", 2): (None, ["foreign_key:customer_id"]), ("customer_addresses", 3): (9, []),
        ("shop_orders", 100): (100, []), ("shop_orders", 102): (101, []),
        ("shop_orders", 101): (None, ["foreign_key:customer_id", "foreign_key:product_id"])}
    extension.run_extend_shop(batch, stored, shop, 1)
    extension.run_extend_shop(batch, stored, shop, 2)
    assert [row[0] for row in appended(spark, stored, shop, "customers")] == [7, 8, 9, 10, 11]
    assert [row[:3] for row in appended(spark, stored, shop, "shop_orders")] == [
        (100, 8, 5), (101, 9, 4), (102, 10, 7), (103, 11, 6)]
    assert appended(spark, stored, shop, "purchases") == [
        (200, 3, 1), (201, 5, 2), (202, 4, 2), (203, 7, 2), (204, 6, 2)]
    assert [row[0] for row in appended(spark, stored, shop, "customer_addresses")] == [9, 11]


def test_stopped_batch_is_completed(spark, scratch_dir, stored, batch, monkeypatch):
    whole, broken = os.path.join(scratch_dir, "whole"), os.path.join(scratch_dir, "broken")
    extension.run_extend_shop(batch, stored, whole, 1)
    for stop_after in (1, 4, 8):
        left = iter(range(stop_after))

        def stopping(df, path, left=left):
            if next(left, None) is None:
                raise InterruptedError(path)
            return write_once(df, path)

        monkeypatch.setattr(extension, "write_once", stopping)
        with pytest.raises(InterruptedError):
            extension.run_extend_shop(batch, stored, broken, 1)
    monkeypatch.setattr(extension, "write_once", write_once)
    extension.run_extend_shop(batch, stored, broken, 1)
    for name in stored:
        assert appended(spark, stored, broken, name) == appended(spark, stored, whole, name)


def test_catalogue_keeps_its_ids_and_is_added_once(spark, scratch_dir, stored, batch):
    items = spark.createDataFrame(
        [(3, "Taken", 1.0), (40, "Pan", 2.00005), (41, None, float("nan")), (42, "Dear", 1e30)],
        "product_id long, product_name string, unit_price double")
    found = extension.run_import_catalogue(items, stored["products"], scratch_dir, "spring")
    assert {r.product_id: r.violations for r in found.collect()} == {
        3: ["primary_key:product_id"], 40: [], 41: ["not_null:product_name", "not_null:unit_price"],
        42: ["not_null:unit_price"]}
    extension.run_import_catalogue(items, stored["products"], scratch_dir, "again")
    products = appended(spark, stored, scratch_dir, "products")
    assert [(row[0], str(row[2]), row[3]) for row in products] == [(3, "5.0000", 10), (40, "2.0001", 0)]
    report = extension.run_extend_shop(batch, stored, scratch_dir, 1)
    assert {r.stored_id for r in report.where("table_name = 'products'").collect()} == {41, 42, None}


def test_loaded_products_are_numbered_in_few_ranges(spark):
    keys = spark.range(100_000)
    lines = keys.join(keys.selectExpr("id", "1 AS unit_price"), "id").withColumnRenamed("id", "product_key")
    assert range_partitions(load_products(keys.selectExpr("id AS name_key", "'Cup' AS name"), lines)) == 4


def test_growing_tables_are_never_broadcast(spark, scratch_dir, stored, batch):
    # The offsets of numbered ranges, one row each, are all that a broadcast may hold.
    joins = lambda df: [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "BroadcastHashJoin" in line]
    keys = spark.range(9)
    products = load_products(keys.selectExpr("id AS name_key", "'Cup' AS name"), keys.selectExpr("id AS product_key", "1 AS unit_price"))
    for found in (products, extension.extend_shop(batch, stored)):
        assert joins(found) and all("__ai_part" in line for line in joins(found))
