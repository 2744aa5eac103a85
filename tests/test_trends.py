from datetime import datetime

import pytest

from lodgemart.operators.identity import range_partitions
from lodgemart.operators.running import previous_per_key
from lodgemart.plans import trends
from tests.compare import assert_same
from tests.conftest import data_dir, duck

CASES = [
    ("stock_by_day", trends.stock_by_day_query, trends.STOCK_BY_DAY_SQL),
    ("product_restock_lag", trends.product_restock_lag_query, trends.PRODUCT_RESTOCK_LAG_SQL),
    ("products_ordered_together", trends.products_ordered_together_query, trends.PRODUCTS_ORDERED_TOGETHER_SQL),
    ("customer_retention", trends.customer_retention_query, trends.CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql, f"{name}@{folder}")


def test_shortages_with_known_and_unknown_starts(spark):
    day = lambda n, hour=0: datetime(2025, 3, n, hour)
    products = spark.createDataFrame([(1, 5), (2, -1), (3, 0)], "product_id long, quantity int")
    orders = spark.createDataFrame(
        [(1, 1, 6, day(1)), (1, 1, 6, day(1)), (2, 1, 2, day(9)), (3, 3, 1, day(2))],
        "order_id long, product_id long, product_quantity int, order_date timestamp_ntz")
    purchases = spark.createDataFrame([(1, 1, 1), (2, 2, 4)],
                                      "transaction_id long, product_id long, quantity_purchased int")
    dates = spark.createDataFrame([(1, day(1, 12)), (2, day(4))], "transaction_id long, purchase_date timestamp_ntz")
    found = trends.product_restock_lag(products, orders, purchases, dates)
    assert sorted(tuple(r) for r in found.collect()) == [
        (1, 2, 1, 43200.0, 43200.0, day(9)), (2, 1, 1, None, None, None), (3, 1, 0, None, None, day(2))]


def test_shortages_are_sorted_in_few_ranges(spark):
    keys = spark.range(100_000)
    products = keys.where("id < 9").selectExpr("id AS product_id", "1 AS quantity")
    moment = "timestamp_ntz '2025-03-01' AS"
    orders = keys.selectExpr("id AS order_id", "id % 9 AS product_id", "1 AS product_quantity", f"{moment} order_date")
    purchases = keys.selectExpr("id AS transaction_id", "id % 9 AS product_id", "1 AS quantity_purchased")
    found = trends.product_restock_lag(products, orders, purchases, keys.selectExpr("id AS transaction_id", f"{moment} purchase_date"))
    assert range_partitions(found) == 4


def test_stock_levels_are_worked_out_once(spark, monkeypatch):
    plans = []

    def watched(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return previous_per_key(df, *args)

    monkeypatch.setattr(trends, "previous_per_key", watched)
    trends.product_restock_lag_query(spark, data_dir("sf0.001"))
    assert len(plans) == 1 and "Window" not in plans[0]


@pytest.mark.parametrize("least", [1, 2, 3, 4])
def test_common_buyers_with_a_customer_who_bought_everything(spark, least):
    baskets = {1: range(1, 9), 2: (1, 2, 3), 3: (1, 2), 4: (2, 3), 5: (9,)}
    rows = [(customer, product) for customer, products in baskets.items() for product in products]
    orders = spark.createDataFrame(rows + rows[:3], "customer_id long, product_id long")
    buyers = {p: {c for c, q in rows if q == p} for _, p in rows}
    want = sorted((a, b, len(buyers[a] & buyers[b])) for a in buyers for b in buyers
                  if a < b and len(buyers[a] & buyers[b]) >= least)
    found = trends.products_ordered_together(orders, least).collect()
    assert sorted((r.product_a, r.product_b, r.customers) for r in found) == want
    assert all(abs(r.lift - r.customers * 5 / len(buyers[r.product_a]) / len(buyers[r.product_b])) < 1e-9 for r in found)
