"""Stock drawn by orders and the next restock, against SQL, and unit by unit for a best seller."""

import datetime
import random

import pytest

from lodgemart.plans import costing
from tests.compare import assert_same
from tests.conftest import data_dir, duck

CASES = [("order_fifo_cost", costing.order_fifo_cost_query, costing.ORDER_FIFO_COST_SQL),
         ("reorder_plan", costing.reorder_plan_query, costing.REORDER_PLAN_SQL)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[case[0] for case in CASES])
def test_matches_sql(spark, folder, name, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql, f"{name}@{folder}")


def test_units_of_a_best_seller_are_drawn_once_each(spark):
    draw = random.Random(5)
    day = lambda: draw.choice([None, *[datetime.datetime(2025, 1, n) for n in range(1, 28)]])
    products = [(1, "a", 2, 7), (2, "b", 3, -4), (3, "c", 1, 0)]
    orders = [(n, 1, draw.choice([1, 1, 1, 2, 3, 9]), draw.randint(-1, 5), "Card", day(), None) for n in range(400)]
    purchases = [(n, draw.choice([1, 1, 2, 9, None]), draw.randint(0, 9)) for n in range(250)]
    dates = {n: day() for n in range(0, 250, 2)}
    found = costing.order_fifo_cost(
        spark.createDataFrame(products, "product_id long, product_name string, unit_price int, quantity int"),
        spark.createDataFrame(orders + orders[:50], "order_id long, customer_id long, product_id long, product_quantity int, "
                                                    "payment_means string, order_date timestamp_ntz, delivery_date timestamp_ntz"),
        spark.createDataFrame(purchases, "transaction_id long, product_id long, quantity_purchased int"),
        spark.createDataFrame(list(dates.items()), "transaction_id long, purchase_date timestamp_ntz"))
    first = lambda moment: (moment is not None, moment or 0)
    want = {}
    for product, _, price, stock in products:
        units = [("opening", None)] * stock
        for number, of, quantity in sorted(purchases, key=lambda p: (first(dates.get(p[0])), p[0])):
            units += [("purchase", number)] * quantity * (of == product)
        units = units[max(0, -stock):]
        for number, _, of, quantity, _, _, _ in sorted(orders, key=lambda o: (first(o[5]), o[0])):
            for _ in range(quantity * (of == product)):
                key = (number, product, *(units.pop(0) if units else ("none", None)))
                want[key] = want.get(key, 0) + 1
    assert {tuple(row)[:4]: row.quantity for row in found.collect()} == want
    assert all(row.cost == row.quantity * products[row.product_id - 1][2] for row in found.collect())
