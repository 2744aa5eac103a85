"""Key maps that would merge products are refused; identities start at their seed."""

import pytest

from lodgemart.operators.referential import RestrictViolation
from lodgemart.plans import maintenance
from lodgemart.schema import ALL_TABLES


@pytest.mark.parametrize("pairs,reasons", [
    ([(1, 2), (2, 1)], {(1, "new_id in use"), (2, "new_id in use")}),
    ([(1, 10), (1, 11)], {(1, "repeated old_id")}),
    ([(1, 10), (2, 10)], {(10, "repeated new_id")}),
    ([(1, 3)], {(3, "new_id in use")}),
    ([(1, 10), (2, 11)], set()),
])
def test_conflicts(spark, pairs, reasons):
    products = spark.createDataFrame([(1,), (2,), (3,)], "product_id long")
    key_map = spark.createDataFrame(pairs, "old_id long, new_id long")
    found = maintenance.key_map_conflicts(products, key_map)
    assert {(r.id, r.reason) for r in found.collect()} == reasons
    if reasons:
        orders = spark.createDataFrame([], "order_id long, customer_id long, product_id long, product_quantity int, "
                                           "payment_means string, order_date timestamp_ntz, delivery_date timestamp_ntz")
        with pytest.raises(RestrictViolation):
            maintenance.rekey_products(products, orders, key_map)


def test_ids_below_the_seed_do_not_lower_it(spark):
    tables = {s.name: spark.createDataFrame([(-1,)] if s.name == "guests" else [], f"{s.key} long")
              for s in ALL_TABLES if s.identity}
    state = {r.table_name: r for r in maintenance.identity_state(tables).collect()}
    assert (state["guests"].last_id, state["guests"].next_id) == (-1, state["guests"].seed)
