import pytest
from pyspark.sql import functions as F

from lodgemart.operators.referential import RestrictViolation
from lodgemart.plans import maintenance as m
from lodgemart.sources.tables import read_table
from tests.compare import assert_same
from tests.conftest import data_dir, duck

CASES = [
    ("delete_customers_orders", m.delete_customers_orders_query, m.DELETE_CUSTOMERS_ORDERS_SQL),
    ("delete_customers_addresses", m.delete_customers_addresses_query, m.DELETE_CUSTOMERS_ADDRESSES_SQL),
    ("delete_guests_bookings", m.delete_guests_bookings_query, m.DELETE_GUESTS_BOOKINGS_SQL),
    ("delete_guests_payments", m.delete_guests_payments_query, m.DELETE_GUESTS_PAYMENTS_SQL),
    ("delete_products_purchases", m.delete_products_purchases_query, m.DELETE_PRODUCTS_PURCHASES_SQL),
    ("rekey_products", m.rekey_products_query, m.REKEY_PRODUCTS_SQL),
    ("identity_state", m.identity_state_query, m.IDENTITY_STATE_SQL),
    ("renumber_bookings", m.renumber_bookings_query, m.RENUMBER_BOOKINGS_SQL),
    ("duplicate_guests", m.duplicate_guests_query, m.DUPLICATE_GUESTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, folder, name, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql, f"{name}@{folder}")


def test_delete_of_ordered_product_is_refused(spark):
    base = data_dir("sf0.001")
    orders = read_table(spark, base, "shop_orders")
    purchases = read_table(spark, base, "purchases")
    deleted = spark.createDataFrame([(1,)], "key long")  # product 1 always has orders
    result, blocking = m.delete_products_purchases(orders, purchases, deleted)
    assert blocking.count() == 1
    assert sorted(result.collect()) == sorted(purchases.collect())


def test_rekey_onto_a_used_id_is_refused(spark):
    base = data_dir("sf0.001")
    products = read_table(spark, base, "products", ["product_id"])
    key_map = spark.createDataFrame([(1, 2)], "old_id long, new_id long")
    with pytest.raises(RestrictViolation):
        m.rekey_products(products, read_table(spark, base, "shop_orders"), key_map)


def test_guest_delete_needs_the_placeholder(spark):
    base = data_dir("sf0.001")
    guests = read_table(spark, base, "guests").where(F.col("id") != -1)
    deleted = spark.createDataFrame([(5,)], "key long")
    with pytest.raises(RestrictViolation):
        m.delete_guests_bookings(guests, read_table(spark, base, "bookings"), deleted)


def test_renumbering_does_not_depend_on_partitioning(spark):
    base = data_dir("sf0.01")
    b = read_table(spark, base, "bookings", ["id"])
    one = {r.old_id: r.new_id for r in m.renumber_bookings(b.repartition(1)).collect()}
    many = {r.old_id: r.new_id for r in m.renumber_bookings(b.repartition(13)).collect()}
    assert one == many
    assert sorted(one.values()) == list(range(100, 100 + 3 * len(one), 3))


def test_duplicate_guests_on_made_up_rows(spark):
    # Made-up guests: three records of one person in different formats.
    g = spark.createDataFrame(
        [(1, "Ann", "Lee", "555-0100", None), (2, "Ann", " lee ", "(555) 0100", None),
         (3, "A.", "LEE", "5550100", None), (4, "Bob", "Lee", "555-0199", None),
         (-1, "Deleted", "Lee", "555-0100", None)],
        "id long, first_name string, last_name string, phone_number string, email_address string")
    got = sorted(tuple(r) for r in m.duplicate_guests(g).collect())
    assert got == [(2, 1, 3), (3, 1, 3)]
