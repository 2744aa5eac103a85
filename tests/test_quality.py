import pytest

from lodgemart.plans import quality
from tests.compare import assert_same
from tests.conftest import data_dir, duck

CASES = [
    ("missing_required_values", quality.missing_required_values_query, quality.MISSING_REQUIRED_VALUES_SQL),
    ("duplicate_keys", quality.duplicate_keys_query, quality.DUPLICATE_KEYS_SQL),
    ("domain_violations", quality.domain_violations_query, quality.DOMAIN_VIOLATIONS_SQL),
    ("nonpositive_amounts", quality.nonpositive_amounts_query, quality.NONPOSITIVE_AMOUNTS_SQL),
    ("date_order_violations", quality.date_order_violations_query, quality.DATE_ORDER_VIOLATIONS_SQL),
    ("orphan_references", quality.orphan_references_query, quality.ORPHAN_REFERENCES_SQL),
    ("length_violations", quality.length_violations_query, quality.LENGTH_VIOLATIONS_SQL),
    ("range_violations", quality.range_violations_query, quality.RANGE_VIOLATIONS_SQL),
    ("load_bookings", quality.load_bookings_query, quality.LOAD_BOOKINGS_SQL),
    ("load_orders", quality.load_orders_query, quality.LOAD_ORDERS_SQL),
    ("load_payments", quality.load_payments_query, quality.LOAD_PAYMENTS_SQL),
    ("restrict_deletes", quality.restrict_deletes_query, quality.RESTRICT_DELETES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_oracle(spark, folder, name, query, sql):
    base = data_dir(folder)
    assert_same(query(spark, base), duck(base), sql, f"{name}@{folder}")


def test_validate_all_tables_lists_every_bad_row(spark):
    base = data_dir("odd")
    out = quality.validate_all_tables_query(spark, base)
    per_table = {r["table_name"]: r["n"] for r in out.groupBy("table_name").count()
                 .withColumnRenamed("count", "n").collect()}
    # The odd tables carry bad rows in every table that has rules to break.
    for name in ("room_structures", "rooms", "guests", "bookings", "booking_payments",
                 "customers", "shop_orders"):
        assert per_table.get(name, 0) > 0, name
    con = duck(base)
    want = con.execute(quality.DATE_ORDER_VIOLATIONS_SQL.split("UNION ALL")[0]).fetchall()
    got = out.where("table_name = 'bookings' AND array_contains(violations, 'check:entry_before_exit')")
    assert got.count() == len(want)


def test_numbers_outside_their_declared_type_are_reported(spark):
    tables = {spec.name: spark.createDataFrame([], spec.schema) for spec in quality.ALL_TABLES}
    structure = (1, "Mega", None, 300, 255, 2, 1, "King", -1, None, 1, 1, 1)
    tables["room_structures"] = spark.createDataFrame([structure, structure], quality.ROOM_STRUCTURES.schema)
    tables["products"] = spark.createDataFrame([(7, "Lamp", None, 32768)], quality.SPECS["products"].schema)
    assert sorted(tuple(r) for r in quality.range_violations(tables).collect()) == [
        ("products", 7, "quantity", 32768, -32768, 32767),
        ("room_structures", 1, "length", 300, 0, 255),
        ("room_structures", 1, "number_of_fans", -1, 0, 255)]
    tagged = quality.violations(tables["products"], quality.SPECS["products"], kinds=["range"])
    assert tagged.first()["violations"] == ["range:quantity"]
