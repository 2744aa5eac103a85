"""Inserts with defaults, identities and validation, on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgemart.operators.integrity import ValidationError
from lodgemart.operators.loading import apply_defaults, copy_table, identity_insert, insert_select
from lodgemart.operators.relational import delete_where, update_where
from lodgemart.schema import BOOKINGS, SHOP_ORDERS
from lodgemart.sources.tables import read_table

AS_OF = "2024-03-10 10:30:00"


def test_three_bookings_into_an_empty_table_get_100_103_106(spark):
    rows = spark.createDataFrame([(1, 7, dt.datetime(2024, 3, 1, 14), dt.datetime(2024, 3, 2, 11))] * 3,
                                 "room_id long, client_id long, entry_date timestamp_ntz, exit_date timestamp_ntz")
    rows = rows.withColumn("n", F.monotonically_increasing_id())
    ok, bad = insert_select(rows, BOOKINGS, ["room_id", "client_id", "entry_date", "exit_date", "n"],
                            order_by=["n"], as_of=AS_OF, on_error="quarantine")
    got = ok.collect()
    assert sorted(r.id for r in got) == [100, 103, 106]
    assert {str(r.booking_placement_date) for r in got} == {"2024-03-10 10:30:00"}
    assert bad.count() == 0


def test_omitted_payment_means_defaults_but_explicit_null_stays(spark):
    omitted = spark.createDataFrame([(1, 2, 3, 1)], "order_id long, customer_id long, product_id long, "
                                    "product_quantity int")
    explicit = omitted.withColumn("payment_means", F.lit(None).cast("string"))
    assert apply_defaults(omitted, SHOP_ORDERS, AS_OF).first().payment_means == "Transfer"
    assert apply_defaults(explicit, SHOP_ORDERS, AS_OF).first().payment_means is None
    assert str(apply_defaults(omitted, SHOP_ORDERS, AS_OF).first().order_date) == "2024-03-10 10:30:00"


def test_insert_fails_on_a_bad_row(spark):
    rows = spark.createDataFrame([(1, 2, 0, None)], "customer_id long, product_id long, "
                                 "product_quantity int, payment_means string")
    rows = rows.withColumn("delivery_date", F.lit("2024-03-01 00:00:00").cast("timestamp_ntz"))
    with pytest.raises(ValidationError):
        insert_select(rows, SHOP_ORDERS,
                      ["customer_id", "product_id", "product_quantity", "payment_means", "delivery_date"],
                      order_by=["customer_id"], last_id=500, as_of=AS_OF)


def test_identity_insert_advances_the_sequence(spark):
    existing = spark.createDataFrame([(100,), (101,)], "order_id long")
    rows = spark.createDataFrame([(500,), (300,)], "order_id long")
    _, last = identity_insert(rows, SHOP_ORDERS, existing)
    assert last == 500
    with pytest.raises(ValidationError):
        identity_insert(spark.createDataFrame([(101,)], "order_id long"), SHOP_ORDERS, existing)


def test_update_sees_old_values_and_delete_keeps_unknown(spark):
    df = spark.createDataFrame([(1, 10, 20), (2, None, 5)], "k long, a int, b int")
    swapped = update_where(df, F.col("a") > 0, {"a": F.col("b"), "b": F.col("a")})
    assert sorted(tuple(r) for r in swapped.collect()) == [(1, 20, 10), (2, None, 5)]
    assert [r.k for r in delete_where(df, F.col("a") > 5).collect()] == [2]
    assert delete_where(df).count() == 0


def test_copy_table_between_folders(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    spark.range(5).write.parquet(src)
    assert copy_table(spark, src, f"{scratch_dir}/dst").count() == 5


def test_positional_insert_numbers_after_last_id(spark):
    from lodgemart.schema import PURCHASES

    # Made-up restock rows in table order without the identity column.
    rows = spark.createDataFrame([(7, 3), (None, 2), (5, 1)], "a long, b int")
    ok, bad = insert_select(rows, PURCHASES, order_by=["product_id", "quantity_purchased"],
                            last_id=120, on_error="quarantine")
    got = sorted((r.transaction_id, r.product_id, r.quantity_purchased) for r in ok.collect())
    assert got == [(121, None, 2), (122, 5, 1), (123, 7, 3)]
    assert bad.count() == 0


def test_reading_a_table_without_a_declared_column_fails(spark, scratch_dir):
    spark.createDataFrame([(1, 2)], "id long, structure long").write.parquet(f"{scratch_dir}/rooms.parquet")
    assert read_table(spark, scratch_dir, "rooms", ["id"]).count() == 1
    with pytest.raises(ValueError, match="structure_id"):
        read_table(spark, scratch_dir, "rooms", ["id", "structure_id"])
