"""Adding rows to a shop that already holds data.

A batch brings customers, addresses, products and orders with keys of its
own.  Rows that miss a required value, or refer to a row that the batch does
not have or refuses, are set aside with their reasons.  The others get ids
after the greatest one stored, and references follow.  Every accepted order
is mirrored by a purchase, so products end at their opening stock.

A supplier's catalogue brings products under ids that are kept.

Rows meet their ids and verdicts in merge joins: both sides grow with the batch,
and the sizes of compressed files say too little about what a broadcast would hold.

Appended rows lie in ``<shop_dir>/<table>/batch=<batch_id>``, refused rows in
``<shop_dir>/<table>_quarantine/batch=<batch_id>``.  What becomes of each row
is written first; a retry reads it back and adds only what is still missing.
Batches are added one at a time.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.identity import assign_identity
from lodgemart.operators.integrity import split, violations
from lodgemart.operators.referential import update_cascade
from lodgemart.operators.relational import flag_membership
from lodgemart.schema import MONEY, PRODUCTS, PURCHASES, SPECS, TableSpec
from lodgemart.session import checkpoint_root
from lodgemart.sources.sinks import path_exists, write_once
from lodgemart.sources.tables import conform

#: The tables of a batch, parents first, with the column that names a row within the batch.
BATCH_KEYS = {"customers": "customer_id", "products": "product_id", "customer_addresses": "customer_id",
              "shop_orders": "order_id"}
#: The table that issues the ids of a column.
ISSUED_BY = {"customer_id": "customers", "product_id": "products", "order_id": "shop_orders"}


def last_id(stored: DataFrame, spec: TableSpec) -> int:
    """The greatest id issued so far; before the first one, the id a step below the seed."""
    seed, step = spec.identity
    greatest = stored.agg(F.max(spec.key)).first()[0]
    return seed - step if greatest is None else max(seed - step, greatest)


def extend_shop(batch: Mapping[str, DataFrame], stored: Mapping[str, DataFrame]) -> DataFrame:
    """What becomes of each row of ``batch``: table_name, batch_id, stored_id and violations.

    Refused rows have violations and no stored_id.  Addresses go by the id of
    their customer.  ``stored`` holds the shop's tables as they are.
    """
    checkpoint_root(batch["customers"].sparkSession)
    accepted: dict[str, DataFrame] = {}
    ids: dict[str, DataFrame] = {}
    reports = []
    for name, key in BATCH_KEYS.items():
        spec = SPECS[name]
        # Kept, as the tables that refer to this one, the ids and the report all read it.
        judged = violations(batch[name], spec, accepted, ("not_null", "foreign_key")).select(key, "violations").checkpoint()
        accepted[name] = split(judged)[0].hint("merge")
        if spec.identity:
            ids[name] = assign_identity(accepted[name].select(F.col(key).alias("batch_id")), ["batch_id"],
                                        "stored_id", *spec.identity, last=last_id(stored[name], spec)).hint("merge")
        reports.append(
            judged.select(F.col(key).alias("batch_id"), "violations")
            .join(ids[ISSUED_BY[key]], "batch_id", "left")
            .select(F.lit(name).alias("table_name"), "batch_id",
                    F.when(F.size("violations") == 0, F.col("stored_id")).alias("stored_id"), "violations"))
    return reduce(DataFrame.unionByName, reports)


def with_appended(base: DataFrame, shop_dir: str, name: str) -> DataFrame:
    """The table ``base`` with the rows appended to it under ``shop_dir``."""
    spec, path = SPECS[name], f"{shop_dir.rstrip('/')}/{name}"
    if not path_exists(base.sparkSession, path):
        return base
    return conform(base, spec).unionByName(conform(base.sparkSession.read.schema(spec.schema).parquet(path), spec))


def run_extend_shop(batch: Mapping[str, DataFrame], stored: Mapping[str, DataFrame], shop_dir: str,
                    batch_id: str | int) -> DataFrame:
    """Append ``batch`` to the shop; returns what ``extend_shop`` says of it.

    ``stored`` holds the tables the shop began with, which stay as they are;
    rows appended by earlier batches are found under ``shop_dir``.
    """
    shop = shop_dir.rstrip("/")
    tables = {name: with_appended(df, shop, name) for name, df in stored.items()}
    record = f"{shop}/loads/batch={batch_id}"
    spark = batch["customers"].sparkSession
    report = (spark.read.parquet(record) if path_exists(spark, record)
              else write_once(extend_shop(batch, tables), record))

    def ids(name: str) -> DataFrame:
        return report.where((F.col("table_name") == name) & F.col("stored_id").isNotNull()).select(
            F.col("batch_id").alias("old_id"), F.col("stored_id").alias("new_id")).hint("merge")

    added = {}
    for name, key in BATCH_KEYS.items():
        refused = report.where((F.col("table_name") == name) & (F.size("violations") > 0)).hint("merge")
        write_once(batch[name].join(refused.select(F.col("batch_id").alias(key), "violations"), key),
                   f"{shop}/{name}_quarantine/batch={batch_id}")
        rows = batch[name].join(ids(name).select(F.col("old_id").alias(key)), key, "left_semi")
        for column in ISSUED_BY.keys() & set(rows.columns):
            rows = update_cascade(rows, column, ids(ISSUED_BY[column]))
        added[name] = write_once(conform(rows, SPECS[name]), f"{shop}/{name}/batch={batch_id}")

    # Order ids are consecutive, so a purchase is numbered by its order's distance from the first.
    orders = added["shop_orders"]
    first_order = orders.agg(F.min("order_id")).first()[0] or 0
    first_purchase = last_id(tables["purchases"], PURCHASES) + PURCHASES.identity[1]
    write_once(orders.select((F.col("order_id") - first_order + first_purchase).alias("transaction_id"), "product_id",
                             F.col("product_quantity").alias("quantity_purchased")),
               f"{shop}/purchases/batch={batch_id}")
    return report


def judge_catalogue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items (product_id, product_name, unit_price) with the price as money and the rules each one breaks.

    A price that is no finite number, or too large, counts as missing.
    """
    priced = items.select("product_id", "product_name", F.col("unit_price").try_cast(MONEY).alias("unit_price"))
    reasons = F.array_compact(F.array(
        F.when(F.col("product_name").isNull(), F.lit("not_null:product_name")),
        F.when(F.col("unit_price").isNull(), F.lit("not_null:unit_price")),
        F.when(F.col("taken"), F.lit("primary_key:product_id"))))
    return (flag_membership(priced, "product_id", products, "product_id", "taken")
            .withColumn("violations", reasons).drop("taken"))


def run_import_catalogue(items: DataFrame, products: DataFrame, shop_dir: str, catalogue: str | int) -> DataFrame:
    """Add the accepted items of a catalogue to the products, with no stock; returns the judged items.

    Ids issued later follow the greatest id stored, so they pass the supplier's.
    """
    shop, spark = shop_dir.rstrip("/"), items.sparkSession
    record, batch = f"{shop}/catalogues/catalogue={catalogue}", f"batch=catalogue-{catalogue}"
    judged = (spark.read.parquet(record) if path_exists(spark, record)
              else write_once(judge_catalogue(items, with_appended(products, shop, "products")), record))
    accepted, refused = split(judged)
    write_once(conform(accepted.withColumn("quantity", F.lit(0)), PRODUCTS), f"{shop}/products/{batch}")
    write_once(refused, f"{shop}/products_quarantine/{batch}")
    return judged
