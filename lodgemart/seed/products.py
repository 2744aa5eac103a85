"""Seeding products by pairing names with price groups by position.

``names(name_key, name)`` lists product names; ``sale_lines(product_key,
unit_price)`` holds one row per sale line with its unit price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.columns import money
from lodgemart.operators.identity import assign_identity

PRODUCT_COLUMNS = ["product_id", "product_name", "unit_price", "quantity"]
OPENING_STOCK_SEED = 100


def price_point_counts(sale_lines: DataFrame) -> DataFrame:
    """Sale lines per (product, unit price); a NULL price is its own group."""
    return (sale_lines.groupBy("product_key", money(F.col("unit_price")).alias("unit_price"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def zip_by_position(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair the i-th rows of two numbered tables (both carry ``__pos``); the
    shorter side sets the count.  Neither side is broadcast, as both grow alike."""
    return left.join(right.hint("merge"), "__pos", "inner")


def load_products(names: DataFrame, sale_lines: DataFrame, n: int | None = None) -> DataFrame:
    """Name i pairs with price group i (groups ordered by product key, then
    price with NULL last); opening stock is 100, 101, ... by position."""
    numbered_names = assign_identity(names.select("name_key", "name"), ["name_key"], "__pos")
    groups = sale_lines.select("product_key", money(F.col("unit_price")).alias("unit_price")).distinct()
    numbered_groups = assign_identity(
        groups, [F.col("product_key").asc(), F.col("unit_price").asc_nulls_last()], "__pos")
    pairs = zip_by_position(numbered_names.select("__pos", "name"),
                            numbered_groups.select("__pos", "unit_price"))
    if n is not None:
        pairs = pairs.where(F.col("__pos") <= n)
    return pairs.select(F.col("__pos").cast("bigint").alias("product_id"),
                        F.col("name").alias("product_name"), "unit_price",
                        (F.col("__pos") + OPENING_STOCK_SEED - 1).cast("int").alias("quantity"))
