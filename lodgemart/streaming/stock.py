"""Stock kept current as orders and restock purchases stream in.

Orders are deduplicated on their id in the state store (a repeat arriving in
a later batch counts once), unioned with purchases as signed deltas, and
summed per product in update mode: the state holds one running total per
product.  Each batch merges the totals it changed into the table ``totals``
and brings the table ``stock`` up to date: opening stock plus total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.schema import PURCHASES, SHOP_ORDERS
from lodgemart.session import scratch_folder
from lodgemart.sources.tables import read_table, table_path
from lodgemart.streaming.common import VersionedTable, read_stream, run_until_caught_up


def stream_stock(spark: SparkSession, products: DataFrame, orders_path: str, purchases_path: str,
                 work_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream to the end of what is available; return the stock."""
    orders = (read_stream(spark, orders_path, SHOP_ORDERS, max_files_per_trigger)
              .dropDuplicates(["order_id"])
              .select("product_id", (-F.col("product_quantity").cast("bigint")).alias("delta")))
    bought = (read_stream(spark, purchases_path, PURCHASES, max_files_per_trigger)
              .select("product_id", F.col("quantity_purchased").cast("bigint").alias("delta")))
    totals = (orders.unionByName(bought).where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.sum("delta").alias("total")))
    work = work_dir.rstrip("/")
    moved = VersionedTable(spark, f"{work}/totals", "product_id long, total long")
    stock = VersionedTable(spark, f"{work}/stock", "product_id long, quantity long")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        stock.write(current_stock(products, moved.merge(batch, "product_id", batch_id)), batch_id)

    run_until_caught_up(totals, work_dir, "stock", "update", each_batch)
    return current_stock(products, moved.read())


def current_stock(products: DataFrame, totals: DataFrame) -> DataFrame:
    joined = products.select("product_id", "quantity").join(totals, "product_id", "left")
    return joined.select("product_id", (F.col("quantity").cast("bigint")
                                        + F.coalesce(F.col("total"), F.lit(0))).alias("quantity"))


def stream_stock_query(spark: SparkSession, base: str) -> DataFrame:
    return stream_stock(spark, read_table(spark, base, "products", ["product_id", "quantity"]),
                        table_path(base, "shop_orders"), table_path(base, "purchases"),
                        scratch_folder(spark, "stream-stock"))


STREAM_STOCK_SQL = """
WITH b AS (SELECT product_id, sum(quantity_purchased) AS q FROM purchases GROUP BY product_id),
s AS (SELECT product_id, sum(product_quantity) AS q FROM (SELECT DISTINCT * FROM shop_orders)
      GROUP BY product_id)
SELECT p.product_id, CAST(p.quantity + coalesce(b.q, 0) - coalesce(s.q, 0) AS BIGINT) AS quantity
FROM products p LEFT JOIN b ON b.product_id = p.product_id LEFT JOIN s ON s.product_id = p.product_id
"""
