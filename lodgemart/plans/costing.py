"""What stock served each order, and what to purchase next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart import DEFAULT_AS_OF
from lodgemart.functions.columns import as_of_literal, money
from lodgemart.operators.relational import distinct_rows, lookup
from lodgemart.operators.running import running_greatest, running_totals
from lodgemart.sources.tables import read_source, read_table

ENDLESS = 2 ** 62


def order_fifo_cost(products: DataFrame, orders: DataFrame, purchases: DataFrame, purchase_dates: DataFrame) -> DataFrame:
    """Every order with the stock that served it, oldest first: opening stock, then restocks.

    A product's units stand in a row, in the order in which they came into
    stock, and its orders take them from the front.  Both are stretches of one
    line then, and an order draws on a supply where their stretches overlap.
    Each overlap begins where one of the two begins, so one pass over all
    beginnings finds them, with as many rows as there are orders and supplies.
    A best seller's rows are split over many tasks.

    Units beyond all supplies have source ``none``.  A negative opening stock
    takes the first purchased units.
    """
    products = distinct_rows(products.select("product_id", "quantity", "unit_price"))
    known = products.select("product_id")
    restocks = (purchases.where("quantity_purchased > 0").join(known, "product_id", "left_semi")
                .join(distinct_rows(purchase_dates.select("transaction_id", "purchase_date")), "transaction_id", "left")
                .select("product_id", F.lit("purchase").alias("source"), "transaction_id", "purchase_date",
                        F.col("quantity_purchased").cast("long").alias("units")))
    opening = products.where("quantity > 0").select(
        "product_id", F.lit("opening").alias("source"), F.lit(None).cast("long").alias("transaction_id"),
        F.lit(None).cast("timestamp_ntz").alias("purchase_date"), F.col("quantity").cast("long").alias("units"))
    age = [F.col("source").asc(), F.col("purchase_date").asc_nulls_first(), F.col("transaction_id").asc_nulls_first()]
    supplies = running_totals(opening.unionByName(restocks), "product_id", age, "units", "number", "until")
    supplied = supplies.groupBy("product_id").agg(F.max("until").alias("total"))
    missing = known.join(supplied, "product_id", "left").select(
        "product_id", F.coalesce("total", F.lit(0)).alias("start"), F.lit(ENDLESS).alias("until"),
        F.lit("none").alias("source"), F.lit(None).cast("long").alias("transaction_id"))
    supplies = supplies.select("product_id", (F.col("until") - F.col("units")).alias("start"), "until",
                               "source", "transaction_id").unionByName(missing)

    wanted = distinct_rows(orders.where("product_quantity > 0").select(
        "order_id", "product_id", "order_date", F.col("product_quantity").cast("long").alias("units")))
    wanted = running_totals(wanted.join(known, "product_id", "left_semi"), "product_id",
                            [F.col("order_date").asc_nulls_first(), F.col("order_id").asc()], "units", "number", "until")
    used_up = F.greatest(-F.col("quantity").cast("long"), F.lit(0))
    wanted = (lookup(wanted, products, "product_id", "product_id", ["quantity"])
              .select("product_id", (F.col("until") - F.col("units") + used_up).alias("start"),
                      (F.col("until") + used_up).alias("until"), "order_id"))

    begins = (supplies.select("product_id", "start", F.lit(0).alias("side"),
                              F.struct("start", "until", "source", "transaction_id").alias("supply"))
              .unionByName(wanted.select("product_id", "start", F.lit(1).alias("side"),
                                         F.struct("start", "until", "order_id").alias("order")), allowMissingColumns=True))
    met = running_greatest(begins, "product_id", [F.col("start").asc(), F.col("side").asc()],
                           {"from_supply": F.col("supply"), "for_order": F.col("order")})
    units = F.least("from_supply.until", "for_order.until") - F.col("start")
    drawn = met.where("for_order IS NOT NULL").withColumn("quantity", units).where("quantity > 0").select(
        F.col("for_order.order_id").alias("order_id"), "product_id", F.col("from_supply.source").alias("source"),
        F.col("from_supply.transaction_id").alias("transaction_id"), "quantity")
    priced = lookup(drawn, products, "product_id", "product_id", ["unit_price"])
    return priced.withColumn("cost", money(F.col("unit_price") * F.col("quantity"))).drop("unit_price")


def _stock_tables(spark: SparkSession, base: str) -> list[DataFrame]:
    return [*[read_table(spark, base, name) for name in ("products", "shop_orders", "purchases")],
            read_source(spark, base, "purchase_dates")]


def order_fifo_cost_query(spark: SparkSession, base: str) -> DataFrame:
    return order_fifo_cost(*_stock_tables(spark, base))


# The same by comparing every supply of a product with every order.
ORDER_FIFO_COST_SQL = """
WITH moves AS (
  SELECT product_id, 'opening' AS source, NULL AS transaction_id, NULL AS day, quantity AS units
  FROM (SELECT DISTINCT product_id, quantity FROM products) WHERE quantity > 0
  UNION ALL
  SELECT product_id, 'purchase', transaction_id, purchase_date, quantity_purchased
  FROM purchases LEFT JOIN (SELECT DISTINCT * FROM purchase_dates) USING (transaction_id)
  WHERE quantity_purchased > 0),
supply AS (
  SELECT *, sum(units) OVER (PARTITION BY product_id ORDER BY source, day NULLS FIRST, transaction_id
                             ROWS UNBOUNDED PRECEDING) AS until
  FROM moves),
whole AS (
  SELECT product_id, source, transaction_id, until - units AS start, until FROM supply
  UNION ALL
  SELECT p.product_id, 'none', NULL, coalesce(max(until), 0), 4611686018427387904
  FROM products p LEFT JOIN supply USING (product_id) GROUP BY p.product_id),
wanted AS (
  SELECT o.*, greatest(-p.quantity, 0) + sum(units) OVER (
           PARTITION BY o.product_id ORDER BY order_date NULLS FIRST, order_id ROWS UNBOUNDED PRECEDING) AS until,
         p.unit_price
  FROM (SELECT DISTINCT order_id, product_id, order_date, product_quantity AS units FROM shop_orders
        WHERE product_quantity > 0) o
  JOIN (SELECT DISTINCT product_id, quantity, unit_price FROM products) p USING (product_id))
SELECT order_id, w.product_id, source, transaction_id,
       CAST(least(w.until, s.until) - greatest(w.until - units, start) AS BIGINT) AS quantity,
       CAST(unit_price * (least(w.until, s.until) - greatest(w.until - units, start)) AS DECIMAL(19,4)) AS cost
FROM wanted w JOIN whole s ON w.product_id = s.product_id AND start < w.until AND w.until - units < s.until
"""


def reorder_plan(products: DataFrame, orders: DataFrame, purchases: DataFrame, purchase_dates: DataFrame,
                 as_of=DEFAULT_AS_OF, past_days: int = 90, cover_days: int = 28) -> DataFrame:
    """How many units of each product to purchase so that stock lasts ``cover_days`` at the pace of the last
    ``past_days``; movements after ``as_of`` don't count, undated ones do."""
    now = as_of_literal(as_of)
    since = F.timestamp_add("DAY", F.lit(-past_days), now)
    dated = distinct_rows(purchase_dates.select("transaction_id", "purchase_date"))
    bought = (purchases.join(dated, "transaction_id", "left").where(F.col("purchase_date").isNull() | (F.col("purchase_date") <= now))
              .select("product_id", F.col("quantity_purchased").cast("long").alias("change"), F.lit(0).cast("long").alias("recent")))
    units = F.col("product_quantity").cast("long")
    sold = (distinct_rows(orders.select("order_id", "product_id", "product_quantity", "order_date"))
            .where(F.col("order_date").isNull() | (F.col("order_date") <= now))
            .select("product_id", (-units).alias("change"), F.when(F.col("order_date") > since, units).otherwise(0).alias("recent")))
    moved = bought.unionByName(sold).groupBy("product_id").agg(F.sum("change").alias("change"), F.sum("recent").alias("recent"))
    stock = F.col("quantity").cast("long") + F.coalesce("change", F.lit(0))
    # Rounded up in whole numbers.
    needed = F.expr(f"-((-recent_units * {int(cover_days)} - pmod(-recent_units * {int(cover_days)}, {int(past_days)})) div {int(past_days)})")
    return (distinct_rows(products.select("product_id", "quantity", "unit_price")).join(moved, "product_id", "left")
            .select("product_id", stock.alias("stock"), F.coalesce("recent", F.lit(0)).alias("recent_units"), "unit_price")
            .withColumn("to_purchase", F.greatest(needed - F.col("stock"), F.lit(0)))
            .select("product_id", "stock", "recent_units", "to_purchase",
                    money(F.col("unit_price") * F.col("to_purchase")).alias("cost")))


def reorder_plan_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, past_days: int = 90,
                       cover_days: int = 28) -> DataFrame:
    return reorder_plan(*_stock_tables(spark, base), as_of, past_days, cover_days)


REORDER_PLAN_SQL = """
WITH moved AS (
  SELECT product_id, quantity_purchased AS change, 0 AS recent
  FROM purchases LEFT JOIN purchase_dates USING (transaction_id)
  WHERE purchase_date IS NULL OR purchase_date <= TIMESTAMP '2025-11-20 10:30:00'
  UNION ALL
  SELECT product_id, -product_quantity,
         CASE WHEN order_date > TIMESTAMP '2025-08-22 10:30:00' THEN product_quantity ELSE 0 END
  FROM (SELECT DISTINCT order_id, product_id, product_quantity, order_date FROM shop_orders)
  WHERE order_date IS NULL OR order_date <= TIMESTAMP '2025-11-20 10:30:00'),
now AS (
  SELECT p.product_id, p.unit_price, p.quantity + coalesce(sum(change), 0) AS stock, coalesce(sum(recent), 0) AS recent
  FROM (SELECT DISTINCT product_id, unit_price, quantity FROM products) p LEFT JOIN moved USING (product_id)
  GROUP BY p.product_id, p.unit_price, p.quantity),
plan AS (SELECT *, greatest(CAST(ceil(CAST(recent * 28 AS DECIMAL(18,6)) / 90) AS BIGINT) - stock, 0) AS missing FROM now)
SELECT product_id, CAST(stock AS BIGINT) AS stock, CAST(recent AS BIGINT) AS recent_units,
       CAST(missing AS BIGINT) AS to_purchase, CAST(unit_price * missing AS DECIMAL(19,4)) AS cost FROM plan
"""
