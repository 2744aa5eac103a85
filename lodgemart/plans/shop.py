"""Shop views, stock upkeep and sales reports.

Order costs, purchase costs and statuses are derived on read from today's
unit prices and an explicit ``as_of``.  Stock is opening stock plus every
restock minus every ordered quantity, with no floor at zero; the order and
purchase triggers of the shop become ``apply_deltas`` over whole batches.

Orders are stored with exact repeats (the same order twice), so every order
job first keeps one copy of each distinct row.  Aggregates run before joins
to products: one row per product (or per product and month) crosses the
join, and map-side partial aggregation absorbs the best-selling product.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart import DEFAULT_AS_OF
from lodgemart.functions.columns import (
    as_of_literal, money, month_start, norm_label, year_boundaries,
)
from lodgemart.functions.status import order_status
from lodgemart.operators.relational import apply_deltas, distinct_rows, lookup, top_k
from lodgemart.schema import MONEY
from lodgemart.sources.sinks import path_exists, write_once, write_snapshot
from lodgemart.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "product_quantity", "payment_means",
                 "order_date", "delivery_date"]


# --------------------------------------------------------------------------
# Orders view
# --------------------------------------------------------------------------

def order_report(orders: DataFrame, products: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every distinct order with today's unit price, its cost and status."""
    t = as_of_literal(as_of)
    priced = lookup(distinct_rows(orders.select(*ORDER_COLUMNS)), products,
                    "product_id", "product_id", ["unit_price"])
    return priced.select(
        *ORDER_COLUMNS, money(F.col("unit_price")).alias("unit_price"),
        money(F.col("unit_price") * F.col("product_quantity")).alias("order_cost"),
        order_status(F.col("delivery_date"), t).alias("order_status"))


def order_report_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return order_report(read_table(spark, base, "shop_orders"),
                        read_table(spark, base, "products", ["product_id", "unit_price"]), as_of)


_ORDER_STATUS_SQL = """
  CASE WHEN TIMESTAMP '2025-11-20 10:30:00' < delivery_date THEN 'Pending'
       WHEN CAST(delivery_date AS DATE) = DATE '2025-11-20' THEN 'In-Transit'
       ELSE 'Delivered' END"""

ORDER_REPORT_SQL = """
SELECT o.*, CAST(p.unit_price AS DECIMAL(19,4)) AS unit_price,
       CAST(p.unit_price * o.product_quantity AS DECIMAL(19,4)) AS order_cost,""" + _ORDER_STATUS_SQL + """ AS order_status
FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN products p ON p.product_id = o.product_id
"""


def order_status_counts(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct orders per delivery status at ``as_of``."""
    t = as_of_literal(as_of)
    return (distinct_rows(orders.select("order_id", "delivery_date"))
            .select(order_status(F.col("delivery_date"), t).alias("order_status"))
            .groupBy("order_status").agg(F.count(F.lit(1)).alias("orders")))


def order_status_counts_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return order_status_counts(read_table(spark, base, "shop_orders"), as_of)


ORDER_STATUS_COUNTS_SQL = """
SELECT""" + _ORDER_STATUS_SQL + """ AS order_status, count(*) AS orders
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1
"""


def snapshot_orders(orders: DataFrame, products: DataFrame, path: str | None = None,
                    as_of=DEFAULT_AS_OF) -> DataFrame:
    """Freeze the orders view at ``as_of``.

    With ``path`` the view is written there as a plain table and returned
    read back, so its costs and statuses no longer follow later price
    changes; without it, the view itself is returned.
    """
    view = order_report(orders, products, as_of)
    return write_snapshot(view, path) if path else view


def snapshot_orders_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return snapshot_orders(read_table(spark, base, "shop_orders"),
                           read_table(spark, base, "products", ["product_id", "unit_price"]),
                           None, as_of)


SNAPSHOT_ORDERS_SQL = ORDER_REPORT_SQL


def reprice_orders(orders: DataFrame, products: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Old and new cost of every distinct order of a repriced product.

    ``new_prices`` holds ``(product_id, unit_price)`` with unique ids; ids
    unknown to ``products`` are ignored.
    """
    changes = (new_prices.select("product_id", F.col("unit_price").cast(MONEY).alias("new_price"))
               .join(products.select("product_id", F.col("unit_price").alias("old_price")),
                     "product_id", "inner"))
    o = distinct_rows(orders.select("order_id", "product_id", "product_quantity"))
    return (o.join(changes, "product_id", "inner")
            .select("order_id", "product_id",
                    money(F.col("old_price") * F.col("product_quantity")).alias("old_cost"),
                    money(F.col("new_price") * F.col("product_quantity")).alias("new_cost")))


def uniform_reprice(products: DataFrame, factor: Decimal | str = "1.05") -> DataFrame:
    """New prices for every product: today's price times ``factor``,
    rounded to the money scale."""
    return products.select("product_id", money(F.round(
        F.col("unit_price") * F.lit(Decimal(str(factor))), 4)).alias("unit_price"))


def apply_new_prices(products: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Products with the new unit prices applied (others unchanged)."""
    np_ = new_prices.select(F.col("product_id").alias("__pid"),
                            F.col("unit_price").cast(MONEY).alias("__new"))
    joined = products.join(np_, products["product_id"] == np_["__pid"], "left")
    return joined.select(*[F.coalesce(F.col("__new"), F.col("unit_price")).alias("unit_price")
                           if c == "unit_price" else F.col(c) for c in products.columns])


def reprice_orders_query(spark: SparkSession, base: str, factor: str = "1.05") -> DataFrame:
    products = read_table(spark, base, "products", ["product_id", "unit_price"])
    return reprice_orders(read_table(spark, base, "shop_orders"), products,
                          uniform_reprice(products, factor))


REPRICE_ORDERS_SQL = """
SELECT o.order_id, o.product_id,
       CAST(p.unit_price * o.product_quantity AS DECIMAL(19,4)) AS old_cost,
       CAST(CAST(round(p.unit_price * 1.05, 4) AS DECIMAL(19,4)) * o.product_quantity AS DECIMAL(19,4))
         AS new_cost
FROM (SELECT DISTINCT * FROM shop_orders) o JOIN products p ON p.product_id = o.product_id
"""


def run_reprice(products: DataFrame, new_prices: DataFrame, products_out: str) -> DataFrame:
    """Write products with the new prices as a new snapshot.  Earlier
    snapshots (``snapshot_orders`` with a path) keep their frozen costs."""
    return write_snapshot(apply_new_prices(products, new_prices), products_out)


# --------------------------------------------------------------------------
# Purchases and customers
# --------------------------------------------------------------------------

def purchase_costs(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Every purchase with today's cost price and total cost."""
    priced = lookup(purchases, products, "product_id", "product_id", ["unit_price"])
    return priced.select("transaction_id", "product_id", "quantity_purchased",
                         money(F.col("unit_price")).alias("cost_price"),
                         money(F.col("unit_price") * F.col("quantity_purchased")).alias("total_cost"))


def purchase_costs_query(spark: SparkSession, base: str) -> DataFrame:
    return purchase_costs(read_table(spark, base, "purchases"),
                          read_table(spark, base, "products", ["product_id", "unit_price"]))


PURCHASE_COSTS_SQL = """
SELECT u.transaction_id, u.product_id, u.quantity_purchased,
       CAST(p.unit_price AS DECIMAL(19,4)) AS cost_price,
       CAST(p.unit_price * u.quantity_purchased AS DECIMAL(19,4)) AS total_cost
FROM purchases u LEFT JOIN products p ON p.product_id = u.product_id
"""


def customer_age(customers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Age as year boundaries crossed since birth, birthdays ignored."""
    t = as_of_literal(as_of)
    return customers.select("customer_id", "date_of_birth",
                            year_boundaries(F.col("date_of_birth"), t).cast("int").alias("current_age"))


def customer_age_query(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customer_age(read_table(spark, base, "customers", ["customer_id", "date_of_birth"]), as_of)


CUSTOMER_AGE_SQL = """
SELECT customer_id, date_of_birth, CAST(2025 - year(date_of_birth) AS INTEGER) AS current_age
FROM customers
"""


# --------------------------------------------------------------------------
# Stock
# --------------------------------------------------------------------------

def order_deltas(orders: DataFrame) -> DataFrame:
    """``(product_id, delta)``: minus the ordered quantity of each distinct order."""
    return (distinct_rows(orders.select("order_id", "product_id", "product_quantity"))
            .select("product_id", (-F.col("product_quantity").cast("bigint")).alias("delta")))


def purchase_deltas(purchases: DataFrame) -> DataFrame:
    """``(product_id, delta)``: plus the purchased quantity of each purchase."""
    return purchases.select("product_id", F.col("quantity_purchased").cast("bigint").alias("delta"))


def restock_products(products: DataFrame, purchases: DataFrame) -> DataFrame:
    """Stock after a batch of restock purchases, every row of it applied."""
    return apply_deltas(products.select("product_id", "quantity"), "product_id", "quantity",
                        purchase_deltas(purchases))


def restock_products_query(spark: SparkSession, base: str) -> DataFrame:
    return restock_products(read_table(spark, base, "products", ["product_id", "quantity"]),
                            read_table(spark, base, "purchases"))


RESTOCK_PRODUCTS_SQL = """
SELECT p.product_id, CAST(p.quantity + coalesce(s.q, 0) AS BIGINT) AS quantity
FROM products p LEFT JOIN (SELECT product_id, sum(quantity_purchased) AS q FROM purchases
                           GROUP BY product_id) s ON s.product_id = p.product_id
"""


def deduct_ordered_stock(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Stock after a batch of new orders, with no floor at zero."""
    return apply_deltas(products.select("product_id", "quantity"), "product_id", "quantity",
                        order_deltas(orders))


def deduct_ordered_stock_query(spark: SparkSession, base: str) -> DataFrame:
    return deduct_ordered_stock(read_table(spark, base, "products", ["product_id", "quantity"]),
                                read_table(spark, base, "shop_orders"))


DEDUCT_ORDERED_STOCK_SQL = """
SELECT p.product_id, CAST(p.quantity - coalesce(s.q, 0) AS BIGINT) AS quantity
FROM products p LEFT JOIN (SELECT product_id, sum(product_quantity) AS q
                           FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY product_id) s
  ON s.product_id = p.product_id
"""


def run_stock_batch(products: DataFrame, deltas: DataFrame, batch_id: str, applied_log: str,
                    products_out: str) -> DataFrame:
    """Apply one batch of stock deltas exactly once.

    ``applied_log`` records applied batch ids (one folder per batch).  A
    batch already recorded there is not applied again; otherwise the new
    stock is written to ``products_out`` (a new location) and the batch id
    recorded.
    """
    spark = products.sparkSession
    marker = f"{applied_log.rstrip('/')}/batch={batch_id}"
    if path_exists(spark, marker):
        return spark.read.parquet(spark.read.parquet(marker).first()["products_path"])
    out = write_once(apply_deltas(products, "product_id", "quantity", deltas), products_out)
    write_once(spark.range(1).select(F.lit(str(batch_id)).alias("batch_id"),
                                     F.lit(products_out).alias("products_path"),
                                     F.localtimestamp().alias("applied_at")), marker)
    return out


def stock_on_hand(products: DataFrame, orders: DataFrame, purchases: DataFrame) -> DataFrame:
    """Opening stock, purchased, ordered and current stock per product."""
    bought = (purchases.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.sum("quantity_purchased").cast("bigint").alias("purchased")))
    sold = (distinct_rows(orders.select("order_id", "product_id", "product_quantity"))
            .where(F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.sum("product_quantity").cast("bigint").alias("ordered")))
    joined = (products.select("product_id", F.col("quantity").alias("opening_quantity"))
              .join(bought, "product_id", "left").join(sold, "product_id", "left"))
    purchased = F.coalesce(F.col("purchased"), F.lit(0)).cast("bigint")
    ordered = F.coalesce(F.col("ordered"), F.lit(0)).cast("bigint")
    return joined.select("product_id", F.col("opening_quantity").cast("int").alias("opening_quantity"),
                         purchased.alias("purchased"), ordered.alias("ordered"),
                         (F.col("opening_quantity").cast("bigint") + purchased - ordered).alias("quantity"))


def stock_on_hand_query(spark: SparkSession, base: str) -> DataFrame:
    return stock_on_hand(read_table(spark, base, "products", ["product_id", "quantity"]),
                         read_table(spark, base, "shop_orders"),
                         read_table(spark, base, "purchases"))


STOCK_ON_HAND_SQL = """
WITH b AS (SELECT product_id, sum(quantity_purchased) AS q FROM purchases GROUP BY product_id),
s AS (SELECT product_id, sum(product_quantity) AS q FROM (SELECT DISTINCT * FROM shop_orders)
      GROUP BY product_id)
SELECT p.product_id, CAST(p.quantity AS INTEGER) AS opening_quantity,
       CAST(coalesce(b.q, 0) AS BIGINT) AS purchased, CAST(coalesce(s.q, 0) AS BIGINT) AS ordered,
       CAST(p.quantity + coalesce(b.q, 0) - coalesce(s.q, 0) AS BIGINT) AS quantity
FROM products p LEFT JOIN b ON b.product_id = p.product_id LEFT JOIN s ON s.product_id = p.product_id
"""


def negative_stock_products(products: DataFrame, orders: DataFrame, purchases: DataFrame) -> DataFrame:
    """Products whose current stock is below zero."""
    return (stock_on_hand(products, orders, purchases).where(F.col("quantity") < 0)
            .select("product_id", "quantity"))


def negative_stock_products_query(spark: SparkSession, base: str) -> DataFrame:
    return negative_stock_products(read_table(spark, base, "products", ["product_id", "quantity"]),
                                   read_table(spark, base, "shop_orders"),
                                   read_table(spark, base, "purchases"))


NEGATIVE_STOCK_PRODUCTS_SQL = ("SELECT product_id, quantity FROM (" + STOCK_ON_HAND_SQL
                               + ") WHERE quantity < 0")


# --------------------------------------------------------------------------
# Sales reports
# --------------------------------------------------------------------------

def product_sales_monthly(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue at today's prices per product and month.

    Orders are summed per (product, month) first; the price join then sees
    one row per group, and revenue is price x units.
    """
    o = distinct_rows(orders.where(F.col("order_date").isNotNull())
                      .select("order_id", "product_id", "product_quantity", "order_date"))
    per = (o.groupBy("product_id", month_start(F.col("order_date")).alias("month"))
           .agg(F.count(F.lit(1)).alias("orders"),
                F.sum("product_quantity").cast("bigint").alias("units")))
    priced = lookup(per, products, "product_id", "product_id", ["unit_price"])
    return priced.select("product_id", "month", "orders", "units",
                         money(F.col("unit_price") * F.col("units")).alias("revenue"))


def product_sales_monthly_query(spark: SparkSession, base: str) -> DataFrame:
    return product_sales_monthly(read_table(spark, base, "shop_orders"),
                                 read_table(spark, base, "products", ["product_id", "unit_price"]))


PRODUCT_SALES_MONTHLY_SQL = """
SELECT o.product_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS orders,
       CAST(sum(o.product_quantity) AS BIGINT) AS units,
       CAST(sum(p.unit_price * o.product_quantity) AS DECIMAL(19,4)) AS revenue
FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN products p ON p.product_id = o.product_id
WHERE o.order_date IS NOT NULL GROUP BY 1, 2
"""


def customer_order_summary(customers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer: orders, units, spend at today's prices, first and last
    order dates.  Orders are pre-aggregated per (customer, product) so the
    price join and the final per-customer sum see compact rows."""
    o = distinct_rows(orders.select("order_id", "customer_id", "product_id", "product_quantity", "order_date"))
    per_cp = (o.groupBy("customer_id", "product_id")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("product_quantity").alias("q"),
                   F.min("order_date").alias("first"), F.max("order_date").alias("last")))
    priced = lookup(per_cp, products, "product_id", "product_id", ["unit_price"])
    per_c = (priced.groupBy("customer_id")
             .agg(F.sum("n").alias("orders"), F.sum("q").alias("units"),
                  F.sum(F.col("unit_price") * F.col("q")).alias("spend"),
                  F.min("first").alias("first_order"), F.max("last").alias("last_order")))
    joined = customers.select("customer_id").join(per_c, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        money(F.coalesce(F.col("spend"), F.lit(0))).alias("spend"),
        "first_order", "last_order")


def customer_order_summary_query(spark: SparkSession, base: str) -> DataFrame:
    return customer_order_summary(read_table(spark, base, "customers", ["customer_id"]),
                                  read_table(spark, base, "shop_orders"),
                                  read_table(spark, base, "products", ["product_id", "unit_price"]))


CUSTOMER_ORDER_SUMMARY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
agg AS (SELECT o.customer_id, count(*) AS orders, sum(o.product_quantity) AS units,
               sum(p.unit_price * o.product_quantity) AS spend,
               min(o.order_date) AS first_order, max(o.order_date) AS last_order
        FROM o LEFT JOIN products p ON p.product_id = o.product_id GROUP BY o.customer_id)
SELECT c.customer_id, CAST(coalesce(a.orders, 0) AS BIGINT) AS orders,
       CAST(coalesce(a.units, 0) AS BIGINT) AS units,
       CAST(coalesce(a.spend, 0) AS DECIMAL(19,4)) AS spend, a.first_order, a.last_order
FROM customers c LEFT JOIN agg a ON a.customer_id = c.customer_id
"""


def top_products(products: DataFrame, orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest order revenue at today's prices
    (ties to the smaller id); a top-k, not a full sort."""
    per = (distinct_rows(orders.select("order_id", "product_id", "product_quantity")).where(F.col("product_id").isNotNull())
           .groupBy("product_id").agg(F.sum("product_quantity").cast("bigint").alias("units")))
    joined = products.select("product_id", "unit_price").join(per, "product_id", "left")
    units = F.coalesce(F.col("units"), F.lit(0)).cast("bigint")
    scored = joined.select("product_id", money(F.col("unit_price") * units).alias("revenue"),
                           units.alias("units"))
    best = top_k(scored, k, [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()])
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc_nulls_last(),
                                              F.col("product_id").asc()))
    return best.select(rank.cast("int").alias("rank"), "product_id", "revenue", "units")


def top_products_query(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return top_products(read_table(spark, base, "products", ["product_id", "unit_price"]),
                        read_table(spark, base, "shop_orders"), k)


TOP_PRODUCTS_SQL = """
WITH u AS (SELECT product_id, sum(product_quantity) AS units FROM (SELECT DISTINCT * FROM shop_orders)
           GROUP BY product_id),
s AS (SELECT p.product_id, CAST(p.unit_price * coalesce(u.units, 0) AS DECIMAL(19,4)) AS revenue,
             CAST(coalesce(u.units, 0) AS BIGINT) AS units
      FROM products p LEFT JOIN u ON u.product_id = p.product_id)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
       product_id, revenue, units
FROM s QUALIFY rank <= 10
"""



def payment_means_mix(orders: DataFrame) -> DataFrame:
    """Share of distinct orders per payment means, per order month.

    Payment means are grouped without surrounding blanks, in lower case (so
    ' Transfer' and 'transfer' are one); orders without one form their own
    NULL group.  ``share`` is the group's orders over the month's orders.
    """
    o = distinct_rows(orders.where(F.col("order_date").isNotNull()).select("order_id", "payment_means", "order_date"))
    per = (o.groupBy(month_start(F.col("order_date")).alias("month"),
                     norm_label(F.col("payment_means")).alias("payment_means"))
           .agg(F.count(F.lit(1)).alias("orders")))
    # The window sees one row per (month, payment means): a handful per month.
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return per.select("month", "payment_means", "orders",
                      (F.col("orders") / month_total).cast("double").alias("share"))


def payment_means_mix_query(spark: SparkSession, base: str) -> DataFrame:
    return payment_means_mix(read_table(spark, base, "shop_orders"))


PAYMENT_MEANS_MIX_SQL = """
WITH p AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
                  lower(trim(payment_means)) AS payment_means, count(*) AS orders
           FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_date IS NOT NULL GROUP BY 1, 2)
SELECT month, payment_means, orders, CAST(orders AS DOUBLE) / sum(orders) OVER (PARTITION BY month) AS share
FROM p
"""
