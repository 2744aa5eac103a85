"""How the shop's stock and customers develop over time.

Stock reports replay every movement: orders lower a product's stock at their
order date, purchases raise it at their purchase date, and movements without
a date count before all dated ones.  Orders stored twice count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgemart.functions.columns import month_start
from lodgemart.operators.relational import distinct_rows
from lodgemart.operators.running import previous_per_key, running_totals
from lodgemart.session import checkpoint_root
from lodgemart.sources.tables import read_table


# --------------------------------------------------------------------------
# Stock over time
# --------------------------------------------------------------------------

def stock_movements(products: DataFrame, orders: DataFrame, purchases: DataFrame,
                    purchase_dates: DataFrame) -> DataFrame:
    """``(product_id, at, ordered, purchased)`` for every order and purchase of a known product."""
    sold = distinct_rows(orders.select("order_id", "product_id", "product_quantity", "order_date")).select(
        "product_id", F.col("order_date").alias("at"), F.col("product_quantity").cast("bigint").alias("ordered"),
        F.lit(0).cast("bigint").alias("purchased"))
    bought = purchases.join(purchase_dates, "transaction_id", "left").select(
        "product_id", F.col("purchase_date").alias("at"), F.lit(0).cast("bigint").alias("ordered"),
        F.col("quantity_purchased").cast("bigint").alias("purchased"))
    return sold.union(bought).join(products.select("product_id"), "product_id", "left_semi")


def stock_by_day(products: DataFrame, orders: DataFrame, purchases: DataFrame,
                 purchase_dates: DataFrame) -> DataFrame:
    """Each product's stock at the end of every day on which it was ordered or restocked."""
    moves = stock_movements(products, orders, purchases, purchase_dates)
    days = (moves.groupBy("product_id", F.to_date("at").alias("day"))
            .agg(F.sum("ordered").alias("ordered"), F.sum("purchased").alias("purchased")))
    opening = products.select("product_id", F.lit(None).cast("date").alias("day"), F.lit(0).cast("bigint").alias("ordered"),
                              F.col("quantity").cast("bigint").alias("purchased"))
    # A product has one row per calendar day here, however often it is ordered.
    so_far = Window.partitionBy("product_id").orderBy(F.col("day").asc_nulls_first())
    return (opening.union(days)
            .withColumn("stock", F.sum(F.col("purchased") - F.col("ordered")).over(so_far))
            .where(F.col("day").isNotNull()))


def _stock_tables(spark: SparkSession, base: str) -> list[DataFrame]:
    return [read_table(spark, base, "products", ["product_id", "quantity"]), read_table(spark, base, "shop_orders"),
            read_table(spark, base, "purchases"),
            spark.read.parquet(f"{base.rstrip('/')}/purchase_dates.parquet").select("transaction_id", "purchase_date")]


def stock_by_day_query(spark: SparkSession, base: str) -> DataFrame:
    return stock_by_day(*_stock_tables(spark, base))


_MOVES_SQL = """
WITH moves AS (
  SELECT product_id, order_date AS moment, product_quantity AS ordered, 0 AS purchased
  FROM (SELECT DISTINCT * FROM shop_orders)
  UNION ALL
  SELECT u.product_id, d.purchase_date, 0, u.quantity_purchased
  FROM purchases u LEFT JOIN purchase_dates d ON d.transaction_id = u.transaction_id)"""

STOCK_BY_DAY_SQL = _MOVES_SQL + """,
days AS (SELECT product_id, CAST(moment AS DATE) AS day, sum(ordered) AS ordered, sum(purchased) AS purchased
         FROM moves WHERE moment IS NOT NULL GROUP BY 1, 2)
SELECT p.product_id, d.day, CAST(d.ordered AS BIGINT) AS ordered, CAST(d.purchased AS BIGINT) AS purchased,
       CAST(p.quantity
            + coalesce((SELECT sum(purchased - ordered) FROM moves m WHERE m.product_id = p.product_id AND m.moment IS NULL), 0)
            + sum(d.purchased - d.ordered) OVER (PARTITION BY p.product_id ORDER BY d.day) AS BIGINT) AS stock
FROM products p JOIN days d ON d.product_id = p.product_id
"""


def microseconds(start: Column, end: Column) -> Column:
    """Time between two zone-free timestamps, whatever the session's time zone."""
    return ((end - start).cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")


def product_restock_lag(products: DataFrame, orders: DataFrame, purchases: DataFrame,
                        purchase_dates: DataFrame) -> DataFrame:
    """Per product, how often stock fell below zero and how long it stayed there.

    A shortage that existed before the first dated movement counts, but its
    length and start are unknown.  Only the instants at which stock changes
    sign are paired; a best seller's movements are spread over many tasks.
    """
    moves = stock_movements(products, orders, purchases, purchase_dates).select(
        "product_id", "at", (F.col("purchased") - F.col("ordered")).alias("delta"))
    opening = products.select("product_id", F.lit(None).cast("timestamp_ntz").alias("at"),
                              F.col("quantity").cast("bigint").alias("delta"))
    instants = opening.union(moves).groupBy("product_id", "at").agg(F.sum("delta").alias("delta"))
    levels = running_totals(instants, "product_id", [F.col("at").asc_nulls_first()], "delta", "n", "level")
    short, was_short = F.col("level") < 0, F.col("level") - F.col("delta") < 0
    # Few rows, kept so that cutting them into ranges doesn't work out all levels a second time.
    signs = levels.where(short != was_short).select("product_id", "at", short.alias("short")).checkpoint()
    turns = previous_per_key(signs, "product_id", [F.col("at")], ["at"])
    lag = F.when(~F.col("short"), microseconds(F.col("previous_at"), F.col("at")))
    began, ended = F.max(F.when(F.col("short"), F.col("at"))), F.max(F.when(~F.col("short"), F.col("at")))
    found = turns.groupBy("product_id").agg(
        F.count_if("short").alias("shortages"), F.count_if(~F.col("short")).alias("restocked"),
        (F.sum(lag).cast("double") / 1_000_000 / F.count(lag)).alias("mean_lag_seconds"),
        (F.max(lag).cast("double") / 1_000_000).alias("longest_lag_seconds"),
        F.when(ended.isNull() | (began > ended), began).alias("negative_since"))
    return products.select("product_id").join(found, "product_id", "left").fillna(0, ["shortages", "restocked"])


def product_restock_lag_query(spark: SparkSession, base: str) -> DataFrame:
    return product_restock_lag(*_stock_tables(spark, base))


PRODUCT_RESTOCK_LAG_SQL = _MOVES_SQL + """,
instants AS (
  SELECT p.product_id, m.moment, sum(m.delta) AS delta
  FROM products p JOIN (SELECT product_id, moment, purchased - ordered AS delta FROM moves
                        UNION ALL SELECT product_id, NULL, quantity FROM products) m ON m.product_id = p.product_id
  GROUP BY 1, 2),
levels AS (SELECT *, sum(delta) OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST) AS level FROM instants),
below AS (SELECT *, coalesce(lag(level) OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST), 0) AS before FROM levels),
starts AS (SELECT product_id, moment FROM below WHERE level < 0 AND before >= 0),
ends AS (SELECT product_id, moment FROM below WHERE level >= 0 AND before < 0),
shortages AS (
  SELECT s.product_id, s.moment AS began,
         (SELECT min(e.moment) FROM ends e WHERE e.product_id = s.product_id AND (s.moment IS NULL OR e.moment > s.moment)) AS ended
  FROM starts s)
SELECT p.product_id, count(s.product_id) AS shortages, count(s.ended) AS restocked,
       CAST(sum(epoch_us(s.ended) - epoch_us(s.began)) AS DOUBLE) / 1000000
         / count(epoch_us(s.ended) - epoch_us(s.began)) AS mean_lag_seconds,
       CAST(max(epoch_us(s.ended) - epoch_us(s.began)) AS DOUBLE) / 1000000 AS longest_lag_seconds,
       max(s.began) FILTER (WHERE s.ended IS NULL) AS negative_since
FROM products p LEFT JOIN shortages s ON s.product_id = p.product_id
GROUP BY p.product_id
"""


# --------------------------------------------------------------------------
# Customers
# --------------------------------------------------------------------------

def products_ordered_together(orders: DataFrame, min_customers: int = 2) -> DataFrame:
    """Pairs of products with at least ``min_customers`` buyers in common, and their lift.

    The ``min_customers - 1`` customers with most products form no pairs of
    their own: a pair that counts has a buyer beside them.  They are added to
    the pairs that the other customers form, so one customer who ordered
    everything doesn't pair everything with everything.
    """
    checkpoint_root(orders.sparkSession)
    bought = orders.select("customer_id", "product_id").distinct().checkpoint()
    largest = (bought.groupBy("customer_id").count().orderBy(F.desc("count"), "customer_id")
               .limit(min_customers - 1).select("customer_id", F.lit(True).alias("large")))
    # At most min_customers - 1 rows.
    tagged = bought.join(F.broadcast(largest), "customer_id", "left")
    buyers = (tagged.groupBy("product_id")
              .agg(F.count("*").alias("buyers"), F.collect_list(F.when(F.col("large"), F.col("customer_id"))).alias("large"))
              .where(F.col("buyers") >= min_customers))
    rest = tagged.where("large IS NULL").join(buyers, "product_id", "left_semi")
    side = lambda name: rest.select("customer_id", F.col("product_id").alias(name))
    pairs = (side("product_a").join(side("product_b"), "customer_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("n")))
    for name in ("a", "b"):
        pairs = pairs.join(buyers.select(F.col("product_id").alias(f"product_{name}"), F.col("buyers").alias(f"buyers_{name}"),
                                         F.col("large").alias(f"large_{name}")), f"product_{name}")
    everyone = bought.agg(F.count_distinct("customer_id")).scalar()
    return (pairs.withColumn("customers", F.col("n") + F.size(F.array_intersect("large_a", "large_b")))
            .where(F.col("customers") >= min_customers)
            .select("product_a", "product_b", "customers",
                    ((F.col("customers") * everyone).cast("double") / (F.col("buyers_a") * F.col("buyers_b"))).alias("lift")))


def products_ordered_together_query(spark: SparkSession, base: str, min_customers: int = 2) -> DataFrame:
    return products_ordered_together(read_table(spark, base, "shop_orders", ["customer_id", "product_id"]), min_customers)


PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM shop_orders),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
          GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, customers,
       CAST(customers * (SELECT count(DISTINCT customer_id) FROM bought) AS DOUBLE) / (x.n * y.n) AS lift
FROM pairs JOIN buyers x ON x.product_id = product_a JOIN buyers y ON y.product_id = product_b
"""


def customer_retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many order in each month from then on."""
    dated = orders.where(F.col("order_date").isNotNull())
    customers = (dated.groupBy("customer_id").agg(F.collect_set(month_start(F.col("order_date"))).alias("months"))
                 .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month")))
    active = customers.groupBy("cohort", "month").agg(F.count("*").alias("active"))
    last = month_start(dated.agg(F.max("order_date")).scalar())
    grid = active.where("cohort = month").select(
        "cohort", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("month"),
        F.col("active").alias("cohort_size"))
    return (grid.join(active, ["cohort", "month"], "left").fillna(0, ["active"])
            .select("cohort", "month", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention")))


def customer_retention_query(spark: SparkSession, base: str) -> DataFrame:
    return customer_retention(read_table(spark, base, "shop_orders", ["customer_id", "order_date"]))


CUSTOMER_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
           FROM shop_orders WHERE order_date IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY 1),
months AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM o), (SELECT max(month) FROM o), INTERVAL 1 MONTH)) AS DATE)
             AS month)
SELECT s.cohort, m.month, s.cohort_size, count(o.customer_id) AS active,
       CAST(count(o.customer_id) AS DOUBLE) / s.cohort_size AS retention
FROM sizes s JOIN months m ON m.month >= s.cohort
JOIN firsts f ON f.cohort = s.cohort LEFT JOIN o ON o.customer_id = f.customer_id AND o.month = m.month
GROUP BY 1, 2, 3
"""
