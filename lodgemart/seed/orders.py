"""Seeding demo orders and the restocks that mirror them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart import DEFAULT_AS_OF
from lodgemart.functions.columns import add_weeks, as_of_literal
from lodgemart.operators.identity import assign_identity
from lodgemart.operators.integrity import violations
from lodgemart.schema import SHOP_ORDERS

ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "product_quantity", "payment_means",
                 "order_date", "delivery_date"]
ORDER_ID_SEED = 100
FIRST_PRODUCT_ID = 2
DEFAULT_QUANTITY = 2
BUMPED_QUANTITY = 3
PURCHASE_ID_SEED = 100


def generate_orders(customers: DataFrame, as_of=DEFAULT_AS_OF, ids: tuple[int, int] = (200, 249),
                    bump: tuple[int, int] = (100, 130)) -> DataFrame:
    """One order per customer with an id in ``ids`` (inclusive), numbered
    j = 1, 2, ... by customer id: order id 99 + j, product id 1 + j,
    quantity 2 -- or 3 for customers in ``bump`` -- paid by transfer,
    ordered a week before ``as_of`` and due two weeks after it."""
    t = as_of_literal(as_of)
    picked = customers.where(F.col("customer_id").between(*ids)).select("customer_id")
    numbered = assign_identity(picked, ["customer_id"], "__j", seed=1, step=1)
    qty = (F.when(F.col("customer_id").between(*bump), F.lit(BUMPED_QUANTITY))
           .otherwise(F.lit(DEFAULT_QUANTITY)))
    return numbered.select(
        (F.col("__j") + ORDER_ID_SEED - 1).cast("bigint").alias("order_id"),
        "customer_id",
        (F.col("__j") + FIRST_PRODUCT_ID - 1).cast("bigint").alias("product_id"),
        qty.cast("int").alias("product_quantity"),
        F.lit("Transfer").alias("payment_means"),
        add_weeks(t, -1).alias("order_date"), add_weeks(t, 2).alias("delivery_date"))


def split_orders(orders: DataFrame, customers: DataFrame, products: DataFrame
                 ) -> tuple[DataFrame, DataFrame]:
    """(orders accepted by the orders table rules, quarantined orders with
    their violations) against the loaded customers and products."""
    tagged = violations(orders, SHOP_ORDERS, {"customers": customers, "products": products})
    return (tagged.where(F.size("violations") == 0).drop("violations"),
            tagged.where(F.size("violations") > 0))


def purchases_from_orders(orders: DataFrame) -> DataFrame:
    """One restock per order, same product and quantity, with transaction
    ids 100, 101, ... in order-id order."""
    numbered = assign_identity(orders.select("order_id", "product_id", "product_quantity"),
                               ["order_id"], "transaction_id", seed=PURCHASE_ID_SEED, step=1)
    return numbered.select("transaction_id", "product_id",
                           F.col("product_quantity").cast("int").alias("quantity_purchased"))
