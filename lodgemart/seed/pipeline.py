"""The whole shop seed, end to end.

Customers, their variants, addresses, products, demo orders, a frozen
snapshot of the orders view and the mirrored restock purchases, each
validated against its table's rules before it is written: customers,
addresses and orders that break them go to quarantine tables, products
that break them are reported.  Every accepted
order's deduction is undone by its mirrored purchase, so the seed leaves
every product at its opening stock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart import DEFAULT_AS_OF
from lodgemart.operators.integrity import split, violations
from lodgemart.operators.relational import apply_deltas
from lodgemart.plans.shop import order_report
from lodgemart.schema import CUSTOMER_ADDRESSES, CUSTOMERS, PRODUCTS
from lodgemart.seed.addresses import load_addresses
from lodgemart.seed.customers import derive_customers, load_customers
from lodgemart.seed.orders import generate_orders, purchases_from_orders, split_orders
from lodgemart.seed.products import load_products
from lodgemart.sources.sinks import write_new


def _write(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    if out_dir is None:
        return df
    path = f"{out_dir.rstrip('/')}/{name}"
    write_new(df, path)
    return df.sparkSession.read.parquet(path)


def seed_shop(contacts: DataFrame, addresses: DataFrame, states: DataFrame, countries: DataFrame,
              names: DataFrame, sale_lines: DataFrame, as_of=DEFAULT_AS_OF,
              out_dir: str | None = None, ids: tuple[int, int] = (200, 249),
              bump: tuple[int, int] = (100, 130)) -> DataFrame:
    """Run every seed step with one ``as_of`` and return the final products.

    With ``out_dir`` each table is written there (``customers``,
    ``customer_addresses``, ``products``, ``shop_orders``, ``orders_snapshot``,
    ``purchases`` and the ``*_quarantine`` tables) and read back before the
    next step uses it.
    """
    base = load_customers(contacts, as_of)
    last_id = base.agg(F.max("customer_id")).first()[0] or 0
    variants = derive_customers(contacts, int(last_id), 1, as_of)
    cust_ok, cust_bad = split(violations(base.unionByName(variants), CUSTOMERS, None,
                                         ("not_null", "primary_key", "domain", "length")))
    customers = _write(cust_ok, out_dir, "customers")
    _write(cust_bad, out_dir, "customers_quarantine")

    addr = load_addresses(addresses, states, countries)
    addr_ok, addr_bad = split(violations(addr, CUSTOMER_ADDRESSES, {"customers": customers},
                                         ("not_null", "foreign_key", "length")))
    _write(addr_ok, out_dir, "customer_addresses")
    _write(addr_bad, out_dir, "customer_addresses_quarantine")

    # Every paired product is loaded, since order product ids are positions
    # in this list; rows breaking the products rules (a source name or price
    # may be missing) are reported beside it rather than dropped.
    prod_tagged = violations(load_products(names, sale_lines), PRODUCTS, None,
                             ("not_null", "primary_key", "length"))
    products = _write(prod_tagged.drop("violations"), out_dir, "products")
    _write(prod_tagged.where(F.size("violations") > 0), out_dir, "products_violations")

    # Orders go to every loaded customer id; those whose customer was
    # quarantined then fail their reference and are quarantined too.
    orders, orders_bad = split_orders(generate_orders(base, as_of, ids, bump), customers, products)
    orders = _write(orders, out_dir, "shop_orders")
    _write(orders_bad, out_dir, "shop_orders_quarantine")
    after_orders = apply_deltas(products, "product_id", "quantity", orders.select(
        "product_id", (-F.col("product_quantity").cast("bigint")).alias("delta")))
    _write(order_report(orders, products, as_of), out_dir, "orders_snapshot")

    purchases = _write(purchases_from_orders(orders), out_dir, "purchases")
    final = apply_deltas(after_orders, "product_id", "quantity", purchases.select(
        "product_id", F.col("quantity_purchased").cast("bigint").alias("delta")))
    return _write(final.select("product_id", "product_name", "unit_price",
                               F.col("quantity").cast("bigint").alias("quantity")),
                  out_dir, "products_final")
