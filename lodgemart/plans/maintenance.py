"""Deletes, re-keys and identity upkeep across both databases.

Each job applies a parent change through the referential action its
children declare (see ``lodgemart.schema``): cascade, set NULL, set default
or refuse.  Jobs return the changed child table; the ``run_*`` variants also
write every table the change touches, after all refusal checks pass, so a
refused change writes nothing.

Without an explicit set of keys, the delete jobs act on the rows a clean-up
would remove: customers and guests whose own rows break their table's rules,
and products that were never ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.operators.identity import assign_identity
from lodgemart.operators.integrity import violations
from lodgemart.operators.referential import (
    RestrictViolation, assert_unblocked, blocking_children, delete_cascade, set_default, set_null,
    update_cascade,
)
from lodgemart.operators.relational import distinct_rows
from lodgemart.plans.shop import ORDER_COLUMNS
from lodgemart.schema import ALL_TABLES, CUSTOMERS, DELETED_GUEST_ID, GUESTS, SPECS
from lodgemart.sources.sinks import write_new
from lodgemart.sources.tables import read_table

ROW_RULES = ("not_null", "domain", "length")


def invalid_keys(df: DataFrame, spec, exclude: tuple = ()) -> DataFrame:
    """Keys of rows breaking their own table's row rules, as ``(key)``."""
    tagged = violations(df, spec, None, ROW_RULES)
    keys = tagged.where(F.size("violations") > 0).select(F.col(spec.key).alias("key"))
    if exclude:
        keys = keys.where(~F.col("key").isin(list(exclude)))
    return keys.where(F.col("key").isNotNull()).distinct()


# --------------------------------------------------------------------------
# Shop customers
# --------------------------------------------------------------------------

def delete_customers_orders(orders: DataFrame, deleted: DataFrame) -> DataFrame:
    """Distinct orders left after deleting customers ``deleted(key)``: their
    orders cascade away, even when the customer row itself is missing."""
    return delete_cascade(distinct_rows(orders.select(*ORDER_COLUMNS)), "customer_id", deleted, "key")


def delete_customers_addresses(addresses: DataFrame, deleted: DataFrame) -> DataFrame:
    """Addresses outlive deleted customers with a NULL customer id; every
    stored row is kept, exact repeats included."""
    return set_null(addresses, "customer_id", deleted, "key")


def delete_customers_orders_query(spark: SparkSession, base: str) -> DataFrame:
    customers = read_table(spark, base, "customers")
    return delete_customers_orders(read_table(spark, base, "shop_orders"),
                                   invalid_keys(customers, CUSTOMERS))


def delete_customers_addresses_query(spark: SparkSession, base: str) -> DataFrame:
    customers = read_table(spark, base, "customers")
    return delete_customers_addresses(read_table(spark, base, "customer_addresses"),
                                      invalid_keys(customers, CUSTOMERS))


_BAD_CUSTOMERS_SQL = """
bad AS (SELECT DISTINCT customer_id AS key FROM customers
  WHERE customer_id IS NOT NULL AND (
        first_name IS NULL OR last_name IS NULL OR gender IS NULL OR date_of_birth IS NULL
     OR phone_number IS NULL OR email_address IS NULL
     OR lower(rtrim(gender)) NOT IN ('m', 'f')
     OR length(rtrim(first_name)) > 20 OR length(rtrim(middle_name)) > 20
     OR length(rtrim(last_name)) > 20 OR length(rtrim(gender)) > 2
     OR length(rtrim(phone_number)) > 30 OR length(rtrim(email_address)) > 40))
"""

DELETE_CUSTOMERS_ORDERS_SQL = "WITH" + _BAD_CUSTOMERS_SQL + """
SELECT DISTINCT * FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.key = o.customer_id)
"""

DELETE_CUSTOMERS_ADDRESSES_SQL = "WITH" + _BAD_CUSTOMERS_SQL + """
SELECT CASE WHEN a.customer_id IN (SELECT key FROM bad) THEN NULL ELSE a.customer_id END AS customer_id,
       a.street_address, a.city, a.state, a.country
FROM customer_addresses a
"""


def run_delete_customers(customers: DataFrame, orders: DataFrame, addresses: DataFrame,
                         deleted: DataFrame, out: dict[str, str]) -> None:
    """Delete customers: write customers without them, the remaining orders
    and the addresses with NULL customer ids, all in one run.  Stock is not
    given back."""
    kept = customers.join(deleted, customers["customer_id"] == deleted["key"], "left_anti")
    write_new(kept, out["customers"])
    write_new(delete_customers_orders(orders, deleted), out["shop_orders"])
    write_new(delete_customers_addresses(addresses, deleted), out["customer_addresses"])


# --------------------------------------------------------------------------
# Hotel guests
# --------------------------------------------------------------------------

def _require_placeholder(guests: DataFrame) -> None:
    if guests.where(F.col("id") == DELETED_GUEST_ID).limit(1).count() == 0:
        raise RestrictViolation(f"placeholder guest {DELETED_GUEST_ID} is missing")


def delete_guests_bookings(guests: DataFrame, bookings: DataFrame, deleted: DataFrame) -> DataFrame:
    """Bookings of deleted guests are repointed to the placeholder guest
    (the column default); fails when the placeholder does not exist."""
    _require_placeholder(guests)
    deleted = deleted.where(F.col("key") != DELETED_GUEST_ID)
    return set_default(bookings.select("id", "room_id", "client_id", "booking_placement_date",
                                       "entry_date", "exit_date"),
                       "client_id", deleted, "key", DELETED_GUEST_ID)


def delete_guests_payments(payments: DataFrame, deleted: DataFrame) -> DataFrame:
    """Distinct payments; payers among the deleted become NULL."""
    return set_null(distinct_rows(payments), "client_id", deleted, "key")


def delete_guests_bookings_query(spark: SparkSession, base: str) -> DataFrame:
    guests = read_table(spark, base, "guests")
    return delete_guests_bookings(guests, read_table(spark, base, "bookings"),
                                  invalid_keys(guests, GUESTS, (DELETED_GUEST_ID,)))


def delete_guests_payments_query(spark: SparkSession, base: str) -> DataFrame:
    guests = read_table(spark, base, "guests")
    return delete_guests_payments(read_table(spark, base, "booking_payments"),
                                  invalid_keys(guests, GUESTS, (DELETED_GUEST_ID,)))


_BAD_GUESTS_SQL = """
bad AS (SELECT DISTINCT id AS key FROM guests
  WHERE id IS NOT NULL AND id <> -1 AND (
        first_name IS NULL OR last_name IS NULL OR phone_number IS NULL
     OR length(rtrim(first_name)) > 20 OR length(rtrim(last_name)) > 20
     OR length(rtrim(phone_number)) > 15 OR length(rtrim(email_address)) > 50))
"""

DELETE_GUESTS_BOOKINGS_SQL = "WITH" + _BAD_GUESTS_SQL + """
SELECT id, room_id, CASE WHEN client_id IN (SELECT key FROM bad) THEN -1 ELSE client_id END AS client_id,
       booking_placement_date, entry_date, exit_date
FROM bookings
"""

DELETE_GUESTS_PAYMENTS_SQL = "WITH" + _BAD_GUESTS_SQL + """
SELECT confirmation_id, booking_id,
       CASE WHEN client_id IN (SELECT key FROM bad) THEN NULL ELSE client_id END AS client_id,
       amount_paid, date_of_payment
FROM (SELECT DISTINCT * FROM booking_payments)
"""


def run_delete_guests(guests: DataFrame, bookings: DataFrame, payments: DataFrame,
                      deleted: DataFrame, out: dict[str, str]) -> None:
    """Delete guests: fail before writing if the placeholder is missing,
    then write guests, repointed bookings and payments with NULL payers."""
    _require_placeholder(guests)
    deleted = deleted.where(F.col("key") != DELETED_GUEST_ID)
    new_bookings = delete_guests_bookings(guests, bookings, deleted)
    write_new(guests.join(deleted, guests["id"] == deleted["key"], "left_anti"), out["guests"])
    write_new(new_bookings, out["bookings"])
    write_new(delete_guests_payments(payments, deleted), out["booking_payments"])


# --------------------------------------------------------------------------
# Products
# --------------------------------------------------------------------------

def unsold_products(products: DataFrame, orders: DataFrame) -> DataFrame:
    """``(key)`` of products no stored order refers to."""
    return (products.select(F.col("product_id").alias("key"))
            .join(orders.select("product_id").distinct(), F.col("key") == F.col("product_id"),
                  "left_anti"))


def delete_products_purchases(orders: DataFrame, purchases: DataFrame,
                              deleted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(purchases after the delete, blocking product ids)``.

    Orders forbid deleting their product.  If any order blocks, the whole
    delete is refused and the purchases come back unchanged; otherwise
    purchases of deleted products keep their rows with a NULL product id.
    """
    blocking = blocking_children(orders.select("order_id", "product_id"), "product_id", deleted, "key")
    refused = blocking.limit(1).count() > 0
    if refused:
        return purchases, blocking
    return set_null(purchases, "product_id", deleted, "key"), blocking


def delete_products_purchases_query(spark: SparkSession, base: str) -> DataFrame:
    products = read_table(spark, base, "products", ["product_id"])
    orders = read_table(spark, base, "shop_orders")
    result, _ = delete_products_purchases(orders, read_table(spark, base, "purchases"),
                                          unsold_products(products, orders))
    return result


DELETE_PRODUCTS_PURCHASES_SQL = """
WITH gone AS (SELECT product_id AS key FROM products p
              WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.product_id = p.product_id))
SELECT transaction_id, CASE WHEN product_id IN (SELECT key FROM gone) THEN NULL ELSE product_id END
         AS product_id, quantity_purchased
FROM purchases
"""


def run_delete_products(products: DataFrame, orders: DataFrame, purchases: DataFrame,
                        deleted: DataFrame, out: dict[str, str]) -> DataFrame:
    """Delete products unless orders refer to them.  Returns the blocking
    product ids (empty when the delete went through); writes products and
    purchases only when not refused."""
    new_purchases, blocking = delete_products_purchases(orders, purchases, deleted)
    if blocking.limit(1).count() == 0:
        write_new(products.join(deleted, products["product_id"] == deleted["key"], "left_anti"),
                  out["products"])
        write_new(new_purchases, out["purchases"])
    return blocking


def fresh_key_block(products: DataFrame) -> DataFrame:
    """``(old_id, new_id)`` moving every product to new ids that continue
    the product sequence after its last issued id, in id order."""
    last = products.agg(F.max("product_id")).first()[0] or 0
    numbered = assign_identity(products.select(F.col("product_id").alias("old_id")),
                               ["old_id"], "new_id", seed=1, step=1, last=int(last))
    return numbered.select("old_id", "new_id")


def key_map_conflicts(products: DataFrame, key_map: DataFrame) -> DataFrame:
    """``(id, reason)`` for every id that forbids a key map: an old or new id
    given more than once, or a new id that a product has already."""
    repeated = [key_map.groupBy(F.col(name).alias("id")).count().where("count > 1")
                .select("id", F.lit(f"repeated {name}").alias("reason")) for name in ("old_id", "new_id")]
    taken = (key_map.select(F.col("new_id").alias("id")).distinct()
             .join(products.select(F.col("product_id").alias("id")), "id", "left_semi")
             .select("id", F.lit("new_id in use").alias("reason")))
    return repeated[0].union(repeated[1]).union(taken)


def rekey_products(products: DataFrame, orders: DataFrame, key_map: DataFrame) -> DataFrame:
    """Distinct orders with product ids carried through ``key_map``.

    Refused (``RestrictViolation``) if ``key_map_conflicts`` finds any.
    """
    assert_unblocked(key_map_conflicts(products, key_map), "re-key")
    return update_cascade(distinct_rows(orders.select(*ORDER_COLUMNS)), "product_id", key_map)


def rekey_products_query(spark: SparkSession, base: str) -> DataFrame:
    products = read_table(spark, base, "products", ["product_id"])
    return rekey_products(products, read_table(spark, base, "shop_orders"), fresh_key_block(products))


REKEY_PRODUCTS_SQL = """
WITH m AS (SELECT product_id AS old_id,
                  (SELECT max(product_id) FROM products) + row_number() OVER (ORDER BY product_id) AS new_id
           FROM products)
SELECT o.order_id, o.customer_id, coalesce(m.new_id, o.product_id) AS product_id, o.product_quantity,
       o.payment_means, o.order_date, o.delivery_date
FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN m ON m.old_id = o.product_id
"""


def run_rekey_products(products: DataFrame, orders: DataFrame, purchases: DataFrame,
                       key_map: DataFrame, out: dict[str, str]) -> None:
    """Write products, orders and purchases with the new product ids."""
    new_orders = rekey_products(products, orders, key_map)
    write_new(update_cascade(products, "product_id", key_map), out["products"])
    write_new(new_orders, out["shop_orders"])
    write_new(update_cascade(purchases, "product_id", key_map), out["purchases"])


# --------------------------------------------------------------------------
# Identity sequences
# --------------------------------------------------------------------------

def identity_state(tables: dict[str, DataFrame]) -> DataFrame:
    """Last issued and next id of every identity sequence."""
    frames = []
    for spec in ALL_TABLES:
        if not spec.identity:
            continue
        seed, step = spec.identity
        last = F.max(F.col(spec.key)).cast("bigint")
        frames.append(tables[spec.name].agg(last.alias("last_id")).select(
            F.lit(spec.name).alias("table_name"), F.lit(spec.key).alias("column_name"),
            F.lit(seed).cast("bigint").alias("seed"), F.lit(step).cast("bigint").alias("step"),
            "last_id",
            F.greatest(F.col("last_id") + F.lit(step), F.lit(seed)).cast("bigint").alias("next_id")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def identity_state_query(spark: SparkSession, base: str) -> DataFrame:
    return identity_state({s.name: read_table(spark, base, s.name, [s.key])
                           for s in ALL_TABLES if s.identity})


IDENTITY_STATE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, '{s.key}' AS column_name, CAST({s.identity[0]} AS BIGINT) AS seed, "
    f"CAST({s.identity[1]} AS BIGINT) AS step, CAST(max({s.key}) AS BIGINT) AS last_id, "
    f"CAST(greatest(max({s.key}) + {s.identity[1]}, {s.identity[0]}) AS BIGINT) AS next_id FROM {s.name}"
    for s in ALL_TABLES if s.identity)


def renumber_bookings(bookings: DataFrame) -> DataFrame:
    """``(old_id, new_id)``: gap-free ids 100, 103, ... in old-id order,
    independent of how the rows are partitioned."""
    seed, step = SPECS["bookings"].identity
    numbered = assign_identity(bookings.select(F.col("id").alias("old_id")), ["old_id"], "new_id",
                               seed=seed, step=step)
    return numbered.select("old_id", "new_id")


def renumber_bookings_query(spark: SparkSession, base: str) -> DataFrame:
    return renumber_bookings(read_table(spark, base, "bookings", ["id"]))


RENUMBER_BOOKINGS_SQL = """
SELECT id AS old_id, CAST(100 + 3 * (row_number() OVER (ORDER BY id) - 1) AS BIGINT) AS new_id
FROM bookings
"""


def run_renumber_bookings(bookings: DataFrame, payments: DataFrame, log: DataFrame,
                          out: dict[str, str]) -> DataFrame:
    """Write bookings, payments and the cancellation log under the new ids,
    and the last issued booking id to ``out['identity']`` (kept apart from
    the data, since deleting rows does not reset a sequence)."""
    mapping = renumber_bookings(bookings).checkpoint(eager=True)
    renamed = mapping.select(F.col("old_id"), F.col("new_id"))
    write_new(update_cascade(bookings, "id", renamed), out["bookings"])
    write_new(update_cascade(payments, "booking_id", renamed), out["booking_payments"])
    write_new(update_cascade(log, "booking_id", renamed), out["cancelled_bookings"])
    write_new(mapping.agg(F.max("new_id").alias("last_id")).select(
        F.lit("bookings").alias("table_name"), "last_id"), out["identity"])
    return mapping


# --------------------------------------------------------------------------
# Duplicate guests
# --------------------------------------------------------------------------

def guest_identity_key(guests: DataFrame) -> DataFrame:
    """``id, __name, __phone``: last name without surrounding blanks in
    lower case, and the phone number's digits only (formats vary)."""
    return guests.select(
        "id", F.lower(F.trim(F.col("last_name"))).alias("__name"),
        F.regexp_replace(F.col("phone_number"), r"[^0-9]", "").alias("__phone"))


def duplicate_guests(guests: DataFrame) -> DataFrame:
    """Guest records that are another record of the same person.

    Two guests match when their last names agree (case and surrounding
    blanks ignored) and their phone numbers have the same digits.  Each
    matching guest maps to the smallest id of its group: one row per guest
    that is not the one kept, ``(id, kept_id, group_size)``.  The
    placeholder guest is never merged.  One grouped minimum and one join:
    no pairs of guests are formed.
    """
    keyed = (guest_identity_key(guests.where(F.col("id") != DELETED_GUEST_ID))
             .where(F.col("__name").isNotNull() & (F.length("__phone") > 0)))
    groups = (keyed.groupBy("__name", "__phone")
              .agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1))
    return (keyed.join(groups, ["__name", "__phone"], "inner")
            .where(F.col("id") != F.col("kept_id"))
            .select("id", "kept_id", F.col("group_size").cast("bigint").alias("group_size")))


def duplicate_guests_query(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_guests(read_table(spark, base, "guests"))


DUPLICATE_GUESTS_SQL = """
WITH k AS (SELECT id, lower(trim(last_name)) AS n, regexp_replace(phone_number, '[^0-9]', '', 'g') AS p
           FROM guests WHERE id <> -1),
g AS (SELECT n, p, min(id) AS kept_id, count(*) AS group_size FROM k
      WHERE n IS NOT NULL AND length(p) > 0 GROUP BY n, p HAVING count(*) > 1)
SELECT k.id, g.kept_id, CAST(g.group_size AS BIGINT) AS group_size
FROM k JOIN g ON k.n = g.n AND k.p = g.p WHERE k.id <> g.kept_id
"""


def run_merge_duplicate_guests(guests: DataFrame, bookings: DataFrame, payments: DataFrame,
                               out: dict[str, str]) -> DataFrame:
    """Merge duplicate guests: write guests without the merged records, and
    bookings and payments pointing at the kept records.  Returns the map."""
    merged = duplicate_guests(guests).checkpoint(eager=True)
    key_map = merged.select(F.col("id").alias("old_id"), F.col("kept_id").alias("new_id"))
    write_new(guests.join(merged.select(F.col("id").alias("__gone")), F.col("id") == F.col("__gone"),
                          "left_anti"), out["guests"])
    write_new(update_cascade(bookings, "client_id", key_map), out["bookings"])
    write_new(update_cascade(payments, "client_id", key_map), out["booking_payments"])
    return merged
