"""Loading raw order submissions from the order feed.

Each feed row carries a JSON payload.  It is read against a declared schema
of six keys: integers ``customer_id``, ``product_id`` and
``product_quantity``, text ``payment_means``, and ``order_date`` and
``delivery_date`` as ``YYYY-MM-DD HH:MM:SS`` text.  Unknown keys are ignored.
An *absent* key takes the column default (payment means 'Transfer', order
date = time received, no delivery date); a key *present with null* stays
NULL -- parsing to Spark's VARIANT type keeps the two apart, as well as the
JSON type of every value.

A row is rejected as ``malformed`` when the payload is missing or is not one
JSON object (and then for nothing else), otherwise for every one of
``type:<key>``, ``not_null:<key>``, ``foreign_key:customer_id``,
``foreign_key:product_id`` and ``check:order_before_delivery`` it breaks.
Accepted rows are numbered after the last issued order id, by time received
then feed id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgemart.operators.identity import assign_identity
from lodgemart.operators.relational import apply_deltas, distinct_rows, flag_membership
from lodgemart.sources.sinks import append_batch, path_exists, write_once
from lodgemart.sources.tables import read_table

# Declared payload schema: key -> Spark type.
FEED_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_quantity", T.IntegerType()),
    T.StructField("payment_means", T.StringType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("delivery_date", T.TimestampNTZType()),
])
REQUIRED_KEYS = ("customer_id", "product_id", "product_quantity")
DEFAULT_PAYMENT_MEANS = "Transfer"
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
INTEGER_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

OUTPUT_COLUMNS = ["feed_id", "order_id", "customer_id", "product_id", "product_quantity",
                  "payment_means", "order_date", "delivery_date"]


def _typed_value(raw: Column, dtype: T.DataType) -> tuple[Column, Column, Column, Column]:
    """(present, JSON null, value or NULL, wrong type) of one extracted key."""
    present = raw.isNotNull()
    is_null = F.coalesce(F.is_variant_null(raw), F.lit(False))
    kind = F.schema_of_variant(raw)
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        value = F.try_variant_get(raw, "$", dtype.simpleString())
        ok = kind.isin(list(INTEGER_VARIANTS)) & value.isNotNull()
    elif isinstance(dtype, T.StringType):
        value = F.try_variant_get(raw, "$", "string")
        ok = kind == "STRING"
    else:
        text = F.try_variant_get(raw, "$", "string")
        value = text.try_cast("timestamp_ntz")
        ok = (kind == "STRING") & text.rlike(TIMESTAMP_TEXT) & value.isNotNull()
    wrong = present & ~is_null & ~F.coalesce(ok, F.lit(False))
    return present, is_null, F.when(present & ~is_null & ~wrong, value), wrong


def judge_feed(feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct feed rows with their parsed, defaulted values and ``reasons``
    (sorted; empty for an accepted row).

    The payload is parsed once per row and each key extracted once, in
    separate projections, before the checks read them.
    """
    rows = distinct_rows(feed.select("feed_id", "received_at", "source", "payload"))
    # The parser stops after the first value.  Inside an array and inside an
    # object, anything that follows the payload's object is an error or a
    # second element.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"payload":'), F.col("payload"), F.lit("}")))
    parsed = rows.select("*", listed.alias("__list"), held.isNotNull().alias("__held"))
    parsed = parsed.select(*rows.columns, F.variant_get("__list", "$[0]", "variant").alias("__v"),
                           (F.col("__held") & F.variant_get("__list", "$[1]", "variant").isNull()).alias("__single"))
    keys = [f.name for f in FEED_PAYLOAD_SCHEMA.fields]
    extracted = parsed.select(
        "feed_id", "received_at", "source", "payload",
        (F.coalesce(F.schema_of_variant(F.col("__v")).startswith("OBJECT"), F.lit(False))
         & F.col("__single")).alias("__object"),
        *[F.variant_get(F.col("__v"), f"$.{k}", "variant").alias(f"__raw_{k}") for k in keys])
    cols, tags = {}, []
    for field in FEED_PAYLOAD_SCHEMA.fields:
        present, is_null, value, wrong = _typed_value(F.col(f"__raw_{field.name}"), field.dataType)
        if field.name == "payment_means":
            value = F.when(~present, F.lit(DEFAULT_PAYMENT_MEANS)).otherwise(value)
        elif field.name == "order_date":
            value = F.when(~present, F.col("received_at")).otherwise(value)
        cols[field.name] = F.when(F.col("__object"), value).cast(field.dataType)
        tags.append(F.when(wrong, F.lit(f"type:{field.name}")))
        if field.name in REQUIRED_KEYS:
            tags.append(F.when(~present | is_null, F.lit(f"not_null:{field.name}")))
    typed = extracted.select("feed_id", "received_at", "source", "payload", "__object",
                             *[c.alias(n) for n, c in cols.items()],
                             F.array_compact(F.array(*tags)).alias("__tags"))
    typed = flag_membership(typed, "customer_id", customers, "customer_id", "__cust_ok")
    typed = flag_membership(typed, "product_id", products, "product_id", "__prod_ok")
    extra = [
        F.when(F.col("customer_id").isNotNull() & ~F.col("__cust_ok"), F.lit("foreign_key:customer_id")),
        F.when(F.col("product_id").isNotNull() & ~F.col("__prod_ok"), F.lit("foreign_key:product_id")),
        F.when(F.coalesce(F.col("order_date") >= F.col("delivery_date"), F.lit(False)),
               F.lit("check:order_before_delivery")),
    ]
    reasons = F.when(~F.col("__object"), F.array(F.lit("malformed"))).otherwise(
        F.array_sort(F.array_compact(F.concat(F.col("__tags"), F.array(*extra)))))
    return typed.select("feed_id", "received_at", "source", "payload", *keys, reasons.alias("reasons"))


def number_accepted(judged: DataFrame, last_order_id: int) -> DataFrame:
    """Accepted rows numbered ``last_order_id + 1, + 2, ...`` by time
    received, then feed id."""
    accepted = judged.where(F.size("reasons") == 0)
    numbered = assign_identity(accepted, ["received_at", "feed_id"], "order_id", seed=1, step=1,
                               last=last_order_id)
    return numbered.select(*OUTPUT_COLUMNS)


def last_order_id(orders: DataFrame) -> int:
    row = orders.agg(F.max("order_id")).first()
    return int(row[0]) if row and row[0] is not None else 99


def ingest_order_feed(feed: DataFrame, orders: DataFrame, customers: DataFrame,
                      products: DataFrame) -> DataFrame:
    """The accepted feed rows as orders, numbered after the stored orders."""
    return number_accepted(judge_feed(feed, customers, products), last_order_id(orders))


def ingest_order_feed_query(spark: SparkSession, base: str) -> DataFrame:
    return ingest_order_feed(read_table(spark, base, "order_feed"),
                             read_table(spark, base, "shop_orders", ["order_id"]),
                             read_table(spark, base, "customers", ["customer_id"]),
                             read_table(spark, base, "products", ["product_id"]))


def order_feed_quarantine(feed: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Rejected feed rows with every reason they were refused."""
    return (judge_feed(feed, customers, products).where(F.size("reasons") > 0)
            .select("feed_id", "received_at", "payload", "reasons"))


def order_feed_quarantine_query(spark: SparkSession, base: str) -> DataFrame:
    return order_feed_quarantine(read_table(spark, base, "order_feed"),
                                 read_table(spark, base, "customers", ["customer_id"]),
                                 read_table(spark, base, "products", ["product_id"]))


_JUDGE_SQL = r"""
f AS (SELECT DISTINCT * FROM order_feed),
p AS (
  SELECT f.*, coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)
    AS is_object FROM f),
k AS (
  SELECT p.*,
    json_type(payload, '$.customer_id') AS t_c, json_type(payload, '$.product_id') AS t_p,
    json_type(payload, '$.product_quantity') AS t_q, json_type(payload, '$.payment_means') AS t_m,
    json_type(payload, '$.order_date') AS t_o, json_type(payload, '$.delivery_date') AS t_d,
    json_extract_string(payload, '$.customer_id') AS s_c, json_extract_string(payload, '$.product_id') AS s_p,
    json_extract_string(payload, '$.product_quantity') AS s_q,
    json_extract_string(payload, '$.payment_means') AS s_m,
    json_extract_string(payload, '$.order_date') AS s_o, json_extract_string(payload, '$.delivery_date') AS s_d
  FROM p WHERE is_object),
w AS (
  SELECT k.*,
    (t_c IS NOT NULL AND t_c <> 'NULL' AND NOT (t_c IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s_c AS BIGINT) IS NOT NULL)) AS bad_c,
    (t_p IS NOT NULL AND t_p <> 'NULL' AND NOT (t_p IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s_p AS BIGINT) IS NOT NULL)) AS bad_p,
    (t_q IS NOT NULL AND t_q <> 'NULL' AND NOT (t_q IN ('BIGINT', 'UBIGINT') AND TRY_CAST(s_q AS INTEGER) IS NOT NULL)) AS bad_q,
    (t_m IS NOT NULL AND t_m <> 'NULL' AND t_m <> 'VARCHAR') AS bad_m,
    (t_o IS NOT NULL AND t_o <> 'NULL' AND NOT (t_o = 'VARCHAR' AND regexp_full_match(s_o, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND TRY_CAST(s_o AS TIMESTAMP) IS NOT NULL)) AS bad_o,
    (t_d IS NOT NULL AND t_d <> 'NULL' AND NOT (t_d = 'VARCHAR' AND regexp_full_match(s_d, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        AND TRY_CAST(s_d AS TIMESTAMP) IS NOT NULL)) AS bad_d
  FROM k),
v AS (
  SELECT w.*,
    CASE WHEN NOT bad_c AND t_c <> 'NULL' THEN CAST(s_c AS BIGINT) END AS customer_id,
    CASE WHEN NOT bad_p AND t_p <> 'NULL' THEN CAST(s_p AS BIGINT) END AS product_id,
    CASE WHEN NOT bad_q AND t_q <> 'NULL' THEN CAST(s_q AS INTEGER) END AS product_quantity,
    CASE WHEN t_m IS NULL THEN 'Transfer' WHEN NOT bad_m AND t_m <> 'NULL' THEN s_m END AS payment_means,
    CASE WHEN t_o IS NULL THEN received_at WHEN NOT bad_o AND t_o <> 'NULL' THEN CAST(s_o AS TIMESTAMP) END
      AS order_date,
    CASE WHEN NOT bad_d AND t_d IS NOT NULL AND t_d <> 'NULL' THEN CAST(s_d AS TIMESTAMP) END AS delivery_date
  FROM w),
judged AS (
  SELECT v.*, list_sort(list_filter([
      CASE WHEN bad_c THEN 'type:customer_id' END, CASE WHEN bad_p THEN 'type:product_id' END,
      CASE WHEN bad_q THEN 'type:product_quantity' END, CASE WHEN bad_m THEN 'type:payment_means' END,
      CASE WHEN bad_o THEN 'type:order_date' END, CASE WHEN bad_d THEN 'type:delivery_date' END,
      CASE WHEN t_c IS NULL OR t_c = 'NULL' THEN 'not_null:customer_id' END,
      CASE WHEN t_p IS NULL OR t_p = 'NULL' THEN 'not_null:product_id' END,
      CASE WHEN t_q IS NULL OR t_q = 'NULL' THEN 'not_null:product_quantity' END,
      CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN
           (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'foreign_key:customer_id' END,
      CASE WHEN product_id IS NOT NULL AND product_id NOT IN
           (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'foreign_key:product_id' END,
      CASE WHEN order_date >= delivery_date THEN 'check:order_before_delivery' END],
      lambda x: x IS NOT NULL)) AS reasons
  FROM v)
"""

ORDER_FEED_QUARANTINE_SQL = "WITH" + _JUDGE_SQL + """
SELECT feed_id, received_at, payload, reasons FROM judged WHERE len(reasons) > 0
UNION ALL
SELECT feed_id, received_at, payload, ['malformed'] FROM p WHERE NOT is_object
"""

INGEST_ORDER_FEED_SQL = "WITH" + _JUDGE_SQL + """
SELECT feed_id,
       (SELECT max(order_id) FROM shop_orders) + row_number() OVER (ORDER BY received_at, feed_id) AS order_id,
       customer_id, product_id, product_quantity, payment_means, order_date, delivery_date
FROM judged WHERE len(reasons) = 0
"""


def run_ingest_order_feed(feed: DataFrame, orders: DataFrame, customers: DataFrame,
                          products: DataFrame, state_dir: str, products_out: str,
                          batch_id: str) -> DataFrame:
    """Load one feed batch exactly once.

    ``state_dir`` holds this pipeline's bookkeeping: ``loaded`` (feed ids
    already appended), ``orders`` (appended orders, one folder per batch),
    ``quarantine`` and ``identity`` (the last issued order id, kept apart
    from the data).  Feed ids already loaded are skipped, so a rerun
    appends nothing twice.  A failed batch is rerun under the same
    ``batch_id`` before any later batch runs; the rerun ignores its own
    earlier output and overwrites its own folders, so it issues the same ids.
    """
    spark = feed.sparkSession
    state = state_dir.rstrip("/")
    fresh, last = feed, None
    if path_exists(spark, f"{state}/loaded"):
        loaded = spark.read.schema("feed_id long, batch string").parquet(f"{state}/loaded")
        fresh = feed.join(loaded.where(F.col("batch") != str(batch_id)).select("feed_id"), "feed_id", "left_anti")
    if path_exists(spark, f"{state}/identity"):
        issued = spark.read.schema("last_id long, batch string").parquet(f"{state}/identity")
        last = issued.where(F.col("batch") != str(batch_id)).agg(F.max("last_id")).first()[0]
    if last is None:
        last = last_order_id(orders)
    judged = judge_feed(fresh, customers, products).checkpoint(eager=True)
    accepted = number_accepted(judged, int(last)).checkpoint(eager=True)
    append_batch(judged.where(F.size("reasons") > 0).select("feed_id", "received_at", "payload", "reasons"),
                 f"{state}/quarantine", batch_id)
    append_batch(accepted.drop("feed_id"), f"{state}/orders", batch_id)
    deltas = accepted.select("product_id", (-F.col("product_quantity").cast("bigint")).alias("delta"))
    write_once(apply_deltas(products, "product_id", "quantity", deltas), products_out)
    new_last = accepted.agg(F.max("order_id")).first()[0]
    append_batch(spark.createDataFrame([(int(new_last if new_last is not None else last),)], "last_id long"),
                 f"{state}/identity", batch_id)
    append_batch(accepted.select("feed_id"), f"{state}/loaded", batch_id)
    return accepted
