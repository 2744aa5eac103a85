"""Data-quality reports and validated loads over both databases.

Every report is driven by the declared ``TableSpec``s in ``lodgemart.schema``,
so a rule is written once and checked everywhere.  Rows repeated exactly
count once.  Each table is scanned once per report; the per-table results
are unioned, never joined to each other.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.columns import text_length
from lodgemart.operators.integrity import (
    ALL_KINDS, ValidationError, check_condition, domain_condition, length_condition, range_condition, split,
    violations,
)
from lodgemart.operators.loading import insert_select
from lodgemart.operators.referential import assert_unblocked
from lodgemart.operators.relational import distinct_rows
from lodgemart.schema import (
    ALL_TABLES, BOOKING_PAYMENTS, BOOKINGS, ROOM_STRUCTURES, SHOP_ORDERS, SPECS, TableSpec,
)
from lodgemart.session import checkpoint_root
from lodgemart.sources.sinks import write_new
from lodgemart.sources.tables import read_table

KEYED_TABLES = [s for s in ALL_TABLES if s.key]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _tables(spark: SparkSession, base: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}


# --------------------------------------------------------------------------
# Column-level reports
# --------------------------------------------------------------------------

def missing_required_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULL counts of every required column (keys included), zeros kept."""
    frames = []
    for spec in ALL_TABLES:
        cols = list(spec.not_null)
        # Rows with every value present count zero everywhere, so only rows
        # missing something are de-duplicated.
        any_null = F.lit(False)
        for c in cols:
            any_null = any_null | F.col(c).isNull()
        gaps = distinct_rows(tables[spec.name].where(any_null))
        counts = gaps.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows"))
            for c in cols])).alias("s"))
        frames.append(stacked.select(F.lit(spec.name).alias("table_name"), "s.column_name",
                                     "s.null_rows"))
    return _union(frames)


def missing_required_values_query(spark: SparkSession, base: str) -> DataFrame:
    return missing_required_values(_tables(spark, base, [s.name for s in ALL_TABLES]))


def _missing_sql() -> str:
    parts = []
    for spec in ALL_TABLES:
        for c in spec.not_null:
            parts.append(f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, "
                         f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows "
                         f"FROM (SELECT DISTINCT * FROM {spec.name})")
    return "\nUNION ALL\n".join(parts)


MISSING_REQUIRED_VALUES_SQL = _missing_sql()


def duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Key values stored more than once, with how many stored and distinct
    rows hold them (1 distinct row means harmless exact copies).

    Rows are first counted per distinct row, then per key: both steps are
    hash aggregates with map-side partial aggregation.
    """
    frames = []
    for spec in KEYED_TABLES:
        df = tables[spec.name]
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
        per_key = (per_row.where(F.col(spec.key).isNotNull())
                   .groupBy(spec.key)
                   .agg(F.sum("__copies").cast("bigint").alias("stored_rows"),
                        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"))
                   .where(F.col("stored_rows") > 1))
        frames.append(per_key.select(F.lit(spec.name).alias("table_name"),
                                     F.col(spec.key).cast("bigint").alias("key_value"),
                                     "stored_rows", "distinct_rows"))
    return _union(frames)


def duplicate_keys_query(spark: SparkSession, base: str) -> DataFrame:
    return duplicate_keys(_tables(spark, base, [s.name for s in KEYED_TABLES]))


DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, {s.key} AS key_value, CAST(count(*) AS BIGINT) AS stored_rows, "
    f"CAST(count(DISTINCT {s.name}) AS BIGINT) AS distinct_rows FROM {s.name} "
    f"WHERE {s.key} IS NOT NULL GROUP BY {s.key} HAVING count(*) > 1"
    for s in KEYED_TABLES)


def domain_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Values outside the fixed lists (case and trailing blanks ignored)."""
    frames = []
    for spec in ALL_TABLES:
        for col, allowed in spec.domains.items():
            d = distinct_rows(tables[spec.name].select(spec.key, col))
            frames.append(d.where(domain_condition(col, allowed)).select(
                F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("key_value"),
                F.lit(col).alias("column_name"), F.col(col).alias("value")))
    return _union(frames)


def domain_violations_query(spark: SparkSession, base: str) -> DataFrame:
    names = [s.name for s in ALL_TABLES if s.domains]
    return domain_violations(_tables(spark, base, names))


def _domain_sql() -> str:
    parts = []
    for spec in ALL_TABLES:
        for col, allowed in spec.domains.items():
            lst = ", ".join(f"'{a.lower()}'" for a in allowed)
            parts.append(f"SELECT DISTINCT '{spec.name}' AS table_name, {spec.key} AS key_value, "
                         f"'{col}' AS column_name, {col} AS value FROM {spec.name} "
                         f"WHERE {col} IS NOT NULL AND lower(rtrim({col})) NOT IN ({lst})")
    return "\nUNION ALL\n".join(parts)


DOMAIN_VIOLATIONS_SQL = _domain_sql()


def nonpositive_amounts(room_structures: DataFrame, payments: DataFrame) -> DataFrame:
    """Day prices and payment amounts that are not greater than zero."""
    frames = []
    for spec, df in ((ROOM_STRUCTURES, room_structures), (BOOKING_PAYMENTS, payments)):
        for chk in spec.checks:
            if chk.kind != "positive":
                continue
            (col,) = chk.columns
            d = distinct_rows(df.select(spec.key, col))
            frames.append(d.where(check_condition(chk)).select(
                F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("key_value"),
                F.lit(col).alias("column_name"), F.col(col).alias("value")))
    return _union(frames)


def nonpositive_amounts_query(spark: SparkSession, base: str) -> DataFrame:
    return nonpositive_amounts(read_table(spark, base, "room_structures"),
                               read_table(spark, base, "booking_payments"))


NONPOSITIVE_AMOUNTS_SQL = """
SELECT DISTINCT 'room_structures' AS table_name, structure_id AS key_value, 'day_price' AS column_name,
       day_price AS value FROM room_structures WHERE day_price <= 0
UNION ALL
SELECT DISTINCT 'booking_payments', confirmation_id, 'amount_paid', amount_paid
FROM booking_payments WHERE amount_paid <= 0
"""


def date_order_violations(bookings: DataFrame, orders: DataFrame) -> DataFrame:
    """Bookings not entering before exit, orders not placed before delivery."""
    frames = []
    for spec, df in ((BOOKINGS, bookings), (SHOP_ORDERS, orders)):
        for chk in spec.checks:
            if chk.kind != "before":
                continue
            start, end = chk.columns
            d = distinct_rows(df.select(spec.key, start, end))
            frames.append(d.where(check_condition(chk)).select(
                F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("key_value"),
                F.col(start).alias("start_value"), F.col(end).alias("end_value")))
    return _union(frames)


def date_order_violations_query(spark: SparkSession, base: str) -> DataFrame:
    return date_order_violations(read_table(spark, base, "bookings"),
                                 read_table(spark, base, "shop_orders"))


DATE_ORDER_VIOLATIONS_SQL = """
SELECT DISTINCT 'bookings' AS table_name, id AS key_value, entry_date AS start_value,
       exit_date AS end_value FROM bookings WHERE entry_date >= exit_date
UNION ALL
SELECT DISTINCT 'shop_orders', order_id, order_date, delivery_date FROM shop_orders
WHERE order_date >= delivery_date
"""


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every non-NULL reference without a parent row, per relation, with
    the number of distinct child rows holding it.

    Only the distinct references meet the parents, those of all relations at
    once.  The rows that hold one without a parent are then read back and
    de-duplicated.
    """
    relations = [(spec, fk) for spec in ALL_TABLES for fk in spec.foreign_keys]
    held, parents = [], []
    for number, (spec, fk) in enumerate(relations):
        rows = tables[spec.name]
        # Rows equal in their key are copies; without a key the whole row counts.
        row = F.col(spec.key).cast("string") if spec.key else F.to_json(F.struct(*rows.columns))
        relation = F.lit(number).alias("relation")
        held.append(rows.where(F.col(fk.column).isNotNull())
                    .select(relation, F.col(fk.column).cast("bigint").alias("missing_key"), row.alias("row")))
        parents.append(tables[fk.parent].select(relation, F.col(fk.parent_column).cast("bigint").alias("missing_key")))
    held, on = _union(held), ["relation", "missing_key"]
    missing = held.select(*on).distinct().join(_union(parents), on, "left_anti")
    orphans = distinct_rows(held.join(missing, on, "left_semi")).groupBy(*on).agg(F.count("*").alias("child_rows"))
    name = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("relation") + 1)
    return orphans.select(name([spec.name for spec, _ in relations]).alias("child_table"),
                          name([fk.column for _, fk in relations]).alias("child_column"), "missing_key", "child_rows")


def orphan_references_query(spark: SparkSession, base: str) -> DataFrame:
    return orphan_references(_tables(spark, base, [s.name for s in ALL_TABLES]))


def _orphan_sql() -> str:
    parts = []
    for spec in ALL_TABLES:
        for fk in spec.foreign_keys:
            parts.append(
                f"SELECT '{spec.name}' AS child_table, '{fk.column}' AS child_column, "
                f"c.{fk.column} AS missing_key, CAST(count(*) AS BIGINT) AS child_rows "
                f"FROM (SELECT DISTINCT * FROM {spec.name}) c WHERE c.{fk.column} IS NOT NULL "
                f"AND NOT EXISTS (SELECT 1 FROM {fk.parent} p WHERE p.{fk.parent_column} = c.{fk.column}) "
                f"GROUP BY c.{fk.column}")
    return "\nUNION ALL\n".join(parts)


ORPHAN_REFERENCES_SQL = _orphan_sql()


def length_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct text values longer than the declared length (characters,
    trailing blanks dropped), with how many distinct rows hold each."""
    frames = []
    for spec in ALL_TABLES:
        if not spec.lengths:
            continue
        cols = list(spec.lengths.items())
        too_long = reduce(or_, [length_condition(c, n) for c, n in cols])
        d = distinct_rows(tables[spec.name].where(too_long))
        # One pass per table: each row yields one entry per too-long column.
        entries = F.array_compact(F.array(*[
            F.when(text_length(F.col(c)) > n,
                   F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                            F.lit(n).alias("max_length")))
            for c, n in cols]))
        exploded = d.select(F.explode(entries).alias("e")).select("e.*")
        frames.append(exploded.groupBy("column_name", "value", "max_length")
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(spec.name).alias("table_name"), "column_name", "value",
                              text_length(F.col("value")).cast("int").alias("value_length"),
                              F.col("max_length").cast("int").alias("max_length"),
                              F.col("rows").cast("bigint").alias("rows")))
    return _union(frames)


def length_violations_query(spark: SparkSession, base: str) -> DataFrame:
    return length_violations(_tables(spark, base, [s.name for s in ALL_TABLES if s.lengths]))


def _length_sql() -> str:
    parts = []
    for spec in ALL_TABLES:
        for c, n in spec.lengths.items():
            parts.append(
                f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, {c} AS value, "
                f"CAST(length(rtrim({c})) AS INTEGER) AS value_length, {n} AS max_length, "
                f"CAST(count(*) AS BIGINT) AS rows FROM (SELECT DISTINCT * FROM {spec.name}) "
                f"WHERE length(rtrim({c})) > {n} GROUP BY {c}")
    return "\nUNION ALL\n".join(parts)


LENGTH_VIOLATIONS_SQL = _length_sql()


def range_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Numbers outside the range of their declared column type, one row per stored row and column."""
    frames = []
    for spec in ALL_TABLES:
        if not spec.ranges:
            continue
        outside = reduce(or_, [range_condition(c, bounds) for c, bounds in spec.ranges.items()])
        entries = F.array_compact(F.array(*[
            F.when(range_condition(c, (low, high)),
                   F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("value"),
                            F.lit(low).cast("bigint").alias("min_value"),
                            F.lit(high).cast("bigint").alias("max_value")))
            for c, (low, high) in spec.ranges.items()]))
        frames.append(distinct_rows(tables[spec.name].where(outside))
                      .select(F.lit(spec.name).alias("table_name"), F.col(spec.key).alias("key_value"),
                              F.explode(entries).alias("e"))
                      .select("table_name", "key_value", "e.*"))
    return _union(frames)


def range_violations_query(spark: SparkSession, base: str) -> DataFrame:
    return range_violations(_tables(spark, base, [s.name for s in ALL_TABLES if s.ranges]))


RANGE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, {s.key} AS key_value, '{c}' AS column_name, CAST({c} AS BIGINT) AS value, "
    f"CAST({low} AS BIGINT) AS min_value, CAST({high} AS BIGINT) AS max_value "
    f"FROM (SELECT DISTINCT * FROM {s.name}) WHERE {c} < {low} OR {c} > {high}"
    for s in ALL_TABLES for c, (low, high) in s.ranges.items())


# --------------------------------------------------------------------------
# Validated loads
# --------------------------------------------------------------------------

LOAD_KINDS = ("not_null", "primary_key", "foreign_key", "check")


def load_violations(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame],
                    kinds=LOAD_KINDS) -> DataFrame:
    """``(key, violations)`` for distinct rows breaking at least one rule.

    The distinct rows are kept, since repeated keys are counted among them
    and then flagged in them: the table is read and de-duplicated once.
    """
    checkpoint_root(df.sparkSession)
    tagged = violations(distinct_rows(df).checkpoint(), spec, parents, kinds)
    return tagged.where(F.size("violations") > 0).select(spec.key, "violations")


def load_bookings(bookings: DataFrame, rooms: DataFrame, guests: DataFrame) -> DataFrame:
    """Bookings that break a key, reference or date rule, with every rule
    they break."""
    return load_violations(bookings, BOOKINGS, {"rooms": rooms, "guests": guests})


def load_bookings_query(spark: SparkSession, base: str) -> DataFrame:
    return load_bookings(read_table(spark, base, "bookings"), read_table(spark, base, "rooms", ["id"]),
                         read_table(spark, base, "guests", ["id"]))


LOAD_BOOKINGS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bookings),
d AS (SELECT id FROM b WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1),
v AS (
  SELECT b.id, list_sort(list_filter([
      CASE WHEN b.room_id IS NULL THEN 'not_null:room_id' END,
      CASE WHEN b.client_id IS NULL THEN 'not_null:client_id' END,
      CASE WHEN b.id IS NULL OR b.id IN (SELECT id FROM d) THEN 'primary_key:id' END,
      CASE WHEN b.room_id IS NOT NULL AND b.room_id NOT IN (SELECT id FROM rooms WHERE id IS NOT NULL)
           THEN 'foreign_key:room_id' END,
      CASE WHEN b.client_id IS NOT NULL AND b.client_id NOT IN (SELECT id FROM guests WHERE id IS NOT NULL)
           THEN 'foreign_key:client_id' END,
      CASE WHEN b.entry_date >= b.exit_date THEN 'check:entry_before_exit' END], lambda x: x IS NOT NULL))
    AS violations
  FROM b)
SELECT id, violations FROM v WHERE len(violations) > 0
"""


def load_payments(payments: DataFrame, bookings: DataFrame, guests: DataFrame) -> DataFrame:
    """Distinct payments that break their key, amount check or references."""
    return load_violations(payments, BOOKING_PAYMENTS, {"bookings": bookings, "guests": guests})


def load_payments_query(spark: SparkSession, base: str) -> DataFrame:
    return load_payments(read_table(spark, base, "booking_payments"),
                         read_table(spark, base, "bookings", ["id"]),
                         read_table(spark, base, "guests", ["id"]))


LOAD_PAYMENTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM booking_payments),
d AS (SELECT confirmation_id FROM p WHERE confirmation_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
v AS (
  SELECT p.confirmation_id, list_sort(list_filter([
      CASE WHEN p.booking_id IS NULL THEN 'not_null:booking_id' END,
      CASE WHEN p.confirmation_id IS NULL OR p.confirmation_id IN (SELECT confirmation_id FROM d)
           THEN 'primary_key:confirmation_id' END,
      CASE WHEN p.amount_paid <= 0 THEN 'check:amount_paid_positive' END,
      CASE WHEN p.booking_id IS NOT NULL AND p.booking_id NOT IN (SELECT id FROM bookings WHERE id IS NOT NULL)
           THEN 'foreign_key:booking_id' END,
      CASE WHEN p.client_id IS NOT NULL AND p.client_id NOT IN (SELECT id FROM guests WHERE id IS NOT NULL)
           THEN 'foreign_key:client_id' END], lambda x: x IS NOT NULL)) AS violations
  FROM p)
SELECT confirmation_id, violations FROM v WHERE len(violations) > 0
"""


def load_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The orders as a fresh load would store them: numbered in order of their
    present ids, checked against every rule, with the rules that each row breaks."""
    values = [name for name in SHOP_ORDERS.column_names if name != SHOP_ORDERS.key]
    rows = distinct_rows(orders.select(*SHOP_ORDERS.column_names)).withColumnRenamed(SHOP_ORDERS.key, "present_id")
    accepted, refused = insert_select(rows.select(*values, "present_id"), SHOP_ORDERS, [*values, "present_id"],
                                      order_by=["present_id", *values], on_error="quarantine",
                                      parents={"customers": customers, "products": products})
    return accepted.withColumn("violations", F.array().cast("array<string>")).unionByName(refused)


def load_orders_query(spark: SparkSession, base: str) -> DataFrame:
    return load_orders(read_table(spark, base, "shop_orders"), read_table(spark, base, "customers", ["customer_id"]),
                       read_table(spark, base, "products", ["product_id"]))


LOAD_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders)
SELECT 99 + row_number() OVER (ORDER BY order_id NULLS FIRST, customer_id NULLS FIRST, product_id NULLS FIRST,
         product_quantity NULLS FIRST, payment_means NULLS FIRST, order_date NULLS FIRST, delivery_date NULLS FIRST) AS order_id,
       customer_id, product_id, product_quantity, payment_means, order_date, delivery_date,
       list_sort(list_filter([
         CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END,
         CASE WHEN product_id IS NULL THEN 'not_null:product_id' END,
         CASE WHEN product_quantity IS NULL THEN 'not_null:product_quantity' END,
         CASE WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'foreign_key:customer_id' END,
         CASE WHEN product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) THEN 'foreign_key:product_id' END,
         CASE WHEN order_date >= delivery_date THEN 'check:order_before_delivery' END,
         CASE WHEN length(rtrim(payment_means)) > 20 THEN 'length:payment_means' END], lambda x: x IS NOT NULL)) AS violations
FROM o
"""


def run_validated_load(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame],
                       accepted_path: str, quarantine_path: str, on_error: str = "quarantine",
                       kinds=LOAD_KINDS) -> tuple[DataFrame, DataFrame]:
    """Validate a batch and write accepted rows and the quarantine.

    The tagged batch is checkpointed once so both outputs come from the
    same evaluation.  With ``on_error="fail"`` any violation raises before
    anything is written.
    """
    checkpoint_root(df.sparkSession)
    tagged = violations(distinct_rows(df).checkpoint(), spec, parents, kinds).checkpoint(eager=True)
    accepted, quarantine = split(tagged)
    if on_error == "fail":
        bad = quarantine.limit(1).collect()
        if bad:
            raise ValidationError(f"{spec.name}: load refused, e.g. {bad[0].asDict()}")
    write_new(accepted, accepted_path)
    write_new(quarantine, quarantine_path)
    spark = df.sparkSession
    return spark.read.parquet(accepted_path), spark.read.parquet(quarantine_path)


def validate_all_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every declared rule of all eleven tables in one pass per table.

    Returns the quarantine of every table: ``table_name``, the row's key (or
    NULL for the keyless address table), the row as JSON text and its
    sorted violations.  Accepted rows are those not listed; ``run_validate_all``
    writes both sides per table.
    """
    frames = []
    for spec in ALL_TABLES:
        parents = {fk.parent: tables[fk.parent] for fk in spec.foreign_keys}
        tagged = violations(distinct_rows(tables[spec.name]), spec, parents, ALL_KINDS)
        key = F.col(spec.key).cast("bigint") if spec.key else F.lit(None).cast("bigint")
        data_cols = [c for c in tagged.columns if c != "violations"]
        frames.append(tagged.where(F.size("violations") > 0).select(
            F.lit(spec.name).alias("table_name"), key.alias("key_value"),
            F.to_json(F.struct(*data_cols)).alias("row"), "violations"))
    return _union(frames)


def validate_all_tables_query(spark: SparkSession, base: str) -> DataFrame:
    return validate_all_tables(_tables(spark, base, [s.name for s in ALL_TABLES]))


def run_validate_all(tables: Mapping[str, DataFrame], out_dir: str) -> dict[str, tuple[str, str]]:
    """Write ``<out_dir>/<table>/accepted`` and ``.../quarantine`` for every
    table; returns the written paths."""
    written = {}
    for spec in ALL_TABLES:
        parents = {fk.parent: tables[fk.parent] for fk in spec.foreign_keys}
        acc = f"{out_dir.rstrip('/')}/{spec.name}/accepted"
        qua = f"{out_dir.rstrip('/')}/{spec.name}/quarantine"
        run_validated_load(tables[spec.name], spec, parents, acc, qua, "quarantine", ALL_KINDS)
        written[spec.name] = (acc, qua)
    return written


# --------------------------------------------------------------------------
# Restricted deletes
# --------------------------------------------------------------------------

NO_ACTION_PARENTS = ("room_structures", "rooms", "bookings", "products")
ROW_RULES = ("not_null", "check", "domain", "length")


def restrict_deletes(tables: Mapping[str, DataFrame], deletions: DataFrame) -> DataFrame:
    """Children that forbid deleting the named parents under no-action rules.

    ``deletions`` holds ``(parent_table, key)``.  One row per named parent
    key and child table with referring rows; an empty result means the
    delete may proceed.
    """
    frames = []
    for spec in ALL_TABLES:
        for fk in spec.foreign_keys:
            if fk.on_delete != "no_action":
                continue
            keys = (deletions.where(F.col("parent_table") == fk.parent)
                    .select(F.col("key").alias("__del")))
            child = tables[spec.name]
            # Only referring rows are de-duplicated.
            hits = distinct_rows(child.join(keys, child[fk.column] == keys["__del"], "left_semi"))
            hits = hits.select(F.col(fk.column).alias("__del"))
            frames.append(hits.groupBy("__del").agg(F.count(F.lit(1)).alias("child_rows")).select(
                F.lit(fk.parent).alias("parent_table"), F.col("__del").cast("bigint").alias("parent_key"),
                F.lit(spec.name).alias("child_table"), F.col("child_rows").cast("bigint")))
    return _union(frames)


def invalid_parent_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(parent_table, key)`` of parent rows that break their own table's
    row rules (required values, checks, value lists, lengths) -- the usual
    candidates of a clean-up delete."""
    frames = []
    for name in NO_ACTION_PARENTS:
        spec = SPECS[name]
        tagged = violations(tables[name], spec, None, ROW_RULES)
        frames.append(tagged.where(F.size("violations") > 0).select(
            F.lit(name).alias("parent_table"), F.col(spec.key).cast("bigint").alias("key")))
    return _union(frames).distinct()


def restrict_deletes_query(spark: SparkSession, base: str) -> DataFrame:
    names = {s.name for s in ALL_TABLES if any(fk.on_delete == "no_action" for fk in s.foreign_keys)}
    tables = _tables(spark, base, sorted(names | set(NO_ACTION_PARENTS)))
    return restrict_deletes(tables, invalid_parent_rows(tables))


RESTRICT_DELETES_SQL = """
WITH del AS (
  SELECT DISTINCT 'room_structures' AS parent_table, structure_id AS key FROM room_structures
  WHERE room_type IS NULL OR day_price IS NULL OR length IS NULL OR breadth IS NULL
     OR number_of_occupants IS NULL OR number_of_beds IS NULL OR bed_type IS NULL
     OR number_of_fans IS NULL OR day_price <= 0
     OR lower(rtrim(room_type)) NOT IN ('single', 'double', 'mega', 'enterprise')
     OR length(rtrim(room_type)) > 20 OR length(rtrim(bed_type)) > 20
  UNION
  SELECT 'rooms', id FROM rooms
  WHERE structure_id IS NULL OR floor_location IS NULL
     OR lower(rtrim(floor_location)) NOT IN ('first-floor', 'last-floor')
     OR length(rtrim(floor_location)) > 20
  UNION
  SELECT 'bookings', id FROM bookings
  WHERE room_id IS NULL OR client_id IS NULL OR entry_date >= exit_date
  UNION
  SELECT 'products', product_id FROM products
  WHERE product_name IS NULL OR unit_price IS NULL OR quantity IS NULL
     OR length(rtrim(product_name)) > 50),
rel AS (
  SELECT 'room_structures' AS parent_table, 'rooms' AS child_table, structure_id AS ref
  FROM (SELECT DISTINCT * FROM rooms)
  UNION ALL SELECT 'rooms', 'bookings', room_id FROM (SELECT DISTINCT * FROM bookings)
  UNION ALL SELECT 'bookings', 'booking_payments', booking_id FROM (SELECT DISTINCT * FROM booking_payments)
  UNION ALL SELECT 'bookings', 'cancelled_bookings', booking_id FROM (SELECT DISTINCT * FROM cancelled_bookings)
  UNION ALL SELECT 'products', 'shop_orders', product_id FROM (SELECT DISTINCT * FROM shop_orders))
SELECT d.parent_table, d.key AS parent_key, r.child_table, CAST(count(*) AS BIGINT) AS child_rows
FROM del d JOIN rel r ON r.parent_table = d.parent_table AND r.ref = d.key
GROUP BY 1, 2, 3
"""


def run_restricted_delete(tables: Mapping[str, DataFrame], deletions: DataFrame,
                          parent_outputs: Mapping[str, str]) -> None:
    """Delete the named parent rows, or refuse the whole delete (writing
    nothing) when any child still refers to one of them."""
    assert_unblocked(restrict_deletes(tables, deletions), "delete")
    for name, path in parent_outputs.items():
        spec = SPECS[name]
        keys = deletions.where(F.col("parent_table") == name).select(F.col("key").alias("__del"))
        kept = tables[name].join(keys, F.col(spec.key) == F.col("__del"), "left_anti")
        write_new(kept, path)

