"""Loading rows into declared tables.

``insert_select`` is the set form of ``INSERT INTO t (cols) SELECT ...``:
the rows are matched to the named columns (or to the table's columns by
position), omitted columns take their declared defaults, the identity
column is numbered after the last issued id, and the batch is validated
against the table's rules before it is appended.  ``copy_table`` moves a
table between catalogues or folders.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart import DEFAULT_AS_OF
from lodgemart.functions.columns import as_of_literal
from lodgemart.operators.identity import assign_identity
from lodgemart.operators.integrity import ValidationError, validate
from lodgemart.schema import TableSpec
from lodgemart.sources.tables import conform


def apply_defaults(df: DataFrame, spec: TableSpec, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add the declared default of every table column ``df`` omits.

    Only omitted columns are filled: a column that is present keeps its
    NULLs, as an explicit NULL in an insert does.  The default ``"as_of"``
    is the load's clock; an omitted column without a default is NULL.
    """
    types = dict(spec.columns)
    present = set(df.columns)
    added = {}
    for name, dtype in spec.columns:
        if name in present:
            continue
        default = spec.defaults.get(name)
        value = as_of_literal(as_of) if default == "as_of" else F.lit(default)
        added[name] = value.cast(types[name])
    return df.withColumns(added) if added else df


def insert_select(rows: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None,
                  order_by: Sequence[str] | None = None, last_id: int | None = None,
                  parents: Mapping[str, DataFrame] | None = None, as_of=DEFAULT_AS_OF,
                  on_error: str = "fail") -> tuple[DataFrame, DataFrame]:
    """Prepare ``rows`` for appending to ``spec``'s table.

    ``columns`` names the target column of each input column in order (by
    position when None: the table's columns without its identity key).  The
    identity key, when the table has one and the rows do not carry it, is
    numbered by ``order_by`` after ``last_id``.  Returns (rows to append,
    quarantine); with ``on_error="fail"`` any violation raises instead.
    """
    if columns is None:
        columns = [c for c in spec.column_names if not (spec.identity and c == spec.key)]
        columns = columns[:len(rows.columns)]
    if len(columns) != len(rows.columns):
        raise ValueError(f"{len(rows.columns)} values for {len(columns)} columns")
    named = rows.toDF(*columns)
    if spec.identity and spec.key not in named.columns:
        seed, step = spec.identity
        named = assign_identity(named, list(order_by or columns), spec.key, seed, step, last_id)
    full = conform(apply_defaults(named, spec, as_of), spec)
    return validate(full, spec, parents, on_error=on_error)


def identity_insert(rows: DataFrame, spec: TableSpec, existing: DataFrame) -> tuple[DataFrame, int | None]:
    """Accept caller-supplied keys: refuse the batch if a key is NULL,
    repeated, or already stored, and return the rows with the sequence's new
    last id (the greatest key now stored)."""
    key = spec.key
    keys = rows.select(key)
    bad_null = keys.where(F.col(key).isNull()).limit(1).count() > 0
    repeated = keys.groupBy(key).count().where(F.col("count") > 1).limit(1).count() > 0
    taken = keys.join(existing.select(key), key, "left_semi").limit(1).count() > 0
    if bad_null or repeated or taken:
        raise ValidationError(f"{spec.name}: supplied {key} values are NULL, repeated or taken")
    last = existing.select(key).unionByName(keys).agg(F.max(key)).first()[0]
    return rows, (int(last) if last is not None else None)


def copy_table(spark: SparkSession, source: str, target: str, mode: str = "append") -> DataFrame:
    """Copy a catalogue table (``db.table``) or a Parquet folder to another,
    and return the target read back."""
    is_path = "/" in source or source.endswith(".parquet")
    df = spark.read.parquet(source) if is_path else spark.table(source)
    if "/" in target or target.endswith(".parquet"):
        df.write.mode(mode).parquet(target)
        return spark.read.parquet(target)
    df.write.mode(mode).saveAsTable(target)
    return spark.table(target)
