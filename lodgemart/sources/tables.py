"""Table readers.

Tables are Parquet, one dataset per table under a base folder
(``<base>/<name>.parquet``).  ``read_table`` conforms the stored columns to
the declared schema, so a job sees ``bigint`` keys, ``decimal(19,4)`` money
and zone-free timestamps whatever the writer used; the casts are no-ops when
types already match and Catalyst drops them.  Selecting only the columns a
job needs keeps the Parquet scan pruned.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.schema import SPECS, TableSpec


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, spec: TableSpec, columns: Iterable[str] | None = None) -> DataFrame:
    """Project ``df`` onto the declared columns and types of ``spec``; columns it lacks are NULL."""
    wanted = list(columns) if columns is not None else spec.column_names
    types = dict(spec.columns)
    present = set(df.columns)
    exprs = []
    for name in wanted:
        if name in present:
            col = F.col(name)
            if df.schema[name].dataType != types[name]:
                col = col.cast(types[name])
            exprs.append(col.alias(name))
        else:
            exprs.append(F.lit(None).cast(types[name]).alias(name))
    return df.select(*exprs)


def read_table(spark: SparkSession, base: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read one declared table, conformed to its schema.

    A stored table without one of the wanted columns, renamed perhaps, is an error.
    """
    stored = spark.read.parquet(table_path(base, name))
    columns = list(columns) if columns is not None else SPECS[name].column_names
    missing = [column for column in columns if column not in stored.columns]
    if missing:
        raise ValueError(f"table {name} has no column {', '.join(missing)}")
    return conform(stored, SPECS[name], columns)


def read_tables(spark: SparkSession, base: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, base, n) for n in names}


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a table that has no declared spec (a source system's table)."""
    return spark.read.parquet(table_path(base, name))
