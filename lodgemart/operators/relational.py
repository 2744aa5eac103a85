"""Relational building blocks.

These compose built-in operators only.  Lookups are left joins on a unique
dimension key, so they never fan out; Catalyst broadcasts the dimension when
its estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and AQE
re-plans from the real size, falling back to a sort-merge join otherwise.
Aggregates run a partial (map-side) step before the shuffle, which keeps a
hot key -- one product with a third of all orders -- from landing whole on
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows repeated exactly count once.

    The shuffle hashes whole rows, so it stays balanced even when one key
    (a booking, a product) holds a large share of the rows.  Rows equal in
    their table's key are copies, so callers select the key and the columns
    they need first.
    """
    return df.dropDuplicates()


def flag_membership(df: DataFrame, column: str, keys: DataFrame, key_column: str,
                    flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``df[column]`` is among ``keys``.

    A left join against the distinct keys, so the row count never changes.
    """
    hits = (keys.where(F.col(key_column).isNotNull())
            .select(F.col(key_column).alias("__fm_key")).distinct()
            .withColumn("__fm_hit", F.lit(True)))
    joined = df.join(hits, df[column] == hits["__fm_key"], "left")
    return (joined.withColumn(flag, F.coalesce(F.col("__fm_hit"), F.lit(False)))
            .drop("__fm_key", "__fm_hit"))


def lookup(df: DataFrame, dim: DataFrame, left_key: str, right_key: str,
           columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Fetch ``columns`` of ``dim`` by key; NULL on a miss.

    ``dim`` must be unique on ``right_key`` (true of every declared primary
    key), so the join keeps one row per input row.
    """
    picked = dim.select(F.col(right_key).alias("__lk"),
                        *[F.col(c).alias(prefix + c) for c in columns])
    return df.join(picked, df[left_key] == picked["__lk"], "left").drop("__lk")


def apply_deltas(balances: DataFrame, key: str, balance: str, deltas: DataFrame,
                 delta: str = "delta") -> DataFrame:
    """Add signed quantities to a per-key balance.

    ``deltas`` holds ``(key, delta)`` rows in any number and order; they are
    summed per key first (partial aggregation before the shuffle), then
    joined to the balances, so applying two batches in turn equals applying
    their union once.  Keys absent from ``balances`` change nothing.
    """
    totals = (deltas.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.sum(delta).cast("bigint").alias("__total")))
    joined = balances.join(totals, key, "left")
    return joined.withColumn(
        balance, (F.col(balance).cast("bigint") + F.coalesce(F.col("__total"), F.lit(0)))
    ).drop("__total")


def latest_per_key(df: DataFrame, key: str, order: Sequence[Column],
                   carry: Sequence[str], prefix: str = "latest_") -> DataFrame:
    """Per ``key``, the row that is greatest by ``order`` (compared left to
    right), returning ``key`` and ``carry`` columns prefixed.

    Computed as ``max`` of a struct, a hash aggregate with a map-side partial
    step, instead of sorting every key's rows under a window.
    """
    fields = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    payload = [F.col(c).alias(c) for c in carry]
    best = F.max(F.struct(*fields, *payload)).alias("__best")
    agg = df.groupBy(key).agg(best)
    return agg.select(key, *[F.col(f"__best.{c}").alias(prefix + c) for c in carry])


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows by ``order`` (a unique ordering), as a top-k
    (``TakeOrderedAndProject``) rather than a full sort."""
    return df.orderBy(*order).limit(k)


def nights_clipped(entry: Column, exit_: Column, first: Column, last: Column) -> Column:
    """Array of the calendar nights ``d`` with date(entry) <= d < date(exit),
    clipped to ``[first, last]``; empty when the stay misses the range.

    Clipping bounds the explosion of a dirty stay to the range's length.
    """
    lo = F.greatest(F.to_date(entry), first)
    hi = F.least(F.date_sub(F.to_date(exit_), 1), last)
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on the rows where ``cond`` is true, as one SQL UPDATE.

    Every right-hand side sees the old values (one projection), and a row
    whose condition is NULL is left unchanged.
    """
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({
        c: F.when(hit, value.cast(df.schema[c].dataType)).otherwise(F.col(c))
        for c, value in assignments.items()})


def delete_where(df: DataFrame, cond: Column | None = None) -> DataFrame:
    """Rows left after deleting those where ``cond`` is true; rows where it
    is NULL stay, and no condition deletes every row."""
    if cond is None:
        return df.limit(0)
    return df.where(~F.coalesce(cond, F.lit(False)))
