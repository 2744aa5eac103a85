"""Find what changed between two snapshots of a table.

Rows are digested where they lie.  The digests are added up per node of a tree
over the hashed keys; nodes with equal sums hold equal rows and are left out,
and their rows never move.  Each level splits the nodes that differ into
``FANOUT`` smaller ones.  Only rows of nodes that still differ are joined by
key and compared column by column.

Two 64-bit digests stand for a row, so an overlooked change is about as likely
as one in 2 ** 100.  Rows that repeat exactly may let a node look different, which
costs time but changes nothing in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.session import checkpoint_root
from lodgemart.sources.sinks import write_snapshot

FANOUT = 4096
LEVELS = 4
FEW_ROWS = 1_000_000


def _node(key: str, level: int) -> Column:
    """The node of a key on a level; level 0 is the root."""
    return F.pmod(F.xxhash64(F.lit("node"), key), F.lit(FANOUT ** level))


def _digests(rows: DataFrame, key: str, level: int) -> DataFrame:
    # A NULL leaves a hash as it was, so the places of NULLs are hashed too.
    missing = F.concat(*[F.when(F.col(name).isNull(), "1").otherwise("0") for name in sorted(rows.columns)])
    digest = lambda seed: F.sum(F.xxhash64(F.lit(seed), missing, *sorted(rows.columns)).cast("decimal(20,0)"))
    return rows.groupBy(_node(key, level).alias("node")).agg(digest(1).alias("one"), digest(2).alias("two"), F.count("*").alias("n"))


def _within(rows: DataFrame, key: str, level: int, nodes: DataFrame) -> DataFrame:
    """Rows of some nodes, of which there are at most ``FANOUT``."""
    return (rows.withColumn("__node", _node(key, level))
            .join(F.broadcast(nodes.select(F.col("node").alias("__node"))), "__node", "left_semi").select(*rows.columns))


def differing_rows(before: DataFrame, after: DataFrame, key: str, few_rows: int = FEW_ROWS) -> tuple[DataFrame, DataFrame]:
    """The rows of both snapshots that lie in nodes with differences.

    Goes down the tree until few rows are left, or more nodes differ than can be sent to every task.
    """
    checkpoint_root(before.sparkSession)
    for level in range(1, LEVELS + 1):
        old, new = _digests(before, key, level), _digests(after, key, level)
        same = F.col("old.one").eqNullSafe(F.col("new.one")) & F.col("old.two").eqNullSafe(F.col("new.two"))
        nodes = (old.alias("old").join(new.alias("new"), "node", "full").where(~same)
                 .select("node", (F.coalesce("old.n", F.lit(0)) + F.coalesce("new.n", F.lit(0))).alias("n")).checkpoint())
        count, rows = nodes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if count > FANOUT:
            break
        before, after = _within(before, key, level, nodes), _within(after, key, level, nodes)
        if rows <= few_rows:
            break
    return before, after


def changed_rows(before: DataFrame, after: DataFrame, key: str, few_rows: int = FEW_ROWS) -> DataFrame:
    """Every row that was inserted, updated or deleted, with ``change`` and ``changed_columns`` first.

    Deleted rows are shown as they were before, others as they are after.
    """
    if dict(before.dtypes) != dict(after.dtypes):
        raise ValueError("the snapshots have different columns")
    before, after = differing_rows(before, after.select(*before.columns), key, few_rows)
    values = [name for name in before.columns if name != key]
    packed = lambda rows, name: rows.dropDuplicates().select(key, F.struct(F.lit(1).alias("__held"), *values).alias(name))
    both = packed(before, "old").join(packed(after, "new"), key, "full")
    different = F.array_compact(F.array(*[
        F.when(~F.col(f"old.`{name}`").eqNullSafe(F.col(f"new.`{name}`")), name) for name in sorted(values)]).cast("array<string>"))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return (both.withColumns({"__change": change, "__columns": F.when(change == "update", different)
                              .otherwise(F.array().cast("array<string>"))})
            .where((F.col("__change") != "update") | (F.size("__columns") > 0))
            .select(F.col("__change").alias("change"), F.col("__columns").alias("changed_columns"), key,
                    *[F.when(F.col("new").isNull(), F.col(f"old.`{name}`")).otherwise(F.col(f"new.`{name}`")).alias(name)
                      for name in values]))


def table_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """The key of every changed row, with ``change`` and the sorted names of the columns that differ."""
    return changed_rows(before, after, key).select(key, "change", "changed_columns")


def run_table_changes(before: DataFrame, after: DataFrame, key: str, path: str) -> DataFrame:
    """Write the changed rows with all their columns to ``path``, a new location."""
    return write_snapshot(changed_rows(before, after, key), path)
