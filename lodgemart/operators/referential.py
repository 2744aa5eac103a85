"""Referential actions as set-based jobs.

Deleting or re-keying a parent reaches its children through the action each
foreign key declares: ``no_action`` refuses the change while children refer
to it, ``cascade`` deletes (or re-keys) the children, ``set_null`` and
``set_default`` repoint them.  Every action is one join against the distinct
changed keys, so the child row count never fans out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.operators.relational import flag_membership


class RestrictViolation(Exception):
    """A delete or re-key refused because children still refer to it."""


def _keys(deleted: DataFrame, key: str) -> DataFrame:
    return deleted.select(F.col(key).alias("__del")).where(F.col("__del").isNotNull()).distinct()


def delete_cascade(child: DataFrame, fk: str, deleted: DataFrame, key: str) -> DataFrame:
    """Children without those referring to a deleted key."""
    gone = _keys(deleted, key)
    return child.join(gone, child[fk] == gone["__del"], "left_anti")


def set_null(child: DataFrame, fk: str, deleted: DataFrame, key: str) -> DataFrame:
    """Children keep their rows; references to deleted keys become NULL."""
    flagged = flag_membership(child, fk, deleted, key, "__hit")
    return (flagged.withColumn(fk, F.when(F.col("__hit"), F.lit(None).cast(child.schema[fk].dataType))
                               .otherwise(F.col(fk)))
            .drop("__hit"))


def set_default(child: DataFrame, fk: str, deleted: DataFrame, key: str, default) -> DataFrame:
    """Children keep their rows; references to deleted keys take ``default``."""
    flagged = flag_membership(child, fk, deleted, key, "__hit")
    return (flagged.withColumn(fk, F.when(F.col("__hit"), F.lit(default).cast(child.schema[fk].dataType))
                               .otherwise(F.col(fk)))
            .drop("__hit"))


def update_cascade(child: DataFrame, fk: str, key_map: DataFrame,
                   old: str = "old_id", new: str = "new_id") -> DataFrame:
    """Carry changed parent keys into the children (``key_map`` unique on
    ``old``)."""
    mapping = key_map.select(F.col(old).alias("__old"), F.col(new).alias("__new"))
    joined = child.join(mapping, child[fk] == mapping["__old"], "left")
    return (joined.withColumn(fk, F.coalesce(F.col("__new"), F.col(fk)).cast(child.schema[fk].dataType))
            .drop("__old", "__new"))


def blocking_children(child: DataFrame, fk: str, deleted: DataFrame, key: str) -> DataFrame:
    """``(parent_key, child_rows)`` for deleted keys that children still
    refer to; distinct child rows are counted."""
    gone = _keys(deleted, key)
    hits = child.join(gone, child[fk] == gone["__del"], "inner").dropDuplicates()
    return hits.groupBy(F.col("__del").alias("parent_key")).agg(
        F.count(F.lit(1)).alias("child_rows"))


def assert_unblocked(blocking: DataFrame, what: str) -> None:
    """Raise ``RestrictViolation`` if ``blocking`` has any row."""
    sample = blocking.limit(5).collect()
    if sample:
        raise RestrictViolation(f"{what} refused; blocked by {[r.asDict() for r in sample]}")
