"""Integrity rules as queries.

Parquet tables accept any row, so keys, checks, value lists, lengths and
foreign keys are enforced by these jobs.  ``violations`` tags every row with
the sorted list of rules it breaks, in one projection plus one join per key
or reference; ``split`` turns that into accepted rows and a quarantine.

Rule names: ``not_null:<col>``, ``primary_key:<key>``, ``foreign_key:<col>``,
``check:<name>``, ``domain:<col>``, ``length:<col>``, ``range:<col>``.  As in
SQL, a NULL passes checks, value lists and references; only ``not_null`` and
the primary key reject it.  Ranges are checked only where a caller names the
``range`` kind, since the columns are wider here than first declared.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.columns import text_key, text_length
from lodgemart.operators.relational import flag_membership
from lodgemart.schema import TableSpec

ALL_KINDS = ("not_null", "primary_key", "foreign_key", "check", "domain", "length")


class ValidationError(Exception):
    """Raised by ``on_error="fail"`` loads when any row breaks a rule."""


def check_condition(check) -> Column:
    """Column that is true when the row breaks ``check`` (NULL passes)."""
    if check.kind == "positive":
        (col,) = check.columns
        bad = F.col(col) <= 0
    elif check.kind == "before":
        start, end = check.columns
        bad = F.col(start) >= F.col(end)
    else:
        raise ValueError(f"unknown check kind {check.kind}")
    return F.coalesce(bad, F.lit(False))


def domain_condition(col: str, allowed: Iterable[str]) -> Column:
    """True when a non-NULL value is outside ``allowed`` (case and trailing
    blanks ignored)."""
    keys = sorted({a.lower() for a in allowed})
    return F.coalesce(~text_key(F.col(col)).isin(keys), F.lit(False))


def length_condition(col: str, max_length: int) -> Column:
    return F.coalesce(text_length(F.col(col)) > max_length, F.lit(False))


def range_condition(col: str, bounds: tuple[int, int]) -> Column:
    return F.coalesce(~F.col(col).between(*bounds), F.lit(False))


def duplicate_key_flag(df: DataFrame, key: str, flag: str) -> DataFrame:
    """Flag rows whose key is held by another distinct row of ``df``."""
    dupes = (df.where(F.col(key).isNotNull())
             .groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
             .where(F.col("__n") > 1).select(F.col(key).alias("__dk")))
    return flag_membership(df, key, dupes, "__dk", flag)


def violations(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None,
               kinds: Iterable[str] = ALL_KINDS, column: str = "violations") -> DataFrame:
    """Add ``column``: sorted array of the rules each row breaks.

    ``df`` should already hold distinct rows; ``parents`` maps parent table
    names to their DataFrames for the foreign-key rules (a reference whose
    parent is not given is not checked).
    """
    kinds = set(kinds)
    parents = parents or {}
    tagged = df
    tags: list[Column] = []
    if "not_null" in kinds:
        for c in spec.required:
            if c != spec.key:
                tags.append(F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")))
    if "primary_key" in kinds and spec.key:
        tagged = duplicate_key_flag(tagged, spec.key, "__pk_dup")
        tags.append(F.when(F.col(spec.key).isNull() | F.col("__pk_dup"),
                           F.lit(f"primary_key:{spec.key}")))
    if "foreign_key" in kinds:
        for i, fk in enumerate(spec.foreign_keys):
            parent = parents.get(fk.parent)
            if parent is None:
                continue
            flag = f"__fk{i}"
            tagged = flag_membership(tagged, fk.column, parent, fk.parent_column, flag)
            tags.append(F.when(F.col(fk.column).isNotNull() & ~F.col(flag),
                               F.lit(f"foreign_key:{fk.column}")))
    if "check" in kinds:
        for chk in spec.checks:
            tags.append(F.when(check_condition(chk), F.lit(f"check:{chk.name}")))
    if "domain" in kinds:
        for c, allowed in spec.domains.items():
            tags.append(F.when(domain_condition(c, allowed), F.lit(f"domain:{c}")))
    if "length" in kinds:
        for c, n in spec.lengths.items():
            tags.append(F.when(length_condition(c, n), F.lit(f"length:{c}")))
    if "range" in kinds:
        for c, bounds in spec.ranges.items():
            tags.append(F.when(range_condition(c, bounds), F.lit(f"range:{c}")))
    helper = [c for c in tagged.columns if c.startswith("__")]
    arr = F.array(*tags) if tags else F.array().cast("array<string>")
    return (tagged.withColumn(column, F.array_sort(F.array_compact(arr)))
            .drop(*helper))


def split(tagged: DataFrame, column: str = "violations") -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``column``, quarantined rows with it)."""
    accepted = tagged.where(F.size(column) == 0).drop(column)
    quarantine = tagged.where(F.size(column) > 0)
    return accepted, quarantine


def validate(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame] | None = None,
             kinds: Iterable[str] = ALL_KINDS, on_error: str = "quarantine"
             ) -> tuple[DataFrame, DataFrame]:
    """Apply a table's rules to a batch of distinct rows.

    ``on_error="fail"`` raises ``ValidationError`` if any row breaks a rule,
    before anything is written (one bad row fails the batch);
    ``"quarantine"`` returns the accepted rows and the violating rows with
    their reasons.
    """
    tagged = violations(df, spec, parents, kinds)
    accepted, quarantine = split(tagged)
    if on_error == "fail":
        bad = quarantine.limit(1).collect()
        if bad:
            raise ValidationError(f"{spec.name}: rows break rules, e.g. {bad[0].asDict()}")
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'fail' or 'quarantine'")
    return accepted, quarantine
