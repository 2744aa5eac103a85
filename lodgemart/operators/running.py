"""Running counts and sums per key that stay balanced under skew.

A window partitioned by the key would put every row of a hot key -- one
booking holding a third of all payments, say -- into one task.  Instead the
rows are range partitioned on (key, order), which splits a hot key's rows
over consecutive partitions, and checkpointed so the split stays fixed.
Each partition computes the running values of its own rows per key; a key
whose rows began in earlier partitions then gets their totals added.  Only
a key that is the first in its partition can continue from earlier
partitions, and only from partitions where it is the last key, so the
carry-ins come from one summary row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.operators.identity import range_partitions
from lodgemart.session import checkpoint_root


def running_totals(df: DataFrame, key: str, order: Sequence[Column], value: str,
                   count_col: str, sum_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``count_col`` (1, 2, ... within the key, in ``order``) and
    ``sum_col`` (sum of non-NULL ``value`` up to and including the row, 0
    before any).  ``order`` must be unique within a key."""
    checkpoint_root(df.sparkSession)
    parts = num_partitions or range_partitions(df)
    sort = [F.col(key).asc_nulls_first(), *order]
    frozen = (df.repartitionByRange(parts, *sort).sortWithinPartitions(*sort)
              .checkpoint(eager=True))
    tagged = frozen.withColumn("__rt_part", F.spark_partition_id())
    local = Window.partitionBy("__rt_part", key).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    with_local = tagged.select(
        "*", F.count(F.lit(1)).over(local).alias("__rt_n"),
        F.coalesce(F.sum(value).over(local), F.lit(0)).alias("__rt_s"))

    # One row per (partition, key), then one summary row per partition.
    # NULL keys sort first, so order keys by (is not NULL, key).
    per_key = tagged.groupBy("__rt_part", key).agg(
        F.count(F.lit(1)).alias("__n"), F.coalesce(F.sum(value), F.lit(0)).alias("__s"))
    rank = F.struct(F.col(key).isNotNull(), F.col(key))
    ends = per_key.groupBy("__rt_part").agg(
        F.min_by(F.col(key), rank).alias("__first"),
        F.max_by(F.struct(F.col(key).alias("k"), "__n", "__s"), rank).alias("__last"))
    ends = ends.select("__rt_part", "__first", F.col("__last.k").alias("__last_key"),
                       F.col("__last.__n").alias("__last_n"), F.col("__last.__s").alias("__last_s"))
    # A key's rows end partition after partition until the last one it reaches,
    # so a running sum per last key gives the totals carried into the next.
    so_far = Window.partitionBy("__last_key").orderBy("__rt_part")
    sums = ends.select("__rt_part", "__first", F.struct(
        F.col("__last_key").alias("k"), F.sum("__last_n").over(so_far).alias("n"),
        F.sum("__last_s").over(so_far).alias("s")).alias("__ended"))
    before = F.lag("__ended").over(Window.orderBy("__rt_part"))
    carry = (sums.select("__rt_part", "__first", before.alias("__before"))
             .where(F.col("__before").isNotNull() & F.col("__first").eqNullSafe(F.col("__before.k")))
             .select("__rt_part", "__first", F.col("__before.n").alias("__carry_n"),
                     F.col("__before.s").alias("__carry_s")))
    # At most one carry row per partition.
    joined = with_local.join(F.broadcast(carry), "__rt_part", "left")
    first = F.col("__carry_n").isNotNull() & F.col(key).eqNullSafe(F.col("__first"))
    return (joined
            .withColumn(count_col, (F.col("__rt_n") + F.when(first, F.col("__carry_n")).otherwise(0))
                        .cast("bigint"))
            .withColumn(sum_col, F.col("__rt_s") + F.when(first, F.col("__carry_s")).otherwise(0))
            .drop("__rt_part", "__rt_n", "__rt_s", "__first", "__carry_n", "__carry_s"))


def previous_per_key(df: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str],
                     prefix: str = "previous_", num_partitions: int | None = None) -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: the value on the row just
    before this one within its key, in ``order`` (NULL for a key's first
    row).  ``order`` lists plain columns, sorted ascending with NULLs first,
    and must be unique within a key.

    Skew-safe like ``running_totals``: only a partition's first row can need
    a row from another partition, namely the previous non-empty partition's
    last row, found from one summary row per partition.
    """
    ascending = [o.asc_nulls_first() for o in order]
    checkpoint_root(df.sparkSession)
    parts = num_partitions or range_partitions(df)
    sort = [F.col(key).asc_nulls_first(), *ascending]
    frozen = (df.repartitionByRange(parts, *sort).sortWithinPartitions(*sort)
              .checkpoint(eager=True))
    tagged = frozen.withColumn("__pp_part", F.spark_partition_id())
    local = Window.partitionBy("__pp_part", key).orderBy(*ascending)
    with_local = tagged.select(
        "*", F.row_number().over(local).alias("__pp_rn"),
        *[F.lag(c).over(local).alias(f"__pp_lag_{c}") for c in columns])
    rank = F.struct(F.col(key).isNotNull(), F.col(key), *order)
    ends = tagged.groupBy("__pp_part").agg(
        F.min_by(F.col(key), rank).alias("__pp_first"),
        F.max_by(F.struct(F.col(key).alias("k"), *[F.col(c).alias(c) for c in columns]), rank)
        .alias("__pp_last"))
    # One row per non-empty partition: the window below is bounded by the
    # partition count.
    before = Window.orderBy("__pp_part")
    carry = ends.select(
        "__pp_part", "__pp_first",
        F.lag(F.col("__pp_last")).over(before).alias("__pp_prev"))
    joined = with_local.join(F.broadcast(carry), "__pp_part", "left")
    continues = ((F.col("__pp_rn") == 1) & F.col(key).eqNullSafe(F.col("__pp_first"))
                 & F.col("__pp_prev").isNotNull() & F.col(key).eqNullSafe(F.col("__pp_prev.k")))
    out = joined
    for c in columns:
        out = out.withColumn(prefix + c, F.when(continues, F.col(f"__pp_prev.{c}"))
                             .otherwise(F.col(f"__pp_lag_{c}")))
    return out.drop("__pp_part", "__pp_rn", "__pp_first", "__pp_prev",
                    *[f"__pp_lag_{c}" for c in columns])


def running_greatest(df: DataFrame, key: str, order: Sequence[Column], values: dict[str, Column],
                     including: bool = True, num_partitions: int | None = None) -> DataFrame:
    """Add, for each of ``values``, its greatest non-NULL value on the key's rows so far, in
    ``order``: up to the row itself, or up to the row before it unless ``including``.

    A value that rises along the order, such as a struct that begins with the
    order, thus carries the last row that has one forward to the rows after it.
    Skew-safe like ``running_totals``.
    """
    checkpoint_root(df.sparkSession)
    sort = [F.col(key).asc_nulls_first(), *order]
    frozen = (df.withColumns({f"__rg_{name}": value for name, value in values.items()})
              .repartitionByRange(num_partitions or range_partitions(df), *sort).sortWithinPartitions(*sort)
              .checkpoint(eager=True).withColumn("__rg_part", F.spark_partition_id()))
    local = Window.partitionBy("__rg_part", key).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if including else -1)
    rows = frozen.select("*", *[F.max(f"__rg_{name}").over(local).alias(name) for name in values])

    # One row for each partition: its first key, and its last key with the greatest values there.
    per_key = frozen.groupBy("__rg_part", key).agg(*[F.max(f"__rg_{name}").alias(name) for name in values])
    rank = F.struct(F.col(key).isNotNull(), F.col(key))
    ends = per_key.groupBy("__rg_part").agg(
        F.min_by(F.col(key), rank).alias("__first"),
        F.max_by(F.struct(F.col(key).alias("k"), *values), rank).alias("__last"))
    so_far = Window.partitionBy("__last.k").orderBy("__rg_part")
    ended = F.struct(F.col("__last.k").alias("k"), *[F.max(f"__last.{name}").over(so_far).alias(name) for name in values])
    carry = (ends.select("__rg_part", "__first", ended.alias("__ended"))
             .withColumn("__before", F.lag("__ended").over(Window.orderBy("__rg_part")))
             .where(F.col("__before").isNotNull() & F.col("__first").eqNullSafe(F.col("__before.k")))
             .select("__rg_part", "__first", "__before"))
    joined = rows.join(F.broadcast(carry), "__rg_part", "left")
    continued = F.col("__before").isNotNull() & F.col(key).eqNullSafe(F.col("__first"))
    return (joined.withColumns({name: F.greatest(F.col(name), F.when(continued, F.col(f"__before.{name}"))) for name in values})
            .drop("__rg_part", "__first", "__before", *[f"__rg_{name}" for name in values]))
