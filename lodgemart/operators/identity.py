"""Gap-free identity numbering at scale.

A global ``row_number()`` with no partitioning runs on a single task, and
``monotonically_increasing_id()`` leaves gaps.  Instead the rows are range
partitioned on the (unique) ordering key and sorted within each partition,
then checkpointed to the shared checkpoint folder so the partition
boundaries stay fixed even if executors are lost and tasks rerun.  Each
partition's row count gives it an offset (a running sum over one row per
partition), and a row's id is ``start + step * (offset + position)``, where
``position`` is its index inside its partition.  Only the per-partition
counts -- one row per partition -- are combined globally.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.session import checkpoint_root

# Input bytes for each range partition.
RANGE_BYTES = 256 * 1024 * 1024


def range_partitions(df: DataFrame) -> int:
    """How many ranges to sort ``df`` in: more for a larger input, and at least
    ``spark.sql.shuffle.partitions``.

    Follows the sizes of the tables that ``df`` reads, which are known without
    running it.  A checkpoint counts by its partitions: its estimated size is
    the product of both sides behind a join.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    leaves = [leaves.apply(i) for i in range(leaves.size())]
    checkpoints = [leaf for leaf in leaves if leaf.getClass().getSimpleName() == "LogicalRDD"]
    known = sum(int(str(leaf.stats().sizeInBytes())) for leaf in leaves if leaf not in checkpoints)
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, math.ceil(known / RANGE_BYTES), *[leaf.rdd().getNumPartitions() for leaf in checkpoints])


def assign_identity(df: DataFrame, order_by: Sequence[str | Column], id_col: str,
                    seed: int = 1, step: int = 1, last: int | None = None,
                    num_partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` by ``order_by`` as an identity column would.

    ``order_by`` must be unique per row; ids are ``seed, seed + step, ...``,
    or continue after ``last`` (the last id already issued) when given.
    ``num_partitions`` sets the number of ranges.
    """
    checkpoint_root(df.sparkSession)
    start = seed if last is None else last + step
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    frozen = (df.repartitionByRange(num_partitions or range_partitions(df), *order)
              .sortWithinPartitions(*order)
              .checkpoint(eager=True))
    part = F.spark_partition_id()
    positioned = frozen.select(
        "*", part.alias("__ai_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("__ai_pos"))
    counts = positioned.groupBy("__ai_part").agg(F.count(F.lit(1)).alias("__ai_n"))
    # One row per partition: a single-task running sum is bounded by the
    # partition count, not by the data.
    running = Window.orderBy("__ai_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__ai_part", F.coalesce(F.sum("__ai_n").over(running), F.lit(0))
                            .alias("__ai_offset"))
    numbered = positioned.join(F.broadcast(offsets), "__ai_part")
    return (numbered
            .withColumn(id_col, (F.lit(start) + F.lit(step) * (F.col("__ai_offset") + F.col("__ai_pos")))
                        .cast("bigint"))
            .drop("__ai_part", "__ai_pos", "__ai_offset"))
