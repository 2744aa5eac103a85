"""Connected components of a graph whose edges don't fit one machine.

Works in rounds.  Each node points to a smaller node of its component; a
round points nodes to their neighbours' smallest pointer and shortens the
pointers, until nothing changes.  Every round's tables are written to the
shared checkpoint folder: the joins then read plain tables, whose hot keys
Spark can split, and lost executors repeat one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.session import scratch_folder
from lodgemart.sources.sinks import write_snapshot


def saved(df: DataFrame) -> DataFrame:
    return write_snapshot(df, f"{scratch_folder(df.sparkSession, 'components')}/rows")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for each node of ``edges`` (a, b); root is the component's smallest node.

    Alternates two steps (Kiveris et al., 2014).  Large-star links every
    larger neighbour of a node to the node's smallest neighbour; small-star
    links the smaller neighbours and the node itself to the smallest.  The
    edges end up as one star per component.
    """
    pairs = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct())
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = saved(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = saved(large.distinct())
        least = saved(large.groupBy("a").agg(F.min("b").alias("m")))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        pairs = saved(small.select("e.*").where("a <> b").distinct())
        row = pairs.agg(F.count("*"), F.count_distinct("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
