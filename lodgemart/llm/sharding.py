"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard draws a number for a record from a hash of the record's key and
the shard; the highest number, scaled by the shard's weight, wins.  Only the
key and the shards decide, so a new shard takes records from the others and
none move between those.

Slots number each shard's records from 0 in key order.  The rows are range
partitioned on shard and key; one row of counts per partition and shard gives
the offsets, so no task numbers a whole shard.

A missing key is hashed like a value of its own, and equal keys meet in one
shard with a slot each.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.llm.rows import read_table, saved

SHARDS = 16


def rendezvous(key: str, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) that wins the record with this key."""

    def draw(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(shard)), 11) + 0.5) / float(2 ** 53)
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("number"), F.lit(shard).alias("shard"))

    draws = [draw(shard, weight) for shard, weight in enumerate(weights)]
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def with_slots(placed: DataFrame, key: str) -> DataFrame:
    """Add ``slot``: the row's position within its ``shard``, in key order and without gaps."""
    ranged = placed.repartitionByRange("shard", key).sortWithinPartitions("shard", key)
    rows = saved(ranged.withColumn("at", F.monotonically_increasing_id()), "shards")
    part = F.shiftright("at", 33).alias("part")
    counts = rows.groupBy("shard", part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part")
    offsets = counts.select("shard", "part", (F.sum("n").over(before) - F.col("n") - F.col("first")).alias("offset"))
    # One row for each partition and shard, whatever the number of records.
    return (rows.withColumn("part", part).join(F.broadcast(offsets), ["shard", "part"])
            .withColumn("slot", F.col("at") + F.col("offset")).drop("at", "part", "offset"))


def shard_texts(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, added: float = 1.0) -> DataFrame:
    """Place every text (doc_id, text); ``added`` is the weight of the shard that comes next.

    Returns doc_id, size (UTF-8 bytes and one more), text_crc32, law, shard,
    slot, and grown_shard: the record's place once the next shard is there.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous("doc_id", weights).alias("shard"),
        rendezvous("doc_id", [*weights, added]).alias("grown_shard"))
    return with_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharding_query(spark: SparkSession, base: str) -> DataFrame:
    """All documents placed in 16 equal shards."""
    return shard_texts(read_table(spark, base, "documents"))
