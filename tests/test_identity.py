"""Gap-free numbering: the distributed and single-task paths agree, and
neither depends on how the input is partitioned."""

from pyspark.sql import functions as F

from lodgemart.operators.identity import assign_identity, range_partitions
from lodgemart.sources.tables import read_table
from tests.conftest import data_dir


def ids(df):
    return {r.old: r.new for r in df.collect()}


def test_paths_agree_and_ignore_partitioning(spark):
    keys = read_table(spark, data_dir("sf0.01"), "shop_orders", ["order_id"]).distinct() \
        .select(F.col("order_id").alias("old"))
    small = ids(assign_identity(keys.repartition(3), ["old"], "new", seed=100, step=1))
    for parts, spread in ((5, 1), (7, 11), (16, 4)):
        big = ids(assign_identity(keys.repartition(spread), ["old"], "new", seed=100, step=1,
                                  num_partitions=parts))
        assert big == small
    assert sorted(small.values()) == list(range(100, 100 + len(small)))
    assert [small[k] for k in sorted(small)] == sorted(small.values())


def test_continues_after_last_issued(spark):
    df = spark.createDataFrame([(5,), (1,), (3,)], "old long")
    for kw in ({}, {"num_partitions": 2}):
        got = ids(assign_identity(df, ["old"], "new", seed=100, step=3, last=400, **kw))
        assert got == {1: 403, 3: 406, 5: 409}


def test_ranges_after_a_join_follow_its_rows(spark):
    keys = spark.range(100_000)
    joined = keys.join(keys.withColumn("twice", F.col("id") * 2), "id").checkpoint()
    assert range_partitions(joined) == max(4, joined.rdd.getNumPartitions())
    assert range_partitions(joined.join(joined, "id")) == range_partitions(joined)
