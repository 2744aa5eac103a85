"""Exact de-duplication with an extendible-hash index on shared files.

Texts are hashed to 64 bits; the leading bits name a cell of the directory.
A bucket starts as the whole key space and is split in two, doubling the
directory where needed, as long as it holds more than ``bucket_rows`` rows.
Equal keys can't be split: the rows of a key too frequent for one bucket
overflow into pages, by doc_id.

* The task that owns a bucket, a range of keys, or one of its pages sorts its
  rows and compares each text byte by byte with the one before.  The texts of
  a key form a chain, with one link for each different text.
* The index is written under the shared checkpoint folder without the texts;
  only one text for each link of a page is kept, to join the chains of a key's pages.
* Every document learns from its link which copy stays.

Only DataFrame functions are used, so all of it runs inside the JVM.

NULL and empty texts are equal.  Of equal texts the row with the largest
doc_id stays (a missing id counts as the smallest); of rows that repeat with
the same id and text, one stays.  An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.llm.rows import keep_rows, read_table, saved, text_key

BUCKET_ROWS = 20_000
SPARE_DEPTH = 2


def _cell(depth: int) -> Column:
    """The first ``depth`` bits of the key."""
    return F.shiftrightunsigned("text_key", 64 - depth)


def split_buckets(keys: DataFrame, bucket_rows: int = BUCKET_ROWS) -> tuple[DataFrame, int]:
    """The directory (cell, bucket) of an index over ``keys`` (text_key, n rows), and its depth.

    ``bucket`` is the first cell of the key range that the bucket covers.  A
    bucket is split until it holds at most ``bucket_rows`` rows, or covers a
    single cell at a depth two doublings beyond an even spread.
    """
    # What a key has beyond a full bucket goes to pages of its own.
    sizes = keys.select("text_key", F.least("n", F.lit(bucket_rows)).alias("n"))
    even = math.ceil(math.log2(max(1, (sizes.agg(F.sum("n")).first()[0] or 0) / bucket_rows)))
    depth = even + SPARE_DEPTH
    cells = saved(sizes.groupBy(_cell(depth).alias("cell")).agg(F.sum("n").alias("n")), "dedup-cells")
    ranges = cells.select("cell", "n", F.explode(F.sequence(F.lit(0), F.lit(depth))).alias("level"))
    start = F.expr(f"shiftleft(shiftright(cell, {depth} - level), {depth} - level)")
    filled = (ranges.groupBy("level", start.alias("bucket")).agg(F.sum("n").alias("n"))
              .where((F.col("n") <= bucket_rows) | (F.col("level") == depth)))
    reached = ranges.select("cell", "level", start.alias("bucket")).join(filled, ["level", "bucket"])
    return reached.groupBy("cell").agg(F.min_by("bucket", "level").alias("bucket")), depth


def build_index(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, chain, text_sha256, and whether it is the first of its copies.

    Equal texts, and no others, share text_key and chain.  The first copy is
    the one with the largest doc_id, in each page of an overflowing key.
    """
    keys = saved(docs.groupBy(text_key().alias("text_key")).agg(F.count("*").alias("n")), "dedup-keys")
    directory, depth = split_buckets(keys, bucket_rows)
    overflowing = keys.where(F.col("n") > bucket_rows).select("text_key", F.ceil(F.col("n") / bucket_rows).alias("pages"))
    # Both broadcast tables stay small: at most eight cells and one overflowing key for each ``bucket_rows`` rows.
    owned = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), text_key().alias("text_key"))
             .withColumn("cell", _cell(depth)).join(F.broadcast(directory), "cell")
             .join(F.broadcast(overflowing), "text_key", "left")
             .withColumn("page", F.coalesce(F.pmod(F.xxhash64("doc_id"), "pages"), F.lit(0)))
             .repartition("bucket", "page"))
    in_order = Window.partitionBy("bucket", "page", "text_key").orderBy("text", F.desc("doc_id"))
    compared = owned.withColumn("first", ~F.col("text").eqNullSafe(F.lag("text").over(in_order)))
    linked = compared.withColumn("link", F.count_if("first").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    index = saved(linked.select("doc_id", "bucket", "page", "text_key", "link", "first", F.sha2("text", 256).alias("text_sha256"),
                                F.when(F.col("first") & F.col("pages").isNotNull(), F.col("text")).alias("page_text")),
                  "dedup-index")
    heads = index.where(F.col("page_text").isNotNull()).select("text_key", "page", "link", "page_text")
    chains = (heads.select("text_key", "page_text").distinct()
              .withColumn("chain", F.row_number().over(Window.partitionBy("text_key").orderBy("page_text"))))
    joined = heads.join(chains, ["text_key", "page_text"]).drop("page_text")
    return (index.drop("page_text").join(joined, ["text_key", "page", "link"], "left")
            .select("doc_id", "text_key", F.coalesce("chain", "link").alias("chain"), "text_sha256", "first"))


def copies_kept(index: DataFrame) -> DataFrame:
    """text_key, chain, keep_id and group_size of each distinct text."""
    return index.groupBy("text_key", "chain").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


def mark_duplicates(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 of every row, dropped ones too."""
    index = build_index(docs, bucket_rows)
    return (index.join(copies_kept(index), ["text_key", "chain"])
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & F.col("first")).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns kept."""
    return keep_rows(docs, copies_kept(build_index(docs, bucket_rows)).select(F.col("keep_id").alias("doc_id"), "text_key"))


def exact_dedup_query(spark: SparkSession, base: str) -> DataFrame:
    """Every document with the document that stands for its text."""
    return mark_duplicates(read_table(spark, base, "documents"))


# The same result in plain SQL.
EXACT_DEDUP_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
