"""Near-duplicate detection with SimHash fingerprints.

**Fingerprint.** Each run of three words is hashed to 64 bits; a bit of the
fingerprint is 1 if it is set in over half of the hashes.

**Links.** Two documents are linked if their fingerprints differ in at most
``max_bits`` bits.  Distinct fingerprints are indexed by their bytes and the
bytes' positions.  If two fingerprints differ in at most 3 bits, at most 3 of
their 8 bytes differ, so they share at least 5 positional bytes.  Of any 5
positions, 3 lie in the same half, so it is enough to look up each of the
4 + 4 triples of positions within a half.  Pairs that meet there are counted:
fewer than 5 shared bytes rule a pair out, the others are verified bit by bit.

**Dense lists.** Copies with small edits give many fingerprints that share
their bytes.  A list of the index is cut into blocks of ``BLOCK`` fingerprints
and every pair of blocks is compared as one unit of work, so no unit holds a
whole list.  A unit returns the edges of a spanning forest, not all links:
the components stay the same and the output stays linear.

NULL and blank texts have fingerprint zero and are linked like any other.
Rows repeated with one id count once per text.  Components are named by their
smallest doc_id; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodgemart.llm.rows import keep_rows, read_table, saved, text_key
from lodgemart.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BLOCK = 1024
HASHES_AT_ONCE = 1 << 17
#: Triples of byte positions within either half of the fingerprint.
TRIPLES = [*combinations(range(4), 3), *combinations(range(4, 8), 3)]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, ASCII letters in lower case."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:last].tolist(), ends[min(len(words), shingle_words) - 1:].tolist(), strict=True)
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in spans), ">u8", last)
    votes = np.zeros(64, np.int64)
    for i in range(0, last, HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1)
        votes += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > last).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_key and fingerprint (signed 64-bit) of every row."""

    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = (fingerprint(value.as_py(), shingle_words) for value in batch)
            yield pa.array(np.fromiter(values, np.uint64, len(batch)).view(np.int64))

    return docs.select("doc_id", text_key().alias("text_key"), simhash("text").alias("fingerprint"))


def forest(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges that connect the fingerprints which chains of links connect.

    Grows one tree at a time: the fingerprints not reached yet are compared
    with one that was reached, and those it links to join the tree.
    """
    waiting, found = np.unique(prints), []
    while len(waiting):
        tree, waiting = [waiting[0]], waiting[1:]
        while tree and len(waiting):
            at = tree.pop()
            differing = waiting ^ at
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            linked = (shared >= 8 - max_bits) & (np.bitwise_count(differing.view(np.uint64)) <= max_bits)
            found.extend((int(at), int(other)) for other in waiting[linked])
            tree.extend(waiting[linked])
            waiting = waiting[~linked]
    return found


def links(distinct: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Edges (a, b) between distinct fingerprints that join all that are linked."""
    if max_bits > 3:
        raise ValueError("the triples of bytes find fingerprints that differ in at most 3 bits")
    byte = lambda at: F.shiftrightunsigned("fingerprint", 56 - 8 * at).bitwiseAND(255)
    lists = F.array(*[F.lit(i << 24) + byte(a) * 65536 + byte(b) * 256 + byte(c)
                      for i, (a, b, c) in enumerate(TRIPLES)])
    postings = saved(distinct.select("fingerprint", F.explode(lists).alias("list")), "simhash-index")
    sizes = saved(postings.groupBy("list").count().where("count > 1")
                  .select("list", F.ceil(F.col("count") / block).alias("blocks")), "simhash-lists")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    units = (postings.join(sizes, "list").select("list", "blocks", "fingerprint", own.alias("own"), other.alias("other"))
             .where("blocks = 1 OR own <> other")
             .select("list", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "fingerprint"))
    units = units.repartition("list", "low", "high").sortWithinPartitions("list", "low", "high")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units_of(batches):
            edges = forest(unit, max_bits)
            if edges:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*edges, strict=True)],
                                                 ["a", "b"])

    return units.mapInArrow(compare, "a long, b long").distinct()


def units_of(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The values of the last column, for each run of equal values in the others."""
    rest = None
    for batch in batches:
        rows = np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        rows = rows if rest is None else np.concatenate([rest, rows], axis=1)
        starts = np.flatnonzero((rows[:-1, 1:] != rows[:-1, :-1]).any(axis=0)) + 1
        *whole, rest = np.split(rows, starts, axis=1)
        yield from (unit[-1] for unit in whole)
    if rest is not None:
        yield rest[-1]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, text_key, fingerprint (hexadecimal), root and component_id of every row.

    ``root`` is a fingerprint and tells all components apart; ``component_id``
    is shared by components whose smallest doc_id is the same or missing.
    """
    prints = saved(fingerprints(docs, shingle_words), "simhash")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = saved(connected_components(links(distinct, max_bits)), "simhash-groups")
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = saved(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "simhash-smallest")
    named = saved(rooted.join(smallest, "root").select("fingerprint", "root", "component_id"), "simhash-named")
    return prints.join(named, "fingerprint").select(
        "doc_id", "text_key", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "root", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the document of smallest id of each component, all columns kept."""
    found = near_duplicates(docs, shingle_words, max_bits)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    return keep_rows(docs, first.groupBy("root", "doc_id").agg(F.min("text_key").alias("text_key")))


def simhash_query(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, base, "documents")).drop("text_key", "root")
