"""Find phrases whose words stand together more often than apart.

A phrase of two to four words is a candidate if it occurs often enough.  Cut
in two, it scores twice its own count over the counts of both parts together;
its weakest cut decides.  Phrases that mostly occur inside one longer phrase
are left out.

Phrases are counted level by level.  A phrase of k words is the pair of its
first and its last k-1 words, and occurs at most as often as either.  So only
phrases that are frequent get a number, and the next level counts pairs of
neighbouring numbers: one integer key for each phrase, whatever its length.

* Texts are cut into words once and written as blocks of numbers.
* Each block counts its pairs in counting quotient filters, one for each shard
  of the key space.  The owner of a shard merges the blocks' sorted filters,
  numbers the frequent phrases, and answers each block with those it holds.
* No list of words or phrases is ever sent to all tasks: a block only gets the
  numbers of what stands in it.  A very common phrase is one key in each
  block's filter, so it fills no task.

All counts are exact.  A NULL text is empty and a NULL language counts as
``und``.  Repeated rows count as often as they stand there.  Equal scores are
ordered by count, then by the phrase's UTF-8 bytes.  Other columns are not
read.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgemart.llm.quotient_filter import merge, pack, permute, summed, unpack
from lodgemart.llm.rows import read_table, saved
from lodgemart.operators.identity import assign_identity

LEAST = 30
LONGEST = 4
ABSORBED_PERCENT = 80
TOP = 2000

BLOCK_BYTES = 16_000_000
SHARD_KEYS = 4_000_000
RANKED_ROWS = 1_000_000
BLOCKS_TOGETHER = 2
NUMBER_BITS = 32

SPACE, BREAK, LETTER = range(3)
KINDS = np.full(256, LETTER, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def cut_words(texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words of some texts: numbers from 1 in reading order with 0 between pieces, the words so
    numbered, and how often each occurs."""
    raw = np.frombuffer(b"\n".join(texts), np.uint8)
    kinds = KINDS[raw]
    inside = kinds == LETTER
    edges = np.diff(inside, prepend=False, append=False)
    starts, ends = np.flatnonzero(edges)[::2], np.flatnonzero(edges)[1::2]
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(LOWER[raw[inside]])]).dictionary_encode()
    numbers = words.indices.to_numpy().astype(np.uint32) + np.uint32(1)
    breaks = np.cumsum(kinds == BREAK)[starts]
    apart = np.flatnonzero(np.diff(breaks)) + 1
    counts = np.bincount(numbers, minlength=len(words.dictionary) + 1)[1:]
    return np.insert(numbers, apart, 0), words.dictionary.cast(pa.large_string()).cast(pa.string()), counts


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language together, as blocks of word numbers with their words."""
    texts, size = defaultdict(list), 0

    def blocks() -> Iterator[pa.RecordBatch]:
        for lang, members in texts.items():
            numbers, words, counts = cut_words(members)
            yield pa.RecordBatch.from_pydict({
                "block": [uuid.uuid4().hex], "lang": [lang], "numbers": [numbers.tobytes()],
                "words": pa.ListArray.from_arrays([0, len(words)], words),
                "counts": pa.ListArray.from_arrays([0, len(words)], pa.array(counts, pa.int64()))})
        texts.clear()

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            data = text.as_py()
            texts[lang].append(data)
            size += len(data) + 1
            if size > BLOCK_BYTES:
                yield from blocks()
                size = 0
    yield from blocks()


def neighbour_keys(numbers: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
    """The places where a numbered phrase is followed by another, and the permuted key of each such pair."""
    places = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
    wide = numbers.astype(np.uint64)
    return places, permute(wide[places] << np.uint64(half) | wide[places + 1], half)


def _renumber_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exchange a block's own word numbers for those of the frequent words."""
    for batch in batches:
        renumbered = []
        for data, answers in zip(batch["numbers"], batch["answers"]):
            numbers = np.frombuffer(data, np.uint32)
            known = np.zeros(int(numbers.max(initial=0)) + 1, np.uint32)
            if answers is not None:
                known[[answer["own"] for answer in answers]] = [answer["id"] for answer in answers]
            renumbered.append(known[numbers])
        yield _numbered(batch["block"], renumbered)


def _renumber_pairs(half: int):
    """Give each place of a block the number of the phrase, one word longer, that begins there."""
    def renumber(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            renumbered = []
            for data, answers in zip(batch["numbers"], batch["answers"]):
                numbers = np.frombuffer(data, np.uint32)
                places, keys = neighbour_keys(numbers, half)
                found = np.zeros(len(numbers), np.uint32)
                if answers is not None and len(answers):
                    known = np.concatenate([np.frombuffer(answer["keys"], np.uint64) for answer in answers])
                    ids = np.concatenate([np.frombuffer(answer["ids"], np.uint32) for answer in answers])
                    order = np.argsort(known)
                    known, ids = known[order], ids[order]
                    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                    found[places] = np.where(known[at] == keys, ids[at], 0)
                renumbered.append(found)
            yield _numbered(batch["block"], renumbered)
    return renumber


def _numbered(blocks: pd.Series, numbers: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"block": blocks.to_numpy(), "numbers": [part.tobytes() for part in numbers],
                         "pairs": [int(np.count_nonzero((part[:-1] > 0) & (part[1:] > 0))) for part in numbers]})


NUMBERED = "block string, numbers binary, pairs long"


def _count_pairs(half: int, shard_bits: int):
    """Count the pairs of each block in one filter for each shard of the keys."""
    rest = 2 * half - shard_bits

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, data in zip(batch["block"], batch["numbers"]):
                _, keys = neighbour_keys(np.frombuffer(data, np.uint32), half)
                keys, counts = summed(keys, np.ones(len(keys), np.uint64))
                shards = (keys >> np.uint64(rest)).astype(np.int64) if shard_bits else np.zeros(len(keys), np.int64)
                cuts = np.searchsorted(shards, np.arange((1 << shard_bits) + 1))
                keys = keys & np.uint64((1 << rest) - 1)
                held = [shard for shard in range(1 << shard_bits) if cuts[shard] < cuts[shard + 1]]
                if held:
                    yield pd.DataFrame({"shard": held, "block": [block] * len(held), "filter": [
                        pack(keys[cuts[s]:cuts[s + 1]], counts[cuts[s]:cuts[s + 1]], rest) for s in held]})
    return count


def _merge_shard(half: int, shard_bits: int, least: int):
    """Merge a shard's filters, number its frequent keys, and answer each block with those it holds.

    The row without a block holds all frequent keys of the shard with their counts.
    """
    rest = 2 * half - shard_bits

    def merge_shard(rows: pd.DataFrame) -> pd.DataFrame:
        shard = int(rows["shard"].iloc[0])
        keys, counts = unpack(merge(list(rows["filter"]), rest))
        frequent, counts = keys[counts >= least], counts[counts >= least]
        ids = (np.arange(len(frequent), dtype=np.uint64) << np.uint64(shard_bits)) + np.uint64(shard + 1)
        if len(ids) and int(ids[-1]) >> NUMBER_BITS:
            raise OverflowError("more frequent phrases than numbers; raise the least count")
        answers = [(None, frequent, ids, counts)]
        for block, data in zip(rows["block"], rows["filter"]):
            held = np.isin(frequent, unpack(data)[0], assume_unique=True)
            if held.any():
                answers.append((block, frequent[held], ids[held], counts[:0]))
        prefix = np.uint64(shard << rest)
        return pd.DataFrame([(block, (keys | prefix).tobytes(), ids.astype(np.uint32).tobytes(), counts.tobytes())
                             for block, keys, ids, counts in answers], columns=["block", "keys", "ids", "counts"])
    return merge_shard


def _frequent_pairs(half: int):
    def unfold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, ids, counts in zip(batch["keys"], batch["ids"], batch["counts"]):
                pairs = permute(np.frombuffer(keys, np.uint64), half, back=True)
                yield pd.DataFrame({"id": np.frombuffer(ids, np.uint32).astype(np.int64),
                                    "first": (pairs >> np.uint64(half)).astype(np.int64),
                                    "second": (pairs & np.uint64((1 << half) - 1)).astype(np.int64),
                                    "f": np.frombuffer(counts, np.uint64).astype(np.int64)})
    return unfold


def frequent_words(blocks: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """The frequent words as phrases of one word, and the blocks with these words' numbers."""
    words = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("own", "entry"))
    words = words.select("block", "lang", (F.col("own") + 1).alias("own"), "entry.words", "entry.counts")
    totals = words.groupBy("lang", "words").agg(F.sum("counts").alias("f")).where(F.col("f") >= least)
    numbered = saved(assign_identity(totals, ["lang", "words"], "id"), "phrases")
    answers = (words.join(numbered, ["lang", "words"]).groupBy("block")
               .agg(F.collect_list(F.struct("own", "id")).alias("answers")))
    renumbered = (blocks.select("block", "numbers").join(answers, "block", "left")
                  .mapInPandas(_renumber_words, NUMBERED))
    phrases = numbered.select("id", "lang", F.col("words").alias("phrase"), F.col("words").alias("last"), "f",
                              F.array("f").alias("heads"), F.array("f").alias("tails"))
    return phrases, saved(renumbered, "phrase-numbers", BLOCKS_TOGETHER)


def longer_phrases(phrases: DataFrame, blocks: DataFrame, least: int, last_level: bool) -> tuple[DataFrame, DataFrame | None]:
    """The frequent phrases one word longer, and the blocks with their numbers (unless it is the last level)."""
    largest, pairs = phrases.agg(F.max("id")).first()[0] or 1, blocks.agg(F.sum("pairs")).first()[0] or 0
    half = int(largest).bit_length()
    shard_bits = min(half, math.ceil(math.log2(max(1, pairs / SHARD_KEYS))))
    filters = blocks.select("block", "numbers").mapInPandas(
        _count_pairs(half, shard_bits), "shard long, block string, filter binary")
    merged = saved(filters.groupBy("shard").applyInPandas(
        _merge_shard(half, shard_bits, least), "block string, keys binary, ids binary, counts binary"), "phrase-filters")
    found = merged.where("block IS NULL").select("keys", "ids", "counts").mapInPandas(
        _frequent_pairs(half), "id long, first long, second long, f long")
    part = lambda side, *names: phrases.select(F.col("id").alias(side), *names)
    longer = (found.join(part("first", "lang", "phrase", "heads"), "first").join(part("second", "last", "tails"), "second")
              .select("id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "last", "f",
                      F.concat("heads", F.array("f")).alias("heads"), F.concat("tails", F.array("f")).alias("tails"),
                      "first", "second"))
    longer = saved(longer, "phrases")
    if last_level:
        return longer, None
    answers = (merged.where("block IS NOT NULL").groupBy("block")
               .agg(F.collect_list(F.struct("keys", "ids")).alias("answers")))
    renumbered = (blocks.select("block", "numbers").join(answers, "block", "left")
                  .mapInPandas(_renumber_pairs(half), NUMBERED))
    return longer, saved(renumbered, "phrase-numbers", BLOCKS_TOGETHER)


def scored(phrases: DataFrame, longer: DataFrame | None, absorbed_percent: int) -> DataFrame:
    """lang, phrase, a, l, r and score of the phrases that don't mostly stand inside a longer one.

    It is enough to look one word further: what lies between a phrase and a longer one occurs at least
    as often as the longer one.
    """
    cuts = F.expr("""transform(sequence(1, size(heads) - 1), k -> struct(
        cast(cast(f AS DECIMAL(20, 0)) * 2000000 div (heads[k - 1] + tails[size(heads) - k - 1]) AS BIGINT) AS score, k,
        heads[k - 1] AS l, tails[size(heads) - k - 1] AS r))""")
    found = phrases.withColumn("cut", F.array_min(cuts))
    if longer is not None:
        around = (longer.select(F.explode(F.array("first", "second")).alias("id"), F.col("f").alias("longer"))
                  .groupBy("id").agg(F.max("longer").alias("longer")))
        percent = F.lit(absorbed_percent).cast("decimal(3,0)")
        found = found.join(around, "id", "left").where(
            F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("f").cast("decimal(20,0)") * percent))
    return found.select("lang", "phrase", F.col("f").alias("a"), "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP,
                 absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a (its count), l and r (its parts' counts),
    n (all words of the language) and score (in millionths)."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = saved(texts.mapInArrow(_blocks, "block string, lang string, numbers binary, words array<string>, "
                                             "counts array<long>"), "word-blocks", BLOCKS_TOGETHER)
    phrases, numbers = frequent_words(blocks, least)
    levels = []
    for length in range(2, longest + 1):
        phrases, numbers = longer_phrases(phrases, numbers, least, length == longest)
        levels.append(phrases)
    found = [scored(level, longer, absorbed_percent) for level, longer in zip(levels, [*levels[1:], None])]
    candidates = found[0]
    for more in found[1:]:
        candidates = candidates.unionByName(more)
    candidates = saved(candidates, "collocations")
    totals = (blocks.groupBy("lang").agg(F.sum(F.expr("aggregate(counts, 0L, (total, count) -> total + count)")).alias("n")))
    # Each part of a language hands on its own best, so no task ranks them all.
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = math.ceil(max(1, candidates.count()) / RANKED_ROWS)
    ranked = (candidates.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(parts)))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best)))
              .where(F.col("rank") <= top)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
              .where(F.col("rank") <= top))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_query(spark: SparkSession, base: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(read_table(spark, base, "documents"))
