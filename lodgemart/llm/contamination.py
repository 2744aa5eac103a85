"""Find benchmark passages in documents, paraphrases included.

1. The terms of the benchmark and the corpus's widespread words are weighted
   by their document frequency over all documents.
2. A distributed randomised SVD of the words by their neighbours in all
   documents gives a latent space of ``DIMENSIONS`` dimensions; tasks count
   their own neighbours and Spark adds the counts up.  Words that are used
   alike lie close together there.  A term's closest words are related to it.
3. Every window of every document is compared with every passage by TF-IDF
   cosine, where a related word counts for a term as much as it is like it.
   Long items are cut into passages of up to ``PASSAGE`` words.  Windows have
   32 words, or fewer for short items, and their words count as heavy as the
   passage's own on average.  So neither a long item nor heavy words around a
   short one push a copy below ``COSINE``.
4. Candidates are verified word by word on the whole item: it is found if a
   longest common subsequence covers 80 % of its words, or 60 % of them,
   related words included, and 80 % of its answer (what follows "answer:", or
   else its last sentence).  An answer in other words is another answer.
   The words of a short item must also stand close together, as a few common
   words in order are found anywhere.

Benchmarks of more than ``BLOCK_PASSAGES`` passages are searched in blocks of
whole items.

Items under ``LEAST_WORDS`` words can't be told from ordinary text and match
nothing, like NULL and empty texts.  Repeated items and documents each give
rows of their own.  Empty tables give an empty result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.lockstep import slices
from lodgemart.llm.rows import read_table
from lodgemart.llm.words import hashed_words

BLOCK_PASSAGES = 256
#: Only blocks with an extremely long item have more; they are compared in turn.
PASSAGES_TOGETHER = 1024
LEAST_WORDS = 5
PASSAGE = 64
#: Words; a window is two steps, and one window holds all of a passage of up to a step and a word.
STEPS = (6, 10, 16)
COSINE = 0.4
WHOLE, PARAPHRASE, ANSWER = 0.8, 0.6, 0.8
#: Terms that stand in over half of the documents weigh the same: some items have no others.
LEAST_WEIGHT = math.log(2)
#: Rarer words have too few neighbours to tell what they are like.
LEAST_DOCUMENTS = 5
#: Words outside the benchmark have a place in the latent space if one in so many documents holds them ...
ONE_IN = 500
#: ... and, where documents are long, if they are among so many most widespread ones.
MOST_WORDS = 1 << 15
NEIGHBOURS = 2
SKETCH, DIMENSIONS = 128, 64
ALIKE, MOST_RELATED = 0.7, 4
#: Words whose neighbours are sent together.
ROWS_TOGETHER = 16
CHARACTERS = 2_000_000
TABLE_BITS = 20
#: The low bits of a word's hash are free for the number of its text: a run of ``CHARACTERS`` has fewer texts.
TEXT_NUMBER = np.uint64((1 << 11) - 1)


def words_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, without their low bits, and how many each text has."""
    words, counts = hashed_words(texts)
    return words & ~TEXT_NUMBER, counts


class Terms:
    """Finds the column of each word in a sorted vocabulary of hashes."""

    def __init__(self, vocabulary: np.ndarray):
        self.vocabulary = vocabulary
        self.maybe = np.zeros(1 << TABLE_BITS, bool)
        self.maybe[vocabulary >> np.uint64(64 - TABLE_BITS)] = True

    def columns(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that are terms, and their columns."""
        at = np.flatnonzero(self.maybe[words >> np.uint64(64 - TABLE_BITS)])
        column = np.searchsorted(self.vocabulary, words[at])
        known = self.vocabulary[np.minimum(column, len(self.vocabulary) - 1)] == words[at]
        return at[known], column[known]


@dataclass
class Item:
    item_id: int
    words: list[int]
    answer: list[int]
    related: list[tuple[int, int]] = field(default_factory=list)  # other words, and the item's word that each is like


@dataclass
class Scale:
    """Passages that are looked for in windows of one length."""

    step: int
    items: np.ndarray  # passage: the position of its item
    rows: np.ndarray  # term: its row in ``adds``
    adds: np.ndarray  # row, passage: what one word adds to a cosine, and a last row of zeros
    most: np.ndarray  # term: the most that one word adds to a cosine


@dataclass
class Search:
    """What a task needs to search documents for one block of items."""

    items: list[Item]
    terms: Terms
    scales: list[Scale]


def passages_of(words: np.ndarray) -> list[np.ndarray]:
    """All words of an item in passages of equal length; none for items that match nothing."""
    return np.array_split(words, math.ceil(len(words) / PASSAGE)) if len(words) >= LEAST_WORDS else []


def step_for(size: int) -> int:
    """The shortest step whose windows hold all of an item, or else the longest."""
    return next((step for step in STEPS if size <= step + 1), STEPS[-1])


def answer_of(text: str) -> str:
    marked = re.split(r"(?i)\banswer\s*[:：]", text)
    if len(marked) > 1 and marked[-1].strip():
        return marked[-1]
    sentences = [part for part in re.split(r"[.!?\n]+(?:\s|$)|[。！？]+", text) if part.strip()]
    return sentences[-1] if sentences else ""


def common_subsequence(pattern: list[int], words: list[int], related: list[tuple[int, int]] = ()) -> int:
    """Length of the longest common subsequence, with one bit for each word of ``pattern``.

    ``related`` names words that also count as a word of the pattern.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(pattern):
        places[word] = places.get(word, 0) | 1 << i
    for word, bits in [(word, places[like]) for word, like in related]:
        places[word] = places.get(word, 0) | bits
    full = open_bits = (1 << len(pattern)) - 1
    for match in filter(None, map(places.get, words)):
        used = open_bits & match
        open_bits = ((open_bits + used) | (open_bits - used)) & full
    return len(pattern) - open_bits.bit_count()


def document_frequency(docs: DataFrame, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The words ``own`` and the widespread ones, how many documents hold each, and how many documents there are."""
    shared = docs.sparkSession.sparkContext.broadcast(Terms(own))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in slices([text or "" for text in batch["text"].to_pylist()], CHARACTERS):
                words, counts = words_of(run)
                held = np.unique(words | np.repeat(np.arange(len(run), dtype=np.uint64), counts)) & ~TEXT_NUMBER
                first = np.flatnonzero(np.diff(held, prepend=~held[:1]))
                is_own = np.zeros(len(first), bool)
                is_own[shared.value.columns(held[first])[0]] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array(held[first].view(np.int64)), pa.array(is_own), pa.array(np.diff(first, append=len(held)))],
                    ["word", "own", "n"])

    total = docs.count()
    found = (docs.select("text").mapInArrow(count, "word long, own boolean, n long")
             .groupBy("word", "own").agg(F.sum("n").alias("n"))
             .where(F.col("own") | (F.col("n") >= max(LEAST_DOCUMENTS, total / ONE_IN)))
             .orderBy(F.desc("own"), F.desc("n"), "word").limit(len(own) + MOST_WORDS).toArrow())
    words = found["word"].to_numpy().view(np.uint64)
    vocabulary = np.union1d(own, words)
    held = np.zeros(len(vocabulary), np.int64)
    held[np.searchsorted(vocabulary, words)] = found["n"].to_numpy()
    return vocabulary, held, total


def latent_space(docs: DataFrame, terms: Terms, weights: np.ndarray) -> np.ndarray:
    """Unit vectors (term, dimension) that lie close together for terms with like neighbours in the documents.

    They are the leading left singular vectors of the matrix of terms by
    weighted neighbours, left and right ones apart.  Tasks multiply their part
    of it by random signs, which leaves ``SKETCH`` columns, and the products
    are summed.  All are whole numbers, so the order of the sums changes nothing.
    """
    rng = np.random.default_rng(7)
    sides = [(rng.integers(0, SKETCH, len(weights)), rng.choice([-1, 1], len(weights)) * np.rint(8 * weights))
             for _ in range(2 * NEIGHBOURS)]
    shared = docs.sparkSession.sparkContext.broadcast((terms, sides))
    width = ROWS_TOGETHER * SKETCH
    size = -(-len(weights) // ROWS_TOGETHER) * width

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, sides = shared.value
        product = np.zeros(size)
        for batch in batches:
            for run in slices([text or "" for text in batch["text"].to_pylist()], CHARACTERS):
                words, counts = words_of(run)
                at, column = terms.columns(words)
                text = np.repeat(np.arange(len(run)), counts)[at]
                cells, values = [], []
                for ahead in range(1, NEIGHBOURS + 1):
                    # The term that stands ``ahead`` words later is one of the next ``ahead`` terms.
                    for skip in range(1, ahead + 1):
                        near = np.flatnonzero((at[skip:] - at[:-skip] == ahead) & (text[skip:] == text[:-skip]))
                        left, right = column[near], column[near + skip]
                        for term, other, (slot, sign) in ((left, right, sides[2 * ahead - 2]),
                                                          (right, left, sides[2 * ahead - 1])):
                            cells.append(term * SKETCH + slot[other])
                            values.append(sign[other])
                product += np.bincount(np.concatenate(cells), np.concatenate(values), size)
        parts = product.astype(np.int64).reshape(-1, width)
        used = np.flatnonzero(parts.any(axis=1))
        for some in np.array_split(used, -(-len(used) // 256)) if len(used) else []:
            yield pa.RecordBatch.from_arrays(
                [pa.array(some), pa.array([parts[i].astype(np.int32).tobytes() for i in some], pa.binary())],
                ["part", "product"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, product in zip(batch["part"].to_pylist(), batch["product"], strict=True):
                sums.setdefault(part, np.zeros(width, np.int64))
                sums[part] += np.frombuffer(product.as_buffer(), np.int32)
        for part, total in sums.items():
            row = [pa.array([part]), pa.array([total.astype(np.float32).tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(row, ["part", "product"])

    schema = "part long, product binary"
    found = docs.select("text").mapInArrow(multiply, schema).repartition("part").mapInArrow(add, schema)
    matrix = np.zeros((size // width, width))
    for row in found.collect():  # SKETCH numbers for each term
        matrix[row["part"]] = np.frombuffer(row["product"], np.float32)
    matrix = unit(matrix.reshape(-1, SKETCH)[:len(weights)])
    known = matrix.any(axis=1)
    matrix[known] -= matrix.sum(axis=0) / max(1, known.sum())
    values, vectors = np.linalg.eigh(matrix.T @ matrix)
    leading = np.flatnonzero(values > 1e-9 * max(1.0, values[-1]))[-DIMENSIONS:]
    return unit(matrix @ (vectors[:, leading] / np.sqrt(values[leading]))).astype(np.float32)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(1e-9, np.linalg.norm(rows, axis=1))[:, None]


def related_words(space: np.ndarray, own: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words most like each of the terms ``own``: positions of the words and of the terms, and their cosines.

    Only ``known`` positions have a place in the space that means something.
    """
    own, others = own[known[own]], np.flatnonzero(known)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.float32))]
    for some in np.array_split(own, -(-len(own) // 256)) if len(own) else []:
        cosines = space[some] @ space[others].T
        cosines[some[:, None] == others] = 0
        term, other = np.nonzero(cosines >= ALIKE)
        order = np.lexsort((-cosines[term, other], term))
        term, other = term[order], other[order]
        closest = np.arange(len(term)) - np.searchsorted(term, term) < MOST_RELATED
        term, other = term[closest], other[closest]
        found.append((others[other], some[term], cosines[term, other]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def prepare(docs: DataFrame, block: DataFrame) -> Search | None:
    """Weigh the terms, find the words related to them and work out what each adds to the items of one block."""
    items, passages = [], []
    for row in block.select("item_id", "text").collect():  # one block: a bounded number of passages
        words = words_of([row["text"]])[0]
        if len(words) >= LEAST_WORDS:
            passages.extend((len(items), passage) for passage in passages_of(words))
            items.append(Item(row["item_id"], words.tolist(), words_of([answer_of(row["text"])])[0].tolist()))
    if not items:
        return None
    own = np.unique(np.concatenate([passage for _, passage in passages]))
    vocabulary, held, total = document_frequency(docs, own)
    weights = np.maximum(np.log((total + 1) / (held + 1)), LEAST_WEIGHT)
    space = latent_space(docs, Terms(vocabulary), weights)
    word, term, likeness = related_words(space, np.searchsorted(vocabulary, own), held >= LEAST_DOCUMENTS)
    like: dict[int, list[int]] = {}
    for other, one in zip(vocabulary[word].tolist(), vocabulary[term].tolist(), strict=True):
        like.setdefault(one, []).append(other)
    for item in items:
        item.related = [(other, one) for one in dict.fromkeys(item.words) for other in like.get(one, ())]
    terms = Terms(np.union1d(own, vocabulary[word]))
    place = np.searchsorted(terms.vocabulary, vocabulary)  # of words that are no terms: not used
    related = place[word], place[term], likeness
    weights = weights[np.searchsorted(vocabulary, terms.vocabulary)]
    scales = []
    for step in STEPS:
        these = [(item, passage) for item, passage in passages if step_for(len(items[item].words)) == step]
        scales.extend(scale_for(step, these[i:i + PASSAGES_TOGETHER], terms, weights, related)
                      for i in range(0, len(these), PASSAGES_TOGETHER))
    return Search(items, terms, scales)


def scale_for(step: int, passages: list[tuple[int, np.ndarray]], terms: Terms, weights: np.ndarray,
              related: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Scale:
    """What each word of a window adds to the cosine with each passage.

    All words of a window count as heavy as the passage's words on average.
    The cosine of a window that holds all of a passage is then the root of the
    share of the window that the passage fills, whatever the other words are.
    """
    same = np.zeros((len(weights), len(passages)), np.float32)
    for i, (_, passage) in enumerate(passages):
        column, times = np.unique(terms.columns(passage)[1], return_counts=True)
        row = times * weights[column]
        same[column, i] = row * weights[column] * math.sqrt(len(passage) / (2 * step)) / (row @ row)
    adds = same.copy()
    for word, term, likeness in zip(*related, strict=True):
        np.maximum(adds[word], likeness * same[term], out=adds[word])
    most = adds.max(axis=1)
    used = most > 0
    return Scale(step, np.array([item for item, _ in passages]), np.cumsum(used) - 1,
                 np.concatenate([adds[used], np.zeros_like(adds[:1])]), most)


def windows(scale: Scale, at: np.ndarray, column: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cosines (window, passage) of the windows that may match, and the position of each one's first word.

    ``at`` and ``column`` are the places of the terms in the texts.
    Windows whose terms can't add up to ``COSINE`` for any passage are left out right away.
    """
    steps = -(-counts // scale.step)
    within = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps)
    starts = np.repeat(np.cumsum(counts) - counts, steps) + within * scale.step
    told = scale.most[column] > 0
    at, column = at[told], column[told]
    step_of = np.repeat(np.arange(len(starts)), np.diff(starts, append=counts.sum()))[at]
    sums = np.bincount(step_of, scale.most[column], len(starts))
    likely = np.flatnonzero(sums + np.append(sums[1:] * (within[1:] > 0), 0) >= COSINE)
    needed = np.zeros(len(starts) + 1, bool)
    needed[likely] = needed[likely + 1] = True
    told = needed[step_of]
    row = np.cumsum(needed) - 1
    step = row[step_of[told]]
    place = np.arange(len(step)) - np.searchsorted(step, step)
    terms = np.full((scale.step, row[-1] + 2), len(scale.adds) - 1)
    terms[place, step] = scale.rows[column[told]]
    sums = scale.adds[terms[0]]
    for line in terms[1:]:
        sums += scale.adds[line]
    following = np.append(within[1:] > 0, False)[likely]
    return sums[row[likely]] + sums[row[likely + 1]] * following[:, None], starts[likely]


def shares(item: Item, region: list[int]) -> tuple[float, float, float]:
    """The shares of the item's words, of its words or related ones, and of its answer that the region holds in order."""
    size = len(item.words)
    alike = common_subsequence(item.words, region, item.related) / size
    if alike < PARAPHRASE:
        return 0.0, alike, 0.0
    if step_for(size) < STEPS[-1]:
        stretch = size + size // 4 + 1
        parts = [region[i:i + stretch] for i in range(max(1, len(region) - stretch + 1))]
    else:
        parts = [region]
    all_shares = [(common_subsequence(item.words, part) / size,
                   common_subsequence(item.words, part, item.related) / size,
                   common_subsequence(item.answer, part) / len(item.answer) if item.answer else 0.0) for part in parts]
    return max(all_shares, key=lambda found: (is_copy(*found), found))


def is_copy(share: float, alike: float, answer: float) -> bool:
    return share >= WHOLE or alike >= PARAPHRASE and answer >= ANSWER


def find_items(texts: list[str], search: Search) -> list[list[dict]]:
    """The items found in each text, with the cosine and the shares of the words and of the answer."""
    found: list[list[dict]] = [[] for _ in texts]
    words, counts = words_of(texts)
    if not len(words):
        return found
    ends = np.cumsum(counts)
    at, column = search.terms.columns(words)
    for scale in search.scales:
        cosines, starts = windows(scale, at, column, counts)
        near, passage = np.nonzero(cosines >= COSINE)
        owner = np.searchsorted(ends, starts[near], side="right")
        done, last = set(), None
        for window, which, text in zip(near.tolist(), passage.tolist(), owner.tolist(), strict=True):
            place = int(scale.items[which])
            if (text, place) in done or (window, place) == last:
                continue
            last = window, place
            item, begin = search.items[place], int(starts[window])
            size = len(item.words)
            region = words[max(ends[text] - counts[text], begin - size):min(ends[text], begin + 2 * scale.step + size)]
            share, alike, answer = shares(item, region.tolist())
            if is_copy(share, alike, answer):
                done.add((text, place))
                found[text].append({"item_id": item.item_id, "cosine": min(1.0, float(cosines[window, which])),
                                    "words_share": share, "answer_share": answer})
    return found


FOUND = "array<struct<item_id: long, cosine: double, words_share: double, answer_share: double>>"
FOUND_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("cosine", pa.float64()),
                                  ("words_share", pa.float64()), ("answer_share", pa.float64())]))


def searcher(spark: SparkSession, search: Search):
    """A column function from a text to the items found in it."""
    shared = spark.sparkContext.broadcast(search)

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs = slices([text or "" for text in batch.to_pylist()], CHARACTERS)
            yield pa.array([row for run in runs for row in find_items(run, shared.value)], FOUND_ARROW)

    return find


def searches(docs: DataFrame, benchmark: DataFrame) -> Iterator[Search]:
    @F.arrow_udf("long")
    def passages(texts: pa.Array) -> pa.Array:
        return pa.array([len(passages_of(hashed_words([text])[0])) for text in texts.to_pylist()], pa.int64())

    total = benchmark.agg(F.sum(passages("text"))).first()[0] or 0
    blocks = math.ceil(total / BLOCK_PASSAGES)
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    for block in range(blocks):
        search = prepare(docs, benchmark.where(own == block))
        if search:
            yield search


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, cosine, words_share and answer_share of every item found in a document."""
    result = docs.sparkSession.createDataFrame(
        [], "doc_id long, item_id long, cosine double, words_share double, answer_share double")
    for search in searches(docs, benchmark):
        find = searcher(docs.sparkSession, search)
        result = result.union(docs.select("doc_id", F.explode(find("text")).alias("found")).select("doc_id", "found.*"))
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item."""
    clean = docs
    for search in searches(docs, benchmark):
        clean = clean.where(F.size(searcher(docs.sparkSession, search)("text")) == 0)
    return clean


def contamination_query(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
