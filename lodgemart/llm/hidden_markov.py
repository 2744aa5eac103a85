"""A hidden Markov language model trained on the corpus, and exact text scores.

Texts are runs of words (ASCII letters in lower case, split at white space)
and one end sign.  Hidden states follow each other as a Markov chain and each
state emits the ``EMITTED`` most frequent words with probabilities of its own.
All other words share one class: a state emits the class, and the word is then
drawn by its count in the corpus, whatever the state.

* Word counts cover all training texts.  Each task knows the most frequent
  words, ``AT_HAND`` at most; only the others are looked up through a join.
* Baum-Welch: every task runs forward and backward over runs of ``RUN`` words
  and returns expected counts, which Spark adds up per word.  The first
  ``PARTS`` rounds find the states; each reads another part of the training
  texts, so together they read all.  The last ``ROUNDS`` rounds read all again.
* A text's score is the log10 probability of its whole sequence, by the
  forward recursion with scaling.

``base_score`` is the log10 probability under single words with one added to
each count.  NULL and blank texts consist of the end sign.  Every row is
scored, repeated ids too; without training texts all words are unseen.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.lockstep import lockstep
from lodgemart.llm.rows import held_out, read_table, saved

STATES = 8
EMITTED = (1 << 16) - 2
AT_HAND = 100_000
LEVELS = 32
RUN = 256
PARTS, ROUNDS = 12, 2
#: Pseudo-counts that each state gets, spread like the words of the corpus.
PRIOR = 100.0
OTHER, END = 0, 1
END_SIGN = "\n"
WORDS_HELD = 500_000
TOKENS_AT_ONCE = 1_000_000


def words_of(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()]


def count_words(texts: DataFrame) -> DataFrame:
    """word and n, how often it stands in the column text; the end sign counts once a text."""

    def table(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words_of(text.as_py()))
                counts[END_SIGN] += 1
                if len(counts) > WORDS_HELD:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, most frequent first, and the totals over all words."""

    places: dict[str, int]
    counts: np.ndarray
    tokens: int
    words: int

    @property
    def other_tokens(self) -> int:
        return self.tokens - int(self.counts[:EMITTED].sum())

    @property
    def other_words(self) -> int:
        return self.words - int((self.counts[:EMITTED] > 0).sum())


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    # Words by the logarithm of their count: a short list, from which follows how far down AT_HAND words reach.
    level = F.floor(F.log2("n") * LEVELS)
    sizes = counts.groupBy(level.alias("level")).count().toPandas().sort_values("level", ascending=False)
    lowest = sizes["level"][sizes["count"].cumsum() <= AT_HAND].min() if len(sizes) else 0
    top = counts.where((F.col("word") != END_SIGN) & (level >= F.lit(float(lowest)))).toPandas()
    top = top.sort_values(["n", "word"], ascending=[False, True])
    ends = counts.where(F.col("word") == END_SIGN).first()
    words, n = [END_SIGN, *top["word"]], np.array([ends["n"] if ends else 0, *top["n"]])
    return Vocabulary({word: i for i, word in enumerate(words)}, n, totals["tokens"], totals["words"])


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add to each row of doc_id, text and held_out its emitted ids and what is known of its counts.

    ids: 16 bits a token.  n_other: tokens of the shared class.  log_emitted
    and log_other: sums of log10(count + 1) of the known tokens.  strangers:
    the words whose counts are not at hand.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        place_of, logs = vocabulary.places.get, np.log10(vocabulary.counts + 1)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = [*words_of(text.as_py()), END_SIGN]
                places = np.fromiter((place_of(word, -1) for word in words), np.int64, len(words))
                emitted = (places >= 0) & (places < EMITTED)
                strange = np.flatnonzero(places < 0)
                rows.append((np.where(emitted, places + 1, OTHER).astype(np.uint16).tobytes(), len(words),
                             int((~emitted).sum()), int((vocabulary.counts[places[places >= 0]] > 0).sum()),
                             logs[places[emitted]].sum(), logs[places[~emitted & (places >= 0)]].sum(),
                             [words[i] for i in strange]))
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.binary(), *[pa.int64()] * 3, *[pa.float64()] * 2, pa.list_(pa.string())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], *[pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)]],
                ["doc_id", "held_out", "ids", "n_tokens", "n_other", "n_known", "log_emitted", "log_other", "strangers"])

    return docs.select("doc_id", "text", "held_out").mapInArrow(
        code, "doc_id long, held_out boolean, ids binary, n_tokens long, n_other long, n_known long, "
              "log_emitted double, log_other double, strangers array<string>")


@dataclass(frozen=True)
class Chain:
    """Start and transition probabilities, and the emission (id, state)."""

    start: np.ndarray
    moves: np.ndarray
    emission: np.ndarray


def first_guess(shares: np.ndarray, states: int) -> Chain:
    """States that mostly stay and emit the corpus's words with random tilts."""
    tilted = shares[:, None] * np.random.default_rng(11).uniform(0.5, 1.5, (len(shares), states))
    moves = np.full((states, states), 0.05 / max(1, states - 1))
    np.fill_diagonal(moves, 0.95 if states > 1 else 1)
    return Chain(np.full(states, 1 / states), moves, tilted / tilted.sum(axis=0))


def sequences(ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array, and the length of each sequence."""
    flat = np.frombuffer(b"".join(ids), np.uint16)
    return flat, np.array([len(one) // 2 for one in ids], np.int64)


def runs_of(ids: list[bytes]) -> Iterator[list[bytes]]:
    """Lists of sequences with about ``TOKENS_AT_ONCE`` tokens each."""
    held, size = [], 0
    for one in ids:
        held.append(one)
        size += len(one) // 2
        if size >= TOKENS_AT_ONCE:
            yield held
            held, size = [], 0
    if held:
        yield held


def expected_counts(flat: np.ndarray, lengths: np.ndarray, chain: Chain) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions (token, state) of the sequences under the model."""
    order, steps = lockstep(lengths)
    ahead, scale = np.zeros((len(flat), len(chain.start))), np.ones(len(flat))
    now = np.broadcast_to(chain.start, (len(lengths), len(chain.start)))
    for t, at in enumerate(steps):
        now = (now[:len(at)] @ chain.moves if t else now[:len(at)]) * chain.emission[flat[at]]
        scale[at] = now.sum(axis=1)
        now = now / scale[at][:, None]
        ahead[at] = now
    moves = np.zeros_like(chain.moves)
    behind = np.ones((len(lengths), len(chain.start)))
    for t in range(len(steps) - 1, 0, -1):
        at = steps[t]
        weighed = behind[:len(at)] * chain.emission[flat[at]] / scale[at][:, None]
        moves += ahead[at - 1].T @ weighed
        ahead[at] *= behind[:len(at)]
        behind[:len(at)] = weighed @ chain.moves.T
    if steps:
        ahead[steps[0]] *= behind
        return ahead[steps[0]].sum(axis=0), moves * chain.moves, ahead
    return np.zeros_like(chain.start), moves, ahead


def learn(encoded: DataFrame, chain: Chain, shares: np.ndarray) -> Chain:
    """One round of Baum-Welch over the column ids."""
    states = len(chain.start)
    shared = encoded.sparkSession.sparkContext.broadcast(chain)
    names = [f"s{k}" for k in range(states)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = shared.value
        # Rows: one a word, then one a state for the moves from it, then the starts.
        sums = np.zeros((len(chain.emission) + states + 1, states))
        for batch in batches:
            for run in runs_of(batch["ids"].to_pylist()):
                flat, _ = sequences(run)
                cuts = [min(2 * RUN, len(one) - i) // 2 for one in run for i in range(0, len(one), 2 * RUN)]
                starts, moves, held = expected_counts(flat, np.array(cuts, np.int64), chain)
                for k in range(states):
                    sums[:len(chain.emission), k] += np.bincount(flat, held[:, k], len(chain.emission))
                sums[-states - 1:-1] += moves
                sums[-1] += starts
        used = np.flatnonzero(sums.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(sums[used, k]) for k in range(states)]], ["id", *names])

    counted = encoded.select("ids").mapInArrow(count, ", ".join(["id long", *[f"{name} double" for name in names]]))
    table = counted.groupBy("id").agg(*[F.sum(name).alias(name) for name in names]).toPandas()
    sums = np.zeros((len(chain.emission) + states + 1, states))
    sums[table["id"]] = table[names]
    emission = sums[:len(chain.emission)] + PRIOR * shares[:, None]
    moves, starts = sums[-states - 1:-1] + 0.1, sums[-1] + 0.1
    return Chain(starts / starts.sum(), moves / moves.sum(axis=1, keepdims=True), emission / emission.sum(axis=0))


def train(encoded: DataFrame, vocabulary: Vocabulary, states: int = STATES) -> Chain:
    """Find the states part by part, then learn from all rows at once."""
    kept = vocabulary.counts[:EMITTED]
    shares = np.append(vocabulary.other_tokens, kept) + 1.0
    shares /= shares.sum()
    chain = first_guess(shares, states)
    if not encoded.isEmpty():
        for part in range(PARTS):
            chain = learn(encoded.where(F.pmod("row", F.lit(PARTS)) == part), chain, shares)
        for _ in range(ROUNDS):
            chain = learn(encoded, chain, shares)
    return chain


def log_likelihood(ids: list[bytes], chain: Chain) -> np.ndarray:
    """log10 probability of each whole sequence."""
    flat, lengths = sequences(ids)
    order, steps = lockstep(lengths)
    total = np.zeros(len(ids))
    now = np.broadcast_to(chain.start, (len(ids), len(chain.start)))
    for t, at in enumerate(steps):
        now = (now[:len(at)] @ chain.moves if t else now[:len(at)]) * chain.emission[flat[at]]
        scale = now.sum(axis=1)
        now = now / scale[:, None]
        total[:len(at)] += np.log10(scale)
    found = np.empty(len(ids))
    found[order] = total
    return found


def sequence_scorer(spark: SparkSession, chain: Chain):
    """A column function from ids to the log10 probability of the sequence."""
    shared = spark.sparkContext.broadcast(chain)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs = [log_likelihood(run, shared.value) for run in runs_of(batch.to_pylist())]
            yield pa.array(np.concatenate([*runs, np.zeros(0)]))

    return score


def score_texts(docs: DataFrame, test: Column) -> DataFrame:
    """Learn from the rows where ``test`` is false and score all rows.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", test.alias("held_out"))
    counts = saved(count_words(rows.where("NOT held_out")), "markov-counts")
    vocabulary = read_vocabulary(counts)
    encoded = saved(encode(rows, vocabulary).withColumn("row", F.monotonically_increasing_id()), "markov-ids")
    chain = train(encoded.where("NOT held_out"), vocabulary)

    # Words that are not at hand are rare, so no key of this join is hot.
    strangers = encoded.select("row", F.explode("strangers").alias("word"))
    looked_up = (strangers.join(counts, "word").groupBy("row")
                 .agg(F.sum(F.log10(F.col("n") + 1)).alias("log_rare"), F.count("*").alias("n_rare")))
    known = lambda name: F.coalesce(name, F.lit(0))
    scored = encoded.select("row", "doc_id", "held_out", "n_tokens", "n_other", "n_known", "log_emitted", "log_other",
                            sequence_scorer(spark, chain)("ids").alias("sequence"))
    all_words = math.log10(vocabulary.tokens + vocabulary.words + 1)
    other_words = math.log10(vocabulary.other_tokens + vocabulary.other_words + 1)
    other = F.col("log_other") + known("log_rare")
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + known("n_rare")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_emitted") + other - F.col("n_tokens") * all_words).alias("base_score"),
        (F.col("sequence") + other - F.col("n_other") * other_words).alias("score"))


def hidden_markov_query(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents; a seventh of them is held out from training."""
    return score_texts(read_table(spark, base, "documents"), held_out("doc_id", 7))
