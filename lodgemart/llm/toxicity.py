"""Toxicity scores from a linear classifier over character n-grams.

A text is the set of its runs of ``GRAM`` characters, hashed into buckets.
Naive Bayes gives each bucket a log-count ratio: how much likelier a toxic
text holds it than another one.  A logistic regression on the features scaled
by these ratios then weighs them against each other.

The classifier is fitted on a bounded sample of labelled texts: ``max_texts``
rows chosen by a hash of their ids.  It uses the ``FEATURES`` buckets that
tell the classes apart best.

NULL and empty texts get the score of a text without any telling n-gram.
Without labels of both classes every text scores the share of toxic labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.lockstep import slices
from lodgemart.llm.rows import held_out, read_table

GRAM = 5
BITS = 20
FEATURES = 4096
MAX_TEXTS = 20_000
CHARACTERS = 2_000_000
TOXIC_FROM = 0.3
LEAST_TEXTS = 3
FACTORS = np.cumprod(np.full(GRAM, 0x9E3779B1, np.uint32))


@dataclass(frozen=True)
class ToxicityModel:
    column: np.ndarray  # bucket: its feature, or -1
    weights: np.ndarray  # feature
    bias: float


def gram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all n-grams, text after text, and the text of each."""
    joined = "".join(f"{(text or '').replace(chr(0), ' ').lower()}\0" for text in texts)
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    size = max(0, len(points) - GRAM + 1)
    mixed = np.zeros(size, np.uint32)
    for i, factor in enumerate(FACTORS):
        mixed += (points[i:i + size] + np.uint32(1)) * factor
    mixed ^= mixed >> 15
    owner = np.cumsum(points == 0)
    whole = owner[:size] == owner[GRAM - 1:]
    return ((mixed * np.uint32(0x85EBCA77)) >> (32 - BITS))[whole], owner[:size][whole]


def features(texts: list[str | None], column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs, each once."""
    buckets, owner = gram_buckets(texts)
    found = column[buckets]
    pairs = np.unique(owner[found >= 0] * np.int64(FEATURES) + found[found >= 0])
    return pairs // FEATURES, pairs % FEATURES


def count_buckets(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How many texts of each class hold each bucket, and how many there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts = np.zeros((2, 1 << BITS), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                held[toxic, np.unique(gram_buckets([text])[0])] += 1
                texts[toxic] += 1
        label, bucket = np.nonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(label, [0, 1])), pa.array(np.append(bucket, [-1, -1])),
             pa.array(np.append(held[label, bucket], texts))], ["toxic", "bucket", "n"])

    sums = (sample.mapInArrow(count, "toxic long, bucket long, n long").groupBy("bucket")
            .agg(*[F.coalesce(F.sum(F.when(F.col("toxic") == i, F.col("n"))), F.lit(0)).alias(f"n{i}") for i in (0, 1)])
            .where(F.col("n0") + F.col("n1") >= LEAST_TEXTS).toPandas())
    held, texts = np.zeros((2, 1 << BITS)), np.zeros(2)
    for row in sums[sums["bucket"] < 0].itertuples():
        texts[:] = row.n0, row.n1
    sums = sums[sums["bucket"] >= 0]
    held[:, sums["bucket"]] = sums["n0"], sums["n1"]
    return held, texts


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = MAX_TEXTS) -> ToxicityModel:
    """Learn from texts (doc_id, text) and labels (doc_id, toxic)."""
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = int(1_000_000 * min(1, max_texts / max(1, known.count())))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    # The sample holds about max_texts rows however many labels there are.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    held, texts = count_buckets(sample)
    column = np.full(1 << BITS, -1)
    if not texts.all():
        share = float(np.clip(texts[1] / max(1, texts.sum()), 0.001, 0.999))
        return ToxicityModel(column, np.zeros(FEATURES), float(np.log(share / (1 - share))))
    rates = (held + 0.5) / (texts[:, None] + 1)
    pooled = (held.sum(axis=0) + 0.5) / (texts.sum() + 1)
    contrast = (rates[1] - rates[0]) ** 2 / (pooled * (1 - pooled) + 1e-9) * (held.sum(axis=0) > 0)
    best = np.sort(np.argsort(-contrast, kind="stable")[:FEATURES])
    column[best] = np.arange(len(best))
    ratios = np.log(rates[1, best] / rates[0, best])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [features([text], column)[1] for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(held, pa.list_(pa.int32()))], ["toxic", "held"])

    rows = sample.mapInArrow(extract, "toxic int, held array<int>").toPandas()
    counts = rows["held"].map(len).to_numpy()
    weights, bias = regress(np.repeat(np.arange(len(rows)), counts), np.concatenate(rows["held"].to_list()).astype(int),
                            ratios, rows["toxic"].to_numpy())
    return ToxicityModel(column, weights, bias)


def regress(row: np.ndarray, feature: np.ndarray, ratios: np.ndarray, toxic: np.ndarray,
            decay: float = 1e-4, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression on the ratios of the features held, by gradient steps with momentum (Adam)."""
    values, size = ratios[feature], len(ratios)
    point, drift, spread = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    for i in range(1, rounds + 1):
        sums = np.bincount(row, values * point[feature], len(toxic)) + point[-1]
        error = (1 / (1 + np.exp(-np.clip(sums, -30, 30))) - toxic) / len(toxic)
        slope = np.append(np.bincount(feature, values * error[row], size) + decay * point[:-1], error.sum())
        drift, spread = 0.9 * drift + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        point -= 0.03 * drift / (1 - 0.9 ** i) / (np.sqrt(spread / (1 - 0.99 ** i)) + 1e-8)
    return point[:-1] * ratios, float(point[-1])


def scorer(spark: SparkSession, model: ToxicityModel):
    """A column function from a text to its probability of being toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            sums = []
            for run in slices([text or "" for text in batch.to_pylist()], CHARACTERS):
                row, feature = features(run, model.column)
                sums.append(np.bincount(row, model.weights[feature], len(run)) + model.bias)
            yield pa.array(1 / (1 + np.exp(-np.clip(np.concatenate([*sums, np.zeros(0)]), -30, 30))))

    return score


def toxicity_query(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity score of every document, learned from three quarters of the labels."""
    docs, test = read_table(spark, base, "documents"), held_out("doc_id", 4)
    score = scorer(spark, fit(docs, read_table(spark, base, "labels").where(~test)))
    return docs.select("doc_id", test.alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
