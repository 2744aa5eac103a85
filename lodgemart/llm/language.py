"""Language identification of mixed-language text.

Words are runs of letters.  The script of a word's first letter narrows the
languages it may belong to; character trigrams score the rest.  A Viterbi
pass over the word scores, with a penalty for each change of language, labels
the spans of a text, and the language with most letters names the text.

The model is learned from labelled texts.  It is fitted on a bounded sample
of them: ``max_texts`` rows chosen by a hash of their ids.  What it gathers is
one count per language and trigram bucket.

NULL texts and texts without a letter are ``und`` with score 0.  The score is
the share of letters in spans of the named language; ties go to the language
that sorts first.  Without labelled texts every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.lockstep import lockstep, slices
from lodgemart.llm.rows import held_out, read_table

UNDETERMINED = "und"
MAX_TEXTS = 20_000
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
#: A language may use a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
#: Cells of word scores held at once.
CELLS = 16_000_000

# First code points of Unicode blocks, by script; letters before the first are Latin.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"), (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"), (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"), (0x0E00, "Thai"), (0x0E80, "Lao"), (0x0F00, "Tibetan"), (0x1000, "Myanmar"),
    (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1780, "Khmer"), (0x1800, "Mongolian"),
    (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"),
    (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"),
    (0xFF00, "Latin"), (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0x10000, "Other"), (0x20000, "Han"),
)
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_OF_BLOCK = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # bucket, language: log probability
    allowed: np.ndarray  # script, language: 0 or a penalty


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Of the words of all texts: the trigram bucket of each letter, and each word's start, length, script and text.

    Starts count letters; the last value gives each word's first character within its text.
    """
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters()[points]
    lower = np.where(is_letter, points, 32)
    before, after = np.roll(lower, 1), np.roll(lower, -1)
    mixed = (before * np.uint32(0x9E3779B1)) ^ (lower * np.uint32(0x85EBCA77)) ^ (after * np.uint32(0xC2B2AE3D))
    buckets = ((mixed ^ (mixed >> 15)) * np.uint32(0x2C1B3C6D) >> 16)[is_letter]
    edges = np.diff(np.concatenate([[False], is_letter]).astype(np.int8))
    first = np.flatnonzero(edges == 1)
    lengths = np.flatnonzero(edges == -1) - first
    text_starts = np.concatenate([[0], np.flatnonzero(points == 0) + 1])
    owner = np.searchsorted(text_starts, first, side="right") - 1
    script = SCRIPT_OF_BLOCK[np.searchsorted(SCRIPT_STARTS, points[first], side="right") - 1]
    return buckets, np.cumsum(lengths) - lengths, lengths, script, owner, first - text_starts[owner]


def normal(text: str | None) -> str:
    """Lower case, with as many characters as before; NUL separates texts."""
    text = (text or "").replace("\0", " ")
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower()[:1] for c in text)


def fit(labelled: DataFrame, max_texts: int = MAX_TEXTS) -> LanguageModel:
    """Learn from the columns text and lang; at most about ``max_texts`` rows are read, chosen by hash."""
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    total = rows.count()
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < int(1_000_000 * min(1, max_texts / max(1, total)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
                buckets, _, lengths, script, _, _ = trigrams([normal(text)])
                counts = sums.setdefault(lang, np.zeros(BUCKETS + len(SCRIPT_NAMES)))
                counts[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
                counts[BUCKETS:] += np.bincount(script, lengths, len(SCRIPT_NAMES))
        for lang, counts in sums.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at, pa.int64()),
                                              pa.array(counts[at])], ["lang", "bucket", "n"])

    counted = rows.where(share).mapInArrow(count, "lang string, bucket long, n double")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    counts[table["bucket"], [languages.index(lang) for lang in table["lang"]]] = table["n"]
    grams, scripts = counts[:BUCKETS], counts[BUCKETS:]
    scores = np.log((grams + 0.5) / (grams.sum(axis=0) + 0.5 * BUCKETS)).astype(np.float32)
    used = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))
    used |= ~used.any(axis=1, keepdims=True)
    return LanguageModel(languages, scores, np.where(used, 0, -1e6).astype(np.float32))


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of every word; ``scores`` holds the texts' words one text after another."""
    order, steps = lockstep(lengths)
    came_from = np.zeros(scores.shape, np.uint8 if scores.shape[1] < 256 else np.int32)
    best = np.zeros((len(lengths), scores.shape[1]), np.float32)
    stay = np.arange(scores.shape[1])
    for at in steps:
        now = best[:len(at)]
        top = now.argmax(axis=1)[:, None]
        # Counted from the best language so far, sums stay small however long the text is.
        now = now - np.take_along_axis(now, top, axis=1)
        came_from[at] = np.where(now >= -penalty, stay, top)
        best[:len(at)] = np.maximum(now, -penalty) + scores[at]
    path, label = np.zeros(len(scores), np.int64), best.argmax(axis=1)
    for at in reversed(steps):
        path[at] = label[:len(at)]
        label[:len(at)] = came_from[at, label[:len(at)]]
    return path


def label_texts(texts: list[str], model: LanguageModel, penalty: float = SWITCH_PENALTY) -> list[dict]:
    """lang_pred, score and spans (start, end, lang; in characters) of each text."""
    found = [{"lang_pred": UNDETERMINED, "score": 0.0, "spans": []} for _ in texts]
    buckets, starts, lengths, script, owner, first = trigrams(texts)
    if not model.languages or not len(starts):
        return found
    scores = np.add.reduceat(model.scores[buckets], starts, axis=0) + model.allowed[script]
    words = np.bincount(owner, minlength=len(texts))
    path = viterbi(scores, words, penalty)
    total = np.zeros((len(texts), len(model.languages)))
    np.add.at(total, (owner, path), lengths)
    changes = np.flatnonzero(np.diff(path, prepend=-1) | np.diff(owner, prepend=-1))
    lasts = np.append(changes[1:], len(path)) - 1
    for a, b in zip(changes.tolist(), lasts.tolist(), strict=True):
        found[owner[a]]["spans"].append({"start": int(first[a]), "end": int(first[b] + lengths[b]),
                                         "lang": model.languages[path[a]]})
    for i in np.flatnonzero(words):
        winner = int(total[i].argmax())
        found[i] |= {"lang_pred": model.languages[winner], "score": float(total[i, winner] / total[i].sum())}
    return found


LABEL = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()),
                   ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))])


def labeller(spark: SparkSession, model: LanguageModel, penalty: float = SWITCH_PENALTY):
    """A column function from a text to its lang_pred, score and spans."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>")
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for batch in batches:
            texts = map(normal, batch.to_pylist())
            runs = slices(texts, CELLS // max(4, len(model.languages)))
            yield pa.array([row for run in runs for row in label_texts(run, model, penalty)], LABEL)

    return label


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score and spans of every text."""
    label = labeller(docs.sparkSession, model)
    return docs.select("doc_id", label("text").alias("found")).select("doc_id", "found.*")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the rows whose language can't be told."""
    label = labeller(docs.sparkSession, model)
    return docs.where(label("text")["lang_pred"] != UNDETERMINED)


def language_query(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents")
    test = held_out("doc_id", 4)
    label = labeller(spark, fit(docs.where(~test)))
    return docs.select("doc_id", test.alias("held_out"), label("text").alias("found")).select(
        "doc_id", "held_out", "found.*")
