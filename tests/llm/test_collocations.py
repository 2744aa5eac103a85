"""Collocations against counts of every phrase in plain Python, and the filters' round trip."""

import random
import re
from collections import Counter, defaultdict
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest

from lodgemart.llm import collocations as finder
from lodgemart.llm import quotient_filter
from lodgemart.llm.rows import saved


def expected(docs, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            row = re.findall("[^ \t]+", piece)
            words[lang] += len(row)
            for size in range(1, 5):
                counts[lang].update(tuple(row[i:i + size]) for i in range(len(row) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + size] for p, a in candidates.items() for size in range(2, len(p))
                  for i in range(len(p) - size + 1) if 100 * a >= 80 * candidates[p[i:i + size]]}
        rows = []
        for p, a in candidates.items():
            if p not in inside:
                score, cut = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        found += [(lang, rank, phrase.decode(), -a, l, r, words[lang], -score)
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


def found(spark, docs, **options):
    table = spark.createDataFrame(docs, "lang string, text string")
    return sorted(tuple(row) for row in finder.collocations(table, **options).collect())


@pytest.mark.parametrize("shard_keys", [finder.SHARD_KEYS, 50])
def test_counts_and_scores(spark, monkeypatch, shard_keys):
    monkeypatch.setattr(finder, "SHARD_KEYS", shard_keys)
    monkeypatch.setattr(finder, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(finder, "RANKED_ROWS", 20)
    draw = random.Random(7)
    vocabulary = ["New", "york", "É", "la la", "x\x01", "x", "the", "of", "大", "...", "a,b", " ", "\n"]
    docs = [(draw.choice(["en", "fr", None]), " ".join(draw.choices(vocabulary, k=draw.randint(0, 60)))) for _ in range(150)]
    docs += [("en", "in the year of the cat")] * 40 + [("und", "x x x x x"), ("en", None), ("en", ""), ("fr", "solo " * 3000)]
    assert found(spark, docs, least=8, top=30) == expected(docs, 8, 30)


def test_empty_table_and_rare_words(spark):
    assert found(spark, []) == []
    assert found(spark, [("en", "only a few words"), (None, None)]) == []


@pytest.mark.parametrize("half", [1, 2, 9, 17, 31, 32])
def test_filters_lose_nothing(half):
    draw = np.random.default_rng(half)
    keys = draw.integers(0, 2 ** (2 * half) - 1, 3000, np.uint64, endpoint=True)
    mixed = quotient_filter.permute(keys, half)
    assert (quotient_filter.permute(mixed, half, back=True) == keys).all()
    assert len(np.unique(mixed)) == len(np.unique(keys)) and int(mixed.max()) < 1 << 2 * half
    parts = [quotient_filter.summed(part, np.full(len(part), 70000, np.uint64)) for part in (mixed[:10], mixed[10:], mixed[:0])]
    merged = quotient_filter.unpack(quotient_filter.merge([quotient_filter.pack(*part, 2 * half) for part in parts], 2 * half))
    counted = Counter(mixed.tolist())
    assert dict(zip(merged[0].tolist(), merged[1].tolist())) == {key: n * 70000 for key, n in counted.items()}
    assert (np.diff(merged[0].astype(object)) > 0).all()


def test_blocks_are_stored_two_by_two(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(finder, "saved", lambda df, purpose, *limit: stored.append((purpose, saved(df, purpose, *limit))) or stored[-1][1])
    docs = spark.createDataFrame([(str(i), "a b c d") for i in range(9)], "lang string, text string").coalesce(1)
    assert finder.collocations(docs, least=1).count() == 9
    files = [file for purpose, df in stored if purpose in ("word-blocks", "phrase-numbers") for file in df.inputFiles()]
    groups = [data.row_group(i).num_rows for data in (pq.read_metadata(urlparse(file).path) for file in files)
              for i in range(data.num_row_groups)]
    assert sum(groups) == 4 * 9 and max(groups) == 2
