"""The text operators on small rows: odd values, ties and repeats, against plain Python or exact round trips.

All texts are made up for the tests.
"""

import base64
import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from lodgemart.llm import (byte_bpe, contamination, exact_dedup, hidden_markov, language, licenses,
                           sharding, simhash, toxicity, warc)
from lodgemart.llm.rows import held_out, read_table
from tests.compare import assert_same
from tests.conftest import data_dir, duck

# Columns whose names the operators use inside.
DOCS = "doc_id long, text string, lang string, source string, keep_id long, TEXT_KEY string, fingerprint string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(seed, n, stock="alpha beta gamma delta omega sigma kappa lambda".split()):
    rng = random.Random(seed)
    return " ".join(rng.choice(stock) + str(rng.randrange(400)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 200)
    texts = [None, "", "same text", "same text", "Same text", " \n\t", base, base.replace("alpha", "alphb", 1),
             words(2, 60), "naïve 日本 🎉 <|endoftext|>  x", "a" * 50_000, words(3, 20_000), None]
    rows = [(i, text, None, None, 7, "x", "y") for i, text in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "same text", None, None, None, None, None), (None, "no id", *[None] * 5)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_exact_copies(docs, empty):
    groups = {}
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    for doc_id, text in rows:
        groups.setdefault(text, []).append(doc_id)
    found = exact_dedup.mark_duplicates(docs, bucket_rows=2).collect()
    last = {text: max((i for i in ids if i is not None), default=None) for text, ids in groups.items()}
    want = [(i, last[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in rows]
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == Counter(want)
    assert sum(r.kept for r in found) == len(groups)
    kept = exact_dedup.drop_duplicates(docs, bucket_rows=2)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text or "") for r in kept.collect()) == Counter((last[t], t) for t in groups)
    assert exact_dedup.mark_duplicates(empty).count() == exact_dedup.drop_duplicates(empty).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("table,query,sql", [("documents", exact_dedup.exact_dedup_query, exact_dedup.EXACT_DEDUP_SQL),
                                             ("pages", warc.warc_query, warc.WARC_SQL)])
def test_matches_sql(spark, folder, table, query, sql):
    base = data_dir(folder)
    tables = duck(base)
    tables.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    columns = [name for name in query(spark, base).columns if name in sql]
    assert_same(query(spark, base).select(*columns), tables, sql, table)


def test_texts_with_equal_keys_are_told_apart(spark, monkeypatch):
    """Two keys for all texts: only the comparison of the texts, across pages too, tells them apart."""
    monkeypatch.setattr(exact_dedup, "text_key", lambda: F.length("text").cast("long") % 2)
    texts = {i: "ab" * (i % 3) + "c" * (i % 5) for i in range(200)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    last = {text: i for i, text in texts.items()}
    for bucket_rows in (7, 1000):
        found = exact_dedup.mark_duplicates(docs, bucket_rows).collect()
        assert {r.doc_id: r.keep_id for r in found} == {i: last[text] for i, text in texts.items()}
        assert {r.doc_id for r in found if r.kept} == set(last.values()) and len(found) == 200


def test_overfull_buckets_split_until_they_fit(spark):
    keys = spark.range(3000).select(F.xxhash64("id").alias("text_key"), F.lit(1).alias("n"))
    directory, depth = exact_dedup.split_buckets(keys, bucket_rows=100)
    cells = keys.select(F.shiftrightunsigned("text_key", 64 - depth).alias("cell"))
    sizes = cells.join(directory, "cell").groupBy("bucket").count().collect()
    assert sum(r["count"] for r in sizes) == 3000 and max(r["count"] for r in sizes) <= 100


def test_near_copies(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found if r.doc_id is not None}
    assert prints[0] == prints[1] == prints[5] == 0 and prints[3] == prints[4]
    assert len(found) == docs.count()
    groups = {r.doc_id: r.component_id for r in found if r.doc_id is not None}
    near = (prints[6] ^ prints[7]).bit_count() <= 3
    assert (groups[7] == 6) == near and groups[12] == 0 and groups[3] == 2
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in found})
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0


def test_unrelated_texts_without_an_id_or_with_the_same_id_all_stay(spark):
    texts = [words(200 + i, 50) for i in range(12)]
    rows = [(None if i < 6 else 3, text) for i, text in enumerate(texts)]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows + rows[:8], "doc_id long, text string"))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(rows)


@pytest.mark.parametrize("block", [16, 1024])
def test_no_link_between_fingerprints_is_lost(spark, block):
    rng = random.Random(block)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centres for _ in range(40)}
    signed = np.array(sorted(prints), np.uint64).view(np.int64).tolist()
    edges = simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), block=block)
    root = {p: p for p in signed}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for r in edges.collect():
        assert ((r.a ^ r.b) & (2 ** 64 - 1)).bit_count() <= 3
        root[top(r.a)] = top(r.b)
    for i, a in enumerate(signed):
        for b in signed[i + 1:]:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 3:
                assert top(a) == top(b)


def test_byte_bpe_round_trip(docs, empty, ranks_path):
    ranks = byte_bpe.read_ranks(None, ranks_path)
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(docs, ranks_path)
    texts = {r.doc_id: r.text or "" for r in docs.where("doc_id < 12").collect()}
    for r in encoded.where("doc_id < 12").collect():
        assert list(r.ids) == own.encode_ordinary(texts[r.doc_id])
        assert all(texts[r.doc_id][a:b] for a, b in zip(r.starts, r.ends, strict=True))
    assert {r.doc_id: r.text for r in byte_bpe.decode(encoded.where("doc_id < 12"), ranks_path).collect()} == texts
    for r in byte_bpe.round_trip(docs, ranks_path).where("doc_id < 12").collect():
        ids = own.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    assert byte_bpe.round_trip(empty, ranks_path).count() == 0


def test_language_spans(spark, docs, empty):
    rows = [(i, words(i, 80, "the of and with this".split() if i % 2 else "der die und nicht eine".split()),
             "en" if i % 2 else "de") for i in range(40)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = "the of and with this the of and with " + "der die und nicht eine der die und nicht eine und nicht"
    texts = [(0, mixed), (1, "the with and this"), (2, None), (3, "123 ---"), (4, "日本")]
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [mixed[s.start:s.end].split()[0] for s in found[0].spans] == ["the", "der"]
    assert found[0].lang_pred == "de" and found[1].lang_pred == "en" and found[1].score == 1
    assert [found[i].lang_pred for i in (2, 3)] == ["und", "und"] and found[4].lang_pred in ("de", "en")
    assert language.keep_identified(docs, model).where("trim(text) = '' OR text IS NULL").count() == 0
    assert language.identify(docs, language.fit(empty)).where("lang_pred <> 'und'").count() == 0


def test_languages_of_very_long_texts():
    spoken = np.repeat([0, 1, 0, 2], 20_000)
    scores = np.full((len(spoken), 3), -1000, np.float32)  # made up; their sum leaves no room for small differences
    scores[np.arange(len(spoken)), spoken] += 1
    assert (language.viterbi(scores, np.array([len(spoken)]), 5.0) == spoken).all()


def test_language_on_held_out_documents(spark):
    base = data_dir("sf0.01")
    truth = read_table(spark, base, "documents").where("lang IS NOT NULL").select("doc_id", "lang")
    test = language.language_query(spark, base).where("held_out").join(truth, "doc_id")
    assert test.where("lang = lang_pred").count() >= 0.95 * test.count()


def test_benchmark_items_are_found_and_clean_texts_left_alone(spark, docs, empty):
    item = words(50, 40)
    shuffled = item.split()
    shuffled[5], shuffled[20] = "other", "words"
    texts = [(0, words(51, 300) + " " + item + " " + words(52, 90)), (1, " ".join(shuffled)), (2, words(53, 400)),
             (3, None), (4, ""), (0, item)] + [(10 + i, words(60 + i, 100)) for i in range(30)]
    corpus = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "two words"), (5, words(54, 30))],
                                  "item_id long, text string")
    found = contamination.find_contamination(corpus, bench).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == {(0, 1): 4, (1, 1): 2}
    assert contamination.drop_contaminated(corpus, bench).count() == len(texts) - 3
    assert contamination.drop_contaminated(docs, bench.limit(0)).count() == docs.count()
    assert contamination.drop_contaminated(empty, bench).count() == 0


def test_copies_of_short_and_long_items_are_found(spark):
    rng = np.random.default_rng(9)
    # Made-up words, a few of them common and most of them rare.
    text = lambda n: " ".join(f"w{rank}" for rank in rng.zipf(1.3, n) % 50_000)
    sizes = [5, 6, 7, 8, 10, 12, 15, 18, 20, 25, 32, 40, 64, 65, 100, 200, 250, 400, 600, 800] * 4
    items = [text(n) for n in sizes]
    changed = [" ".join("x" if k % 5 == 4 else word for k, word in enumerate(item.split())) for item in items]
    rows = [(i, f"{text(60 + i)} {item} {text(60)}") for i, item in enumerate(items)]
    rows += [(1000 + i, f"{text(60 + i)} {item} {text(60)}") for i, item in enumerate(changed) if sizes[i] >= 65]
    found = contamination.find_contamination(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(4),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {doc_id for doc_id, _ in rows} == {r.doc_id for r in found if r.doc_id % 1000 == r.item_id}


def test_every_passage_of_a_very_long_item_is_searched(spark):
    assert (np.concatenate(contamination.passages_of(np.arange(5000))) == np.arange(5000)).all()
    rng = np.random.default_rng(4)
    text = lambda n: " ".join(f"w{rank}" for rank in rng.zipf(1.3, n) % 50_000)
    items = [text(5000), text(20_000)]
    # The copies lack the first and the last tenth of their items.
    parts = [item.split() for item in items]
    rows = [(i, " ".join([text(90), *words[len(words) // 10:-len(words) // 10], text(90)])) for i, words in enumerate(parts)]
    rows += [(2, text(9000))]
    found = contamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"),
                                             spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 0), (1, 1)]


def test_items_in_scripts_without_spaces_are_found(spark):
    items = ["长江是亚洲最长的河流，它发源于哪一座山脉？", "日本でいちばん高い山の名前は何ですか。", "แม่น้ำสายใดยาวที่สุดในประเทศไทย", "“Who”—asked she—“wrote it…first?”"]
    around = ["今天下午我们在图书馆里读了几本新书。", "きのうは友だちと駅前で昼ごはんを食べました。", "เมื่อวานนี้ฉันไปตลาดกับเพื่อนและซื้อผลไม้", "It rained all day."]
    texts = [(i, f"{around[i]}{item}{around[i]}") for i, item in enumerate(items)] + [(10 + i, t * 3) for i, t in enumerate(around)]
    found = contamination.find_contamination(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(4)]


def test_items_of_words_that_most_documents_hold_are_found(spark):
    item, other = "we are all in this together now and then", words(70, 30)
    texts = [(i, f"{words(300 + i, 80)} {item if i % 4 else 'now we are'} {words(400 + i, 80)}") for i in range(40)]
    found = contamination.find_contamination(
        spark.createDataFrame(texts, "doc_id long, text string"),
        spark.createDataFrame([(1, item), (2, other)], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, 1) for i in range(40) if i % 4]


def test_paraphrases_in_words_that_the_documents_use_alike_are_found(spark):
    rng = random.Random(8)
    # A made-up language: every thing has two names, and words of its own that stand beside either name.
    phrase = lambda thing, name: f"{rng.choice('abcd')}{thing} {name}{thing} {rng.choice('efgh')}{thing}"
    teaching = [" ".join(phrase(rng.randrange(60), rng.choice(["car", "auto"])) for _ in range(60)) for _ in range(150)]
    things = rng.sample(range(30), 12)
    text = lambda name, shift=0: " ".join(f"the {name}{thing + shift}" for thing in things[:9]) + ". Answer: in old Rome"
    item, paraphrase, other = text("car"), text("auto"), text("auto", 30)
    rows = [(i, f"{teaching[i]} {found} {teaching[-i]}") for i, found in enumerate([item, paraphrase, other], 1)]
    rows += [(10 + i, taught) for i, taught in enumerate(teaching)]
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = contamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert sorted((r.doc_id, r.words_share > 0.6) for r in found) == [(1, True), (2, False)]
    # Nothing tells that the names mean the same where no document but the paraphrase uses them.
    alone = spark.createDataFrame(rows[1:2] + [(10, "the old town")], "doc_id long, text string")
    assert contamination.find_contamination(alone, bench).count() == 0


def test_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(50):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(1, 30))] for _ in "ab")
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert contamination.common_subsequence(a, b) == best[-1, -1]


def test_license_notices(spark, docs, empty):
    gpl, long = licenses.NOTICES[7][1], licenses.NOTICES[3][1]
    texts = [(0, f"{words(1, 70)}\n{gpl}\n{words(2, 9)}"), (1, f"{words(3, 333)} {long.upper()}"), (2, words(4, 500)),
             (3, None), (4, "All rights"), (5, "all rights reserved"), (5, "all rights reserved")]
    found = licenses.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.license) for r in found) == {(0, "GPL-3.0"): 1, (1, "MIT"): 1, (5, "all-rights-reserved"): 2}
    assert next(r.first_word for r in found if r.doc_id == 0) == 70
    assert licenses.scan(docs).count() == licenses.scan(empty).count() == 0


@pytest.mark.parametrize("text,license", [
    ("/* SPDX-License-Identifier: GPL-2.0-only */ int main", "GPL-2.0-only"),
    ("# SPDX-License-Identifier: MIT\nimport os", "MIT"),
    ("MIT License\n\nCopyright (c) 2020 A. Writer", "MIT"),
    ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
     "Software Foundation; version 2 of the License.", "GPL-2.0"),
    ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
     "the License. You may obtain a copy of the License at\n\n http://www.apache.org/licenses/LICENSE-2.0\n", "Apache-2.0"),
    ("Photos are licensed under CC BY 3.0.", "CC-BY-3.0"),
    ("To the extent possible under law, A. Writer has waived all copyright and related or neighboring rights to this work.",
     "CC0-1.0")])
def test_common_license_lines(text, license):
    index, notices = licenses.prepare()
    found = licenses.find_notices([text], index, notices, licenses.random_orders(notices))[0]
    assert [row["license"] for row in found] == [license]


def test_bands_retrieve_every_notice(monkeypatch):
    """Among the words of all other notices, the bands find what a look at every place finds; without bands, nothing is found."""
    index, notices = licenses.prepare()
    orders = licenses.random_orders(notices)
    draw = random.Random(3)
    pieces = [text for _, text in licenses.NOTICES] + ["some other words"] * 20
    texts = [" ".join(draw.choices(pieces, k=draw.randint(0, 60))) for _ in range(60)]
    found = licenses.find_notices(texts, index, notices, orders)
    monkeypatch.setattr(licenses, "CELLS", 1)
    assert licenses.find_notices(texts, index, notices, orders) == found
    assert not any(licenses.find_notices(texts, index, notices, orders[:0]))
    monkeypatch.setattr(licenses, "retrieve", lambda kind, owner, place, known, _: ((n, np.ones(len(kind), bool)) for n in known))
    assert licenses.find_notices(texts, index, notices, orders) == found and sum(map(len, found)) > 500


def test_sibling_licenses_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as "
           "published by\n# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.")
    commons = "This work is licensed under a Creative Commons {} 4.0 International License."
    want = {"GPL-2.0-or-later": gnu.format("General Public License", 2),
            "GPL-3.0-or-later": gnu.format("General Public License", 3),
            "LGPL-2.1-or-later": gnu.format("Lesser General Public License", "2.1"),
            "LGPL-3.0-or-later": gnu.format("Lesser General Public License", 3),
            "AGPL-3.0-or-later": gnu.format("Affero General Public License", 3),
            "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
            "CC-BY-4.0": commons.format("Attribution"), "CC-BY-SA-4.0": commons.format("Attribution-ShareAlike"),
            "CC-BY-NC-4.0": commons.format("Attribution-NonCommercial"),
            "CC-BY-NC-SA-4.0": commons.format("Attribution-NonCommercial-ShareAlike")}
    texts = [*enumerate(want.values()), (100, " ".join(want.values())), (101, gnu.format("Other Public License", 3))]
    found = licenses.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.license) for r in found) == Counter([*enumerate(want), *((100, name) for name in want)])


def test_repeated_license_notices_are_all_found(spark):
    apache, mit, rights = licenses.NOTICES[4][1], licenses.NOTICES[3][1], licenses.NOTICES[0][1]
    texts = [(i, f"{words(i, i)} {apache} {apache} {rights} {apache} {mit} {mit} {rights}") for i in range(40)]
    found = licenses.scan(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.license) for r in found) == {
        (i, name): n for i in range(40) for name, n in (("Apache-2.0", 3), ("MIT", 2), ("all-rights-reserved", 2))}


def test_hidden_markov_forward_sums_over_all_paths():
    rng = np.random.default_rng(3)
    normal = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.uniform(0.1, 1, shape))
    chain = hidden_markov.Chain(normal(2), normal(2, 2), normal(2, 5).T)
    texts = [np.array(t, np.uint16) for t in ([3, 1], [2, 2, 4, 0, 1], [1])]
    got = hidden_markov.log_likelihood([t.tobytes() for t in texts], chain)
    for text, score in zip(texts, got, strict=True):
        total = 0.0
        for path in np.ndindex(*[2] * len(text)):
            p = chain.start[path[0]] * chain.emission[text[0], path[0]]
            for a, b, word in zip(path, path[1:], text[1:], strict=False):
                p *= chain.moves[a, b] * chain.emission[word, b]
            total += p
        assert score == pytest.approx(math.log10(total))


def test_text_scores(docs, empty):
    found = hidden_markov.score_texts(docs, held_out("doc_id", 7)).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), b"\n"]
    fold = {r.doc_id: r.held_out for r in found}
    counts = Counter(t for r in docs.collect() if not fold[r.doc_id] for t in tokens(r.text))
    size = math.log10(sum(counts.values()) + len(counts) + 1)
    texts = {r.doc_id: r.text for r in docs.where("doc_id IS NOT NULL").collect()}
    for r in found:
        assert r.train_tokens == sum(counts.values()) and r.score < 0
        if r.doc_id is not None:
            own = tokens(texts[r.doc_id])
            assert (r.n_tokens, r.n_known) == (len(own), sum(counts[t] > 0 for t in own))
            assert r.base_score == pytest.approx(sum(math.log10(counts[t] + 1) - size for t in own))
    assert len(found) == docs.count() and hidden_markov.score_texts(empty, held_out("doc_id", 7)).count() == 0


def test_shards(spark, docs, empty):
    placed = sharding.shard_texts(docs.union(spark.range(500).selectExpr("id + 100", "'t'", *["NULL"] * 5))).collect()
    for shard in {r.shard for r in placed}:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    assert all(r.grown_shard in (r.shard, 16) for r in placed) and any(r.grown_shard == 16 for r in placed)
    heavy = spark.range(20_000).select(sharding.rendezvous("id", [1, 3]).alias("shard")).where("shard = 1").count()
    assert 0.73 < heavy / 20_000 < 0.77
    assert sharding.shard_texts(empty).count() == 0


def test_toxicity(spark, docs, empty):
    rows = [(i, words(i, 60) + (" you vile grubling " if i % 4 == 0 else " ") + words(i + 1000, 60)) for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(300).selectExpr("id AS doc_id", "CAST(id % 4 = 0 AS INT) AS toxic")
    score = toxicity.scorer(spark, toxicity.fit(texts, labels))
    tested = texts.where("doc_id >= 300").select("doc_id", score("text").alias("score")).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 4 == 0) for r in tested)
    assert docs.select(score("text").alias("s")).where("s BETWEEN 0 AND 1").count() == docs.count()
    even = toxicity.scorer(spark, toxicity.fit(empty, labels))
    assert docs.select(even("text").alias("s")).distinct().count() == 1


def test_web_archive(spark, scratch_dir):
    html = [(3, "u", "<p>é</p>"), (1, "http://a\r\nb", "<p>é</p>"), (2, None, None), (5, "u", ""), (5, "u", ""), (None, "u", "x")]
    path = os.path.join(scratch_dir, "archive")
    warc.write_archive(spark.createDataFrame(html, "page_id long, url string, html string"), path)
    found = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.describe_archive(spark, path).collect())
    assert found == {(1, 9, "response", None): 1, (3, 9, "revisit", 1): 1, (2, 0, "response", None): 1,
                     (5, 0, "revisit", 2): 2, (None, 1, "response", None): 1}
    assert spark.read.parquet(f"{path}/payloads").count() == 3
    for r in warc.read_records(spark, path).collect():
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert len(block) == int(fields["Content-Length"]) + 4
        if fields["WARC-Type"] == "response":
            payload = block[:-4].partition(b"\r\n\r\n")[2]
            assert fields["WARC-Payload-Digest"] == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
