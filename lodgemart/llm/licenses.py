"""Find license notices in texts.

Each text is cut into overlapping windows, sized to each notice.  Their runs
of three words, called shingles, are hashed in many random orders; a notice is
looked at where the first shingle of its own and that of a window agree in at
least one order (MinHash with bands of one row).  There are so many bands
that a window with enough of a notice is missed less than once in a million
times, whatever else stands in it.

What was retrieved is then verified: a notice is found where a stretch of text
of at most ``LONGEST`` times its length holds at least ``CONTAINED`` of its
shingles.  The densest stretches are taken first, so a notice that stands
several times is found each time.  Sibling licenses share most of their
notices, so what tells a notice from its siblings must stand in the text.  Of
notices found at one place, the one held best stays, then the longest.

Shingles have three words, as the shortest notice has no more.

NULL and empty texts hold no notice; repeated rows give rows of their own; an
empty table gives an empty result.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.llm.contamination import Terms
from lodgemart.llm.lockstep import slices
from lodgemart.llm.rows import read_table
from lodgemart.llm.words import hashed_words, mixed

SHINGLE_WORDS = 3
CONTAINED = 0.8
LONGEST = 4
#: Notices of other licenses that hold such a share of a notice are its siblings.
SIBLING = 0.5
#: How often the bands may miss a window that holds enough of a notice.
MISSED = 1e-6
CHARACTERS = 1_000_000
#: Hashes held at once, however long a text is.
CELLS = 4_000_000

# Notices as authors put them into files and pages, by SPDX identifier where there is one.
NOTICES = (
    ("all-rights-reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "it under the terms of the GNU General Public License as published by the Free Software "
                         "Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("GPL-2.0-or-later", "it under the terms of the GNU General Public License as published by the Free Software "
     "Foundation, either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.0-or-later", "it under the terms of the GNU Library General Public License as published by the Free Software "
     "Foundation, either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "it under the terms of the GNU Lesser General Public License as published by the Free Software "
     "Foundation, either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "it under the terms of the GNU Lesser General Public License as published by the Free Software "
     "Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "it under the terms of the GNU Affero General Public License as published by the Free Software "
     "Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
     "License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
     "License."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International "
     "License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
     "License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
     "License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("MIT", "The MIT License"),
    ("MIT", "MIT License Copyright"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-2.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation; "
                "version 2"),
    ("CC-BY-3.0", "Licensed under CC BY 3.0."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("CC-BY-SA-3.0", "Licensed under CC BY-SA 3.0."),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
)
# Licenses that a line "SPDX-License-Identifier: ..." may name.
IDENTIFIERS = (
    "0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-3.0",
    "CC-BY-4.0", "CC-BY-SA-3.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only",
    "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0",
    "Unlicense", "Zlib",
)
NOTICES += tuple((name, f"SPDX-License-Identifier: {name}") for name in IDENTIFIERS)


@dataclass(frozen=True)
class Notice:
    license: str
    shingles: np.ndarray  # whether it has each shingle of the index
    size: int  # how many it has
    words: int
    telling: frozenset[int]  # shingles that a sibling lacks

    @property
    def step(self) -> int:
        """Words from one window to the next; windows are twice as long, so one holds any stretch that may count."""
        return LONGEST * self.words

    @property
    def bands(self) -> int:
        """Bands needed where the rest of a window is full of other notices' shingles."""
        needed = math.ceil(CONTAINED * self.size)
        shared = needed / min(self.size - needed + 2 * self.step, len(self.shingles))
        return math.ceil(math.log(MISSED) / math.log1p(-min(shared, 0.999)))


def shingles_of(words: np.ndarray) -> np.ndarray:
    """One hash for each run of three words; shorter texts have none."""
    size = max(0, len(words) - SHINGLE_WORDS + 1)
    combined = np.zeros(size, np.uint64)
    for i in range(SHINGLE_WORDS):
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + words[i:i + size]
    return mixed(combined)


def prepare(notices: tuple[tuple[str, str], ...] = NOTICES) -> tuple[Terms, list[Notice]]:
    """The index of all shingles, and the notices."""
    words = [hashed_words([text])[0] for _, text in notices]
    for (_, text), own in zip(notices, words, strict=True):
        if len(own) < SHINGLE_WORDS:
            raise ValueError(f"a notice needs {SHINGLE_WORDS} words: {text!r}")
    shingles = [np.unique(shingles_of(own)) for own in words]
    index = Terms(np.unique(np.concatenate(shingles)))
    known = []
    for (name, _), held, own in zip(notices, shingles, words, strict=True):
        lacking = [np.setdiff1d(held, other) for (license, _), other in zip(notices, shingles, strict=True)
                   if license != name]
        telling = [shingle for lacks in lacking if len(lacks) <= (1 - SIBLING) * len(held) for shingle in lacks]
        known.append(Notice(name, np.isin(index.vocabulary, held), len(held), len(own),
                            frozenset(np.searchsorted(index.vocabulary, telling).tolist())))
    return index, known


def random_orders(notices: list[Notice]) -> np.ndarray:
    """For each band, the place of each shingle in a random order of all."""
    places = np.arange(len(notices[0].shingles), dtype=np.int32)
    return np.random.default_rng(0).permuted(np.tile(places, (max(notice.bands for notice in notices), 1)), axis=1)


def retrieve(kind: np.ndarray, owner: np.ndarray, place: np.ndarray, notices: list[Notice],
             orders: np.ndarray) -> Iterator[tuple[Notice, np.ndarray]]:
    """Each notice with the shingles (which, of which text, at which word) in windows that share a band with it.

    Shingles that no notice has are left out before: they can't agree with any.
    """
    for step, alike in groupby(sorted(notices, key=lambda n: n.step), key=lambda n: n.step):
        alike = list(alike)
        part = place // step
        begins = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(part) != 0)])
        # A window is one part of a text and the next one.
        follows = np.r_[(np.diff(owner[begins]) == 0) & (np.diff(part[begins]) == 1), False]
        after = np.flatnonzero(follows)
        agree = np.zeros((len(alike), len(begins)), bool)
        bands, at_once = orders[:max(notice.bands for notice in alike)], max(1, CELLS // len(kind))
        for i in range(0, len(bands), at_once):
            some = bands[i:i + at_once]
            first = np.minimum.reduceat(some[:, kind], begins, axis=1)
            window = first.copy()
            window[:, after] = np.minimum(first[:, after], first[:, after + 1])
            for row, notice in zip(agree, alike, strict=True):
                row |= (window == some[:, notice.shingles].min(axis=1, keepdims=True)).any(axis=0)
        agree[:, 1:] |= agree[:, :-1] & follows[:-1]
        for row, notice in zip(agree, alike, strict=True):
            yield notice, np.repeat(row, np.diff(np.r_[begins, len(kind)]))


def densest(places: list[int], kinds: list[int], first: int, bound: float, notice: Notice) -> tuple | None:
    """The best stretch that begins with the hit ``first`` and ends before the word ``bound``.

    Gives its rank (a shingle makes up for two words), first and last hit, and how many shingles it holds.
    """
    seen, best = set(), None
    for last in range(first, len(places)):
        length = places[last] - places[first] + SHINGLE_WORDS
        if length > LONGEST * notice.words or places[last] + SHINGLE_WORDS > bound:
            break
        if kinds[last] not in seen:
            seen.add(kinds[last])
            if len(seen) >= CONTAINED * notice.size and notice.telling <= seen:
                stretch = length - 2 * len(seen), first, last, len(seen)
                best = min(best or stretch, stretch)
    return best


def occurrences(places: list[int], kinds: list[int], notice: Notice) -> list[tuple[int, int, int]]:
    """First word, end and number of shingles of each place where the notice stands, without overlaps."""
    found = [densest(places, kinds, first, math.inf, notice) for first in range(len(places))]
    waiting = [stretch for stretch in found if stretch]
    heapify(waiting)
    taken: list[tuple[int, int, int]] = []
    while waiting:
        _, first, last, held = heappop(waiting)
        begin, end = places[first], places[last] + SHINGLE_WORDS
        after = bisect_left(taken, (begin,))
        if after and taken[after - 1][1] > begin:
            continue
        if after < len(taken) and taken[after][0] < end:
            shorter = densest(places, kinds, first, taken[after][0], notice)
            if shorter:
                heappush(waiting, shorter)
            continue
        taken.insert(after, (begin, end, held))
    return taken


def find_notices(texts: list[str], index: Terms, notices: list[Notice], orders: np.ndarray) -> list[list[dict]]:
    """License, first word, last word and contained share of each notice in each text."""
    words, counts = hashed_words(texts)
    ends = np.cumsum(counts)
    found: list[list[dict]] = [[] for _ in texts]
    at, kind = index.columns(shingles_of(words))
    owner = np.searchsorted(ends, at, side="right")
    whole = at + SHINGLE_WORDS <= ends[owner]
    at, kind, owner = at[whole], kind[whole], owner[whole]
    if not len(at):
        return found
    for notice, near in retrieve(kind, owner, at - (ends - counts)[owner], notices, orders):
        own = np.flatnonzero(notice.shingles[kind] & near)
        apart = (np.diff(owner[own]) > 0) | (np.diff(at[own]) > LONGEST * notice.words)
        bounds = np.concatenate([[0], np.flatnonzero(apart) + 1, [len(own)]])
        for run in np.flatnonzero(np.diff(bounds) >= CONTAINED * notice.size):
            hits = own[bounds[run]:bounds[run + 1]]
            text = owner[hits[0]]
            before = int(ends[text] - counts[text])
            for begin, end, held in occurrences(at[hits].tolist(), kind[hits].tolist(), notice):
                found[text].append({"license": notice.license, "first_word": begin - before,
                                    "last_word": end - before - 1, "contained": held / notice.size,
                                    "words": notice.words})
    return [best_of(rows) for rows in found]


def best_of(rows: list[dict]) -> list[dict]:
    """Of findings that overlap, the one contained best, then the longest notice."""
    chosen: list[dict] = []
    first = lambda row: row["first_word"]
    for row in sorted(rows, key=lambda r: (-r["contained"], -r["words"], r["first_word"], r["last_word"], r["license"])):
        after = bisect_left(chosen, row["first_word"], key=first)
        if ((not after or chosen[after - 1]["last_word"] < row["first_word"])
                and (after == len(chosen) or chosen[after]["first_word"] > row["last_word"])):
            insort(chosen, row, key=first)
    return chosen


FOUND = "array<struct<license: string, first_word: long, last_word: long, contained: double>>"
FOUND_ARROW = pa.list_(pa.struct([("license", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()),
                                  ("contained", pa.float64())]))


def scan(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """doc_id, license, first_word, last_word and contained for every notice in the texts."""
    index, known = prepare(notices)
    orders = random_orders(known)

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs = slices([text or "" for text in batch.to_pylist()], CHARACTERS)
            yield pa.array([row for run in runs for row in find_notices(run, index, known, orders)], FOUND_ARROW)

    return docs.select("doc_id", F.explode(find("text")).alias("found")).select("doc_id", "found.*")


def license_query(spark: SparkSession, base: str) -> DataFrame:
    """Every license notice in the documents."""
    return scan(read_table(spark, base, "documents"))
