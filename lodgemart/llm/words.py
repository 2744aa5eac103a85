"""Words of many texts at once, as 64-bit hashes."""

from __future__ import annotations

import re
import unicodedata

import numpy as np

LONGEST = 4096
POWERS = np.cumprod(np.full(LONGEST, 0x9E3779B97F4A7C15, np.uint64))

BETWEEN, LETTER, SINGLE, PAIRED = range(4)
#: Scripts written without spaces.  Those of few characters would look alike character by character.
SINGLE_SCRIPTS = re.compile("CJK UNIFIED|CJK COMPAT|YI SYLLABLE")
PAIRED_SCRIPTS = re.compile("HIRAGANA|KATAKANA|HALFWIDTH KATAKANA|THAI|LAO |KHMER|MYANMAR|NEW TAI LUE|TAI THAM|JAVANESE|BALINESE")
LAST_LETTER = 0x33480
JOINERS = "\u200c\u200d"


def kind_of(character: str) -> int:
    """What a character is to words: between them, a letter, or a word by itself or with the next one."""
    if character.isascii():
        return LETTER if character.isalnum() else BETWEEN
    category = unicodedata.category(character)
    if category[0] in "LMN":
        name = unicodedata.name(character, "")
        return SINGLE if SINGLE_SCRIPTS.match(name) else PAIRED if PAIRED_SCRIPTS.match(name) else LETTER
    return SINGLE if category[0] == "S" else LETTER if character in JOINERS else BETWEEN


KINDS = np.zeros(0x110000, np.uint8)
KINDS[:LAST_LETTER] = [kind_of(chr(code)) for code in range(LAST_LETTER)]


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, text after text, in lower case, and how many each text has.

    A word is a run of letters and digits.  In scripts written without spaces
    every character begins a word, and so does every symbol outside ASCII.
    """
    joined = "\0".join((text or "").replace("\0", " ") for text in texts) + "\0"
    raw = np.frombuffer(joined.lower().encode("utf-32-le", "replace"), np.uint32)
    kinds = KINDS[raw]
    inside = kinds > BETWEEN
    first = inside.copy()
    first[1:] &= (kinds[1:] != LETTER) | (kinds[:-1] != LETTER)
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, np.flatnonzero(raw == 0)), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    begins = np.flatnonzero(first[inside])
    lengths = np.diff(begins, append=np.count_nonzero(inside))
    places = np.arange(lengths.sum()) - np.repeat(begins, lengths)
    hashes = np.add.reduceat((raw[inside] + np.uint64(1)) * POWERS[places % LONGEST], begins)
    paired = np.flatnonzero(kinds[starts] == PAIRED)
    paired = paired[kinds[starts[paired] + 1] == PAIRED]
    hashes[paired] += (raw[starts[paired] + 1] + np.uint64(1)) * POWERS[1]
    return mixed(hashes), counts


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit values over the whole value."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))
