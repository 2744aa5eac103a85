"""Counting quotient filters: compact counters for sets of integer keys, without loss.

A key of ``2 * half`` bits is permuted by an invertible mixing, so that keys
spread evenly.  Its leading bits (the quotient) are not stored: one bit string
tells how many keys share each quotient.  The rest (the remainder) is stored
whole, in order, so two different keys never look alike, unlike in filters
that keep a hash.  Most keys occur once; a bit marks those that occur more
often, and only these have a counter.

A filter covers one shard of the key space, the keys whose permuted form
begins with the shard's number.
"""

from __future__ import annotations

import numpy as np

from lodgemart.llm.words import mixed

ROUNDS = 3
HEADER = np.dtype([("keys", "<u8"), ("counters", "<u8"), ("quotient_bits", "u1"), ("remainder_bytes", "u1"),
                   ("counter_bytes", "u1")])
COUNTER_TYPES = {1: "<u1", 2: "<u2", 4: "<u4", 8: "<u8"}


def permute(keys: np.ndarray, half: int, back: bool = False) -> np.ndarray:
    """Mix keys of ``2 * half`` bits one to one, or undo it: each round changes one half by the other."""
    shift, mask = np.uint64(half), np.uint64((1 << half) - 1)
    high, low = keys >> shift, keys & mask
    for turn in range(ROUNDS)[::-1] if back else range(ROUNDS):
        if turn % 2:
            low = low ^ (mixed(high + np.uint64(turn + 1)) & mask)
        else:
            high = high ^ (mixed(low + np.uint64(turn + 1)) & mask)
    return high << shift | low


def pack(keys: np.ndarray, counts: np.ndarray, bits: int) -> bytes:
    """A filter of different sorted keys below ``2 ** bits`` and how often each occurs."""
    size = len(keys)
    remainder_bytes = max(0, -(-(bits - max(size, 1).bit_length() + 1) // 8))
    quotient_bits = max(0, bits - 8 * remainder_bytes)
    remainders = np.ascontiguousarray(keys, "<u8").view(np.uint8).reshape(size, 8)[:, :remainder_bytes]
    quotients = (keys >> np.uint64(8 * remainder_bytes)).astype(np.int64) if remainder_bytes < 8 else np.zeros(size, np.int64)
    # A one for each key, a zero after the last key of each quotient.
    runs = np.zeros(size + (1 << quotient_bits), bool)
    runs[np.arange(size) + quotients] = True
    repeated = counts > 1
    counters = counts[repeated]
    counter_bytes = next(n for n in COUNTER_TYPES if int(counters.max(initial=0)) < 1 << 8 * n)
    header = np.array([(size, len(counters), quotient_bits, remainder_bytes, counter_bytes)], HEADER)
    return b"".join((header.tobytes(), np.packbits(runs).tobytes(), np.packbits(repeated).tobytes(),
                     counters.astype(COUNTER_TYPES[counter_bytes]).tobytes(), remainders.tobytes()))


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of a filter and their counts."""
    header = np.frombuffer(data, HEADER, 1)[0]
    size, counters = int(header["keys"]), int(header["counters"])
    quotient_bits, width = int(header["quotient_bits"]), int(header["remainder_bytes"])
    at = HEADER.itemsize

    def bits(count: int) -> np.ndarray:
        nonlocal at
        begin, at = at, at + (count + 7) // 8
        return np.unpackbits(np.frombuffer(data, np.uint8, at - begin, begin), count=count).astype(bool)

    runs, repeated = bits(size + (1 << quotient_bits)), bits(size)
    counts = np.ones(size, np.uint64)
    kind = np.dtype(COUNTER_TYPES[int(header["counter_bytes"])])
    counts[repeated] = np.frombuffer(data, kind, counters, at)
    remainders = np.zeros((size, 8), np.uint8)
    remainders[:, :width] = np.frombuffer(data, np.uint8, size * width, at + counters * kind.itemsize).reshape(size, width)
    keys = remainders.view("<u8").reshape(size)
    if width < 8:
        quotients = np.flatnonzero(runs) - np.arange(size)
        keys = keys | quotients.astype(np.uint64) << np.uint64(8 * width)
    return keys, counts


def merge(filters: list[bytes], bits: int) -> bytes:
    """One filter with the counts of all: the sorted keys are merged and equal ones added up."""
    parts = [unpack(data) for data in filters]
    keys, counts = (np.concatenate(arrays) for arrays in zip(*parts))
    return pack(*summed(keys, counts), bits)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, with the sum of each one's counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts
