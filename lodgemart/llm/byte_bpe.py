"""Byte-level BPE encoding and decoding.

Texts are encoded in Arrow batches.  The ``tokenizers`` library splits them
into words, numbers, signs and white space and encodes each match on its own.
Its model works on characters: every byte is mapped to a printable character
first (the byte-level alphabet), and the merges follow from the rank file.
Words repeat a lot, so each worker remembers the ids of recent ones.

Offsets count characters of the original text.  A character whose bytes are
split over several tokens belongs to each of them.  Decoding reverses the
byte table over the whole id sequence before reading UTF-8, so characters
split between tokens come back whole.

NULL and empty texts give no tokens; rows repeat as they are.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from lodgemart.llm.rows import read_table

# A blank before a visible character always begins a match of the split
# pattern, so texts can be cut there and equal cuts encoded once.
CUT = re.compile(r" (?=\S)")
UNEVEN = re.compile(r" \s")
REMEMBERED_CUTS = 300_000
REMEMBERED_LENGTH = 64

ENCODED = "ids array<int>, starts array<int>, ends array<int>"
DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_alphabet() -> dict[int, str]:
    """The printable character that stands for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ids from a rank file (base64 token, blank, id on each line)."""
    if os.path.exists(path):
        with open(path, encoding="ascii") as lines:
            rows = [line.split() for line in lines if line.strip()]
    else:
        rows = [r.value.split() for r in spark.read.text(path).collect() if r.value.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in rows}


def merges_of(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The pair of parts each multi-byte token is merged from, in rank order.

    The parts are what remains when only earlier merges are applied.
    """
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda item: item[1]):
        if len(token) == 1:
            continue
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            found = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:], strict=False)]
            best = min(found)
            if best >= rank:
                break
            i = found.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) == 2:
            merges.append((parts[0], parts[1]))
    return merges


class ByteBpe:
    """Encoder and decoder for one vocabulary, with a memory of recent pieces."""

    def __init__(self, ranks: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        shown = byte_alphabet()
        text = lambda token: "".join(map(shown.__getitem__, token))
        vocabulary = {text(token): rank for token, rank in ranks.items()}
        self.tokenizer = Tokenizer(models.BPE(
            vocab=vocabulary, merges=[(text(a), text(b)) for a, b in merges], ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        first, *cuts = CUT.split(text) if UNEVEN.search(text) else text.split(" ")
        known = self.known
        new = set(cuts).difference(known)
        if new:
            if len(known) > REMEMBERED_CUTS:
                known.clear()
                new = set(cuts)
            new = list(new)
            coded = self.tokenizer.encode_batch_fast([" " + cut for cut in new], add_special_tokens=False)
            known.update(zip(new, (tuple(one.ids) for one in coded), strict=True))
        ids = self.tokenizer.encode(first, add_special_tokens=False).ids
        ids.extend(chain.from_iterable(map(known.__getitem__, cuts)))
        for cut in new:
            if len(cut) > REMEMBERED_LENGTH:
                del known[cut]
        return ids

    def decode_bytes(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def offsets(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each token in characters of ``text``."""
        raw = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum([len(self.bytes_of[i]) for i in ids], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        return character[starts], character[ends - 1] + 1


@lru_cache(maxsize=2)
def _coder(shared) -> ByteBpe:
    return ByteBpe(*shared.value)


def _broadcast(spark: SparkSession, ranks_path: str):
    ranks = read_ranks(spark, ranks_path)
    return spark.sparkContext.broadcast((ranks, merges_of(ranks)))


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, ids, starts, ends of every text; the offsets count characters."""
    shared = _broadcast(docs.sparkSession, ranks_path)

    @F.arrow_udf(ENCODED)
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(shared)
        for batch in batches:
            rows = []
            for value in batch:
                text = value.as_py() or ""
                ids = coder.encode(text)
                starts, ends = coder.offsets(text, ids) if ids else ((), ())
                rows.append({"ids": ids, "starts": starts, "ends": ends})
            kind = pa.list_(pa.int32())
            yield pa.array(rows, pa.struct([("ids", kind), ("starts", kind), ("ends", kind)]))

    return docs.select("doc_id", encoded("text").alias("coded")).select("doc_id", "coded.*")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and text from doc_id and ids; bytes that are not UTF-8 become U+FFFD."""
    shared = _broadcast(encoded.sparkSession, ranks_path)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(shared)
        for batch in batches:
            yield pa.array([coder.decode_bytes(ids or []).decode(errors="replace")
                            for ids in batch.to_pylist()], pa.string())

    return encoded.select("doc_id", decoded("ids").alias("text"))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode its ids, and return digests of both.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one
    blank) and decoded_sha256 (of the decoded bytes).
    """
    shared = _broadcast(docs.sparkSession, ranks_path)

    @F.arrow_udf(DIGESTS)
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(shared)
        decimal = {i: str(i) for i in coder.bytes_of}
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for batch in batches:
            counts, coded, decoded = [], [], []
            for value in batch:
                ids = coder.encode(value.as_py() or "")
                counts.append(len(ids))
                coded.append(sha(" ".join(map(decimal.__getitem__, ids)).encode()))
                decoded.append(sha(coder.decode_bytes(ids)))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("coded")).select("doc_id", "coded.*")


def byte_bpe_query(spark: SparkSession, base: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of all documents under the 50k byte-level vocabulary."""
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip(read_table(spark, base, "documents"), path)
