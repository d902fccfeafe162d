"""Byte-level BPE encoding and decoding with a given rank file.

A text is split by the vocabulary's pattern into pre-tokens.  A minimal perfect
hash over the vocabulary resolves pre-tokens that are entries themselves; the
others are merged byte by byte, lowest rank first, with a heap over a linked
list.  Results per chunk of text are kept in a bounded cache, since most words
of a corpus repeat.

Null texts count as empty and give no ids.  Nothing is a special token.  Texts
of any length are encoded whole.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrlabel.llm.textio import read_table

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space as the pattern means it; Python's own \s also holds four control characters.
_SPACE = ("\\t-\\r \\x85\\xa0\N{OGHAM SPACE MARK}\N{EN QUAD}-\N{HAIR SPACE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"
          "\N{NARROW NO-BREAK SPACE}\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}")
CACHED_PIECES = 400_000
CACHED_PAIRS = 150_000
NO_TOKEN = 1 << 40
LONGEST_CACHED = 64


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file (one token a line).

    The size of a vocabulary is fixed by its file, not by any corpus.
    """
    with open(path, encoding="ascii") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(str.strip, lines))}


class PerfectHash:
    """A minimal perfect hash from the vocabulary's tokens to their ids.

    Keys fall into buckets; each bucket stores the seed that sends its keys to
    free slots, and buckets of one key store their slot directly.  Every slot
    holds one key, which is compared on lookup, so strangers are never matched.
    """

    def __init__(self, ranks: dict[bytes, int]):
        n = len(ranks)
        buckets: list[list[bytes]] = [[] for _ in range(max(1, n // 3))]
        for key in ranks:
            buckets[xxhash.xxh3_64_intdigest(key) % len(buckets)].append(key)
        self.seeds = [0] * len(buckets)
        self.keys: list[bytes | None] = [None] * n
        self.ids = [0] * n
        order = sorted(range(len(buckets)), key=lambda b: -len(buckets[b]))
        free = iter(())
        for b in order:
            keys = buckets[b]
            if len(keys) > 1:
                seed = 1
                while True:
                    slots = {xxhash.xxh3_64_intdigest(k, seed) % n for k in keys}
                    if len(slots) == len(keys) and all(self.keys[s] is None for s in slots):
                        break
                    seed += 1
                self.seeds[b] = seed
                placed = [(xxhash.xxh3_64_intdigest(k, seed) % n, k) for k in keys]
            elif keys:
                slot = next(free, None)
                if slot is None:
                    free = iter([s for s, k in enumerate(self.keys) if k is None])
                    slot = next(free)
                self.seeds[b] = -slot - 1
                placed = [(slot, keys[0])]
            else:
                continue
            for slot, key in placed:
                self.keys[slot], self.ids[slot] = key, ranks[key]

    def get(self, key: bytes) -> int | None:
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % len(self.seeds)]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % len(self.keys)
        return self.ids[slot] if self.keys[slot] == key else None


class Pairs(dict):
    """Rank of the token that two neighbouring tokens form, by ``left id << 32 | right id``.

    Filled as pairs come up; ``NO_TOKEN`` marks pairs that form none.  ``of_bytes`` has
    the ranks of all pairs of single bytes, by ``left << 8 | right``.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.of_bytes = [ranks.get(bytes(divmod(pair, 256)), NO_TOKEN) for pair in range(1 << 16)]

    def __missing__(self, pair: int) -> int:
        joined = self.tokens[pair >> 32] + self.tokens[pair & 0xFFFFFFFF]
        rank = self.ranks.get(joined, NO_TOKEN)
        if len(self) < CACHED_PAIRS:
            self[pair] = rank
        return rank


def merge_bytes(token: bytes, byte_ids: list[int], pairs: Pairs) -> list[int]:
    """Merge neighbouring parts, lowest rank first and leftmost on ties, until none can merge.

    The parts form a linked list over the bytes: ``ids[i]`` is the part that starts at
    ``i`` (-1 once it is merged into another), ``after`` and ``before`` lead to its
    neighbours, and ``ranks[i]`` is the rank of its merge with the next part.  A heap
    entry packs rank and start of a possible merge; it is stale if ``ranks`` has changed.
    """
    n = len(token)
    bits = n.bit_length()
    last = (1 << bits) - 1
    ids = [byte_ids[b] for b in token]
    rank_of, push, pop = pairs.__getitem__, heapq.heappush, heapq.heappop
    ranks = [pairs.of_bytes[a << 8 | b] for a, b in zip(token, token[1:])]
    heap = [rank << bits | i for i, rank in enumerate(ranks) if rank != NO_TOKEN]
    ranks.append(NO_TOKEN)
    heapq.heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n))
    while heap:
        entry = pop(heap)
        rank, left = entry >> bits, entry & last
        if ranks[left] != rank:
            continue
        right = after[left]
        ids[left], ids[right], ranks[right] = rank, -1, NO_TOKEN
        right = after[left] = after[right]
        before[right] = left
        new = ranks[left] = rank_of(rank << 32 | ids[right]) if right < n else NO_TOKEN
        if new != NO_TOKEN:
            push(heap, new << bits | left)
        if left:
            start = before[left]
            new = ranks[start] = rank_of(ids[start] << 32 | rank)
            if new != NO_TOKEN:
                push(heap, new << bits | start)
    return [i for i in ids if i >= 0]


class _Cache(dict):
    """Remembers what ``compute`` gives for short keys.

    When full, its entries become the older half, from which those still in use
    come back; the rest is forgotten the next time.
    """

    def __init__(self, compute: Callable[[str], bytes]):
        self.compute, self.older = compute, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(key) <= LONGEST_CACHED:
            if len(self) >= CACHED_PIECES:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Encodes texts in one process; one per task, built from the broadcast ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, whole: PerfectHash | None = None):
        self.whole, self.pairs = whole or PerfectHash(ranks), Pairs(ranks)
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.split = regex.compile(pattern.replace(r"[^\s", "[^" + _SPACE).replace(r"\S", f"[^{_SPACE}]")
                                   .replace(r"\s", f"[{_SPACE}]")).findall
        self.runs = regex.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
        self.uneven = regex.compile(f"[{_SPACE}][{_SPACE}]|^[{_SPACE}]|[{_SPACE}]$").search
        self.chunks = _Cache(self.chunk)

    def pre_token(self, piece: str) -> bytes:
        token = piece.encode()
        known = self.whole.get(token)
        return array("i", [known] if known is not None else merge_bytes(token, self.byte_ids, self.pairs)).tobytes()

    def chunk(self, chunk: str) -> bytes:
        """The ids of one word with the blanks before it, or of one of its pre-tokens."""
        # A plain word is a single pre-token; the split pattern need not look at it.
        if chunk.isascii() and chunk.removeprefix(" ").isalpha():
            return self.pre_token(chunk)
        pieces = self.split(chunk)
        return self.pre_token(chunk) if len(pieces) == 1 else b"".join(map(self.chunks.__getitem__, pieces))

    def encode(self, text: str) -> bytes:
        """The ids of a text, as packed 32-bit integers.

        A pre-token never reaches across the start of a word's leading blank,
        so a text can be encoded in such chunks, one per word.
        """
        if not text:
            return b""
        if self.uneven(text):
            chunks = self.runs(text)
        else:
            first, *rest = text.split(" ")
            chunks = [first, *map(" ".__add__, rest)]
        return b"".join(map(self.chunks.__getitem__, chunks))


class Decoder:
    """Turns ids into bytes by copying from all tokens laid end to end."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        shift = self.starts[ids] - (np.cumsum(lengths) - lengths)
        return self.bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())].tobytes()


def _encode_udf(spark: SparkSession, ranks: dict[bytes, int], pattern: str):
    shared = spark.sparkContext.broadcast((ranks, PerfectHash(ranks)))

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, whole = shared.value
        encoder = Encoder(known, pattern, whole)
        for texts in batches:
            yield _lists([encoder.encode(t.as_py() or "") for t in texts])

    return F.arrow_udf(encode, "array<int>")


def _lists(packed: list[bytes]) -> pa.ListArray:
    """Packed ids as a column of integer arrays."""
    offsets = np.zeros(len(packed) + 1, np.int32)
    np.cumsum([len(p) // 4 for p in packed], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _decode_udf(spark: SparkSession, ranks: dict[bytes, int]):
    shared = spark.sparkContext.broadcast(Decoder(ranks))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield pa.array([shared.value.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else None
                            for row in ids], pa.binary())

    return F.arrow_udf(decode, "binary")


def encode_column(spark: SparkSession, text: str | Column, ranks: dict[bytes, int],
                  pattern: str = SPLIT_PATTERN) -> Column:
    """The ids of a text column, as an array of integers."""
    return _encode_udf(spark, ranks, pattern)(text)


def decode_column(spark: SparkSession, ids: str | Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that a column of id arrays stands for; null ids stay null."""
    return _decode_udf(spark, ranks)(ids)


def _digest_udf(spark: SparkSession, ranks: dict[bytes, int], keep_ids: bool):
    """Encodes each text, decodes its ids again, and returns the digests of both.

    Ids and decoded bytes stay in the worker unless ``keep_ids`` asks for the ids.
    """
    shared = spark.sparkContext.broadcast((ranks, PerfectHash(ranks), Decoder(ranks)))
    names = ["n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * keep_ids

    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, whole, decoder = shared.value
        encoder = Encoder(known, SPLIT_PATTERN, whole)
        numbers = [str(token).encode() for token in range(len(decoder.lengths))]
        for texts in batches:
            counts, of_ids, of_bytes, packed = [], [], [], []
            for text in texts:
                encoded = encoder.encode(text.as_py() or "")
                ids = np.frombuffer(encoded, np.int32)
                counts.append(len(ids))
                of_ids.append(hashlib.sha256(b" ".join(map(numbers.__getitem__, ids.tolist()))).hexdigest())
                of_bytes.append(hashlib.sha256(decoder.decode(ids)).hexdigest())
                if keep_ids:
                    packed.append(encoded)
            columns = [pa.array(counts, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())]
            yield pa.StructArray.from_arrays(columns + [_lists(packed)] * keep_ids, names)

    return F.arrow_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string"
                               + ", token_ids array<int>" * keep_ids)


def tokenize_documents(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int], keep_ids: bool = True) -> DataFrame:
    """``doc_id``, digests of the token ids and of the bytes decoded from them, and the ids themselves.

    Repeated rows each give a row.
    """
    return docs.select("doc_id", _digest_udf(spark, ranks, keep_ids)("text").alias("found")).select("doc_id", "found.*")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document, by the 50k byte-level vocabulary.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken``; it defaults to the
    environment variable TOKENIZER_DIR.
    """
    ranks = read_ranks(spark, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return tokenize_documents(spark, read_table(spark, data_dir, "documents"), ranks, keep_ids=False)
