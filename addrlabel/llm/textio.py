"""Small helpers that the text operators share: table reading, hashing and column safety."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrlabel.operators.id_filter import marked_by_ids

U64 = np.uint64
SPACES = b" \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder, through Spark's own reader."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def texts_among(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose ``key`` is in the one column of ``ids``, and a few others.

    Texts are large, so those that a join would drop are dropped before they are shuffled.  The ids
    set bits of a filter of bounded size.  The more ids there are beyond it, the more other texts pass.
    """
    marked = marked_by_ids(docs, ids, key, "__among")
    return marked.where("__among").select(*docs.columns)


def packed_text(text: bytes) -> bytes:
    """A text compressed by itself, after its length."""
    return len(text).to_bytes(4, "little") + pa.compress(text, "zstd", asbytes=True)


def unpacked_text(data: bytes) -> bytes:
    """The text that ``packed_text`` packed."""
    return pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd", asbytes=True)


def _pack(texts: pa.Array) -> pa.Array:
    return pa.array(map(packed_text, each_bytes(texts)), pa.binary())


def packed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the packed ``text`` of each row, null as empty: a third less to shuffle than plain texts."""
    return docs.select("doc_id", F.arrow_udf(_pack, "binary")("text").alias("text"))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def each_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of an Arrow string array; nulls count as empty."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), U64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for each run of ``width`` neighbouring words."""
    n = len(hashes) - width + 1
    out = np.zeros(max(n, 0), U64)
    for k in range(width if n > 0 else 0):
        out *= U64(0x9E3779B97F4A7C15)
        out ^= out >> U64(29)
        out += hashes[k:k + n]
    return mix(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))
