"""Quality rules: per-document measures and the frequency of lines across a host's documents.

Lines are normalised and hashed; a line that stands in more than a share
``max_share`` of a host's different documents, and in more than ``max_documents``
of them, is boilerplate there and is taken out.  Small and large hosts are thus
judged alike.  A document that keeps less than ``min_left`` of its words without
those lines is depleted and rejected.  Documents with the same lines count once,
so copying a good page does not turn its lines into boilerplate.

Null texts count as empty; a null host is a host of its own.  Repeated rows are
judged each for itself.  Extra columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrlabel.llm.textio import each_bytes, mix, read_table, window_hashes, word_hashes
from addrlabel.session import materialize

MAX_SHARE = 0.05
MAX_DOCUMENTS = 5         # so many documents may share a line on any host, however small
MIN_LEFT = 0.5
SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))
_NOT_SYMBOL = bytes(b for b in range(256) if b not in SYMBOLS)
_DIGITS = re.compile(rb"[0-9]+")
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "lines_key long, lines array<struct<hash: long, words: int>>")


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a three-word window that occurs at least twice."""
    if len(words) < 4:
        return 0
    windows = window_hashes(word_hashes(words), 3)
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(windows, twice))
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[starts + k] = True
    return int(covered.sum())


def line_hash(line: bytes) -> int:
    """Hash of a line without case, surplus blanks and the values of numbers."""
    return xxhash.xxh3_64_intdigest(_DIGITS.sub(b"0", b" ".join(line.lower().split()))) - (1 << 63)


def measure(text: bytes) -> tuple:
    words = text.split()
    joined = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    hashed: dict[int, int] = {}
    for line in lines:
        key = line_hash(line)
        hashed[key] = hashed.get(key, 0) + len(line.split())
    keys = np.sort(np.fromiter(hashed, np.int64, len(hashed))).astype(np.uint64)
    together = int(np.bitwise_xor.reduce(mix(keys))) if len(keys) else 0
    return (len(words), len(joined.translate(None, _CONTINUATION)), len(joined.translate(None, _NOT_SYMBOL)),
            len(lines) - len(set(lines)), repeated_words(words), together - (1 << 63),
            [{"hash": k, "words": n} for k, n in hashed.items()])


def measure_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    kinds = [pa.int64()] * 6 + [pa.list_(pa.struct([("hash", pa.int64()), ("words", pa.int32())]))]
    names = [part.split()[0] for part in MEASURES.split(", lines array")[0].split(", ")] + ["lines"]
    for texts in batches:
        rows = [measure(text) for text in each_bytes(texts)]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def judge_documents(docs: DataFrame, host: str = "source", max_documents: int = MAX_DOCUMENTS,
                    min_left: float = MIN_LEFT, max_share: float = MAX_SHARE) -> DataFrame:
    """Measures and verdict of each row of ``docs`` (doc_id, text and the host column)."""
    measured = materialize(docs.select("doc_id", F.col(host).alias("host"), F.arrow_udf(measure_batches, MEASURES)("text").alias("m"))
                           .select("doc_id", "host", "m.*", F.monotonically_increasing_id().alias("row")))
    lines = measured.select("row", "host", "lines_key", F.inline("lines"))
    # Rows with the same set of lines count as one document of the host.
    hosts = (measured.where(F.size("lines") > 0).select("host", "lines_key").distinct()
             .groupBy("host").agg(F.count("*").alias("all_documents")))
    repeated = (lines.groupBy("host", "hash", "lines_key").agg(F.lit(1).alias("one"))
                .groupBy("host", "hash").agg(F.count("*").alias("documents"))
                .where(F.col("documents") > max_documents))
    frequent = (repeated.alias("r").join(hosts.alias("h"), F.col("r.host").eqNullSafe(F.col("h.host")))
                .where(F.col("documents") > max_share * F.col("all_documents")).select("r.host", "hash"))
    removed = (lines.alias("l").join(frequent.alias("f"), F.col("l.host").eqNullSafe(F.col("f.host"))
                                     & (F.col("l.hash") == F.col("f.hash")))
               .groupBy("row").agg(F.sum("words").alias("removed"), F.count("*").alias("removed_lines")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return measured.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (left >= min_left * F.col("n_words"))).alias("kept"),
        left.alias("words_left"), F.coalesce("removed_lines", F.lit(0)).alias("removed_lines"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, with its source as the host."""
    return judge_documents(read_table(spark, data_dir, "documents"))
