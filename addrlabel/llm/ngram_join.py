"""Similarity join of texts by the Jaccard similarity of their word shingles.

Two texts link when their sets of five-word shingles have a similarity of at
least 0.8.  Sets that similar differ in few shingles: for sizes a and b in at
most (a + b) / 9.

**Parity sketches.**  The hashes of a set are cut into segments by value, and
each segment keeps the XOR of its hashes.  A shingle that only one set has
changes one segment, so the number of differing segments never exceeds the
number of differing shingles.  By the pigeonhole principle, two linked texts
agree in one of the first ``n / 4 + 1`` segments that hold anything.  Only texts
that share such a segment are compared.  The number of segments depends on the
size of the set, in bands from one power of two to the next; sets just above a
band's lower edge are sketched in the band below as well.  Sets of fewer than 32
shingles have one segment per shingle.

**Segments of one text only.**  Most segments occur in a single text and lead nowhere.
They are found before any table of segments is shuffled: tasks send them in packed form
to blocks by value, and a block returns those that came twice.  More than two of a kind
in one task need no such check, so a very common segment does not fill its block.

**Common passages.**  A few more segments than needed are kept.  A text can then
do without segments that very many texts share, as long as enough others remain.
A text that has too few others is still compared with all that share any of its
segments, so no link is lost.  Linked texts also agree in as many segments as
were kept beyond those needed; other pairs are not compared.

**Large groups.**  Each segment has a typical text: of those that share it, the one
whose segments are the most common, as in the original of many edited copies.
Texts are first compared with the typical texts they share several segments with.
Texts linked that way need no comparison with each other; what remains are pairs
from different components.  Pairs that share a rare segment are listed.  Those that
share a common segment are not: the texts with the same typical text are compared
block by block, each pair of blocks in a task of its own, and only links that join
components are returned.  All comparisons use the whole texts.

Rows with the same id count as one node.  Null and blank texts link with
nothing.  Words are split at ASCII blanks; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrlabel.llm.components import connected_components
from addrlabel.llm.textio import (U64, each_bytes, mix, packed_texts, read_table, texts_among, unpacked_text,
                                  window_hashes, word_hashes)
from addrlabel.session import materialize, stored

SHINGLE = 5
SMALL_SET = 32
SEGMENTS = 0.45          # segments per shingle at a band's upper edge
SPARE = 0.05             # spare segments per shingle
COMMON = 16              # a segment that more texts share can be left out where others suffice
BLOCK_BYTES = 500_000    # texts in one block of a large group, about
SEVERAL = 4              # segments shared with a typical text that make a first comparison worthwhile
CHUNK_SEGMENTS = 500_000   # segments that a task sorts and sends at a time
VALUE_BLOCK = 1_000_000      # segments in one block of values, about
FEW_PAIRS = 5_000        # texts of so few pairs may reach their comparison without a shuffle, so they are not packed
SKETCH = "n_shingles long, key long, key2 long, spare long, segments binary"


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of the shingles of a text; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return np.empty(0, U64)
    return np.unique(window_hashes(word_hashes(words), min(SHINGLE, len(words))) + U64(min(SHINGLE, len(words))))


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two shingle sets have a Jaccard similarity of at least 0.8."""
    if not len(a) or not len(b) or 5 * min(len(a), len(b)) < 4 * max(len(a), len(b)):
        return False
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= 80 * (len(a) + len(b) - both)


def needed_segments(size: int) -> int:
    """One more than the most shingles in which a set of this size differs from a linked one."""
    return size // 4 + 1


def sketch(shingles: np.ndarray) -> tuple[np.ndarray, int]:
    """The segment values by which a set can meet those it links with, and how many it could spare."""
    size = len(shingles)
    if not size:
        return np.empty(0, np.int64), 0
    keep = needed_segments(size) + int(SPARE * size) + 8
    band = max(0, size.bit_length() - SMALL_SET.bit_length() + 1)
    lower_edge = SMALL_SET << (band - 1) if band else 0
    out, spare = [], []
    for level in (band, band - 1) if band and 4 * size < 5 * lower_edge else (band,):
        if level == 0:
            values = shingles[:keep]
        else:
            count = int(SEGMENTS * (SMALL_SET << level))
            segment = (shingles >> U64(32)) * U64(count) >> U64(32)
            starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))[:keep + 1]
            end = starts[keep] if len(starts) > keep else size
            values = np.bitwise_xor.reduceat(shingles[:end], starts[:keep])
        out.append(mix(values + U64(level)))
        spare.append(len(values) - needed_segments(size))
    return np.unique(np.concatenate(out)).view(np.int64), min(spare)


def _sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows, parts = [], []
        for text in each_bytes(texts):
            found = shingle_set(text)
            values, spare = sketch(found)
            rows.append((len(found), int(np.bitwise_xor.reduce(mix(found)).view(np.int64)) if len(found) else None,
                         int(found.sum().view(np.int64)) if len(found) else None, spare))
            # 40 bits tell segments apart and take less room.
            parts.append(planes(steps(np.sort((values & np.int64(-1 << 24)).view(U64)))))
        yield pa.StructArray.from_arrays(
            [pa.array([r[k] for r in rows], pa.int64()) for k in range(4)]
            + [pa.array(parts, pa.binary())], ["n_shingles", "key", "key2", "spare", "segments"])


def _segment_lists(packed: pa.Array) -> pa.Array:
    lists = [np.cumsum(from_planes(data), dtype=U64).view(np.int64) for data in each_bytes(packed)]
    offsets = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *lists])))


def planes(x: np.ndarray) -> bytes:
    """64-bit values, compressed with their bytes apart, so that bytes that hardly change take little room."""
    apart = np.ascontiguousarray(x).view("u1").reshape(-1, 8).T.tobytes()
    return len(apart).to_bytes(4, "little") + pa.compress(apart, "zstd", asbytes=True)


def from_planes(data: bytes) -> np.ndarray:
    """The values that ``planes`` packed."""
    apart = pa.decompress(data[4:], int.from_bytes(data[:4], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(apart, "u1").reshape(8, -1).T).view(U64).ravel()


def steps(x: np.ndarray) -> np.ndarray:
    """The first of some ascending values, then how far each is from the one before."""
    return np.diff(x, prepend=U64(0))


def packed_segments(segments: np.ndarray, rows: np.ndarray, blocks: int) -> Iterator[tuple[int, bool, bytes, bytes]]:
    """Segments and their rows by block of values; from the third of a kind on, they are sure to be shared and go anywhere."""
    order = np.argsort(segments, kind="stable")
    segments, rows = segments[order] >> U64(16), rows[order]
    starts = np.flatnonzero(np.concatenate(([True], segments[1:] != segments[:-1])))
    nth = np.arange(len(segments)) - np.repeat(starts, np.diff(np.append(starts, len(segments))))
    sure = np.flatnonzero(nth >= 2)
    for k, part in enumerate(np.array_split(sure, min(blocks, len(sure) // 1000 + 1))):
        if len(part):
            yield int(rows[part[0]] + U64(k)) % blocks, True, planes(steps(segments[part])), planes(rows[part])
    segments, rows = segments[nth < 2], rows[nth < 2]
    block = ((segments >> U64(16)) * U64(blocks) >> U64(32)).astype(np.int64)
    edges = np.append(np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1]))), len(block))
    for low, high in zip(edges[:-1], edges[1:]):
        yield int(block[low]), False, planes(steps(segments[low:high])), planes(rows[low:high])


def repeated_segments(parts: list[tuple[bool, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """(segments, rows) of a block that are sure to be shared or came at least twice."""
    found, rest = ([(np.cumsum(from_planes(s), dtype=U64), from_planes(r)) for sure, s, r in parts if sure == kind]
                   for kind in (True, False))
    if rest:
        segments, rows = (np.concatenate(x) for x in zip(*rest))
        order = np.argsort(segments)
        segments = segments[order]
        same = np.concatenate(([False], segments[1:] == segments[:-1], [False]))
        repeated = same[1:] | same[:-1]
        found.append((segments[repeated], rows[order[repeated]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def shared_segments(sets: DataFrame) -> DataFrame:
    """(row, segment) for each segment of ``sets`` (row, n_shingles, segments) that at least two rows have.

    ``segments`` are lists, or packed as in the sketches.  Packed ones are read where they are sent on: a function
    of its own would take a second Python worker for each task, and executors keep their workers.
    """
    segments = sets.agg(F.sum(F.col("n_shingles") * (0.25 + SPARE) + 9)).first()[0] or 0
    blocks = int(segments / VALUE_BLOCK) + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def packed() -> pa.RecordBatch:
            columns = zip(*packed_segments(*(np.concatenate(x) for x in zip(*held)), blocks))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.bool_(), pa.binary(), pa.binary()))], ["block", "sure", "segments", "rows"])

        for batch in batches:
            lists, rows = batch.column("segments"), batch.column("row").to_numpy()
            if pa.types.is_binary(lists.type):
                lists = _segment_lists(lists)
            values = lists.flatten().to_numpy().view(U64)
            if len(values):
                held.append((values, np.repeat(rows, lists.value_lengths().to_numpy()).view(U64)))
                size += len(values)
            if size >= CHUNK_SEGMENTS:
                yield packed()
                held, size = [], 0
        if held:
            yield packed()

    def keep(block: pa.Table) -> pa.Table:
        parts = zip(*(block.column(c).to_pylist() for c in ("sure", "segments", "rows")))
        found, rows = repeated_segments(list(parts))
        return pa.table({"row": rows.view(np.int64), "segment": found.view(np.int64)})

    return (sets.select("row", "segments").mapInArrow(send, "block long, sure boolean, segments binary, rows binary")
            .groupBy("block").applyInArrow(keep, "row long, segment long"))


def _compare(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether texts link, row by row; binary columns hold packed texts."""
    sets: dict[bytes, np.ndarray] = {}
    packed = pa.types.is_binary(left.type)

    def known(text: bytes) -> np.ndarray:
        if text not in sets:
            if len(sets) >= 256:
                sets.clear()
            sets[text] = shingle_set(unpacked_text(text) if packed else text)
        return sets[text]

    return pa.array([similar(known(a), known(b)) for a, b in zip(each_bytes(left), each_bytes(right))], pa.bool_())


def overlaps(left: list[np.ndarray], right: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all left with all right sets, as matrix products over their common values."""
    counts = np.zeros((len(left), len(right)), np.float32)
    a, b = (np.concatenate([np.empty(0, U64), *sets]) for sets in (left, right))
    rows_a, rows_b = (np.repeat(np.arange(len(sets)), [len(s) for s in sets]) for sets in (left, right))
    common = np.intersect1d(a, b)
    at_a, at_b = np.searchsorted(common, a), np.searchsorted(common, b)
    in_a = common[np.minimum(at_a, len(common) - 1)] == a if len(common) else np.zeros(len(a), bool)
    in_b = common[np.minimum(at_b, len(common) - 1)] == b if len(common) else np.zeros(len(b), bool)
    for low in range(0, len(common), columns):
        parts = []
        for rows, at, known, sets in ((rows_a, at_a, in_a, left), (rows_b, at_b, in_b, right)):
            here = known & (at >= low) & (at < low + columns)
            part = np.zeros((len(sets), min(columns, len(common) - low)), np.float32)
            part[rows[here], at[here] - low] = 1
            parts.append(part)
        counts += parts[0] @ parts[1].T
    return counts.astype(np.int64)


def packed_block(rows: pa.Table) -> bytes:
    """The texts of a block with their ids and components, compressed: texts of one family have much in common."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def from_block(data: bytes) -> list[dict]:
    """The rows that ``packed_block`` packed."""
    return pa.ipc.open_stream(data).read_all().to_pylist()


def joining_links(left: list[dict], right: list[dict]) -> list[dict]:
    """Links between two blocks of texts that join components, at most one for each pair of components."""
    sets = [[shingle_set((row["text"] or "").encode()) for row in block] for block in (left, right)]
    sizes = [np.array([len(s) for s in block]) for block in sets]
    both = overlaps(*sets)
    linked = (100 * both >= 80 * (sizes[0][:, None] + sizes[1] - both)) & (both > 0)
    of = [np.array([row["component"] for row in block]) for block in (left, right)]
    a, b = np.nonzero(linked & (of[0][:, None] != of[1]))
    joined = {(x, y): (i, j) for x, y, i, j in zip(of[0][a].tolist(), of[1][b].tolist(), a.tolist(), b.tolist())}
    return [{"a": left[i]["doc_id"], "b": right[j]["doc_id"]} for i, j in joined.values()]


def _join_blocks(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([joining_links(from_block(a.as_py()), from_block(b.as_py())) for a, b in zip(left, right)],
                    pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def links_in_blocks(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between different components within each family of (family, doc_id, component, needs_all).

    Only pairs with at least one text that needs all its segments are compared; other
    texts meet elsewhere.
    """
    docs = texts_among(docs, members.select("doc_id"))
    lengths = docs.select("doc_id", F.octet_length("text").alias("bytes"))
    blocks = stored(members.join(lengths, "doc_id").groupBy("family", "needs_all")
                    .agg(F.ceil((F.sum("bytes") + 1) / BLOCK_BYTES).alias("blocks")), "family_blocks")
    columns = ["family", "needs_all", "block"]

    def pack(block: pa.Table) -> pa.Table:
        texts = pa.array([unpacked_text(text) for text in block.column("text").to_pylist()], pa.binary()).cast(pa.string())
        rows = block.select(["doc_id", "component"]).append_column("text", texts)
        return block.select(columns).slice(0, 1).append_column("rows", pa.array([packed_block(rows)], pa.binary()))

    packed = stored(members.join(blocks, ["family", "needs_all"]).join(packed_texts(docs), "doc_id")
                    .select(F.col("family").cast("long"), "needs_all", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("block"),
                            "doc_id", "component", "text")
                    .groupBy(*columns).applyInArrow(pack, "family long, needs_all boolean, block long, rows binary"),
                    "text_blocks")
    return (packed.where("needs_all").alias("l").join(packed.alias("r"), "family")
            .where("not r.needs_all or l.block <= r.block")
            .repartition(F.col("family"), F.col("l.block"), F.col("r.block"), F.col("r.needs_all"))
            .select(F.inline(F.arrow_udf(_join_blocks, "array<struct<a: long, b: long>>")("l.rows", "r.rows"))))


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of ids whose texts link."""
    pairs = stored(pairs.select("a", "b"), "pairs")
    left, right = (texts_among(docs, pairs.select(c)) for c in ("a", "b"))
    if pairs.count() > FEW_PAIRS:
        left, right = packed_texts(left), packed_texts(right)
    left, right = left.toDF("a", "text_a"), right.toDF("b", "text_b")
    return (pairs.join(left, "a").join(right, "b")
            .where(F.arrow_udf(_compare, "boolean")("text_a", "text_b")).select("a", "b").distinct())


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each row of ``docs`` (doc_id, text)."""
    docs = docs.select("doc_id", "text")
    sketched = stored(docs.select("doc_id", F.arrow_udf(_sketches, SKETCH)("text").alias("s"))
                      .select("doc_id", "s.*", F.monotonically_increasing_id().alias("row")), "sketches", "zstd")
    sets = sketched.where("n_shingles > 0 and doc_id is not null")
    # Equal sets need no comparison: they hang on the first row that has the set.
    first = (sets.groupBy("key", "key2").agg(F.min(F.struct("doc_id", "row")).alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    copies = stored(sets.select("key", "key2", "doc_id", "row").join(first, ["key", "key2"])
                    .where("row != first.row").select("row", "doc_id", F.col("first.doc_id").alias("first")), "copies")
    unlike = sets.select("row", "n_shingles", "segments").join(copies.select("row"), "row", "left_anti")
    segments = stored(shared_segments(unlike), "shared_segments")
    counts = segments.groupBy("segment").agg(F.count("*").alias("n"))
    common = F.size(F.filter("segments", lambda s: s["is_common"]))
    kept = stored(segments.join(counts, "segment").join(sets.select("row", "doc_id", "spare"), "row")
                  .groupBy("doc_id", "spare")
                  .agg(F.collect_list(F.struct("segment", (F.col("n") > COMMON).alias("is_common"))).alias("segments"))
                  .withColumn("common", common).withColumn("needs_all", F.col("common") > F.col("spare"))
                  .withColumn("least", F.col("spare") + 1 - F.when(F.col("needs_all"), 0).otherwise(F.col("common")))
                  .select("doc_id", "common", "needs_all", "least", F.inline("segments")), "segments")
    typical = stored(kept.groupBy("segment").agg(F.max(F.struct("common", (-F.col("doc_id")).alias("id"))).alias("top"))
                     .select("segment", (-F.col("top.id")).alias("typical")), "typical_texts")
    near = (kept.select("segment", "doc_id").join(typical, "segment").where("doc_id != typical")
            .groupBy(F.col("doc_id").alias("a"), F.col("typical").alias("b")).count()
            .where(F.col("count") >= SEVERAL).select("a", "b"))
    links = materialize(verified(near, docs))
    # Texts that share a segment but are in different components so far.
    placed = (kept.join(connected_components(links).withColumnRenamed("id", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (placed.groupBy("segment").agg(F.min("component").alias("x"), F.max("component").alias("y"),
                                           F.max("needs_all").alias("wanted"))
             .where("x < y").select("segment", "wanted"))
    placed = stored(placed.join(mixed, "segment").where("wanted or not is_common").drop("wanted"), "open_segments")
    # Few texts share a rare segment, so their pairs are listed.
    rare = placed.where("not is_common")
    pairs = (rare.alias("l").join(rare.alias("r"), "segment")
             .where("l.doc_id > r.doc_id and l.component != r.component")
             .groupBy(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b"))
             .agg(F.count("*").alias("n"), F.min(F.least("l.least", "r.least")).alias("least"))
             .where("n >= least").select("a", "b"))
    # Texts that share a common segment also share its typical text, and are compared in blocks.
    members = (placed.where("is_common").join(typical, "segment")
               .groupBy(F.col("typical").alias("family"), "doc_id", "component").agg(F.max("needs_all").alias("needs_all")))
    links = (links.unionByName(links_in_blocks(stored(members, "families"), docs))
             .unionByName(verified(pairs, docs))
             .unionByName(copies.select(F.col("doc_id").alias("a"), F.col("first").alias("b"))))
    return (sketched.select("doc_id", "n_shingles")
            .join(connected_components(links).toDF("doc_id", "component"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and group of similar texts of every document."""
    return similar_documents(read_table(spark, data_dir, "documents"))
