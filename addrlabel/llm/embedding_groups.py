"""Near-duplicate embeddings by an inverted multi-index.

Each vector is cut in two halves, and each half has a codebook of its own.  The
product of the two codebooks is a grid of cells, and every vector lives in the
cell of its nearest pair of codewords.  A vector is compared with the vectors of
the cells nearest to it, in the order of a multi-sequence traversal.  How many
cells that takes is measured: vectors of a sample are turned away by the largest
angle that still links, and the cells visited must find ``recall`` of them.

The codebooks are fitted on a bounded sample; every vector is indexed.  Cells
are split into blocks, and each pair of blocks is one matrix product, so no pair
is ever listed: a block pair returns how many links each vector has and which
vectors it connects.

Vectors link only within the same label.  Null, zero and non-finite vectors,
vectors with null components and those without a label link with nothing.  A
shorter vector counts as padded with zeros.  Exactly repeated rows are one row;
other rows that share an id are separate vectors of one node.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrlabel.llm.components import connected_components
from addrlabel.llm.textio import read_table
from addrlabel.session import materialize

THRESHOLD = 0.93
RECALL = 0.99
SAMPLE_VECTORS = 10_000
BLOCK = 1024
MAX_CODEWORDS = 256

_NEAR = "array<struct<id: long, n: long, of: long>>"


def fit_codebook(points: np.ndarray, size: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Codewords for half vectors, by k-means."""
    draw = np.random.default_rng(seed)
    words = points[draw.permutation(len(points))[:size]].copy()
    for _ in range(rounds):
        nearest = half_distances(points, words).argmin(1)
        for k in range(len(words)):
            own = points[nearest == k]
            if len(own):
                words[k] = own.mean(0)
    return words


def half_distances(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(1)[:, None] - 2 * points @ words.T + (words ** 2).sum(1)


def nearest_cells(first: np.ndarray, second: np.ndarray, visits: int) -> list[int]:
    """Multi-sequence traversal: cells by growing sum of the two half distances.

    Both distance lists are sorted; a heap holds the pairs of positions whose
    predecessors have been visited.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, seen, cells = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}, []
    while heap and len(cells) < visits:
        _, i, j = heapq.heappop(heap)
        cells.append(int(a[i]) * len(b) + int(b[j]))
        for x, y in ((i + 1, j), (i, j + 1)):
            if x < len(a) and y < len(b) and (x, y) not in seen:
                seen.add((x, y))
                heapq.heappush(heap, (first[a[x]] + second[b[y]], x, y))
    return cells


class MultiIndex:
    """The two codebooks and the number of cells to visit."""

    def __init__(self, sample: np.ndarray, codewords: int, threshold: float = THRESHOLD, recall: float = RECALL):
        self.width = sample.shape[1]
        self.middle = self.width // 2
        self.books = [fit_codebook(half, codewords) for half in self.halves(sample)]
        cells = len(self.books[0]) * len(self.books[1])
        draw = np.random.default_rng(2)
        some = sample[draw.permutation(len(sample))[:1000]]
        away = draw.normal(size=some.shape)
        away -= (away * some).sum(1)[:, None] * some
        away /= np.maximum(np.linalg.norm(away, axis=1), 1e-12)[:, None]
        turned = threshold * some + np.sqrt(1 - threshold ** 2) * away
        home = [c[0] for c in self.cells(some, 1)]
        ranks = [c.index(h) + 1 for c, h in zip(self.cells(turned, cells), home)]
        self.visits = int(np.quantile(ranks, recall, method="higher"))

    def halves(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, :self.middle], x[:, self.middle:]

    def cells(self, x: np.ndarray, visits: int | None = None) -> list[list[int]]:
        distances = [half_distances(half, book) for half, book in zip(self.halves(x), self.books)]
        return [nearest_cells(a, b, visits or self.visits) for a, b in zip(*distances)]


def unit_rows(vectors: list[list[float]], width: int) -> np.ndarray:
    """Vectors of length one, in double precision, padded with zeros."""
    x = np.zeros((len(vectors), width))
    for row, vector in zip(x, vectors):
        row[:len(vector)] = vector
    x /= np.abs(x).max(1)[:, None]
    return x / np.linalg.norm(x, axis=1)[:, None]


def block_links(visitors: dict, residents: dict, cell: int, width: int, threshold: float) -> list[dict]:
    """Links between vectors that visit a cell and those that live in it.

    A pair of vectors from different cells can meet twice, if each visits the
    other's cell; it then counts where the visitor's own cell has the higher number.
    """
    x, y = unit_rows(visitors["vector"], width), unit_rows(residents["vector"], width)
    home, visited = np.array(visitors["home"]), np.array(residents["cells"])
    key_x, key_y = np.array(visitors["key"]), np.array(residents["key"])
    both = (visited[:, :, None] == home).any(1).T
    linked = (x @ y.T >= threshold) & (key_x[:, None] != key_y)
    linked &= (home == cell)[:, None] | (home > cell)[:, None] | ~both
    from_x, from_y = linked.sum(1), (linked & (home != cell)[:, None]).sum(0)
    # The connected parts of this block pair, each under the position of one of its visitors.
    far = len(x)
    part_x, part_y = np.arange(far), np.full(len(y), far)
    while True:
        part_y = np.minimum(part_y, np.where(linked, part_x[:, None], far).min(0))
        after = np.minimum(part_x, np.where(linked, part_y, far).min(1))
        if (after == part_x).all():
            break
        part_x = after
    of = np.array(visitors["vec_id"])
    out = [{"id": k, "n": n, "of": o} for k, n, o in
           zip(key_x.tolist(), from_x.tolist(), of[part_x].tolist()) if n]
    there = part_y < far
    return out + [{"id": k, "n": n, "of": o} for k, n, o in
                  zip(key_y[there].tolist(), from_y[there].tolist(), of[part_y[there]].tolist())]


def usable(vector: str = "embedding") -> F.Column:
    """Whether a vector has a direction: no null, no infinite component, not all zero."""
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(sound & F.exists(vector, lambda v: v != 0), F.lit(False))


def similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for (vec_id, embedding, label)."""
    spark = vectors.sparkSession
    rows = materialize(vectors.select("vec_id", "label", "embedding").distinct()
                       .withColumn("key", F.monotonically_increasing_id()))
    sound = rows.where(usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    count, width, labels = sound.agg(F.count("*"), F.max(F.size("embedding")), F.approx_count_distinct("label")).first()
    alone = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                        F.lit(True).alias("kept"))
    if not count:
        return alone
    share = min(1.0, SAMPLE_VECTORS / count)
    sample = sound.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) <= int(1_000_000 * share)).select("embedding")
    codewords = int(np.clip(np.ceil(np.sqrt(count / max(labels, 1) / BLOCK)), 2, MAX_CODEWORDS))
    index = MultiIndex(unit_rows([r[0] for r in sample.collect()] or [sound.first()["embedding"]], width),
                       codewords, threshold, recall)
    shared = spark.sparkContext.broadcast(index)

    def cells(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(shared.value.cells(unit_rows(batch.to_pylist(), width)) if len(batch) else [],
                           pa.list_(pa.int32()))

    placed = materialize(sound.select("key", "vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"),
                                      F.arrow_udf(cells, "array<int>")("embedding").alias("cells"))
                         .withColumn("home", F.col("cells")[0]))

    def in_blocks(side: DataFrame, name: str) -> DataFrame:
        sizes = side.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
        fields = ("key", "vec_id", "vector", "home", "cells")
        return (side.join(sizes, ["label", "cell"]).withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")))
                .groupBy("label", "cell", "block").agg(*[F.collect_list(F.struct(*fields)).alias(name)])
                .select("label", "cell", F.col("block").alias(f"{name}_block"),
                        F.struct(*[F.col(f"{name}.{f}").alias(f) for f in fields]).alias(name)))

    residents = in_blocks(placed.withColumn("cell", F.col("home")), "residents")
    visitors = in_blocks(placed.withColumn("cell", F.explode("cells")), "visitors")

    def links(left: pa.Array, right: pa.Array, cell: pa.Array) -> pa.Array:
        return pa.array([block_links(a.as_py(), b.as_py(), c.as_py(), width, threshold)
                         for a, b, c in zip(left, right, cell)],
                        pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64()), ("of", pa.int64())])))

    found = materialize(visitors.join(residents, ["label", "cell"])
                        .repartition("label", "cell", "visitors_block", "residents_block")
                        .select(F.inline(F.arrow_udf(links, _NEAR)("visitors", "residents", "cell"))))
    counted = found.groupBy("id").agg(F.sum("n").alias("n_links"))
    ids = rows.select(F.col("key").alias("id"), "vec_id")
    groups = connected_components(found.join(ids, "id").select("vec_id", "of")).toDF("vec_id", "component")
    return (ids.join(counted, "id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))
