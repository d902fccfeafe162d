"""Nearest vectors by inner product, through a forest of random-projection trees.

**Trees.**  Each node cuts space by a random direction at the median of a bounded
sample.  Every vector falls into one leaf of each tree.  The number of leaves grows
with the number of vectors.  Where the sample is too thin for a median, nodes cut
through the centre of the last sampled part, so what tasks need to know about the
forest stays small at any size.

**Search.**  One priority queue serves all trees.  It holds branches that were not
taken, by how far the query is from them: the sum of the squared distances to the
cuts in between.  The nearest branch is followed down to its leaf, whichever tree it
is in.  How many leaves a query visits is measured: for a few queries the true
neighbours are found in one pass over all vectors, and as many leaves are visited as it
takes to find ``recall`` of them.

**Exact ranking.**  Leaves and their visitors meet in blocks; inner products with all
vectors of a visited leaf are computed in double precision on the original vectors.

The largest inner product becomes the nearest vector by one more component, which
brings all vectors to the same length and is zero for queries.

Vectors that are null, zero, or hold null or non-finite components take no part,
nor do rows without an id.  Rows that share an id count as one, the least by vector.
A shorter vector counts as padded with zeros.  Ties go to the smaller id.  Of many
equal vectors, only those with the smallest ids can be among the nearest ``k``, so
only these are put into leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrlabel.llm.textio import read_table
from addrlabel.llm.vectors import finite, matrix, one_row_per_id, padded
from addrlabel.session import stored

NEAREST = 20
RECALL = 0.94
TREES = 3
LEAF = 2048              # vectors in a leaf, about
SAMPLE_VECTORS = 20_000
SAMPLED_LEAF = 32        # fewest sampled vectors for a median
PROBES = 200             # queries for which the true neighbours are found
VISITORS = 1024          # queries that meet a leaf at once
FOUND = "query_id long, vec_id long, score double"


class Forest:
    """The cuts of all trees, for ``rows`` vectors that look like those of ``sample``.

    Nodes are numbered from 1; node n has the children 2n and 2n + 1.
    """

    def __init__(self, sample: np.ndarray, rows: int, trees: int = TREES, leaf: int = LEAF, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.depth = max(0, int(np.ceil(np.log2(max(rows, 1) / leaf))))
        self.sampled = min(self.depth, int(np.log2(max(len(sample) / SAMPLED_LEAF, 1))))
        self.trees = []
        for _ in range(trees):
            directions = draw.normal(size=(1 << self.sampled, sample.shape[1]))
            deeper = draw.normal(size=(self.depth - self.sampled, sample.shape[1]))
            for lines in (directions, deeper):
                lines /= np.linalg.norm(lines, axis=1)[:, None]
            cuts, centres, node = np.zeros(1 << self.sampled), [], np.ones(len(sample), np.int64)
            for parent in range(1, 1 << self.sampled):
                inside = np.flatnonzero(node == parent)
                along = sample[inside] @ directions[parent]
                cuts[parent] = np.median(along) if len(along) else 0
                node[inside] = 2 * parent + (along > cuts[parent])
            for part in range(1 << self.sampled, 2 << self.sampled):
                inside = sample[node == part]
                centres.append(inside.mean(0) if len(inside) else np.zeros(sample.shape[1]))
            self.trees.append((directions, cuts, deeper, np.array(centres) @ deeper.T))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        out = np.ones((len(vectors), len(self.trees)), np.int64)
        for tree, (directions, cuts, deeper, centres) in enumerate(self.trees):
            node = out[:, tree]
            for _ in range(self.sampled):
                node[:] = 2 * node + ((vectors * directions[node]).sum(1) > cuts[node])
            part = node - (1 << self.sampled)
            for level, direction in enumerate(deeper):
                node[:] = 2 * node + (vectors @ direction > centres[part, level])
        return out

    def visits(self, vectors: np.ndarray) -> list[Iterator[tuple[int, int]]]:
        """For each vector, the leaves (tree, leaf) of all trees from the nearest on."""
        sides = [(vectors @ directions.T - cuts, vectors @ deeper.T) for directions, cuts, deeper, _ in self.trees]
        return [self._nearest_first([(shallow[k], deep[k]) for shallow, deep in sides]) for k in range(len(vectors))]

    def _nearest_first(self, sides: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int]]:
        queue = [(0.0, tree, 1) for tree in range(len(self.trees))]
        while queue:
            away, tree, node = heapq.heappop(queue)
            shallow, deep = sides[tree]
            for level in range(node.bit_length() - 1, self.depth):
                if level < self.sampled:
                    side = float(shallow[node])
                else:
                    part = (node >> (level - self.sampled)) - (1 << self.sampled)
                    side = float(deep[level - self.sampled] - self.trees[tree][3][part, level - self.sampled])
                heapq.heappush(queue, (away + side * side, tree, 2 * node + (side <= 0)))
                node = 2 * node + (side > 0)
            yield tree, node


def visits_for_recall(forest: Forest, queries: np.ndarray, neighbours: list[np.ndarray], recall: float) -> int:
    """How many leaves a query has to visit to meet this share of the true neighbours."""
    where = [forest.leaves(near) for near in neighbours]
    total = sum(map(len, neighbours))
    orders = forest.visits(queries)
    first = [np.full(len(near), np.inf) for near in neighbours]
    visit, limit, end = 0, 1, len(forest.trees) << forest.depth
    while total and visit < end:
        for order, leaves, found in zip(orders, where, first):
            for k in range(visit, min(limit, end)):
                tree, leaf = next(order)
                found[(leaves[:, tree] == leaf) & np.isinf(found)] = k + 1
        visit, limit = min(limit, end), 2 * limit
        ranks = np.sort(np.concatenate(first))
        enough = ranks[int(np.ceil(recall * total)) - 1]
        if np.isfinite(enough):
            return int(enough)
    return 1


def _level(vectors: np.ndarray, length: float, query: bool = False) -> np.ndarray:
    """Vectors with the component that brings them to one length; queries get unit length and a zero."""
    if query:
        extra, vectors = np.zeros(len(vectors)), vectors / np.linalg.norm(vectors, axis=1)[:, None] * length
    else:
        extra = np.sqrt(np.maximum(length ** 2 - (vectors ** 2).sum(1), 0))
    return np.column_stack([vectors, extra])


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query, the ids and inner products of its ``k`` best rows, ties at the end included."""
    rough = queries @ rows.T
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(rows, axis=1).max(initial=0)
    for query, own, scores, near in zip(queries, query_ids.tolist(), rough, slack):
        scores[ids == own] = -np.inf
        least = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
        chosen = np.flatnonzero((scores >= least - near) & np.isfinite(scores))
        # Summed row by row, a score does not depend on the block it was found in.
        yield own, ids[chosen], (rows[chosen] * query).sum(1)


class Best:
    """The ``k`` best rows of each query among those added, merged before they leave a task.

    Holds at most about ``limit`` rows; ``full`` tells when what is left should be handed on.
    """

    def __init__(self, k: int, limit: int = 1_000_000):
        self.k, self.limit = k, limit
        self.clear()

    def clear(self) -> None:
        self.parts, self.size = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))], 0

    def add(self, found: Iterator[tuple[int, np.ndarray, np.ndarray]]) -> None:
        for query, ids, scores in found:
            self.parts.append((np.full(len(ids), query), ids, scores))
            self.size += len(ids)
        if self.size > self.limit:
            self.merge()

    def merge(self) -> None:
        queries, ids, scores = (np.concatenate(column) for column in zip(*self.parts))
        order = np.lexsort((ids, -scores, queries))
        queries, ids, scores = queries[order], ids[order], scores[order]
        # The same row found in several trees stands side by side with itself.
        new = np.ones(len(ids), bool)
        new[1:] = (queries[1:] != queries[:-1]) | (ids[1:] != ids[:-1])
        queries, ids, scores = queries[new], ids[new], scores[new]
        keep = np.arange(len(ids)) - np.searchsorted(queries, queries) < self.k
        self.parts, self.size = [(queries[keep], ids[keep], scores[keep])], int(keep.sum())

    @property
    def full(self) -> bool:
        return 2 * self.size > self.limit

    def batch(self) -> pa.RecordBatch:
        self.merge()
        columns = self.parts[0]
        self.clear()
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _k_best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query; the same row found in several trees counts once."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)
            .dropDuplicates(["query_id", "vec_id"]))


def exact_neighbours(rows: DataFrame, queries: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """The ``k`` rows with the largest inner product for each of a few queries, by one pass over all rows."""
    probe_ids, probes = np.array([q[0] for q in queries], np.int64), np.array([q[1] for q in queries], float)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(k)
        for batch in batches:
            if batch.num_rows:
                ids, vectors = batch.column(0).to_numpy(), matrix(batch.column(1)).astype(float)
                best.add(best_of_block(probes, probe_ids, vectors, ids, k))
        yield best.batch()

    return _k_best(rows.select("vec_id", "embedding").mapInArrow(scan, FOUND), k)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = NEAREST, recall: float = RECALL,
                    leaf: int = LEAF) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the nearest of ``vectors`` (vec_id, embedding).

    ``is_query`` chooses the queries by those columns; all rows but a query's own are its candidates.
    """
    spark = vectors.sparkSession
    sound = vectors.select("vec_id", "embedding").where(finite("embedding") & F.exists("embedding", lambda x: x != 0))
    rows = stored(padded(one_row_per_id(sound), "embedding").withColumn("is_query", F.coalesce(is_query, F.lit(False)))
                  .withColumn("copy", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))), "vectors")
    indexed = rows.where(F.col("copy") <= k + 1)
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    count, length, queries = indexed.agg(F.count("*"), F.sqrt(F.max(squares)), F.count_if("is_query")).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    def some(side: DataFrame, of: int, wanted: int) -> list:
        share = min(1.0, 1.2 * wanted / max(of, 1))
        return (side.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) <= int(1_000_000 * share))
                .select("vec_id", "embedding").limit(wanted).collect())

    sample = np.array([r[1] for r in some(indexed, count, SAMPLE_VECTORS)] or [indexed.first()["embedding"]], float)
    forest = Forest(_level(sample, length), count, leaf=leaf)
    visits = 1
    if forest.depth:
        probes = some(indexed.where("is_query"), queries, PROBES)
        near = (exact_neighbours(indexed, probes, k).select("query_id", "vec_id")
                .join(indexed.select("vec_id", "embedding"), "vec_id").collect())
        by_query: dict[int, list] = {own: [] for own, _ in probes}
        for row in near:
            by_query[row["query_id"]].append(row["embedding"])
        known = [(q, by_query[own]) for own, q in probes if by_query[own]]
        if known:
            visits = visits_for_recall(forest, _level(np.array([q for q, _ in known], float), length, query=True),
                                       [_level(np.array(n, float), length) for _, n in known], recall)
    shared = spark.sparkContext.broadcast(forest)

    def home(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            leaves = shared.value.leaves(_level(matrix(batch).astype(float), length)) if len(batch) else []
            yield pa.array([[{"tree": t, "leaf": n} for t, n in enumerate(row)] for row in np.asarray(leaves).tolist()],
                           pa.list_(pa.struct([("tree", pa.int32()), ("leaf", pa.int64())])))

    def tour(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            orders = shared.value.visits(_level(matrix(batch).astype(float), length, query=True)) if len(batch) else []
            yield pa.array([[{"tree": t, "leaf": n} for (t, n), _ in zip(order, range(visits))] for order in orders],
                           pa.list_(pa.struct([("tree", pa.int32()), ("leaf", pa.int64())])))

    def in_leaves(side: DataFrame, leaves, size: int, name: str) -> DataFrame:
        """The vectors of each leaf, in blocks of about ``size``."""
        places = stored(side.select("vec_id", F.arrow_udf(leaves, "array<struct<tree: int, leaf: long>>")("embedding")
                                    .alias("places")), f"{name}_places").select("vec_id", F.inline("places"))
        blocks = places.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / size).alias("blocks"))
        return (places.join(blocks, ["tree", "leaf"]).join(side.select("vec_id", "embedding"), "vec_id")
                .groupBy("tree", "leaf", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias(f"{name}_block"))
                .agg(F.collect_list(F.struct("vec_id", "embedding")).alias("all"))
                .select("tree", "leaf", F.col("all.vec_id").alias(f"{name}_ids"),
                        F.col("all.embedding").alias(f"{name}_vectors")))

    def rank_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(k)
        for batch in batches:
            for row in range(batch.num_rows):
                cell = {name: batch.column(name)[row].values for name in batch.schema.names[2:]}
                best.add(best_of_block(
                    matrix(cell["query_vectors"]).astype(float), cell["query_ids"].to_numpy(),
                    matrix(cell["row_vectors"]).astype(float), cell["row_ids"].to_numpy(), k))
                if best.full:
                    yield best.batch()
        yield best.batch()

    met = (in_leaves(rows.where("is_query"), tour, VISITORS, "query")
           .join(in_leaves(indexed, home, 2 * leaf, "row"), ["tree", "leaf"]))
    return _k_best(met.mapInArrow(rank_leaves, FOUND), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
