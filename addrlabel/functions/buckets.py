"""Buckets of the address space, cut at sorted split points.

The bucket of an address is the number of split points at or below it, so with
``P`` split points the buckets are ``0 .. P``.  Split points only decide how work
is spread over tasks; no result of a lookup or a segment map depends on them.

A split list is small and bounded (it is checked against
``MAX_SPLIT_POINTS``), so it is held on the driver as one constant array, and
finding a bucket is a binary search over it: about ``log2(P)`` string
comparisons per row inside generated code, with no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrlabel.functions import address as A

# Upper bound on split points held on the driver and inlined into plans.
MAX_SPLIT_POINTS = 8192
TASK_BUCKETS = 128       # buckets that one task sweeps, about
LEAST_TASKS = 4          # fewer tasks only where there are fewer buckets


def _int_to_norm(value: int) -> str:
    digits = f"{value:032x}"
    return ":".join(digits[i:i + 4] for i in range(0, 32, 4))


def _norm_to_int(norm: str) -> int:
    return int(norm.replace(":", ""), 16)


@dataclass(frozen=True)
class Splits:
    """Sorted, distinct split points in normal form."""

    points: tuple[str, ...]

    @property
    def buckets(self) -> int:
        return len(self.points) + 1

    def lows(self) -> list[str]:
        """First address of each bucket."""
        return [A.LOWEST, *self.points]

    def highs(self) -> list[str]:
        """Last address of each bucket."""
        return [_int_to_norm(_norm_to_int(p) - 1) for p in self.points] + [A.HIGHEST]

    def with_bucket(self, df: DataFrame, addr: str, out: str = "bucket") -> DataFrame:
        """Add column ``out``: the bucket of normal-form address column ``addr``.

        Two steps, both cheap: a flat ``CASE`` of about ``sqrt(P)`` branches
        finds the group of ``sqrt(P)`` consecutive buckets the address falls in;
        a broadcast hash join on the group against the bucket bounds then finds
        the bucket.  The broadcast table has one row per bucket, so its size is
        bounded by ``MAX_SPLIT_POINTS``.  Null addresses get a null bucket.
        """
        group = f"__{out}_group"
        d = df.withColumn(group, self._group_of(F.col(addr)))
        bounds = F.broadcast(self._bounds_table(df.sparkSession)).select(
            F.col("g").alias(f"__{out}_g"), F.col("lo").alias(f"__{out}_lo"),
            F.col("hi").alias(f"__{out}_hi"), F.col("b").alias(out))
        cond = ((F.col(group) == F.col(f"__{out}_g")) & (F.col(f"__{out}_lo") <= F.col(addr))
                & (F.col(addr) <= F.col(f"__{out}_hi")))
        return d.join(bounds, cond, "left").drop(group, f"__{out}_g", f"__{out}_lo", f"__{out}_hi")

    @property
    def tasks(self) -> int:
        """How many tasks should share the buckets where each row takes a while."""
        return max(-(-self.buckets // TASK_BUCKETS), min(self.buckets, LEAST_TASKS))

    @cached_property
    def _group_size(self) -> int:
        return max(1, math.isqrt(self.buckets - 1) + 1)

    def _group_of(self, c: Column) -> Column:
        k = self._group_size
        groups = -(-self.buckets // k)
        if groups == 1:
            return F.lit(0)
        # Group g holds buckets g*k .. g*k + k - 1; it ends before point (g+1)*k - 1.
        expr = None
        for g in range(groups - 1):
            cond = c < F.lit(self.points[(g + 1) * k - 1])
            expr = F.when(cond, F.lit(g)) if expr is None else expr.when(cond, F.lit(g))
        return expr.otherwise(F.lit(groups - 1))

    def _bounds_table(self, spark) -> DataFrame:
        key = id(spark)
        cache = self.__dict__.setdefault("_tables", {})
        if key not in cache:
            k = self._group_size
            rows = [(b // k, lo, hi, b) for b, (lo, hi) in enumerate(zip(self.lows(), self.highs()))]
            cache[key] = spark.createDataFrame(rows, "g int, lo string, hi string, b int")
        return cache[key]

    @cached_property
    def _lows_array(self) -> Column:
        return F.array(*[F.lit(x) for x in self.lows()])

    @cached_property
    def _highs_array(self) -> Column:
        return F.array(*[F.lit(x) for x in self.highs()])

    def low_of(self, bucket: Column) -> Column:
        """First address of a bucket."""
        return F.element_at(self._lows_array, bucket + 1)

    def high_of(self, bucket: Column) -> Column:
        """Last address of a bucket."""
        return F.element_at(self._highs_array, bucket + 1)


def splits_from_list(points) -> Splits:
    """Splits from normal-form strings (order and repeats do not matter)."""
    pts = tuple(sorted(set(points)))
    if len(pts) > MAX_SPLIT_POINTS:
        raise ValueError(f"{len(pts)} split points exceed the limit of {MAX_SPLIT_POINTS}")
    return Splits(pts)


def splits_from_table(df: DataFrame, col: str = "split_point") -> Splits:
    """Collect a split-point table after normalizing it; invalid points are ignored.

    The row count is checked before anything is collected.
    """
    norm = A.with_address(df.select(col), col, "__status", "__norm")
    pts = norm.where(F.col("__status") == A.OK).select("__norm").distinct()
    head = pts.limit(MAX_SPLIT_POINTS + 1).collect()
    if len(head) > MAX_SPLIT_POINTS:
        raise ValueError(f"more than {MAX_SPLIT_POINTS} split points")
    return splits_from_list(r[0] for r in head)


def refine_splits(base: Splits, addrs: DataFrame, col: str, per_bucket: int = 64,
                  max_added: int = 4096, seed: int = 17, raw: bool = False) -> Splits:
    """``base`` plus split points sampled from ``col``, so that the buckets follow the data.

    Split points never change a result, only how work spreads over tasks.  A
    fixed split list does not follow where the data clusters, and one bucket
    can end up holding most rows.  This adds about one point per ``per_bucket``
    rows at quantiles of a bounded random sample of the column.  There are at most
    ``max_added``, which is enough tasks for any cluster; beyond that, buckets
    grow with the data and are sorted, never compared pair by pair.  ``raw`` text is parsed after it
    is sampled.
    """
    n = addrs.count()
    wanted = min(max_added, n // per_bucket)
    if wanted <= 0:
        return base
    size = wanted * 8
    sample = addrs.select(col).where(F.col(col).isNotNull()).sample(False, min(1.0, size / n), seed).limit(2 * size)
    if raw:
        sample = A.with_address(sample.distinct(), col, "__status", "__norm").select("__norm").where("__norm is not null")
    values = sorted({r[0] for r in sample.collect()})
    step = max(1, len(values) // wanted)
    points = set(base.points) | set(values[step::step])
    if len(points) > MAX_SPLIT_POINTS:
        points = set(sorted(points)[:: -(-len(points) // MAX_SPLIT_POINTS)])
    return splits_from_list(points)
