"""The segment map: overlapping company ranges resolved into disjoint segments.

At every address the owner is the covering usable range with the lowest
priority (null last), then the lowest company id.  The map is the fewest
disjoint segments carrying their owner; adjacent segments never share one.

How it is built, without comparing every range with every other:

1. Ranges are cut at split points into per-bucket pieces, and pieces with equal
   bounds are reduced to their best claim, so a wide range adds at most one
   piece to each bucket it spans.
2. Each bucket is swept in address order with a heap of the open claims
   (``operators/sweep.py``).  A bucket may hold any number of pieces: the work is that
   of sorting them.  The result is the map cut at the split points.
3. Segments that touch a bucket edge are stitched to their neighbours in the
   next bucket.  Only these edge segments, at most two per bucket, take part.

Every step also accepts ``keys``: extra grouping columns (for example a map
version) under which independent maps are built side by side in one plan.

Lookups sort addresses and per-bucket segments together, and each address takes the
last segment starting at or before it (an as-of join), so no address is compared with
more than one segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from addrlabel.functions import address as A
from addrlabel.functions.buckets import Splits
from addrlabel.operators.rangejoin import owner_rank, split_ranges
from addrlabel.operators.sweep import owned_pieces
from addrlabel.session import materialize

SEGMENT_COLUMNS = ["seg_start", "seg_end", "company_id", "company_priority"]
OWNER = ["company_id", "company_priority"]


def _owner_rank_cols() -> Column:
    return owner_rank(F.col("company_priority"), F.col("company_id"))


def boundaries_to_pieces(labelled: DataFrame, splits: Splits, keys: list[str] = ()) -> DataFrame:
    """Per-bucket segments from labelled boundaries.

    ``labelled`` has ``keys``, ``bucket``, ``x`` (a boundary address) and
    ``rank`` (the owner from ``x`` on, null for no owner).  Consecutive
    boundaries with equal owners merge; each remaining owned boundary becomes a
    piece ending just before the next boundary or at the bucket's last address.
    """
    keys = list(keys)
    high = splits.high_of(F.col("bucket"))
    w = Window.partitionBy(*keys, "bucket").orderBy("x")
    changes = (labelled.withColumn("__same", F.col("rank").eqNullSafe(F.lag("rank").over(w)))
               .where(~F.col("__same")))
    segs = changes.withColumn("__next", F.lead("x").over(w))
    segs = segs.withColumn("piece_end", F.coalesce(A.pred(F.col("__next")), high))
    return segs.where(F.col("rank").isNotNull()).select(
        *keys, "bucket", F.col("x").alias("piece_start"), "piece_end", "rank")


def bucketed_segments(ranges: DataFrame, splits: Splits, keys: list[str] = (), versions: list[str] = ()) -> DataFrame:
    """The segment map cut at the split points.

    ``ranges`` holds usable ranges (``company_id``, ``company_priority``,
    ``ip_range_start``, ``ip_range_end`` in normal form, plus ``keys``).
    Returns ``keys, bucket, piece_start, piece_end, company_id,
    company_priority``: one row per segment and bucket it touches.

    ``versions`` names columns with the first and last map version for which a range holds.  The
    maps of all versions then come together: a row has the versions that share it in the same columns.
    """
    keys = list(keys)
    pieces = split_ranges(
        ranges.select(*keys, *versions, "company_id", "company_priority", "ip_range_start", "ip_range_end"), splits)
    best = (pieces.groupBy(*keys, *versions, "bucket", "piece_start", "piece_end").agg(F.min(_owner_rank_cols()).alias("rank"))
            .select(*keys, *versions, "bucket", "piece_start", "piece_end", F.col("rank.id").alias("company_id"),
                    F.col("rank.p").alias("company_priority")))
    return owned_pieces(best, [*keys, "bucket"], splits.tasks, versions)


def at_bucket_edge(splits: Splits) -> Column:
    """Whether a piece touches the border to another bucket."""
    bucket = F.col("bucket")
    return (((F.col("piece_start") == splits.low_of(bucket)) & (bucket > 0))
            | ((F.col("piece_end") == splits.high_of(bucket)) & (bucket < splits.buckets - 1)))


def stitch(pieces: DataFrame, splits: Splits, owner: list[str], keys: list[str] = (),
           start: str = "seg_start", end: str = "seg_end") -> DataFrame:
    """Join per-bucket pieces of one owner that continue across bucket edges.

    ``pieces`` has ``keys``, ``bucket``, ``piece_start``, ``piece_end`` and the
    ``owner`` columns.  Pieces that touch no bucket edge are whole already.  The
    rest, at most two per bucket and key, are merged in address order; their
    number is bounded by the split points, not by the data.
    """
    keys = list(keys)
    tagged = pieces.withColumn("__edge", at_bucket_edge(splits))
    inner = tagged.where(~F.col("__edge")).select(
        *keys, F.col("piece_start").alias(start), F.col("piece_end").alias(end), *owner)

    edges = tagged.where(F.col("__edge"))
    w = Window.partitionBy(*keys).orderBy("piece_start")
    continues = A.succ(F.lag("piece_end").over(w)) == F.col("piece_start")
    for c in owner:
        continues = continues & F.lag(c).over(w).eqNullSafe(F.col(c))
    runs = edges.withColumn("__cont", continues)
    runs = runs.withColumn("__new", F.when(F.coalesce(F.col("__cont"), F.lit(False)), 0).otherwise(1))
    runs = runs.withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    stitched = runs.groupBy(*keys, "__run").agg(
        F.min("piece_start").alias(start), F.max("piece_end").alias(end),
        *[F.first(c).alias(c) for c in owner],
    ).drop("__run")
    return inner.unionByName(stitched)


def build_segments(ranges: DataFrame, splits: Splits, keys: list[str] = ()) -> DataFrame:
    """The segment map of usable ranges: ``keys, seg_start, seg_end, company_id, company_priority``.

    The per-bucket segments feed both the inner and the edge path of the
    stitch, so they are checkpointed once instead of computed twice.
    """
    pieces = materialize(bucketed_segments(ranges, splits, keys))
    return stitch(pieces, splits, OWNER, keys)


def cut_segments(segments: DataFrame, splits: Splits, start: str = "seg_start",
                 end: str = "seg_end", keep: list[str] | None = None) -> DataFrame:
    """Cut intervals at split points into per-bucket pieces (``piece_start``, ``piece_end``)."""
    out = split_ranges(segments, splits, start=start, end=end)
    if keep is None:
        keep = OWNER
    return out.select("bucket", "piece_start", "piece_end", *keep)


def lookup(df: DataFrame, addr: str, pieces: DataFrame, splits: Splits,
           company_id: str = "company_id", priority: str | None = None,
           carry: dict[str, str] | None = None, keys: list[str] = ()) -> DataFrame:
    """The piece that holds each row's normal-form address.

    Adds ``company_id`` (and the owner's priority when ``priority`` names an
    output column), or null where no piece holds the address.  ``carry`` maps
    further piece columns to output names.  All columns of ``df`` pass through
    and every row is kept once, since pieces do not overlap.  Pieces and addresses of
    a bucket are sorted together, and an address takes the last piece that starts at or
    before it.  ``keys`` names columns that both sides share, such as a map version.
    Send distinct addresses without their payload: a hot address then costs
    one row, and little is sorted.
    """
    names = {"company_id": company_id, **({"company_priority": priority} if priority else {}), **(carry or {})}
    starts = pieces.select(*keys, F.col("bucket").alias("__bucket"), F.col("piece_start").alias("__x"), F.lit(0).alias("__kind"),
                           F.struct(F.col("piece_end").alias("end"), *[F.col(c) for c in names]).alias("__piece"))
    # Rows without an address spread over partitions of their own.
    nowhere = -1 - F.spark_partition_id()
    rows = (splits.with_bucket(df, addr, "__bucket").withColumn("__bucket", F.coalesce("__bucket", nowhere))
            .withColumn("__x", F.col(addr)).withColumn("__kind", F.lit(1)))
    sweep = Window.partitionBy(*keys, "__bucket").orderBy("__x", "__kind").rowsBetween(Window.unboundedPreceding, 0)
    last = (rows.unionByName(starts, allowMissingColumns=True)
            .withColumn("__last", F.last("__piece", ignorenulls=True).over(sweep)).where(F.col("__kind") == 1))
    inside = F.col("__x") <= F.col("__last.end")
    found = [F.when(inside, F.col(f"__last.{c}")) for c in names]
    found = [c.cast("bigint") if source in OWNER else c for c, source in zip(found, names)]
    return last.select(*[F.col(c) for c in df.columns], *[c.alias(name) for c, name in zip(found, names.values())])


def previous_and_next(df: DataFrame, key: str, cols: list[str], splits: Splits) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for ``key`` and ``cols`` in global order of ``key``.

    A window over the whole table would run in a single task.  Here neighbours
    come from a window per bucket of ``key``; only the first and last row of a
    bucket look into the nearest non-empty bucket before or after, through a
    side table of one row per bucket (bounded by the split points).
    """
    b = "__nb"
    names = [key, *cols]
    d = splits.with_bucket(df, key, b)
    w = Window.partitionBy(b).orderBy(key)
    for c in names:
        d = d.withColumn(f"__lag_{c}", F.lag(c).over(w)).withColumn(f"__lead_{c}", F.lead(c).over(w))
    vals = F.struct(*[F.col(c) for c in names])
    ends = d.groupBy(b).agg(F.min_by(vals, F.col(key)).alias("__first"),
                            F.max_by(vals, F.col(key)).alias("__last"))
    wb = Window.orderBy(b)
    ends = ends.select(b, F.lag("__last").over(wb).alias("__before"),
                       F.lead("__first").over(wb).alias("__after"))
    d = d.join(F.broadcast(ends), b, "left")
    first = F.col(f"__lag_{key}").isNull()
    final = F.col(f"__lead_{key}").isNull()
    out = d
    for c in names:
        out = out.withColumn(f"prev_{c}", F.when(first, F.col(f"__before.{c}")).otherwise(F.col(f"__lag_{c}")))
        out = out.withColumn(f"next_{c}", F.when(final, F.col(f"__after.{c}")).otherwise(F.col(f"__lead_{c}")))
    return out.select(*df.columns, *[f"prev_{c}" for c in names], *[f"next_{c}" for c in names])


def owner_differences(old: DataFrame, new: DataFrame, splits: Splits) -> DataFrame:
    """Maximal intervals whose owning company differs between two per-bucket maps (null for no owner).

    Returns ``diff_start``, ``diff_end``, ``old_company_id`` and ``new_company_id``.  Both maps are put in address order
    together, bucket by bucket, and each boundary sees the latest owner of either.
    """
    sides = {"old": old, "new": new}
    marks = None
    for name, pieces in sides.items():
        # A piece sets its owner where it starts and clears it after its end, unless the next one starts there.
        ends = F.array(F.struct(F.col("piece_start").alias("x"), F.lit(True).alias("owned"), "company_id"),
                       F.struct(A.succ(F.col("piece_end")).alias("x"), F.lit(False).alias("owned"),
                                F.lit(None).cast(pieces.schema["company_id"].dataType).alias("company_id")))
        side = (pieces.select("bucket", F.explode(ends).alias("e")).where(F.col("e.x") <= splits.high_of(F.col("bucket")))
                .select("bucket", "e.x", F.struct("e.owned", "e.company_id").alias(name)))
        marks = side if marks is None else marks.unionByName(side, allowMissingColumns=True)
    bounds = marks.groupBy("bucket", "x").agg(*[F.max(name).alias(name) for name in sides])
    until_now = Window.partitionBy("bucket").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    owners = [F.last(name, ignorenulls=True).over(until_now)["company_id"].alias(f"{name}_company_id") for name in sides]
    owned = bounds.select("bucket", "x", *owners)
    differs = ~F.col("old_company_id").eqNullSafe(F.col("new_company_id"))
    pieces = boundaries_to_pieces(owned.select("bucket", "x", F.when(
        differs, F.struct("old_company_id", "new_company_id")).alias("rank")), splits)
    out = materialize(pieces.select("bucket", "piece_start", "piece_end", "rank.*"))
    return stitch(out, splits, ["old_company_id", "new_company_id"], start="diff_start", end="diff_end").select(
        "diff_start", "diff_end", "old_company_id", "new_company_id")
