"""Jobs that build, persist, update and analyse the segment map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrlabel.functions import address as A
from addrlabel.functions.buckets import Splits
from addrlabel.operators import changes as C
from addrlabel.operators import labeling as L
from addrlabel.operators import map_versions as V
from addrlabel.operators import segments as S
from addrlabel.operators.history import range_history
from addrlabel.operators.prefixes import map_prefixes
from addrlabel.operators.rangejoin import split_ranges as _split_ranges
from addrlabel.operators.ranks import with_global_rank
from addrlabel.operators.validation import usable_ranges
from addrlabel.plans.context import Inputs
from addrlabel.session import new_table_path
from addrlabel.sources import sinks

OWNER = S.OWNER


def build_segment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the range table into disjoint owned segments, persist them and read them back."""
    i = Inputs(spark, data_dir)
    return sinks.write_segment_map(spark, i.segments(), new_table_path(spark, "segment_map"))


def bucketed_segment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist the segment map cut at the split points, partitioned by bucket."""
    i = Inputs(spark, data_dir)
    # The buckets of this table are those of the split point table.
    pieces = S.cut_segments(i.segments(), i.table_splits)
    path = new_table_path(spark, "bucketed_segment_map")
    return sinks.write_partitioned(pieces.select("bucket", "piece_start", "piece_end", *OWNER), path, "bucket") \
        .select(F.col("bucket").cast("int"), "piece_start", "piece_end", *OWNER)


def split_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable range row cut into one piece per bucket it touches (repeats kept)."""
    i = Inputs(spark, data_dir)
    usable = usable_ranges(i.ranges, distinct=False)
    return _split_ranges(usable, i.table_splits).select(
        "company_id", "company_priority", "piece_start", "piece_end", F.col("bucket").cast("int"))


def lookup_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every event by looking its address up in the persisted segment map."""
    i = Inputs(spark, data_dir)
    stored = build_segment_map(spark, data_dir)
    pieces = S.cut_segments(stored, i.splits)
    return L.label_events(i.events, None, i.splits, pieces=pieces)


def segment_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events and addresses falling into each segment (zeros included)."""
    i = Inputs(spark, data_dir)
    segs = i.segments()
    return segment_counts(valid_event_addresses(i.events), segs, i.splits)


def valid_event_addresses(events: DataFrame) -> DataFrame:
    """Distinct events with a valid address: ``event_id``, ``source_ip`` (normal form)."""
    ev = A.with_address(events.select("event_id", "source_ip"), "source_ip", "__s", "__n")
    return ev.where(F.col("__s") == A.OK).select("event_id", F.col("__n").alias("source_ip")).distinct()


def segment_counts(ev: DataFrame, segs: DataFrame, splits: Splits) -> DataFrame:
    """Per segment, distinct events and addresses of ``ev`` (event_id, source_ip)."""
    # An event has one address, so events per segment add up over addresses;
    # counting per address first also collapses hot addresses to one row.
    per_addr = ev.groupBy("source_ip").agg(F.count(F.lit(1)).alias("events"))
    pieces = S.cut_segments(segs, splits, keep=[*OWNER, "seg_start"])
    hit = S.lookup(per_addr, "source_ip", pieces, splits, carry={"seg_start": "__seg"})
    per_seg = (hit.where(F.col("__seg").isNotNull()).groupBy("__seg")
               .agg(F.sum("events").alias("events"), F.count(F.lit(1)).alias("addresses")))
    out = segs.join(per_seg, segs["seg_start"] == per_seg["__seg"], "left")
    return out.select("seg_start", "seg_end", "company_id",
                      F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
                      F.coalesce("addresses", F.lit(0)).cast("bigint").alias("addresses"))


def segment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unowned gaps between consecutive segments, with the owners on either side."""
    i = Inputs(spark, data_dir)
    segs = i.segments()
    nb = S.previous_and_next(segs, "seg_start", ["seg_end", "company_id"], i.splits)
    gap_start = A.succ(F.col("prev_seg_end"))
    return (nb.where(F.col("prev_seg_end").isNotNull() & (gap_start < F.col("seg_start")))
            .select(gap_start.alias("gap_start"), A.pred(F.col("seg_start")).alias("gap_end"),
                    F.col("prev_company_id").alias("prev_company_id"),
                    F.col("company_id").alias("next_company_id")))


def company_address_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address space each company finally owns in the segment map."""
    segs = Inputs(spark, data_dir).segments()
    return segs.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("segments"),
        F.sum(A.span_size(F.col("seg_start"), F.col("seg_end"))).alias("addresses"),
        F.min("seg_start").alias("first_address"),
        F.max("seg_end").alias("last_address"))


def shadowed_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ranges that win no address because stronger ranges cover them entirely."""
    i = Inputs(spark, data_dir)
    rng = i.usable()
    segs = i.segments()
    # A range wins somewhere iff a segment of its own owner overlaps it.
    s = segs.select(F.col("company_id").alias("__id"), F.col("company_priority").alias("__p"),
                    "seg_start", "seg_end")
    cond = ((rng["company_id"] == s["__id"]) & rng["company_priority"].eqNullSafe(s["__p"])
            & (s["seg_start"] <= rng["ip_range_end"]) & (rng["ip_range_start"] <= s["seg_end"]))
    shadowed = rng.join(s, cond, "left_anti")
    pieces = S.cut_segments(segs, i.splits)
    out = S.lookup(shadowed, "ip_range_start", pieces, i.splits, company_id="best_company_id")
    return out.select("company_id", "company_priority", "ip_range_start", "ip_range_end", "best_company_id")


def current_ranges(i: Inputs) -> DataFrame:
    return C.apply_changes(i.ranges, i.changes)


def apply_range_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range table after the changes, written as a new version and read back."""
    i = Inputs(spark, data_dir)
    return sinks.write_table(current_ranges(i), new_table_path(spark, "ip_ranges_current"))


def rebuild_segment_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment map rebuilt from the current ranges, written as a new version."""
    i = Inputs(spark, data_dir)
    segs = S.build_segments(usable_ranges(current_ranges(i)), i.splits)
    return sinks.write_segment_map(spark, segs, new_table_path(spark, "segment_map_rebuilt"))


def added_ranges(changes: DataFrame) -> DataFrame:
    """The ``add`` changes as range rows, each change_id once."""
    return (C.dedupe_changes(changes).where(F.col("change_type") == "add")
            .select(*C.RANGE_COLUMNS))


def merge_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold added companies into the persisted segment map and write a new version.

    The stored segments keep their owner's priority, and the owner is a minimum
    over claims, so resolving the old segments together with the new ranges
    equals resolving all ranges from scratch.
    """
    i = Inputs(spark, data_dir)
    base = build_segment_map(spark, data_dir)
    as_ranges = base.select("company_id", "company_priority",
                            F.col("seg_start").alias("ip_range_start"),
                            F.col("seg_end").alias("ip_range_end"))
    merged = S.build_segments(as_ranges.unionByName(usable_ranges(added_ranges(i.changes))), i.splits)
    return sinks.write_segment_map(spark, merged, new_table_path(spark, "segment_map_merged"))


def replay_change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment map after each change batch (version 0 before any), in one plan."""
    i = Inputs(spark, data_dir)
    last = i.changes.agg(F.max("batch_no")).first()[0] or 0
    spans = C.range_spans(i.ranges, i.changes, int(last))
    # Validate each range state once, then expand it over its versions.
    usable = usable_ranges(spans, keep=["first_version", "last_version"], distinct=False)
    usable = usable.select(F.explode(F.sequence("first_version", "last_version")).alias("__v"),
                           "company_id", "company_priority", "ip_range_start", "ip_range_end").distinct()
    segs = S.build_segments(usable, i.splits, keys=["__v"])
    return segs.select(F.col("__v").cast("int").alias("batch_no"), *S.SEGMENT_COLUMNS)


def segment_map_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal intervals whose owning company differs before and after the changes."""
    i = Inputs(spark, data_dir)
    return S.owner_differences(i.pieces(), i.pieces(current_ranges(i)), i.splits)


def map_diff(old: DataFrame, new: DataFrame, splits: Splits) -> DataFrame:
    """Intervals where the owning company of two segment maps differs (null counts)."""
    return S.owner_differences(S.cut_segments(old, splits), S.cut_segments(new, splits), splits)


def address_space_moved(differences: DataFrame) -> DataFrame:
    """Per company, how many addresses it gained and lost, from the differences of two maps.

    Sums only what moved, so a small gain beside a large holding is as exact as any other.
    """
    size = A.span_size(F.col("diff_start"), F.col("diff_end"))
    none = F.lit(0.0)
    moves = F.array(F.struct(F.col("new_company_id").alias("company_id"), size.alias("gained"), none.alias("lost")),
                    F.struct(F.col("old_company_id").alias("company_id"), none.alias("gained"), size.alias("lost")))
    return (differences.select(F.inline(moves)).where(F.col("company_id").isNotNull()).groupBy("company_id")
            .agg(F.sum("gained").alias("gained"), F.sum("lost").alias("lost")))


def company_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address space that each company gains and loses with the range changes."""
    return address_space_moved(segment_map_diff(spark, data_dir))


def segment_map_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment map as the fewest address prefixes, written as a table and read back."""
    i = Inputs(spark, data_dir)
    return sinks.write_table(map_prefixes(i.pieces(), i.splits), new_table_path(spark, "segment_map_prefixes"))


def balanced_split_points(addresses: DataFrame, bucket_size: int = 256) -> DataFrame:
    """Split points that put ``bucket_size`` of the distinct ``addresses`` (one column) into each bucket."""
    column = addresses.columns[0]
    ranked = with_global_rank(addresses.distinct(), column)
    return (ranked.where((F.col("rank") > 0) & (F.col("rank") % bucket_size == 0))
            .select(F.col(column).alias("split_point"), (F.col("rank") / bucket_size).cast("int").alias("bucket")))


def split_points_from_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split points balanced over range starts and event addresses, written as a table and read back."""
    i = Inputs(spark, data_dir)
    seen = L.address_texts(i.events, "source_ip").where(F.col("__norm").isNotNull()).select("__norm")
    points = balanced_split_points(seen.union(usable_ranges(i.ranges, distinct=False).select("ip_range_start")))
    return sinks.write_table(points, new_table_path(spark, "split_points"))


def company_range_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which range each company held from when to when, written as a table and read back."""
    i = Inputs(spark, data_dir)
    return sinks.write_table(range_history(i.ranges, i.changes), new_table_path(spark, "company_range_history"))


def segment_map_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored map batch by batch, and publish what each batch deletes and inserts."""
    i = Inputs(spark, data_dir)
    last = int(i.changes.agg(F.max("batch_no")).first()[0] or 0)
    spans = usable_ranges(C.range_spans(i.ranges, i.changes, last), keep=V.SPAN)
    store = new_table_path(spark, "segment_map_versions")
    V.write_versions(spans, i.splits, last, store)
    return sinks.write_table(V.patches(spark, store, i.splits), new_table_path(spark, "segment_map_patches"))


def covered_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal covered address blocks (overlapping or touching ranges merged)."""
    i = Inputs(spark, data_dir)
    rng = i.usable()
    # Owner-free segment map: every range claims with the same rank.
    flat = rng.select(F.lit(0).cast("bigint").alias("company_id"), F.lit(0).cast("bigint").alias("company_priority"),
                      "ip_range_start", "ip_range_end")
    blocks = S.build_segments(flat, i.splits).select(
        F.col("seg_start").alias("block_start"), F.col("seg_end").alias("block_end"))
    pieces = S.cut_segments(blocks, i.splits, start="block_start", end="block_end", keep=["block_start"])
    pieces = pieces.withColumn("company_id", F.lit(0).cast("bigint")).withColumn(
        "company_priority", F.lit(0).cast("bigint"))
    # Each range lies inside exactly one block: look up its start.
    inside = S.lookup(rng, "ip_range_start", pieces, i.splits, company_id="__hit",
                      carry={"block_start": "block_start"})
    counts = inside.groupBy("block_start").agg(
        F.count(F.lit(1)).alias("ranges"), F.countDistinct("company_id").alias("companies"))
    return blocks.join(counts, "block_start").select("block_start", "block_end", "ranges", "companies")


def range_containment_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each usable range, how many other ranges contain it and how many it contains."""
    from addrlabel.operators.rangejoin import range_join as rj

    i = Inputs(spark, data_dir)
    rng = i.usable()
    key = ["company_id", "company_priority", "ip_range_start", "ip_range_end"]
    inner = rng.select(*[F.col(c).alias(f"i_{c}") for c in key])
    # Every container of a range contains its start address, so the bucketed
    # range join on the start finds all candidates without comparing all pairs.
    pairs = rj(inner, rng, i.splits, addr="i_ip_range_start")
    same = F.lit(True)
    for c in key:
        same = same & F.col(f"i_{c}").eqNullSafe(F.col(c))
    contain = pairs.where(~same & (F.col("i_ip_range_end") <= F.col("ip_range_end")))
    contained_in = contain.groupBy(*[f"i_{c}" for c in key]).agg(F.count(F.lit(1)).alias("contained_in"))
    contained_in = contained_in.select(*[F.col(f"i_{c}").alias(f"a_{c}") for c in key], "contained_in")
    contains = contain.groupBy(*key).agg(F.count(F.lit(1)).alias("contains"))
    contains = contains.select(*[F.col(c).alias(f"b_{c}") for c in key], "contains")
    out = rng.join(contained_in, [F.col(c).eqNullSafe(F.col(f"a_{c}")) for c in key], "left")
    out = out.join(contains, [F.col(c).eqNullSafe(F.col(f"b_{c}")) for c in key], "left")
    return out.select(*key,
                      F.coalesce("contained_in", F.lit(0)).cast("bigint").alias("contained_in"),
                      F.coalesce("contains", F.lit(0)).cast("bigint").alias("contains"))


def overlapping_range_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of distinct usable ranges sharing at least one address."""
    i = Inputs(spark, data_dir)
    rng = i.usable()
    a = rng.select(*[F.col(c).alias(f"a_{c}") for c in ("company_id", "company_priority")],
                   F.col("ip_range_start").alias("a_start"), F.col("ip_range_end").alias("a_end"))
    b = rng.select(*[F.col(c).alias(f"b_{c}") for c in ("company_id", "company_priority")],
                   F.col("ip_range_start").alias("b_start"), F.col("ip_range_end").alias("b_end"))
    # Two intervals intersect iff they share a bucket piece that intersects;
    # each pair is reported from the bucket where the later start lies.
    ap = _split_ranges(a, i.splits, start="a_start", end="a_end", piece_start="__aps", piece_end="__ape")
    bp = _split_ranges(b, i.splits, start="b_start", end="b_end", piece_start="__bps", piece_end="__bpe")
    bp = bp.withColumnRenamed("bucket", "__bb")
    # The range with the later start has its first piece in that bucket.
    in_first = F.when(F.col("a_start") >= F.col("b_start"), F.col("__aps") == F.col("a_start")) \
        .otherwise(F.col("__bps") == F.col("b_start"))
    cond = ((F.col("bucket") == F.col("__bb")) & (F.col("a_start") <= F.col("b_end"))
            & (F.col("b_start") <= F.col("a_end")) & in_first)
    a_key = F.struct("a_company_id", "a_start", "a_end", F.col("a_company_priority").isNull(), "a_company_priority")
    b_key = F.struct("b_company_id", "b_start", "b_end", F.col("b_company_priority").isNull(), "b_company_priority")
    pairs = ap.join(bp, cond).where(a_key < b_key)
    return pairs.select(
        "a_company_id", "a_company_priority", "a_start", "a_end",
        "b_company_id", "b_company_priority", "b_start", "b_end",
        F.greatest("a_start", "b_start").alias("overlap_start"),
        F.least("a_end", "b_end").alias("overlap_end"))


def invalid_range_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range changes that cannot be applied cleanly, with the reason."""
    i = Inputs(spark, data_dir)
    return C.invalid_changes(i.ranges, i.changes)
