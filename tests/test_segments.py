import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from addrlabel.functions import address as A
from addrlabel.functions import buckets
from addrlabel.functions.buckets import splits_from_list
from addrlabel.operators import segments as S
from addrlabel.operators.rangejoin import range_join
from addrlabel.plans.segment_jobs import map_diff

import brute

BASE = 0x2001_0db8 << 96
DDL = "company_id bigint, company_priority bigint, ip_range_start string, ip_range_end string"

range_spec = st.tuples(st.integers(0, 8), st.one_of(st.none(), st.integers(1, 4)),
                       st.integers(0, 120), st.integers(0, 40))
ranges_st = st.lists(range_spec, min_size=0, max_size=14)
splits_st = st.lists(st.integers(0, 170), max_size=8, unique=True)


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, 0 if x is None else x) for x in r))


def _rows(specs):
    return [(cid, p, brute.from_int(BASE + s), brute.from_int(BASE + s + w)) for cid, p, s, w in specs]


def _splits(offsets):
    return splits_from_list(brute.from_int(BASE + o) for o in offsets)


def _segments(spark, rows, splits):
    df = spark.createDataFrame(rows, DDL)
    return _sorted(tuple(r) for r in S.build_segments(df, splits).select(*S.SEGMENT_COLUMNS).collect())


@settings(max_examples=12, deadline=None)
@given(ranges_st, splits_st)
def test_segments_equal_a_sweep_whatever_the_split_points(spark, specs, offsets):
    rows = _rows(specs)
    expected = _sorted(brute.segments(_sorted(set(rows))))
    assert _segments(spark, rows, _splits(offsets)) == expected
    assert len(expected) <= max(0, 2 * len(set(rows)) - 1)


@settings(max_examples=8, deadline=None)
@given(ranges_st, ranges_st, splits_st)
def test_merging_new_ranges_into_segments_equals_a_rebuild(spark, old, new, offsets):
    splits = _splits(offsets)
    old_rows, new_rows = _rows(old), _rows(new)
    base = S.build_segments(spark.createDataFrame(old_rows, DDL), splits).select(
        "company_id", "company_priority", F.col("seg_start").alias("ip_range_start"),
        F.col("seg_end").alias("ip_range_end"))
    merged = S.build_segments(base.unionByName(spark.createDataFrame(new_rows, DDL)), splits)
    got = _sorted(tuple(r) for r in merged.select(*S.SEGMENT_COLUMNS).collect())
    assert got == _sorted(brute.segments(_sorted(set(old_rows + new_rows))))


@settings(max_examples=8, deadline=None)
@given(ranges_st, st.lists(st.integers(0, 170), min_size=1, max_size=25), splits_st)
def test_lookup_and_range_join_agree_with_brute_force(spark, specs, addrs, offsets):
    splits = _splits(offsets)
    rows = _sorted(set(_rows(specs)))
    ranges = spark.createDataFrame(rows, DDL)
    texts = sorted({brute.from_int(BASE + a) for a in addrs})
    adf = spark.createDataFrame([(t,) for t in texts], "source_ip string")
    pieces = S.bucketed_segments(ranges, splits)
    got = {r.source_ip: r.company_id for r in S.lookup(adf, "source_ip", pieces, splits).collect()}
    assert got == {t: (brute.winner(t, rows) or (None,))[0] for t in texts}
    pairs = _sorted((r.source_ip, r.company_id, r.company_priority, r.ip_range_start, r.ip_range_end)
                    for r in range_join(adf, ranges, splits).collect())
    assert pairs == _sorted((t, c, p, s, e) for t in texts for c, p, s, e in rows if s <= t <= e)


def test_one_range_over_the_whole_space_is_one_segment(spark):
    splits = _splits([3, 50])
    rows = [(1, 1, A.LOWEST, A.HIGHEST)]
    assert _segments(spark, rows, splits) == [(A.LOWEST, A.HIGHEST, 1, 1)]


@settings(max_examples=6, deadline=None)
@given(ranges_st, ranges_st, splits_st)
def test_map_diff_reports_exactly_the_changed_owners(spark, old, new, offsets):
    splits = _splits(offsets)
    old_rows, new_rows = _sorted(set(_rows(old))), _sorted(set(_rows(new)))
    o = S.build_segments(spark.createDataFrame(old_rows, DDL), splits)
    n = S.build_segments(spark.createDataFrame(new_rows, DDL), splits)
    got = _sorted(tuple(r) for r in map_diff(o, n, splits).collect())
    # Brute force: owner pairs on every elementary interval, merged when equal.
    pts = sorted({BASE} | {brute.to_int(s) for _, _, s, _ in old_rows + new_rows}
                 | {brute.to_int(e) + 1 for _, _, _, e in old_rows + new_rows} | {BASE + 400})
    out, cur = [], None
    for a, b in zip(pts, pts[1:]):
        x = brute.from_int(a)
        pair = ((brute.winner(x, old_rows) or (None,))[0], (brute.winner(x, new_rows) or (None,))[0])
        pair = pair if pair[0] != pair[1] else None
        if cur and cur[2] == pair and cur[1] == a - 1:
            cur = (cur[0], b - 1, pair)
            continue
        if cur and cur[2]:
            out.append(cur)
        cur = (a, b - 1, pair)
    if cur and cur[2]:
        out.append(cur)
    assert got == _sorted((brute.from_int(a), brute.from_int(b), p[0], p[1]) for a, b, p in out)


def test_previous_and_next_cross_bucket_edges(spark):
    splits = _splits([10, 20, 30])
    keys = sorted(random.Random(7).sample(range(0, 60), 15))
    df = spark.createDataFrame([(brute.from_int(BASE + k), k) for k in keys], "k string, v bigint")
    rows = sorted(S.previous_and_next(df, "k", ["v"], splits).collect(), key=lambda r: r.v)
    for i, r in enumerate(rows):
        assert r.prev_v == (keys[i - 1] if i else None)
        assert r.next_v == (keys[i + 1] if i + 1 < len(keys) else None)


def test_small_pieces_are_resolved_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(buckets, "TASK_BUCKETS", 2, raising=False)
    rows = [(k, 1, brute.from_int(10 * k), brute.from_int(10 * k + 5)) for k in range(400)]
    ranges = spark.createDataFrame(rows, "company_id long, company_priority long, ip_range_start string, ip_range_end string")
    splits = buckets.splits_from_list([brute.from_int(100 * k) for k in range(1, 40)])
    pieces = S.bucketed_segments(ranges, splits)
    assert pieces.count() == 400
    assert pieces.select(F.spark_partition_id()).distinct().count() > 5
