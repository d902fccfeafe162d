"""Jobs over the small data folders, checked against plain-Python statements
of their rules."""

import collections
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from addrlabel.plans import quality, reports, segment_jobs, writes
from addrlabel.plans.context import Inputs

import brute

FOLDERS = ["sf0.001", "odd"]


class Truth:
    """Expected values computed in plain Python from one data folder."""

    def __init__(self, spark, folder):
        i = Inputs(spark, folder)
        self.events = i.events.toPandas()
        self.ranges = i.ranges.toPandas()
        self.changes = i.changes.toPandas()
        self.status = {v: brute.status_norm(v) for v in self.events.source_ip.unique()}
        self.usable = brute.usable(self.ranges[["company_id", "company_priority", "ip_range_start",
                                                "ip_range_end"]].itertuples(index=False))
        addrs = {n for s, n in self.status.values() if s == "ok"}
        self.winner = {a: brute.winner(a, self.usable) for a in addrs}

    def label(self, ip):
        s, n = self.status[ip]
        return (self.winner[n] or (None,))[0] if s == "ok" else None


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, Truth(spark, folder)


def _comparable(df):
    return df.withColumn("props", F.to_json("props"))


def test_segment_map(spark, case):
    folder, t = case
    got = brute.nsorted(tuple(r) for r in segment_jobs.build_segment_map(spark, folder).collect())
    assert got == brute.nsorted(brute.segments(t.usable))


def test_status_summary(spark, case):
    folder, t = case
    got = {r.ip_status: (r.rows, r.events) for r in quality.ip_status_summary(spark, folder).collect()}
    st = t.events.source_ip.map(lambda v: t.status[v][0])
    exp = {k: (int((st == k).sum()), int(t.events.event_id[st == k].nunique())) for k in set(st)}
    assert got == exp


def test_company_event_counts(spark, case):
    folder, t = case
    ev = t.events.drop_duplicates("event_id").copy()
    ev["company_id"] = ev.source_ip.map(t.label)
    ev["norm"] = ev.source_ip.map(lambda v: t.status[v][1])
    ev = ev[ev.company_id.notna()]
    exp = {int(c): (len(g), g.norm.nunique(), g.visitor_id.nunique()) for c, g in ev.groupby("company_id")}
    got = {r.company_id: (r.events, r.addresses, r.visitors)
           for r in reports.company_event_counts(spark, folder).collect()}
    assert got == exp
    top = reports.top_companies(spark, folder).collect()
    ranked = sorted(exp.items(), key=lambda kv: (-kv[1][0], kv[0]))[:100]
    assert [(r.rank, r.company_id, r.events) for r in top] == [(i + 1, c, v[0]) for i, (c, v) in enumerate(ranked)]


def test_unmatched_ip_report(spark, case):
    folder, t = case
    got = {r.source_ip: r.events for r in reports.unmatched_ip_report(spark, folder).collect()}
    ev = t.events.drop_duplicates("event_id")
    norms = ev.source_ip.map(lambda v: t.status[v][1])
    unmatched = norms[norms.notna() & norms.map(lambda n: n is not None and t.winner.get(n) is None)]
    assert got == {k: int(v) for k, v in unmatched.value_counts().items()}


def test_replay_last_version_equals_rebuild(spark, case):
    folder, _ = case
    replay = segment_jobs.replay_change_batches(spark, folder)
    last = replay.agg({"batch_no": "max"}).first()[0]
    final = replay.where(replay.batch_no == last).drop("batch_no")
    rebuilt = segment_jobs.rebuild_segment_map(spark, folder)
    assert final.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(final).count() == 0
    first = replay.where(replay.batch_no == 0).drop("batch_no")
    built = segment_jobs.build_segment_map(spark, folder)
    assert first.exceptAll(built).count() == 0 and built.exceptAll(first).count() == 0


def test_ingest_rerun_does_not_double(spark, case, tmp_path):
    folder, t = case
    out = str(tmp_path / "ingest")
    first = writes.ingest(spark, folder, out).count()
    again = writes.ingest(spark, folder, out).count()
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).count()
    assert first == again
    assert first + quarantined == len(t.events)


def test_labelled_events_upsert_is_idempotent(spark, case):
    folder, _ = case
    merged = writes.labelled_events_upsert(spark, folder)
    assert merged.count() == merged.select("event_id").distinct().count()
    i = Inputs(spark, folder)
    again = writes.merge_labels(merged, merged.select("event_id", "company_id"))
    assert _comparable(again.select(*merged.columns)).exceptAll(_comparable(merged)).count() == 0
    del i


def test_range_pairs_and_containment(spark, case):
    folder, t = case
    rng = t.usable

    def key(r):
        return (r[0], r[2], r[3], r[1] is None, r[1] or 0)

    exp = set()
    for x in rng:
        for y in rng:
            if x != y and key(x) < key(y) and x[2] <= y[3] and y[2] <= x[3]:
                exp.add((*x, *y, max(x[2], y[2]), min(x[3], y[3])))
    got = {tuple(r) for r in segment_jobs.overlapping_range_pairs(spark, folder).collect()}
    assert got == exp
    depth = {tuple(r[:4]): (r.contained_in, r.contains)
             for r in segment_jobs.range_containment_depth(spark, folder).collect()}
    for x in rng:
        inside = sum(1 for y in rng if y != x and y[2] <= x[2] and x[3] <= y[3])
        holds = sum(1 for y in rng if y != x and x[2] <= y[2] and y[3] <= x[3])
        assert depth[x] == (inside, holds)


def test_blocks_gaps_coverage_and_shadowed(spark, case):
    folder, t = case
    rng = t.usable
    # Covered blocks: merge overlapping or touching intervals.
    spans = sorted((brute.to_int(s), brute.to_int(e)) for _, _, s, e in rng)
    blocks = []
    for s, e in spans:
        if blocks and s <= blocks[-1][1] + 1:
            blocks[-1][1] = max(blocks[-1][1], e)
        else:
            blocks.append([s, e])
    exp = {}
    for s, e in blocks:
        inside = [r for r in rng if s <= brute.to_int(r[2]) and brute.to_int(r[3]) <= e]
        exp[brute.from_int(s)] = (brute.from_int(e), len(inside), len({r[0] for r in inside}))
    got = {r.block_start: (r.block_end, r.ranges, r.companies)
           for r in segment_jobs.covered_blocks(spark, folder).collect()}
    assert got == exp

    segs = sorted(brute.segments(rng), key=lambda s: s[0])
    gaps = {brute.from_int(brute.to_int(a[1]) + 1): (brute.from_int(brute.to_int(b[0]) - 1), a[2], b[2])
            for a, b in zip(segs, segs[1:]) if brute.to_int(a[1]) + 1 < brute.to_int(b[0])}
    got = {r.gap_start: (r.gap_end, r.prev_company_id, r.next_company_id)
           for r in segment_jobs.segment_gaps(spark, folder).collect()}
    assert got == gaps

    cov = collections.defaultdict(lambda: [0, 0.0, None, None])
    for s, e, c, _ in segs:
        v = cov[c]
        v[0] += 1
        v[1] += float(brute.to_int(e) - brute.to_int(s) + 1)
        v[2] = s if v[2] is None else min(v[2], s)
        v[3] = e if v[3] is None else max(v[3], e)
    for r in segment_jobs.company_address_coverage(spark, folder).collect():
        n, size, first, last = cov.pop(r.company_id)
        assert (r.segments, r.first_address, r.last_address) == (n, first, last)
        assert abs(r.addresses - size) <= 1e-9 * size
    assert not cov

    owners = {}
    for s, e, c, p in segs:
        owners.setdefault((c, p), []).append((s, e))
    shadowed = {}
    for c, p, s, e in rng:
        if not any(a <= e and s <= b for a, b in owners.get((c, p), [])):
            shadowed[(c, p, s, e)] = brute.winner(s, rng)[0]
    got = {tuple(r[:4]): r.best_company_id for r in segment_jobs.shadowed_ranges(spark, folder).collect()}
    assert got == shadowed


def test_invalid_range_changes(spark, case):
    folder, t = case
    ch = t.changes.drop_duplicates("change_id").sort_values(["batch_no", "changed_at", "change_id"])
    known = set(t.ranges.company_id)
    added = set()
    exp = {}
    for r in ch.itertuples():
        reason = None
        if r.change_type not in ("add", "update", "delete"):
            reason = "unknown_type"
        elif r.change_type in ("update", "delete") and r.company_id not in known and r.company_id not in added:
            reason = "unknown_company"
        elif r.change_type in ("add", "update"):
            (s1, n1), (s2, n2) = brute.status_norm(r.ip_range_start), brute.status_norm(r.ip_range_end)
            if s1 != "ok":
                reason = "start_" + s1
            elif s2 != "ok":
                reason = "end_" + s2
            elif n1 > n2:
                reason = "inverted"
        if r.change_type == "add":
            added.add(r.company_id)
        if reason:
            exp[r.change_id] = reason
    got = {r.change_id: r.reason for r in segment_jobs.invalid_range_changes(spark, folder).collect()}
    assert got == exp
