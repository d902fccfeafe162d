"""Who owned an address when: against a replay of the changes for each event.  All rows are made up for the tests."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

import brute
from addrlabel.functions.buckets import splits_from_list
from addrlabel.operators import history as H
from addrlabel.operators import labeling as L
from addrlabel.operators.sweep import resolve
from addrlabel.sources.tables import CHANGES_SCHEMA

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(hour):
    return DAY + dt.timedelta(hours=hour)


def _change(k, batch, hour, kind, company, priority=None, first=None, last=None):
    return (k, batch, at(hour), kind, company, priority, first, last)


def _random_case(seed, companies=12, changes=60, events=150):
    draw = random.Random(seed)

    def bounds():
        a, b = sorted(draw.randrange(64) for _ in range(2))
        return f"2001:db8::{a:x}", draw.choice([f"2001:db8::{b:x}", f"2001:DB8:0::{b:X}"])

    ranges = [(c, draw.choice([1, 2, None]), *bounds()) for c in range(companies)] + [(3, 1, *bounds())]
    moves = []
    for k in range(changes):
        kind = draw.choice(["add", "update", "delete"])
        moves.append(_change(k, draw.randrange(1, 5), draw.randrange(40), kind, draw.randrange(companies + 4),
                             *((None, None, None) if kind == "delete" else (draw.choice([1, 2, 3, None]), *bounds()))))
    seen = [(k, at(draw.randrange(-2, 44)), draw.choice([f"2001:db8::{draw.randrange(70):x}", "junk", None, "1.2.3.4"]))
            for k in range(events)]
    return ranges, moves + moves[:10], seen


def _in_force(ranges, changes, moment):
    """The ranges after the changes made until ``moment``, by the rule of ``apply_changes``."""
    last = {}
    for c in changes:
        if c[2] <= moment and (c[4] not in last or (c[1], c[2], c[0]) > (last[c[4]][1], last[c[4]][2], last[c[4]][0])):
            last[c[4]] = c
    return [r for r in ranges if r[0] not in last] + [c[4:] for c in last.values() if c[3] != "delete"]


def _tables(spark, ranges, changes):
    return (spark.createDataFrame(ranges, "company_id long, company_priority long, ip_range_start string, ip_range_end string"),
            spark.createDataFrame(changes, CHANGES_SCHEMA))


@pytest.mark.parametrize("seed", [1, 2])
def test_events_are_labelled_as_of_their_time(spark, seed):
    ranges, changes, events = _random_case(seed)
    table = spark.createDataFrame(events + events[:5], "event_id long, event_time timestamp, source_ip string")
    splits = splits_from_list(["2001:0db8:0000:0000:0000:0000:0000:0010", "2001:0db8:0000:0000:0000:0000:0000:0031"])
    got = L.label_events_as_of(table, *_tables(spark, ranges, changes), splits).collect()
    assert len(got) == len(events) + 5
    times = {k: t for k, t, _ in events}
    for row in got:
        usable = brute.usable(_in_force(ranges, changes, times[row["event_id"]]))
        owner = brute.winner(row["source_ip"], usable) if row["ip_status"] == "ok" else None
        assert row["company_id"] == (owner[0] if owner else None), row


@pytest.mark.parametrize("seed", [3, 4])
def test_history_holds_the_ranges_of_every_instant(spark, seed):
    ranges, changes, _ = _random_case(seed)
    history = [tuple(r) for r in H.range_history(*_tables(spark, ranges, changes)).select(
        "company_id", "company_priority", "ip_range_start", "ip_range_end",
        F.unix_micros("valid_from"), F.unix_micros("valid_to")).collect()]
    for hour in [-1, *range(41)]:
        moment = at(hour).timestamp() * 1_000_000
        held = [h[:4] for h in history if (h[4] is None or h[4] <= moment) and (h[5] is None or moment < h[5])]
        expected = {(c, p, brute.status_norm(s)[1], brute.status_norm(e)[1]) for c, p, s, e in _in_force(ranges, changes, at(hour))}
        assert len(held) == len(set(held)) and set(held) == expected
    # No period ends where the next one of the same range begins.
    assert not {(*h[:4], h[5]) for h in history if h[5]} & {(*h[:4], h[4]) for h in history}


def test_a_late_change_of_a_lower_batch_never_decides(spark):
    one = ("::1", "::1")
    ranges, changes = _tables(spark, [(1, 1, *one)], [
        _change(1, 2, 1, "update", 1, 5, *one), _change(2, 1, 2, "update", 1, 6, *one), _change(3, 3, 3, "delete", 1)])
    got = H.range_periods(ranges, changes).select("company_priority", F.unix_micros("valid_from"), F.unix_micros("valid_to"))
    hour = [at(h).timestamp() * 1_000_000 for h in range(4)]
    assert {tuple(r) for r in got.collect()} == {(1, None, hour[1]), (5, hour[1], hour[3])}


def test_resolved_stretches_equal_a_scan_of_every_point():
    draw = random.Random(5)
    for _ in range(200):
        claims = sorted((a, a + draw.randrange(12), (draw.randrange(4),)) for a in (draw.randrange(40) for _ in range(draw.randrange(12))))
        best = {x: min(r for a, b, r in claims if a <= x <= b) for x in range(60) if any(a <= x <= b for a, b, _ in claims)}
        got = list(resolve(claims))
        assert {x: r for a, b, r in got for x in range(a, b + 1)} == best
        assert all(x[1] + 1 < y[0] or x[2] != y[2] for x, y in zip(got, got[1:]))
