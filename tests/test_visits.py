"""Visits and earlier events, against plain loops.  All events are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from addrlabel.operators.visits import visits, with_latest_before

START = dt.datetime(2026, 3, 1, 23, tzinfo=dt.timezone.utc)
HALF_HOUR = dt.timedelta(minutes=30)


def _events(count, seed=1):
    draw = random.Random(seed)
    minutes = [draw.choice([0, 1, 29, 30, 31, 60, 400]) for _ in range(count)]
    at, out = START, []
    for k, step in enumerate(minutes):
        at += dt.timedelta(minutes=step, microseconds=draw.choice([0, 0, 1]))
        out.append((k, at, draw.choice([1, 1, 2]), draw.choice([10, 11]), draw.choice([None, 5, 6, 7])))
    return out


def test_visits_equal_a_loop_and_last_over_gaps_of_exactly_half_an_hour(spark):
    rows = _events(400) + [(1000, START, 9, 9, None), (1001, START + HALF_HOUR, 9, 9, None),
                           (1002, START + 2 * HALF_HOUR + dt.timedelta(microseconds=1), 9, 9, 5)]
    expected = {}
    for key in {r[2:4] for r in rows}:
        run = None
        for _, at, *_, visitor in sorted(r for r in rows if r[2:4] == key):
            if run is None or at - run[1] > HALF_HOUR:
                run = expected[*key, at.timestamp()] = [at, at, 0, set()]
            run[1], run[2] = at, run[2] + 1
            run[3] |= {visitor} - {None}
    table = spark.createDataFrame(rows, "event_id long, event_time timestamp, site_id long, company_id long, visitor_id long")
    got = visits(table.orderBy(F.rand(1)), ["site_id", "company_id"]).select(
        "site_id", "company_id", *[(F.unix_micros(c) / 1_000_000).alias(c) for c in ("visit_start", "visit_end")], "events", "visitors")
    assert {tuple(r) for r in got.collect()} == {
        (*key, run[1].timestamp(), run[2], len(run[3])) for key, run in expected.items()}


def test_latest_event_before_each_event_with_ties(spark):
    rows = _events(300, seed=2)
    rows += [(5000 - k, rows[k][1], *rows[k][2:]) for k in range(0, 300, 4)]        # equal times, other ids
    wanted = {r[0] for r in rows if r[0] % 5 == 0}
    table = spark.createDataFrame(rows, "event_id long, event_time timestamp, site_id long, company_id long, visitor_id long")
    got = with_latest_before(table, ["visitor_id"], F.col("event_id") % 5 == 0, ["site_id"], "found").collect()
    assert len(got) == len(rows)
    by_id = {r[0]: r for r in rows}
    for row in got:
        _, at, _, _, visitor = by_id[row["event_id"]]
        before = max(((r[1], r[0], r[2]) for r in rows if r[0] in wanted and visitor is not None and r[4] == visitor and r[1] <= at),
                     default=None)
        assert (row["found"] and tuple(row["found"])[1:]) == (before and before[1:])
