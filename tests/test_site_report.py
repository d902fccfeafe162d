"""The nightly site report against a plain count over all events.  All events and ranges are made up for the tests."""

import datetime as dt
import random

import pytest

from addrlabel.functions.buckets import splits_from_list
from addrlabel.operators import site_report as R
from addrlabel.operators.history import claims_over_time
from addrlabel.operators.labeling import label_events_as_of
from addrlabel.session import stored
from addrlabel.sources.tables import CHANGES_SCHEMA

START = dt.datetime(2026, 3, 1, 21, tzinfo=dt.timezone.utc)
MOVED = START + dt.timedelta(hours=30)
EVENTS = "event_id long, event_time timestamp, received_at timestamp, source_ip string, visitor_id long, site_id long"
SPLITS = splits_from_list(["2001:0db8:0000:0000:0000:0000:0000:0004"])


def _owner(address, at):
    """Company 1 owns ::1 to ::5 and company 2 ::4 to ::8; company 1 gives its range up after 30 hours."""
    last = int(address.rpartition(":")[2], 16) if address and address.startswith("2001:") else 99
    if 1 <= last <= 5 and at < MOVED:
        return 1
    return 2 if 4 <= last <= 8 else None


def _events():
    draw = random.Random(7)
    rows = []
    for k in range(250):
        at = START + dt.timedelta(minutes=draw.randrange(72 * 60))
        late = dt.timedelta(hours=draw.choice([0, 0, 0, 5, 50]), seconds=1)
        address = draw.choice([*[f"2001:db8::{n:x}" for n in range(10)], "junk", None])
        rows.append((k, at, at + late, address, draw.choice([None, 1, 2, 3]), draw.choice([10, 10, 11])))
    # Deliveries repeated on the same day and on the next one.
    rows += rows[:20] + [(r[0], r[1], r[2] + dt.timedelta(days=1), *r[3:]) for r in rows[20:60]]
    # The first event of a site and company comes in last, and one event has no time.
    rows.append((900, START - dt.timedelta(days=2), START + dt.timedelta(days=8), "2001:db8::1", 9, 11))
    rows.append((901, None, START, "2001:db8::1", 9, 11))
    return rows


def _expected(rows):
    groups = {}
    for event_id, at, _, address, visitor, site in rows:
        company = at and _owner(address, at)
        if company:
            ids, visitors = groups.setdefault((site, company, at.date()), (set(), set()))
            ids.add(event_id)
            visitors |= {visitor} - {None}
    first = {}
    for site, company, day in sorted(groups):
        first.setdefault((site, company), day)
    return {(*key, len(ids), len(visitors), first[key[:2]] == key[2]) for key, (ids, visitors) in groups.items()}


@pytest.fixture(scope="module")
def tables(spark):
    ranges = spark.createDataFrame(
        [(1, 1, "2001:db8::1", "2001:db8::5"), (2, 2, "2001:db8::4", "2001:db8::8")],
        "company_id long, company_priority long, ip_range_start string, ip_range_end string")
    changes = spark.createDataFrame([(1, 1, MOVED, "delete", 1, None, None, None)], CHANGES_SCHEMA)
    return spark.createDataFrame(_events(), EVENTS), stored(claims_over_time(ranges, changes, SPLITS), "claims")


def _report(spark, folder):
    rows = R.read_site_report(spark, folder).collect()
    assert len(rows) == len(set(rows))
    return {tuple(r) for r in rows}


def test_nightly_runs_equal_one_count_over_all_events(spark, tables, tmp_path):
    events, claims = tables
    rows, folder = _events(), str(tmp_path)
    days = R.received_dates(events)
    assert days == sorted({r[2].date() for r in rows})
    for day in days:
        R.update_site_report(events, claims, SPLITS, folder, day)
        if day in days[1:3]:
            assert _report(spark, folder) == _expected([r for r in rows if r[2].date() <= day])
    assert _report(spark, folder) == _expected(rows)
    R.update_site_report(events, claims, SPLITS, folder, days[1])
    assert _report(spark, folder) == _expected(rows)


def test_a_date_without_events_changes_nothing(spark, tables, tmp_path):
    events, claims = tables
    day = R.received_dates(events)[0]
    R.update_site_report(events, claims, SPLITS, str(tmp_path), day)
    before = _report(spark, str(tmp_path))
    R.update_site_report(events, claims, SPLITS, str(tmp_path), dt.date(2020, 1, 1))
    assert _report(spark, str(tmp_path)) == before


def test_a_run_does_not_label_its_events_again_to_see_whether_there_are_any(spark, tables, tmp_path):
    events, claims = tables
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    R.update_site_report(events.mapInArrow(counted, events.schema), claims, SPLITS, str(tmp_path), R.received_dates(events)[1])
    assert read.value <= 3 * events.count()
