"""Instants, spans and streams at their edges: late events, other time zones, /64 borders.

The events are made up for the tests.
"""

import datetime as dt
import ipaddress

import pytest
from pyspark.sql import functions as F

from addrlabel.functions.address import span_size
from addrlabel.functions.times import utc_date
from addrlabel.sources.tables import EVENTS_SCHEMA


def _event(event_id, received_at):
    known = {"event_id": event_id, "event_time": received_at, "received_at": received_at, "source_ip": "2001:db8::1"}
    return tuple(known.get(name) for name in EVENTS_SCHEMA.fieldNames())


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_dates_are_utc_in_every_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        day = 86_400_000_000
        micros = [-1, 0, day - 1, day, 20_000 * day + 1]
        rows = spark.createDataFrame([(m,) for m in micros], "m long").select(
            "m", utc_date(F.timestamp_micros("m")).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {r["m"]: r["d"] for r in rows} == {m: dt.date(1970, 1, 1) + dt.timedelta(days=m // day) for m in micros}


def test_span_sizes_across_the_border_of_a_network(spark):
    spans = [("2001:db8::ffff:ffff:ffff:fff0", "2001:db8:0:1::f"), ("::", "::"), ("2001:db8::", "2001:db8:0:1::"),
             ("::", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff")]
    rows = [(ipaddress.ip_address(a).exploded, ipaddress.ip_address(b).exploded,
             float(int(ipaddress.ip_address(b)) - int(ipaddress.ip_address(a)) + 1)) for a, b in spans]
    for row in spark.createDataFrame(rows, "a string, b string, size double").withColumn(
            "found", span_size(F.col("a"), F.col("b"))).collect():
        assert row["found"] == pytest.approx(row["size"], rel=1e-9)
