import pytest
from pyspark.sql import functions as F

from addrlabel.functions.buckets import splits_from_list
from addrlabel.operators import labeling as L
from addrlabel.operators.rangejoin import best_by_priority, range_join
from addrlabel.operators.validation import usable_ranges
from addrlabel.sources.tables import RangeCols

import brute

RANGE_DDL = "company_id bigint, company_priority bigint, ip_range_start string, ip_range_end string"
EVENT_DDL = "event_id bigint, source_ip string, props map<string,string>, company_priority bigint"

NO_SPLITS = splits_from_list([])
# Cut points inside the test ranges, so pieces cross bucket edges.
SOME_SPLITS = splits_from_list([brute.from_int(x) for x in (
    0x2, 0x3, 0x6_0004_0000, 0x0001_0000_0000_0000_0000_0000_0000_0003,
    0x0002_0000_0000_0000_0000_0000_0000_0000, 0x0003_0000_0000_0000_0000_0000_0000_0000)])


def _ranges(spark, specs):
    rows = [(i, p, s, e) for i, (s, e, p) in enumerate(specs)]
    return spark.createDataFrame(rows, RANGE_DDL)


def _events(spark, ips):
    return spark.createDataFrame([(i, ip, {"k": "v"}, None) for i, ip in enumerate(ips)], EVENT_DDL) \
        .drop("company_priority")


def _labels(spark, specs, ips, splits, how="inner", method="segments"):
    out = L.label_ips(_events(spark, ips), _ranges(spark, specs), splits, how=how, method=method)
    return sorted((r.source_ip, r.company_id) for r in out.collect())


def _norm(x):
    return brute.status_norm(x)[1]


# The four end-to-end cases: ranges as (start, end, priority), company id = position.
REFERENCE_CASES = [
    ([("1::0", "2::0", 1), ("3::0", "4::0", 2), ("5::0", "6::0", 3)],
     {"1::5": 0, "3::3": 1, "5::5": 2}),
    ([("1::0", "5::0", 1), ("1::0", "5::0", 2)],
     {"1::5": 0, "3::3": 0}),
    ([("1::0", "3::0", 2), ("2::0", "4::0", 1), ("::6:0:0", "::7:0:0", 4), ("::6:4:0", "::6:5:0", 3)],
     {"1::5": 0, "2::2": 1, "3::3": 1, "::6:0:1": 2, "::6:4:5": 3, "::6:7:0": 2}),
    ([("::0", "::2", 2), ("::2", "::3", 3), ("::3", "::4", 1)],
     {"::2": 0, "::3": 2}),
]


@pytest.mark.parametrize("case", range(len(REFERENCE_CASES)))
@pytest.mark.parametrize("method", ["segments", "join"])
@pytest.mark.parametrize("splits", [NO_SPLITS, SOME_SPLITS], ids=["no_splits", "splits"])
def test_reference_cases(spark, case, method, splits):
    specs, expected = REFERENCE_CASES[case]
    got = _labels(spark, specs, list(expected), splits, method=method)
    assert got == sorted((_norm(ip), c) for ip, c in expected.items())


def test_priority_beats_width(spark):
    assert _labels(spark, [("::1", "::9", 1), ("::4", "::6", 2)], ["::5"], SOME_SPLITS) == [(_norm("::5"), 0)]


def test_unmatched_addresses_inner_left_and_every_event(spark):
    specs = [("1::", "2::", 1)]
    assert _labels(spark, specs, ["9::9"], SOME_SPLITS) == []
    assert _labels(spark, specs, ["9::9"], SOME_SPLITS, how="left") == [(_norm("9::9"), None)]
    ev = L.label_events(_events(spark, ["9::9", "bad"]), _ranges(spark, specs), SOME_SPLITS)
    assert sorted((r.source_ip, r.ip_status, r.company_id) for r in ev.collect()) == [
        (_norm("9::9"), "ok", None), ("bad", "malformed", None)]


def test_spellings_collapse_but_every_event_is_labelled(spark):
    specs = [("1::", "2::", 1)]
    assert _labels(spark, specs, ["1::a", "0001::A"], SOME_SPLITS) == [(_norm("1::a"), 0)]
    ev = L.label_events(_events(spark, ["1::a", "0001::A"]), _ranges(spark, specs), SOME_SPLITS)
    assert sorted((r.source_ip, r.company_id) for r in ev.collect()) == [(_norm("1::a"), 0)] * 2


def test_equal_priority_goes_to_lowest_company(spark):
    ranges = spark.createDataFrame([(7, 1, "1::", "2::"), (3, 1, "1::", "2::")], RANGE_DDL)
    for splits in (NO_SPLITS, SOME_SPLITS):
        out = L.label_ips(_events(spark, ["1::5"]), ranges, splits).collect()
        assert [(r.company_id) for r in out] == [3]


def test_range_columns_by_caller_names(spark):
    ranges = spark.createDataFrame([("1::", "2::", 4, 11)], "lo string, hi string, prio bigint, owner bigint")
    cols = RangeCols(company_id="owner", priority="prio", start="lo", end="hi")
    out = L.label_ips(_events(spark, ["1::5"]), ranges, SOME_SPLITS, cols=cols).collect()
    assert [(r.source_ip, r.owner) for r in out] == [(_norm("1::5"), 11)]


def test_null_priority_ranks_last(spark):
    ranges = spark.createDataFrame([(0, None, "1::", "2::"), (1, 5, "1::", "2::")], RANGE_DDL)
    assert [r.company_id for r in L.label_ips(_events(spark, ["1::5"]), ranges, SOME_SPLITS).collect()] == [1]
    alone = spark.createDataFrame([(0, None, "1::", "2::")], RANGE_DDL)
    assert [r.company_id for r in L.label_ips(_events(spark, ["1::5"]), alone, SOME_SPLITS).collect()] == [0]


def test_inverted_and_invalid_ranges_match_nothing(spark):
    specs = [("2::", "1::", 1), ("1.1.1.1", "2::", 1), (None, "2::", 1)]
    assert _labels(spark, specs, ["1::5"], SOME_SPLITS) == []


def test_strict_mode_fails_even_under_count(spark):
    ranges = _ranges(spark, [("1::", "2::", 1)])
    bad_events = _events(spark, ["1::5", "1.1.1.1"])
    with pytest.raises(Exception):
        L.label_ips(bad_events, ranges, SOME_SPLITS, strict=True).count()
    bad_ranges = _ranges(spark, [("1::", "2::", 1), ("::ffff:1.1.1.1", "2::", 1)])
    with pytest.raises(Exception):
        L.label_ips(_events(spark, ["1::5"]), bad_ranges, SOME_SPLITS, strict=True).count()
    inverted = _ranges(spark, [("1::", "2::", None), ("2::", "1::", 1)])
    assert L.label_ips(_events(spark, ["1::5"]), inverted, SOME_SPLITS, strict=True).count() == 1


def test_payload_passes_through_and_label_name_clash_is_refused(spark):
    out = L.label_ips(_events(spark, ["1::5"]), _ranges(spark, [("1::", "2::", 1)]), SOME_SPLITS).collect()
    assert out[0].props == {"k": "v"}
    clash = _events(spark, ["1::5"]).withColumn("company_id", F.lit(1))
    with pytest.raises(ValueError):
        L.label_events(clash, _ranges(spark, [("1::", "2::", 1)]), SOME_SPLITS)


def test_empty_inputs_keep_the_schema(spark):
    empty_events = _events(spark, []).limit(0)
    ranges = _ranges(spark, [("1::", "2::", 1)])
    assert L.label_ips(empty_events, ranges, SOME_SPLITS).count() == 0
    empty_ranges = ranges.limit(0)
    out = L.label_events(_events(spark, ["1::5"]), empty_ranges, SOME_SPLITS)
    assert [r.company_id for r in out.collect()] == [None]
    assert "company_id" in out.columns


def test_event_on_a_split_point_matches_each_covering_range_once(spark):
    point = SOME_SPLITS.points[3]
    addrs = spark.createDataFrame([(point,)], "source_ip string")
    ranges = usable_ranges(_ranges(spark, [("1::", "2::", 1), ("1::3", "1::3", 2), ("::", "5::", 3)]))
    pairs = range_join(addrs, ranges, SOME_SPLITS).collect()
    assert sorted(r.company_id for r in pairs) == [0, 1, 2]
    best = best_by_priority(range_join(addrs, ranges, SOME_SPLITS), ["source_ip"]).collect()
    assert [(r.company_id, r.company_priority) for r in best] == [(0, 1)]


def test_events_of_a_hot_address_spread_over_tasks(spark):
    rows = [(k, "2001:db8::1" if k % 2 else f"2001:db8::{k:x}") for k in range(6000)]
    events = spark.createDataFrame(rows, "event_id long, source_ip string")
    ranges = spark.createDataFrame([(7, 1, "2001:db8::1", "2001:db8::1")],
                                   "company_id long, company_priority long, ip_range_start string, ip_range_end string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        labelled = L.label_events(events, ranges, NO_SPLITS)
        found = labelled.where("company_id = 7").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(r["count"] for r in found) == 3000 and max(r["count"] for r in found) < 1000


@pytest.fixture
def plain_joins(spark):
    """Joins that always shuffle, as they do for large tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_events_of_a_hot_address_spread_within_each_version(spark, plain_joins):
    rows = [(k, "2001:db8::1" if k % 2 else f"2001:db8::{k:x}", k % 3) for k in range(3000)]
    events = spark.createDataFrame(rows, "event_id long, source_ip string, version int")
    labels = L.address_texts(events, "source_ip", also=("version",)).withColumn("owner", F.col("version") + 10)
    labelled = L.with_text_labels(events, "source_ip", labels, F.col("owner"), "company_id", also=("version",))
    assert labelled.where("company_id = version + 10 and ip_status = 'ok'").count() == 3000
    found = labelled.where("event_id % 2 = 1").groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == 1500 and max(r["count"] for r in found) < 400


def test_more_events_are_labelled_by_more_tasks(spark, plain_joins, monkeypatch):
    monkeypatch.setattr(L, "TASK_ROWS", 50, raising=False)
    events = spark.range(2000).selectExpr("id as event_id", "concat('2001:db8::', hex(id)) as source_ip")
    labels = L.address_texts(events, "source_ip").withColumn("owner", F.lit(1))
    labelled = L.with_text_labels(events, "source_ip", labels, F.col("owner"), "company_id")
    assert labelled.where("company_id = 1").count() == 2000
    assert labelled.select(F.spark_partition_id()).distinct().count() > 30


@pytest.mark.parametrize("task_rows", [250_000, 100])
def test_labelled_events_come_together_by_date_in_one_shuffle(spark, plain_joins, monkeypatch, task_rows):
    monkeypatch.setattr(L, "TASK_ROWS", task_rows)
    # A hot address, repeated ones, null and malformed ones; some events have no date.
    address = "case when id % 3 = 0 then '2001:db8::1' when id % 7 = 0 then null when id % 11 = 0 then 'x' " \
              "else concat('2001:DB8::', hex(id % 500)) end"
    events = spark.range(3000).selectExpr("id as event_id", f"{address} as source_ip", "map('k', id) as props",
                                          "if(id % 5 = 0, null, date_add(date'2026-03-01', int(id % 5))) as day")
    ranges = _ranges(spark, [("2001:db8::", "2001:db8::ff", 1)])
    plain = L.label_events(events, ranges, SOME_SPLITS)
    together = L.label_events(events, ranges, SOME_SPLITS, by="day")
    assert together.columns == plain.columns
    assert sorted(together.collect(), key=lambda r: r.event_id) == sorted(plain.collect(), key=lambda r: r.event_id)
    slices = 5 * -(-600 // task_rows)
    assert together.select("day", F.spark_partition_id()).distinct().count() <= slices
