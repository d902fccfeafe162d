"""Labels that follow changes, and streams that follow new maps.  All rows are made up for the tests."""

import random

import brute
from addrlabel.functions.buckets import splits_from_list
from addrlabel.operators import labeling as L
from addrlabel.sources.tables import CHANGES_SCHEMA
from addrlabel.streaming import label_updates
from test_history import _in_force, _random_case, _tables, at

SPLITS = splits_from_list(["2001:0db8:0000:0000:0000:0000:0000:0010", "2001:0db8:0000:0000:0000:0000:0000:0031"])


def _owner(text, ranges):
    status, norm = brute.status_norm(text)
    found = brute.winner(norm, brute.usable(ranges)) if status == "ok" else None
    return found[0] if found else None


def test_stored_labels_follow_shuffled_and_repeated_changes(spark, tmp_path):
    ranges, changes, events = _random_case(7)
    ranges_table, _ = _tables(spark, ranges, changes)
    table = spark.createDataFrame([(k, text) for k, _, text in events + events[:9]], "event_id long, source_ip string")
    store, landing, checkpoint = (str(tmp_path / name) for name in ("store", "landing", "checkpoint"))
    label_updates.create_label_store(table, ranges_table, SPLITS, store)
    random.Random(1).shuffle(changes)
    for wave in (changes[:30], changes[30:]):
        spark.createDataFrame(wave, CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        label_updates.start_label_changes(spark, landing, store, SPLITS, checkpoint).awaitTermination()
    current = _in_force(ranges, changes, at(1000))
    labels = {r["event_id"]: r["company_id"] for r in label_updates.labelled_events(spark, store).collect()}
    assert labels == {k: _owner(text, current) for k, _, text in events}
    moved = {(r["event_id"], r["old_company_id"], r["new_company_id"]) for r in label_updates.relabelled_events(spark, store).collect()}
    both = [(k, _owner(text, ranges), _owner(text, current)) for k, _, text in events]
    assert moved == {row for row in both if row[1] != row[2]}
    # A micro-batch that runs again changes nothing.
    again = spark.read.parquet(store + "/changes").where("batch = 1").drop("batch").collect()
    label_updates.apply_changes_to_labels(spark.createDataFrame(again, CHANGES_SCHEMA), 1, store, SPLITS)
    assert {r["event_id"]: r["company_id"] for r in label_updates.labelled_events(spark, store).collect()} == labels


def test_a_new_store_lists_addresses_in_one_scan_of_the_events(spark, tmp_path, monkeypatch):
    rows = [(1, "2001:db8::1"), (1, "2001:db8::1"), (2, "2001:DB8::1"), (3, "2001:db8::40"), (4, None), (5, "junk")]
    events, store, plans = spark.createDataFrame(rows, "event_id long, source_ip string"), str(tmp_path / "store"), []
    ranges = spark.createDataFrame([(7, 1, "2001:db8::", "2001:db8::f")],
                                   "company_id long, company_priority long, ip_range_start string, ip_range_end string")
    listed = L.address_texts

    def seen(*args, **options):
        out = listed(*args, **options)
        plans.append(out._jdf.queryExecution().optimizedPlan().toString())
        return out

    monkeypatch.setattr(L, "address_texts", seen)
    label_updates.create_label_store(events, ranges, SPLITS, store)
    assert len(plans) == 1 and "Union" not in plans[0]
    first = "2001:0db8:0000:0000:0000:0000:0000:00"
    labels = spark.read.schema(label_updates.LABELS).parquet(store + "/labels")
    assert sorted(tuple(r) for r in labels.select("source_ip", "company_id").collect()) == [(first + "01", 7), (first + "40", None)]
    stored = spark.read.parquet(store + "/events").select("event_id", "company_id").collect()
    assert sorted(tuple(r) for r in stored) == [(1, 7), (2, 7), (3, None), (4, None), (5, None)]
