from pyspark.sql import functions as F

from addrlabel.operators.id_filter import one_per_id
from addrlabel.plans.writes import merge_labels


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_one_row_of_each_id_stays(spark):
    rows = [(k % 900, "text") for k in range(1000)] + [(None, "text"), (None, "text")]
    kept = one_per_id(spark.createDataFrame(rows, "event_id long, url string"), "event_id")
    assert sorted(r["event_id"] if r["event_id"] is not None else -1 for r in kept.collect()) == list(range(-1, 900))
    # Most rows pass by the removal of repeats.
    assert "Union" in _plan(kept)


def test_a_merge_moves_only_rows_with_a_new_company(spark):
    target = spark.createDataFrame([(1, 5, 5, "a"), (2, 5, 4, "b"), (3, None, None, "c"), (None, 6, 6, "d"), (4, 7, 7, "e"), (5, 8, 8, "f")],
                                   "event_id long, company_id long, previous_company_id long, url string")
    updates = spark.createDataFrame([(1, 6), (2, 5), (3, 9), (None, 1), (4, None)], "event_id long, company_id long")
    merged = merge_labels(target, updates)
    rows = {(r["event_id"], r["url"], r["company_id"], r["previous_company_id"]) for r in merged.collect()}
    assert rows == {(1, "a", 6, 5), (2, "b", 5, 4), (3, "c", 9, None), (None, "d", 6, 6), (4, "e", None, 7), (5, "f", 8, 8)}
    assert "Union" in _plan(merged) and merged.where(F.col("event_id") == 5).count() == 1
