"""The filter audit against a document-by-document replay.  All texts are made up for the test."""

import itertools
import re

import pytest

from addrlabel.llm import filter_audit

CLEAN = " ".join(f"w{k}" for k in range(60))
TEXTS = [CLEAN, CLEAN, CLEAN + " more", "same " * 70, "LOUD " * 80, "short", None, "", CLEAN + " #tag", CLEAN,
         " ".join(f"W{k}" for k in range(60)), "A & B", CLEAN + "\n" + CLEAN, "  ", "ÄÖ " * 60, "short"]


def _fails(text, smaller):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in smaller}


def _replay(docs, labels):
    """Apply the filters in every order, one document at a time."""
    docs = [(i, t or "", s or "") for i, t, s in docs]
    failed = {n: _fails(t, {u for j, u, _ in docs if i is not None and j is not None and j < i})
              for n, (i, t, _) in enumerate(docs)}
    out = {}
    for part in {s for _, _, s in docs}:
        rows = [n for n, d in enumerate(docs) if d[2] == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in itertools.permutations("ABCDE"):
            left = set(rows)
            for step, f in enumerate(order, 1):
                gone = {n for n in left if failed[n][f]}
                total[f] += len(gone)
                marks = [labels.get(docs[n][0], (0, 0)) for n in gone]
                out[part, "".join(order), step] = [
                    len(left) - len(gone), len(gone), sum(failed[n][f] for n in rows if n not in left),
                    sum(failed[n][f] and sum(failed[n].values()) == 1 for n in rows),
                    sum(q == 1 for q, _ in marks), sum(t == 1 for _, t in marks), f]
                left -= gone
        for (p, _, _), row in out.items():
            if p == part:
                row[-1] = total[row[-1]]
    return out


@pytest.mark.parametrize("hot_share", [1000, 2])
def test_audit_equals_a_replay_of_every_order(spark, monkeypatch, hot_share):
    monkeypatch.setattr(filter_audit, "HOT_SHARE", hot_share)
    docs = [(k, t, ["a", "b", None][k % 3]) for k, t in enumerate(TEXTS * 3)] + [(None, CLEAN, "a"), (None, "short", "a")]
    labels = {k: (k % 2, int(k % 5 == 0)) for k in range(0, 40)}
    rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, bits int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1), (999, 1, 1), (41, None, None)],
                                  "doc_id long, quality int, toxic int")
    got = {(r["part"], r["filter_order"], r["step"]): list(r)[3:] for r in filter_audit.filter_audit(rows, marks).collect()}
    assert got == _replay(docs, labels)


def test_rows_that_share_an_id_are_one_document(spark):
    rows = spark.createDataFrame([(1, CLEAN, "a"), (1, CLEAN, "a"), (1, CLEAN + " #", "b")],
                                 "doc_id long, text string, source string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = filter_audit.filter_audit(rows, marks).where("filter_order = 'DABCE'").orderBy("step").collect()
    assert [(r["part"], r["kept"], r["removed"]) for r in got] == [("b", 0, 1)] + [("b", 0, 0)] * 4


def test_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.filter_audit(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_texts_that_stand_alone_are_dropped_before_texts_are_shuffled(spark, monkeypatch):
    written = {}
    monkeypatch.setattr(filter_audit, "stored", lambda df, name: written.setdefault(name, df))
    docs = spark.createDataFrame([(k, f"text {k}", "a") for k in range(2000)] + [(5000, "text 7", "a")],
                                 "doc_id long, text string, source string")
    assert [r[0] for r in filter_audit.repeated_texts(docs).collect()] == [5000]
    plan = written["repeated_hashes"]._jdf.queryExecution().optimizedPlan().toString()
    assert "bitmap" in plan
