import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from addrlabel.functions import address as A
from addrlabel.functions.buckets import splits_from_list

import brute

# Cases from the expansion tests and the statuses the library assigns.
CASES = [
    ("::1", "ok", "0000:0000:0000:0000:0000:0000:0000:0001"),
    ("5::5", "ok", "0005:0000:0000:0000:0000:0000:0000:0005"),
    ("::", "ok", "0000:0000:0000:0000:0000:0000:0000:0000"),
    ("1::", "ok", "0001:0000:0000:0000:0000:0000:0000:0000"),
    ("ABCD::", "ok", "abcd:0000:0000:0000:0000:0000:0000:0000"),
    ("[::1]", "ok", "0000:0000:0000:0000:0000:0000:0000:0001"),
    ("64:ff9b::1.2.3.4", "ok", "0064:ff9b:0000:0000:0000:0000:0102:0304"),
    ("[2001:db8:100:7a49::]", "ok", "2001:0db8:0100:7a49:0000:0000:0000:0000"),
    ("1:2:3:4:5:6:7::", "ok", "0001:0002:0003:0004:0005:0006:0007:0000"),
    ("1.1.1.1", "ipv4", None),
    ("::ffff:1.1.1.1", "ipv4", None),
    ("::ffff:101:101", "ipv4", None),
    ("0:0:0:0:0:FFFF:CB00:7115", "ipv4", None),
    ("::ffff:999.1.1.1", "malformed", None),
    ("example.com", "malformed", None),
    ("1::2::3", "malformed", None),
    ("12345::", "malformed", None),
    (":::", "malformed", None),
    ("fe80::1%1", "malformed", None),
    ("2001:db8::/64", "malformed", None),
    ("::1\n", "malformed", None),
    (" ::1", "malformed", None),
    ("[::1", "malformed", None),
    ("[1.2.3.4]", "malformed", None),
    ("2001:db8::１", "malformed", None),  # a full-width digit
    ("1:2:3:4:5:6:7:8::", "malformed", None),
    ("", "missing", None),
    (None, "missing", None),
]


def _classify(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return {r.s: (r.st, r.nm) for r in A.with_address(df, "s", "st", "nm").collect()}


def test_status_and_normal_form_cases(spark):
    got = _classify(spark, [c[0] for c in CASES])
    for text, status, norm in CASES:
        assert got[text] == (status, norm), text


def _spellings(n: int) -> list[str]:
    a = ipaddress.IPv6Address(n)
    out = [a.compressed, a.exploded, a.compressed.upper(), f"[{a.compressed}]"]
    groups = a.exploded.split(":")
    out.append(":".join(g.lstrip("0") or "0" for g in groups))
    if a.ipv4_mapped is None:
        tail = ipaddress.IPv4Address(n & 0xFFFFFFFF)
        out.append(":".join(groups[:6]) + ":" + str(tail))
    return out


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2 ** 128 - 1), min_size=1, max_size=20))
def test_every_spelling_agrees_with_the_standard_library(spark, numbers):
    texts = sorted({t for n in numbers for t in _spellings(n)})
    got = _classify(spark, texts)
    for t in texts:
        assert got[t] == brute.status_norm(t), t


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2 ** 128 - 1), min_size=2, max_size=30))
def test_text_order_is_address_order_and_normalizing_is_idempotent(spark, numbers):
    texts = [ipaddress.IPv6Address(n).compressed for n in numbers]
    df = A.with_address(spark.createDataFrame([(t,) for t in texts], "s string"), "s", "st", "nm")
    df = A.with_address(df.select(F.col("nm").alias("n1")), "n1", "st2", "n2")
    rows = df.collect()
    assert all(r.n1 == r.n2 for r in rows if r.n1)
    norms = [r.n1 for r in rows if r.n1]
    assert sorted(norms) == [brute.from_int(n) for n in sorted(brute.to_int(x) for x in norms)]


def test_succ_pred_and_span(spark):
    vals = [0, 1, 0xFFFF, 0x10000, 2 ** 64 - 1, 2 ** 64, 2 ** 128 - 2, 2 ** 128 - 1]
    df = spark.createDataFrame([(brute.from_int(v),) for v in vals], "x string")
    rows = df.select("x", A.succ(F.col("x")).alias("s"), A.pred(F.col("x")).alias("p"),
                     A.span_size(F.col("x"), F.lit(A.HIGHEST)).alias("n")).collect()
    for v, r in zip(vals, rows):
        assert r.s == (brute.from_int(v + 1) if v < 2 ** 128 - 1 else None)
        assert r.p == (brute.from_int(v - 1) if v > 0 else None)
        assert abs(r.n - float(2 ** 128 - v)) <= 1e-9 * float(2 ** 128 - v)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=2 ** 128 - 1), min_size=0, max_size=40, unique=True),
       st.lists(st.integers(min_value=0, max_value=2 ** 128 - 1), min_size=1, max_size=40))
def test_bucket_counts_split_points_at_or_below(spark, points, addrs):
    splits = splits_from_list(brute.from_int(p) for p in points)
    values = [brute.from_int(a) for a in addrs] + list(splits.points)
    df = splits.with_bucket(spark.createDataFrame([(v,) for v in values], "x string"), "x", "b")
    for r in df.collect():
        assert r.b == sum(1 for p in splits.points if p <= r.x)
