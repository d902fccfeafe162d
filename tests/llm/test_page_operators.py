"""Operators on embeddings, pages and chats. All rows are made up for the tests."""

import gzip
import hashlib
import io
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from addrlabel.llm import chat_format, embedding_groups, url_filter, warc


def test_vector_groups_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(40, 16))
    x = np.repeat(centres, 8, 0) + draw.normal(scale=0.12, size=(320, 16))
    labels = draw.integers(0, 2, 320)
    rows = [(i, v.tolist(), int(k)) for i, (v, k) in enumerate(zip(x, labels))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, x[0].tolist(), None), (904, [None] * 16, 0)]
    got = {r["vec_id"]: r for r in embedding_groups.similar_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(320, dtype=bool)
    assert sum(got[i]["n_links"] for i in range(320)) >= 0.9 * linked.sum() > 0
    assert all(got[i]["n_links"] <= linked[i].sum() for i in range(320))
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i and got[i]["kept"] for i in range(900, 905))


def test_cells_are_visited_by_distance():
    draw = np.random.default_rng(2)
    a, b = draw.random(5), draw.random(6)
    cells = embedding_groups.nearest_cells(a, b, 30)
    sums = [a[c // 6] + b[c % 6] for c in cells]
    assert sorted(cells) == list(range(30)) and sums == sorted(sums)


@pytest.mark.parametrize("size", [7, 100, 5000, 1 << 20])
def test_each_record_is_read_once_whatever_the_ranges(size):
    draw = np.random.default_rng(3)
    rows = [{"page_id": i, "url": f"http://a.example/{i}\r\nx", "html": draw.bytes(200 * i).hex() + "\x1f\u008b\x08",
             "digest": "d", "payload_bytes": 1, "refers_to": None} for i in range(12)]
    data = b"".join(map(warc.record_bytes, rows))
    found = [warc.parse_record(r) for start in range(0, len(data), size)
             for r in warc.read_range(io.BytesIO(data), start, start + size)] if size > 7 else [
        warc.parse_record(r) for start in range(0, len(data), 997) for r in warc.read_range(io.BytesIO(data), start, start + 997)]
    assert [(r["page_id"], r["payload"].decode()) for r in found] == [(r["page_id"], r["html"]) for r in rows]


def test_archives_give_back_pages_and_revisits(spark, tmp_path):
    long = "x" * 1000
    pages = spark.createDataFrame([(1, "http://a.example", long), (2, None, long), (3, "u", "short"), (4, "u", "short"),
                                   (None, "u", None)], "page_id long, url string, html string")
    archives = warc.write_archives(warc.mark_revisits(pages), str(tmp_path / "archives"))
    got = {r["page_id"]: r for r in warc.read_archives(archives, 500).collect()}
    assert (got[1]["record_type"], got[1]["refers_to"], got[1]["stated_bytes"]) == ("revisit", 2, 1000)
    assert got[1]["stated_digest"] == hashlib.sha1(long.encode()).hexdigest()
    assert [got[k]["record_type"] for k in (2, 3, 4, None)] == ["response"] * 4 and got[None]["payload"] == b""


def test_revisits_refer_to_the_id_of_a_dated_record():
    page = {"url": "http://a.example/", "html": "x", "digest": "d", "payload_bytes": 1}
    heads = [gzip.decompress(warc.record_bytes({**page, "page_id": k, "refers_to": of})).decode() for k, of in ((5, None), (4, 5))]
    fields = [dict(line.split(": ", 1) for line in head.partition("\r\n\r\n")[0].split("\r\n")[1:]) for head in heads]
    assert fields[1]["WARC-Refers-To"] == fields[0]["WARC-Record-ID"] != fields[1]["WARC-Record-ID"]
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", f["WARC-Date"]) for f in fields)


def test_an_archive_is_read_by_several_tasks(spark, tmp_path):
    draw = np.random.default_rng(4)
    pages = spark.createDataFrame([(k, None, draw.bytes(3000).hex()) for k in range(60)], "page_id long, url string, html string")
    archives = warc.write_archives(warc.mark_revisits(pages).coalesce(1), str(tmp_path / "archives"))
    read = warc.read_archives(archives, 10_000).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r["page_id"] for r in read) == list(range(60)) and len({r["task"] for r in read}) > 3


def test_names_are_split_and_judged(spark):
    urls = [(i, f"http://www.garden{'abcdefgh'[i % 8]}.example.net/en/{i}") for i in range(200)]
    urls = [(i, url, "<p>All about gardens.</p><!-- casino -->") for i, url in urls]
    urls += [(300 + i, f"http://casino-win.example.net/en/{i}", "<p>Free casino: win now</p>") for i in range(5)]
    odd = [(900, "http://freecasinowin.example.net/x"), (901, None), (902, "no scheme"), (903, "http://a.example.ORG/es/1"),
           (904, "http://b.org/x?y"), (905, "http://xcom/de/"), (906, "http://c.com/de/#z"), (907, "http://blog.casino-win.example.net")]
    got = {r["page_id"]: r for r in url_filter.judge_urls(
        spark.createDataFrame(urls + [(*row, None) for row in odd], "page_id long, url string, html string")).collect()}
    assert {"free", "casino", "win"} <= set(got[900]["words"])
    verdicts = {k: (got[k]["rule"], got[k]["verdict"]) for k, _ in odd}
    assert verdicts == {900: (None, "block"), 901: (None, "allow"), 902: (None, "allow"), 903: ("example.org/es/", "block"),
                        904: ("org/", "allow"), 905: (None, "allow"), 906: ("com/de/", "block"), 907: (None, "block")}
    assert all(got[i]["verdict"] == "allow" for i in range(200))


def test_ordinary_hosts_with_words_of_unwanted_ones_are_allowed(spark):
    ordinary = ["soundtrack", "racetrack", "bannerman", "sunny-farm", "student-loan-office", "www.garden", "blog.news"]
    unwanted = {"ads-track": "Ads and track", "spam-farm": "spam farm", "luckyspin": "A casino for you"}
    rows = [(i, f"http://{name}.example.net/en/{i}", "<p>Race, sound, lucky and spin</p>") for i, name in enumerate(ordinary * 9)]
    rows += [(100 + i, f"http://{name}.example.net/en/{i}", f"<p>{text}</p>") for i, (name, text) in enumerate([*unwanted.items()] * 4)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"] for r in got if r["verdict"] == "block"} == set(range(100, 112))


def test_rare_words_split_names_in_a_large_vocabulary(spark):
    def name(i):
        return "".join("abcdefghij"[int(c)] for c in f"{i:05}")

    urls = [(i, "http://x.example.net/" + "/".join(name(100 * i + k) for k in range(100))) for i in range(600)]
    urls += [(900, "http://red.example.net"), (901, "http://zebra.example.net"), (902, "http://redzebracasino.example.net")]
    pages = spark.createDataFrame(urls, "page_id long, url string").withColumn("html", F.lit(None).cast("string"))
    got = url_filter.judge_urls(pages).where("page_id = 902").first()
    assert got["words"][:3] == ["red", "zebra", "casino"]


def test_chats_are_read_back_exactly(spark):
    texts = ["\\### Assistant: </turn> ok", "\\", "", None, "<|image:1|> \\\\###", "### User: x </turn>\n"]
    for role in ("assistant", "a: b\\", None):
        for text in texts:
            turn = chat_format.format_turn(role, [{"type": "text", "text": text}])
            assert chat_format.read_turn(turn["formatted"]) == (role or "", text or "")
            assert turn["formatted"].count(chat_format.CLOSE) == 1
    rows = [(1, k, "assistant", t) for k, t in enumerate(texts)] + [(2, 0, "user", "hi")]
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    said = "".join(t or "" for t in texts)
    assert (got[1]["n_turns"], got[1]["loss_chars"]) == (6, len(said)) and got[2]["loss_chars"] == 0
    assert got[1]["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()


def test_attachments_become_placeholders():
    flat = chat_format.flatten([{"type": "text", "text": "see "}, {"type": "image", "uri": "i", "width": 28, "height": 15},
                                {"type": "document", "uri": "d", "pages": 2}, {"type": "audio", "uri": "s", "seconds": 1.0}])
    assert flat.text == "see <|image:1|><|document:2|><|audio:3|>"
    assert [(a["uri"], a["tokens"]) for a in flat.attachments] == [("i", 4), ("d", 1600), ("s", 25)]
    with pytest.raises(ValueError):
        chat_format.flatten([{"type": "video"}])
