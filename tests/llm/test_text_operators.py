"""Operators on texts, against brute force, public libraries and exact round trips.

All texts, addresses and numbers below are made up for the tests.
"""

import collections
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from addrlabel.llm import (byte_bpe, line_quality, mixing, ngram_join, personal_data, sequence_tagger, textio,
                           toxicity)

WORDS = [f"w{k}" for k in range(400)]


def _docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(None, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


ODD_TEXTS = ["", " ", "  a  b\n\n c ", "x ", "don't I'LL 12³½", "a" * 3000, "<|endoftext|> x", "日本語 テ",
             "\U0001f600\U0001f600 é", "\x1ca b\x1d", "　a  b", "one two  three\r\n\r\nfour"]


def test_ids_equal_those_of_the_public_library(ranks):
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ours, decoder = byte_bpe.Encoder(ranks), byte_bpe.Decoder(ranks)
    for text in ODD_TEXTS:
        ids = np.frombuffer(ours.encode(text), np.int32)
        assert ids.tolist() == other.encode_ordinary(text)
        assert decoder.decode(ids) == text.encode()


def test_every_token_is_found_by_the_perfect_hash(ranks):
    table = byte_bpe.PerfectHash(ranks)
    assert all(table.get(token) == rank for token, rank in ranks.items())
    assert table.get(b"no such token here") is None


def test_tokenized_documents(spark, ranks):
    rows = {r["doc_id"]: r for r in byte_bpe.tokenize_documents(
        spark, _docs(spark, [(1, None, "a"), (2, "hello there", "a")]), ranks).collect()}
    assert rows[1]["n_tokens"] == 0 and rows[1]["ids_sha256"] == hashlib.sha256(b"").hexdigest()
    assert rows[2]["decoded_sha256"] == hashlib.sha256(b"hello there").hexdigest()


def _edited(words, edits, draw):
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = draw.choice(WORDS) + "x"
    return " ".join(words)


def test_similar_documents_equal_brute_force(spark):
    draw = random.Random(4)
    texts = [None, "", " \n", "one two", "ONE two", "one two three"]
    for size in (6, 12, 40, 90, 300):
        for _ in range(3):
            base = [draw.choice(WORDS) for _ in range(size)]
            texts += [_edited(base, k, draw) for k in (0, 0, 1, 1, 2, 3, size // 30, size // 25, size // 15)]
    passage = " ".join(draw.choice(WORDS) for _ in range(60))
    texts += [" ".join(draw.choice(WORDS) for _ in range(50)) + " " + passage for _ in range(40)]
    # Texts that are little more than the passage have no rare segments to spare.
    texts += [" ".join(draw.choice(WORDS) for _ in range(k)) + " " + passage for k in range(2, 14) for _ in range(5)]
    sets = [set(ngram_join.shingle_set((t or "").encode()).tolist()) for t in texts]
    parent = list(range(len(texts)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            a, b = sorted((root(i), root(j)))
            parent[b] = a
    found = ngram_join.similar_documents(_docs(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {(r[0], r[1], r[2]) for r in found} == {(i, len(sets[i]), root(i)) for i in range(len(texts))}


def test_a_large_group_of_edited_copies_is_found_whole(spark):
    draw = random.Random(9)
    base = [draw.choice(WORDS) for _ in range(150)]
    docs = [(i, _edited(base, 2, draw), "a") for i in range(120)] + [(500, " ".join(base), "a")]
    assert {r["component_id"] for r in ngram_join.similar_documents(_docs(spark, docs)).collect()} == {0}


def test_blocks_of_similar_texts_take_little_room():
    draw = random.Random(2)
    base = [draw.choice(WORDS) for _ in range(150)]
    rows = [{"doc_id": k, "component": k, "text": _edited(base, 2, draw)} for k in range(200)]
    block = ngram_join.packed_block(pa.Table.from_pylist(rows))
    assert ngram_join.from_block(block) == rows
    assert 5 * len(block) < sum(len(r["text"]) for r in rows)


def test_different_texts_under_one_id_both_stay(spark):
    docs = [(1, "the first text", "a"), (1, "quite another one", "a"), (1, "the first text", "a"), (0, "the first text", "a"),
            (None, "the first text", "a"), (2, None, "a")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, _docs(spark, docs), "").collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {docs[k][:2] for k in (1, 3, 4, 5)} and len(kept) == 4


def test_empty_tables_give_empty_results(spark):
    none = _docs(spark, [])
    assert ngram_join.similar_documents(none).count() == 0
    assert mixing.mix_documents(none).count() == 0
    assert line_quality.judge_documents(none).count() == 0
    assert personal_data.learn_from_documents(none) is None


def test_segments_of_a_single_text_are_left_out(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CHUNK_SEGMENTS", 500)
    monkeypatch.setattr(ngram_join, "VALUE_BLOCK", 300)
    draw = np.random.default_rng(5)
    # Every row has the value 1 << 40; others occur once, twice or a few times.
    rows = [(k << 33, 40, sorted({1 << 40, *(int(v) << 44 for v in draw.integers(-9000, 9000, 40))})) for k in range(400)]
    rows.append((7, 0, []))
    sets = spark.createDataFrame(rows, "row long, n_shingles long, segments array<long>").repartition(3)
    times = collections.Counter(v for _, _, values in rows for v in values)
    wanted = sorted((row, v >> 16 & (1 << 48) - 1) for row, _, values in rows for v in values if times[v] > 1)
    assert sorted(map(tuple, ngram_join.shared_segments(sets).collect())) == wanted


def _plain_spans(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text)
            if personal_data.valid_card(re.sub("[^0-9]", "", m[0]))]
    return out + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text)
                  if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_rules_equal_plain_patterns():
    draw = random.Random(2)
    for _ in range(20_000):
        text = "".join(draw.choice("a1.@-+ ()25é_%") for _ in range(draw.randrange(26)))
        assert personal_data.rule_spans(text) == _plain_spans(text)


def test_personal_data_of_a_table(spark, tmp_path):
    texts = {1: "ann@mail.example.com and +1 (319) 555-5132", 2: None, 3: "", 4: "host 10.1.2.3, card 4111 1111 1111 1111"}
    _docs(spark, [(k, t, "a") for k, t in texts.items()]).write.parquet(str(tmp_path / "documents.parquet"))
    for row in personal_data.document_personal_data(spark, str(tmp_path)).collect():
        spans = _plain_spans(texts[row["doc_id"]] or "")
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert row["base_sha256"] == hashlib.sha256(written.encode()).hexdigest() and row["spans"] == written
        assert [row[f"n_{k}"] for k in personal_data.KINDS] == [sum(s[0] == k for s in spans) for k in personal_data.KINDS]


def test_tagger_gradients_are_right():
    draw = np.random.default_rng(0)
    tagger = sequence_tagger.Tagger(5, 4, precision=np.float64)
    x, y = draw.integers(0, sequence_tagger.CLASSES, (7, 3)), draw.integers(0, 5, (7, 3))
    _, grad = tagger.gradients(x, y)
    for name, at in (("input", (0, x[2, 1], 3)), ("recurrent", (1, 2, 5)), ("output", (1, 0, 2)), ("moves", (1, 3))):
        losses = []
        for step in (1e-5, -2e-5):
            tagger.p[name][at] += step
            losses.append(tagger.gradients(x, y)[0])
        tagger.p[name][at] += 1e-5
        assert abs((losses[0] - losses[1]) / 2e-5 - grad[name][at]) < 1e-6


def test_mix_repeats_rows_not_ids(spark):
    rows = [(1, "a b c d e f g h", "x"), (1, "long " * 90, "x"), (2, "word " * 50, "x"), (3, "other " * 30, "y"), (3, None, "y")]
    docs = _docs(spark, rows)
    taken = {}
    for r in mixing.mix_documents(docs).collect():
        taken[r["doc_id"], r["size"]] = -(-r["taken"] // r["size"]) if r["taken"] else 0
    copies = collections.Counter((r["doc_id"], len((r["text"] or "").split())) for r in mixing.apply_mix(docs).collect())
    assert dict(copies) == {k: n for k, n in taken.items() if n}


@pytest.fixture(scope="module")
def tagger():
    draw = random.Random(1)

    def filler():
        return " ".join(draw.choice(("the", "call", "reply", "to", "me", "on", "monday")) for _ in range(12))

    texts = [f"{filler()} {value} {filler()}" for k in range(150) for value in (
        f"ann{k}.lee@mail{k % 9}.example.com", f"+1 ({200 + k}) 555-{1000 + 7 * k}", f"10.{k}.3.{k + 9}", f"version 2.{k}")]
    return personal_data.learn(texts)


def test_tagger_adds_spellings_that_the_rules_miss(tagger):
    spans = personal_data.find_all(["the call (319) 555-5132 on monday", "reply to me", ""], tagger)
    assert [s[:3] for s in spans[0]] == [("phone", 9, 23)] and spans[1:] == [[], []]
    assert personal_data.masked("to a@b.cd now", [("email", 3, 9, True)]) == "to <email> now"


@pytest.mark.parametrize("text", ["look at this dot pattern", "aim at the dot and", "steps 1. 2. 3. 4 on monday",
                                  "we had 100 200 300 people"])
def test_ordinary_phrases_are_no_personal_data(tagger, text):
    assert personal_data.find_all([f"reply to me on monday {text} call me"], tagger) == [[]]


def test_disguised_addresses_are_found_whole_at_every_position(tagger):
    long = "alexandra.montgomery (at) research (dot) university (dot) example"
    longer = "ann.lee (at) " + " (dot) ".join(["department"] * 12) + " (dot) example"
    for value in (long, longer, "ann (AT) mail (DOT) example", "ann at mail dot example", "ann {at} mail {dot} example"):
        for shift in range(64):
            text = ("reply to me on monday " * 4)[:shift].rstrip() + " " + value + " on monday"
            start = text.index(value)
            found = personal_data.find_all([text], tagger)[0]
            assert found == [("email", start, start + len(value), False)], (text, found)
    assert personal_data.find_all(["we met at noon. the call is at home on monday"], tagger) == [[]]


def test_disguised_insults_are_restored_and_scored(spark):
    draw = random.Random(3)
    rows = []
    for k in range(600):
        words = [draw.choice(WORDS).replace("w", "wo") + draw.choice("abcdefgh") for _ in range(30)]
        if k % 5 == 0:
            words.insert(draw.randrange(30), draw.choice(("moron", "stupid")))
        rows.append((" ".join(words), int(k % 5 == 0)))
    model = toxicity.learn(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["you m0r0n there", "you s t u p i d one", "you stuuuupid one", "you morron", "you stuupid one",
             " ".join("youaream0r0nandnobodyherewantstoreadwhatyouwrite"), "you are kind", None, ""]
    scores = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
              .select(toxicity.score_column(spark, "text", model)).collect()]
    assert min(scores[:6]) > 0.5 and max(scores[6:]) < toxicity.THRESHOLD


def test_letters_are_learned_from_texts_without_labels_too(spark, tmp_path):
    docs = [(i, "you moron" if i % 2 else "you are kind", "a") for i in range(40)] + [(99, "zqxj zqxj", "a")]
    _docs(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    assert "zqx" in toxicity.learn_from_tables(spark, str(tmp_path)).triples


def test_mix_reaches_its_targets(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(["word"] * draw.randrange(0, 60)), draw.choice(("a", "a", "a", "a", "b", None))) for i in range(900)]
    got = mixing.mix_documents(_docs(spark, rows)).collect()
    again = mixing.mix_documents(_docs(spark, rows).repartition(3)).collect()
    assert {(r["doc_id"], r["taken"]) for r in got} == {(r["doc_id"], r["taken"]) for r in again}
    by = collections.defaultdict(list)
    for r in got:
        assert r["size"] == len((rows[r["doc_id"]][1] or "").split()) and r["taken"] <= 3 * r["size"]
        by[rows[r["doc_id"]][2]].append(r)
    total, weights = sum(r["size"] for r in got), {"a": 1, "b": 2, None: 3}
    sizes, open_, left = {s: sum(r["size"] for r in v) for s, v in by.items()}, set(by), float(total)
    expected = {}
    while open_:
        price = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * price > 3 * sizes[s]}
        expected |= {s: 3 * sizes[s] if full else weights[s] * price for s in full or open_}
        left -= sum(3 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    for source, rows_ in by.items():
        assert abs(rows_[0]["target"] - expected[source]) < 1e-6 * total
        assert abs(sum(r["taken"] for r in rows_) - expected[source]) <= 1


def test_frequent_lines_deplete_documents(spark):
    own = ["\n".join(f"line {'abcdefghij'[i % 10]}{chr(97 + i // 10)} {k} " + " ".join(f"{w}{i}x{k}" for w in "pqrst" * 3)
                     for k in "xyz") for i in range(12)]
    menu = "home shop cart " + " ".join(f"item{chr(97 + k)}" for k in range(50))
    docs = [(i, t, "a") for i, t in enumerate(own)] + [(100 + i, f"{menu}\nunique {chr(97 + i)}", "a") for i in range(12)]
    docs += [(200, own[0], "a"), (201, None, None)]
    got = {r["doc_id"]: r for r in line_quality.judge_documents(_docs(spark, docs), max_documents=5).collect()}
    assert not any(got[100 + i]["kept"] for i in range(12)) and not got[201]["kept"] and got[201]["n_words"] == 0
    assert all(got[i]["kept"] == (not got[i]["base_failed"]) for i in range(12))


def test_lines_are_judged_by_their_share_of_a_host(spark):
    def name(i):
        return "".join("abcdefghij"[int(c)] for c in str(i))

    docs = [(i, f"own {name(i)}" + "\nhome shop cart" * (i % 4 == 0), "small") for i in range(40)]
    docs += [(i, f"own {name(i)}" + "\nsee you soon" * (i % 25 == 0), "large") for i in range(1000, 4000)]
    got = line_quality.judge_documents(_docs(spark, docs)).where("removed_lines > 0").collect()
    assert {r["doc_id"] for r in got} == set(range(0, 40, 4))


def test_repeated_words_equal_plain_count():
    draw = random.Random(8)
    for _ in range(300):
        words = [draw.choice((b"a", b"b", b"c")) for _ in range(draw.randrange(25))]
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        assert line_quality.repeated_words(words) == len(covered)


def _python_steps(df):
    return len(re.findall("(?:ArrowEvalPython|MapInArrow) ", df._jdf.queryExecution().optimizedPlan().toString()))


def test_packed_segments_are_sent_by_one_python_step(spark):
    texts = ["one two three four five six", "one two three four five six seven", "nothing in common with the others"]
    sketches = next(ngram_join._sketches(iter([pa.array(texts)])))
    rows = [(k, s["n_shingles"], s["segments"]) for k, s in enumerate(sketches.to_pylist())]
    packed = spark.createDataFrame(rows, "row long, n_shingles long, segments binary")
    shared = ngram_join.shared_segments(packed)
    assert _python_steps(shared) == 1
    assert sorted(row for row, _ in shared.collect()) == [0, 0, 1, 1]


@pytest.mark.parametrize("few, steps", [(5_000, 1), (0, 3)])
def test_texts_of_few_pairs_are_compared_in_one_python_step(spark, monkeypatch, few, steps):
    monkeypatch.setattr(ngram_join, "FEW_PAIRS", few)
    docs = _docs(spark, [(1, "the same words", "a"), (2, "The same  words", "a"), (3, "other words", "a"), (4, None, "a")])
    pairs = spark.createDataFrame([(2, 1), (3, 1), (4, 1)], "a long, b long")
    found = ngram_join.verified(pairs, docs.select("doc_id", "text"))
    assert _python_steps(found) == steps
    assert [tuple(r) for r in found.collect()] == [(2, 1)]


@pytest.mark.parametrize("share", [0, 1, 400])
def test_texts_are_filtered_by_id_without_losing_any(spark, share):
    docs = spark.range(-10_000, 10_000).selectExpr("id as doc_id", "'x' as text", "id as extra")
    ids = spark.range(-10_000, 10_000).where(f"id % 400 < {share} - 1 and id > 0" if share < 400 else "true").toDF("a")
    passed = ngram_join.texts_among(docs, ids)
    assert passed.columns == docs.columns
    assert ids.join(passed, F.col("a") == F.col("doc_id"), "left_anti").isEmpty()
    assert passed.count() <= ids.count() + 1_000


def test_segments_take_little_room_on_their_way():
    draw = np.random.default_rng(6)
    shingles = [np.unique(draw.integers(0, 1 << 63, 200, np.uint64)) for _ in range(3000)]
    sketches = [ngram_join.sketch(s)[0] & np.int64(-1 << 24) for s in shingles]
    segments = np.concatenate(sketches).view(np.uint64)
    rows = np.repeat(np.arange(len(sketches), dtype=np.uint64), [len(s) for s in sketches])
    sent = list(ngram_join.packed_segments(segments, rows, 4))
    assert sum(len(s) + len(r) for _, _, s, r in sent) < 6 * len(segments)
    back = [(int(v), int(r)) for _, _, s, rs in sent for v, r in zip(np.cumsum(ngram_join.from_planes(s), dtype=np.uint64),
                                                                     ngram_join.from_planes(rs))]
    assert sorted(back) == sorted(zip((segments >> np.uint64(16)).tolist(), rows.tolist()))


def test_stored_segments_take_little_room_and_come_back():
    draw = np.random.default_rng(8)
    texts = [" ".join(map(str, draw.integers(0, 10**6, n))) for n in [0, 1, 3, *[400] * 200]]
    sketches = next(ngram_join._sketches(iter([pa.array([*texts, None])])))
    segments = sketches.field("segments")
    wanted = [sorted(int(v) for v in (ngram_join.sketch(ngram_join.shingle_set(t.encode()))[0] & np.int64(-1 << 24)).view(np.uint64))
              for t in texts] + [[]]
    found = ngram_join._segment_lists(segments)
    assert [[v % (1 << 64) for v in values] for values in found.to_pylist()] == wanted
    assert 2 * segments.nbytes < 11 * sum(map(len, wanted))


def test_texts_are_packed_before_they_are_shuffled(spark):
    texts = ["", None, "Zoë\x00 \U0001f600", "the quick brown fox jumps over the lazy dog " * 50]
    packed = textio.packed_texts(_docs(spark, [(k, t, None) for k, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [textio.unpacked_text(bytes(row.text)).decode() for row in packed] == [t or "" for t in texts]
    assert len(packed[3].text) < 100
