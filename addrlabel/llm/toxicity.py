"""Toxicity scores that see through disguised spelling.

Insults are often written with digits and signs for letters, with blanks or
stops between letters, or with letters repeated.  Each such word is taken as the
output of a noisy channel: every character may stand for a few letters or for
nothing, and the Viterbi algorithm finds the spelling that a character language
model finds most likely.  The restored words are then scored.

The character model counts the letter triples of all texts, labelled or not.  The
rest is learned from the labelled rows that the caller allows:

* a word or part of a word marks toxic text if it occurs much more often there
  than chance explains.  Occurrences after the same word count once, so copies
  of one document weigh no more than the document itself;
* a logistic regression turns a document's strongest marks into a score.

Null and empty texts have no marks and get the lowest score.  Texts are read
whole.  With no labelled rows, or only one class of them, every text gets the
share of toxic labels (0 without labels).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from addrlabel.llm.textio import read_table
from addrlabel.session import materialize

# Letters that a sign may stand for in disguised spelling.
STANDS_FOR = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "(": "c", "+": "t", "€": "e", "£": "l", "¡": "i", "*": "aeiou",
}
LEARNING_ROWS = 12_000    # about as many labelled rows are used for learning, at most
THRESHOLD = 0.3
CACHED_WORDS = 150_000
LONGEST_CACHED = 40       # longer tokens hardly ever come again
_PARTS = (5, 6)           # lengths of the word parts that can mark toxic text, ends included
_EDGES = "\"'.,;:!?()[]{}<>«»“”‘’¿¡…*#$%&|-_~=/\\"
_REPEATED = re.compile(r"(.)\1\1")
_DOUBLED = re.compile(r"(.)\1")
_TWICE = re.compile(r"(.)\1+")


@dataclass
class ToxicModel:
    """Letter triples, marks and regression weights; the triples grow with the alphabets of the texts, the marks with the sample."""

    triples: dict[str, float] = field(default_factory=dict)
    unseen: float = -8.0
    marks: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, float, float] = (-6.0, 0.0, 0.0)

    def restore(self, token: str) -> str:
        """The likeliest plain spelling of a disguised token.

        A state is the last two letters; a character either emits a letter it can
        stand for, repeats the last letter, or is dropped if it is no letter.  A path
        keeps its last letter and the path before it, so the work is linear in the length.
        """
        paths: dict[str, tuple[float, tuple | None]] = {"^^": (0.0, None)}
        triples, unseen = self.triples, self.unseen
        for char in token:
            letters = char if char.isalpha() else STANDS_FOR.get(char, "")
            cost = 0.0 if char.isalpha() else -0.3
            dropped = -6.0 if char in STANDS_FOR else -1.0
            step: dict[str, tuple[float, tuple | None]] = {}
            for state, (score, path) in paths.items():
                moves = [(score + cost + triples.get(state + c, unseen), state[1] + c, (path, c)) for c in letters]
                if not char.isalpha():
                    moves.append((score + dropped, state, path))
                if state[1] in letters:
                    moves.append((score - 1.5, state, path))
                for total, after, longer in moves:
                    if after not in step or total > step[after][0]:
                        step[after] = (total, longer)
            paths = step if len(step) <= 24 else dict(sorted(step.items(), key=lambda p: -p[1][0])[:24])
        path = max(paths.items(), key=lambda p: p[1][0] + triples.get(p[0] + "$", unseen))[1][1]
        spelled = []
        while path:
            path, letter = path
            spelled.append(letter)
        return "".join(reversed(spelled))

    def word_mark(self, token: str) -> float:
        """The strongest mark of a token, restored first if it looks disguised."""
        word = token.strip(_EDGES)
        marks = [self.plain_mark(word)]
        if any(c.isalpha() for c in token):
            if not word.isalpha() or _REPEATED.search(word) or not marks[0] and _DOUBLED.search(word):
                restored = self.restore(word)
                marks += [self.plain_mark(restored), self.plain_mark(_TWICE.sub(r"\1", restored))]
            if token[0] in STANDS_FOR or token[-1] in STANDS_FOR and not _REPEATED.search(token):
                marks.append(self.plain_mark(self.restore(token)))
        return max(marks)

    def plain_mark(self, word: str) -> float:
        if len(word) < 3:
            return 0.0
        get, padded = self.marks.get, f"^{word}$"
        best = get(padded, 0.0)
        for size in _PARTS:
            for i in range(len(padded) - size + 1):
                mark = get(padded[i:i + size], 0.0)
                if mark > best:
                    best = mark
        return best

    def score(self, strongest: float, marked: float) -> float:
        a, b, c = self.weights
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * strongest + c * marked))))


class _Marks(dict):
    """Token to its mark, computed on a miss; emptied when full."""

    def __init__(self, model: ToxicModel):
        self.model = model

    def __missing__(self, token: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        mark = self.model.word_mark(token)
        if len(token) <= LONGEST_CACHED:
            self[token] = mark
        return mark


def spelled_out(tokens: list[str]) -> list[str]:
    """Words written with blanks between the letters: runs of at least three single characters."""
    single = np.fromiter(map(len, tokens), np.int64, len(tokens)) == 1
    if not single.any():
        return []
    edges = np.flatnonzero(np.diff(np.concatenate(([0], single.view(np.int8), [0]))))
    return ["".join(tokens[a:b]) for a, b in zip(edges[::2], edges[1::2]) if b - a >= 3]


def evidence(text: str, marks: _Marks) -> tuple[float, float]:
    """Strength of the strongest mark, and the logarithm of how many words carry one."""
    tokens = text.lower().split()
    found = [m for m in map(marks.__getitem__, {*tokens, *spelled_out(tokens)}) if m]
    return (max(found), math.log1p(len(found))) if found else (0.0, 0.0)


def _score_udf(spark: SparkSession, model: ToxicModel):
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        marks = _Marks(shared.value)
        for texts in batches:
            rows = [evidence(t.as_py() or "", marks) for t in texts]
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.float64()), pa.array([r[1] for r in rows], pa.float64()),
                 pa.array([shared.value.score(*r) for r in rows], pa.float64())], ["strongest", "marked", "score"])

    return F.arrow_udf(score, "strongest double, marked double, score double")


def _fit_regression(rows: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a small ridge."""
    x = np.column_stack([np.ones(len(rows)), rows])
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (p - labels) + 0.05 * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(3), grad)
    return tuple(map(float, w))


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: Counter[str] = Counter()
        for text in batch.column(0):
            words.update((text.as_py() or "").lower().split())
        triples: Counter[str] = Counter()
        for word, n in words.items():
            if plain := word.strip(_EDGES + "0123456789"):
                padded = f"^^{plain}$"
                for i in range(len(padded) - 2):
                    triples[padded[i:i + 3]] += n
        yield pa.RecordBatch.from_arrays([pa.array(triples.keys(), pa.string()), pa.array(triples.values(), pa.int64())],
                                         ["triple", "n"])


def learn(labelled: DataFrame, texts: DataFrame | None = None) -> ToxicModel:
    """A model from (text, toxic), which should hold a bounded number of rows.

    ``texts`` has the texts for the character model, any number of them; without it,
    those of ``labelled`` are used.
    """
    spark = labelled.sparkSession
    known = labelled.where(F.col("toxic").isNotNull() & F.col("text").isNotNull())
    sample = materialize(known.select("text", F.col("toxic").cast("int").alias("toxic")))
    classes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not classes.get(0) or not classes.get(1):
        share = min(max(classes.get(1, 0) / max(sum(classes.values()), 1), 1e-6), 1 - 1e-6)
        return ToxicModel(weights=(math.log(share / (1 - share)), 0.0, 0.0))
    tokens = F.split(F.lower("text"), r"\s+")
    pairs = (sample.select("toxic", F.inline(F.arrays_zip(tokens.alias("word"), F.concat(F.array(F.lit("")), tokens)
                                                          .alias("previous"))))
             .select("toxic", F.regexp_replace("word", r"^[^\p{L}]+|[^\p{L}]+$", "").alias("word"), "previous")
             .where(F.col("word") != "").distinct())
    words = materialize(pairs.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("total")))
    totals = words.agg(F.sum("toxic"), F.sum("total")).first()
    share = totals[0] / totals[1]
    padded = F.concat(F.lit("^"), F.col("word"), F.lit("$"))

    def parts(size: int) -> Column:
        last = F.length(padded) - size + 1
        return F.when(last >= 1, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))),
                                             lambda i: F.substring(padded, i, F.lit(size)))).otherwise(F.array())

    marks = (words.where(F.length("word") >= 3)
             .select("toxic", "total", F.explode(F.array_distinct(F.concat(F.array(padded), *map(parts, _PARTS))))
                     .alias("part"))
             .groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total")))
    # By chance alone, fewer than one part in all should stand that often in toxic text only.
    least = max(3, math.ceil(math.log(max(totals[1], 2)) / -math.log(min(share, 0.5))))
    odds = math.log((1 - share) / share)
    strength = F.log((F.col("toxic") + 0.5) / (F.col("total") - F.col("toxic") + 0.5)) + odds
    chosen = marks.where((F.col("toxic") >= least) & (strength >= 3.5)).select("part", strength.alias("mark"))
    triples = ((sample if texts is None else texts).select("text").mapInArrow(_count_triples, "triple string, n long")
               .groupBy("triple").agg(F.sum("n").alias("n")))
    counts = {r["triple"]: r["n"] for r in triples.where("n >= 2").collect()}
    pairs_seen: dict[str, int] = {}
    for triple, n in counts.items():
        pairs_seen[triple[:2]] = pairs_seen.get(triple[:2], 0) + n
    model = ToxicModel({t: math.log(n / (pairs_seen[t[:2]] + 5)) for t, n in counts.items()},
                       marks={r["part"]: float(r["mark"]) for r in chosen.collect()})
    seen = sample.select("toxic", _score_udf(spark, model)("text").alias("e")).select("toxic", "e.*").toPandas()
    model.weights = _fit_regression(seen[["strongest", "marked"]].to_numpy(), seen["toxic"].to_numpy(float))
    return model


def score_column(spark: SparkSession, text: str | Column, model: ToxicModel) -> Column:
    """The toxicity score of a text column, from 0 to 1."""
    return _score_udf(spark, model)(text)["score"]


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """Rows kept out of learning: a checksum of the id, modulo 4, is 2."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_tables(spark: SparkSession, data_dir: str, max_rows: int = LEARNING_ROWS) -> ToxicModel:
    """A model from labelled documents that are not held out.

    Where there are more than ``max_rows`` labels, a hash of the id draws about that many.
    """
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~is_held_out()).distinct()
    share = min(1.0, max_rows / max(labels.count(), 1))
    drawn = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return learn(docs.join(drawn, "doc_id"), docs)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", is_held_out().alias("held_out"),
                         score_column(spark, "text", learn_from_tables(spark, data_dir)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
