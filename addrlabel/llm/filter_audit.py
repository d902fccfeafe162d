"""How text filters interact: what each filter removes in every order of application.

A filter that runs late seems to remove little, because earlier ones took its
documents.  For every order of the filters, this audit counts what each step keeps
and removes, what it would have removed alone, and which good documents it costs.

**Repeated texts** are found by an existential self-join: a left-semi join on hash,
exact text and a smaller id marks each document whose text stands under a smaller
id.  Only texts whose hash occurs twice take part.  The other side of the join has one
row per distinct text, its smallest id.  Texts with more than a thousandth of all rows,
at most 1,000 texts, are dealt over many partitions.

**Combinations.**  The ids that fail a filter, and the labelled ids, are united as one bit
each and summed up per document.  Only the counts per combination of bits enter the
orders, so their cost does not depend on the number of documents.

A null text counts as empty, a null source as an empty string.  Documents that share an
id count as one, which fails what any of them fails, under the greatest of their
sources; documents without an id are separate and repeat nothing.  Documents without a
label are neither good nor toxic.  An empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrlabel.llm.textio import read_table, texts_among
from addrlabel.session import stored

LETTERS = "ABCDE"
REPEATED, GOOD, TOXIC, PRESENT = 16, 32, 64, 128
HOT_SHARE = 1000         # a text is hot with more than one in so many rows


def failures(text: Column) -> list[Column]:
    """Whether a text fails each of the filters A to D: short, repetitive, shouting, symbols."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [F.size(words) < 50, 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            100 * capitals > 5 * F.length(text), text.rlike(r"[#$%&*|]")]


def repeated_texts(docs: DataFrame) -> DataFrame:
    """The ``doc_id`` of each document of ``docs`` (doc_id, text) whose text also stands under a smaller id."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", text.alias("text"), F.xxhash64(text).alias("hash"))
    counts = stored(docs.groupBy("hash").agg(F.count("*").alias("n")), "text_hashes")
    total = counts.agg(F.sum("n")).first()[0] or 0
    counts = counts.where("n > 1").withColumn("parts", F.greatest(F.ceil(F.col("n") * HOT_SHARE / F.lit(total)), F.lit(1)))
    hot = F.broadcast(counts.where("parts > 1").select("hash", "parts"))
    part = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("parts")), F.lit(0)).alias("part")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
    # Texts that stand alone are dropped before texts are shuffled.
    repeated = texts_among(docs, counts.select("hash"), "hash")
    suspects = stored(repeated.join(hot, "hash", "left").select("doc_id", "text", "hash", part)
                      .join(counts.select("hash", every_part), ["hash", "part"], "left_semi"), "repeated_hashes")
    first = (suspects.groupBy("hash", "text").agg(F.min("doc_id").alias("first"))
             .join(hot, "hash", "left").select("hash", "text", "first", every_part))
    d, f = suspects.alias("d"), first.alias("f")
    same = (F.col("d.hash") == F.col("f.hash")) & (F.col("d.part") == F.col("f.part")) & (F.col("d.text") == F.col("f.text"))
    return d.join(f, same & (F.col("f.first") < F.col("d.doc_id")), "left_semi").select("doc_id")


def combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``bits`` and the number of documents ``n`` for each combination that occurs."""
    text = F.coalesce("text", F.lit(""))
    bits = sum((F.when(failed, 1 << place).otherwise(0) for place, failed in enumerate(failures(text))), F.lit(PRESENT))
    # Documents without an id are told apart by their row.
    row = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    own = docs.select("doc_id", row.alias("row"), F.coalesce("source", F.lit("")).alias("part"), bits.alias("bits"))
    marks = repeated_texts(docs).select("doc_id", F.lit(REPEATED).alias("bits")).unionByName(
        labels.where("doc_id is not null").select("doc_id", (
            F.when(F.col("quality") == 1, GOOD).otherwise(0) + F.when(F.col("toxic") == 1, TOXIC).otherwise(0)).alias("bits")))
    return (own.unionByName(marks, allowMissingColumns=True).groupBy("doc_id", "row")
            .agg(F.max("part").alias("part"), F.bit_or("bits").alias("bits"))
            .where(F.col("bits").bitwiseAND(PRESENT) > 0).groupBy("part", "bits").agg(F.count("*").alias("n")))


def every_order(counts: DataFrame) -> DataFrame:
    """What each step of each order does to the documents of each part."""
    orders = F.array(*[F.lit("".join(order)) for order in permutations(LETTERS)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(LETTERS)))))
    places = {1 << k: F.instr("filter_order", letter) for k, letter in enumerate(LETTERS)}
    own = sum((F.when(place == F.col("step"), bit).otherwise(0) for bit, place in places.items()), F.lit(0))
    before = sum((F.when(place < F.col("step"), bit).otherwise(0) for bit, place in places.items()), F.lit(0))
    steps = steps.withColumn("own", own).withColumn("before", before)

    def has(bits: str | int) -> Column:
        return F.col("bits").bitwiseAND(F.col(bits) if isinstance(bits, str) else F.lit(bits)) > 0

    removed = has("own") & ~has("before")
    cases = {
        "kept": ~has("own") & ~has("before"),
        "removed": removed,
        "redundant": has("own") & has("before"),
        "unique_fails": F.col("bits").bitwiseAND((1 << len(LETTERS)) - 1) == F.col("own"),
        "good_lost": removed & has(GOOD),
        "toxic_lost": removed & has(TOXIC),
    }
    counted = steps.groupBy("part", "filter_order", "step", "own").agg(
        *[F.sum(F.when(case, F.col("n")).otherwise(0)).alias(name) for name, case in cases.items()])
    return counted.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "own"))).drop("own")


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of ``docs`` (doc_id, text, source), with ``labels`` (doc_id, quality, toxic)."""
    return every_order(combinations(docs.select("doc_id", "text", "source"), labels))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents of a data folder."""
    return filter_audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
