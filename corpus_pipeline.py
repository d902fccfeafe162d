"""A training corpus from raw documents, in five stages.

Toxic documents go, one document of each group of near copies stays, personal
data is masked, sources are mixed to their target weights, and the result is
tokenized.  Each stage takes ``(spark, docs, data_dir)`` and works on all that
the one before it kept; ``run`` writes each result as Parquet and reads it again,
so a lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrlabel.llm import byte_bpe, mixing, ngram_join, personal_data, toxicity
from addrlabel.llm.textio import free_name, read_table
from addrlabel.session import new_table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.learn_from_tables(spark, data_dir)
    return docs.where(toxicity.score_column(spark, docs["text"], model) < toxicity.THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id from each group of near copies; documents without an id all stay.

    Rows are told apart by id and text, so different texts under one id are separate documents.
    """
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    groups = ngram_join.similar_documents(keyed.select(F.col(key).alias("doc_id"), "text")).toDF(key, "size", "component")
    first = (groups.join(keyed.select(key, "doc_id"), key).groupBy("component")
             .agg(F.min(F.struct("doc_id", key)).alias("first")).select(F.col(f"first.{key}").alias(key)))
    surplus = groups.join(first, key, "left_anti").where(F.col(key).isNotNull()).select(key).distinct()
    kept = keyed.join(surplus, key, "left_anti")
    repeated = kept.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
    once = kept.join(repeated, key, "left_semi").dropDuplicates([key])
    return kept.join(repeated, key, "left_anti").select(*docs.columns).unionByName(once.select(*docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a placeholder for each piece of personal data."""
    tagger = personal_data.learn_from_documents(docs)
    masked = docs.withColumn("text", personal_data.masked_column(spark, docs["text"], tagger))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixing.apply_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, with digests that prove the way back."""
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.tokenize_documents(spark, docs, ranks)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_table_path(spark, name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
