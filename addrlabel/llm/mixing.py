"""Mixing sources to target weights, in DataFrame operations only.

Each source gets a share of all words by its weight, but never more than
``max_epochs`` times its own size; what a source cannot take is shared out again
by weight.  A source then gives whole epochs first.  The words still missing
come from a weighted sample without replacement (Efraimidis and Spirakis): each
document draws an exponential key divided by its quality weight, and documents
are taken in the order of their keys until the word budget is reached.

The running sum is taken in two steps, so that no task holds a whole source:
keys fall into ordered slices, whose sums are added up per source, and only the
slice in which the budget runs out is ordered document by document.

A null text has size 0 and is never drawn.  A null source is a source of its own
and comes last.  Rows with equal keys are ordered by id and text.  An empty
table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrlabel.llm.textio import free_name, read_table
from addrlabel.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
SLICE_ROWS = 2_000


def word_count(text: str | Column) -> Column:
    """Number of words between blanks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_quality(text: str, size: str) -> Column:
    """A quality weight from 0.25 to 1: lower for text whose words are unusually short or long."""
    mean = F.length(text) / F.greatest(F.col(size), F.lit(1))
    return F.when(mean.between(4, 12), 1.0).when(mean.between(2, 30), 0.5).otherwise(0.25)


def source_targets(sizes: DataFrame, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Word target of each source, from (source, weight, source_size).

    With a common price p, a source takes min(weight * p, max_epochs * size).  Sources
    reach their limit in the order of limit / weight, so sorting them by that ratio and
    summing up what is left gives p in one pass.  If all are at their limit, so be it.
    The table has one row per source.
    """
    limit = F.lit(float(max_epochs)) * F.col("source_size")
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    filled = (sizes.withColumn("limit", limit).withColumn("ratio", F.col("limit") / F.col("weight"))
              .withColumn("total", F.sum("source_size").over(whole))
              .withColumn("limited", F.coalesce(F.sum("limit").over(
                  by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
              .withColumn("open_weight", F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
              .withColumn("price", (F.col("total") - F.col("limited")) / F.col("open_weight")))
    # The first source that the price does not fill sets the price for all after it.
    price = F.min(F.when(F.col("price") <= F.col("ratio"), F.struct("ratio", "price"))).over(whole)["price"]
    return (filled.withColumn("common", price)
            .select("source", "source_size", F.coalesce(F.least("limit", F.col("weight") * F.col("common")), "limit")
                    .alias("target")))


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ..., ``cycle``, 1, ... for sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % cycle + 1).cast("double"))


def mix_sources(sized: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to (doc_id, source, size, quality, text_key).

    ``taken`` is the number of words the mix takes from the row: whole epochs times its
    size, once more its size if it is drawn, and for the last document of a source the
    part that the budget still allows.
    """
    unit = (F.pmod(F.xxhash64("doc_id", "text_key", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = -F.log(unit) / F.col("quality")
    slices = F.ceil(F.col("source_rows") / SLICE_ROWS)
    drawn = (sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                         .otherwise(0))
             .withColumn("budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long"))
             .withColumn("key", key)
             .withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * slices)))
    per_slice = drawn.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_slice.select(F.col("source").alias("of"), F.col("slice").alias("part"), "slice_size",
                              F.coalesce(F.sum("slice_size").over(upto), F.lit(0)).alias("start"))
    placed = drawn.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("part")))
    cut = (F.col("start") < F.col("budget")) & (F.col("start") + F.col("slice_size") > F.col("budget"))
    inside = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "text_key", "row")
    ordered = (placed.where(cut)
               .withColumn("before", F.col("start") + F.sum("size").over(inside) - F.col("size"))
               .withColumn("extra", F.greatest(F.lit(0), F.least("size", F.col("budget") - F.col("before")))))
    whole = placed.where(~cut).withColumn(
        "extra", F.when(F.col("start") + F.col("slice_size") <= F.col("budget"), F.col("size")).otherwise(0))
    columns = ["row", "text_key", "doc_id", "size", "source_size", "target",
               (F.col("epochs") * F.col("size") + F.col("extra")).cast("long").alias("taken")]
    return ordered.select(*columns).unionByName(whole.select(*columns))


def size_documents(docs: DataFrame) -> DataFrame:
    """Size, quality weight and a row number of each document, written once."""
    return materialize(docs.select("doc_id", "source", F.xxhash64("text").alias("text_key"), "text",
                                   word_count("text").alias("size"))
                       .select("doc_id", "source", "text_key", "size", text_quality("text", "size").alias("quality"),
                               F.monotonically_increasing_id().alias("row")))


def mix_documents(docs: DataFrame, seed: int = 17, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The mix of ``docs`` (doc_id, text, source) by cyclic source weights."""
    sized = size_documents(docs)
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    weighted = cyclic_weights(sources)
    targets = (source_targets(weighted, max_epochs).alias("t")
               .join(sources.select(F.col("source").alias("of"), "source_rows"), F.col("t.source").eqNullSafe(F.col("of")))
               .drop("of"))
    return mix_sources(sized, materialize(targets), seed)


def apply_mix(docs: DataFrame, seed: int = 17, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it; rows it leaves out go.

    A document drawn in part is kept whole, so each source overshoots its target by at
    most one document.  Different texts under one id are separate documents; rows that are equal in id
    and text are repeated alike.  The columns stay those of ``docs``.
    """
    taken = mix_documents(docs, seed, max_epochs)
    key, text, copies = (free_name(docs, name) for name in ("mixed_id", "mixed_text", "copies"))
    repeats = F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0)
    plan = (taken.groupBy(F.col("doc_id").alias(key), F.col("text_key").alias(text))
            .agg(F.ceil(F.sum(repeats) / F.count("*")).cast("int").alias(copies)).where(F.col(copies) > 0))
    return (docs.join(plan, docs["doc_id"].eqNullSafe(plan[key]) & (F.xxhash64(docs["text"]) == plan[text]))
            .withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(key, text, copies))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: size, source size, target and words taken."""
    return mix_documents(read_table(spark, data_dir, "documents")).drop("row", "text_key")
