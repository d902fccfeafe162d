"""Stored labels that follow a stream of range changes.

A store holds labelled events, and apart from them one label per distinct address.
A change of owner then updates one row, however many events came from that address.

Each micro-batch of changes looks only at stored addresses inside ranges that the changed
companies held before or hold now, and resolves only the buckets of the address space in
which such addresses lie.  It writes the changes it saw and the labels that became others
into folders of its own number.  A batch that runs again after a failure overwrites
these, so changes are neither lost nor applied twice.  The deciding change of a company is found
among all changes so far, so the order in which they arrive does not matter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from addrlabel.functions.buckets import Splits
from addrlabel.operators import labeling as L
from addrlabel.operators import segments as S
from addrlabel.operators.changes import RANGE_COLUMNS, apply_changes
from addrlabel.operators.id_filter import one_per_id
from addrlabel.operators.rangejoin import split_ranges
from addrlabel.operators.validation import usable_ranges
from addrlabel.session import stored
from addrlabel.sources.tables import CHANGES_SCHEMA

LABELS = "source_ip string, company_id long, batch int"


def create_label_store(events: DataFrame, ranges: DataFrame, splits: Splits, path: str) -> None:
    """Write a new store: ``events`` once per event_id with their label, the labels per address, and the ranges."""
    # Repeats add no address, so the addresses are listed without telling them apart.
    labels = L.text_labels(events, ranges, splits)
    L.label_events(one_per_id(events, "event_id"), None, splits, labels=labels).write.parquet(os.path.join(path, "events"))
    (labels.where(F.col("__norm").isNotNull()).select(F.col("__norm").alias("source_ip"), F.col("__company").alias("company_id"))
     .distinct().write.parquet(os.path.join(path, "labels", "batch=-1")))
    ranges.select(*RANGE_COLUMNS).write.parquet(os.path.join(path, "ranges"))


def _labels(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """``source_ip``, its ``first`` and its current label (``company_id``), as of the batches before one."""
    log = spark.read.schema(LABELS).parquet(os.path.join(path, "labels"))
    log = log if before is None else log.where(F.col("batch") < before)
    label = F.struct("batch", "company_id")
    return (log.groupBy("source_ip").agg(F.min(label).alias("a"), F.max(label).alias("b"))
            .select("source_ip", F.col("a.company_id").alias("first"), F.col("b.company_id").alias("company_id")))


def apply_changes_to_labels(new: DataFrame, batch_id: int, path: str, splits: Splits) -> None:
    """Re-label the stored addresses whose owner changes with one micro-batch of range changes."""
    spark = new.sparkSession
    seen = os.path.join(path, "changes")
    new.write.mode("overwrite").parquet(os.path.join(seen, f"batch={batch_id}"))
    with_batch = T.StructType([*CHANGES_SCHEMA.fields, T.StructField("batch", T.IntegerType())])
    changes = spark.read.schema(with_batch).parquet(seen).where(F.col("batch") <= batch_id)
    ranges = spark.read.parquet(os.path.join(path, "ranges"))
    companies = changes.where(F.col("batch") == batch_id).select("company_id").distinct()
    before, now = (apply_changes(ranges, c.drop("batch")) for c in (changes.where(F.col("batch") < batch_id), changes))
    touched = usable_ranges(before.unionByName(now).join(companies, "company_id", "left_semi"))
    labels = _labels(spark, path, batch_id).select("source_ip", F.col("company_id").alias("old"))
    hit = S.lookup(labels, "source_ip", S.bucketed_segments(touched, splits), splits, company_id="touching")
    hit = stored(splits.with_bucket(hit.where(F.col("touching").isNotNull()), "source_ip"), "touched_addresses")
    claims = split_ranges(usable_ranges(now), splits).join(hit.select("bucket").distinct(), "bucket", "left_semi")
    owners = S.bucketed_segments(claims.select("company_id", "company_priority", F.col("piece_start").alias("ip_range_start"),
                                               F.col("piece_end").alias("ip_range_end")), splits)
    (S.lookup(hit.select("source_ip", "old"), "source_ip", owners, splits)
     .where(~F.col("company_id").eqNullSafe(F.col("old"))).select("source_ip", "company_id")
     .write.mode("overwrite").parquet(os.path.join(path, "labels", f"batch={batch_id}")))


def start_label_changes(spark: SparkSession, changes_dir: str, path: str, splits: Splits, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the change files that arrive in ``changes_dir`` with the labels of a store."""
    reader = spark.readStream.schema(CHANGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(changes_dir).writeStream
            .foreachBatch(lambda new, batch_id: apply_changes_to_labels(new, batch_id, path, splits))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def labelled_events(spark: SparkSession, path: str) -> DataFrame:
    """The stored events with their current labels."""
    moved = _labels(spark, path).where(~F.col("first").eqNullSafe(F.col("company_id"))).select(
        "source_ip", F.struct("company_id").alias("now"))
    events = spark.read.parquet(os.path.join(path, "events"))
    return events.join(moved, "source_ip", "left").select(
        *[F.when(F.col("now").isNotNull(), F.col("now.company_id")).otherwise(F.col(c)).alias(c) if c == "company_id"
          else F.col(c) for c in events.columns])


def relabelled_events(spark: SparkSession, path: str) -> DataFrame:
    """Stored events whose label is no longer the first one: ``event_id``, ``source_ip``, old and new company."""
    moved = _labels(spark, path).where(~F.col("first").eqNullSafe(F.col("company_id")))
    events = spark.read.parquet(os.path.join(path, "events")).where("ip_status = 'ok'").select("event_id", "source_ip")
    return events.join(moved, "source_ip").select(
        "event_id", "source_ip", F.col("first").alias("old_company_id"), F.col("company_id").alias("new_company_id"))
