"""Jobs that write tables: ingestion with quarantine, partitioned labelled
events, and keyed upserts of labels after range changes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrlabel.functions import address as A
from addrlabel.functions.times import utc_date
from addrlabel.operators import labeling as L
from addrlabel.operators.changes import apply_changes
from addrlabel.operators.history import claims_over_time
from addrlabel.operators.id_filter import marked_by_ids, one_per_id
from addrlabel.operators.site_report import read_site_report, received_dates, update_site_report
from addrlabel.plans.context import Inputs
from addrlabel.session import new_table_path, stored
from addrlabel.sources import sinks
from addrlabel.sources.tables import EVENT_COLUMNS, read_table


def ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Read ``ip_events`` with its declared schema, split it into a clean table
    (valid rows, address normalized) and a quarantine table (other rows with
    ``ip_status``) under ``out_dir``, and return the clean table read back.

    Both tables are overwritten, so running again on the same input gives the
    same rows instead of doubling them.
    """
    raw = read_table(spark, data_dir, "ip_events", strict=True)
    ev = A.with_address(raw, "source_ip", "ip_status", "__norm")
    clean = (ev.where(F.col("ip_status") == A.OK)
             .withColumn("source_ip", F.col("__norm")).select(*EVENT_COLUMNS))
    quarantine = ev.where(F.col("ip_status") != A.OK).select(*EVENT_COLUMNS, "ip_status")
    clean.write.mode("overwrite").parquet(os.path.join(out_dir, "clean"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    return spark.read.parquet(os.path.join(out_dir, "clean")).select(*EVENT_COLUMNS)


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the event table into a fresh folder; the clean table read back."""
    return ingest(spark, data_dir, new_table_path(spark, "ingest"))


def write_labeled(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Label all events and write them partitioned by UTC ``event_date``.

    Partitions are overwritten dynamically: a rerun replaces the dates it
    writes and leaves other dates alone.
    """
    i = Inputs(spark, data_dir)
    events = i.events.withColumn("event_date", utc_date("event_time"))
    lab = L.label_events(events, i.ranges, i.splits, by="event_date")
    lab = lab.select(*[c for c in lab.columns if c != "event_date"], "event_date")
    return sinks.write_partitioned(lab, path, "event_date", together=True)


def write_labeled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled events written partitioned by event date, read back."""
    return write_labeled(spark, data_dir, new_table_path(spark, "labeled_events"))


def merge_labels(target: DataFrame, updates: DataFrame, key: str = "event_id") -> DataFrame:
    """Keyed merge of fresh labels into a labelled table.

    ``updates`` has ``key`` and ``company_id``.  A row whose company changes
    takes the new one and keeps the old in ``previous_company_id``; other rows
    stay as they are, so merging the same updates again changes nothing.  Only rows with
    a new company are shuffled whole.
    """
    new = F.struct(F.col("company_id").alias("company_id")).alias("__new")
    news = stored(updates.select(key, new).join(target.select(key, "company_id"), key)
                  .where(~F.col("__new.company_id").eqNullSafe(F.col("company_id"))).select(key, "__new").distinct(), "new_labels")
    marked = marked_by_ids(target, news.select(key), key, "__moves")
    stay = marked.where("not __moves").drop("__moves").withColumn("__new", F.lit(None).cast(news.schema["__new"].dataType))
    m = stay.unionByName(marked.where("__moves").drop("__moves").join(news, key, "left"))
    changed = F.col("__new").isNotNull() & ~F.col("__new.company_id").eqNullSafe(F.col("company_id"))
    return m.select(
        *[c for c in target.columns if c not in ("company_id", "previous_company_id")],
        F.when(changed, F.col("__new.company_id")).otherwise(F.col("company_id")).alias("company_id"),
        F.when(changed, F.col("company_id")).otherwise(F.col("previous_company_id")).alias("previous_company_id"),
    )


def labelled_events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled events table, then merge labels against the changed ranges."""
    i = Inputs(spark, data_dir)
    start = (L.label_events(one_per_id(i.events, "event_id"), i.ranges, i.splits)
             .withColumn("previous_company_id", F.col("company_id")))
    base = sinks.write_table(start, new_table_path(spark, "labelled_events_v0"))
    current = apply_changes(i.ranges, i.changes)
    addrs = base.where(F.col("ip_status") == A.OK).select("source_ip").distinct()
    fresh = L.label_addresses(addrs, "source_ip", i.pieces(current), i.splits)
    updates = base.select("event_id", "source_ip").join(fresh, "source_ip", "left").select("event_id", "company_id")
    merged = merge_labels(base, updates)
    cols = [*EVENT_COLUMNS, "ip_status", "company_id", "previous_company_id"]
    return sinks.write_table(merged.select(*cols), new_table_path(spark, "labelled_events_v1")).select(*cols)


def label_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid addresses whose company changes with the range changes, with their traffic."""
    i = Inputs(spark, data_dir)
    ev = A.with_address(i.events.select("event_id", "source_ip"), "source_ip", "__s", "__n")
    per = (ev.where(F.col("__s") == A.OK).groupBy(F.col("__n").alias("source_ip"))
           .agg(F.countDistinct("event_id").alias("events")))
    old = L.label_addresses(per, "source_ip", i.pieces(), i.splits).withColumnRenamed("company_id", "old_company_id")
    new = L.label_addresses(old, "source_ip", i.pieces(apply_changes(i.ranges, i.changes)), i.splits)
    new = new.withColumnRenamed("company_id", "new_company_id")
    return (new.where(~F.col("old_company_id").eqNullSafe(F.col("new_company_id")))
            .select("source_ip", "old_company_id", "new_company_id", "events"))


def nightly_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies on each site by day, after one run for each date on which events were received."""
    i = Inputs(spark, data_dir)
    folder = new_table_path(spark, "site_report")
    claims = stored(claims_over_time(i.ranges, i.changes, i.splits), "range_claims")
    for day in received_dates(i.events):
        update_site_report(i.events, claims, i.splits, folder, day)
    return read_site_report(spark, folder)


__all__ = ["ingest", "ingest_events", "write_labeled", "write_labeled_events", "merge_labels",
           "labelled_events_upsert", "label_change_report",
           "nightly_site_report"]
