"""A daily report of the companies on each site, kept up to date by nightly runs.

A run reads the events received on one UTC date and nothing else of the event table.  The
report's folder holds two tables:

* ``visits``: the labelled events in short form, by the date they happened and the date they came in.
* ``days``: the counts of each site, company and event date, by event date.

Late events belong to earlier event dates.  A run stores its visits, then counts anew the event
dates that they touch, from the stored visits of those dates.  A run that is repeated, or that takes
up after a failure, replaces what it wrote before.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrlabel.functions.buckets import Splits
from addrlabel.functions.times import DAY_MICROS, utc_date
from addrlabel.operators.labeling import label_events_as_of
from addrlabel.session import stored
from addrlabel.sources.sinks import write_partitioned

GROUP = ["site_id", "company_id", "event_date"]
VISITS_SCHEMA = "site_id long, company_id long, event_id long, visitor_id long, event_date date, received_date date"
DAYS_SCHEMA = "site_id long, company_id long, events long, visitors long, event_date date"


def received_dates(events: DataFrame) -> list[dt.date]:
    """The UTC dates on which events were received, in ascending order."""
    dates = events.select(utc_date("received_at").alias("day")).where(F.col("day").isNotNull()).distinct()
    return sorted(row["day"] for row in dates.collect())


def received_on(events: DataFrame, day: dt.date) -> DataFrame:
    """The events received on a UTC date, by bounds that file statistics can answer."""
    start = (day - dt.date(1970, 1, 1)).days * DAY_MICROS
    first, after = (F.timestamp_micros(F.lit(at)) for at in (start, start + DAY_MICROS))
    return events.where((F.col("received_at") >= first) & (F.col("received_at") < after))


def update_site_report(events: DataFrame, claims: DataFrame, splits: Splits, folder: str, day: dt.date) -> None:
    """Bring the report in ``folder`` up to date with the events received on ``day``.

    Events count for the company that owned their address when they happened, by ``claims`` (the table of
    ``claims_over_time``).  Those without a company or an event time are left out.
    """
    visits_path, days_path = os.path.join(folder, "visits"), os.path.join(folder, "days")
    new = received_on(events, day).select("event_id", "event_time", "source_ip", "visitor_id", "site_id")
    # A report has many runs, so what each sends through the driver would add up.
    labelled = label_events_as_of(new.where(F.col("event_time").isNotNull()), None, None, splits, claims=claims,
                                  join_hint="merge")
    visits = labelled.where(F.col("company_id").isNotNull()).select(
        "site_id", "company_id", "event_id", "visitor_id", utc_date("event_time").alias("event_date"),
        F.lit(day).alias("received_date")).distinct()
    # The visits are small next to the events, which are read and labelled once for both steps.
    visits = stored(visits, "new_visits")
    if visits.isEmpty():
        return
    write_partitioned(visits, visits_path, "event_date", "received_date")
    kept = events.sparkSession.read.schema(VISITS_SCHEMA).parquet(visits_path)
    touched = [row["event_date"] for row in
               kept.where(F.col("received_date") == F.lit(day)).select("event_date").distinct().collect()]
    counts = kept.where(F.col("event_date").isin(touched)).groupBy(*GROUP).agg(
        F.countDistinct("event_id").alias("events"), F.countDistinct("visitor_id").alias("visitors"))
    write_partitioned(counts, days_path, "event_date")


def read_site_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report: ``events``, ``visitors`` and ``first_visit`` of each site, company and event date.

    ``first_visit`` marks the earliest date of a site and company.  It is found when the report is read, so a
    late event never leaves a wrong mark on a later date.
    """
    days = spark.read.schema(DAYS_SCHEMA).parquet(os.path.join(folder, "days"))
    earliest = F.min("event_date").over(Window.partitionBy("site_id", "company_id"))
    return days.select(*GROUP, "events", "visitors", (F.col("event_date") == earliest).alias("first_visit"))
