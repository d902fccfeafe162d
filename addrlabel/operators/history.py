"""Which ranges were in force when, and who owned an address at a given moment.

A company's ranges change when the change that decides for it changes.  At any
instant, that is the last of the changes made until then, in order of batch, time and
id.  A change of a higher batch may have been made earlier than one of a lower
batch; the lower one then never decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from addrlabel.functions.buckets import Splits
from addrlabel.operators.changes import CHANGE_TYPES, RANGE_COLUMNS, dedupe_changes
from addrlabel.operators.rangejoin import split_ranges
from addrlabel.operators.sweep import timelines
from addrlabel.operators.validation import normalize_ranges, usable_ranges


def range_periods(ranges: DataFrame, changes: DataFrame) -> DataFrame:
    """Each state of each company's ranges with the time it was in force.

    Adds ``valid_from`` (null: before every change) and ``valid_to`` (the first instant after; null: still in force)
    to the range columns.  Bounds stay as stored.
    """
    known = dedupe_changes(changes).where(F.col("change_type").isin(*CHANGE_TYPES))
    change = F.struct("batch_no", "changed_at", "change_id", "change_type", *RANGE_COLUMNS[1:])
    instants = known.groupBy("company_id", "changed_at").agg(F.max(change).alias("last"))
    by_time = Window.partitionBy("company_id").orderBy("changed_at")
    decided = instants.withColumn("deciding", F.max("last").over(by_time))
    turns = decided.withColumn("before", F.lag("deciding.change_id").over(by_time)).where(
        ~F.col("deciding.change_id").eqNullSafe(F.col("before")))
    states = (turns.withColumn("valid_to", F.lead("changed_at").over(by_time)).where("deciding.change_type != 'delete'")
              .select("company_id", *[F.col(f"deciding.{c}") for c in RANGE_COLUMNS[1:]],
                      F.col("changed_at").alias("valid_from"), "valid_to"))
    first = known.groupBy("company_id").agg(F.min("changed_at").alias("valid_to"))
    original = ranges.select(*RANGE_COLUMNS).join(first, "company_id", "left").withColumn(
        "valid_from", F.lit(None).cast("timestamp"))
    return original.unionByName(states)


def range_history(ranges: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per range and longest unbroken period in which it was in force.

    Valid bounds come in normal form, others as stored.  Equal ranges are one, nulls equalling nulls.
    """
    periods = normalize_ranges(range_periods(ranges, changes)).select(*RANGE_COLUMNS, "valid_from", "valid_to").distinct()
    in_order = Window.partitionBy(*RANGE_COLUMNS).orderBy("valid_from")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # An open period ends after all others.
    end = F.struct(F.col("valid_to").isNull().alias("open"), F.col("valid_to").alias("at"))
    reached = F.max(end).over(before)
    starts = F.when(reached.isNull() | (~reached["open"] & (reached["at"] < F.col("valid_from"))), 1).otherwise(0)
    runs = periods.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_order))
    return (runs.groupBy(*RANGE_COLUMNS, "run")
            .agg(F.min(F.struct(F.col("valid_from").isNotNull(), "valid_from"))["valid_from"].alias("valid_from"),
                 F.max(end)["at"].alias("valid_to")).drop("run"))


def claims_over_time(ranges: DataFrame, changes: DataFrame, splits: Splits) -> DataFrame:
    """The usable ranges of all times, cut at the split points, with the first and last microsecond of each."""
    periods = in_micros(range_periods(ranges, changes))
    return split_ranges(usable_ranges(periods, keep=["valid_first", "valid_last"]), splits)


def owners_over_time(addresses: DataFrame, address: str, claims: DataFrame, splits: Splits) -> DataFrame:
    """``address`` and its ``owners`` over time, for a table of distinct normal forms.

    ``claims`` comes from ``claims_over_time`` with the same split points.
    """
    return timelines(claims, splits.with_bucket(addresses.select(address), address), address)


def owner_at(owners: str | Column, moment: Column) -> Column:
    """The company that owned an address at a moment, or null."""
    return F.get(F.filter(owners, lambda o: (o["first"] <= moment) & (moment <= o["last"])), F.lit(0))["company_id"]


def in_micros(periods: DataFrame) -> DataFrame:
    """Periods with their first and last microsecond as ``valid_first`` and ``valid_last``."""
    return periods.withColumn("valid_first", F.unix_micros("valid_from")).withColumn(
        "valid_last", F.unix_micros("valid_to") - 1)
