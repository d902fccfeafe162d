"""Events in time order: visits, and the latest earlier event of a kind.

A busy site, company or visitor can have any share of all events, so no key is sorted
in one task.  Time is cut into cells, work within a cell is spread over tasks, and only
one row per key and cell meets the rows of other cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60
CELL_SECONDS = 3600


def _cell(time: str, seconds: int) -> Column:
    micros = F.unix_micros(time)
    return ((micros - F.pmod(micros, F.lit(seconds * 1_000_000))) / (seconds * 1_000_000)).cast("long")


def visits(events: DataFrame, keys: list[str], gap_seconds: int = GAP_SECONDS, time: str = "event_time",
           visitor: str = "visitor_id") -> DataFrame:
    """Visits per key: longest runs of events that follow each other within ``gap_seconds``, that gap included.

    Adds ``visit_start``, ``visit_end``, ``events`` and ``visitors`` to the keys.  Time is cut into cells as
    long as the gap.  Events of one cell are always in the same visit, so a cell counts by its first
    and last event, and only cells are put in order.
    """
    cells = (events.withColumn("__cell", _cell(time, gap_seconds)).groupBy(*keys, "__cell", visitor)
             .agg(F.count("*").alias("events"), F.min(time).alias("first"), F.max(time).alias("last")))
    spans = cells.groupBy(*keys, "__cell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy(*keys).orderBy("__cell")
    away = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    starts = F.when(away.isNull() | (away > gap_seconds * 1_000_000), F.col("first"))
    spans = spans.withColumn("visit_start", F.last(starts, ignorenulls=True).over(in_order))
    return (cells.join(spans.select(*keys, "__cell", "visit_start"), [*keys, "__cell"])
            .groupBy(*keys, "visit_start")
            .agg(F.max("last").alias("visit_end"), F.sum("events").alias("events"), F.countDistinct(visitor).alias("visitors")))


def with_latest_before(events: DataFrame, keys: list[str], wanted: Column, values: list[str], out: str,
                       time: str = "event_time", event_id: str = "event_id") -> DataFrame:
    """Add ``out``: time, id and ``values`` of the latest wanted event with the same keys, at or before each event.

    Ties in time go to the highest id.  The event itself can be the one.  ``out`` is null where there is none, and
    where a key is null.
    """
    found = F.when(wanted, F.struct(F.col(time), F.col(event_id), *[F.col(v) for v in values]))
    missing = [F.col(key).isNull() for key in keys]
    anywhere = missing[0]
    for column in missing[1:]:
        anywhere = anywhere | column
    marked = (events.withColumn("__found", F.when(~anywhere, found))
              # Events without a key have nothing in common; they stay where they are.
              .withColumn("__cell", F.when(anywhere, -1 - F.spark_partition_id().cast("long")).otherwise(_cell(time, CELL_SECONDS))))
    until_now = Window.partitionBy(*keys, "__cell").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*keys).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    latest = (marked.where(~anywhere).groupBy(*keys, "__cell").agg(F.max("__found").alias("__latest"))
              .withColumn("__carried", F.max("__latest").over(earlier)).select(*keys, "__cell", "__carried"))
    return (marked.withColumn("__here", F.max("__found").over(until_now)).join(latest, [*keys, "__cell"], "left")
            .select(*events.columns, F.coalesce("__here", "__carried").alias(out)))
