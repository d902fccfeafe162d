"""Declared schemas of the input tables and readers that enforce them."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("visitor_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("user_agent", T.StringType()),
    T.StructField("props", T.MapType(T.StringType(), T.StringType())),
])

RANGES_SCHEMA = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("company_priority", T.LongType()),
    T.StructField("ip_range_start", T.StringType()),
    T.StructField("ip_range_end", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CHANGES_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("batch_no", T.IntegerType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("company_priority", T.LongType()),
    T.StructField("ip_range_start", T.StringType()),
    T.StructField("ip_range_end", T.StringType()),
])

SPLIT_POINTS_SCHEMA = T.StructType([T.StructField("split_point", T.StringType())])

SCHEMAS = {
    "ip_events": EVENTS_SCHEMA,
    "ip_ranges": RANGES_SCHEMA,
    "range_changes": CHANGES_SCHEMA,
    "split_points": SPLIT_POINTS_SCHEMA,
}

EVENT_COLUMNS = [f.name for f in EVENTS_SCHEMA.fields]


class SchemaMismatch(ValueError):
    """Raised when stored files do not fit a table's declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Fail unless every declared column is present with its declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str, strict: bool = False) -> DataFrame:
    """Read one Parquet table of ``data_dir`` with its declared column order.

    With ``strict`` the stored schema is checked against the declaration first
    (a metadata read only), so a file whose columns do not fit fails the job.
    """
    path = table_path(data_dir, name)
    declared = SCHEMAS[name]
    if strict:
        check_schema(spark.read.parquet(path).schema, declared, path)
        return spark.read.schema(declared).parquet(path)
    return spark.read.parquet(path).select(*[f.name for f in declared.fields])


@dataclass(frozen=True)
class RangeCols:
    """Names of the four range columns in a caller's range table."""

    company_id: str = "company_id"
    priority: str = "company_priority"
    start: str = "ip_range_start"
    end: str = "ip_range_end"


DEFAULT_RANGE_COLS = RangeCols()
