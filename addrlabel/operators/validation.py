"""Validation and normalization of event addresses and range bounds.

All jobs here are narrow, per-row projections and filters: no shuffle, and
filters stay next to the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrlabel.functions import address as A
from addrlabel.sources.tables import DEFAULT_RANGE_COLS, RangeCols

ON_INVALID = ("flag", "drop", "error")


def validate_ips(df: DataFrame, ip_col: str = "source_ip", on_invalid: str = "flag",
                 status_col: str = "ip_status", norm_col: str = "ip_norm") -> DataFrame:
    """Classify ``ip_col`` and add its status and normal form.

    ``flag`` keeps every row and adds ``status_col`` and ``norm_col`` (null
    unless ``ok``).  ``drop`` keeps only ``ok`` rows.  ``error`` fails the job on
    the first row that is not ``ok``, also when the caller only counts rows.
    """
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}")
    out = A.with_address(df, ip_col, status_col, norm_col)
    if on_invalid == "drop":
        out = out.where(F.col(status_col) == A.OK)
    elif on_invalid == "error":
        out = out.where(_fail_unless(F.col(status_col) == A.OK, ip_col, F.col(ip_col)).isNull())
    return out


def _fail_unless(ok: Column, what: str, value: Column) -> Column:
    message = F.concat(F.lit(f"not a valid IPv6 address in {what}: "),
                       F.coalesce(F.to_json(F.struct(value.alias("v"))), F.lit("null")))
    return F.when(~ok, F.raise_error(message))


def require_valid(df: DataFrame, *cols: str) -> DataFrame:
    """Fail the job when any of ``cols`` is not valid IPv6 (strict mode).

    The check is a row filter, so it runs under any action, ``count`` included.
    """
    cond = None
    for c in cols:
        check = _fail_unless(A.ip_status(F.col(c)) == A.OK, c, F.col(c)).isNull()
        cond = check if cond is None else cond & check
    return df.where(cond)


def normalize_ips(df: DataFrame, ip_col: str = "source_ip") -> DataFrame:
    """Rewrite ``ip_col`` into its normal form where it is valid; keep other text."""
    out = A.with_address(df, ip_col, "__ip_status", "__ip_norm")
    return (out.withColumn(ip_col, F.coalesce(F.col("__ip_norm"), F.col(ip_col)))
            .drop("__ip_status", "__ip_norm"))


def drop_invalid_ips(df: DataFrame, ip_col: str = "source_ip") -> DataFrame:
    """Keep only rows whose ``ip_col`` is valid, rewritten into normal form."""
    out = A.with_address(df, ip_col, "__ip_status", "__ip_norm").where(F.col("__ip_status") == A.OK)
    return out.withColumn(ip_col, F.col("__ip_norm")).drop("__ip_status", "__ip_norm")


def invalid_ip_events(df: DataFrame, ip_col: str = "source_ip",
                      keep: tuple[str, ...] = ("event_id", "source_ip", "ip_status", "received_at")) -> DataFrame:
    """Rows whose ``ip_col`` is not valid, with the reason in ``ip_status``."""
    out = A.with_address(df, ip_col, "ip_status", "__ip_norm").where(F.col("ip_status") != A.OK)
    return out.select(*keep)


def normalize_ranges(ranges: DataFrame, cols: RangeCols = DEFAULT_RANGE_COLS) -> DataFrame:
    """Add ``start_status``/``end_status`` and expand each bound that is valid."""
    out = A.with_address(ranges, cols.start, "start_status", "__start_norm")
    out = A.with_address(out, cols.end, "end_status", "__end_norm")
    return (out.withColumn(cols.start, F.coalesce(F.col("__start_norm"), F.col(cols.start)))
            .withColumn(cols.end, F.coalesce(F.col("__end_norm"), F.col(cols.end)))
            .drop("__start_norm", "__end_norm"))


def range_reason(start_status: Column, end_status: Column, start: Column, end: Column) -> Column:
    """Why a range can never match: ``start_<status>``, ``end_<status>``,
    ``inverted``; null for a usable range.  Bounds must be normal forms when ok."""
    return (F.when(start_status != A.OK, F.concat(F.lit("start_"), start_status))
            .when(end_status != A.OK, F.concat(F.lit("end_"), end_status))
            .when(start > end, F.lit("inverted")))


def usable_ranges(ranges: DataFrame, cols: RangeCols = DEFAULT_RANGE_COLS,
                  distinct: bool = True, keep: list[str] = ()) -> DataFrame:
    """Usable ranges as ``(company_id, company_priority, ip_range_start, ip_range_end)``.

    A range is usable when both bounds are valid and start <= end in normal
    form.  Columns come back under the standard names, bounds normalized, after
    the ``keep`` columns; with ``distinct`` repeated rows collapse into one.
    """
    out = normalize_ranges(ranges, cols)
    out = out.where((F.col("start_status") == A.OK) & (F.col("end_status") == A.OK)
                    & (F.col(cols.start) <= F.col(cols.end)))
    out = out.select(
        *keep,
        F.col(cols.company_id).alias("company_id"),
        F.col(cols.priority).cast("bigint").alias("company_priority"),
        F.col(cols.start).alias("ip_range_start"),
        F.col(cols.end).alias("ip_range_end"),
    )
    return out.distinct() if distinct else out


def invalid_ranges(ranges: DataFrame, cols: RangeCols = DEFAULT_RANGE_COLS) -> DataFrame:
    """Range rows that can never match, as stored, with the reason."""
    out = A.with_address(ranges, cols.start, "__ss", "__sn")
    out = A.with_address(out, cols.end, "__es", "__en")
    out = out.withColumn("reason", range_reason(F.col("__ss"), F.col("__es"), F.col("__sn"), F.col("__en")))
    return out.where(F.col("reason").isNotNull()).select(
        F.col(cols.company_id).alias("company_id"),
        F.col(cols.priority).alias("company_priority"),
        F.col(cols.start).alias("ip_range_start"),
        F.col(cols.end).alias("ip_range_end"),
        "reason",
    )
