"""Jobs that validate inputs and report on their quality.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from addrlabel.functions import address as A
from addrlabel.operators import validation as V
from addrlabel.plans import sqlparts as S
from addrlabel.plans.context import Inputs


def validate_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with the status and normal form of its source address (flag mode)."""
    return V.validate_ips(Inputs(spark, data_dir).events, "source_ip", on_invalid="flag")


def normalize_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its source address rewritten into normal form where valid."""
    return V.normalize_ips(Inputs(spark, data_dir).events, "source_ip")


def drop_invalid_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only events with a valid source address, normalized (drop mode)."""
    return V.drop_invalid_ips(Inputs(spark, data_dir).events, "source_ip")


def invalid_ip_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose source address is not valid IPv6, with the reason."""
    return V.invalid_ip_events(Inputs(spark, data_dir).events, "source_ip")


def ip_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event rows and distinct events per source address status."""
    ev = A.with_address(Inputs(spark, data_dir).events, "source_ip", "ip_status", "__norm")
    return ev.groupBy("ip_status").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("event_id").alias("events"))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event_id; replayed deliveries are identical copies."""
    return Inputs(spark, data_dir).events.dropDuplicates(["event_id"])


def normalize_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every range row with the status of each bound and valid bounds expanded."""
    return V.normalize_ranges(Inputs(spark, data_dir).ranges)


def invalid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range rows that can never match anything, with the reason."""
    return V.invalid_ranges(Inputs(spark, data_dir).ranges)


def range_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source feed: rows, unusable rows, repeated rows and null priorities."""
    r = Inputs(spark, data_dir).ranges
    r = A.with_address(r, "ip_range_start", "__ss", "__sn")
    r = A.with_address(r, "ip_range_end", "__es", "__en")
    unusable = V.range_reason(F.col("__ss"), F.col("__es"), F.col("__sn"), F.col("__en")).isNotNull()
    # Repeats per feed = rows - distinct rows: count copies per stored range first.
    per_row = r.groupBy("source", "company_id", "company_priority", "ip_range_start", "ip_range_end").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(unusable, 1).otherwise(0)).alias("bad"),
    )
    return per_row.groupBy("source").agg(
        F.sum("n").alias("rows"),
        F.sum("bad").alias("unusable"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeats"),
        F.sum(F.when(F.col("company_priority").isNull(), F.col("n")).otherwise(0)).alias("null_priority"),
    ).select("source", *[F.col(c).cast("bigint") for c in ("rows", "unusable", "repeats", "null_priority")])


def duplicate_company_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with more than one range row."""
    r = Inputs(spark, data_dir).ranges
    r = A.with_address(r, "ip_range_start", "__ss", "__sn")
    r = A.with_address(r, "ip_range_end", "__es", "__en")
    usable = (F.col("__ss") == A.OK) & (F.col("__es") == A.OK) & (F.col("__sn") <= F.col("__en"))
    return (r.groupBy("company_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.when(usable, F.struct(
            F.col("company_priority").alias("p"), F.col("__sn").alias("s"), F.col("__en").alias("e")))
        ).alias("distinct_ranges"),
        F.countDistinct("company_priority").alias("priorities"),
    ).where(F.col("rows") > 1))


# Reference SQL (DuckDB, tables registered as views under their names).
VALIDATE_IPS_SQL = S.with_ctes(S.EVENTS_CTE, body="SELECT * FROM ev")
NORMALIZE_IPS_SQL = S.with_ctes(
    S.EVENTS_CTE, body="SELECT * EXCLUDE (ip_status, ip_norm) "
                       "REPLACE (coalesce(ip_norm, source_ip) AS source_ip) FROM ev")
DROP_INVALID_IPS_SQL = S.with_ctes(
    S.EVENTS_CTE, body="SELECT * EXCLUDE (ip_status, ip_norm) REPLACE (ip_norm AS source_ip) "
                       "FROM ev WHERE ip_status = 'ok'")
INVALID_IP_EVENTS_SQL = S.with_ctes(
    S.EVENTS_CTE, body="SELECT event_id, source_ip, ip_status, received_at FROM ev WHERE ip_status <> 'ok'")
IP_STATUS_SUMMARY_SQL = S.with_ctes(
    S.EVENTS_CTE, body="SELECT ip_status, count(*) AS rows, count(DISTINCT event_id) AS events "
                       "FROM ev GROUP BY ip_status")
DEDUPE_EVENTS_SQL = (f"SELECT {S.EVENT_COLS} FROM ip_events "
                     "QUALIFY row_number() OVER (PARTITION BY event_id) = 1")
INVALID_RANGES_SQL = S.with_ctes(
    "rg_n AS (SELECT * FROM (" + S.addressed(f"({S.addressed('ip_ranges', 'ip_range_start', 's')})",
                                             "ip_range_end", "e") + "))",
    body="SELECT company_id, company_priority, ip_range_start, ip_range_end, "
         "CASE WHEN s_status <> 'ok' THEN 'start_' || s_status WHEN e_status <> 'ok' THEN 'end_' || e_status "
         "ELSE 'inverted' END AS reason FROM rg_n "
         "WHERE s_status <> 'ok' OR e_status <> 'ok' OR s_norm > e_norm")
