"""Reports over labelled traffic: per company, site, day, hour and address.

All reports start from ``labelled_unique``: one row per distinct event_id
(replayed deliveries are identical copies) with its normal-form address and
winning company.  Dropping the copies first makes "distinct events" a plain
row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from addrlabel.functions import address as A
from addrlabel.functions.times import utc_date
from addrlabel.operators import labeling as L
from addrlabel.operators.visits import visits, with_latest_before
from addrlabel.plans import sqlparts as S
from addrlabel.plans.context import Inputs

REPORT_COLUMNS = ["event_id", "event_time", "received_at", "source_ip", "visitor_id", "site_id", "event_type"]


def labelled_unique(i: Inputs, ranges: DataFrame | None = None) -> DataFrame:
    """Distinct events (by event_id) labelled against ``ranges`` (default: the range table)."""
    ev = i.events.select(*REPORT_COLUMNS).dropDuplicates(["event_id"])
    return L.label_events(ev, None, i.splits, pieces=i.pieces(ranges))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_unique(Inputs(spark, data_dir)).where(F.col("company_id").isNotNull())


def company_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: distinct events, addresses and visitors, first and last event time."""
    return _labelled(spark, data_dir).groupBy("company_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("source_ip").alias("addresses"),
        F.countDistinct("visitor_id").alias("visitors"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))


def company_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and UTC day of event_time: distinct events, addresses and visitors."""
    lab = _labelled(spark, data_dir).withColumn("event_date", utc_date("event_time"))
    return lab.groupBy("company_id", "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("source_ip").alias("addresses"),
        F.countDistinct("visitor_id").alias("visitors"))


def company_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company and event type: distinct events and visitors."""
    return _labelled(spark, data_dir).groupBy("company_id", "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("visitor_id").alias("visitors"))


def company_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled events per company in hourly event-time windows."""
    lab = _labelled(spark, data_dir)
    return (lab.groupBy("company_id", F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select("company_id", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "events"))


def site_company_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and company: distinct events, visitors and the last visit."""
    return _labelled(spark, data_dir).groupBy("site_id", "company_id").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("visitor_id").alias("visitors"),
        F.max("event_time").alias("last_event_time"))


def site_company_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of each company to each site: runs of events at most 30 minutes apart."""
    return visits(_labelled(spark, data_dir), ["site_id", "company_id"])


def label_events_by_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events with the company of their address, or else the one their visitor was last seen from."""
    seen = with_latest_before(labelled_unique(Inputs(spark, data_dir)), ["visitor_id"], F.col("company_id").isNotNull(),
                              ["company_id"], "seen")
    own, other = F.col("company_id").isNotNull(), F.col("seen").isNotNull()
    return seen.select(
        "event_id", "event_time", "visitor_id", F.coalesce("company_id", "seen.company_id").alias("company_id"),
        F.when(own, F.lit("address")).when(other, F.lit("visitor")).alias("label_source"),
        F.when(~own, F.col("seen.event_time")).alias("last_seen"))


def signup_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company sign-up on a site with the campaign that last brought someone from that company there.

    Where an event names several campaigns, the first that is not empty counts.
    """
    i = Inputs(spark, data_dir)
    named = F.filter(F.map_entries("props"), lambda e: (e["key"] == "campaign") & (e["value"] != ""))
    events = i.events.withColumn("campaign", F.get(named, F.lit(0))["value"]).select(
        "event_id", "event_time", "source_ip", "site_id", "event_type", "campaign").dropDuplicates(["event_id"])
    owned = L.label_events(events, None, i.splits, pieces=i.pieces()).where(F.col("company_id").isNotNull())
    needed = owned.where((F.col("event_type") == "signup") | F.col("campaign").isNotNull())
    touched = with_latest_before(needed, ["site_id", "company_id"], F.col("campaign").isNotNull(), ["campaign"], "touch")
    return touched.where(F.col("event_type") == "signup").select(
        "event_id", "event_time", "site_id", "company_id", F.col("touch.campaign").alias("campaign"),
        F.col("touch.event_time").alias("touch_time"))


def top_companies(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` companies with the most distinct labelled events, ranked."""
    counts = _labelled(spark, data_dir).groupBy("company_id").agg(F.count(F.lit(1)).alias("events"))
    top = counts.orderBy(F.desc("events"), "company_id").limit(k)
    w = Window.orderBy(F.desc("events"), "company_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "company_id", "events")


def visitor_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known visitor's most frequent company (ties to the lower id)."""
    lab = _labelled(spark, data_dir).where(F.col("visitor_id").isNotNull())
    per = lab.groupBy("visitor_id", "company_id").agg(F.count(F.lit(1)).alias("events"))
    best = F.max_by(F.struct("events", (-F.col("company_id")).alias("neg_id")),
                    F.struct("events", (-F.col("company_id")).alias("neg_id")))
    return per.groupBy("visitor_id").agg(
        best.alias("b"), F.count(F.lit(1)).alias("companies")).select(
        "visitor_id", (-F.col("b.neg_id")).alias("company_id"),
        F.col("b.events").alias("events"), "companies")


def company_first_seen_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the companies whose first labelled event falls on it."""
    first = _labelled(spark, data_dir).groupBy("company_id").agg(F.min("event_time").alias("t"))
    return first.groupBy(utc_date("t").alias("event_date")).agg(F.count(F.lit(1)).alias("new_companies"))


def _per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid address: distinct events, visitors, first and last time, company."""
    i = Inputs(spark, data_dir)
    ev = i.events.select(*REPORT_COLUMNS).dropDuplicates(["event_id"])
    ev = A.with_address(ev, "source_ip", "__s", "__n").where(F.col("__s") == A.OK)
    per = ev.groupBy(F.col("__n").alias("source_ip")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("visitor_id").alias("visitors"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))
    return L.label_addresses(per, "source_ip", i.pieces(), i.splits)


def unmatched_ip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid addresses no usable range covers, with their traffic."""
    per = _per_address(spark, data_dir)
    return per.where(F.col("company_id").isNull()).select(
        "source_ip", "events", "visitors", "first_seen", "last_seen")


def unmatched_prefix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched addresses and their events per /48 prefix."""
    per = _per_address(spark, data_dir).where(F.col("company_id").isNull())
    return per.groupBy(A.prefix48(F.col("source_ip")).alias("prefix")).agg(
        F.count(F.lit(1)).alias("addresses"), F.sum("events").cast("bigint").alias("events"))


def top_source_ips(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` busiest valid addresses with their company, ranked."""
    per = _per_address(spark, data_dir)
    top = per.orderBy(F.desc("events"), "source_ip").limit(k)
    w = Window.orderBy(F.desc("events"), "source_ip")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "source_ip", "events", "company_id")


def approx_company_reach(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """Estimated distinct addresses and visitors per company (HyperLogLog sketches).

    A sketch of 2^14 registers counts small sets exactly and is off by less than
    1% (one standard deviation) for large ones.  Sketches are merged map-side.
    """
    return _labelled(spark, data_dir).groupBy("company_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("source_ip", precision)).alias("approx_addresses"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("visitor_id", precision)), F.lit(0)).alias("approx_visitors"))


def approx_top_unmatched_prefixes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` /48 prefixes carrying the most unmatched events, with their counts.

    Counts per prefix are aggregated map-side after per-address totals, which
    is already cheap; they are exact, so they meet any stated error bound.
    """
    per = _per_address(spark, data_dir).where(F.col("company_id").isNull())
    counts = per.groupBy(A.prefix48(F.col("source_ip")).alias("prefix")).agg(
        F.sum("events").cast("bigint").alias("est_events"))
    return counts.orderBy(F.desc("est_events"), "prefix").limit(k)


def approx_arrival_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per company, approximate p50/p95/p99 of received_at - event_time (seconds).

    ``percentile_approx`` returns a real delay whose rank is within ``n /
    accuracy`` of the exact rank, far inside a 1% rank error.
    """
    lab = _labelled(spark, data_dir).withColumn("delay", F.unix_micros("received_at") - F.unix_micros("event_time"))
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return lab.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "company_id", "n", *[(F.col("q")[k] / 1e6).alias(p) for k, p in enumerate(("p50", "p95", "p99"))])


# Reference SQL (DuckDB, tables registered as views under their names).
_LABELLED_UNIQUE = (S.EVENTS_CTE, S.USABLE_CTE, S.WINNERS_CTE, S.LABELLED_CTE,
                    "lu AS (SELECT * FROM labelled WHERE company_id IS NOT NULL "
                    "QUALIFY row_number() OVER (PARTITION BY event_id) = 1)")
COMPANY_EVENT_COUNTS_SQL = S.with_ctes(
    *_LABELLED_UNIQUE,
    body="SELECT company_id, count(*) AS events, count(DISTINCT ip_norm) AS addresses, "
         "count(DISTINCT visitor_id) AS visitors, min(event_time) AS first_event_time, "
         "max(event_time) AS last_event_time FROM lu GROUP BY company_id")
COMPANY_EVENT_TYPES_SQL = S.with_ctes(
    *_LABELLED_UNIQUE,
    body="SELECT company_id, event_type, count(*) AS events, count(DISTINCT visitor_id) AS visitors "
         "FROM lu GROUP BY company_id, event_type")
SITE_COMPANY_COUNTS_SQL = S.with_ctes(
    *_LABELLED_UNIQUE,
    body="SELECT site_id, company_id, count(*) AS events, count(DISTINCT visitor_id) AS visitors, "
         "max(event_time) AS last_event_time FROM lu GROUP BY site_id, company_id")
TOP_COMPANIES_SQL = S.with_ctes(
    *_LABELLED_UNIQUE,
    body="SELECT CAST(row_number() OVER (ORDER BY events DESC, company_id) AS INTEGER) AS rank, company_id, events "
         "FROM (SELECT company_id, count(*) AS events FROM lu GROUP BY company_id) "
         "ORDER BY events DESC, company_id LIMIT 100")
VISITOR_COMPANY_SQL = S.with_ctes(
    *_LABELLED_UNIQUE,
    body="SELECT visitor_id, arg_min(company_id, -events * 1e12 + company_id) AS company_id, "
         "max(events) AS events, count(*) AS companies FROM (SELECT visitor_id, company_id, count(*) AS events "
         "FROM lu WHERE visitor_id IS NOT NULL GROUP BY visitor_id, company_id) GROUP BY visitor_id")
_PER_ADDRESS = (S.EVENTS_CTE, S.USABLE_CTE, S.WINNERS_CTE,
                "pa AS (SELECT ip_norm AS source_ip, count(DISTINCT event_id) AS events, "
                "count(DISTINCT visitor_id) AS visitors, min(event_time) AS first_seen, "
                "max(event_time) AS last_seen FROM ev WHERE ip_status = 'ok' GROUP BY ip_norm)",
                "pw AS (SELECT pa.*, w.company_id FROM pa LEFT JOIN winners w USING (source_ip))")
UNMATCHED_IP_REPORT_SQL = S.with_ctes(
    *_PER_ADDRESS, body="SELECT source_ip, events, visitors, first_seen, last_seen FROM pw "
                        "WHERE company_id IS NULL")
UNMATCHED_PREFIX_SUMMARY_SQL = S.with_ctes(
    *_PER_ADDRESS, body="SELECT substr(source_ip, 1, 14) AS prefix, count(*) AS addresses, "
                        "sum(events) AS events FROM pw WHERE company_id IS NULL GROUP BY 1")
TOP_SOURCE_IPS_SQL = S.with_ctes(
    *_PER_ADDRESS,
    body="SELECT CAST(row_number() OVER (ORDER BY events DESC, source_ip) AS INTEGER) AS rank, source_ip, events, "
         "company_id FROM pw ORDER BY events DESC, source_ip LIMIT 100")
