"""Labelling events with the company that owns their source address.

The labelling jobs resolve each *distinct* valid address once and bring the
label back to the events with an equi-join.  A gateway address carrying a
third of all events is then one row in the lookup; in the join back, adaptive
execution either broadcasts the labels (when their measured size is small) or
splits the hot partition of the event side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from addrlabel.functions import address as A
from addrlabel.functions.buckets import Splits
from addrlabel.operators import history as H
from addrlabel.operators import segments as S
from addrlabel.operators.rangejoin import best_by_priority, range_join
from addrlabel.operators.sweep import EVER
from addrlabel.operators.validation import require_valid, usable_ranges
from addrlabel.session import stored
from addrlabel.sources.tables import DEFAULT_RANGE_COLS, RangeCols

HOW = ("inner", "left")
HOT_SHARE = 1000         # an address text is hot with at least one in so many rows
TASK_ROWS = 250_000      # events that one task joins with their labels, about


def segment_pieces(ranges: DataFrame, splits: Splits, cols: RangeCols = DEFAULT_RANGE_COLS) -> DataFrame:
    """Per-bucket segment map of a raw range table, written once.

    The map is small next to the events and read by every lookup, so it is
    computed once and read back instead of being recomputed inside each plan.
    """
    return stored(S.bucketed_segments(usable_ranges(ranges, cols), splits), "segment_pieces")


def label_addresses(addrs: DataFrame, addr: str, pieces: DataFrame, splits: Splits,
                    priority: str | None = None, label: str = "company_id") -> DataFrame:
    """Owner of each row's normal-form address (null when none); rows pass through."""
    return S.lookup(addrs, addr, pieces, splits, company_id=label, priority=priority)


def _check_label_column(events: DataFrame, name: str) -> None:
    if name in events.columns:
        raise ValueError(f"events already have a column named {name}")


def label_ips(events: DataFrame, ranges: DataFrame, splits: Splits, ip_col: str = "source_ip",
              cols: RangeCols = DEFAULT_RANGE_COLS, how: str = "inner", strict: bool = False,
              method: str = "segments") -> DataFrame:
    """One labelled row per distinct valid address of ``events``.

    ``ip_col`` comes back in normal form, so spellings of one address collapse.
    The other event columns are those of the address's event with the lowest
    ``event_id`` when there is such a column, else of any one event.  With
    ``how='inner'`` uncovered addresses are dropped; with ``'left'`` they keep a
    null company.  ``strict`` fails the job on any invalid event address or
    range bound instead of skipping it.  ``method`` is ``segments`` (resolve
    overlaps once, then an as-of lookup) or ``join`` (bucketed range join and
    best claim per address); both give the same rows.
    """
    if how not in HOW:
        raise ValueError(f"how must be one of {HOW}")
    label = cols.company_id
    _check_label_column(events, label)
    if strict:
        events = require_valid(events, ip_col)
        ranges = require_valid(ranges, cols.start, cols.end)
    ev = A.with_address(events, ip_col, "__status", "__norm").where(F.col("__status") == A.OK)
    payload = [c for c in events.columns]
    order = "event_id" if "event_id" in payload else ip_col
    reps = (ev.groupBy("__norm")
            .agg(F.min_by(F.struct(*[F.col(c) for c in payload]), F.col(order)).alias("__ev")))
    reps = reps.select(*[F.col(f"__ev.{c}").alias(c) if c != ip_col else F.col("__norm").alias(c)
                         for c in payload])
    if method == "segments":
        labels = label_addresses(reps.select(ip_col), ip_col, segment_pieces(ranges, splits, cols), splits, label=label)
        out = reps.join(labels, ip_col, how)
    elif method == "join":
        usable = usable_ranges(ranges, cols)
        pairs = range_join(reps.select(ip_col), usable, splits, addr=ip_col)
        best = best_by_priority(pairs, [ip_col]).select(ip_col, F.col("company_id").alias(label))
        out = reps.join(best, ip_col, "left")
    else:
        raise ValueError("method must be 'segments' or 'join'")
    if how == "inner":
        out = out.where(F.col(label).isNotNull())
    return out.select(*payload, label)


def label_events(events: DataFrame, ranges: DataFrame | None, splits: Splits,
                 ip_col: str = "source_ip", cols: RangeCols = DEFAULT_RANGE_COLS,
                 pieces: DataFrame | None = None, status_col: str = "ip_status", by: str | None = None,
                 labels: DataFrame | None = None) -> DataFrame:
    """Label every event row, repeats included.

    Adds ``status_col`` and the company under the name that ``cols`` gives it;
    ``ip_col`` becomes the normal form when valid and is otherwise kept as
    stored.  Pass ``pieces`` (a per-bucket segment map, e.g. read back from
    storage) to skip resolving ``ranges``.

    Each distinct address text is parsed and looked up once.  The result is a
    table of known size, which is joined to the events by that text.

    With ``by``, the rows come together by this column, e.g. a date, and can be written
    partitioned by it without another shuffle.  Pass ``labels`` (the table of ``text_labels`` for these
    or more events) to skip looking the addresses up.
    """
    label = cols.company_id
    _check_label_column(events, label)
    if labels is None:
        labels = text_labels(events, ranges, splits, ip_col, cols, pieces, by)
    return with_text_labels(events, ip_col, labels, F.col("__company"), label, status_col, by=by)


def text_labels(events: DataFrame, ranges: DataFrame | None, splits: Splits, ip_col: str = "source_ip",
                cols: RangeCols = DEFAULT_RANGE_COLS, pieces: DataFrame | None = None, by: str | None = None) -> DataFrame:
    """The columns of ``address_texts`` and the owner, ``__company``, of each distinct address text, written once."""
    if pieces is None:
        pieces = segment_pieces(ranges, splits, cols)
    parsed = address_texts(events, ip_col, within=by)
    return stored(label_addresses(parsed, "__norm", pieces, splits, label="__company"), "address_labels")


def address_texts(events: DataFrame, ip_col: str, also: tuple[str, ...] = (), within: str | None = None) -> DataFrame:
    """Each distinct address text once: ``__text``, its number of rows ``__times``, its status and its normal form.

    With ``also``, a text comes once for each value of these columns.  With ``within``, ``__within``
    lists the values of that column, null included, that a text comes with.
    """
    values = [F.collect_set(F.struct(F.col(within).alias("value"))).alias("__within")] if within else []
    texts = (events.select(F.col(ip_col).alias("__text"), *also, *([within] if within else [])).where(F.col("__text").isNotNull())
             .groupBy("__text", *also).agg(F.count("*").alias("__times"), *values))
    return A.with_address(texts, "__text", "__status", "__norm")


def with_text_labels(events: DataFrame, ip_col: str, labels: DataFrame, company: Column, label: str,
                     status_col: str = "ip_status", also: tuple[str, ...] = (), join_hint: str | None = None,
                     by: str | None = None) -> DataFrame:
    """Events with what ``labels`` knows about their address text.

    ``labels`` has the columns of ``address_texts`` and whatever ``company`` reads.  ``also`` names
    further columns, never null, that both sides share.  ``join_hint`` is a join hint for ``labels``.
    With ``by``, whose values ``labels`` lists in ``__within``, the rows come together by this column.
    """
    # Rows without an address get a key no label has, so they spread over
    # partitions instead of piling up under a null key.
    hashable = [F.col(f.name) for f in events.schema.fields
                if not isinstance(f.dataType, T.MapType)]
    spread = F.concat(F.lit("\0"), F.xxhash64(*hashable).cast("string"))
    labels = labels.withColumnRenamed("__text", "__key")
    # The rows of a hot gateway spread in the same way; its label, one of at most HOT_SHARE, is sent to them.
    rows = labels.agg(F.sum("__times")).first()[0] or 0
    on = ["__key", *also]
    hot = labels.where(F.col("__times") * HOT_SHARE >= rows).select(
        F.col("__key").alias("__hot_text"), *[F.col(c).alias(f"__hot_{c}") for c in also], F.struct(*labels.columns).alias("__hot"))
    is_hot = F.col(ip_col) == F.col("__hot_text")
    for c in also:
        is_hot = is_hot & (F.col(c) == F.col(f"__hot_{c}"))
    keyed = events.join(F.broadcast(hot), is_hot, "left").withColumn(
        "__key", F.coalesce(F.when(F.col("__hot_text").isNull(), F.col(ip_col)), spread))
    if by:
        joined = _beside_labels(events, keyed, labels, by)
    else:
        # Both sides follow the partitions of the labels, so that a task's share does not grow with the events.
        tasks = rows // TASK_ROWS + 1
        if tasks > int(events.sparkSession.conf.get("spark.sql.shuffle.partitions")):
            labels = labels.repartition(tasks, *on)
        if join_hint:
            labels = labels.hint(join_hint)
        joined = keyed.join(labels, on, "left").withColumns(
            {c: F.coalesce(F.col(f"__hot.{c}"), F.col(c)) for c in labels.columns if c not in on})
    return joined.select(
        *[F.coalesce(F.col("__norm"), F.col(c)).alias(c) if c == ip_col else F.col(c)
          for c in events.columns],
        F.coalesce("__status", F.lit(A.MISSING)).alias(status_col), company.alias(label))


def _beside_labels(events: DataFrame, keyed: DataFrame, labels: DataFrame, by: str) -> DataFrame:
    """The events of ``keyed`` with their label, in one shuffle that brings rows together by ``by``.

    Each value of ``by`` is cut into slices of about ``TASK_ROWS`` events.  A label goes to every slice
    that has its text, and is sorted in front of the events there.
    """
    slices = stored(events.groupBy(F.col(by).alias("__value")).agg(F.ceil(F.count("*") / TASK_ROWS).alias("__slices")), "slices")
    names = [c for c in labels.columns if c not in ("__key", "__times", "__within")]
    sent = labels.select("__key", F.explode("__within.value").alias(by), F.struct(*names).alias("__label"), F.lit(False).alias("__is_event"))
    hot = F.when(F.col("__hot").isNotNull(), F.struct(*[F.col(f"__hot.{c}").alias(c) for c in names]))
    rows = keyed.select(*events.columns, "__key", hot.alias("__label"), F.lit(True).alias("__is_event"))
    both = rows.unionByName(sent, allowMissingColumns=True)
    both = (both.join(F.broadcast(slices), F.col(by).eqNullSafe(F.col("__value")), "left")
            .withColumn("__slice", F.pmod(F.xxhash64("__key"), "__slices")))
    # Twice as many tasks as slices, so that few slices meet in one task.
    tasks = 2 * (slices.agg(F.sum("__slices")).first()[0] or 0)
    many = tasks > int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = both.repartition(*([tasks] if many else []), by, "__slice")
    group = Window.partitionBy(by, "__slice", "__key").orderBy("__is_event").rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("__label", F.first("__label").over(group)).where("__is_event")
            .select(*events.columns, "__label.*"))


def label_events_as_of(events: DataFrame, ranges: DataFrame | None, changes: DataFrame | None, splits: Splits,
                       ip_col: str = "source_ip", time_col: str = "event_time",
                       status_col: str = "ip_status", claims: DataFrame | None = None,
                       join_hint: str | None = None) -> DataFrame:
    """Label every event with the company that owned its address at the event's time.

    Each distinct address gets its owners over time, and an event picks the one of its
    moment.  An event without a time counts as earlier than every change.  Pass ``claims`` (the
    table of ``claims_over_time``, e.g. read back from storage) to skip working out ``ranges`` and ``changes``.
    ``join_hint`` is a join hint for the tables of addresses: with ``merge``, they never pass through the driver.
    """
    _check_label_column(events, "company_id")
    parsed = address_texts(events, ip_col)
    valid = parsed.where(F.col("__norm").isNotNull()).select("__norm").distinct()
    if claims is None:
        claims = H.claims_over_time(ranges, changes, splits)
    owners = H.owners_over_time(valid, "__norm", claims, splits)
    if join_hint:
        owners = owners.hint(join_hint)
    labels = stored(parsed.join(owners, "__norm", "left"), "address_owners")
    moment = F.coalesce(F.unix_micros(time_col), F.lit(-EVER))
    return with_text_labels(events, ip_col, labels, H.owner_at("owners", moment), "company_id", status_col,
                            join_hint=join_hint)
