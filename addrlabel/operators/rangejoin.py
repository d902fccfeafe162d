"""Range join of addresses with company ranges, and the winner per address.

Spark plans ``ip BETWEEN start AND end`` as a nested-loop join that compares
every pair.  Here both sides get an equality key instead: ranges are cut at
split points into one piece per bucket they touch, and an address lies in
exactly one bucket.  The join is then an equi-join on the bucket plus the
range predicate, which Spark runs as a shuffled sort-merge (or broadcast hash)
join, and no pair can be produced twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from addrlabel.functions.buckets import Splits


def owner_rank(priority: Column, company_id: Column) -> Column:
    """Orderable rank of a claim: lower wins; null priority after every number,
    then the lower company id."""
    return F.struct(priority.isNull().alias("p_null"), priority.alias("p"), company_id.alias("id"))


def split_ranges(ranges: DataFrame, splits: Splits, start: str = "ip_range_start",
                 end: str = "ip_range_end", piece_start: str = "piece_start",
                 piece_end: str = "piece_end") -> DataFrame:
    """Cut each range (normal-form bounds, start <= end) into one piece per bucket.

    Other columns are carried along; a piece is the range clipped to its
    bucket.  Pieces of one range are disjoint, lie in consecutive buckets and
    together equal the range.
    """
    out = splits.with_bucket(ranges, start, "__bs")
    out = splits.with_bucket(out, end, "__be")
    out = out.select(*ranges.columns, F.explode(F.sequence("__bs", "__be")).alias("bucket"))
    out = out.withColumn(piece_start, F.greatest(F.col(start), splits.low_of(F.col("bucket"))))
    out = out.withColumn(piece_end, F.least(F.col(end), splits.high_of(F.col("bucket"))))
    return out


def with_bucket(df: DataFrame, addr: str, splits: Splits, bucket: str = "bucket") -> DataFrame:
    return splits.with_bucket(df, addr, bucket)


def range_join(addrs: DataFrame, ranges: DataFrame, splits: Splits, addr: str = "source_ip",
               how: str = "inner") -> DataFrame:
    """Pair each address with every range containing it, bounds inclusive.

    ``addrs`` holds normal-form addresses in ``addr``; ``ranges`` holds usable
    ranges with ``ip_range_start``/``ip_range_end`` in normal form plus any other
    columns.  ``how='left'`` keeps addresses without a range (range columns
    null).
    """
    pieces = split_ranges(ranges, splits, piece_start="__ps", piece_end="__pe")
    pieces = pieces.withColumnRenamed("bucket", "__pb")
    left = with_bucket(addrs, addr, splits, "__ab")
    cond = ((F.col("__ab") == F.col("__pb")) & (F.col("__ps") <= F.col(addr))
            & (F.col(addr) <= F.col("__pe")))
    return left.join(pieces, cond, how).drop("__ab", "__pb", "__ps", "__pe")


def best_by_priority(pairs: DataFrame, keys: list[str], priority: str = "company_priority",
                     company_id: str = "company_id") -> DataFrame:
    """Per key, the winning claim: lowest priority (null last), then lowest id.

    Partial aggregation runs before the shuffle, so each task sends at most one
    row per key.
    """
    best = F.min(owner_rank(F.col(priority), F.col(company_id))).alias("__best")
    return (pairs.groupBy(*keys).agg(best)
            .select(*keys, F.col("__best.id").alias(company_id), F.col("__best.p").alias(priority)))
