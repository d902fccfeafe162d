"""Telling wide rows apart by their id before they are shuffled.

Where a join or a removal of repeats concerns few rows of a wide table, only those few need to
move.  The ids set bits of a filter of bounded size, which is sent to every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from addrlabel.session import stored

FILTER_BITS = 1 << 26        # most bits of a filter of ids: 8 MB when sent to every executor
BITMAP_BITS = 1 << 15        # bits in one row of it, as bitmap_construct_agg makes them


def marked_by_ids(rows: DataFrame, ids: DataFrame, key: str, mark: str) -> DataFrame:
    """``rows`` with a boolean ``mark``: true if ``key`` is in the one column of ``ids``, and for a few others.

    The more ids there are beyond the size of the filter, the more other rows are marked.
    """
    bits = min(FILTER_BITS, max(BITMAP_BITS, 1 << (64 * ids.count()).bit_length()))
    at = F.pmod(F.xxhash64(ids.columns[0]), F.lit(bits))
    bitmaps = ids.groupBy(F.floor(at / BITMAP_BITS).alias("__part")).agg(
        F.bitmap_construct_agg(at % BITMAP_BITS).alias("__bitmap"))
    at = F.pmod(F.xxhash64(key), F.lit(bits))
    byte = F.conv(F.hex(F.substr("__bitmap", F.floor(at % BITMAP_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.pow(F.lit(2), at % 8).cast("int")
    return (rows.withColumn("__part", F.floor(at / BITMAP_BITS)).join(F.broadcast(bitmaps), "__part", "left")
            .select(*rows.columns, F.coalesce(byte.bitwiseAND(bit) != 0, F.lit(False)).alias(mark)))


def one_per_id(rows: DataFrame, key: str) -> DataFrame:
    """One row for each ``key``.  Only rows whose key comes again are shuffled."""
    repeated = stored(rows.groupBy(key).count().where("count > 1").select(key), "repeated_ids")
    marked = marked_by_ids(rows, repeated, key, "__repeated")
    once, more = (marked.where(F.col("__repeated") == again).drop("__repeated") for again in (False, True))
    return once.unionByName(more.dropDuplicates([key]))
