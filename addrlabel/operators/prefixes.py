"""The segment map as address prefixes, for stores that find a value by exact key."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from addrlabel.functions.buckets import Splits
from addrlabel.operators.segments import stitch
from addrlabel.operators.sweep import arrow_batches, arrow_rows, arrow_schema, owned_pieces, to_address, to_number

BITS = 128


def aligned_blocks(first: int, last: int) -> Iterator[tuple[int, int]]:
    """The fewest blocks (first address, prefix length) that together hold exactly ``first`` to ``last``.

    A block starts at a multiple of its size; each step takes the largest one that fits.
    """
    while first <= last:
        fits = (last - first + 1).bit_length() - 1
        size = min(fits, (first & -first).bit_length() - 1) if first else fits
        yield first, BITS - size
        first += 1 << size


def prefix_batches(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The blocks of each segment (first, last, owner), in batches of bounded size: one segment can give hundreds."""
    return arrow_batches(((to_address(block), length, owner) for first, last, owner in arrow_rows(batches)
                          for block, length in aligned_blocks(to_number(first), to_number(last))), schema)


def map_prefixes(pieces: DataFrame, splits: Splits) -> DataFrame:
    """``prefix_start``, ``prefix_length`` and ``company_id`` of the largest blocks with a single owner.

    ``pieces`` is a per-bucket segment map.  Touching segments of one company are joined first, whatever their
    priority, also across buckets.  A segment gives at most 2 x 127 blocks.
    """
    alike = pieces.withColumn("company_priority", F.lit(None).cast("bigint"))
    owned = stitch(owned_pieces(alike, ["bucket"], splits.tasks), splits, ["company_id"])
    schema = T.StructType([T.StructField("prefix_start", T.StringType()), T.StructField("prefix_length", T.IntegerType()),
                           owned.schema["company_id"]])

    return owned.select("seg_start", "seg_end", "company_id").mapInArrow(
        lambda batches: prefix_batches(batches, arrow_schema(schema)), schema)
