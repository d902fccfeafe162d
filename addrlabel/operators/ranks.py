"""Exact global ranks of a table of any size, without sorting it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from addrlabel.session import stored

_PARTITION_ROWS = 33     # monotonically_increasing_id holds the row number in its lower 33 bits


def with_global_rank(df: DataFrame, *order: str, rank: str = "rank") -> DataFrame:
    """Add ``rank``: how many rows come before each row in ascending order of ``order``.

    Rows are dealt to partitions by ranges of their values and sorted within each.  A row's rank is its place
    in its partition plus the sizes of the partitions before, one number per partition.  Rows that are
    equal in ``order`` get consecutive ranks.
    """
    row = F.col("__row")
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("__row", F.monotonically_increasing_id()), "sorted_rows") \
        .withColumn("__part", F.shiftright(row, _PARTITION_ROWS))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("__part").agg(F.count("*").alias("__rows"))
               .select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__before")))
    place = row.bitwiseAND(F.lit((1 << _PARTITION_ROWS) - 1))
    return (placed.join(F.broadcast(offsets), "__part")
            .select(*df.columns, (F.col("__before") + place).alias(rank)))
