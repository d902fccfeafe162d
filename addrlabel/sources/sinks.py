"""Writing tables: the segment map, partitioned tables and table versions.

Every writer returns the table read back from storage, so a caller's later
steps start from the stored data instead of recomputing its lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_segment_map(spark: SparkSession, segments: DataFrame, path: str) -> DataFrame:
    """Write a segment map ordered by ``seg_start`` and read it back.

    Range partitioning gives files that each cover one contiguous stretch of
    the address space, sorted inside, so a reader filtering on an address range
    skips whole files and row groups by their min/max statistics.
    """
    ordered = segments.repartitionByRange("seg_start").sortWithinPartitions("seg_start")
    ordered.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("seg_start", "seg_end", "company_id", "company_priority")


def write_partitioned(df: DataFrame, path: str, *partition_cols: str, together: bool = False) -> DataFrame:
    """Write ``df`` partitioned by ``partition_cols``; a rerun replaces only the
    partitions it writes (dynamic partition overwrite).  Small partitions are
    written by one task each, large ones by several.  With ``together``, the rows
    of ``df`` already are in such tasks and are not shuffled again."""
    arranged = df if together else df.hint("rebalance", *[F.col(c) for c in partition_cols])
    (arranged.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
    cols = [c for c in df.columns]
    return df.sparkSession.read.parquet(path).select(*[F.col(c) for c in cols])
