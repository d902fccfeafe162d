"""Inputs shared by the jobs: the tables of one data folder and derived frames."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from addrlabel.functions.buckets import Splits, refine_splits, splits_from_table
from addrlabel.operators.labeling import segment_pieces
from addrlabel.operators.segments import stitch
from addrlabel.operators.validation import usable_ranges
from addrlabel.sources.tables import read_table


@dataclass
class Inputs:
    """Lazily read tables of one data folder (``<name>.parquet`` each)."""

    spark: SparkSession
    data_dir: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str, strict: bool = False) -> DataFrame:
        key = (name, strict)
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, self.data_dir, name, strict=strict)
        return self._cache[key]

    @property
    def events(self) -> DataFrame:
        return self.table("ip_events")

    @property
    def ranges(self) -> DataFrame:
        return self.table("ip_ranges")

    @property
    def changes(self) -> DataFrame:
        return self.table("range_changes")

    @property
    def table_splits(self) -> Splits:
        """The split points of the ``split_points`` table, as stored."""
        if "table_splits" not in self._cache:
            self._cache["table_splits"] = splits_from_table(self.table("split_points"))
        return self._cache["table_splits"]

    @property
    def splits(self) -> Splits:
        """Split points for internal bucketing: the table's points plus points
        sampled from the usable range starts and the event addresses, so that no
        bucket holds most of either.  Results do not depend on them."""
        if "splits" not in self._cache:
            starts = usable_ranges(self.ranges, distinct=False).select("ip_range_start")
            by_ranges = refine_splits(self.table_splits, starts, "ip_range_start")
            self._cache["splits"] = refine_splits(by_ranges, self.events, "source_ip", per_bucket=20_000,
                                                  max_added=2048, raw=True)
        return self._cache["splits"]

    def usable(self) -> DataFrame:
        return usable_ranges(self.ranges)

    def pieces(self, ranges: DataFrame | None = None) -> DataFrame:
        """Per-bucket segment map of ``ranges`` (default: the range table).

        Checkpointed: lookups, stitching and reports all read it, and this
        keeps their plans small.
        """
        key = ("pieces", id(ranges))
        if ranges is None and key in self._cache:
            return self._cache[key]
        out = segment_pieces(self.ranges if ranges is None else ranges, self.splits)
        if ranges is None:
            self._cache[key] = out
        return out

    def segments(self, ranges: DataFrame | None = None) -> DataFrame:
        return stitch(self.pieces(ranges), self.splits, ["company_id", "company_priority"])
