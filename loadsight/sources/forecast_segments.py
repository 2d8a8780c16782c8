"""Compact forecast store: segments that are never changed, and a manifest that says which ones count.

Every write adds a segment, and compaction adds one that replaces those it has
merged. A segment counts once it is in the manifest, so readers see the same
forecasts before, during and after a compaction, a stopped job loses nothing,
and segments written meanwhile stay. Files of replaced segments are no longer
read; the storage's own retention can remove them.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadsight.session import written_once
from loadsight.sources.tables import FORECAST_HOURLY, FORECAST_RUNS, read_or_empty

MANIFEST = "segment string, replaces array<string>"


class ForecastSegments:
    """Run records and hourly rows of forecasts in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def segments(self) -> list[str]:
        """The segments that count now; compaction keeps their number small."""
        rows = read_or_empty(self.spark, f"{self.folder}/manifest", MANIFEST).collect()
        replaced = {x for row in rows for x in row.replaces}
        return sorted(row.segment for row in rows if row.segment not in replaced)

    def _read(self, name: str, schema: T.StructType, segments: list[str] | None = None) -> DataFrame:
        parts = [self.spark.read.schema(schema).parquet(f"{self.folder}/{x}/{name}").select(*schema.names)
                 for x in (self.segments() if segments is None else segments)]
        return functools.reduce(DataFrame.union, parts, self.spark.createDataFrame([], schema))

    def runs(self) -> DataFrame:
        """Run records of all stored forecasts."""
        return self._read("runs", FORECAST_RUNS)

    def hourly(self) -> DataFrame:
        """Hourly rows as stored, also those without a run record."""
        return self._read("hourly", FORECAST_HOURLY)

    def forecast_hours(self, forecast_id: str) -> DataFrame:
        """Hourly rows of one forecast; Bloom filters on the id spare the scan most row groups."""
        return self.hourly().where(F.col("forecast_id") == forecast_id)

    def _commit(self, runs: DataFrame, hourly: DataFrame, replaces: list[str]) -> str:
        segment = uuid.uuid4().hex
        runs.write.parquet(f"{self.folder}/{segment}/runs")
        # Rebalancing merges small partitions and splits those of a date with very many rows.
        (hourly.hint("rebalance", "target_date").sortWithinPartitions("target_date", "forecast_id", "Date", "Hr_End")
         .write.option("parquet.bloom.filter.enabled#forecast_id", "true").partitionBy("target_date")
         .parquet(f"{self.folder}/{segment}/hourly"))
        self.spark.createDataFrame([(segment, replaces)], MANIFEST).write.mode("append").parquet(f"{self.folder}/manifest")
        return segment

    def add(self, runs: DataFrame, hourly: DataFrame) -> None:
        """Store forecasts that the store does not have yet."""
        known = self.runs().select("forecast_id")
        self._commit(runs.join(known, "forecast_id", "left_anti").select(*FORECAST_RUNS.names),
                     hourly.join(known, "forecast_id", "left_anti").select(*FORECAST_HOURLY.names), [])

    def compact(self) -> DataFrame:
        """Merge all segments and leave out hourly rows without a run record; reports the rows per target date."""
        merged = self.segments()
        runs, hourly = self._read("runs", FORECAST_RUNS, merged), self._read("hourly", FORECAST_HOURLY, merged)
        owned = runs.select("forecast_id").distinct()
        new = self._commit(runs, hourly.join(owned, "forecast_id", "left_semi"), merged)
        before = hourly.groupBy("target_date").agg(F.count("*").alias("rows_before"))
        after = self._read("hourly", FORECAST_HOURLY, [new]).groupBy("target_date").agg(
            F.count("*").alias("rows_after"), F.countDistinct("forecast_id").alias("forecasts_after"))
        left = before.join(after, before["target_date"].eqNullSafe(after["target_date"]), "left")
        rows_after = F.coalesce("rows_after", F.lit(0))
        return written_once(left.select(before["target_date"], "rows_before", (F.col("rows_before") - rows_after).alias("rows_removed"),
                                        rows_after.alias("rows_after"), F.coalesce("forecasts_after", F.lit(0)).alias("forecasts_after")),
                            "compaction-report")
