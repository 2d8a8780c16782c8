"""Run log of stored forecasts: one row per tag, parameter or metric, and the tracking ids given to runs.

Both tables only grow. A forecast keeps the id it was first linked with, and
an entry already in the log is not written again, so a stopped run can simply
be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.sources.forecast_store import link_tracking
from loadsight.sources.tables import read_or_empty

LINKS = "forecast_id string, tracking_run_id string"
ENTRIES = ("forecast_id string, tracking_run_id string, kind string, name string, text_value string, "
           "metric_value double")


def read_log(spark: SparkSession, store_dir: str) -> DataFrame:
    """All entries of the run log."""
    return read_or_empty(spark, f"{store_dir}/entries", ENTRIES)


def linked_runs(runs: DataFrame, store_dir: str) -> DataFrame:
    """The stored runs with the tracking ids linked so far."""
    return link_tracking(runs, read_or_empty(runs.sparkSession, f"{store_dir}/links", LINKS))[0]


def add_links(runs: DataFrame, links: DataFrame, store_dir: str) -> None:
    """Store tracking ids for runs; a link to a forecast that has no stored run is an error, and none is stored."""
    unknown = [row["forecast_id"] for row in link_tracking(runs, links)[1].limit(5).collect()]
    if unknown:
        raise ValueError(f"no stored run for forecast {', '.join(map(str, unknown))}")
    links.write.mode("append").parquet(f"{store_dir}/links")


def add_entries(entries: DataFrame, store_dir: str) -> None:
    """Append the entries that the log does not have yet."""
    known = read_log(entries.sparkSession, store_dir).select("forecast_id", "kind", "name")
    entries.join(known, ["forecast_id", "kind", "name"], "left_anti").select(
        "forecast_id", "tracking_run_id", "kind", "name", "text_value", "metric_value"
    ).write.mode("append").parquet(f"{store_dir}/entries")
