"""Forecast store: hourly rows partitioned by target date plus an append-only run summary table.

Writes are idempotent per forecast_id: ids already in the summary are never
written again. Each write carries a write_id; hourly rows are written before
their summary rows, and readers take a run's hourly rows only from the write
its summary row names, so rows of an interrupted write stay invisible and a retry
stores each run exactly once. Columns added later are read as nullable through
``mergeSchema`` without rewriting old files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.session import written_once
from loadsight.sources.tables import read_if_stored


def evolve_schema(df: DataFrame, wanted: DataFrame | list[tuple[str, str]]) -> DataFrame:
    """Add the columns a newer schema has and ``df`` lacks, as typed nulls (old rows stay as they are)."""
    pairs = [(f.name, f.dataType.simpleString()) for f in wanted.schema.fields] \
        if isinstance(wanted, DataFrame) else wanted
    out = df
    for name, dtype in pairs:
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast(dtype))
    return out


def link_tracking(runs: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set tracking_run_id on the runs named in ``links`` (forecast_id, tracking_run_id).

    Returns (runs with the links applied, links whose forecast_id has no run);
    the second frame must be empty for the links to be valid.
    """
    latest = links.groupBy("forecast_id").agg(F.max("tracking_run_id").alias("_link"))
    applied = (runs.join(latest, "forecast_id", "left")
               .withColumn("tracking_run_id", F.coalesce("_link", "tracking_run_id")).drop("_link"))
    unknown = links.join(runs.select("forecast_id"), "forecast_id", "left_anti")
    return applied.select(*runs.columns), unknown


def read_runs(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The stored run summaries (None before the first write)."""
    return read_if_stored(spark, f"{store_dir}/runs")


def read_hourly(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """Stored hourly rows of runs that have a summary row."""
    hourly = read_if_stored(spark, f"{store_dir}/hourly")
    runs = read_runs(spark, store_dir)
    if hourly is None or runs is None:
        return None
    return hourly.join(runs.select("forecast_id", "write_id"), ["forecast_id", "write_id"], "left_semi")


def store_forecasts(hourly: DataFrame, summarise, store_dir: str) -> DataFrame:
    """Store a batch of forecasts; return the run summaries of this batch as stored.

    ``summarise`` builds the run summary from hourly rows. The batch's hourly
    rows are computed once. Only forecasts with a summary that are not stored
    yet are added: their hourly rows first, tagged with this write's id, then
    the summary rows that name this write. So storing a batch again adds
    nothing, and rows of a stopped write stay invisible.
    """
    spark = hourly.sparkSession
    write_id = F.lit(uuid.uuid4().hex).alias("write_id")
    batch = written_once(hourly, "forecast-batch")
    summary = written_once(summarise(batch), "forecast-summary")
    existing = read_runs(spark, store_dir)
    new = summary if existing is None else summary.join(existing.select("forecast_id"), "forecast_id", "left_anti")
    new = written_once(new, "new-forecasts")
    (batch.join(new.select("forecast_id"), "forecast_id", "left_semi").select(*batch.columns, write_id)
     .write.mode("append").partitionBy("target_date").parquet(f"{store_dir}/hourly"))
    new.select("*", write_id).write.mode("append").parquet(f"{store_dir}/runs")
    stored = read_runs(spark, store_dir)
    if stored is None:
        return summary.where(F.lit(False))
    return stored.join(summary.select("forecast_id"), "forecast_id", "left_semi")
