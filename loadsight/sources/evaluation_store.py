"""Evaluations table: one row per ready forecast, appended once.

A batch or backfill run appends the ready evaluations whose forecast_id is
not stored yet; incomplete forecasts are not stored, so a later run (with more
actual-load payloads) evaluates them again. Each write carries a write_id and
a small manifest names the committed writes, so a run stopped mid-way leaves
nothing visible and its retry appends each forecast once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.sources.tables import read_if_stored


def read_evaluations(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """Committed evaluation rows (None before the first commit)."""
    rows, commits = read_if_stored(spark, f"{store_dir}/rows"), read_if_stored(spark, f"{store_dir}/commits")
    if rows is None or commits is None:
        return None
    return rows.join(commits.select("write_id"), "write_id", "left_semi").drop("write_id")


def append_evaluations(evaluated: DataFrame, store_dir: str) -> DataFrame:
    """Append ready evaluations not stored yet; return the rows this call appended."""
    spark = evaluated.sparkSession
    write_id = uuid.uuid4().hex
    stored = read_evaluations(spark, store_dir)
    ready = evaluated.where(F.col("status") == "ready").drop("status")
    new = ready if stored is None else ready.join(stored.select("forecast_id"), "forecast_id", "left_anti")
    new.withColumn("write_id", F.lit(write_id)).write.mode("append").parquet(f"{store_dir}/rows")
    spark.createDataFrame([(write_id,)], "write_id string").write.mode("append").parquet(f"{store_dir}/commits")
    rows = spark.read.parquet(f"{store_dir}/rows")
    return rows.where(F.col("write_id") == write_id).drop("write_id")
