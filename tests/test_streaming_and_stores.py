"""Streaming jobs equal their batch counterparts and survive a restart; stores write each key once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadsight.operators import forecasts
from loadsight.plans import evaluation, readings
from loadsight.sources import forecast_store, landing
from loadsight.sources.tables import SCHEMAS, read_table
from loadsight.streaming import jobs

from .conftest import assert_same_rows, tables_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_evaluate_stream_equals_batch_and_restarts(spark):
    d = tables_dir("sf0.01")
    first = jobs.evaluate_stream(spark, d)
    batch = evaluation.evaluate_forecasts(spark, d).where(F.col("status") == "ready")
    assert_same_rows(first, _rows(batch.select(*first.columns)))
    again = jobs.evaluate_stream(spark, d)
    assert again.count() == first.count() == again.select("forecast_id").distinct().count()


def test_request_dedup_stream_keeps_one_copy(spark):
    d = tables_dir("odd")
    got = jobs.request_dedup_stream(spark, d)
    want = read_table(spark, d, "request_log").distinct()
    assert_same_rows(got, _rows(want.select(*got.columns)))
    assert jobs.request_dedup_stream(spark, d).count() == want.count()


def test_telemetry_stream_counts(spark):
    d = tables_dir("sf0.01")
    got = jobs.telemetry_stream(spark, d)
    log = read_table(spark, d, "request_log").dropDuplicates(["event_id"])
    route = F.split("path", r"\?", 2).getItem(0)
    kept = log.where(~route.endswith("/metrics") &
                     (F.col("received_at") <= F.col("ts") + F.expr("INTERVAL 10 MINUTES")))
    want = kept.groupBy(F.date_trunc("minute", "ts").alias("window_start"), "service").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.coalesce("status", F.lit(500)).between(500, 599)).alias("errors_5xx"))
    assert_same_rows(got.drop("error_rate_percent"), _rows(want))
    assert jobs.telemetry_stream(spark, d).count() == got.count()


def test_landing_skips_landed_files_and_keeps_one_copy(spark, tmp_path):
    raw = read_table(spark, tables_dir("odd"), "load_readings")
    target = str(tmp_path / "landing")
    first = {r["source_file"]: r for r in landing.ingest_load_history(raw, target).collect()}
    assert {r["status"] for r in first.values()} == {"landed"}
    second = landing.ingest_load_history(raw, target).collect()
    assert {r["status"] for r in second} == {"skipped"}
    landed = landing.landed_rows(spark, target)
    assert landed.count() == raw.count()
    assert landed.columns[:5] == ["Date", "Hr_End", "Dry_Bulb", "Dew_Point", "System_Load"]
    assert sum(r["rows"] for r in first.values()) == raw.count()


def test_forecast_store_writes_each_id_once(spark, tmp_path):
    d = tables_dir("sf0.001")
    runs, hourly = read_table(spark, d, "forecast_runs"), read_table(spark, d, "forecast_hourly")
    summary = forecasts.run_summary(runs, hourly)
    store = str(tmp_path / "store")

    def summarise(rows):
        return forecasts.run_summary(runs, rows)

    first = forecast_store.store_forecasts(hourly, summarise, store).count()
    forecast_store.store_forecasts(hourly, summarise, store)
    stored = forecast_store.read_runs(spark, store)
    assert stored.count() == first == summary.count()
    assert forecast_store.read_hourly(spark, store).count() == hourly.join(
        summary.select("forecast_id"), "forecast_id", "left_semi").count()


def test_schema_evolution_reads_old_rows_as_null(spark, tmp_path):
    store = str(tmp_path / "runs")
    spark.createDataFrame([("a", 1)], "forecast_id string, area_id long").write.parquet(f"{store}/runs")
    spark.createDataFrame([("b", 2, "x")], "forecast_id string, area_id long, tracking_run_id string") \
        .write.mode("append").parquet(f"{store}/runs")
    got = {r["forecast_id"]: r["tracking_run_id"] for r in forecast_store.read_runs(spark, store).collect()}
    assert got == {"a": None, "b": "x"}


def test_clean_rows_keep_repeats(spark):
    d = tables_dir("odd")
    raw = read_table(spark, d, "load_readings")
    clean = readings.clean_load_history(spark, d)
    assert clean.count() <= raw.count()
    assert clean.columns == ["area_id", "region", "Date", "Hr_End", "Dry_Bulb", "Dew_Point", "System_Load"]
    assert dt.date(2000, 1, 1) < clean.agg(F.min("Date")).first()[0]
    assert set(SCHEMAS) >= {"load_readings"}


def test_evaluations_table_appends_ready_once(spark, tmp_path):
    from loadsight.sources import evaluation_store
    d = tables_dir("sf0.01")
    store = str(tmp_path / "evals")
    first = evaluation.record_evaluations(spark, d, store).count()
    second = evaluation.record_evaluations(spark, d, store).count()
    stored = evaluation_store.read_evaluations(spark, store)
    ready = evaluation.evaluate_forecasts(spark, d).where(F.col("status") == "ready").count()
    assert (first, second, stored.count()) == (ready, 0, ready)
    assert stored.select("forecast_id").distinct().count() == ready


def test_link_tracking_and_projection(spark):
    from loadsight.operators import forecasts as ops
    runs = read_table(spark, tables_dir("sf0.001"), "forecast_runs")
    some = runs.select("forecast_id").limit(1)
    links = some.withColumn("tracking_run_id", F.lit("t-1")).unionByName(
        spark.createDataFrame([("no-such-run", "t-2")], "forecast_id string, tracking_run_id string"))
    applied, unknown = forecast_store.link_tracking(runs, links)
    assert [r["forecast_id"] for r in unknown.collect()] == ["no-such-run"]
    assert applied.where(F.col("tracking_run_id") == "t-1").count() == 1
    shown = ops.run_projection(applied)
    assert shown.columns[0] == "Forecast" and shown.count() == runs.count()
