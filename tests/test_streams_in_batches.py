"""Stream jobs over a table of several files, one file per micro-batch and in mixed order."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loadsight.plans import evaluation, telemetry
from loadsight.sources import payloads
from loadsight.sources.tables import SCHEMAS, read_table
from loadsight.streaming import jobs

from .conftest import assert_same_rows, tables_dir


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> str:
    """The stored tables as folders; streamed ones have four files that mix old and new rows."""
    target = str(tmp_path_factory.mktemp("folders"))
    source = tables_dir("sf0.001")
    for name in SCHEMAS:
        table = read_table(spark, source, name)
        streamed = name in ("request_log", "forecast_runs", "actual_payloads")
        (table.repartition(4, F.rand(3)) if streamed else table).write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_request_events_are_kept_once(spark, folders):
    got = jobs.request_dedup_stream(spark, folders, files_per_batch=1)
    want = read_table(spark, folders, "request_log").distinct()
    assert_same_rows(got, _rows(want.select(*got.columns)))
    assert jobs.request_dedup_stream(spark, folders).count() == want.count()


def test_telemetry_counts_every_event(spark, folders):
    got = jobs.telemetry_stream(spark, folders, files_per_batch=1)
    log = read_table(spark, folders, "request_log").dropDuplicates(["event_id"])
    kept = log.where(~F.split("path", r"\?", 2).getItem(0).endswith("/metrics")
                     & (F.col("received_at") <= F.col("ts") + F.expr("INTERVAL 10 MINUTES")))
    want = kept.groupBy(F.date_trunc("minute", "ts").alias("window_start"), "service").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.coalesce("status", F.lit(500)).between(500, 599)).alias("errors_5xx"))
    assert_same_rows(got.drop("error_rate_percent"), _rows(want))


def test_every_ready_forecast_is_evaluated_once(spark, folders):
    got = jobs.evaluate_stream(spark, folders, files_per_batch=1)
    want = evaluation.evaluate_forecasts(spark, folders).where(F.col("status") == "ready")
    assert sorted(r.forecast_id for r in got.collect()) == sorted(r.forecast_id for r in want.collect())


def test_entries_are_kept_only_while_forecasts_wait(spark, folders):
    jobs.evaluate_stream(spark, folders, files_per_batch=1)
    statuses = evaluation.evaluate_forecasts(spark, folders).where("status IN ('incomplete', 'no_actuals')")
    open_days = read_table(spark, folders, "forecast_hourly").join(statuses, "forecast_id", "left_semi").select("area_id", "Date").distinct()
    kept = [jobs.waiting_entries(spark, folders, batch) for batch in range(4)]
    assert kept[3].join(open_days, ["area_id", "Date"], "left_anti").count() == 0
    entries = payloads.actual_entries(read_table(spark, folders, "actual_payloads"), read_table(spark, folders, "areas"))
    assert 0 < kept[3].count() < entries.count() / 2


def test_only_the_folders_of_the_arrival_dates_are_read(spark, folders):
    jobs.request_dedup_stream(spark, folders, files_per_batch=1)
    path = f"{jobs.job_dir(spark, 'request_dedup', folders)}/events"
    day = read_table(spark, folders, "request_log").agg(F.to_date(F.min("received_at"))).first()[0]
    read = jobs.stored_events(spark, path, [day])
    assert read.count()
    plan = read._jdf.queryExecution().executedPlan().toString()
    assert "arrived" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_health_windows_do_not_depend_on_batches_and_are_given_out_once(spark, folders):
    first = jobs.service_health_stream(spark, folders, files_per_batch=1)
    rows = _rows(first)
    batch = telemetry.health_score_5m(spark, folders)
    late = read_table(spark, folders, "request_log").where(F.col("received_at") > F.col("ts") + F.expr("INTERVAL 10 MINUTES"))
    minutes = late.select(F.explode(F.expr("sequence(0, 4)")).alias("k"), "ts", "service").select(
        (F.date_trunc("minute", "ts") - F.make_dt_interval(mins=F.col("k"))).alias("window_start"), "service").distinct()
    on_time = batch.join(minutes, ["window_start", "service"], "left_anti")
    same = first.join(minutes, ["window_start", "service"], "left_anti")
    assert_same_rows(same.select(*on_time.columns), _rows(on_time))
    stored = spark.read.parquet(f"{jobs.job_dir(spark, 'service_health', folders)}/windows")
    assert 0 < stored.count() < len(rows)
    assert_same_rows(jobs.service_health_stream(spark, folders), rows)  # nothing new: the same windows
    again = spark.read.parquet(f"{jobs.job_dir(spark, 'service_health', folders)}/windows")
    assert again.count() == again.select("window_start", "service").distinct().count() == stored.count()
