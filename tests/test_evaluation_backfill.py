"""Backfill of the evaluations table: full result, and runs over adjoining date ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadsight.plans import evaluation
from loadsight.sources import evaluation_store

from .conftest import duck, tables_dir


def test_first_run_appends_every_ready_forecast(spark):
    folder = tables_dir("sf0.001")
    found = evaluation.evaluation_backfill(spark, folder)
    wanted = duck(folder).execute(evaluation.EVALUATION_BACKFILL_SQL).fetchall()
    key = [(r[0], r[1], r[2], r[3]) for r in wanted]
    assert sorted(key) == sorted((r[0], r[1], r[2], r[3]) for r in found.collect())


def test_adjoining_ranges_store_each_forecast_once(spark, tmp_path):
    folder, store = tables_dir("sf0.001"), str(tmp_path / "evaluations")
    days = [r[0] for r in evaluation.evaluate_forecasts(spark, folder).where("status = 'ready'")
            .select("target_date").distinct().orderBy("target_date").collect()]
    middle = days[len(days) // 2]
    early = evaluation.evaluation_backfill(spark, folder, last=middle - dt.timedelta(days=1), store_dir=store)
    early_ids = {r[0] for r in early.where("outcome = 'appended'").collect()}
    evaluation.evaluation_backfill(spark, folder, first=middle, store_dir=store).collect()
    again = evaluation.evaluation_backfill(spark, folder, store_dir=store)
    outcomes = {r["outcome"]: r["count"] for r in again.groupBy("outcome").count().collect()}
    stored = evaluation_store.read_evaluations(spark, store)
    assert "appended" not in outcomes and outcomes["skipped"] == stored.count()
    assert early_ids <= {r[0] for r in again.where("outcome = 'skipped'").collect()}
    assert stored.groupBy("forecast_id").count().where(F.col("count") > 1).count() == 0
