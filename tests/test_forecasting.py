"""Day-ahead batches and batch prediction over the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadsight.operators import forecasts
from loadsight.plans import forecasting
from loadsight.sources import payloads
from loadsight.sources.model_registry import ModelRegistry
from loadsight.sources.tables import Tables, read_table

from .conftest import tables_dir


def test_day_ahead_batch_stores_each_forecast_once(spark, tmp_path):
    d = tables_dir("sf0.01")
    store = str(tmp_path / "store")
    first = forecasting.day_ahead_forecast_batch(spark, d, store_dir=store)
    n = first.count()
    assert n > 0 and first.select("forecast_id").distinct().count() == n
    again = forecasting.day_ahead_forecast_batch(spark, d, store_dir=store)
    assert again.count() == n
    hourly, runs = forecasting.build_forecasts(spark, d)
    checks = forecasts.forecast_checks(hourly)
    assert checks.where(~F.col("valid")).count() == 0
    assert first.where(F.col("total_hours") != 24).count() == checks.where(F.col("hours") != 24).count()
    assert runs.where(F.col("target_date") != F.date_add("origin_date", 1)).count() == 0


def test_day_ahead_batch_respects_weather_availability(spark, tmp_path):
    d = tables_dir("sf0.01")
    early = forecasting.day_ahead_forecast_batch(spark, d, store_dir=str(tmp_path / "s"), today=dt.date(2024, 12, 1))
    assert early.count() == 0


def test_batch_predict_one_prediction_per_hour(spark):
    d = tables_dir("sf0.01")
    got = forecasting.batch_predict(spark, d)
    inference = payloads.weather_to_inference(payloads.parse_weather_hours(read_table(spark, d, "weather_payloads")))
    champions = forecasting.saved_champions(ModelRegistry(Tables(spark, d)))
    with_model = inference.join(champions.where("intercept IS NOT NULL").select("area_id"), "area_id", "left_semi")
    assert got.count() == with_model.count()
    assert got.where(F.isnan("Predicted_Load_MW") | F.col("Predicted_Load_MW").isNull()).count() == 0
    assert got.groupBy("payload_id", "Date", "Hr_End").count().where(F.col("count") > 1).count() == 0
