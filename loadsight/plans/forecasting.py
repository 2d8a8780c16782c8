"""Day-ahead forecasting in batch: many areas and origin dates in one plan.

Plan targets -> judge and parse weather payloads -> inference rows ->
calendar and thermal features -> robust scaling -> champion prediction ->
forecast rows with lineage -> batch checks -> analytics -> forecast store.

The predicting model is the saved one behind the champion alias of the area,
and every forecast row names its version and run id. An area whose champion
was never saved gets no forecast; no other model stands in.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsight.functions.hours import iso_instant_text
from loadsight.operators import forecasts, history, saved_models
from loadsight.session import use_utc, work_root
from loadsight.sources import forecast_store, payloads
from loadsight.sources.model_registry import ModelRegistry
from loadsight.sources.tables import Tables


def saved_champions(saved: ModelRegistry) -> DataFrame:
    """Per area: the saved model behind the champion alias, with its name, version and run id."""
    models = saved_models.aliased_models(saved.events, saved.models).where(F.col("alias") == "champion")
    return models.select("area_id", "model_name", F.col("version_label").alias("model_version"), "run_id",
                         *saved_models.MODEL_COLUMNS)


def predict_hours(inference: DataFrame, saved: ModelRegistry) -> DataFrame:
    """Predict inference hours with the saved model behind their area's champion alias.

    Adds the model's name, version and run id. Batches with fewer predictions than hours are dropped.
    """
    predicted = saved_models.answer(inference, saved_champions(saved), "area_id", saved.trees)
    return _count_checked(inference, predicted.withColumnRenamed("run_id", "model_run_id"))


def _count_checked(inference: DataFrame, predicted: DataFrame) -> DataFrame:
    """Predicted rows of batches whose prediction count equals their input count."""
    wanted = inference.groupBy("payload_id").agg(F.count(F.lit(1)).alias("_in"))
    got = predicted.groupBy("payload_id").agg(F.count(F.lit(1)).alias("_out"))
    good = wanted.join(got, "payload_id").where(F.col("_in") == F.col("_out")).select("payload_id")
    return predicted.join(good, "payload_id", "left_semi")


def batch_predict(spark: SparkSession, tables_dir: str, registry_dir: str | None = None) -> DataFrame:
    """One prediction per inference hour of every accepted weather payload; short batches are dropped.

    ``registry_dir`` names the folder of models that were trained and registered since the stored ones.
    """
    use_utc(spark)
    t = Tables(spark, tables_dir)
    inference = payloads.weather_to_inference(payloads.parse_weather_hours(t.weather_payloads))
    return predict_hours(inference, ModelRegistry(t, registry_dir)).select(
        "payload_id", "area_id", "target_date", "Date", "Hr_End", "Dry_Bulb", "Dew_Point", "Predicted_Load_MW",
        "model_name", "model_version")


def build_forecasts(spark: SparkSession, tables_dir: str, today: dt.date = history.DEFAULT_TODAY,
                    registry_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(hourly forecast rows, run records) for every plannable (area, origin) with accepted weather."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    weather = t.weather_payloads
    planned = history.plan_targets(weather.select("area_id", "origin_date"), today).where(F.col("verdict") == "ok")
    ok = payloads.weather_batch_verdicts(weather).where(F.col("verdict") == "ok").select("payload_id")
    # The newest accepted payload per (area, origin) feeds the forecast.
    newest = Window.partitionBy("area_id", "origin_date").orderBy(F.col("requested_at").desc(), F.col("payload_id").desc())
    chosen = (weather.join(ok, "payload_id", "left_semi").join(planned.select("area_id", "origin_date"),
                                                               ["area_id", "origin_date"], "left_semi")
              .withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1).drop("_rank"))
    inference = payloads.weather_to_inference(payloads.parse_weather_hours(chosen))
    predicted = predict_hours(inference, ModelRegistry(t, registry_dir))
    meta = chosen.select("payload_id", "origin_date", "weather_source", F.col("requested_at").alias("generated_at"))
    rows = predicted.join(meta, "payload_id")
    fid = F.concat(F.lit("fc_"), F.date_format("target_date", "yyyyMMdd"), F.lit("_"),
                   F.substring(F.sha2(F.concat_ws("|", F.col("area_id").cast("string"), F.col("origin_date").cast("string"),
                                                  F.col("payload_id").cast("string"),
                                                  F.coalesce("model_version", F.lit(""))), 256), 1, 12))
    hourly = rows.select(
        fid.alias("forecast_id"), "area_id", "Date", "Hr_End", "Predicted_Load_MW", "Dry_Bulb", "Dew_Point",
        "origin_date", "target_date", "weather_source", "model_version", "model_run_id",
        F.lit("champion").alias("model_alias"), "generated_at")
    return hourly, run_records(hourly)


def run_records(hourly: DataFrame) -> DataFrame:
    """One run record per forecast from its hourly rows (metadata is single-valued per forecast)."""
    return hourly.groupBy("forecast_id").agg(
        F.first("area_id").alias("area_id"), F.first("origin_date").alias("origin_date"),
        F.first("target_date").alias("target_date"), F.first("generated_at").alias("_g"),
        F.first("model_version").alias("model_version"), F.first("model_run_id").alias("model_run_id"),
        F.first("model_alias").alias("model_alias"), F.first("weather_source").alias("weather_source")
    ).withColumn("generated_at", iso_instant_text(F.col("_g"))).drop("_g")


def day_ahead_forecast_batch(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                             today: dt.date = history.DEFAULT_TODAY, registry_dir: str | None = None) -> DataFrame:
    """Forecast every plannable (area, origin) at once, store new forecasts, return their run summaries."""
    hourly, _ = build_forecasts(spark, tables_dir, today, registry_dir)
    folder_key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    store = store_dir or f"{work_root(spark)}/forecast_store/{folder_key}"
    return forecast_store.store_forecasts(hourly, lambda rows: forecasts.run_summary(run_records(rows), rows), store)
