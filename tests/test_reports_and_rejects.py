"""Approximate quantiles, rejected batches, column checks and the tuned polynomial model, with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np

from loadsight.operators import evaluation, forecasts, readings, telemetry
from loadsight.plans import evaluation as evaluation_jobs
from loadsight.sources import forecast_store, landing, payloads

from .conftest import tables_dir

DAY = dt.date(2024, 5, 6)


def test_approximate_quantiles_are_exact_below_their_accuracy(spark):
    errors = spark.createDataFrame([(1 + i % 2, float(i)) for i in range(1, 101)], "area_id long, abs_error_mw double")
    areas = spark.createDataFrame([(1, "north"), (2, "north"), (3, "south")], "area_id long, region string")
    assert [tuple(r) for r in evaluation.error_quantiles_approx(errors, areas).collect()] == [("north", 100, 50.0, 80.0, 95.0)]
    facts = spark.createDataFrame([("/predict", i / 100) for i in range(1, 101)] + [("/health", 0.5)],
                                  "endpoint string, duration_s double")
    found = {r["endpoint"]: tuple(r)[1:] for r in telemetry.latency_quantiles_approx(facts).collect()}
    assert found == {"/predict": (100, 0.5, 0.95, 0.99), "/health": (1, 0.5, 0.5, 0.5)}


def test_rejected_forecasts_name_their_reasons(spark):
    rows = []
    for name, loads, versions in (("good", [1.0, 2.0], ["v1", "v1"]), ("nan", [float("nan"), 2.0], ["v1", "v1"]),
                                  ("mixed", [1.0, 2.0], ["v1", "v2"]), ("both", [-1.0, 2.0], ["v1", "v2"])):
        rows += [(name, 1, DAY, h + 1, loads[h], 60.0, 50.0, DAY, DAY, "w", versions[h], "r", "champion", dt.datetime(2024, 5, 5))
                 for h in range(2)]
    hourly = spark.createDataFrame(rows, "forecast_id string, area_id long, Date date, Hr_End int, Predicted_Load_MW double, "
                                         "Dry_Bulb double, Dew_Point double, origin_date date, target_date date, weather_source "
                                         "string, model_version string, model_run_id string, model_alias string, generated_at timestamp")
    found = {r["forecast_id"]: (r["hours"], r["reasons"]) for r in forecasts.rejected_forecasts(hourly).collect()}
    assert found == {"nan": (2, ["bad_prediction"]), "mixed": (2, ["multi_valued"]),
                     "both": (2, ["bad_prediction", "multi_valued"])}


def test_weather_batches_with_nulls_are_rejected_whole(spark):
    at = dt.datetime(2024, 5, 6, 3)
    hours = spark.createDataFrame(
        [(1, 7, DAY, DAY, "w", at, 60.0, 50.0), (2, 7, DAY, DAY, "w", at, None, 50.0), (2, 7, DAY, DAY, "w", at, 60.0, None),
         (2, 7, DAY, DAY, "w", at, 60.0, 50.0)],
        "payload_id long, area_id long, origin_date date, target_date date, weather_source string, timestamp timestamp, "
        "Dry_Bulb double, Dew_Point double")
    rejects = payloads.weather_inference_rejects(hours).collect()
    assert [(r["payload_id"], r["bad_columns"]) for r in rejects] == [(2, ["Dew_Point", "Dry_Bulb"])]
    assert [r["payload_id"] for r in payloads.weather_to_inference(hours).collect()] == [1]


def test_inference_batches_stand_together_in_order_of_hours(spark):
    rows = [(r["payload_id"], r["Date"], r["Hr_End"]) for r in evaluation_jobs.weather_to_inference(spark, tables_dir("sf0.001")).collect()]
    changes = sum(a[0] != b[0] for a, b in zip(rows, rows[1:]))
    assert changes == len({r[0] for r in rows}) - 1
    assert all(a[0] != b[0] or a[1:] <= b[1:] for a, b in zip(rows, rows[1:]))


def test_columns_outside_the_allowed_list_are_dropped_and_new_ones_filled(spark):
    raw = landing.read_years(spark, [f"{tables_dir('sf0.001')}/load_readings.parquet"])
    kept, dropped = readings.purge_leakage(raw)
    assert kept.columns == ["area_id", "region", "Date", "Hr_End", "Dry_Bulb", "Dew_Point", "System_Load"] and dropped == 2
    wider = forecast_store.evolve_schema(kept.limit(1), [("region", "string"), ("reviewed", "boolean")])
    assert wider.dtypes[-1] == ("reviewed", "boolean") and wider.first()["reviewed"] is None


def _ridge(x: np.ndarray, y: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    centred = x - x.mean(0)
    weights = np.linalg.solve(centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    return y.mean() - x.mean(0) @ weights, weights
