"""Regional accuracy, baseline skill, drift verdicts and the run log, on small cases with known answers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadsight.operators import drift, evaluation
from loadsight.plans import monitoring, readings
from loadsight.sources import run_log
from loadsight.sources.tables import read_table

from .conftest import tables_dir

DAY = dt.date(2024, 5, 6)
HOURS = ("forecast_id string, area_id long, Date date, Hr_End int, Predicted_Load_MW double, Actual_Load_MW double, "
         "abs_error_mw double, DayOfWeek int, Is_Holiday int")


def _hour(forecast: str, area: int, hour: int, predicted: float, actual: float):
    return forecast, area, DAY, hour, predicted, actual, abs(predicted - actual), 0, 0


def test_errors_of_areas_offset_in_their_region(spark):
    rows = spark.createDataFrame([
        _hour("a", 1, 1, 110.0, 100.0), _hour("b", 2, 1, 190.0, 200.0),
        _hour("a", 1, 2, 100.0, 100.0), _hour("a", 1, 2, 120.0, 100.0), _hour("b", 2, 2, 190.0, 200.0),
        _hour("c", 3, 1, 50.0, 0.0)], HOURS)
    areas = spark.createDataFrame([(1, "north"), (2, "north"), (3, "south")], "area_id long, region string")
    found = {r["region"]: r for r in evaluation.regional_accuracy(rows, areas).collect()}
    north, south = found["north"], found["south"]
    assert (north["areas"], north["hours"], north["mae_mw"], north["bias_mw"]) == (2, 2, 0.0, 0.0)
    assert (north["predicted_peak_mw"], north["predicted_peak_hour"], north["actual_peak_hour"]) == (300.0, 1, 1)
    assert (south["areas"], south["mae_mw"], south["mape_percent"]) == (1, 50.0, None)


def test_skill_leaves_out_hours_without_baseline(spark):
    rows = spark.createDataFrame([_hour("a", 1, 1, 105.0, 100.0), _hour("a", 1, 2, 900.0, 100.0),
                                  _hour("b", 2, 1, 105.0, 100.0)], HOURS)
    baseline = spark.createDataFrame([(1, 0, 1, 0, 120.0), (2, 0, 1, 0, 100.0)],
                                     "area_id long, DayOfWeek int, Hr_End int, Is_Holiday int, mean_load double")
    found = {r["area_id"]: r for r in evaluation.baseline_skill(rows, baseline).collect()}
    assert (found[1]["hours"], found[1]["forecast_mae_mw"], found[1]["baseline_mae_mw"], found[1]["skill"]) == (1, 5.0, 20.0, 0.75)
    assert found[2]["skill"] is None


def test_verdict_of_shifted_steady_and_new_areas(spark):
    days = [DAY + dt.timedelta(days=i) for i in range(60)]
    rows = [(1, drift.PREDICTION, day, float(i % 10 + (100 if i >= 53 else 0))) for i, day in enumerate(days)]
    rows += [(2, drift.PREDICTION, day, 5.0) for day in days]
    rows += [(3, drift.PREDICTION, DAY, 5.0)]
    values = spark.createDataFrame(rows, "area_id long, feature string, Date date, x double")
    counts = drift.earlier_and_latest(values)
    sides = {r["area_id"]: (r["earlier"], r["latest"])
             for r in counts.groupBy("area_id").agg(F.sum("r").alias("earlier"), F.sum("c").alias("latest")).collect()}
    assert sides == {1: (53, 7), 2: (53, 7), 3: (0, 1)}
    areas = spark.createDataFrame([(1,), (2,), (3,), (4,)], "area_id long")
    found = {r["area_id"]: r for r in drift.area_verdicts(areas, drift.psi(counts)).collect()}
    assert [found[i]["prediction_drift"] for i in (1, 2, 3, 4)] == [True, False, False, False]
    assert found[2]["prediction_psi"] == 0.0 and found[3]["prediction_psi"] is None
    assert (found[4]["drifted_features"], found[4]["drift_share"], found[4]["data_drift"]) == (0, None, False)


def test_run_log_links_each_run_once_and_reruns_add_nothing(spark, tmp_path):
    folder, store = tables_dir("sf0.001"), str(tmp_path / "log")
    runs = read_table(spark, folder, "forecast_runs")
    first = sorted(monitoring.forecast_run_log(spark, folder, store).collect(), key=str)
    assert sorted(monitoring.forecast_run_log(spark, folder, store).collect(), key=str) == first
    ids = {r["forecast_id"]: r["tracking_run_id"] for r in first}
    assert None not in ids.values() and len(set(ids.values())) == len(ids)
    linked = {r["forecast_id"]: r for r in run_log.linked_runs(runs, store).collect()}
    for row in runs.collect():
        after = linked[row["forecast_id"]].asDict()
        before = row.asDict()
        if before["tracking_run_id"] is None and row["forecast_id"] in ids:
            before["tracking_run_id"] = ids[row["forecast_id"]]
        assert after == before


def test_link_to_unknown_forecast_fails(spark, tmp_path):
    runs = read_table(spark, tables_dir("sf0.001"), "forecast_runs")
    links = spark.createDataFrame([("no-such-forecast", "t-1")], run_log.LINKS)
    with pytest.raises(ValueError, match="no-such-forecast"):
        run_log.add_links(runs, links, str(tmp_path / "log"))
    assert run_log.linked_runs(runs, str(tmp_path / "log")).where(F.col("tracking_run_id") == "t-1").count() == 0


def test_scaling_does_not_shuffle_rows_by_area(spark):
    scaled = readings.robust_scaler_apply(spark, tables_dir("sf0.001"))
    assert "BroadcastHashJoin [area_id" in scaled._jdf.queryExecution().sparkPlan().toString()
