"""Hand-built rows for the cases the stored tables rarely or never show."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from loadsight.functions.calendar import holiday_rows
from loadsight.functions.hours import hour_ending_digits, parse_time_text
from loadsight.operators import evaluation, forecasts, readings, registry, splits, telemetry
from loadsight.sources import payloads
from loadsight.sources.tables import SCHEMAS

D = dt.date
TS = dt.datetime


def _readings(spark, rows):
    full = [(1, "R", D(2024, 1, 1), h, t, dp, load, "f.xlsx", TS(2024, 1, 2)) for h, t, dp, load in rows]
    return spark.createDataFrame(full, SCHEMAS["load_readings"])


def test_hour_scrub(spark):
    df = spark.createDataFrame([("07",), ("7",), ("24",), ("02X",), ("7.0",), (" 07 ",), ("",)], "h string")
    got = [r[0] for r in df.select(hour_ending_digits(F.col("h"))).collect()]
    assert got == [7, 7, 24, 2, 70, 7, None]


def test_hour_without_digit_fails_the_job(spark):
    raw = _readings(spark, [("X", 50.0, 40.0, 10000.0), ("01", 50.0, 40.0, 10000.0)])
    with pytest.raises(Exception, match="without any digit"):
        readings.clean_readings(raw).collect()


def test_load_bounds_and_missing_weather(spark):
    nan = float("nan")
    raw = _readings(spark, [("01", 50.0, 40.0, 4999.99), ("02", 50.0, 40.0, 5000.0), ("03", 50.0, 40.0, 35000.0),
                            ("04", 50.0, 40.0, 35000.01), ("05", 50.0, 40.0, nan), ("06", 50.0, 40.0, None),
                            ("07", None, 40.0, 6000.0), ("08", 50.0, nan, 6000.0), ("02X", 50.0, 40.0, 7000.0)])
    kept = sorted((r["Hr_End"], r["System_Load"]) for r in readings.clean_readings(raw).collect())
    assert kept == [(2, 5000.0), (2, 7000.0), (3, 35000.0)]
    audit = readings.cleaning_audit(raw).first()
    assert (audit["initial_rows"], audit["removed_range"], audit["removed_missing"], audit["final_rows"]) == (9, 4, 2, 3)
    assert math.isclose(audit["retention_percent"], 100 * 3 / 9)


def _python_holidays(year):
    def nth(month, weekday, n):
        first = D(year, month, 1)
        return first + dt.timedelta(days=(weekday - first.weekday()) % 7 + 7 * (n - 1))

    def last_monday_may():
        d = D(year, 5, 31)
        return d - dt.timedelta(days=d.weekday())

    out = {(nth(1, 0, 3), "Martin Luther King Jr. Day"), (nth(2, 0, 3), "Washington's Birthday"),
           (last_monday_may(), "Memorial Day"), (nth(9, 0, 1), "Labor Day"), (nth(10, 0, 2), "Columbus Day"),
           (nth(11, 3, 4), "Thanksgiving")}
    fixed = [("New Year's Day", 1, 1), ("Independence Day", 7, 4), ("Veterans Day", 11, 11), ("Christmas Day", 12, 25)]
    if year >= 2021:
        fixed.append(("Juneteenth National Independence Day", 6, 19))
    for name, m, d in fixed:
        day = D(year, m, d)
        out.add((day, name))
        if day.weekday() == 5:
            out.add((day - dt.timedelta(days=1), name + " (observed)"))
        if day.weekday() == 6:
            out.add((day + dt.timedelta(days=1), name + " (observed)"))
    return out


def test_holidays_match_rules(spark):
    years = spark.createDataFrame([(y,) for y in range(2019, 2027)], "year int")
    got = {(r["holiday_date"], r["name"], r["year"]) for r in holiday_rows(years).collect()}
    want = {(d, n, y) for y in range(2019, 2027) for d, n in _python_holidays(y)}
    assert got == want
    assert (D(2021, 12, 31), "New Year's Day (observed)", 2022) in got
    assert not any(n.startswith("Juneteenth") and y == 2020 for _, n, y in got)


@pytest.mark.parametrize("n", [1, 2, 5, 15, 24, 101])
def test_split_sizes(spark, n):
    rows = [(1, "R", D(2024, 1, 1) + dt.timedelta(days=i // 24), i % 24 + 1, 50.0, 40.0, 6000.0 + i, TS(2024, 2, 1))
            for i in range(n)]
    clean = spark.createDataFrame(rows, "area_id long, region string, Date date, Hr_End int, Dry_Bulb double, "
                                        "Dew_Point double, System_Load double, loaded_at timestamp")
    got = splits.chronological_split(clean).collect()
    n_test = math.ceil(0.2 * n)
    n_val = math.ceil(0.2 * (n - n_test))
    n_train = n - n_test - n_val
    if n_train <= 0:
        assert got == []
        assert splits.rejected_areas(clean).count() == 1
        return
    by_ord = sorted((r["ordinal"], r["split"], r["System_Load"]) for r in got)
    assert [o for o, _, _ in by_ord] == list(range(1, n + 1))
    assert [s for _, s, _ in by_ord] == ["train"] * n_train + ["val"] * n_val + ["test"] * n_test
    assert [v for _, _, v in by_ord] == sorted(v for _, _, v in by_ord)


def test_folds_never_look_ahead(spark):
    rows = [(1, i + 1, "train") for i in range(23)]
    split_rows = spark.createDataFrame(rows, "area_id long, ordinal long, split string")
    folds = sorted(tuple(r) for r in splits.time_series_folds(split_rows, 3).collect())
    assert folds == [(1, 0, 8, 5, 9, 13), (1, 1, 13, 5, 14, 18), (1, 2, 18, 5, 19, 23)]


def _hourly(spark, fid, loads, hours=None, area=1):
    hours = hours or list(range(1, len(loads) + 1))
    rows = [(fid, area, D(2024, 5, 2), h, p, 60.0, 50.0, D(2024, 5, 1), D(2024, 5, 2), "archive", "v1", "r1",
             "champion", TS(2024, 5, 1, 6)) for h, p in zip(hours, loads)]
    return spark.createDataFrame(rows, SCHEMAS["forecast_hourly"])


def test_peak_ties_single_hour_and_zero_peak(spark):
    tie = forecasts.forecast_analytics(_hourly(spark, "a", [5.0, 9.0, 9.0, 1.0, 1.0])).first()
    assert (tie["peak_hour"], tie["minimum_hour"]) == (2, 4)
    assert (tie["max_ramp_up_mw"], tie["max_ramp_up_from_hour"], tie["max_ramp_up_to_hour"]) == (4.0, 1, 2)
    assert (tie["max_ramp_down_mw"], tie["max_ramp_down_to_hour"]) == (-8.0, 4)
    one = forecasts.forecast_analytics(_hourly(spark, "b", [7.0])).first()
    assert one["max_ramp_up_mw"] is None and one["max_ramp_down_to_hour"] is None and one["total_hours"] == 1
    zero = _hourly(spark, "c", [0.0, 0.0])
    z = forecasts.forecast_analytics(zero).first()
    assert z["load_factor"] is None
    summary = forecasts.forecast_analytics(zero).select("forecast_id", "peak_load_mw", "minimum_load_mw", "load_factor")
    assert {r["load_intensity_pct"] for r in forecasts.report_rows(summary, zero).collect()} == {0.0}


def test_forecast_checks_flag_bad_predictions_and_gaps(spark):
    bad = _hourly(spark, "n", [1.0, float("nan")]).unionByName(_hourly(spark, "i", [float("inf"), 2.0])) \
        .unionByName(_hourly(spark, "m", [-1.0, 3.0])).unionByName(_hourly(spark, "d", [1.0, 1.0], [1, 1]))
    checks = {r["forecast_id"]: r for r in forecasts.forecast_checks(bad).collect()}
    assert checks["n"]["bad_prediction"] and checks["i"]["bad_prediction"] and checks["m"]["bad_prediction"]
    assert not checks["n"]["valid"]
    assert checks["d"]["duplicate_hour"] and checks["d"]["missing_hour"] and checks["d"]["valid"]


def _runs(spark, ids, area=1):
    rows = [(f, area, D(2024, 5, 1), D(2024, 5, 2), "2024-05-01T06:00:00+00:00", "v1", "r1", "champion",
             "archive", "p", "q", None) for f in ids]
    return spark.createDataFrame(rows, SCHEMAS["forecast_runs"])


def _actuals(spark, rows):
    return spark.createDataFrame([(1, D(2024, 5, 2), h, a, "x") for h, a in rows],
                                 "area_id long, Date date, Hr_End int, Actual_Load_MW double, BeginDate string")


def test_evaluation_statuses_and_zero_actual(spark):
    hourly = (_hourly(spark, "ready", [10.0, 20.0]).unionByName(_hourly(spark, "part", [1.0, 1.0, 1.0]))
              .unionByName(_hourly(spark, "nan", [float("nan"), 1.0])))
    acts = _actuals(spark, [(1, 0.0), (2, 25.0)])
    out = {r["forecast_id"]: r for r in evaluation.evaluate(_runs(spark, ["ready", "part", "nan"]), hourly, acts).collect()}
    assert out["ready"]["status"] == "ready" and out["ready"]["matched_hours"] == 2
    assert math.isclose(out["ready"]["mae_mw"], 7.5) and math.isclose(out["ready"]["bias_mw"], 2.5)
    assert math.isclose(out["ready"]["mape_percent"], 20.0)  # the zero actual is skipped
    assert out["part"]["status"] == "incomplete" and out["part"]["mae_mw"] is None
    assert out["nan"]["status"] == "invalid"
    none = evaluation.evaluate(_runs(spark, ["ready"]), _hourly(spark, "ready", [1.0]), _actuals(spark, [(9, 1.0)]))
    assert none.first()["status"] == "no_actuals"


def test_actual_payload_parsing(spark):
    # Made-up payloads for the test: an offset wall clock, another location, a null load,
    # the fall-back hour twice, an empty list and a broken body.
    def entry(begin, load, loc="L1"):
        return {"BeginDate": begin, "Load": load, "Location": {"$": loc, "@LocId": "1"}}

    body1 = {"HourlySystemLoads": {"HourlySystemLoad": [
        entry("2024-11-03T00:00:00.000-04:00", 100.0), entry("2024-11-03T01:00:00.000-04:00", 110.0),
        entry("2024-11-03T01:00:00.000-05:00", 120.0), entry("2024-11-03T02:00:00.000-05:00", None),
        entry("2024-11-03T03:00:00.000-05:00", 999.0, "OTHER")]}}
    later = {"HourlySystemLoads": {"HourlySystemLoad": [entry("2024-11-03T00:00:00.000-04:00", 101.0)]}}
    empty = {"HourlySystemLoads": {"HourlySystemLoad": []}}
    rows = [(1, 1, D(2024, 11, 3), TS(2024, 11, 4, 1), json.dumps(body1)),
            (2, 1, D(2024, 11, 3), TS(2024, 11, 5, 1), json.dumps(later)),
            (3, 1, D(2024, 11, 4), TS(2024, 11, 5, 1), json.dumps(empty)),
            (4, 1, D(2024, 11, 4), TS(2024, 11, 5, 1), "{not json")]
    pay = spark.createDataFrame(rows, SCHEMAS["actual_payloads"])
    areas = spark.createDataFrame([(1, "L1")], "area_id long, location_name string")
    got = sorted((r["Date"], r["Hr_End"], r["Actual_Load_MW"]) for r in payloads.parse_actual_load(pay, areas).collect())
    assert got == [(D(2024, 11, 3), 1, 101.0), (D(2024, 11, 3), 2, 120.0)]
    assert [r["payload_id"] for r in payloads.actual_load_rejects(pay).collect()] == [4]


def test_weather_verdicts(spark):
    # Made-up weather replies, one per failing check.
    def body(times, temps, dews):
        return json.dumps({"hourly": {"time": times, "temperature_2m": temps, "dew_point_2m": dews}})

    t2 = ["2024-05-02T00:00", "2024-05-02T01:00"]
    cases = {1: json.dumps({"error": True, "reason": "x"}), 2: json.dumps({"hourly": {"time": t2}}),
             3: body(t2, [1.0], [1.0, 2.0]), 4: body([], [], []), 5: body(t2, [1.0, None], [1.0, 2.0]),
             6: body([t2[0], t2[0]], [1.0, 2.0], [1.0, 2.0]), 7: body(t2, [1.0, 2.0], [3.0, 4.0]),
             8: body(["bad", t2[1]], [1.0, 2.0], [3.0, 4.0])}
    rows = [(k, 1, D(2024, 5, 1), D(2024, 5, 2), TS(2024, 5, 7), "archive", b) for k, b in cases.items()]
    pay = spark.createDataFrame(rows, SCHEMAS["weather_payloads"])
    got = {r["payload_id"]: r["reason"] for r in payloads.weather_batch_verdicts(pay).collect()}
    assert got == {1: "api_error", 2: "missing_field", 3: "length_mismatch", 4: "empty", 5: "null_value",
                   6: "duplicate_timestamp", 7: None, 8: "null_value"}
    hours = payloads.parse_weather_hours(pay).collect()
    assert sorted((r["payload_id"], r["timestamp"].hour) for r in hours) == [(7, 0), (7, 1)]


def test_generated_at_parsing(spark):
    df = spark.createDataFrame([("2024-12-06T10:13:18.306222+00:00",), ("2024-12-06 11:56:38",),
                                ("2024-12-06T12:00:00-05:00",), ("unknown",)], "g string")
    got = [r[0] for r in df.select(parse_time_text(F.col("g"))).collect()]
    assert got[0] == TS(2024, 12, 6, 10, 13, 18, 306222)
    assert got[1] == TS(2024, 12, 6, 11, 56, 38)
    assert got[2] == TS(2024, 12, 6, 17, 0)
    assert got[3] is None


def test_alias_replay(spark):
    ev = [(1, TS(2024, 1, 1), "m", "create_version", 1, "r1", None),
          (2, TS(2024, 1, 1), "m", "create_version", 2, "r2", None),
          (3, TS(2024, 1, 2), "m", "set_alias", 1, "r1", "champion"),
          (4, TS(2024, 1, 3), "m", "set_alias", 2, "r2", "champion"),
          (5, TS(2024, 1, 2, 23), "m", "remove_alias", 1, None, "champion"),
          (6, TS(2024, 1, 4), "m", "set_alias", 1, "r1", "challenger"),
          (7, TS(2024, 1, 5), "m", "remove_alias", 1, None, "challenger")]
    events = spark.createDataFrame(ev, SCHEMAS["registry_events"])
    now = {(r["alias"], r["version"], r["run_id"]) for r in registry.alias_state(events).collect()}
    assert now == {("champion", 2, "r2")}
    before = {(r["alias"], r["version"]) for r in registry.alias_state(events, TS(2024, 1, 2, 12)).collect()}
    assert before == {("champion", 1)}
    status = registry.registry_status(events).first()
    assert (status["versions"], status["latest_version"], status["champion_version"],
            status["challenger_version"]) == (2, 2, 2, None)


def test_request_facts_routes_and_failures(spark):
    paths = ["/predict", "/Predict", "/predict/", "/forecasts/latest?target_date=2024-12-18", "/forecasts/abc",
             "/forecasts/abc/report", "/forecasts/latest/report", "/forecasts/abc/parquet?x=1", "/metrics",
             "/api/metrics?a=1", "/unknown", "/forecasts"]
    rows = [(i, TS(2024, 12, 18, 0, i), TS(2024, 12, 18, 0, i), "online", "GET", p, None if i == 0 else 200, 0.01, None)
            for i, p in enumerate(paths)]
    rows.append(rows[1])
    facts = {r["event_id"]: r for r in telemetry.request_facts(spark.createDataFrame(rows, SCHEMAS["request_log"])).collect()}
    got = [facts[i]["endpoint"] if i in facts else None for i in range(len(paths))]
    assert got == ["/predict", "unmatched", "unmatched", "/forecasts/latest", "/forecasts/{forecast_id}",
                   "/forecasts/{forecast_id}/report", "unmatched", "/forecasts/{forecast_id}/parquet", None, None,
                   "unmatched", "/forecasts"]
    assert facts[0]["status"] == 500 and len(facts) == len(paths) - 2


def test_counter_increase_with_reset(spark):
    samples = [("http_requests_total", "j", "i", "/predict", "200", TS(2024, 12, 18, 0, 0, s), v)
               for s, v in [(0, 5.0), (15, 9.0), (30, 2.0), (45, 4.0), (45, 4.0)]]
    out = telemetry.counter_increase(spark.createDataFrame(samples, SCHEMAS["metric_samples"])).first()
    assert (out["samples"], out["increase"], out["resets"]) == (4, 8.0, 1)


def test_active_requests_brute_force(spark):
    starts = [(0, 90.0), (30, 20.0), (45, 1.0), (59, 2.0), (60, 0.5), (125, 0.0), (180, 60.0), (240, 1.0)]
    rows = [(i, TS(2024, 12, 18, 0, 0) + dt.timedelta(seconds=s), TS(2024, 12, 18, 1), "online", "GET", "/predict",
             200, d, None) for i, (s, d) in enumerate(starts)]
    facts = telemetry.request_facts(spark.createDataFrame(rows, SCHEMAS["request_log"]))
    got = {(r["minute"].minute, r["max_in_flight"]) for r in telemetry.active_requests(facts).collect()}
    spans = [(s * 1e6, s * 1e6 + d * 1e6) for s, d in starts]
    want = set()
    for m in range(0, 6):
        lo, hi = m * 60e6, (m + 1) * 60e6
        instants = [lo] + [s for s, _ in spans if lo < s < hi] + [e for _, e in spans if lo < e < hi]
        peak = max(sum(1 for s, e in spans if s <= t < e) for t in instants)
        if peak > 0:
            want.add((m, peak))
    assert got == want


def test_prediction_request_validation(spark):
    # Made-up request bodies for the test.
    bodies = {1: '{"Date": "2024-03-02", "Hr_End": 23, "Dry_Bulb": 81.4, "Dew_Point": 32.7}',
              2: "not json", 3: '{"Date": "2024-03-02", "Hr_End": 23, "Dry_Bulb": 81.4}',
              4: '{"Date": "2024-03-02", "Hr_End": 0, "Dry_Bulb": 1, "Dew_Point": 1}',
              5: '{"Date": "2024-03-02", "Hr_End": 25, "Dry_Bulb": 1, "Dew_Point": 1}',
              6: '{"Date": "2024/03/02", "Hr_End": 5, "Dry_Bulb": 1, "Dew_Point": 1}',
              7: '{"Date": "2025-04-2", "Hr_End": 5, "Dry_Bulb": 1, "Dew_Point": 1}',
              8: '{"Date": "2024-02-30", "Hr_End": 5, "Dry_Bulb": 1, "Dew_Point": 1}',
              9: '{"Date": "2024-03-02", "Hr_End": null, "Dry_Bulb": 1, "Dew_Point": 1}'}
    rows = [(k, TS(2024, 12, 18), TS(2024, 12, 18), "online", "POST", "/predict", 200, 0.01, b) for k, b in bodies.items()]
    out = {r["event_id"]: r for r in telemetry.validate_prediction_requests(
        spark.createDataFrame(rows, SCHEMAS["request_log"])).collect()}
    assert {k: out[k]["reason"] for k in bodies} == {1: None, 2: "bad_json", 3: "missing_field", 4: "bad_hour",
                                                     5: "bad_hour", 6: "bad_date", 7: None, 8: "bad_date",
                                                     9: "missing_field"}
    assert out[7]["Date"] == D(2025, 4, 2) and out[1]["Hr_End"] == 23


def test_fall_back_day_keeps_both_hour_two_rows(spark):
    hours = ["01", "02", "02X"] + [f"{h:02d}" for h in range(3, 25)]
    raw = _readings(spark, [(h, 50.0, 40.0, 6000.0 + i) for i, h in enumerate(hours)])
    clean = readings.clean_readings(raw, extra_cols=("loaded_at",))
    assert clean.count() == 25
    assert clean.where(F.col("Hr_End") == 2).count() == 2
    split = splits.chronological_split(clean).orderBy("ordinal").collect()
    assert [r["ordinal"] for r in split] == list(range(1, 26))
    assert [r["Hr_End"] for r in split][:3] == [1, 2, 2]


def test_spring_forward_ramp_uses_previous_row(spark):
    hours = [1, 2] + list(range(4, 25))
    rows = forecasts.with_ramps(_hourly(spark, "s", [100.0 + h for h in hours], hours)).orderBy("Hr_End").collect()
    assert len(rows) == 23
    at4 = next(r for r in rows if r["Hr_End"] == 4)
    assert (at4["prev_hr_end"], at4["ramp_mw"]) == (2, 2.0)
