"""Jobs that evaluate stored forecasts against actual load, and parse the raw payloads they need.

Each public function takes (spark, tables_dir) and returns a lazy DataFrame;
``*_SQL`` constants state the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.operators import evaluation, forecasts
from loadsight.plans import forecasts as forecast_jobs
from loadsight.session import use_utc, work_root, written_once
from loadsight.sources import evaluation_store, payloads
from loadsight.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def _actuals(t: Tables) -> DataFrame:
    return payloads.parse_actual_load(t.actual_payloads, t.areas)


def _evaluated(t: Tables) -> DataFrame:
    return evaluation.evaluate(t.forecast_runs, t.forecast_hourly, _actuals(t))


def _rows(t: Tables, extra: tuple[str, ...] = ()) -> DataFrame:
    return evaluation.evaluation_rows(t.forecast_runs, t.forecast_hourly, _actuals(t), extra)


# ---------------------------------------------------------------- payloads

PARSE_ACTUAL_LOAD_SQL = """
WITH p AS (
  SELECT payload_id, area_id, fetched_at,
    from_json(body, '{"HourlySystemLoads":{"HourlySystemLoad":[{"BeginDate":"VARCHAR","Load":"DOUBLE",
                      "Location":{"$":"VARCHAR"}}]}}').HourlySystemLoads.HourlySystemLoad AS l
  FROM actual_payloads),
e AS (SELECT payload_id, area_id, fetched_at, i, l[i] AS x FROM p, generate_series(1, len(l)) t(i) WHERE l IS NOT NULL)
SELECT e.area_id, CAST(substr(x.BeginDate, 1, 10) AS DATE) AS Date,
  CAST(substr(x.BeginDate, 12, 2) AS INTEGER) + 1 AS Hr_End,
  arg_max(x.Load, (fetched_at, payload_id, i)) AS Actual_Load_MW,
  arg_max(x.BeginDate, (fetched_at, payload_id, i)) AS BeginDate
FROM e JOIN areas a ON a.area_id = e.area_id
WHERE x.Location['$'] = a.location_name AND x.Load IS NOT NULL
GROUP BY ALL
"""


def parse_actual_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly actual load per area from the raw payloads (last fetch wins)."""
    return _actuals(_t(spark, tables_dir))


def actual_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual-load payloads whose body is not in the expected structure."""
    return payloads.actual_load_rejects(_t(spark, tables_dir).actual_payloads)


WEATHER_JSON = """from_json(body, '{"error":"BOOLEAN","hourly":{"time":["VARCHAR"],"temperature_2m":["DOUBLE"],
  "dew_point_2m":["DOUBLE"]}}')"""

WEATHER_BATCH_VERDICTS_SQL = f"""
WITH p AS (SELECT payload_id, area_id, target_date, {WEATHER_JSON} AS j FROM weather_payloads),
r AS (SELECT payload_id, area_id, target_date, j.hourly.time AS tm, CASE
  WHEN coalesce(j.error, false) THEN 'api_error'
  WHEN j.hourly IS NULL OR j.hourly.time IS NULL OR j.hourly.temperature_2m IS NULL OR j.hourly.dew_point_2m IS NULL
    THEN 'missing_field'
  WHEN len(j.hourly.time) <> len(j.hourly.temperature_2m) OR len(j.hourly.time) <> len(j.hourly.dew_point_2m)
    THEN 'length_mismatch'
  WHEN len(j.hourly.time) = 0 THEN 'empty'
  WHEN list_bool_or([x IS NULL OR try_strptime(x, '%Y-%m-%dT%H:%M') IS NULL FOR x IN j.hourly.time])
    OR list_bool_or([x IS NULL FOR x IN j.hourly.temperature_2m])
    OR list_bool_or([x IS NULL FOR x IN j.hourly.dew_point_2m]) THEN 'null_value'
  WHEN len(list_distinct(j.hourly.time)) < len(j.hourly.time) THEN 'duplicate_timestamp' END AS reason
  FROM p)
SELECT payload_id, area_id, target_date, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS verdict, reason,
  CAST(len(tm) AS INTEGER) AS hours
FROM r
"""


def weather_batch_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per weather payload with the first failing check."""
    return payloads.weather_batch_verdicts(_t(spark, tables_dir).weather_payloads)


PARSE_WEATHER_HOURS_SQL = f"""
WITH ok AS (SELECT payload_id FROM ({WEATHER_BATCH_VERDICTS_SQL}) WHERE verdict = 'ok'),
p AS (SELECT w.*, {WEATHER_JSON} AS j FROM weather_payloads w WHERE payload_id IN (SELECT payload_id FROM ok))
SELECT payload_id, area_id, origin_date, target_date, weather_source,
  CAST(strptime(j.hourly.time[i], '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS "timestamp",
  j.hourly.temperature_2m[i] AS Dry_Bulb, j.hourly.dew_point_2m[i] AS Dew_Point
FROM p, generate_series(1, len(j.hourly.time)) t(i)
"""


def parse_weather_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly weather rows of every payload that passes the batch checks."""
    return payloads.parse_weather_hours(_t(spark, tables_dir).weather_payloads)


WEATHER_TO_INFERENCE_SQL = f"""
SELECT payload_id, area_id, target_date, CAST("timestamp" AS DATE) AS Date, hour("timestamp") + 1 AS Hr_End,
  Dry_Bulb, Dew_Point
FROM ({PARSE_WEATHER_HOURS_SQL})
WHERE payload_id NOT IN (SELECT payload_id FROM ({PARSE_WEATHER_HOURS_SQL})
                         WHERE "timestamp" IS NULL OR Dry_Bulb IS NULL OR Dew_Point IS NULL)
"""


def weather_to_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inference batches (Date, hour ending, temperatures) from accepted weather payloads.

    The rows of a batch stand together, in order of date and hour ending.
    """
    rows = payloads.weather_to_inference(payloads.parse_weather_hours(_t(spark, tables_dir).weather_payloads))
    return rows.repartition("payload_id").sortWithinPartitions("payload_id", "Date", "Hr_End")


def weather_inference_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather batches rejected whole because a column holds nulls, with those columns named."""
    return payloads.weather_inference_rejects(payloads.parse_weather_hours(_t(spark, tables_dir).weather_payloads))


MERGE_WEATHER_LOAD_SQL = f"""
SELECT w.payload_id, w.area_id, w.Date, w.Hr_End, w.Dry_Bulb, w.Dew_Point, a.Actual_Load_MW AS System_Load
FROM ({WEATHER_TO_INFERENCE_SQL}) w JOIN ({PARSE_ACTUAL_LOAD_SQL}) a
  ON w.area_id = a.area_id AND w.Date = a.Date AND w.Hr_End = a.Hr_End
"""


def merge_weather_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh labelled rows: accepted hourly weather joined with parsed actual load."""
    t = _t(spark, tables_dir)
    weather = payloads.weather_to_inference(payloads.parse_weather_hours(t.weather_payloads))
    return (weather.join(_actuals(t), ["area_id", "Date", "Hr_End"])
            .select("payload_id", "area_id", "Date", "Hr_End", "Dry_Bulb", "Dew_Point",
                    F.col("Actual_Load_MW").alias("System_Load")))


# ---------------------------------------------------------------- evaluation

MATCHED_SQL = f"""
SELECT h.*, a.Actual_Load_MW FROM forecast_hourly h
LEFT JOIN ({PARSE_ACTUAL_LOAD_SQL}) a ON h.area_id = a.area_id AND h.Date = a.Date AND h.Hr_End = a.Hr_End
WHERE h.forecast_id IN (SELECT forecast_id FROM forecast_runs)
"""

EVALUATE_FORECASTS_SQL = f"""
WITH m AS ({MATCHED_SQL}),
g AS (SELECT forecast_id, count(*) AS predictions, count(Actual_Load_MW) AS matched_hours,
        bool_or(isnan(Predicted_Load_MW) OR isinf(Predicted_Load_MW)) AS invalid,
        avg(abs(Predicted_Load_MW - Actual_Load_MW)) AS mae,
        sqrt(avg((Predicted_Load_MW - Actual_Load_MW) ^ 2)) AS rmse,
        100.0 * avg(CASE WHEN Actual_Load_MW <> 0 THEN abs(Predicted_Load_MW - Actual_Load_MW) / abs(Actual_Load_MW) END)
          AS mape,
        avg(Predicted_Load_MW - Actual_Load_MW) AS bias
      FROM m GROUP BY forecast_id),
s AS (SELECT *, CASE WHEN invalid THEN 'invalid' WHEN matched_hours = 0 THEN 'no_actuals'
                     WHEN matched_hours = predictions THEN 'ready' ELSE 'incomplete' END AS status FROM g)
SELECT s.forecast_id, r.area_id, r.target_date, status, predictions, matched_hours,
  CASE WHEN status = 'ready' THEN mae END AS mae_mw, CASE WHEN status = 'ready' THEN rmse END AS rmse_mw,
  CASE WHEN status = 'ready' THEN mape END AS mape_percent, CASE WHEN status = 'ready' THEN bias END AS bias_mw
FROM s JOIN forecast_runs r USING (forecast_id)
"""


def evaluate_forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and MAE, RMSE, MAPE, bias per stored forecast (batch or backfill evaluation).

    ``record_evaluations`` appends the ready ones to the evaluations table.
    """
    return _evaluated(_t(spark, tables_dir))


def record_evaluations(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Evaluate and append ready forecasts not yet in the evaluations table; returns the appended rows."""
    return evaluation_store.append_evaluations(_evaluated(_t(spark, tables_dir)), store_dir)


EVALUATION_BACKFILL_SQL = f"""
SELECT forecast_id, target_date, CASE WHEN status = 'ready' THEN 'appended' ELSE 'not_ready' END AS outcome,
  CASE WHEN status = 'ready' THEN matched_hours END AS matched_hours, mae_mw, rmse_mw, mape_percent, bias_mw
FROM ({EVALUATE_FORECASTS_SQL})
"""

EVALUATION_METRICS = ["matched_hours", "mae_mw", "rmse_mw", "mape_percent", "bias_mw"]


def evaluation_backfill(spark: SparkSession, tables_dir: str, first: dt.date | None = None,
                        last: dt.date | None = None, store_dir: str | None = None) -> DataFrame:
    """Evaluate the forecasts for target dates from ``first`` to ``last`` and store the new complete ones.

    ``store_dir`` holds the evaluations table (default: a new one). A forecast is
    'skipped' when the table already had it, 'appended' when it was added now,
    and 'not_ready' when its actual load is incomplete: a later run tries it again.
    Skipped forecasts keep the metrics that were stored. The dates limit what is
    read of the forecasts and of the actual-load payloads.
    """
    t = _t(spark, tables_dir)
    store_dir = store_dir or f"{work_root(spark)}/evaluations-{uuid.uuid4().hex}"

    def within(rows: DataFrame, day: str, slack: int = 0) -> DataFrame:
        if first is not None:
            rows = rows.where(F.col(day) >= F.lit(first - dt.timedelta(days=slack)))
        return rows if last is None else rows.where(F.col(day) <= F.lit(last + dt.timedelta(days=slack)))

    # A payload holds one day's hours; a day more on both sides covers hours written under a neighbouring date.
    actuals = payloads.parse_actual_load(within(t.actual_payloads, "load_date", 1), t.areas)
    chosen = evaluation.evaluate(within(t.forecast_runs, "target_date"), within(t.forecast_hourly, "target_date"), actuals)
    runs = t.forecast_runs.select("forecast_id", "origin_date", "model_version", "generated_at")
    chosen = written_once(chosen.join(runs, "forecast_id").select(
        "forecast_id", "origin_date", "target_date", "model_version", "generated_at",
        F.current_timestamp().alias("evaluated_at"), *EVALUATION_METRICS, "status"), "evaluated")

    before = evaluation_store.read_evaluations(spark, store_dir)
    known = evaluation_store.append_evaluations(chosen, store_dir).withColumn("outcome", F.lit("appended"))
    if before is not None:
        known = known.unionByName(before.withColumn("outcome", F.lit("skipped")))
    return chosen.select("forecast_id", "target_date").join(
        known.select("forecast_id", "outcome", *EVALUATION_METRICS), "forecast_id", "left").select(
        "forecast_id", "target_date", F.coalesce("outcome", F.lit("not_ready")).alias("outcome"), *EVALUATION_METRICS)


EVALUATION_ROWS_WIDE_SQL = f"""
SELECT forecast_id, area_id, Date, Hr_End, Predicted_Load_MW, Actual_Load_MW,
  Predicted_Load_MW - Actual_Load_MW AS error_mw, abs(Predicted_Load_MW - Actual_Load_MW) AS abs_error_mw,
  CASE WHEN Actual_Load_MW <> 0 THEN 100.0 * abs(Predicted_Load_MW - Actual_Load_MW) / abs(Actual_Load_MW) END
    AS ape_percent, Dry_Bulb, model_version
FROM ({MATCHED_SQL})
WHERE Actual_Load_MW IS NOT NULL
  AND forecast_id IN (SELECT forecast_id FROM ({EVALUATE_FORECASTS_SQL}) WHERE status = 'ready')
"""

EVALUATION_ROWS_SQL = f"""
SELECT forecast_id, area_id, Date, Hr_End, Predicted_Load_MW, Actual_Load_MW, error_mw, abs_error_mw, ape_percent
FROM ({EVALUATION_ROWS_WIDE_SQL})
"""


def evaluation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched hour of every ready forecast: predicted, actual and the errors."""
    return _rows(_t(spark, tables_dir))


TRAINING_FORM_METRICS_SQL = f"""
WITH e AS (SELECT *, avg(Actual_Load_MW) OVER (PARTITION BY forecast_id) AS ybar FROM ({EVALUATION_ROWS_SQL}))
SELECT forecast_id, count(*) AS n, avg(abs_error_mw) AS mae, sqrt(avg(error_mw ^ 2)) AS rmse,
  100.0 * avg(abs_error_mw / greatest(abs(Actual_Load_MW), 2.220446049250313e-16)) AS mape,
  CASE WHEN min(Actual_Load_MW) = max(Actual_Load_MW)
       THEN CASE WHEN bool_or(Predicted_Load_MW <> Actual_Load_MW) THEN 0.0 ELSE 1.0 END
       ELSE 1 - sum(error_mw ^ 2) / sum((Actual_Load_MW - ybar) ^ 2) END AS r2
FROM e GROUP BY forecast_id
"""


def training_form_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-style R squared, RMSE, MAE and guarded MAPE per ready forecast."""
    return evaluation.training_form_metrics(_rows(_t(spark, tables_dir)))


SMAPE_BIAS_SKILL_SQL = f"""
SELECT forecast_id,
  100.0 * avg(CASE WHEN abs(Actual_Load_MW) + abs(Predicted_Load_MW) = 0 THEN 0.0
                   ELSE 2 * abs_error_mw / (abs(Actual_Load_MW) + abs(Predicted_Load_MW)) END) AS smape_percent,
  avg(error_mw) AS bias_mw,
  CASE WHEN avg(error_mw) > 0 THEN 'over' WHEN avg(error_mw) < 0 THEN 'under' ELSE 'none' END AS bias_label,
  CASE WHEN avg(Actual_Load_MW) <> 0 THEN 1 - avg(abs_error_mw) / avg(Actual_Load_MW) END AS relative_skill
FROM ({EVALUATION_ROWS_SQL}) GROUP BY forecast_id
"""


def smape_bias_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symmetric MAPE, bias with label and relative skill per ready forecast."""
    return evaluation.smape_bias_skill(_rows(_t(spark, tables_dir)))


ERROR_PROFILE_SQL = f"""
SELECT area_id, count(*) AS n, avg(error_mw) AS bias_mw, stddev_pop(error_mw) AS std_error_mw,
  quantile_cont(abs_error_mw, 0.5) AS median_abs_error_mw,
  count(*) FILTER (WHERE ape_percent <= 1) / count(ape_percent) AS within_1pct,
  count(*) FILTER (WHERE ape_percent <= 3) / count(ape_percent) AS within_3pct,
  count(*) FILTER (WHERE ape_percent <= 5) / count(ape_percent) AS within_5pct
FROM ({EVALUATION_ROWS_SQL}) GROUP BY area_id
"""


def error_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias, spread, median absolute error and within-1/3/5 % shares per area."""
    return evaluation.error_profile(_rows(_t(spark, tables_dir)))


ERROR_QUANTILES_SQL = f"""
SELECT area_id, count(*) AS n, quantile_cont(abs_error_mw, 0.5) AS p50, quantile_cont(abs_error_mw, 0.8) AS p80,
  quantile_cont(abs_error_mw, 0.95) AS p95
FROM ({EVALUATION_ROWS_SQL}) GROUP BY area_id
"""


def error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 50th, 80th and 95th percentile of absolute error per area."""
    return evaluation.error_quantiles(_rows(_t(spark, tables_dir)))


def error_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 80th and 95th percentile of absolute error per region."""
    t = _t(spark, tables_dir)
    return evaluation.error_quantiles_approx(_rows(t), t.areas)


ERROR_ECDF_SQL = f"""
SELECT area_id, row_number() OVER (PARTITION BY area_id ORDER BY abs_error_mw) AS i, abs_error_mw,
  row_number() OVER (PARTITION BY area_id ORDER BY abs_error_mw) / count(*) OVER (PARTITION BY area_id) AS cum_share
FROM ({EVALUATION_ROWS_SQL})
"""


def error_ecdf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empirical CDF of absolute error per area."""
    return evaluation.error_ecdf(_rows(_t(spark, tables_dir)))


ERROR_HISTOGRAM_SQL = f"""
WITH v AS (SELECT area_id, error_mw AS x FROM ({EVALUATION_ROWS_SQL})),
b AS (SELECT area_id, min(x) AS lo, max(x) AS hi FROM v GROUP BY area_id),
c AS (SELECT v.area_id,
        CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 50.0)) AS INTEGER) + 1, 50) END AS bin,
        count(*) AS cnt FROM v JOIN b USING (area_id) GROUP BY ALL)
SELECT b.area_id, g.bin, lo + (g.bin - 1) * ((hi - lo) / 50.0) AS bin_low, lo + g.bin * ((hi - lo) / 50.0) AS bin_high,
  coalesce(c.cnt, 0) AS count
FROM b CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51)) g
LEFT JOIN c ON c.area_id = b.area_id AND c.bin = g.bin
"""


def error_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-bin equal-width histogram of signed error per area."""
    return evaluation.error_histogram(_rows(_t(spark, tables_dir)))


PREDICTION_INTERVAL_SQL = f"""
WITH m AS (SELECT area_id, avg(abs_error_mw) AS mae FROM ({EVALUATION_ROWS_SQL}) GROUP BY area_id)
SELECT h.forecast_id, h.Hr_End, h.Predicted_Load_MW, h.Predicted_Load_MW - m.mae AS lower_mw,
  h.Predicted_Load_MW + m.mae AS upper_mw
FROM forecast_hourly h JOIN m USING (area_id) WHERE h.forecast_id IN (SELECT forecast_id FROM forecast_runs)
"""


def prediction_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction plus and minus the area's mean absolute error, per forecast hour."""
    t = _t(spark, tables_dir)
    return evaluation.prediction_interval(t.forecast_runs, t.forecast_hourly, _rows(t))


WITHIN_BAND_SHARE_SQL = f"""
SELECT area_id, count(*) AS n, count(*) FILTER (WHERE abs_error_mw <= 500) AS within,
  count(*) FILTER (WHERE abs_error_mw <= 500) / count(*) AS share
FROM ({EVALUATION_ROWS_SQL}) GROUP BY area_id
"""


def within_band_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of evaluated hours within 500 MW per area."""
    return evaluation.within_band_share(_rows(_t(spark, tables_dir)))


CURRENT_ACCURACY_SQL = f"""
WITH e AS ({EVALUATE_FORECASTS_SQL}),
p AS (SELECT r.forecast_id, r.generated_at_ts FROM ({forecast_jobs.PARSED_RUNS_SQL}) r),
b AS (SELECT e.area_id,
        arg_min(e.forecast_id, (p.generated_at_ts IS NULL, coalesce(-epoch_us(p.generated_at_ts), 0), e.forecast_id))
          AS forecast_id
      FROM e JOIN p USING (forecast_id) WHERE e.status = 'ready' GROUP BY e.area_id)
SELECT a.area_id, b.forecast_id IS NOT NULL AS has_evaluation, b.forecast_id, e.target_date, e.matched_hours,
  e.mae_mw, e.rmse_mw, e.mape_percent
FROM areas a LEFT JOIN b USING (area_id) LEFT JOIN e ON e.forecast_id = b.forecast_id
"""


def current_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area, the metrics of its newest ready forecast and whether any evaluation exists."""
    t = _t(spark, tables_dir)
    return evaluation.current_accuracy(_evaluated(t), t.forecast_runs, t.areas)


AREA_ACCURACY_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg(mape_percent) DESC, e.area_id) AS INTEGER) AS rank, e.area_id,
  any_value(a.region) AS region, count(*) AS forecasts, avg(mape_percent) AS mean_mape
FROM ({EVALUATE_FORECASTS_SQL}) e LEFT JOIN areas a USING (area_id)
WHERE status = 'ready' AND mape_percent IS NOT NULL
GROUP BY e.area_id ORDER BY mean_mape DESC, e.area_id LIMIT 10
"""


def area_accuracy_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten areas with the worst mean MAPE over ready forecasts."""
    t = _t(spark, tables_dir)
    return evaluation.area_accuracy_ranking(_evaluated(t), t.areas)


FORECAST_PEAK_ERROR_SQL = f"""
WITH s AS ({forecast_jobs.FORECAST_RUN_SUMMARY_SQL}),
r AS ({EVALUATION_ROWS_SQL}),
a AS (SELECT forecast_id, max(Actual_Load_MW) AS actual_peak_mw,
        arg_max(Hr_End, (Actual_Load_MW, -Hr_End)) AS actual_peak_hour, sum(Actual_Load_MW) AS actual_energy
      FROM r GROUP BY forecast_id)
SELECT s.forecast_id, s.peak_load_mw, a.actual_peak_mw, s.peak_load_mw - a.actual_peak_mw AS peak_error_mw,
  CAST(s.peak_hour - a.actual_peak_hour AS INTEGER) AS peak_hour_miss,
  s.daily_energy_mwh - a.actual_energy AS energy_error_mwh
FROM s JOIN a USING (forecast_id)
"""


def forecast_peak_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted vs actual peak, peak-hour miss and energy error per ready forecast."""
    t = _t(spark, tables_dir)
    summary = forecasts.run_summary(t.forecast_runs, t.forecast_hourly)
    return evaluation.forecast_peak_error(summary, _rows(t))


MODEL_VERSION_COMPARISON_SQL = f"""
SELECT e.area_id, r.model_version, r.model_alias, count(DISTINCT e.forecast_id) AS forecasts, count(*) AS n,
  avg(abs_error_mw) AS mae_mw, sqrt(avg(error_mw ^ 2)) AS rmse_mw, avg(ape_percent) AS mape_percent,
  avg(error_mw) AS bias_mw
FROM ({EVALUATION_ROWS_SQL}) e JOIN forecast_runs r USING (forecast_id)
GROUP BY e.area_id, r.model_version, r.model_alias
"""


def model_version_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per area, model version and alias."""
    t = _t(spark, tables_dir)
    return evaluation.model_version_comparison(_rows(t), t.forecast_runs)


SEGMENTED_PERFORMANCE_SQL = f"""
WITH r AS ({EVALUATION_ROWS_WIDE_SQL}),
s AS (
  SELECT 'hour' AS segment_type, CAST(Hr_End AS VARCHAR) AS segment_value, * FROM r
  UNION ALL SELECT 'day_type', CASE WHEN isodow(Date) >= 6 THEN 'weekend' ELSE 'weekday' END, * FROM r
  UNION ALL SELECT 'season', CASE WHEN month(Date) IN (12, 1, 2) THEN 'winter' WHEN month(Date) IN (3, 4, 5)
    THEN 'spring' WHEN month(Date) IN (6, 7, 8) THEN 'summer' ELSE 'autumn' END, * FROM r
  UNION ALL SELECT 'temperature', CASE WHEN Dry_Bulb IS NULL THEN 'unknown' WHEN Dry_Bulb < 32 THEN 'freezing'
    WHEN Dry_Bulb < 50 THEN 'cold' WHEN Dry_Bulb < 65 THEN 'mild' WHEN Dry_Bulb < 80 THEN 'warm' ELSE 'hot' END, *
    FROM r
  UNION ALL SELECT 'load', CASE WHEN Actual_Load_MW < 10000 THEN 'low' WHEN Actual_Load_MW < 15000 THEN 'medium'
    WHEN Actual_Load_MW < 20000 THEN 'high' ELSE 'peak' END, * FROM r
  UNION ALL SELECT 'model_version', model_version, * FROM r)
SELECT segment_type, segment_value, count(*) AS n, avg(abs_error_mw) AS mae_mw, sqrt(avg(error_mw ^ 2)) AS rmse_mw,
  avg(error_mw) AS bias_mw, avg(ape_percent) AS mape_percent
FROM s GROUP BY segment_type, segment_value
"""


def segmented_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy by hour, day type, season, temperature band, load band and model version."""
    return evaluation.segmented_performance(_rows(_t(spark, tables_dir), ("Dry_Bulb", "model_version")))


RESIDUAL_MONITOR_SQL = f"""
SELECT area_id, Date, count(*) AS n, avg(Actual_Load_MW - Predicted_Load_MW) AS mean_residual,
  quantile_cont(Actual_Load_MW - Predicted_Load_MW, 0.5) AS median_residual,
  stddev_pop(Actual_Load_MW - Predicted_Load_MW) AS std_residual,
  quantile_cont(abs_error_mw, 0.9) AS p90_abs_error, quantile_cont(abs_error_mw, 0.95) AS p95_abs_error,
  avg(Actual_Load_MW - Predicted_Load_MW) AS bias_mw
FROM ({EVALUATION_ROWS_SQL}) GROUP BY area_id, Date
"""


def residual_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residual statistics per area and target day over ready forecasts."""
    return evaluation.residual_monitor(_rows(_t(spark, tables_dir)))
