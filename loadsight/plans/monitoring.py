"""Monitoring reports that combine forecasts, actual load and reading history, and the log of forecast runs.

Each public function takes (spark, tables_dir) and returns a DataFrame;
``*_SQL`` constants state the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.functions.calendar import holiday_rows
from loadsight.operators import drift, evaluation, features, forecasts, history, registry
from loadsight.plans import evaluation as evaluation_jobs
from loadsight.plans import forecasts as forecast_jobs
from loadsight.plans import readings as reading_jobs
from loadsight.session import use_utc, work_root, written_once
from loadsight.sources import payloads, run_log
from loadsight.sources.payloads import parse_actual_load
from loadsight.sources.tables import Tables, read_if_stored


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def _evaluated_hours(t: Tables) -> DataFrame:
    return evaluation.evaluation_rows(t.forecast_runs, t.forecast_hourly, parse_actual_load(t.actual_payloads, t.areas))


# ---------------------------------------------------------------- accuracy

FORECAST_VS_BASELINE_SKILL_SQL = f"""
WITH e AS ({evaluation_jobs.EVALUATION_ROWS_SQL}),
b AS ({reading_jobs.HOUR_OF_WEEK_BASELINE_SQL}),
y AS (SELECT DISTINCT CAST(year(Date) + k AS INTEGER) AS year FROM forecast_hourly, range(0, 2) r(k)),
{reading_jobs.HOLIDAYS_OF_YEARS_SQL},
j AS (SELECT e.area_id, e.Date, e.abs_error_mw, abs(b.mean_load - e.Actual_Load_MW) AS baseline_error
      FROM e JOIN b ON b.area_id = e.area_id AND b.Hr_End = e.Hr_End AND b.DayOfWeek = isodow(e.Date) - 1
        AND b.Is_Holiday = CAST(e.Date IN (SELECT holiday_date FROM holidays) AS INTEGER))
SELECT area_id, Date, count(*) AS hours, avg(abs_error_mw) AS forecast_mae_mw, avg(baseline_error) AS baseline_mae_mw,
  CASE WHEN avg(baseline_error) <> 0 THEN 1 - avg(abs_error_mw) / avg(baseline_error) END AS skill
FROM j GROUP BY area_id, Date
"""


def forecast_vs_baseline_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and day: error of the forecasts against that of the hour-of-week baseline on the same hours."""
    t = _t(spark, tables_dir)
    years = t.forecast_hourly.select(F.year("Date").alias("year")).distinct()
    # New Year's Day can be observed on the last day of the year before.
    holidays = holiday_rows(years.union(years.select(F.col("year") + 1)).distinct())
    hours = features.add_calendar_features(_evaluated_hours(t), holidays)
    return evaluation.baseline_skill(hours, reading_jobs.hour_of_week_baseline(spark, tables_dir))


REGIONAL_FORECAST_ACCURACY_SQL = f"""
WITH h AS (
  SELECT forecast_id, area_id, Date, Hr_End, avg(Predicted_Load_MW) AS p, avg(Actual_Load_MW) AS a
  FROM ({evaluation_jobs.EVALUATION_ROWS_SQL})
  WHERE forecast_id IN (SELECT forecast_id FROM ({forecast_jobs.LATEST_RUN_PER_TARGET_SQL})) GROUP BY ALL),
r AS (SELECT h.*, region FROM h JOIN areas USING (area_id)),
n AS (SELECT region, Date, count(DISTINCT area_id) AS areas FROM r GROUP BY ALL),
s AS (SELECT region, Date, Hr_End, sum(p) AS p, sum(a) AS a FROM r GROUP BY ALL)
SELECT s.region, s.Date, any_value(n.areas) AS areas, count(*) AS hours, avg(abs(p - a)) AS mae_mw, avg(p - a) AS bias_mw,
  100.0 * avg(CASE WHEN a <> 0 THEN abs(p - a) / abs(a) END) AS mape_percent,
  max(p) AS predicted_peak_mw, arg_max(Hr_End, (p, -Hr_End)) AS predicted_peak_hour,
  max(a) AS actual_peak_mw, arg_max(Hr_End, (a, -Hr_End)) AS actual_peak_hour
FROM s JOIN n ON n.region = s.region AND n.Date = s.Date GROUP BY s.region, s.Date
"""


def regional_forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and day: accuracy and peaks of the summed newest forecasts of its areas."""
    t = _t(spark, tables_dir)
    newest = history.latest_run_per_target(t.forecast_runs).select("forecast_id")
    return evaluation.regional_accuracy(_evaluated_hours(t).join(newest, "forecast_id", "left_semi"), t.areas)


# ---------------------------------------------------------------- drift

_FORECAST_PSI_SQL = f"""
WITH v AS (
  SELECT area_id, 'prediction' AS feature, Date, Predicted_Load_MW AS x FROM ({forecast_jobs.VALID_HOURLY_SQL})
  UNION ALL SELECT area_id, 'residual', Date, Actual_Load_MW - Predicted_Load_MW
  FROM ({evaluation_jobs.EVALUATION_ROWS_SQL})),
s AS (SELECT *, Date > max(Date) OVER (PARTITION BY area_id, feature) - INTERVAL 7 DAY AS is_cur FROM v),
e AS (SELECT area_id, feature, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
      FROM s WHERE NOT is_cur GROUP BY ALL),
b AS (SELECT s.area_id, s.feature, is_cur, 1 + len(list_filter(e.edges, lambda q: q < s.x)) AS bin
      FROM s JOIN e USING (area_id, feature)),
c AS (SELECT area_id, feature, g.bin, count(*) FILTER (WHERE b.bin = g.bin AND NOT is_cur) / count(*) FILTER (WHERE NOT is_cur)
        AS r, count(*) FILTER (WHERE b.bin = g.bin AND is_cur) / count(*) FILTER (WHERE is_cur) AS c
      FROM b, range(1, 11) g(bin) GROUP BY ALL),
z AS (SELECT area_id, feature, CASE WHEN r = 0 THEN 0.0001 ELSE r END AS r, CASE WHEN c = 0 THEN 0.0001 ELSE c END AS c
      FROM c)
SELECT area_id, feature, sum((c - r) * ln(c / r)) AS psi FROM z GROUP BY ALL
"""

DRIFT_REPORT_SQL = f"""
WITH f AS (SELECT area_id, count(*) AS n, count(*) FILTER (WHERE drifted) AS d FROM ({reading_jobs.DRIFT_PSI_SQL})
           GROUP BY area_id),
p AS (SELECT area_id, max(psi) FILTER (WHERE feature = 'prediction') AS pp, max(psi) FILTER (WHERE feature = 'residual') AS rp
      FROM ({_FORECAST_PSI_SQL}) GROUP BY area_id)
SELECT a.area_id, coalesce(d, 0) AS drifted_features, d / n AS drift_share, coalesce(d, 0) > 0 AS data_drift,
  pp AS prediction_psi, coalesce(pp > 0.2, false) AS prediction_drift,
  rp AS residual_psi, coalesce(rp > 0.2, false) AS residual_drift
FROM areas a LEFT JOIN f USING (area_id) LEFT JOIN p USING (area_id)
"""


def _forecast_values(t: Tables) -> DataFrame:
    """Predicted load and residual (actual minus predicted) of each forecast hour: area_id, feature, Date, x."""
    valid = forecasts.valid_forecast_ids(t.forecast_runs, t.forecast_hourly)
    predicted = t.forecast_hourly.join(valid, "forecast_id", "left_semi").select(
        "area_id", F.lit(drift.PREDICTION).alias("feature"), "Date", F.col("Predicted_Load_MW").alias("x"))
    residuals = _evaluated_hours(t).select(
        "area_id", F.lit(drift.RESIDUAL).alias("feature"), "Date", (-F.col("error_mw")).alias("x"))
    return predicted.unionByName(residuals)


def drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per area: drift of the readings, of the predicted load and of the forecast residuals.

    Readings of the last 30 days are compared with the training period, the last
    seven forecast days with all earlier ones.
    """
    t = _t(spark, tables_dir)
    predictions = drift.earlier_and_latest(written_once(_forecast_values(t), "forecast-values"))
    read = drift.reference_and_current(reading_jobs._split(spark, tables_dir))
    return drift.area_verdicts(t.areas, drift.psi(read.unionByName(predictions)))


# Counts, means and variances of ``prediction_shift`` with its default windows.
PREDICTION_SHIFT_MOMENTS_SQL = f"""
WITH v AS (
  SELECT area_id, 'prediction' AS measure, Date, Predicted_Load_MW AS x FROM forecast_hourly
  WHERE forecast_id IN (SELECT forecast_id FROM ({forecast_jobs.FORECAST_RUN_SUMMARY_SQL}))
  UNION ALL SELECT area_id, 'residual', Date, -error_mw FROM ({evaluation_jobs.EVALUATION_ROWS_SQL})),
w AS (SELECT *, Date > max(Date) OVER (PARTITION BY area_id, measure) - 7 AS cur FROM v)
SELECT area_id, measure, count(*) FILTER (WHERE NOT cur) AS n_ref, count(*) FILTER (WHERE cur) AS n_cur,
  avg(x) FILTER (WHERE NOT cur) AS mean_ref, avg(x) FILTER (WHERE cur) AS mean_cur,
  avg(x) FILTER (WHERE cur) - avg(x) FILTER (WHERE NOT cur) AS mean_shift,
  var_pop(x) FILTER (WHERE NOT cur) AS var_ref, var_pop(x) FILTER (WHERE cur) AS var_cur
FROM w GROUP BY area_id, measure
"""


def forecast_value_days(spark: SparkSession, tables_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Daily summaries of predicted load and residuals, written to ``summary_dir`` (default: a new folder) if it has none yet."""
    path = summary_dir or f"{work_root(spark)}/forecast-days-{uuid.uuid4().hex}"
    found = read_if_stored(spark, path)
    if found is None:
        drift.daily_summaries(_forecast_values(_t(spark, tables_dir))).write.mode("append").parquet(path)
        found = spark.read.parquet(path)
    return found


def prediction_shift(spark: SparkSession, tables_dir: str, reference: tuple[dt.date, dt.date] | None = None,
                     current: tuple[dt.date, dt.date] | None = None, summary_dir: str | None = None) -> DataFrame:
    """How count, mean, variance and quantiles of predicted load and of residuals moved between two windows of days.

    With a ``summary_dir`` the forecasts are read once; comparing other windows
    then reads only their daily summaries. Quantiles are approximate.
    """
    shift = drift.window_shift(forecast_value_days(spark, tables_dir, summary_dir), reference, current)
    return shift.select("area_id", F.col("feature").alias("measure"), "n_ref", "n_cur", "mean_ref", "mean_cur", "mean_shift",
                        "var_ref", "var_cur", "p10_ref", "p10_cur", "p50_ref", "p50_cur", "p90_ref", "p90_cur")


WEATHER_SOURCE_SKEW_SQL = f"""
WITH c AS (SELECT * FROM ({reading_jobs.CLEAN_SQL_FRAGMENT})),
h AS (SELECT area_id, Date, Hr_End, avg(Dry_Bulb) AS t, avg(Dew_Point) AS d FROM c
      WHERE loaded_at = (SELECT max(loaded_at) FROM c x WHERE x.area_id = c.area_id AND x.Date = c.Date AND x.Hr_End = c.Hr_End)
      GROUP BY ALL)
SELECT area_id, weather_source, count(*) AS hours, avg(Dry_Bulb - t) AS dry_bulb_bias, avg(abs(Dry_Bulb - t)) AS dry_bulb_mae,
  max(abs(Dry_Bulb - t)) AS dry_bulb_max, avg(Dew_Point - d) AS dew_point_bias, avg(abs(Dew_Point - d)) AS dew_point_mae,
  max(abs(Dew_Point - d)) AS dew_point_max
FROM ({evaluation_jobs.WEATHER_TO_INFERENCE_SQL}) JOIN h USING (area_id, Date, Hr_End)
JOIN (SELECT payload_id, weather_source FROM weather_payloads) USING (payload_id)
GROUP BY area_id, weather_source
"""


def weather_source_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the forecasts' weather differs from the readings that models were trained on, per area and source."""
    t = _t(spark, tables_dir)
    keys = ["area_id", "Date", "Hr_End"]
    revisions = reading_jobs._clean(spark, tables_dir).groupBy(*keys, "loaded_at").agg(
        F.avg("Dry_Bulb").alias("dry"), F.avg("Dew_Point").alias("dew"))
    trained = revisions.groupBy(*keys).agg(F.max_by(F.struct("dry", "dew"), "loaded_at").alias("trained"))
    hours = payloads.weather_to_inference(payloads.parse_weather_hours(t.weather_payloads))
    both = hours.join(t.weather_payloads.select("payload_id", "weather_source"), "payload_id").join(trained, keys)
    gaps = {"dry_bulb": F.col("Dry_Bulb") - F.col("trained.dry"), "dew_point": F.col("Dew_Point") - F.col("trained.dew")}
    return both.groupBy("area_id", "weather_source").agg(F.count("*").alias("hours"), *(
        x.alias(f"{name}_{kind}") for name, d in gaps.items()
        for kind, x in (("bias", F.avg(d)), ("mae", F.avg(F.abs(d))), ("max", F.max(F.abs(d))))))


FORECAST_DAY_TRACE_SQL = f"""
WITH k AS (SELECT area_id, target_date FROM weather_payloads UNION SELECT area_id, target_date FROM forecast_runs
           UNION SELECT area_id, load_date FROM actual_payloads UNION SELECT area_id, origin_date + 1 FROM job_events),
w AS (SELECT area_id, target_date, bool_or(verdict = 'ok') AS ok FROM ({evaluation_jobs.WEATHER_BATCH_VERDICTS_SQL}) GROUP BY ALL),
j AS (SELECT area_id, origin_date + 1 AS target_date, state FROM ({forecast_jobs.JOB_STATUS_SQL})),
r AS (SELECT area_id, target_date, count(*) AS n FROM forecast_runs GROUP BY ALL),
s AS (SELECT area_id, target_date, count(*) AS n FROM ({forecast_jobs.FORECAST_RUN_SUMMARY_SQL}) GROUP BY ALL),
a AS (SELECT area_id, Date AS target_date, count(*) AS n FROM ({evaluation_jobs.PARSE_ACTUAL_LOAD_SQL}) GROUP BY ALL),
e AS (SELECT area_id, target_date, count(*) AS n FROM ({evaluation_jobs.EVALUATE_FORECASTS_SQL}) WHERE status = 'ready' GROUP BY ALL)
SELECT area_id, target_date, coalesce(w.ok, false) AS weather_ok, j.state AS job_state, coalesce(r.n, 0) AS runs,
  coalesce(s.n, 0) AS valid_runs, coalesce(a.n, 0) AS actual_hours, coalesce(e.n, 0) AS evaluated,
  CASE WHEN NOT coalesce(w.ok, false) THEN 'weather' WHEN j.state IS DISTINCT FROM 'done' THEN 'job'
       WHEN coalesce(s.n, 0) = 0 THEN 'forecast' WHEN coalesce(a.n, 0) = 0 THEN 'actuals'
       WHEN coalesce(e.n, 0) = 0 THEN 'evaluation' END AS missing_stage
FROM k LEFT JOIN w USING (area_id, target_date) LEFT JOIN j USING (area_id, target_date) LEFT JOIN r USING (area_id, target_date)
  LEFT JOIN s USING (area_id, target_date) LEFT JOIN a USING (area_id, target_date) LEFT JOIN e USING (area_id, target_date)
"""


def forecast_day_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each area and day from weather through job, forecast and actual load to evaluation, with the first stage missing.

    Every stage counts its rows per area and day, and the counts are added up, so no two stages are joined.
    """
    t = _t(spark, tables_dir)
    after_origin = F.date_add("origin_date", 1)
    ready = evaluation.evaluate(t.forecast_runs, t.forecast_hourly, parse_actual_load(t.actual_payloads, t.areas)).where("status = 'ready'")
    verdicts = payloads.weather_batch_verdicts(t.weather_payloads)
    # Stage, its rows, the day, and whether a row makes a day part of the report.
    stages = [("weather", verdicts, "target_date", True, F.col("verdict") == "ok"), ("runs", t.forecast_runs, "target_date", True, F.lit(True)),
              ("payloads", t.actual_payloads, "load_date", True, F.lit(True)),
              ("valid_runs", forecasts.run_summary(t.forecast_runs, t.forecast_hourly), "target_date", False, F.lit(True)),
              ("actual_hours", parse_actual_load(t.actual_payloads, t.areas), "Date", False, F.lit(True)),
              ("evaluated", ready, "target_date", False, F.lit(True))]
    rows = history.job_status(t.job_events).select(
        "area_id", after_origin.alias("target_date"), F.lit("job").alias("stage"), F.lit(True).alias("listed"), F.lit(0).alias("counted"), "state")
    for name, found, day, listed, counts in stages:
        rows = rows.unionByName(found.select("area_id", F.col(day).alias("target_date"), F.lit(name).alias("stage"),
                                             F.lit(listed).alias("listed"), counts.cast("int").alias("counted")), allowMissingColumns=True)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("stage") == name, F.col("counted"))), F.lit(0))

    days = rows.groupBy("area_id", "target_date").agg(
        F.max("listed").alias("listed"), (total("weather") > 0).alias("weather_ok"), F.max("state").alias("job_state"),
        *(total(x).alias(x) for x in ("runs", "valid_runs", "actual_hours", "evaluated"))).where("listed")
    missing = (F.when(~F.col("weather_ok"), "weather").when(~F.col("job_state").eqNullSafe("done"), "job")
               .when(F.col("valid_runs") == 0, "forecast").when(F.col("actual_hours") == 0, "actuals")
               .when(F.col("evaluated") == 0, "evaluation"))
    return days.drop("listed").withColumn("missing_stage", missing)


# ---------------------------------------------------------------- run log

RUN_TAGS = {"forecast_id": "forecast_id", "model_version": "model_version", "model_alias": "model_alias",
            "source_model_run_id": "model_run_id", "weather_source": "weather_source"}
RUN_PARAMS = ["origin_date", "target_date", "total_hours"]
RUN_METRICS = ["peak_load_mw", "minimum_load_mw", "average_load_mw", "daily_energy_mwh", "load_factor", "max_ramp_up_mw",
               "max_ramp_down_mw"]

FORECAST_RUN_LOG_SQL = f"""
WITH s AS (SELECT s.*, r.model_run_id, r.weather_source,
             coalesce(r.tracking_run_id, substr(sha256(s.forecast_id), 1, 32)) AS tracking_run_id
           FROM ({forecast_jobs.FORECAST_RUN_SUMMARY_SQL}) s JOIN forecast_runs r USING (forecast_id)),
tags AS (UNPIVOT (SELECT forecast_id AS id, tracking_run_id, 'offline_forecast' AS "type", forecast_id, model_version,
                    model_alias, model_run_id AS source_model_run_id, weather_source FROM s)
         ON "type", forecast_id, model_version, model_alias, source_model_run_id, weather_source
         INTO NAME name VALUE text_value),
params AS (UNPIVOT (SELECT forecast_id AS id, tracking_run_id, CAST(origin_date AS VARCHAR) AS origin_date,
                      CAST(target_date AS VARCHAR) AS target_date, CAST(total_hours AS VARCHAR) AS total_hours FROM s)
           ON origin_date, target_date, total_hours INTO NAME name VALUE text_value),
metrics AS (UNPIVOT (SELECT forecast_id AS id, tracking_run_id, {", ".join(RUN_METRICS)} FROM s)
            ON {", ".join(RUN_METRICS)} INTO NAME name VALUE metric_value)
SELECT id AS forecast_id, tracking_run_id, 'tag' AS kind, name, text_value, CAST(NULL AS DOUBLE) AS metric_value FROM tags
UNION ALL SELECT id, tracking_run_id, 'param', name, text_value, NULL FROM params
UNION ALL SELECT id, tracking_run_id, 'metric', name, NULL, metric_value FROM metrics
"""


def forecast_run_log(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Log every valid stored forecast with tags, parameters and statistics; return the whole log.

    ``store_dir`` holds the log (default: a new one). A run without a tracking
    id is linked to a new one, derived from its forecast id, so that repeating
    the job, or a part of it after a lost executor, gives the same id again.
    """
    t = _t(spark, tables_dir)
    store_dir = store_dir or f"{work_root(spark)}/run-log-{uuid.uuid4().hex}"
    summary = written_once(forecasts.run_summary(t.forecast_runs, t.forecast_hourly), "run-summary")
    unlinked = run_log.linked_runs(t.forecast_runs, store_dir).where(F.col("tracking_run_id").isNull())
    links = unlinked.join(summary, "forecast_id", "left_semi").select(
        "forecast_id", F.substring(F.sha2("forecast_id", 256), 1, 32).alias("tracking_run_id"))
    run_log.add_links(t.forecast_runs, links, store_dir)
    runs = run_log.linked_runs(t.forecast_runs, store_dir).select(
        "forecast_id", "tracking_run_id", "model_run_id", "weather_source")
    tags = {"type": F.lit("offline_forecast")} | {name: F.col(column) for name, column in RUN_TAGS.items()}
    run_log.add_entries(registry.log_entries(summary.join(runs, "forecast_id"), tags, RUN_PARAMS, RUN_METRICS), store_dir)
    return run_log.read_log(spark, store_dir)
