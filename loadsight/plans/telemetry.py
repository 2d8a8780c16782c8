"""Jobs over the request log and scraped monitoring samples: operational and business panels, alerts, SLOs.

Each public function takes (spark, tables_dir) and returns a lazy DataFrame;
``*_SQL`` constants state the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.operators import evaluation, telemetry
from loadsight.plans import evaluation as evaluation_jobs
from loadsight.session import use_utc
from loadsight.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return telemetry.request_facts(_t(spark, tables_dir).request_log)


REQUEST_FACTS_SQL = """
WITH d AS (SELECT DISTINCT ON (event_id) * FROM request_log),
r AS (SELECT *, split_part(path, '?', 1) AS route FROM d)
SELECT event_id, ts, service, method, CASE
    WHEN route IN ('/predict', '/forecast', '/forecasts', '/forecasts/latest', '/health', '/jobs/running',
                   '/jobs/failures') THEN route
    WHEN regexp_matches(route, '^/forecasts/[^/]+$') THEN '/forecasts/{forecast_id}'
    WHEN regexp_matches(route, '^/forecasts/[^/]+/report$') AND NOT starts_with(route, '/forecasts/latest/')
      THEN '/forecasts/{forecast_id}/report'
    WHEN regexp_matches(route, '^/forecasts/[^/]+/parquet$') AND NOT starts_with(route, '/forecasts/latest/')
      THEN '/forecasts/{forecast_id}/parquet'
    ELSE 'unmatched' END AS endpoint,
  coalesce(status, 500) AS status, duration_s
FROM r WHERE NOT suffix(route, '/metrics')
"""


def request_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised request rows: replays and scrapes dropped, endpoints templated, failures as 500."""
    return _facts(spark, tables_dir)


REQUEST_COUNTS_SQL = f"""
SELECT service, method, endpoint, status, count(*) AS requests FROM ({REQUEST_FACTS_SQL}) GROUP BY ALL
"""


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request totals by service, method, endpoint template and status."""
    return telemetry.request_counts(_facts(spark, tables_dir))


LATENCY_HISTOGRAM_SQL = f"""
WITH b(le) AS (VALUES (0.005), (0.01), (0.025), (0.05), (0.075), (0.1), (0.25), (0.5), (0.75), (1.0), (2.5), (5.0),
                      (7.5), (10.0), ('Infinity'::DOUBLE))
SELECT service, method, endpoint, CAST(b.le AS DOUBLE) AS le, count(*) FILTER (WHERE duration_s <= b.le) AS count,
  sum(duration_s) AS sum_s
FROM ({REQUEST_FACTS_SQL}) f CROSS JOIN b GROUP BY service, method, endpoint, b.le
"""


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative request-duration histogram per service, method and endpoint."""
    return telemetry.latency_histogram(_facts(spark, tables_dir))


LATENCY_P95_SQL = f"""
WITH b(i, le) AS (VALUES (1, 0.005), (2, 0.01), (3, 0.025), (4, 0.05), (5, 0.075), (6, 0.1), (7, 0.25), (8, 0.5),
                         (9, 0.75), (10, 1.0), (11, 2.5), (12, 5.0), (13, 7.5), (14, 10.0), (15, 'Infinity'::DOUBLE)),
c AS (SELECT date_trunc('hour', ts) AS hour, service, endpoint, b.i, CAST(b.le AS DOUBLE) AS le,
        count(*) FILTER (WHERE duration_s <= b.le) AS c, count(*) AS n
      FROM ({REQUEST_FACTS_SQL}) f CROSS JOIN b GROUP BY ALL),
l AS (SELECT *, coalesce(lag(le) OVER w, 0.0) AS a, coalesce(lag(c) OVER w, 0) AS ca
      FROM c WINDOW w AS (PARTITION BY hour, service, endpoint ORDER BY i)),
k AS (SELECT hour, service, endpoint, n, arg_min((le, a, c, ca), i) AS s FROM l WHERE c >= 0.95 * n GROUP BY ALL)
SELECT hour, service, endpoint, n,
  CASE WHEN isinf(s[1]) THEN 10.0 ELSE s[2] + (s[1] - s[2]) * (0.95 * n - s[4]) / (s[3] - s[4]) END AS p95_s
FROM k
"""


def latency_p95(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly p95 latency per service and endpoint estimated from histogram buckets."""
    return telemetry.latency_p95(_facts(spark, tables_dir))


def latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95, p99 request duration per endpoint over the whole log."""
    return telemetry.latency_quantiles_approx(_facts(spark, tables_dir))


REQUEST_RATE_1M_SQL = f"""
SELECT date_trunc('minute', ts) AS window_start, service, method, endpoint, count(*) AS requests,
  count(*) / 60.0 AS per_second
FROM ({REQUEST_FACTS_SQL}) GROUP BY ALL
"""


def request_rate_1m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per second per service, method and endpoint over one-minute windows."""
    return telemetry.request_rate_1m(_facts(spark, tables_dir))


REQUEST_VOLUME_SQL = f"""
WITH f AS ({REQUEST_FACTS_SQL}),
h AS (SELECT date_trunc('hour', ts) AS hour, count(*) AS requests,
        count(*) FILTER (WHERE endpoint = '/predict' AND status BETWEEN 200 AND 299) AS predictions_2xx
      FROM f GROUP BY ALL),
g AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h)
SELECT g.hour, coalesce(h.requests, 0) AS requests, coalesce(h.predictions_2xx, 0) AS predictions_2xx,
  (SELECT coalesce(sum(requests), 0) FROM h h2 WHERE h2.hour > g.hour - INTERVAL 24 HOUR AND h2.hour <= g.hour)
    AS trailing_24h
FROM g LEFT JOIN h USING (hour)
"""


def request_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly request volume, 2xx predictions and trailing 24-hour total, gaps filled with zero."""
    return telemetry.request_volume(_facts(spark, tables_dir))


SLIDING_SQL = f"""
WITH f AS ({REQUEST_FACTS_SQL}),
s AS (SELECT date_trunc('minute', ts) - INTERVAL (k) MINUTE AS window_start, service,
        status BETWEEN 500 AND 599 AS err FROM f CROSS JOIN range(0, 5) r(k))
"""

ERROR_RATE_5M_SQL = f"""
{SLIDING_SQL}
SELECT window_start, count(*) AS requests, count(*) FILTER (WHERE err) AS errors,
  100.0 * count(*) FILTER (WHERE err) / greatest(count(*), 1e-6) AS error_rate_percent
FROM s GROUP BY window_start
"""


def error_rate_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server-error percent over sliding five-minute windows, all services together."""
    return telemetry.error_rate_5m(_facts(spark, tables_dir))


HEALTH_SCORE_5M_SQL = f"""
{SLIDING_SQL}
SELECT window_start, service, count(*) AS requests, count(*) FILTER (WHERE err) AS errors,
  100.0 * (1 - count(*) FILTER (WHERE err) / count(*)) AS health,
  CASE WHEN 100.0 * (1 - count(*) FILTER (WHERE err) / count(*)) < 90 THEN 'red'
       WHEN 100.0 * (1 - count(*) FILTER (WHERE err) / count(*)) < 95 THEN 'yellow' ELSE 'green' END AS band
FROM s GROUP BY window_start, service
"""


def health_score_5m(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-service health score over sliding five-minute windows with colour bands."""
    return telemetry.health_score_5m(_facts(spark, tables_dir))


STATUS_MIX_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, status, count(*) AS requests,
  count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('hour', ts)) AS share
FROM ({REQUEST_FACTS_SQL}) GROUP BY date_trunc('hour', ts), status
"""


def status_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per status code per UTC hour, with the hour's share."""
    return telemetry.status_mix(_facts(spark, tables_dir))


TOP_ENDPOINTS_SQL = f"""
WITH f AS ({REQUEST_FACTS_SQL}),
t AS (SELECT date_trunc('hour', max(ts)) + INTERVAL 1 HOUR AS t FROM f),
c AS (SELECT service, endpoint, count(*) AS requests FROM f, t
      WHERE ts >= t.t - INTERVAL 24 HOUR AND ts < t.t AND status BETWEEN 200 AND 299
        AND endpoint NOT IN ('/health', '/jobs/running', '/jobs/failures', 'unmatched') GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, endpoint, service) AS INTEGER) AS rank, service, endpoint,
  requests FROM c ORDER BY requests DESC, endpoint, service LIMIT 10
"""


def top_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most used business endpoints over the log's last 24 hours."""
    return telemetry.top_endpoints(_facts(spark, tables_dir))


FEATURE_USAGE_SQL = f"""
WITH u AS (SELECT CAST(ts AS DATE) AS day, CASE endpoint WHEN '/predict' THEN 'prediction'
             WHEN '/forecast' THEN 'forecast_run' WHEN '/forecasts/{{forecast_id}}/report' THEN 'report_download'
             WHEN '/forecasts/{{forecast_id}}/parquet' THEN 'parquet_download' END AS feature
           FROM ({REQUEST_FACTS_SQL}) WHERE status BETWEEN 200 AND 299)
SELECT day, feature, count(*) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM u WHERE feature IS NOT NULL GROUP BY day, feature
"""


def feature_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily successful use and share of each product feature."""
    return telemetry.feature_usage(_facts(spark, tables_dir))


ACTIVE_REQUESTS_SQL = f"""
WITH f AS (SELECT service, epoch_us(ts) AS s, epoch_us(ts) + CAST(round(duration_s * 1000000) AS BIGINT) AS e
           FROM ({REQUEST_FACTS_SQL})),
m AS (SELECT DISTINCT service, unnest(generate_series(s // 60000000, (e - 1) // 60000000)) AS m FROM f WHERE e > s),
i AS (SELECT m.service, m.m, m.m * 60000000 AS t FROM m
      UNION SELECT m.service, m.m, f.s FROM m JOIN f ON f.service = m.service
        AND f.s > m.m * 60000000 AND f.s < (m.m + 1) * 60000000)
SELECT i.service, make_timestamp(i.m * 60000000) AS minute,
  max((SELECT count(*) FROM f WHERE f.service = i.service AND f.s <= i.t AND i.t < f.e)) AS max_in_flight
FROM i GROUP BY i.service, i.m
"""


def active_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak requests in flight per service and minute."""
    return telemetry.active_requests(_facts(spark, tables_dir))


UPTIME_SQL = """
WITH u AS (SELECT DISTINCT * FROM metric_samples WHERE metric = 'up'),
t AS (SELECT max(ts) AS t FROM u)
SELECT job, instance, count(*) FILTER (WHERE ts > t.t - INTERVAL 24 HOUR) AS samples,
  100.0 * avg(value) FILTER (WHERE ts > t.t - INTERVAL 24 HOUR) AS uptime_percent,
  arg_max(value, ts) = 1 AS up_now, max(ts) AS last_seen
FROM u, t GROUP BY job, instance
"""


def uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per job instance: uptime percent over the last 24 hours and up-now flag."""
    return telemetry.uptime(_t(spark, tables_dir).metric_samples)


COUNTER_INCREASE_SQL = """
WITH s AS (SELECT DISTINCT * FROM metric_samples WHERE metric = 'http_requests_total'),
l AS (SELECT *, lag(value) OVER (PARTITION BY job, instance, endpoint, status ORDER BY ts, value) AS prev FROM s)
SELECT job, instance, endpoint, status, count(*) AS samples,
  coalesce(sum(CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END), 0) AS increase,
  count(*) FILTER (WHERE prev IS NOT NULL AND value < prev) AS resets
FROM l GROUP BY ALL
"""


def counter_increase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact increase of each request counter series, with counter resets handled."""
    return telemetry.counter_increase(_t(spark, tables_dir).metric_samples)


COUNTER_INCREASE_WINDOWS_SQL = """
WITH s AS (SELECT DISTINCT * FROM metric_samples WHERE metric = 'http_requests_total'),
l AS (SELECT *, lag(value) OVER (PARTITION BY job, instance, endpoint, status ORDER BY ts, value) AS prev FROM s)
SELECT job, instance, endpoint, status, to_timestamp(300 * floor(epoch(ts) / 300)) AS window_start, count(*) AS samples,
  coalesce(sum(CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END), 0) AS increase,
  count(*) FILTER (WHERE prev IS NOT NULL AND value < prev) AS resets,
  coalesce(sum(CASE WHEN prev IS NULL THEN NULL WHEN value >= prev THEN value - prev ELSE value END), 0) / 300 AS rate_per_s
FROM l GROUP BY ALL
"""


def counter_increase_windows(spark: SparkSession, tables_dir: str, length: dt.timedelta = dt.timedelta(minutes=5)) -> DataFrame:
    """Increase and rate of each request counter per window of ``length``."""
    return telemetry.counter_increase_windows(_t(spark, tables_dir).metric_samples, length)


EVALUATION_FRESHNESS_SQL = """
SELECT instance, arg_max(value, ts) AS last_success_s, arg_max(value, ts) > 0 AS has_evaluation,
  CASE WHEN arg_max(value, ts) > 0 THEN epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') - arg_max(value, ts) END
    AS staleness_s
FROM metric_samples WHERE metric = 'gridload_eval_last_success_timestamp_seconds' GROUP BY instance
"""


def evaluation_freshness(spark: SparkSession, tables_dir: str,
                         now: dt.datetime = telemetry.DEFAULT_NOW) -> DataFrame:
    """Seconds since each evaluator instance last succeeded, and whether it ever has."""
    return telemetry.evaluation_freshness(_t(spark, tables_dir).metric_samples, now)


SLO_ATTAINMENT_SQL = f"""
WITH f AS ({REQUEST_FACTS_SQL}),
a AS (
  SELECT strftime(ts, '%Y-%m') AS month, 'availability' AS objective, 100.0 * avg(value) AS actual_percent,
    99.5 AS target_percent FROM metric_samples WHERE metric = 'up' AND job = 'online' GROUP BY ALL
  UNION ALL SELECT strftime(ts, '%Y-%m'), 'prediction_latency', 100.0 * avg(CAST(duration_s <= 0.25 AS DOUBLE)), 99.0
    FROM f WHERE endpoint = '/predict' GROUP BY ALL
  UNION ALL SELECT strftime(ts, '%Y-%m'), 'server_errors', 100.0 * avg(CAST(NOT (status BETWEEN 500 AND 599) AS DOUBLE)),
    99.0 FROM f GROUP BY ALL
  UNION ALL SELECT strftime(ts, '%Y-%m'), 'freshness', 100.0 * avg(CAST(epoch(ts) - value <= 900 AS DOUBLE)), 99.0
    FROM metric_samples WHERE metric = 'gridload_eval_last_success_timestamp_seconds' GROUP BY ALL)
SELECT month, objective, actual_percent, target_percent, actual_percent >= target_percent AS attained,
  100.0 * (actual_percent - target_percent) / (100.0 - target_percent) AS budget_left_percent
FROM a
"""


def slo_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly SLO attainment and remaining error budget."""
    t = _t(spark, tables_dir)
    return telemetry.slo_attainment(telemetry.request_facts(t.request_log), t.metric_samples)


VALIDATE_PREDICTION_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT ON (event_id) event_id, body FROM request_log WHERE body IS NOT NULL),
j AS (SELECT event_id, json_valid(body) AND json_type(body) = 'OBJECT' AS ok,
        json_extract_string(body, '$.Date') AS d, json_extract_string(body, '$.Hr_End') AS h,
        json_extract_string(body, '$.Dry_Bulb') AS t, json_extract_string(body, '$.Dew_Point') AS p FROM r),
v AS (SELECT *, CASE WHEN regexp_matches(h, '^-?[0-9]+$') THEN TRY_CAST(h AS INTEGER) END AS hour,
        CASE WHEN regexp_matches(d, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') THEN CAST(try_strptime(d, '%Y-%m-%d') AS DATE)
        END AS date FROM j),
w AS (SELECT *, CASE WHEN NOT coalesce(ok, false) THEN 'bad_json'
        WHEN d IS NULL OR h IS NULL OR t IS NULL OR p IS NULL THEN 'missing_field'
        WHEN hour IS NULL OR hour NOT BETWEEN 1 AND 24 THEN 'bad_hour'
        WHEN date IS NULL THEN 'bad_date' END AS reason FROM v)
SELECT event_id, reason IS NULL AS accepted, reason, CASE WHEN ok THEN date END AS "Date",
  CASE WHEN ok THEN hour END AS Hr_End, CASE WHEN ok THEN TRY_CAST(t AS DOUBLE) END AS Dry_Bulb,
  CASE WHEN ok THEN TRY_CAST(p AS DOUBLE) END AS Dew_Point
FROM w
"""


def validate_prediction_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction request bodies validated, accepted or rejected with the first failing reason."""
    return telemetry.validate_prediction_requests(_t(spark, tables_dir).request_log)


# ---------------------------------------------------------------- alerts

ALERT_DEFAULTS = {"mape_high": 5.0, "mae_high": 1000.0, "error_rate_high": 5.0, "latency_p95_high": 1.0,
                  "evaluator_stale": 900.0}


ALERT_RULES_SQL = f"""
WITH e AS ({evaluation_jobs.EVALUATE_FORECASTS_SQL}),
er AS ({ERROR_RATE_5M_SQL}),
lp AS ({LATENCY_P95_SQL}),
fr AS ({EVALUATION_FRESHNESS_SQL}),
up AS ({UPTIME_SQL})
SELECT 'mape_high' AS alert, forecast_id AS subject, mape_percent AS value, 5.0 AS threshold FROM e
  WHERE status = 'ready' AND mape_percent > 5
UNION ALL SELECT 'mae_high', forecast_id, mae_mw, 1000.0 FROM e WHERE status = 'ready' AND mae_mw > 1000
UNION ALL SELECT 'matched_hours_low', forecast_id, CAST(matched_hours AS DOUBLE), CAST(predictions AS DOUBLE)
  FROM e WHERE status = 'incomplete'
UNION ALL SELECT 'error_rate_high', strftime(window_start, '%Y-%m-%dT%H:%M:%SZ'), error_rate_percent, 5.0
  FROM er WHERE error_rate_percent > 5
UNION ALL SELECT 'latency_p95_high', service || '/' || endpoint || '@' || strftime(hour, '%Y-%m-%dT%H:%M:%SZ'),
  p95_s, 1.0 FROM lp WHERE p95_s > 1
UNION ALL SELECT 'evaluator_stale', instance, staleness_s, 900.0 FROM fr WHERE NOT has_evaluation OR staleness_s > 900
UNION ALL SELECT 'instance_down', instance, 0.0, 1.0 FROM up WHERE NOT up_now
"""


def alert_rules(spark: SparkSession, tables_dir: str, thresholds: dict[str, float] | None = None) -> DataFrame:
    """One row per firing alert: high forecast error, few matched hours, 5xx rate, latency, staleness, down."""
    th = {**ALERT_DEFAULTS, **(thresholds or {})}
    t = _t(spark, tables_dir)
    evaluated = evaluation.evaluate(t.forecast_runs, t.forecast_hourly,
                                    evaluation_jobs.parse_actual_load(spark, tables_dir))
    facts = telemetry.request_facts(t.request_log)
    ready = evaluated.where(F.col("status") == "ready")

    def fire(df: DataFrame, name: str, subject: Column, value: Column, threshold: Column | float) -> DataFrame:
        limit = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
        return df.select(F.lit(name).alias("alert"), subject.cast("string").alias("subject"),
                         value.cast("double").alias("value"), limit.cast("double").alias("threshold"))

    parts = [
        fire(ready.where(F.col("mape_percent") > th["mape_high"]), "mape_high", F.col("forecast_id"),
             F.col("mape_percent"), th["mape_high"]),
        fire(ready.where(F.col("mae_mw") > th["mae_high"]), "mae_high", F.col("forecast_id"), F.col("mae_mw"),
             th["mae_high"]),
        fire(evaluated.where(F.col("status") == "incomplete"), "matched_hours_low", F.col("forecast_id"),
             F.col("matched_hours"), F.col("predictions")),
        fire(telemetry.error_rate_5m(facts).where(F.col("error_rate_percent") > th["error_rate_high"]),
             "error_rate_high", F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
             F.col("error_rate_percent"), th["error_rate_high"]),
        fire(telemetry.latency_p95(facts).where(F.col("p95_s") > th["latency_p95_high"]), "latency_p95_high",
             F.concat_ws("", F.col("service"), F.lit("/"), F.col("endpoint"), F.lit("@"),
                         F.date_format("hour", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
             F.col("p95_s"), th["latency_p95_high"]),
        fire(telemetry.evaluation_freshness(t.metric_samples).where(
            ~F.col("has_evaluation") | (F.col("staleness_s") > th["evaluator_stale"])),
            "evaluator_stale", F.col("instance"), F.col("staleness_s"), th["evaluator_stale"]),
        fire(telemetry.uptime(t.metric_samples).where(~F.col("up_now")), "instance_down", F.col("instance"),
             F.lit(0.0), 1.0),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
