"""Request telemetry and scraped monitoring samples: the operational and business panels.

One row per request (``request_facts``) replaces in-process counters; every
panel is an exact aggregation of it. Time buckets are UTC. Panels over sliding
windows or trailing totals first aggregate per minute or hour, then combine
those small tables, so raw rows are never multiplied by the window count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Route templates served by the forecasting services ({forecast_id} = one path segment other than 'latest').
ROUTES = ["/predict", "/forecast", "/forecasts", "/forecasts/latest", "/forecasts/{forecast_id}",
          "/forecasts/{forecast_id}/report", "/forecasts/{forecast_id}/parquet", "/health", "/jobs/running",
          "/jobs/failures"]
UNMATCHED = "unmatched"
# Request-duration histogram bucket bounds in seconds (the client library defaults), then +Inf.
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, float("inf")]
# Endpoints that are not business features.
NON_BUSINESS = ["/health", "/jobs/running", "/jobs/failures", UNMATCHED]
FEATURES = {"/predict": "prediction", "/forecast": "forecast_run",
            "/forecasts/{forecast_id}/report": "report_download",
            "/forecasts/{forecast_id}/parquet": "parquet_download"}
FRESHNESS_METRIC = "gridload_eval_last_success_timestamp_seconds"
DEFAULT_NOW = dt.datetime(2025, 1, 1, 0, 0, 0)
MINUTE_US = 60_000_000


def _server_error(status: Column) -> Column:
    return status.between(500, 599)


def _success(status: Column) -> Column:
    return status.between(200, 299)


def endpoint_template(route: Column) -> Column:
    """Route template that matches the path exactly (case and trailing slash matter), else 'unmatched'."""
    segment = F.regexp_extract(route, r"^/forecasts/([^/]+)(/report|/parquet)?$", 1)
    suffix = F.regexp_extract(route, r"^/forecasts/([^/]+)(/report|/parquet)?$", 2)
    by_id = (F.when((segment != "") & (segment != "latest"),
                    F.concat(F.lit("/forecasts/{forecast_id}"), suffix)))
    plain = [r for r in ROUTES if "{" not in r]
    return F.when(route.isin(*plain), route).otherwise(F.coalesce(by_id, F.lit(UNMATCHED)))


def request_facts(log: DataFrame) -> DataFrame:
    """One row per distinct event_id, metric scrapes dropped, endpoint templated, failures as 500."""
    route = F.split(F.col("path"), r"\?", 2).getItem(0)
    dedup = log.dropDuplicates(["event_id"])
    return (dedup.where(~route.endswith("/metrics"))
            .select("event_id", "ts", "service", "method", endpoint_template(route).alias("endpoint"),
                    F.coalesce(F.col("status"), F.lit(500)).alias("status"), "duration_s"))


def request_counts(facts: DataFrame) -> DataFrame:
    """Requests per (service, method, endpoint, status), as the request counter holds them."""
    return facts.groupBy("service", "method", "endpoint", "status").agg(F.count(F.lit(1)).alias("requests"))


def latency_histogram(facts: DataFrame) -> DataFrame:
    """Cumulative duration buckets per (service, method, endpoint) plus the total duration."""
    d = F.col("duration_s")
    agg = facts.groupBy("service", "method", "endpoint").agg(
        *[F.count_if(d <= F.lit(le)).alias(f"_c{i}") for i, le in enumerate(LATENCY_BOUNDS)],
        F.sum(d).alias("sum_s"))
    long = agg.select("service", "method", "endpoint", "sum_s", F.explode(F.array(*[
        F.struct(F.lit(le).alias("le"), F.col(f"_c{i}").alias("count")) for i, le in enumerate(LATENCY_BOUNDS)]))
        .alias("b"))
    return long.select("service", "method", "endpoint", "b.le", "b.count", "sum_s")


def latency_p95(facts: DataFrame, q: float = 0.95) -> DataFrame:
    """Hourly p95 per (service, endpoint) from cumulative buckets, interpolated inside the bucket."""
    d = F.col("duration_s")
    hour = F.date_trunc("hour", F.col("ts")).alias("hour")
    agg = facts.groupBy(hour, "service", "endpoint").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.count_if(d <= F.lit(le)) for le in LATENCY_BOUNDS]).alias("_c"))
    bounds = F.array(*[F.lit(le) for le in LATENCY_BOUNDS])
    rank = F.lit(q) * F.col("n")
    k = F.array_position(F.transform("_c", lambda c: c >= rank), True).cast("int")
    b = F.element_at(bounds, k)
    a = F.when(k > 1, F.element_at(bounds, F.greatest(k - 1, F.lit(1)))).otherwise(F.lit(0.0))
    ca = F.when(k > 1, F.element_at("_c", F.greatest(k - 1, F.lit(1)))).otherwise(F.lit(0))
    cb = F.element_at("_c", k)
    largest_finite = max(le for le in LATENCY_BOUNDS if le != float("inf"))
    p = F.when(b == F.lit(float("inf")), F.lit(largest_finite)).otherwise(a + (b - a) * (rank - ca) / (cb - ca))
    return agg.where(F.col("n") > 0).select("hour", "service", "endpoint", "n", p.alias("p95_s"))


def latency_quantiles_approx(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 duration per endpoint (rank error at most n/accuracy)."""
    q = F.percentile_approx("duration_s", [0.5, 0.95, 0.99], accuracy)
    agg = facts.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("endpoint", "n", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"),
                      F.col("_q")[2].alias("p99_s"))


def request_rate_1m(facts: DataFrame) -> DataFrame:
    """Requests and requests per second per one-minute window and (service, method, endpoint)."""
    minute = F.date_trunc("minute", F.col("ts")).alias("window_start")
    agg = facts.groupBy(minute, "service", "method", "endpoint").agg(F.count(F.lit(1)).alias("requests"))
    return agg.withColumn("per_second", F.col("requests") / 60.0)


def _hour_grid(hourly: DataFrame) -> DataFrame:
    bounds = hourly.agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
    return bounds.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))


def request_volume(facts: DataFrame) -> DataFrame:
    """Per UTC hour from the first to the last hour with traffic: requests, 2xx predictions, trailing 24 h."""
    hourly = facts.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if((F.col("endpoint") == "/predict") & _success(F.col("status"))).alias("predictions_2xx"))
    trailing = (hourly.select(F.explode(F.sequence(F.lit(0), F.lit(23))).alias("_k"), "hour", "requests")
                .select((F.col("hour") + F.make_dt_interval(hours=F.col("_k"))).alias("hour"), "requests")
                .groupBy("hour").agg(F.sum("requests").alias("trailing_24h")))
    return (_hour_grid(hourly).join(hourly, "hour", "left").join(trailing, "hour", "left")
            .select("hour", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
                    F.coalesce("predictions_2xx", F.lit(0)).cast("long").alias("predictions_2xx"),
                    F.coalesce("trailing_24h", F.lit(0)).cast("long").alias("trailing_24h")))


def _sliding_5m(facts: DataFrame, keys: list[str]) -> DataFrame:
    per_minute = facts.groupBy(F.date_trunc("minute", "ts").alias("_m"), *keys).agg(
        F.count(F.lit(1)).alias("_r"), F.count_if(_server_error(F.col("status"))).alias("_e"))
    spread = (per_minute.select("_m", *keys, "_r", "_e", F.explode(F.sequence(F.lit(0), F.lit(4))).alias("_k"))
              .withColumn("window_start", F.col("_m") - F.make_dt_interval(mins=F.col("_k"))))
    return spread.groupBy("window_start", *keys).agg(F.sum("_r").alias("requests"), F.sum("_e").alias("errors"))


WINDOW_MINUTES = 5


def sliding_counts(requests: DataFrame) -> DataFrame:
    """Requests and errors per service and window of five minutes; ``requests`` has one row each: minute, service, error."""
    per_minute = requests.groupBy("minute", "service").agg(F.count("*").alias("_r"), F.count_if("error").alias("_e"))
    spread = per_minute.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_MINUTES - 1))))
    return spread.groupBy((F.col("minute") - F.make_dt_interval(mins=F.col("_k"))).alias("window_start"), "service").agg(
        F.sum("_r").alias("requests"), F.sum("_e").alias("errors"))


def health_bands(windows: DataFrame) -> DataFrame:
    """Error rate, health and band of windows with requests and errors; the band is judged on the exact fraction."""
    rate = 100.0 * F.col("errors") / F.col("requests")
    band = (F.when(10 * F.col("errors") > F.col("requests"), "red").when(20 * F.col("errors") > F.col("requests"), "yellow")
            .otherwise("green"))
    return windows.select("window_start", "service", "requests", "errors", rate.alias("error_rate_percent"),
                          (100.0 - rate).alias("health"), band.alias("band"))


def error_rate_5m(facts: DataFrame) -> DataFrame:
    """Server-error percent over 5-minute windows sliding by 1 minute, all services together."""
    w = _sliding_5m(facts, [])
    return w.select("window_start", "requests", "errors",
                    (100.0 * F.col("errors") / F.greatest(F.col("requests").cast("double"), F.lit(1e-6)))
                    .alias("error_rate_percent"))


def health_score_5m(facts: DataFrame) -> DataFrame:
    """Per service: 100 * (1 - 5xx share) over sliding 5-minute windows, banded red / yellow / green."""
    w = _sliding_5m(facts, ["service"])
    health = 100.0 * (1.0 - F.col("errors") / F.col("requests"))
    band = F.when(health < 90, "red").when(health < 95, "yellow").otherwise("green")
    return w.select("window_start", "service", "requests", "errors", health.alias("health"), band.alias("band"))


def status_mix(facts: DataFrame) -> DataFrame:
    """Requests per status code per UTC hour and their share of the hour."""
    per = facts.groupBy(F.date_trunc("hour", "ts").alias("hour"), "status").agg(F.count(F.lit(1)).alias("requests"))
    return per.withColumn("share", F.col("requests") / F.sum("requests").over(Window.partitionBy("hour")))


def top_endpoints(facts: DataFrame, top: int = 10) -> DataFrame:
    """Ten most used business endpoints over the last 24 hours of the log, 2xx only."""
    spark = facts.sparkSession
    counted = spark.sql(
        """
        SELECT service, endpoint, count(*) AS requests FROM {facts}
        WHERE ts >= (SELECT date_trunc('HOUR', max(ts)) + INTERVAL 1 HOUR FROM {facts}) - INTERVAL 24 HOURS
          AND ts < (SELECT date_trunc('HOUR', max(ts)) + INTERVAL 1 HOUR FROM {facts})
          AND status BETWEEN 200 AND 299 AND endpoint NOT IN ({excluded})
        GROUP BY service, endpoint
        """.replace("{excluded}", ", ".join(f"'{e}'" for e in NON_BUSINESS)), facts=facts)
    order = [F.col("requests").desc(), F.col("endpoint"), F.col("service")]
    return (counted.orderBy(*order).limit(top)
            .select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                    "service", "endpoint", "requests"))


def feature_usage(facts: DataFrame) -> DataFrame:
    """Daily successful use per product feature and its share of the day's feature use."""
    fmap = F.create_map(*[x for k, v in FEATURES.items() for x in (F.lit(k), F.lit(v))])
    used = facts.where(_success(F.col("status"))).select(
        F.to_date("ts").alias("day"), F.element_at(fmap, F.col("endpoint")).alias("feature")).where(
        F.col("feature").isNotNull())
    per = used.groupBy("day", "feature").agg(F.count(F.lit(1)).alias("requests"))
    return per.withColumn("share", F.col("requests") / F.sum("requests").over(Window.partitionBy("day")))


def active_requests(facts: DataFrame) -> DataFrame:
    """Peak number of a service's requests in flight at one instant inside each minute it has traffic.

    A request is in flight on [ts, ts + duration). Start (+1) and end (-1)
    events are counted per (service, minute); a running sum over that small
    minute grid gives the count at each minute's start, and a sweep over the
    events strictly inside a minute (partitioned by service and minute) gives
    the peak. No task holds more than one minute of one service.
    """
    start = F.unix_micros("ts")
    end = start + F.round(F.col("duration_s") * 1_000_000).cast("long")
    events = facts.select("service", F.explode(F.array(
        F.struct(start.alias("t"), F.lit(1).alias("d")), F.struct(end.alias("t"), F.lit(-1).alias("d")))).alias("e"))
    events = events.select("service", "e.t", "e.d",
                           F.floor(F.col("e.t") / MINUTE_US).cast("long").alias("m"))
    at_boundary = (F.col("t") % MINUTE_US) == 0
    per_minute = events.groupBy("service", "m").agg(
        F.sum("d").alias("_net"), F.sum(F.when(at_boundary, F.col("d")).otherwise(0)).alias("_edge"))
    span = per_minute.groupBy("service").agg(F.min("m").alias("_lo"), F.max("m").alias("_hi"))
    grid = span.select("service", F.explode(F.sequence("_lo", "_hi")).alias("m"))
    dense = grid.join(per_minute, ["service", "m"], "left").fillna(0, ["_net", "_edge"])
    before = Window.partitionBy("service").orderBy("m").rowsBetween(Window.unboundedPreceding, -1)
    carry = dense.select("service", "m", (F.coalesce(F.sum("_net").over(before), F.lit(0)) + F.col("_edge"))
                         .alias("_at_start"))
    inside = events.where(~at_boundary)
    sweep = Window.partitionBy("service", "m").orderBy("t", "d").rowsBetween(Window.unboundedPreceding,
                                                                             Window.currentRow)
    inner_peak = (inside.withColumn("_run", F.sum("d").over(sweep))
                  .groupBy("service", "m").agg(F.max("_run").alias("_inner")))
    peaks = carry.join(inner_peak, ["service", "m"], "left").select(
        "service", F.timestamp_micros(F.col("m") * MINUTE_US).alias("minute"),
        F.greatest(F.col("_at_start"), F.col("_at_start") + F.coalesce("_inner", F.lit(-(10 ** 18))))
        .cast("long").alias("max_in_flight"))
    return peaks.where(F.col("max_in_flight") > 0)


def _distinct_samples(samples: DataFrame, metric: str) -> DataFrame:
    return samples.where(F.col("metric") == metric).distinct()


def uptime(samples: DataFrame) -> DataFrame:
    """Per job instance: percent of up samples in the last 24 h (to the latest up sample), and up now."""
    up = _distinct_samples(samples, "up")
    spark = samples.sparkSession
    return spark.sql(
        """
        SELECT job, instance,
          count(*) FILTER (WHERE in_window) AS samples,
          100.0 * avg(CASE WHEN in_window THEN value END) AS uptime_percent,
          max_by(value, ts) = 1 AS up_now, max(ts) AS last_seen
        FROM (SELECT *, ts > (SELECT max(ts) FROM {up}) - INTERVAL 24 HOURS AS in_window FROM {up})
        GROUP BY job, instance
        """, up=up)


SERIES = ["job", "instance", "endpoint", "status"]


def _counter_deltas(samples: DataFrame) -> DataFrame:
    """Request-counter samples with what each adds to the one before it (null for a series' first) and whether it is a reset.

    A series' sample count is bounded by the sampled time span over the scrape
    interval, not by traffic.
    """
    previous = F.lag("value").over(Window.partitionBy(*SERIES).orderBy("ts", "value"))
    s = _distinct_samples(samples, "http_requests_total").withColumn("_prev", previous)
    reset = F.col("value") < F.col("_prev")
    delta = F.when(reset, F.col("value")).otherwise(F.col("value") - F.col("_prev"))
    return s.select(*SERIES, "ts", F.when(F.col("_prev").isNotNull(), delta).alias("delta"), reset.alias("reset"))


def _increase() -> list[Column]:
    return [F.count(F.lit(1)).alias("samples"), F.coalesce(F.sum("delta"), F.lit(0.0)).alias("increase"),
            F.count_if("reset").alias("resets")]


def counter_increase(samples: DataFrame) -> DataFrame:
    """Per request-counter series: exact increase over the sampled period, with resets handled."""
    return _counter_deltas(samples).groupBy(*SERIES).agg(*_increase())


def counter_increase_windows(samples: DataFrame, length: dt.timedelta) -> DataFrame:
    """The same per window of ``length``, windows starting at whole multiples of it since 1970.

    A window's first sample is compared with the last one before the window,
    however long ago that was, so the windows add up to the whole period.
    """
    micros = length // dt.timedelta(microseconds=1)
    start = F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(micros)))
    return (_counter_deltas(samples).groupBy(*SERIES, start.alias("window_start")).agg(*_increase())
            .withColumn("rate_per_s", F.col("increase") / length.total_seconds()))


def evaluation_freshness(samples: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Per evaluator instance: last success time (epoch s), whether any, and seconds since then.

    ``now`` is a naive UTC datetime.
    """
    last = samples.where(F.col("metric") == FRESHNESS_METRIC).groupBy("instance").agg(
        F.max_by("value", "ts").alias("last_success_s"))
    now_s = F.lit((now - dt.datetime(1970, 1, 1)).total_seconds())
    has = F.col("last_success_s") > 0
    return last.select("instance", "last_success_s", has.alias("has_evaluation"),
                       F.when(has, now_s - F.col("last_success_s")).alias("staleness_s"))


SLO_TARGETS = {"availability": 99.5, "prediction_latency": 99.0, "server_errors": 99.0, "freshness": 99.0}
PREDICT_LATENCY_SLO_S = 0.25
FRESHNESS_SLO_S = 900.0


def slo_attainment(facts: DataFrame, samples: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """Monthly attainment and remaining error budget for availability, latency, 5xx and freshness."""
    targets = {**SLO_TARGETS, **(targets or {})}
    month = F.date_format("ts", "yyyy-MM").alias("month")

    def objective(df: DataFrame, name: str, good: Column) -> DataFrame:
        return df.groupBy(month).agg((100.0 * F.avg(good.cast("double"))).alias("actual_percent")).withColumn(
            "objective", F.lit(name))

    parts = [
        objective(samples.where((F.col("metric") == "up") & (F.col("job") == "online")), "availability",
                  F.col("value")),
        objective(facts.where(F.col("endpoint") == "/predict"), "prediction_latency",
                  F.col("duration_s") <= PREDICT_LATENCY_SLO_S),
        objective(facts, "server_errors", ~_server_error(F.col("status"))),
        objective(samples.where(F.col("metric") == FRESHNESS_METRIC), "freshness",
                  (F.unix_micros("ts") / 1e6 - F.col("value")) <= FRESHNESS_SLO_S),
    ]
    both = parts[0]
    for p in parts[1:]:
        both = both.unionByName(p)
    tmap = F.create_map(*[x for k, v in targets.items() for x in (F.lit(k), F.lit(float(v)))])
    target = F.element_at(tmap, F.col("objective"))
    return both.select("month", "objective", "actual_percent", target.alias("target_percent"),
                       (F.col("actual_percent") >= target).alias("attained"),
                       (100.0 * (F.col("actual_percent") - target) / (100.0 - target)).alias("budget_left_percent"))


def judge_prediction_bodies(rows: DataFrame) -> DataFrame:
    """Add accepted, reason and the parsed request fields to rows with a JSON ``body``.

    Reason, first that applies: bad_json, missing_field (any of Date, Hr_End,
    Dry_Bulb, Dew_Point absent or null), bad_hour (not an integer in 1..24),
    bad_date (not a real year-month-day date with '-'; one- or two-digit
    month and day allowed). Parsed fields are null when absent or unreadable.
    """
    body = F.col("body")
    field = {k: F.get_json_object(body, f"$.{k}") for k in ["Date", "Hr_End", "Dry_Bulb", "Dew_Point"]}
    is_object = F.coalesce(F.json_object_keys(body).isNotNull(), F.lit(False))
    hour_text = field["Hr_End"]
    hour = F.when(hour_text.rlike(r"^-?\d+$"), hour_text.try_cast("int"))
    date_text = field["Date"]
    date = F.when(date_text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(date_text, "yyyy-M-d"))
    missing = F.lit(False)
    for c in field.values():
        missing = missing | c.isNull()
    reason = (F.when(~is_object, F.lit("bad_json"))
              .when(missing, F.lit("missing_field"))
              .when(hour.isNull() | ~hour.between(1, 24), F.lit("bad_hour"))
              .when(date.isNull(), F.lit("bad_date")))
    return rows.select(
        "*", reason.isNull().alias("accepted"), reason.alias("reason"),
        F.when(is_object, date).alias("Date"), F.when(is_object, hour).alias("Hr_End"),
        F.when(is_object, field["Dry_Bulb"].try_cast("double")).alias("Dry_Bulb"),
        F.when(is_object, field["Dew_Point"].try_cast("double")).alias("Dew_Point"))


def validate_prediction_requests(log: DataFrame) -> DataFrame:
    """Validate prediction request bodies (one per distinct event_id); first failing reason, parsed fields."""
    rows = log.where(F.col("body").isNotNull()).dropDuplicates(["event_id"]).select("event_id", "body")
    return judge_prediction_bodies(rows).select("event_id", "accepted", "reason", "Date", "Hr_End", "Dry_Bulb",
                                                "Dew_Point")
