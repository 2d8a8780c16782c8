"""Structured Streaming jobs: request dedup, per-minute telemetry, latest run per target,
evaluation on arriving actuals, and request scoring.

Every job reads its table as a file stream with the declared schema and keeps
its progress in a checkpoint under the shared work folder. Each micro-batch
writes its share of the result into a partition of its own, so a batch that
runs again replaces its own output, and readers combine the shares. Nothing
depends on how the files fall into batches, and no row is dropped for its age.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadsight.functions.hours import parse_time_text
from loadsight.operators import evaluation, telemetry
from loadsight.plans import deployed
from loadsight.session import use_utc, work_root, written_once
from loadsight.sources import payloads
from loadsight.sources.tables import SCHEMAS, Tables, read_or_empty, table_path

# How late a request may arrive in the log and still be counted (minutes).
TELEMETRY_LATENESS_MIN = 10


def stream_table(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A stored table, one file or a folder of files, read as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Spark streams a plain path only if it is a folder; a pattern that matches just this path may also be one file.
    folder, _, last = table_path(tables_dir, name).rpartition("/")
    return reader.parquet(f"{folder}/[{last[0]}]{last[1:]}")


def job_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """Stable folder for one job over one table folder: checkpoint and output live here."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/streams/{job}/{key}"


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _write_share(rows: DataFrame, batch_id: int, path: str, *partitions: str) -> None:
    """Write a micro-batch's rows into its own batch_id partition, replacing an earlier attempt."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *partitions).parquet(path))


_EVENTS = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in SCHEMAS["request_log"])


def _store_new_events(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """Store the request events that no earlier batch had, and return them.

    A replay has the arrival time of its original, so only the stored events of
    the batch's own arrival dates are read; their number is bounded by the calendar.
    """
    spark = batch.sparkSession
    schema = f"{_EVENTS}, batch_id int, arrived date"
    fresh = batch.dropDuplicates(["event_id"]).withColumn("arrived", F.to_date("received_at"))
    dates = [row.arrived for row in fresh.select("arrived").distinct().collect()]
    earlier = stored_events(spark, path, dates).where(F.col("batch_id") < batch_id).select("arrived", "event_id")
    _write_share(fresh.join(earlier, ["arrived", "event_id"], "left_anti"), batch_id, path, "arrived")
    return read_or_empty(spark, path, schema).where(F.col("batch_id") == batch_id)


def stored_events(spark: SparkSession, path: str, dates: list[dt.date]) -> DataFrame:
    """Stored request events that arrived on ``dates``; the folders of other dates are not read."""
    return read_or_empty(spark, path, f"{_EVENTS}, batch_id int, arrived date").where(F.col("arrived").isin(dates))


# ---------------------------------------------------------------- request dedup

REQUEST_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM request_log"


def request_dedup_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Distinct request events from the request log read as a stream: replays dropped, late rows kept."""
    use_utc(spark)
    base = job_dir(spark, "request_dedup", tables_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        _store_new_events(batch, batch_id, f"{base}/events")

    _run(stream_table(spark, tables_dir, "request_log", files_per_batch).writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    return read_or_empty(spark, f"{base}/events", f"{_EVENTS}, batch_id int").select(*SCHEMAS["request_log"].names)


# ---------------------------------------------------------------- telemetry

TELEMETRY_STREAM_SQL = """
SELECT date_trunc('minute', ts) AS window_start, service, count(*) AS requests,
  count(*) FILTER (WHERE coalesce(status, 500) BETWEEN 500 AND 599) AS errors_5xx,
  100.0 * count(*) FILTER (WHERE coalesce(status, 500) BETWEEN 500 AND 599) / count(*) AS error_rate_percent
FROM (SELECT DISTINCT ON (event_id) * FROM request_log)
WHERE NOT suffix(split_part(path, '?', 1), '/metrics') AND received_at <= ts + INTERVAL 10 MINUTE
GROUP BY ALL
"""


def telemetry_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Requests, 5xx and error rate per service and one-minute window, from the log read as a stream.

    Each batch counts the events that are new in it; the counts of all batches
    are added up when the result is read.
    """
    use_utc(spark)
    base = job_dir(spark, "telemetry", tables_dir)
    route = F.split(F.col("path"), r"\?", 2).getItem(0)
    on_time = F.col("received_at") <= F.col("ts") + F.make_dt_interval(mins=F.lit(TELEMETRY_LATENESS_MIN))

    def process(batch: DataFrame, batch_id: int) -> None:
        new = _store_new_events(batch, batch_id, f"{base}/events").where(~route.endswith("/metrics") & on_time)
        counts = new.groupBy(F.date_trunc("minute", "ts").alias("window_start"), "service").agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.coalesce("status", F.lit(500)).between(500, 599)).alias("errors_5xx"))
        _write_share(counts, batch_id, f"{base}/counts")

    _run(stream_table(spark, tables_dir, "request_log", files_per_batch).writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    shares = read_or_empty(spark, f"{base}/counts", "window_start timestamp, service string, requests long, errors_5xx long, "
                                                   "batch_id int")
    total = shares.groupBy("window_start", "service").agg(F.sum("requests").alias("requests"), F.sum("errors_5xx").alias("errors_5xx"))
    return total.withColumn("error_rate_percent", 100.0 * F.col("errors_5xx") / F.col("requests"))


# ---------------------------------------------------------------- service health

_HEALTH = "window_start timestamp, service string, requests long, errors long"
_MINUTES = "minute timestamp, service string, event_id long, error boolean, received_at timestamp"

SERVICE_HEALTH_STREAM_SQL = """
WITH r AS (SELECT service, ts, coalesce(status, 500) BETWEEN 500 AND 599 AS err FROM (SELECT DISTINCT ON (event_id) * FROM request_log)
           WHERE NOT suffix(split_part(path, '?', 1), '/metrics') AND received_at <= ts + INTERVAL 10 MINUTE),
w AS (SELECT date_trunc('minute', ts) - k * INTERVAL 1 MINUTE AS window_start, service, count(*) AS requests,
        count(*) FILTER (WHERE err) AS errors FROM r, range(0, 5) t(k) GROUP BY ALL)
SELECT *, 100.0 * errors / requests AS error_rate_percent, 100 - 100.0 * errors / requests AS health,
  CASE WHEN 10 * errors > requests THEN 'red' WHEN 20 * errors > requests THEN 'yellow' ELSE 'green' END AS band
FROM w
"""


def service_health_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Error rate and health of each service over five-minute windows that start at every minute.

    A window is final once requests have arrived that were received ten minutes
    after its end: nothing that counts can still be missing. Final windows are
    stored once, when a run of the job has read what is there, and never change;
    later requests for them are left out. The windows after them are computed
    from the requests at hand. Only requests since the first open window are read.
    """
    use_utc(spark)
    base = job_dir(spark, "service_health", tables_dir)
    on_time = F.col("received_at") <= F.col("ts") + F.make_dt_interval(mins=F.lit(TELEMETRY_LATENESS_MIN))

    def process(batch: DataFrame, batch_id: int) -> None:
        counted = batch.where(~F.split("path", r"\?", 2).getItem(0).endswith("/metrics") & on_time)
        minute = F.date_trunc("minute", "ts")
        _write_share(counted.select(minute.alias("minute"), "service", "event_id", F.coalesce("status", F.lit(500)).between(500, 599)
                                    .alias("error"), "received_at", F.to_date(minute).alias("day")).dropDuplicates(["event_id"]),
                     batch_id, f"{base}/requests", "day")

    _run(stream_table(spark, tables_dir, "request_log", files_per_batch).writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    final = read_or_empty(spark, f"{base}/windows", f"{_HEALTH}, open_from timestamp")
    opened = final.agg(F.max("open_from")).first()[0] or dt.datetime(1970, 1, 1)
    requests = read_or_empty(spark, f"{base}/requests", f"{_MINUTES}, batch_id int, day date").where(
        (F.col("day") >= F.lit(opened).cast("date")) & (F.col("minute") >= F.lit(opened)))
    windows = written_once(telemetry.sliding_counts(requests.dropDuplicates(["event_id"])).where(F.col("window_start") >= F.lit(opened)),
                           "open-windows")
    received = requests.agg(F.max("received_at")).first()[0]
    if received is not None:
        whole = received.replace(second=0, microsecond=0)
        until = max(opened, whole - dt.timedelta(minutes=telemetry.WINDOW_MINUTES + TELEMETRY_LATENESS_MIN))
        closed = windows.where(F.col("window_start") < F.lit(until)).withColumn("open_from", F.lit(until))
        closed.write.mode("append").parquet(f"{base}/windows")
        windows = windows.where(F.col("window_start") >= F.lit(until))
    return telemetry.health_bands(read_or_empty(spark, f"{base}/windows", _HEALTH).unionByName(windows))


# ---------------------------------------------------------------- latest run per target

def latest_run_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Newest stored run per (area, target date), kept up to date as runs arrive on a stream.

    Each batch writes its best run and its number of runs per key; the best of
    all batches and the sum are taken when the result is read.
    """
    use_utc(spark)
    base = job_dir(spark, "latest_run", tables_dir)
    keys = ["area_id", "target_date"]

    def best(rows: DataFrame, runs) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.min_by(F.struct("forecast_id", "generated_at"),
                     evaluation.newest_first(F.col("generated_at"), F.col("forecast_id"))).alias("b"), runs.alias("runs")
        ).select(*keys, "b.forecast_id", "b.generated_at", "runs")

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_share(best(batch, F.count(F.lit(1))), batch_id, f"{base}/runs")

    _run(stream_table(spark, tables_dir, "forecast_runs", files_per_batch).writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    shares = read_or_empty(spark, f"{base}/runs", "area_id long, target_date date, forecast_id string, generated_at string, "
                                                 "runs long, batch_id int")
    return best(shares, F.sum("runs")).select(
        *keys, "forecast_id", parse_time_text(F.col("generated_at")).alias("generated_at_ts"), "runs")


# ---------------------------------------------------------------- evaluation

_ENTRY_SCHEMA = ("area_id long, Date date, Hr_End int, Actual_Load_MW double, BeginDate string, "
                 "fetched_at timestamp, payload_id long, pos int")
_EVAL_SCHEMA = ("forecast_id string, area_id long, target_date date, status string, predictions long, "
                "matched_hours long, mae_mw double, rmse_mw double, mape_percent double, bias_mw double, batch_id int")


def evaluate_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Evaluate each stored forecast once, as soon as arriving actual-load payloads complete it.

    Each micro-batch reads the entries that the batch before it left, adds its
    own, evaluates the pending forecasts of these days (last fetch wins) and
    passes on only the entries of days with forecasts still pending. So the
    state holds what forecasts wait for, and not the history. Evaluated
    forecasts are never evaluated again; incomplete ones wait.
    """
    use_utc(spark)
    t = Tables(spark, tables_dir)
    base = job_dir(spark, "evaluate", tables_dir)
    runs, areas = t.forecast_runs, t.areas
    stored = t.forecast_hourly.join(runs.select("forecast_id"), "forecast_id", "left_semi")
    days = ["area_id", "Date"]

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = payloads.actual_entries(batch, areas)
        waiting = waiting_entries(session, tables_dir, batch_id - 1)
        entries = written_once(waiting.unionByName(new), "actual-entries")
        span = entries.agg(F.min("Date"), F.max("Date")).first()
        # Only forecasts for the days at hand can be completed; the range reaches the scan of the hourly rows.
        near = stored.where(F.col("Date").between(F.lit(span[0]), F.lit(span[1])))
        done = read_or_empty(session, f"{base}/evaluations", _EVAL_SCHEMA).where(F.col("batch_id") < batch_id).select("forecast_id")
        ids = near.select("forecast_id").distinct().join(done, "forecast_id", "left_anti")
        pending = written_once(stored.join(ids, "forecast_id", "left_semi"), "pending-forecasts")
        judged = written_once(evaluation.evaluate(runs.join(ids, "forecast_id", "left_semi"), pending,
                                                  payloads.last_entry_wins(entries)), "judged-forecasts")
        _write_share(judged.where(F.col("status") == "ready"), batch_id, f"{base}/evaluations")
        waits = judged.where(F.col("status").isin("incomplete", "no_actuals")).select("forecast_id")
        open_days = pending.join(waits, "forecast_id", "left_semi").select(*days).distinct()
        _write_share(entries.join(open_days, days, "left_semi"), batch_id, f"{base}/waiting")

    _run(stream_table(spark, tables_dir, "actual_payloads", files_per_batch).writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    return read_or_empty(spark, f"{base}/evaluations", _EVAL_SCHEMA).select(*evaluation.EVALUATION_COLUMNS)


def waiting_entries(spark: SparkSession, tables_dir: str, batch_id: int) -> DataFrame:
    """The actual-load entries that ``evaluate_stream`` kept after a batch for forecasts still incomplete."""
    path = f"{job_dir(spark, 'evaluate', tables_dir)}/waiting"
    return read_or_empty(spark, path, f"{_ENTRY_SCHEMA}, batch_id int").where(F.col("batch_id") == batch_id).drop("batch_id")


# ---------------------------------------------------------------- request scoring

_SCORED = ("event_id long, Date date, Hr_End int, Dry_Bulb double, Dew_Point double, predicted_mw double, "
           "model_version string, model_alias string")


def score_requests_stream(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Score prediction requests arriving in the request log with the saved champion model.

    Returns each scored request once, with the model's version and alias;
    rejected requests are written beside them with their reason.
    """
    use_utc(spark)
    base = job_dir(spark, "score_requests", tables_dir)
    model = deployed.service_model(Tables(spark, tables_dir))

    def process(batch: DataFrame, batch_id: int) -> None:
        new = _store_new_events(batch.where(F.col("body").isNotNull()), batch_id, f"{base}/events")
        judged = telemetry.judge_prediction_bodies(new)
        _write_share(deployed.answer_requests(judged, model), batch_id, f"{base}/scored")
        _write_share(judged.where("not accepted").select("event_id", "reason"), batch_id, f"{base}/rejected")

    _run(stream_table(spark, tables_dir, "request_log", files_per_batch).writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    return read_or_empty(spark, f"{base}/scored", f"{_SCORED}, batch_id int").drop("batch_id")


def score_requests_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side output of ``score_requests_stream``: rejected requests with their reason."""
    base = job_dir(spark, "score_requests", tables_dir)
    return read_or_empty(spark, f"{base}/rejected", "event_id long, reason string, batch_id int").drop("batch_id")
