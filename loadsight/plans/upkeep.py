"""Jobs that keep stored tables in order: extending the training history and compacting the forecast store.

Each public function takes (spark, tables_dir) and returns a DataFrame;
``*_SQL`` constants state the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.operators.readings import LOAD_MAX_MW, LOAD_MIN_MW
from loadsight.plans import evaluation, readings
from loadsight.session import use_utc, work_root
from loadsight.sources import forecast_segments
from loadsight.sources.tables import Tables, read_or_empty

HOUR = ["area_id", "Date", "Hr_End"]
FRESH_HOURS = ("area_id long, region string, Date date, Hr_End int, Dry_Bulb double, Dew_Point double, System_Load double")

EXTEND_LOAD_HISTORY_SQL = f"""
WITH h AS ({readings.CLEAN_LOAD_HISTORY_SQL}),
c AS (SELECT DISTINCT ON (m.area_id, m.Date, m.Hr_End) m.*, a.region FROM ({evaluation.MERGE_WEATHER_LOAD_SQL}) m
      JOIN (SELECT payload_id, requested_at FROM weather_payloads) w USING (payload_id) JOIN areas a USING (area_id)
      WHERE System_Load BETWEEN 5000 AND 35000
        AND NOT EXISTS (SELECT 1 FROM h WHERE h.area_id = m.area_id AND h.Date = m.Date AND h.Hr_End = m.Hr_End)
      ORDER BY m.area_id, m.Date, m.Hr_End, w.requested_at DESC, payload_id DESC)
SELECT area_id, region, Date, Hr_End, Dry_Bulb, Dew_Point, System_Load, 'history' AS origin FROM h
UNION ALL SELECT area_id, region, Date, Hr_End, Dry_Bulb, Dew_Point, System_Load, 'fresh' FROM c
"""


def extend_load_history(spark: SparkSession, tables_dir: str, fresh_dir: str | None = None) -> DataFrame:
    """The clean readings, and the freshly labelled hours that they lack.

    Hours are added to ``fresh_dir`` (default: a new folder), which is kept
    between runs; what the readings or an earlier run hold is never changed or
    added again. Of several candidates for an hour, the one from the latest
    weather request is taken.
    """
    use_utc(spark)
    t = Tables(spark, tables_dir)
    path = fresh_dir or f"{work_root(spark)}/fresh-hours-{uuid.uuid4().hex}"
    history = readings.clean_load_history(spark, tables_dir)
    known = history.select(*HOUR).union(read_or_empty(spark, path, FRESH_HOURS).select(*HOUR)).distinct()
    labelled = evaluation.merge_weather_load(spark, tables_dir).where(F.col("System_Load").between(LOAD_MIN_MW, LOAD_MAX_MW))
    values = F.struct("Dry_Bulb", "Dew_Point", "System_Load")
    latest = (labelled.join(t.weather_payloads.select("payload_id", "requested_at"), "payload_id").join(known, HOUR, "left_anti")
              .groupBy(*HOUR).agg(F.max_by(values, F.struct("requested_at", "payload_id")).alias("hour")))
    (latest.join(t.areas.select("area_id", "region"), "area_id").select("area_id", "region", "Date", "Hr_End", "hour.*")
     .write.mode("append").parquet(path))
    fresh = read_or_empty(spark, path, FRESH_HOURS)
    return history.withColumn("origin", F.lit("history")).unionByName(fresh.withColumn("origin", F.lit("fresh")))


COMPACT_FORECAST_STORE_SQL = """
SELECT target_date, count(*) AS rows_before, count(*) FILTER (WHERE r.forecast_id IS NULL) AS rows_removed,
  count(r.forecast_id) AS rows_after, count(DISTINCT r.forecast_id) AS forecasts_after
FROM forecast_hourly h LEFT JOIN (SELECT DISTINCT forecast_id FROM forecast_runs) r USING (forecast_id) GROUP BY target_date
"""


def compact_forecast_store(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring the stored forecasts into a compact store and report, per target date, the rows without a run that were left out.

    With the ``store_dir`` of an earlier run, forecasts that it holds are not
    stored twice, and its segments are merged again.
    """
    use_utc(spark)
    t = Tables(spark, tables_dir)
    store = forecast_segments.ForecastSegments(spark, store_dir or f"{work_root(spark)}/forecast-segments-{uuid.uuid4().hex}")
    store.add(t.forecast_runs, t.forecast_hourly)
    return store.compact()
