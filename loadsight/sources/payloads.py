"""Raw API payloads stored as JSON text: actual load per area-day and day-ahead weather.

Bodies are parsed with declared schemas (``from_json``), unnested with
``inline``/``arrays_zip`` and judged per payload with native expressions; no
row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTUAL_BODY = T.StructType([T.StructField("HourlySystemLoads", T.StructType([
    T.StructField("HourlySystemLoad", T.ArrayType(T.StructType([
        T.StructField("BeginDate", T.StringType()),
        T.StructField("Load", T.DoubleType()),
        T.StructField("Location", T.StructType([T.StructField("$", T.StringType())])),
    ]))),
]))])

WEATHER_BODY = T.StructType([
    T.StructField("error", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
        T.StructField("dew_point_2m", T.ArrayType(T.DoubleType())),
    ])),
])

# Local wall-clock hour stamps in weather payloads, e.g. 2024-12-07T13:00.
WEATHER_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm"


def _actual_entries(payloads: DataFrame) -> DataFrame:
    parsed = payloads.select("payload_id", "area_id", "load_date", "fetched_at",
                             F.from_json("body", ACTUAL_BODY).alias("_b"))
    return parsed.select("payload_id", "area_id", "load_date", "fetched_at",
                         F.col("_b.HourlySystemLoads.HourlySystemLoad").alias("_entries"))


def actual_load_rejects(payloads: DataFrame) -> DataFrame:
    """Payloads whose body does not have the expected structure (not JSON, no entry list)."""
    return (_actual_entries(payloads).where(F.col("_entries").isNull())
            .select("payload_id", "area_id", "load_date", F.lit("broken_structure").alias("reason")))


def actual_entries(payloads: DataFrame, areas: DataFrame) -> DataFrame:
    """Every kept actual-load entry with its position: the area's own location, non-null load.

    Date and Hr_End come from the wall clock as written in BeginDate (never
    converted by the offset). Carries fetched_at, payload_id and pos for the
    last-wins rule. Empty lists give no rows.
    """
    entries = _actual_entries(payloads).where(F.col("_entries").isNotNull())
    located = entries.join(areas.select("area_id", "location_name"), "area_id")
    flat = located.select("payload_id", "area_id", "fetched_at", "location_name",
                          F.posexplode("_entries").alias("pos", "e"))
    kept = flat.where((F.col("e.Location.`$`") == F.col("location_name")) & F.col("e.Load").isNotNull())
    return kept.select(
        "area_id",
        F.to_date(F.substring("e.BeginDate", 1, 10)).alias("Date"),
        (F.substring("e.BeginDate", 12, 2).try_cast("int") + 1).alias("Hr_End"),
        F.col("e.Load").alias("Actual_Load_MW"), F.col("e.BeginDate").alias("BeginDate"),
        "fetched_at", "payload_id", F.col("pos").cast("int").alias("pos"))


def last_entry_wins(entries: DataFrame) -> DataFrame:
    """One actual per (area_id, Date, Hr_End): latest fetched_at, then later payload, then later entry."""
    latest = entries.groupBy("area_id", "Date", "Hr_End").agg(
        F.max_by(F.struct("Actual_Load_MW", "BeginDate"), F.struct("fetched_at", "payload_id", "pos")).alias("_v"))
    return latest.select("area_id", "Date", "Hr_End", F.col("_v.Actual_Load_MW").alias("Actual_Load_MW"),
                         F.col("_v.BeginDate").alias("BeginDate"))


def parse_actual_load(payloads: DataFrame, areas: DataFrame) -> DataFrame:
    """Hourly actual load per (area_id, Date, Hr_End) from actual-load payloads.

    Keeps entries of the area's own location with a load; when several share
    a key the last one wins (latest fetch; the fall-back hour 01 keeps its
    second entry). See ``actual_entries`` and ``last_entry_wins``.
    """
    return last_entry_wins(actual_entries(payloads, areas))


def _weather_parsed(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("_b", F.from_json("body", WEATHER_BODY))


def _weather_fault() -> Column:
    """The first check that a parsed weather payload fails, null if it passes all."""
    b = F.col("_b")
    time, temp, dew = b["hourly"]["time"], b["hourly"]["temperature_2m"], b["hourly"]["dew_point_2m"]
    has_null = (F.exists(time, lambda t: t.isNull() | F.try_to_timestamp(t, F.lit(WEATHER_TIME_FORMAT)).isNull())
                | F.exists(temp, lambda x: x.isNull()) | F.exists(dew, lambda x: x.isNull()))
    return (F.when(F.coalesce(b["error"], F.lit(False)), F.lit("api_error"))
            .when(b["hourly"].isNull() | time.isNull() | temp.isNull() | dew.isNull(), F.lit("missing_field"))
            .when((F.size(time) != F.size(temp)) | (F.size(time) != F.size(dew)), F.lit("length_mismatch"))
            .when(F.size(time) == 0, F.lit("empty"))
            .when(has_null, F.lit("null_value"))
            .when(F.size(F.array_distinct(time)) < F.size(time), F.lit("duplicate_timestamp")))


def weather_batch_verdicts(payloads: DataFrame) -> DataFrame:
    """One verdict per weather payload: 'ok', or 'rejected' with the first failing check.

    Checks in order: api_error, missing_field, length_mismatch, empty,
    null_value (null element or unparseable time), duplicate_timestamp.
    """
    time, reason = F.col("_b.hourly.time"), _weather_fault()
    return _weather_parsed(payloads).select(
        "payload_id", "area_id", "target_date",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("verdict"),
        reason.alias("reason"),
        F.when(time.isNotNull(), F.size(time)).cast("int").alias("hours"))


def parse_weather_hours(payloads: DataFrame) -> DataFrame:
    """Hourly weather rows of every payload judged 'ok': one row per array position."""
    hours = F.arrays_zip(F.col("_b.hourly.time").alias("t"), F.col("_b.hourly.temperature_2m").alias("temp"),
                         F.col("_b.hourly.dew_point_2m").alias("dew"))
    # A rejected payload has no hours; deciding that beside the parsed body reads each body once.
    kept = _weather_parsed(payloads).withColumn("_hours", F.when(_weather_fault().isNull(), hours))
    return kept.select("payload_id", "area_id", "origin_date", "target_date", "weather_source", F.inline("_hours")).select(
        "payload_id", "area_id", "origin_date", "target_date", "weather_source",
        F.to_timestamp_ntz(F.col("t"), F.lit(WEATHER_TIME_FORMAT)).alias("timestamp"),
        F.col("temp").alias("Dry_Bulb"), F.col("dew").alias("Dew_Point"))


INFERENCE_COLUMNS = ["Date", "Hr_End", "Dry_Bulb", "Dew_Point"]


def _inference_rows(hours: DataFrame) -> DataFrame:
    return hours.select("payload_id", "area_id", "target_date",
                        F.to_date("timestamp").alias("Date"),
                        (F.hour("timestamp") + 1).alias("Hr_End"), "Dry_Bulb", "Dew_Point")


def _batch_bad_columns(rows: DataFrame) -> DataFrame:
    bad = rows.groupBy("payload_id").agg(*[
        F.max(F.col(c).isNull().cast("int")).alias(c) for c in INFERENCE_COLUMNS])
    names = F.array_compact(F.array(*[F.when(F.col(c) == 1, F.lit(c)) for c in INFERENCE_COLUMNS]))
    return bad.select("payload_id", F.array_sort(names).alias("bad_columns"))


def weather_to_inference(hours: DataFrame) -> DataFrame:
    """Inference rows (Date, Hr_End, temperatures) of payloads with no null anywhere.

    A payload with any null Date, Hr_End, Dry_Bulb or Dew_Point is rejected
    whole (see ``weather_inference_rejects``).
    """
    rows = _inference_rows(hours)
    good = _batch_bad_columns(rows).where(F.size("bad_columns") == 0).select("payload_id")
    return rows.join(good, "payload_id", "left_semi").select(
        "payload_id", "area_id", "target_date", *INFERENCE_COLUMNS)


def weather_inference_rejects(hours: DataFrame) -> DataFrame:
    """Rejected inference batches with the sorted names of their columns holding nulls."""
    rows = _inference_rows(hours)
    return _batch_bad_columns(rows).where(F.size("bad_columns") > 0)
