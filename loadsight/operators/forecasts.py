"""Stored day-ahead forecasts: batch checks, per-forecast analytics, ramps, report rows, exports.

A forecast is small (about 24 hourly rows), so per-forecast aggregates and
the ramp window are keyed by forecast_id and never gather more than one
forecast; across forecasts everything runs in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsight.functions.hours import iso_instant_text

# Metadata that must be single-valued inside one forecast.
SINGLE_VALUED = ["origin_date", "target_date", "weather_source", "model_version", "model_run_id",
                 "model_alias", "generated_at", "area_id"]
HOURLY_COLUMNS = ["forecast_id", "area_id", "Date", "Hr_End", "Predicted_Load_MW", "Dry_Bulb", "Dew_Point",
                  "origin_date", "target_date", "weather_source", "model_version", "model_run_id",
                  "model_alias", "generated_at"]
HOURS_PER_DAY = 24


def not_finite(x: Column) -> Column:
    """True for NaN and for positive or negative infinity."""
    return F.isnan(x) | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))


def forecast_checks(hourly: DataFrame) -> DataFrame:
    """Per forecast_id: hours, bad_prediction, multi_valued, duplicate_hour, missing_hour, valid."""
    p = F.col("Predicted_Load_MW")
    distinct_counts = [F.size(F.collect_set(c)).alias(f"_d_{c}") for c in SINGLE_VALUED]
    agg = hourly.groupBy("forecast_id").agg(
        F.count(F.lit(1)).alias("hours"),
        F.max(not_finite(p) | (p < 0)).alias("bad_prediction"),
        F.count("Hr_End").alias("_hour_rows"),
        F.size(F.collect_set("Hr_End")).alias("_distinct_hours"),
        *distinct_counts)
    multi = F.greatest(*[F.col(f"_d_{c}") for c in SINGLE_VALUED]) > 1
    return agg.select(
        "forecast_id", "hours", F.coalesce("bad_prediction", F.lit(False)).alias("bad_prediction"),
        multi.alias("multi_valued"),
        (F.col("_hour_rows") > F.col("_distinct_hours")).alias("duplicate_hour"),
        (F.col("_distinct_hours") < HOURS_PER_DAY).alias("missing_hour"),
    ).withColumn("valid", ~F.col("bad_prediction") & ~F.col("multi_valued"))


def single_valued_violations(hourly: DataFrame) -> DataFrame:
    """(forecast_id, column_name, distinct_values) where a metadata column has not exactly one value."""
    agg = hourly.groupBy("forecast_id").agg(*[F.size(F.collect_set(c)).alias(c) for c in SINGLE_VALUED])
    long = agg.select("forecast_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("distinct_values"))
        for c in SINGLE_VALUED])).alias("v"))
    return long.select("forecast_id", "v.column_name", "v.distinct_values").where(F.col("distinct_values") != 1)


def with_ramps(hourly: DataFrame) -> DataFrame:
    """Each hourly row with prev_hr_end and ramp_mw = load minus the previous row's (by Hr_End)."""
    w = Window.partitionBy("forecast_id").orderBy("Hr_End", "Predicted_Load_MW")
    return (hourly.withColumn("prev_hr_end", F.lag("Hr_End").over(w))
            .withColumn("ramp_mw", F.col("Predicted_Load_MW") - F.lag("Predicted_Load_MW").over(w)))


def forecast_analytics(hourly: DataFrame) -> DataFrame:
    """Per forecast: hours, peak/minimum with their hours, average, energy, load factor, largest ramps."""
    p, h = F.col("Predicted_Load_MW"), F.col("Hr_End")
    ramps = with_ramps(hourly)
    has_ramp = F.col("ramp_mw").isNotNull()
    agg = ramps.groupBy("forecast_id").agg(
        F.count(F.lit(1)).alias("total_hours"),
        F.max_by(F.struct(p.alias("v"), h.alias("h")), F.struct(p, -h)).alias("_peak"),
        F.min_by(F.struct(p.alias("v"), h.alias("h")), F.struct(p, h)).alias("_min"),
        F.avg(p).alias("average_load_mw"),
        F.sum(p).alias("daily_energy_mwh"),
        # Orderings are null on a forecast's first row, and max_by/min_by skip null orderings.
        F.max_by(F.when(has_ramp, F.struct("ramp_mw", "prev_hr_end", "Hr_End")),
                 F.when(has_ramp, F.struct(F.col("ramp_mw"), -h))).alias("_up"),
        F.min_by(F.when(has_ramp, F.struct("ramp_mw", "prev_hr_end", "Hr_End")),
                 F.when(has_ramp, F.struct(F.col("ramp_mw"), h))).alias("_down"))
    peak = F.col("_peak.v")
    return agg.select(
        "forecast_id", "total_hours",
        peak.alias("peak_load_mw"), F.col("_peak.h").alias("peak_hour"),
        F.col("_min.v").alias("minimum_load_mw"), F.col("_min.h").alias("minimum_hour"),
        "average_load_mw", "daily_energy_mwh",
        F.when(peak > 0, F.col("average_load_mw") / peak).alias("load_factor"),
        F.col("_up.ramp_mw").alias("max_ramp_up_mw"), F.col("_up.prev_hr_end").alias("max_ramp_up_from_hour"),
        F.col("_up.Hr_End").alias("max_ramp_up_to_hour"),
        F.col("_down.ramp_mw").alias("max_ramp_down_mw"),
        F.col("_down.prev_hr_end").alias("max_ramp_down_from_hour"),
        F.col("_down.Hr_End").alias("max_ramp_down_to_hour"))


SUMMARY_METADATA = ["forecast_id", "area_id", "origin_date", "target_date", "generated_at", "model_version",
                    "model_alias"]


def valid_forecast_ids(runs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Forecast ids with a run record, hourly rows and passing batch checks."""
    checks = forecast_checks(hourly).where(F.col("valid")).select("forecast_id")
    return runs.select("forecast_id").join(checks, "forecast_id", "left_semi")


def run_summary(runs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Stored run summary: run metadata plus the per-forecast analytics, valid forecasts only."""
    valid = forecast_checks(hourly).where(F.col("valid")).select("forecast_id")
    analytics = forecast_analytics(hourly.join(valid, "forecast_id", "left_semi"))
    return (runs.select(*SUMMARY_METADATA).join(analytics, "forecast_id")
            .select(*SUMMARY_METADATA, *[c for c in analytics.columns if c != "forecast_id"]))


def rejected_forecasts(hourly: DataFrame) -> DataFrame:
    """Forecasts failing the batch checks, with their reasons as an array."""
    checks = forecast_checks(hourly)
    reasons = F.array_compact(F.array(
        F.when(F.col("bad_prediction"), F.lit("bad_prediction")),
        F.when(F.col("multi_valued"), F.lit("multi_valued"))))
    return checks.where(~F.col("valid")).select("forecast_id", "hours", reasons.alias("reasons"))


def ramps_of(summary_ids: DataFrame, hourly: DataFrame) -> DataFrame:
    """Hour-to-hour ramps of the given forecasts."""
    rows = hourly.join(summary_ids.select("forecast_id"), "forecast_id", "left_semi")
    return with_ramps(rows).select("forecast_id", "Hr_End", "Predicted_Load_MW", "prev_hr_end", "ramp_mw")


def report_rows(summary: DataFrame, hourly: DataFrame) -> DataFrame:
    """Report table per forecast hour: intensity against peak, spread and load-factor percent."""
    s = summary.select("forecast_id", "peak_load_mw", "minimum_load_mw", "load_factor")
    joined = hourly.join(s, "forecast_id")
    peak = F.col("peak_load_mw")
    return joined.select(
        "forecast_id", "Hr_End", "Predicted_Load_MW", "Dry_Bulb", "Dew_Point",
        F.when(peak > 0, 100.0 * F.col("Predicted_Load_MW") / peak).otherwise(F.lit(0.0))
        .alias("load_intensity_pct"),
        (peak - F.col("minimum_load_mw")).alias("spread_mw"),
        (100.0 * F.col("load_factor")).alias("load_factor_pct"))


def _json_number(x: Column) -> Column:
    return F.when(not_finite(x), F.lit(None).cast("double")).otherwise(x)


def export_hourly_json(runs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per stored forecast: its hourly rows as one JSON array of records, ordered by Hr_End.

    Dates are YYYY-MM-DD, generated_at an ISO instant, NaN and infinity null.
    """
    rows = hourly.join(runs.select("forecast_id"), "forecast_id", "left_semi")
    record = F.struct(
        F.col("forecast_id"), F.date_format("Date", "yyyy-MM-dd").alias("Date"), F.col("Hr_End"),
        _json_number(F.col("Predicted_Load_MW")).alias("Predicted_Load_MW"),
        _json_number(F.col("Dry_Bulb")).alias("Dry_Bulb"), _json_number(F.col("Dew_Point")).alias("Dew_Point"),
        F.date_format("origin_date", "yyyy-MM-dd").alias("origin_date"),
        F.date_format("target_date", "yyyy-MM-dd").alias("target_date"),
        "weather_source", "model_version", "model_run_id", "model_alias",
        iso_instant_text(F.col("generated_at")).alias("generated_at"))
    grouped = rows.groupBy("forecast_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("Hr_End").alias("_h"), record.alias("r")))).alias("_rows"))
    return grouped.select(
        "forecast_id", F.size("_rows").cast("long").alias("hours"),
        F.to_json(F.transform("_rows", lambda x: x["r"]), {"ignoreNullFields": "false"}).alias("records"))


def artifact_check(runs: DataFrame, hourly: DataFrame) -> DataFrame:
    """Per forecast id in either table: has_run, hourly_rows and state ok / missing_artifact / orphan_hourly."""
    counts = hourly.groupBy("forecast_id").agg(F.count(F.lit(1)).alias("hourly_rows"))
    ids = runs.select("forecast_id", F.lit(True).alias("has_run"))
    joined = ids.join(counts, "forecast_id", "full")
    has_run = F.coalesce(F.col("has_run"), F.lit(False))
    rows = F.coalesce(F.col("hourly_rows"), F.lit(0)).cast("long")
    return joined.select(
        "forecast_id", has_run.alias("has_run"), rows.alias("hourly_rows"),
        F.when(has_run & (rows > 0), F.lit("ok")).when(has_run, F.lit("missing_artifact"))
        .otherwise(F.lit("orphan_hourly")).alias("state"))


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Per forecast hour: load and weather, ordered by forecast and hour ending (the forecast page table)."""
    return hourly.select("forecast_id", "Hr_End", "Predicted_Load_MW", "Dry_Bulb", "Dew_Point").orderBy(
        "forecast_id", "Hr_End")


# Columns shown for a stored run, with their display names.
RUN_DISPLAY = {"forecast_id": "Forecast", "area_id": "Area", "origin_date": "Origin", "target_date": "Target",
               "generated_at": "Generated", "model_version": "Model version", "model_alias": "Alias",
               "peak_load_mw": "Peak MW", "peak_hour": "Peak hour", "minimum_load_mw": "Minimum MW",
               "average_load_mw": "Average MW", "daily_energy_mwh": "Energy MWh", "load_factor": "Load factor",
               "tracking_run_id": "Tracking run"}


def run_projection(summary: DataFrame) -> DataFrame:
    """The display columns of stored runs, absent ones as nulls, renamed for display."""
    cols = [F.col(c) if c in summary.columns else F.lit(None).cast("string") for c in RUN_DISPLAY]
    return summary.select(*[c.alias(name) for c, name in zip(cols, RUN_DISPLAY.values())])
