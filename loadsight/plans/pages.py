"""Tables behind the forecast pages: all stored runs with their analytics, and the hours of each forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.operators import forecasts
from loadsight.session import use_utc
from loadsight.sources.tables import Tables

OVERVIEW_ANALYTICS = ["peak_load_mw", "peak_hour", "minimum_load_mw", "minimum_hour", "average_load_mw", "daily_energy_mwh",
                      "load_factor", "max_ramp_up_mw", "max_ramp_down_mw"]

HOURLY_PROFILE_SQL = """
SELECT forecast_id, Hr_End, Predicted_Load_MW, Dry_Bulb, Dew_Point
FROM forecast_hourly WHERE forecast_id IN (SELECT forecast_id FROM forecast_runs)
"""


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of every stored forecast with load and weather as stored, by forecast and hour ending."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    return forecasts.hourly_profile(t.forecast_hourly.join(t.forecast_runs.select("forecast_id"), "forecast_id", "left_semi"))


def forecast_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored run, newest first, with its analytics; these are null for a run without a valid forecast."""
    use_utc(spark)
    t = Tables(spark, tables_dir)
    summary = forecasts.run_summary(t.forecast_runs, t.forecast_hourly).select("forecast_id", *OVERVIEW_ANALYTICS)
    return (t.forecast_runs.select("forecast_id", "origin_date", "target_date", "generated_at", "weather_source")
            .join(summary, "forecast_id", "left")
            .select("forecast_id", "origin_date", "target_date", "generated_at", *OVERVIEW_ANALYTICS, "weather_source")
            .orderBy(F.desc("generated_at"), F.desc("forecast_id")))
