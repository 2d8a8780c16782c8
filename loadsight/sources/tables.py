"""Declared schemas of the stored tables and a reader that applies them.

Reading with a declared schema (instead of inferring it) keeps every job's
types fixed and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, DT, TS, B = (T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(),
                         T.DateType(), T.TimestampType(), T.BooleanType())


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


AREAS = _schema(("area_id", L), ("area_code", S), ("display_name", S), ("region", S),
                ("location_name", S), ("timezone", S), ("latitude", D), ("longitude", D),
                ("commissioned_on", DT), ("retired_on", DT))

# Raw hourly readings as landed from yearly files; Hr_End is text on purpose.
LOAD_READINGS = _schema(("area_id", L), ("region", S), ("Date", DT), ("Hr_End", S),
                        ("Dry_Bulb", D), ("Dew_Point", D), ("System_Load", D),
                        ("source_file", S), ("loaded_at", TS))

WEATHER_PAYLOADS = _schema(("payload_id", L), ("area_id", L), ("origin_date", DT),
                           ("target_date", DT), ("requested_at", TS), ("weather_source", S),
                           ("body", S))

ACTUAL_PAYLOADS = _schema(("payload_id", L), ("area_id", L), ("load_date", DT),
                          ("fetched_at", TS), ("body", S))

FORECAST_RUNS = _schema(("forecast_id", S), ("area_id", L), ("origin_date", DT),
                        ("target_date", DT), ("generated_at", S), ("model_version", S),
                        ("model_run_id", S), ("model_alias", S), ("weather_source", S),
                        ("forecast_path", S), ("report_path", S), ("tracking_run_id", S))

FORECAST_HOURLY = _schema(("forecast_id", S), ("area_id", L), ("Date", DT), ("Hr_End", I),
                          ("Predicted_Load_MW", D), ("Dry_Bulb", D), ("Dew_Point", D),
                          ("origin_date", DT), ("target_date", DT), ("weather_source", S),
                          ("model_version", S), ("model_run_id", S), ("model_alias", S),
                          ("generated_at", TS))

JOB_EVENTS = _schema(("event_id", L), ("area_id", L), ("origin_date", DT), ("status", S),
                     ("error", S), ("ts", TS))

RUN_METRICS = _schema(("run_id", S), ("area_id", L), ("session_id", S), ("model_name", S),
                      ("tuned", B), ("metric", S), ("value", D), ("logged_at", TS))

REGISTRY_EVENTS = _schema(("event_id", L), ("ts", TS), ("model_name", S), ("action", S),
                          ("version", I), ("run_id", S), ("alias", S))

# Saved models: scaler, intercept, weighted terms and trees with two conditions.
MODEL_ARTIFACTS = T.StructType([
    T.StructField("run_id", S), T.StructField("area_id", L), T.StructField("family", S), T.StructField("intercept", D),
    T.StructField("center", T.ArrayType(D)), T.StructField("scale", T.ArrayType(D)),
    T.StructField("terms", T.ArrayType(_schema(("i", I), ("j", I), ("weight", D)))),
    T.StructField("trees", T.ArrayType(_schema(("a", I), ("at_a", D), ("b", I), ("at_b", D), ("v_ll", D), ("v_lh", D),
                                               ("v_hl", D), ("v_hh", D))))])

REQUEST_LOG = _schema(("event_id", L), ("ts", TS), ("received_at", TS), ("service", S),
                      ("method", S), ("path", S), ("status", I), ("duration_s", D), ("body", S))

METRIC_SAMPLES = _schema(("metric", S), ("job", S), ("instance", S), ("endpoint", S),
                         ("status", S), ("ts", TS), ("value", D))

SCHEMAS: dict[str, T.StructType] = {
    "areas": AREAS,
    "load_readings": LOAD_READINGS,
    "weather_payloads": WEATHER_PAYLOADS,
    "actual_payloads": ACTUAL_PAYLOADS,
    "forecast_runs": FORECAST_RUNS,
    "forecast_hourly": FORECAST_HOURLY,
    "job_events": JOB_EVENTS,
    "run_metrics": RUN_METRICS,
    "registry_events": REGISTRY_EVENTS,
    "model_artifacts": MODEL_ARTIFACTS,
    "request_log": REQUEST_LOG,
    "metric_samples": METRIC_SAMPLES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of one stored table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A table that jobs add to, None before its first write was completed; any other fault is raised."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as fault:
        # A first write that was stopped leaves a folder without data files.
        if fault.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Such a table with a declared schema, empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Tables:
    """Lazy accessor for the stored tables of one folder: ``Tables(spark, d).forecast_runs``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
