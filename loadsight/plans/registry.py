"""Jobs over the training run log and the model registry event log.

Each public function takes (spark, tables_dir) and returns a lazy DataFrame;
``*_SQL`` constants state the same result in DuckDB SQL for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.functions.hours import parse_time_text
from loadsight.operators import registry
from loadsight.session import use_utc
from loadsight.sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    use_utc(spark)
    return Tables(spark, tables_dir)


RUNS_SQL = """
WITH l AS (SELECT run_id, metric, arg_max([value], logged_at)[1] AS value, min(session_id) AS session_id,
             min(area_id) AS area_id, min(model_name) AS model_name, bool_and(tuned) AS tuned
           FROM run_metrics GROUP BY run_id, metric)
SELECT run_id, min(session_id) AS session_id, min(area_id) AS area_id,
  min(model_name) AS model_name, bool_and(tuned) AS tuned,
  max(value) FILTER (WHERE metric = 'train_r2') AS train_r2, max(value) FILTER (WHERE metric = 'val_r2') AS val_r2,
  max(value) FILTER (WHERE metric = 'val_mape') AS val_mape, max(value) FILTER (WHERE metric = 'val_rmse') AS val_rmse,
  max(value) FILTER (WHERE metric = 'val_mae') AS val_mae, max(value) FILTER (WHERE metric = 'cv_mape') AS cv_mape
FROM l GROUP BY run_id
"""

PORTFOLIO_SQL = ("list_position(['Ridge Regression', 'ElasticNet', 'Polynomial Regression', 'Random Forest', "
                 "'Gradient Boosting', 'XGBoost', 'CatBoost'], model_name)")

TRAINING_LEADERBOARD_SQL = f"""
SELECT run_id, session_id, area_id, model_name, tuned, train_r2, val_r2, val_mape, val_rmse, val_mae,
  train_r2 - val_r2 AS overfitting_gap, coalesce(train_r2 - val_r2 > 0.10, false) AS overfit,
  CAST(row_number() OVER (PARTITION BY session_id ORDER BY val_mape ASC NULLS LAST,
       coalesce({PORTFOLIO_SQL}, 8), CAST(tuned AS INT), run_id) AS INTEGER) AS rank
FROM ({RUNS_SQL})
"""


def training_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training session, each run's train/val scores, overfitting gap and flag, ranked."""
    return registry.training_leaderboard(_t(spark, tables_dir).run_metrics)


SELECT_CHAMPION_SQL = f"""
SELECT session_id, arg_min(area_id, (val_mape, coalesce({PORTFOLIO_SQL}, 8), run_id)) AS area_id,
  arg_min(run_id, (val_mape, coalesce({PORTFOLIO_SQL}, 8), run_id)) AS run_id,
  arg_min(model_name, (val_mape, coalesce({PORTFOLIO_SQL}, 8), run_id)) AS model_name, min(val_mape) AS val_mape
FROM ({RUNS_SQL}) WHERE NOT tuned AND val_mape IS NOT NULL GROUP BY session_id
"""


def select_champion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session, the untuned run with the lowest validation MAPE."""
    return registry.select_champion(_t(spark, tables_dir).run_metrics)


ADOPT_TUNED_SQL = f"""
WITH c AS ({SELECT_CHAMPION_SQL}),
t AS (SELECT session_id, model_name, arg_min(run_id, (val_mape, run_id)) AS tuned_run_id, min(val_mape) AS tv
      FROM ({RUNS_SQL}) WHERE tuned AND val_mape IS NOT NULL GROUP BY ALL)
SELECT c.session_id, c.run_id AS champion_run_id, t.tuned_run_id, coalesce(t.tv < c.val_mape, false) AS adopted,
  CASE WHEN coalesce(t.tv < c.val_mape, false) THEN t.tuned_run_id ELSE c.run_id END AS final_run_id,
  CASE WHEN coalesce(t.tv < c.val_mape, false) THEN t.tv ELSE c.val_mape END AS final_val_mape
FROM c LEFT JOIN t ON c.session_id = t.session_id AND c.model_name = t.model_name
"""


def adopt_tuned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's champion replaced by its tuned run only when strictly better on validation MAPE."""
    return registry.adopt_tuned(_t(spark, tables_dir).run_metrics)


REGISTRATION_GATE_SQL = f"""
SELECT run_id, session_id, val_mape, cv_mape, val_mape - cv_mape AS gap,
  coalesce(val_mape - cv_mape > 0.1, false) AS register
FROM ({RUNS_SQL}) WHERE tuned
"""


def registration_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registration decision per tuned run (validation minus CV MAPE must exceed 0.1)."""
    return registry.registration_gate(_t(spark, tables_dir).run_metrics)


MODEL_VERSIONS_SQL = """
SELECT model_name, version, 'v' || version AS version_label, run_id, ts AS created_at
FROM registry_events WHERE action = 'create_version'
"""


def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered model version with its run and creation time."""
    return registry.model_versions(_t(spark, tables_dir).registry_events).orderBy("model_name", "version")


ALIAS_STATE_SQL = """
WITH s AS (SELECT model_name, alias, arg_max(event_id, event_id) AS event_id, arg_max(version, event_id) AS version,
             arg_max(ts, event_id) AS set_at
           FROM registry_events WHERE action = 'set_alias' GROUP BY ALL),
live AS (SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM registry_events r WHERE r.action = 'remove_alias' AND r.model_name = s.model_name
    AND r.alias = s.alias AND r.version = s.version AND r.event_id > s.event_id))
SELECT l.model_name, l.alias, l.version, 'v' || l.version AS version_label, v.run_id, l.set_at
FROM live l LEFT JOIN registry_events v
  ON v.action = 'create_version' AND v.model_name = l.model_name AND v.version = l.version
"""


def alias_state(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Which version each alias points to per model, now or as of a given time."""
    return registry.alias_state(_t(spark, tables_dir).registry_events, as_of)


VERSIONS_FOR_RUNS_SQL = f"""
WITH a AS ({ADOPT_TUNED_SQL}),
v AS (SELECT run_id, arg_min(model_name, version) AS model_name, min(version) AS version
      FROM registry_events WHERE action = 'create_version' GROUP BY run_id)
SELECT a.session_id, a.final_run_id AS run_id, v.model_name, v.version,
  CASE WHEN v.run_id IS NULL THEN 'unknown_run' ELSE 'ok' END AS status
FROM a LEFT JOIN v ON v.run_id = a.final_run_id
"""


def versions_for_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each session's final run mapped to its registered version, or an 'unknown_run' row."""
    t = _t(spark, tables_dir)
    return registry.versions_for_runs(registry.adopt_tuned(t.run_metrics), t.registry_events)


REGISTRY_STATUS_SQL = f"""
WITH a AS ({ALIAS_STATE_SQL})
SELECT model_name, count(*) AS versions, max(version) AS latest_version,
  (SELECT max(version) FROM a WHERE a.model_name = e.model_name AND alias = 'champion') AS champion_version,
  (SELECT max(version) FROM a WHERE a.model_name = e.model_name AND alias = 'challenger') AS challenger_version
FROM registry_events e WHERE action = 'create_version' GROUP BY model_name
"""


def registry_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered model: version count, latest version, champion and challenger versions."""
    return registry.registry_status(_t(spark, tables_dir).registry_events)


def forecast_model_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored forecast, the version that its alias pointed to when it was made, against the one it names.

    ``verdict``: ``match``, ``other_version``, ``unassigned`` (the alias pointed
    nowhere, or the area is unknown) or ``no_time`` (the time can't be read).
    """
    t = _t(spark, tables_dir)
    names = t.areas.select("area_id", F.concat(F.lit("load_model_"), F.lower("area_code")).alias("model_name"))
    made = t.forecast_runs.join(names, "area_id", "left").select(
        "forecast_id", "area_id", parse_time_text(F.col("generated_at")).alias("ts"), F.col("model_alias").alias("alias"),
        F.col("model_version").alias("stored_version"), "model_name")
    complete = F.col("ts").isNotNull() & F.col("model_name").isNotNull()
    traced = registry.aliases_at(made.where(complete), t.registry_events).unionByName(
        made.where(~complete), allowMissingColumns=True)
    assigned = F.concat(F.lit("v"), F.col("version").cast("string"))
    verdict = (F.when(F.col("ts").isNull(), "no_time").when(assigned.isNull(), "unassigned")
               .when(assigned == F.col("stored_version"), "match").otherwise("other_version"))
    return traced.select("forecast_id", "area_id", F.col("ts").alias("generated_at_ts"), F.col("alias").alias("model_alias"),
                         "stored_version", assigned.alias("assigned_version"), F.col("run_id").alias("assigned_run_id"),
                         verdict.alias("verdict"))
