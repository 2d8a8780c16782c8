"""Training run log and model registry state, read from append-only tables.

Run metrics arrive one row per (run, metric) and may be logged twice; the
latest copy wins. Registry state (versions, aliases) is replayed from the
event log; ordering follows event_id (the log order) because event times can
be slightly out of order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsight.operators.asof import latest_before

# Model families in portfolio order (ties in selection go to the earlier one).
PORTFOLIO = ["Ridge Regression", "ElasticNet", "Polynomial Regression", "Random Forest", "Gradient Boosting",
             "XGBoost", "CatBoost"]
OVERFIT_GAP = 0.10
REGISTRATION_GAP = 0.1
RUN_METRICS = ["train_r2", "val_r2", "val_mape", "val_rmse", "val_mae", "cv_mape", "train_rmse", "train_mae",
               "train_mape", "training_time_s", "n_train_samples"]


def portfolio_order(model_name: Column) -> Column:
    """Position of a model family in the portfolio (unknown families last)."""
    pos = F.array_position(F.array(*[F.lit(m) for m in PORTFOLIO]), model_name)
    return F.when(pos > 0, pos).otherwise(F.lit(len(PORTFOLIO) + 1))


def run_table(metrics: DataFrame) -> DataFrame:
    """One row per run_id with its attributes and each metric's latest logged value (null stays null)."""
    # A run's attributes are fixed; should repeated rows disagree, the smallest value is kept.
    latest = metrics.groupBy("run_id", "metric").agg(
        F.max_by("value", "logged_at").alias("value"),
        F.min("session_id").alias("session_id"), F.min("area_id").alias("area_id"),
        F.min("model_name").alias("model_name"), F.min("tuned").alias("tuned"))
    return latest.groupBy("run_id").agg(
        F.min("session_id").alias("session_id"), F.min("area_id").alias("area_id"),
        F.min("model_name").alias("model_name"), F.min("tuned").alias("tuned"),
        *[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in RUN_METRICS])


def training_leaderboard(metrics: DataFrame) -> DataFrame:
    """Runs with train/val scores, overfitting gap and flag, ranked per session by validation MAPE."""
    runs = run_table(metrics)
    gap = F.col("train_r2") - F.col("val_r2")
    order = Window.partitionBy("session_id").orderBy(
        F.col("val_mape").asc_nulls_last(), portfolio_order(F.col("model_name")), F.col("tuned").cast("int"),
        F.col("run_id"))
    return runs.select(
        "run_id", "session_id", "area_id", "model_name", "tuned", "train_r2", "val_r2", "val_mape", "val_rmse",
        "val_mae", gap.alias("overfitting_gap"), F.coalesce(gap > OVERFIT_GAP, F.lit(False)).alias("overfit"),
        F.row_number().over(order).cast("int").alias("rank"))


def select_champion(metrics: DataFrame) -> DataFrame:
    """Per session: the untuned run with the lowest validation MAPE (ties: portfolio order, run_id)."""
    runs = run_table(metrics).where(~F.col("tuned") & F.col("val_mape").isNotNull())
    best = runs.groupBy("session_id").agg(F.min_by(
        F.struct("area_id", "run_id", "model_name", "val_mape"),
        F.struct("val_mape", portfolio_order(F.col("model_name")).alias("_o"), "run_id")).alias("b"))
    return best.select("session_id", "b.area_id", "b.run_id", "b.model_name", "b.val_mape")


def adopt_tuned(metrics: DataFrame) -> DataFrame:
    """Per session: adopt the tuned version of the champion only when its validation MAPE is strictly lower."""
    champion = select_champion(metrics)
    tuned = (run_table(metrics).where(F.col("tuned") & F.col("val_mape").isNotNull())
             .groupBy("session_id", "model_name").agg(F.min_by(
                 F.struct(F.col("run_id").alias("tuned_run_id"), F.col("val_mape").alias("tuned_val_mape")),
                 F.struct("val_mape", "run_id")).alias("t")))
    joined = champion.join(tuned, ["session_id", "model_name"], "left")
    adopted = F.coalesce(F.col("t.tuned_val_mape") < F.col("val_mape"), F.lit(False))
    return joined.select(
        "session_id", F.col("run_id").alias("champion_run_id"), F.col("t.tuned_run_id").alias("tuned_run_id"),
        adopted.alias("adopted"),
        F.when(adopted, F.col("t.tuned_run_id")).otherwise(F.col("run_id")).alias("final_run_id"),
        F.when(adopted, F.col("t.tuned_val_mape")).otherwise(F.col("val_mape")).alias("final_val_mape"))


def registration_gate(metrics: DataFrame) -> DataFrame:
    """Per tuned run: register when validation MAPE minus cross-validation MAPE exceeds 0.1."""
    runs = run_table(metrics).where(F.col("tuned"))
    gap = F.col("val_mape") - F.col("cv_mape")
    return runs.select("run_id", "session_id", "val_mape", "cv_mape", gap.alias("gap"),
                       F.coalesce(gap > REGISTRATION_GAP, F.lit(False)).alias("register"))


def model_versions(events: DataFrame) -> DataFrame:
    """Every registered version with its run and creation time (version order is numeric)."""
    return (events.where(F.col("action") == "create_version")
            .select("model_name", "version", F.concat(F.lit("v"), F.col("version").cast("string")).alias("version_label"),
                    "run_id", F.col("ts").alias("created_at")))


def alias_state(events: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Where each (model, alias) points after replaying alias events in log order up to ``as_of``.

    The last set_alias decides the target; a later remove_alias of that same
    version clears it (removes of other versions change nothing).
    """
    ev = events if as_of is None else events.where(F.col("ts") <= F.lit(as_of))
    sets = (ev.where(F.col("action") == "set_alias")
            .groupBy("model_name", "alias").agg(F.max_by(F.struct("event_id", "version", "ts"), "event_id").alias("s"))
            .select("model_name", "alias", "s.event_id", "s.version", F.col("s.ts").alias("set_at")))
    removes = ev.where(F.col("action") == "remove_alias").select(
        "model_name", "alias", "version", F.col("event_id").alias("_removed_at"))
    cleared = (sets.join(removes, ["model_name", "alias", "version"])
               .where(F.col("_removed_at") > F.col("event_id")).select("model_name", "alias").distinct())
    live = sets.join(cleared, ["model_name", "alias"], "left_anti")
    runs = model_versions(ev).select("model_name", "version", "run_id")
    return (live.join(runs, ["model_name", "version"], "left")
            .select("model_name", "alias", "version",
                    F.concat(F.lit("v"), F.col("version").cast("string")).alias("version_label"), "run_id", "set_at"))


def alias_history(events: DataFrame) -> DataFrame:
    """Every move of an alias: model_name, alias, ts and ``target``.

    ``target`` holds the move's place in the log, the version, and when a later
    removal of that version cleared it. The move with the greatest place up to
    a time tells where the alias pointed then.
    """
    later = Window.partitionBy("model_name", "alias", "version").orderBy("event_id").rowsBetween(1, Window.unboundedFollowing)
    removed = F.min(F.when(F.col("action") == "remove_alias", F.col("ts"))).over(later)
    return (events.where(F.col("action").isin("set_alias", "remove_alias")).withColumn("removed_at", removed)
            .where(F.col("action") == "set_alias")
            .select("model_name", "alias", "ts", F.struct("event_id", "version", "removed_at").alias("target")))


def aliases_at(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Add version and run_id of the model that ``alias`` of ``model_name`` pointed to at the time ``ts`` of each row.

    Both are null where it pointed nowhere. The same as ``alias_state`` for each row's own time.
    """
    found = latest_before(rows, alias_history(events), ["model_name", "alias"], "ts", "target")
    valid = F.col("target").isNotNull() & F.coalesce(F.col("target.removed_at") > F.col("ts"), F.lit(True))
    made = model_versions(events).select("model_name", "version", F.col("run_id").alias("made_by"), "created_at")
    return (found.withColumn("version", F.when(valid, F.col("target.version"))).drop("target")
            .join(made, ["model_name", "version"], "left")
            .withColumn("run_id", F.when(F.col("created_at") <= F.col("ts"), F.col("made_by"))).drop("made_by", "created_at"))


def versions_for_runs(adopted: DataFrame, events: DataFrame) -> DataFrame:
    """Map each session's final run to its registered version; unknown runs are error rows, never a fallback."""
    created = model_versions(events).select(F.col("run_id").alias("final_run_id"), "model_name", "version")
    # A run registered twice maps to its first version.
    first = created.groupBy("final_run_id").agg(F.min_by(F.struct("model_name", "version"), "version").alias("v"))
    joined = adopted.select("session_id", "final_run_id").join(first, "final_run_id", "left")
    return joined.select(
        "session_id", F.col("final_run_id").alias("run_id"), F.col("v.model_name").alias("model_name"),
        F.col("v.version").alias("version"),
        F.when(F.col("v").isNull(), F.lit("unknown_run")).otherwise(F.lit("ok")).alias("status"))


def registry_status(events: DataFrame) -> DataFrame:
    """Per model: version count, latest version, and current champion / challenger versions."""
    versions = (events.where(F.col("action") == "create_version").groupBy("model_name")
                .agg(F.count(F.lit(1)).alias("versions"), F.max("version").alias("latest_version")))
    aliases = alias_state(events).groupBy("model_name").agg(
        F.max(F.when(F.col("alias") == "champion", F.col("version"))).alias("champion_version"),
        F.max(F.when(F.col("alias") == "challenger", F.col("version"))).alias("challenger_version"))
    return versions.join(aliases, "model_name", "left").select(
        "model_name", "versions", "latest_version", "champion_version", "challenger_version")


def log_entries(runs: DataFrame, tags: dict[str, Column], params: list[str], metrics: list[str],
                keys: Sequence[str] = ("forecast_id", "tracking_run_id")) -> DataFrame:
    """Wide run records as log entries, one row per tag, parameter and metric; null metrics are left out."""
    no_text, no_number = F.lit(None).cast("string"), F.lit(None).cast("double")

    def entry(kind: str, name: str, text: Column, number: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.lit(name).alias("name"), text.alias("text_value"),
                        number.alias("metric_value"))

    entries = [entry("tag", name, value.cast("string"), no_number) for name, value in tags.items()]
    entries += [entry("param", name, F.col(name).cast("string"), no_number) for name in params]
    entries += [entry("metric", name, no_text, F.col(name).cast("double")) for name in metrics]
    return runs.select(*keys, F.inline(F.array(*entries))).where(
        (F.col("kind") != "metric") | F.col("metric_value").isNotNull())
