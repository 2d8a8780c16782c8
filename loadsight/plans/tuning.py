"""Tuning of the model that won an area's training: sampled settings, scored on expanding folds.

Only the winner of an area is tuned, as its other models are not going to be
used. Each (area, fold, candidate) is a fit of its own, so they spread over all
tasks, and a fit works on counted cells (see ``operators.trees``), whatever the
number of readings.
"""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadsight.operators import models, splits, trees
from loadsight.plans import training
from loadsight.session import use_utc, written_once

UNBOUNDED = 1000  # levels; a tree stops growing long before, when no split lowers its error
WIDTH = models.FEATURE_COUNT

# Values tried for each tunable tree model. Shares of the features are given as their number.
GRIDS = {
    trees.XGBOOST_STAND_IN: {
        "trees": [200, 300, 400], "rate": [0.01, 0.05, 0.1], "depth": [4, 5, 6], "row_share": [0.8, 0.9, 1.0],
        "features": [int(0.8 * WIDTH), int(0.9 * WIDTH), WIDTH], "min_leaf": [1, 3, 5]},
    trees.CATBOOST_STAND_IN: {
        "trees": [200, 300, 400], "rate": [0.01, 0.05, 0.1], "depth": [4, 5, 6], "penalty": [1.0, 3.0, 5.0],
        "row_share": [0.8, 0.9, 1.0]},
    trees.RANDOM_FOREST: {
        "trees": [100, 200, 300], "depth": [10, 15, 20, UNBOUNDED], "min_split": [2, 5, 10], "min_leaf": [1, 2, 4],
        "features": [math.isqrt(WIDTH), int(math.log2(WIDTH)), WIDTH]},
}


def candidates(n: int = training.TUNING_CANDIDATES) -> list[tuple[str, trees.TreeSpec, str]]:
    """For each tunable tree model ``n`` sampled settings: model, spec with a name of its own, settings as text."""
    return [(family.name, replace(family, name=f"{family.name} #{i}", **own), ",".join(f"{k}={v}" for k, v in own.items()))
            for family, grid in GRIDS.items() for i, own in enumerate(training.sample_candidates(n, space=grid))]


def tree_search(table: DataFrame, chosen: DataFrame, tried: list[tuple[str, trees.TreeSpec, str]], k: int = 3) -> DataFrame:
    """Tune the ``chosen`` tree model (area_id, model) of each area; areas with other models are left out.

    Candidates are ranked by their mean absolute percentage error over ``k``
    expanding folds of the train rows. The best one (ties: the first sampled) is
    fitted on all train rows and scored on the validation rows.
    """
    specs = [spec for _, spec, _ in tried]
    settings = table.sparkSession.createDataFrame(
        [(family, i, spec.name, text) for i, (family, spec, text) in enumerate(tried)],
        "family string, place int, model string, settings string")
    trials = written_once(chosen.select("area_id", F.col("model").alias("family")).join(settings, "family"), "tuning-trials")
    folds = (splits.fold_membership(table, k).join(trials.select("area_id").distinct(), "area_id", "left_semi")
             .select(F.col("area_id").alias("area"), (F.col("area_id") * k + F.col("fold")).alias("area_id"), "cell", "label",
                     F.col("role").alias("split")))
    every_fold = F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    wanted = trials.select("area_id", "model", every_fold.alias("fold")).select(
        (F.col("area_id") * k + F.col("fold")).alias("area_id"), "model")
    fits = written_once(trees.fit_per_area(folds, specs, wanted, keep_trees=False), "tuning-fits")
    per_fold = models.regression_scores(trees.predictions(folds.where(F.col("split") == "test"), fits), ["area", "area_id", "model"])
    scores = per_fold.groupBy(F.col("area").alias("area_id"), "model").agg(F.avg("mape").alias("cv_mape"))
    first = Window.partitionBy("area_id").orderBy(F.col("cv_mape").asc_nulls_last(), "place")
    ranked = scores.join(trials, ["area_id", "model"]).withColumns({
        "candidates": F.count("*").over(Window.partitionBy("area_id")), "rank": F.row_number().over(first)})
    best = written_once(ranked.where("rank = 1").drop("rank", "place"), "tuned-models")
    refits = trees.fit_per_area(table, specs, best, keep_trees=False)
    held_out = table.where(F.col("split") == "val").select("area_id", "cell", "label")
    tuned = models.regression_scores(trees.predictions(held_out, refits), ["area_id"])
    return best.join(tuned.select("area_id", F.col("mape").alias("tuned_val_mape")), "area_id", "left").select(
        "area_id", "candidates", "settings", "cv_mape", "tuned_val_mape")


def champion_tuning(spark: SparkSession, tables_dir: str, n: int = training.TUNING_CANDIDATES, k: int = 3) -> DataFrame:
    """Tune each area's champion, and say whether the tuned model replaces it.

    It does where its validation MAPE is strictly lower. ``n`` settings are sampled
    for each tree model, ten for the polynomial ridge, whose candidates share one
    pass. Ridge, elastic net and gradient boosting have none to try, and the
    columns of the search are null for areas where one of them won. A long job:
    each area takes ``n`` times ``k`` fits of up to 400 trees.
    """
    use_utc(spark)
    store, table = training._store_and_rows(spark, tables_dir)
    champions = written_once(training.portfolio_scores(store, table).where("champion").select("area_id", "model", "val_mape"),
                             "champions")
    polynomial = table.join(champions.where(F.col("model") == training.POLYNOMIAL), "area_id", "left_semi")
    of_polynomials = training.polynomial_search(polynomial, k).withColumn(
        "candidates", F.count("*").over(Window.partitionBy("area_id"))).where("selected").select(
        "area_id", "candidates", F.format_string("degree=%d,interaction_only=%s,alpha=%s", "degree", "interaction_only", "alpha")
        .alias("settings"), "cv_mape", F.col("val_mape").alias("tuned_val_mape"))
    searched = tree_search(table, champions, candidates(n), k).unionByName(of_polynomials)
    gain = F.col("val_mape") - F.col("tuned_val_mape")
    return champions.join(searched, "area_id", "left").select(
        "area_id", "model", "candidates", "settings", "cv_mape", "val_mape", "tuned_val_mape", gain.alias("improvement"),
        F.coalesce(gain > 0, F.lit(False)).alias("adopted"))
