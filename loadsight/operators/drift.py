"""Data drift between the training period and recent readings: PSI and two-sample KS.

Both statistics work on one table that counts each value on either side. It is
made in a single aggregation, combined before its shuffle, and then ranked by
a distributed running sum; no area's values are gathered in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsight.operators.ordering import exact_quantiles, running_totals
from loadsight.session import written_once

KEYS = ["area_id", "feature"]
DRIFT_FEATURES = ["Dry_Bulb", "Dew_Point", "System_Load"]
RECENT_DAYS = 30
RECENT_FORECAST_DAYS = 7
PREDICTION, RESIDUAL = "prediction", "residual"
PSI_DRIFT_THRESHOLD = 0.2
# Share that replaces an empty bin so the logarithm stays finite.
EMPTY_BIN_SHARE = 0.0001
DECILES = {f"e{i}": i / 10 for i in range(1, 10)}


def _value_counts(values: DataFrame) -> DataFrame:
    """How often each value of an area and feature occurs on either side (``r``: reference, ``c``: current)."""
    return written_once(values.where("reference OR current").groupBy(*KEYS, "x").agg(
        F.count_if("reference").alias("r"), F.count_if("current").alias("c")), "value-counts")


def reference_and_current(split_rows: DataFrame) -> DataFrame:
    """Value counts of train rows (reference) and of each area's last 30 days of clean data (current).

    One row per area, feature and value, with the counts ``r`` and ``c``: all that ``psi`` and ``ks`` need.
    """
    rows = written_once(split_rows.select("area_id", "Date", (F.col("split") == "train").alias("reference"),
                                          *DRIFT_FEATURES), "split-readings")
    last = written_once(rows.groupBy("area_id").agg(F.max("Date").alias("_last")), "last-days")
    value = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x"))
                                for c in DRIFT_FEATURES]))
    recent = F.col("Date") > F.date_sub(F.col("_last"), RECENT_DAYS)
    return _value_counts(rows.join(last, "area_id").select("area_id", "reference", recent.alias("current"), value.alias("f"))
                         .select("area_id", "f.*", "reference", "current"))


def earlier_and_latest(values: DataFrame, days: int = RECENT_FORECAST_DAYS) -> DataFrame:
    """Value counts of dated values (area_id, feature, Date, x): each one's last ``days`` days (``c``), and all before (``r``)."""
    last = written_once(values.groupBy(*KEYS).agg(F.max("Date").alias("_last")), "last-days")
    recent = F.col("Date") > F.date_sub(F.col("_last"), days)
    return _value_counts(values.join(last, KEYS).select(*KEYS, "x", (~recent).alias("reference"), recent.alias("current")))


# Windows of up to about this many rows get exact quantiles; in larger ones ranks are off by less than 0.1 % of the rows.
SKETCH_SIZE = 16384


def daily_summaries(values: DataFrame) -> DataFrame:
    """Values (area_id, feature, Date, x) as one mergeable row per area, feature and day.

    Holds count, mean, sum of squared deviations and a quantile sketch, which is
    all that comparing any two windows of days needs.
    """
    return values.groupBy("area_id", "feature", "Date").agg(
        F.count("x").alias("n"), F.avg("x").alias("mean"), (F.var_pop("x") * F.count("x")).alias("squares"),
        F.kll_sketch_agg_double("x", F.lit(SKETCH_SIZE)).alias("sketch"))


def window_shift(days: DataFrame, reference: tuple[dt.date, dt.date] | None = None,
                 current: tuple[dt.date, dt.date] | None = None, recent_days: int = RECENT_FORECAST_DAYS) -> DataFrame:
    """Count, mean, variance and quantiles in two windows of days, side by side per area and feature.

    A window is a first and a last date. By default the current one is the last
    ``recent_days`` days of the area and feature, the reference all days before.
    """
    keys = ["area_id", "feature"]
    last = F.max("Date").over(Window.partitionBy(*keys))  # one row per day
    recent = F.col("Date") > F.date_sub(last, recent_days)
    inside = {"ref": ~recent if reference is None else F.col("Date").between(*map(F.lit, reference)),
              "cur": recent if current is None else F.col("Date").between(*map(F.lit, current))}
    dealt = days.withColumn("side", F.array_compact(F.array(*[F.when(inside[x], F.lit(x)) for x in inside])))
    dealt = dealt.withColumn("side", F.explode("side"))
    whole = Window.partitionBy(*keys, "side")
    centre = F.sum(F.col("n") * F.col("mean")).over(whole) / F.sum("n").over(whole)
    merged = dealt.withColumn("centre", centre).groupBy(*keys, "side").agg(
        F.sum("n").alias("n"), F.first("centre").alias("mean"),
        (F.sum(F.col("squares") + F.col("n") * F.pow(F.col("mean") - F.col("centre"), 2)) / F.sum("n")).alias("var"),
        F.kll_merge_agg_double("sketch").alias("sketch"))
    quantiles = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)))
    merged = merged.withColumns({f"p{q}": quantiles[i] for i, q in enumerate((10, 50, 90))})

    def of(column: str, side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    both = merged.groupBy(*keys).agg(*(of(c, x).alias(f"{c}_{x}") for c in ("n", "mean", "var", "p10", "p50", "p90") for x in inside))
    return both.fillna(0, ["n_ref", "n_cur"]).withColumn("mean_shift", F.col("mean_cur") - F.col("mean_ref"))


def psi(counts: DataFrame) -> DataFrame:
    """PSI over ten bins cut at the reference deciles; drifted when above 0.2. Null without current values."""
    edges = written_once(exact_quantiles(counts, KEYS, "x", DECILES, copies=F.col("r")).select(
        *KEYS, F.array(*DECILES).alias("_edges")), "bin-edges")
    edge_count = F.size(F.filter("_edges", lambda e: e < F.col("x")))
    bins = counts.join(edges, KEYS).groupBy(*KEYS, edge_count.alias("bin")).agg(F.sum("r").alias("r"), F.sum("c").alias("c"))

    def share(side: str) -> Column:
        whole = F.sum(side).over(Window.partitionBy(*KEYS))  # at most ten rows
        return F.when(whole > 0, F.when(F.col(side) == 0, EMPTY_BIN_SHARE).otherwise(F.col(side) / whole))

    # A bin that is empty on both sides adds nothing, so it needs no row.
    shares = bins.select(*KEYS, share("r").alias("rb"), share("c").alias("cb"))
    return shares.groupBy(*KEYS).agg(
        F.sum((F.col("cb") - F.col("rb")) * F.log(F.col("cb") / F.col("rb"))).alias("psi")).withColumn(
        "drifted", F.col("psi") > PSI_DRIFT_THRESHOLD)


def ks(counts: DataFrame) -> DataFrame:
    """Largest gap between the two empirical CDFs over all observed values."""
    reached = running_totals(counts.where(F.col("x").isNotNull()), KEYS, ["x"], {"r": F.col("r"), "c": F.col("c")},
                             with_whole=True).where("r_whole > 0 AND c_whole > 0")
    gap = F.abs(F.col("r") / F.col("r_whole") - F.col("c") / F.col("c_whole"))
    return reached.groupBy(*KEYS, F.col("r_whole").alias("n_ref"), F.col("c_whole").alias("n_cur")).agg(F.max(gap).alias("ks"))


def area_verdicts(areas: DataFrame, psi_rows: DataFrame) -> DataFrame:
    """One row per area from ``psi`` rows of readings, predictions and residuals; no data means no drift."""
    reading = F.col("feature").isin(DRIFT_FEATURES)

    def of(feature: str):
        return F.max(F.when(F.col("feature") == feature, F.col("psi")))

    per_area = psi_rows.groupBy("area_id").agg(
        F.count_if(reading).alias("_features"), F.count_if(reading & F.col("drifted")).alias("_drifted"),
        of(PREDICTION).alias("prediction_psi"), of(RESIDUAL).alias("residual_psi"))
    drifted = F.coalesce("_drifted", F.lit(0))

    def above(column: str):
        return F.coalesce(F.col(column) > PSI_DRIFT_THRESHOLD, F.lit(False))

    return areas.select("area_id").join(per_area, "area_id", "left").select(
        "area_id", drifted.alias("drifted_features"),
        F.when(F.col("_features") > 0, F.col("_drifted") / F.col("_features")).alias("drift_share"),
        (drifted > 0).alias("data_drift"), "prediction_psi", above("prediction_psi").alias("prediction_drift"),
        "residual_psi", above("residual_psi").alias("residual_drift"))
