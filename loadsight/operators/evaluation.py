"""Forecast evaluation: match stored hourly forecasts with actual load, gate, score.

The match is an equi-join on the fine-grained key (area_id, Date, Hr_End), so
a hot area spreads over many hours; per-forecast aggregates group ~24 rows.
Per-area statistics use partial aggregation, and exact per-area order
statistics use the distributed ranking in ``ordering``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsight.functions.hours import parse_time_text
from loadsight.operators.forecasts import not_finite
from loadsight.operators.ordering import exact_quantiles, running_totals
from loadsight.operators.readings import equal_width_histogram
from loadsight.session import written_once

# Smallest positive double step, the guard against dividing by a zero actual.
MAPE_EPSILON = 2.220446049250313e-16
BAND_MW = 500.0

EVALUATION_COLUMNS = ["forecast_id", "area_id", "target_date", "status", "predictions", "matched_hours",
                      "mae_mw", "rmse_mw", "mape_percent", "bias_mw"]
ROW_COLUMNS = ["forecast_id", "area_id", "Date", "Hr_End", "Predicted_Load_MW", "Actual_Load_MW", "error_mw",
               "abs_error_mw", "ape_percent"]


def matched_hours(runs: DataFrame, hourly: DataFrame, actuals: DataFrame) -> DataFrame:
    """Hourly rows of stored forecasts (with a run record) left-joined to their actual load."""
    rows = hourly.join(runs.select("forecast_id"), "forecast_id", "left_semi")
    act = actuals.select("area_id", "Date", "Hr_End", "Actual_Load_MW")
    return rows.join(act, ["area_id", "Date", "Hr_End"], "left")


def evaluate(runs: DataFrame, hourly: DataFrame, actuals: DataFrame) -> DataFrame:
    """One row per stored forecast: status (invalid / no_actuals / ready / incomplete) and metrics.

    Metrics are given for 'ready' forecasts only, over matched rows with
    e = predicted - actual; MAPE skips zero actuals (null when none remain).
    """
    m = matched_hours(runs, hourly, actuals)
    p, a = F.col("Predicted_Load_MW"), F.col("Actual_Load_MW")
    e = p - a
    agg = m.groupBy("forecast_id").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count(a).alias("matched_hours"),
        F.max(not_finite(p)).alias("_invalid"),
        F.avg(F.abs(e)).alias("_mae"),
        F.sqrt(F.avg(e * e)).alias("_rmse"),
        F.avg(F.when(a != 0, F.abs(e) / F.abs(a))).alias("_mape"),
        F.avg(e).alias("_bias"))
    status = (F.when(F.col("_invalid"), F.lit("invalid"))
              .when(F.col("matched_hours") == 0, F.lit("no_actuals"))
              .when(F.col("matched_hours") == F.col("predictions"), F.lit("ready"))
              .otherwise(F.lit("incomplete")))
    ready = status == "ready"
    meta = runs.select("forecast_id", "area_id", "target_date")
    return agg.join(meta, "forecast_id").select(
        "forecast_id", "area_id", "target_date", status.alias("status"), "predictions", "matched_hours",
        F.when(ready, F.col("_mae")).alias("mae_mw"), F.when(ready, F.col("_rmse")).alias("rmse_mw"),
        F.when(ready, 100.0 * F.col("_mape")).alias("mape_percent"), F.when(ready, F.col("_bias")).alias("bias_mw"))


def evaluation_rows(runs: DataFrame, hourly: DataFrame, actuals: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per matched hour of every ready forecast: predicted, actual, signed/absolute error, APE %.

    ``extra`` carries further hourly columns (e.g. Dry_Bulb, model_version).
    """
    m = matched_hours(runs, hourly, actuals)
    p, a = F.col("Predicted_Load_MW"), F.col("Actual_Load_MW")
    # Readiness from a window over each forecast's own rows (about 24): the
    # payloads are parsed once and no second join is needed.
    forecast = Window.partitionBy("forecast_id")
    flagged = (m.withColumn("_rows", F.count(F.lit(1)).over(forecast))
               .withColumn("_matched", F.count(a).over(forecast))
               .withColumn("_invalid", F.max(not_finite(p)).over(forecast)))
    ready = flagged.where(~F.col("_invalid") & (F.col("_matched") == F.col("_rows")) & a.isNotNull())
    err = p - a
    return ready.select(
        "forecast_id", "area_id", "Date", "Hr_End", p, a, err.alias("error_mw"),
        F.abs(err).alias("abs_error_mw"),
        F.when(a != 0, 100.0 * F.abs(err) / F.abs(a)).alias("ape_percent"), *extra)


# ---------------------------------------------------------------- per-forecast scores

def training_form_metrics(rows: DataFrame) -> DataFrame:
    """Per forecast: n, MAE, RMSE, MAPE with a tiny-denominator guard, and R squared."""
    y, p = F.col("Actual_Load_MW"), F.col("Predicted_Load_MW")
    w = Window.partitionBy("forecast_id")
    centred = rows.withColumn("_ybar", F.avg(y).over(w))
    agg = centred.groupBy("forecast_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(p - y)).alias("mae"),
        F.sqrt(F.avg((p - y) * (p - y))).alias("rmse"),
        (100.0 * F.avg(F.abs(p - y) / F.greatest(F.abs(y), F.lit(MAPE_EPSILON)))).alias("mape"),
        F.sum((y - p) * (y - p)).alias("_ss_res"),
        F.sum((y - F.col("_ybar")) * (y - F.col("_ybar"))).alias("_ss_tot"),
        (F.min(y) == F.max(y)).alias("_const"),
        F.max(p != y).alias("_any_miss"))
    r2 = (F.when(F.col("_const"), F.when(F.col("_any_miss"), F.lit(0.0)).otherwise(F.lit(1.0)))
          .otherwise(1.0 - F.col("_ss_res") / F.col("_ss_tot")))
    return agg.select("forecast_id", "n", "mae", "rmse", "mape", r2.alias("r2"))


def smape_bias_skill(rows: DataFrame) -> DataFrame:
    """Per forecast: symmetric MAPE, bias with over/under label, skill against the mean actual."""
    y, p = F.col("Actual_Load_MW"), F.col("Predicted_Load_MW")
    denom = F.abs(y) + F.abs(p)
    agg = rows.groupBy("forecast_id").agg(
        (100.0 * F.avg(F.when(denom == 0, F.lit(0.0)).otherwise(2.0 * F.abs(p - y) / denom))).alias("smape_percent"),
        F.avg(p - y).alias("bias_mw"), F.avg(F.abs(p - y)).alias("_mae"), F.avg(y).alias("_ybar"))
    label = (F.when(F.col("bias_mw") > 0, F.lit("over")).when(F.col("bias_mw") < 0, F.lit("under"))
             .otherwise(F.lit("none")))
    return agg.select("forecast_id", "smape_percent", "bias_mw", label.alias("bias_label"),
                      F.when(F.col("_ybar") != 0, 1.0 - F.col("_mae") / F.col("_ybar")).alias("relative_skill"))


# ---------------------------------------------------------------- per-area statistics

def error_profile(rows: DataFrame) -> DataFrame:
    """Per area: bias, population std of error, exact median |error|, shares within 1/3/5 % APE."""
    ape = F.col("ape_percent")
    has_ape = ape.isNotNull()

    def share(limit: float) -> Column:
        return F.count_if(has_ape & (ape <= limit)) / F.count_if(has_ape)

    agg = rows.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("error_mw").alias("bias_mw"),
        F.stddev_pop("error_mw").alias("std_error_mw"),
        share(1.0).alias("within_1pct"), share(3.0).alias("within_3pct"), share(5.0).alias("within_5pct"))
    median = exact_quantiles(rows, ["area_id"], "abs_error_mw", {"median_abs_error_mw": 0.5}).drop("n")
    return agg.join(median, "area_id", "left").select(
        "area_id", "n", "bias_mw", "std_error_mw", "median_abs_error_mw", "within_1pct", "within_3pct",
        "within_5pct")


def error_quantiles(rows: DataFrame) -> DataFrame:
    """Per area: exact 50th, 80th, 95th percentile of |error| (linear interpolation)."""
    q = exact_quantiles(rows, ["area_id"], "abs_error_mw", {"p50": 0.5, "p80": 0.8, "p95": 0.95})
    return q.select("area_id", "n", "p50", "p80", "p95")


def error_quantiles_approx(rows: DataFrame, areas: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per region: approximate 50/80/95th percentile of |error| (rank error at most n/accuracy)."""
    joined = rows.join(areas.select("area_id", "region"), "area_id")
    q = F.percentile_approx("abs_error_mw", [0.5, 0.8, 0.95], accuracy)
    agg = joined.groupBy("region").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("region", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p80"),
                      F.col("_q")[2].alias("p95"))


def error_ecdf(rows: DataFrame) -> DataFrame:
    """Per area: sorted |error| with its position i and cumulative share i/n."""
    vals = rows.select("area_id", "abs_error_mw")
    ranked = running_totals(vals, ["area_id"], ["abs_error_mw"], {"i": F.lit(1)}, with_whole=True)
    return ranked.select("area_id", F.col("i").cast("long").alias("i"), "abs_error_mw",
                         (F.col("i") / F.col("i_whole")).alias("cum_share"))


def error_histogram(rows: DataFrame, bins: int = 50) -> DataFrame:
    """Per area: equal-width histogram of signed error between its minimum and maximum."""
    return equal_width_histogram(rows, ["area_id"], "error_mw", bins)


def area_mae(rows: DataFrame) -> DataFrame:
    """Mean absolute error per area over evaluation rows."""
    return rows.groupBy("area_id").agg(F.avg("abs_error_mw").alias("area_mae"))


def prediction_interval(runs: DataFrame, hourly: DataFrame, rows: DataFrame) -> DataFrame:
    """Each stored forecast hour with prediction -/+ its area's mean absolute error."""
    fc = hourly.join(runs.select("forecast_id"), "forecast_id", "left_semi")
    joined = fc.join(written_once(area_mae(rows), "area-errors"), "area_id")
    p = F.col("Predicted_Load_MW")
    return joined.select("forecast_id", "Hr_End", p, (p - F.col("area_mae")).alias("lower_mw"),
                         (p + F.col("area_mae")).alias("upper_mw"))


def within_band_share(rows: DataFrame, band_mw: float = BAND_MW) -> DataFrame:
    """Per area: evaluated hours, hours with |error| <= band, and their share."""
    agg = rows.groupBy("area_id").agg(F.count(F.lit(1)).alias("n"),
                                      F.count_if(F.col("abs_error_mw") <= band_mw).alias("within"))
    return agg.withColumn("share", F.col("within") / F.col("n"))


def newest_first(generated_text: Column, forecast_id: Column) -> Column:
    """Ordering key for 'newest run first': parsed time desc (unparsed last), then forecast_id asc."""
    ts = parse_time_text(generated_text)
    return F.struct(ts.isNull().alias("_unparsed"),
                    F.coalesce(-F.unix_micros(ts), F.lit(0)).alias("_age"), forecast_id.alias("_id"))


def current_accuracy(evaluated: DataFrame, runs: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area: metrics of the newest ready forecast and whether any evaluation exists."""
    ready = evaluated.where(F.col("status") == "ready").join(runs.select("forecast_id", "generated_at"),
                                                            "forecast_id")
    best = ready.groupBy("area_id").agg(F.min_by(
        F.struct("forecast_id", "target_date", "matched_hours", "mae_mw", "rmse_mw", "mape_percent"),
        newest_first(F.col("generated_at"), F.col("forecast_id"))).alias("b"))
    return areas.select("area_id").join(best, "area_id", "left").select(
        "area_id", F.col("b").isNotNull().alias("has_evaluation"), "b.forecast_id", "b.target_date",
        "b.matched_hours", "b.mae_mw", "b.rmse_mw", "b.mape_percent")


def area_accuracy_ranking(evaluated: DataFrame, areas: DataFrame, top: int = 10) -> DataFrame:
    """The areas with the worst mean MAPE over ready forecasts (top 10), with region and count."""
    per_area = (evaluated.where((F.col("status") == "ready") & F.col("mape_percent").isNotNull())
                .groupBy("area_id").agg(F.count(F.lit(1)).alias("forecasts"),
                                        F.avg("mape_percent").alias("mean_mape")))
    ranked = per_area.orderBy(F.col("mean_mape").desc(), F.col("area_id")).limit(top)
    w = Window.orderBy(F.col("mean_mape").desc(), F.col("area_id"))
    return (ranked.join(areas.select("area_id", "region"), "area_id", "left")
            .select(F.row_number().over(w).cast("int").alias("rank"), "area_id", "region", "forecasts",
                    "mean_mape"))


def forecast_peak_error(summary: DataFrame, rows: DataFrame) -> DataFrame:
    """Per ready forecast: predicted vs actual peak, peak-hour miss and energy error."""
    a, h = F.col("Actual_Load_MW"), F.col("Hr_End")
    actual = rows.groupBy("forecast_id").agg(
        F.max_by(F.struct(a.alias("v"), h.alias("h")), F.struct(a, -h)).alias("_peak"),
        F.sum(a).alias("_energy"))
    return summary.join(actual, "forecast_id").select(
        "forecast_id", "peak_load_mw", F.col("_peak.v").alias("actual_peak_mw"),
        (F.col("peak_load_mw") - F.col("_peak.v")).alias("peak_error_mw"),
        (F.col("peak_hour") - F.col("_peak.h")).cast("int").alias("peak_hour_miss"),
        (F.col("daily_energy_mwh") - F.col("_energy")).alias("energy_error_mwh"))


def accuracy_aggregates(p: Column, a: Column, ape: Column) -> list[Column]:
    """n, MAE, RMSE, bias (mean predicted - actual) and MAPE over non-null APE, as aggregate columns."""
    e = p - a
    return [F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae_mw"), F.sqrt(F.avg(e * e)).alias("rmse_mw"),
            F.avg(e).alias("bias_mw"), F.avg(ape).alias("mape_percent")]


def model_version_comparison(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """Accuracy per area, model version and alias over all evaluated hours."""
    joined = rows.join(runs.select("forecast_id", "model_version", "model_alias"), "forecast_id")
    agg = joined.groupBy("area_id", "model_version", "model_alias").agg(
        F.count_distinct("forecast_id").alias("forecasts"),
        *accuracy_aggregates(F.col("Predicted_Load_MW"), F.col("Actual_Load_MW"), F.col("ape_percent")))
    return agg.select("area_id", "model_version", "model_alias", "forecasts", "n", "mae_mw", "rmse_mw",
                      "mape_percent", "bias_mw")


def _season(month: Column) -> Column:
    return (F.when(month.isin(12, 1, 2), "winter").when(month.isin(3, 4, 5), "spring")
            .when(month.isin(6, 7, 8), "summer").otherwise("autumn"))


def _temperature_band(t: Column) -> Column:
    return (F.when(t.isNull(), "unknown").when(t < 32, "freezing").when(t < 50, "cold").when(t < 65, "mild")
            .when(t < 80, "warm").otherwise("hot"))


def _load_band(a: Column) -> Column:
    return F.when(a < 10000, "low").when(a < 15000, "medium").when(a < 20000, "high").otherwise("peak")


def segmented_performance(rows: DataFrame) -> DataFrame:
    """Accuracy cut by hour, day type, season, temperature band, load band and model version, in one result.

    ``rows`` are evaluation rows carrying the hourly Dry_Bulb and model_version.
    Each row is expanded into its six segments and aggregated once; partial
    aggregation keeps hot segments (e.g. 'weekday') cheap.
    """
    d = F.col("Date")
    segments = F.array(
        F.struct(F.lit("hour").alias("t"), F.col("Hr_End").cast("string").alias("v")),
        F.struct(F.lit("day_type").alias("t"),
                 F.when(F.weekday(d) >= 5, "weekend").otherwise("weekday").alias("v")),
        F.struct(F.lit("season").alias("t"), _season(F.month(d)).alias("v")),
        F.struct(F.lit("temperature").alias("t"), _temperature_band(F.col("Dry_Bulb")).alias("v")),
        F.struct(F.lit("load").alias("t"), _load_band(F.col("Actual_Load_MW")).alias("v")),
        F.struct(F.lit("model_version").alias("t"), F.col("model_version").alias("v")))
    long = rows.select("Predicted_Load_MW", "Actual_Load_MW", "ape_percent", F.explode(segments).alias("s"))
    agg = long.groupBy(F.col("s.t").alias("segment_type"), F.col("s.v").alias("segment_value")).agg(
        *accuracy_aggregates(F.col("Predicted_Load_MW"), F.col("Actual_Load_MW"), F.col("ape_percent")))
    return agg.select("segment_type", "segment_value", "n", "mae_mw", "rmse_mw", "bias_mw", "mape_percent")


def residual_monitor(rows: DataFrame) -> DataFrame:
    """Per area and day: residual (actual - predicted) mean, median, std, P90/P95 |error|, bias, n.

    Groups are one area-day (a few forecasts of 24 hours), so the exact
    ``percentile`` aggregate holds a bounded number of values.
    """
    r = F.col("Actual_Load_MW") - F.col("Predicted_Load_MW")
    agg = rows.groupBy("area_id", "Date").agg(
        F.count(F.lit(1)).alias("n"), F.avg(r).alias("mean_residual"),
        F.percentile(r, 0.5).alias("median_residual"), F.stddev_pop(r).alias("std_residual"),
        F.percentile(F.col("abs_error_mw"), [0.9, 0.95]).alias("_p"))
    return agg.select("area_id", "Date", "n", "mean_residual", "median_residual", "std_residual",
                      F.col("_p")[0].alias("p90_abs_error"), F.col("_p")[1].alias("p95_abs_error"),
                      F.col("mean_residual").alias("bias_mw"))


def baseline_skill(hours: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per area and day: mean absolute error of the forecasts and of the baseline, and the skill 1 - their ratio.

    ``hours`` are evaluation rows with calendar columns. Hours whose group has no
    baseline are left out of both errors; the skill is null when the baseline
    is exact.
    """
    key = ["area_id", "DayOfWeek", "Hr_End", "Is_Holiday"]
    agg = hours.join(baseline.select(*key, "mean_load"), key).groupBy("area_id", "Date").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("abs_error_mw").alias("forecast_mae_mw"),
        F.avg(F.abs(F.col("mean_load") - F.col("Actual_Load_MW"))).alias("baseline_mae_mw"))
    return agg.withColumn("skill", F.when(F.col("baseline_mae_mw") != 0,
                                          1.0 - F.col("forecast_mae_mw") / F.col("baseline_mae_mw")))


def regional_accuracy(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Per region and day: accuracy and peaks of predicted and actual load summed over its areas.

    ``rows`` are the evaluation rows of one forecast per area and day; an hour
    that a forecast repeats counts once, with its mean prediction. Sums per
    region and hour combine before the shuffle, so a large region costs no more
    than a small one.
    """
    p, a = F.col("Predicted_Load_MW"), F.col("Actual_Load_MW")
    hourly = rows.groupBy("forecast_id", "area_id", "Date", "Hr_End").agg(F.avg(p).alias("p"), F.avg(a).alias("a"))
    # One row of each area and day carries the count of areas, so the rows are read once.
    first = F.row_number().over(Window.partitionBy("area_id", "Date").orderBy("Hr_End", "forecast_id")) == 1
    summed = (hourly.withColumn("first", first.cast("int")).join(areas.select("area_id", "region"), "area_id")
              .groupBy("region", "Date", "Hr_End")
              .agg(F.sum("p").alias("p"), F.sum("a").alias("a"), F.sum("first").alias("areas")))
    p, a, h = F.col("p"), F.col("a"), F.col("Hr_End")
    return summed.groupBy("region", "Date").agg(
        F.sum("areas").alias("areas"), F.count(F.lit(1)).alias("hours"), F.avg(F.abs(p - a)).alias("mae_mw"),
        F.avg(p - a).alias("bias_mw"), (100.0 * F.avg(F.when(a != 0, F.abs(p - a) / F.abs(a)))).alias("mape_percent"),
        F.max(p).alias("predicted_peak_mw"), F.max_by(h, F.struct(p, -h)).alias("predicted_peak_hour"),
        F.max(a).alias("actual_peak_mw"), F.max_by(h, F.struct(a, -h)).alias("actual_peak_hour"))
