"""Model features: calendar and cyclic terms, thermodynamic terms, robust scaling, polynomial terms.

All features are native column expressions (whole-stage code generation); the
holiday calendar is the only join, against a table whose size is bounded by
the number of years present (16 rows per year at most), so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadsight.functions.calendar import cyclic, holiday_rows
from loadsight.session import written_once

# Base temperature (°F) for cooling and heating degree hours.
DEGREE_HOUR_BASE_F = 65.0
# Truncated heat-index coefficients: intercept, dry bulb, dew point, product.
FEELS_LIKE = (-42.379, 2.04901523, 10.14333127, -0.22475541)

# The twelve model features, in model order.
FEATURES = ["Dry_Bulb", "Dew_Point", "Is_Weekend", "Is_Holiday", "Hour_Sin", "Hour_Cos",
            "Month_Sin", "Month_Cos", "CDH", "HDH", "Temp_Squared", "Feels_Like"]
# The notebook variant keeps Month, DayOfWeek and Hour as features too (15 columns).
FULL_FEATURES = ["Dry_Bulb", "Dew_Point", "Month", "DayOfWeek", "Is_Weekend", "Hour", "Is_Holiday", "Hour_Sin",
                 "Hour_Cos", "Month_Sin", "Month_Cos", "CDH", "HDH", "Temp_Squared", "Feels_Like"]
CALENDAR_COLUMNS = ["Month", "DayOfWeek", "Is_Weekend", "Hour", "Is_Holiday",
                    "Hour_Sin", "Hour_Cos", "Month_Sin", "Month_Cos"]


def holiday_calendar(dated: DataFrame, date_col: str = "Date") -> DataFrame:
    """Federal holidays (with observed days) for every year present in ``dated``."""
    years = dated.select(F.year(date_col).alias("year")).distinct()
    return holiday_rows(years)


def add_calendar_features(df: DataFrame, holidays: DataFrame | None = None) -> DataFrame:
    """Month, weekday (Monday 0), weekend flag, hour, holiday flag and cyclic hour/month terms."""
    if holidays is None:
        holidays = holiday_calendar(df)
    days = holidays.select(F.col("holiday_date").alias("_hday")).distinct()
    flagged = df.join(F.broadcast(days), F.col("Date") == F.col("_hday"), "left")
    hour_sin, hour_cos = cyclic(F.col("Hour"), 24)
    month_sin, month_cos = cyclic(F.col("Month"), 12)
    return (flagged
            .withColumn("Month", F.month("Date"))
            .withColumn("DayOfWeek", F.weekday("Date"))
            .withColumn("Is_Weekend", (F.col("DayOfWeek") >= 5).cast("int"))
            .withColumn("Hour", F.col("Hr_End").cast("int"))
            .withColumn("Is_Holiday", F.col("_hday").isNotNull().cast("int"))
            .withColumn("Hour_Sin", hour_sin).withColumn("Hour_Cos", hour_cos)
            .withColumn("Month_Sin", month_sin).withColumn("Month_Cos", month_cos)
            .drop("_hday"))


def thermal_terms(t: Column, d: Column) -> dict[str, Column]:
    """Cooling/heating degree hours, squared temperature and the truncated heat index."""
    a, b, c, e = FEELS_LIKE
    return {
        "CDH": F.greatest(F.lit(0.0), t - F.lit(DEGREE_HOUR_BASE_F)),
        "HDH": F.greatest(F.lit(0.0), F.lit(DEGREE_HOUR_BASE_F) - t),
        "Temp_Squared": t * t,
        "Feels_Like": F.lit(a) + F.lit(b) * t + F.lit(c) * d + F.lit(e) * t * d,
    }


def add_feature_columns(calendar_rows: DataFrame) -> DataFrame:
    """The twelve features as columns (CDH, HDH, Temp_Squared, Feels_Like added)."""
    out = calendar_rows
    for name, expr in thermal_terms(F.col("Dry_Bulb"), F.col("Dew_Point")).items():
        out = out.withColumn(name, expr)
    return out


def feature_array(prefix: str = "", variant: str = "model") -> Column:
    """The features in model order as array<double>: twelve, or fifteen for ``variant="full"``."""
    names = FULL_FEATURES if variant == "full" else FEATURES
    return F.array(*[F.col(prefix + c).cast("double") for c in names])


def coarse_feature_array() -> Column:
    """The twelve features in model order, with both temperatures rounded to whole degrees."""
    t, d = F.round("Dry_Bulb"), F.round("Dew_Point")
    rounded = {"Dry_Bulb": t, "Dew_Point": d, **thermal_terms(t, d)}
    return F.array(*[rounded.get(c, F.col(c)).cast("double") for c in FEATURES])


def feature_matrix(calendar_rows: DataFrame) -> DataFrame:
    """Per row: area_id, Date, Hr_End, the twelve features as an array and the load label."""
    return add_feature_columns(calendar_rows).select(
        "area_id", "Date", "Hr_End", feature_array().alias("features"),
        F.col("System_Load").alias("label"))


def robust_scaler_fit(train_features: DataFrame) -> DataFrame:
    """Per area and feature: q25, median, q75 (exact, interpolated) and scale = IQR (0 -> 1).

    ``train_features`` has area_id and the twelve feature columns. The exact
    ``percentile`` aggregate combines value counts map-side; its state per
    (area, feature) is bounded by the number of distinct feature values, which
    the sensors' precision (0.1 °F) and the calendar fix, not by row count.
    """
    qs = [0.25, 0.5, 0.75]
    agg = train_features.groupBy("area_id").agg(
        *[F.percentile(F.col(c).cast("double"), qs).alias(c) for c in FEATURES])
    long = agg.select("area_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("q")) for c in FEATURES])).alias("f"))
    q25, median, q75 = (F.col("f.q")[i] for i in range(3))
    iqr = q75 - q25
    return long.select("area_id", F.col("f.feature").alias("feature"), q25.alias("q25"), median.alias("median"),
                       q75.alias("q75"), F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("scale"))


def scaler_arrays(scaler: DataFrame) -> DataFrame:
    """One row per area with median and scale arrays in feature order."""
    order = F.array_position(F.array(*[F.lit(c) for c in FEATURES]), F.col("feature"))
    packed = scaler.groupBy("area_id").agg(
        F.array_sort(F.collect_list(F.struct(order.alias("i"), "median", "scale"))).alias("_s"))
    return packed.select("area_id", F.transform("_s", lambda s: s["median"]).alias("_median"),
                         F.transform("_s", lambda s: s["scale"]).alias("_scale"))


def apply_scaler(rows: DataFrame, scaler: DataFrame, features_col: str = "features") -> DataFrame:
    """Add ``scaled`` = (x - median) / scale per feature, with the area's fitted scaler.

    The scaler has one row per area (12 medians and scales). It is stored first, so Spark
    knows its size: up to the broadcast threshold the rows are joined where they are.
    """
    arrays = written_once(scaler_arrays(scaler), "scalers")
    joined = rows.join(arrays, "area_id")
    scaled = F.transform(F.col(features_col),
                         lambda x, i: (x - F.element_at("_median", i + 1)) / F.element_at("_scale", i + 1))
    return joined.withColumn("scaled", scaled).drop("_median", "_scale")


def polynomial_terms(x: Column, width: int = len(FEATURES)) -> Column:
    """Degree-two expansion without bias: x1..xk, then xi*xj for i <= j ordered by i then j."""
    items = [x.getItem(i) for i in range(width)]
    products = [items[i] * items[j] for i in range(width) for j in range(i, width)]
    return F.array(*items, *products)
