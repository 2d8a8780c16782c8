"""Chronological train/validation/test splits and expanding-window folds.

The ordinal of a row inside its area is built in two levels so that no task
ever holds a whole area: rows are counted per (area, Date), a running sum over
that small day table gives each day's offset, and rows are numbered only
inside their day. The fold table is computed from per-area counts alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsight.session import written_once

TEST_FRACTION = 0.2
VAL_FRACTION = 0.2
# Order of rows inside an area; identical rows are interchangeable.
ROW_ORDER = ["Date", "Hr_End", "loaded_at", "System_Load", "Dry_Bulb", "Dew_Point"]


def _days(clean: DataFrame) -> DataFrame:
    """Per area and day: the rows of earlier days (``_offset``), and ``n`` rows of the area in all."""
    days = clean.groupBy("area_id", "Date").agg(F.count(F.lit(1)).alias("_day_rows"))
    earlier = Window.partitionBy("area_id").orderBy("Date").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("area_id")
    return days.select("area_id", "Date",
                       F.coalesce(F.sum("_day_rows").over(earlier), F.lit(0)).alias("_offset"),
                       F.sum("_day_rows").over(whole).alias("n"))


def _place_in_day() -> Column:
    return F.row_number().over(Window.partitionBy("area_id", "Date").orderBy(*ROW_ORDER[1:]))


def add_ordinal(clean: DataFrame) -> DataFrame:
    """Add ``ordinal`` 1..n per area in (Date, Hr_End, loaded_at, load, weather) order, and ``n``."""
    return (clean.withColumn("_rn", _place_in_day()).join(_days(clean), ["area_id", "Date"])
            .withColumn("ordinal", (F.col("_offset") + F.col("_rn")).cast("long"))
            .drop("_offset", "_rn"))


def split_sizes(n) -> tuple:
    """Column expressions for (n_test, n_val, n_train) of an area with n rows."""
    n_test = F.ceil(F.lit(TEST_FRACTION) * n)
    n_val = F.ceil(F.lit(VAL_FRACTION) * (n - n_test))
    return n_test, n_val, n - n_test - n_val


def chronological_split(clean: DataFrame) -> DataFrame:
    """Every clean row with ``ordinal`` and ``split`` (train / val / test), no shuffling of time.

    The last ceil(0.2 n) rows are test, the ceil(0.2 (n - n_test)) before them
    validation, the rest train. Areas whose train part would be empty are left
    out (see ``rejected_areas``).
    """
    rows = add_ordinal(clean)
    n = F.col("n")
    n_test, _, n_train = split_sizes(n)
    split = (F.when(F.col("ordinal") > n - n_test, F.lit("test"))
             .when(F.col("ordinal") > n_train, F.lit("val"))
             .otherwise(F.lit("train")))
    return rows.where(n_train > 0).withColumn("split", split).drop("n")


def train_rows(clean: DataFrame) -> DataFrame:
    """The rows that ``chronological_split`` puts into 'train', without their ordinals.

    Only the last training day of an area can be divided, so its rows alone are
    shuffled and put in order; those of earlier days stay where they are.
    """
    n_train = split_sizes(F.col("n"))[2]
    last = _days(clean).where(F.col("_offset") < n_train).groupBy("area_id").agg(
        F.max_by(F.struct(F.col("Date").alias("day"), (n_train - F.col("_offset")).alias("rows")), "_offset").alias("_last"))
    rows = clean.join(written_once(last, "last-training-days"), "area_id")
    divided = rows.where(F.col("Date") == F.col("_last.day")).withColumn("_rn", _place_in_day())
    return (rows.where(F.col("Date") < F.col("_last.day"))
            .unionByName(divided.where(F.col("_rn") <= F.col("_last.rows")).drop("_rn")).drop("_last"))


def rejected_areas(clean: DataFrame) -> DataFrame:
    """Areas too small to split (their train part would be empty), with their row count."""
    counts = clean.groupBy("area_id").agg(F.count(F.lit(1)).alias("n"))
    _, _, n_train = split_sizes(F.col("n"))
    return counts.where(n_train <= 0).withColumn("reason", F.lit("train_split_empty"))


def split_report(split_rows: DataFrame) -> DataFrame:
    """Per area and split: rows, share of the area's rows, target mean and population std, date range."""
    per_split = split_rows.groupBy("area_id", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("System_Load").alias("mean_load"),
        F.stddev_pop("System_Load").alias("std_load"),
        F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))
    area = Window.partitionBy("area_id")
    return per_split.select(
        "area_id", "split", "rows", (100.0 * F.col("rows") / F.sum("rows").over(area)).alias("pct"),
        "mean_load", "std_load", "first_date", "last_date")


def time_series_folds(split_rows: DataFrame, k: int = 3) -> DataFrame:
    """Expanding-window folds over each area's train rows (train ordinals are 1..n already).

    Fold i tests the block ending (k-i-1)*test_size rows before the end and
    trains on everything before it; test_size = floor(n / (k + 1)).
    """
    train = split_rows.where(F.col("split") == "train").groupBy("area_id").agg(
        F.count(F.lit(1)).alias("n"))
    size = F.floor(F.col("n") / (k + 1)).cast("long")
    folds = train.withColumn("test_size", size).where(F.col("test_size") > 0).select(
        "area_id", "n", "test_size", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"))
    train_end = F.col("n") - (F.lit(k) - F.col("fold")) * F.col("test_size")
    return folds.select(
        "area_id", F.col("fold").cast("int").alias("fold"), train_end.cast("long").alias("train_rows"),
        F.col("test_size").alias("test_rows"), (train_end + 1).cast("long").alias("test_first"),
        (train_end + F.col("test_size")).cast("long").alias("test_last"))


def fold_membership(split_rows: DataFrame, k: int = 3) -> DataFrame:
    """Train rows tagged with every (fold, role) they take part in: 'train' or 'test'."""
    folds = time_series_folds(split_rows, k)
    train = split_rows.where(F.col("split") == "train")
    joined = train.join(folds.select("area_id", "fold", "train_rows", "test_last"), "area_id")
    return (joined.where(F.col("ordinal") <= F.col("test_last"))
            .withColumn("role", F.when(F.col("ordinal") <= F.col("train_rows"), "train").otherwise("test"))
            .drop("train_rows", "test_last"))
