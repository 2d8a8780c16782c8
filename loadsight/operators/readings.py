"""Raw hourly readings: hour scrub, cleaning with an audit, profiles and revision handling.

Cleaning keeps every surviving row as often as it was delivered (repeated days,
revisions and both fall-back hours stay); jobs that need one value per hour use
``latest_hourly_values``, which keeps each area's latest revision of an hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadsight.functions.hours import hour_ending_digits
from loadsight.session import written_once

# Columns a landed yearly file may carry, in the fixed order they are kept.
ALLOWED_COLUMNS = ["Date", "Hr_End", "Dry_Bulb", "Dew_Point", "System_Load"]
# Physically plausible system load in MW (inclusive bounds).
LOAD_MIN_MW = 5000.0
LOAD_MAX_MW = 35000.0

CLEAN_COLUMNS = ["area_id", "region", *ALLOWED_COLUMNS]
HOUR_KEY = ["area_id", "Date", "Hr_End"]
TASK_ROWS = 500_000  # readings that one task holds in memory


def purge_leakage(raw: DataFrame, keys: tuple[str, ...] = ("area_id", "region")) -> tuple[DataFrame, int]:
    """Keep the key columns and the allow-listed columns that exist, in allow-list order.

    Returns the projected frame and how many columns were dropped (any other
    column could leak information the model must not see).
    """
    keep = [c for c in keys if c in raw.columns] + [c for c in ALLOWED_COLUMNS if c in raw.columns]
    return raw.select(*keep), len(raw.columns) - len(keep)


def _checked_hour(raw_hour: Column) -> Column:
    parsed = hour_ending_digits(raw_hour)
    return F.when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit("Hr_End without any digit: '"),
                                         F.coalesce(raw_hour, F.lit("<null>")), F.lit("'"))))\
        .otherwise(parsed)


def _in_range(load: Column) -> Column:
    # NaN compares above every number, so the two-sided test also drops NaN; null drops too.
    return (load >= F.lit(LOAD_MIN_MW)) & (load <= F.lit(LOAD_MAX_MW))


def _present(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def clean_readings(raw: DataFrame, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """Clean training rows: scrubbed hour, load in [5000, 35000], no null/NaN weather.

    The whole job fails when an hour text has no digit. ``extra_cols`` carries
    more raw columns through (e.g. ``loaded_at`` for ordering and revisions).
    """
    hour = _checked_hour(F.col("Hr_End"))
    good = _in_range(F.col("System_Load")) & _present(F.col("Dry_Bulb")) & _present(F.col("Dew_Point"))
    # One condition: a load filter of its own would reach the scan, and bad hours in skipped row groups would go unseen.
    kept = raw.where(F.when(hour.isNull(), F.lit(False)).otherwise(good))
    cols = [F.col("area_id"), F.col("region"), F.col("Date"), hour_ending_digits(F.col("Hr_End")).alias("Hr_End"),
            F.col("Dry_Bulb"), F.col("Dew_Point"), F.col("System_Load")]
    return kept.select(*cols, *[F.col(c) for c in extra_cols])


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per area: initial rows, removed by the range test, removed by the missing test, final, retention %."""
    in_range = _in_range(F.col("System_Load"))
    complete = _present(F.col("Dry_Bulb")) & _present(F.col("Dew_Point"))
    hour = _checked_hour(F.col("Hr_End"))
    audit = raw.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("initial_rows"),
        F.sum(F.when(hour.isNull(), 1).otherwise(0)).alias("bad_hours"),
        F.count_if(~F.coalesce(in_range, F.lit(False))).alias("removed_range"),
        F.count_if(F.coalesce(in_range, F.lit(False)) & ~complete).alias("removed_missing"),
        F.count_if(F.coalesce(in_range, F.lit(False)) & complete).alias("final_rows"),
    )
    return audit.select(
        "area_id", "initial_rows", "bad_hours", "removed_range", "removed_missing", "final_rows",
        F.when(F.col("initial_rows") > 0, 100.0 * F.col("final_rows") / F.col("initial_rows"))
        .otherwise(F.lit(0.0)).alias("retention_percent"))


def hour_ending_values(raw: DataFrame) -> DataFrame:
    """Every distinct raw hour text, how it parses, how often it occurs, and whether it is 1..24."""
    return (raw.groupBy(F.col("Hr_End").alias("raw_hr_end"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("raw_hr_end", hour_ending_digits(F.col("raw_hr_end")).alias("parsed"), "rows")
            .withColumn("in_range", F.coalesce(F.col("parsed").between(1, 24), F.lit(False)))
            .select("raw_hr_end", "parsed", "rows", "in_range"))


def target_stats(clean: DataFrame) -> DataFrame:
    """Per area: rows, min, max, mean and population std of the load target."""
    return clean.groupBy("area_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("System_Load").alias("min_load"),
        F.max("System_Load").alias("max_load"),
        F.avg("System_Load").alias("mean_load"),
        F.stddev_pop("System_Load").alias("std_load"))


def dealt_by_hour(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` with those of one area and hour in one partition, and at most about ``TASK_ROWS`` of ``count`` rows in each.

    Spark would merge partitions by their compressed size, and readings take many times that in memory.
    """
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // TASK_ROWS))
    return rows.repartition(tasks, *HOUR_KEY)


def readings_overview(raw: DataFrame) -> DataFrame:
    """Per area: rows, column count, date range and exactly repeated rows (all columns compared)."""
    # Grouping on every column treats null = null and NaN = NaN, as a duplicate test should.
    different = dealt_by_hour(raw.where(F.col("area_id").isNotNull()), raw.count()).groupBy(*raw.columns).agg(
        F.count(F.lit(1)).alias("_copies"))
    return different.groupBy("area_id").agg(
        F.sum("_copies").alias("rows"), F.lit(len(raw.columns)).alias("columns"), F.min("Date").alias("first_date"),
        F.max("Date").alias("last_date"), (F.sum("_copies") - F.count(F.lit(1))).alias("duplicate_rows"))


def missing_by_column(raw: DataFrame) -> DataFrame:
    """Null count and percent per column (NaN is a value here), columns with any nulls, most first."""
    counts = raw.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    stacked = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing")) for c in raw.columns])).alias("m"))
    return (stacked.select("m.column_name", "m.missing",
                           (100.0 * F.col("m.missing") / F.col("_rows")).alias("pct"))
            .where(F.col("missing") > 0)
            .orderBy(F.col("missing").desc(), F.col("column_name")))


def load_vs_temperature(clean: DataFrame) -> DataFrame:
    """Rows and mean/min/max load per area and whole degree of dry-bulb temperature."""
    return (clean.withColumn("degree", F.floor("Dry_Bulb").cast("int"))
            .groupBy("area_id", "degree").agg(
                F.count(F.lit(1)).alias("rows"), F.avg("System_Load").alias("mean_load"),
                F.min("System_Load").alias("min_load"), F.max("System_Load").alias("max_load")))


def equal_width_histogram(df: DataFrame, group_cols: list[str], value_col: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram per group between min and max; last bin closed; empty bins kept.

    Counting happens per (group, bin) with map-side combining; only the
    per-group min/max table is joined back, so no group is gathered.
    """
    vals = df.select(*group_cols, F.col(value_col).alias("_x")).where(F.col("_x").isNotNull())
    bounds = written_once(vals.groupBy(*group_cols).agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi")), "value-bounds")
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    binned = vals.join(bounds, group_cols).select(
        *group_cols,
        F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("_x") - F.col("_lo")) / width).cast("int") + 1, F.lit(bins)))
        .alias("bin"))
    counts = binned.groupBy(*group_cols, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(*group_cols, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, [*group_cols, "bin"], "left")
            .select(*group_cols, "bin",
                    (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_low"),
                    (F.col("_lo") + F.col("bin") * width).alias("bin_high"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def load_distributions(clean: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histograms of clean load and of dry-bulb temperature over all areas."""
    long = clean.select(F.explode(F.array(
        F.struct(F.lit("System_Load").alias("variable"), F.col("System_Load").alias("value")),
        F.struct(F.lit("Dry_Bulb").alias("variable"), F.col("Dry_Bulb").alias("value")))).alias("v"))
    long = long.select("v.variable", "v.value")
    return equal_width_histogram(long, ["variable"], "value", bins)


def latest_hourly_values(clean: DataFrame, count: int) -> DataFrame:
    """One load per (area, Date, Hr_End): mean over the rows with that hour's latest loaded_at.

    Exact repeats and same-time fall-back rows average; the region is that of
    the kept rows (the greatest, should they disagree). ``count`` is the number
    of rows, or more. They are shuffled once on the hour key and sorted once:
    deliveries are summed in that order, and the latest of each hour is kept.
    """
    per_delivery = dealt_by_hour(clean.where(F.col("loaded_at").isNotNull()), count).groupBy(*HOUR_KEY, "loaded_at").agg(
        F.max("region").alias("region"), F.avg("System_Load").alias("load_mw"))
    latest = per_delivery.groupBy(*HOUR_KEY).agg(F.max_by(F.struct("region", "load_mw"), "loaded_at").alias("_latest"))
    return latest.select(*HOUR_KEY, "_latest.region", "_latest.load_mw")


def region_hourly_load(hourly: DataFrame) -> DataFrame:
    """Per region, Date and Hr_End: number of areas, total and mean of their latest hourly values."""
    return hourly.groupBy("region", "Date", "Hr_End").agg(
        F.count(F.lit(1)).alias("areas"), F.sum("load_mw").alias("total_load_mw"),
        F.avg("load_mw").alias("mean_load_mw"))


def daily_peak_history(hourly: DataFrame) -> DataFrame:
    """Per area and day: hours, peak and its hour (earliest on ties), minimum, energy, load factor."""
    daily = hourly.groupBy("area_id", "Date").agg(
        F.count(F.lit(1)).alias("hours"),
        F.max_by(F.struct("load_mw", "Hr_End"),
                 F.struct(F.col("load_mw"), -F.col("Hr_End"))).alias("_peak"),
        F.min("load_mw").alias("min_mw"),
        F.sum("load_mw").alias("energy_mwh"),
        F.avg("load_mw").alias("_mean"))
    return daily.select(
        "area_id", "Date", "hours", F.col("_peak.load_mw").alias("peak_mw"),
        F.col("_peak.Hr_End").alias("peak_hour"), "min_mw", "energy_mwh",
        F.when(F.col("_peak.load_mw") > 0, F.col("_mean") / F.col("_peak.load_mw")).alias("load_factor"))


def lag48_load(clean: DataFrame) -> DataFrame:
    """Each clean row with the mean load of the same area and hour two days earlier (null if none).

    A self-join on (area, Date - 2, Hr_End) after pre-aggregating the earlier
    side to one row per key; a missing hour never shifts the match, unlike a
    row-count lag.
    """
    earlier = (clean.groupBy("area_id", "Date", "Hr_End").agg(F.avg("System_Load").alias("load_lag48"))
               .withColumn("Date", F.date_add("Date", 2)))
    return (clean.select("area_id", "Date", "Hr_End", "System_Load")
            .join(earlier, ["area_id", "Date", "Hr_End"], "left")
            .select("area_id", "Date", "Hr_End", "System_Load", "load_lag48"))



def load_temperature_grid(clean: DataFrame, bins: int = 50) -> DataFrame:
    """Rows per pair of equal-width temperature and load bins, with the bins' lower edges and the share of all rows."""
    edges = written_once(clean.agg(F.min("Dry_Bulb").alias("temp_from"), F.max("Dry_Bulb").alias("temp_to"),
                                   F.min("System_Load").alias("load_from"), F.max("System_Load").alias("load_to"),
                                   F.count("*").alias("all_rows")), "value-bounds")

    def width(name: str) -> Column:
        return (F.col(f"{name}_to") - F.col(f"{name}_from")) / F.lit(float(bins))

    def bin_of(value: str, name: str) -> Column:
        place = F.floor((F.col(value) - F.col(f"{name}_from")) / width(name)).cast("int") + 1
        return F.when(F.col(f"{name}_from") == F.col(f"{name}_to"), 1).otherwise(F.least(place, F.lit(bins)))

    # The edges are a single row.
    placed = clean.crossJoin(F.broadcast(edges)).groupBy(
        bin_of("Dry_Bulb", "temp").alias("temp_bin"), bin_of("System_Load", "load").alias("load_bin")).agg(F.count("*").alias("rows"))
    return placed.crossJoin(F.broadcast(edges)).select(
        "temp_bin", "load_bin", *((F.col(f"{x}_from") + (F.col(f"{x}_bin") - 1) * width(x)).alias(f"{x}_low") for x in ("temp", "load")),
        "rows", (F.col("rows") / F.col("all_rows")).alias("share"))
