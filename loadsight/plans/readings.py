"""Jobs over raw hourly readings: cleaning, profiles, features, splits, scaling, drift.

Each public function takes (spark, tables_dir) and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the stored
tables (registered as views under their names); the tests compare both.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadsight.operators import drift, features, readings, splits
from loadsight.session import use_utc, work_root
from loadsight.sources import landing
from loadsight.sources.tables import read_table, table_path


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "load_readings")


def _clean(spark: SparkSession, tables_dir: str, extra=("loaded_at",)) -> DataFrame:
    return readings.clean_readings(_raw(spark, tables_dir), extra_cols=tuple(extra))


def _split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return splits.chronological_split(_clean(spark, tables_dir))


def _with_features(rows: DataFrame, clean: DataFrame) -> DataFrame:
    """``rows`` with calendar and feature columns, holidays from the clean rows' years."""
    return features.add_feature_columns(features.add_calendar_features(rows, features.holiday_calendar(clean)))


def _split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return _with_features(splits.chronological_split(clean), clean)


def _fitted_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return features.robust_scaler_fit(_with_features(splits.train_rows(clean), clean))


def _scaled(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _split_features(spark, tables_dir)
    with_array = rows.select("area_id", "ordinal", "split", features.feature_array().alias("features"),
                             features.coarse_feature_array().alias("cell"), F.col("System_Load").alias("label"))
    return features.apply_scaler(with_array, _fitted_scaler(spark, tables_dir))


# ---------------------------------------------------------------- cleaning

CLEAN_SQL_FRAGMENT = """
    SELECT area_id, region, Date,
           TRY_CAST(NULLIF(regexp_replace(Hr_End, '[^0-9]', '', 'g'), '') AS INTEGER) AS Hr_End,
           Dry_Bulb, Dew_Point, System_Load, loaded_at
    FROM load_readings
    WHERE System_Load >= 5000 AND System_Load <= 35000
      AND Dry_Bulb IS NOT NULL AND NOT isnan(Dry_Bulb)
      AND Dew_Point IS NOT NULL AND NOT isnan(Dew_Point)
"""

CLEAN_LOAD_HISTORY_SQL = f"""
SELECT area_id, region, Date, Hr_End, Dry_Bulb, Dew_Point, System_Load FROM ({CLEAN_SQL_FRAGMENT})
"""


def clean_load_history(spark: SparkSession, tables_dir: str, audit_dir: str | None = None) -> DataFrame:
    """Clean training rows from raw readings; the audit of each area is written to ``audit_dir`` if one is given."""
    if audit_dir is not None:
        cleaning_audit(spark, tables_dir).write.parquet(audit_dir)
    return _clean(spark, tables_dir, extra=())


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area counts of each cleaning step, written beside the clean rows."""
    return readings.cleaning_audit(_raw(spark, tables_dir))


HOUR_ENDING_VALUES_SQL = """
SELECT Hr_End AS raw_hr_end,
       TRY_CAST(NULLIF(regexp_replace(Hr_End, '[^0-9]', '', 'g'), '') AS INTEGER) AS parsed,
       count(*) AS rows,
       coalesce(TRY_CAST(NULLIF(regexp_replace(Hr_End, '[^0-9]', '', 'g'), '') AS INTEGER) BETWEEN 1 AND 24, false)
         AS in_range
FROM load_readings GROUP BY Hr_End
"""


def hour_ending_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of the hour scrub: each raw hour text, its parsed value, frequency and range flag."""
    return readings.hour_ending_values(_raw(spark, tables_dir))


TARGET_STATS_SQL = f"""
SELECT area_id, count(*) AS rows, min(System_Load) AS min_load, max(System_Load) AS max_load,
       avg(System_Load) AS mean_load, stddev_pop(System_Load) AS std_load
FROM ({CLEAN_SQL_FRAGMENT}) GROUP BY area_id
"""


def target_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area statistics of the load target over clean rows."""
    return readings.target_stats(_clean(spark, tables_dir, extra=()))


# ---------------------------------------------------------------- profiles

READINGS_OVERVIEW_SQL = """
WITH d AS (SELECT area_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM load_readings) GROUP BY area_id)
SELECT r.area_id, count(*) AS rows, 9 AS columns, min(Date) AS first_date, max(Date) AS last_date,
       count(*) - any_value(d.distinct_rows) AS duplicate_rows
FROM load_readings r JOIN d USING (area_id) GROUP BY r.area_id
"""


def readings_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-area profile of raw readings: rows, columns, date range, exact repeats."""
    return readings.readings_overview(_raw(spark, tables_dir))


MISSING_BY_COLUMN_SQL = """
WITH c AS (
  SELECT count(*) AS n,
    count(*) - count(area_id) AS area_id, count(*) - count(region) AS region, count(*) - count(Date) AS "Date",
    count(*) - count(Hr_End) AS Hr_End, count(*) - count(Dry_Bulb) AS Dry_Bulb,
    count(*) - count(Dew_Point) AS Dew_Point, count(*) - count(System_Load) AS System_Load,
    count(*) - count(source_file) AS source_file, count(*) - count(loaded_at) AS loaded_at
  FROM load_readings)
SELECT column_name, missing, 100.0 * missing / n AS pct FROM (
  UNPIVOT c ON area_id, region, "Date", Hr_End, Dry_Bulb, Dew_Point, System_Load, source_file, loaded_at
  INTO NAME column_name VALUE missing)
WHERE missing > 0
"""


def missing_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and percent for every column of the raw readings that has nulls."""
    return readings.missing_by_column(_raw(spark, tables_dir))


LOAD_VS_TEMPERATURE_SQL = f"""
SELECT area_id, CAST(floor(Dry_Bulb) AS INTEGER) AS degree, count(*) AS rows, avg(System_Load) AS mean_load,
       min(System_Load) AS min_load, max(System_Load) AS max_load
FROM ({CLEAN_SQL_FRAGMENT}) GROUP BY ALL
"""


def load_vs_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean clean load per area and whole degree of temperature (the U-shaped curve)."""
    return readings.load_vs_temperature(_clean(spark, tables_dir, extra=()))


LOAD_DISTRIBUTIONS_SQL = f"""
WITH v AS (
  SELECT 'System_Load' AS variable, System_Load AS x FROM ({CLEAN_SQL_FRAGMENT})
  UNION ALL SELECT 'Dry_Bulb', Dry_Bulb FROM ({CLEAN_SQL_FRAGMENT})),
b AS (SELECT variable, min(x) AS lo, max(x) AS hi FROM v GROUP BY variable),
c AS (SELECT v.variable,
        CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 50.0)) AS INTEGER) + 1, 50) END AS bin,
        count(*) AS cnt
      FROM v JOIN b USING (variable) GROUP BY ALL)
SELECT b.variable, g.bin, lo + (g.bin - 1) * ((hi - lo) / 50.0) AS bin_low, lo + g.bin * ((hi - lo) / 50.0) AS bin_high,
       coalesce(c.cnt, 0) AS count
FROM b CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 51)) g
LEFT JOIN c ON c.variable = b.variable AND c.bin = g.bin
"""


def load_distributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50-bin equal-width histograms of clean load and dry-bulb temperature."""
    return readings.load_distributions(_clean(spark, tables_dir, extra=()))


LOAD_TEMPERATURE_GRID_SQL = f"""
WITH v AS ({CLEAN_SQL_FRAGMENT}),
b AS (SELECT min(Dry_Bulb) AS t0, (max(Dry_Bulb) - min(Dry_Bulb)) / 50.0 AS tw, min(System_Load) AS l0,
        (max(System_Load) - min(System_Load)) / 50.0 AS lw, count(*) AS n FROM v),
p AS (SELECT CASE WHEN tw = 0 THEN 1 ELSE least(CAST(floor((Dry_Bulb - t0) / tw) AS INTEGER) + 1, 50) END AS temp_bin,
        CASE WHEN lw = 0 THEN 1 ELSE least(CAST(floor((System_Load - l0) / lw) AS INTEGER) + 1, 50) END AS load_bin, b.* FROM v, b)
SELECT temp_bin, load_bin, any_value(t0 + (temp_bin - 1) * tw) AS temp_low, any_value(l0 + (load_bin - 1) * lw) AS load_low,
  count(*) AS rows, count(*) / any_value(n) AS share
FROM p GROUP BY temp_bin, load_bin
"""


def load_temperature_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Density of clean hours over temperature and load together, in 50 by 50 bins."""
    return readings.load_temperature_grid(_clean(spark, tables_dir, extra=()))


# ---------------------------------------------------------------- hourly values

LATEST_HOURLY_SQL = f"""
WITH c AS ({CLEAN_SQL_FRAGMENT}),
m AS (SELECT area_id, Date, Hr_End, max(loaded_at) AS latest FROM c GROUP BY ALL)
SELECT c.area_id, c.Date, c.Hr_End, max(c.region) AS region, avg(c.System_Load) AS load_mw
FROM c JOIN m ON c.area_id = m.area_id AND c.Date = m.Date AND c.Hr_End = m.Hr_End AND c.loaded_at = m.latest
GROUP BY c.area_id, c.Date, c.Hr_End
"""

REGION_HOURLY_LOAD_SQL = f"""
SELECT region, Date, Hr_End, count(*) AS areas, sum(load_mw) AS total_load_mw, avg(load_mw) AS mean_load_mw
FROM ({LATEST_HOURLY_SQL}) GROUP BY ALL
"""


def _latest_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.latest_hourly_values(_clean(spark, tables_dir), _raw(spark, tables_dir).count())


def region_hourly_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total and mean load per region and hour over each area's latest revision of the hour."""
    return readings.region_hourly_load(_latest_hourly(spark, tables_dir))


DAILY_PEAK_HISTORY_SQL = f"""
SELECT area_id, Date, count(*) AS hours,
       max(load_mw) AS peak_mw, arg_max(Hr_End, (load_mw, -Hr_End)) AS peak_hour,
       min(load_mw) AS min_mw, sum(load_mw) AS energy_mwh,
       CASE WHEN max(load_mw) > 0 THEN avg(load_mw) / max(load_mw) END AS load_factor
FROM ({LATEST_HOURLY_SQL}) GROUP BY area_id, Date
"""


def daily_peak_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per area and day: actual peak and its hour, minimum, energy and load factor."""
    return readings.daily_peak_history(_latest_hourly(spark, tables_dir))


LAG48_LOAD_FEATURE_SQL = f"""
WITH c AS ({CLEAN_SQL_FRAGMENT}),
e AS (SELECT area_id, Date + INTERVAL 2 DAY AS d2, Hr_End, avg(System_Load) AS load_lag48 FROM c GROUP BY ALL)
SELECT c.area_id, c.Date, c.Hr_End, c.System_Load, e.load_lag48
FROM c LEFT JOIN e ON c.area_id = e.area_id AND CAST(e.d2 AS DATE) = c.Date AND c.Hr_End = e.Hr_End
"""


def lag48_load_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean reading with the load of the same hour two days earlier."""
    return readings.lag48_load(_clean(spark, tables_dir, extra=()))


# ---------------------------------------------------------------- calendar and features

HOLIDAYS_OF_YEARS_SQL = """
fixed(name, m, d, since) AS (VALUES ('New Year''s Day', 1, 1, 0),
  ('Juneteenth National Independence Day', 6, 19, 2021), ('Independence Day', 7, 4, 0), ('Veterans Day', 11, 11, 0),
  ('Christmas Day', 12, 25, 0)),
fx AS (SELECT make_date(year, m, d) AS day, name, year FROM y, fixed WHERE year >= since),
obs AS (SELECT CASE WHEN isodow(day) = 6 THEN day - 1 ELSE day + 1 END AS day, name || ' (observed)' AS name, year
        FROM fx WHERE isodow(day) IN (6, 7)),
wk(name, m, wd, nth) AS (VALUES ('Martin Luther King Jr. Day', 1, 0, 3), ('Washington''s Birthday', 2, 0, 3),
  ('Memorial Day', 5, 0, -1), ('Labor Day', 9, 0, 1), ('Columbus Day', 10, 0, 2), ('Thanksgiving', 11, 3, 4)),
wkd AS (SELECT CASE WHEN nth > 0
          THEN make_date(year, m, 1) + CAST((wd - (isodow(make_date(year, m, 1)) - 1) + 7) % 7 + 7 * (nth - 1) AS INT)
          ELSE last_day(make_date(year, m, 1)) - CAST(((isodow(last_day(make_date(year, m, 1))) - 1) - wd + 7) % 7 AS INT)
        END AS day, name, year FROM y, wk),
holidays AS (SELECT CAST(day AS DATE) AS holiday_date, name, CAST(year AS INTEGER) AS year
             FROM (SELECT * FROM fx UNION ALL SELECT * FROM obs UNION ALL SELECT * FROM wkd))
"""

HOLIDAY_CALENDAR_SQL = f"""
WITH y AS (SELECT DISTINCT CAST(year(Date) AS INTEGER) AS year FROM ({CLEAN_SQL_FRAGMENT})),
{HOLIDAYS_OF_YEARS_SQL}
SELECT holiday_date, name, year FROM holidays
"""

CALENDAR_ROWS_SQL = f"""
WITH c AS ({CLEAN_SQL_FRAGMENT}),
y AS (SELECT DISTINCT CAST(year(Date) AS INTEGER) AS year FROM c),
{HOLIDAYS_OF_YEARS_SQL},
hd AS (SELECT DISTINCT holiday_date FROM holidays)
SELECT c.*, CAST(month(c.Date) AS INTEGER) AS Month, CAST(isodow(c.Date) - 1 AS INTEGER) AS DayOfWeek,
  CAST(isodow(c.Date) - 1 >= 5 AS INTEGER) AS Is_Weekend, c.Hr_End AS Hour,
  CAST(hd.holiday_date IS NOT NULL AS INTEGER) AS Is_Holiday,
  sin(2 * pi() * c.Hr_End / 24) AS Hour_Sin, cos(2 * pi() * c.Hr_End / 24) AS Hour_Cos,
  sin(2 * pi() * month(c.Date) / 12) AS Month_Sin, cos(2 * pi() * month(c.Date) / 12) AS Month_Cos
FROM c LEFT JOIN hd ON hd.holiday_date = c.Date
"""

CALENDAR_FEATURES_SQL = f"""
SELECT area_id, Date, Hr_End, System_Load, Dry_Bulb, Dew_Point, Month, DayOfWeek, Is_Weekend, Hour, Is_Holiday,
  Hour_Sin, Hour_Cos, Month_Sin, Month_Cos FROM ({CALENDAR_ROWS_SQL})
"""

FEATURE_LIST_SQL = """[Dry_Bulb, Dew_Point, CAST(Is_Weekend AS DOUBLE), CAST(Is_Holiday AS DOUBLE), Hour_Sin, Hour_Cos,
  Month_Sin, Month_Cos, greatest(0.0, Dry_Bulb - 65), greatest(0.0, 65 - Dry_Bulb), Dry_Bulb * Dry_Bulb,
  -42.379 + 2.04901523 * Dry_Bulb + 10.14333127 * Dew_Point - 0.22475541 * Dry_Bulb * Dew_Point]"""

FEATURE_MATRIX_SQL = f"""
SELECT area_id, Date, Hr_End, {FEATURE_LIST_SQL} AS features, System_Load AS label FROM ({CALENDAR_ROWS_SQL})
"""


def holiday_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Federal holidays with observed days for every year in the clean readings."""
    return features.holiday_calendar(_clean(spark, tables_dir, extra=()))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings with month, weekday, weekend, hour, holiday and cyclic terms."""
    clean = _clean(spark, tables_dir, extra=())
    out = features.add_calendar_features(clean, features.holiday_calendar(clean))
    return out.select("area_id", "Date", "Hr_End", "System_Load", "Dry_Bulb", "Dew_Point",
                      *features.CALENDAR_COLUMNS)


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twelve model features and the load label per clean reading."""
    clean = _clean(spark, tables_dir, extra=())
    return features.feature_matrix(features.add_calendar_features(clean, features.holiday_calendar(clean)))


# ---------------------------------------------------------------- splits

CHRONOLOGICAL_SPLIT_SQL = f"""
WITH c AS ({CLEAN_SQL_FRAGMENT}),
o AS (SELECT *, row_number() OVER (PARTITION BY area_id
        ORDER BY Date, Hr_End, loaded_at, System_Load, Dry_Bulb, Dew_Point) AS ordinal,
        count(*) OVER (PARTITION BY area_id) AS n FROM c),
s AS (SELECT *, CAST(ceil(0.2::DOUBLE * n) AS BIGINT) AS n_test FROM o),
t AS (SELECT *, CAST(ceil(0.2::DOUBLE * (n - n_test)) AS BIGINT) AS n_val FROM s)
SELECT area_id, ordinal, Date, Hr_End, System_Load,
       CASE WHEN ordinal > n - n_test THEN 'test' WHEN ordinal > n - n_test - n_val THEN 'val' ELSE 'train' END
         AS split
FROM t WHERE n - n_test - n_val > 0
"""


def chronological_split(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Each clean row with its ordinal in time and its split (train/val/test).

    Areas too small to split have no rows; they are written to ``rejects_dir``
    with their number of rows and the reason, if one is given.
    """
    if rejects_dir is not None:
        splits.rejected_areas(_clean(spark, tables_dir)).write.parquet(rejects_dir)
    return _split(spark, tables_dir).select("area_id", "ordinal", "Date", "Hr_End", "System_Load", "split")


SPLIT_REPORT_SQL = f"""
SELECT area_id, split, count(*) AS rows, 100.0 * count(*) / sum(count(*)) OVER (PARTITION BY area_id) AS pct,
       avg(System_Load) AS mean_load, stddev_pop(System_Load) AS std_load,
       min(Date) AS first_date, max(Date) AS last_date
FROM ({CHRONOLOGICAL_SPLIT_SQL}) GROUP BY area_id, split
"""


def split_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, share, target mean/std and date range per area and split."""
    return splits.split_report(_split(spark, tables_dir))


TIME_SERIES_FOLDS_SQL = f"""
WITH n AS (SELECT area_id, count(*) AS n, CAST(floor(count(*) / 4) AS BIGINT) AS ts
           FROM ({CHRONOLOGICAL_SPLIT_SQL}) WHERE split = 'train' GROUP BY area_id)
SELECT area_id, CAST(f AS INTEGER) AS fold, n - (3 - f) * ts AS train_rows, ts AS test_rows,
       n - (3 - f) * ts + 1 AS test_first, n - (3 - f - 1) * ts AS test_last
FROM n CROSS JOIN range(0, 3) r(f) WHERE ts > 0
"""


def time_series_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanding-window validation folds (k = 3) over each area's train rows."""
    return splits.time_series_folds(_split(spark, tables_dir), k=3)


BASELINE_STATS_SQL = f"""
SELECT area_id, count(*) AS train_rows, avg(System_Load) AS mean_load, stddev_pop(System_Load) AS std_load
FROM ({CHRONOLOGICAL_SPLIT_SQL}) WHERE split = 'train' GROUP BY area_id
"""


def baseline_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training target mean and population std per area, kept for drift checks."""
    return (_split(spark, tables_dir).where(F.col("split") == "train").groupBy("area_id")
            .agg(F.count(F.lit(1)).alias("train_rows"), F.avg("System_Load").alias("mean_load"),
                 F.stddev_pop("System_Load").alias("std_load")))


SPLIT_CALENDAR_SQL = f"""
WITH k AS ({CALENDAR_ROWS_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY area_id
        ORDER BY Date, Hr_End, loaded_at, System_Load, Dry_Bulb, Dew_Point) AS ordinal,
        count(*) OVER (PARTITION BY area_id) AS n FROM k),
s AS (SELECT *, CAST(ceil(0.2::DOUBLE * n) AS BIGINT) AS n_test FROM o),
t AS (SELECT *, CAST(ceil(0.2::DOUBLE * (n - n_test)) AS BIGINT) AS n_val FROM s)
SELECT *, CASE WHEN ordinal > n - n_test THEN 'test' WHEN ordinal > n - n_test - n_val THEN 'val' ELSE 'train' END
  AS split
FROM t WHERE n - n_test - n_val > 0
"""

HOUR_OF_WEEK_BASELINE_SQL = f"""
SELECT area_id, DayOfWeek, Hr_End, Is_Holiday, avg(System_Load) AS mean_load, count(*) AS rows
FROM ({SPLIT_CALENDAR_SQL}) WHERE split = 'train' GROUP BY ALL
"""

ROBUST_SCALER_FIT_SQL = f"""
WITH f AS (SELECT area_id, {FEATURE_LIST_SQL} AS x FROM ({SPLIT_CALENDAR_SQL}) WHERE split = 'train'),
names(i, feature) AS (VALUES (1, 'Dry_Bulb'), (2, 'Dew_Point'), (3, 'Is_Weekend'), (4, 'Is_Holiday'),
  (5, 'Hour_Sin'), (6, 'Hour_Cos'), (7, 'Month_Sin'), (8, 'Month_Cos'), (9, 'CDH'), (10, 'HDH'),
  (11, 'Temp_Squared'), (12, 'Feels_Like')),
q AS (SELECT area_id, feature, quantile_cont(x[i], 0.25) AS q25, quantile_cont(x[i], 0.5) AS median,
        quantile_cont(x[i], 0.75) AS q75 FROM f, names GROUP BY area_id, feature)
SELECT area_id, feature, q25, median, q75, CASE WHEN q75 - q25 = 0 THEN 1.0 ELSE q75 - q25 END AS scale FROM q
"""


ROBUST_SCALER_APPLY_SQL = f"""
WITH s AS ({SPLIT_CALENDAR_SQL}),
sc AS ({ROBUST_SCALER_FIT_SQL}),
names(i, feature) AS (VALUES (1, 'Dry_Bulb'), (2, 'Dew_Point'), (3, 'Is_Weekend'), (4, 'Is_Holiday'),
  (5, 'Hour_Sin'), (6, 'Hour_Cos'), (7, 'Month_Sin'), (8, 'Month_Cos'), (9, 'CDH'), (10, 'HDH'),
  (11, 'Temp_Squared'), (12, 'Feels_Like')),
a AS (SELECT area_id, list(median ORDER BY i) AS med, list(scale ORDER BY i) AS sca
      FROM sc JOIN names USING (feature) GROUP BY area_id),
f AS (SELECT area_id, ordinal, split, {FEATURE_LIST_SQL} AS x, System_Load AS label FROM s)
SELECT f.area_id, f.ordinal, f.split, list_transform(range(1, 13), lambda i: (x[i] - med[i]) / sca[i]) AS scaled,
  f.label
FROM f JOIN a USING (area_id)
"""

POLYNOMIAL_FEATURES_SQL = f"""
SELECT area_id, ordinal, list_concat(scaled, flatten(list_transform(range(1, 13),
  lambda i: list_transform(range(i, 13), lambda j: scaled[i] * scaled[j])))) AS poly
FROM ({ROBUST_SCALER_APPLY_SQL})
"""


def hour_of_week_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic baseline predictor: mean train load per area, weekday, hour ending and holiday flag."""
    rows = features.add_calendar_features(_split(spark, tables_dir).where(F.col("split") == "train"),
                                          features.holiday_calendar(_clean(spark, tables_dir, extra=())))
    return rows.groupBy("area_id", "DayOfWeek", "Hr_End", "Is_Holiday").agg(
        F.avg("System_Load").alias("mean_load"), F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- scaling

def robust_scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Robust scaler per area and feature, fitted on train rows only."""
    return _fitted_scaler(spark, tables_dir)


def robust_scaler_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every split row's features scaled with its area's train-fitted scaler."""
    return _scaled(spark, tables_dir).select("area_id", "ordinal", "split", "scaled", "label")


def polynomial_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Degree-two expansion (90 terms, no bias) of the scaled features."""
    return _scaled(spark, tables_dir).select(
        "area_id", "ordinal", features.polynomial_terms(F.col("scaled")).alias("poly"))


# ---------------------------------------------------------------- drift

DRIFT_VALUES_SQL = f"""
WITH s AS ({CHRONOLOGICAL_SPLIT_SQL.replace("SELECT area_id, ordinal, Date, Hr_End, System_Load,",
                                             "SELECT area_id, ordinal, Date, Hr_End, System_Load, Dry_Bulb, Dew_Point,")}),
l AS (SELECT *, max(Date) OVER (PARTITION BY area_id) AS last_date FROM s),
u AS (UNPIVOT (SELECT area_id, split, Date, last_date, Dry_Bulb, Dew_Point, System_Load FROM l)
      ON Dry_Bulb, Dew_Point, System_Load INTO NAME feature VALUE x)
SELECT area_id, feature, x, split = 'train' AS is_ref, Date > last_date - INTERVAL 30 DAY AS is_cur FROM u
"""

DRIFT_PSI_SQL = f"""
WITH v AS ({DRIFT_VALUES_SQL}),
e AS (SELECT area_id, feature, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
      FROM v WHERE is_ref GROUP BY ALL),
b AS (SELECT v.area_id, v.feature, 1 + len(list_filter(e.edges, lambda t: t < v.x)) AS bin, is_ref, is_cur
      FROM v JOIN e USING (area_id, feature)),
n AS (SELECT area_id, feature, count(*) FILTER (WHERE is_ref) AS nr, count(*) FILTER (WHERE is_cur) AS nc
      FROM b GROUP BY ALL),
g AS (SELECT area_id, feature, bin FROM n, range(1, 11) r(bin)),
c AS (SELECT area_id, feature, bin, count(*) FILTER (WHERE is_ref) AS r, count(*) FILTER (WHERE is_cur) AS c
      FROM b GROUP BY ALL),
sh AS (SELECT g.area_id, g.feature, coalesce(c.r, 0) / n.nr AS rb0, coalesce(c.c, 0) / n.nc AS cb0
       FROM g JOIN n USING (area_id, feature) LEFT JOIN c USING (area_id, feature, bin)),
sh2 AS (SELECT area_id, feature, CASE WHEN rb0 = 0 THEN 0.0001 ELSE rb0 END AS rb,
          CASE WHEN cb0 = 0 THEN 0.0001 ELSE cb0 END AS cb FROM sh)
SELECT area_id, feature, sum((cb - rb) * ln(cb / rb)) AS psi, sum((cb - rb) * ln(cb / rb)) > 0.2 AS drifted
FROM sh2 GROUP BY ALL
"""

DRIFT_KS_SQL = f"""
WITH v AS ({DRIFT_VALUES_SQL}),
c AS (SELECT area_id, feature, x, count(*) FILTER (WHERE is_ref) AS r, count(*) FILTER (WHERE is_cur) AS c
      FROM v WHERE x IS NOT NULL AND (is_ref OR is_cur) GROUP BY ALL),
cum AS (SELECT *, sum(r) OVER w AS cr, sum(c) OVER w AS cc,
          sum(r) OVER (PARTITION BY area_id, feature) AS n_ref, sum(c) OVER (PARTITION BY area_id, feature) AS n_cur
        FROM c WINDOW w AS (PARTITION BY area_id, feature ORDER BY x ROWS UNBOUNDED PRECEDING))
SELECT area_id, feature, CAST(any_value(n_ref) AS BIGINT) AS n_ref, CAST(any_value(n_cur) AS BIGINT) AS n_cur,
  max(abs(cr / n_ref - cc / n_cur)) AS ks
FROM cum GROUP BY area_id, feature HAVING any_value(n_ref) > 0 AND any_value(n_cur) > 0
"""


def drift_psi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population stability index per area and feature: last 30 days against training rows."""
    return drift.psi(drift.reference_and_current(_split(spark, tables_dir)))


def drift_ks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov statistic per area and feature: last 30 days against training rows."""
    return drift.ks(drift.reference_and_current(_split(spark, tables_dir)))


# ---------------------------------------------------------------- landing

INGEST_LOAD_HISTORY_SQL = """
SELECT source_file, min(area_id) AS area_id, CAST(year(min(Date)) AS INTEGER) AS year, count(*) AS rows,
  sum(CAST(Date IS NULL AS BIGINT) + CAST(Hr_End IS NULL AS BIGINT) + CAST(Dry_Bulb IS NULL AS BIGINT)
      + CAST(Dew_Point IS NULL AS BIGINT) + CAST(System_Load IS NULL AS BIGINT)) AS null_cells,
  'landed' AS status
FROM load_readings GROUP BY source_file
"""


def ingest_load_history(spark: SparkSession, tables_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land the raw yearly files (allowed columns, by year) once each; per-file counts and status.

    Without ``landing_dir`` the landing area is a folder per table folder in
    the shared work folder, so a second run over the same files reports them
    all as skipped. Files that lack a required column are reported as rejected
    and not landed; if none has it, the job fails.
    """
    target = landing_dir or f"{work_root(spark)}/landing/{hashlib.sha1(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"
    path = table_path(tables_dir, "load_readings")
    landing.require_columns(spark.read.option("mergeSchema", "true").parquet(path).columns)
    raw = _raw(spark, tables_dir)
    return landing.ingest_load_history(raw, target, landing.incomplete_files(raw))
