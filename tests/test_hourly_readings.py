"""Readings of one hour: revisions, repeats, and how many of them one task is given."""

from __future__ import annotations

import datetime as dt

from loadsight.operators import readings

SCHEMA = "area_id long, Date date, Hr_End int, region string, loaded_at timestamp, System_Load double"
DAY, FIRST, SECOND = dt.date(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
ROWS = [(1, DAY, 1, "a", FIRST, 1.0), (1, DAY, 1, "a", SECOND, 2.0), (1, DAY, 1, "b", SECOND, 5.0), (1, DAY, 2, "a", None, 7.0),
        (2, DAY, 1, "b", FIRST, 4.0), (2, DAY, 1, None, FIRST, 4.0)]


def test_more_readings_are_dealt_to_more_tasks(spark):
    rows = spark.createDataFrame(ROWS, SCHEMA)
    assert readings.dealt_by_hour(rows, 20 * readings.TASK_ROWS).rdd.getNumPartitions() == 20


def test_latest_delivery_of_an_hour_is_averaged(spark):
    hourly = readings.latest_hourly_values(spark.createDataFrame(ROWS, SCHEMA), len(ROWS))
    assert sorted(hourly.collect()) == [(1, DAY, 1, "b", 3.5), (2, DAY, 1, "b", 4.0)]
    assert [(r.peak_hour, r.energy_mwh) for r in readings.daily_peak_history(hourly).orderBy("area_id").collect()] == [(1, 3.5), (1, 4.0)]


def test_regional_load_keeps_few_readings_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(readings, "TASK_ROWS", 1)
    hourly = readings.latest_hourly_values(spark.createDataFrame(ROWS, SCHEMA), 9)
    assert hourly.rdd.getNumPartitions() == 9
    assert [tuple(r) for r in readings.region_hourly_load(hourly).collect()] == [("b", DAY, 1, 2, 7.5, 3.75)]


def test_overview_counts_repeats_of_whole_rows_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(readings, "TASK_ROWS", 1)
    nan = float("nan")
    rows = [*ROWS[:2], ROWS[0], (3, None, None, None, None, nan), (3, None, None, None, None, nan), (None, DAY, 1, "a", FIRST, 1.0)]
    found = readings.readings_overview(spark.createDataFrame(rows, SCHEMA))
    assert sorted(found.collect()) == [(1, 3, 6, DAY, DAY, 1), (3, 2, 6, None, None, 1)]
