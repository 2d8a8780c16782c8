"""Training rows picked without putting all rows in order."""

from __future__ import annotations

import datetime as dt

import pytest

from loadsight.operators import splits

SCHEMA = "area_id long, Date date, Hr_End int, loaded_at timestamp, System_Load double, Dry_Bulb double, Dew_Point double"
LOADED = dt.datetime(2024, 2, 1)


@pytest.mark.parametrize("undated", [0, 3, 40])
def test_training_rows_are_those_of_the_chronological_split(spark, undated):
    days = [dt.date(2024, 1, 1 + i) for i in range(5)]
    rows = [(area, day, hour, LOADED, 100.0 * day.day + hour, 50.0, 40.0)
            for area, hours in ((1, 7), (2, 1), (None, 4)) for day in days for hour in range(hours, 0, -1)]
    rows += [(1, None, hour, LOADED, float(hour), 50.0, 40.0) for hour in range(undated)]
    rows += [(1, days[3], 2, LOADED, 402.0, 50.0, 40.0)] * 2 + [(3, days[0], 1, LOADED, 1.0, 50.0, 40.0)]
    clean = spark.createDataFrame(rows, SCHEMA)
    expected = splits.chronological_split(clean).where("split = 'train'").select(*clean.columns)
    found = splits.train_rows(clean)
    assert found.columns == clean.columns and sorted(found.collect()) == sorted(expected.collect())
    assert found.count() > 0
