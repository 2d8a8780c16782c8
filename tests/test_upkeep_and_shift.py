"""Upkeep of stored tables, as-of joins across partitions, and shifts between windows of days."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadsight.operators import drift
from loadsight.operators.asof import latest_before
from loadsight.plans import monitoring, upkeep
from loadsight.sources.forecast_segments import ForecastSegments
from loadsight.sources.tables import read_table

from .conftest import assert_same_rows, duck, tables_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_latest_event_is_carried_into_later_partitions(spark):
    rng = random.Random(2)
    start = dt.datetime(2024, 1, 1)
    events = [("hot", start + dt.timedelta(hours=5), (3, "early, high place")), ("hot", start + dt.timedelta(hours=9), (2, "later")),
              ("hot", start + dt.timedelta(days=40), (7, "last")), ("cold", start, (1, "only"))]
    rows = [(i, "hot", start + dt.timedelta(minutes=rng.randrange(90000))) for i in range(3000)]
    rows += [(9000, "cold", start), (9001, "cold", start - dt.timedelta(seconds=1)), (9002, "none", start)]
    found = latest_before(spark.createDataFrame(rows, "id long, key string, ts timestamp"),
                          spark.createDataFrame(events, "key string, ts timestamp, state struct<place:int,name:string>"),
                          ["key"], "ts", "state")
    want = {i: max((s for k, t, s in events if k == key and t <= ts), default=None) for i, key, ts in rows}
    assert {r.id: None if r.state is None else tuple(r.state) for r in found.collect()} == want


def test_history_is_extended_once(spark, tmp_path):
    folder, store = tables_dir("sf0.001"), str(tmp_path / "fresh")
    first = _rows(upkeep.extend_load_history(spark, folder, store))
    assert any(r[-1] == "fresh" for r in first)
    assert _rows(upkeep.extend_load_history(spark, folder, store)) == first


def test_compaction_keeps_what_runs_own(spark, tmp_path):
    folder = tables_dir("odd")
    runs, hourly = read_table(spark, folder, "forecast_runs"), read_table(spark, folder, "forecast_hourly")
    store = ForecastSegments(spark, str(tmp_path / "store"))
    half = F.crc32("forecast_id") % 2 == 0
    store.add(runs.where(half), hourly.where(half))
    store.add(runs.where(~half), hourly.where(~half))
    seen = store.hourly().join(store.runs(), "forecast_id", "left_semi")
    before, first = _rows(seen), store.compact()
    assert first.agg(F.sum("rows_removed")).first()[0] == hourly.join(runs, "forecast_id", "left_anti").count() > 0
    assert _rows(store.hourly()) == before and len(store.segments()) == 1
    assert _rows(seen) == before  # a reader that began before the compaction
    size = len(store.hourly().inputFiles())
    store.add(runs, hourly)
    assert store.runs().count() == runs.count()
    assert store.compact().agg(F.sum("rows_after")).first()[0] == len(before)
    assert _rows(store.hourly()) == before and len(store.hourly().inputFiles()) == size
    assert store.compact().agg(F.sum("rows_removed")).first()[0] == 0


def test_a_segment_without_manifest_entry_does_not_count(spark, tmp_path):
    folder = tables_dir("sf0.001")
    store = ForecastSegments(spark, str(tmp_path / "store"))
    store.add(read_table(spark, folder, "forecast_runs"), read_table(spark, folder, "forecast_hourly"))
    count = store.hourly().count()
    read_table(spark, folder, "forecast_hourly").write.parquet(f"{store.folder}/stopped/hourly")
    assert store.hourly().count() == count


def test_one_forecast_is_found_without_reading_all(spark, tmp_path):
    folder = tables_dir("sf0.01")
    store = ForecastSegments(spark, str(tmp_path / "store"))
    store.add(read_table(spark, folder, "forecast_runs"), read_table(spark, folder, "forecast_hourly"))
    one = store.runs().join(store.hourly(), "forecast_id", "left_semi").agg(F.max("forecast_id")).first()[0]
    found = store.forecast_hours(one)
    assert len(found.collect()) >= 23
    leaves = found._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
    read = sum(m.apply("numOutputRows").value() for m in metrics if m.contains("numOutputRows"))
    assert 23 <= read < store.hourly().count() / 10


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shift_of_predictions(spark, folder):
    folder = tables_dir(folder)
    found = monitoring.prediction_shift(spark, folder)
    exact = duck(folder).execute(f"SELECT * FROM ({monitoring.PREDICTION_SHIFT_MOMENTS_SQL})")
    names = [c[0] for c in exact.description]
    assert_same_rows(found.select(*names), exact.fetchall())


def test_quantiles_of_any_windows(spark, tmp_path):
    rng = np.random.default_rng(1)
    first = dt.date(2024, 1, 1)
    values = {day: np.round(rng.gamma(2, 50 + day, 4000), 1) for day in range(12)}
    table = spark.createDataFrame([(1, "prediction", first + dt.timedelta(days=d), float(x)) for d, xs in values.items() for x in xs],
                                  "area_id long, feature string, Date date, x double")
    days = drift.daily_summaries(table)
    early, late = (first, first + dt.timedelta(days=4)), (first + dt.timedelta(days=3), first + dt.timedelta(days=11))
    row = drift.window_shift(days, early, late).first()
    for side, span in (("ref", range(0, 5)), ("cur", range(3, 12))):
        x = np.sort(np.concatenate([values[d] for d in span]))
        assert row[f"n_{side}"] == len(x) and row[f"mean_{side}"] == pytest.approx(x.mean()) and row[f"var_{side}"] == pytest.approx(x.var())
        for q in (10, 50, 90):
            value, wanted = row[f"p{q}_{side}"], np.ceil(q / 100 * len(x))
            low, high = np.searchsorted(x, value, "left") + 1, np.searchsorted(x, value, "right")
            assert low <= high and max(low - wanted, wanted - high, 0) <= 0.01 * len(x) + 1
    two = [(first, first + dt.timedelta(days=1)), (first + dt.timedelta(days=1), first + dt.timedelta(days=3))]
    there, back = drift.window_shift(days, *two).first(), drift.window_shift(days, *reversed(two)).first()
    assert all(there[f"{c}_ref"] == back[f"{c}_cur"] and there[f"{c}_cur"] == back[f"{c}_ref"] for c in ("n", "mean", "var", "p10", "p50", "p90"))
    assert there.mean_shift == -back.mean_shift
    nothing = drift.window_shift(days, (dt.date(2000, 1, 1),) * 2, late).first()
    assert nothing.n_ref == 0 and nothing.mean_ref is None and nothing.mean_shift is None
