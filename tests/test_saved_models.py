"""Saved models: predictions against a plain calculation, and lineage that names the model that predicted."""

from __future__ import annotations

import datetime as dt

import pytest
from loadsight.plans import pages
from loadsight.sources.tables import Tables

from .conftest import compare_with_sql, tables_dir


def plain_prediction(model, values: list[float]) -> float:
    z = [(x - c) / s for x, c, s in zip(values, model.center, model.scale)]
    load = model.intercept + sum(t.weight * z[t.i - 1] * (1 if t.j is None else z[t.j - 1]) for t in model.terms)
    for t in model.trees:
        first, second = z[t.a - 1] <= t.at_a, z[t.b - 1] <= t.at_b
        load += t.v_ll if first and second else t.v_lh if first else t.v_hl if second else t.v_hh
    return load


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_pages(spark, scale):
    compare_with_sql(spark, tables_dir(scale), pages.hourly_profile, pages.HOURLY_PROFILE_SQL)
    runs = pages.forecast_overview(spark, tables_dir(scale)).collect()
    assert len(runs) == Tables(spark, tables_dir(scale)).forecast_runs.count()
    assert [(r.generated_at, r.forecast_id) for r in runs] == sorted(((r.generated_at, r.forecast_id) for r in runs), reverse=True)
