"""Distributed ranking and quantiles against brute force; model fits against closed forms."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F
from loadsight.operators.ordering import exact_quantiles, running_totals
from loadsight.plans import readings

from .conftest import tables_dir


def _skewed(spark):
    rng = np.random.default_rng(7)
    rows = [(1, float(v)) for v in rng.normal(0, 1, 3000)]          # one hot group
    rows += [(2, float(v)) for v in rng.integers(0, 5, 200)]       # many ties
    rows += [(3, 4.0)]                                              # a single row
    rows += [(4, None), (4, 1.0), (4, 2.0)]                         # nulls are ignored
    return spark.createDataFrame(rows, "g long, x double")


def test_running_totals_number_rows_in_order(spark):
    df = _skewed(spark).where(F.col("x").isNotNull())
    got = running_totals(df, ["g"], ["x"], {"i": F.lit(1), "s": F.col("x")}, partitions=7).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["i"], r["x"], r["s"]))
    for g, vals in by_group.items():
        vals.sort()
        assert [i for i, _, _ in vals] == list(range(1, len(vals) + 1))
        xs = [x for _, x, _ in vals]
        assert xs == sorted(xs)
        assert np.allclose([s for _, _, s in vals], np.cumsum(xs))


def test_exact_quantiles_match_numpy(spark):
    df = _skewed(spark)
    qs = {"p10": 0.1, "p50": 0.5, "p95": 0.95}
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "x", qs).collect()}
    pdf = df.toPandas().dropna()
    for g, part in pdf.groupby("g"):
        for name, q in qs.items():
            assert np.isclose(got[g][name], np.quantile(part["x"].to_numpy(), q)), (g, name)
        assert got[g]["n"] == len(part)


def test_quantiles_of_counted_values_match_those_of_their_rows(spark):
    counted = spark.createDataFrame([("a", 1.0, 3), ("a", 2.5, 0), ("a", 4.0, 5), ("a", 9.0, 1), ("b", 7.0, 2), ("c", 1.0, 0)],
                                    "g string, x double, k long")
    qs = {"p10": 0.1, "p40": 0.4, "p50": 0.5, "p95": 0.95}
    got = {r["g"]: r for r in exact_quantiles(counted, ["g"], "x", qs, copies=F.col("k")).collect()}
    rows = {"a": [1.0] * 3 + [4.0] * 5 + [9.0], "b": [7.0] * 2}
    assert set(got) == set(rows)
    for g, values in rows.items():
        assert got[g]["n"] == len(values)
        assert np.allclose([got[g][name] for name in qs], np.quantile(values, list(qs.values())))


def test_running_totals_carry_the_whole_group(spark):
    got = running_totals(_skewed(spark), ["g"], ["x"], {"i": F.lit(1)}, partitions=7, with_whole=True)
    ends = {r["g"]: (r["last"], r["least"], r["most"]) for r in got.groupBy("g").agg(
        F.max("i").alias("last"), F.min("i_whole").alias("least"), F.max("i_whole").alias("most")).collect()}
    assert ends == {1: (3000,) * 3, 2: (200,) * 3, 3: (1,) * 3, 4: (3,) * 3}


def _train_matrix(spark):
    rows = readings._scaled(spark, tables_dir("sf0.01")).where(F.col("split") == "train").select(
        "area_id", "scaled", "label").toPandas()
    return {a: (np.stack(p["scaled"].to_numpy()), p["label"].to_numpy()) for a, p in rows.groupby("area_id")}


def _enet_objective(x, y, b, w, alpha=1.0, l1=0.5):
    r = y - b - x @ w
    return (r @ r) / (2 * len(y)) + alpha * l1 * np.abs(w).sum() + alpha * (1 - l1) / 2 * (w @ w)
