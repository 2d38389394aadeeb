"""Rank correlation jobs against brute-force pandas versions of the same numbers."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorlens.config import CORRELATION_FACTORS, FEATURE_CANDIDATES, MATRIX_COLUMNS
from factorlens.operators.correlation import average_rank, distributed_average_rank, rank_correlation
from factorlens.plans import common, correlation, modeling, panel

from .conftest import data_root


def roots():
    return ["sf0.01", "odd"]


def folder(name: str) -> str:
    return str(data_root() / name)


def spearman(x: pd.Series, y: pd.Series):
    ok = x.notna() & y.notna() & ~np.isnan(x.astype(float)) & ~np.isnan(y.astype(float))
    x, y = x[ok].astype(float), y[ok].astype(float)
    if len(x) < 2:
        return None, len(x)
    rx, ry = x.rank(method="average"), y.rank(method="average")
    if rx.std(ddof=0) == 0 or ry.std(ddof=0) == 0:
        return None, len(x)
    return float(np.corrcoef(rx, ry)[0, 1]), len(x)


def close(a, b, tol=1e-9) -> bool:
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None or math.isnan(a)) and (b is None or math.isnan(b))
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


@pytest.mark.parametrize("root", roots())
def test_average_rank_matches_pandas(spark, root):
    got = panel.average_rank(spark, folder(root)).toPandas()
    want = got.groupby("market_id")["close"].rank(method="average")
    assert np.allclose(got["rank"].to_numpy(), want.to_numpy())


def test_distributed_rank_matches_window_rank(spark):
    # Made-up values: one hot group holds a third of the rows, with long ties.
    rng = np.random.default_rng(7)
    rows = []
    for g in range(6):
        n = 3000 if g == 0 else 300
        vals = rng.integers(0, 40 if g == 0 else 1000, n).astype(float)
        rows += [(g, i, float(v)) for i, v in enumerate(vals)]
    rows += [(9, 0, 1.0)]  # a group of one row
    df = spark.createDataFrame(rows, "g long, i long, v double")
    spark_ranks = distributed_average_rank(df, "v", ["g"], "r", partitions=5).select("g", "i", "r")
    window_ranks = average_rank(df, "v", ["g"], "r").select("g", "i", F.col("r").alias("w"))
    joined = spark_ranks.join(window_ranks, ["g", "i"]).toPandas()
    assert len(joined) == len(rows)
    assert np.allclose(joined["r"], joined["w"])
    pdf = pd.DataFrame(rows, columns=["g", "i", "v"])
    pdf["p"] = pdf.groupby("g")["v"].rank(method="average")
    merged = joined.merge(pdf, on=["g", "i"])
    assert np.allclose(merged["r"], merged["p"])


@pytest.mark.parametrize("root", roots())
def test_spearman_pair_matches_pandas(spark, root):
    got = correlation.spearman_pair(spark, folder(root)).toPandas().set_index("market_id")
    p = common.panel(spark, folder(root)).select("market_id", "close", "quote_volume").toPandas()
    for m, g in p.groupby("market_id"):
        rho, n = spearman(g["close"], g["quote_volume"])
        assert got.loc[m, "n"] == n
        assert close(got.loc[m, "rho"], rho), (m, got.loc[m, "rho"], rho)


@pytest.mark.parametrize("root", roots())
def test_spearman_matrix_matches_pandas(spark, root):
    got = correlation.spearman_matrix(spark, folder(root)).toPandas()
    filled = common.filled_panel(spark, folder(root)).select("market_id", *MATRIX_COLUMNS).toPandas()
    assert len(got) == filled["market_id"].nunique() * len(MATRIX_COLUMNS) ** 2
    got = got.set_index(["market_id", "a", "b"])
    for m, g in filled.groupby("market_id"):
        g = g[MATRIX_COLUMNS].astype(float).dropna()
        for a in MATRIX_COLUMNS:
            for b in MATRIX_COLUMNS:
                row = got.loc[(m, a, b)]
                assert row["n"] == len(g)
                rho, _ = spearman(g[a], g[b])
                assert close(row["rho"], rho), (m, a, b, row["rho"], rho)


@pytest.mark.parametrize("root", roots())
def test_scalable_ranks_give_the_exact_report(spark, root):
    exact = correlation.rank_factors(spark, folder(root))
    approx = correlation.approx_factor_correlation(spark, folder(root)).toPandas().set_index(["market_id", "factor"])
    report = common.long_form(common.filled_panel(spark, folder(root)), CORRELATION_FACTORS).toPandas()
    assert len(approx) == report.groupby(["market_id", "factor"]).ngroups
    for (m, f), g in report.groupby(["market_id", "factor"]):
        rho, n = spearman(g["value"], g["close"])
        assert approx.loc[(m, f), "n"] == n
        assert close(approx.loc[(m, f), "rho"], rho), (m, f)
    ranked = exact.toPandas()
    for m, g in ranked.groupby("market_id"):
        g = g.sort_values("position")
        assert list(g["position"]) == list(range(1, len(g) + 1))
        strength = np.abs(g["rho"].round(9)).to_numpy()
        assert (np.diff(strength) <= 1e-12).all()
        assert "close" not in set(g["factor"])


def test_select_features_uses_training_days_only(spark):
    root = folder("sf0.01")
    got = correlation.select_features_by_correlation(spark, root, 0.5).toPandas().set_index(["market_id", "factor"])
    train = modeling.train_test_split(spark, root).where("is_train").select("market_id", "dt")
    filled = common.filled_panel(spark, root).join(train, ["market_id", "dt"]).toPandas()
    want = {}
    for m, g in filled.groupby("market_id"):
        for f in FEATURE_CANDIDATES:
            rho, n = spearman(g[f], g["close"])
            if rho is not None and abs(rho) >= 0.5:
                want[(m, f)] = (rho, n)
    assert set(got.index) == set(want)
    for k, (rho, n) in want.items():
        assert got.loc[k, "n"] == n and close(got.loc[k, "rho"], rho)


def test_rolling_correlation_matches_brute_force(spark):
    root = folder("sf0.001")
    window = 30
    got = correlation.rolling_factor_correlation(spark, root, window).toPandas()
    long = common.long_form(common.filled_panel(spark, root), [f for f in CORRELATION_FACTORS if f != "close"]).toPandas()
    assert len(got) == len(long)
    got = got.set_index(["market_id", "factor", "dt"])
    long["dt"] = pd.to_datetime(long["dt"])
    checked = 0
    for (m, f), g in long.groupby(["market_id", "factor"]):
        g = g.sort_values("dt").reset_index(drop=True)
        for i in range(0, len(g), 7):
            day = g.loc[i, "dt"]
            win = g[(g["dt"] > day - pd.Timedelta(days=window)) & (g["dt"] <= day)]
            rho, n = spearman(win["value"], win["close"])
            row = got.loc[(m, f, day.date())]
            assert row["n"] == n
            assert close(None if pd.isna(row["rho"]) else float(row["rho"]), rho, 1e-9), (m, f, day)
            checked += 1
    assert checked > 0


@pytest.mark.parametrize("root", roots())
def test_lead_lag_correlation_matches_shifted_pandas(spark, root):
    max_lag = 3
    got = correlation.factor_lead_lag_correlation(spark, folder(root), max_lag).toPandas().set_index(["market_id", "factor", "lag"])
    factors = [f for f in CORRELATION_FACTORS if f != "close"]
    filled = common.filled_panel(spark, folder(root)).select("market_id", "dt", "close", *factors).toPandas()
    assert len(got) == filled["market_id"].nunique() * len(factors) * (max_lag + 1)
    for m, g in filled.groupby("market_id"):
        g = g.sort_values("dt").reset_index(drop=True)
        for f in factors:
            for k in range(max_lag + 1):
                rho, n = spearman(g[f].astype(float).shift(k), g["close"].astype(float))
                row = got.loc[(m, f, k)]
                assert row["n"] == n, (m, f, k)
                assert close(None if pd.isna(row["rho"]) else float(row["rho"]), rho), (m, f, k)


def test_lead_lag_correlation_shuffles_no_copies_of_days(spark, sf0001):
    plan = correlation.factor_lead_lag_correlation(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Expand" not in plan


@pytest.mark.parametrize("root", roots())
def test_return_correlation_matches_pandas_changes(spark, root):
    got = correlation.return_factor_correlation(spark, folder(root)).toPandas().set_index(["market_id", "factor"])
    factors = [f for f in CORRELATION_FACTORS if f != "close"]
    p = common.panel(spark, folder(root)).select("market_id", "dt", "close", *factors).toPandas()
    assert len(got) == p["market_id"].nunique() * len(factors)
    for m, g in p.groupby("market_id"):
        g = g.sort_values("dt")
        c = g["close"].astype(float)
        for f in factors:
            v = g[f].astype(float)
            ok = v.notna() & c.notna()
            sv, sc = v[ok], c[ok]
            prev = sc.shift(1)
            ret = (sc / prev - 1).where(prev > 0)
            rho, n = spearman(sv.diff(), ret)
            row = got.loc[(m, f)]
            assert row["n"] == n, (m, f)
            assert close(None if pd.isna(row["rho"]) else float(row["rho"]), rho), (m, f)


def test_undefined_correlation_is_null(spark):
    rows = [("constant", 1.0, float(i)) for i in range(3)] + [("single", 2.0, 3.0)] + [("rising", float(i), float(i)) for i in range(3)]
    frame = spark.createDataFrame(rows, "series string, x double, y double")
    rho = {r.series: (r.rho, r.n) for r in rank_correlation(frame, "x", "y", ["series"]).collect()}
    assert rho == {"constant": (None, 3), "single": (None, 1), "rising": (1.0, 3)}
