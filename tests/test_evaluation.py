"""Metric jobs against numpy, text formatting, orderings, the split and model accuracy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from factorlens.operators import metrics
from factorlens.plans import evaluation, modeling

from .conftest import data_root

ROOTS = ["sf0.01", "odd"]


def folder(name: str) -> str:
    return str(data_root() / name)


def numpy_metrics(g: pd.DataFrame) -> dict:
    y, p = g["label"].to_numpy(float), g["prediction"].to_numpy(float)
    err = y - p
    mse = float(np.mean(err**2))
    nz = p != 0
    return {
        "n": len(g),
        "n_zero_prediction": int((~nz).sum()),
        "closeness": float(np.mean(100.0 * y[nz] / p[nz])) if nz.any() else None,
        "mse": mse,
        "rmse": mse**0.5,
        "mae": float(np.mean(np.abs(err))),
        "r2": 1 - mse / np.var(y) if np.var(y) > 0 else None,
        "r2_swapped": 1 - mse / np.var(p) if np.var(p) > 0 else None,
    }


def same(a, b) -> bool:
    if a is None or b is None or pd.isna(a) or pd.isna(b):
        return (a is None or pd.isna(a)) and (b is None or pd.isna(b))
    return bool(np.isclose(a, b, rtol=1e-9, atol=1e-9))


@pytest.mark.parametrize("root", ROOTS)
def test_metric_jobs_match_numpy(spark, root):
    scored = evaluation.scored_set(spark, folder(root)).toPandas()
    want = {k: numpy_metrics(g) for k, g in scored.groupby(["market_id", "model"])}
    jobs = {
        "mse": evaluation.metric_mse,
        "rmse": evaluation.metric_rmse,
        "mae": evaluation.metric_mae,
        "closeness": evaluation.closeness_index,
    }
    for name, job in jobs.items():
        got = job(spark, folder(root)).toPandas().set_index(["market_id", "model"])
        assert set(got.index) == set(want)
        for k, w in want.items():
            assert same(got.loc[k, name], w[name]), (name, k)
    r2 = evaluation.metric_r2(spark, folder(root)).toPandas().set_index(["market_id", "model"])
    for k, w in want.items():
        assert same(r2.loc[k, "r2"], w["r2"]) and same(r2.loc[k, "r2_swapped"], w["r2_swapped"])
    ratio = evaluation.closeness_ratio(spark, folder(root)).toPandas()
    nz = ratio["prediction"] != 0
    assert np.allclose(ratio.loc[nz, "ratio"], 100 * ratio.loc[nz, "label"] / ratio.loc[nz, "prediction"])
    assert ratio.loc[~nz, "ratio"].isna().all()


def test_metric_lines_format(spark):
    # Made-up metric values, chosen to show rounding and a missing value.
    rows = [(1, "m", 96.4449, 0.5, 0.70710678, 0.1234565, None)]
    df = spark.createDataFrame(rows, "market_id long, model string, closeness double, mse double, rmse double, mae double, r2 double")
    got = {r.metric: r.text for r in metrics.metric_lines(df).collect()}
    assert got == {
        "closeness": "closeness: 96.44%",
        "mse": "mse: 0.500000",
        "rmse": "rmse: 0.707107",
        "mae": "mae: 0.123457",
        "r2": "r2: null",
    }
    lines = evaluation.format_metric_lines(spark, folder("sf0.01")).toPandas()
    assert lines.groupby(["market_id", "model"]).size().eq(len(metrics.METRIC_NAMES)).all()


def test_sort_by_label_orders_each_series(spark):
    got = evaluation.sort_by_label(spark, folder("sf0.01")).toPandas()
    for _, g in got.groupby(["model", "market_id"]):
        g = g.sort_values("seq")
        assert list(g["seq"]) == list(range(len(g)))
        keys = list(zip(g["label"], g["dt"]))
        assert keys == sorted(keys)


def test_split_is_stable_across_partitionings(spark):
    root = folder("sf0.01")
    a = modeling.train_test_split(spark, root).toPandas().sort_values(["market_id", "dt"]).reset_index(drop=True)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = modeling.train_test_split(spark, root).toPandas().sort_values(["market_id", "dt"]).reset_index(drop=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.equals(b)
    share = a["is_train"].mean()
    assert 0.75 < share < 0.85
    assert (a["is_train"] == (a["bucket"] < 80)).all()


def test_models_beat_a_constant_on_held_out_rows(spark):
    root = folder("sf0.01")
    for job in (modeling.price_model_forest, modeling.price_model_boosted):
        got = job(spark, root).toPandas()
        big = got.sort_values("n", ascending=False).iloc[0]
        # The big market's hold-out error is well below the spread of its closes.
        assert big["r2"] > 0.5, (job.__name__, big.to_dict())
        assert 80 < big["closeness"] < 120


def test_missing_metrics_print_null(spark):
    columns = ", ".join(f"{name} double" for name in metrics.METRIC_NAMES)
    frame = spark.createDataFrame([(1, "m", *[None] * len(metrics.METRIC_NAMES))], f"market_id long, model string, {columns}")
    assert {r.text for r in metrics.metric_lines(frame).collect()} == {f"{name}: null" for name in metrics.METRIC_NAMES}
