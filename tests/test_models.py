"""Per-series fits, models on selected factors, hourly forecasts and the live board."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from factorlens.operators.models import MODEL_FEATURES, assemble, boosted, by_series, fit_per_series, fit_save_score, forest, predictions
from factorlens.operators.rollup import interval_bars
from factorlens.plans import common, correlation, modeling, trading
from factorlens.session import read_table
from factorlens.streaming import scoring

FIRST = dt.date(2017, 1, 1)


def test_fits_resume_share_series_and_keep_those_without_training_rows(spark, tmp_path):
    rows = [
        (market, FIRST + dt.timedelta(days=day), float(day), float(day), market != 3 and day % 4 > 0)
        for market in (1, 2, 3)
        for day in range(40)
    ]
    table = by_series(spark.createDataFrame(rows, "market_id long, dt date, label double, x double, is_train boolean"))
    fitted = []

    def make():
        fitted.append(1)
        return forest(numTrees=2)

    def run(**options):
        fitted.clear()
        scored = fit_save_score(
            table.where("is_train"), table.where("NOT is_train"), make, "forest", None, str(tmp_path / "scored"), ["x"], **options
        )
        return {m: g["prediction"] for m, g in scored.toPandas().groupby("market_id")}

    first = run(only=[1])
    assert set(first) == {1, 3} and len(fitted) == 1
    rest = run(resume=True)
    assert set(rest) == {1, 2, 3} and len(fitted) == 1
    assert len(rest[3]) == 40 and rest[3].isna().all()
    assert len(rest[2]) == 10 and rest[2].notna().all()


def test_all_series_are_fitted_by_one_query_and_boosted_as_by_spark_ml(spark):
    rng = np.random.default_rng(3)
    rows = [
        (market, FIRST + dt.timedelta(days=day), float(rng.normal(market, 1)), *map(float, rng.integers(0, 90, 4)))
        for market in range(8)
        for day in range(20 + 20 * market)
    ]
    table = spark.createDataFrame(rows, ["market_id", "dt", "label", *MODEL_FEATURES])
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup())
    before = jobs()
    models = fit_per_series(table, boosted).toPandas()
    assert jobs() - before < 8 and len(models) == 8 * 3
    got = predictions(fit_per_series(table, boosted), table).toPandas().set_index(["market_id", "dt"])["prediction"]
    for market in (0, 7):
        mine = assemble(table.where(f"market_id = {market}"))
        learned = boosted().fit(mine)
        assert [t.numNodes for t in learned.trees] == list(models.loc[models["market_id"] == market].sort_values("tree")["nodes"])
        want = learned.transform(mine).toPandas().set_index(["market_id", "dt"])["prediction"]
        assert np.allclose(got[want.index], want, rtol=1e-12)


def test_streamed_bars_of_markets_without_a_model_have_no_prediction(spark, sf0001, tmp_path):
    read_table(spark, sf0001, "bar_lines").select("file_name", "line_no", "line").coalesce(1).write.parquet(f"{tmp_path}/landing")
    scoring.start_scoring_stream(
        spark, f"{tmp_path}/landing", read_table(spark, sf0001, "markets"), {}, f"{tmp_path}/state", f"{tmp_path}/checkpoint"
    ).awaitTermination()
    got = scoring.current_scores(spark, f"{tmp_path}/state").collect()
    want = modeling.assemble_features(spark, sf0001).select("market_id", "dt", "label").collect()
    assert want and sorted((r.market_id, r.dt, r.label) for r in got) == sorted(map(tuple, want))
    assert all(r.prediction is None for r in got)


def test_selected_factor_model_uses_the_factors_of_its_training_rows(spark, sf0001):
    got = modeling.selected_factor_model(spark, sf0001).toPandas()
    panel = common.filled_panel(spark, sf0001).toPandas()
    assert len(got) == 2 * panel["market_id"].nunique()
    buckets = modeling.with_split(common.filled_panel(spark, sf0001).select("market_id", "dt")).toPandas()
    panel = panel.merge(buckets[["market_id", "dt", "bucket"]], on=["market_id", "dt"])
    for _, row in got.iterrows():
        mine = panel[panel["market_id"] == row["market_id"]]
        train = mine[mine["bucket"] < 70]
        want = []
        for factor in correlation.FEATURE_CANDIDATES:
            pair = train[[factor, "close"]].astype(float).dropna()
            rho = pair[factor].rank().corr(pair["close"].rank()) if len(pair) > 1 else np.nan
            if abs(rho) >= 0.5:
                want.append(factor)
        assert list(row["factors"]) == want
        complete = mine.dropna(subset=want)
        assert row["train_rows"] == (complete["bucket"] < 70).sum() and row["n"] == (complete["bucket"] >= 70).sum()
    assert (got.loc[got["market_id"] == 1, "r2"] > 0.9).all()


def test_hourly_examples_know_only_earlier_bars(spark, sf0001):
    bars = interval_bars(trading.clean_trades(spark, sf0001), 60).toPandas().sort_values(["market_id", "window_start"])
    got = modeling.hourly_examples(spark.createDataFrame(bars)).toPandas().sort_values(["market_id", "window_start"])
    place = bars.groupby("market_id").cumcount()
    assert np.array_equal(got["label"], bars.loc[place >= 3, "close"])
    assert np.array_equal(got["naive"], bars.groupby("market_id")["close"].shift(1)[place >= 3])
    # With every market's last bar changed, only its label may differ.
    last = bars.groupby("market_id").cumcount(ascending=False) == 0
    columns = ["open", "high", "low", "close", "base_volume", "quote_volume", "vwap"]
    bars.loc[last, columns] *= 3.0
    changed = modeling.hourly_examples(spark.createDataFrame(bars)).toPandas().sort_values(["market_id", "window_start"])
    pd.testing.assert_frame_equal(got.drop(columns="label").reset_index(drop=True), changed.drop(columns="label").reset_index(drop=True))
