"""Results of jobs over the landed tables, each against a plain version of what it says it returns."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from factorlens.plans import common, evaluation, ingest, modeling
from factorlens.sources.sinks import compare_stored, write_table

from .conftest import data_root

ROOTS = ["sf0.001", "odd"]


def landed(name: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(data_root() / name / f"{table}.parquet")


def rows(df) -> list[tuple]:
    return sorted((tuple(None if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=repr)


def bar_days(spark, root: str) -> dict[int, list]:
    days: dict[int, list] = {}
    for bar in common.bars(spark, root).collect():
        days.setdefault(bar.market_id, []).append(bar)
    return days


@pytest.mark.parametrize("name", ROOTS)
def test_fields_by_position(spark, name):
    want = []
    for r in landed(name, "bar_lines").itertuples():
        fields = r.line.removesuffix("\r").split(",")
        want.append((r.file_name, r.line_no, len(fields), *(fields + [None] * 8)[:8]))
    assert rows(ingest.split_fields(spark, str(data_root() / name))) == sorted(want, key=repr)


@pytest.mark.parametrize("name", ROOTS)
def test_named_columns_and_directory(spark, name):
    root = str(data_root() / name)
    assets = {a.asset_id: a for a in landed(name, "assets").itertuples()}
    markets = {m.market_id: m for m in landed(name, "markets").itertuples()}
    days, named, directory = bar_days(spark, root), [], []
    for key, m in markets.items():
        asset = assets.get(m.base_asset_id)
        symbol, title = (asset.symbol, asset.asset_name) if asset else (None, None)
        bars = days.get(key, [])
        for b in bars:
            named.append((key, symbol, m.quote_ccy, b.dt, b.open, b.high, b.low, b.close, b.base_volume, b.quote_volume, b.vwap))
        pair = m.pair_code.strip().upper()
        for mark in "/_-":
            pair = pair.replace(mark, "")
        seen = [b.dt for b in bars]
        directory.append((key, m.exchange, symbol, title, m.quote_ccy, pair, len(bars), min(seen, default=None), max(seen, default=None)))
    assert rows(ingest.project_named_columns(spark, root)) == sorted(named, key=repr)
    assert rows(ingest.market_directory(spark, root)) == sorted(directory, key=repr)


@pytest.mark.parametrize("name", ROOTS)
def test_chain_days_with_one_metric(spark, name):
    days: dict[tuple, set] = {}
    for r in landed(name, "chain_metrics").itertuples():
        if r.metric in ("tx_count", "price_usd"):
            day = dt.datetime.fromtimestamp(r.unix_ts, dt.timezone.utc).date()
            days.setdefault((r.chain, day), set()).add(r.metric)
    want = [(*key, ({"tx_count", "price_usd"} - have).pop()) for key, have in days.items() if len(have) == 1]
    assert rows(ingest.chain_metric_gaps(spark, str(data_root() / name))) == sorted(want, key=repr)


@pytest.mark.parametrize("name", ROOTS)
def test_quality_report(spark, name):
    root = str(data_root() / name)
    files = {f"history/{m.dataset_code}.csv": m.market_id for m in landed(name, "markets").itertuples()}
    lines = {(r.file_name, r.line_no): r.line for r in landed(name, "bar_lines").itertuples()}
    repeated: dict[int, int] = {}
    for (file, no), line in lines.items():
        header = line.removesuffix("\r").split(",")[0].lower() == "date"
        if not header and lines.get((file, no - 1)) == line and file in files:
            repeated[files[file]] = repeated.get(files[file], 0) + 1
    count = lambda df: {r.market_id: r["count"] for r in df.groupBy("market_id").count().collect()}
    rejected, conflicts = count(ingest.bar_line_quarantine(spark, root)), count(ingest.conflicting_bar_days(spark, root))
    want = []
    for key, bars in bar_days(spark, root).items():
        span = (max(b.dt for b in bars) - min(b.dt for b in bars)).days + 1
        want.append((
            key, len(bars), span - len(bars), conflicts.get(key, 0), rejected.get(key, 0), sum(b.vwap is None for b in bars),
            sum(b.base_volume == 0 for b in bars), sum(b.high < b.low for b in bars),
            sum(b.close > b.high or b.close < b.low for b in bars), repeated.get(key, 0),
        ))
    assert rows(ingest.feed_quality_report(spark, root)) == sorted(want, key=repr)


def test_partitioned_tables_are_written_by_many_tasks(spark, tmp_path):
    rows = spark.range(64).select(F.col("id").alias("market_id"), F.lit(1.0).alias("rho"))
    write_table(rows, str(tmp_path / "rho"), ["market_id"])
    files = [p.name for p in (tmp_path / "rho").glob("market_id=*/part-*")]
    assert len(files) == 64 and len({name.split("-")[1] for name in files}) > 4


def test_stored_rows_are_compared_as_a_multiset(spark):
    table = lambda *rows: spark.createDataFrame(rows, "market_id long, rho double")
    same = lambda a, b: tuple(compare_stored(a, b).first())
    a, none, nan = (1, 0.5), (2, None), (3, float("nan"))
    assert same(table(a, a, none, nan), table(nan, a, none, a)) == (4, True)
    assert same(table(a, a, none), table(a, none, none)) == (3, False)
    assert same(table(a), table()) == (1, False) and same(table(), table(a)) == (0, False)
    assert same(table(), table()) == (0, True)


def test_written_tables_hold_their_results(spark, sf0001):
    got = {r.table_name: (r.rows, r.matches) for r in evaluation.write_result_tables(spark, sf0001).collect()}
    markets = common.bars(spark, sf0001).select("market_id").distinct().count()
    assert got["factor_correlation_report"] == (8 * markets, True) and got["impute_surrogates"] == (3 * markets, True)
    assert got["compare_models"] == (evaluation.compare_models(spark, sf0001).count(), True)


def test_fitted_models_and_their_predictions(spark, sf0001):
    examples = modeling.split_examples(spark, sf0001).toPandas()
    train, test = examples[examples["is_train"]], examples[~examples["is_train"]]
    trained = set(train["market_id"])
    trees = modeling.random_forest_regression(spark, sf0001).toPandas()
    assert set(zip(trees["market_id"], trees["tree"])) == {(m, i) for m in trained for i in range(8)}
    assert trees["depth"].max() <= 30 and (trees["nodes"] % 2 == 1).all() and trees["depth"].max() > 5
    rounds = modeling.gbt_regression(spark, sf0001).toPandas()
    assert {(r.market_id, r.round, r.weight) for r in rounds.itertuples()} == {(m, i, w) for m in trained for i, w in enumerate((1, 0.1, 0.1))}
    assert rounds["depth"].max() == 3

    scored = modeling.score_holdout(spark, sf0001).toPandas()
    closes = {(r.market_id, r.dt): r.label for r in test.itertuples()}
    ranges = train.groupby("market_id")["label"].agg(["min", "max"])
    for model, part in scored.groupby("model"):
        assert {(r.market_id, r.dt): r.label for r in part.itertuples()} == closes and len(part) == len(closes), model
        part = part[part["market_id"].isin(trained)]
        assert part["prediction"].map(math.isfinite).all()
        if model == "forest":
            low, high = (part["market_id"].map(ranges[c]) for c in ("min", "max"))
            assert ((part["prediction"] >= low - 1e-9) & (part["prediction"] <= high + 1e-9)).all()
        first = part[part["market_id"] == 1]
        r2 = 1 - ((first["label"] - first["prediction"]) ** 2).sum() / ((first["label"] - first["label"].mean()) ** 2).sum()
        assert r2 > (0.95 if model == "forest" else 0.9)


def test_forecasts_know_only_earlier_days(spark, sf0001):
    cutoff = dt.date(2017, 6, 1)
    columns = ["close", "base_volume", "quote_volume", "vwap", "interest", "alt_txns", "alt_price"]
    panel = common.filled_panel(spark, sf0001).toPandas().sort_values(["market_id", "dt"])
    usable = panel["close"].notna()
    for lag in (1, 2):
        usable &= panel.groupby("market_id")[columns].shift(lag).notna().all(axis=1)
    naive = panel.groupby("market_id")["close"].shift(1)
    want = {(r.market_id, r.dt): (r.close, n) for r, n, ok in zip(panel.itertuples(), naive, usable) if ok and r.dt >= cutoff}
    got = modeling.lagged_forecast(spark, sf0001).toPandas()
    assert {(r.market_id, r.dt): (r.label, r.naive) for r in got.itertuples()} == want and len(got) == len(want)
    trained = set(panel[usable & (panel["dt"] < cutoff)]["market_id"])
    assert (got["prediction"].notna() == got["market_id"].isin(trained)).all()
