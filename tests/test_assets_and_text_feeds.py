"""Dollar prices across markets, order flow, and feeds read from text files."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from factorlens.plans import assets, common, trading

from .conftest import data_root

DAY = dt.date(2017, 1, 2)


def dollar_frames(spark, folder: str) -> pd.DataFrame:
    """Bars with a dollar close, joined in pandas."""
    bars = common.bars(spark, folder).toPandas()
    markets = common.table(spark, folder, "markets").toPandas()[["market_id", "base_asset_id", "quote_ccy"]]
    rates = common.table(spark, folder, "fx_rates").toPandas().drop_duplicates()
    rates = rates.rename(columns={"rate_date": "dt", "ccy": "quote_ccy"})
    rows = bars.merge(markets, on="market_id").merge(rates, on=["dt", "quote_ccy"], how="left")
    rows.loc[rows["quote_ccy"] == "USD", "per_usd"] = 1.0
    rows = rows[rows["per_usd"] > 0].copy()
    rows["usd"] = rows["close"] / rows["per_usd"]
    return rows


def test_close_spread_and_dollar_history_match_pandas(spark, sf001):
    rows = dollar_frames(spark, sf001)
    got = assets.cross_market_close_spread(spark, sf001).toPandas().set_index(["asset_id", "dt"])
    want = {k: g for k, g in rows.groupby(["base_asset_id", "dt"]) if len(g) > 1}
    assert set(got.index) == set(want)
    for key, g in want.items():
        g = g.sort_values("market_id")
        row = got.loc[key]
        assert row["markets"] == len(g)
        assert np.isclose(row["spread_usd"], g["usd"].max() - g["usd"].min())
        assert row["low_market_id"] == g.loc[g["usd"].idxmin(), "market_id"]
        assert row["high_market_id"] == g.loc[g["usd"].idxmax(), "market_id"]
    history = assets.asset_usd_history(spark, sf001).toPandas().set_index(["asset_id", "dt"])
    traded = {k: g for k, g in rows[rows["base_volume"] > 0].groupby(["base_asset_id", "dt"])}
    assert set(history.index) == set(traded)
    for key, g in traded.items():
        assert np.isclose(history.loc[key, "close_usd"], np.average(g["usd"], weights=g["base_volume"]))
        assert np.isclose(history.loc[key, "turnover_usd"], (g["quote_volume"] / g["per_usd"]).sum())


def test_bars_without_a_usable_rate_are_left_out(spark):
    bars = spark.createDataFrame([(m, DAY, 10.0) for m in (1, 2, 3, 4)], "market_id long, dt date, close double")
    markets = spark.createDataFrame(
        [(1, 7, "USD"), (2, 7, "EUR"), (3, 7, "GBP"), (4, 7, "JPY")], "market_id long, base_asset_id long, quote_ccy string"
    )
    rates = spark.createDataFrame(
        [(DAY, "EUR", 0.5), (DAY, "EUR", 0.5), (DAY, "GBP", None), (dt.date(2017, 1, 1), "JPY", 100.0)],
        "rate_date date, ccy string, per_usd double",
    )
    got = {r.market_id: r.per_usd for r in assets.dollar_bars(bars, markets, rates).collect()}
    assert got == {1: 1.0, 2: 0.5}


def test_order_flow_matches_pandas(spark, sf001):
    clean = trading.clean_trades(spark, sf001).where("valid AND side IS NOT NULL").toPandas()
    clean["dt"] = clean["trade_ts"].dt.date
    clean["signed"] = np.where(clean["side"] == "buy", clean["amount"], -clean["amount"])
    days = clean.groupby(["market_id", "dt"])[["signed", "amount"]].sum()
    flow = (days["signed"] / days["amount"]).round(9)
    closes = common.bars(spark, sf001).toPandas().set_index(["market_id", "dt"])["close"]
    got = trading.order_flow_correlation(spark, sf001).toPandas().set_index(["market_id", "lead"])
    markets = common.table(spark, sf001, "markets").toPandas()["market_id"]
    assert set(got.index) == {(m, lead) for m in markets for lead in (0, 1)}
    for (market, lead), row in got.iterrows():
        close = closes[market].to_dict() if market in closes.index else {}
        pairs = []
        for day, imbalance in flow[market].items() if market in flow.index else ():
            at = day + dt.timedelta(days=lead)
            before = close.get(at - dt.timedelta(days=1), 0)
            if at in close and before > 0:
                pairs.append((imbalance, round(close[at] / before - 1, 9)))
        assert row["n"] == len(pairs)
        x, y = (pd.Series(side, dtype=float) for side in (zip(*pairs) if pairs else ((), ())))
        want = x.rank().corr(y.rank()) if len(x) > 1 else np.nan
        assert (pd.isna(want) and pd.isna(row["rho"])) or np.isclose(want, row["rho"], atol=1e-6)
