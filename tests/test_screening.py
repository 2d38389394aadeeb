"""Anomalies, repairs, factor choice and error intervals against plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
import pandas as pd
import pytest

from factorlens.config import FEATURE_CANDIDATES
from factorlens.operators import selection
from factorlens.operators.metrics import error_difference_interval
from factorlens.plans import common, correlation, ingest, trading

from .conftest import data_root

DAY = dt.date(2016, 1, 1)


def rho(x: pd.Series, y: pd.Series) -> float | None:
    ok = x.notna() & y.notna()
    x, y = x[ok].rank(), y[ok].rank()
    return None if len(x) < 2 or x.nunique() < 2 or y.nunique() < 2 else float(np.corrcoef(x, y)[0, 1])


def plain_anomalies(rows: list[tuple], window: int, limit: float) -> dict[tuple, tuple]:
    found, series = {}, {}
    for factor, name, day, value in sorted(rows, key=lambda r: r[:3]):
        if value is None or not value > 0:
            continue
        values, changes = series.setdefault((factor, name), ([], []))
        if values:
            change = round(math.log(value / values[-1]), 9)
            if len(changes) >= window:
                usual = statistics.median(changes[-window:])
                mad = statistics.median(abs(c - usual) for c in changes[-window:])
                if abs(change - usual) > limit * mad:
                    found[factor, name, day] = (value, change, abs(change - usual) / mad if mad else None)
            changes.append(change)
        values.append(value)
    return found


def assert_same_anomalies(got, want):
    got = {(r.factor, r.series, r.dt): (r.value, r.change, r.score) for r in got}
    assert got.keys() == want.keys() and want
    for key, (*numbers, score) in want.items():
        assert (got[key][2] is None) == (score is None), key
        assert [*got[key][:2], got[key][2] or 0] == pytest.approx([*numbers, score or 0], rel=1e-6), key


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_feed_anomalies_cover_every_feed(spark, name):
    root = str(data_root() / name)
    rows = []
    for r in common.bars(spark, root).collect():
        rows += [("close", str(r.market_id), r.dt, r.close), ("base_volume", str(r.market_id), r.dt, r.base_volume)]
    rows += [("interest", str(r.asset_id), r.week_start, r.interest) for r in common.interest(spark, root).collect()]
    for r in common.chain(spark, root).collect():
        rows += [("alt_txns", r.chain, r.dt, r.alt_txns), ("alt_price", r.chain, r.dt, r.alt_price)]
    assert_same_anomalies(ingest.feed_anomalies(spark, root).collect(), plain_anomalies(rows, 30, 6))


def test_repaired_history_holds_every_landed_and_traded_day(spark, sf0001):
    days = lambda df: {(r.market_id, r.dt) for r in df.select("market_id", "dt").collect()}
    landed, repaired = common.bars(spark, sf0001), trading.bar_history_repair(spark, sf0001)
    assert days(repaired) == days(landed) | days(trading.trade_daily_bars(spark, sf0001))
    assert repaired.count() == len(days(repaired))


def test_factors_are_picked_as_in_plain_python(spark, sf0001):
    panel = correlation.training_panel(spark, sf0001).toPandas()
    want = {}
    for market, rows in panel.groupby("market_id"):
        strength = lambda a, b: None if (r := rho(rows[a].astype(float), rows[b].astype(float))) is None else abs(r)
        left = {f: r for f in FEATURE_CANDIDATES if (r := strength(f, "close")) is not None}
        picked = []
        while left:
            redundancy = {f: np.mean([strength(f, p) or 0.0 for p in picked]) if picked else 0.0 for f in left}
            best = min(left, key=lambda f: (-round(left[f] - redundancy[f], 9), f))
            picked.append(best)
            want[market, len(picked)] = (best, left.pop(best), redundancy[best])
    got = {(r.market_id, r.position): (r.factor, r.relevance, r.redundancy) for r in correlation.distinct_factor_order(spark, sf0001).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and got[k][1:] == pytest.approx(want[k][1:], abs=1e-7) for k in want)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_outside_chains_equal_pandas(spark, name):
    root = str(data_root() / name)

    def changes(rows: pd.DataFrame, value: str) -> pd.Series:
        s = rows.set_index(pd.to_datetime(rows["dt"]))[value].astype(float).sort_index().asfreq("D")
        before = s.shift(1)
        return (s / before - 1).where(before > 0).round(9).dropna()

    table = lambda t: pd.read_parquet(f"{root}/{t}.parquet")
    own = table("markets").merge(table("assets"), left_on="base_asset_id", right_on="asset_id", how="left").set_index("market_id")["chain"]
    chains = {(c, f): changes(rows, f) for c, rows in common.chain(spark, root).toPandas().groupby("chain") for f in ("alt_txns", "alt_price")}
    want = {}
    for market, rows in common.bars(spark, root).toPandas().groupby("market_id"):
        close, found = changes(rows, "close"), []
        for (chain, factor), other in chains.items():
            both = pd.concat([close, other], axis=1, join="inner")
            r = rho(both.iloc[:, 0], both.iloc[:, 1]) if len(both) >= 90 else None
            if chain != own.get(market) and r is not None:
                found.append((-round(abs(r), 9), chain, factor, r, len(both)))
        want |= {(market, i + 1): row[1:] for i, row in enumerate(sorted(found)[:5])}
    got = {(r.market_id, r.position): (r.chain, r.factor, r.rho, r.n) for r in correlation.outside_chain_screen(spark, root).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k][:2] == want[k][:2] and got[k][2:] == pytest.approx(want[k][2:], abs=1e-7) for k in want)


def test_outside_series_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(selection, "BLOCK", 2)
    rng = np.random.default_rng(3)
    days = lambda: sorted(int(d) for d in rng.choice(60, 50, replace=False))
    markets = {(m, own): {d: float(rng.integers(9)) for d in days()} for m, own in enumerate(["a", "b", None, "z", "a"])}
    chains = {(c, f): {d: float(rng.integers(9)) for d in days()} for c in "abcd" for f in ("alt_price", "alt_txns")}
    chains["d", "alt_price"] = dict.fromkeys(range(60), 1.0)  # constant: no correlation
    rows = lambda series: [(*key, DAY + dt.timedelta(d), v) for key, values in series.items() for d, v in values.items()]
    changes = spark.createDataFrame(rows(markets), "market_id long, own_chain string, dt date, change double")
    others = spark.createDataFrame(rows(chains), "chain string, factor string, dt date, other double")
    got = selection.strongest_pairs(changes, others, 3, 40)
    assert "Join" not in got._jdf.queryExecution().optimizedPlan().toString()  # days of pairs are not spread out
    want = {}
    for (market, own), x in markets.items():
        found = []
        for (chain, factor), y in chains.items():
            both = [d for d in x if d in y]
            r = rho(pd.Series([x[d] for d in both]), pd.Series([y[d] for d in both]))
            if chain != own and len(both) >= 40 and r is not None:
                found.append((-round(abs(r), 9), chain, factor, r, len(both)))
        want |= {(market, i + 1): row[1:] for i, row in enumerate(sorted(found)[:3])}
    got = {(r.market_id, r.position): (r.chain, r.factor, pytest.approx(r.rho), r.n) for r in got.collect()}
    assert got == want and len(want) > 9


def test_error_intervals(spark):
    rng = np.random.default_rng(5)
    rows = []
    for market, n, a, b in ((1, 200, 1.0, 3.0), (2, 150, 2.0, 2.0), (3, 1, 1.0, 2.0), (4, 120, 3.0, 1.0)):
        for i in range(n):
            for model, spread in (("forest", a), ("boosted", b)):
                rows.append((model, market, DAY + dt.timedelta(i), 10.0, 10.0 + spread * float(rng.normal())))
    rows += [(model, 5, DAY, 10.0, None) for model in ("forest", "boosted")]
    schema = "model string, market_id long, dt date, label double, prediction double"
    interval = lambda df: {r.market_id: r for r in error_difference_interval(df, "forest", "boosted").collect()}
    got = interval(spark.createDataFrame(rows, schema))
    assert got == interval(spark.createDataFrame(rows[::-1], schema).repartition(5))
    assert [got[m].better for m in range(1, 6)] == ["forest", None, "forest", "boosted", None]
    assert got[3].low == got[3].high == got[3].diff and got[5].diff is None and got[5].n == 1
    for market in (1, 2, 4):
        errors = np.array([[(r[4] - 10) ** 2 for r in rows if r[:2] == (m, market)] for m in ("forest", "boosted")])
        n = errors.shape[1]
        assert got[market].n == n and got[market].diff == pytest.approx(np.subtract(*np.sqrt(errors.mean(axis=1))))
        drawn = np.sqrt(errors[:, rng.integers(0, n, (30_000, n))].mean(axis=2))
        low, high = np.percentile(drawn[0] - drawn[1], [2.5, 97.5])
        assert abs(got[market].low - low) < (high - low) / 10 and abs(got[market].high - high) < (high - low) / 10
