"""Panel, fill and ordering jobs against pandas versions, round trips and invariants."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from factorlens.config import CORRELATION_FACTORS, DISPLAY_SCALES, FEED_COLUMNS, LABEL, MODEL_FEATURES, OVERLAY_FACTORS
from factorlens.plans import common, panel

from .conftest import data_root

ROOTS = ["sf0.01", "odd"]


def folder(name: str) -> str:
    return str(data_root() / name)


def raw_panel(spark, root) -> pd.DataFrame:
    p = common.panel(spark, folder(root)).toPandas()
    return p.sort_values(["market_id", "dt"]).reset_index(drop=True)


@pytest.mark.parametrize("root", ROOTS)
def test_mean_fill_and_median_fill_match_pandas(spark, root):
    p = raw_panel(spark, root)
    means = p.groupby("market_id")[FEED_COLUMNS].mean()
    medians = p.groupby("market_id")[FEED_COLUMNS].median()
    filled = panel.panel_mean_fill(spark, folder(root)).toPandas().sort_values(["market_id", "dt"]).reset_index(drop=True)
    med = panel.impute_median(spark, folder(root)).toPandas().sort_values(["market_id", "dt"]).reset_index(drop=True)
    assert len(filled) == len(p) == len(med)
    for c in FEED_COLUMNS:
        want_mean = p[c].fillna(p["market_id"].map(means[c]))
        want_median = p[c].fillna(p["market_id"].map(medians[c]))
        assert np.allclose(filled[c].astype(float), want_mean.astype(float), equal_nan=True)
        assert np.allclose(med[c].astype(float), want_median.astype(float), equal_nan=True)
    surrogates = panel.impute_surrogates(spark, folder(root)).toPandas().set_index(["market_id", "column"])
    for m, row in means.iterrows():
        for c in FEED_COLUMNS:
            got = surrogates.loc[(m, c)]
            assert got["n"] == p.loc[p.market_id == m, c].notna().sum()
            assert got["n_missing"] == p.loc[p.market_id == m, c].isna().sum()
            assert np.isclose(got["mean"], row[c], equal_nan=True)


def test_approx_median_is_a_present_value_near_the_middle(spark):
    p = raw_panel(spark, "sf0.01")
    got = panel.approx_impute_median(spark, folder("sf0.01")).toPandas()
    for _, r in got.iterrows():
        values = p.loc[p.market_id == r.market_id, r.column].dropna().to_numpy()
        assert r.n == len(values)
        if len(values) == 0:
            assert pd.isna(r["median"])
            continue
        below = (values < r["median"]).mean()
        assert r["median"] in set(values)
        assert below <= 0.5 + 0.02 and (values <= r["median"]).mean() >= 0.5 - 0.02


@pytest.mark.parametrize("root", ROOTS)
def test_carry_forward_matches_as_of_merge(spark, root):
    got = panel.carry_forward_interest(spark, folder(root)).toPandas()
    bars = common.bars(spark, folder(root)).select("market_id", "dt").toPandas()
    weeks = common.interest(spark, folder(root)).where("interest is not null").toPandas()
    markets = common.table(spark, folder(root), "markets").select("market_id", "base_asset_id").toPandas()
    w = weeks.merge(markets, left_on="asset_id", right_on="base_asset_id")[["market_id", "week_start", "interest"]]
    bars["dt"] = pd.to_datetime(bars["dt"])
    w["week_start"] = pd.to_datetime(w["week_start"])
    want = pd.merge_asof(
        bars.sort_values("dt"), w.sort_values("week_start"), left_on="dt", right_on="week_start", by="market_id", direction="backward"
    )
    got["dt"] = pd.to_datetime(got["dt"])
    merged = got.merge(want, on=["market_id", "dt"], suffixes=("", "_want"))
    assert len(merged) == len(bars) == len(got)
    assert np.allclose(merged["interest"].astype(float), merged["interest_want"].astype(float), equal_nan=True)


@pytest.mark.parametrize("root", ROOTS)
def test_join_search_interest_matches_only_week_starts(spark, root):
    got = panel.join_search_interest(spark, folder(root)).toPandas()
    weeks = common.interest(spark, folder(root)).toPandas()
    markets = common.table(spark, folder(root), "markets").toPandas()
    keyed = weeks.merge(markets, left_on="asset_id", right_on="base_asset_id")[["market_id", "week_start"]]
    starts = set(zip(keyed.market_id, keyed.week_start))
    assert list(got["matched"]) == [(m, d) in starts for m, d in zip(got.market_id, got.dt)]
    assert got.loc[~got.matched, "interest"].isna().all()


@pytest.mark.parametrize("root", ROOTS)
def test_orderings(spark, root):
    seq = panel.sequence_index(spark, folder(root)).toPandas()
    for _, g in seq.groupby("market_id"):
        g = g.sort_values("dt")
        assert list(g["seq"]) == list(range(len(g)))
        first = g["dt"].min()
        assert list(g["days_since_first"]) == [(d - first).days for d in g["dt"]]
    ordered = panel.sort_by_date(spark, folder(root)).toPandas()
    assert list(ordered["pos"]) == list(range(len(ordered)))
    keys = list(zip(ordered.market_id, ordered.dt))
    assert keys == sorted(keys)


@pytest.mark.parametrize("root", ROOTS)
def test_long_form_round_trip_and_scaling(spark, root):
    filled = common.filled_panel(spark, folder(root)).toPandas().set_index(["market_id", "dt"]).sort_index()
    long = panel.factor_long_form(spark, folder(root)).toPandas()
    assert len(long) == len(filled) * len(CORRELATION_FACTORS)
    wide = long.set_index(["market_id", "dt", "factor"])["value"].unstack("factor").sort_index()
    for f in CORRELATION_FACTORS:
        assert np.allclose(wide[f].astype(float), filled[f].astype(float), equal_nan=True)
    scaled = panel.scale_factors(spark, folder(root)).toPandas().set_index(["market_id", "dt"]).sort_index()
    for f in ["base_volume", "interest", "alt_price", "alt_txns"]:
        mult, div = DISPLAY_SCALES[f]
        assert np.allclose(scaled[f].astype(float), filled[f].astype(float) * mult / div, equal_nan=True)
    overlay = panel.factor_overlay_series(spark, folder(root)).toPandas()
    assert len(overlay) == len(filled) * len(OVERLAY_FACTORS)
    kept = panel.drop_columns(spark, folder(root)).columns
    assert set(kept) == {"market_id", "dt", LABEL, *MODEL_FEATURES}


@pytest.mark.parametrize("root", ROOTS)
def test_panel_row_count_matches_pandas(spark, root):
    p = raw_panel(spark, root)
    got = panel.panel_row_count(spark, folder(root)).toPandas().set_index("market_id")
    for m, g in p.groupby("market_id"):
        assert got.loc[m, "rows"] == len(g)
        for c in FEED_COLUMNS:
            assert got.loc[m, f"null_{c}"] == g[c].isna().sum()
