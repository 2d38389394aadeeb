"""Ingest of made-up landed lines, and the trade jobs against pandas versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from factorlens.config import LATE_AFTER_SECONDS
from factorlens.plans import ingest, trading
from factorlens.sources import bars as bar_source
from factorlens.sources import feeds

from .conftest import data_root

ROOTS = ["sf0.01", "odd"]


def folder(name: str) -> str:
    return str(data_root() / name)


# Made-up bar history: two appended downloads, CRLF endings, bad lines.
LINES = [
    "Date,Open,High,Low,Close,Volume (BTC),Volume (Currency),Weighted Price\r",
    "2016-01-03,10,12,9,11,5,55,11.0\r",
    "2016-01-02,9,10,8,9.5,4,38,9.5\r",
    "2016-01-02,9,10,8,9.5,4,38,9.5\r",
    "2016-01-01,8,9,7,8.5,0,0,1.7976931348623157E308\r",
    "2016-13-01,8,9,7,8.5,1,1,1\r",
    "2015-12-31,8,9,7,NaN,1,1,1\r",
    "2015-12-30,8,9,7\r",
    "DATE,Open,High,Low,Close,Volume (BTC),Volume (Currency),Weighted Price\r",
    "2016-01-04,11,13,10,12,6,72,12.0\r",
    "2016-01-03,10,12,9,11.5,7,80,11.4\r",
]


@pytest.fixture(scope="module")
def landed(spark):
    rows = [("history/X.csv", i + 1, line) for i, line in enumerate(LINES)] + [("history/NOPE.csv", 1, "2016-01-01,1,1,1,1,1,1,1")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    markets = spark.createDataFrame([(7, "X")], "market_id long, dataset_code string")
    return lines, markets


def test_bar_ingest_keeps_newest_download(landed):
    lines, markets = landed
    got = {r.dt.isoformat(): r for r in bar_source.ingest_bars(lines, markets).collect()}
    assert sorted(got) == ["2016-01-01", "2016-01-02", "2016-01-03", "2016-01-04"]
    assert got["2016-01-03"].close == 11.5 and got["2016-01-03"].base_volume == 7
    assert got["2016-01-01"].vwap is None and got["2016-01-01"].base_volume == 0
    assert got["2016-01-04"].weekday == 0 and got["2016-01-03"].weekday == 6


def test_bar_quarantine_reasons(landed):
    lines, markets = landed
    classified = bar_source.classify_lines(lines, markets)
    got = {(r.file_name, r.line_no): r.reason for r in bar_source.quarantine(classified).collect()}
    assert got == {
        ("history/X.csv", 6): "bad_date",
        ("history/X.csv", 7): "bad_number",
        ("history/X.csv", 8): "field_count",
        ("history/NOPE.csv", 1): "unknown_file",
    }
    conflicts = bar_source.conflicting_days(bar_source.day_versions(classified)).collect()
    assert [(r.dt.isoformat(), r.first_close, r.kept_close) for r in conflicts] == [("2016-01-03", 11.0, 11.5)]
    repeated = bar_source.repeated_lines(bar_source.typed_lines(classified)).collect()
    assert [r.line_no for r in repeated] == [4]


@pytest.mark.parametrize("entries", [bar_source.BROADCAST_ENTRIES, 0])
def test_downloads_of_many_headers_are_counted_without_shuffling_lines(spark, monkeypatch, entries):
    monkeypatch.setattr(bar_source, "BROADCAST_ENTRIES", entries)
    rng = np.random.default_rng(3)
    texts = {f"history/F{f}.csv": [rng.choice(["Date,x", "dAtE\r", "1,2", "1,2", "", "dates"]) for _ in range(60 * f)] for f in range(5)}
    texts["history/none.csv"] = ["1,2"] * 9
    rows = [(f, i + 1, str(line)) for f, lines in texts.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(5)
    markets = spark.createDataFrame([(f, f"F{f}") for f in range(4)], "market_id long, dataset_code string")
    seen = [("history/F1.csv", -i) for i in range(7)] + [("history/elsewhere.csv", 1)]
    seen = spark.createDataFrame(seen, "file_name string, line_no long")
    classified = bar_source.classify_lines(lines, markets, seen)
    want = {}
    for f, lines_ in texts.items():
        n = 7 if f == "history/F1.csv" else 0
        for i, line in enumerate(lines_):
            n += str(line).removesuffix("\r").split(",")[0].lower() == "date"
            want[f, i + 1] = n
    assert {(r.file_name, r.line_no): r.download for r in classified.collect()} == want
    plan = classified._jdf.queryExecution().executedPlan().toString()
    assert ("Exchange hashpartitioning" in plan) == (entries == 0)


def test_repeats_are_found_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(bar_source, "REPEAT_BLOCK", 3)
    rng = np.random.default_rng(4)
    texts = [str(rng.choice(["Date", "a", "b"])) for _ in range(200)]
    lines = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    markets = spark.createDataFrame([(1, "X")], "market_id long, dataset_code string")
    got = bar_source.repeated_lines(bar_source.typed_lines(bar_source.classify_lines(lines, markets))).collect()
    assert sorted(r.line_no for r in got) == [i + 1 for i in range(1, 200) if texts[i] == texts[i - 1] != "Date"]


def test_dates_and_numbers_are_parsed_leniently(spark):
    # Made-up export rows: padded, unpadded, impossible, day-first, ISO and empty days.
    rows = [
        ("c", "tx_count", "7/30/2015", 1438214400, 1.0),
        ("c", "tx_count", "07/31/2015", 1438300800, 1.0),
        ("c", "tx_count", "2/30/2016", 1456790400, 1.0),
        ("c", "tx_count", "31/7/2015", 1438300800, 1.0),
        ("c", "tx_count", "2015-08-01", 1438387200, 1.0),
        ("c", "tx_count", "", 1438473600, 1.0),
        ("c", "price_usd", "8/2/2015", 1438387200, 1.0),
    ]
    df = spark.createDataFrame(rows, "chain string, metric string, date_utc string, unix_ts long, value double")
    got = {r.date_utc: r for r in feeds.normalized_dates(df).collect()}
    assert got["7/30/2015"].iso == "2015-07-30" and got["7/30/2015"].agrees
    assert got["07/31/2015"].iso == "2015-07-31"
    assert got["2/30/2016"].iso is None
    assert got["31/7/2015"].iso is None
    assert got["8/2/2015"].iso == "2015-08-02" and got["8/2/2015"].agrees is False
    for r in got.values():
        epoch_day = dt.datetime.fromtimestamp(r.unix_ts, dt.timezone.utc).date()
        assert r.agrees == (None if r.dt is None else r.dt == epoch_day)
        assert (r.iso is None) == (r.dt is None)
    scores = spark.createDataFrame([(s,) for s in ["42", "<1", "", None, "1.2.3", " 7 ", "n/a"]], "score string")
    values = {r.score: r.value for r in feeds.score_values(scores).collect()}
    assert values["42"] == 42.0 and values["1.2.3"] is None and values["n/a"] is None and values[""] is None


@pytest.mark.parametrize("root", ROOTS)
def test_trade_dedup_and_bars_match_pandas(spark, root):
    raw = spark.read.parquet(f"{folder(root)}/trades.parquet").toPandas()
    first = raw.sort_values(["recv_ts"], kind="mergesort").groupby("trade_id", as_index=False).first()
    clean = trading.trade_dedup(spark, folder(root)).toPandas()
    assert len(clean) == raw["trade_id"].nunique()
    merged = clean.merge(first, on="trade_id", suffixes=("", "_want"))
    assert (merged["recv_ts"] == merged["recv_ts_want"]).all()
    assert (merged["deliveries"] == merged["trade_id"].map(raw.groupby("trade_id").size())).all()
    valid = clean[clean["valid"]].copy()
    assert ((valid["price"] > 0) & (valid["amount"] > 0)).all()
    valid["dt"] = pd.to_datetime(valid["trade_ts"]).dt.date
    valid = valid.sort_values(["trade_ts", "trade_id"])
    want = valid.groupby(["market_id", "dt"]).agg(
        open=("price", "first"), close=("price", "last"), high=("price", "max"), low=("price", "min"),
        base_volume=("amount", "sum"), trades=("price", "size"),
    )
    got = trading.trade_daily_bars(spark, folder(root)).toPandas().set_index(["market_id", "dt"]).sort_index()
    want = want.sort_index()
    assert list(got.index) == list(want.index)
    for c in ["open", "close", "high", "low", "base_volume", "trades"]:
        assert np.allclose(got[c].astype(float), want[c].astype(float)), c
    day = trading.trade_interval_bars(spark, folder(root), 1440).toPandas()
    day["dt"] = pd.to_datetime(day["window_start"]).dt.date
    day = day.set_index(["market_id", "dt"]).sort_index()
    for c in ["open", "close", "high", "low", "base_volume", "quote_volume", "vwap", "trades"]:
        assert np.allclose(day[c].astype(float), got[c].astype(float), equal_nan=True), c
    quarantined = trading.trade_quarantine(spark, folder(root)).toPandas()
    assert len(quarantined) == (~clean["valid"]).sum()


@pytest.mark.parametrize("root", ROOTS)
def test_late_trade_report_matches_pandas(spark, root):
    raw = spark.read.parquet(f"{folder(root)}/trades.parquet").toPandas()
    got = trading.late_trade_report(spark, folder(root)).toPandas().set_index("market_id")
    cols = ["trade_id", "market_id", "trade_ts", "price", "amount", "side", "recv_ts"]
    for m, g in raw.groupby("market_id"):
        versions = g.astype({"price": "object", "amount": "object", "side": "object"}).fillna("\0").drop_duplicates(cols)
        first = g.sort_values("recv_ts", kind="mergesort").groupby("trade_id").first()
        delay = (first["recv_ts"] - first["trade_ts"]).dt.total_seconds()
        late = delay > LATE_AFTER_SECONDS
        row = got.loc[m]
        assert row["messages"] == len(g)
        assert row["trades"] == g["trade_id"].nunique()
        assert row["exact_copies"] == len(g) - len(versions)
        assert row["redeliveries"] == len(versions) - g["trade_id"].nunique()
        assert row["late"] == late.sum()


def test_bar_trade_reconcile_joins_matching_days(spark):
    got = trading.bar_trade_reconcile(spark, folder("sf0.01")).toPandas()
    assert got[["market_id", "dt"]].drop_duplicates().shape[0] == len(got)
    ok = got["bar_close"] != 0
    want = 100 * (got.loc[ok, "trade_close"] - got.loc[ok, "bar_close"]) / got.loc[ok, "bar_close"]
    assert np.allclose(got.loc[ok, "close_diff_pct"], want)


def test_ingest_jobs_have_one_row_per_key(spark):
    root = folder("odd")
    bars = ingest.bar_history_ingest(spark, root).toPandas()
    assert not bars.duplicated(["market_id", "dt"]).any()
    interest = ingest.search_interest_ingest(spark, root).toPandas()
    assert not interest.duplicated(["asset_id", "week_start"]).any()
    chain = ingest.chain_metric_ingest(spark, root).toPandas()
    assert not chain.duplicated(["chain", "dt"]).any()
    raw = pd.read_parquet(data_root() / "odd" / "chain_metrics.parquet")
    raw["dt"] = pd.to_datetime(raw["unix_ts"], unit="s", utc=True).dt.date
    keys = [set(map(tuple, raw.loc[raw["metric"] == m, ["chain", "dt"]].values)) for m in ("tx_count", "price_usd")]
    assert set(map(tuple, chain[["chain", "dt"]].values)) == keys[0] & keys[1]


def test_strict_cast_fails_on_text_that_is_no_number(spark, tmp_path):
    for name, scores in (("good", ["12", " 7 ", None]), ("bad", ["12", "<1"])):
        spark.createDataFrame([(x,) for x in scores], "score string").write.parquet(f"{tmp_path}/{name}/search_interest.parquet")
    assert {r.value for r in ingest.cast_numeric(spark, f"{tmp_path}/good", strict=True).collect()} == {12.0, 7.0, None}
    with pytest.raises(Exception, match="not a number"):
        ingest.cast_numeric(spark, f"{tmp_path}/bad", strict=True).collect()
    assert {r.value for r in ingest.cast_numeric(spark, f"{tmp_path}/bad").collect()} == {12.0, None}
