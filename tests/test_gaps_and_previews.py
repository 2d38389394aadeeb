"""Missing days and latest rows, worked out again in plain Python from the parsed feeds."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from factorlens.plans import common, ingest

from .conftest import data_root

DAY = dt.timedelta(days=1)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_gaps_are_the_missing_days(spark, name):
    root = str(data_root() / name)
    days = defaultdict(set)
    for r in common.bars(spark, root).select("market_id", "dt").collect():
        days[r.market_id].add(r.dt)
    missing = {
        (market, min(seen) + i * DAY)
        for market, seen in days.items()
        for i in range((max(seen) - min(seen)).days)
        if min(seen) + i * DAY not in seen
    }
    gaps = ingest.bar_calendar_gaps(spark, root).collect()
    told = [(g.market_id, g.gap_start + i * DAY) for g in gaps for i in range(g.days)]
    assert missing and len(told) == len(set(told)) and set(told) == missing
    for g in gaps:
        assert g.gap_end == g.gap_start + (g.days - 1) * DAY
        assert {g.gap_start - DAY, g.gap_end + DAY} <= days[g.market_id]


def test_preview_holds_the_latest_bars(spark, sf0001):
    bars = defaultdict(dict)
    for r in common.bars(spark, sf0001).select("market_id", "dt", "close").collect():
        bars[str(r.market_id)][r.dt] = r.close
    shown = defaultdict(list)
    for r in ingest.preview_rows(spark, sf0001, 4).where("feed = 'bars'").collect():
        shown[r.series].append((r.rank, r.dt, r.value))
    assert shown.keys() == bars.keys()
    for series, rows in shown.items():
        latest = sorted(bars[series], reverse=True)[:4]
        assert sorted(rows) == [(i, day, bars[series][day]) for i, day in enumerate(latest, 1)]
