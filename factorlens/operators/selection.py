"""Choosing among factors that say partly the same."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import job_dir
from ..sources.sinks import store
from .correlation import common_day_correlations, is_present, rank_correlation, series_columns

PICKS = "market_id bigint, position int, factor string, relevance double, redundancy double"
#: Series of either side that a task compares with each other, and outside series that are ranked together.
BLOCK, COLUMNS = 512, 64


def pair_correlations(panel: DataFrame, columns: Sequence[str], by: str = "market_id") -> DataFrame:
    """``a``, ``b`` and ``rho`` of every pair of columns per series, over the rows where both are present."""
    cells = [
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in combinations(columns, 2)
    ]
    pairs = panel.select(by, F.explode(F.array(*cells)).alias("p")).select(by, "p.*")
    return rank_correlation(pairs, "x", "y", [by, "a", "b"]).select(by, "a", "b", "rho")


def _pick_in_turn(target: str):
    """Orders one series' factors; it gets one row for each pair of columns."""

    def run(pairs: pd.DataFrame) -> pd.DataFrame:
        strength = {frozenset((a, b)): abs(rho) for a, b, rho in zip(pairs["a"], pairs["b"], pairs["rho"]) if rho == rho}
        names = sorted(set(pairs["a"]) | set(pairs["b"]) - {target})
        left = [f for f in names if f != target and frozenset((f, target)) in strength]
        picked, rows = [], []
        while left:
            redundancy = {f: sum(strength.get(frozenset((f, p)), 0.0) for p in picked) / max(1, len(picked)) for f in left}
            gain = lambda f: round(strength[frozenset((f, target))] - redundancy[f], 9)
            best = min(left, key=lambda f: (-gain(f), f))
            picked.append(best)
            left.remove(best)
            rows.append((pairs["market_id"].iloc[0], len(picked), best, strength[frozenset((best, target))], redundancy[best]))
        return pd.DataFrame(rows, columns=["market_id", "position", "factor", "relevance", "redundancy"])

    return run


def distinct_order(panel: DataFrame, target: str, candidates: Sequence[str]) -> DataFrame:
    """Each market's candidates in the order in which they add most to those before them.

    ``relevance`` is the strength of a factor's rank correlation with ``target``, ``redundancy`` its mean strength
    with the factors picked before.  The next pick has the largest difference of both; names decide ties.
    Candidates without a correlation with the target are left out.
    """
    pairs = pair_correlations(panel, [target, *candidates])
    return pairs.groupBy("market_id").applyInPandas(_pick_in_turn(target), PICKS)


def _packed(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row for each series, with its ``days`` and ``values`` side by side, stored in the shared folder."""
    days = F.collect_list(F.struct(F.unix_date("dt").alias("day"), F.col(value).alias("value")))
    packed = rows.where(is_present(value)).groupBy(*keys).agg(days.alias("_days"))
    packed = packed.select(*keys, F.col("_days.day").alias("days"), F.col("_days.value").alias("values"))
    return store(rows.sparkSession, packed, f"{job_dir(rows.sparkSession, 'packed_series')}/series")


PAIRS = "market_id bigint, chain string, factor string, rho double, n bigint"


def _compare_blocks(k: int, min_days: int):
    """Each market's strongest pairs with one block of outside series."""

    def run(markets: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(markets) and len(others):
            others = others.sort_values(["chain", "factor"], na_position="first")
            chain, factor = others["chain"].to_numpy(object), others["factor"].to_numpy(object)
            days = np.unique(np.concatenate(others["days"].to_list()))
            series = list(zip(others["days"], others["values"]))
            blocks = [series_columns(days, series[at : at + COLUMNS]) for at in range(0, len(series), COLUMNS)]
            for market, own, day, value in zip(*(markets[c] for c in ("market_id", "own_chain", "days", "values"))):
                rho, n = (np.concatenate(x) for x in zip(*(common_day_correlations(days, b, day, value) for b in blocks)))
                outside = np.array([c is not None for c in chain]) if own is None else chain != own
                left = np.flatnonzero(outside & (n >= min_days) & ~np.isnan(rho))
                left = left[np.argsort(-np.abs(rho[left]), kind="stable")]
                strength = np.abs(rho[left])
                # Strengths count to 9 decimals.  Of equal ones the first k by name are enough.
                keep = strength >= (strength[k - 1] - 2e-9 if len(left) > k else 0)
                keep &= np.arange(len(left)) - np.searchsorted(-strength, -strength) < k
                found += [(market, chain[i], factor[i], rho[i], n[i]) for i in left[keep]]
        return pd.DataFrame(found, columns=["market_id", "chain", "factor", "rho", "n"])

    return run


def strongest_pairs(changes: DataFrame, others: DataFrame, k: int, min_days: int) -> DataFrame:
    """Per market, the ``k`` outside series whose daily changes move most with the market's.

    ``changes`` has ``market_id``, ``own_chain``, ``dt`` and ``change``; ``others`` has ``chain``, ``factor``, ``dt`` and
    ``other``; both have one row for each series and day.  A market's own chain is left out, as are pairs with fewer
    than ``min_days`` common days.

    Every market is compared with every outside series.  Series are packed into rows and meet in blocks, so
    that days of pairs are never shuffled, and a block returns only its markets' strongest pairs.
    """
    markets, series = _packed(changes, ["market_id", "own_chain"], "change"), _packed(others, ["chain", "factor"], "other")
    rows, columns = (max(1, -(-df.count() // BLOCK)) for df in (markets, series))
    dealt = lambda key, n: F.pmod(F.xxhash64(*key), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = markets.withColumn("_row", dealt(["market_id"], rows)).withColumn("_column", each(columns))
    right = series.withColumn("_column", dealt(["chain", "factor"], columns)).withColumn("_row", each(rows))
    left, right = (df.repartition(rows * columns, "_row", "_column").groupBy("_row", "_column") for df in (left, right))
    rho = left.cogroup(right).applyInPandas(_compare_blocks(k, min_days), PAIRS)
    order = Window.partitionBy("market_id").orderBy(F.round(F.abs("rho"), 9).desc(), "chain", "factor")
    ranked = rho.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("market_id", "position", "chain", "factor", "rho", "n")
