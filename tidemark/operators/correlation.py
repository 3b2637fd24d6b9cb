"""Which series move most alike: exact pairwise correlations in blocks of series."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Series in a block. A task compares two blocks and holds a few matrices of this size squared.
BLOCK = 1024
#: Below this share of the whole series' variance, a pair's sums have lost too many digits.
THIN = 1e-6
DECIMALS = 9


def _matrix(series: pd.DataFrame, times: np.ndarray) -> np.ndarray:
    """One row per series over ``times``, NaN where it has no value."""
    out = np.full((len(series), len(times)), np.nan)
    for row, at, values in zip(out, series["times"], series["values"]):
        row[np.searchsorted(times, at)] = values
    return out


def _scaled(x: np.ndarray) -> np.ndarray:
    """Each row with mean 0 and deviation 1, and 0 for missing values; a correlation keeps its value."""
    counts = np.maximum(np.count_nonzero(~np.isnan(x), axis=1), 1)[:, None]
    x = x - np.nansum(x, axis=1, keepdims=True) / counts
    deviation = np.sqrt(np.nansum(x * x, axis=1, keepdims=True) / counts)
    return np.nan_to_num(x / np.where(deviation > 0, deviation, 1))


def _one_correlation(x: np.ndarray, y: np.ndarray) -> float:
    """The correlation where both have a value, NaN if one of them doesn't change there."""
    both = ~np.isnan(x) & ~np.isnan(y)
    x, y = x[both], y[both]
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    return float(x @ y / math.sqrt((x @ x) * (y @ y)))


def correlations(a: np.ndarray, b: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson's correlation of each row of ``a`` with each of ``b``, and their common values.

    It covers the columns where both have a value (not NaN). It is NaN for fewer than
    ``least`` of these, and where one of the two doesn't change over them.
    """
    has_a, has_b = (~np.isnan(a)).astype(float), (~np.isnan(b)).astype(float)
    x, y = _scaled(a), _scaled(b)
    n = has_a @ has_b.T
    some = np.maximum(n, 1)
    sum_x, sum_y = x @ has_b.T, has_a @ y.T
    var_x = (x * x) @ has_b.T - sum_x * sum_x / some
    var_y = has_a @ (y * y).T - sum_y * sum_y / some
    thin = (n >= least) & ((var_x < THIN * some) | (var_y < THIN * some))
    sure = (n >= least) & ~thin
    out = np.full(n.shape, np.nan)
    out[sure] = (x @ y.T - sum_x * sum_y / some)[sure] / np.sqrt(var_x[sure] * var_y[sure])
    for i, j in np.argwhere(thin):
        out[i, j] = _one_correlation(a[i], b[j])
    return np.clip(out, -1, 1), n.astype(np.int64)


def _best(ids: np.ndarray, others: np.ndarray, r: np.ndarray, n: np.ndarray, peers: int) -> pd.DataFrame:
    """The best ``peers`` of ``others`` for each of ``ids``; ``others`` are in ascending order."""
    r = np.round(r, DECIMALS)
    top = np.argsort(-r, axis=1, kind="stable")[:, :peers]
    row = np.repeat(np.arange(len(ids)), top.shape[1])
    top = top.ravel()
    known = ~np.isnan(r[row, top])
    row, top = row[known], top[known]
    return pd.DataFrame({"id": ids[row], "peer": others[top], "correlation": r[row, top] + 0.0, "common": n[row, top]})


def _compare(least: int, peers: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def blocks(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("id")
        times = np.unique(np.concatenate(series["times"].to_list()))
        first = series["block"] == series["low"]
        a, b = series[first], series[~first]
        x, ids = _matrix(a, times), a["id"].to_numpy()
        if series["low"].iloc[0] == series["high"].iloc[0]:
            r, n = correlations(x, x, least)
            np.fill_diagonal(r, np.nan)
            return _best(ids, ids, r, n, peers)
        r, n = correlations(x, _matrix(b, times), least)
        others = b["id"].to_numpy()
        return pd.concat([_best(ids, others, r, n, peers), _best(others, ids, r.T, n.T, peers)])

    return blocks


def most_alike(series: DataFrame, n_series: int, *, least: int, peers: int, block: int = BLOCK) -> DataFrame:
    """``(id, rank, peer, correlation, common)``: the ``peers`` series that correlate best with each one.

    ``series`` has one row per ``id`` with arrays ``times`` (long) and ``values`` (double, finite)
    of equal length. Correlations are rounded to nine decimals, and equal ones rank by
    ascending ``peer``. Every pair is compared, block against block as matrix products; a
    task passes on only the best of its two blocks, so results grow with the series and
    not with their pairs.
    """
    blocks = max(1, math.ceil(n_series / block))
    own = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    dealt = series.select("id", "times", "values", own.alias("block"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = dealt.drop("other").groupBy("low", "high").applyInPandas(
        _compare(least, peers), "id string, peer string, correlation double, common long"
    )
    best = Window.partitionBy("id").orderBy(F.desc("correlation"), "peer")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= peers)
    return ranked.select("id", "rank", "peer", "correlation", "common")
