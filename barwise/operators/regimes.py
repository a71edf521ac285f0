"""Periods of steady volatility: the cheapest way to cut a symbol's history.

A cut costs the squared distances of all values from their period's mean, plus a
penalty for each period. The cheapest cut of the first ``t`` values ends with one
period, after the cheapest cut of what lies before it, so one pass over the
values finds it. Starts that can't win any more are dropped on the way, which
keeps the pass near linear where levels do shift.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .indicators import volatility_pct_expr

TIE = 1e-9


def cheapest_cut(values: np.ndarray, min_rows: int, penalty: float) -> list[int]:
    """First positions of the periods of the cheapest cut; of equal ones, one with the fewest periods."""
    n = len(values)
    if n < 2 * min_rows or np.ptp(values) <= 1e-12 * abs(values).max():
        return [0]
    x = values - values.mean()
    sums, squares = np.append(0.0, np.cumsum(x)), np.append(0.0, np.cumsum(x * x))
    price = penalty * squares[-1] / n * math.log(n)
    cost, periods, start = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
    cost[0] = 0.0
    # A start that lost against the cut at t is out once a period can begin at t and be complete.
    open_starts, out_from = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    for t in range(min_rows, n + 1):
        stay = out_from > t
        new = t - min_rows
        if not stay.all():
            open_starts, out_from = open_starts[stay], out_from[stay]
        if math.isfinite(cost[new]):
            open_starts, out_from = np.append(open_starts, new), np.append(out_from, n + 1)
        inner = squares[t] - squares[open_starts] - (sums[t] - sums[open_starts]) ** 2 / (t - open_starts)
        total = cost[open_starts] + np.maximum(inner, 0.0)
        near = np.flatnonzero(total + price <= (total.min() + price) * (1 + TIE))
        best = near[np.lexsort((total[near], periods[open_starts[near]]))[0]]
        cost[t], start[t] = total[best] + price, open_starts[best]
        periods[t] = periods[start[t]] + 1
        out_from[(total > cost[t] * (1 + TIE)) & (out_from > n)] = t + min_rows
    found, at = [], n
    while at:
        at = int(start[at])
        found.append(at)
    return found[::-1]


PERIODS = "symbol string, start_date date, end_date date, rows long, level double"


def volatility_change_points(clean: DataFrame, min_rows: int = 20, penalty: float = 1.0) -> DataFrame:
    """Periods between shifts of each symbol's daily range relative to its low, on traded days.

    Each period has ``min_rows`` rows at least, and each costs ``penalty`` times
    the symbol's variance times the logarithm of its row count. A symbol with
    fewer than twice ``min_rows`` rows is one period. Returns symbol, start_date,
    end_date, rows and level (the mean). A task holds one symbol's days at a time.
    """
    if min_rows < 1:
        raise ValueError("min_rows must be >= 1")

    def cut(table: pa.Table) -> pa.Table:
        table = table.sort_by("date")
        values = table["value"].to_numpy()
        starts = cheapest_cut(values, min_rows, penalty)
        ends = [*starts[1:], len(values)]
        return pa.table({
            "symbol": table["symbol"].take(starts), "start_date": table["date"].take(starts),
            "end_date": table["date"].take([e - 1 for e in ends]), "rows": pa.array([e - s for s, e in zip(starts, ends, strict=True)], pa.int64()),
            "level": pa.array([float(values[s:e].mean()) for s, e in zip(starts, ends, strict=True)]),
        })

    rows = clean.where("volume > 0").select("symbol", "date", volatility_pct_expr().alias("value"))
    return rows.where("value is not null").groupBy("symbol").applyInArrow(cut, PERIODS)
