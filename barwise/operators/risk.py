"""How far a symbol's losses went beyond what its recent returns warned of."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.windows import series_window


def backtest_value_at_risk(clean: DataFrame, window: int = 250, tail: float = 0.01) -> DataFrame:
    """Days on which a return fell below the warning level of the ``window`` returns before it.

    The warning level is the return of ascending rank ``ceil(tail * window)``.
    Only traded rows with a positive close count, and a return is from one such
    row to the next. Symbols with fewer than ``window`` returns are left out.
    Returns symbol, days (with a warning level), breaches, and value_at_risk, the
    level that holds for the next day. Losses are negative. A task holds one
    symbol's returns at a time.
    """
    if not 0 < tail <= 1 or window < 1:
        raise ValueError("tail must be in (0, 1] and window >= 1")
    rank = math.ceil(tail * window - 1e-9)

    def judge(table: pa.Table) -> pa.Table:
        returns = table.sort_by("date")["value"].to_numpy()
        if len(returns) < window:
            return table.slice(0, 0).select(["symbol"]).append_column("days", pa.array([], pa.int64())).append_column(
                "breaches", pa.array([], pa.int64())).append_column("value_at_risk", pa.array([], pa.float64()))
        levels = np.partition(np.lib.stride_tricks.sliding_window_view(returns, window), rank - 1, axis=1)[:, rank - 1]
        breaches = int((returns[window:] < levels[:-1] - 1e-12).sum())
        return pa.table({"symbol": [table["symbol"][0].as_py()], "days": [len(returns) - window], "breaches": [breaches],
                         "value_at_risk": [float(levels[-1])]})

    traded = clean.where("volume > 0 and close > 0")
    returns = traded.select("symbol", "date", (F.col("close") / F.lag("close").over(series_window(("symbol",))) - 1).alias("value"))
    return returns.where("value is not null").groupBy("symbol").applyInArrow(
        judge, "symbol string, days long, breaches long, value_at_risk double")
