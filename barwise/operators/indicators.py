"""Technical indicators over clean daily bars, per series in date order.

Windows count grid rows, filled ones included. Each indicator is available
on its own (returning the series keys, date and its columns) and all of them
are composed by :func:`engineer_features` into a few layered projections over
one partitioning, so the whole feature table costs one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import add_normalised_emas, cumulative, ema_block_size, full_window, series_window
from ..schema import CLEAN_COLUMNS, FEATURE_COLUMNS, require_columns

KEYS = ("symbol",)
_POS = "_t"
_BLOCK = "_ema_block"
# EMA spans of the feature table: ema_10, the MACD pair 12/26 and its signal 9.
_EMA_SPANS = (10, 12, 26, 9)


def _w(keys, time):
    return series_window(keys, time)


# ---- scalar projections -------------------------------------------------------

def volatility_abs_expr() -> Column:
    """Daily range, high minus low (negative where high is below low)."""
    return F.col("high") - F.col("low")


def volatility_pct_expr() -> Column:
    """Range as a fraction of the low; null rather than infinite when low is 0."""
    return F.try_divide(F.col("high") - F.col("low"), F.col("low"))


def calendar_exprs(time: str = "date") -> dict[str, Column]:
    """month 1-12, weekday with Monday = 0, quarter 1-4, day_of_year 1-366."""
    d = F.col(time)
    return {
        "month": F.month(d).cast("int"),
        "weekday": F.weekday(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "day_of_year": F.dayofyear(d).cast("int"),
    }


# ---- window expressions -------------------------------------------------------

def moving_average_expr(x: str, n: int, keys=KEYS, time="date") -> Column:
    """Trailing mean of ``x`` over ``n`` rows; null until ``n`` rows exist."""
    if n < 1:
        raise ValueError("n must be >= 1")
    return full_window(F.avg, x, _w(keys, time), n)


def rolling_std_expr(x: str, n: int, keys=KEYS, time="date") -> Column:
    """Trailing sample standard deviation (divisor n - 1)."""
    if n < 2:
        raise ValueError("n must be >= 2")
    return full_window(F.stddev_samp, x, _w(keys, time), n)


def lag_expr(x: str, n: int = 1, keys=KEYS, time="date") -> Column:
    return F.lag(F.col(x), n).over(_w(keys, time))


def change_expr(x: str = "close", keys=KEYS, time="date") -> Column:
    return F.col(x) - F.lag(F.col(x), 1).over(_w(keys, time))


def _gain(d: Column) -> Column:
    return F.when(d > 0, d).when(d.isNotNull(), F.lit(0.0))


def _loss(d: Column) -> Column:
    return F.when(d < 0, -d).when(d.isNotNull(), F.lit(0.0))


def true_range_expr(keys=KEYS, time="date") -> Column:
    """Largest of the day's range and the distances of high and low from the previous close.

    ``greatest`` skips nulls, so the first row is its own range.
    """
    pc = F.lag(F.col("close"), 1).over(_w(keys, time))
    h, lo = F.col("high"), F.col("low")
    return F.greatest(h - lo, F.abs(h - pc), F.abs(lo - pc))


def obv_expr(change: Column, keys=KEYS, time="date") -> Column:
    """Running sum of volume signed by the close change; null on a series' first row."""
    return F.sum(F.signum(change) * F.col("volume")).over(cumulative(_w(keys, time)))


def target_up_expr(horizon: int = 1, keys=KEYS, time="date", unknown_last: bool = False) -> Column:
    """1 when the close ``horizon`` rows later is strictly higher, else 0.

    The last ``horizon`` rows of a series get 0 (or null with ``unknown_last``).
    """
    if horizon < 1:
        raise ValueError("horizon must be >= 1")
    ahead = F.lead(F.col("close"), horizon).over(_w(keys, time))
    up = (ahead > F.col("close")).cast("int")
    return up if unknown_last else F.coalesce(up, F.lit(0))


def _with_position(df: DataFrame, keys, time) -> DataFrame:
    return df.withColumn(_POS, (F.row_number().over(_w(keys, time)) - 1).cast("long"))


# ---- single-indicator operators ----------------------------------------------

def _keyed(df: DataFrame, keys, time, **cols: Column) -> DataFrame:
    return df.select(*keys, time, *[c.alias(n) for n, c in cols.items()])


def volatility_columns(clean: DataFrame, keys=KEYS, time="date") -> DataFrame:
    return _keyed(clean, keys, time, volatility_abs=volatility_abs_expr(), volatility_pct=volatility_pct_expr())


def calendar_features(clean: DataFrame, keys=KEYS, time="date") -> DataFrame:
    return _keyed(clean, keys, time, **calendar_exprs(time))


def moving_average(clean: DataFrame, col: str = "close", n: int = 10, keys=KEYS, time="date") -> DataFrame:
    return _keyed(clean, keys, time, moving_average=moving_average_expr(col, n, keys, time))


def rolling_std(clean: DataFrame, col: str = "close", n: int = 20, keys=KEYS, time="date") -> DataFrame:
    return _keyed(clean, keys, time, rolling_std=rolling_std_expr(col, n, keys, time))


def ema(clean: DataFrame, col: str = "close", span: float = 10, keys=KEYS, time="date") -> DataFrame:
    """Normalised exponentially weighted mean over each series' whole history."""
    df = _with_position(clean.select(*keys, time, col), keys, time)
    df = add_normalised_emas(df, [("ema", col, span)], keys, _POS)
    return df.select(*keys, time, "ema")


def lag_features(clean: DataFrame, n: int = 1, keys=KEYS, time="date") -> DataFrame:
    return _keyed(clean, keys, time, lag_close=lag_expr("close", n, keys, time),
                  lag_volume=lag_expr("volume", n, keys, time))


def price_change(clean: DataFrame, keys=KEYS, time="date") -> DataFrame:
    return _keyed(clean, keys, time, change=change_expr("close", keys, time))


def average_gain_loss(clean: DataFrame, n: int = 14, keys=KEYS, time="date") -> DataFrame:
    """Plain trailing means of gains and losses (no Wilder smoothing)."""
    w = _w(keys, time)
    df = clean.select(*keys, time, change_expr("close", keys, time).alias("_d"))
    return df.select(*keys, time,
                     full_window(F.avg, _gain(F.col("_d")), w, n).alias("avg_gain"),
                     full_window(F.avg, _loss(F.col("_d")), w, n).alias("avg_loss"))


def rsi_from_means(gain: Column, loss: Column) -> Column:
    """``100 - 100 / (1 + gain/loss)``: 100 on gains only, 0 on losses only, null when flat."""
    return F.lit(100.0) * F.try_divide(gain, gain + loss)


def rsi(clean: DataFrame, n: int = 14, keys=KEYS, time="date") -> DataFrame:
    g = average_gain_loss(clean, n, keys, time)
    return g.select(*keys, time, rsi_from_means(F.col("avg_gain"), F.col("avg_loss")).alias("rsi"))


def macd_with_signal(clean: DataFrame, fast: float = 12, slow: float = 26, signal: float = 9,
                     keys=KEYS, time="date") -> DataFrame:
    df = _with_position(clean.select(*keys, time, "close"), keys, time)
    df = add_normalised_emas(df, [("_fast", "close", fast), ("_slow", "close", slow)], keys, _POS)
    df = df.withColumn("macd", F.col("_fast") - F.col("_slow"))
    df = add_normalised_emas(df, [("macd_signal", "macd", signal)], keys, _POS)
    return df.select(*keys, time, "macd", "macd_signal")


def volume_average(clean: DataFrame, n: int = 7, keys=KEYS, time="date") -> DataFrame:
    """Trailing mean volume over ``n`` rows; added rows count with zero volume."""
    return _keyed(clean, keys, time, volume_average=moving_average_expr("volume", n, keys, time))


def macd(clean: DataFrame, fast: float = 12, slow: float = 26, keys=KEYS, time="date") -> DataFrame:
    """Fast minus slow normalised EMA of close; 0 on a series' first row."""
    return macd_with_signal(clean, fast, slow, 9, keys, time).select(*keys, time, "macd")


def macd_signal(df: DataFrame, span: float = 9, col: str = "macd", keys=KEYS, time="date") -> DataFrame:
    """Normalised EMA of an existing MACD column (no histogram)."""
    d = _with_position(df.select(*keys, time, col), keys, time)
    d = add_normalised_emas(d, [("macd_signal", col, span)], keys, _POS)
    return d.select(*keys, time, "macd_signal")


def daily_returns(clean: DataFrame, keys=KEYS, time="date") -> DataFrame:
    """Close-to-close simple and log returns from the previous clean row.

    Null on a series' first row; null rather than infinite when the previous
    close is 0, and the log return is null unless both closes are positive.
    """
    prev = F.lag(F.col("close"), 1).over(_w(keys, time))
    ratio = F.try_divide(F.col("close"), prev)
    return _keyed(clean, keys, time,
                  return_1d=ratio - F.lit(1.0),
                  log_return_1d=F.when((F.col("close") > 0) & (prev > 0), F.log(ratio)))


def complete_cases(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null in ``cols`` (every column when None)."""
    return df.dropna(subset=list(cols) if cols else None)


def bollinger_bands(clean: DataFrame, n: int = 20, k: float = 2.0, keys=KEYS, time="date") -> DataFrame:
    m = moving_average_expr("close", n, keys, time)
    s = rolling_std_expr("close", n, keys, time)
    df = clean.select(*keys, time, m.alias("_m"), s.alias("_s"))
    return df.select(*keys, time, (F.col("_m") + k * F.col("_s")).alias("bb_upper"),
                     (F.col("_m") - k * F.col("_s")).alias("bb_lower"))


def true_range(clean: DataFrame, keys=KEYS, time="date") -> DataFrame:
    return _keyed(clean, keys, time, true_range=true_range_expr(keys, time))


def atr(clean: DataFrame, n: int = 14, keys=KEYS, time="date") -> DataFrame:
    """Simple trailing mean of true range (starts one row before RSI of the same n)."""
    df = clean.select(*keys, time, true_range_expr(keys, time).alias("_tr"))
    return df.select(*keys, time, full_window(F.avg, "_tr", _w(keys, time), n).alias("atr"))


def obv(clean: DataFrame, keys=KEYS, time="date") -> DataFrame:
    df = clean.select(*keys, time, "volume", change_expr("close", keys, time).alias("_d"))
    return df.select(*keys, time, obv_expr(F.col("_d"), keys, time).alias("obv"))


def target_up_label(clean: DataFrame, horizon: int = 1, keys=KEYS, time="date") -> DataFrame:
    return _keyed(clean, keys, time, target_up=target_up_expr(horizon, keys, time))


# ---- the full feature table -------------------------------------------------------

def engineer_features(clean: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Clean bars plus the nineteen indicator and calendar columns, no row dropped.

    Layer 1 computes the row position, previous close and change; layer 2 the
    trailing windows; the EMAs then add two window passes for spans 10/12/26
    and two for the signal line. All windows share the series partitioning,
    and from layer 2 on they are ordered by (EMA block, position), which is
    date order, so a single sort serves the trailing windows and every EMA
    pass.
    """
    require_columns(clean, [*keys, time, *CLEAN_COLUMNS[2:]], "clean bars")
    w_date = _w(keys, time)
    block = ema_block_size(_EMA_SPANS)
    base = clean.select(
        *clean.columns,
        (F.row_number().over(w_date) - 1).cast("long").alias(_POS),
        F.lag("close", 1).over(w_date).alias("lag_close_1d"),
        F.lag("volume", 1).over(w_date).alias("lag_volume_1d"),
    ).withColumns({
        "_d": F.col("close") - F.col("lag_close_1d"),
        _BLOCK: F.floor(F.col(_POS) / F.lit(block)).cast("long"),
    })
    w = Window.partitionBy(*keys).orderBy(_BLOCK, _POS)
    pc = F.col("lag_close_1d")
    h, lo = F.col("high"), F.col("low")
    tr = F.greatest(h - lo, F.abs(h - pc), F.abs(lo - pc))
    cal = calendar_exprs(time)
    layer = base.select(
        "*",
        volatility_abs_expr().alias("volatility_abs"),
        volatility_pct_expr().alias("volatility_pct"),
        full_window(F.avg, "close", w, 10).alias("sma_10"),
        full_window(F.avg, "close", w, 30).alias("ma_close_30d"),
        full_window(F.avg, "volume", w, 7).alias("ma_vol_7d"),
        rsi_from_means(full_window(F.avg, _gain(F.col("_d")), w, 14),
                       full_window(F.avg, _loss(F.col("_d")), w, 14)).alias("rsi_14"),
        *[e.alias(n) for n, e in cal.items()],
        full_window(F.avg, "close", w, 20).alias("_bb_m"),
        full_window(F.stddev_samp, "close", w, 20).alias("_bb_s"),
        F.sum(F.signum(F.col("_d")) * F.col("volume")).over(cumulative(w)).alias("obv"),
        tr.alias("_tr"),
    )
    layer = layer.withColumns({
        "atr_14": full_window(F.avg, "_tr", w, 14),
        "bb_upper": F.col("_bb_m") + 2.0 * F.col("_bb_s"),
        "bb_lower": F.col("_bb_m") - 2.0 * F.col("_bb_s"),
    })
    layer = add_normalised_emas(
        layer, [("ema_10", "close", 10), ("_ema12", "close", 12), ("_ema26", "close", 26)], keys, _POS,
        block=block, block_col=_BLOCK,
    )
    layer = layer.withColumn("macd", F.col("_ema12") - F.col("_ema26"))
    layer = add_normalised_emas(layer, [("macd_signal", "macd", 9)], keys, _POS, block=block, block_col=_BLOCK)
    return layer.select(*keys, time, *FEATURE_COLUMNS[2:])


def create_training_set(features: DataFrame, horizon: int = 1, keys: Sequence[str] = KEYS,
                        time: str = "date", unknown_last: bool = False) -> DataFrame:
    """Label each row with next-row direction, then keep rows with no null.

    The label is set before rows are dropped, so it may point at a filled row;
    filled prices themselves use later real prices. Both look-aheads are
    intended. Filled rows leave through their null adj_close. By default the
    last ``horizon`` rows of a series are labelled 0 and kept; with
    ``unknown_last`` their label is null, so they are dropped.
    """
    labelled = features.withColumn("target_up", target_up_expr(horizon, keys, time, unknown_last))
    return complete_cases(labelled)

