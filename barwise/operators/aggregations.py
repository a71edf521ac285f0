"""Per-series aggregates and the analytical views built on the indicator table.

Every view is keyed by ``symbol`` first. Group-bys on (symbol, bucket) reuse
the symbol partitioning left by the indicator windows, so building the views
from the indicator table adds no shuffle; whole-history statistics use an
unordered window over the same partitioning instead of a join back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import period_label

KEYS = ("symbol",)

# Relative gap below which two computed prices count as equal. Means and ratios
# of decimal prices that are equal on paper differ by a few units in the last
# place after floating-point summation; treating those as ties keeps signals
# from flipping with the summation order.
TIE_TOLERANCE = 1e-12


def strictly_above(x, y):
    """``x > y`` with differences within :data:`TIE_TOLERANCE` of ``y`` counted as equal."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    return (x - y) > F.lit(TIE_TOLERANCE) * F.abs(y)


def series_volatility_stats(vol: DataFrame, keys: Sequence[str] = KEYS) -> DataFrame:
    """Whole-history count, mean and sample deviation of ``volatility_abs`` per series."""
    return vol.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("volatility_abs").alias("volatility_mean"),
        F.stddev_samp("volatility_abs").alias("volatility_std"),
    )


def volatility_spikes(vol: DataFrame, k: float = 2.0, keys: Sequence[str] = KEYS, time: str = "date",
                      others: Sequence[str] = ()) -> DataFrame:
    """Every row with ``is_spike``: range strictly above mean + k deviations of its series.

    The threshold uses the series' whole history, later days included, as
    intended. A one-row series has no deviation and no spike, and neither has a
    constant range, whose float mean can land just below it. Columns named in
    ``others`` are kept.
    """
    w = Window.partitionBy(*keys)
    x = F.col("volatility_abs")
    threshold = F.avg(x).over(w) + F.lit(k) * F.stddev_samp(x).over(w)
    return vol.select(*keys, time, *others, "volatility_abs",
                      F.coalesce(strictly_above(x, threshold), F.lit(False)).alias("is_spike"))


def spike_days(spikes: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Only the flagged days and their range."""
    return spikes.filter(F.col("is_spike")).select(*keys, time, "volatility_abs")


def _first_last(x: str, time: str):
    """First and last non-null value of ``x`` in date order within a group."""
    present = F.when(F.col(x).isNotNull(), F.col(time))
    return F.min_by(F.col(x), present), F.max_by(F.col(x), present)


_RESAMPLE_AGGS = ("first", "last", "mean", "sum", "max", "min", "count")


def resample(df: DataFrame, period: str, aggs: Sequence[tuple[str, str]], keys: Sequence[str] = KEYS,
             time: str = "date") -> DataFrame:
    """Calendar buckets per series with the named aggregates, as ``<col>_<agg>`` columns.

    ``period`` is week (Monday to Sunday, labelled by its Sunday), month,
    quarter or year (labelled by the last calendar day). ``aggs`` lists
    ``(column, aggregate)`` pairs with aggregate one of first, last, mean,
    sum, max, min or count; first and last skip nulls and follow date order.
    Partial buckets are kept. The group-by on (keys, label) combines map-side
    and reuses a partitioning on the keys.
    """
    out = []
    for c, a in aggs:
        if a not in _RESAMPLE_AGGS:
            raise ValueError(f"aggregate must be one of {_RESAMPLE_AGGS}, got {a!r}")
        if a in ("first", "last"):
            first, last = _first_last(c, time)
            e = first if a == "first" else last
        elif a == "mean":
            e = F.avg(c)
        elif a == "count":
            e = F.count(c)
        else:
            e = getattr(F, a)(c)
        out.append(e.alias(f"{c}_{a}"))
    return (
        df.withColumn("_label", period_label(time, period))
        .groupBy(*keys, "_label")
        .agg(*out)
        .withColumnRenamed("_label", time)
        .select(*keys, time, *[f"{c}_{a}" for c, a in aggs])
    )


def weekly_summary(features: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Monday-to-Sunday weeks labelled by their Sunday: first, last and mean close,
    total volume and widest range. Partial weeks are kept."""
    return resample(features, "week", [("close", "first"), ("close", "last"), ("close", "mean"),
                                       ("volume", "sum"), ("volatility_abs", "max")], keys, time)


def monthly_summary(features: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Calendar months labelled by their last day: first, last and mean close, total volume."""
    return resample(features, "month", [("close", "first"), ("close", "last"), ("close", "mean"),
                                        ("volume", "sum")], keys, time)


def calendar_resample(clean: DataFrame, period: str = "week", keys: Sequence[str] = KEYS,
                      time: str = "date") -> DataFrame:
    """OHLCV bars per series and calendar bucket (week, month, quarter or year).

    Buckets are labelled by their last day (weeks by Sunday); partial buckets
    are kept and filled rows count.
    """
    first_open, _ = _first_last("open", time)
    _, last_close = _first_last("close", time)
    return (
        clean.withColumn("_label", period_label(time, period))
        .groupBy(*keys, "_label")
        .agg(first_open.alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
             last_close.alias("close"), F.sum("volume").alias("volume"),
             F.count(F.lit(1)).cast("int").alias("rows"))
        .withColumnRenamed("_label", time)
        .select(*keys, time, "open", "high", "low", "close", "volume", "rows")
    )


def daily_trend(features: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Close, 30-row mean and RSI wherever all three exist; filled rows stay."""
    cols = ["close", "ma_close_30d", "rsi_14"]
    return features.select(*keys, time, *cols).dropna(subset=cols)


def trend_crossovers(trend: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Rows where close moves above (``up``) or back to or below (``down``) its 30-row mean.

    Compared with the series' previous trend row; the first row emits nothing.
    A close equal to its mean (within :data:`TIE_TOLERANCE`) is not above it.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    above = strictly_above("close", "ma_close_30d")
    df = trend.select(*keys, time, "close", "ma_close_30d", above.alias("_above"))
    df = df.withColumn("_prev", F.lag("_above").over(w))
    return df.filter(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_above"))).select(
        *keys, time, F.when(F.col("_above"), "up").otherwise("down").alias("direction"),
        "close", "ma_close_30d",
    )


def weekly_volume(weekly: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    return weekly.select(*keys, time, "volume_sum")


def rsi_zones(trend: DataFrame, low: float = 30.0, high: float = 70.0, keys: Sequence[str] = KEYS,
              time: str = "date") -> DataFrame:
    """``overbought`` above ``high``, ``oversold`` below ``low``, else ``neutral``.

    An RSI that equals a bound on paper (within :data:`TIE_TOLERANCE`) is neutral.
    """
    r = F.col("rsi_14")
    zone = (
        F.when(strictly_above(r, F.lit(float(high))), "overbought")
        .when(strictly_above(F.lit(float(low)), r), "oversold")
        .otherwise("neutral")
    )
    return trend.select(*keys, time, "rsi_14", zone.alias("zone"))


def latest_rows(df: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Each series' row with the latest date, all columns (an aggregate, map-side combined)."""
    others = [c for c in df.columns if c not in keys]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(time)).alias("_row")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def approx_percentiles(vol: DataFrame, x: str = "volatility_abs", qs: Sequence[float] = (0.5, 0.9, 0.99),
                       names: Sequence[str] = ("p50", "p90", "p99"), accuracy: int = 10000,
                       keys: Sequence[str] = KEYS) -> DataFrame:
    """Exact count and approximate percentiles per series from mergeable sketches.

    ``percentile_approx`` keeps a quantile summary per group that merges across
    partitions, so a huge series never needs sorting in one task; rank error is
    at most ``1/accuracy`` of the count.
    """
    p = F.percentile_approx(F.col(x), list(qs), accuracy).alias("_p")
    agg = vol.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), p)
    return agg.select(*keys, "rows", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def approx_traded_symbols_per_day(grid: DataFrame, rsd: float | None = None, time: str = "date") -> DataFrame:
    """Symbols with a valid bar per weekday, a market breadth series.

    Grid rows are unique per (symbol, date), so the distinct count is the row
    count: exact, and a plain partial aggregate. For inputs without that
    uniqueness pass ``rsd`` to count with a HyperLogLog++ sketch instead.
    """
    traded = grid.filter(~F.col("filled"))
    if rsd is None:
        n = F.count(F.lit(1))
    else:
        n = F.greatest(F.approx_count_distinct("symbol", rsd), F.lit(1))
    return traded.groupBy(time).agg(n.cast("long").alias("symbols"))


def training_label_balance(training: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Rows, up-labelled rows and their share per series and calendar year."""
    agg = training.groupBy(*keys, F.year(time).cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("target_up").cast("long")).alias("up_rows")
    )
    return agg.select(*keys, "year", "rows", "up_rows", (F.col("up_rows") / F.col("rows")).alias("up_share"))
