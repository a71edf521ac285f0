"""Studies of price, volume and volatility behaviour over clean bars.

Each study works per symbol on one symbol partitioning; only the peer counts
of :func:`explain_spike_days` meet across symbols, as per-day totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_end, weekday_position
from ..functions.windows import full_window, series_window
from .aggregations import strictly_above, volatility_spikes
from .indicators import volatility_abs_expr

KEYS = ("symbol",)


def adjusted_close_breaks(clean: DataFrame, min_change: float = 0.001) -> DataFrame:
    """Days where adj_close / close moves by more than ``min_change`` of its previous value.

    Such days mark splits, dividends and faulty adjustments. Rows without an
    adjusted close, or with a close of 0, are skipped, so a bar is compared with
    the last one that has a ratio. ``factor`` is null after a ratio of 0.
    """
    by_date = series_window(KEYS)
    ratios = clean.where("adj_close is not null and close <> 0").select(
        "symbol", "date", (F.col("adj_close") / F.col("close")).alias("ratio"))
    steps = ratios.select(
        "symbol", "date", F.lag("date").over(by_date).alias("previous_date"),
        F.lag("ratio").over(by_date).alias("previous_ratio"), "ratio")
    moved = F.abs(F.col("ratio") - F.col("previous_ratio")) > min_change * F.abs("previous_ratio")
    return steps.where(moved).withColumn("factor", F.try_divide("ratio", "previous_ratio"))


def rolling_volatility_regime(clean: DataFrame, n: int = 20) -> DataFrame:
    """Volatility of the last ``n`` daily log returns, and its percentile in the symbol's whole history.

    The percentile is the share of the symbol's volatilities that are no larger.
    They are compared at 10 decimals, so equal ones rank alike. Both columns are
    null until ``n`` returns exist in a row.
    """
    if n < 2:
        raise ValueError("n must be >= 2")
    by_date = series_window(KEYS)
    previous = F.lag("close").over(by_date)
    returns = clean.select("symbol", "date", F.when(
        (F.col("close") > 0) & (previous > 0), F.log(F.col("close") / previous)).alias("_return"))
    rows = returns.select("symbol", "date", full_window(F.stddev_samp, "_return", by_date, n).alias("volatility"))
    ranked = Window.partitionBy("symbol", F.col("volatility").isNull()).orderBy(F.round("volatility", 10))
    return rows.withColumn("percentile", F.when(F.col("volatility").isNotNull(), F.cume_dist().over(ranked)))


def volume_calendar_profile(clean: DataFrame) -> DataFrame:
    """Mean volume of traded days by weekdays left in the month and by day of the week.

    Pattern ``month_end`` counts the Monday-to-Friday dates after the day in its
    month, holidays included; ``weekday`` is 0 on Monday. ``relative_volume``
    is the mean over the symbol's mean of all traded days.
    """
    left = weekday_position(F.date_add(month_end("date"), 1)) - weekday_position("date") - 1
    bucket = F.explode(F.create_map(F.lit("month_end"), left.cast("int"), F.lit("weekday"), F.weekday("date")))
    sums = clean.where("volume > 0").select("symbol", "volume", bucket.alias("pattern", "bucket")).groupBy(
        "symbol", "pattern", "bucket").agg(F.count("*").alias("days"), F.sum("volume").alias("_sum"))
    whole = Window.partitionBy("symbol", "pattern")
    mean = F.sum("_sum").over(whole) / F.sum("days").over(whole)
    return sums.withColumns({"volume_mean": F.col("_sum") / F.col("days"), "_mean": mean}).select(
        "symbol", "pattern", "bucket", "days", "volume_mean", (F.col("volume_mean") / F.col("_mean")).alias("relative_volume"))


def explain_spike_days(clean: DataFrame, instruments: DataFrame) -> DataFrame:
    """Spike days with how many other symbols traded, and spiked, that day: in all and in the same sector.

    Few spiking peers point to company news, many to the sector or the market.
    Days filled in by cleaning count nowhere. Symbols without a known sector
    have null sector counts.
    """
    ranges = clean.withColumn("volatility_abs", volatility_abs_expr())
    days = volatility_spikes(ranges, others=("volume",)).where("volume > 0").drop("volume")
    days = days.join(instruments.select("symbol", "sector"), "symbol", "left")
    spiking = F.sum(F.col("is_spike").cast("long"))
    by_sector = days.groupBy("date", "sector").agg(F.count("*").alias("_traded"), spiking.alias("_spiking"))
    by_day = by_sector.groupBy("date").agg(F.sum("_traded").alias("_all"), F.sum("_spiking").alias("_all_spiking"))
    return (
        days.where("is_spike").join(by_day, "date").join(by_sector, ["date", "sector"], "left")
        .select("symbol", "date", "volatility_abs", (F.col("_all") - 1).alias("peers"),
                (F.col("_all_spiking") - 1).alias("spiking_peers"), "sector",
                (F.col("_traded") - 1).alias("sector_peers"), (F.col("_spiking") - 1).alias("spiking_sector_peers"))
    )


def backtest_crossover_signals(features: DataFrame) -> DataFrame:
    """Growth from buying on upward crossovers and selling on the next downward one, against holding.

    A signal is acted on at the close of the first traded day on or after it,
    and ignored if none follows. An open position is valued at the last traded
    close. Trades cost nothing. One row per symbol with a trend row, that is
    with a close, a 30-row mean and an RSI on some day.
    """
    so_far = series_window(KEYS).rowsBetween(Window.unboundedPreceding, -1)
    backwards = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    from_here, after = (backwards.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    in_trend = F.col("close").isNotNull() & F.col("ma_close_30d").isNotNull() & F.col("rsi_14").isNotNull()
    traded_close = F.when(F.col("volume") > 0, F.col("close"))
    rows = features.select("symbol", "date", traded_close.alias("_traded"), in_trend.alias("_trend"),
                           F.when(in_trend, strictly_above("close", "ma_close_30d")).alias("_above"))
    rows = rows.select("*", F.last("_above", ignorenulls=True).over(so_far).alias("_was_above"),
                       F.last("_traded", ignorenulls=True).over(from_here).alias("_price"))
    rows = rows.withColumn("_signal", F.when(F.col("_above") != F.col("_was_above"), F.col("_price")))
    rows = rows.withColumn("_next_signal", F.last("_signal", ignorenulls=True).over(after))
    rows = rows.withColumn("_last", F.max_by("_traded", F.when(F.col("_traded").isNotNull(), F.col("date")))
                           .over(Window.partitionBy("symbol")))
    bought = F.col("_above") & F.col("_signal").isNotNull()
    sale = F.coalesce("_next_signal", "_last")
    rows = rows.select("symbol", "date", "_trend", "_price", "_last", F.when(bought, F.col("_signal")).alias("_bought"),
                       F.when(bought, sale).alias("_sold"))
    growth = F.try_divide("_sold", "_bought")
    result = rows.groupBy("symbol").agg(
        F.count("_bought").alias("trades"),
        F.count(F.when(F.col("_sold") > F.col("_bought"), 1)).alias("wins"),
        F.count(growth).alias("_valued"), F.product(growth).alias("_growth"),
        F.min_by("_price", F.when(F.col("_trend"), F.col("date"))).alias("_start"),
        F.max("_last").alias("_end"), F.max("_trend").alias("_any"))
    return result.where("_any").select(
        "symbol", "trades", "wins",
        F.when(F.col("trades") == 0, 1.0).when(F.col("_valued") == F.col("trades"), F.col("_growth")).alias("strategy_growth"),
        F.try_divide("_end", "_start").alias("hold_growth"))


def build_sector_indices(clean: DataFrame, instruments: DataFrame) -> DataFrame:
    """Daily index of every sector: 100 times the running product of its members' mean returns.

    Every member weighs the same, and joining or leaving moves the index by
    returns only, never by price level. Symbols without a known sector form the
    null sector. Closes that are not above 0 give no return.
    """
    before = F.lag("close").over(series_window(KEYS))
    change = F.when((F.col("close") > 0) & (before > 0), F.col("close") / before - 1)
    returns = clean.select("symbol", "date", change.alias("_return")).where("_return is not null")
    days = returns.join(instruments.select("symbol", "sector"), "symbol", "left").groupBy("sector", "date").agg(
        F.count("*").alias("members"), F.avg("_return").alias("mean_return"))
    so_far = series_window(("sector",)).rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("index_value", 100 * F.exp(F.sum(F.log1p("mean_return")).over(so_far)))
