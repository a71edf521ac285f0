"""Cleaning: first line per date, validity checks, weekday grid and gap filling.

The order of the steps is part of the meaning:

1. keep the earliest line in arrival order per (symbol, date), before any check,
   so an invalid first line hides a valid later one;
2. drop lines missing open, high, low, close or volume;
3. drop lines with volume <= 0;
4. lay every symbol on a Monday-Friday grid from its first to its last
   remaining date; weekend lines go, missing weekdays come in;
5. added rows get volume 0 and null adj_close, and prices interpolated by grid
   position between the nearest real rows (the last value repeats after the
   final real row, leading rows stay empty);
6. rows still without open or close are dropped.

Step 1 is an aggregate on (symbol, date), spread over tasks by both, so a symbol
that delivers many snapshots per day never lands in one task. Steps 4-6 need
no join: each real weekday row looks at the next one with ``lead`` and expands
the weekdays in between with ``sequence``, all in one pass over a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import is_weekday, weekday_position
from ..functions.windows import deal_series
from ..schema import ARRIVAL_COLS, CLEAN_COLUMNS, LINE_COLUMNS, OHLCV_COLS, PRICE_COLS, require_columns

KEYS = ("symbol",)


def arrival_key():
    """Arrival order of a line: (received_at, file_id, line_no)."""
    return F.struct(*[F.col(c) for c in ARRIVAL_COLS])


def dedupe_first_per_date(lines: DataFrame, keys: Sequence[str] = KEYS, time: str = "date",
                          count: int | None = None) -> DataFrame:
    """Earliest line in arrival order for each series key and date; no validity check first.

    Picking whole lines sorts them. With ``count``, the number of lines, they are dealt
    to as many tasks as they need before that, so none sorts all that it reads of a file.
    """
    require_columns(lines, [*keys, time, *ARRIVAL_COLS], "bar lines")
    if count is not None:
        lines = deal_series(lines, count, [*keys, time])
    payload = [c for c in lines.columns if c not in (*keys, time)]
    ordered = ARRIVAL_COLS + [c for c in payload if c not in ARRIVAL_COLS]
    first = F.min(F.struct(*[F.col(c) for c in ordered])).alias("_first")
    return lines.groupBy(*keys, time).agg(first).select(
        *keys, time, *[F.col(f"_first.{c}").alias(c) for c in payload]
    ).select(*[c for c in lines.columns])


def drop_incomplete(df: DataFrame, cols: Sequence[str] = tuple(OHLCV_COLS)) -> DataFrame:
    """Drop rows missing any of ``cols`` (open, high, low, close, volume); adj_close is not checked."""
    return df.dropna(subset=list(cols))


def keep_traded(df: DataFrame) -> DataFrame:
    """Keep rows with positive volume."""
    return df.filter(F.col("volume") > 0)


def valid_bars(first_lines: DataFrame) -> DataFrame:
    """First lines that pass the completeness and traded checks (weekend dates included)."""
    return keep_traded(drop_incomplete(first_lines))


def business_day_grid(valid: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Every Monday-Friday date from a series' first to last valid bar, with ``filled``.

    ``filled`` is true where the series has no valid bar on that weekday. A
    first or last date on a weekend bounds the range without being a row.
    Built per valid bar from the gap up to the next one, so no join is needed.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    d = F.col(time)
    nxt = F.lead(d).over(w)
    stepped = valid.select(*keys, d.alias("_bar"), F.coalesce(F.date_sub(nxt, 1), d).alias("_end"))
    days = stepped.select(*keys, "_bar", F.explode(F.sequence(F.col("_bar"), F.col("_end"))).alias(time))
    return days.filter(is_weekday(time)).select(*keys, time, (F.col(time) != F.col("_bar")).alias("filled"))


def sort_bars(df: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Bars in series and date order, for output; windows inside the pipeline carry their own order."""
    return df.orderBy(*keys, time)


def align_to_grid(grid: DataFrame, bars: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Left join of bars onto the weekday grid: missing weekdays get null values, weekend bars go.

    Step by step counterpart of :func:`fill_grid`, which does the same with no
    join; both sides are keyed by series and date, so the join shuffles on
    those keys and a series never meets another's rows.
    """
    return grid.select(*keys, time).join(bars, [*keys, time], "left")


def fill_volume(df: DataFrame, value: float = 0.0, col: str = "volume") -> DataFrame:
    """Volume of rows added by the grid (null) set to ``value``."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(float(value))))


def interpolate_linear(df: DataFrame, cols: Sequence[str] = tuple(PRICE_COLS), keys: Sequence[str] = KEYS,
                       time: str = "date") -> DataFrame:
    """Fill nulls in ``cols`` linearly by row position within each series.

    Each weekday row is one step, so a Friday-to-Monday gap is one step. After
    the last known value it repeats; before the first it stays null. Both
    neighbours come from cumulative windows (one ascending, one descending),
    which keeps the cost linear; a frame reaching to the end of the series
    would be recomputed for every row.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    pos = "_ip_pos"
    df = df.withColumn(pos, F.row_number().over(w).cast("double"))
    back = w.rowsBetween(Window.unboundedPreceding, 0)
    ahead = Window.partitionBy(*keys).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, 0)
    tmp = [pos]
    for c in cols:
        known_pos = F.when(F.col(c).isNotNull(), F.col(pos))
        df = df.select(
            "*",
            F.last(F.col(c), ignorenulls=True).over(back).alias(f"_ip_pv_{c}"),
            F.last(known_pos, ignorenulls=True).over(back).alias(f"_ip_pp_{c}"),
        ).select(
            "*",
            F.last(F.col(c), ignorenulls=True).over(ahead).alias(f"_ip_nv_{c}"),
            F.last(known_pos, ignorenulls=True).over(ahead).alias(f"_ip_np_{c}"),
        )
        pv, pp, nv, np_ = (F.col(f"_ip_{k}_{c}") for k in ("pv", "pp", "nv", "np"))
        slope = (nv - pv) / (np_ - pp)
        filled = F.when(np_.isNull(), pv).otherwise(slope * (F.col(pos) - pp) + pv)
        df = df.withColumn(c, F.coalesce(F.col(c), filled))
        tmp += [f"_ip_{k}_{c}" for k in ("pv", "pp", "nv", "np")]
    return df.drop(*tmp)


def drop_unanchored(df: DataFrame) -> DataFrame:
    """Drop rows still without open or close (a series' leading added rows)."""
    return df.dropna(subset=["open", "close"])


def clean_bars_stepwise(lines: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """The cleaning stage as its separate steps, one operator each.

    Gives the same rows as :func:`clean_bars`, which fuses the grid, the join,
    the volume fill and the interpolation into one pass with no join.
    """
    first = dedupe_first_per_date(lines.select(*LINE_COLUMNS), keys, time)
    valid = valid_bars(first).select(*CLEAN_COLUMNS)
    grid = business_day_grid(valid, keys, time)
    aligned = align_to_grid(grid, valid, keys, time)
    return drop_unanchored(interpolate_linear(fill_volume(aligned), keys=keys, time=time)).select(*CLEAN_COLUMNS)


def fill_grid(valid: DataFrame, keys: Sequence[str] = KEYS, time: str = "date",
              price_cols: Sequence[str] = tuple(PRICE_COLS)) -> DataFrame:
    """Steps 4-6 of cleaning on valid first lines.

    Each real weekday row (an *anchor*) emits itself and the weekdays up to the
    next anchor, or up to the series' last valid date after the final anchor.
    Added rows take ``a + (n - a) * (pos - pos_a) / (pos_n - pos_a)`` with
    positions counted in weekdays, or ``a`` when no later anchor exists. Rows
    before the first anchor would have no price and are never produced.
    """
    d = F.col(time)
    w = Window.partitionBy(*keys).orderBy(time)
    # Whole-series frame on the same ordering as ``lead`` below, so both share one sort.
    last_valid = F.max(d).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    anchors = valid.withColumn("_last", last_valid).filter(is_weekday(time))
    nxt = [F.lead(d).over(w).alias("_next")] + [F.lead(c).over(w).alias(f"_n_{c}") for c in price_cols]
    anchors = anchors.select("*", *nxt)
    end = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_last"))
    expanded = anchors.select(
        "*", F.explode(F.sequence(d, F.greatest(end, d))).alias("_g")
    ).filter(is_weekday("_g"))
    real = F.col("_g") == d
    span = (weekday_position("_next") - weekday_position(time)).cast("double")
    step = (weekday_position("_g") - weekday_position(time)).cast("double")
    out = [*[F.col(k) for k in keys], F.col("_g").alias(time)]
    for c in price_cols:
        slope = (F.col(f"_n_{c}") - F.col(c)) / span
        filled = F.when(F.col("_next").isNull(), F.col(c)).otherwise(slope * step + F.col(c))
        out.append(F.when(real, F.col(c)).otherwise(filled).alias(c))
    others = [c for c in valid.columns if c not in (*keys, time, *price_cols)]
    for c in others:
        if c == "volume":
            out.append(F.when(real, F.col(c)).otherwise(F.lit(0.0)).alias(c))
        else:
            out.append(F.when(real, F.col(c)).alias(c))
    return expanded.select(*out).dropna(subset=["open", "close"])


def clean_bars(lines: DataFrame, keys: Sequence[str] = KEYS, time: str = "date", count: int | None = None) -> DataFrame:
    """Whole cleaning stage from typed bar lines to one complete bar per symbol and weekday.

    With ``count``, the number of lines, the series are dealt to as many tasks as they need.
    """
    require_columns(lines, LINE_COLUMNS, "bar lines")
    first = dedupe_first_per_date(lines.select(*LINE_COLUMNS), keys, time, count)
    valid = valid_bars(first).select(*CLEAN_COLUMNS)
    if count is not None:
        valid = deal_series(valid, count, keys)
    return fill_grid(valid, keys, time).select(*CLEAN_COLUMNS)


def adjust_bars_for_splits(lines: DataFrame) -> DataFrame:
    """The cleaning stage on the split- and dividend-adjusted price scale.

    Prices of every valid line are multiplied by its ``factor``, adjusted over raw
    close, before gaps are filled, so filled prices are on the same scale. A line
    without both closes above 0 takes the factor of the symbol's nearest earlier
    line that has one, else of the nearest later one, else 1. Added rows have no
    factor.
    """
    require_columns(lines, LINE_COLUMNS, "bar lines")
    valid = valid_bars(dedupe_first_per_date(lines.select(*LINE_COLUMNS))).select(*CLEAN_COLUMNS)
    own = F.when((F.col("adj_close") > 0) & (F.col("close") > 0), F.col("adj_close") / F.col("close"))
    w = Window.partitionBy("symbol").orderBy("date")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    valid = valid.withColumn("_own", own).select(
        "*", F.last("_own", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_earlier"),
        F.first("_own", ignorenulls=True).over(whole).alias("_first"))
    factor = F.coalesce("_earlier", "_first", F.lit(1.0))
    adjusted = valid.select(
        "symbol", "date", *[(F.col(c) * factor).alias(c) for c in ("open", "high", "low")],
        F.when(F.col("_own").isNotNull(), F.col("adj_close")).otherwise(F.col("close") * factor).alias("close"),
        "volume", factor.alias("factor"))
    return fill_grid(adjusted).select("symbol", "date", *OHLCV_COLS, "factor")


def first_line_flags(lines: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Each distinct line with ``is_first``: whether it is its key's earliest arrival.

    The earliest arrival per key is an aggregate (map-side combined) joined back
    on the key; a hot key's many lines are split by AQE's skew-join handling
    while the other side holds one row per key.
    """
    firsts = lines.groupBy(*keys, time).agg(F.min(arrival_key()).alias("_first"))
    j = lines.join(firsts, [*keys, time], "left")
    return j.withColumn("is_first", arrival_key() == F.col("_first")).drop("_first")


REJECT_REASONS = ("duplicate", "incomplete", "not_traded", "weekend")


def rejection_reason(is_first: str = "is_first", time: str = "date"):
    """First failing check of a line, or null when cleaning uses it."""
    incomplete = F.lit(False)
    for c in OHLCV_COLS:
        incomplete = incomplete | F.col(c).isNull()
    return (
        F.when(~F.col(is_first), F.lit("duplicate"))
        .when(incomplete, F.lit("incomplete"))
        .when(F.col("volume") <= 0, F.lit("not_traded"))
        .when(~is_weekday(time), F.lit("weekend"))
    )


def quarantine_rejected_bars(lines: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Every distinct line cleaning does not use, with the first reason that applies."""
    flagged = first_line_flags(lines, keys, time).withColumn("reason", rejection_reason(time=time))
    return flagged.filter(F.col("reason").isNotNull()).select("file_id", "line_no", *keys, time, "reason")
