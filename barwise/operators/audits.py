"""Load and data-quality audits over raw lines, clean bars and the reference tables.

Raw-line audits group by keys that spread a hot instrument (file, or
symbol and date) and rely on partial aggregation, so an instrument that sends
many snapshots a day is combined map-side before any shuffle. Joins with the
instrument master and the exchange list are plain equi-joins: whether a side is
broadcast is left to the size checks of the optimizer and AQE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_end, utc_date, week_ending_sunday, weekday_position
from ..schema import OHLCV_COLS, VALUE_COLS
from .cleaning import arrival_key

KEYS = ("symbol",)


def data_quality_report(feed: DataFrame, lines: DataFrame, quarantine: DataFrame, clean: DataFrame) -> DataFrame:
    """Per symbol: loaded lines, repeats, rejections by reason, clean and filled rows, date range.

    Built as one union of per-row indicator columns and a single group-by, so
    each input is scanned once and no per-symbol join is needed. A clean row is
    filled when its volume is 0: real rows need positive volume.
    """
    z = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    nodate = F.lit(None).cast("date")

    def part(df, feed_rows=z, lines_=z, reason=None, clean_rows=z, filled=z, date=nodate):
        cols = [F.col("symbol"), feed_rows.alias("feed_rows"), lines_.alias("lines")]
        for r in ("duplicate", "incomplete", "not_traded", "weekend"):
            cols.append((F.when(F.col("reason") == r, one).otherwise(z) if reason else z).alias(r))
        cols += [clean_rows.alias("clean_rows"), filled.alias("filled_rows"), date.alias("_date")]
        return df.select(*cols)

    u = (
        part(feed, feed_rows=one)
        .unionByName(part(lines, lines_=one))
        .unionByName(part(quarantine, reason=True))
        .unionByName(part(clean, clean_rows=one, filled=F.when(F.col("volume") == 0, one).otherwise(z),
                          date=F.col("date")))
    )
    s = u.groupBy("symbol").agg(
        *[F.sum(c).alias(c) for c in ["feed_rows", "lines", "duplicate", "incomplete", "not_traded",
                                      "weekend", "clean_rows", "filled_rows"]],
        F.min("_date").alias("first_date"), F.max("_date").alias("last_date"),
    )
    return s.select(
        "symbol", "lines", (F.col("feed_rows") - F.col("lines")).alias("repeated_lines"), "duplicate",
        "incomplete", "not_traded", "weekend", "clean_rows", "filled_rows", "first_date", "last_date",
    )


def gap_runs(grid: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Maximal runs of consecutive filled weekdays per series.

    Runs are found by gaps-and-islands on the weekday position: consecutive
    filled rows share ``position - row_number``. ``anchored`` is false for a
    run that starts the series' grid (cleaning drops it), true otherwise.
    """
    w_all = Window.partitionBy(*keys)
    g = grid.withColumn("_grid_start", F.min(time).over(w_all)).filter(F.col("filled"))
    w = Window.partitionBy(*keys).orderBy(time)
    g = g.withColumn("_island", weekday_position(time) - F.row_number().over(w))
    runs = g.groupBy(*keys, "_island").agg(
        F.min(time).alias("start_date"), F.max(time).alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("weekdays"), F.first("_grid_start").alias("_grid_start"),
    )
    return runs.select(*keys, "start_date", "end_date", "weekdays",
                       (F.col("start_date") > F.col("_grid_start")).alias("anchored"))


def conflicting_revisions(lines: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Series dates delivered in two or more differing versions of the six values.

    Nulls compare equal to nulls (NaN is already null). The distinct count is
    planned by Spark as a two-level aggregate, de-duplicating versions map-side.
    """
    complete = F.lit(True)
    for c in OHLCV_COLS:
        complete = complete & F.col(c).isNotNull()
    version = F.struct(*[F.col(c) for c in VALUE_COLS])
    agg = lines.groupBy(*keys, time).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(version).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min_by(complete, arrival_key()).alias("first_is_complete"),
    )
    return agg.filter(F.col("versions") >= 2)


def suspect_bars(clean: DataFrame, keys: Sequence[str] = KEYS, time: str = "date") -> DataFrame:
    """Clean bars whose prices contradict each other, with the first failing check."""
    o, h, lo, c = (F.col(x) for x in ["open", "high", "low", "close"])
    problem = (
        F.when(h < lo, "high_below_low")
        .when(lo <= 0, "low_not_positive")
        .when((o < lo) | (o > h) | (c < lo) | (c > h), "outside_range")
    )
    return clean.select(*keys, time, "open", "high", "low", "close", problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    )


def reconcile_file_row_counts(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Declared line counts of delivered files against what was loaded.

    status: ``missing`` (nothing loaded), ``reloaded`` (lines loaded more than
    once), ``no_trailer`` (no declared count), ``count_mismatch``, else ``ok``.
    """
    loaded = feed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.count_distinct("line_no").alias("distinct_lines")
    )
    j = files.select("file_id", "source_file", "declared_rows").join(loaded, "file_id", "left")
    lr = F.coalesce(F.col("loaded_rows"), F.lit(0).cast("long"))
    dl = F.coalesce(F.col("distinct_lines"), F.lit(0).cast("long"))
    status = (
        F.when(lr == 0, "missing")
        .when(lr > dl, "reloaded")
        .when(F.col("declared_rows").isNull(), "no_trailer")
        .when(F.col("declared_rows") != dl, "count_mismatch")
        .otherwise("ok")
    )
    return j.select("file_id", "source_file", "declared_rows", lr.alias("loaded_rows"),
                    dl.alias("distinct_lines"), status.alias("status"))


def late_arrivals(lines: DataFrame, allowed_days: int = 3, keys: Sequence[str] = KEYS,
                  time: str = "date") -> DataFrame:
    """Lines dated more than ``allowed_days`` before the symbol's watermark at arrival.

    The watermark of a file is the latest bar date among the symbol's lines in
    files that arrived strictly earlier, files ordered by (received_at,
    file_id). A running maximum over a symbol's files would put a hot symbol in
    one task, so it is computed in two levels: per (symbol, arrival day) the
    day's maximum, a running maximum over the symbol's days, and a running
    maximum over the files within a day; the watermark is the larger of the
    previous days' and the earlier files' maxima.
    """
    per_file = lines.groupBy(*keys, "file_id", "received_at").agg(F.max(time).alias("_fmax"))
    per_file = per_file.withColumn("_day", F.date_trunc("day", F.col("received_at")))
    per_day = per_file.groupBy(*keys, "_day").agg(F.max("_fmax").alias("_dmax"))
    w_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(*keys, "_day", F.max("_dmax").over(w_days).alias("_prev_days"))
    w_files = Window.partitionBy(*keys, "_day").orderBy("received_at", "file_id").rowsBetween(
        Window.unboundedPreceding, -1)
    per_file = per_file.withColumn("_prev_files", F.max("_fmax").over(w_files))
    marks = per_file.join(per_day, [*keys, "_day"]).select(
        *keys, "file_id", F.greatest("_prev_files", "_prev_days").alias("watermark"))
    j = lines.select(*keys, "file_id", "line_no", time, "received_at").join(marks, [*keys, "file_id"])
    late = F.datediff(F.col("watermark"), F.col(time))
    return j.filter(late > allowed_days).select(
        "file_id", "line_no", *keys, time, "received_at", "watermark", late.cast("int").alias("days_late"))


def bars_outside_listing(clean: DataFrame, instruments: DataFrame, keys: Sequence[str] = KEYS,
                         time: str = "date") -> DataFrame:
    """Clean bars of unknown symbols or dated outside the listing period (exact symbol match)."""
    inst = instruments.select(F.col("symbol"), "listed_on", "delisted_on", F.lit(True).alias("_known"))
    j = clean.select(*keys, time).join(inst, "symbol", "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_symbol")
        .when(F.col(time) < F.col("listed_on"), "before_listing")
        .when(F.col("delisted_on").isNotNull() & (F.col(time) > F.col("delisted_on")), "after_delisting")
    )
    return j.select(*keys, time, reason.alias("reason")).filter(F.col("reason").isNotNull())


def spikes_by_exchange_month(spikes: DataFrame, instruments: DataFrame, time: str = "date") -> DataFrame:
    """Spike days and distinct spiking symbols per listing exchange and month (null exchange kept)."""
    j = spikes.select("symbol", time).join(instruments.select("symbol", "exchange_code"), "symbol", "left")
    return j.groupBy("exchange_code", month_end(time).alias("month")).agg(
        F.count(F.lit(1)).alias("spike_days"), F.count_distinct("symbol").alias("symbols"))


def weekly_turnover_by_exchange(clean: DataFrame, instruments: DataFrame, exchanges: DataFrame,
                                time: str = "date") -> DataFrame:
    """Traded value (close x volume) and active symbols per exchange and Monday-Sunday week."""
    j = clean.select("symbol", time, "close", "volume").join(
        instruments.select("symbol", "exchange_code"), "symbol", "left")
    j = j.join(exchanges.select("exchange_code", "currency"), "exchange_code", "left")
    return j.groupBy("exchange_code", "currency", week_ending_sunday(time).alias(time)).agg(
        F.sum(F.col("close") * F.col("volume")).alias("turnover"),
        F.count_distinct("symbol").alias("symbols"),
    ).select("exchange_code", "currency", time, "turnover", "symbols")


def vendor_delivery_timeliness(files: DataFrame, lines: DataFrame, late_after_days: int = 3,
                               time: str = "date") -> DataFrame:
    """Per vendor and UTC delivery day: files, lines and how old their bars were on arrival.

    delay is the number of days from a line's bar date to the UTC day its
    file arrived. Lines are first reduced per file (map-side combined), so
    only one row per file meets the manifest in the join, whatever the
    vendor's volume. Files that delivered no lines count in ``files`` only.
    """
    delay = F.datediff(utc_date("received_at"), F.col(time))
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(delay).alias("_delay_sum"),
        F.max(delay).alias("_delay_max"),
        F.sum(F.when(delay > late_after_days, 1).otherwise(0)).alias("_late"),
    )
    j = files.select("file_id", "vendor", utc_date("received_at").alias("delivery_day")).join(
        per_file, "file_id", "left")
    out = j.groupBy("vendor", "delivery_day").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.try_divide(F.sum("_delay_sum"), F.sum("lines")).alias("mean_delay_days"),
        F.max("_delay_max").cast("int").alias("max_delay_days"),
        F.coalesce(F.sum("_late"), F.lit(0)).cast("long").alias("late_lines"),
    )
    return out.select("vendor", "delivery_day", "files", "lines", "mean_delay_days", "max_delay_days",
                      "late_lines")
