"""Incremental upkeep: latest-revision bar store and the daily indicator refresh.

A new bar line can change earlier rows of its symbol (filled gaps, trailing
repeats, windows, lags, OBV, the spike threshold, the previous row's label),
so a refresh recomputes every *touched symbol* from its full history and
leaves all other symbols' rows as they are. Rows before a symbol's first changed
bar come out as they were, so only later ones are written. The history kept for this is the
first line per (symbol, date) in arrival order: cleaning uses nothing else,
and folding new lines into it with a minimum over the arrival key is
order-independent, so late lines for old dates need no special case.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import is_weekday
from ..functions.windows import deal_series
from ..operators.aggregations import daily_trend, monthly_summary, volatility_spikes, weekly_summary
from ..operators.cleaning import fill_grid, valid_bars
from ..operators.indicators import complete_cases, engineer_features, target_up_expr, volatility_columns
from ..schema import CLEAN_COLUMNS, LINE_COLUMNS, TRAINING_COLUMNS, VIEW_SCHEMAS, feature_schema
from .store import BUCKET, SERIES, SINCE, BucketedTable, SymbolTable, merge_latest

# Tasks that share a bucket's lines while they are merged.
BUCKET_PARTS = 4

LINE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in ["open", "high", "low", "close", "adj_close", "volume"]]
    + [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
       T.StructField("received_at", T.TimestampType())]
)


class RevisionStore(BucketedTable):
    """One delivered version of each (symbol, date) bar: the latest, or the first with ``latest=False``.

    A merge only adds files, and readers pick the version, so a merge that stops
    half-way loses nothing and repeating it changes nothing. To join the files
    of many merges, ``merge`` this store's rows into one in a new folder.
    """

    def __init__(self, path: str, latest: bool = True):
        super().__init__(path, LINE_SCHEMA)
        self.latest = latest

    def merge(self, spark: SparkSession, batch: DataFrame) -> None:
        """Fold a batch of typed lines in; they are dealt to tasks once, to pick versions and to write buckets."""
        self.lay_out(spark, batch)
        part = F.pmod(F.xxhash64("date"), F.lit(BUCKET_PARTS)).alias("_part")
        rows = batch.select(*LINE_COLUMNS, self.bucket(spark).alias(BUCKET), part).repartition(BUCKET, "_part")
        rows = merge_latest(None, rows, (BUCKET, "_part", "symbol", "date"), self.latest)
        rows.drop("_part").write.mode("append").partitionBy(BUCKET).parquet(self.path)

    def _lines(self, spark: SparkSession, buckets: Sequence[int] | None, symbols: DataFrame | None) -> DataFrame:
        rows = super().read(spark, buckets)
        return rows if symbols is None else rows.join(F.broadcast(symbols.select("symbol").distinct()), "symbol", "left_semi")

    def read(self, spark: SparkSession, buckets: Sequence[int] | None = None, symbols: DataFrame | None = None) -> DataFrame:
        """The store's version of each bar, dealt to tasks by symbol, so that work on whole series can go on there.

        With ``symbols``, only their bars.
        """
        rows = self._lines(spark, buckets, symbols)
        return merge_latest(None, deal_series(rows, rows.count()), latest=self.latest)

    def clean_with(self, spark: SparkSession, batch: DataFrame, buckets: Sequence[int]) -> DataFrame:
        """Clean bars of the symbols in ``batch``, from its lines and those stored before it is merged.

        ``since`` is the symbol's last real bar before the first date that the batch
        changes: neither this bar nor any before it is other than without the batch.
        Null where no such bar exists.
        """
        batch = batch.select(*LINE_COLUMNS)
        # Of two copies of a line the new one counts, since a repeated batch may be stored already.
        rows = self._lines(spark, buckets, batch).withColumn("_old", F.lit(True)).unionByName(batch.withColumn("_old", F.lit(False)))
        lines = merge_latest(None, deal_series(rows, rows.count()), latest=self.latest)
        series = Window.partitionBy("symbol")
        changed = F.coalesce(F.min(F.when(~F.col("_old"), F.col("date"))).over(series), F.lit("9999-12-31").cast("date"))
        return clean_since(lines.withColumn("_changed", changed))


def clean_since(lines: DataFrame) -> DataFrame:
    """Clean bars of first lines, with the date ``since`` of the symbol's last real bar before its date ``_changed``."""
    bars = valid_bars(lines)
    kept = F.when(is_weekday("date") & (F.col("date") < F.col("_changed")), F.col("date"))
    bars = bars.select(*CLEAN_COLUMNS, F.max(kept).over(Window.partitionBy("symbol")).alias(SINCE))
    return fill_grid(bars, SERIES)


@dataclass
class IndicatorTables:
    """The tables a refresh keeps current under one folder."""

    root: str

    def __post_init__(self):
        self.first_lines = RevisionStore(f"{self.root}/first_lines", latest=False)
        self.withdrawn = f"{self.root}/withdrawn"
        self.indicators = SymbolTable(f"{self.root}/indicators", feature_schema())
        # The same files with the label, which is found while a series' rows are together.
        self.labelled = SymbolTable(f"{self.root}/indicators", feature_schema(True))
        self.training = SymbolTable(f"{self.root}/final_features", feature_schema(True))
        self.views = {v: SymbolTable(f"{self.root}/views/{v}", VIEW_SCHEMAS[v]) for v in VIEW_SCHEMAS}


def build_from_history(spark: SparkSession, tables: IndicatorTables, history_lines: DataFrame) -> None:
    """Initial full build of all tables from typed history lines."""
    t = tables
    t.first_lines.merge(spark, history_lines)
    history = t.first_lines.read(spark)
    _recompute(spark, t, clean_since(history.withColumn("_changed", F.lit(None).cast("date"))), history.select("symbol"))


def refresh(spark: SparkSession, tables: IndicatorTables, new_lines: DataFrame) -> None:
    """Fold new typed lines in and bring every table up to date for the symbols they touch.

    The touched symbols' indicator rows are recomputed once from their whole
    first-line history, and written from the first changed bar on; the training
    table and views of those symbols are then derived from the written rows.
    """
    t = tables
    new_lines = new_lines.select(*LINE_COLUMNS).persist()
    touched = new_lines.select("symbol").distinct()
    t.first_lines.lay_out(spark, new_lines)
    buckets = t.first_lines.touched_buckets(touched)
    if buckets:
        clean = t.first_lines.clean_with(spark, new_lines, buckets)
        t.first_lines.merge(spark, new_lines)
        _recompute(spark, t, clean, touched)
    new_lines.unpersist()


def _recompute(spark: SparkSession, t: IndicatorTables, clean: DataFrame, symbols: DataFrame) -> None:
    """Derive every table's rows of ``symbols`` from all their ``clean`` bars; only rows that can have changed are written."""
    labelled = engineer_features(clean, SERIES).withColumn("target_up", target_up_expr(keys=SERIES))
    written = t.labelled.replace(spark, labelled, symbols)
    changed = t.labelled.last_update(spark)
    t.training.replace(spark, complete_cases(written), changed)
    t.views["daily_trend"].replace(spark, daily_trend(written), changed)
    rows = t.indicators.read(spark).join(F.broadcast(changed), "symbol")
    # A spike depends on the whole history, a summary on the rows of its week or month.
    t.views["volatility_spikes"].replace(spark, volatility_spikes(volatility_columns(rows)), changed.select("symbol"))
    recent = rows.where(F.col(SINCE).isNull() | (F.col("date") >= F.date_sub(SINCE, 31)))
    for name, summary in (("weekly_summary", weekly_summary), ("monthly_summary", monthly_summary)):
        periods = summary(recent, SERIES).where(F.col(SINCE).isNull() | (F.col("date") >= F.col(SINCE)))
        t.views[name].replace(spark, periods.drop(SINCE), changed)


def withdraw_files(spark: SparkSession, tables: IndicatorTables, lines: DataFrame, files: DataFrame) -> None:
    """Make every table stand as if ``files`` (file_id) had never been delivered.

    ``lines`` holds all typed lines delivered so far, since a later line can take
    the place of a withdrawn one. Withdrawn files are remembered beside the
    tables, so several calls add up whatever their order, and a call that was
    stopped can be repeated. Only symbols with lines in these files are
    recomputed, and written from their first withdrawn date on.
    """
    t = tables
    files.select(F.col("file_id").cast("long")).distinct().write.mode("append").parquet(t.withdrawn)
    gone = spark.read.parquet(t.withdrawn).distinct()
    lines = lines.select(*LINE_COLUMNS)
    touched = lines.join(files, "file_id", "left_semi").groupBy("symbol").agg(F.min("date").alias("_changed")).persist()
    buckets = t.first_lines.touched_buckets(touched)
    if buckets:
        left = lines.where(t.first_lines.bucket(spark).isin(buckets)).join(gone, "file_id", "left_anti")
        t.first_lines.replace_buckets(spark, merge_latest(None, left, latest=False), buckets)
        history = t.first_lines.read(spark, buckets, touched).join(F.broadcast(touched), "symbol")
        _recompute(spark, t, clean_since(history), touched)
    touched.unpersist()


def utc_day_bounds(day) -> tuple:
    """Start and end instants of a UTC calendar day, as timezone-aware datetimes."""
    from datetime import datetime, timedelta, timezone

    start = datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
    return start, start + timedelta(days=1)


def replay_days(spark: SparkSession, tables: IndicatorTables, lines: DataFrame, days: Iterable) -> list:
    """Apply :func:`refresh` once per UTC delivery day, in order; returns the days applied."""
    applied = []
    for day in days:
        lo, hi = utc_day_bounds(day)
        batch = lines.filter((F.col("received_at") >= F.lit(lo)) & (F.col("received_at") < F.lit(hi)))
        refresh(spark, tables, batch)
        applied.append(day)
    return applied
