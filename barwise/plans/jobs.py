"""Runnable jobs: each takes a session and the folder holding the input tables.

The input folder holds ``bar_feed``, ``bar_files``, ``instruments`` and
``exchanges`` as Parquet. Jobs that persist a stage write it as the newest
version of its name under the session's output root (see :func:`stage_folder`),
and return the table read back, so collecting the result does not recompute the plan.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import output_dir, run_dir
from ..functions.calendar import utc_date
from ..operators import aggregations as agg
from ..operators import audits, cleaning, indicators, modeling, signals
from ..operators.indicators import create_training_set, engineer_features
from ..schema import TRAINING_COLUMNS, feature_schema
from ..sources import stages, versions
from ..sources.feed import (
    ingest_raw_bars, normalize_bar_types, raw_lines, read_bar_feed, read_bar_files, read_exchanges,
    read_instruments, table_path,
)
from . import pipeline


# ---- inputs ------------------------------------------------------------------------

def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bar_feed(spark, table_path(data_dir, "bar_feed"))


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed distinct bar lines (the raw stage without its date text)."""
    return raw_lines(ingest_raw_bars(feed(spark, data_dir)))


def staged_lines(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Typed distinct lines, written once for ``job`` and read back.

    For jobs that read the lines in several branches: branches pruned to
    different columns cannot share one de-duplication of the feed, so they
    read this table instead of each scanning and de-duplicating the feed.
    With two branches the write costs about what it saves, so only jobs with
    more use it.
    """
    path = f"{run_dir(spark, data_dir)}/work/{job}/lines"
    stages.write_stage(raw_lines(ingest_raw_bars(feed(spark, data_dir))), path)
    return stages.read_stage(spark, path)


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed bar lines, copies included: enough where only the first or latest line counts."""
    return normalize_bar_types(feed(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = typed(spark, data_dir)
    return cleaning.clean_bars(lines, count=lines.count())


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineer_features(clean(spark, data_dir))


def training(spark: SparkSession, data_dir: str) -> DataFrame:
    return create_training_set(features(spark, data_dir)).select(*TRAINING_COLUMNS)


def valid_first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.valid_bars(cleaning.dedupe_first_per_date(typed(spark, data_dir)))


def grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.business_day_grid(valid_first_lines(spark, data_dir))


def stage_folder(spark: SparkSession, data_dir: str, stage: str) -> str:
    """The stable name of a stage; ``versions.newest`` tells where its newest table is."""
    return f"{output_dir(spark, data_dir)}/{stage}"


def replaced(spark: SparkSession, data_dir: str, stage: str, write: Callable[[str], object]) -> str:
    """Let ``write`` fill a new version of a stage, publish it, and return its folder."""
    path = versions.new_version(spark, stage_folder(spark, data_dir, stage))
    write(path)
    versions.publish(spark, path)
    return path


def saved(spark: SparkSession, data_dir: str, stage: str, df: DataFrame, schema=None) -> DataFrame:
    """``df`` written as the newest table of a stage, and read back."""
    path = replaced(spark, data_dir, stage, lambda p: stages.write_stage(df, p))
    return stages.read_stage(spark, path, schema)


def saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved(spark, data_dir, "indicators", features(spark, data_dir), feature_schema())


def saved_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return saved(spark, data_dir, "final_features", training(spark, data_dir), feature_schema(True))


# ---- pipeline stages ---------------------------------------------------------------

def ingest_raw_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw stage: one typed row per distinct delivered line, written and read back."""
    return saved(spark, data_dir, "raw", ingest_raw_bars(feed(spark, data_dir)))


def clean_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stage: one complete bar per symbol and weekday, written and read back."""
    return saved(spark, data_dir, "clean", clean(spark, data_dir))


def engineer_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator stage: clean bars plus nineteen indicator columns, written and read back."""
    return saved_features(spark, data_dir)


def build_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four views saved as CSV folders; returns them tagged in one table, read back."""
    return pipeline.tagged_union(saved_views(spark, data_dir), "view", pipeline.VIEW_UNION_SCHEMA)


def saved_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four views of the newest indicator table, written together as CSV folders and read back."""
    views = pipeline.build_views(saved_features(spark, data_dir))
    return pipeline.read_views(spark, replaced(spark, data_dir, "views", lambda p: pipeline.write_views(views, p)))


def create_training_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table: labelled complete indicator rows, written and read back."""
    return saved_training(spark, data_dir)


def export_features_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table exported as sorted headed CSV; returns the folder read back."""
    table = saved_training(spark, data_dir)
    return stages.read_features_csv(spark, replaced(spark, data_dir, "export", lambda p: stages.export_features_csv(table, p)))


def run_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage, view, training table and export written; rows per output."""
    counts = []
    replaced(spark, data_dir, "run", lambda p: counts.append(pipeline.run_pipeline(spark, feed(spark, data_dir), p)))
    return counts[0]


def build_chart_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data from the saved view folders, which are written first."""
    return pipeline.tagged_union(pipeline.chart_tables(saved_views(spark, data_dir)), "chart", pipeline.CHART_UNION_SCHEMA)


def import_vendor_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Clean bars from vendors' CSV files under ``csv_path``; the raw stage is written first."""
    raw = saved(spark, csv_path.replace("*", ""), "raw", ingest_raw_bars(stages.read_feed_csv(spark, csv_path)))
    return cleaning.clean_bars(raw_lines(raw))


# ---- cleaning steps and audits -----------------------------------------------------

def normalize_bar_types_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_bar_types(feed(spark, data_dir))


def dedupe_first_per_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedupe_first_per_date(normalize_bar_types(feed(spark, data_dir)))


def business_day_grid_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid(spark, data_dir)


def quarantine_rejected_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines with their reason, written next to the clean stage."""
    return saved(spark, data_dir, "quarantine", cleaning.quarantine_rejected_bars(lines(spark, data_dir)))


def data_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol load and cleaning counts; its three line branches read the staged lines."""
    ls = staged_lines(spark, data_dir, "data_quality_report")
    q = cleaning.quarantine_rejected_bars(ls)
    return audits.data_quality_report(feed(spark, data_dir), ls, q, cleaning.clean_bars(ls))


def gap_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.gap_runs(grid(spark, data_dir))


def conflicting_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.conflicting_revisions(lines(spark, data_dir))


def suspect_bars_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.suspect_bars(clean(spark, data_dir))


def reconcile_file_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared against loaded line counts per delivered file, written for the load audit."""
    files = read_bar_files(spark, table_path(data_dir, "bar_files"))
    return saved(spark, data_dir, "reconciliation", audits.reconcile_file_row_counts(files, feed(spark, data_dir)))


def late_arrivals_job(spark: SparkSession, data_dir: str, allowed_days: int = 3) -> DataFrame:
    return audits.late_arrivals(lines(spark, data_dir), allowed_days)


def bars_outside_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = read_instruments(spark, table_path(data_dir, "instruments"))
    return audits.bars_outside_listing(clean(spark, data_dir), inst)


def spikes_by_exchange_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = read_instruments(spark, table_path(data_dir, "instruments"))
    spikes = agg.spike_days(agg.volatility_spikes(indicators.volatility_columns(clean(spark, data_dir))))
    return audits.spikes_by_exchange_month(spikes, inst)


def weekly_turnover_by_exchange_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inst = read_instruments(spark, table_path(data_dir, "instruments"))
    ex = read_exchanges(spark, table_path(data_dir, "exchanges"))
    return audits.weekly_turnover_by_exchange(clean(spark, data_dir), inst, ex)


def vendor_delivery_timeliness_job(spark: SparkSession, data_dir: str, late_after_days: int = 3) -> DataFrame:
    """Files, lines and bar-to-arrival delay per vendor and delivery day."""
    files = read_bar_files(spark, table_path(data_dir, "bar_files"))
    return audits.vendor_delivery_timeliness(files, lines(spark, data_dir), late_after_days)


# ---- single indicators ---------------------------------------------------------------

def volatility_columns_job(spark, data_dir):
    return indicators.volatility_columns(clean(spark, data_dir))


def calendar_features_job(spark, data_dir):
    return indicators.calendar_features(clean(spark, data_dir))


def moving_average_job(spark, data_dir, col: str = "close", n: int = 10):
    return indicators.moving_average(clean(spark, data_dir), col, n)


def rolling_std_job(spark, data_dir, col: str = "close", n: int = 20):
    return indicators.rolling_std(clean(spark, data_dir), col, n)


def ema_job(spark, data_dir, col: str = "close", span: float = 10):
    return indicators.ema(clean(spark, data_dir), col, span)


def daily_returns_job(spark, data_dir):
    return indicators.daily_returns(clean(spark, data_dir))


def lag_features_job(spark, data_dir, n: int = 1):
    return indicators.lag_features(clean(spark, data_dir), n)


def price_change_job(spark, data_dir):
    return indicators.price_change(clean(spark, data_dir))


def average_gain_loss_job(spark, data_dir, n: int = 14):
    return indicators.average_gain_loss(clean(spark, data_dir), n)


def rsi_job(spark, data_dir, n: int = 14):
    return indicators.rsi(clean(spark, data_dir), n)


def macd_with_signal_job(spark, data_dir, fast: float = 12, slow: float = 26, signal: float = 9):
    return indicators.macd_with_signal(clean(spark, data_dir), fast, slow, signal)


def bollinger_bands_job(spark, data_dir, n: int = 20, k: float = 2.0):
    return indicators.bollinger_bands(clean(spark, data_dir), n, k)


def true_range_job(spark, data_dir):
    return indicators.true_range(clean(spark, data_dir))


def atr_job(spark, data_dir, n: int = 14):
    return indicators.atr(clean(spark, data_dir), n)


def obv_job(spark, data_dir):
    return indicators.obv(clean(spark, data_dir))


def target_up_label_job(spark, data_dir, horizon: int = 1):
    return indicators.target_up_label(clean(spark, data_dir), horizon)


# ---- aggregates and views --------------------------------------------------------------

def series_volatility_stats_job(spark, data_dir):
    return agg.series_volatility_stats(indicators.volatility_columns(clean(spark, data_dir)))


def volatility_spikes_job(spark, data_dir, k: float = 2.0):
    return agg.volatility_spikes(indicators.volatility_columns(clean(spark, data_dir)), k)


def calendar_resample_job(spark, data_dir, period: str = "week"):
    return agg.calendar_resample(clean(spark, data_dir), period)


def weekly_summary_job(spark, data_dir):
    return agg.weekly_summary(features(spark, data_dir))


def monthly_summary_job(spark, data_dir):
    return agg.monthly_summary(features(spark, data_dir))


def daily_trend_job(spark, data_dir):
    return agg.daily_trend(features(spark, data_dir))


def trend_crossovers_job(spark, data_dir):
    return agg.trend_crossovers(agg.daily_trend(features(spark, data_dir)))


def spike_days_job(spark, data_dir):
    return agg.spike_days(agg.volatility_spikes(indicators.volatility_columns(clean(spark, data_dir))))


def weekly_volume_job(spark, data_dir):
    return agg.weekly_volume(agg.weekly_summary(features(spark, data_dir)))


def rsi_zones_job(spark, data_dir, low: float = 30.0, high: float = 70.0):
    return agg.rsi_zones(agg.daily_trend(features(spark, data_dir)), low, high)


def latest_indicator_snapshot_job(spark, data_dir):
    return agg.latest_rows(features(spark, data_dir))


def training_label_balance_job(spark, data_dir):
    return agg.training_label_balance(training(spark, data_dir))


def approx_volatility_percentiles_job(spark, data_dir):
    return agg.approx_percentiles(indicators.volatility_columns(clean(spark, data_dir)))


def approx_traded_symbols_per_day_job(spark, data_dir):
    return agg.approx_traded_symbols_per_day(grid(spark, data_dir))


# ---- studies of clean bars ---------------------------------------------------------------

def adjusted_close_breaks_job(spark, data_dir, min_change: float = 0.001):
    return signals.adjusted_close_breaks(clean(spark, data_dir), min_change)


def rolling_volatility_regime_job(spark, data_dir, n: int = 20):
    return signals.rolling_volatility_regime(clean(spark, data_dir), n)


def volume_calendar_profile_job(spark, data_dir):
    return signals.volume_calendar_profile(clean(spark, data_dir))


def explain_spike_days_job(spark, data_dir):
    inst = read_instruments(spark, table_path(data_dir, "instruments"))
    return signals.explain_spike_days(clean(spark, data_dir), inst)


def backtest_crossover_signals_job(spark, data_dir):
    return signals.backtest_crossover_signals(features(spark, data_dir))


# ---- training-table consumers ----------------------------------------------------------

def sample_training_rows_job(spark, data_dir, fraction: float = 0.1, seed: int = 42):
    return modeling.sample_rows(training(spark, data_dir), fraction, seed)


def fit_direction_logistic_job(spark, data_dir, split: date = date(2022, 1, 1), reg: float = 0.01):
    """Fit on the training table before ``split``; model and parameters saved beside it."""
    train, weights = saved_training(spark, data_dir), []
    replaced(spark, data_dir, "direction_model",
             lambda p: weights.append(modeling.fit_direction_logistic(spark, train, split, reg, save_to=p)))
    return weights[0]


def score_latest_direction_job(spark, data_dir, split: date = date(2022, 1, 1), reg: float = 0.01):
    """Every symbol's newest indicator row, scored by the direction model of rows before ``split``."""
    # The label is written with the rows, as each pass of the fit would shuffle them again to find it.
    labelled = features(spark, data_dir).withColumn("target_up", indicators.target_up_expr())
    rows = saved(spark, data_dir, "indicators", labelled, feature_schema(True))
    train = indicators.complete_cases(rows).select(*TRAINING_COLUMNS)
    return modeling.score_latest_direction(train, agg.latest_rows(rows.drop("target_up")), split, reg)


def walk_forward_direction_model_job(spark, data_dir, reg: float = 0.01):
    """Every year that has earlier rows, scored by a model of those rows."""
    return modeling.walk_forward_direction_model(saved_training(spark, data_dir), reg=reg)


# ---- incremental upkeep ----------------------------------------------------------------

def _utc(ts: str):
    from datetime import datetime, timezone

    return datetime.fromisoformat(ts).replace(tzinfo=timezone.utc)


def merge_bar_revisions_job(spark, data_dir, cuts: tuple[str, ...] = ("2024-01-02", "2025-01-01", "2026-01-01")):
    """Latest delivered version per (symbol, date), merged into the store batch by batch.

    Lines are applied in arrival batches split at ``cuts`` (UTC); the store
    is merged in place and re-applying a batch changes nothing.
    """
    from .refresh import RevisionStore

    raw = typed(spark, data_dir)
    store = RevisionStore(f"{run_dir(spark, data_dir)}/store/bars_latest")
    bounds = [None, *[_utc(c) for c in cuts], None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        batch = raw
        if lo is not None:
            batch = batch.filter(F.col("received_at") >= F.lit(lo))
        if hi is not None:
            batch = batch.filter(F.col("received_at") < F.lit(hi))
        store.merge(spark, batch)
    return store.read(spark)


def _split_history(spark, data_dir, cutoff):
    raw = typed(spark, data_dir)
    return raw.filter(F.col("received_at") < F.lit(cutoff)), raw.filter(F.col("received_at") >= F.lit(cutoff))


def refresh_daily_job(spark, data_dir, cutoff: str = "2026-11-01T00:00:00"):
    """Indicator table built from lines received before ``cutoff``, then refreshed with the rest."""
    from .refresh import IndicatorTables, build_from_history, refresh

    history, new = _split_history(spark, data_dir, _utc(cutoff))
    tables = IndicatorTables(f"{run_dir(spark, data_dir)}/incremental/refresh")
    build_from_history(spark, tables, history)
    refresh(spark, tables, new)
    return tables.indicators.read(spark)


def replay_daily_refreshes_job(spark, data_dir, first_day: str = "2026-11-26", last_day: str = "2026-11-30"):
    """Start from lines received before ``first_day``; refresh once per UTC delivery day to ``last_day``."""
    from datetime import date as _date

    from .refresh import IndicatorTables, build_from_history, replay_days, utc_day_bounds

    d0, d1 = _date.fromisoformat(first_day), _date.fromisoformat(last_day)
    start, _ = utc_day_bounds(d0)
    _, end = utc_day_bounds(d1)
    history, rest = _split_history(spark, data_dir, start)
    rest = rest.filter(F.col("received_at") < F.lit(end))
    tables = IndicatorTables(f"{run_dir(spark, data_dir)}/incremental/replay")
    build_from_history(spark, tables, history)
    days = [r[0] for r in rest.select(utc_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    replay_days(spark, tables, rest, days)
    return tables.indicators.read(spark)


def withdraw_faulty_files_job(spark, data_dir, files: tuple[int, ...] | None = None):
    """Indicator table after taking ``files`` back out, by default those with a wrong line count."""
    from .refresh import IndicatorTables, build_from_history, withdraw_files

    if files is None:
        counts = audits.reconcile_file_row_counts(read_bar_files(spark, table_path(data_dir, "bar_files")), feed(spark, data_dir))
        faulty = counts.where("status = 'count_mismatch'").select("file_id")
    else:
        faulty = spark.createDataFrame([(int(f),) for f in files], "file_id long")
    tables = IndicatorTables(f"{run_dir(spark, data_dir)}/incremental/withdraw")
    build_from_history(spark, tables, typed(spark, data_dir))
    withdraw_files(spark, tables, typed(spark, data_dir), faulty)
    return tables.indicators.read(spark)
