"""Incremental upkeep ends where a full recomputation does."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from barwise.operators.cleaning import clean_bars
from barwise.operators.indicators import create_training_set, engineer_features
from barwise.plans import jobs
from barwise.plans.pipeline import build_views
from barwise.plans.refresh import IndicatorTables, RevisionStore, build_from_history, refresh, withdraw_files
from barwise.schema import LINE_COLUMNS
from barwise.sources.feed import read_bar_feed
from barwise.streaming.jobs import SymbolRecompute, bar_line_stream, recompute_tables, run_batches
from test_oracle_sql import assert_same_rows


def _same(got, want, name):
    assert_same_rows(got.toPandas(), want.toPandas(), name)


def test_refresh_equals_full_run(spark, odd_dir):
    got = jobs.refresh_daily_job(spark, odd_dir, cutoff="2025-06-01T00:00:00")
    _same(got, jobs.features(spark, odd_dir), "refresh_daily")


def test_replay_equals_full_run_up_to_last_day(spark, odd_dir):
    got = jobs.replay_daily_refreshes_job(spark, odd_dir, first_day="2026-11-25", last_day="2026-11-27")
    end = datetime(2026, 11, 28, tzinfo=timezone.utc)
    upto = jobs.lines(spark, odd_dir).filter(F.col("received_at") < F.lit(end))
    _same(got, engineer_features(clean_bars(upto)), "replay_daily_refreshes")


def test_merging_a_batch_again_changes_nothing(spark, odd_dir, tmp_path):
    first = jobs.merge_bar_revisions_job(spark, odd_dir).toPandas()
    store = RevisionStore(str(tmp_path / "latest"))
    store.merge(spark, jobs.lines(spark, odd_dir))
    again = jobs.lines(spark, odd_dir).filter(F.col("received_at") >= F.lit(datetime(2026, 1, 1, tzinfo=timezone.utc)))
    store.merge(spark, again)
    assert_same_rows(store.read(spark).toPandas(), first, "merge_bar_revisions")


def test_first_line_store_in_any_split(spark, odd_dir, tmp_path):
    lines = jobs.lines(spark, odd_dir)
    store = RevisionStore(str(tmp_path / "first"), latest=False)
    cut = F.lit(datetime(2024, 6, 1, tzinfo=timezone.utc))
    store.merge(spark, lines.filter(F.col("received_at") >= cut))
    store.merge(spark, lines.filter(F.col("received_at") < cut))
    want = jobs.dedupe_first_per_date_job(spark, odd_dir).select(*store.read(spark).columns)
    _same(store.read(spark), want, "first lines")


@pytest.mark.parametrize("day", [date(2026, 11, 29)])
def test_day_without_lines_changes_nothing(spark, odd_dir, day):
    a = jobs.replay_daily_refreshes_job(spark, odd_dir, first_day="2026-11-27", last_day="2026-11-27")
    b = jobs.replay_daily_refreshes_job(spark, odd_dir, first_day="2026-11-27", last_day=day.isoformat())
    later = jobs.lines(spark, odd_dir).filter(
        (F.col("received_at") >= F.lit(datetime(2026, 11, 28, tzinfo=timezone.utc)))
        & (F.col("received_at") < F.lit(datetime(2026, 11, 30, tzinfo=timezone.utc))))
    if later.count() == 0:
        assert_same_rows(b.toPandas(), a.toPandas(), "replay over empty days")
    else:
        upto = jobs.lines(spark, odd_dir).filter(F.col("received_at") < F.lit(datetime(2026, 11, 30, tzinfo=timezone.utc)))
        _same(b, engineer_features(clean_bars(upto)), "replay")


def test_withdrawn_files_leave_no_trace(spark, odd_dir, tmp_path):
    lines = jobs.typed(spark, odd_dir)
    files = [r.file_id for r in lines.groupBy("file_id").count().orderBy(F.desc("count"), "file_id").limit(2).collect()]
    tables = IndicatorTables(str(tmp_path / "tables"))
    build_from_history(spark, tables, lines)
    for file in files:
        withdraw_files(spark, tables, lines, spark.createDataFrame([(file,)], "file_id long"))
    left = lines.where(~F.col("file_id").isin(files))
    _same(tables.indicators.read(spark), engineer_features(clean_bars(left)), "withdraw_files")


def test_stream_goes_on_after_a_stop(spark, odd_dir, tmp_path):
    """Files land one at a time; each time a new run continues from the same progress folder."""
    feed = read_bar_feed(spark, f"{odd_dir}/bar_feed.parquet")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    for part in range(3):
        feed.where(F.pmod(F.xxhash64("file_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(landing)
        first, targets = recompute_tables(state, ["spike_days"])
        run_batches(bar_line_stream(spark, landing), SymbolRecompute(spark, first, targets), f"{state}/progress")
    _same(targets["spike_days"][0].read(spark), jobs.spike_days_job(spark, odd_dir), "spike_days")


def test_only_changed_indicator_rows_are_written(spark, tmp_path):
    """Made-up bars of two symbols. After a first batch come the next day, a late old day, an older first line and a copy."""
    rows = lambda lines: spark.createDataFrame(lines, "symbol string, day int, volume double, file_id long, received long").selectExpr(
        "symbol", "date_add(date'2024-01-01', day) date", *[f"double(10 + day * 7 % 5) {c}" for c in ("open", "high", "low", "close", "adj_close")],
        "volume", "file_id", "1 line_no", "timestamp_seconds(received) received_at")
    weekdays = [d for d in range(100) if d % 7 < 5 and d != 50]
    batches = [
        [(s, d, 5.0, d, 1000 + d) for s in "AB" for d in weekdays],
        [("A", 100, 5.0, 100, 2000)],
        [("A", 50, 5.0, 101, 2001)],
        [("B", 95, 0.0, 102, 900), ("B", 96, 5.0, 96, 1096)],
        [("A", 99, 6.0, 103, 2002)],
    ]
    first, targets = recompute_tables(str(tmp_path), ["features"])
    table, update = targets["features"][0], SymbolRecompute(spark, first, targets)
    for number, lines in enumerate(batches):
        for _ in range(2):
            update(rows(lines), number)
        so_far = rows([line for batch in batches[:number + 1] for line in batch])
        _same(table.read(spark), engineer_features(clean_bars(so_far)), f"features after batch {number}")
    written = [spark.read.parquet(f"{table.path}/rows/version={v}").count() for v in range(1, 11)]
    assert written[0] == 144 and written[2:4] == [2, 2] and written[4] == 38 and max(written[6:]) < 6


def test_indicators_in_any_split(spark, odd_dir, tmp_path):
    lines = jobs.typed(spark, odd_dir).persist()
    first, targets = recompute_tables(str(tmp_path), ["features"])
    update = SymbolRecompute(spark, first, targets)
    for part in range(3):
        update(lines.where(F.pmod(F.xxhash64("file_id"), F.lit(3)) == part), part)
    _same(targets["features"][0].read(spark), jobs.features(spark, odd_dir), "features")


def test_refresh_writes_changed_rows_only(spark, tmp_path):
    """Made-up bars of two symbols; then the next day, a late old day, and a file that is withdrawn."""
    rows = lambda lines: spark.createDataFrame(lines, "symbol string, day int, file_id long").selectExpr(
        "symbol", "date_add(date'2024-01-01', day) date", *[f"double(10 + day * 7 % 5 + {n}) {c}" for n, c in enumerate(("low", "open", "close", "adj_close", "high"))],
        "5.0D volume", "file_id", "1 line_no", "timestamp_seconds(1000 + file_id) received_at").select(*LINE_COLUMNS)
    history = [(s, d, d) for s in "AB" for d in range(200) if d % 7 < 5 and d not in (150, 190)]
    tables = IndicatorTables(str(tmp_path))
    stored = {"indicators": tables.indicators, "final_features": tables.training, **tables.views}
    build_from_history(spark, tables, rows(history))
    late, old, faulty = [("A", 200, 200)], [("A", 150, 201)], [("B", 190, 202), ("C", 190, 202)]

    def check(lines, step):
        feats = engineer_features(clean_bars(rows(lines))).persist()
        want = {"indicators": feats, "final_features": create_training_set(feats), **build_views(feats)}
        for name, table in stored.items():
            _same(table.read(spark), want[name].select(*table.schema.fieldNames()), f"{name} after {step}")

    refresh(spark, tables, rows(late + old))
    refresh(spark, tables, rows(faulty))
    check(history + late + old + faulty, "refreshes")
    withdraw_files(spark, tables, rows(history + late + old + faulty), rows(faulty).select("file_id").distinct())
    check(history + late + old, "withdrawal")
    for name in ("indicators", "final_features", "daily_trend", "weekly_summary", "monthly_summary"):
        first, *later = [spark.read.parquet(f"{stored[name].path}/rows/version={v}").count() for v in range(1, 5)]
        assert max(later) < first / 3, name
