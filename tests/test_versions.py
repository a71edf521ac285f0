"""Outputs under stable names, and texts that CSV folders must not change."""

from datetime import date

import pytest

from barwise.plans import jobs
from barwise.schema import VIEW_SCHEMAS
from barwise.sources import stages, versions


def test_newest_complete_version_counts(spark, tmp_path):
    folder = str(tmp_path / "stage")
    with pytest.raises(FileNotFoundError):
        versions.newest(spark, folder)
    first = None
    for n in range(4):
        version = versions.new_version(spark, folder)
        spark.range(n).write.parquet(version)
        if first:
            assert spark.read.parquet(versions.newest(spark, folder)).count() == n - 1
        versions.publish(spark, version)
        first = first or version
        assert versions.newest(spark, folder) == version
    stopped = versions.new_version(spark, folder)
    spark.range(9).write.parquet(stopped)
    assert versions.newest(spark, folder) == version
    assert len(versions.outdated(spark, folder)) == 3 and versions.outdated(spark, folder)[0] == first
    assert spark.read.parquet(first).count() == 0


def test_second_run_replaces_the_first(spark, small_dir, odd_dir):
    old = jobs.clean_bars_job(spark, small_dir)
    new = jobs.clean_bars_job(spark, small_dir)
    folder = jobs.stage_folder(spark, small_dir, "clean")
    assert versions.newest(spark, folder).split("/")[-1] in new.inputFiles()[0]
    assert old.count() == new.count() == stages.read_stage(spark, versions.newest(spark, folder)).count()
    assert folder != jobs.stage_folder(spark, odd_dir, "clean")


# Symbols made up for the test, with everything that CSV gives a meaning to.
SYMBOLS = [" A ", "A", "", 'a"b', '"q"', "back\\slash\\", "c,d", "é ", "\ttab", "null", '\\"', '"""', "'", " ", "line\nfeed", "x\\", "#c"]


def test_texts_survive_csv(spark, tmp_path):
    rows = [(s, date(2024, 1, i + 1), i / 3, None if i % 3 else 2.0, 0.1 + 0.2) for i, s in enumerate(SYMBOLS)]
    path = str(tmp_path / "view")
    stages.write_view_csv(spark.createDataFrame(rows, VIEW_SCHEMAS["daily_trend"]), path)
    assert sorted(map(tuple, stages.read_view_csv(spark, path, "daily_trend").collect()), key=lambda r: r[1]) == rows


def odd_feed(spark, odd_dir, folder):
    """The feed with its symbols put in spaces and quotes."""
    feed = spark.read.parquet(f"{odd_dir}/bar_feed.parquet")
    feed.selectExpr("concat(' \"', symbol, '\\\\ ') as symbol", *feed.columns[1:]).write.parquet(f"{folder}/bar_feed.parquet")
    return str(folder)


def test_views_charts_and_export_keep_symbols(spark, odd_dir, tmp_path):
    named = odd_feed(spark, odd_dir, tmp_path)
    for job in (jobs.build_views_job, jobs.build_chart_tables_job, jobs.export_features_csv_job):
        plain, odd = job(spark, odd_dir), job(spark, named)
        renamed = plain.selectExpr("concat(' \"', symbol, '\\\\ ') as symbol", *[c for c in plain.columns if c != "symbol"])
        assert odd.select(renamed.columns).exceptAll(renamed).isEmpty() and renamed.exceptAll(odd.select(renamed.columns)).isEmpty()
    views = jobs.build_views_job(spark, odd_dir).where("view = 'daily_trend'").select("symbol", "date", "close", "ma_close_30d", "rsi_14")
    want = jobs.daily_trend_job(spark, odd_dir)
    assert views.exceptAll(want).isEmpty() and want.exceptAll(views).isEmpty() and not want.isEmpty()
