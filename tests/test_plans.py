"""Plan shape: the jobs stay JVM-side and never funnel a keyed plan into one partition."""

import re

import pytest

from barwise.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
KEYED_JOBS = ["clean", "features", "training", "daily_trend_job", "weekly_summary_job", "monthly_summary_job",
              "quarantine_rejected_bars_job", "data_quality_report_job", "late_arrivals_job",
              "conflicting_revisions_job", "gap_runs_job", "volatility_spikes_job", "latest_indicator_snapshot_job",
              "weekly_turnover_by_exchange_job", "approx_volatility_percentiles_job", "daily_returns_job"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", KEYED_JOBS)
def test_no_python_and_no_single_partition(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert not any(n in plan for n in PYTHON_NODES), name
    assert "SinglePartition" not in plan, name


def test_feature_table_uses_two_exchanges(spark, small_dir):
    plan = _plan(jobs.features(spark, small_dir))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    keys = sorted(tuple(sorted(c.split("#")[0].strip() for c in e.split(",")[:-1])) for e in exchanges)
    assert keys == sorted([("date", "symbol"), ("symbol",)])


def test_filters_reach_the_scan(spark, small_dir):
    from pyspark.sql import functions as F

    plan = _plan(jobs.clean(spark, small_dir).filter(F.col("symbol") == "VRQX"))
    assert "PushedFilters: [IsNotNull(symbol), EqualTo(symbol,VRQX)]" in plan


def test_tasks_follow_the_number_of_bars(spark, small_dir, monkeypatch):
    from barwise.functions import windows

    few = jobs.features(spark, small_dir)
    monkeypatch.setattr(windows, "TASK_BARS", 50)
    many = jobs.features(spark, small_dir)
    assert many.rdd.getNumPartitions() == -(-jobs.typed(spark, small_dir).count() // 50)
    assert many.count() == few.count()


def test_direction_model_is_fitted_without_shuffling_its_rows(spark, small_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs.modeling, "score_latest_direction", lambda train, *others: seen.append(train))
    jobs.score_latest_direction_job(spark, small_dir)
    assert "Exchange" not in _plan(seen[0])
    assert seen[0].count() == jobs.training(spark, small_dir).count()


def test_no_task_sorts_all_that_it_reads_of_a_file(spark, small_dir):
    """First lines are picked only after the lines are dealt to tasks."""
    plan = _plan(jobs.clean(spark, small_dir))
    assert "SortAggregate" in plan
    assert "SortAggregate" not in plan[plan.rindex("Exchange"):]
