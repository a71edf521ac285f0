"""Outputs that several runs keep apart, and rules that once dropped or added rows."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.operators.aggregations import volatility_spikes
from barwise.operators.modeling import MODEL_FEATURES, walk_forward_direction_model
from barwise.plans import jobs
from barwise.plans.store import SymbolTable
from barwise.sources.feed import read_bar_feed
from test_oracle_sql import assert_same_rows


def test_results_stay_readable_after_later_runs(spark, small_dir):
    started = [f(spark, small_dir) for f in (
        jobs.engineer_features_job, jobs.build_views_job, jobs.create_training_set_job, jobs.engineer_features_job)]
    counts = [df.count() for df in started]
    assert counts[0] == counts[3] == jobs.features(spark, small_dir).count()
    assert min(counts) > 0


@pytest.mark.parametrize("value,days", [(0.1, 10), (0.3, 250), (7.7, 31)])
def test_constant_range_has_no_spike(spark, value, days):
    first = date(2024, 1, 1)
    rows = [("A", first + timedelta(i), value) for i in range(days)]
    rows += [("B", first + timedelta(i), value if i else 50 * value) for i in range(days)]
    spikes = volatility_spikes(spark.createDataFrame(rows, "symbol string, date date, volatility_abs double"))
    assert [tuple(r) for r in spikes.where("is_spike").select("symbol", "date").collect()] == [("B", first)]


def test_symbol_without_rows_disappears_and_others_stay(spark, tmp_path):
    df = spark.createDataFrame([("A", 1), ("B", 2)], "symbol string, n int")
    table = SymbolTable(str(tmp_path / "t"), df.schema)
    table.replace(spark, df, df)
    table.replace(spark, df.limit(0), df.where("symbol = 'A'"))
    assert [tuple(r) for r in table.read(spark).collect()] == [("B", 2)]


def test_stopped_update_changes_nothing_and_can_be_repeated(spark, tmp_path):
    """The update stops after its rows are written and before its symbols are listed."""
    df = spark.createDataFrame([("A", 1), ("B", 2)], "symbol string, n int")
    table = SymbolTable(str(tmp_path / "t"), df.schema)
    table.replace(spark, df, df)
    later = df.where("symbol = 'A'").withColumn("n", F.lit(3))
    with pytest.raises(AttributeError):
        table.replace(spark, later, None)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("A", 1), ("B", 2)]
    table.replace(spark, later, later)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("A", 3), ("B", 2)]


def test_percentiles_lie_near_their_rank(spark, small_dir):
    ranges = jobs.volatility_columns_job(spark, small_dir).select("symbol", "volatility_abs").toPandas()
    values = {k: np.sort(v.to_numpy()) for k, v in ranges.groupby("symbol").volatility_abs}
    found = jobs.approx_volatility_percentiles_job(spark, small_dir).collect()
    assert {r.symbol: r["rows"] for r in found} == {k: len(v) for k, v in values.items()}
    for row in found:
        own = values[row.symbol]
        for share, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            first, last = np.searchsorted(own, value) + 1, np.searchsorted(own, value, side="right")
            rank, slack = math.ceil(share * len(own)), math.ceil(0.01 * len(own))
            assert first <= last and first - slack <= rank <= last + slack


def test_training_sample_and_csv_export(spark, small_dir):
    table = jobs.training(spark, small_dir).toPandas()
    assert_same_rows(jobs.export_features_csv_job(spark, small_dir).toPandas(), table, "export_features_csv")
    assert_same_rows(jobs.sample_training_rows_job(spark, small_dir, fraction=1.0).toPandas(), table, "whole sample")
    sample = jobs.sample_training_rows_job(spark, small_dir).toPandas()
    assert abs(len(sample) - 0.1 * len(table)) <= 4 * math.sqrt(0.09 * len(table))
    assert_same_rows(jobs.sample_training_rows_job(spark, small_dir).toPandas(), sample, "repeated sample")
    assert len(sample.merge(table)) == len(sample) == len(sample.drop_duplicates(["symbol", "date"]))


def test_snapshot_is_the_newest_row_of_each_symbol(spark, small_dir):
    rows = jobs.features(spark, small_dir).toPandas()
    newest = rows[rows.date == rows.groupby("symbol").date.transform("max")]
    assert_same_rows(jobs.latest_indicator_snapshot_job(spark, small_dir).toPandas(), newest, "latest_indicator_snapshot")


def test_missing_column_is_reported(spark, small_dir, tmp_path):
    feed = read_bar_feed(spark, f"{small_dir}/bar_feed.parquet")
    feed.drop("volume").write.parquet(str(tmp_path / "feed"))
    with pytest.raises(ValueError, match="volume"):
        read_bar_feed(spark, str(tmp_path / "feed"))


def test_every_year_with_earlier_rows_is_scored(spark):
    rows = spark.range(400).select(
        F.make_date((F.lit(2001) + F.col("id") % 4).cast("int"), F.lit(3), F.lit(1)).alias("date"),
        (F.xxhash64("id") % 2 == 0).cast("int").alias("target_up"),
        *((F.xxhash64("id", F.lit(c)) % 1000).cast("double").alias(c) for c in MODEL_FEATURES))
    scored = walk_forward_direction_model(rows).orderBy("test_year").collect()
    assert [(r.test_year, r.train_rows, r.test_rows) for r in scored] == [(2002, 100, 100), (2003, 200, 100), (2004, 300, 100)]
