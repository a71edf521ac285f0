"""Properties of the feature table and views on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from barwise.operators import aggregations as agg
from barwise.plans import jobs


@pytest.fixture(scope="module")
def feats(spark, mid_dir):
    return jobs.features(spark, mid_dir).cache()


def test_rsi_stays_within_0_and_100(feats):
    r = feats.agg(F.min("rsi_14").alias("lo"), F.max("rsi_14").alias("hi")).first()
    assert 0.0 <= r.lo and r.hi <= 100.0


def test_weekly_and_monthly_volume_sum_to_daily_total(feats):
    daily = {r.symbol: r.v for r in feats.groupBy("symbol").agg(F.sum("volume").alias("v")).collect()}
    for view in (agg.weekly_summary(feats), agg.monthly_summary(feats)):
        got = {r.symbol: r.v for r in view.groupBy("symbol").agg(F.sum("volume_sum").alias("v")).collect()}
        assert got == daily


def test_one_row_per_symbol_and_weekday(feats):
    assert feats.filter(F.weekday("date") > 4).count() == 0
    assert feats.groupBy("symbol", "date").count().filter("count > 1").count() == 0
