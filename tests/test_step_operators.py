"""Each cleaning and indicator step on its own, against the fused operators."""

from datetime import date

import pytest
from pyspark.sql import Row

from barwise.operators import cleaning
from barwise.operators import indicators as ind
from barwise.sources.feed import ingest_raw_bars, raw_lines, read_bar_feed, table_path


@pytest.fixture(scope="module")
def lines(spark, odd_dir):
    return raw_lines(ingest_raw_bars(read_bar_feed(spark, table_path(odd_dir, "bar_feed")))).cache()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stepwise_cleaning_equals_fused(lines):
    assert _rows(cleaning.clean_bars_stepwise(lines)) == _rows(cleaning.clean_bars(lines))


def test_interpolate_linear_by_row_position(spark):
    # Friday 2024-03-01 to Wednesday 2024-03-06 is three weekday steps; the last value repeats.
    d = [date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 4), date(2024, 3, 5), date(2024, 3, 6), date(2024, 3, 7)]
    close = [None, 10.0, None, None, 13.0, None]
    df = spark.createDataFrame([Row(symbol="A", date=x, close=c) for x, c in zip(d, close)],
                               "symbol string, date date, close double")
    got = [r.close for r in cleaning.interpolate_linear(df, cols=["close"]).orderBy("date").collect()]
    assert got == [None, 10.0, 11.0, 12.0, 13.0, 13.0]


def test_fill_volume_and_drop_unanchored(spark):
    df = spark.createDataFrame([("A", date(2024, 1, 1), None, None, None), ("A", date(2024, 1, 2), 1.0, 1.0, 5.0)],
                               "symbol string, date date, open double, close double, volume double")
    out = cleaning.drop_unanchored(cleaning.fill_volume(df)).collect()
    assert [(r.date, r.volume) for r in out] == [(date(2024, 1, 2), 5.0)]
    assert cleaning.fill_volume(df).filter("volume = 0").count() == 1


def test_split_macd_equals_combined(lines):
    clean = cleaning.clean_bars(lines).cache()
    both = ind.macd_with_signal(clean)
    line = ind.macd(clean)
    sig = ind.macd_signal(line)
    assert _rows(line) == _rows(both.select("symbol", "date", "macd"))
    got = {(r.symbol, r.date): r.macd_signal for r in sig.collect()}
    for r in both.collect():
        assert got[(r.symbol, r.date)] == pytest.approx(r.macd_signal, rel=1e-12, abs=1e-12)


def test_volume_average_is_moving_average_of_volume(lines):
    clean = cleaning.clean_bars(lines)
    a = ind.volume_average(clean, 7).withColumnRenamed("volume_average", "v")
    b = ind.moving_average(clean, "volume", 7).withColumnRenamed("moving_average", "v")
    assert _rows(a) == _rows(b)


def test_unknown_last_drops_unlabelled_rows(lines):
    feats = ind.engineer_features(cleaning.clean_bars(lines)).cache()
    kept = ind.create_training_set(feats)
    strict = ind.create_training_set(feats, unknown_last=True)
    last = feats.groupBy("symbol").agg({"date": "max"}).withColumnRenamed("max(date)", "date")
    assert strict.join(last, ["symbol", "date"], "left_semi").count() == 0
    assert kept.join(strict, ["symbol", "date"], "left_anti").join(last, ["symbol", "date"], "left_anti").count() == 0


def test_daily_returns_edge_cases(spark):
    rows = [("A", date(2024, 1, 1), 10.0), ("A", date(2024, 1, 2), 11.0), ("A", date(2024, 1, 3), 0.0),
            ("A", date(2024, 1, 4), 5.0), ("A", date(2024, 1, 5), -5.0), ("B", date(2024, 1, 1), 2.0)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double")
    got = {(r.symbol, r.date.day): (r.return_1d, r.log_return_1d) for r in ind.daily_returns(df).collect()}
    assert got[("A", 1)] == (None, None) and got[("B", 1)] == (None, None)
    assert got[("A", 2)][0] == pytest.approx(0.1) and got[("A", 2)][1] == pytest.approx(0.0953101798)
    assert got[("A", 3)] == (-1.0, None)
    assert got[("A", 4)] == (None, None)
    assert got[("A", 5)] == (-2.0, None)
