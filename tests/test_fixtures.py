"""Hand-worked small series covering each cleaning rule and indicator edge case."""

import math
from datetime import date, timedelta

import pytest
from pyspark.sql import Row

from barwise.operators import aggregations as agg
from barwise.operators.cleaning import clean_bars
from barwise.operators.indicators import create_training_set, engineer_features, target_up_expr
from barwise.sources.stages import read_bars_csv

# A made-up dirty series: duplicates, a missing close, zero volume, weekend
# bars and out-of-order lines.
DIRTY_CSV = """date,open,high,low,close,adj_close,volume
2023-12-23,5,6,4,5,5,50
2024-01-01,10,11,9,10,10,100
2024-01-01,99,100,98,99,99,999
2024-01-02,20,21,19,,20,100
2024-01-02,50,51,49,50,50,100
2024-01-03,60,61,59,60,60,0
2024-01-05,14,15,13,14,14,300
2024-01-04,13,14,12,13,13,200
2024-01-06,70,71,69,70,70,100
2024-01-09,12,13,11,12,12,400
2024-01-13,80,81,79,80,80,100
"""


def _lines(spark, rows, symbol="S"):
    """Typed lines in the given order of arrival."""
    from datetime import datetime, timezone

    base = datetime(2024, 1, 1, tzinfo=timezone.utc)
    out = []
    for i, r in enumerate(rows):
        d, o, h, lo, c, v = r
        o, h, lo, c, v = (float(x) for x in (o, h, lo, c, v))
        out.append(Row(symbol=symbol, date=d, open=o, high=h, low=lo, close=c, adj_close=c, volume=v,
                       file_id=i + 1, line_no=1, received_at=base + timedelta(minutes=i)))
    schema = ("symbol string, date date, open double, high double, low double, close double, adj_close double, "
              "volume double, file_id bigint, line_no int, received_at timestamp")
    return spark.createDataFrame(out, schema)


def _weekdays(start: date, n: int):
    out, d = [], start
    while len(out) < n:
        if d.weekday() < 5:
            out.append(d)
        d += timedelta(days=1)
    return out


def _series(spark, closes, start=date(2024, 1, 1)):
    ds = _weekdays(start, len(closes))
    return clean_bars(_lines(spark, [(d, c, c + 1, c - 1, c, 100.0) for d, c in zip(ds, closes)]))


@pytest.fixture(scope="module")
def dirty(spark, tmp_path_factory):
    p = tmp_path_factory.mktemp("csv") / "bars.csv"
    p.write_text(DIRTY_CSV)
    return read_bars_csv(spark, str(p)).selectExpr(
        "symbol", "to_date(substring(date, 1, 10)) as date", "open", "high", "low", "close", "adj_close", "volume",
        "file_id", "line_no", "received_at")


def test_dirty_series_cleaning(dirty):
    feats = engineer_features(clean_bars(dirty)).withColumn("target_up", target_up_expr())
    rows = feats.orderBy("date").collect()
    got = [(r.date.isoformat(), r.close, r.volume, r.obv, r.target_up) for r in rows]
    assert got == [
        ("2024-01-01", 10.0, 100.0, None, 1),
        ("2024-01-02", 11.0, 0.0, 0.0, 1),
        ("2024-01-03", 12.0, 0.0, 0.0, 1),
        ("2024-01-04", 13.0, 200.0, 200.0, 1),
        ("2024-01-05", 14.0, 300.0, 500.0, 0),
        ("2024-01-08", 13.0, 0.0, 500.0, 0),
        ("2024-01-09", 12.0, 400.0, 100.0, 0),
        ("2024-01-10", 12.0, 0.0, 100.0, 0),
        ("2024-01-11", 12.0, 0.0, 100.0, 0),
        ("2024-01-12", 12.0, 0.0, 100.0, 0),
    ]
    weekly = agg.weekly_summary(feats).orderBy("date").collect()
    assert [(r.date.isoformat(), r.close_first, r.close_last, r.close_mean, r.volume_sum) for r in weekly] == [
        ("2024-01-07", 10.0, 14.0, 12.0, 600.0), ("2024-01-14", 13.0, 12.0, 12.2, 400.0)]
    monthly = agg.monthly_summary(feats).collect()
    assert [(r.date.isoformat(), r.close_first, r.close_last, r.volume_sum) for r in monthly] == [
        ("2024-01-31", 10.0, 12.0, 1000.0)]
    assert monthly[0].close_mean == pytest.approx(12.1)


def test_rising_series_indicators(spark):
    feats = engineer_features(_series(spark, [float(c) for c in range(10, 50)])).orderBy("date").collect()
    assert feats[0].ema_10 == 10.0
    assert feats[1].ema_10 == pytest.approx(10.55)
    assert feats[2].ema_10 == pytest.approx(3351 / 301)
    assert feats[8].sma_10 is None and feats[9].sma_10 == pytest.approx(14.5)
    assert feats[28].ma_close_30d is None and feats[29].ma_close_30d == pytest.approx(24.5)
    assert feats[13].rsi_14 is None and all(r.rsi_14 == pytest.approx(100.0) for r in feats[14:])
    assert feats[12].atr_14 is None and all(r.atr_14 == pytest.approx(2.0) for r in feats[13:])
    assert [r.obv for r in feats[:3]] == [None, 100.0, 200.0]
    assert feats[18].bb_upper is None
    assert feats[19].bb_upper == pytest.approx(19.5 + 2 * math.sqrt(35))
    assert feats[19].bb_lower == pytest.approx(19.5 - 2 * math.sqrt(35))
    assert feats[0].macd == 0.0
    training = create_training_set(engineer_features(_series(spark, [float(c) for c in range(10, 50)])))
    labels = [r.target_up for r in training.orderBy("date").collect()]
    assert labels == [1] * 10 + [0]


def test_falling_and_flat_series(spark):
    falling = engineer_features(_series(spark, [float(c) for c in range(49, 9, -1)])).orderBy("date").collect()
    assert all(r.rsi_14 == pytest.approx(0.0) for r in falling[14:])
    flat = engineer_features(_series(spark, [10.0] * 40)).orderBy("date").collect()
    assert all(r.rsi_14 is None for r in flat)
    assert all(abs(r.macd) < 1e-12 for r in flat)
    assert flat[25].bb_upper == pytest.approx(10.0) and flat[25].bb_lower == pytest.approx(10.0)
    assert agg.daily_trend(engineer_features(_series(spark, [10.0] * 40))).count() == 0


def test_single_spike(spark):
    ds = _weekdays(date(2024, 1, 1), 10)
    rows = [(d, 10.0, 10.5, 9.5, 10.0, 100.0) for d in ds[:9]] + [(ds[9], 10.0, 15.5, 4.5, 10.0, 100.0)]
    clean = clean_bars(_lines(spark, rows))
    spikes = agg.volatility_spikes(clean.selectExpr("symbol", "date", "high - low as volatility_abs"))
    assert [r.is_spike for r in spikes.orderBy("date").collect()] == [False] * 9 + [True]


def test_one_row_and_zero_low(spark):
    one = clean_bars(_lines(spark, [(date(2024, 1, 2), 5.0, 6.0, 0.0, 5.0, 10.0)]))
    f = engineer_features(one).collect()[0]
    assert f.ema_10 == 5.0 and f.sma_10 is None and f.obv is None
    assert f.volatility_pct is None
    vs = agg.volatility_spikes(engineer_features(one)).collect()[0]
    assert vs.is_spike is False


def test_gap_fill_matches_published_monthly_view(spark):
    a, b = 4.248960318236516, 5.349765979010483
    clean = clean_bars(_lines(spark, [(date(1997, 10, 31), a, a, a, a, 1.0), (date(1998, 4, 1), b, b, b, b, 1.0)]))
    monthly = {r.date.isoformat(): r for r in agg.monthly_summary(engineer_features(clean)).collect()}
    want = {
        "1997-11-30": (4.2591529632, 4.4528132184, 4.3559830908),
        "1997-12-31": (4.4630058634, 4.6872440535, 4.5751249585),
        "1998-01-31": (4.6974366986, 4.9114822437, 4.8044594711),
        "1998-02-28": (4.9216748887, 5.1153351438, 5.0185050163),
        "1998-03-31": (5.1255277889, 5.3395733340, 5.2325505614),
    }
    for d, (first, last, mean) in want.items():
        r = monthly[d]
        assert abs(r.close_first - first) < 1e-9 and abs(r.close_last - last) < 1e-9
        assert abs(r.close_mean - mean) < 1e-9 and r.volume_sum == 0.0


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Taipei"])
@pytest.mark.parametrize("offsets", [("-04:00", "-05:00"), ("+08:00", "+08:00")])
def test_mixed_offsets_keep_written_date(spark, tmp_path, tz, offsets):
    p = tmp_path / "bars.csv"
    p.write_text("date,open,high,low,close,adj_close,volume\n"
                 f"2024-11-01 00:00:00{offsets[0]},10,11,9,10,10,100\n"
                 f"2024-11-04 00:00:00{offsets[1]},11,12,10,11,11,200\n")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        from barwise.functions.calendar import calendar_date

        lines = read_bars_csv(spark, str(p)).withColumn("date", calendar_date("date"))
        rows = clean_bars(lines).orderBy("date").collect()
        assert [(r.date.isoformat(), r.volume) for r in rows] == [("2024-11-01", 100.0), ("2024-11-04", 200.0)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_results_ignore_partitioning(spark):
    ds = _weekdays(date(2020, 1, 1), 700)
    a = _lines(spark, [(d, 10 + i % 7, 11 + i % 7, 9 + i % 7, 10 + (i * 7919) % 13, 100.0) for i, d in enumerate(ds)], "A")
    b = _lines(spark, [(d, 20 + i % 5, 22 + i % 5, 19, 20 + (i * 104729) % 11, 50.0) for i, d in enumerate(ds)], "B")
    both = engineer_features(clean_bars(a.unionByName(b).repartition(7)))
    alone = engineer_features(clean_bars(a.repartition(3)))
    got = {r.date: r.asDict() for r in both.filter("symbol = 'A'").collect()}
    for r in alone.collect():
        for k, v in r.asDict().items():
            g = got[r.date][k]
            if isinstance(v, float):
                assert g == pytest.approx(v, rel=1e-12, abs=1e-12), k
            else:
                assert g == v, k
