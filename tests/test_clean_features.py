"""Cleaning and the feature table against the brute-force model on the odd and sf0.01 tables."""

import numpy as np
import pandas as pd
import pytest

import bruteforce as bf
from barwise.operators.cleaning import clean_bars
from barwise.operators.indicators import engineer_features
from barwise.schema import FEATURE_COLUMNS
from barwise.sources.feed import ingest_raw_bars, raw_lines, read_bar_feed, table_path


def _feed_pdf(spark, d):
    return read_bar_feed(spark, table_path(d, "bar_feed")).toPandas()


@pytest.fixture(scope="module", params=["odd_dir", "mid_dir"])
def case(request, spark):
    d = request.getfixturevalue(request.param)
    feed = _feed_pdf(spark, d)
    lines = bf.raw_lines(feed)
    want_clean = bf.clean(lines)
    raw = ingest_raw_bars(read_bar_feed(spark, table_path(d, "bar_feed")))
    clean = clean_bars(raw_lines(raw)).cache()
    return want_clean, clean


def test_clean_matches_model(case):
    want, clean = case
    got = clean.toPandas()
    got["date"] = got["date"].astype(str)
    want = want.copy()
    want["date"] = want["date"].astype(str)
    bf.compare_frames(got, want, ["symbol", "date"])


def test_features_match_model(case):
    want_clean, clean = case
    want = bf.features(want_clean)[FEATURE_COLUMNS]
    got = engineer_features(clean).toPandas()
    for df in (got, want):
        df["date"] = df["date"].astype(str)
    close = want.sort_values(["symbol", "date"])["close"].abs().to_numpy()
    bf.compare_frames(got, want, ["symbol", "date"], abs_cols={"macd": 1e-9 * close, "macd_signal": 1e-9 * close})
