"""Grid, quarantine, audits and views against the brute-force model on the odd tables."""

import pandas as pd
import pytest

import bruteforce as bf
from barwise.operators import aggregations as agg
from barwise.operators import audits, cleaning
from barwise.operators.indicators import engineer_features
from barwise.sources.feed import ingest_raw_bars, raw_lines, read_bar_feed, read_bar_files, table_path


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    feed = read_bar_feed(spark, table_path(odd_dir, "bar_feed"))
    lines = raw_lines(ingest_raw_bars(feed)).cache()
    pdf = bf.raw_lines(feed.toPandas())
    return {"feed": feed, "lines": lines, "pdf": pdf, "dir": odd_dir}


def _pd(df):
    out = df.toPandas()
    for c in out.columns:
        if c in ("date", "start_date", "end_date", "watermark", "first_date", "last_date"):
            out[c] = out[c].astype(str)
    return out


def _str_dates(df, cols):
    df = df.copy()
    for c in cols:
        df[c] = df[c].astype(str)
    return df


def test_business_day_grid(odd):
    got = _pd(cleaning.business_day_grid(cleaning.valid_bars(cleaning.dedupe_first_per_date(odd["lines"]))))
    want = _str_dates(bf.grid(odd["pdf"]), ["date"])
    bf.compare_frames(got, want, ["symbol", "date"])


def test_quarantine(odd):
    got = _pd(cleaning.quarantine_rejected_bars(odd["lines"]))
    want = _str_dates(bf.quarantine(odd["pdf"]), ["date"])
    bf.compare_frames(got, want, ["file_id", "line_no"])


def test_every_line_is_rejected_or_clean(odd):
    lines = odd["lines"]
    q = cleaning.quarantine_rejected_bars(lines).count()
    clean = cleaning.clean_bars(lines)
    real = clean.filter("volume > 0").count()
    assert q + real == lines.count()


def test_gap_runs(odd):
    g = cleaning.business_day_grid(cleaning.valid_bars(cleaning.dedupe_first_per_date(odd["lines"])))
    got = _pd(audits.gap_runs(g))
    want = _str_dates(bf.gap_runs(bf.grid(odd["pdf"])), ["start_date", "end_date"])
    bf.compare_frames(got, want, ["symbol", "start_date"])


def test_late_arrivals(odd):
    got = _pd(audits.late_arrivals(odd["lines"])).drop(columns=["received_at"])
    want = _str_dates(bf.late_arrivals(odd["pdf"]), ["date", "watermark"])
    bf.compare_frames(got, want, ["file_id", "line_no"])


def test_data_quality_identity(odd):
    lines = odd["lines"]
    q = cleaning.quarantine_rejected_bars(lines)
    rep = audits.data_quality_report(odd["feed"], lines, q, cleaning.clean_bars(lines)).toPandas()
    lhs = rep["lines"]
    rhs = rep["duplicate"] + rep["incomplete"] + rep["not_traded"] + rep["weekend"] + rep["clean_rows"] - rep["filled_rows"]
    assert (lhs == rhs).all()
    assert rep["repeated_lines"].sum() == odd["feed"].count() - lines.count()


def test_reconcile_counts(spark, odd):
    files = read_bar_files(spark, table_path(odd["dir"], "bar_files"))
    got = audits.reconcile_file_row_counts(files, odd["feed"]).toPandas().set_index("file_id")
    feed = odd["feed"].toPandas()
    loaded = feed.groupby("file_id").size()
    assert len(got) == files.count()
    for fid, n in loaded.items():
        assert got.at[fid, "loaded_rows"] == n
    assert set(got["status"]) <= {"missing", "reloaded", "no_trailer", "count_mismatch", "ok"}
    assert (got.loc[got["loaded_rows"] == 0, "status"] == "missing").all()


def test_conflicting_revisions(odd):
    got = odd["lines"].transform(audits.conflicting_revisions).toPandas()
    p = odd["pdf"]
    vals = ["open", "high", "low", "close", "adj_close", "volume"]
    versions = p.assign(_v=p[vals].astype(str).agg("|".join, axis=1)).groupby(["symbol", "date"])["_v"].nunique()
    want = versions[versions >= 2]
    assert len(got) == len(want)
    assert (got.set_index(["symbol", "date"])["versions"].sort_index().to_numpy() == want.sort_index().to_numpy()).all()


def test_weekly_and_monthly_views(odd):
    clean = cleaning.clean_bars(odd["lines"])
    feats = engineer_features(clean)
    want_clean = bf.clean(odd["pdf"])
    for fn, label in ((agg.weekly_summary, bf.week_label), (agg.monthly_summary, bf.month_label)):
        got = _pd(fn(feats))[["symbol", "date", "close_first", "close_last", "close_mean", "volume_sum"]]
        want = _str_dates(bf.period_summary(want_clean, label), ["date"])
        bf.compare_frames(got, want, ["symbol", "date"])
    weekly = agg.weekly_summary(feats).groupBy("symbol").sum("volume_sum").toPandas().set_index("symbol")
    total = want_clean.groupby("symbol")["volume"].sum()
    assert ((weekly["sum(volume_sum)"] - total).abs() < 1e-6 * total.abs().clip(lower=1)).all()


def test_spikes_and_crossovers(odd):
    feats = engineer_features(cleaning.clean_bars(odd["lines"])).toPandas()
    spikes = agg.volatility_spikes(
        odd["lines"].sparkSession.createDataFrame(feats[["symbol", "date", "volatility_abs"]])).toPandas()
    for sym, g in feats.groupby("symbol"):
        v = g["volatility_abs"]
        thr = v.mean() + 2 * v.std()
        want = (v > thr).to_numpy() if len(v) > 1 else [False]
        got = spikes[spikes.symbol == sym].set_index("date").loc[g["date"], "is_spike"].to_numpy()
        assert (got == want).all(), sym
    trend = feats.dropna(subset=["close", "ma_close_30d", "rsi_14"])
    sdf = odd["lines"].sparkSession.createDataFrame(trend[["symbol", "date", "close", "ma_close_30d", "rsi_14"]])
    got = agg.trend_crossovers(sdf).toPandas()
    n = 0
    for sym, g in trend.sort_values("date").groupby("symbol"):
        gap = g["close"] - g["ma_close_30d"]
        above = (gap > agg.TIE_TOLERANCE * g["ma_close_30d"].abs()).to_numpy()
        n += int((above[1:] != above[:-1]).sum())
    assert len(got) == n
    zones = agg.rsi_zones(sdf).toPandas()
    assert set(zones["zone"]) <= {"overbought", "oversold", "neutral"}
    assert ((zones["rsi_14"] - 70 > agg.TIE_TOLERANCE * 70) == (zones["zone"] == "overbought")).all()
