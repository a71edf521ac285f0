"""Straightforward single-machine versions of the definitions, used as test oracles.

Each function follows the written definition row by row with numpy/pandas on
small inputs; nothing here is fast or distributed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

OHLCV = ["open", "high", "low", "close", "volume"]
PRICES = ["open", "high", "low", "close"]


def raw_lines(feed: pd.DataFrame) -> pd.DataFrame:
    df = feed.drop_duplicates(["file_id", "line_no"]).copy()
    df["date"] = pd.to_datetime(df["date"].str.slice(0, 10)).dt.date
    for c in ["open", "high", "low", "close", "adj_close", "volume"]:
        df[c] = df[c].astype(float)
    return df


def first_lines(lines: pd.DataFrame) -> pd.DataFrame:
    s = lines.sort_values(["received_at", "file_id", "line_no"], kind="mergesort")
    return s.drop_duplicates(["symbol", "date"], keep="first")


def valid(first: pd.DataFrame) -> pd.DataFrame:
    v = first.dropna(subset=OHLCV)
    return v[v["volume"] > 0]


def _weekdays(lo, hi):
    days = pd.date_range(lo, hi, freq="D")
    return [d.date() for d in days if d.weekday() < 5]


def clean(lines: pd.DataFrame) -> pd.DataFrame:
    v = valid(first_lines(lines))
    out = []
    for sym, g in v.groupby("symbol", sort=True):
        grid = _weekdays(g["date"].min(), g["date"].max())
        if not grid:
            continue
        byd = g.set_index("date")
        rows = pd.DataFrame({"date": grid})
        real = rows["date"].isin(set(byd.index))
        pos = np.arange(len(grid), dtype=float)
        res = {"symbol": sym, "date": grid}
        for c in PRICES:
            vals = np.array([byd.at[d, c] if r else np.nan for d, r in zip(grid, real)], dtype=float)
            known = ~np.isnan(vals)
            filled = vals.copy()
            if known.any():
                first_known = np.argmax(known)
                idx = np.where(~known & (pos > first_known))[0]
                filled[idx] = np.interp(pos[idx], pos[known], vals[known])
            res[c] = filled
        res["adj_close"] = [byd.at[d, "adj_close"] if r else np.nan for d, r in zip(grid, real)]
        res["volume"] = [byd.at[d, "volume"] if r else 0.0 for d, r in zip(grid, real)]
        f = pd.DataFrame(res)
        out.append(f.dropna(subset=["open", "close"]))
    cols = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]
    return pd.concat(out, ignore_index=True)[cols] if out else pd.DataFrame(columns=cols)


def _rolling(x: np.ndarray, n: int, fn) -> np.ndarray:
    out = np.full(len(x), np.nan)
    for t in range(n - 1, len(x)):
        w = x[t - n + 1 : t + 1]
        if not np.isnan(w).any():
            out[t] = fn(w)
    return out


def ema(x: np.ndarray, span: float) -> np.ndarray:
    r = 1 - 2 / (span + 1)
    num = den = 0.0
    out = np.empty(len(x))
    for t, v in enumerate(x):
        num = num * r + v
        den = den * r + 1.0
        out[t] = num / den
    return out


def features_one(g: pd.DataFrame) -> pd.DataFrame:
    g = g.sort_values("date").reset_index(drop=True).copy()
    c, v, h, lo = (g[k].to_numpy(float) for k in ["close", "volume", "high", "low"])
    g["volatility_abs"] = h - lo
    g["volatility_pct"] = np.where(lo == 0, np.nan, (h - lo) / np.where(lo == 0, 1, lo))
    g["sma_10"] = _rolling(c, 10, np.mean)
    g["ema_10"] = ema(c, 10)
    g["ma_close_30d"] = _rolling(c, 30, np.mean)
    g["ma_vol_7d"] = _rolling(v, 7, np.mean)
    d = np.concatenate([[np.nan], np.diff(c)])
    gain = np.where(np.isnan(d), np.nan, np.maximum(d, 0))
    loss = np.where(np.isnan(d), np.nan, np.maximum(-d, 0))
    ag, al = _rolling(gain, 14, np.mean), _rolling(loss, 14, np.mean)
    with np.errstate(invalid="ignore", divide="ignore"):
        g["rsi_14"] = np.where(ag + al == 0, np.nan, 100 * ag / (ag + al))
    g["lag_close_1d"] = np.concatenate([[np.nan], c[:-1]])
    g["lag_volume_1d"] = np.concatenate([[np.nan], v[:-1]])
    dates = pd.to_datetime(g["date"])
    g["month"] = dates.dt.month
    g["weekday"] = dates.dt.weekday
    macd = ema(c, 12) - ema(c, 26)
    g["macd"] = macd
    g["macd_signal"] = ema(macd, 9)
    m, s = _rolling(c, 20, np.mean), _rolling(c, 20, lambda w: np.std(w, ddof=1))
    g["bb_upper"], g["bb_lower"] = m + 2 * s, m - 2 * s
    pc = g["lag_close_1d"].to_numpy(float)
    tr = np.array([np.nanmax([a, b, e]) for a, b, e in zip(h - lo, np.abs(h - pc), np.abs(lo - pc))])
    g["atr_14"] = _rolling(tr, 14, np.mean)
    obv = np.full(len(c), np.nan)
    run = 0.0
    for t in range(1, len(c)):
        run += np.sign(d[t]) * v[t]
        obv[t] = run
    g["obv"] = obv
    g["quarter"] = dates.dt.quarter
    g["day_of_year"] = dates.dt.dayofyear
    return g


def features(clean_df: pd.DataFrame) -> pd.DataFrame:
    parts = [features_one(g) for _, g in clean_df.groupby("symbol", sort=True)]
    return pd.concat(parts, ignore_index=True)


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], rel: float = 1e-9,
                   abs_: float = 1e-9, abs_cols: dict[str, np.ndarray] | None = None) -> None:
    """Assert equal key sets and values within tolerance (nulls equal nulls)."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g = got.sort_values(keys).reset_index(drop=True)
    w = want.sort_values(keys).reset_index(drop=True)
    assert len(g) == len(w), (len(g), len(w))
    for k in keys:
        assert (g[k].astype(str).to_numpy() == w[k].astype(str).to_numpy()).all(), k
    for c in got.columns:
        if c in keys:
            continue
        a, b = g[c], w[c]
        if a.dtype == object or b.dtype == object or a.dtype == bool:
            an, bn = a.isna().to_numpy(), b.isna().to_numpy()
            assert (an == bn).all(), c
            assert (a[~an].astype(str).to_numpy() == b[~bn].astype(str).to_numpy()).all(), c
            continue
        a, b = a.to_numpy(float), b.to_numpy(float)
        an, bn = np.isnan(a), np.isnan(b)
        bad = an != bn
        assert not bad.any(), (c, g[bad].head(), w[bad].head())
        tol = np.maximum(rel * np.abs(b), abs_)
        if abs_cols and c in abs_cols:
            tol = np.maximum(tol, abs_cols[c])
        diff = np.abs(a - b)
        off = ~an & (diff > tol)
        assert not off.any(), (c, g[off].head(), w[off].head(), diff[off].max())


def grid(lines: pd.DataFrame) -> pd.DataFrame:
    v = valid(first_lines(lines))
    out = []
    for sym, g in v.groupby("symbol", sort=True):
        have = set(g["date"])
        for d in _weekdays(g["date"].min(), g["date"].max()):
            out.append((sym, d, d not in have))
    return pd.DataFrame(out, columns=["symbol", "date", "filled"])


def quarantine(lines: pd.DataFrame) -> pd.DataFrame:
    s = lines.sort_values(["received_at", "file_id", "line_no"], kind="mergesort")
    dup = s.duplicated(["symbol", "date"], keep="first")
    rows = []
    for is_dup, r in zip(dup, s.itertuples(index=False)):
        if is_dup:
            reason = "duplicate"
        elif any(pd.isna(getattr(r, c)) for c in OHLCV):
            reason = "incomplete"
        elif r.volume <= 0:
            reason = "not_traded"
        elif pd.Timestamp(r.date).weekday() >= 5:
            reason = "weekend"
        else:
            continue
        rows.append((r.file_id, r.line_no, r.symbol, r.date, reason))
    return pd.DataFrame(rows, columns=["file_id", "line_no", "symbol", "date", "reason"])


def gap_runs(grid_df: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for sym, g in grid_df.sort_values(["symbol", "date"]).groupby("symbol", sort=True):
        run = []
        dates, filled = list(g["date"]), list(g["filled"])
        for i, (d, f) in enumerate(zip(dates, filled)):
            if f:
                run.append(i)
            if run and (not f or i == len(dates) - 1):
                rows.append((sym, dates[run[0]], dates[run[-1]], len(run), run[0] > 0))
                run = []
    return pd.DataFrame(rows, columns=["symbol", "start_date", "end_date", "weekdays", "anchored"])


def late_arrivals(lines: pd.DataFrame, allowed: int = 3) -> pd.DataFrame:
    rows = []
    for sym, g in lines.groupby("symbol"):
        files = g.groupby(["received_at", "file_id"])["date"].max().sort_index()
        marks, best = {}, None
        for (ra, fid), m in files.items():
            marks[fid] = best
            best = m if best is None else max(best, m)
        for r in g.itertuples(index=False):
            w = marks[r.file_id]
            if w is not None and (w - r.date).days > allowed:
                rows.append((r.file_id, r.line_no, sym, r.date, w, (w - r.date).days))
    return pd.DataFrame(rows, columns=["file_id", "line_no", "symbol", "date", "watermark", "days_late"])


def period_summary(feat: pd.DataFrame, label) -> pd.DataFrame:
    f = feat.copy()
    f["_l"] = [label(pd.Timestamp(d)) for d in f["date"]]
    rows = []
    for (sym, lab), g in f.sort_values("date").groupby(["symbol", "_l"], sort=True):
        rows.append((sym, lab, g["close"].iloc[0], g["close"].iloc[-1], g["close"].mean(), g["volume"].sum()))
    return pd.DataFrame(rows, columns=["symbol", "date", "close_first", "close_last", "close_mean", "volume_sum"])


def week_label(ts: pd.Timestamp):
    return (ts + pd.Timedelta(days=6 - ts.weekday())).date()


def month_label(ts: pd.Timestamp):
    return (ts + pd.offsets.MonthEnd(0)).date()
