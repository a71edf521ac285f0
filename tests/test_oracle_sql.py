"""Every job that has reference SQL returns what the SQL returns, run in DuckDB.

Rows are compared as sorted multisets; doubles match to 1e-9, relative or
absolute.
"""

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from barwise.plans import jobs
from barwise.sql import oracle_queries
from conftest import data_root

TABLES = ("bar_feed", "bar_files", "instruments", "exchanges")


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = {}
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if s.dtype == object and s.dropna().map(lambda v: hasattr(v, "isoformat")).all() and s.notna().any():
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]")
        if pd.api.types.is_bool_dtype(s) or pd.api.types.is_integer_dtype(s):
            s = s.astype("Int64")
        out[c] = s
    df = pd.DataFrame(out)
    return df.sort_values(list(df.columns), na_position="first", kind="mergesort").reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, name: str) -> None:
    assert list(got.columns) == list(want.columns), name
    assert len(got) == len(want), f"{name}: {len(got)} rows, SQL gives {len(want)}"
    got, want = _normalise(got), _normalise(want)
    for c in got.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(w):
            g, w = g.astype(float).to_numpy(), w.astype(float).to_numpy()
            both_null = np.isnan(g) & np.isnan(w)
            close = np.isclose(g, w, rtol=1e-9, atol=1e-9)
            bad = ~(both_null | close)
            assert not bad.any(), f"{name}.{c}: {int(bad.sum())} values differ, first at row {int(np.argmax(bad))}"
        else:
            eq = (g == w) | (g.isna() & w.isna())
            assert bool(eq.fillna(False).all()), f"{name}.{c}: {int((~eq.fillna(False)).sum())} values differ"


def _duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    d = os.path.join(data_root(), request.param)
    return d, _duck(d)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, tables, name):
    table_dir, con = tables
    want = con.execute(oracle_queries()[name]).df()
    got = getattr(jobs, f"{name}_job")(spark, table_dir).toPandas()
    assert_same_rows(got, want, name)
