"""Studies across symbols, moments and years against plain models on small tables."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from barwise.functions.ordered import running_totals
from barwise.operators.feature_checks import monitor_feature_drift, rank_direction_features
from barwise.operators.regimes import cheapest_cut, volatility_change_points


def _all_cuts(values, min_rows, penalty):
    """Lowest cost over every possible cut, by trying them all."""
    n, price = len(values), penalty * values.var() * math.log(len(values))

    def best(start):
        found = []
        for end in range(start + min_rows, n + 1):
            if end == n or n - end >= min_rows:
                rest, more = (0.0, []) if end == n else best(end)
                found.append((((values[start:end] - values[start:end].mean()) ** 2).sum() + price + rest, [start, *more]))
        return min(found)

    return best(0)


def test_change_points_equal_exhaustive_search(spark):
    draw = np.random.default_rng(1)
    for _ in range(150):
        n, least = int(draw.integers(4, 17)), int(draw.integers(1, 4))
        values = draw.normal(size=n) * 0.2 + np.repeat(draw.normal(size=4), 5)[:n]
        penalty = float(draw.choice([0.1, 0.5, 1]))
        cost, starts = _all_cuts(values, least, penalty)
        assert cheapest_cut(values, least, penalty) == (starts if n >= 2 * least else [0])
    assert cheapest_cut(np.full(50, 0.1), 5, 1.0) == [0]
    level = np.repeat([0.02, 0.08, 0.03], [60, 40, 50]) * (1 + draw.normal(size=150) * 0.05)
    rows = [("A", date(2024, 1, 1) + timedelta(i), 1.0 + v, 1.0, 1.0) for i, v in enumerate(level.tolist())]
    rows += [("B", date(2024, 1, 1), 2.0, 1.0, 1.0), ("B", date(2024, 1, 2), 2.0, 0.0, 1.0), ("C", date(2024, 1, 1), 2.0, 1.0, 0.0)]
    table = spark.createDataFrame(rows, "symbol string, date date, high double, low double, volume double")
    found = volatility_change_points(table).orderBy("symbol", "start_date").collect()
    assert [(r.symbol, r["rows"]) for r in found] == [("A", 60), ("A", 40), ("A", 50), ("B", 1)]


@pytest.fixture(scope="module")
def training(spark):
    """Invented training rows with ties, some of them only up to rounding."""
    draw = np.random.default_rng(2)
    rows = [(date(2020 + int(draw.integers(4)), 3, 1), int(draw.integers(2)), float(draw.integers(-20, 20) / 7 * (1 + 1e-15 * draw.integers(3))),
             float(draw.normal())) for _ in range(900)] + [(date(2019, 1, 1), 1, 1.0, 2.0)]
    return spark.createDataFrame(rows, "date date, target_up int, a double, b double").repartition(4).cache()


def test_feature_ranking_equals_all_pairs(spark, training):
    got = {(r.feature, r.year): r for r in rank_direction_features(training, ["a", "b"]).collect()}
    rows = training.toPandas()
    for (feature, year), r in got.items():
        own = rows[[d.year == year for d in rows.date]]
        up, other = (own[own.target_up == t][feature].to_numpy() for t in (1, 0))
        assert (r.up_rows, r.other_rows) == (len(up), len(other))
        if not len(other):
            assert r.auc is None
            continue
        gap = up[:, None] - other[None, :]
        equal = abs(gap) <= 1e-9 * np.maximum(abs(up)[:, None], abs(other)[None, :])
        assert math.isclose(r.auc, ((gap > 0) & ~equal).mean() + equal.mean() / 2, rel_tol=1e-12)
    assert len(got) == 10


def test_feature_ranking_moves_values_once(spark, training):
    want = {(r.feature, r.year): r.auc for r in rank_direction_features(training, ["a", "b"]).collect()}
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        ranked = rank_direction_features(training, ["a", "b"])
        assert {(r.feature, r.year): r.auc for r in ranked.collect()} == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    plan = ranked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RepartitionByExpression") == 1 and "LogicalRDD" not in plan


def test_drift_of_features(spark, training):
    got = {(r.feature, r.year): r for r in monitor_feature_drift(training, date(2022, 1, 1), ["a", "b"]).collect()}
    rows = training.toPandas()
    years = np.array([d.year for d in rows.date])
    for feature in "ab":
        base = np.sort(rows[feature][years < 2022])
        edges = [base[-(-k * len(base) // 10) - 1] for k in range(1, 10)]
        bin_of = lambda v: sum(v - e > 1e-9 * max(abs(v), abs(e)) for e in edges)
        p = (np.bincount([bin_of(v) for v in base], minlength=10) + 1) / (len(base) + 10)
        for year in (2022, 2023):
            values = rows[feature][years == year]
            q = (np.bincount([bin_of(v) for v in values], minlength=10) + 10 * p) / (len(values) + 10)
            r = got.pop((feature, year))
            assert r["rows"] == len(values) and math.isclose(r.psi, ((q - p) * np.log(q / p)).sum(), rel_tol=1e-9)
    assert not got
    assert {r.psi for r in monitor_feature_drift(training, date(2010, 1, 1), ["a"]).collect()} == {None}


def test_running_totals_over_many_ranges(spark):
    rows = [(k, float(v % 50) * (1 + 1e-14 * (v % 3)), 1) for k in "xy" for v in range(400)]
    df = spark.createDataFrame(rows, "k string, v double, w long").repartition(6)
    got = running_totals(df, ["k"], "v", ["w"]).orderBy("k", "v").collect()
    assert [(r.w, r.before_w) for r in got] == [(8, 8 * i) for _ in "xy" for i in range(50)]


def test_decile_edges_sort_only_values_near_them(spark, monkeypatch):
    """Made-up columns: spread values, and few distinct ones."""
    from barwise.operators import feature_checks

    sorted_rows = []
    totals = feature_checks.running_totals
    monkeypatch.setattr(feature_checks, "running_totals", lambda rows, *rest: sorted_rows.append(rows.count()) or totals(rows, *rest))
    n = 20_011
    rows = spark.range(n).selectExpr("double(pmod(id * 7919, 20011)) - 5000 spread", "double(id % 4) few")
    found, edges = feature_checks.decile_edges(rows, ["spread", "few"])
    ranks = [-(-k * n // 10) for k in range(1, 10)]
    assert found == n and edges["spread"] == [r - 5001.0 for r in ranks]
    assert edges["few"] == [float(sorted(i % 4 for i in range(n))[r - 1]) for r in ranks]
    assert sorted_rows[0] < n / 50
