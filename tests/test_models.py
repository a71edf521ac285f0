"""Direction models: the fitted optimum, and scores that follow from it."""

from datetime import date

import numpy as np
from pyspark.sql import functions as F

from barwise.operators.modeling import (
    MODEL_FEATURES, _pooled, _year_moments, fit_before, fit_direction_logistic, fit_years, score_latest_direction,
)

SPLIT = date(2022, 1, 1)


def _rows(spark, one_label=False):
    label = F.lit(1) if one_label else (F.xxhash64("id") % 1000 + F.col("open") > 0).cast("int")
    rows = spark.range(600).select(
        "id", F.concat(F.lit("S"), "id").alias("symbol"), F.date_add(F.lit(date(2021, 1, 1)), (F.col("id") % 500).cast("int")).alias("date"),
        *((F.xxhash64("id", F.lit(c)) % 1000).cast("double").alias(c) for c in MODEL_FEATURES[:-1]), F.lit(0.1).alias(MODEL_FEATURES[-1]))
    return rows.withColumn("target_up", label)


def test_weights_are_optimal_and_scores_follow(spark):
    rows = _rows(spark)
    table = rows.orderBy("id").toPandas()
    train = table[table.date < SPLIT]
    mean, deviation = train[MODEL_FEATURES].mean(), train[MODEL_FEATURES].std(ddof=0)
    deviation[MODEL_FEATURES[-1]] = 1
    found = {r.term: r.coefficient for r in fit_direction_logistic(spark, rows, SPLIT).collect()}
    w, b = np.array([found[c] for c in MODEL_FEATURES]), found["(intercept)"]
    chance = lambda t: 1 / (1 + np.exp(-(b + ((t[MODEL_FEATURES] - mean) / deviation).to_numpy() @ w)))
    gap = chance(train) - train.target_up
    slope = ((train[MODEL_FEATURES] - mean) / deviation).to_numpy().T @ gap / len(train) + 0.01 * w
    assert np.abs(slope).max() < 1e-6 and abs(gap.mean()) < 1e-6 and found[MODEL_FEATURES[-1]] == 0
    latest = rows.withColumn("open", F.when(F.col("id") != 7, F.col("open")))
    scores = score_latest_direction(rows, latest, SPLIT).toPandas().set_index("symbol").p_up
    want = chance(table)
    assert np.isnan(scores["S7"])
    assert all(abs(scores[f"S{i}"] - want[i]) < 1e-9 for i in range(600) if i != 7)


def test_one_label_gives_no_score(spark):
    rows = _rows(spark, one_label=True)
    assert score_latest_direction(rows, rows, SPLIT).where("p_up is not null").count() == 0


def test_years_fitted_together_equal_years_fitted_alone(spark):
    # Made-up rows of three years, with one feature that changes its scale from year to year.
    rows = _rows(spark).withColumn("date", F.add_months("date", (12 * (F.col("id") % 3)).cast("int"))).withColumn(
        "close", F.col("close") * F.pow(F.lit(30.0), F.year("date") - 2021)).persist()
    found = _year_moments(rows, MODEL_FEATURES)
    together = fit_years(rows, {y: _pooled([x for x in found if x[0] < y], MODEL_FEATURES) for y in (2022, 2023, 2024)})
    for year, model in together.items():
        alone = fit_before(rows, date(year, 1, 1), 0.01)
        assert abs(model.intercept - alone.intercept) < 1e-6
        assert all(abs(model.weights[c] - alone.weights[c]) < 1e-6 for c in MODEL_FEATURES)
    rows.unpersist()
