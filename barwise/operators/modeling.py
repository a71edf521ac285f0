"""Training-table sampling and next-day direction models (Spark ML).

Models are fitted by Spark ML's distributed L-BFGS logistic regression; only
the fitted coefficients and per-feature moments (one small row each) reach the
driver.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import FEATURE_COLUMNS

# The numeric model inputs: every training column except keys, date and label.
MODEL_FEATURES = FEATURE_COLUMNS[2:]


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42, keys: Sequence[str] = ("symbol", "date")) -> DataFrame:
    """Bernoulli sample keeping each row with probability ``fraction``.

    The draw is a hash of the row's key and the seed, so it is independent per
    row, reproducible for the same input whatever its partitioning, and
    ``fraction = 1`` keeps every row.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(int(seed)))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.filter(u < F.lit(float(fraction)))


@dataclass
class DirectionModel:
    """Weights of standardised features, with the training means and deviations.

    ``intercept`` is None where the training rows do not hold both labels.
    """

    moments: dict[str, tuple[float, float]]
    weights: dict[str, float]
    intercept: float | None

    def probability(self) -> Column:
        """Chance that the next row closes higher; null where any feature is null."""
        if self.intercept is None:
            return F.lit(None).cast("double")
        score = F.lit(self.intercept)
        for c, w in self.weights.items():
            mean, deviation = self.moments[c]
            score += F.lit(w) * (F.col(c) - F.lit(mean)) / F.lit(deviation or 1.0)
        return 1 / (1 + F.exp(-score))


def _year_moments(training: DataFrame, cols: Sequence[str]) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per calendar year: the year, its rows, and means and population variances of ``cols``."""
    found = training.groupBy(F.year("date").alias("year")).agg(
        F.count("*").alias("rows"), F.array(*map(F.avg, cols)).alias("means"),
        F.array(*map(F.var_pop, cols)).alias("variances"))
    return [(r.year, r.rows, np.array(r.means, float), np.array(r.variances, float)) for r in found.orderBy("year").collect()]


def _pooled(years, cols: Sequence[str]) -> tuple[int, dict[str, tuple[float, float]]]:
    """Row count, and mean and population deviation of each column over several years together."""
    rows = sum(n for _, n, _, _ in years)
    if not rows:
        return 0, {c: (0.0, 0.0) for c in cols}
    mean = sum(n * m for _, n, m, _ in years) / rows
    variance = sum(n * (v + (m - mean) ** 2) for _, n, m, v in years) / rows
    # A column that never changes can keep a variance of rounding errors alone.
    variance[variance <= (1e-12 * mean) ** 2] = 0.0
    return rows, {c: (float(m), float(v) ** 0.5) for c, m, v in zip(cols, mean, variance)}


def fit_direction(train: DataFrame, moments: dict[str, tuple[float, float]], reg: float = 0.01, tol: float = 1e-12) -> DirectionModel:
    """L2-regularised logistic model of ``target_up`` on features standardised by ``moments``.

    The objective is the mean log-loss plus ``reg/2 * |w|^2``, the intercept
    unpenalised. A constant feature gets weight 0.
    """
    if train.select("target_up").distinct().count() < 2:
        return DirectionModel(moments, dict.fromkeys(moments, 0.0), None)
    scaled = [((F.col(c) - F.lit(m)) / F.lit(s) if s > 0 else F.lit(0.0)).alias(c) for c, (m, s) in moments.items()]
    rows = VectorAssembler(inputCols=list(moments), outputCol="features").transform(
        train.select(F.col("target_up").cast("double").alias("label"), *scaled))
    fitted = LogisticRegression(regParam=reg, standardization=False, maxIter=1000, tol=tol).fit(rows.select("features", "label"))
    return DirectionModel(moments, dict(zip(moments, fitted.coefficients.toArray().tolist())), float(fitted.intercept))


def fit_before(training: DataFrame, split: date, reg: float, cols: Sequence[str] = tuple(MODEL_FEATURES)) -> DirectionModel:
    """The direction model of all rows dated before ``split``."""
    train = training.filter(F.col("date") < F.lit(split))
    return fit_direction(train, _pooled(_year_moments(train, cols), cols)[1], reg)


def fit_direction_logistic(spark: SparkSession, training: DataFrame, split: date = date(2022, 1, 1),
                           reg: float = 0.01, save_to: str | None = None,
                           cols: Sequence[str] = tuple(MODEL_FEATURES)) -> DataFrame:
    """Coefficients of the direction model of rows dated before ``split``.

    One row per feature plus ``(intercept)``. With ``save_to`` the model (split,
    reg, feature moments and coefficients) is saved there as JSON. Training rows
    with one label only give weights of 0 and a null intercept.
    """
    model = fit_before(training, split, reg, cols)
    if save_to:
        saved = {"split": split.isoformat(), "lambda": reg, **asdict(model)}
        spark.createDataFrame([(json.dumps(saved),)], "params string").write.mode("overwrite").text(save_to)
    return spark.createDataFrame([*model.weights.items(), ("(intercept)", model.intercept)], "term string, coefficient double")


def score_latest_direction(training: DataFrame, latest: DataFrame, split: date = date(2022, 1, 1), reg: float = 0.01) -> DataFrame:
    """Chance that each symbol's next row closes higher, from its newest indicator row: ``p_up``.

    Null where the row lacks a feature, or where the training rows do not hold
    both labels. A row's date shows how old its score is.
    """
    return latest.select("symbol", "date", fit_before(training, split, reg).probability().alias("p_up"))


def _newton_sums(cols: Sequence[str], center: np.ndarray, scale: np.ndarray, weights: dict[int, np.ndarray]):
    """For each year's weights: log-loss, rises, gradient and curvature summed over the rows of earlier years."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = len(cols) + 1
        sums = {y: np.zeros(2 + width + width * width) for y in weights}
        for batch in batches:
            years = batch["year"].to_numpy()
            order = np.argsort(years, kind="stable")
            years, up = years[order], batch["target_up"].to_numpy()[order].astype(float)
            x = np.column_stack([*[(batch[c].to_numpy()[order] - m) / s for c, m, s in zip(cols, center, scale)], np.ones(len(up))])
            for year, w in weights.items():
                n = np.searchsorted(years, year)
                score, t, rows = x[:n] @ w, up[:n], x[:n]
                p = 1 / (1 + np.exp(-np.clip(score, -700, 700)))
                sums[year] += np.concatenate([[np.sum(np.logaddexp(0, score) - t * score), t.sum()], (p - t) @ rows,
                                              ((rows * (p * (1 - p))[:, None]).T @ rows).ravel()])
        for year, found in sums.items():
            yield pa.record_batch({"year": pa.array([year] * len(found), pa.int32()), "place": pa.array(range(len(found)), pa.int32()),
                                   "value": pa.array(found)})
    return run


def fit_years(training: DataFrame, years: dict[int, tuple[int, dict[str, tuple[float, float]]]], reg: float = 0.01,
              tol: float = 1e-12) -> dict[int, DirectionModel]:
    """The direction model of all rows before each year, for every year at once.

    ``years`` holds the number and the moments of these rows. The objective is that
    of :func:`fit_direction`. Newton's method needs few passes over the rows, and one
    pass serves all years, so no year keeps a copy of its rows in memory. A
    few sums for each year reach the driver.
    """
    cols = list(next(iter(years.values()))[1])
    center, scale = (np.array(v) for v in zip(*max(years.values(), key=itemgetter(0))[1].values()))
    scale = np.where(scale > 0, scale, 1.0)
    rows = training.select(F.year("date").alias("year"), "target_up", *[F.col(c).cast("double").alias(c) for c in cols])
    penalty = np.append(np.full(len(cols), reg), 0.0)
    # From weights of a year's own standardised features to weights of those that all years share.
    shared = {}
    for year, (_, moments) in years.items():
        mean, deviation = (np.array(v) for v in zip(*moments.values()))
        known = deviation > 0
        each = np.where(known, scale / np.where(known, deviation, 1.0), 0.0)
        shared[year] = np.diag(np.append(each, 1.0))
        shared[year][-1, :-1] = np.where(known, (center - mean) / np.where(known, deviation, 1.0), 0.0)
    now = {y: np.zeros(len(cols) + 1) for y in years}
    best: dict[int, tuple[float, np.ndarray]] = {}
    models = {}
    for _ in range(100):
        passed = rows.mapInArrow(_newton_sums(cols, center, scale, {y: shared[y] @ w for y, w in now.items()}),
                                 "year int, place int, value double")
        found = passed.groupBy("year", "place").agg(F.sum("value").alias("value")).orderBy("year", "place").collect()
        for year, values in groupby(found, key=itemgetter(0)):
            sums, (n, moments), w, to = np.array([v.value for v in values]), years[year], now[year], shared[year]
            if sums[1] in (0, n):
                models[year] = DirectionModel(moments, dict.fromkeys(cols, 0.0), None)
                del now[year]
                continue
            loss = sums[0] / n + penalty @ (w * w) / 2
            if year in best and loss > best[year][0] * (1 + 1e-12):
                now[year] = (w + best[year][1]) / 2
                continue
            best[year] = loss, w
            gradient = to.T @ sums[2:3 + len(cols)] / n + penalty * w
            curvature = to.T @ sums[3 + len(cols):].reshape(len(w), -1) @ to / n + np.diag(penalty)
            step = np.linalg.lstsq(curvature, gradient, rcond=None)[0]
            now[year] = w - step
            if gradient @ step <= tol:
                models[year] = DirectionModel(moments, dict(zip(cols, now[year][:-1].tolist())), float(now[year][-1]))
                del now[year]
        if not now:
            return models
    raise RuntimeError(f"no direction model found for {sorted(now)}")


def walk_forward_direction_model(training: DataFrame, years: Sequence[int] | None = None, reg: float = 0.01,
                                 cols: Sequence[str] = tuple(MODEL_FEATURES)) -> DataFrame:
    """Retrain each year on all earlier rows and score that year's rows out of sample.

    Returns one row per test year with the train and test sizes, accuracy, mean
    log-loss, base rate and the share predicted up. ``years`` defaults to every
    year with rows but the first, which has nothing to learn from. Years whose
    earlier rows hold one label only have null scores.
    """
    training = training.select("date", "target_up", *cols)
    found = _year_moments(training, cols)
    years = [y for y, *_ in found[1:]] if years is None else list(years)
    before = {y: _pooled([x for x in found if x[0] < y], cols) for y in years if any(x[0] < y for x in found)}
    if not before:
        raise ValueError("no year has earlier rows to learn from")
    models = [(y, before[y][0], m.intercept, *[m.moments[c][0] for c in cols], *[m.weights[c] / (m.moments[c][1] or 1.0) for c in cols])
              for y, m in fit_years(training, before, reg).items()]
    terms = [f"{kind}_{i} double" for kind in ("mean", "slope") for i in range(len(cols))]
    known = training.sparkSession.createDataFrame(models, ", ".join(["test_year int, train_rows long, intercept double", *terms]))
    score = F.col("intercept")
    for i, c in enumerate(cols):
        score += F.col(f"slope_{i}") * (F.col(c) - F.col(f"mean_{i}"))
    up = F.col("target_up").cast("double")
    p = F.least(F.greatest("_p", F.lit(1e-15)), F.lit(1 - 1e-15))
    predicted = (F.col("_p") > 0.5).cast("double")
    scored = training.join(F.broadcast(known), F.year("date") == F.col("test_year")).select(
        "test_year", "train_rows", "target_up", (1 / (1 + F.exp(-score))).alias("_p"))
    return scored.groupBy("test_year", "train_rows").agg(
        F.count("*").alias("test_rows"), F.avg((predicted == up).cast("double")).alias("accuracy"),
        F.avg(-(up * F.log(p) + (1 - up) * F.log(1 - p))).alias("log_loss"), F.avg(up).alias("up_share"),
        F.avg(predicted).alias("predicted_up_share"))
