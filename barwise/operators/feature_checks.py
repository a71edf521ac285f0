"""Which model inputs still look like the training period, and which tell rises from falls."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ordered import SAME, running_totals
from .modeling import MODEL_FEATURES

BINS = 10
# How far, as a share of all rows, an estimated rank may be off.
RANK_ERROR = 2e-4
# Values that one task sorts.
TASK_VALUES = 4_000_000


def _long(rows: DataFrame, cols: Sequence[str], *others: Column) -> DataFrame:
    """One row per feature: feature and value, beside other columns."""
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in cols]))
    return rows.select(*others, each.alias("_each")).select(*[o for o in rows.select(*others).columns], "_each.feature", "_each.value")


def _with_numbers(values: DataFrame, numbers: dict[str, Sequence[float | None]], names: Sequence[str]) -> DataFrame:
    """Rows with the few ``numbers`` of their feature in columns ``names``, without moving a row."""
    found = values.sparkSession.createDataFrame([(c, *v) for c, v in numbers.items()], ", ".join(["feature string", *[f"{n} double" for n in names]]))
    return values.join(F.broadcast(found), "feature")


def _won_pairs():
    """Of values sorted by group: each group's smallest one, its rows before a rise, the others, and the pairs that the former win."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[float]] = {}

        def add(group: np.ndarray, value: np.ndarray, up: np.ndarray, other: np.ndarray) -> None:
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            for i, j in zip(starts, [*starts[1:], len(group)]):
                total = found.setdefault(int(group[i]), [value[i], 0, 0, 0.0])
                below = total[2] + np.cumsum(other[i:j]) - other[i:j]
                total[3] += float(up[i:j] @ (below + other[i:j] / 2))
                total[1] += int(up[i:j].sum())
                total[2] += int(other[i:j].sum())

        # The last of equal values may go on in the next batch, so it waits with its counts.
        waiting = [np.array([], t) for t in (np.int64, float, float, np.int64, np.int64)]
        for batch in batches:
            if not batch.num_rows:
                continue
            key, value = batch["key"].to_numpy(), batch["value"].to_numpy(zero_copy_only=False)
            new = (key // 2, value, value, key % 2, 1 - key % 2)
            group, first, last, up, other = (np.concatenate(x) for x in zip(waiting, new))
            step = first[1:] - last[:-1] > SAME * np.maximum(np.abs(first[1:]), np.abs(last[:-1]))
            starts = np.flatnonzero(np.concatenate([[True], step | (group[1:] != group[:-1])]))
            ends = np.append(starts[1:], len(group)) - 1
            ties = [group[starts], first[starts], last[ends], np.add.reduceat(up, starts), np.add.reduceat(other, starts)]
            add(*[ties[i][:-1] for i in (0, 1, 3, 4)])
            waiting = [x[-1:] for x in ties]
        add(*[waiting[i] for i in (0, 1, 3, 4)])
        if found:
            columns = zip(*[(g, *total) for g, total in found.items()])
            types = (pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.float64())
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["group", "start", "up", "other", "won"])
    return run


def rank_direction_features(training: DataFrame, cols: Sequence[str] = tuple(MODEL_FEATURES)) -> DataFrame:
    """How well each single feature separates the days before a rise from the others, per calendar year.

    ``auc`` is the share of pairs of one such day and another day in which the
    first has the higher value; equal values count half. 0.5 means no separation,
    less that low values go before a rise. Null where one kind of day is missing.

    Values are dealt to tasks once, by ranges, and each task counts the pairs in its
    range. So a feature's year may hold any share of all rows. Equal values never
    lie in two ranges, since ranges are cut at single precision.
    """
    # One number for feature, year and label keeps the many rows short.
    key = lambda i: (F.lit(i * 10_000) + F.year("date")).cast("long") * 2 + F.col("target_up")
    each = F.explode(F.array(*[F.struct(key(i).alias("key"), F.col(c).cast("double").alias("value")) for i, c in enumerate(cols)]))
    values = training.select(each.alias("_each")).select("_each.key", "_each.value")
    tasks = max(training.sparkSession.sparkContext.defaultParallelism, -(-training.count() * len(cols) // TASK_VALUES))
    group = F.shiftright("key", 1)
    dealt = values.repartitionByRange(tasks, group, F.col("value").cast("float")).sortWithinPartitions(group, "value")
    parts = dealt.mapInArrow(_won_pairs(), "group long, start double, up long, other long, won double")
    below = Window.partitionBy("group").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("won", F.col("won") + F.col("up") * F.coalesce(F.sum("other").over(below), F.lit(0)))
    years = parts.groupBy("group").agg(F.sum("up").alias("up_rows"), F.sum("other").alias("other_rows"), F.sum("won").alias("_won"))
    feature = F.element_at(F.array(*map(F.lit, cols)), (F.col("group") / 10_000).cast("int") + 1)
    pairs = F.col("up_rows").cast("double") * F.col("other_rows")
    return years.select(feature.alias("feature"), (F.col("group") % 10_000).cast("int").alias("year"), "up_rows", "other_rows",
                        F.try_divide("_won", pairs).alias("auc"))


def _near_edges(rows: DataFrame, n: int, cols: Sequence[str]) -> DataFrame:
    """One row per feature, its value replaced by one nearer to a decile edge if it is far from all; this keeps their order.

    An estimate gives a narrow range of values that surely holds each edge. Values
    in a range stay as they are; others become the end of the range below them.
    """
    shares = [k / BINS for k in range(1, BINS)]
    low = [max(0.0, s - 2 * RANK_ERROR) for s in shares]
    high = [min(1.0, s + 2 * RANK_ERROR + 1 / n) for s in shares]
    found = rows.select(*[F.col(c).cast("double").alias(c) for c in cols]).approxQuantile(list(cols), low + high, RANK_ERROR)
    starts, ends = [[f"_{side}_{k}" for k in range(1, BINS)] for side in ("from", "to")]
    values = _with_numbers(_long(rows, cols), dict(zip(cols, found, strict=True)), starts + ends)
    inside = [F.when(F.col("value") >= F.col(a), F.least("value", b)) for a, b in zip(starts, ends)]
    return values.select("feature", F.greatest(starts[0], *inside).alias("value"))


def decile_edges(rows: DataFrame, cols: Sequence[str]) -> tuple[int, dict[str, list[float]]]:
    """Number of rows, and for each column the values at ascending rank ``ceil(k n / 10)`` for k from 1 to 9.

    Only the few values near an edge are sorted.
    """
    n = rows.count()
    if not n:
        return 0, {c: [] for c in cols}
    counts = _near_edges(rows, n, cols).groupBy("feature", "value").agg(F.count("*").alias("times"))
    ranked = running_totals(counts, ["feature"], "value", ["times"])
    rank = lambda k: F.ceil(k * F.lit(n) / F.lit(BINS))
    held = F.filter(F.sequence(F.lit(1), F.lit(BINS - 1)), lambda k: (rank(k) > F.col("before_times")) & (rank(k) <= F.col("before_times") + F.col("times")))
    found = ranked.select("feature", F.explode(held).alias("edge"), "value").collect()
    return n, {c: [v for _, v in sorted((r.edge, r.value) for r in found if r.feature == c)] for c in cols}


def monitor_feature_drift(training: DataFrame, split: date = date(2022, 1, 1), cols: Sequence[str] = tuple(MODEL_FEATURES)) -> DataFrame:
    """Population stability index of each feature and calendar year from ``split`` on, against all rows before it.

    Rows before ``split`` cut each feature into ten bins of equal counts. The
    index compares the shares of the bins, with one row added to each: 0 means no
    drift, more than about 0.25 that a model fitted before should be retrained.
    Null if no rows lie before ``split``. Only the bins' edges and their estimates reach the driver.
    """
    before = F.col("date") < F.lit(split)
    n, edges = decile_edges(training.where(before), cols)

    # The training period is year null.
    year = F.when(~before, F.year("date")).alias("year")
    names = [f"_edge_{k}" for k in range(1, BINS)]
    values = _with_numbers(_long(training, cols, year), {c: edges[c] or [None] * len(names) for c in cols}, names)
    above = lambda e: F.col("value") - F.col(e) > SAME * F.greatest(F.abs("value"), F.abs(e))
    placed = values.select("feature", "year", sum((F.when(above(e), 1).otherwise(0) for e in names), F.lit(0)).alias("bin"))
    shares = placed.groupBy("feature", "year", "bin").agg(F.count("*").alias("times")).groupBy("feature", "year").agg(
        F.sum("times").alias("rows"), F.map_from_entries(F.collect_list(F.struct("bin", "times"))).alias("bins"))
    base = shares.where("year is null").select("feature", F.col("bins").alias("base"))

    def term(k: Column) -> Column:
        times = lambda bins: F.coalesce(F.element_at(bins, k), F.lit(0))
        p = (times("base") + 1) / F.lit(n + BINS)
        q = (times("bins") + BINS * p) / (F.col("rows") + BINS)
        return (q - p) * F.log(q / p)

    psi = F.aggregate(F.sequence(F.lit(0), F.lit(BINS - 1)), F.lit(0.0), lambda total, k: total + term(k))
    return shares.where("year is not null").join(base, "feature", "left").select(
        "feature", "year", "rows", F.when(F.col("base").isNotNull(), psi).alias("psi"))
