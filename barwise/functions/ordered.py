"""Running totals in value order, for groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir

SAME = 1e-9


def running_totals(values: DataFrame, keys: Sequence[str], value: str, weights: Sequence[str]) -> DataFrame:
    """Sum the ``weights`` of equal values, and of all smaller values with the same keys as ``before_<weight>``.

    Values next to each other with a relative gap up to 1e-9 count as equal, as
    rounding may part them; the smallest of them is returned. Rows are dealt to
    tasks by ranges of the value, each range is summed on its own, and the totals
    of the ranges below are added. So a group may hold any share of all rows.
    Equal values never lie in two ranges, since ranges are cut at single precision.
    """
    spark = values.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        ensure_checkpoint_dir(spark)
    dealt = values.repartitionByRange(*keys, F.col(value).cast("float")).withColumn("_range", F.spark_partition_id()).checkpoint()
    group = [*keys, "_range"]
    by_value = Window.partitionBy(*group).orderBy(value)
    step = F.col(value) - F.lag(value).over(by_value)
    new = F.coalesce(step > SAME * F.greatest(F.abs(value), F.abs(F.lag(value).over(by_value))), F.lit(True))
    ties = dealt.withColumn("_new", new.cast("long")).withColumn("_tie", F.sum("_new").over(by_value))
    sums = ties.groupBy(*group, "_tie").agg(F.min(value).alias(value), *[F.sum(w).alias(w) for w in weights])
    below = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = dealt.groupBy(*group).agg(*[F.sum(w).alias(f"_{w}") for w in weights]).select(
        *group, *[F.coalesce(F.sum(f"_{w}").over(below), F.lit(0)).alias(f"_start_{w}") for w in weights])
    inside = Window.partitionBy(*group).orderBy("_tie").rowsBetween(Window.unboundedPreceding, -1)
    return sums.join(ranges, group).select(
        *keys, value, *weights,
        *[(F.col(f"_start_{w}") + F.coalesce(F.sum(w).over(inside), F.lit(0))).alias(f"before_{w}") for w in weights])
