"""Lineage cuts in the cluster's shared folder, and distributed running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import ensure_checkpoint_dir


def keep(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint folder and go on from there.

    Later readers do not repeat the work, and a lost executor costs nothing.
    Spark removes the files once nothing refers to them, if it is set to.
    """
    if df.sparkSession.sparkContext.getCheckpointDir() is None:
        ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def parts_for(size: int, part: int) -> int:
    """How many parts of at most `part` units hold `size` units."""
    return max(1, -(-int(size) // part))


def running_start(df: DataFrame, keys: list[str], tie: str, weight: Column, name: str, buckets: int,
                  seed: int = 0) -> DataFrame:
    """Add `name`: the total weight of the rows before this one with the same keys.

    Rows of a key follow a seeded pseudo-random order of column `tie`, which
    must tell rows apart. A key is split into `buckets` hash ranges: each range
    is summed, the sums are accumulated, and a window runs within one range
    only. So a key with a third of all rows is spread over many tasks. Key
    columns must not be null.
    """
    df = df.withColumns({"_order": F.xxhash64(F.lit(seed), F.col(tie)), "_weight": weight})
    df = df.withColumn("_bucket", F.pmod(F.shiftright("_order", 20), F.lit(buckets)))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*keys, "_bucket").agg(F.sum("_weight").alias("_sum"))
        .withColumn("_bucket_start", F.coalesce(F.sum("_sum").over(before), F.lit(0)))
        .drop("_sum")
    )
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_order", tie).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(starts, [*keys, "_bucket"])
        .withColumn(name, F.col("_bucket_start") + F.coalesce(F.sum("_weight").over(inside), F.lit(0)))
        .drop("_order", "_weight", "_bucket", "_bucket_start")
    )
