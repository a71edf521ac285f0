"""Shards along a Hilbert curve, so that files can be skipped by several columns.

Language, source and size are each cut into 16 levels of about equal row
counts, whole values at a time. The three levels are a cell of a cube, and the
Hilbert curve visits the cells so that neighbours on the curve are neighbours in
the cube. Documents are put in curve order and the order is cut into runs of
equal row counts. Each run then spans a narrow range of all three columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import keep, parts_for, running_start

LEVEL_BITS = 4


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """Place of a grid point on the Hilbert curve through a cube of 2**bits cells a side.

    Gray-code construction: from the top bit down, each octant's turn and
    reflection is undone before the next bit is read.
    """
    x, n = list(point), len(point)
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(n):
            if x[i] & level:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0] ^= swap
                x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = 0
    level = 1 << (bits - 1)
    while level > 1:
        if x[-1] & level:
            flip ^= level - 1
        level >>= 1
    index = 0
    for bit in reversed(range(bits)):
        for value in x:
            index = index << 1 | ((value ^ flip) >> bit & 1)
    return index


def level_edges(rows: DataFrame, column: str, levels: int) -> list:
    """Smallest value of each level but the first, when whole values are cut into levels of about equal row counts.

    Rows are counted for each distinct value. The values are put in order over
    many tasks, so there may be any number of them; a value is never split.
    """
    counts = keep(rows.groupBy(column).agg(F.count("*").alias("times")).repartitionByRange(column)
                  .withColumn("_part", F.spark_partition_id()))
    parts = counts.groupBy("_part").agg(F.sum("times").alias("_sum"))
    total = parts.agg(F.sum("_sum")).first()[0] or 1
    earlier = parts.withColumn("_start", F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).drop("_sum")
    inside = F.sum("times").over(Window.partitionBy("_part").orderBy(column))
    middle = F.col("_start") + inside - F.col("times") / 2
    placed = counts.join(F.broadcast(earlier), "_part").withColumn("_level", F.floor(middle * levels / total))
    found = placed.where("_level > 0").groupBy("_level").agg(F.min(column).alias("edge")).collect()
    return sorted(r.edge for r in found if r.edge is not None)


def _level(column: str, edges: list) -> Column:
    """How many edges a value reaches; null reaches none."""
    return sum((F.coalesce((F.col(column) >= F.lit(edge)).cast("int"), F.lit(0)) for edge in edges), F.lit(0))


def curve_shards(docs: DataFrame, shards: int = 24, rows_in_window: int = 20_000) -> DataFrame:
    """Put every document in one of `shards` runs of the curve, row counts at most one apart.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, curve
    (the cell's place), shard and slot (gapless from 0 in each shard). A null
    text counts as empty, null languages and sources sort first, and repeated
    rows are placed one by one. An empty table gives an empty result. At most
    4,096 cell counts reach the driver.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = keep(docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.col("lang").cast("string").alias("_a"),
        F.col("source").cast("string").alias("_b"),
        F.octet_length(text).alias("_c"),
    ))
    levels = 1 << LEVEL_BITS
    rows = rows.withColumns({c: _level(c, level_edges(rows, c, levels)) for c in ("_a", "_b", "_c")}).withColumn("_tie", F.struct("doc_id", "text_crc32", F.monotonically_increasing_id()))
    counts = rows.groupBy("_a", "_b", "_c").count().collect()
    start, cells = 0, []
    for index, row in sorted((hilbert_index((r._a, r._b, r._c), LEVEL_BITS), r) for r in counts):
        cells.append((row._a, row._b, row._c, index, start))
        start += row["count"]
    total = start
    places = rows.sparkSession.createDataFrame(cells, "_a int, _b int, _c int, curve int, _first long")
    placed = running_start(rows, ["_a", "_b", "_c"], "_tie", F.lit(1), "_at",
                           parts_for(total, rows_in_window))
    placed = placed.join(F.broadcast(places), ["_a", "_b", "_c"])
    place = F.col("_first") + F.col("_at")
    shard = F.expr(f"(_first + _at) * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (place - first).cast("long"))
        .select("doc_id", "size", "text_crc32", "curve", "shard", "slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts along the curve."""
    shards = curve_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")
