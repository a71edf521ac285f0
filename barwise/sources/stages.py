"""Stage tables (Parquet) and view / export folders (headed CSV).

Every writer replaces what was there, so a rerun or a restart after a stop
never appends twice. CSV folders are read back with declared schemas, never
inferred, with ``yyyy-MM-dd`` dates. Texts come back as they were: outer spaces
stay, quotes are doubled, an empty text is ``""`` and null is nothing at all.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schema import FEED_SCHEMA, VIEW_SCHEMAS, feature_schema

DATE_FORMAT = "yyyy-MM-dd"
# Null is written as an unquoted empty value. On reading, a null mark that no file holds keeps "" apart from it.
TEXT_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
WRITE_OPTIONS = {"header": True, "dateFormat": DATE_FORMAT, "emptyValue": '""', "nullValue": "", **TEXT_OPTIONS}
READ_OPTIONS = {"header": True, "dateFormat": DATE_FORMAT, "mode": "FAILFAST", "nullValue": "\0", "emptyValue": "",
                "multiLine": True, **TEXT_OPTIONS}


def write_stage(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a Parquet stage table."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_stage(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def write_sorted_csv(df: DataFrame, path: str, sort_by: Sequence[str]) -> None:
    """Headed CSV folder sorted by ``sort_by``; part files follow the sort order."""
    df.orderBy(*sort_by).write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def write_view_csv(df: DataFrame, path: str, keys: Sequence[str] = ("symbol",), time: str = "date") -> None:
    """Save a view as a headed CSV folder sorted by series keys and date."""
    write_sorted_csv(df, path, [*keys, time])


def read_view_csv(spark: SparkSession, path: str, view: str) -> DataFrame:
    """Read a saved view with its dates and booleans restored."""
    return read_csv(spark, path, VIEW_SCHEMAS[view])


def export_features_csv(training: DataFrame, path: str, include_keys: bool = True,
                        keys: Sequence[str] = ("symbol",), time: str = "date") -> None:
    """Write the labelled feature table as headed CSV sorted by keys and date.

    ``include_keys=False`` drops the keys and date, giving a keyless export.
    """
    ordered = training.orderBy(*keys, time)
    if not include_keys:
        ordered = ordered.drop(*keys, time)
    ordered.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_features_csv(spark: SparkSession, path: str, with_label: bool = True) -> DataFrame:
    return read_csv(spark, path, feature_schema(with_label))


def _files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """First line of every text file under ``path``, and the files that start with it."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value",
        F.monotonically_increasing_id().alias("n"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "n").alias("header"))
    found = first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()
    return {r.header.removeprefix("\ufeff"): [unquote(f) for f in r.files] for r in found}


def read_headed_csv(spark: SparkSession, path: str, schema: T.StructType, optional: Sequence[str] = ()) -> DataFrame:
    """CSV files whose columns come in any order, matched to ``schema`` by header name.

    Files are read in one group for each distinct header. Columns that
    ``schema`` lacks are ignored. A file without one of its columns, unless
    ``optional``, and a value that does not parse stop the job. Quotes inside
    quoted values are doubled. An unquoted empty value is null.
    """
    parts = []
    for header, files in _files_by_header(spark, path).items():
        names = next(csv.reader([header]))
        missing = [c for c in schema.fieldNames() if c not in names]
        if set(missing) - set(optional):
            raise ValueError(f"{files[0]} lacks columns {missing}; has {names}")
        there = T.StructType([T.StructField(c, schema[c].dataType) if c in schema.fieldNames() else
                              T.StructField(f"_ignored_{i}", T.StringType()) for i, c in enumerate(names)])
        # With a null text that no file holds, a quoted empty text stays apart from null.
        rows = (spark.read.schema(there).option("header", True).option("mode", "FAILFAST").option("escape", '"')
                .option("nullValue", "\0").csv(files))
        known = [F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
        parts.append(rows.select(*known, F.col("_metadata").alias("_file"), F.monotonically_increasing_id().alias("_n")))
    if not parts:
        raise ValueError(f"no CSV file with a header under {path}")
    return reduce(DataFrame.union, parts)


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Bar lines with their arrival columns from CSV files: the columns of ``bar_feed``, each required."""
    return read_headed_csv(spark, path, FEED_SCHEMA).select(*FEED_SCHEMA.fieldNames())


def read_bars_csv(spark: SparkSession, path: str, symbol: str = "SERIES") -> DataFrame:
    """Bar lines from plain price files, which say nothing about their delivery.

    Files without a ``symbol`` column hold the one instrument ``symbol``. The
    arrival columns come from the file: its path and modification time, and the
    line's place in it. Lines are counted for each split of a file and the
    counts added up, so a large file is never numbered in one task.
    """
    arrival = ["file_id", "line_no", "received_at"]
    rows = read_headed_csv(spark, path, FEED_SCHEMA, ["symbol", "adj_close", *arrival])
    rows = rows.withColumns({"_path": F.col("_file.file_path"), "_split": F.col("_file.file_block_start")})
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = rows.groupBy("_path", "_split").agg(F.min("_n").alias("_first"), F.count("*").alias("_lines"))
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    return rows.join(splits, ["_path", "_split"]).withColumns({
        "symbol": F.coalesce("symbol", F.lit(symbol)),
        "file_id": F.xxhash64("_path"),
        "line_no": (F.col("_before") + F.col("_n") - F.col("_first") + 1).cast("int"),
        "received_at": F.col("_file.file_modification_time"),
    }).select(*FEED_SCHEMA.fieldNames())
