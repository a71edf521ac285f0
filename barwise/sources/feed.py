"""Reading delivered bar lines and giving them proper types.

The feed is read with a declared schema, never inferred. Its ``date`` is text
as the vendor wrote it (``2024-03-08``, ``2024-03-08T00:00:00Z``,
``2024-03-08 00:00:00-05:00`` ...); the trading date is its first ten
characters, so no session or exchange time zone can move a bar to another day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import calendar_date
from ..schema import (
    EXCHANGES_SCHEMA, FEED_SCHEMA, FILES_SCHEMA, INSTRUMENTS_SCHEMA, LINE_COLUMNS, RAW_COLUMNS,
    VALUE_COLS, require_columns,
)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    require_columns(spark.read.parquet(path), schema.fieldNames(), path)
    return spark.read.schema(schema).parquet(path)


def read_bar_feed(spark: SparkSession, path: str) -> DataFrame:
    """Every bar line as loaded (``bar_feed``), with the declared feed schema."""
    return _read(spark, path, FEED_SCHEMA)


def read_bar_files(spark: SparkSession, path: str) -> DataFrame:
    """Delivery manifest, one row per delivered file."""
    return _read(spark, path, FILES_SCHEMA)


def read_instruments(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, INSTRUMENTS_SCHEMA)


def read_exchanges(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, EXCHANGES_SCHEMA)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def normalize_bar_types(feed: DataFrame, keep_text: bool = False) -> DataFrame:
    """Calendar dates from the date text, doubles with NaN turned into null.

    One row per input row; ``symbol``, ``file_id``, ``line_no`` and
    ``received_at`` pass through unchanged.
    """
    require_columns(feed, FEED_SCHEMA.fieldNames(), "bar feed")
    cols = [F.col("symbol"), calendar_date("date").alias("date")]
    if keep_text:
        cols.append(F.col("date").alias("date_text"))
    cols += [nan_to_null(c).alias(c) for c in VALUE_COLS]
    cols += [F.col("file_id").cast("long"), F.col("line_no").cast("int"), F.col("received_at")]
    out = feed.select(*cols)
    order = RAW_COLUMNS if keep_text else LINE_COLUMNS
    return out.select(*order)


def ingest_raw_bars(feed: DataFrame) -> DataFrame:
    """Raw stage: one typed row per distinct delivered line ``(file_id, line_no)``.

    A file loaded twice repeats its lines identically, so dropping repeats of
    the line key loses nothing. Every other dirty value stays for cleaning and
    auditing. The de-duplication is a hash aggregate with map-side combine.
    ``symbol`` and the date text are part of the grouping: they are the same on
    every copy of a line, and as grouping columns they let filters on symbol
    or date reach the Parquet scan instead of stopping at the aggregate.
    """
    return normalize_bar_types(feed.dropDuplicates(["file_id", "line_no", "symbol", "date"]), keep_text=True)


def raw_lines(raw: DataFrame) -> DataFrame:
    """The typed line columns of the raw stage (without the date text)."""
    return raw.select(*LINE_COLUMNS)
