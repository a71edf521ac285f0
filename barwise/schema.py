"""Declared schemas and column lists shared by every stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

PRICE_COLS = ["open", "high", "low", "close"]
OHLCV_COLS = PRICE_COLS + ["volume"]
VALUE_COLS = PRICE_COLS + ["adj_close", "volume"]
ARRIVAL_COLS = ["received_at", "file_id", "line_no"]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("declared_rows", T.IntegerType()),
    ]
)

INSTRUMENTS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange_code", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)

EXCHANGES_SCHEMA = T.StructType(
    [
        T.StructField("exchange_code", T.StringType()),
        T.StructField("exchange_name", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("utc_offset_minutes", T.IntegerType()),
        T.StructField("observes_dst", T.BooleanType()),
    ]
)

# Raw stage: one row per delivered line, dirty values kept.
RAW_COLUMNS = [
    "symbol", "date", "date_text", "open", "high", "low", "close", "adj_close",
    "volume", "file_id", "line_no", "received_at",
]

# Typed bar lines (normalised, arrival position kept).
LINE_COLUMNS = [
    "symbol", "date", "open", "high", "low", "close", "adj_close", "volume",
    "file_id", "line_no", "received_at",
]

# Clean stage: one complete bar per symbol and weekday.
CLEAN_COLUMNS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume"]

# The nineteen derived columns of the indicator stage, in output order.
INDICATOR_COLUMNS = [
    "volatility_abs", "volatility_pct", "sma_10", "ema_10", "ma_close_30d",
    "ma_vol_7d", "rsi_14", "lag_close_1d", "lag_volume_1d", "month", "weekday",
    "macd", "macd_signal", "bb_upper", "bb_lower", "atr_14", "obv", "quarter",
    "day_of_year",
]
INT_INDICATORS = {"month", "weekday", "quarter", "day_of_year"}

FEATURE_COLUMNS = CLEAN_COLUMNS + INDICATOR_COLUMNS
TRAINING_COLUMNS = FEATURE_COLUMNS + ["target_up"]


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def feature_schema(with_label: bool = False) -> T.StructType:
    """Schema of the indicator table (and of the training table with its label)."""
    fields: list[tuple[str, T.DataType]] = [("symbol", T.StringType()), ("date", T.DateType())]
    for c in FEATURE_COLUMNS[2:]:
        fields.append((c, T.IntegerType() if c in INT_INDICATORS else T.DoubleType()))
    if with_label:
        fields.append(("target_up", T.IntegerType()))
    return _struct(fields)


VIEW_SCHEMAS = {
    "daily_trend": _struct(
        [("symbol", T.StringType()), ("date", T.DateType()), ("close", T.DoubleType()),
         ("ma_close_30d", T.DoubleType()), ("rsi_14", T.DoubleType())]
    ),
    "volatility_spikes": _struct(
        [("symbol", T.StringType()), ("date", T.DateType()),
         ("volatility_abs", T.DoubleType()), ("is_spike", T.BooleanType())]
    ),
    "weekly_summary": _struct(
        [("symbol", T.StringType()), ("date", T.DateType()), ("close_first", T.DoubleType()),
         ("close_last", T.DoubleType()), ("close_mean", T.DoubleType()),
         ("volume_sum", T.DoubleType()), ("volatility_abs_max", T.DoubleType())]
    ),
    "monthly_summary": _struct(
        [("symbol", T.StringType()), ("date", T.DateType()), ("close_first", T.DoubleType()),
         ("close_last", T.DoubleType()), ("close_mean", T.DoubleType()),
         ("volume_sum", T.DoubleType())]
    ),
}


def require_columns(df: DataFrame, columns: list[str], what: str = "input") -> None:
    """Fail before planning when a required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}; has {df.columns}")
