"""The batch pipeline: raw lines -> clean bars -> indicators -> views, training table, export.

Each stage is a DataFrame function; :func:`run_pipeline` writes every stage
once and reads it back for the next, so branches (four views and the training
table) share one computed indicator table instead of recomputing it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.windows import deal_series
from ..operators import aggregations as agg
from ..operators.cleaning import clean_bars
from ..operators.indicators import create_training_set, engineer_features, volatility_columns
from ..schema import TRAINING_COLUMNS, VIEW_SCHEMAS, feature_schema
from ..sources import stages
from ..sources.feed import ingest_raw_bars, raw_lines

VIEWS = ("daily_trend", "volatility_spikes", "weekly_summary", "monthly_summary")
CHARTS = ("price_trend", "spikes", "weekly_volume", "rsi_zones")

VIEW_UNION_SCHEMA = T.StructType(
    [T.StructField("view", T.StringType()), T.StructField("symbol", T.StringType()),
     T.StructField("date", T.DateType()), T.StructField("close", T.DoubleType()),
     T.StructField("ma_close_30d", T.DoubleType()), T.StructField("rsi_14", T.DoubleType()),
     T.StructField("volatility_abs", T.DoubleType()), T.StructField("is_spike", T.BooleanType()),
     T.StructField("close_first", T.DoubleType()), T.StructField("close_last", T.DoubleType()),
     T.StructField("close_mean", T.DoubleType()), T.StructField("volume_sum", T.DoubleType()),
     T.StructField("volatility_abs_max", T.DoubleType())]
)

CHART_UNION_SCHEMA = T.StructType(
    [T.StructField("chart", T.StringType()), T.StructField("symbol", T.StringType()),
     T.StructField("date", T.DateType()), T.StructField("direction", T.StringType()),
     T.StructField("volatility_abs", T.DoubleType()), T.StructField("volume_sum", T.DoubleType()),
     T.StructField("rsi_14", T.DoubleType()), T.StructField("zone", T.StringType())]
)


def tagged_union(parts: dict[str, DataFrame], tag: str, schema: T.StructType) -> DataFrame:
    """Union of differently shaped tables into one, tagged; missing columns are null."""
    out = None
    for name, df in parts.items():
        cols = []
        for f in schema.fields:
            if f.name == tag:
                cols.append(F.lit(name).alias(tag))
            elif f.name in df.columns:
                cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            else:
                cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        sel = df.select(*cols)
        out = sel if out is None else out.unionByName(sel)
    return out


def build_views(features: DataFrame) -> dict[str, DataFrame]:
    """The four analytical views from one indicator table."""
    return {
        "daily_trend": agg.daily_trend(features),
        "volatility_spikes": agg.volatility_spikes(volatility_columns(features)),
        "weekly_summary": agg.weekly_summary(features),
        "monthly_summary": agg.monthly_summary(features),
    }


def write_views(views: dict[str, DataFrame], views_dir: str) -> dict[str, str]:
    """Write each view as a headed CSV folder (created when missing, replaced when present)."""
    paths = {}
    for name, df in views.items():
        path = f"{views_dir}/{name}"
        stages.write_view_csv(df, path)
        paths[name] = path
    return paths


def read_views(spark: SparkSession, views_dir: str, names=VIEWS) -> dict[str, DataFrame]:
    return {n: stages.read_view_csv(spark, f"{views_dir}/{n}", n) for n in names}


def chart_tables(views: dict[str, DataFrame], rsi_low: float = 30.0, rsi_high: float = 70.0) -> dict[str, DataFrame]:
    """The data behind the four charts, from the saved daily trend, spike and weekly views."""
    trend = views["daily_trend"]
    return {
        "price_trend": agg.trend_crossovers(trend),
        "spikes": agg.spike_days(views["volatility_spikes"]),
        "weekly_volume": agg.weekly_volume(views["weekly_summary"]),
        "rsi_zones": agg.rsi_zones(trend, rsi_low, rsi_high),
    }


@dataclass
class StagePaths:
    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def clean(self) -> str:
        return f"{self.root}/clean"

    @property
    def indicators(self) -> str:
        return f"{self.root}/indicators"

    @property
    def views(self) -> str:
        return f"{self.root}/views"

    @property
    def final_features(self) -> str:
        return f"{self.root}/final_features"

    @property
    def export(self) -> str:
        return f"{self.root}/export"


def run_pipeline(spark: SparkSession, feed: DataFrame, out_root: str) -> DataFrame:
    """Run every stage over a bar feed and write each output; return rows written per output.

    Outputs: raw, clean and indicator stages, four view folders, the training
    table and its CSV export. Every write replaces, so a rerun (also after a
    stop part-way) gives the same outputs and counts.
    """
    p = StagePaths(out_root)
    stages.write_stage(ingest_raw_bars(feed), p.raw)
    raw = stages.read_stage(spark, p.raw)
    stages.write_stage(clean_bars(raw_lines(raw), count=raw.count()), p.clean)
    clean = stages.read_stage(spark, p.clean)
    stages.write_stage(engineer_features(deal_series(clean, clean.count())), p.indicators)
    features = stages.read_stage(spark, p.indicators, feature_schema())
    write_views(build_views(features), p.views)
    stages.write_stage(create_training_set(features).select(*TRAINING_COLUMNS), p.final_features)
    training = stages.read_stage(spark, p.final_features, feature_schema(True))
    stages.export_features_csv(training, p.export)
    counted = {
        "raw": stages.read_stage(spark, p.raw),
        "clean": stages.read_stage(spark, p.clean),
        "indicators": stages.read_stage(spark, p.indicators),
        **{v: stages.read_view_csv(spark, f"{p.views}/{v}", v) for v in VIEWS},
        "final_features": stages.read_stage(spark, p.final_features),
        "export": stages.read_features_csv(spark, p.export),
    }
    out = None
    for name, df in counted.items():
        c = df.groupBy().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        out = c if out is None else out.unionByName(c)
    return out


__all__ = ["VIEWS", "CHARTS", "VIEW_SCHEMAS", "build_views", "write_views", "read_views", "chart_tables",
           "tagged_union", "run_pipeline", "StagePaths"]
