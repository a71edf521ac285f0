"""Streaming jobs over a landing folder of delivered bar-line files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import aggregations as agg
from ..operators.cleaning import rejection_reason
from ..operators.indicators import engineer_features, volatility_columns
from ..plans.refresh import LINE_SCHEMA, RevisionStore
from ..plans.store import SERIES, SINCE, SymbolTable
from ..schema import FEED_SCHEMA, LINE_COLUMNS, feature_schema
from ..sources.feed import normalize_bar_types


def bar_line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Typed bar lines streaming from Parquet files dropped into ``landing``.

    Files are taken oldest first, ``max_files_per_trigger`` per micro-batch. A
    backlog of many files is worked off in few large batches, since each batch
    reads the whole stored history of the symbols it touches.
    """
    raw = (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    return normalize_bar_types(raw)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, name: str | None = None):
    """Run ``handler(batch, batch_id)`` per micro-batch with progress in ``checkpoint``.

    With ``available_now`` the query drains what has landed and stops;
    otherwise it keeps running and the caller manages it. Handlers read a batch
    several times, so it is kept while they run.
    """
    def once(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        handler(batch, batch_id)
        batch.unpersist()

    w = stream.writeStream.foreachBatch(once).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    q = w.start()
    if available_now:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q


# ---- bar store --------------------------------------------------------------------

def upsert_handler(spark: SparkSession, store: RevisionStore):
    """Merge each batch into the latest-version store (latest arrival wins per key)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.merge(spark, batch)
    return handle


# ---- per-symbol recomputation -------------------------------------------------------

class SymbolRecompute:
    """Keep derived per-symbol tables equal to a batch run over all lines so far.

    Each batch is folded into the first-line-per-date store (minimum arrival,
    order-independent and idempotent); every symbol the batch touches is then
    recomputed from its whole stored history, and only those symbols' rows
    are replaced in each target table. Of the indicator table, by far the widest,
    only rows from the first changed date on are written.
    """

    def __init__(self, spark: SparkSession, first_lines: RevisionStore,
                 targets: dict[str, tuple[SymbolTable, Callable[[DataFrame], DataFrame]]]):
        self.spark, self.first_lines, self.targets = spark, first_lines, targets

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, store = self.spark, self.first_lines
        batch = batch.select(*LINE_COLUMNS)
        touched = batch.select("symbol").distinct()
        store.lay_out(spark, batch)
        buckets = store.touched_buckets(touched)
        if not buckets:
            return
        clean = store.clean_with(spark, batch, buckets)
        store.merge(spark, batch)
        for table, derive in self.targets.values():
            table.replace(spark, derive(clean), touched)


def features_from_clean(clean: DataFrame) -> DataFrame:
    return engineer_features(clean, SERIES)


def weekly_volume_from_clean(clean: DataFrame) -> DataFrame:
    return agg.calendar_resample(clean, "week", SERIES).select("symbol", "date", F.col("volume").alias("volume_sum"))


def spike_days_from_clean(clean: DataFrame) -> DataFrame:
    return agg.spike_days(agg.volatility_spikes(volatility_columns(clean, SERIES), keys=SERIES))


def crossovers_from_clean(clean: DataFrame) -> DataFrame:
    return agg.trend_crossovers(agg.daily_trend(engineer_features(clean, SERIES), SERIES), SERIES).drop(SINCE)


WEEKLY_VOLUME_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()),
                                     T.StructField("volume_sum", T.DoubleType())])
SPIKE_DAYS_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()),
                                  T.StructField("volatility_abs", T.DoubleType())])
CROSSOVER_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()),
                                 T.StructField("direction", T.StringType()), T.StructField("close", T.DoubleType()),
                                 T.StructField("ma_close_30d", T.DoubleType())])
QUARANTINE_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType()),
                                  T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()),
                                  T.StructField("reason", T.StringType())])

DERIVED = {
    "features": (feature_schema(), features_from_clean),
    "weekly_volume": (WEEKLY_VOLUME_SCHEMA, weekly_volume_from_clean),
    "spike_days": (SPIKE_DAYS_SCHEMA, spike_days_from_clean),
    "crossovers": (CROSSOVER_SCHEMA, crossovers_from_clean),
}


def recompute_tables(state_dir: str, names: list[str]) -> tuple[RevisionStore, dict]:
    """The first-line store and the named derived tables kept under ``state_dir``."""
    first = RevisionStore(f"{state_dir}/first_lines", latest=False)
    targets = {n: (SymbolTable(f"{state_dir}/{n}", DERIVED[n][0]), DERIVED[n][1]) for n in names}
    return first, targets


# ---- quarantine ------------------------------------------------------------------------

class QuarantineRouter:
    """Append each batch's rejected lines, with their reason, to the quarantine table.

    A line is a duplicate when an earlier line of its (symbol, date) arrived
    before it, in an earlier batch (first-line store) or in this one; else the
    first failing check applies. When an older line lands after a newer one, the
    newer one is written again as a duplicate, and readers prefer that reason,
    since a duplicate stays one. Each batch is written to its own ``batch_id`` partition by
    overwrite, so a replayed batch replaces its rows instead of adding them;
    copies of a line count once, however late they land, because readers take
    each (file_id, line_no) once.
    """

    def __init__(self, spark: SparkSession, first_lines: RevisionStore, path: str):
        self.spark, self.first_lines, self.path = spark, first_lines, path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, store = self.spark, self.first_lines
        batch = batch.select(*LINE_COLUMNS).dropDuplicates(["file_id", "line_no"])
        keys = batch.select("symbol", "date").distinct()
        store.lay_out(spark, batch)
        buckets = store.touched_buckets(keys.select("symbol"))
        if not buckets:
            return
        arrival = F.struct("received_at", "file_id", "line_no")
        prior = batch.limit(0)
        if store.has_rows(spark):
            prior = store.read(spark, buckets).join(keys, ["symbol", "date"], "left_semi").select(*LINE_COLUMNS)
        judged = batch.withColumn("_new", F.lit(True)).unionByName(prior.withColumn("_new", F.lit(False)))
        firsts = judged.groupBy("symbol", "date").agg(F.min(arrival).alias("_first"))
        judged = judged.join(firsts, ["symbol", "date"]).withColumn("is_first", arrival == F.col("_first"))
        judged = judged.where("_new or not is_first")
        out = judged.withColumn("reason", rejection_reason()).filter(F.col("reason").isNotNull())
        (out.select(*QUARANTINE_SCHEMA.fieldNames(), F.lit(int(batch_id)).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(self.path))
        store.merge(spark, batch)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(QUARANTINE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    lines = spark.read.schema(schema).parquet(path)
    other = F.struct((F.col("reason") != "duplicate").alias("_other"), "reason")
    return lines.groupBy("file_id", "line_no", "symbol", "date").agg(F.min(other)["reason"].alias("reason"))


__all__ = ["bar_line_stream", "run_batches", "upsert_handler", "SymbolRecompute", "QuarantineRouter",
           "recompute_tables", "read_quarantine", "LINE_SCHEMA"]
