"""Tables kept current as lines arrive.

Delivered lines are stored by a hash bucket of the symbol. Tables derived from
them keep versions of each symbol's rows, and an update adds the next version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import file_system
from ..schema import ARRIVAL_COLS

BUCKET = "bucket"
LAYOUT = "_buckets-"
LEAST_BUCKETS = 16
BUCKET_ROWS = 2_000_000
SINCE = "since"
# Clean bars of an update come with one date ``since`` for each symbol; as a key it stays with them.
SERIES = ("symbol", SINCE)


class BucketedTable:
    """A symbol-keyed table stored as ``<path>/bucket=<n>/`` Parquet partitions.

    A bucket, a hash slice of the symbols, is what an update reads. Their number
    follows from the rows that the table starts with, about ``BUCKET_ROWS`` each,
    and is stored with it. Writes don't depend on it: Spark splits large buckets
    over several tasks and joins small ones.
    """

    def __init__(self, path: str, schema: T.StructType, keys: Sequence[str] = ("symbol",)):
        self.path, self.schema, self.keys = path, schema, tuple(keys)

    def buckets(self, spark: SparkSession) -> int | None:
        """The stored number of buckets; None for a table that has no rows yet."""
        fs, folder = file_system(spark, self.path)
        names = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
        return max((int(n.removeprefix(LAYOUT)) for n in names if n.startswith(LAYOUT)), default=None)

    def lay_out(self, spark: SparkSession, rows: DataFrame) -> None:
        """Fix the number of buckets of a new table by the ``rows`` it starts with."""
        if self.buckets(spark) is None:
            fs, marker = file_system(spark, f"{self.path}/{LAYOUT}{max(LEAST_BUCKETS, -(-rows.count() // BUCKET_ROWS))}")
            fs.create(marker, True).close()

    def bucket(self, spark: SparkSession) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets(spark))).cast("int")

    def _with_bucket(self, spark: SparkSession, df: DataFrame) -> DataFrame:
        """Rows with their bucket, dealt so that a bucket is one file unless it is large."""
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], self.bucket(spark).alias(BUCKET))
        return out.hint("rebalance", BUCKET)

    def _full_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(BUCKET, T.IntegerType())])

    def has_rows(self, spark: SparkSession) -> bool:
        fs, files = file_system(spark, f"{self.path}/{BUCKET}=*")
        return bool(fs.globStatus(files))

    def read(self, spark: SparkSession, buckets: Sequence[int] | None = None) -> DataFrame:
        """All rows (or only the given buckets, pruned at the scan); the bucket column is dropped."""
        df = spark.read.schema(self._full_schema()).parquet(self.path).filter(F.col(self.keys[0]).isNotNull())
        if buckets is not None:
            df = df.filter(F.col(BUCKET).isin([int(b) for b in buckets]))
        return df.drop(BUCKET)

    def touched_buckets(self, keys_df: DataFrame) -> list[int]:
        """Buckets holding the given keys; at most one small number for each bucket reaches the driver."""
        spark = keys_df.sparkSession
        return sorted(int(r[BUCKET]) for r in keys_df.select(self.bucket(spark).alias(BUCKET)).distinct().collect())

    def replace_buckets(self, spark: SparkSession, rows: DataFrame, buckets: Sequence[int]) -> None:
        """Overwrite exactly ``buckets`` with ``rows`` (which must hold all their rows).

        Dynamic partition overwrite stages the new files and swaps partitions
        only when the job commits, after every task has finished reading, so
        ``rows`` may be derived from the partitions being replaced. Each bucket
        also gets one row without a key, which readers skip, so a bucket that
        ends up empty is replaced like any other.
        """
        if not buckets:
            return
        present = sorted(set(int(b) for b in buckets))
        blank = spark.createDataFrame([(b,) for b in present], f"{BUCKET} int").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields], BUCKET)
        staged = self._with_bucket(spark, rows).filter(F.col(BUCKET).isin(present)).unionByName(blank)
        (staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.path))


class SymbolTable:
    """Rows derived per symbol, where an update adds a new version of the symbols it touches.

    The rows go to ``<path>/rows/version=<n>``. Only then are the touched symbols
    listed under ``<path>/symbols/version=<n>``, and readers take each symbol's rows
    from the newest version that lists it. A version may replace a symbol's rows
    from one date on only; older dates then stay with earlier versions. So an
    update that stops at any point loses nothing and can be repeated, other symbols
    are not rewritten, and a symbol left without rows disappears. One writer at a
    time; a version that later ones replace for all its symbols is no longer read.
    """

    def __init__(self, path: str, schema: T.StructType):
        self.path, self.schema = path, schema

    def _next_version(self, spark: SparkSession) -> int:
        return 1 + max(self._versions(spark), default=0)

    def _versions(self, spark: SparkSession) -> list[int]:
        fs, folder = file_system(spark, f"{self.path}/rows")
        taken = fs.listStatus(folder) if fs.exists(folder) else []
        return sorted(int(x.getPath().getName().removeprefix("version=")) for x in taken)

    def outdated(self, spark: SparkSession) -> list[str]:
        """Folders of versions that no symbol's rows are read from, for a retention job to remove.

        The last version is never among them, as its update may still be running.
        """
        read = {r.version for r in self._current(spark).select("version").distinct().collect()}
        return [f"{self.path}/rows/version={v}" for v in self._versions(spark)[:-1] if v not in read]

    def _listed(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"symbol string, {SINCE} date, version int").parquet(f"{self.path}/symbols")

    def _current(self, spark: SparkSession) -> DataFrame:
        """The versions that hold rows of each symbol, and the date from which later ones replace them."""
        since = F.coalesce(SINCE, F.lit("0001-01-01").cast("date"))
        later = Window.partitionBy("symbol").orderBy(F.desc("version")).rowsBetween(Window.unboundedPreceding, -1)
        listed = self._listed(spark).select("symbol", "version", since.alias(SINCE), F.min(since).over(later).alias("_until"))
        return listed.where(F.col("_until").isNull() | (F.col(SINCE) < F.col("_until"))).drop(SINCE)

    def _changed(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        """Rows from their date ``since`` on, and all rows of symbols that the table doesn't hold yet."""
        fs, symbols = file_system(spark, f"{self.path}/symbols")
        if not fs.exists(symbols):
            return rows.withColumn(SINCE, F.lit(None).cast("date"))
        known = self._listed(spark).select("symbol").distinct().withColumn("_known", F.lit(True))
        rows = rows.join(F.broadcast(known), "symbol", "left").withColumn(SINCE, F.when(F.col("_known"), F.col(SINCE)))
        return rows.where(F.col(SINCE).isNull() | (F.col("date") >= F.col(SINCE)))

    def replace(self, spark: SparkSession, rows: DataFrame, symbols: DataFrame) -> DataFrame:
        """Make ``rows`` all that the table holds of ``symbols``; returns them as written.

        With a column ``since``, one date for each symbol, only rows from that date on
        are written and replaced; null stands for all. A symbol that keeps older rows
        must have a row from that date on. Where ``symbols`` has this column instead,
        ``rows`` are those from that date on, and there may be none.
        """
        version = self._next_version(spark)
        written = f"{self.path}/rows/version={version}"
        columns = [F.col(f.name).cast(f.dataType) for f in self.schema.fields]
        dated = SINCE in rows.columns
        if dated:
            rows, columns = self._changed(spark, rows), [*columns, SINCE]
        rows.select(*columns).write.parquet(written)
        listed = symbols.select("symbol", *[c for c in (SINCE,) if c in symbols.columns and not dated]).distinct()
        if dated:
            starts = spark.read.schema(f"symbol string, {SINCE} date").parquet(written).groupBy("symbol").agg(F.min(SINCE).alias(SINCE))
            listed = listed.join(starts, "symbol", "left")
        listed.write.parquet(f"{self.path}/symbols/version={version}")
        return spark.read.schema(self.schema).parquet(written)

    def last_update(self, spark: SparkSession) -> DataFrame:
        """The symbols of the newest version, and the date ``since`` which it replaced their rows; null stands for all."""
        return spark.read.schema(f"symbol string, {SINCE} date").parquet(f"{self.path}/symbols/version={self._versions(spark)[-1]}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The current rows of every symbol."""
        versioned = T.StructType([*self.schema.fields, T.StructField("version", T.IntegerType())])
        rows = spark.read.schema(versioned).parquet(f"{self.path}/rows")
        rows = rows.join(F.broadcast(self._current(spark)), ["symbol", "version"])
        current = F.col("_until").isNull()
        if "date" in self.schema.fieldNames():
            current |= F.col("date") < F.col("_until")
        return rows.where(current).select(*self.schema.fieldNames())


def merge_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str] = ("symbol", "date"),
                 latest: bool = True) -> DataFrame:
    """Per key keep the latest (or earliest) line in arrival order from store and batch.

    A max/min over the arrival key is commutative and idempotent: merging
    batches in any split, or one batch twice, gives the same store.
    """
    cols = [c for c in batch.columns if c not in keys]
    u = batch if current is None else current.select(*batch.columns).unionByName(batch)
    ordered = ARRIVAL_COLS + [c for c in cols if c not in ARRIVAL_COLS]
    s = F.struct(*[F.col(c) for c in ordered])
    pick = (F.max(s) if latest else F.min(s)).alias("_v")
    return u.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols]).select(
        *batch.columns)

