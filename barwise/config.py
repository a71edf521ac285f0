"""Session settings and the shared folders jobs write to.

Jobs never invent machine-local folders. Outputs go under the *output root*:
``spark.barwise.outputDir`` when set, else the session's warehouse folder.
Streaming checkpoints and lineage cuts go under ``spark.checkpoint.dir`` when
the cluster names one, else under the output root.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.barwise.outputDir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app: str = "barwise", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Session with the settings the jobs are tuned for (AQE on, UTC, no UI).

    Master and partition count are left to the cluster unless given.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if master:
        b = b.master(master)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        v = spark.conf.get(key, None)
    except Exception:
        v = None
    if not v:
        v = spark.sparkContext.getConf().get(key, None)
    return v or None


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their stage tables and views."""
    root = _conf(spark, OUTPUT_DIR_CONF) or _conf(spark, "spark.sql.warehouse.dir")
    if not root:
        raise RuntimeError(f"set {OUTPUT_DIR_CONF} or spark.sql.warehouse.dir")
    return root.rstrip("/") + ("/barwise" if not _conf(spark, OUTPUT_DIR_CONF) else "")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming progress and lineage cuts."""
    root = _conf(spark, CHECKPOINT_CONF)
    if root:
        return root.rstrip("/")
    return output_root(spark) + "/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; keeps a cluster-provided folder."""
    root = checkpoint_root(spark)
    if not _conf(spark, CHECKPOINT_CONF):
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path for it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def output_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder for all outputs from one input folder; always the same one.

    The name carries the input folder and a digest of its full path.
    """
    full = data_dir.rstrip("/")
    name, digest = full.split("/")[-1] or "data", hashlib.sha256(full.encode()).hexdigest()[:8]
    return f"{output_root(spark)}/{name}-{digest}"


def run_dir(spark: SparkSession, data_dir: str) -> str:
    """A new folder for what one run alone works with, such as its stores."""
    return f"{output_dir(spark, data_dir)}/runs/{uuid.uuid4().hex[:12]}"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/scratch/{purpose}-{uuid.uuid4().hex[:12]}"
