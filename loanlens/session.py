"""Session settings the jobs rely on, and the shared checkpoint location."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings for a cluster session. Adaptive execution re-plans joins from
# measured sizes (broadcasting only sides that turned out small), splits
# skewed shuffle partitions and coalesces tiny ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "loanlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with :data:`RECOMMENDED_CONF` applied."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage is cut and streaming progress kept only under this folder, which
    on a cluster must be shared storage that survives executor loss. It must
    be configured; the jobs never fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once when a plan reads it in several branches.

    The optimizer pushes different filters and projections into each branch,
    so branches of one DataFrame do not share their scan. With
    ``spark.checkpoint.dir`` set, ``df`` is checkpointed there (eagerly): later
    branches read the saved copy, and a lost executor costs no recomputation.
    Without it, ``df`` is cached eagerly instead. Callers pass small,
    already-projected rows (no file bytes or request bodies).
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept
