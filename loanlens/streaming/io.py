"""Stream sources over table files and idempotent micro-batch sinks.

Sinks write each micro-batch under ``{path}/batch_id={n}`` with overwrite: a
batch retried after a failure replaces its own output, and the checkpoint
guarantees a restart never re-runs a committed batch. Keyed tables keep the
newest batch's row per key, which is the merge of every update so far,
because the streaming aggregation emits whole per-key states.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanlens import schemas
from loanlens.session import checkpoint_root
from loanlens.sources.tables import read_if_exists


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` with its declared schema.

    A table stored as a folder of part files is read as that folder; a table
    stored as one file is read through its parent folder with a file-name
    filter (file streams watch folders).
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schemas.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def with_state_store(spark: SparkSession, start: Callable[[], StreamingQuery], waits: bool = True) -> StreamingQuery:
    """Calls ``start`` with the settings that keyed state with timers needs; a started query keeps them.

    Without ``waits``, no batch is made for timers alone, so that a run over what is there can end.
    """
    wanted = {"spark.sql.streaming.stateStore.providerClass":
              "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              "spark.sql.streaming.noDataMicroBatches.enabled": str(waits).lower()}
    before = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        return start()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path}/batch_id={batch_id}")


def _compactions(spark: SparkSession, path: str) -> int | None:
    """Newest batch id folded into a compacted copy of ``path``, if any."""
    df = read_if_exists(spark, f"{path}_compacted")
    if df is None:
        return None
    done = df.select("upto").distinct().collect()
    return max(r.upto for r in done) if done else None


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a keyed batch table: the newest compacted copy plus later batches.

    Both reads filter on partition columns, so older batches and older
    compactions are never listed or read.
    """
    upto = _compactions(spark, path)
    df = spark.read.parquet(path)
    if upto is None:
        return df
    base = (spark.read.parquet(f"{path}_compacted").filter(F.col("upto") == upto)
            .drop("upto").withColumn("batch_id", F.lit(upto)))
    return base.unionByName(df.filter(F.col("batch_id") > upto))


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest batch's row per key (the current state of a keyed table)."""
    df = read_batches(spark, path)
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols]))


def compact(spark: SparkSession, path: str, keys: list[str]) -> int | None:
    """Fold all batches so far into ``{path}_compacted/upto={n}``: one row per
    key. Later reads start from it and skip the folded batches; those folders
    are left for the storage lifecycle rule. Returns the newest folded batch."""
    batches = spark.read.parquet(path).select("batch_id").distinct().collect()
    if not batches:
        return None
    upto = max(r.batch_id for r in batches)
    # Read only batches up to ``upto`` so a batch committed meanwhile is not lost.
    current = read_batches(spark, path).filter(F.col("batch_id") <= upto)
    cols = [c for c in current.columns if c not in keys and c != "batch_id"]
    state = (current.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
             .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols]))
    state.write.mode("overwrite").parquet(f"{path}_compacted/upto={upto}")
    return upto


def run_available(query_builder, spark: SparkSession, purpose: str) -> str:
    """Run a streaming job over everything available now, in a fresh folder
    under the shared checkpoint root; returns that folder."""
    base = f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
    q = query_builder(f"{base}/out", f"{base}/checkpoint", {"availableNow": True})
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return f"{base}/out"


COMPACT_EVERY = 100


def write_keyed_batch(df: DataFrame, path: str, batch_id: int, keys: list[str],
                      compact_every: int | None = COMPACT_EVERY) -> None:
    """Write one micro-batch of a keyed table and fold the table every
    ``compact_every`` batches, so reads stay bounded as batches accumulate."""
    write_batch(df, path, batch_id)
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        compact(df.sparkSession, path, keys)
