"""The extraction worker as a Structured Streaming job.

Consumes upload events; per micro-batch: parse and validate, skip documents
that already have fields, claim them (EXTRACTING), route each to its
processor, extract fields from the stored file, store the fields, score the
document and write document and case status changes. Claims are written before
any file is read. Every output is written under the micro-batch id with
overwrite, and the skip check ignores the current batch's own earlier attempt,
so a repeated batch neither duplicates rows nor mistakes its partial work for
done work.

Each try leaves a row in ``delivery_attempts``. A message whose extraction
failed goes to ``failed_events``, which the worker reads as a second stream:
its state keeps the message until the wait after that attempt is over
(``streaming.retries``), also if no new message comes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanlens import schemas
from loanlens.operators import scoring
from loanlens.operators.extractor import Extractor, build_field_rows, extract_entities, flatten_entities, \
    searchable_text_extractor
from loanlens.plans.delivery import FIRST_BACKOFF_S, MAX_ATTEMPTS, parse_events
from loanlens.session import reuse
from loanlens.sources.raw import FileReader, table_reader
from loanlens.sources.tables import other_batches, read_table
from loanlens.streaming.io import read_stream, run_available, with_state_store, write_batch
from loanlens.streaming.retries import EVENT, failed_again_later

DEFAULT_PROCESSORS = {"identity": "processors/identity", "form": "processors/form"}


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    return other_batches(spark, path, "batch_id", batch_id)


def extract_documents(docs: DataFrame, read_files: FileReader, extractors: dict[str, Extractor] | None = None) -> DataFrame:
    """``entities`` or ``error`` for every document to extract (``gcs_uri`` and ``processor`` among its columns)."""
    extractors = extractors or {"identity": searchable_text_extractor, "form": searchable_text_extractor}
    files = read_files(docs.select("gcs_uri").distinct())
    return extract_entities(docs.join(files, "gcs_uri", "left"), extractors)


def score_documents(results: DataFrame, fields: DataFrame, threshold: float = 0.85) -> DataFrame:
    """The extracted documents among ``results`` with ``field_count`` and ``status``: EXTRACTED or NEEDS_REVIEW."""
    stats = scoring.confidence_stats(fields, ["case_id", "document_id"])
    scored = results.filter(F.col("error").isNull()).drop("entities", "error").join(stats, ["case_id", "document_id"], "left")
    return scored.withColumn("status", scoring.extraction_status(threshold, "confidence_sum", "scored_fields"))


def status_changes(scored: DataFrame, failed: DataFrame, order: list[str], ts: F.Column, seq: F.Column) -> DataFrame:
    """Status writes after extraction: one per document, and one per case, set by its last scored document in ``order``."""
    case = F.when(F.col("status") == scoring.NEEDS_REVIEW, "NEEDS_REVIEW").otherwise("READY_FOR_REVIEW")
    parts = [scored.select(F.col("document_id").alias("entity_id"), F.lit("document").alias("entity"), "status"),
             failed.select(F.col("document_id").alias("entity_id"), F.lit("document").alias("entity"), F.lit("FAILED").alias("status")),
             scored.groupBy(F.col("case_id").alias("entity_id")).agg(F.max_by(case, F.struct(*order)).alias("status"))
             .select("entity_id", F.lit("case").alias("entity"), "status")]
    return reduce(DataFrame.unionByName, parts).select("entity_id", "entity", "status", ts.alias("ts"), seq.alias("seq"))


def plan_batch(events: DataFrame, read_files: FileReader, done: DataFrame, batch_id: int,
               extractors: dict[str, Extractor] | None = None, processor_ids: dict[str, str] | None = None,
               threshold: float = 0.85, cache_results: bool = False) -> dict[str, DataFrame]:
    """The outputs of one micro-batch as DataFrames (see module docstring).

    ``done`` holds (case_id, document_id) pairs that already have fields.
    ``results`` is the extractor output; with ``cache_results`` it is cached
    so each file is extracted once although several outputs derive from it.
    """
    parsed = parse_events(events.select("message_id", "publish_time", "data"))
    valid = parsed.filter(F.col("error").isNull())
    valid = (valid.groupBy("case_id", "document_id")
             .agg(F.min(F.struct("publish_time", "message_id", "gcs_uri", "document_type", "processor")).alias("_m"))
             .select("case_id", "document_id", "_m.*"))
    todo = valid.join(done.select("case_id", "document_id").distinct(), ["case_id", "document_id"], "left_anti")
    now = F.current_timestamp()
    claims = todo.select(F.col("document_id").alias("entity_id"), F.lit("document").alias("entity"),
                         F.lit("EXTRACTING").alias("status"), now.alias("ts"), F.lit(2 * batch_id).cast("long").alias("seq"))
    results = extract_documents(todo, read_files, extractors)
    if cache_results:
        results = results.cache()
    fields = build_field_rows(flatten_entities(results.filter(F.col("error").isNull())), processor_ids or DEFAULT_PROCESSORS, now)
    failed = results.filter(F.col("error").isNotNull())
    return {
        "results": results,
        "rejected_events": parsed.filter(F.col("error").isNotNull()),
        "claims": claims,
        "status_changes": status_changes(score_documents(results, fields, threshold), failed, ["publish_time", "message_id"],
                                         now, F.lit(2 * batch_id + 1).cast("long")),
        "tried": todo.select("case_id", "document_id", "message_id"),
        "extraction_errors": failed.select("case_id", "document_id", "error"),
        "extracted_fields": fields,
    }


def process_batch(events: DataFrame, read_files: FileReader, stored_fields: DataFrame, out: str, batch_id: int,
                  extractors: dict[str, Extractor] | None = None,
                  processor_ids: dict[str, str] | None = None, threshold: float = 0.85) -> None:
    """Run and write one micro-batch: claims, then statuses, then fields, all under the batch id.

    ``events`` are upload messages with the ``attempt`` that each is on, from 1.
    """
    spark = events.sparkSession
    events = reuse(events)
    if events.isEmpty():  # a batch that only looked at the timers
        return
    done = stored_fields.select("case_id", "document_id")
    # Pairs finished by other batches of this worker: a small table, not their field rows.
    earlier = _earlier(spark, f"{out}/done_documents", batch_id)
    if earlier is not None:
        done = done.unionByName(earlier.select("case_id", "document_id"))
    parts = plan_batch(events, read_files, done, batch_id, extractors, processor_ids, threshold, cache_results=True)
    # Claims and outcomes are two parts of one table, so that the claims stand while the files are read.
    write_batch(parts["claims"], f"{out}/status_changes", 2 * batch_id)
    write_batch(parts["status_changes"], f"{out}/status_changes", 2 * batch_id + 1)
    for name in ("rejected_events", "extraction_errors", "extracted_fields"):
        write_batch(parts[name], f"{out}/{name}", batch_id)
    errors = spark.read.parquet(f"{out}/extraction_errors/batch_id={batch_id}")
    finished = spark.read.parquet(f"{out}/extracted_fields/batch_id={batch_id}").select("case_id", "document_id")
    write_batch(finished.distinct(), f"{out}/done_documents", batch_id)
    tried = parts["tried"].join(errors, ["case_id", "document_id"], "left").select("message_id", "error")
    attempts = events.groupBy("message_id").agg(F.max("attempt").alias("attempt")).join(tried, "message_id")
    write_batch(attempts.select("message_id", "attempt", F.current_timestamp().alias("attempted_at"), F.col("error").isNull().alias("ok"),
                                F.when(F.col("error").isNotNull(), F.lit(False)).alias("permanent"), "error"),
                f"{out}/delivery_attempts", batch_id)
    tries = spark.read.parquet(f"{out}/delivery_attempts/batch_id={batch_id}").filter(~F.col("ok") & (F.col("attempt") < MAX_ATTEMPTS))
    # Last, as the retries follow from it.
    again = events.drop("attempt").dropDuplicates(["message_id"]).join(tries.select("message_id", "attempt", "attempted_at"), "message_id")
    write_batch(again.select(*EVENT.names), f"{out}/failed_events", batch_id)
    parts["results"].unpersist()


def start_extraction_worker(spark: SparkSession, messages_root: str, read_files: FileReader, stored_fields: DataFrame,
                            out: str, checkpoint: str, trigger: dict | None = None,
                            extractors: dict[str, Extractor] | None = None,
                            max_files_per_trigger: int | None = None, first_wait_s: float = FIRST_BACKOFF_S) -> StreamingQuery:
    """Start the worker over the ``upload_messages`` table under ``messages_root``.

    ``stored_fields`` (the field table, the largest of all) is reduced once, at
    start, to its distinct (case_id, document_id) pairs; micro-batches check
    against that and against the worker's own done-documents table instead of
    re-reading field rows every batch.

    With the trigger ``availableNow`` the worker ends when all messages were
    tried once; failed ones wait for the next start.
    """
    stored_fields = reuse(stored_fields.select("case_id", "document_id").distinct())
    messages = read_stream(spark, messages_root, "upload_messages", max_files_per_trigger)
    messages = messages.select("message_id", "publish_time", "data", F.lit(1).alias("attempt"))
    # An empty batch before all others, so that there is a folder to watch.
    write_batch(spark.createDataFrame([], EVENT), f"{out}/failed_events", -1)
    failed = spark.readStream.schema(T.StructType([*EVENT.fields, T.StructField("batch_id", T.LongType())])).parquet(f"{out}/failed_events")
    events = messages.unionByName(failed_again_later(failed.drop("batch_id"), first_wait_s))

    def sink(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, read_files, stored_fields, out, batch_id, extractors)

    writer = (events.writeStream.queryName("extraction_worker").foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"processingTime": "30 seconds"})))
    return with_state_store(spark, writer.start, waits="availableNow" not in (trigger or {}))


def document_extraction_stream(spark: SparkSession, root: str) -> DataFrame:
    """The fields that the worker finds in the files of all published documents that have none yet."""
    out = run_available(lambda out, checkpoint, trigger: start_extraction_worker(
        spark, root, table_reader(read_table(spark, root, "document_files")), read_table(spark, root, "extracted_fields"),
        out, checkpoint, trigger), spark, "extraction_worker")
    return spark.read.parquet(f"{out}/extracted_fields").drop("batch_id")
