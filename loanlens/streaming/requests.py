"""Create-case requests, answered as they arrive.

A client that gets no answer sends its request again, with the same idempotency
key, perhaps days later. The stream's state keeps the case id that each key got,
so every retry gets that id, whatever batch or restart lies in between, and the
cost of a batch depends on its requests alone.

New numbers need no common counter: each task of each batch has numbers of its
own, above all that were stored when the stream first started.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from loanlens.functions import rules
from loanlens.functions.time import utc_date
from loanlens.operators.intake import existing_case_numbers, validate_case_requests
from loanlens.plans.intake import audit_events, whole_record, write_batch, write_stored
from loanlens.session import reuse
from loanlens.sources.tables import read_if_exists, read_table
from loanlens.streaming.io import read_stream, run_available, with_state_store

# New cases that one task may number in one batch.
MOST_PER_TASK = 10**8


class CaseIds(StatefulProcessor):
    """Adds to each valid request the case id of its key, and whether this batch created it."""

    def __init__(self, first: int, tasks: int) -> None:
        self.first, self.tasks, self.made = first, tasks, 0

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getValueState("case_id", "case_id string")

    def _next(self, year: int) -> str:
        task = TaskContext.get()
        batch = int(task.getLocalProperty("streaming.sql.batchId"))
        number = self.first + (batch * MOST_PER_TASK + self.made) * self.tasks + task.partitionId()
        self.made += 1
        return f"CU-{year}-{number:05d}"

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        case_id, created = self.known.get()[0] if self.known.exists() else None, False
        for row in rows:
            if row["error"] is None and case_id is None:
                case_id, created = self._next(row["year"]), True
                if row["idempotency_key"] is not None:  # other requests can't be told from new ones
                    self.known.update((case_id,))
            valid = row["error"] is None
            yield Row(**{**row.asDict(), "case_id": case_id if valid else None, "created": valid and created})

    def close(self) -> None:
        pass


def _numbering(spark: SparkSession, cases: DataFrame, out: str) -> tuple[int, int]:
    """The first number of the stream and its tasks, which stay as they were at its first start."""
    saved = read_if_exists(spark, f"{out}/numbering")
    if saved is None:
        most = existing_case_numbers(cases).agg(F.max("max_n")).first()[0] or 0
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.createDataFrame([(most + 1, tasks)], "first long, tasks int").coalesce(1).write.parquet(f"{out}/numbering")
        saved = spark.read.parquet(f"{out}/numbering")
    return tuple(saved.first())


def answer_batch(batch: DataFrame, out: str, batch_id: int) -> None:
    """Writes the replies of one micro-batch, then its new cases with their audit events, and the rejected requests."""
    batch = reuse(batch)
    if batch.isEmpty():
        return
    name = f"{batch_id:09d}"
    needed = F.when(F.col("error").isNull(), rules.required_documents(F.col("loan_type")))
    write_batch(batch.select("request_id", "error", "case_id", needed.alias("required_documents")), out, "replies", name)
    write_batch(batch.filter(F.col("error").isNotNull()).select("request_id", "received_at", "error"), out, "case_rejects", name)
    # Of a new case's requests in this batch, the first one describes it.
    new = batch.filter("created").groupBy("case_id").agg(
        F.min_by(F.struct(*[c for c in batch.columns if c != "case_id"]), F.struct("received_at", "request_id")).alias("r"))
    new = new.select("case_id", "r.*").withColumns({"status": F.lit("SUBMITTED"), "created_at": F.col("received_at"), "updated_at": F.col("received_at")})
    rows = new.select("case_id", "member_id", "loan_type", "loan_amount", "status", "created_at", "updated_at", "member_contact_email",
                      "member_contact_phone", "source_channel", "metadata")
    write_stored(rows, out, "cases", name, "loan_cases")
    write_batch(audit_events(new, "CASE_CREATED", F.col("member_id"), whole_record(rows.columns), F.col("created_at"), F.col("case_id")),
                out, "audit_log", name)


def start_case_requests(spark: SparkSession, root: str, out: str, checkpoint: str, trigger: dict | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Answers the requests that arrive in ``case_requests``: ``replies``, ``cases``, ``case_rejects`` and ``audit_log`` under ``out``."""
    first, tasks = _numbering(spark, read_table(spark, root, "loan_cases"), out)
    requests = validate_case_requests(read_stream(spark, root, "case_requests", max_files_per_trigger)).drop("body")
    requests = requests.withColumn("year", F.year(utc_date(F.col("received_at"))))
    # Requests without a key are groups of their own.
    key = F.coalesce(F.when(F.col("error").isNull(), F.concat(F.lit("key "), "idempotency_key")), F.concat(F.lit("request "), "request_id"))
    requests = requests.withColumn("key", key)
    schema = T.StructType([*requests.schema.fields, T.StructField("case_id", T.StringType()), T.StructField("created", T.BooleanType())])
    answered = requests.groupBy("key").transformWithState(CaseIds(first, tasks), schema, "Append", "None")

    def sink(batch: DataFrame, batch_id: int) -> None:
        answer_batch(batch, out, batch_id)

    writer = (answered.writeStream.queryName("case_requests").foreachBatch(sink).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "5 seconds"})))
    return with_state_store(spark, writer.start)


def case_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """The reply to every create-case request, from a stream over all requests that are there."""
    out = run_available(lambda out, checkpoint, trigger: start_case_requests(spark, root, out, checkpoint, trigger), spark, "case_requests")
    return spark.read.parquet(f"{out}/replies").drop("batch")
