"""Raw inputs: request bodies and uploaded files as they arrive in storage.

Request bodies are read as whole text, one request per file, so malformed JSON
is kept verbatim for validation instead of being dropped by a JSON reader.
Files are read with the ``binaryFile`` source; only the columns a job selects
are loaded, so listing sizes never reads file bytes.

Jobs that need a few of many stored files take a :data:`FileReader`: it gets the
wanted URIs and returns those files alone, from a table of file versions
(:func:`table_reader`) or from an object store (:func:`object_reader`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from mimetypes import guess_type

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows with ``gcs_uri`` in, each once; ``gcs_uri, mime_type, content`` of those that exist out.
FileReader = Callable[[DataFrame], DataFrame]


def current_files(files: DataFrame) -> DataFrame:
    """The current version of every file: of several rows with one ``gcs_uri``, that of the greatest generation."""
    return files.groupBy("gcs_uri").agg(F.max_by(F.struct("mime_type", "content"), "generation").alias("f")).select("gcs_uri", "f.*")


def table_reader(files: DataFrame) -> FileReader:
    """Reads files from a table with one row per stored version. The few wanted URIs
    can be sent to the table, so its bytes stay where they are."""
    return lambda wanted: current_files(files.select("gcs_uri", "generation", "mime_type", "content").join(
        wanted.select("gcs_uri"), "gcs_uri", "left_semi"))


def open_uri(uri: str) -> bytes | None:
    """The bytes of one object, None if there is none. Takes every URI that Arrow's file systems know (gs, s3, hdfs, file)."""
    store, path = FileSystem.from_uri(uri)
    try:
        with store.open_input_stream(path) as f:
            return f.read()
    except FileNotFoundError:
        return None


def object_reader(open_object: Callable[[str], bytes | None] = open_uri) -> FileReader:
    """Opens each wanted object inside the task that holds its row: ten URIs mean ten objects read,
    however many the store has. The media type follows from the name."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("gcs_uri").to_pylist():
                content = open_object(uri)
                if content is not None:  # one row at a time, so a task holds one file
                    yield pa.RecordBatch.from_arrays([pa.array([uri]), pa.array([guess_type(uri)[0]], pa.string()),
                                                      pa.array([content], pa.binary())], ["gcs_uri", "mime_type", "content"])

    return lambda wanted: wanted.select("gcs_uri").mapInArrow(fetch, "gcs_uri string, mime_type string, content binary")


def read_case_requests(spark: SparkSession, path: str, pattern: str = "*.json") -> DataFrame:
    """One row per file under ``path``: ``request_id`` (the file name without
    extension), ``received_at`` (file modification time) and ``body`` (raw text)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path))
    name = F.regexp_extract(F.col("path"), r"([^/]+?)(\.[^./]*)?$", 1)
    return files.select(name.alias("request_id"), F.col("modificationTime").alias("received_at"),
                        F.decode(F.col("content"), "UTF-8").alias("body"),
                        F.lit(None).cast("string").alias("forwarded_for"),
                        F.lit(None).cast("string").alias("remote_addr"), F.lit(None).cast("string").alias("user_agent"))


def read_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """Stored files: ``path``, ``length``, ``modificationTime`` and ``content`` (bytes)."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(path)
