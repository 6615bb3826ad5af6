"""Typed scans of the loan-intake tables.

A table named ``name`` is stored under ``{root}/{name}.parquet`` (a file or a
directory of part files). It is always read with its declared schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlens import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (never inferred)."""
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(table_path(root, name))


def required_violation(name: str) -> Column:
    """True where a REQUIRED column of table ``name`` is null."""
    cols = schemas.REQUIRED[name]
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def split_required(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, violations) by the table's REQUIRED columns."""
    bad = required_violation(name)
    return df.filter(~bad), df.filter(bad)


def read_day_range(spark: SparkSession, root: str, name: str,
                   start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Rows of ``name`` whose UTC day of the time column lies in [start, end].

    The filter is stated on the raw timestamp as a half-open instant range,
    so Parquet row-group statistics prune it; a day-partitioned layout
    (``{name}_by_day``, see :func:`loanlens.sources.writers.write_clustered`)
    prunes whole directories instead.
    """
    start = dt.date.fromisoformat(str(start))
    end = dt.date.fromisoformat(str(end))
    col = schemas.TIME_COLUMN[name]
    lo = dt.datetime.combine(start, dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    df = read_table(spark, root, name)
    return df.filter((F.col(col) >= F.lit(lo)) & (F.col(col) < F.lit(hi)))


def read_day_partitions(spark: SparkSession, path: str, name: str, start: dt.date | str, end: dt.date | str,
                        day_col: str = "day") -> DataFrame:
    """Days [start, end] of a table in the day-partitioned layout written by
    :func:`loanlens.sources.writers.write_clustered`: the filter is on the
    partition column, so only those day folders are listed and read."""
    start = dt.date.fromisoformat(str(start))
    end = dt.date.fromisoformat(str(end))
    schema = T.StructType(schemas.SCHEMAS[name].fields + [T.StructField(day_col, T.DateType())])
    df = spark.read.schema(schema).parquet(path)
    return df.filter((F.col(day_col) >= F.lit(start)) & (F.col(day_col) <= F.lit(end)))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder written by an earlier run, or None when nothing is there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def other_batches(spark: SparkSession, path: str, batch_col: str, batch_id) -> DataFrame | None:
    """Rows written by batches other than ``batch_id``. The current batch's
    folder is pruned, never read, because the current run overwrites it."""
    df = read_if_exists(spark, path)
    if df is None:
        return None
    return df.filter(F.col(batch_col) != F.lit(batch_id)).drop(batch_col)
