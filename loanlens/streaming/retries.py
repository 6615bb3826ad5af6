"""Waiting between the attempts of a failed message, kept in a stream's state.

After its n-th attempt a message waits ``first wait x 2^(n-1)`` seconds. The
state holds only messages that wait; a timer sends each one on when its wait is
over, whether or not anything new arrives, and a restart keeps both.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from loanlens.plans.delivery import MAX_BACKOFF_S

# A failed message with the attempt that failed, and when.
EVENT = T.StructType([T.StructField("message_id", T.LongType()), T.StructField("publish_time", T.TimestampType()),
                      T.StructField("data", T.StringType()), T.StructField("attempt", T.IntegerType()),
                      T.StructField("attempted_at", T.TimestampType())])
_WAITING = "publish_time timestamp, data string, attempt int"
_NEXT = "message_id bigint, publish_time timestamp, data string, attempt int"


class Waiting(StatefulProcessor):
    """Keeps a failed message until its due time, then returns it with the number of its next attempt."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.message = handle.getValueState("message", _WAITING)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        last = max(rows, key=lambda r: r["attempt"])
        if self.message.exists() and self.message.get()[2] > last["attempt"]:
            return
        for due in list(self.handle.listTimers()):
            self.handle.deleteTimer(due)
        self.message.update((last["publish_time"], last["data"], last["attempt"] + 1))
        self.handle.registerTimer(max(last["due_ms"], timerValues.getCurrentProcessingTimeInMs() + 1))
        yield from ()

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        if self.message.exists():
            publish_time, data, attempt = self.message.get()
            self.message.clear()
            yield Row(message_id=key[0], publish_time=publish_time, data=data, attempt=attempt)

    def close(self) -> None:
        pass


def failed_again_later(failed: DataFrame, first_wait_s: float) -> DataFrame:
    """The failed messages of a stream (``EVENT``), each once its wait is over."""
    wait = F.least(F.lit(float(MAX_BACKOFF_S)), F.lit(float(first_wait_s)) * F.pow(F.lit(2.0), F.col("attempt") - 1))
    due = failed.withColumn("due_ms", (F.unix_millis("attempted_at") + wait * 1000).cast("long"))
    return due.groupBy("message_id").transformWithState(Waiting(), T.StructType.fromDDL(_NEXT), "Update", "ProcessingTime")
