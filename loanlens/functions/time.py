"""UTC calendar helpers that do not depend on the session time zone.

Spark derives dates from timestamps in the session time zone. All loan-intake
reports are stated in UTC, so these helpers compute calendar units from the
instant itself (microseconds since the epoch) and give the same answer under
any ``spark.sql.session.timeZone``. They are plain expressions and stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    m = F.unix_micros(ts)
    days = ((m - F.pmod(m, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_week(ts: Column) -> Column:
    """Monday starting the UTC week of a timestamp."""
    return F.trunc(utc_date(ts), "week")


def floor_time(ts: Column, micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``micros`` length holding ``ts``."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def seconds_between(start: Column, end: Column) -> Column:
    """(end - start) in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def hours_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def days_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_DAY))


def parse_utc_text(text: Column) -> Column:
    """ISO-8601 text as a timestamp; text without a zone is read as UTC; bad text is null."""
    has_zone = text.rlike(r":\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$")
    timed = F.when(text.rlike(r"^\d{4}-\d\d-\d\d$"), F.concat(text, F.lit("T00:00:00"))).otherwise(text)
    zoned = F.when(has_zone, text).otherwise(F.concat(timed, F.lit("Z")))
    return F.try_to_timestamp(zoned)


def utc(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A parameter as an aware UTC datetime (dates are taken at midnight UTC)."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime.combine(value, dt.time(), tzinfo=dt.timezone.utc)
    text = str(value).strip().replace(" ", "T")
    if text.endswith("Z"):
        text = text[:-1] + "+00:00"
    parsed = dt.datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.astimezone(dt.timezone.utc).date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


# Writer and to_json options that render timestamps as ISO-8601 in UTC,
# whatever the session time zone.
ISO_UTC_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def iso_utc_text(ts: Column) -> Column:
    """A timestamp as ISO-8601 text in UTC with a 'Z' suffix, independent of the session zone."""
    return F.to_json(F.struct(ts.alias("t")), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
                                               "timeZone": "UTC"}).substr(7, 27)
