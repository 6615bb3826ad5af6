"""Calendar arithmetic on parameters (evaluated once, before planning)."""

from __future__ import annotations

import calendar
import datetime as dt


def minus_months(t: dt.datetime, months: int) -> dt.datetime:
    """``t`` minus calendar months, clamping the day to the month's length."""
    y, m = divmod(t.year * 12 + (t.month - 1) - months, 12)
    day = min(t.day, calendar.monthrange(y, m + 1)[1])
    return t.replace(year=y, month=m + 1, day=day)
