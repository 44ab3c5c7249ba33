"""Zone-less timestamp literals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal for a date, a naive datetime or ISO text. Built from text,
    so neither the Python process's zone nor the session zone shifts it."""
    if isinstance(value, dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def month_start_of(c) -> Column:
    """Midnight on the first day of the month of a ``timestamp_ntz`` column, as
    ``timestamp_ntz`` (computed from its fields, with no zone conversion)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
