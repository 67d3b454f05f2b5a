"""Times without a zone, independent of the machine's and the session's time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: date | datetime | str | None) -> Column:
    """A ``timestamp_ntz`` literal.

    It goes through text: a datetime literal would be read in the machine's zone
    and turned into the session's.
    """
    return F.lit(None if value is None else str(value)).cast("timestamp_ntz")


EPOCH = datetime(1970, 1, 1)


def ntz_micros(c: Column) -> Column:
    """Microseconds from 1970-01-01 to a ``timestamp_ntz``.

    ``timestamp_diff`` would go through the session's zone; a difference doesn't.
    """
    seconds = (c - ntz(EPOCH)).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def micros_ntz(c: Column) -> Column:
    """The ``timestamp_ntz`` so many microseconds after 1970-01-01."""
    return F.timestamp_add("MICROSECOND", c, ntz(EPOCH))
