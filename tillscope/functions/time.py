"""Time spans in fractional days, as the loyalty metrics measure them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000.0


def days_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in fractional days (seconds / 86400), signed; NULL if either is NULL.

    Times without zone are subtracted as they stand, whatever the session's time zone.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    span = end.cast("timestamp_ntz") - start.cast("timestamp_ntz")
    day, hour, minute = (F.extract(F.lit(unit), span).cast("long") for unit in ("DAY", "HOUR", "MINUTE"))
    micros = (F.extract(F.lit("SECOND"), span) * 1_000_000).cast("long")
    return (((day * 24 + hour) * 60 + minute) * 60_000_000 + micros) / F.lit(MICROS_PER_DAY)


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")
