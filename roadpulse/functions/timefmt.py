"""Reading timestamps: zone-less local ISO-8601 text on the wire, parsed to
``timestamp_ntz`` for ordering. Nothing here depends on the session time
zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-ddTHH:mm:ss with an optional fraction of 1 to 6 digits.
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def parse_iso_local(text: Column) -> Column:
    """Parse ISO-8601 local date-time text; anything else (other layouts,
    zone suffixes, impossible dates such as 30 February) gives null."""
    return F.when(text.rlike(ISO_LOCAL_PATTERN), text.try_cast("timestamp_ntz"))


def iso_text(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.ffffff`` with the fraction left out when it is
    zero, like Python's ``datetime.isoformat``."""
    text = F.replace(ts.cast("timestamp_ntz").cast("string"), F.lit(" "), F.lit("T"))
    return F.when(F.length(text) > 19, F.rpad(text, 26, "0")).otherwise(text)


def micros_between(start: Column, end: Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (both zone-less)."""
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` with microseconds as a fraction."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    return micros_between(_epoch(), ts)


def from_epoch_micros(us: Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", us, _epoch())


def ceil_to_seconds(ts: Column, seconds: int) -> Column:
    """The first whole multiple of ``seconds`` of the day at or after ``ts``
    (for divisors of a day, multiples of the day equal multiples since the
    epoch)."""
    step = F.lit(seconds * 1_000_000)
    us = epoch_micros(ts)
    return from_epoch_micros(us + F.pmod(-us, step))


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """The last whole multiple of ``seconds`` at or before ``ts``."""
    step = F.lit(seconds * 1_000_000)
    us = epoch_micros(ts)
    return from_epoch_micros(us - F.pmod(us, step))
