"""Reading time text and deriving UTC calendar units.

Raw tables carry times as ISO-8601 text with a UTC offset. A text is readable
only when it has the full shape below and names a real date and time; it is
then converted to a UTC instant. Everything else, the empty string included,
becomes null. Calendar units are computed from the instant's epoch
microseconds, so they are UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted time text: date, 'T' or one space, time, optional 1-9 digit
# fraction, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"

# Readable times before this UTC instant (2000-01-01 00:00:00 UTC, in epoch
# microseconds) are treated as placeholders.
EARLIEST_PLAUSIBLE_MICROS = 946_684_800_000_000

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(text: Column | str) -> Column:
    """UTC timestamp of an ISO-8601 text with offset; null when unreadable."""
    t = _col(text)
    return F.when(t.rlike(ISO_TIME_PATTERN), t.try_cast("timestamp"))


def is_unreadable(text: Column | str) -> Column:
    """True for non-null text that does not parse (the empty string included)."""
    t = _col(text)
    return t.isNotNull() & parse_time(t).isNull()


def plausible(ts: Column | str) -> Column:
    """The timestamp itself when on or after 2000-01-01 UTC, else null."""
    c = _col(ts)
    return F.when(F.unix_micros(c) >= F.lit(EARLIEST_PLAUSIBLE_MICROS), c)


def parse_plausible_time(text: Column | str) -> Column:
    """parse_time, also nulling implausibly early instants such as the epoch."""
    return plausible(parse_time(text))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def week_monday(d: Column | str) -> Column:
    """The Monday on or before a date."""
    c = _col(d)
    return F.date_sub(c, F.pmod(F.dayofweek(c) + F.lit(5), F.lit(7)).cast("int"))
