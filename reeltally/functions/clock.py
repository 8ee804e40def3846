"""UTC periods and dump labels, based on epoch time to be independent of the session time zone."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    lit,
    lpad,
    month,
    pmod,
    substring,
    timestamp_seconds,
    try_make_timestamp,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from reeltally.rules import CYCLE_SECONDS

MICROS = 1_000_000

# The ``strftime`` format of a dump label, which is a UTC timestamp formatted as yyyyMMddHHmmss.
LABEL_FORMAT = "%Y%m%d%H%M%S"


@dataclass(frozen=True)
class Period:
    """Fixed-length periods (tumbling windows), indexed from the Unix epoch."""

    seconds: int

    def number(self, timestamp: Column | str) -> Column:
        """Return the index of the period containing ``timestamp``. The start is inclusive."""
        return F.floor(unix_seconds(timestamp) / self.seconds)

    def start(self, period_index: Column) -> Column:
        """Return the start timestamp of the period with the given index."""
        return timestamp_seconds(period_index.cast("long") * self.seconds)

    def floor(self, timestamp: Column | str) -> Column:
        """Truncate ``timestamp`` to the start of its period."""
        return self.start(self.number(timestamp))


CYCLE = Period(CYCLE_SECONDS)
HOUR = Period(3600)
DAY = Period(24 * 3600)


def day_number_to_date(epoch_day: Column) -> Column:
    """Convert days since the Unix epoch to a date."""
    return date_from_unix_date(epoch_day.cast("int"))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return day_number_to_date(DAY.number(timestamp))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def time_to_label(timestamp: Column | str) -> Column:
    """Format a timestamp as a dump label."""
    day = utc_day(timestamp)
    date_digits = year(day).cast("long") * 10_000 + month(day) * 100 + dayofmonth(day)
    second = pmod(unix_seconds(timestamp), lit(DAY.seconds))
    time_digits = (
        F.floor(second / 3600) * 10_000
        + F.floor(second % 3600 / 60) * 100
        + second % 60
    )
    return lpad((date_digits * 1_000_000 + time_digits).cast("string"), 14, "0")


def label_to_time(label: Column) -> Column:
    """Parse a 14-digit dump label as a timestamp, returning null if it is empty or invalid."""
    spans = [(1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2)]
    parts = [substring(label, start, width).try_cast("int") for start, width in spans]
    return when(parts[-1] < 60, try_make_timestamp(*parts, lit("UTC")))
