"""Time string parsing and formatting, weekdays and wall-clock arithmetic.

Wall-clock values are `timestamp_ntz`, and nothing here depends on the session time zone.
`date_trunc`, `date_format` and `timestampdiff` are avoided because they do, and would shift times
that fall in that zone's daylight-saving gap. Weekdays always run from 1 (Monday) to 7 (Sunday).
"""

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    floor,
    lit,
    lpad,
    minute,
    second,
    substring,
    weekday,
    when,
)

LOCAL_ZONE = "Europe/Zurich"
MINUTE = 60
HOUR = 3600
DAY = 86400

WEEKDAY_NAMES = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
BUSINESS_DAY_NAMES = WEEKDAY_NAMES[:5]
BUSINESS_HOURS = (6, 20)


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    first: date
    last: date

    @classmethod
    def of(cls, year: int, month: int | None = None) -> "Period":
        """Return the period covering `year`, or a single month of it if `month` is given."""
        if month is None:
            return cls(date(year, 1, 1), date(year, 12, 31))
        month_start = date(year, month, 1)
        return cls(
            month_start,
            (month_start + timedelta(days=31)).replace(day=1) - timedelta(days=1),
        )

    @classmethod
    def week_from(cls, start_date: date) -> "Period":
        """Return the seven-day period starting on `start_date`."""
        return cls(start_date, start_date + timedelta(days=6))

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a period in the format `2024-07-01..2024-07-07`."""
        start, _, end = text.partition("..")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def days(self) -> list[date]:
        """List all dates in the period."""
        return [
            self.first + timedelta(days=offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def holds(self, day: Column) -> Column:
        """Check whether a date is in the period, using a range predicate that can be pushed down to Parquet."""
        return day.between(lit(self.first), lit(self.last))

    def holds_instant(self, epoch_seconds: Column, zone: str = LOCAL_ZONE) -> Column:
        """Check whether a Unix timestamp falls within the period in time zone `zone`."""
        start, end = (
            int(datetime.combine(day, time.min, ZoneInfo(zone)).timestamp())
            for day in (self.first, self.last + timedelta(days=1))
        )
        return (epoch_seconds >= start) & (epoch_seconds < end)


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal; a date is interpreted as midnight."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def _epoch() -> Column:
    return timestamp_ntz_literal(date(1970, 1, 1))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds between two wall-clock times, negative if `end` precedes `start`."""
    return (end - start).cast("long")


def add_seconds(moment: Column, seconds: Column) -> Column:
    """Add whole seconds to a wall-clock time."""
    return moment + seconds.cast("long").cast("interval second")


def slot_number(moment: Column, step_seconds: int) -> Column:
    """Return the index, counted from the epoch, of the `step_seconds` bucket containing a wall-clock time."""
    return floor(seconds_between(_epoch(), moment) / step_seconds)


def slot_start(slot_index: Column, step_seconds: int) -> Column:
    """Return the wall-clock start time of the bucket at `slot_index`."""
    return add_seconds(_epoch(), slot_index * step_seconds)


def floor_time(moment: Column, step_seconds: int) -> Column:
    """Truncate a wall-clock time to the start of its `step_seconds` bucket."""
    return slot_start(slot_number(moment, step_seconds), step_seconds)


def local_time(epoch_seconds: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a Unix timestamp to wall-clock time in `zone`, accounting for daylight saving."""
    return convert_timezone(lit("UTC"), lit(zone), add_seconds(_epoch(), epoch_seconds))


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday (Monday = 1) of a date or wall-clock time."""
    return weekday(day) + 1


def is_business_time(day: Column, hour: Column) -> Column:
    """Check whether `day` is Monday to Friday and `hour` is between 6 and 20 inclusive."""
    return (iso_weekday(day) <= len(BUSINESS_DAY_NAMES)) & hour.between(*BUSINESS_HOURS)


def clock_seconds(text: Column) -> Column:
    """Parse `H:MM:SS` or `HH:MM:SS` into seconds since the start of the service day; null if malformed.

    Hours may exceed 23: timetables represent 01:10 on the following day as 25:10:00.
    """
    padded = lpad(text, 8, "0")
    hours, minutes, seconds = (
        substring(padded, pos, 2).try_cast("int") for pos in (1, 4, 7)
    )
    is_valid = text.rlike(r"\A[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]\z")
    return when(is_valid, hours * HOUR + minutes * MINUTE + seconds)


def clock_text(moment: Column) -> Column:
    """Format a wall-clock time as `HH:MM:SS`."""
    hours, minutes, seconds = (
        lpad(extract(moment).cast("string"), 2, "0")
        for extract in (F.hour, minute, second)
    )
    return concat(hours, lit(":"), minutes, lit(":"), seconds)


def service_hour(seconds: Column) -> Column:
    """Return the hour of the service day that `seconds` falls in."""
    return floor(seconds / HOUR).cast("int")
