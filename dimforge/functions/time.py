"""Time expressions over epoch milliseconds and timestamps, all in UTC.

Calendar fields are computed from day numbers and remainders rather than from
the session time zone, so the same input gives the same rows on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
US_PER_DAY = 86_400_000_000

# Date texts accepted for case reports, tried in this order. A two-digit year
# means 20yy.
REPORT_DATE_FORMATS = ("yyyy-MM-dd", "M/d/yy", "M/d/yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(ms))


def epoch_ms_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated to the whole second."""
    return F.timestamp_seconds(F.floor(_col(ms) / MS_PER_SECOND))


def utc_date_of_ms(ms: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def utc_hour_of_ms(ms: Column | str) -> Column:
    """The UTC hour of day (0-23) of epoch milliseconds."""
    return F.pmod(F.floor(_col(ms) / MS_PER_HOUR), F.lit(24)).cast("int")


def utc_date_of_timestamp(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / US_PER_DAY).cast("int"))


def calendar_parts(ms: Column | str, sunday_first: bool) -> list[Column]:
    """hour, day, week, month, year and weekday of epoch milliseconds, in UTC.

    week is the ISO-8601 week number (2018-12-31 is week 1); year is the
    calendar year. weekday counts from Sunday = 0 when ``sunday_first``,
    else from Monday = 0.
    """
    ms = _col(ms)
    day = utc_date_of_ms(ms)
    weekday = (F.dayofweek(day) - 1) if sunday_first else F.weekday(day)
    return [
        utc_hour_of_ms(ms).alias("hour"),
        F.dayofmonth(day).alias("day"),
        F.weekofyear(day).alias("week"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        weekday.cast("int").alias("weekday"),
    ]


def utc_second_text(ms: Column | str) -> Column:
    """Epoch milliseconds written as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    ms = _col(ms)
    seconds_of_day = F.pmod(F.floor(ms / MS_PER_SECOND), F.lit(86_400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        utc_date_of_ms(ms).cast("string"),
        F.lit(" "),
        two(F.floor(seconds_of_day / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(seconds_of_day, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(seconds_of_day, F.lit(60))),
    )


def md5_level_second_key(level: Column | str, ms: Column | str) -> Column:
    """Lower-case hex MD5 of level followed by the UTC second of the event.

    Only level and second go into the key, so simultaneous plays at one level
    share it. A NULL part gives a NULL key.
    """
    return F.md5(F.concat(_col(level), utc_second_text(ms)))


def parse_report_date(text: Column | str, formats: tuple[str, ...] = REPORT_DATE_FORMATS) -> Column:
    """Parse trimmed date text with the first format that fits; NULL if none does."""
    trimmed = F.trim(_col(text))
    return F.coalesce(*[F.try_to_date(trimmed, fmt) for fmt in formats])
