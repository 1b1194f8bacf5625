"""Date and time expressions for measurement start times.

Devices write the session start as local wall-clock text, usually
``yyyy-MM-ddTHH:mm:ss`` followed by ``Z`` or a ``±hh:mm`` offset, but the landing
data also holds bare dates, unpadded fields, slashes, epoch numbers and junk.
Every expression here is a built-in Spark expression, so it stays inside
whole-stage code generation and never depends on the session time zone or on
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ergflow.functions.labels import unicode_trim

# A date as written: four-digit year, two-digit month and day at the very start.
DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# A full start instant: date, 'T', time, optional fraction, then Z, an offset or nothing.
START_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_as_written(start_time: str | Column, prefix_len: int = 10, fmt: str = "yyyy-MM-dd") -> Column:
    """The calendar date as written in the first ``prefix_len`` characters, else NULL.

    Time and offset are ignored on purpose: ``2018-12-31T23:30:00-05:00`` is
    2018-12-31 although it is already 2019 in UTC. Impossible dates (02-30, month 13),
    unpadded fields, a leading space and junk give NULL instead of an error.
    """
    c = _col(start_time)
    return F.when(
        c.rlike(DATE_PREFIX_PATTERN), F.try_to_date(F.substring(c, 1, prefix_len), fmt)
    )


def recovered_date(start_time: str | Column) -> Column:
    """The date of a start time in one of the other spellings that devices use, else NULL.

    White space around the text is ignored. Read are 13 digits as milliseconds since 1970 (the date
    in UTC), and a year, month and day with two hyphens or two slashes, padded or not, before a
    ``T``, a space or the end.
    """
    text = unicode_trim(start_time)
    day = F.floor(F.when(text.rlike(r"^[0-9]{13}\z"), text).try_cast("long") / 86_400_000).cast("int")
    spelled = r"^([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})(?:[T ].*)?\z"
    year, month, date = (F.lpad(F.regexp_extract(text, "(?s)" + spelled, k), n, "0") for k, n in ((1, 4), (3, 2), (4, 2)))
    written = F.when(text.rlike("(?s)" + spelled), F.try_to_date(F.concat_ws("-", year, month, date), "yyyy-MM-dd"))
    return F.coalesce(F.date_from_unix_date(day), written)


def year_of(date: str | Column) -> Column:
    """Calendar year of a date as ``int``."""
    return F.year(_col(date)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (both dates), as ``int``."""
    return F.datediff(later, earlier).cast("int")


def start_offset_text(start_time: str | Column) -> Column:
    """``Z``, the ``±hh:mm`` text, ``none`` or ``unparsed`` for a start time.

    A start time parses when it is a real date and time in the form
    ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction and an optional offset.
    """
    c = _col(start_time)
    local_ok = F.try_to_timestamp(F.substring(c, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull()
    offset = F.regexp_extract(c, OFFSET_PATTERN, 1)
    return (
        F.when(c.isNull() | ~c.rlike(START_TIME_PATTERN) | ~local_ok, F.lit("unparsed"))
        .when(offset == "", F.lit("none"))
        .otherwise(offset)
    )


def start_instant(start_time: str | Column) -> Column:
    """The UTC instant of a start time that carries ``Z`` or an explicit offset, else NULL.

    The instant is the written local time minus the offset. Start times without an
    offset, or in any other shape, give NULL.
    """
    c = _col(start_time)
    with_offset = c.rlike(START_TIME_PATTERN) & c.rlike(OFFSET_PATTERN)
    return F.when(
        with_offset,
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")),
    )
