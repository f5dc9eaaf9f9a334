"""Calendar helpers that give UTC days and hours whatever the session time zone.

They work on epoch seconds, so the result of a query never depends on the
``spark.sql.session.timeZone`` of the session that runs it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_floor(c, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC interval holding timestamp ``c``, as epoch seconds."""
    return F.floor(F.unix_seconds(_col(c)) / F.lit(seconds)).cast("bigint") * F.lit(seconds)


def floor_time(c, seconds: int) -> Column:
    """Start of the ``seconds``-long UTC interval holding ``c``, as a timestamp."""
    return F.timestamp_seconds(epoch_floor(c, seconds))


def utc_hour(c) -> Column:
    """Start of the UTC hour holding ``c``."""
    return floor_time(c, 3600)


def utc_day_start(c) -> Column:
    """UTC midnight starting the day of ``c``, as a timestamp."""
    return floor_time(c, SECONDS_PER_DAY)


def utc_date(c) -> Column:
    """Calendar date of ``c`` in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(c)) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_month(c) -> Column:
    """First day of the UTC calendar month of ``c``."""
    return F.trunc(utc_date(c), "month")


def local_date(c, zone) -> Column:
    """Calendar date of ``c`` in time zone ``zone`` (a column of IANA names)."""
    shifted = F.from_utc_timestamp(_col(c), _col(zone))
    return utc_date(shifted)


def chunk_of(c, seconds: int | Column) -> Column:
    """Index of the ``seconds``-long UTC interval holding ``c``; increases with time."""
    return F.floor(F.unix_micros(_col(c)) / (F.lit(seconds).cast("bigint") * 1_000_000)).cast("bigint")
