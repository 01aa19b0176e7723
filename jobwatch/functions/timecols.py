"""Zone-less time arithmetic and the scheduler's packed date, time and duration integers.

All timestamps are ``timestamp_ntz``: wall-clock readings with no zone. The
helpers here never consult the session zone, so a reading inside a daylight
saving gap keeps its value.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def ts_lit(value: str | _dt.datetime | Column) -> Column:
    """A zone-less timestamp literal from text such as ``'2026-11-30 02:40:00'``."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def whole_seconds(column: str | Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a zone-less timestamp, the fraction dropped."""
    return F.unix_timestamp(_c(column))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Second boundaries crossed from ``start`` to ``end``: 00.997 to 01.003 counts 1."""
    return whole_seconds(end) - whole_seconds(start)


def add_seconds(column: str | Column, seconds: str | Column | int) -> Column:
    """``column`` plus a number of seconds; NULL when either is NULL."""
    amount = F.lit(seconds) if isinstance(seconds, int) else _c(seconds)
    return F.timestamp_add("SECOND", amount, _c(column))


def packed_valid(run_date: str | Column, run_time: str | Column) -> Column:
    """Whether ``yyyymmdd`` and ``hhmmss`` integers name a real instant.

    Hours 0-23, minutes and seconds 0-59; the calendar check is done by
    ``try_make_timestamp_ntz``, which gives NULL for a day such as 20240230.
    Days that every month has need no such check, which costs more than the rest.
    """
    d, t = _c(run_date), _c(run_time)
    in_every_month = (_div(d, 100) % 100).between(1, 12) & (d % 100).between(1, 28)
    return F.coalesce(_in_range(d, t) & (in_every_month | _make_start(d, t).isNotNull()), F.lit(False))


def packed_ended(until: _dt.datetime | str, run_date: str | Column, run_time: str | Column, run_duration: str | Column) -> Column:
    """Whether a valid start and an ``hhmmss`` duration end by an instant; NULL when one is missing.

    A run of less than a day that started before the day before ``until`` has
    ended. That is most of a long history, and needs no instant to be made.
    """
    instant = until if isinstance(until, _dt.datetime) else _dt.datetime.fromisoformat(str(until))
    day_before = instant.date() - _dt.timedelta(days=1)
    long_ago = (_c(run_date) < int(f"{day_before:%Y%m%d}")) & _c(run_duration).between(0, 235959)
    return long_ago | (add_seconds(packed_start(run_date, run_time), packed_seconds(run_duration)) <= ts_lit(until))


def _div(a: Column, b: int) -> Column:
    """Integral division, as SQL ``a div b``."""
    return F.call_function("div", a, F.lit(b))


def _in_range(d: Column, t: Column) -> Column:
    return d.between(10101, 99991231) & t.between(0, 235959) & (_div(t, 100) % 100 < 60) & (t % 100 < 60)


def _make_start(d: Column, t: Column) -> Column:
    return F.try_make_timestamp_ntz(
        _div(d, 10000), _div(d, 100) % 100, d % 100, _div(t, 10000), _div(t, 100) % 100, t % 100)


def packed_start(run_date: str | Column, run_time: str | Column) -> Column:
    """The start instant of a history row, or NULL when the packed values are invalid.

    The instant is made once in this expression: filters on a start or an end
    repeat it, and Java leaves methods uncompiled that grow too long.
    """
    d, t = _c(run_date), _c(run_time)
    return F.when(_in_range(d, t), _make_start(d, t))


def packed_seconds(run_duration: str | Column) -> Column:
    """Seconds in an ``hhmmss`` duration, whose hours are not capped."""
    d = _c(run_duration).cast("long")
    return _div(d, 10000) * 3600 + _div(d, 100) % 100 * 60 + d % 100


def packed_seconds_minute(run_duration: str | Column) -> Column:
    """The same duration with its seconds term dropped, as the mart has always stored it."""
    d = _c(run_duration).cast("long")
    return _div(d, 10000) * 3600 + _div(d, 100) % 100 * 60
