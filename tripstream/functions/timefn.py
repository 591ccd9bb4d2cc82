"""Time helpers that do not depend on the session time zone.

Trip times are wall-clock ``timestamp_ntz`` values and are read as UTC; ping
times are instants.  All epoch arithmetic is done on integers so results are
exact for any date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
MILLIS_PER_MINUTE = 60000
# Largest epoch millisecond a timestamp may carry: 9999-12-31 23:59:59.999 UTC.
MAX_EPOCH_MILLIS = 253402300799999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a, b: int) -> Column:
    """Exact floor division of an integral column by a positive integer constant."""
    a = _col(a).cast("long")
    return F.call_function("div", a - F.pmod(a, F.lit(b)), F.lit(b))


def wall_epoch_seconds(ts) -> Column:
    """Epoch seconds of a wall-clock timestamp read as UTC, floored.

    Built from the calendar date and the time-of-day fields, which do not
    depend on the session time zone (a plain timestamp difference would apply
    the session zone's clock changes).
    """
    ts = _col(ts)
    day = F.unix_date(F.to_date(ts)).cast("long")
    return day * SECONDS_PER_DAY + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def wall_epoch_micros(ts) -> Column:
    """Microseconds since the epoch of a wall-clock timestamp read as UTC."""
    ts = _col(ts)
    micros_in_minute = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return (wall_epoch_seconds(ts) - F.second(ts)) * 1_000_000 + micros_in_minute


def wall_clock_from_epoch_seconds(secs) -> Column:
    """The wall-clock timestamp (read as UTC) of whole epoch seconds."""
    secs = _col(secs)
    day = F.date_from_unix_date(floor_div(secs, SECONDS_PER_DAY).cast("int"))
    sod = F.pmod(secs, F.lit(SECONDS_PER_DAY))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        floor_div(sod, 3600).cast("int"), F.pmod(floor_div(sod, 60), F.lit(60)).cast("int"), F.pmod(sod, F.lit(60)).cast("int"),
    )


def duration_seconds(start, end) -> Column:
    """Floor each end to whole epoch seconds, then subtract.

    Zero and negative durations are kept; NULL when either end is NULL.
    """
    return wall_epoch_seconds(end) - wall_epoch_seconds(start)


def weekday_from_epoch_seconds(secs) -> Column:
    """Weekday with Sunday = 1 ... Saturday = 7 (1970-01-01 was a Thursday)."""
    return (F.pmod(floor_div(secs, SECONDS_PER_DAY) + 4, F.lit(7)) + 1).cast("int")


def pickup_weekday(ts) -> Column:
    """Weekday of a wall-clock timestamp, Sunday = 1."""
    return F.dayofweek(_col(ts))


def hour_of(secs) -> Column:
    return floor_div(F.pmod(_col(secs), F.lit(SECONDS_PER_DAY)), 3600).cast("int")


def minute_of(secs) -> Column:
    return F.pmod(floor_div(_col(secs), 60), F.lit(60)).cast("int")


def second_of(secs) -> Column:
    return F.pmod(_col(secs), F.lit(60)).cast("int")


def instant_seconds(ts) -> Column:
    """Whole epoch seconds of an instant (floored)."""
    return F.unix_seconds(_col(ts))


def instant_millis(ts) -> Column:
    """Epoch milliseconds of an instant."""
    return F.unix_millis(_col(ts))


def ping_timestamp(start_seconds, seq) -> Column:
    """The instant ``seq`` whole seconds after a pickup floored to the second."""
    return F.timestamp_seconds(_col(start_seconds) + _col(seq))


def minute_start_millis(millis) -> Column:
    """Epoch milliseconds floored to the start of their minute."""
    m = _col(millis)
    return m - F.pmod(m, F.lit(MILLIS_PER_MINUTE))


def floor_to_hour(ts) -> Column:
    """An instant truncated to its UTC hour."""
    s = instant_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(3600)))
