"""Time handling that does not depend on the session time zone.

Instants are ``TIMESTAMP``; wall-clock times are ``TIMESTAMP_NTZ``. Casting one
to the other goes through the session zone, so the conversions below go through
epoch arithmetic instead and give the same answer in every session.
"""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EXCHANGE_ZONE = "America/Sao_Paulo"
BUSINESS_ZONE = "America/Manaus"


def _epoch() -> Column:
    return F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz")


def utc_wallclock(ts: Column, millis: bool = False) -> Column:
    """UTC wall-clock time of an instant; ``millis`` truncates to milliseconds."""
    if millis:
        secs = F.unix_millis(ts).cast("decimal(20,0)") / F.lit(1000)
    else:
        secs = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1000000)
    interval = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))
    return _epoch() + interval


def wallclock(ts: Column, zone: str, millis: bool = False) -> Column:
    """Wall-clock time of an instant in ``zone``, zone dropped."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wallclock(ts, millis))


def exchange_time(ts: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Exchange wall-clock time of a feed bar, truncated (not rounded) to ms."""
    return wallclock(ts, zone, millis=True)


def local_date(ts: Column, zone: str) -> Column:
    """Calendar date of an instant in ``zone``."""
    return wallclock(ts, zone).cast("date")


def ntz_micros(ntz: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time."""
    return F.timestamp_diff("MICROSECOND", _epoch(), ntz)


def wallclock_to_micros(ntz: Column, zone: str) -> Column:
    """Epoch microseconds of the instant at which ``zone`` shows ``ntz``."""
    return ntz_micros(F.convert_timezone(F.lit(zone), F.lit("UTC"), ntz))


def truncate_millis(ntz: Column) -> Column:
    """Drop sub-millisecond digits of a wall-clock time."""
    micros = ntz_micros(ntz)
    secs = (F.floor(micros / F.lit(1000)).cast("decimal(20,0)") / F.lit(1000)).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs)


def day_string(day: Column) -> Column:
    """A date as ``YYYY-MM-DD``."""
    return day.cast("string")


def date_parts(ts: Column) -> tuple[Column, Column, Column]:
    """Partition keys of a bar time: integer year, two-digit month and day."""
    return (
        F.year(ts),
        F.lpad(F.month(ts).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(ts).cast("string"), 2, "0"),
    )
