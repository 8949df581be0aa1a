"""Date keys, hours and ISO-week arithmetic.

Column functions stay JVM-side (no Python per row). The plain-Python helpers
compute run windows once on the driver, so scans get literal bounds that the
Parquet reader can use to skip row groups.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(value: datetime | date | Column) -> Column:
    """A zone-less timestamp literal, built from text so no time zone can shift it."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_key(d: ColumnOrName) -> Column:
    """Date as a ``yyyyMMdd`` integer (20240115)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def hour_of(ts: ColumnOrName) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_col(ts)).cast("int")


def hour_start(ts: ColumnOrName) -> Column:
    """Wall-clock timestamp truncated to the hour, kept zone-less."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def iso_year(d: ColumnOrName) -> Column:
    """ISO-8601 week-numbering year (2024-12-30 belongs to 2025)."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def iso_week(d: ColumnOrName) -> Column:
    """ISO-8601 week number, 1 to 53."""
    return F.weekofyear(_col(d)).cast("int")


def in_iso_year(d: ColumnOrName, year: int) -> Column:
    """Whether a date lies in an ISO year, as a range of literal dates that a scan can skip by."""
    first, after = date.fromisocalendar(year, 1, 1), date.fromisocalendar(year + 1, 1, 1)
    return _col(d).between(F.lit(first), F.lit(after - timedelta(days=1)))


def week_monday(d: ColumnOrName) -> Column:
    """Monday of the ISO week holding the date."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def week_thursday(d: ColumnOrName) -> Column:
    """Thursday of the ISO week; it decides the week's year and month."""
    return F.date_add(week_monday(d), 3)


def working_day(ts: ColumnOrName, start_hour: int = 6) -> Column:
    """Working day of a timestamp when the working day starts at ``start_hour``."""
    return F.to_date(_col(ts) - F.make_dt_interval(F.lit(0), F.lit(start_hour)))


# Driver-side window arithmetic -------------------------------------------------

def py_date_key(d: date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def monday_of(d: date) -> date:
    return d - timedelta(days=d.weekday())


def sunday_of(d: date) -> date:
    return monday_of(d) + timedelta(days=6)


def lookback_lower_bound(run_ts: datetime, lookback: timedelta = timedelta(minutes=10)) -> datetime:
    """Start of the hourly job's extract window.

    The start of the hour holding ``run_ts - lookback``; when that instant lies
    on an earlier day than ``run_ts``, midnight of that earlier day instead, so
    the first run after midnight re-reads the whole previous day.
    """
    back = run_ts - lookback
    floor = back.replace(minute=0, second=0, microsecond=0)
    if back.date() < run_ts.date():
        return datetime.combine(back.date(), datetime.min.time())
    return floor


def week_aligned_range(first: datetime | date, last: datetime | date) -> tuple[date, date]:
    """Widen two instants to the Monday of the first's ISO week and the Sunday of the last's."""
    d1 = first.date() if isinstance(first, datetime) else first
    d2 = last.date() if isinstance(last, datetime) else last
    lo, hi = min(d1, d2), max(d1, d2)
    return monday_of(lo), sunday_of(hi)


def spreadsheet_serial_timestamp(serial: ColumnOrName) -> Column:
    """Spreadsheet day serial (days since 1899-12-30, fraction is time of day) as a timestamp."""
    micros = (_col(serial).cast("double") * F.lit(86_400_000_000.0)).cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, wall_clock(datetime(1899, 12, 30)))
