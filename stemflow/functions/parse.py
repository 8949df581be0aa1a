"""Lenient parsing of typed-in cell text and source date strings.

Under ANSI mode a bad cast raises; these helpers use the ``try_`` forms so a
bad value becomes NULL and can be reported instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_ONLY = r"\A\d{4}-\d{2}-\d{2}\z"
_DATE_TIME = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"
_NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty or all-space text."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def number_text(c: Column | str) -> Column:
    """Numeric value of trimmed text as double ('12500.0' gives 12500.0), else NULL.

    Texts such as 'NaN', 'Infinity' or '7d' are not numbers a sheet means, so they give NULL.
    """
    text = F.trim(_col(c))
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def integer_text(c: Column | str) -> Column:
    """Integer value of trimmed text, else NULL ('2024' gives 2024, 'NA' NULL)."""
    return F.trim(_col(c)).try_cast("int")


def source_timestamp(c: Column | str) -> Column:
    """Parse 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss' into a zone-less timestamp.

    The text must have one of the two shapes and name a real date and time;
    anything else gives NULL. Fields are read by position and assembled
    without any time zone, so no session setting can shift or reject a value.
    """
    c = _col(c)
    shaped = c.rlike(_DATE_ONLY) | c.rlike(_DATE_TIME)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    has_time = c.rlike(_DATE_TIME)
    hour = F.when(has_time, part(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, part(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, part(18, 2)).otherwise(F.lit(0))
    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), hour, minute, second)
    return F.when(shaped, made)


def parse_flag(c: Column | str) -> Column:
    """True unless the text is non-blank and yields no timestamp."""
    return is_blank(c) | source_timestamp(c).isNotNull()
