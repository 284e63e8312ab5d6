"""Calendar expressions: integer date keys, ISO weekdays, padded names, seasons."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width that month and day names are blank-padded to, the longest English
# names ("September", "Wednesday") being nine characters.
NAME_WIDTH = 9


def local_time(at) -> Column:
    """The date and time ``at`` (a datetime, a date or ISO text; ``None`` is NULL)
    as a timestamp without time zone.  It goes through text: a datetime
    literal would be read in the time zone of the machine that plans the query."""
    return F.lit(None if at is None else str(at)).cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """Date as the integer ``YYYYMMDD``."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date(F.floor(k / 10000).cast("int"),
                       F.pmod(F.floor(k / 100), F.lit(100)).cast("int"),
                       F.pmod(k, F.lit(100)).cast("int"))


def iso_day_of_week(d: Column | str) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def padded_month_name(d: Column | str, pad: bool = True) -> Column:
    """English month name, blank-padded to nine characters unless ``pad`` is off."""
    name = F.date_format(_col(d), "MMMM")
    return F.rpad(name, NAME_WIDTH, " ") if pad else name


def padded_day_name(d: Column | str, pad: bool = True) -> Column:
    """English weekday name, blank-padded to nine characters unless ``pad`` is off."""
    name = F.date_format(_col(d), "EEEE")
    return F.rpad(name, NAME_WIDTH, " ") if pad else name


def quarter_label(d: Column | str) -> Column:
    """``Q1`` ... ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def season_of_month(m: Column | str) -> Column:
    """Meteorological season of a month number: Dec-Feb Winter, Mar-May Spring,
    Jun-Aug Summer, Sep-Nov Autumn."""
    m = _col(m)
    return (F.when(m.isin(12, 1, 2), F.lit("Winter"))
            .when(m.isin(3, 4, 5), F.lit("Spring"))
            .when(m.isin(6, 7, 8), F.lit("Summer"))
            .otherwise(F.lit("Autumn")))


def completed_years(born: Column | str, as_of: Column | str) -> Column:
    """Whole years from ``born`` to ``as_of``: the year difference, less one when
    the anniversary has not come yet.  Negative when born after ``as_of``."""
    born, as_of = _col(born), _col(as_of)
    before = (F.month(as_of) * 100 + F.dayofmonth(as_of)) < (F.month(born) * 100 + F.dayofmonth(born))
    return (F.year(as_of) - F.year(born) - F.when(before, 1).otherwise(0)).cast("int")
