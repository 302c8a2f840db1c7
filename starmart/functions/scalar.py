"""Scalar column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_default(c: Column | str, value) -> Column:
    """Replace NULL with a constant default ('unknown', 0, false, ...)."""
    return F.coalesce(_c(c), F.lit(value))


def line_total(a: Column | str, b: Column | str) -> Column:
    """Sum of two amounts; NULL when either is NULL."""
    return _c(a) + _c(b)


def date_key(d: Column | str) -> Column:
    """Calendar date as the integer yyyyMMdd."""
    d = F.to_date(_c(d))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d: Column | str) -> dict[str, Column]:
    """Day of month, month, quarter and year of a date."""
    d = _c(d)
    return {
        "day": F.dayofmonth(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "year": F.year(d),
    }


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(_c(d), "EEEE")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday (Spark numbers Sunday 1 and Saturday 7)."""
    return F.dayofweek(_c(d)).isin(1, 7)


def delivery_days(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the start date to the end date; negative allowed."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))


def haversine_km(lat1, lng1, lat2, lng2) -> Column:
    """Great-circle distance in km between two points given in degrees (NULL if a coordinate is)."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lng2)) - F.radians(_c(lng1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(a > 1, 1.0).otherwise(a)))


def nulls_first(cols) -> list[Column]:
    """Ascending, NULL-first sort expressions for the given columns."""
    return [_c(c).asc_nulls_first() for c in cols]
