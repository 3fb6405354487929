"""Column expressions built from Spark's JVM functions only.

Rates are computed from integer counts in decimal arithmetic, so a rate
such as 2/3 rounds half-up exactly; means of doubles use Spark's ``round``,
which is half-up on the value's shortest decimal form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_MICROS_PER_DAY = 86_400_000_000.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half-up to ``places`` decimals, as a double."""
    return F.round(_c(c), places).cast("double")


def pct(num: Column | str, den: Column | str, places: int = 2) -> Column:
    """``round(100 * num / den, places)`` in exact decimal arithmetic; NULL when den is 0."""
    n = _c(num).cast("decimal(20,0)")
    d = _c(den).cast("decimal(20,0)")
    return F.round(F.try_divide(n * F.lit(100), d), places).cast("double")


def mean_pct(flag: Column | str, places: int = 2) -> Column:
    """Aggregate: 100 × mean of a 0/1 flag over its non-NULL values, rounded; NULL if none."""
    f = _c(flag)
    return pct(F.sum(f), F.count(f), places)


def exact_mean(c: Column | str, places: int = 2, scale: int = 2) -> Column:
    """Aggregate: mean of values that carry ``scale`` decimals, rounded half-up exactly.

    Summing as decimals makes the mean independent of summation order, so a
    tie such as x.xx5 always rounds up.
    """
    v = _c(c).cast(f"decimal(18,{scale})")
    return F.round(F.try_divide(F.sum(v), F.count(v).cast("decimal(20,0)")), places).cast(
        "double")


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional days from ``earlier`` to ``later`` (exact microseconds), NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", _c(earlier), _c(later)) / F.lit(_MICROS_PER_DAY)


def haversine_km(lat1: Column | str, lng1: Column | str, lat2: Column | str,
                 lng2: Column | str, places: int = 2) -> Column:
    """Great-circle distance in km on a sphere of radius 6371, rounded half-up."""
    la1, la2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dlat = la2 - la1
    dlng = F.radians(_c(lng2)) - F.radians(_c(lng1))
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin(dlng / 2), 2)
    return round_half_up(F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a)), places)


def year_filter(year: int | str | None, column: str = "order_purchase_year") -> Column:
    """Equality filter on the purchase year; ``None`` or ``'all'`` keeps every row."""
    if year is None or (isinstance(year, str) and year.lower() == "all"):
        return F.lit(True)
    return F.col(column) == F.lit(int(year))
