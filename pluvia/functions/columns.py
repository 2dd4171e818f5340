"""Column expressions: dates, codes, scaling and the split hash.

Everything here is a built-in Spark expression, so it stays inside whole-stage code
generation and never calls into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in the catalogue: optional sign, digits with an optional
# fraction (or a bare fraction) and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(date: Column | str = "date") -> Column:
    """Year of a ``yyyyMMdd`` integer, ``floor(date / 10000)``, with no calendar check."""
    return F.floor(_col(date) / F.lit(10000)).cast("int")


def month_of(date: Column | str = "date") -> Column:
    """Month of a ``yyyyMMdd`` integer, ``floor(date / 100) mod 100``, with no calendar check."""
    return F.pmod(F.floor(_col(date) / F.lit(100)), F.lit(100)).cast("int")


def country_code(station: Column | str = "station") -> Column:
    """Country code of a station: the first two characters of its id."""
    return F.substring(_col(station), 1, 2)


def is_decimal(token: Column | str) -> Column:
    """True when a text token is a plain decimal number (no ``NaN``, hex or type suffix)."""
    return _col(token).rlike(DECIMAL_PATTERN)


def min_max_scaled(x: Column | str, lo, hi, scale) -> Column:
    """``(x - lo) / (hi - lo) * scale``, unclipped; 0 when ``hi == lo``; NULL stays NULL.

    ``lo``, ``hi`` and ``scale`` may be Python numbers or columns.
    """
    x = _col(x)
    lo, hi, scale = (v if isinstance(v, Column) else F.lit(float(v)) for v in (lo, hi, scale))
    return (F.when(x.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.0))
            .otherwise((x - lo) / (hi - lo) * scale))


def unscaled(p: Column | str, lo, hi, scale) -> Column:
    """Inverse of :func:`min_max_scaled`: ``p / scale * (hi - lo) + lo``."""
    p = _col(p)
    lo, hi, scale = (v if isinstance(v, Column) else F.lit(float(v)) for v in (lo, hi, scale))
    return p / scale * (hi - lo) + lo


def split_hash(station: Column | str = "station", yy: Column | str = "yy", seed: int = 0) -> Column:
    """Stable split hash of a station-year.

    The first eight hex digits of ``md5('station|yy|seed')`` read as an unsigned 32-bit
    integer. It depends only on the key, so the split does not change with partitioning.
    """
    key = F.concat_ws("|", _col(station), _col(yy).cast("string"), F.lit(str(seed)))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint")
