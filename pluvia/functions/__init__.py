"""Column expressions shared by the operators."""

from pluvia.functions.columns import (
    country_code,
    is_decimal,
    min_max_scaled,
    month_of,
    split_hash,
    unscaled,
    year_of,
)

__all__ = [
    "country_code",
    "is_decimal",
    "min_max_scaled",
    "month_of",
    "split_hash",
    "unscaled",
    "year_of",
]
