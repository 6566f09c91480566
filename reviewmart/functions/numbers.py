"""Numeric expressions for ratings and prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewmart.functions.parsing import parse_number

MIN_RATING = 1
MAX_RATING = 5
# Ratings below this round to one or two stars.
LOW_RATING_THRESHOLD = 2.5

_LONG_RANGE = 2.0**63


def whole_stars(rating: Column) -> Column:
    """Round a rating to an integer, half away from zero; null if NaN or outside the bigint range."""
    in_long_range = (rating >= -_LONG_RANGE) & (rating < _LONG_RANGE)
    return F.when(in_long_range, F.round(rating).try_cast("bigint"))


def in_rating_range(rating: Column) -> Column:
    """Return whether a rating is between one and five stars, inclusive."""
    return rating.between(MIN_RATING, MAX_RATING)


def to_hundredths(rating: Column) -> Column:
    """Scale a rating to a whole number of hundredths of a star.

    Integer-valued doubles sum exactly up to 2**53, which is over ten trillion ratings, so the sum
    does not depend on row order. Unlike integers, they cannot overflow.
    """
    return F.round(rating * 100.0)


def mean_of_hundredths(total: Column, count: Column) -> Column:
    """Return the mean in stars, rounded half away from zero to two places; null if ``count`` is 0.

    In hundredths, a tie ends in .5, which a double represents exactly. Rounding the mean in stars
    instead could round 2.665 up or down because of floating-point error.
    """
    return F.round(F.try_divide(total, count)) / 100


def clip_estimate(estimate: Column, low: float, high: float) -> Column:
    """Clip an estimate to ``[low, high]``, defaulting to the midpoint if it is null."""
    value = F.coalesce(estimate, F.lit((low + high) / 2))
    return F.least(F.greatest(value, F.lit(float(low))), F.lit(float(high)))


def clean_price(price: Column) -> Column:
    """Return the absolute value of a price, or 0 if it is null. Parsed prices are always finite."""
    return F.coalesce(F.abs(price), F.lit(0.0))


def recover_price(text: Column) -> Column:
    """Parse a price such as ``$1,299.50`` from its digits and decimal points; 0 if unparseable."""
    return clean_price(parse_number(F.regexp_replace(text, "[^0-9.]+", "")))
