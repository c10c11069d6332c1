"""Rounding functions for reports and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, rint, when

_ROUNDING_SCALE = 9


def round_float_noise(value: Column | str) -> Column:
    """Round off the trailing digits of a floating-point sum, which depend on summation order."""
    return F.round(value, _ROUNDING_SCALE)


def round_half_away(value: Column | str, places: int = 2) -> Column:
    """Round ties away from zero, including ties obscured by floating-point error, such as 2.3449999999999998."""
    return F.round(round_float_noise(value), places)


def round_half_even(value: Column | str, places: int = 2) -> Column:
    """Round ties to even (banker's rounding)."""
    return bround(round_float_noise(value), places)


def cents(dollars: Column) -> Column:
    """Convert dollars to integer cents, rounding ties away from zero.

    Decimal rounding is slow, so it is only used for amounts near a half-cent boundary.
    """
    scaled = dollars * 100
    nearest = rint(scaled)
    rounded = when(F.abs(scaled - nearest) < 0.49, nearest).otherwise(
        rint(F.round(dollars, 2) * 100)
    )
    return rounded.try_cast("bigint")
