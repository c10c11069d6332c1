"""Estimate meter tariffs from fares using least-squares regression."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop

from rainfare.operators.questions import (
    TYPICAL_DISTANCE_FILTER,
    TYPICAL_DURATION_FILTER,
)
from rainfare.operators.stats import has_multiple_values

METERED_RATE_CODE = 1

# Distance and duration are treated as collinear when 1 - r^2 is within floating-point noise.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame, *keys: str) -> DataFrame:
    """Fit `fare = base_fare + per_distance * distance + per_minute * minutes` by least squares for each key.

    The normal equations are solved from centred moments, so all keys are fitted in one aggregation.
    The coefficients and `rmse` are null where there is no unique solution.
    """
    moments = (
        trips.selectExpr(
            *keys,
            "trip_distance AS d",
            "trip_duration_minutes AS t",
            "fare_amount AS f",
        )
        .groupBy(*keys)
        .agg(
            count("*").alias("nb_trips"),
            *(avg(name).alias(f"mean_{name}") for name in "dtf"),
            *(
                covar_pop(*pair).alias(pair)
                for pair in ("dd", "dt", "tt", "df", "tf", "ff")
            ),
            (has_multiple_values("d") & has_multiple_values("t")).alias("both_vary"),
        )
    )
    is_full_rank = f"nb_trips >= 3 AND both_vary AND dd * tt - dt * dt > {_COLLINEARITY_TOLERANCE} * dd * tt"
    slopes = moments.selectExpr(
        "*", f"if({is_full_rank}, dd * tt - dt * dt, NULL) AS determinant"
    ).selectExpr(
        "*",
        "(df * tt - tf * dt) / determinant AS per_distance",
        "(tf * dd - df * dt) / determinant AS per_minute",
    )
    return slopes.selectExpr(
        *keys,
        "nb_trips",
        "mean_f - per_distance * mean_d - per_minute * mean_t AS base_fare",
        "per_distance",
        "per_minute",
        "sqrt(abs(ff - per_distance * df - per_minute * tf)) AS rmse",
    )


def monthly_tariffs(trips: DataFrame) -> DataFrame:
    """Fit the metered tariff for each source month, using trips of typical distance and duration."""
    metered = trips.filter(col("rate_code_id") == METERED_RATE_CODE)
    return fit_tariffs(
        metered.filter(TYPICAL_DISTANCE_FILTER).filter(TYPICAL_DURATION_FILTER),
        "source_month",
    )
