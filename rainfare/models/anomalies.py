"""Anomaly scoring for trips that pass cleaning but look like meter faults or overcharging.

Each trip is compared with typical trips on four signals:

- `pace`: duration relative to distance;
- `fare`: fare relative to the tariff fitted for its rate code;
- `tip`: a tip that is negative, or very large relative to the fare;
- `total`: the amount by which the total exceeds the itemized charges, treating null charges as 0.

Deviations are robust z-scores: the standard deviation is estimated from deciles, so outliers don't inflate it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    lit,
    posexplode,
    when,
)

from rainfare.functions.trips import PICKUP
from rainfare.models.tariff import fit_tariffs
from rainfare.operators.cleaning import clean_trips
from rainfare.operators.lookup import join_lookup
from rainfare.operators.stats import exact_quantiles
from rainfare.operators.trip_audits import CHARGE_COLUMNS

SIGNALS = ("pace", "fare", "tip", "total")
ANOMALY_THRESHOLD = 6.0

_MIN_TRIPS_PER_TARIFF = 30
# Clipping bound, well outside the typical range of every measure.
_MAX_ABS_MEASURE = 100
# Interdecile range of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.563
# Meters charge in increments, so a relative deviation from the tariff this small is just noise.
_FARE_TOLERANCE = 0.05

# Log-scale distance bands, two per doubling. The last is open-ended, so extreme distances never get their own baseline.
_DISTANCE_BAND = "CAST(least(floor(2 * log2(trip_distance + 0.5)), 8) AS INT)"
_ITEMIZED_TOTAL = " + ".join(f"coalesce({name}, 0)" for name in CHARGE_COLUMNS)

# Measures standardized per distance band, as (SQL expression, minimum spread).
_MEASURES = {
    "pace": ("log1p(trip_duration_minutes) - ln(trip_distance + 0.5)", 0.1),
    "price": ("ln(fare_amount) - log1p(trip_distance)", 0.1),
    "tip": ("log1p(abs(tip_amount) / fare_amount)", 0.1),
    "total": (f"rint(100 * (total_amount - ({_ITEMIZED_TOTAL}))) / 100", 0.5),
}


def score_trips(
    raw_trips: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Clean the raw trips and add `expected_fare` and a signed `<signal>_score` for each of `SIGNALS`.

    `anomaly_score` is the largest absolute score, and `is_anomaly` is true when it reaches the threshold.
    `main_signal` is the signal with that score, or `pace` whenever pace is anomalous, since a faulty clock or
    odometer also distorts the fare. A signal with missing inputs scores 0.
    """
    # The fact table has no airport fee, although totals include it.
    trips = clean_trips(raw_trips, keep=["airport_fee"])
    standardized = _with_z_scores(trips).withColumn(
        "tariff", F.expr("coalesce(rate_code_id, -1)")
    )
    inliers = standardized.filter(
        f"abs(pace_z) < {threshold} AND abs(price_z) < {threshold}"
    )
    tariffs = fit_tariffs(inliers, "tariff").filter(
        col("nb_trips") >= _MIN_TRIPS_PER_TARIFF
    )
    with_expected_fare = join_lookup(
        standardized, tariffs, "tariff", spread_by=PICKUP
    ).withColumn(
        "expected_fare",
        F.expr(
            "base_fare + per_distance * trip_distance + per_minute * trip_duration_minutes"
        ),
    )
    fare_spread = f"hypot(try_divide(rmse, expected_fare), {_FARE_TOLERANCE})"
    score_exprs = {
        "pace": "pace_z",
        "fare": f"coalesce((ln(fare_amount) - ln(expected_fare)) / {fare_spread}, price_z)",
        "tip": f"if(tip_amount < 0, -{threshold} - abs(tip_z), greatest(tip_z, 0))",
        "total": "greatest(total_z, 0)",
    }
    scored = with_expected_fare.selectExpr(
        *trips.columns,
        "expected_fare",
        *(
            f"coalesce({score_exprs[signal]}, 0) AS {signal}_score"
            for signal in SIGNALS
        ),
    )
    abs_scores = {signal: F.abs(f"{signal}_score") for signal in SIGNALS}
    top_signal_cases = [
        when(score == col("anomaly_score"), signal)
        for signal, score in abs_scores.items()
    ]
    return scored.withColumn(
        "anomaly_score", greatest(*abs_scores.values())
    ).withColumns(
        {
            "main_signal": coalesce(
                when(abs_scores["pace"] >= threshold, "pace"), *top_signal_cases
            ),
            "is_anomaly": col("anomaly_score") >= threshold,
        }
    )


def _with_z_scores(trips: DataFrame) -> DataFrame:
    """Add `<measure>_z` for each of `_MEASURES`: a robust z-score around the median of the trip's distance band."""
    measure_exprs = (f"{expr} AS {name}" for name, (expr, _) in _MEASURES.items())
    trip_measures = trips.selectExpr("*", f"{_DISTANCE_BAND} AS band", *measure_exprs)
    z_score_exprs = (
        f"({name} - {name}_median) / greatest({name}_spread, {min_spread}) AS {name}_z"
        for name, (_, min_spread) in _MEASURES.items()
    )
    return join_lookup(
        trip_measures, _compute_band_stats(trip_measures), "band", spread_by=PICKUP
    ).selectExpr(*trips.columns, *z_score_exprs)


def _compute_band_stats(trip_measures: DataFrame) -> DataFrame:
    """Compute each measure's median and spread per band from a histogram of its values rounded to 0.01."""
    values = trip_measures.select(
        "band", posexplode(array(*_MEASURES)).alias("measure", "value")
    ).dropna()
    values = values.withColumn(
        "step",
        F.expr(
            f"CAST(rint(100 * least(greatest(value, -{_MAX_ABS_MEASURE}), {_MAX_ABS_MEASURE})) AS INT)"
        ),
    )
    deciles = exact_quantiles(
        values, ["band", "measure"], "step", {"first": 0.1, "fifth": 0.5, "ninth": 0.9}
    )
    named_deciles = deciles.withColumn("measure", get(lit(list(_MEASURES)), "measure"))
    return (
        named_deciles.groupBy("band")
        .pivot("measure", list(_MEASURES))
        .agg(
            F.expr("max(fifth) / 100 AS median"),
            F.expr(f"max(ninth - first) / 100 / {_INTERDECILE_RANGE_SIGMAS} AS spread"),
        )
    )
