"""Per-trip models that predict duration and the probability of a generous tip.

The models are additive: a trip's score sums one effect per categorical factor, such as pickup zone. Factors are
fitted sequentially, each with one aggregation over the residuals of the previous ones. A model is saved as one
small, queryable table of effects per factor, and scoring joins those tables.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rainfare.functions.times import hour_start
from rainfare.functions.trips import PICKUP
from rainfare.operators.lookup import join_lookup
from rainfare.operators.questions import (
    TYPICAL_DISTANCE_FILTER,
    TYPICAL_DURATION_FILTER,
    TYPICAL_TIP_FILTER,
)
from rainfare.operators.weather_effects import compute_hourly_categories
from rainfare.schemas import DOUBLE, build_schema
from rainfare.sources.scratch import JoinSide, broadcast_if_small, materialize
from rainfare.sources.storage import Location


def with_hourly_weather(trips: DataFrame, observations: DataFrame) -> DataFrame:
    """Add the `weather_category` for each trip's actual pickup hour, or null if there is none."""
    hourly_weather = broadcast_if_small(compute_hourly_categories(observations))
    return trips.withColumn("local_hour", hour_start(col(PICKUP))).join(
        hourly_weather, "local_hour", "left"
    )


@dataclass(frozen=True)
class TripModel:
    """An additive model defined by SQL expressions over the output of `with_hourly_weather`."""

    applies_to: str
    label: str
    # Initial score before any effects are added, and the fallback when there is no training data.
    base_score: str
    # Non-null level expression for each factor, in fitting order.
    factors: Mapping[str, str]
    # Aggregate over `label` and `score` that estimates a level's effect, shrunk toward 0 for levels with few trips.
    effect: str
    prediction: str

    def fit(self, trips: DataFrame, model_dir: Location) -> None:
        """Fit the model on trips matching `applies_to` and save the effects to a new directory."""
        features = self._with_levels(trips)
        train_df = materialize(
            features.selectExpr(
                PICKUP, *self.factors, "score", f"{self.label} AS label"
            )
        )
        for factor in self.factors:
            train_df.groupBy(factor).agg(
                F.expr(self.effect).alias("effect")
            ).write.parquet((model_dir / factor).uri)
            train_df = _add_effect(train_df, factor, model_dir)

    def predict(
        self, trips: DataFrame, model_dir: Location, prediction_col: str
    ) -> DataFrame:
        """Return the trips matching `applies_to`, with the saved model's prediction in `prediction_col`."""
        scored = self._with_levels(trips)
        for factor in self.factors:
            scored = _add_effect(scored, factor, model_dir)
        return scored.selectExpr(
            *trips.columns, f"{self.prediction} AS {prediction_col}"
        )

    def _with_levels(self, trips: DataFrame) -> DataFrame:
        level_exprs = (f"{expr} AS {factor}" for factor, expr in self.factors.items())
        return trips.filter(self.applies_to).selectExpr(
            "*", f"{self.base_score} AS score", *level_exprs
        )


def _add_effect(df: DataFrame, factor: str, model_dir: Location) -> DataFrame:
    """Add the factor's saved effect to `score`. Levels unseen during training contribute 0."""
    effects = JoinSide(
        model_dir / factor,
        build_schema(**{factor: df.schema[factor].dataType}, effect=DOUBLE),
    )
    joined = join_lookup(df, effects, factor, spread_by=PICKUP)
    return joined.withColumn("score", F.expr("score + coalesce(effect, 0)")).drop(
        "effect"
    )


_DISTANCE_BAND = "floor(2 * log2(least(trip_distance, 30) + 0.5))"
_WORKDAY_OR_WEEKEND_HOUR = "pickup_hour + if(pickup_day_of_week IN (1, 7), 24, 0)"
_PICKUP_ZONE = "coalesce(pu_location_id, -1)"
_WEATHER = "coalesce(weather_category, 'Unobserved')"

# Predicts duration in minutes from features known at pickup. The score is log duration, so effects are multiplicative.
DURATION_MODEL = TripModel(
    applies_to=f"{TYPICAL_DURATION_FILTER} AND {TYPICAL_DISTANCE_FILTER}",
    label="ln(trip_duration_minutes)",
    base_score="ln(2 + 4 * trip_distance)",
    factors={
        "distance_band": _DISTANCE_BAND,
        "hour": _WORKDAY_OR_WEEKEND_HOUR,
        "pickup_zone": _PICKUP_ZONE,
        "dropoff_zone": "coalesce(do_location_id, -1)",
        "weather": _WEATHER,
    },
    effect="sum(label - score) / (count(*) + 5)",
    prediction="least(greatest(exp(score), 1), 60)",
)

# Predicts the probability of a tip above 15 percent. Limited to card payments, for which tips are recorded. The score
# is the log odds, and each effect is the log ratio of the observed odds to the odds predicted by the current score.
GENEROUS_TIP_MODEL = TripModel(
    applies_to=f"payment_type = 1 AND {TYPICAL_TIP_FILTER}",
    label="tip_percentage > 15",
    base_score="0D",
    factors={
        "distance_band": _DISTANCE_BAND,
        "pickup_zone": _PICKUP_ZONE,
        "hour": _WORKDAY_OR_WEEKEND_HOUR,
        "weather": _WEATHER,
    },
    effect="""ln((count_if(label) + 2) / (sum(1 / (1 + exp(-score))) + 2))
            - ln((count_if(NOT label) + 2) / (sum(1 / (1 + exp(score))) + 2))""",
    prediction="1 / (1 + exp(-score))",
)
