"""Expected pickups per zone and hour: a weekly profile, a forecast based on it, and a baseline for alerts.

Trips are aggregated by `hourly_pickups` first, so downstream data size is bounded by the number of zones and hours.
"""

from __future__ import annotations

from calendar import monthrange
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    try_divide,
    when,
)
from pyspark.sql.types import DateType

from rainfare.frames import create_local_df
from rainfare.functions.times import (
    day_range,
    hour_start,
    month_label,
    timestamp_ntz_literal,
)
from rainfare.functions.trips import PICKUP
from rainfare.operators.stats import fill_missing_counts
from rainfare.operators.weather_effects import compute_hourly_categories
from rainfare.schemas import INT, TEXT, build_schema
from rainfare.sources.scratch import broadcast_if_small, materialize

HOURS_PER_WEEK = 168
# Training counts are capped at this many standard deviations above the mean of the same hour in the other weeks.
ONE_OFF_DEVIATIONS = 10.0

# Prior strength: the number of trips a zone needs before its own seasonality outweighs the region's.
_PRIOR_TRIPS_PER_HOUR_OF_DAY = 5.0
_PRIOR_TRIPS_PER_HOUR_OF_WEEK = 50.0
# The rate assumed for a zone or hour without any history.
_MIN_EXPECTED_TRIPS = 0.05

# Maps each `period` name to its training days, so that a single job can fit one profile per period.
TrainingDays = Mapping[str, list[date]]


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Count trips (`nb_trips`) per non-null zone and `hour_start`, adding `hour_of_week` counted from Monday."""
    trips_with_hour = trips.filter("pu_location_id IS NOT NULL").withColumn(
        "hour_start", hour_start(col(PICKUP))
    )
    counts = trips_with_hour.groupBy("pu_location_id", "hour_start").agg(
        count("*").alias("nb_trips")
    )
    return materialize(_with_hour_of_week(counts))


def cap_demand_outliers(
    pickups: DataFrame, training_days: TrainingDays, one_off_deviations: float
) -> DataFrame:
    """Return the `hourly_pickups` of each `period`'s days, capping one-off spikes so they aren't learned as recurring.

    The standard deviation is computed from the other weeks (leave-one-out), with Poisson noise as a lower bound.
    """
    slot_window = Window.partitionBy("period", "pu_location_id", "hour_of_week")
    trip_count = col("nb_trips").cast("double")

    def leave_one_out_mean(value: Column) -> Column:
        return try_divide(
            F.sum(value).over(slot_window) - value, col("occurrences") - 1
        )

    history = _with_occurrences(
        _join_training_periods(pickups, training_days), training_days
    )
    history = history.withColumns(
        {
            "mean": leave_one_out_mean(trip_count),
            "square": leave_one_out_mean(trip_count * trip_count),
        }
    )
    upper_bound = col("mean") + one_off_deviations * expr(
        "sqrt(greatest(square - mean * mean, mean + 1))"
    )
    key_columns = ["period", "pu_location_id", "hour_start", "hour_of_week"]
    return materialize(
        history.select(*key_columns, least(trip_count, upper_bound).alias("nb_trips"))
    )


def weekly_profile(history: DataFrame, training_days: TrainingDays) -> DataFrame:
    """Estimate the pickup `rate` per `period` and zone for each of the 168 hours of the week.

    Each zone starts from the regional weekly profile scaled to its trip volume. This is adjusted using the zone's own
    counts, first by hour of day and then by hour of week, with shrinkage toward the prior estimate when counts are low.
    """
    zone_keys = ["period", "pu_location_id"]
    slot_keys = ["period", "hour_of_week"]
    counts = history.groupBy(*zone_keys, "hour_of_week").agg(
        F.sum("nb_trips").alias("seen")
    )
    share = expr(
        "sum(nb_trips) / sum(sum(nb_trips)) OVER (PARTITION BY period) AS share"
    )
    zone_window = Window.partitionBy(*zone_keys)
    hour_of_day_window = Window.partitionBy(*zone_keys, col("hour_of_week") % 24)
    observed, fitted = col("seen"), col("fitted")

    def adjust_estimate(actual: Column, predicted: Column, prior: float) -> Column:
        return fitted * (actual + prior) / (predicted + prior)

    hour_of_day_totals = (
        F.sum(observed).over(hour_of_day_window),
        F.sum(fitted).over(hour_of_day_window),
    )
    rate = coalesce(try_divide(fitted, col("occurrences")), lit(0.0))
    return (
        _with_occurrences(
            fill_missing_counts(
                counts, zone_keys, "hour_of_week", range(HOURS_PER_WEEK)
            ),
            training_days,
        )
        .join(broadcast(history.groupBy(slot_keys).agg(share)), slot_keys, "left")
        .withColumn(
            "fitted", F.sum(observed).over(zone_window) * coalesce("share", lit(0.0))
        )
        .withColumn(
            "fitted", adjust_estimate(*hour_of_day_totals, _PRIOR_TRIPS_PER_HOUR_OF_DAY)
        )
        .withColumn(
            "fitted", adjust_estimate(observed, fitted, _PRIOR_TRIPS_PER_HOUR_OF_WEEK)
        )
        .select(*zone_keys, "hour_of_week", rate.alias("rate"))
    )


def forecast_week(
    trips: DataFrame,
    first_day: date,
    last_day: date,
    recent_weeks: int = 3,
    one_off_deviations: float = ONE_OFF_DEVIATIONS,
) -> DataFrame:
    """Return forecast and actual pickups per zone for each hour of the week after `last_day`.

    The forecast is the `weekly_profile` of the given date range, scaled to regional demand in the most recent
    weeks. Later trips are only used to populate `actual_trips`.
    """
    days = day_range(first_day, last_day)
    forecast_days = day_range(last_day, last_day + timedelta(weeks=1))[1:]
    pickups = hourly_pickups(trips)
    training_days = {"next week": days}
    history = cap_demand_outliers(pickups, training_days, one_off_deviations)
    demand_ratio = _recent_demand_ratio(history, days, days[-7 * recent_weeks :])
    hours_ahead = pmod(
        col("hour_of_week") - forecast_days[0].weekday() * 24, HOURS_PER_WEEK
    )
    forecast_hour = (
        timestamp_ntz_literal(datetime.combine(forecast_days[0], time()))
        + expr("INTERVAL '1' HOUR") * hours_ahead
    )
    return (
        weekly_profile(history, training_days)
        .join(
            pickups.filter(_in_date_range(forecast_days)),
            ["pu_location_id", "hour_of_week"],
            "left",
        )
        .select(
            "pu_location_id",
            forecast_hour.alias("hour_start"),
            coalesce("nb_trips", lit(0)).alias("actual_trips"),
            (col("rate") * demand_ratio).alias("forecast_trips"),
        )
    )


@dataclass(frozen=True)
class DemandBaseline:
    """Expected demand per zone and hour: the `weekly_profile` rate times a factor for that hour's weather.

    Each month has its own profile and factors to avoid data leakage: no month is scored by a baseline trained on it.
    """

    profile: DataFrame
    weather: DataFrame

    @classmethod
    def learn(
        cls,
        zone_hours: DataFrame,
        observations: DataFrame,
        training_months: Mapping[str, Collection[str]],
        one_off_deviations: float = ONE_OFF_DEVIATIONS,
    ) -> DemandBaseline:
        """Fit a baseline for each month in `training_months` from its listed months' `nb_trips` per zone and hour.

        A weather category's factor is the ratio of regional demand during its hours to the average demand for the
        same hours of the week.
        """
        training_days = {
            month: [
                day for train_month in months for day in _days_in_month(train_month)
            ]
            for month, months in training_months.items()
        }
        history = cap_demand_outliers(
            _with_hour_of_week(zone_hours), training_days, one_off_deviations
        )
        regional_demand = history.groupBy("period", "hour_start").agg(
            F.sum("nb_trips").alias("nb_trips")
        )
        hourly_weather = materialize(
            compute_hourly_categories(observations).withColumnRenamed(
                "local_hour", "hour_start"
            )
        )
        factors = (
            _with_hour_of_week(_join_training_periods(hourly_weather, training_days))
            .join(regional_demand, ["period", "hour_start"], "left")
            .fillna({"nb_trips": 0})
            .withColumn(
                "usual",
                avg("nb_trips").over(Window.partitionBy("period", "hour_of_week")),
            )
            .groupBy("period", "weather_category")
            .agg(try_divide(F.sum("nb_trips"), F.sum("usual")).alias("factor"))
        )
        weather = _with_month_period(hourly_weather).join(
            factors, ["period", "weather_category"], "left"
        )
        weather = weather.select("hour_start", "weather_category", "factor")
        return cls(
            broadcast_if_small(weekly_profile(history, training_days)),
            broadcast_if_small(weather),
        )

    def with_expected_trips(self, zone_hours: DataFrame) -> DataFrame:
        """Add `weather_category` and `expected_trips` to rows with `pu_location_id` and `hour_start`."""
        return (
            _with_month_period(_with_hour_of_week(zone_hours))
            .join(self.profile, ["period", "pu_location_id", "hour_of_week"], "left")
            .join(self.weather, "hour_start", "left")
            .withColumn(
                "expected_trips",
                expr(f"greatest(rate * coalesce(factor, 1), {_MIN_EXPECTED_TRIPS})"),
            )
        )


def _with_hour_of_week(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "hour_of_week", expr("weekday(hour_start) * 24 + hour(hour_start)")
    )


def _with_month_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", month_label(col("hour_start")))


def _in_date_range(days: list[date]) -> Column:
    return col("hour_start").cast("date").between(days[0], days[-1])


def _broadcast_calendar(spark: SparkSession, rows: list[tuple], **columns) -> DataFrame:
    return broadcast(create_local_df(spark, rows, build_schema(period=TEXT, **columns)))


def _join_training_periods(df: DataFrame, training_days: TrainingDays) -> DataFrame:
    """Join each row to every `period` whose training days include its date."""
    period_days = [
        (period, day) for period in training_days for day in training_days[period]
    ]
    with_day = df.withColumn("day", col("hour_start").cast("date"))
    return with_day.join(
        _broadcast_calendar(df.sparkSession, period_days, day=DateType()), "day"
    )


def _with_occurrences(df: DataFrame, training_days: TrainingDays) -> DataFrame:
    """Add `occurrences`: the number of times the row's hour of week occurs in its period's training days."""
    counts = Counter(
        (period, day.weekday())
        for period in training_days
        for day in training_days[period]
    )
    weekdays = _broadcast_calendar(
        df.sparkSession,
        [(*key, n) for key, n in counts.items()],
        weekday=INT,
        occurrences=INT,
    )
    return df.withColumn("weekday", expr("hour_of_week DIV 24")).join(
        weekdays, ["period", "weekday"], "left"
    )


def _recent_demand_ratio(
    history: DataFrame, days: list[date], recent_days: list[date]
) -> float:
    """Return the smoothed ratio of the region's recent daily demand to its average over all days."""
    total, recent = history.agg(
        F.sum("nb_trips"), F.sum(when(_in_date_range(recent_days), col("nb_trips")))
    ).first()
    expected = (total or 0) * len(recent_days) / len(days)
    return ((recent or 0) + _PRIOR_TRIPS_PER_HOUR_OF_WEEK) / (
        expected + _PRIOR_TRIPS_PER_HOUR_OF_WEEK
    )


def _days_in_month(month: str) -> list[date]:
    first_day = date.fromisoformat(f"{month}-01")
    return day_range(
        first_day, first_day.replace(day=monthrange(first_day.year, first_day.month)[1])
    )
