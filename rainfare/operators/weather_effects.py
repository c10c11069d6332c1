"""Weather effects on demand and tips, and accuracy checks for the slot join used to measure them."""

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    dayofweek,
    explode,
    expr,
    grouping,
    hour,
    lit,
    struct,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from rainfare.frames import create_local_df
from rainfare.functions.times import SECONDS_PER_HOUR, hour_start, to_utc_ntz
from rainfare.functions.trips import PICKUP
from rainfare.operators.asof import asof_join
from rainfare.operators.marts import SLOT_KEYS, slot_totals
from rainfare.operators.observations import to_local_time, wall_clock_slot
from rainfare.operators.questions import HAS_WEATHER_FILTER, TYPICAL_TIP_FILTER
from rainfare.schemas import BIGINT, DOUBLE, TEXT, build_schema

TIP_FACTORS = (
    "weather_category",
    "distance_bucket",
    "pickup_hour",
    "payment_label",
    "pu_location_id",
)
DEMAND_FACTORS = ("hour", "weekday", "weather")

_EFFECTS_SCHEMA = build_schema(
    factor=TEXT, factor_level=TEXT, nb_hours=BIGINT, nb_trips=BIGINT, multiplier=DOUBLE
)
_Z_95_PERCENT = 1.96


def slot_pair_counts(trips: DataFrame, observations: DataFrame) -> DataFrame:
    """Count trips, observations, and their total and same-date pairs (as decimals) for each of the 168 slots."""

    def tag_source(df: DataFrame, timestamp: Column, is_trip: bool) -> DataFrame:
        return df.select(
            "pickup_hour",
            timestamp.cast("date").alias("day"),
            lit(is_trip).alias("is_trip"),
        )

    combined = tag_source(trips, col(PICKUP), True).union(
        tag_source(observations, to_utc_ntz("recorded_at"), False)
    )
    hourly_counts = combined.groupBy("pickup_hour", "day").agg(
        expr("count_if(is_trip) AS trips"),
        expr("count_if(NOT is_trip) AS observations"),
    )
    slot_counts = hourly_counts.groupBy(
        "pickup_hour", dayofweek("day").alias("day_of_week")
    ).agg(
        F.sum("trips").alias("nb_trips"),
        F.sum("observations").alias("nb_observations"),
        expr("sum(CAST(trips AS DECIMAL(18)) * observations) AS same_date"),
    )
    all_slots = trips.sparkSession.range(24 * 7, numPartitions=1).selectExpr(
        "CAST(id % 24 AS INT) AS pickup_hour",
        "CAST(id DIV 24 + 1 AS INT) AS day_of_week",
    )
    return (
        all_slots.join(broadcast(slot_counts), SLOT_KEYS, "left")
        .fillna(0)
        .selectExpr(
            *SLOT_KEYS,
            "nb_trips",
            "nb_observations",
            "CAST(nb_trips AS DECIMAL(18)) * nb_observations AS nb_pairs",
            "same_date AS nb_same_date_pairs",
        )
    )


def weekday_shift_impact(trips: DataFrame, slots: DataFrame) -> DataFrame:
    """Count trips by their slot's category and the category they would get if weather data used Sunday = 0."""
    stacked_slots = slots.selectExpr(
        "pickup_hour",
        """stack(2, day_of_week, weather_category, NULL, day_of_week - 1, NULL, weather_category)
           AS (day_of_week, aligned, shifted)""",
    )
    categories = stacked_slots.groupBy(SLOT_KEYS).agg(
        F.max("aligned").alias("aligned_category"),
        F.max("shifted").alias("shifted_category"),
    )
    return (
        slot_totals(trips)
        .join(broadcast(categories), SLOT_KEYS, "left")
        .groupBy("aligned_category", "shifted_category")
        .agg(F.sum("nb_trips").alias("nb_trips"))
        .selectExpr("*", "nb_trips / sum(nb_trips) OVER () AS trip_share")
    )


def with_observed_weather(
    trips: DataFrame, observations: DataFrame, max_age_hours: int = 3
) -> DataFrame:
    """As-of join each trip to the latest observation from any city at most `max_age_hours` before pickup."""
    readings = to_local_time(observations).selectExpr(
        "local_time AS observed_local", "object_path", "temperature", "weather_category"
    )
    tolerance = max_age_hours * SECONDS_PER_HOUR
    return asof_join(
        trips, readings, PICKUP, "observed_local", tolerance, tie_breaker="object_path"
    )


def compute_hourly_categories(observations: DataFrame) -> DataFrame:
    """Return the most frequent category per observed `local_hour`, breaking ties toward more severe weather."""
    local_hour = hour_start(col("local_time")).alias("local_hour")
    category_counts = (
        to_local_time(observations).groupBy(local_hour, "weather_category").count()
    )
    modal_category = F.max(struct("count", "weather_category"))["weather_category"]
    return category_counts.groupBy("local_hour").agg(
        modal_category.alias("weather_category")
    )


def count_trips_by_observed_hour(
    trips: DataFrame, observations: DataFrame
) -> DataFrame:
    """Add each hour's pickup count (`nb_trips`, possibly 0) to the output of `compute_hourly_categories`."""
    demand = trips.groupBy(hour_start(col(PICKUP)).alias("local_hour")).agg(
        count("*").alias("nb_trips")
    )
    return (
        compute_hourly_categories(observations)
        .join(demand, "local_hour", "left")
        .fillna({"nb_trips": 0})
    )


def compute_demand_rate_by_weather(hourly_demand: DataFrame) -> DataFrame:
    """Compute trips per hour for each weather category from the output of `count_trips_by_observed_hour`."""
    return hourly_demand.groupBy("weather_category").agg(
        count("*").alias("nb_hours"),
        F.sum("nb_trips").alias("nb_trips"),
        avg("nb_trips").alias("trips_per_hour"),
        F.max("nb_trips").alias("max_hour_trips"),
    )


def compute_slot_weather_accuracy(
    hourly_demand: DataFrame, slots: DataFrame
) -> DataFrame:
    """Build a confusion matrix of trips by slot category and observed category from `count_trips_by_observed_hour`."""
    with_slot_keys = hourly_demand.withColumns(wall_clock_slot("local_hour"))
    slot_categories = slots.selectExpr(*SLOT_KEYS, "weather_category AS slot_category")
    return (
        with_slot_keys.where("nb_trips > 0")
        .join(broadcast(slot_categories), SLOT_KEYS, "left")
        .groupBy("slot_category", col("weather_category").alias("observed_category"))
        .agg(F.sum("nb_trips").alias("nb_trips"))
        .selectExpr(
            "*",
            "nb_trips / sum(nb_trips) OVER (PARTITION BY slot_category) AS slot_category_share",
        )
    )


def fit_demand_effects(hourly_demand: DataFrame, iterations: int = 30) -> DataFrame:
    """Fit multiplicative hour, weekday and weather effects to the output of `count_trips_by_observed_hour`.

    Uses iterative proportional fitting, which only needs the totals of at most 24 x 7 x 4 cells.
    Spark computes those once, and the iterations run in pandas on the driver.
    """
    levels = (hour("local_hour"), dayofweek("local_hour"), col("weather_category"))
    cells = (
        hourly_demand.groupBy(
            *(
                level.cast("string").alias(name)
                for level, name in zip(levels, DEMAND_FACTORS)
            )
        )
        .agg(count("*").alias("nb_hours"), F.sum("nb_trips").alias("nb_trips"))
        .toPandas()
    )
    multipliers = pd.DataFrame(1.0, index=cells.index, columns=list(DEMAND_FACTORS))
    for factor in DEMAND_FACTORS * iterations:
        exposure = cells["nb_hours"] * multipliers.drop(columns=factor).prod(axis=1)
        level_exposure = exposure.groupby(cells[factor]).transform("sum")
        level_demand = cells.groupby(factor)["nb_trips"].transform("sum")
        multipliers[factor] = (level_demand / level_exposure).where(
            level_exposure != 0, 0.0
        )

    effects = []
    for factor in DEMAND_FACTORS:
        per_level = cells.assign(multiplier=multipliers[factor]).groupby(factor)
        fitted = per_level.agg(
            {"nb_hours": "sum", "nb_trips": "sum", "multiplier": "first"}
        )
        effects += [(factor, *level) for level in fitted.itertuples(name=None)]
    return create_local_df(hourly_demand.sparkSession, effects, _EFFECTS_SCHEMA)


def tip_factor_strength(enriched_trips: DataFrame) -> DataFrame:
    """Compute the share of variance in typical tips explained by each of `TIP_FACTORS` (eta squared), in one scan."""
    factor = coalesce(*(when(grouping(name) == 0, name) for name in TIP_FACTORS))
    level_stats = (
        enriched_trips.where(TYPICAL_TIP_FILTER)
        .groupingSets([[name] for name in TIP_FACTORS], *TIP_FACTORS)
        .agg(
            factor.alias("factor"),
            count("*").alias("trips"),
            avg("tip_percentage").alias("mean"),
            var_pop("tip_percentage").alias("variance"),
            F.min("tip_percentage").alias("least"),
            F.max("tip_percentage").alias("greatest"),
        )
    )
    factor_window = Window.partitionBy("factor")
    grand_mean = F.sum(expr("trips * mean")).over(factor_window) / F.sum("trips").over(
        factor_window
    )
    ss_between = expr("sum(trips * pow(mean - overall, 2))")
    ss_within = expr("sum(trips * variance)")
    eta_squared = when(
        F.min("least") < F.max("greatest"),
        try_divide(ss_between, ss_between + ss_within),
    )
    effect_sizes = (
        level_stats.withColumn("overall", grand_mean)
        .groupBy("factor")
        .agg(
            count("*").alias("nb_levels"),
            F.sum("trips").alias("nb_trips"),
            eta_squared.alias("explained_share"),
        )
    )
    factors = create_local_df(
        enriched_trips.sparkSession,
        [(name,) for name in TIP_FACTORS],
        build_schema(factor=TEXT),
    )
    return factors.join(broadcast(effect_sizes), "factor", "left").fillna(
        {"nb_levels": 0, "nb_trips": 0}
    )


def tip_weather_significance(enriched_trips: DataFrame) -> DataFrame:
    """Run a two-sample z-test on the mean typical tip percentage for each pair of the four weather categories."""
    category_stats = (
        enriched_trips.where(HAS_WEATHER_FILTER)
        .where(TYPICAL_TIP_FILTER)
        .groupBy(col("weather_category").alias("category"))
        .agg(
            count("*").alias("trips"),
            avg("tip_percentage").alias("mean"),
            var_samp("tip_percentage").alias("variance"),
        )
        .where("trips >= 2")
        .select(struct("*").alias("a"))
    )
    following_window = Window.orderBy("a.category").rowsBetween(
        1, Window.unboundedFollowing
    )
    with_following = category_stats.withColumn(
        "others", collect_list("a").over(following_window)
    )
    return (
        with_following.select("a", explode("others").alias("b"))
        .selectExpr(
            "a.category AS category_a",
            "b.category AS category_b",
            "a.trips AS trips_a",
            "b.trips AS trips_b",
            "a.mean - b.mean AS mean_difference",
            "sqrt(a.variance / a.trips + b.variance / b.trips) AS std_error",
        )
        .withColumn(
            "significant", F.abs("mean_difference") > col("std_error") * _Z_95_PERCENT
        )
    )
