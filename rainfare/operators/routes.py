"""Route analytics, where a route is a directed pair of pickup and drop-off zones.

Durations are whole seconds below five hours, so exact quantiles need at most 18,000 frequency counts per route,
regardless of trip volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, when

from rainfare.functions.trips import PICKUP, duration_seconds
from rainfare.operators import stats
from rainfare.operators.lookup import join_lookup
from rainfare.operators.totals import mean_from_totals, sums_and_counts
from rainfare.sources.scratch import JoinSide

ROUTE_KEYS = ["pu_location_id", "do_location_id"]


def filter_known_routes(trips: DataFrame) -> DataFrame:
    """Keep trips with non-null pickup and drop-off zones and add `duration_seconds`."""
    route_trips = trips.filter(
        "pu_location_id IS NOT NULL AND do_location_id IS NOT NULL"
    )
    return route_trips.withColumn("duration_seconds", duration_seconds())


def count_trips_by_route(trips: DataFrame) -> DataFrame:
    """Count the trips on each route as `nb_trips`."""
    return (
        filter_known_routes(trips).groupBy(ROUTE_KEYS).agg(count("*").alias("nb_trips"))
    )


def find_top_routes(trips: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each pickup zone's `top_n` destinations by trip count, with median duration and mean total amount.

    Routes are ranked first, so that durations are shuffled only for the top routes.
    """
    zone_window = Window.partitionBy("pu_location_id")
    rank_columns = {
        "row_rank": row_number().over(
            zone_window.orderBy(desc("nb_trips"), "do_location_id")
        ),
        "zone_share": col("nb_trips") / F.sum("nb_trips").over(zone_window),
    }
    top_routes = JoinSide.store(
        count_trips_by_route(trips)
        .withColumns(rank_columns)
        .filter(col("row_rank") <= top_n)
    )
    duration_counts = (
        join_lookup(
            filter_known_routes(trips),
            top_routes,
            ROUTE_KEYS,
            spread_by=PICKUP,
            how="left_semi",
        )
        .groupBy(*ROUTE_KEYS, "duration_seconds")
        .agg(count("*").alias("count"), *sums_and_counts(["total_amount"]))
    )
    route_stats = (
        stats.with_sorted_positions(duration_counts, ROUTE_KEYS, "duration_seconds")
        .groupBy(ROUTE_KEYS)
        .agg(
            (stats.exact_quantile("duration_seconds", 0.5) / 60).alias(
                "median_minutes"
            ),
            mean_from_totals("total_amount").alias("avg_ticket"),
        )
    )
    return route_stats.join(top_routes.rows, ROUTE_KEYS).select(
        "pu_location_id",
        "row_rank",
        "do_location_id",
        "nb_trips",
        "zone_share",
        "median_minutes",
        "avg_ticket",
    )


def find_route_duration_outliers(
    trips: DataFrame, min_trips: int = 10, iqr_multiplier: float = 3.0
) -> DataFrame:
    """Return trips whose duration is more than `iqr_multiplier` IQRs outside their route's quartiles."""
    durations = filter_known_routes(trips).select(
        *ROUTE_KEYS, PICKUP, "duration_seconds"
    )
    quartiles = stats.exact_quantiles(
        durations,
        ROUTE_KEYS,
        "duration_seconds",
        {"q1_seconds": 0.25, "q3_seconds": 0.75},
    )
    eligible_routes = quartiles.filter(col("count") >= min_trips).drop("count")
    seconds = col("duration_seconds")
    q1 = col("q1_seconds")
    q3 = col("q3_seconds")
    margin = (q3 - q1) * iqr_multiplier
    outlier_side = when(seconds > q3 + margin, "slow").when(
        seconds < q1 - margin, "fast"
    )
    with_quartiles = join_lookup(
        durations, eligible_routes, ROUTE_KEYS, spread_by=PICKUP, how="inner"
    )
    return with_quartiles.withColumn("side", outlier_side).filter("side IS NOT NULL")


def build_route_edges(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return inter-zone routes with at least `min_trips` trips, with their lower median duration as `seconds`."""
    inter_zone_trips = filter_known_routes(trips).filter(
        "pu_location_id != do_location_id"
    )
    duration_counts = inter_zone_trips.groupBy(*ROUTE_KEYS, "duration_seconds").count()
    lower_median = stats.value_at("duration_seconds", expr("(group_size - 1) DIV 2"))
    return (
        stats.with_sorted_positions(duration_counts, ROUTE_KEYS, "duration_seconds")
        .filter(col("group_size") >= min_trips)
        .groupBy(ROUTE_KEYS)
        .agg(lower_median.alias("seconds"))
    )
