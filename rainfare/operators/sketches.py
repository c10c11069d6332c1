"""Approximate aggregations using mergeable sketches whose size doesn't grow with the number of trips."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from rainfare.operators.routes import ROUTE_KEYS, filter_known_routes

# 2^14 registers: 8 kB per month, with a standard error below 1 percent.
_HLL_REGISTER_BITS = 14
# Pre-merge frequent-items sketches into this many groups, so that no single task merges all of them.
_MERGE_GROUPS = 256


def estimate_zone_duration_quantiles(
    trips: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate duration percentiles per pickup zone, each within `rank_error` of its true rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    zone_stats = trips.groupBy("pu_location_id").agg(
        count("*").alias("nb_trips"),
        percentile_approx(
            "trip_duration_minutes", fractions, math.ceil(1 / rank_error)
        ).alias("estimates"),
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "pct", "est_minutes"
    )
    return zone_stats.select("*", by_percentile).select(
        "pu_location_id", "pct", "nb_trips", "est_minutes"
    )


def route_slot_sketches(trips: DataFrame) -> DataFrame:
    """Count trips on known routes and build a HyperLogLog `sketch` of (route, weekday, hour) per source month."""
    route_slot_hash = xxhash64(*ROUTE_KEYS, "pickup_day_of_week", "pickup_hour")
    return (
        filter_known_routes(trips)
        .groupBy("source_month")
        .agg(
            count("*").alias("nb_trips"),
            hll_sketch_agg(route_slot_hash, _HLL_REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_route_slots(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct route slots from the output of `route_slot_sketches`."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("source_month"))
    return sketches.select(
        "source_month",
        "nb_trips",
        hll_sketch_estimate("sketch").alias("route_slots"),
        hll_sketch_estimate(cumulative_sketch).alias("route_slots_to_date"),
    )


def find_heavy_hitter_routes(trips: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every route with at least `min_share` of the trips, and none with less than half that share.

    A frequent-items sketch with `m` counters has an error of at most `3.5 / m` of all trips. It is sized for an
    error of `min_share / 4`, and routes are reported if their estimated share is at least `0.75 * min_share`.
    """
    num_counters = math.ceil(3.5 / (min_share / 4))
    route_key = (
        "shiftleft(CAST(pu_location_id AS BIGINT), 32) | (do_location_id & 4294967295)"
    )
    sketch = (
        filter_known_routes(trips)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("trips"),
            expr(f"approx_top_k_accumulate({route_key}, {num_counters}) AS sketch"),
        )
        .groupBy(lit("all"))
        .agg(
            F.sum("trips").alias("all_trips"),
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        )
    )
    return (
        sketch.selectExpr(
            "all_trips",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))",
        )
        .filter(col("count") >= col("all_trips") * (0.75 * min_share))
        .selectExpr(
            "CAST(shiftright(item, 32) AS INT) AS pu_location_id",
            "CAST(shiftright(shiftleft(item, 32), 32) AS INT) AS do_location_id",
            "count AS est_trips",
            "all_trips",
        )
    )
