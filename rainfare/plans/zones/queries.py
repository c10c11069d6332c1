"""Queries about demand, revenue and flows by zone and route."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.frames import source_months
from rainfare.operators import demand, routes, zone_network
from rainfare.plans.common import RAW_ZONE_COLUMNS, read_raw_trips, valid_trips


def revenue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate trips and revenue by month, payment type and distance, including all subtotals."""
    return demand.revenue_cube(valid_trips(spark, tables_dir))


def zone_week_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivot each pickup zone's hourly demand by weekday."""
    return demand.pivot_zone_demand_by_weekday(valid_trips(spark, tables_dir))


def zone_rolling_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily trips per zone with rolling 7-day, week-over-week and month-to-date comparisons."""
    return demand.compute_zone_rolling_demand(valid_trips(spark, tables_dir))


def high_value_zone_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the zones that enter, stay in or leave the high-value list each month."""
    months = source_months(read_raw_trips(spark, tables_dir))
    return demand.detect_high_value_zone_changes(valid_trips(spark, tables_dir), months)


def trips_in_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute peak concurrent trips per day, which gives the required fleet size."""
    return demand.trips_in_progress(valid_trips(spark, tables_dir))


def zone_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each zone's net taxi flow through the day to identify surpluses and shortages."""
    return demand.zone_net_flow(valid_trips(spark, tables_dir))


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each pickup zone's three most frequent destinations, with typical trip duration and cost."""
    return routes.find_top_routes(valid_trips(spark, tables_dir))


def route_duration_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find valid trips whose duration is an outlier for their route."""
    return routes.find_route_duration_outliers(
        valid_trips(spark, tables_dir)
    ).withColumnsRenamed(RAW_ZONE_COLUMNS)


def zone_flow_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each zone's PageRank in the pickup-to-dropoff trip graph."""
    return zone_network.compute_zone_pagerank(valid_trips(spark, tables_dir))


def zone_travel_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute travel times between zones, using multi-hop paths when faster or when no direct route was observed."""
    return zone_network.compute_zone_travel_times(valid_trips(spark, tables_dir))


def zone_catchments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group zones into catchment areas by following each zone's most frequent destination."""
    return zone_network.find_zone_catchments(valid_trips(spark, tables_dir))
