"""Build the standard reports from a consistent snapshot of the warehouse."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame

from rainfare.concurrency import run_all
from rainfare.operators import questions
from rainfare.operators.totals import aggregate_trip_totals
from rainfare.sources.storage import Location
from rainfare.sources.table import Table
from rainfare.sources.warehouse import Warehouse

_COUNT_COLUMNS = ("nb_trips", "total_trips", "nb_zones_hv")


class InconsistentMarts(RuntimeError):
    """Raised when the marts were not all built from the same base table versions."""


def _get_report_builders(warehouse: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """Return the report builders by name, with base tables pinned to the versions the marts were built from."""
    versions = {
        mart: mart.version()
        for mart in (warehouse.enriched, warehouse.summary, warehouse.high_value)
    }
    sources = versions[warehouse.enriched].sources
    if not sources or any(version.sources != sources for version in versions.values()):
        raise InconsistentMarts(
            f"the marts of {warehouse.location} don't share one state; build the marts first"
        )
    enriched, summary, zones = (
        mart.read(version=version) for mart, version in versions.items()
    )
    trips, weather = (
        table.read(version=table.version(sources[table.name]))
        for table in (warehouse.trips, warehouse.weather)
    )
    hourly_zone_totals = aggregate_trip_totals(
        enriched, "pu_location_id", "pickup_hour"
    )
    builders = [
        partial(questions.duration_histogram, trips),
        partial(questions.duration_stats, trips),
        partial(questions.tips_by_distance, trips),
        partial(questions.trips_by_hour, trips),
        partial(questions.distance_tip_correlation, trips),
        partial(questions.distance_tip_density, trips),
        partial(questions.peak_hours_temperature, trips, weather),
        partial(questions.weather_impact, trips, weather),
        partial(questions.behaviour_by_weather, summary),
        partial(questions.high_value_zones_by_hour, zones, hourly_zone_totals),
        partial(questions.tips_by_weather, enriched),
    ]
    return {builder.func.__name__: builder for builder in builders}


def save_reports(warehouse: Warehouse, destination: Location) -> list[Table]:
    """Compute each report and overwrite its table under `destination`."""
    builders = _get_report_builders(warehouse)
    tables = [Table(destination / name) for name in builders]

    def save_report(table: Table) -> None:
        table.replace(builders[table.name]())

    run_all(warehouse.spark, *(partial(save_report, table) for table in tables))
    return tables


def report_totals(tables: list[Table]) -> DataFrame:
    """Return each saved report's row count and control total (the decimal sum of its count column)."""

    def compute_totals(table: Table) -> DataFrame:
        df = table.read()
        count_column = next(name for name in _COUNT_COLUMNS if name in df.columns)
        return df.coalesce(1).selectExpr(
            f"'{table.name}' AS report",
            "count(*) AS row_count",
            f"coalesce(sum(CAST({count_column} AS DECIMAL(38))), 0) AS control_total",
        )

    return reduce(DataFrame.union, map(compute_totals, tables))
