"""The warehouse: base tables in the `raw` namespace and derived tables in `mart`."""

import re
from collections import Counter
from contextlib import ExitStack
from threading import RLock

from pyspark.sql import DataFrame

from rainfare import schemas
from rainfare.schemas import TEXT, build_schema
from rainfare.sources.storage import Location
from rainfare.sources.table import Table

NAMESPACES = ("raw", "mart")

# Declared schemas for base tables. Other tables take the schema of the DataFrame written to them.
_TABLE_SCHEMAS = {
    "raw.fact_taxi_trips": build_schema(schemas.FACT_TRIPS, source_month=TEXT),
    "raw.trip_quarantine": build_schema(schemas.RAW_TRIPS, reason=TEXT),
    "raw.dim_weather": build_schema(
        schemas.DIM_WEATHER,
        schemas.OBSERVATION_ORIGIN,
        poll_hour=TEXT,
        source_month=TEXT,
    ),
}

# `source_month` is the month of a row's source file; `month` is the month of its event time.
# Ingested tables use `source_month`, because out-of-range dates would let one file overwrite another's rows.
_PARTITION_COLUMNS = {
    "raw.fact_taxi_trips": "source_month",
    "raw.trip_quarantine": "source_month",
    "raw.overlong_trips": "source_month",
    "raw.distinct_trips": "source_month",
    "raw.dim_weather": "source_month",
    "raw.overlong_weather": "source_month",
    "raw.collected_weather": "month",
    "raw.failed_answers": "month",
    "mart.trip_totals_per_slot": "source_month",
    "mart.route_slot_sketches": "source_month",
    "mart.zone_demand_windows": "month",
    "mart.zone_hourly_demand": "month",
    "mart.surge_alerts": "month",
    "mart.wet_spells": "month",
}

_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+)?")
# View comment that identifies the views managed by this library.
_MANAGED_VIEW_COMMENT = "A table of the rainfare warehouse that was registered last"
# All warehouses share the Spark catalog, so only one may register views at a time.
_CATALOG_LOCK = RLock()


class Warehouse:
    """A collection of tables under one root location, each stored in `<namespace>/<name>`."""

    def __init__(self, location: Location):
        self.spark = location.spark
        self.location = location
        self.trips = self.table("raw.fact_taxi_trips")
        self.trip_quarantine = self.table("raw.trip_quarantine")
        self.weather = self.table("raw.dim_weather")
        self.enriched = self.table("mart.trip_enriched")
        self.summary = self.table("mart.trip_summary_per_hour")
        self.high_value = self.table("mart.high_value_customers")

    def table(self, name: str) -> Table:
        """Return the table `<namespace>.<name>`, which need not exist yet."""
        namespace, _, short_name = name.partition(".")
        if (
            namespace not in NAMESPACES
            or not short_name
            or not _TABLE_NAME_PATTERN.fullmatch(name)
        ):
            raise ValueError(f"expected raw.<name> or mart.<name>, not {name!r}")
        table_dir = self.location / namespace / short_name
        return Table(table_dir, _TABLE_SCHEMAS.get(name), _PARTITION_COLUMNS.get(name))

    def table_names(self) -> list[str]:
        """Return the qualified names of all tables with a committed version."""
        names = (
            f"{namespace}.{name}"
            for namespace in NAMESPACES
            for name in (self.location / namespace).names()
        )
        return [
            name
            for name in names
            if _TABLE_NAME_PATTERN.fullmatch(name) and self.table(name).version().number
        ]

    def register(self) -> list[str]:
        """Register a view of each table's current snapshot, replacing any earlier warehouse's, and return the names."""
        names = self.table_names()
        with _CATALOG_LOCK:
            for namespace in NAMESPACES:
                location_literal = (self.location / namespace).sql_literal()
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location_literal}"
                )
                for view in self.spark.catalog.listTables(namespace):
                    if (
                        view.description == _MANAGED_VIEW_COMMENT
                        and f"{namespace}.{view.name}" not in names
                    ):
                        self.spark.sql(f"DROP VIEW {namespace}.{view.name}")
            for name in names:
                view_sql = self.table(name).select_statement()
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {name} COMMENT '{_MANAGED_VIEW_COMMENT}' AS {view_sql}"
                )
        return names

    def query(self, table_or_sql: str) -> DataFrame:
        """Read a table by name, or run a Spark SQL statement against the warehouse tables.

        The namespace may be omitted unless the name exists in both namespaces or is already in use in the session.
        Raises Spark's `AnalysisException` if a table is not in this warehouse.
        """
        query_text = table_or_sql.strip()
        catalog = self.spark.catalog
        with _CATALOG_LOCK, ExitStack() as cleanup:
            short_names = {name: name.partition(".")[2] for name in self.register()}
            name_counts = Counter(short_names.values())
            for name, short_name in short_names.items():
                if name_counts[short_name] == 1 and not catalog.tableExists(short_name):
                    self.spark.sql(
                        f"CREATE TEMPORARY VIEW {short_name} AS SELECT * FROM {name}"
                    )
                    cleanup.callback(catalog.dropTempView, short_name)
            return (
                self.spark.table(query_text)
                if _TABLE_NAME_PATTERN.fullmatch(query_text)
                else self.spark.sql(query_text)
            )
