"""CLI command handlers. Each sets up its sources and targets and calls one job."""

import inspect
import os
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from rainfare import schemas
from rainfare.functions.times import day_range
from rainfare.jobs import (
    checked_loads,
    database_transfers,
    mart_builds,
    reports,
    trip_landing,
    trip_loads,
    weather_landing,
    weather_loads,
)
from rainfare.jobs.database_transfers import TRIPS_TABLE, WEATHER_TABLE
from rainfare.operators import weather_audits
from rainfare.operators.cleaning import clean_trips
from rainfare.operators.marts import DEFAULT_THRESHOLDS, HighValueThresholds
from rainfare.operators.observations import (
    RULE_SETS,
    filter_by_poll_time,
    to_observations,
)
from rainfare.plans.catalog import discover_queries
from rainfare.sources.database import MAX_CONNECTIONS, Database
from rainfare.sources.inputs import (
    read_input,
    read_input_with_inferred_schema,
    stream_options,
)
from rainfare.sources.storage import Location
from rainfare.sources.trip_files import (
    LANDED_PATH,
    MONTH_FOLDER,
    PUBLISHED_NAME,
    FilePublisher,
    MonthFolders,
    TripLanding,
    month_range,
)
from rainfare.sources.warehouse import Warehouse
from rainfare.sources.weather_files import SnapshotBundles, SnapshotFiles
from rainfare.streaming import collection, landed_months, weather
from rainfare.streaming.sinks import StreamRun

PASSWORD_VARIABLE = "RAINFARE_DATABASE_PASSWORD"
SNAPSHOT_LAYOUTS = {"files": SnapshotFiles, "bundles": SnapshotBundles}
TRIP_STREAMS = {
    "facts": landed_months.maintain_facts,
    "summary": landed_months.maintain_summary,
    "windows": landed_months.maintain_zone_windows,
    "surges": landed_months.watch_for_surges,
}
WEATHER_STREAMS = {
    "observations": (weather.load_snapshot_stream, "raw.dim_weather"),
    "distinct-observations": (weather.load_distinct_snapshots, "raw.dim_weather"),
    "slots": (weather.maintain_weather_slots, "mart.live_weather_slots"),
    "current": (weather.maintain_current_weather, "mart.current_weather"),
    "spells": (weather.maintain_wet_spells, "mart.wet_spells"),
}

_ROWS_SHOWN, _CHARACTERS_SHOWN = 100, 40


def _show_or_save(df: DataFrame, output: Location | None = None) -> None:
    if output:
        df.write.parquet(output.uri)
        return
    df.show(_ROWS_SHOWN, truncate=_CHARACTERS_SHOWN)
    if (count := df.count()) > _ROWS_SHOWN:
        print(
            f"These are {_ROWS_SHOWN} of {count} rows. Use --output to save them all, with their whole values."
        )


def _build_database(
    warehouse: Location,
    url: str,
    user: str | None,
    driver: str | None,
    connections: int,
) -> Database:
    properties = {
        "user": user,
        "password": os.environ.get(PASSWORD_VARIABLE),
        "driver": driver,
    }
    return Database(
        warehouse.spark,
        url,
        {name: value for name, value in properties.items() if value},
        connections,
    )


def _read_collector_log(responses: Location) -> DataFrame:
    return responses.spark.read.schema(schemas.WEATHER_RESPONSES).parquet(responses.uri)


def list_queries() -> None:
    """List the built-in queries."""
    summaries = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in discover_queries().items()
    }
    print(
        "\n".join(f"{name:30} {summary}" for name, summary in sorted(summaries.items()))
    )


def run(*, query: str, tables: Location, output: Location | None = None) -> None:
    """Run a built-in query on a directory of input tables."""
    queries = discover_queries()
    if query not in queries:
        raise ValueError(f"there is no query named {query}; see list-queries")
    _show_or_save(queries[query](tables.spark, tables.uri), output)


def land_trips(
    *,
    published: Location,
    landing: Location,
    first_month: str,
    last_month: str,
    force: bool = False,
    name_pattern: str = PUBLISHED_NAME,
    path_pattern: str = LANDED_PATH,
) -> None:
    """Copy a range of monthly trip files to the landing area. Fails at the end if any month failed."""
    publisher = FilePublisher(published, name_pattern)
    landing_area = TripLanding(landing, path_pattern)
    result = trip_landing.land_months(
        publisher, landing_area, first_month, last_month, force
    )
    print(", ".join(f"{status}: {count}" for status, count in result.counts.items()))
    result.raise_for_failures()


def load_trips(
    *,
    landing: Location,
    warehouse: Location,
    first_month: str,
    last_month: str,
    path_pattern: str = LANDED_PATH,
    load_time: datetime | None = None,
) -> None:
    """Load landed months into the fact and quarantine tables, overwriting earlier loads of those months."""
    months = month_range(first_month, last_month)
    trip_loads.load_landed_months(
        TripLanding(landing, path_pattern), Warehouse(warehouse), months, load_time
    )


def load_in_place(
    *,
    landing: Location,
    warehouse: Location,
    folder_pattern: str = MONTH_FOLDER,
    months: list[str] | None = None,
    load_time: datetime | None = None,
) -> None:
    """Load the monthly directories of an externally managed landing area, regardless of file names."""
    counts = trip_loads.load_in_place(
        MonthFolders(landing, folder_pattern), Warehouse(warehouse), months, load_time
    )
    print(f"months: {len(counts)}, files: {sum(counts.values())}")


def monthly_run(
    *,
    published: Location,
    landing: Location,
    warehouse: Location,
    year: int,
    month: int,
    name_pattern: str = PUBLISHED_NAME,
    path_pattern: str = LANDED_PATH,
) -> None:
    """Land and load one month of trips. Safe to retry."""
    publisher = FilePublisher(published, name_pattern)
    trip_loads.monthly_run(
        publisher, TripLanding(landing, path_pattern), Warehouse(warehouse), year, month
    )


def land_weather(*, responses: Location, landing: Location) -> None:
    """Land the collector's valid responses as timestamped JSON in the `bundles` layout."""
    weather_landing.land_responses(
        _read_collector_log(responses), SnapshotBundles(landing)
    )


def weather_run(
    *,
    responses: Location,
    landing: Location,
    warehouse: Location,
    rules: str = "standard",
) -> None:
    """Land the collector's responses, then load the affected days in metric units. Safe to retry."""
    table = Warehouse(warehouse).weather
    weather_landing.land_and_load(
        _read_collector_log(responses),
        SnapshotBundles(landing),
        table,
        RULE_SETS[rules],
    )


def scan_weather(
    *,
    landing: Location,
    day: date,
    hour: int | None = None,
    output: Location | None = None,
) -> None:
    """Read the snapshot files for one day or hour. Fails if none are found."""
    files = SnapshotFiles(landing)
    _show_or_save(
        files.read_days([day]) if hour is None else files.read_hour(day, hour), output
    )


def load_weather(
    *,
    landing: Location,
    warehouse: Location,
    day: date,
    last_day: date | None = None,
    hour: int | None = None,
    last_hour: int | None = None,
    layout: str = "files",
    rules: str = "standard",
    mode: str = "append",
    load_time: datetime | None = None,
) -> None:
    """Load the snapshots for a day, an hour or a time range into the observation table."""
    start = datetime.combine(day, time(hour or 0))
    end = datetime.combine(
        last_day or day, time(next(h for h in (last_hour, hour, 23) if h is not None))
    )
    landed_df = SNAPSHOT_LAYOUTS[layout](landing).read_days(
        day_range(start.date(), end.date())
    )
    snapshots = filter_by_poll_time(landed_df, start, end)
    table = Warehouse(warehouse).weather
    if snapshots.isEmpty():
        raise FileNotFoundError(
            f"no snapshots from {start:%Y-%m-%d %H}h through {end:%Y-%m-%d %H}h"
        )
    if mode == "append":
        weather_loads.load_snapshots(snapshots, table, RULE_SETS[rules], load_time)
    else:
        write_fn = (
            weather_loads.upsert_observations
            if mode == "upsert"
            else weather_loads.replace_observations
        )
        write_fn(to_observations(snapshots, RULE_SETS[rules], load_time), table)


def import_weather(*, stored: Location, warehouse: Location) -> None:
    """Initialize the observation table from another warehouse's rows, preserving their IDs."""
    weather_loads.restore_observations(
        stored.spark.read.parquet(stored.uri), Warehouse(warehouse).weather
    )


def compact_weather(*, warehouse: Location) -> None:
    """Deduplicate the observation table."""
    table = Warehouse(warehouse).weather
    deduplicated_df = weather_loads.compact_observations(table.read(), table)
    _show_or_save(
        deduplicated_df.selectExpr(
            "count(*) AS kept", "coalesce(sum(copies - 1), 0) AS removed"
        )
    )


def repair_weather(*, warehouse: Location, output: Location | None = None) -> None:
    """Apply the standard category and weekday rules to the observation table and list the changes."""
    table = Warehouse(warehouse).weather
    _show_or_save(weather_loads.repair_observations(table.read(), table), output)


def latest_weather(*, warehouse: Location) -> None:
    """Show the ten most recently loaded observations."""
    _show_or_save(
        weather_audits.get_latest_observations(Warehouse(warehouse).weather.read())
    )


def load_checked(
    *, tables: Location, warehouse: Location, load_time: datetime | None = None
) -> None:
    """Load both base tables from input tables, quarantining rows that exceed database string length limits."""
    trips = clean_trips(
        read_input_with_inferred_schema(tables.spark, tables.uri, "taxi_trips"),
        load_time,
    )
    observations = to_observations(
        read_input(tables.spark, tables.uri, "weather_snapshots")
    )
    checked_loads.validate_and_load(
        trips, observations, Warehouse(warehouse), load_time
    )
    _show_or_save(checked_loads.build_length_report(Warehouse(warehouse)))


def rebuild(
    *, tables: Location, warehouse: Location, load_time: datetime | None = None
) -> None:
    """Rebuild both base tables and the marts from input tables and show control totals."""
    raw_trips = read_input_with_inferred_schema(tables.spark, tables.uri, "taxi_trips")
    snapshots = read_input(tables.spark, tables.uri, "weather_snapshots")
    mart_builds.rebuild_warehouse(raw_trips, snapshots, Warehouse(warehouse), load_time)
    _show_or_save(mart_builds.control_totals(Warehouse(warehouse)))


def build_marts(
    *,
    warehouse: Location,
    min_trips: int = DEFAULT_THRESHOLDS.trips,
    min_spent: float = DEFAULT_THRESHOLDS.spent,
    min_tip_percentage: float = DEFAULT_THRESHOLDS.tip_percentage,
    local_time: bool = False,
) -> None:
    """Rebuild the marts from the stored base tables and show control totals."""
    thresholds = HighValueThresholds(min_trips, min_spent, min_tip_percentage)
    mart_builds.build_marts(Warehouse(warehouse), thresholds, local_time)
    _show_or_save(mart_builds.control_totals(Warehouse(warehouse)))


def refresh_summary(*, warehouse: Location) -> None:
    """Incrementally refresh the hourly summary, reading only trips from months loaded since the last refresh."""
    mart_builds.IncrementalSummary(Warehouse(warehouse)).catch_up()


def report(*, warehouse: Location, output: Location) -> None:
    """Save the standard reports and show their control totals."""
    _show_or_save(
        reports.report_totals(reports.save_reports(Warehouse(warehouse), output))
    )


def sql(*, warehouse: Location, statement: str, output: Location | None = None) -> None:
    """Read a warehouse table by name, or run SQL over the tables."""
    _show_or_save(Warehouse(warehouse).query(statement), output)


def export(
    *,
    warehouse: Location,
    url: str,
    table: str = TRIPS_TABLE,
    target: str | None = None,
    replace: bool = False,
    user: str | None = None,
    driver: str | None = None,
    connections: int = MAX_CONNECTIONS,
) -> None:
    """Export a warehouse table to a relational database, inserting only missing rows by default. Safe to retry."""
    database = _build_database(warehouse, url, user, driver, connections)
    database_transfers.export_table(
        Warehouse(warehouse).table(table), database, target or table, replace
    )


def replace_database_weather(
    *,
    warehouse: Location,
    url: str,
    target: str = WEATHER_TABLE,
    user: str | None = None,
    driver: str | None = None,
    connections: int = MAX_CONNECTIONS,
) -> None:
    """Replace the rows of a database observation table that generates its own IDs and limits string lengths."""
    tables = Warehouse(warehouse)
    database = _build_database(warehouse, url, user, driver, connections)
    target_table = database_transfers.DatabaseWeather(
        database, target, tables.table("raw.unexported_weather")
    )
    target_table.replace(tables.weather.read())
    _show_or_save(target_table.control_totals())


def import_database(
    *,
    warehouse: Location,
    url: str,
    trips_source: str = TRIPS_TABLE,
    weather_source: str = WEATHER_TABLE,
    user: str | None = None,
    driver: str | None = None,
    connections: int = MAX_CONNECTIONS,
) -> None:
    """Overwrite both base tables from a relational database, build the marts and show control totals."""
    tables = Warehouse(warehouse)
    database = _build_database(warehouse, url, user, driver, connections)
    database_transfers.import_warehouse(database, tables, trips_source, weather_source)
    _show_or_save(mart_builds.control_totals(tables))


def stream_trips(
    *,
    trip_table: str,
    landing: Location,
    warehouse: Location,
    checkpoint: Location,
    path_pattern: str = LANDED_PATH,
    interval: int | None = None,
) -> None:
    """Stream landed trip files into a table. Without an interval, process the available files and stop."""
    start = TRIP_STREAMS[trip_table]
    start(
        TripLanding(landing, path_pattern),
        Warehouse(warehouse),
        StreamRun(checkpoint, interval),
    ).awaitTermination()


def stream_weather(
    *,
    weather_table: str,
    landing: Location,
    warehouse: Location,
    checkpoint: Location,
    layout: str = "files",
    interval: int | None = None,
) -> None:
    """Stream landed snapshots into a table. Without an interval, process the available files and stop."""
    start, table_name = WEATHER_STREAMS[weather_table]
    snapshots = SNAPSHOT_LAYOUTS[layout](landing).stream()
    table = Warehouse(warehouse).table(table_name)
    start(snapshots, table, StreamRun(checkpoint, interval)).awaitTermination()


def stream_hours(
    *,
    landing: Location,
    weather_landing: Location,
    warehouse: Location,
    checkpoint: Location,
    layout: str = "files",
    path_pattern: str = LANDED_PATH,
    interval: int | None = None,
) -> None:
    """Stream both landing areas into a table that combines trips and weather by local hour."""
    inputs = (
        TripLanding(landing, path_pattern),
        SNAPSHOT_LAYOUTS[layout](weather_landing).stream(),
    )
    table = Warehouse(warehouse).table("mart.trip_weather_hours")
    landed_months.maintain_trip_weather_hours(
        *inputs, table, StreamRun(checkpoint, interval)
    ).awaitTermination()


def collect(
    *,
    responses: Location,
    warehouse: Location,
    checkpoint: Location,
    interval: int = collection.DEFAULT_INTERVAL_SECONDS,
    cycles: int | None = None,
    with_marts: bool = False,
) -> None:
    """Continuously ingest the collector's log into the observation table, continuing after failed cycles."""
    reader = responses.spark.readStream.schema(schemas.WEATHER_RESPONSES).options(
        **stream_options(10_000)
    )
    responses_df = reader.parquet(responses.uri)
    collection.collect_continuously(
        responses_df, Warehouse(warehouse), checkpoint, interval, cycles, with_marts
    )


def merge_files(*, warehouse: Location, table: str) -> None:
    """Compact the parts of a table that are fragmented by many small loads."""
    Warehouse(warehouse).table(table).merge_loads()


def unused_folders(*, warehouse: Location, idle_days: float = 7) -> None:
    """List directories that no table has used recently, so that an external retention job can expire them."""
    tables = Warehouse(warehouse)
    for name in tables.table_names():
        for folder in tables.table(name).unused_folders(timedelta(days=idle_days)):
            print(folder)


COMMANDS = (
    land_trips,
    load_trips,
    load_in_place,
    monthly_run,
    land_weather,
    weather_run,
    scan_weather,
    load_weather,
    import_weather,
    compact_weather,
    repair_weather,
    latest_weather,
    load_checked,
    rebuild,
    build_marts,
    refresh_summary,
    report,
    sql,
    export,
    replace_database_weather,
    import_database,
    stream_trips,
    stream_weather,
    stream_hours,
    collect,
    merge_files,
    unused_folders,
    list_queries,
    run,
)
