"""Argument parsing and command dispatch. Each command's options are derived from its function signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException

from rainfare.cli.commands import (
    COMMANDS,
    PASSWORD_VARIABLE,
    SNAPSHOT_LAYOUTS,
    TRIP_STREAMS,
    WEATHER_STREAMS,
)
from rainfare.jobs.reports import InconsistentMarts
from rainfare.jobs.trip_landing import LandingFailed
from rainfare.operators.observations import RULE_SETS
from rainfare.session import ObjectStore, build_session
from rainfare.sources.storage import Location


def month(text: str) -> str:
    return f"{datetime.strptime(text, '%Y-%m'):%Y-%m}"


# Path or URI options, which are passed to commands as `Location` objects.
LOCATIONS = {
    "tables": "folder of input tables",
    "published": "where the monthly trip files are published",
    "landing": "landing area",
    "weather_landing": "landing area of the weather snapshots",
    "responses": "Parquet folder with the collector's log",
    "stored": "Parquet file or folder with observations that have ids",
    "warehouse": "warehouse folder",
    "checkpoint": "folder in which the stream saves its progress",
    "output": "folder to write the result to; a new one, except for `report`",
}

OPTIONS = {
    **{name: {"help": text, "metavar": "URI"} for name, text in LOCATIONS.items()},
    "query": {"help": "name of a query, as shown by `list-queries`"},
    "statement": {"help": "a table name such as mart.trip_enriched, or Spark SQL"},
    "first_month": {"type": month, "metavar": "YYYY-MM"},
    "last_month": {"type": month, "metavar": "YYYY-MM", "help": "inclusive"},
    "year": {"type": int},
    "month": {"type": int, "choices": range(1, 13), "metavar": "1..12"},
    "day": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD", "help": "in UTC"},
    "last_day": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "to cover a range of days",
    },
    "hour": {"type": int, "choices": range(24), "metavar": "0..23", "help": "in UTC"},
    "last_hour": {
        "type": int,
        "choices": range(24),
        "metavar": "0..23",
        "help": "to cover a range of hours",
    },
    "load_time": {
        "type": datetime.fromisoformat,
        "help": "audit stamp for the rows; by default, now",
    },
    "name_pattern": {"help": "name of a published file, with {month} for YYYY-MM"},
    "path_pattern": {
        "help": "a month's path in the landing area, with {year} for YYYY and {month} for MM"
    },
    "folder_pattern": {
        "help": "a month's folder in the landing area, with {year} for YYYY and {month} for MM"
    },
    "months": {
        "type": month,
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "by default, all that have files",
    },
    "force": {
        "action": "store_true",
        "help": "land months again although they are landed",
    },
    "layout": {
        "choices": SNAPSHOT_LAYOUTS,
        "help": "one snapshot per file, or per line",
    },
    "rules": {"choices": RULE_SETS, "help": "how snapshots become observations"},
    "mode": {"choices": ("append", "upsert", "replace")},
    "min_trips": {"type": int, "help": "trips that a high-value zone must exceed"},
    "min_spent": {"type": float, "help": "spending that a high-value zone must exceed"},
    "min_tip_percentage": {
        "type": float,
        "help": "mean tip that a high-value zone must exceed",
    },
    "local_time": {
        "action": "store_true",
        "help": "match weather to trips by local hour instead of UTC",
    },
    "table": {"help": "a warehouse table, such as raw.fact_taxi_trips"},
    "url": {"help": "JDBC address"},
    "target": {"help": "table in the database; by default, the same name"},
    "user": {
        "help": f"database user, whose password is read from ${PASSWORD_VARIABLE}"
    },
    "driver": {
        "help": "class of the JDBC driver, if the address alone doesn't find it"
    },
    "connections": {
        "type": int,
        "help": "how many tasks may use the database at a time",
    },
    "trips_source": {"help": "the database's fact table"},
    "weather_source": {"help": "the database's observation table"},
    "replace": {
        "action": "store_true",
        "help": "swap the database table's rows instead of appending",
    },
    "trip_table": {"choices": TRIP_STREAMS, "help": "what to keep current"},
    "weather_table": {"choices": WEATHER_STREAMS, "help": "what to keep current"},
    "interval": {"type": int, "help": "seconds between looks for new files"},
    "idle_days": {
        "type": float,
        "help": "how long a folder must have been unused; by default, 7",
    },
    "with_marts": {
        "action": "store_true",
        "help": "build the marts after each cycle that changed their inputs",
    },
    "cycles": {"type": int, "help": "stop after this many cycles"},
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rainfare", description="A warehouse for taxi trips and weather."
    )
    parser.add_argument(
        "--master", help="Spark master; by default, that of spark-submit"
    )
    parser.add_argument(
        "--s3-endpoint", help="address of an S3-compatible store for s3a:// locations"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        description = inspect.getdoc(command)
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **OPTIONS[parameter.name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    command = options.pop("command")
    endpoint = options.pop("s3_endpoint")
    master = options.pop("master")
    object_store = ObjectStore(endpoint) if endpoint else None
    uris = {name: options[name] for name in LOCATIONS if options.get(name)}
    spark = (
        build_session(f"rainfare {command.__name__}", master, object_store)
        if uris
        else None
    )
    try:
        command(**options | {name: Location(spark, uri) for name, uri in uris.items()})
    except (
        LandingFailed,
        InconsistentMarts,
        FileNotFoundError,
        ValueError,
        AnalysisException,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
