"""Derived columns for weather snapshots and their file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    get,
    left,
    lit,
    lower,
    pmod,
    substring,
    to_timestamp_ntz,
    translate,
    unix_micros,
    unix_timestamp,
    url_encode,
    when,
)

from rainfare.functions.times import MICROS_PER_SECOND, to_utc_ntz

# Maps each weather category to the weather service's condition names.
CATEGORY_CONDITIONS = {
    "Clear": ("Clear",),
    "Rainy": ("Rain", "Drizzle"),
    "Stormy": ("Thunderstorm", "Snow"),
}
WET_CATEGORIES = ("Rainy", "Stormy")


def primary_condition(conditions: Column) -> Column:
    """Return the first element of a snapshot's conditions array, or null if the array is null or empty."""
    return get(conditions, 0)


def weather_category(
    condition: Column, case_sensitive: bool = False, fallback: str = "Other"
) -> Column:
    """Map a condition to its category without trimming it. Unknown and null conditions map to `fallback`."""
    normalized = condition if case_sensitive else lower(condition)
    matches = [
        when(
            normalized.isin(
                [name if case_sensitive else name.lower() for name in names]
            ),
            category,
        )
        for category, names in CATEGORY_CONDITIONS.items()
    ]
    return coalesce(*matches, lit(fallback))


def cycle_path(city: Column | str, collected_at: Column | str) -> Column:
    """Build the object path for a city's collection cycle, which loads use to identify that cycle.

    File names have second precision, so a cycle with fractional seconds gets a directory named for its microseconds.
    """
    utc_str = to_utc_ntz(collected_at).cast("string")
    micros = pmod(unix_micros(collected_at), MICROS_PER_SECOND)
    day_dir = translate(left(utc_str, lit(len("YYYY-MM-DD"))), "-", "/")
    ts = translate(left(utc_str, lit(len("YYYY-MM-DD HH:MM:SS"))), " -:", "_")
    micros_dir = when(micros > 0, format_string("%06d", micros))
    return concat_ws(
        "/",
        url_encode(city),
        day_dir,
        micros_dir,
        concat(lit("weather_"), ts, lit(".json")),
    )


def poll_hour(object_path: Column | str) -> Column:
    """Extract `YYYYMMDD_HH` from a path ending in `weather_YYYYMMDD_HHMMSS.json`."""
    return substring(object_path, -len("YYYYMMDD_HHMMSS.json"), len("YYYYMMDD_HH"))


def poll_second(object_path: Column | str) -> Column:
    """Extract the poll time in epoch seconds from a path ending in `weather_YYYYMMDD_HHMMSS.json`."""
    ts = substring(object_path, -len("YYYYMMDD_HHMMSS.json"), len("YYYYMMDD_HHMMSS"))
    return unix_timestamp(to_timestamp_ntz(ts, lit("yyyyMMdd_HHmmss")))


def celsius(temperature: Column, units: Column) -> Column:
    """Convert a temperature from one of the service's unit systems to Celsius; return null for an unknown system."""
    offset = (
        when(units == "metric", 0.0)
        .when(units == "imperial", 32.0)
        .when(units == "standard", 273.15)
    )
    return (temperature - offset) / when(units == "imperial", 1.8).otherwise(1.0)


def metres_per_second(speed: Column, units: Column) -> Column:
    """Convert a wind speed from one of the service's unit systems to m/s; return null for an unknown system."""
    return speed * when(units.isin("metric", "standard"), 1.0).when(
        units == "imperial", 0.44704
    )
