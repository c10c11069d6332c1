"""Validation, parsing and health metrics for the collector's log of weather API responses.

A collection cycle is a request for one city at one time, plus any retries. The log may contain duplicate rows.
Response bodies are parsed or reduced map-side, so they are only shuffled when landed as snapshots.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    from_json,
    inline,
    lower,
    min_by,
    struct,
    transform,
    trim,
    unix_seconds,
    when,
)
from pyspark.sql.types import ArrayType

from rainfare.functions import payloads
from rainfare.functions.times import format_iso_timestamp, to_utc_ntz
from rainfare.functions.weather import (
    celsius,
    cycle_path,
    metres_per_second,
    primary_condition,
    weather_category,
)
from rainfare.operators.observations import slot_columns
from rainfare.schemas import BIGINT, TEXT, build_schema
from rainfare.sources.scratch import materialize

CYCLE_KEYS = ["city", "collected_at"]
ATTEMPT_KEYS = [*CYCLE_KEYS, "attempt"]

# Measures are read as strings because the API sometimes quotes them.
PAYLOAD_SCHEMA = build_schema(
    main=build_schema(temp=TEXT, feels_like=TEXT, humidity=TEXT),
    wind=build_schema(speed=TEXT, deg=TEXT),
    weather=ArrayType(TEXT),
    dt=BIGINT,
    timezone=BIGINT,
)


@cache
def _classify_outcome() -> Column:
    status = col("http_status")
    return (
        when(status.isNull(), "no_answer")
        .when(status >= 400, "http_error")
        .when(payloads.is_json_object(col("body")), "good")
        .otherwise("bad_payload")
    )


def with_outcome(responses: DataFrame) -> DataFrame:
    """Add `outcome`: `good`, `no_answer`, `http_error`, or `bad_payload` if the body is not a JSON object."""
    return responses.withColumn("outcome", _classify_outcome())


def good_answers(responses: DataFrame) -> DataFrame:
    """Return the valid responses, those whose outcome is `good`."""
    return with_outcome(responses).filter("outcome = 'good'")


def collection_date() -> Column:
    """Return the UTC date of a row's collection cycle."""
    return to_utc_ntz("collected_at").cast("date")


def extract_readings(payload: Column) -> dict[str, Column]:
    """Extract the measures and primary condition from a `PAYLOAD_SCHEMA` struct, nulling only the invalid fields."""
    condition = from_json(
        primary_condition(payload["weather"]), "main string, description string"
    )
    return {
        "temperature": payloads.decimal_number(payload["main"]["temp"]),
        "feels_like": payloads.decimal_number(payload["main"]["feels_like"]),
        "humidity": payloads.decimal_number(payload["main"]["humidity"]).try_cast(
            "int"
        ),
        "wind_speed": payloads.decimal_number(payload["wind"]["speed"]),
        "wind_deg": payloads.decimal_number(payload["wind"]["deg"]).try_cast("int"),
        "weather_main": condition["main"],
        "weather_description": condition["description"],
    }


def with_readings(valid_responses: DataFrame) -> DataFrame:
    """Parse valid responses and add the `extract_readings` columns, in the requested units."""
    parsed = valid_responses.withColumn("payload", from_json("body", PAYLOAD_SCHEMA))
    return parsed.withColumns(extract_readings(col("payload")))


def responses_to_observations(valid_responses: DataFrame) -> DataFrame:
    """Convert each valid response to an observation, timestamped with the start of its cycle."""
    return with_readings(valid_responses).withColumns(
        {
            "recorded_at": col("collected_at"),
            "ingested_at": col("collected_at"),
            "weather_category": weather_category(col("weather_main")),
            "utc_offset_seconds": col("payload.timezone"),
            **slot_columns(unix_seconds("collected_at")),
        }
    )


def get_first_observation_per_cycle(observations: DataFrame) -> DataFrame:
    """Return the first `responses_to_observations` row per cycle, in metric units and with a `good_answers` count."""
    value_columns = [name for name in observations.columns if name not in CYCLE_KEYS]
    first_per_cycle = observations.groupBy(CYCLE_KEYS).agg(
        min_by(struct(*value_columns), "attempt").alias("first"),
        count("*").alias("good_answers"),
    )
    return first_per_cycle.select(*CYCLE_KEYS, "first.*", "good_answers").withColumns(
        {
            "temperature": celsius(col("temperature"), col("units")),
            "feels_like": celsius(col("feels_like"), col("units")),
            "wind_speed": metres_per_second(col("wind_speed"), col("units")),
            "object_path": cycle_path("city", "collected_at"),
            "arrived_at": col("collected_at"),
        }
    )


def responses_to_snapshots(responses: DataFrame) -> DataFrame:
    """Return each cycle's first valid body as single-line `json`, adding `_ingested_at`, `_city` and `_units`.

    Measures stay in the requested units, which the response body does not specify.
    """
    first_per_cycle = (
        good_answers(responses)
        .groupBy(CYCLE_KEYS)
        .agg(min_by(struct("body", "units"), "attempt").alias("first"))
    )
    metadata = {
        "_ingested_at": format_iso_timestamp("collected_at"),
        "_city": col("city"),
        "_units": col("first.units"),
    }
    return first_per_cycle.select(
        *CYCLE_KEYS, payloads.upsert_members(col("first.body"), metadata).alias("json")
    )


def summarize_collection_health(responses: DataFrame) -> DataFrame:
    """Count cycle outcomes and failed attempts by cause, per city and UTC day."""
    attempts = with_outcome(responses).select(*ATTEMPT_KEYS, "outcome").distinct()
    cycles = attempts.groupBy(CYCLE_KEYS).agg(
        expr("bool_or(outcome = 'good' AND attempt = 1) AS at_once"),
        expr("bool_or(outcome = 'good') AS at_all"),
        count("*").alias("attempts"),
        expr("count_if(outcome = 'no_answer') AS no_answer"),
        expr("count_if(outcome = 'http_error') AS http_errors"),
        expr("count_if(outcome = 'bad_payload') AS bad_payloads"),
    )
    return cycles.groupBy("city", collection_date().alias("collection_date")).agg(
        count("*").alias("cycles"),
        expr("count_if(at_once) AS first_try"),
        expr("count_if(at_all AND NOT at_once) AS recovered"),
        expr("count_if(NOT at_all) AS failed"),
        *(
            F.sum(name).alias(name)
            for name in ("attempts", "no_answer", "http_errors", "bad_payloads")
        ),
    )


def city_daily_weather(responses: DataFrame) -> DataFrame:
    """Compute temperature statistics in Celsius and maximum wind speed in m/s per normalized city name and UTC day."""
    metric_readings = with_readings(good_answers(responses)).select(
        *ATTEMPT_KEYS,
        celsius(col("temperature"), col("units")).alias("temp_c"),
        metres_per_second(col("wind_speed"), col("units")).alias("wind_ms"),
    )
    return (
        metric_readings.distinct()
        .groupBy(
            lower(trim("city")).alias("city"), collection_date().alias("weather_date")
        )
        .agg(
            count("*").alias("nb_readings"),
            F.min("temp_c").alias("min_temp_c"),
            F.max("temp_c").alias("max_temp_c"),
            avg("temp_c").alias("avg_temp_c"),
            F.max("wind_ms").alias("max_wind_ms"),
        )
    )


def profile_payload_fields(responses: DataFrame) -> DataFrame:
    """Profile the top two payload levels: frequency and first and last seen times per field path and JSON type.

    Bodies are first counted by structure, so fields are extracted only once per distinct shape.
    """
    response_shapes = good_answers(responses).select(
        *ATTEMPT_KEYS, payloads.skeleton(col("body")).alias("shape")
    )
    time_bounds = [
        F.min("collected_at").alias("first_seen"),
        F.max("collected_at").alias("last_seen"),
    ]
    shapes = materialize(
        response_shapes.distinct()
        .groupBy("shape")
        .agg(count("*").alias("bodies"), *time_bounds)
    )
    total_payloads = shapes.agg(F.sum("bodies")).scalar()
    fields = shapes.select("*", inline(_extract_fields(col("shape"))))
    field_stats = fields.groupBy("field_path", "json_type").agg(
        F.sum("bodies").alias("nb_payloads"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    share = (col("nb_payloads") / total_payloads).alias("payload_share")
    return field_stats.select(
        "field_path", "json_type", "nb_payloads", share, "first_seen", "last_seen"
    )


def _extract_fields(shape: Column) -> Column:
    def describe_field(path: Column, value: Column) -> Column:
        return struct(
            path.alias("field_path"), payloads.json_type(value).alias("json_type")
        )

    def expand_field(parent: Column) -> Column:
        parent_field = array(describe_field(parent["key"], parent["value"]))
        child_fields = transform(
            payloads.deduplicate_keys(payloads.members(parent["value"])),
            lambda child: describe_field(
                concat_ws(".", parent["key"], child["key"]), child["value"]
            ),
        )
        return when(
            parent["value"].startswith("{"), concat(parent_field, child_fields)
        ).otherwise(parent_field)

    top_level = payloads.deduplicate_keys(payloads.members(shape))
    return array_distinct(flatten(transform(top_level, expand_field)))
