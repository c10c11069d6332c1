"""Incremental ingestion from the collector's response log into the observation table and the marts."""

import itertools
import logging
import time

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rainfare.frames import distinct_periods
from rainfare.functions.times import utc_month
from rainfare.jobs.mart_builds import build_marts, marts_are_current
from rainfare.jobs.weather_loads import append_observations, filter_unloaded_rows
from rainfare.operators.responses import (
    ATTEMPT_KEYS,
    CYCLE_KEYS,
    responses_to_observations,
    collection_date,
    get_first_observation_per_cycle,
    with_outcome,
)
from rainfare.schemas import OBSERVATIONS
from rainfare.sources.scratch import materialize
from rainfare.sources.storage import Location
from rainfare.sources.table import CommitMarkers, Table
from rainfare.sources.warehouse import Warehouse
from rainfare.streaming.sinks import StreamRun, write_exactly_once

log = logging.getLogger(__name__)

DEFAULT_INTERVAL_SECONDS = 3_600


def collected_weather(warehouse: Warehouse) -> Table:
    """Return the table of readings from all valid responses, in the originally requested units."""
    return warehouse.table("raw.collected_weather")


def failed_answers(warehouse: Warehouse) -> Table:
    """Return the table of responses that produced no observation, stored in full with their `outcome`."""
    return warehouse.table("raw.failed_answers")


def load_response_stream(
    responses: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Append each logged attempt exactly once: to `collected_weather` if valid, otherwise to `failed_answers`.

    The first valid response of each cycle is also written to the observation table, in metric units. An earlier
    attempt that arrives late corrects that row.
    """
    readings_table = collected_weather(warehouse)
    failures_table = failed_answers(warehouse)
    weather_table = warehouse.weather

    def write_readings(batch_df: DataFrame, markers: CommitMarkers) -> None:
        valid_df = responses_to_observations(batch_df.filter("outcome = 'good'"))
        readings_df = valid_df.select(
            *ATTEMPT_KEYS,
            "units",
            *OBSERVATIONS.names,
            "utc_offset_seconds",
            "day",
            "month",
        )
        _append_new_attempts(readings_df, readings_table, markers)

    def write_failures(batch_df: DataFrame, markers: CommitMarkers) -> None:
        _append_new_attempts(
            batch_df.filter("outcome != 'good'"), failures_table, markers
        )

    def write_observations(batch_df: DataFrame, markers: CommitMarkers) -> None:
        valid_df = batch_df.filter("outcome = 'good'")
        cycles_df = materialize(
            get_first_observation_per_cycle(
                _read_matching_days(valid_df, readings_table).join(
                    valid_df, CYCLE_KEYS, "left_semi"
                )
            )
        )
        append_observations(
            filter_unloaded_rows(cycles_df, weather_table),
            weather_table,
            markers,
            cycles_df.filter("good_answers > 1"),
        )

    classified_df = with_outcome(responses).withColumns(
        {"day": collection_date(), "month": utc_month("collected_at")}
    )
    writers = {
        readings_table: write_readings,
        failures_table: write_failures,
        weather_table: write_observations,
    }
    return write_exactly_once(classified_df, run, writers, store_batch=True)


def collect_continuously(
    responses: DataFrame,
    warehouse: Warehouse,
    checkpoint: Location | str,
    interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
    cycles: int | None = None,
    with_marts: bool = False,
) -> None:
    """Load new responses in a polling loop, for `cycles` cycles or indefinitely if `cycles` is None.

    A failed cycle is logged, and the next one resumes from the checkpoint. Only a failure in the final
    cycle is raised, since no later cycle can retry it. If `with_marts` is set, each cycle ends by rebuilding
    the marts when they are stale relative to the base tables.
    """
    for cycle in itertools.islice(itertools.count(1), cycles):
        if cycle > 1:
            time.sleep(interval_seconds)
        try:
            load_response_stream(
                responses, warehouse, StreamRun(checkpoint)
            ).awaitTermination()
            if with_marts and not marts_are_current(warehouse):
                build_marts(warehouse)
        except (PySparkException, Py4JJavaError):
            if cycle == cycles:
                raise
            log.exception("cycle %d failed; the next one will retry its rows", cycle)


def _read_matching_days(df: DataFrame, table: Table) -> DataFrame:
    days = distinct_periods(df, "day")
    return table.read({f"{day:%Y-%m}" for day in days}).filter(col("day").isin(days))


def _append_new_attempts(df: DataFrame, table: Table, markers: CommitMarkers) -> None:
    attempts_df = df.dropDuplicates(ATTEMPT_KEYS)
    if table.partitions():
        attempts_df = attempts_df.join(
            _read_matching_days(df, table), ATTEMPT_KEYS, "left_anti"
        ).select(df.columns)
    table.append(attempts_df, markers)
