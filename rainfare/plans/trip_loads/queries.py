"""Queries that land and load trip files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.frames import source_months
from rainfare.functions.times import format_month, month_number
from rainfare.functions.trips import DROPOFF, PICKUP, duration_seconds
from rainfare.jobs.trip_landing import (
    land_months,
    landed_totals,
    listed_months,
    build_status_df,
)
from rainfare.operators.cleaning import conform_raw_trips
from rainfare.operators.totals import aggregate_trip_totals
from rainfare.plans.common import LOAD_TIME, create_temp_warehouse, read_raw_trips
from rainfare.schemas import FACT_TRIPS
from rainfare.sources.inputs import read_input, read_input_with_inferred_schema
from rainfare.sources.scratch import create_scratch_folder
from rainfare.sources.trip_files import ArchivePublisher, TripLanding, month_range

FIRST_MONTH, LAST_MONTH = "2025-01", "2026-02"


def trip_months_landing(
    spark: SparkSession,
    tables_dir: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Land the months missing from the landing inventory and report the status of each month in the range."""
    landing = TripLanding(create_scratch_folder(spark, "landing"))
    publisher = ArchivePublisher(read_raw_trips(spark, tables_dir))
    inventory_df = read_input(spark, tables_dir, "landed_files")
    report = land_months(
        publisher, landing, first_month, last_month, inventory=inventory_df
    )
    return (
        build_status_df(landing, report)
        .join(landed_totals(landing, report.months("success")), "period", "left")
        .selectExpr(
            "period",
            "object_path",
            "status",
            "coalesce(rows, 0) AS rows_landed",
            "months_with_status",
        )
    )


def trip_months_forced_reload(
    spark: SparkSession,
    tables_dir: str,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> DataFrame:
    """Force a full reload from a source that serves only reissued months, and compare each month before and after."""
    landing = TripLanding(create_scratch_folder(spark, "landing"))
    months = month_range(first_month, last_month)
    land_months(
        ArchivePublisher(read_raw_trips(spark, tables_dir)),
        landing,
        first_month,
        last_month,
    )
    before_df = landed_totals(landing, months).selectExpr(
        "period", "rows AS rows_before"
    )

    reissue_publisher = ArchivePublisher(
        read_input(spark, tables_dir, "reissued_trips")
    )
    report = land_months(
        reissue_publisher, landing, first_month, last_month, force=True
    )
    after_df = landed_totals(landing, months).toDF(
        "period", "rows_after", "total_cents_after"
    )
    status_df = build_status_df(landing, report).select("period", "status")
    return (
        status_df.join(before_df, "period", "left")
        .join(after_df, "period", "left")
        .fillna(0)
    )
