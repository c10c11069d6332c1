"""Ingest monthly trip files into the landing zone."""

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rainfare.frames import create_local_df
from rainfare.functions.numbers import cents
from rainfare.schemas import BIGINT, DOUBLE, TEXT, build_schema
from rainfare.sources.storage import TemporaryFolder
from rainfare.sources.trip_files import Publisher, TripLanding, month_range

STATUSES = ("success", "skipped", "failed")

_STATUS_SCHEMA = build_schema(
    period=TEXT, object_path=TEXT, status=TEXT, months_with_status=BIGINT
)
_TOTALS_SCHEMA = build_schema(period=TEXT, rows=BIGINT, total_cents=BIGINT)


class LandingFailed(RuntimeError):
    """Raised when at least one month could not be landed."""


@dataclass(frozen=True)
class LandingReport:
    """The status of each month in a landing run, as one of `STATUSES`."""

    statuses: dict[str, str]

    @property
    def counts(self) -> dict[str, int]:
        status_counts = Counter(self.statuses.values())
        return {status: status_counts[status] for status in STATUSES}

    def months(self, status: str) -> list[str]:
        return [
            month
            for month, month_status in self.statuses.items()
            if month_status == status
        ]

    def raise_for_failures(self) -> None:
        if failed := self.months("failed"):
            raise LandingFailed(f"could not land {', '.join(failed)}")


def land_months(
    publisher: Publisher,
    landing: TripLanding,
    first_month: str,
    last_month: str,
    force: bool = False,
    inventory: DataFrame | None = None,
) -> LandingReport:
    """Land an inclusive range of months. A failed month keeps its existing data and doesn't stop the others.

    Unless `force` is set, a month is skipped if it is already landed or if its exact path appears as an
    `object_path` in `inventory`, such as an object store listing.
    """
    months = month_range(first_month, last_month)
    listed = [] if inventory is None else listed_months(landing, inventory, months)
    pending = [
        month
        for month in months
        if force or not (month in listed or landing.is_landed(month))
    ]
    staging = TemporaryFolder(landing.location, "_incoming-")
    landed = (
        landing.accept_all(publisher.download(pending, staging)) if pending else set()
    )
    staging.remove()
    statuses = {month: "success" if month in landed else "failed" for month in pending}
    return LandingReport({month: statuses.get(month, "skipped") for month in months})


def listed_months(
    landing: TripLanding, inventory: DataFrame, months: list[str]
) -> list[str]:
    """Return the months whose exact path appears in the landing zone inventory."""
    matched_df = inventory.filter(
        col("object_path").isin([landing.pattern.path(month) for month in months])
    )
    listed_paths = {
        row.object_path for row in matched_df.select("object_path").collect()
    }
    return [month for month in months if landing.pattern.path(month) in listed_paths]


def landed_totals(landing: TripLanding, months: list[str]) -> DataFrame:
    """Eagerly compute `rows` and `total_cents` from the current files of each landed month in `months`."""
    amounts = landing.read_columns(months, build_schema(total_amount=DOUBLE))
    file_totals = amounts.groupBy("file").agg(
        count("*").alias("rows"), F.sum(cents(col("total_amount"))).alias("cents")
    )
    monthly_totals = file_totals.groupBy(landing.pattern.month_of("file")).agg(
        F.sum("rows"), F.sum("cents")
    )
    return create_local_df(landing.spark, monthly_totals.collect(), _TOTALS_SCHEMA)


def build_status_df(landing: TripLanding, report: LandingReport) -> DataFrame:
    """Return one row per month in the report, with its path, status and the number of months with that status."""
    rows = [
        (m, landing.pattern.path(m), status, report.counts[status])
        for m, status in report.statuses.items()
    ]
    return create_local_df(landing.spark, rows, _STATUS_SCHEMA)
