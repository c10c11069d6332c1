"""Data quality audits of the raw trip files, covering rows that cleaning drops and anomalies that it misses."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    least,
    lit,
    when,
)

from rainfare.frames import source_months
from rainfare.functions.numbers import cents
from rainfare.functions.times import month_number, parse_month
from rainfare.functions.trips import DROPOFF, PICKUP, payment_label
from rainfare.operators.cleaning import is_valid_trip

# The amounts that should add up to `total_amount`.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)


def summarize_monthly_quality(raw_trips: DataFrame) -> DataFrame:
    """Compute the share of valid rows in each monthly file and count the anomalies among those rows."""
    month_offset = month_number(PICKUP) - parse_month("source_month")
    anomaly_checks = {
        "earlier_pickups": month_offset < 0,
        "later_pickups": month_offset > 0,
        "unlabelled_payments": payment_label(col("payment_type")).isNull(),
        "missing_zones": expr("pulocationid IS NULL OR dolocationid IS NULL"),
        "missing_passengers": expr("passenger_count IS NULL OR passenger_count = 0"),
        "odd_tips": expr(
            "tip_amount IS NULL OR tip_amount < 0 OR tip_amount > fare_amount"
        ),
    }
    return (
        raw_trips.withColumn("valid", is_valid_trip())
        .groupBy("source_month")
        .agg(
            count("*").alias("raw_rows"),
            count_if("valid").alias("valid_rows"),
            (count_if("valid") / count("*")).alias("valid_share"),
            *(
                count_if(col("valid") & condition).alias(name)
                for name, condition in anomaly_checks.items()
            ),
        )
    )


def deduplicate_trips(raw_trips: DataFrame) -> DataFrame:
    """Deduplicate trips, adding the occurrence count (`copies`) and a summary of their source months.

    Duplicates match on every column except `source_month`, with nulls treated as equal. Each group's months are
    tracked in a bitmask, because a distinct count would shuffle these wide rows a second time.
    """
    months = source_months(raw_trips)
    month_labels = lit(months).cast("array<string>")
    dedup_keys = [
        PICKUP,
        *(name for name in raw_trips.columns if name not in (PICKUP, "source_month")),
    ]
    bit_counts = (
        f"bit_count(bit_or(if(month DIV 64 = {word_index}, shiftleft(1L, month % 64), 0L)))"
        for word_index in range(len(months) // 64 + 1)
    )
    return (
        raw_trips.withColumn(
            "month", array_position(month_labels, col("source_month")).cast("int")
        )
        .groupBy(dedup_keys)
        .agg(
            count("*").alias("copies"),
            expr(" + ".join(bit_counts)).cast("bigint").alias("nb_months"),
            element_at(month_labels, F.min("month")).alias("first_month"),
            element_at(month_labels, F.max("month")).alias("last_month"),
        )
    )


def net_fare_reversals(raw_trips: DataFrame) -> DataFrame:
    """Compute monthly net fares, offsetting each reversal against one matching charge.

    The match count is the smaller of the charge and reversal counts per trip key and amount, which avoids a join.
    """
    fares = raw_trips.withColumn("cents", cents(col("fare_amount"))).filter(
        "cents != 0"
    )
    trip_keys = [
        PICKUP,
        DROPOFF,
        "source_month",
        "vendorid",
        "pulocationid",
        "dolocationid",
    ]
    fare_counts = fares.groupBy(*trip_keys, F.abs("cents").alias("fare")).agg(
        expr("count_if(cents > 0) AS charges"), expr("count_if(cents < 0) AS reversals")
    )
    return (
        fare_counts.withColumn("matched", least("charges", "reversals"))
        .groupBy("source_month")
        .agg(
            *(F.sum(name).alias(name) for name in ("charges", "reversals", "matched")),
            expr("sum(reversals - matched) AS unmatched_reversals"),
            expr("sum(charges * fare) AS gross_fare_cents"),
            expr("sum((charges - matched) * fare) AS net_fare_cents"),
        )
    )


def diff_reissued_trips(original: DataFrame, reissued: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence count changed in the reissued months.

    Trips have no primary key, so a corrected trip appears as one removed row and one added row.
    """
    baseline = original.filter(col("source_month").isin(source_months(reissued)))
    combined = baseline.withColumn("is_new", lit(False)).unionByName(
        reissued.withColumn("is_new", lit(True))
    )
    counts = combined.groupBy(reissued.columns).agg(
        expr("count_if(NOT is_new) AS copies_before"),
        expr("count_if(is_new) AS copies_after"),
    )
    change_kind = when(col("copies_before") == 0, "added").when(
        col("copies_after") == 0, "removed"
    )
    return counts.filter("copies_before != copies_after").withColumn(
        "change_kind", change_kind.otherwise("recounted")
    )


def reconcile_fares(raw_trips: DataFrame) -> DataFrame:
    """Reconcile `total_amount` against the sum of its charges in whole cents, per month and vendor."""
    expected_total = reduce(
        add, (coalesce(cents(col(name)), lit(0)) for name in CHARGE_COLUMNS)
    )
    return (
        raw_trips.withColumn("gap", cents(col("total_amount")) - expected_total)
        .groupBy("source_month", "vendorid")
        .agg(
            count("*").alias("nb_rows"),
            expr("count_if(gap IS NULL) AS no_total"),
            expr("count_if(gap = 0) AS balanced"),
            expr("count_if(gap > 0) AS overcharged"),
            expr("count_if(gap < 0) AS undercharged"),
            expr("coalesce(sum(gap), 0) AS net_gap_cents"),
            expr("coalesce(max(abs(gap)), 0) AS max_gap_cents"),
        )
    )
