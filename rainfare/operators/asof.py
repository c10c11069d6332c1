"""As-of join: match each row to the latest reading at or before its timestamp."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from rainfare.frames import with_salt
from rainfare.functions.times import SECONDS_PER_DAY, epoch_seconds
from rainfare.session import get_shuffle_partitions
from rainfare.sources.scratch import broadcast_if_small, materialize

_BUCKET_SECONDS = 600
# Salted keys are hash partitioned, which only balances the load if each partition gets several.
_SALTS_PER_PARTITION = 4


def asof_join(
    df: DataFrame,
    readings: DataFrame,
    row_time_col: str,
    reading_time_col: str,
    tolerance_seconds: int,
    tie_breaker: str,
) -> DataFrame:
    """Left join each row to the latest reading at most `tolerance_seconds` before it, with nulls if there is none.

    Both time columns hold wall-clock times. Among readings with equal timestamps, the highest `tie_breaker` is kept.

    To avoid a range join, rows and readings are unioned and split into short time buckets that are
    forward-filled independently, so the rows are shuffled once. Skewed buckets (those with more than one
    partition's share of the rows) are salted, and their readings are replicated for each salt value.
    """
    bucketed = df.withColumn("_time", col(row_time_col)).withColumn(
        "_bucket", _bucket()
    )
    deduped_readings = materialize(
        readings.filter(isnotnull(reading_time_col))
        .groupBy(col(reading_time_col).alias("_time"))
        .agg(
            F.max(struct(col(tie_breaker).alias("_order"), *readings.columns)).alias(
                "_reading"
            )
        )
        .withColumn("_bucket", _bucket())
    )
    salt_counts = broadcast_if_small(_compute_salt_counts(bucketed, deduped_readings))
    salted_readings = (
        deduped_readings.unionByName(
            _carry_forward_readings(deduped_readings, tolerance_seconds)
        )
        .join(salt_counts, "_bucket", "left")
        .withColumn("_lane", expr("explode(sequence(0, coalesce(_lanes, 1) - 1))"))
    )
    forward_fill_window = (
        Window.partitionBy("_bucket", "_lane")
        .orderBy("_time", isnull("_reading"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_tolerance = expr(
        f"_time <= _latest.`{reading_time_col}` + INTERVAL '{tolerance_seconds}' SECOND"
    )
    return (
        _salt_skewed_buckets(bucketed, salt_counts)
        .unionByName(salted_readings, allowMissingColumns=True)
        .withColumn(
            "_latest", last("_reading", ignorenulls=True).over(forward_fill_window)
        )
        .filter("_reading IS NULL")
        .withColumns(
            {
                row_time_col: col("_time"),
                "_latest": when(within_tolerance, col("_latest")),
            }
        )
        .select(
            *df.columns,
            *(col("_latest")[name].alias(name) for name in readings.columns),
        )
    )


def _bucket(offset_seconds: int = 0) -> Column:
    """Return the bucket of `_time` plus an offset. Null times go to bucket 0, where they sort before any reading."""
    seconds = coalesce(epoch_seconds(col("_time")), lit(0))
    return floor((seconds + offset_seconds) / _BUCKET_SECONDS)


def _compute_salt_counts(bucketed: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the salt count (`_lanes`) per skewed bucket, capped so replicated readings never outnumber the rows."""
    combined = bucketed.selectExpr("_bucket", "true AS is_row").union(
        readings.selectExpr("_bucket", "false")
    )
    counts = materialize(
        combined.groupBy("_bucket").agg(
            expr("count_if(is_row) AS rows"), expr("count_if(NOT is_row) AS readings")
        )
    )
    skew_ratio = try_divide(
        col("rows") * get_shuffle_partitions(bucketed.sparkSession),
        counts.agg(F.sum("rows")).scalar(),
    )
    return (
        counts.withColumn("shares", skew_ratio)
        .filter("shares > 1")
        .selectExpr(
            "_bucket",
            f"least(ceil(shares * {_SALTS_PER_PARTITION}), rows DIV (readings + 1)) AS _lanes",
        )
        .filter("_lanes > 1")
    )


def _salt_skewed_buckets(bucketed: DataFrame, salt_counts: DataFrame) -> DataFrame:
    """Add the salt column `_lane`, assigned round-robin to the rows of each skewed bucket."""
    if salt_counts.isEmpty():
        return bucketed.withColumn("_lane", lit(0))
    salted = with_salt(bucketed, "_salt").join(salt_counts, "_bucket", "left")
    return salted.withColumn("_lane", expr("_salt % coalesce(_lanes, 1)"))


def _carry_forward_readings(readings: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Replicate each bucket's last reading into the later buckets that may need it to seed their forward fill."""
    last_readings = readings.groupBy("_bucket").agg(
        F.max("_time").alias("_time"), max_by("_reading", "_time").alias("_reading")
    )
    day_window = Window.partitionBy(
        floor(col("_bucket") * _BUCKET_SECONDS / SECONDS_PER_DAY)
    )
    end_bucket = least(
        lead("_bucket").over(day_window.orderBy("_bucket")), _bucket(tolerance_seconds)
    )
    return (
        last_readings.withColumn("reach", end_bucket)
        .filter("reach > _bucket")
        .selectExpr(
            "_time", "_reading", "explode(sequence(_bucket + 1, reach)) AS _bucket"
        )
    )
