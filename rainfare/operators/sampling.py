"""Deterministic sampling based on row content, independent of row order and partitioning."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from rainfare.functions.times import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    floor_to,
    from_epoch_seconds,
)
from rainfare.session import get_shuffle_partitions
from rainfare.sources.scratch import broadcast_if_small, materialize

_COPIES_PER_CHUNK = 100_000

# log(1 / p), where p bounds the probability that a stratum's last selected sampling key is outside the ranked band.
_LOG_INVERSE_FAILURE_PROBABILITY = math.log(1e18)


def get_earliest_rows(rows: DataFrame, time_col: str, limit: int) -> DataFrame:
    """Return the first `limit` rows by a non-null wall-clock time, breaking ties on the other columns.

    A plain top-k would collect `limit` rows from every task. Counting per hour first gives a cutoff that
    leaves most tasks with no rows to send.
    """
    hourly_counts = rows.groupBy(
        floor_to(epoch_seconds(col(time_col)), SECONDS_PER_HOUR).alias("hour")
    ).count()
    cumulative_counts = hourly_counts.withColumn(
        "through", F.sum("count").over(Window.orderBy("hour"))
    )
    cutoff_hour = (
        cumulative_counts.filter(col("through") >= limit).agg(F.min("hour")).first()[0]
    )
    if cutoff_hour is not None:
        rows = rows.filter(
            col(time_col) < from_epoch_seconds(lit(cutoff_hour + SECONDS_PER_HOUR))
        )
    return rows.orderBy(
        time_col, *(name for name in rows.columns if name != time_col)
    ).limit(limit)


def stratified_sample(
    rows: DataFrame, stratum_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample exactly `ceil(n / one_in)` random rows from each non-null stratum and add their sampling `weight`.

    Each row gets a sampling key in [0, 1), and the lowest keys are selected. Keys well below or above the
    expected threshold are accepted or rejected directly, so only a band of about sqrt(sample size) rows is ranked
    (Meng, "Scalable Simple Random Sampling and Stratified Sampling", 2013).
    """
    margin = f"(sqrt(3 * {_LOG_INVERSE_FAILURE_PROBABILITY} * _quota) + 2 * {_LOG_INVERSE_FAILURE_PROBABILITY})"
    thresholds = broadcast_if_small(
        rows.groupBy(stratum_col)
        .agg(count("*").alias("_size"))
        .selectExpr("*", f"(_size + {one_in - 1}) DIV {one_in} AS _quota")
        .selectExpr(
            "*",
            f"(_quota - {margin}) / _size AS _low",
            f"(_quota + {margin}) / _size AS _high",
        )
    )
    candidates = materialize(
        _with_sampling_key(rows, seed)
        .join(thresholds, stratum_col)
        .filter("_ticket < _high")
    )
    remaining_quotas = candidates.groupBy(stratum_col).agg(
        expr("max(_quota) - count_if(_ticket < _low) AS _places")
    )
    band_rank = row_number().over(
        Window.partitionBy(stratum_col).orderBy("_ticket", *rows.columns)
    )
    band_sample = (
        candidates.filter("_ticket >= _low")
        .withColumn("_place", band_rank)
        .join(remaining_quotas, stratum_col)
        .filter("_place <= _places")
    )
    sample = candidates.filter("_ticket < _low").unionByName(
        band_sample.select(candidates.columns)
    )
    return sample.select(*rows.columns, expr("_size / _quota AS weight"))


def _with_sampling_key(rows: DataFrame, seed: int) -> DataFrame:
    """Add `_ticket`, a hash of the row and its duplicate index, so that duplicates are sampled independently."""
    row_counts = rows.groupBy(rows.columns).agg(count("*").alias("_copies"))
    small_groups = row_counts.filter(col("_copies") <= _COPIES_PER_CHUNK).selectExpr(
        "*", "1L AS _first"
    )
    large_group_chunks = row_counts.filter(
        col("_copies") > _COPIES_PER_CHUNK
    ).selectExpr("*", f"explode(sequence(1, _copies, {_COPIES_PER_CHUNK})) AS _first")
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    numbered = small_groups.union(
        large_group_chunks.repartition(num_partitions, "_first", *rows.columns)
    ).selectExpr(
        "*",
        f"explode(sequence(_first, least(_first + {_COPIES_PER_CHUNK - 1}, _copies))) AS _copy",
    )
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "_copy", *rows.columns), 11)
    return numbered.select(*rows.columns, (hash_bits / 2.0**53).alias("_ticket"))
