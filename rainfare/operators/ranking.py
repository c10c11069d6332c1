"""Row ranking for small reports, and sequential IDs and prefix sums for tables of any size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from rainfare.sources.scratch import materialize

# `monotonically_increasing_id` stores the row position in these low bits and the partition ID in the upper bits.
_POSITION_BITS = 33


def with_row_rank(report: DataFrame, *order: Column | str) -> DataFrame:
    """Sort a report by `order` and add a 1-based `row_rank`.

    The sort runs in a single task, so use this only for aggregates by hour, category or zone, never for trips.
    """
    return report.withColumn(
        "row_rank", row_number().over(Window.orderBy(*order))
    ).orderBy("row_rank")


def assign_sequential_ids(
    df: DataFrame, id_column: str, first_id: int, order: list[str]
) -> tuple[DataFrame, int]:
    """Assign consecutive IDs from `first_id` in the given order. Return the DataFrame and the number of IDs assigned.

    Rows are range-partitioned and materialized, so their positions are stable even if executors are lost.
    Each partition is offset by the row count of the preceding partitions. Using the input partition ID as
    the last sort key spreads heavily skewed keys across multiple partitions.
    """
    ordered = df.withColumn("_split", spark_partition_id()).orderBy(*order, "_split")
    indexed = materialize(
        ordered.select(*df.columns, monotonically_increasing_id().alias("_place"))
    )
    indexed = indexed.withColumn(
        "_range", shiftright("_place", _POSITION_BITS).cast("int")
    )
    # Collects only one row per shuffle partition.
    sizes = dict(indexed.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=first_id,
    )
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    sequential_id = expr(f"{offset_expr} + _place % {1 << _POSITION_BITS}")
    return indexed.select(*df.columns, sequential_id.alias(id_column)), sum(
        sizes.values()
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    value_column: str,
    order: Sequence[str],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `value_column` over the preceding rows in each group. Group keys must not be null.

    Groups are range-partitioned. Each partition computes a local prefix sum, offset by the total of the
    preceding partitions, so no task has to process a whole group.
    """
    ordered = df.orderBy(*groups, *order).withColumn(
        "_place", monotonically_increasing_id()
    )
    indexed = materialize(ordered).withColumn(
        "_range", shiftright("_place", _POSITION_BITS)
    )
    partition_keys = [*groups, "_range"]
    totals = indexed.groupBy(*partition_keys).agg(
        F.sum(value_column).alias(value_column)
    )
    offsets = totals.select(
        *partition_keys,
        _exclusive_prefix_sum(value_column, groups, "_range").alias("_start"),
    )
    prefix_sum = col("_start") + _exclusive_prefix_sum(
        value_column, partition_keys, "_place"
    )
    return indexed.join(offsets, partition_keys).select(
        *df.columns, prefix_sum.alias(output_column)
    )


def _exclusive_prefix_sum(
    value_column: str, groups: Sequence[str], order: str
) -> Column:
    window = (
        Window.partitionBy(*groups)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_column).over(window) - col(value_column)
