"""DataFrame utilities."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    monotonically_increasing_id,
    raise_error,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def distinct_periods(df: DataFrame, period: Column | str) -> list:
    """Collect the sorted distinct values of a non-null month or day column. Low cardinality makes this safe."""
    return sorted(row[0] for row in df.select(period).distinct().collect())


def source_months(df: DataFrame) -> list[str]:
    """Return the sorted distinct months of the rows' source files."""
    return distinct_periods(df, "source_month")


def get_time_bounds(
    df: DataFrame, start_col: str, end_col: str | None = None
) -> tuple[Column, Column]:
    """Return the min and max timestamps as literals for predicate pushdown. Both are null for empty input."""
    min_micros, max_micros = df.agg(
        F.min(unix_micros(start_col)), F.max(unix_micros(end_col or start_col))
    ).first()
    return timestamp_micros(lit(min_micros)), timestamp_micros(lit(max_micros))


def with_salt(df: DataFrame, salt_col: str) -> DataFrame:
    """Add a unique salt to each row so that a shuffle can distribute even identical rows.

    Each partition is sorted first, so a retried task assigns the same salts. A random salt would
    duplicate some rows and lose others on retry.
    """
    return df.sortWithinPartitions(df.columns).withColumn(
        salt_col, monotonically_increasing_id()
    )


def with_pushdown_barrier(df: DataFrame, column: str) -> DataFrame:
    """Block predicate pushdown on an expensive column so that downstream filters don't recompute it.

    Spark pushes a filter through a projection by inlining the expression, but stops at a generator.
    The rows are unchanged.
    """
    return df.withColumn(column, explode(array(column)))


def with_bigint_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the given decimal count columns to `bigint`. Overflow raises an error instead of returning null."""

    def cast_to_bigint(name: str) -> Column:
        message = concat(
            lit(
                f"{name} is too large for bigint; the operator gives it as a decimal: "
            ),
            name,
        )
        return when(col(name) > 2**63 - 1, raise_error(message)).otherwise(
            col(name).try_cast("bigint")
        )

    return df.withColumns({name: cast_to_bigint(name) for name in columns})
