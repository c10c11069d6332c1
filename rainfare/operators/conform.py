"""Conform DataFrames to a target schema and validate string length limits."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    inline,
    length,
    lit,
    rtrim,
    struct,
)
from pyspark.sql.types import StructField, StructType

from rainfare.functions.times import to_utc_ntz
from rainfare.schemas import TIMESTAMP, TIMESTAMP_NTZ


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Select and cast exactly the columns of a flat schema, matching input column names case-insensitively.

    Values that can't be cast to the target type become null. Missing columns are filled from `defaults`,
    and raise `ValueError` if they have no default. Nulls in existing columns are preserved.
    """
    if [(f.name, f.dataType) for f in df.schema] == [
        (f.name, f.dataType) for f in schema
    ]:
        return df
    defaults = defaults or {}
    source_fields = {f.name.lower(): f for f in df.schema}
    missing_columns = [
        name
        for name in schema.names
        if name not in source_fields and name not in defaults
    ]
    if missing_columns:
        raise ValueError(f"the input lacks these columns: {', '.join(missing_columns)}")

    def conform_column(target_field: StructField) -> Column:
        source_field = source_fields.get(target_field.name)
        if source_field is None:
            return lit(defaults[target_field.name]).cast(target_field.dataType)
        if source_field.dataType == target_field.dataType:
            return df[source_field.name]
        if (source_field.dataType, target_field.dataType) == (TIMESTAMP, TIMESTAMP_NTZ):
            return to_utc_ntz(source_field.name)
        return df[source_field.name].try_cast(target_field.dataType)

    return df.select(*map(conform_column, schema)).toDF(*schema.names)


def stored_length(column: str) -> Column:
    """Return the length used for limit checks: the number of code points, excluding trailing spaces."""
    return length(rtrim(column))


def exceeds_limits(limits: Mapping[str, int]) -> Column:
    """Return a predicate that is true if any column exceeds its length limit. Nulls never exceed a limit."""
    too_long = reduce(
        or_, (stored_length(column) > limit for column, limit in limits.items())
    )
    return coalesce(too_long, lit(False))


def length_report(
    accepted: DataFrame, rejected: DataFrame, limits: Mapping[str, int]
) -> DataFrame:
    """Return one row per column in `limits` with its longest length, over-limit row count, and the load's totals."""
    input_rows = accepted.select(*limits, lit(True).alias("loaded")).unionByName(
        rejected.select(*limits, lit(False).alias("loaded"))
    )
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            lit(limit).alias("max_length"),
            F.max(stored_length(column)).alias("longest"),
            count_if(stored_length(column) > limit).alias("rows_too_long"),
            count("*").alias("rows_offered"),
            count_if("loaded").alias("rows_loaded"),
        )
        for column, limit in limits.items()
    ]
    return input_rows.agg(array(*column_stats).alias("report")).select(inline("report"))
