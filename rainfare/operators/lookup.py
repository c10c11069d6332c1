"""Skew-tolerant joins against lookup tables with one row per join key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from rainfare.session import get_shuffle_partitions
from rainfare.sources.scratch import JoinSide


def join_lookup(
    df: DataFrame,
    lookup: DataFrame | JoinSide,
    join_keys: str | list[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup table, keeping unmatched rows by default.

    The lookup table is materialized, then broadcast if it is small. Otherwise, the join is salted with a hash
    of the `spread_by` column to distribute each key across tasks, and lookup rows are replicated only for the
    salt values that occur.
    """
    lookup_side = lookup if isinstance(lookup, JoinSide) else JoinSide.store(lookup)
    join_keys = [join_keys] if isinstance(join_keys, str) else join_keys
    if lookup_side.is_small:
        return df.join(broadcast(lookup_side.rows), join_keys, how)
    salted = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(get_shuffle_partitions(df.sparkSession)))
    )
    salted_lookup = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_side.rows, join_keys)
    )
    return salted.join(salted_lookup, [*join_keys, "_salt"], how).drop("_salt")
