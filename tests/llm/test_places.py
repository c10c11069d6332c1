"""Tests for excluding rows by row IDs derived from file positions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from rainfare.llm.places import with_row_ids, exclude_row_ids
from tests.building import values
from tests.settings import temporary_settings


@pytest.fixture
def stored(spark, folder):
    """Return a 3,000-row DataFrame backed by three Parquet files with many row groups each."""
    spark.range(3000, numPartitions=3).write.option("parquet.block.size", 1024).parquet(
        (folder / "rows").uri
    )
    return spark.read.parquet((folder / "rows").uri)


def test_excludes_rows_from_split_files_without_copy_or_shuffle(
    spark, stored, as_if_large, monkeypatch
):
    monkeypatch.setattr("rainfare.llm.places._STRETCH_BITS", 6)
    indexed_df = with_row_ids(stored.filter("id >= 500"))
    result_df = exclude_row_ids(indexed_df, indexed_df.filter("row.id % 3 = 0"))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert sorted(values(result_df, "id")) == [i for i in range(500, 3000) if i % 3]
    assert sorted(result_df.inputFiles()) == sorted(stored.inputFiles())
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["union", "explode"])
def test_duplicates_of_same_source_row_get_unique_row_ids(stored, how):
    exploded_df = stored.withColumn("copy", explode(array(lit(0), lit(1)))).drop("copy")
    indexed_df = with_row_ids(stored.union(stored) if how == "union" else exploded_df)
    duplicates_df = indexed_df.groupBy("row").agg(F.max("place").alias("place"))
    assert Counter(values(exclude_row_ids(indexed_df, duplicates_df), "id")) == Counter(
        range(3000)
    )


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_handles_conflicting_column_names_and_empty_exclusion_set(
    spark, folder, file_format
):
    df = spark.range(2).selectExpr(
        "id AS _metadata", "id AS `a.b`", "id AS place", "id AS row"
    )
    df.write.save((folder / "rows").uri, file_format)
    indexed_df = with_row_ids(spark.read.load((folder / "rows").uri, file_format))
    result_df = exclude_row_ids(indexed_df, indexed_df.filter("false"))
    assert result_df.columns == df.columns and sorted(values(result_df)) == [
        (0,) * 4,
        (1,) * 4,
    ]
