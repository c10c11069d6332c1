"""Tests for the corpus pipeline stages and for queries that have a SQL definition."""

import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, desc, when
from tokenizers import Tokenizer

import corpus_pipeline
from rainfare.llm import queries
from rainfare.plans.catalog import get_sql_definition
from rainfare.sources.scratch import materialize
from tests.building import values
from tests.comparing import assert_same_rows, run_sql
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    embeddings,
    pages,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    longest_doc = sample_df.orderBy(desc("n_chars")).first()
    injected_rows = [
        (5000, longest_doc.text),
        (5001, longest_doc.text + " and"),
        (5002, "404 !!!"),
        (5003, "完全不同的文字" * 9, None),
    ]
    skewed_df = sample_df.withColumn(
        "source", when(col("doc_id") % 3 == 0, "hot").otherwise(col("source"))
    )
    results = [skewed_df.union(documents(spark, injected_rows))]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], sample_dir)))
    assert all(result.dtypes == sample_df.dtypes for result in results[:-1])

    input_ids, filtered_ids, deduplicated_ids, mixed_ids, encoded_ids = (
        Counter(values(result, "doc_id")) for result in results
    )
    assert {5002, 5003} <= set(input_ids - filtered_ids) and (
        input_ids - filtered_ids
    ).total() < 6
    assert {5000, 5001} <= set(
        filtered_ids - deduplicated_ids
    ) and longest_doc.doc_id in deduplicated_ids
    assert (
        deduplicated_ids.total() == results[2].select("text").distinct().count() > 850
    )
    assert set(mixed_ids) < set(deduplicated_ids) and max(mixed_ids.values()) > 1
    assert (
        results[3].filter("source = 'hot'").count()
        < 0.7 * results[2].filter("source = 'hot'").count()
    )
    assert encoded_ids == mixed_ids and all(values(results[-1], "decodes_to_text"))

    reference_tokenizer = Tokenizer.from_str(
        queries.tokenizer_file(spark, queries.BYTE_VOCABULARY).read_text()
    )
    texts = dict(values(sample_df, "doc_id", "text"))
    assert all(
        ids == reference_tokenizer.encode(texts[doc_id]).ids
        for doc_id, ids in values(results[-1], "doc_id", "token_ids")
    )


@pytest.mark.parametrize(
    "rows",
    [[], [*enumerate(EDGE_CASE_TEXTS), (None, "some words", None, None)] * 2],
    ids=len,
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    round_trip_flags = values(
        corpus_pipeline.run(spark, str(tmp_path)), "decodes_to_text"
    )
    assert all(round_trip_flags) and bool(round_trip_flags) == bool(rows)


def test_pipeline_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    documents(spark, [(1, "text")]).write.parquet(str(tmp_path / "documents.parquet"))
    conditions = iter(["true", "raise_error('stopped') IS NULL", "true"])

    def stub_stage(_, docs, __):
        return docs.filter(next(conditions)).withColumn("doc_id", col("doc_id") * 10)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", stub_stage), ("second", stub_stage)]
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))
    assert values(
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work")), "doc_id"
    ) == [100]


def test_other_modules_do_not_depend_on_llm_package():
    llm_dir = Path(queries.__file__).parent
    other_modules = (
        path for path in llm_dir.parent.rglob("*.py") if llm_dir not in path.parents
    )
    assert [
        path.name for path in other_modules if re.search(r"\bllm\b", path.read_text())
    ] == []


@pytest.mark.parametrize(
    "query", [queries.embedding_duplicates, queries.web_archive_round_trip]
)
def test_query_matches_sql_definition_on_input_with_duplicates(spark, tmp_path, query):
    vectors = np.random.default_rng(1).normal(size=(150, 4)).tolist()
    invalid_vectors = [None, [0.0] * 4, [1.0, None, 1.0, 1.0], [np.nan] * 4]
    embeddings(spark, enumerate(vectors + vectors[:9] + invalid_vectors)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    page_rows = [
        (page_id, f"http://example.org/{page_id % 4}", markup)
        for page_id, markup in enumerate(EDGE_CASE_TEXTS * 3)
    ]
    pages(spark, page_rows).write.parquet(str(tmp_path / "pages.parquet"))
    assert_same_rows(
        query(spark, str(tmp_path)), run_sql(get_sql_definition(query), tmp_path)
    )
