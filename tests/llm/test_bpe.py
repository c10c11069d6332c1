"""Tests for byte-pair encoding, using the tokenizers library as the reference."""

import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from rainfare.llm import queries
from rainfare.llm.bpe import BytePairCodec, Vocabulary
from tests.building import values
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "a",
    "e",
    "th",
    "ing",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "=",
    "0",
    "é",
    "日",
    "🙂",
    "<|endoftext|>",
    "<|",
]
FRAGMENT_RUNS = st.tuples(
    st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 2, 3, 60])
)


@pytest.fixture(scope="module")
def file(spark):
    return queries.tokenizer_file(spark, queries.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def library(file) -> Tokenizer:
    return Tokenizer.from_str(file.read_text())


@pytest.fixture(scope="module")
def vocabulary(file) -> Vocabulary:
    return Vocabulary(file.read_text())


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None)
@given(st.lists(st.lists(FRAGMENT_RUNS, max_size=9), min_size=1))
def test_merges_match_reference_for_runs_and_ties(vocabulary, library, runs_per_text):
    texts = [
        "".join(fragment * count for fragment, count in runs) for runs in runs_per_text
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


def test_pretokenization_matches_reference_across_character_classes(
    vocabulary, library
):
    code_points = [
        *range(0x3100),
        *(
            code
            for code in range(0x3100, sys.maxunicode, 23)
            if chr(code).isprintable()
        ),
    ]
    texts = [
        f"a{char}'s {char}{char}  {char}1"
        for char in map(chr, code_points)
        if char.isprintable() or char.isspace()
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 400) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_for_arbitrary_ids(vocabulary, library, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_round_trips_edge_case_duplicate_and_long_texts(spark, file, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 100_000,
        make_random_text(1, 400_000),
    ]
    codec = BytePairCodec(file)
    input_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    result_df = input_df.select("doc_id", codec.encode("text").alias("ids")).withColumn(
        "text", codec.decode(col("ids"))
    )
    expected = zip(
        range(len(texts)),
        reference_token_ids(library, texts),
        (text or "" for text in texts),
    )
    assert sorted(values(result_df)) == list(expected)


def test_handles_null_ids_and_empty_input(spark, file):
    codec = BytePairCodec(file)
    ids_df = spark.sql(
        "VALUES (1, array(15496, NULL, -4)), (2, NULL) AS lists(number, ids)"
    )
    assert sorted(values(ids_df.select("number", codec.decode(col("ids"))))) == [
        (1, "Hello"),
        (2, ""),
    ]
    assert values(documents(spark, []).select(codec.round_trip("text"))) == []


def test_query_matches_reference_on_sample_data(spark, sample_dir, library):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, ids in zip(
            table["doc_id"].to_pylist(),
            reference_token_ids(library, table["text"].to_pylist()),
        )
        for text in [library.decode(ids, skip_special_tokens=False)]
    ]
    assert sorted(values(queries.byte_pair_round_trip(spark, sample_dir))) == sorted(
        expected
    )


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(queries.tokenizer_file(spark, queries.WORD_VOCABULARY))
