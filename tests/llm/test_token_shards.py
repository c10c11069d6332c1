"""Tests that token shards round-trip the exact IDs produced by the tokenizers library."""

import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from rainfare.llm import queries
from rainfare.llm.batches import lengths_to_offsets
from rainfare.llm.frame_of_reference import BLOCK_VALUES, decode_blocks, encode_blocks
from rainfare.llm.token_shards import ShardReader, TokenShards
from rainfare.llm.tokenizing import TextEncoder, WordEncoder
from tests.building import values
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)

END_TOKEN = queries.END_OF_DOCUMENT


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.tokenizer_file(spark, queries.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.read_text())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


class FailingEncoder(WordEncoder):
    """Encoder that fails a task's first attempt if any text ends in `!`."""

    def __call__(self, texts):
        if TaskContext.get().attemptNumber() == 0 and any(
            text.endswith("!") for text in texts.to_pylist()
        ):
            raise RuntimeError("executor lost")
        return super().__call__(texts)


@settings(deadline=None)
@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([1, 50, 90, 100]),
    st.integers(0),
)
def test_block_encoding_round_trips(
    count, typical_bits, outlier_bits, percentile, seed
):
    rng = np.random.default_rng(seed)
    numbers = rng.integers(
        0, np.where(rng.random(count) < 0.07, 1 << outlier_bits, 1 << typical_bits)
    )
    encoded, block_sizes = encode_blocks(numbers, percentile)
    assert (
        decode_blocks(encoded, lengths_to_offsets(block_sizes)[:-1])[:count].tolist()
        == numbers.tolist()
    )


def test_outliers_use_exception_list_instead_of_increasing_bit_width():
    numbers = 1_000_000 + np.arange(BLOCK_VALUES) % 8
    numbers[[5, 77]] = 2**32 - 1
    header_bytes = 7
    packed_bytes = 3 * BLOCK_VALUES // 8
    exception_bytes = 2 * (1 + 4)
    assert encode_blocks(numbers)[1].tolist() == [
        header_bytes + packed_bytes + exception_bytes
    ]
    assert encode_blocks(numbers, percentile=100)[1].tolist() == [
        header_bytes + 4 * BLOCK_VALUES
    ]
    assert encode_blocks(np.full(BLOCK_VALUES, 9))[1].tolist() == [header_bytes]


def test_word_encoder_matches_text_encoder(vocabulary, library_ids):
    small_cache_encoder = WordEncoder(vocabulary, cache_bytes=600)
    text_encoder = TextEncoder(vocabulary)
    for texts in (
        EDGE_CASE_TEXTS[1:],
        [make_random_text(1, 99), *EDGE_CASE_TEXTS[1:6]],
        [""],
        [make_random_text(1, 200)],
    ):
        expected = list(map(library_ids, texts))
        assert (
            small_cache_encoder(pa.array(texts)).to_pylist()
            == text_encoder(pa.array(texts)).to_pylist()
            == expected
        )


def test_unicode_letters_next_to_punctuation_match_reference_tokenizer(
    vocabulary, library_ids
):
    letters = [letter for letter in map(chr, range(0x2200)) if letter.isalpha()]
    text = " ".join(f"a{letter}. {letter}a?! {letter}" for letter in letters)
    assert WordEncoder(vocabulary)(pa.array([text])).to_pylist() == [library_ids(text)]


def test_query_matches_reference_tokenizer_on_sample(spark, sample_dir, library_ids):
    rows = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    encoded_docs = [
        np.array([*library_ids(row["text"]), END_TOKEN], "<u4") for row in rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (row["doc_id"], offset, len(token_ids), zlib.crc32(token_ids))
        for row, token_ids, offset in zip(rows, encoded_docs, offsets)
    ]
    assert sorted(values(queries.token_shard_round_trip(spark, sample_dir))) == expected


def test_edge_case_rows_are_written_in_order_across_shards(
    spark, folder, vocabulary, library_ids, as_if_large
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, -3),
        *[(20, "again")] * 90,
        (21, make_random_text(2, 70_000)),
        (2**62, "far"),
        (None, "last"),
    ]
    shards = TokenShards(folder / "a corpus")
    shards.write(
        with_conflicting_columns(documents(spark, rows[::-1])),
        WordEncoder(vocabulary),
        END_TOKEN,
        shard_tokens=50,
    )
    encoded_docs = [[*library_ids(text), END_TOKEN] for _, text in rows]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), token_ids)
        for (doc_id, _), token_ids, offset in zip(rows, encoded_docs, offsets)
    ]
    assert sorted(values(shards.read()), key=lambda row: row[1]) == expected
    assert shards.manifest().count() > 3

    token_stream = [token for token_ids in encoded_docs for token in token_ids]
    for start, stop in [
        (0, 1),
        (127, 129),
        (5, 150_000),
        (len(token_stream) - 3, len(token_stream) + 9),
    ]:
        chunks = sorted(values(shards.read_range(start, stop)))
        assert [token for _, chunk in chunks for token in chunk] == token_stream[
            start:stop
        ]


def test_read_ignores_orphan_files_from_failed_tasks(
    spark, folder, vocabulary, as_if_large
):
    rows = [(doc_id, "word" if doc_id < 399 else "word !") for doc_id in range(400)]
    shards = TokenShards(folder)
    shards.write(
        documents(spark, rows), FailingEncoder(vocabulary), END_TOKEN, shard_tokens=10
    )
    assert len(folder.names("*.pfor")) > shards.manifest().count()
    assert sorted(values(shards.read(), "doc_id", "start")) == [
        (doc_id, 2 * doc_id) for doc_id in range(400)
    ]


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(
    spark, folder, vocabulary
):
    shards = TokenShards(folder)
    shards.write(documents(spark, []), WordEncoder(vocabulary), END_TOKEN)
    assert shards.read().count() == 0
    with pytest.raises(FileExistsError):
        shards.write(
            documents(spark, [(1, "late")]), WordEncoder(vocabulary), END_TOKEN
        )


def test_reader_rejects_truncated_shard(spark, folder, vocabulary):
    TokenShards(folder).write(
        documents(spark, [(1, make_random_text(3, 50))]),
        WordEncoder(vocabulary),
        END_TOKEN,
    )
    [shard_path] = Path(folder.uri).glob("*.pfor")
    with pytest.raises(ValueError, match="whole token shard"):
        ShardReader(pa.BufferReader(shard_path.read_bytes()[:-1]))
