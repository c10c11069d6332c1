"""Predefined queries that apply each operator to the full `documents`, `pages` or `embeddings` table.

Each query takes a Spark session and the input table directory. Queries that tokenize also take the vocabulary
directory, which defaults to the `TOKENIZER_DIR` environment variable.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
)

from rainfare.llm.bpe import BytePairCodec
from rainfare.llm.embedding_dedup import near_duplicate_vectors
from rainfare.llm.language_id import LanguageModel
from rainfare.llm.licenses import scan_licenses
from rainfare.llm.main_text import main_text
from rainfare.llm.mixing import plan_mixture
from rainfare.llm.neighbours import OneBitIndex
from rainfare.llm.simhash import near_duplicate_groups
from rainfare.llm.token_shards import TokenShards
from rainfare.llm.tokenizing import WordEncoder
from rainfare.llm.warc import WebArchive
from rainfare.sources.inputs import read_input_with_inferred_schema
from rainfare.sources.scratch import create_scratch_folder
from rainfare.sources.storage import Location

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
# Vectors whose id is a multiple of this value are used as nearest-neighbour queries.
QUERY_SPACING = 100


def tokenizer_file(
    spark: SparkSession, name: str, tokenizer_dir: str | None = None
) -> Location:
    """Resolve a vocabulary file's location. The directory may be a URI or a local path on the submitting machine."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "name the folder of vocabulary files, as an argument or in TOKENIZER_DIR"
        )
    return (
        Location(
            spark,
            directory if ":/" in directory else f"file://{Path(directory).resolve()}",
        )
        / name
    )


def token_shard_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents to token shards, then read back each document's offset, token count and checksum."""
    shards = TokenShards(create_scratch_folder(spark, "tokens"))
    encoder = WordEncoder(tokenizer_file(spark, WORD_VOCABULARY, tokenizer_dir))
    shards.write(
        read_input_with_inferred_schema(spark, tables_dir, "documents"),
        encoder,
        END_OF_DOCUMENT,
    )
    return shards.read(as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.95, and flag one per group to keep."""
    return near_duplicate_vectors(
        read_input_with_inferred_schema(spark, tables_dir, "embeddings")
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each document with the licences detected by name or by notice text."""
    return scan_licenses(
        read_input_with_inferred_schema(spark, tables_dir, "documents")
    )


def web_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, look up each URL in the capture index, and return the matching records' metadata."""
    pages = read_input_with_inferred_schema(spark, tables_dir, "pages")
    archive = WebArchive(create_scratch_folder(spark, "archive"))
    archive.write(pages)
    return archive.read_urls(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebalance the sources into a corpus-sized mixture, with one row each time a document is sampled."""
    mixture = plan_mixture(
        read_input_with_inferred_schema(spark, tables_dir, "documents")
    )
    return mixture.draws().withColumn("exponent", lit(mixture.exponent))


def byte_pair_round_trip(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    codec = BytePairCodec(tokenizer_file(spark, BYTE_VOCABULARY, tokenizer_dir))
    documents = read_input_with_inferred_schema(spark, tables_dir, "documents")
    return documents.select(
        "doc_id", codec.round_trip("text", as_bytes=True).alias("coded")
    ).select(
        "doc_id",
        expr("length(coded.token_ids) DIV 4").alias("n_tokens"),
        sha2("coded.token_ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_input_with_inferred_schema(spark, tables_dir, "documents")
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 25% evaluation split excluded from training. Null for a null id."""
    return crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a language classifier on the training split and predict the language of every document."""
    documents = read_input_with_inferred_schema(spark, tables_dir, "documents")
    held_out = is_held_out(col("doc_id"))
    model = LanguageModel.fit(documents.filter(~held_out))
    return documents.select("doc_id", model.predict("text").alias("predicted")).select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        col("predicted.lang").alias("lang_pred"),
        "predicted.score",
        "predicted.accepted",
    )


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index all embeddings and find the 10 nearest neighbours of each vector selected by `QUERY_SPACING`."""
    embeddings = read_input_with_inferred_schema(spark, tables_dir, "embeddings")
    return OneBitIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_SPACING == 0), k=10
    )


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page and count its characters."""
    pages = read_input_with_inferred_schema(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", length("text").cast("long"))
