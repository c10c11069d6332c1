"""Convert raw documents to token IDs: language identification, near-deduplication, source mixing and encoding.

Each stage takes a session, the previous stage's output and the input table directory. All stages except the last
preserve the input columns. Each result is written as Parquet to the session's shared checkpoint directory before the
next stage reads it, so losing an executor never causes an earlier stage to be recomputed.

Every stage processes texts of any length without truncation and returns empty output for empty input. Extra columns
may have any name; they are ignored and passed through until the last stage.

Usage: `spark-submit corpus_pipeline.py TABLES OUTPUT`.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from rainfare.llm.bpe import BytePairCodec
from rainfare.llm.language_id import LanguageModel
from rainfare.llm.mixing import plan_mixture
from rainfare.llm.queries import BYTE_VOCABULARY, is_held_out, tokenizer_file
from rainfare.llm.simhash import drop_near_duplicates
from rainfare.session import build_session
from rainfare.sources.inputs import read_input_with_inferred_schema
from rainfare.sources.scratch import create_scratch_folder, scratch_scope
from rainfare.sources.storage import Location


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the document labels and drop texts with no letters or no clear language.

    Null and empty texts are dropped. Rows with a null `lang` or `doc_id` are excluded from training but still
    classified. Duplicate rows are kept or dropped together.
    """
    return LanguageModel.fit(docs.filter(~is_held_out(col("doc_id")))).keep_accepted(
        docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, clustering SimHash fingerprints of four-word shingles at Hamming distance 4 or less.

    Each cluster keeps its lowest `doc_id`, with nulls last. Texts without words form one cluster, and exact
    duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the sources at the same total size by downsampling large ones and upsampling small ones.

    A document sampled twice appears twice. A null `source` is its own source, and null text is treated as empty.
    Duplicate rows are sampled together.
    """
    return plan_mixture(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `token_ids`, the token count and a flag for whether decoding restores the text.

    Returns one row per input row, including duplicates. Null text is treated as empty; other nulls are preserved.
    """
    codec = BytePairCodec(tokenizer_file(spark, BYTE_VOCABULARY))
    return docs.select(
        "doc_id", "lang", "source", "text", codec.round_trip("text").alias("coded")
    ).select(
        "doc_id",
        "lang",
        "source",
        "coded.token_ids",
        size("coded.token_ids").cast("long").alias("n_tokens"),
        (col("coded.decoded") == coalesce("text", lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    If `work_dir` is set, stage outputs are checkpointed there and a rerun resumes after the last completed stage.
    """
    checkpoints = (
        Location(spark, work_dir)
        if work_dir
        else create_scratch_folder(spark, "pipeline")
    )
    docs = read_input_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (checkpoints / name).matching("*/_SUCCESS"):
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(
                    (checkpoints / name).unique_child("attempt-").uri
                )
        docs = spark.read.parquet(
            (checkpoints / name).matching("*/_SUCCESS")[0].parent.uri
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the encoded documents")
    parser.add_argument(
        "--work-dir",
        help="shared folder that keeps the stages' results, to resume from",
    )
    args = parser.parse_args()
    run(
        build_session("rainfare corpus pipeline"), args.tables, args.work_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
