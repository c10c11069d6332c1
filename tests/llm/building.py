"""Builders for small test corpora. All texts, URLs and vectors are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from rainfare.frames import create_local_df
from rainfare.schemas import BIGINT, DOUBLE, TEXT, build_schema

DOCUMENTS = build_schema(
    doc_id=BIGINT, text=TEXT, lang=TEXT, source=TEXT, n_chars=BIGINT
)
PAGES = build_schema(page_id=BIGINT, url=TEXT, html=TEXT)
EMBEDDINGS = build_schema(vec_id=BIGINT, embedding=ArrayType(DOUBLE))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "a",
    "It's THE one; we'll see.  Two  spaces,\ttabs\r\nand lines \n",
    "Ünïcödé İstanbul ΟΔΟΣ \u212a e\u0301 \u0301 ß",
    "没有空格的中文 🙂🙂 \u00a0\u2028\x85\x1c \x00 end",
    "before<|endoftext|> after <|startoftext|>x <|ENDOFTEXT|>",
    "12345 3.14 ½ !!! ???",
    "x" * 5000,
    "=" * 301 + " " * 200 + "ab" * 150,
]

# Column names the operators use internally, plus names that need special quoting.
CONFLICTING_COLUMN_NAMES = """_salt _place _range band block bucket coded component_id count digest document draw epoch key node
    original payload position predicted rank rate repeat root row score split stratum token vector a.b""".split()


def make_random_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from `(doc_id, text)` rows, optionally followed by `lang` and `source`."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], row[1] and len(row[1]) or 0)
        for row in rows
    ]
    return create_local_df(spark, full_rows, DOCUMENTS)


def pages(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, PAGES)


def embeddings(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, EMBEDDINGS)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, merging sets one edge at a time."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
