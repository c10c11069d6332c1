"""Detect licence statements with an exact set-similarity join of text blocks and templates (Xiao et al., 2008).

A token is a word bigram. A block is a sliding window over the text with 50% overlap, so every statement is fully
contained in one block regardless of line breaks. A block matches a template if it contains a given fraction of
the template's distinct tokens. Tokens are ordered by ascending corpus frequency, and three lossless filters prune
candidate pairs before the sets are compared:

- prefix: the block and the template must share one of their rarest tokens;
- length: the block must have enough tokens that occur in templates;
- position: enough tokens must remain on both sides after the shared one.

Only DataFrame operations are used. The texts are scanned once and never shuffled. Only the caller-supplied
templates are broadcast.

Edge cases: a null text has no words. Every input row produces one output row, even with null or duplicate ids.
Columns other than `doc_id` and `text` are ignored, regardless of their names.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    floor,
    forall,
    from_json,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from rainfare.sources.scratch import materialize

MIN_CONTAINMENT = 0.85
MAX_TEMPLATE_WORDS = 1_000_000

# After lowercasing, a word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MIN_BLOCK_STRIDE = 64


@dataclass(frozen=True)
class Template:
    """A licence statement and its label. A `phrase` must match word for word, and its positions are reported."""

    label: str
    text: str
    phrase: bool = False

    @property
    def n_words(self) -> int:
        return len(re.findall(_WORD, self.text.lower()))


# Names used to cite the most common licences.
NAME_PHRASES = (
    Template("gpl", "gnu general public license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("cc-by", "cc by", phrase=True),
    Template("mit", "mit license", phrase=True),
)

# The standard notices and opening sentences of public licences.
NOTICES = (
    Template("agpl", "GNU Affero General Public License"),
    Template("all-rights-reserved", "All rights reserved"),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template(
        "apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
    ),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc0", "CC0 1.0 Universal"),
    Template(
        "gnu-copyleft",
        "is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation",
    ),
    Template("gpl-2.0", "GNU General Public License, version 2"),
    Template("gpl-3.0", "GNU General Public License, version 3"),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    Template("lgpl", "GNU Lesser General Public License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = NAME_PHRASES + NOTICES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Scan each document's full text for licence statements and return one row per document.

    - `n_words` is the word count.
    - `n_base` counts phrase occurrences; `first_word` and `last_word` are their minimum and maximum zero-based
      start positions, or null. `base_labels` holds these phrases' labels.
    - `labels` holds the labels of all matching templates. Both lists are distinct, sorted and comma-separated.
    - `score` is the maximum containment of a matching template, or 0 if none matches.
    """
    if not 0 < min_containment <= 1:
        raise ValueError(
            f"the containment must be above 0 and at most 1, not {min_containment}"
        )
    lengths = [template.n_words for template in templates]
    if min(lengths, default=0) < 2 or sum(lengths) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"give templates of two words or more, with at most {MAX_TEMPLATE_WORDS} words in all"
        )
    stride = max(_MIN_BLOCK_STRIDE, *lengths)

    template_tokens = _template_tokens(documents.sparkSession, templates)
    vocabulary = template_tokens.select("token").distinct()
    occurrences = materialize(_find_token_occurrences(documents, vocabulary))
    ranks = broadcast(materialize(_rank_tokens_by_frequency(vocabulary, occurrences)))
    patterns = materialize(
        _build_template_patterns(template_tokens.join(ranks, "token"), min_containment)
    )
    blocks = _build_blocks(occurrences.join(ranks, "token"), stride)
    findings = _aggregate_matches(
        _with_phrase_starts(_matches(blocks, patterns), stride)
    )

    scanned = (
        occurrences.filter("position = 0")
        .select("row", "doc_id", "n_words")
        .join(findings, "row", "left")
    )
    return scanned.drop("row").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def _with_tokens(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode `text` into one row per word, with the bigram starting at its `position`. Empty texts keep one row."""
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    with_words = df.select(
        *keep_cols, regexp_extract_all(lowercased, lit(_WORD), 0).alias("words")
    )
    next_words = F.slice("words", 2, size("words"))
    bigrams = zip_with(
        "words", next_words, lambda word, next_word: concat(word, lit(" "), next_word)
    )
    with_bigrams = with_words.select(
        *keep_cols, size("words").cast("long").alias("n_words"), bigrams.alias("pairs")
    )
    tokens = with_bigrams.select(
        *keep_cols, "n_words", posexplode_outer("pairs").alias("position", "token")
    )
    return tokens.fillna({"position": 0})


def _template_tokens(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    templates_json = json.dumps(
        [asdict(template) | {"template": idx} for idx, template in enumerate(templates)]
    )
    schema = "array<struct<template int, label string, phrase boolean, text string>>"
    templates_df = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(templates_json), schema))
    )
    return _with_tokens(templates_df, "template", "label", "phrase").filter(
        "token IS NOT NULL"
    )


def _find_token_occurrences(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Locate template tokens, the only ones that can overlap. Always keep position 0 so no document is dropped."""
    numbered = documents.select(
        "doc_id", "text", monotonically_increasing_id().alias("row")
    )
    tokens = _with_tokens(numbered, "row", "doc_id").withColumnRenamed("token", "pair")
    joined = tokens.join(broadcast(vocabulary), col("pair") == col("token"), "left")
    return joined.filter("token IS NOT NULL OR position = 0").drop("pair")


def _rank_tokens_by_frequency(
    vocabulary: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Rank template tokens by ascending corpus frequency. The row count is bounded by the template vocabulary."""
    counts = (
        vocabulary.union(occurrences.select("token").dropna()).groupBy("token").count()
    )
    return counts.select(
        "token", row_number().over(Window.orderBy("count", "token")).alias("rank")
    )


def _build_template_patterns(
    template_tokens: DataFrame, min_containment: float
) -> DataFrame:
    """Return each template's token ranks, in text order and as a sorted set, and the minimum overlap for a match."""
    patterns = template_tokens.groupBy("template", "label", "phrase").agg(
        sort_array(collect_list(struct("position", "rank")))["rank"].alias("sequence"),
        sort_array(collect_set("rank")).alias("wanted"),
    )
    # Use a decimal so floating-point error can't inflate the ceiling: 0.7 of 10 tokens must be exactly 7.
    threshold = when(col("phrase"), 1).otherwise(
        lit(min_containment).cast("decimal(13,12)")
    )
    return patterns.withColumn(
        "needed", greatest(ceil(threshold * size("wanted")).cast("int"), lit(1))
    )


def _build_blocks(occurrences: DataFrame, stride: int) -> DataFrame:
    """Group tokens into windows of two strides, each with its sorted set of ranks and the rank at each position."""
    stride_idx = floor(col("position") / stride)
    windowed = occurrences.withColumn(
        "block", explode(array(stride_idx - 1, stride_idx))
    ).filter("block >= 0")
    blocks = windowed.groupBy("row", "block").agg(
        collect_list(struct("position", "rank")).alias("places")
    )
    return blocks.withColumn("held", sort_array(array_distinct("places.rank")))


def _matches(blocks: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one row per block-template pair that meets the minimum overlap, with its `containment`."""
    prefix = F.slice("wanted", 1, size("wanted") - col("needed") + 1)
    prefixes = patterns.select(
        "template",
        "needed",
        size("wanted").alias("n_wanted"),
        posexplode(prefix).alias("wanted_at", "rank"),
    )
    probes = blocks.select("*", posexplode_outer("held").alias("held_at", "rank"))
    length_filter = size("held") >= col("needed")
    max_overlap = least(
        size("held") - col("held_at"), col("n_wanted") - col("wanted_at")
    )
    candidates = probes.join(broadcast(prefixes), "rank").filter(
        length_filter & (max_overlap >= col("needed"))
    )

    overlap = array_intersect("wanted", "held")
    joined = candidates.join(broadcast(patterns.drop("needed")), "template")
    verified = joined.filter(
        (size(overlap) >= col("needed")) & (array_min(overlap) == col("rank"))
    )
    return verified.withColumn("containment", size(overlap) / col("n_wanted"))


def _with_phrase_starts(matches: DataFrame, stride: int) -> DataFrame:
    """Add `starts`, the positions of exact phrase occurrences, and drop phrase matches that have none.

    Each occurrence is counted only in the block whose first stride contains its start.
    """

    def is_phrase_start(start: Column) -> Column:
        expected = transform(
            "sequence",
            lambda rank, i: struct((start + i).alias("position"), rank.alias("rank")),
        )
        is_contiguous = forall(
            expected, lambda occurrence: array_contains("places", occurrence)
        )
        return col("phrase") & (floor(start / stride) == col("block")) & is_contiguous

    with_starts = matches.withColumn(
        "starts", F.filter("places.position", is_phrase_start)
    )
    return with_starts.filter(~col("phrase") | (size("starts") > 0))


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    def concat_labels(labels: Column) -> Column:
        return array_join(sort_array(collect_set(labels)), ",")

    return matches.groupBy("row").agg(
        F.sum(size("starts")).alias("n_base"),
        F.min(array_min("starts")).cast("long").alias("first_word"),
        F.max(array_max("starts")).cast("long").alias("last_word"),
        concat_labels(when(col("phrase"), col("label"))).alias("base_labels"),
        concat_labels(col("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
