"""Tests for the license scan, using a brute-force comparison of every block with every template as the reference."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from rainfare.llm import queries
from rainfare.llm.licenses import (
    MIN_CONTAINMENT,
    NAME_PHRASES,
    NOTICES,
    Template,
    scan_licenses,
)
from tests.building import values
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)

STRIDE = 64


def split_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def reference_license_scan(
    doc_id, text, templates=NAME_PHRASES + NOTICES, threshold=MIN_CONTAINMENT
) -> tuple:
    words, phrase_matches, scores = split_words(text), [], {}
    bigrams = list(pairwise(words))
    blocks = [
        set(bigrams[start : start + 2 * STRIDE])
        for start in range(0, len(bigrams), STRIDE)
    ]
    for template in templates:
        template_words = split_words(template.text)
        template_bigrams = set(pairwise(template_words))
        if template.phrase:
            matches = [
                (offset, template.label)
                for offset in range(len(words))
                if words[offset : offset + len(template_words)] == template_words
            ]
            phrase_matches, best_score = phrase_matches + matches, bool(matches)
        else:
            best_score = Fraction(
                max((len(template_bigrams & block) for block in blocks), default=0),
                len(template_bigrams),
            )
        if best_score >= Fraction(str(threshold)):
            scores[template] = float(best_score)
    offsets = [offset for offset, _ in phrase_matches]
    phrase_labels, all_labels = (
        ",".join(sorted(labels))
        for labels in (
            {label for _, label in phrase_matches},
            {t.label for t in scores},
        )
    )
    span = min(offsets, default=None), max(offsets, default=None)
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        *span,
        phrase_labels,
        all_labels,
        max(scores.values(), default=0.0),
    )


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = sorted(
        reference_license_scan(row["doc_id"], row["text"]) for row in rows
    )
    assert {"apache,apache-2.0", "all-rights-reserved", "cc-by,cc-by-nc", ""} <= {
        row[6] for row in expected
    }
    assert sorted(values(queries.license_scan(spark, sample_dir))) == expected


def test_phrases_match_only_exact_words_at_any_offset(spark):
    offset_texts = [
        "word " * offset + "GNU general\npublic-License"
        for offset in range(2 * STRIDE + 2)
    ]
    near_misses = [
        "mit licensed",
        "éMIT license",
        "mıt license",
        "gnu general x general public license",
    ]
    notice = NOTICES[4].text.replace("permitted", "allowed").replace(" ", "\n * ")
    texts = [
        *EDGE_CASE_TEXTS,
        *offset_texts,
        *near_misses,
        "CC_BY cc by " * 400,
        make_random_text(1, 100_000) + ". " + notice,
    ]
    rows = [
        *enumerate(texts),
        (None, "mit license"),
        (None, "none"),
        (3, "Apache License"),
        (3, "Apache License"),
    ]
    expected = [reference_license_scan(*row) for row in rows]
    assert expected[len(texts) - 1][6:] == ("bsd", 0.9)
    assert Counter(
        values(scan_licenses(with_conflicting_columns(documents(spark, rows))))
    ) == Counter(expected)


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_filters_have_no_false_negatives_on_frequent_tokens(
    spark, threshold, as_if_large
):
    rng = random.Random(5)

    def make_skewed_text(max_words: int) -> str:
        return " ".join(
            rng.choices("abcdefg", weights=range(7, 0, -1), k=rng.randint(2, max_words))
        )

    templates = [
        Template(f"label{i}", make_skewed_text(14), phrase=i < 3) for i in range(12)
    ]
    rows = [(doc_id, make_skewed_text(200)) for doc_id in range(120)]
    expected = [reference_license_scan(*row, templates, threshold) for row in rows]
    assert (
        sorted(values(scan_licenses(documents(spark, rows), templates, threshold)))
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert values(scan_licenses(documents(spark, []))) == []


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [Template("copyright", "Copyright")])
