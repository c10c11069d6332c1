"""Tests for language identification: held-out accuracy, calibration and rejection."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, split, when

from rainfare.llm import queries
from rainfare.llm.language_id import UNDETERMINED, LanguageModel
from tests.building import values
from tests.comparing import assert_same_rows
from tests.llm.building import documents, with_conflicting_columns


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="module")
def model(sample) -> LanguageModel:
    return LanguageModel.fit(
        sample.where(~queries.is_held_out(col("doc_id"))), max_examples=500
    )


def predict_languages(spark, model, texts) -> list[tuple]:
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.predict("text").alias("predicted")
    )
    return [row[1:] for row in sorted(values(predictions_df, "doc_id", "predicted.*"))]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample, sample_dir, tmp_path
):
    predictions_df = queries.document_languages(spark, sample_dir)
    scored_pdf = (
        predictions_df.join(sample, "doc_id").where("held_out").toArrow().to_pandas()
    )
    assert 200 < len(scored_pdf) < 300 and scored_pdf["score"].between(0, 1).all()
    assert (scored_pdf["lang"] == scored_pdf["lang_pred"]).mean() > 0.99 and scored_pdf[
        "accepted"
    ].mean() > 0.99

    corrupted_label = when(queries.is_held_out(col("doc_id")), "xx").otherwise(
        col("lang")
    )
    modified_df = sample.withColumns(
        {"lang": corrupted_label, "source": lit("other")}
    ).repartition(3)
    modified_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), predictions_df)


def test_single_word_scores_are_calibrated(sample, model):
    held_out_df = sample.where(queries.is_held_out(col("doc_id")))
    words_df = held_out_df.select(
        "lang", explode(F.slice(split("text", " "), 20, 12)).alias("text")
    )
    predictions_df = words_df.select(
        col("lang").alias("truth"), model.predict("text").alias("predicted")
    )
    scored_pdf = (
        predictions_df.selectExpr("predicted.*", "predicted.lang = truth AS correct")
        .toArrow()
        .to_pandas()
    )
    assert scored_pdf["score"].mean() == pytest.approx(
        scored_pdf["correct"].mean(), abs=0.06
    )
    accuracy = scored_pdf.groupby("accepted")["correct"].mean()
    assert accuracy[False] < 0.7 < 0.9 < accuracy[True]


def test_rejects_texts_without_letters_or_in_unknown_scripts(spark, model):
    assert set(
        predict_languages(spark, model, [None, "", " \n", "12 + ½ = 🙂 \u0301"])
    ) == {(UNDETERMINED, 0, False)}
    predictions = predict_languages(
        spark, model, ["这是一个中文句子。" * 50, "Это предложение написано по-русски."]
    )
    assert all(
        lang in model.languages and not accepted for lang, _, accepted in predictions
    )


def test_prediction_uses_full_text_and_is_independent_of_adjacent_rows(
    spark, sample, model
):
    english, german = (
        " ".join(values(sample.where(col("lang") == lang), "text"))
        for lang in ("en", "de")
    )
    texts = [english[:20_000] + german * 4, "und", None, english[:50], "und"]
    predictions = predict_languages(spark, model, texts)
    assert [lang for lang, _, _ in predictions] == [
        "de",
        "de",
        UNDETERMINED,
        "en",
        "de",
    ]
    assert predictions[1] == pytest.approx(predictions[4])


def test_save_and_load_preserves_predictions(spark, model, folder):
    model.save(folder / "languages.npz")
    texts = ["und", "the", "de la"]
    assert predict_languages(
        spark, LanguageModel.load(folder / "languages.npz"), texts
    ) == predict_languages(spark, model, texts)


@pytest.mark.parametrize("n_spans", [2, 40])
def test_training_span_count_is_configurable(spark, sample, n_spans):
    fitted_model = LanguageModel.fit(sample, max_examples=200, n_spans=n_spans)
    assert [
        lang
        for lang, _, _ in predict_languages(spark, fitted_model, ["und die", "of the"])
    ] == ["de", "en"]


def test_fit_ignores_invalid_rows_and_filter_preserves_columns(spark):
    rows = [
        *[(1, "aaa aa aaaa", "a")] * 50,
        (2, "bb bbb", "b"),
        (3, None, "c"),
        (4, "123", "d"),
        (None, "ab", None),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    fitted_model = LanguageModel.fit(input_df)
    accepted_df = fitted_model.keep_accepted(input_df.where("doc_id IS NOT NULL"))
    assert (
        fitted_model.languages == ("a", "b")
        and np.isfinite(fitted_model.embeddings).all()
    )
    assert accepted_df.columns == input_df.columns and sorted(
        values(accepted_df, "doc_id")
    ) == [1] * 50 + [2]


def test_model_fit_on_empty_input_accepts_alphabetic_text_as_undetermined(spark):
    empty_model = LanguageModel.fit(documents(spark, []))
    assert predict_languages(spark, empty_model, ["words", "42"]) == [
        (UNDETERMINED, 0, True),
        (UNDETERMINED, 0, False),
    ]
    assert predict_languages(spark, empty_model, []) == []
