import unicodedata
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.samples import edge_case_rows, table, sort_rows, with_conflicting_columns
from tickgrid.llm import queries
from tickgrid.llm.language_id import (
    FEATURE_BITS,
    OneVsOneClassifier,
    features,
    fit_language_model,
    identify_languages,
    filter_identified_documents,
)
from tickgrid.llm.tables import Corpus

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def documents(spark, corpus_dir):
    return Corpus(spark, corpus_dir).documents


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents, max_documents=400)


@pytest.fixture(scope="module")
def predicted(spark, corpus_dir):
    return queries.predicted_languages(spark, corpus_dir).collect()


def test_held_out_accuracy(documents, predicted):
    true_labels = dict(documents.select("doc_id", "lang").collect())
    assert {row.doc_id: row.held_out for row in predicted} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in true_labels
    }
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predicted
                if row.held_out
            ]
        )
        >= 0.98
    )


def test_held_out_labels_and_partitioning_have_no_effect(
    spark, documents, predicted, tmp_path
):
    is_held_out = col("doc_id").isin([row.doc_id for row in predicted if row.held_out])
    relabelled_df = documents.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert sort_rows(
        queries.predicted_languages(spark, str(tmp_path)).collect()
    ) == sort_rows(predicted)


def test_classifies_by_family_then_language(model):
    assert model.families.classes == ["germanic", "romance"]
    assert [model.languages[family].classes for family in model.families.classes] == [
        ["de", "en"],
        ["es", "fr"],
    ]


def test_prediction_uses_full_text(documents, model):
    rows = documents.collect()
    french, german = (
        " ".join(row.text for row in rows if row.lang == lang) for lang in ("fr", "de")
    )
    assert model.predict(french[:20_000] + german)[0] == "de"


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        table(spark, edge_case_rows()), "lang_pred", "score"
    )
    predictions = identify_languages(docs, model).collect()
    assert sort_rows((row.doc_id, row.text) for row in predictions) == sort_rows(
        edge_case_rows()
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in {"de", "en", "es", "fr"} and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_drops_only_unidentified_documents(spark, documents, model):
    assert (
        filter_identified_documents(documents, model).count()
        >= 0.99 * documents.count()
    )
    rows = [
        (1, None),
        (2, "12 + 34"),
        (3, "これは別の文字で書かれた文章です。"),
        (4, documents.first().text),
    ]
    docs = with_conflicting_columns(table(spark, rows), "lang_pred", "score")
    assert (
        filter_identified_documents(docs, model).collect()
        == docs.filter("doc_id = 4").collect()
    )


def test_handles_multiple_related_languages_and_label_without_family(spark):
    # Synthetic languages with one vowel each.
    samples = {
        "es": "bala casa",
        "fr": "bele cese",
        "it": "bili cisi",
        "nl": "bolo coso",
        "xx": "bulu cusu",
    }
    rows = [
        (None, f"{text} {n}", lang) for lang, text in samples.items() for n in (1, 2, 2)
    ]
    model = fit_language_model(
        table(spark, [*rows, (1, None, "pl"), (2, "unlabelled", None)], LABELLED_SCHEMA)
    )
    assert model.families.classes == ["germanic", "romance", "xx"]
    assert model.languages["romance"].weights.shape == (1 << FEATURE_BITS, 3)
    assert {
        lang: model.predict(text.split()[1].upper())[0]
        for lang, text in samples.items()
    } == {lang: lang for lang in samples}


def test_distinguishes_related_languages_by_vowel_signs(spark):
    # Synthetic languages with the same Devanagari consonants.
    samples = {"hi": "काला माना", "mr": "किलि मिनि", "ne": "कुलु मुनु"}
    model = fit_language_model(
        table(
            spark,
            [(None, text, lang) for lang, text in samples.items()],
            LABELLED_SCHEMA,
        )
    )
    assert {
        lang: model.predict(text.split()[1])[0] for lang, text in samples.items()
    } == {lang: lang for lang in samples}
    assert model.predict("\N{DEVANAGARI VOWEL SIGN I}") == ("und", 0)


def test_prediction_is_invariant_to_nfd_normalization(model):
    text = "Voilà l'été, déjà passé à côté."
    assert model.predict(unicodedata.normalize("NFD", text)) == model.predict(text)


def test_tie_resolves_to_first_label():
    assert OneVsOneClassifier(["a", "b"], np.zeros((1 << FEATURE_BITS, 1))).decide(
        *features("x")
    ) == ("a", 0.5)


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = table(spark, [(1, "words", None), (2, "42", None)], LABELLED_SCHEMA)
    empty_df = table(spark, [], LABELLED_SCHEMA)
    model = fit_language_model(docs)
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert [
        row.doc_id for row in filter_identified_documents(docs, model).collect()
    ] == [1]
    assert identify_languages(empty_df, fit_language_model(empty_df)).collect() == []
