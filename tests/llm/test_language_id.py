"""Language ID tests. The generated languages are synthetic and only reuse real language codes."""

import numpy as np
import pytest

from ledgerdock.llm import jobs
from ledgerdock.llm.language_id import (
    fit_language_model,
    filter_by_language,
    predict_language,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import to_multiset, evaluate

NORTHERN = ("sk", "hv", "en", "dt", "or", "ig")
SOUTHERN = ("ta", "mi", "lo", "qua", "ri", "ne")
SYLLABLES = {
    "da": (*NORTHERN, "æg"),
    "sv": (*NORTHERN, "äck"),
    "no": (*NORTHERN, "øy"),
    "es": (*SOUTHERN, "ño"),
    "pt": (*SOUTHERN, "ão"),
    "xx": ("жу", "ща", "бы"),
}


def labelled_rows(seeds):
    return [
        (seed * 10 + n, generate_text(seed * 10 + n, 40, syllables), lang)
        for seed in seeds
        for n, (lang, syllables) in enumerate(SYLLABLES.items())
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "fi"), (1, "123", "fi"), (2, "unlabelled", None)]
    rows = labelled_rows(range(60)) + labelled_rows([0]) + invalid_rows
    return fit_language_model(documents(spark, rows), texts_per_language=40)


def test_distinguishes_similar_languages_within_a_family(spark, model):
    assert model.families.labels == ["germanic", "romance", "xx"]
    assert {
        family: len(classifier.machines)
        for family, classifier in model.languages.items()
    } == {
        "germanic": 3,
        "romance": 1,
        "xx": 0,
    }
    held_out = {text: lang for _, text, lang in labelled_rows(range(100, 140))}
    predictions = evaluate(spark, held_out, lambda text: predict_language(model, text))
    assert {text: row.lang for text, row in predictions.items()} == held_out


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 2000, SYLLABLES['da'])} {generate_text(2, 60_000, SYLLABLES['pt'])}"
    assert (
        evaluate(spark, [text], lambda text: predict_language(model, text))[text].lang
        == "pt"
    )


def test_handles_edge_case_texts(spark, model):
    predictions = evaluate(
        spark, EDGE_CASE_TEXTS, lambda text: predict_language(model, text)
    )
    assert [predictions[text] for text in EDGE_CASE_TEXTS[:4]] == [("und", 0)] * 4
    assert all(
        predictions[t].lang in SYLLABLES and 0 < predictions[t].score <= 1
        for t in EDGE_CASE_TEXTS[4:]
    )


def test_filter_drops_documents_outside_target_languages(spark, model):
    known_lang_rows = labelled_rows([200, 200])
    unknown_lang_rows = [(3, "αβγ δεζ ηθι κλμ")]
    docs = documents(
        spark, [*known_lang_rows, (1, None), (2, "1 + 1"), *unknown_lang_rows]
    )
    assert to_multiset(filter_by_language(docs, model)) == to_multiset(
        documents(spark, known_lang_rows)
    )
    assert to_multiset(filter_by_language(docs, model, ["sv"]).select("lang")) == {
        ("sv",): 2
    }
    untrained = fit_language_model(docs.limit(0))
    assert to_multiset(filter_by_language(docs, untrained)) == to_multiset(
        documents(spark, known_lang_rows + unknown_lang_rows)
    )
    assert evaluate(spark, ["a"], lambda text: predict_language(untrained, text))[
        "a"
    ] == ("und", 0)


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    docs = jobs.read_table(spark, medium_dir, "documents").select("doc_id", "lang")
    rows = (
        jobs.predict_document_languages(spark, medium_dir)
        .join(docs, "doc_id")
        .collect()
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == docs.count() and len(is_correct) > 200
    assert np.mean(is_correct) >= 0.98
