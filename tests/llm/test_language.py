"""Tests for language identification, evaluated on held-out texts."""

import numpy as np
import pytest

from tests.llm.support import create_documents_df, text
from tests.support.frames import read_rows, collect_tuples
from tierwatch.llm import queries
from tierwatch.llm.language import (
    LanguageModel,
    build_codewords,
    drop_unidentified,
    identify_language,
    train_language_model,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
LANGUAGES = ("aa", "bb", "cc", "dd")


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (n, text(n, 40, language), language)
        for language in LANGUAGES
        for n in range(30)
    ]
    return train_language_model(
        create_documents_df(
            spark,
            [*rows, (None, None, "aa"), (1, text(1, 40, "cc"), None)],
            LABELLED_SCHEMA,
        )
    )


def test_accuracy_on_held_out_sample_documents(spark, sample):
    labels = {doc_id: lang for doc_id, _, lang, *_ in read_rows(sample, "documents")}
    predictions = collect_tuples(queries.document_languages(spark, sample))
    is_correct = [
        predicted == labels[doc_id]
        for doc_id, held_out, predicted, *_ in predictions
        if held_out
    ]
    assert (
        len(predictions) == len(labels)
        and len(is_correct) > 100
        and np.mean(is_correct) >= 0.98
    )
    assert (
        all(0 <= score <= 1 for *_, score, _ in predictions)
        and sum(row[-1] for row in predictions) < 10
    )


def test_handles_edge_case_texts(spark, model):
    non_alpha_texts = [None, "", " 12 ... ", "😀"]
    texts = [
        *non_alpha_texts,
        *(text("new", 6, language) for language in LANGUAGES),
        text("long", 100_000, "dd").upper(),
    ]
    docs = create_documents_df(spark, [(None, content) for content in texts * 2])
    predictions = collect_tuples(
        identify_language(docs, model), "lang_pred", "ambiguous", "lang_score"
    )
    assert [row[:2] for row in predictions[:9]] == [("und", True)] * 4 + [
        (language, False) for language in (*LANGUAGES, "dd")
    ]
    assert predictions[:9] == predictions[9:] and predictions[0][2] == 0
    identified_df = drop_unidentified(docs, model)
    assert (
        identified_df.dtypes == docs.dtypes
        and collect_tuples(identified_df, "ambiguous") == [("mine",)] * 10
    )


def test_only_balanced_language_mixtures_are_ambiguous(spark, model):
    rows = [
        (percent, f"{text(1, percent, 'aa')} {text(2, 100 - percent, 'bb')}")
        for percent in range(101)
    ]
    ambiguous_ids = [
        row.doc_id
        for row in identify_language(create_documents_df(spark, rows), model)
        .where("ambiguous")
        .collect()
    ]
    assert ambiguous_ids and 25 < min(ambiguous_ids) and max(ambiguous_ids) < 75


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0, True)), ([(1, "a", "aa")], ("aa", 1, False))]
)
def test_handles_zero_or_one_training_language(spark, rows, expected):
    model = train_language_model(create_documents_df(spark, rows, LABELLED_SCHEMA))
    docs = create_documents_df(spark, [(1, "words")])
    assert collect_tuples(
        identify_language(docs, model), "lang_pred", "lang_score", "ambiguous"
    ) == [expected]
    assert (
        drop_unidentified(docs, model).count() == 1
        and identify_language(docs.limit(0), model).isEmpty()
    )


@pytest.mark.parametrize(("count", "wrong_bits"), [(4, 1), (6, 7), (40, 8)])
def test_decode_corrects_bit_errors(count, wrong_bits):
    codewords = build_codewords(count)
    flip_mask = np.random.default_rng(0).permuted(
        np.tile(np.arange(codewords.shape[1]) < wrong_bits, (count, 1)), axis=1
    )
    model = LanguageModel(
        tuple(map(str, range(count))),
        codewords,
        np.empty(0),
        np.full(codewords.shape, 1 / codewords.shape[1]),
    )
    assert model.decode(np.where(flip_mask, -3.0, 3.0) * codewords).argmax(
        axis=1
    ).tolist() == list(range(count))
