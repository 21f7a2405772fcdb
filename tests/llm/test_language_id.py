"""Tests for language identification: held-out accuracy, error correction and ambiguity."""

import random
from itertools import combinations

import numpy as np
import pytest

from stopclock.llm import language_id, queries
from stopclock.llm.language_id import (
    LanguageModel,
    design_codewords,
    identify_languages,
    ngram_features,
    train_language_model,
)
from stopclock.llm.tables import read_corpus_table
from tests.builders import make_df
from tests.comparing import collect_records, values
from tests.llm.corpus import make_documents_df, with_conflicting_columns

LANGUAGES = [f"l{index}" for index in range(9)]


def generate_language_text(language: str, seed: int, num_words: int = 30) -> str:
    """Generate text in a synthetic language with its own set of twelve syllables."""
    language_rng = random.Random(language)
    text_rng = random.Random(seed)
    syllables = [
        "".join(language_rng.choices("abdeiklmnorstuäж", k=2)) for _ in range(12)
    ]
    return " ".join("".join(text_rng.choices(syllables, k=3)) for _ in range(num_words))


def make_labelled_df(rows):
    return make_df(rows, "lang string, text string")


@pytest.fixture(scope="module")
def model() -> LanguageModel:
    rows = [
        (language, generate_language_text(language, seed))
        for language in LANGUAGES
        for seed in range(40)
    ]
    noisy_rows = [
        (None, "no label"),
        ("digits", "123"),
        ("blank", None),
        *[rows[0]] * 500,
    ]
    return train_language_model(
        with_conflicting_columns(make_labelled_df(rows + noisy_rows), "draw", "share")
    )


def test_identifies_held_out_documents(spark, sample_dir):
    labelled_df = read_corpus_table(spark, sample_dir, "documents")
    rows = collect_records(
        queries.language_id(spark, sample_dir).join(labelled_df, "doc_id")
    )
    held_out_correct = [
        row["lang_pred"] == row["lang"] for row in rows if row["held_out"]
    ]
    assert len(rows) == labelled_df.count() and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert (
        0.2 < len(held_out_correct) / len(rows) < 0.3
        and np.mean(held_out_correct) >= 0.98
    )


def test_flags_only_mixed_language_texts_as_ambiguous(model):
    monolingual = [generate_language_text(language, seed=100) for language in LANGUAGES]
    mixed = [
        f"{generate_language_text('l0', 1, l0_words)} {generate_language_text('l1', 1, 60 - l0_words)}"
        for l0_words in range(10, 50)
    ]
    result_df = identify_languages(
        make_documents_df(enumerate(monolingual + mixed)), model
    )
    rows = [
        row[1:]
        for row in values(result_df, "doc_id", "lang_pred", "ambiguous", "runner_up")
    ]
    assert [row[:2] for row in rows[:9]] == [
        (language, False) for language in LANGUAGES
    ]
    assert {
        frozenset((predicted, runner_up))
        for predicted, ambiguous, runner_up in rows
        if ambiguous
    } == {frozenset(("l0", "l1"))}


def test_handles_edge_case_rows(model):
    mixed_text = f"{generate_language_text('l1', 1, 2_000)} {generate_language_text('l2', 1, 200_000)}"
    rows = [
        (None, generate_language_text("l3", 1)),
        (1, None),
        (2, ""),
        (3, "12 €!"),
        *[(4, mixed_text)] * 2,
    ]
    result_df = identify_languages(
        with_conflicting_columns(make_documents_df(rows), "score", "row", "new"), model
    )
    assert values(result_df, "doc_id", "lang_pred", "row") == [
        (None, "l3", "clash"),
        *((doc_id, "und", "clash") for doc_id in (1, 2, 3)),
        *[(4, "l2", "clash")] * 2,
    ]
    assert (
        values(result_df.filter("lang_pred = 'und'"), "score", "ambiguous")
        == [(0, True)] * 3
    )
    assert identify_languages(make_documents_df([]), model).isEmpty()


@pytest.mark.parametrize("rows, expected", [([], "und"), ([("xx", "one text")], "xx")])
def test_handles_models_with_zero_or_one_language(rows, expected):
    result_df = identify_languages(
        make_documents_df([(1, "word")]), train_language_model(make_labelled_df(rows))
    )
    assert values(result_df, "lang_pred") == [expected]


def test_capped_training_sample_includes_rare_language():
    rows = [("l0", generate_language_text("l0", seed)) for seed in range(2000)] + [
        ("l1", generate_language_text("l1", 0))
    ]
    assert train_language_model(make_labelled_df(rows), max_examples=10).languages == (
        "l0",
        "l1",
    )


@pytest.mark.parametrize("languages, wrong_bits", [(4, 1), (20, 4)])
def test_decoding_corrects_classifier_errors(languages, wrong_bits):
    codewords = design_codewords(languages, np.random.default_rng(0))
    assert min((a != b).sum() for a, b in combinations(codewords, 2)) > 2 * wrong_bits
    decoder = LanguageModel(
        (), codewords, np.zeros(0), np.full(codewords.shape, 1 / codewords.shape[1])
    )
    for language_index, codeword in enumerate(codewords):
        margins = 3.0 * codeword
        margins[:wrong_bits] *= -1
        assert decoder.decode(margins).argmax() == language_index


def test_decoding_downweights_unreliable_classifier():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([2.0, -3.0])
    for weights, expected_index in (([0.5, 0.5], 1), ([0.8, 0.2], 0)):
        decoder = LanguageModel((), codewords, np.zeros(0), np.array([weights] * 2))
        assert decoder.decode(margins).argmax() == expected_index


def test_ngram_features_are_independent_of_chunk_size(monkeypatch):
    expected = ngram_features(generate_language_text("l0", 1, 500))
    monkeypatch.setattr(language_id, "_BYTES_AT_ONCE", 101)
    np.testing.assert_array_equal(
        ngram_features(generate_language_text("l0", 1, 500)), expected
    )
