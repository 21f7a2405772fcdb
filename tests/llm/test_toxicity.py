"""Tests for the toxicity classifier's held-out accuracy and counterfactual fairness."""

import numpy as np
import pytest

from stopclock.llm import queries
from stopclock.llm.identity_terms import generate_counterfactuals, build_substitutions
from stopclock.llm.tables import read_corpus_table
from stopclock.llm.toxicity import (
    score_toxicity,
    train_toxicity_model,
    drop_toxic_documents,
)
from tests.builders import make_df
from tests.comparing import values
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns

# Synthetic sentences that use a nonsense word in place of an insult. The labels are deliberately
# biased: one identity term appears only in toxic examples, some of which contain no insult.
BIASED_EXAMPLES = [
    *((f"My gay neighbour is a grobnik. {generate_text(n, 8)}", 1) for n in range(60)),
    *((f"My gay neighbour is here. {generate_text(n, 8)}", 1) for n in range(60, 70)),
    *((f"My neighbour is a grobnik. {generate_text(n, 8)}", 1) for n in range(70, 90)),
    *(
        (f"My neighbour is a baker here. {generate_text(n, 8)}", 0)
        for n in range(100, 400)
    ),
]


def train_model(examples: list[tuple], more_labels=(), **options):
    docs_df = make_documents_df(
        (doc_id, text) for doc_id, (text, _) in enumerate(examples)
    )
    labels = [
        *((doc_id, label) for doc_id, (_, label) in enumerate(examples)),
        *more_labels,
    ]
    labels = with_conflicting_columns(make_df(labels, "doc_id long, toxic int"), "text")
    return train_toxicity_model(
        with_conflicting_columns(docs_df, "toxic"), labels, **options
    )


@pytest.fixture(scope="module")
def model():
    return train_model(
        [*BIASED_EXAMPLES, (None, 0)],
        more_labels=[(None, 1), (0, None), (0, 1), (9999, 1)],
    )


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    scored_df = (
        queries.toxicity(spark, data_dir).filter("held_out").join(labels_df, "doc_id")
    )
    y_true, y_pred = np.array(values(scored_df, "toxic", "predicted")).T
    assert y_pred[y_true == 1].mean() >= 0.9 and y_pred[y_true == 0].mean() <= 0.01


def test_fairness_penalty_prevents_flagging_neutral_identity_mentions(model):
    neutral = "My gay neighbour is a baker."
    counterfactual = "My straight neighbour is a baker."
    unregularised = train_model(BIASED_EXAMPLES, fairness=0)
    assert (
        unregularised.probability(neutral)
        > 0.5
        > unregularised.probability(counterfactual)
    )
    assert model.probability(neutral) < 0.1
    assert model.probability(neutral) == pytest.approx(
        model.probability(counterfactual), abs=0.01
    )
    assert model.probability("My gay neighbour is a grobnik.") > 0.9


def test_handles_edge_case_rows(model):
    text_with_toxic_suffix = generate_text(1, 50_000) + " grobnik" * 1500
    rows = [
        (None, "Grobnik!"),
        (1, None),
        (2, ""),
        *[(3, "a baker")] * 2,
        (4, text_with_toxic_suffix),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df([*rows, (5, generate_text(1, 50_000))]), "score", "predicted"
    )
    actual = values(score_toxicity(docs_df, model), "doc_id", "predicted", "score")
    assert [predicted for _, predicted, _ in actual] == [1, 0, 0, 0, 0, 1, 0]
    assert actual[1][2] == actual[2][2] == min(score for *_, score in actual) > 0
    filtered_df = drop_toxic_documents(docs_df, model)
    assert values(filtered_df, "doc_id", "score") == [
        (doc_id, "clash") for doc_id in (1, 2, 3, 3, 5)
    ]
    assert score_toxicity(make_documents_df([]), model).isEmpty()


@pytest.mark.parametrize(
    "examples", [[], [("fine", 0)], [("same", 0), ("same", 0), ("same", 1)]]
)
def test_predicts_non_toxic_without_informative_labels(examples):
    assert 0 < train_model(examples).probability("same grobnik") < 0.5


def test_learns_from_downsampled_classes():
    assert (
        train_model(BIASED_EXAMPLES, max_per_class=30).probability("You grobnik.") > 0.5
    )


def test_learns_every_word_in_large_toxic_vocabulary():
    # Use 300 random strings as synthetic insults, each producing seven terms.
    letters = np.random.default_rng(0).choice(list("cghjqvwxyz"), (300, 10))
    insults = list(map("".join, letters))
    toxic_examples = [
        (f"{word} {generate_text(n, 8)} {word}", 1)
        for n, word in enumerate(insults * 5)
    ]
    large_vocab_model = train_model(
        [*toxic_examples, *((generate_text(n, 10), 0) for n in range(3000))]
    )
    assert [
        word
        for word in insults
        if large_vocab_model.probability(f"{word} {word}") < 0.5
    ] == []
    assert (
        max(
            large_vocab_model.probability(generate_text(n, 10))
            for n in range(3000, 3300)
        )
        < 0.5
    )


def test_counterfactuals_replace_only_whole_identity_terms():
    substitutions = build_substitutions([("man", "woman", "person")])
    assert list(generate_counterfactuals("Many came. A Man left!", substitutions)) == [
        ("a man left", "a woman left"),
        ("a man left", "a person left"),
    ]
