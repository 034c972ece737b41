"""Tests for the language model's gradient, normalisation, exact counts and held-out accuracy."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm.language_model import (
    TrainingConfig,
    compute_token_keys,
    train_language_model,
)
from kerbside.llm.log_bilinear import END, Hyperparameters, LogBilinear
from tests.building import make_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    text_of,
    with_clashing_columns,
    tokenise,
)

VOCABULARY = random_words("vocabulary", 40)

# `listed_words` is smaller than the vocabulary, so the remaining words exercise the join path.
SMALL_TRAINING_CONFIG = TrainingConfig(
    Hyperparameters(batch_size=128), symbols=256 + 30, turns=2, listed_words=35
)


def generate_markov_words(seed: int, length: int = 150) -> list[str]:
    """Generate a Markov chain in which each word is followed by one of the next two in `VOCABULARY`."""
    rng = Random(seed)
    indices = np.cumsum([rng.randrange(40), *rng.choices((1, 2), k=length - 1)])
    return [VOCABULARY[index % 40] for index in indices]


@pytest.fixture(scope="module")
def training_texts() -> list[str | None]:
    return [
        *(text_of(generate_markov_words(seed)) for seed in range(400)),
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def model(spark, training_texts):
    return train_language_model(
        with_clashing_columns(make_documents(spark, training_texts)).coalesce(2),
        SMALL_TRAINING_CONFIG,
    )


@pytest.fixture
def random_network() -> LogBilinear:
    untrained = LogBilinear.untrained(
        Hyperparameters(context=3, dimensions=4),
        np.array([0.1, 0.2, 0.3, 0.15, 0.25]),
        seed=0,
    )
    return LogBilinear(
        untrained.design,
        untrained.noise,
        np.random.default_rng(0).normal(0, 0.5, untrained.state.shape),
    )


def test_gradient_matches_finite_differences_of_contrastive_objective(random_network):
    network = random_network
    rng = np.random.default_rng(1)
    contexts, targets, noise_samples = (
        rng.integers(0, 5, shape) for shape in ((3, 2, 6), (2, 6), (2, 4))
    )

    def compute_objective() -> float:
        predicted = sum(
            network.inputs[contexts[lag]] @ network.positions[lag] for lag in range(3)
        )
        logits = (
            predicted @ network.outputs.T + network.biases - np.log(4 * network.noise)
        )
        target_logits = np.take_along_axis(logits, targets[..., None], 2)
        noise_logits = np.take_along_axis(logits, noise_samples[:, None], 2)
        return (
            -np.logaddexp(0, -target_logits).sum() - np.logaddexp(0, noise_logits).sum()
        )

    baseline = compute_objective()
    numerical_gradient = []
    for index in range(network.state.shape[1]):
        network.state[0, index] += 1e-7
        numerical_gradient.append((compute_objective() - baseline) / 1e-7)
        network.state[0, index] -= 1e-7
    assert network.gradient(contexts, targets, noise_samples) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_probabilities_sum_to_one_and_ignore_previous_document(random_network):
    def predict_next_log_probs(*context: int) -> list[float]:
        return [
            random_network.log_probabilities(np.array([*context, symbol], np.uint16))[
                -1
            ]
            for symbol in range(5)
        ]

    assert np.exp(predict_next_log_probs(3, 1)).sum() == pytest.approx(1)
    assert predict_next_log_probs(4, 2, END, 3) == pytest.approx(
        predict_next_log_probs(3)
    )


def test_smoothed_word_counts_sum_to_symbol_totals(model, training_texts):
    counts = Counter(
        word for text in training_texts for word in tokenise(text, lower=True)
    )
    symbols, _ = model.lexicon.value.look_up(
        compute_token_keys(pa.array([text_of(counts)]))[0]
    )
    known_word_totals = np.bincount(
        symbols, [count + 1 for count in (*counts.values(), len(training_texts))]
    )
    assert (model.shares - known_word_totals).tolist() == [0] + [1] * 255 + [0] * 30


def test_counts_and_base_scores_are_exact(spark, model, training_texts):
    counts = Counter(
        token for text in training_texts for token in (*tokenise(text, lower=True), END)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        text_of(generate_markov_words(-1, 60_000), ["unseen"]).upper(),
    ]
    scores = collect_sorted_rows(
        model.score(make_documents(spark, texts)),
        "doc_id",
        "n_tokens",
        "n_known",
        "base_score",
    )
    for text, (_, *actual) in zip(texts, scores, strict=True):
        tokens = [*tokenise(text, lower=True), END]
        base_score = sum(
            math.log10((counts[token] + 1) / (model.n_tokens + len(counts) + 1))
            for token in tokens
        )
        assert actual == pytest.approx(
            [len(tokens), sum(token in counts for token in tokens), base_score],
            rel=1e-9,
        )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))


def test_held_out_text_has_much_lower_perplexity_than_reordered_text(spark, model):
    words = generate_markov_words(1000, 2000)
    original, reordered = sorted(
        model.score(
            make_documents(spark, map(text_of, (words, sorted(words))))
        ).collect()
    )
    assert original.base_score == pytest.approx(reordered.base_score)
    assert original.perplexity < 4 and reordered.perplexity > 40


def test_scores_rows_with_duplicate_or_null_ids_independently(spark, model):
    documents_df = make_df(
        spark,
        "doc_id long, text string",
        [(1, "a b"), (1, "a b"), (1, "c"), (None, "a b")],
    )
    scores = collect_sorted_rows(
        model.score(with_clashing_columns(documents_df)), "doc_id", "n_tokens"
    )
    assert scores == [(1, 2), (1, 3), (1, 3), (None, 3)]


def test_model_trained_on_empty_input_treats_all_words_as_unknown(spark):
    scores_df = train_language_model(
        make_documents(spark, []), SMALL_TRAINING_CONFIG
    ).score(make_documents(spark, ["two words"]))
    assert list(scores_df.first()) == pytest.approx(
        [0, 3, 0, 0.0, 3 * math.log10(1 / 256), 256], rel=1e-5
    )
