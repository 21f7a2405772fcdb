"""Language identification with error-correcting output codes.

Each language has a codeword, and one logistic classifier over hashed byte n-grams predicts each of
its bits. A text is assigned the language with the nearest codeword under loss-weighted decoding:
each bit's loss is weighted by its classifier's accuracy on that language (Escalera, Pujol and
Radeva, 2010). Codewords differ in about half their bits, so decoding tolerates a few bit errors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from stopclock.llm.tables import sanitize_text
from stopclock.llm.tasks import PerWorker, iter_values

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_HASH_BITS = 16
_MAX_NGRAM_LENGTH = 4
_BYTES_AT_ONCE = 2**20
# Map non-letter ASCII bytes to spaces, since they say little about the language.
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
# Augment each example with excerpts of up to these word counts to improve short-text accuracy.
_EXCERPT_WORDS = (3, 16)
_EPOCHS = 2
_LEARNING_RATE = 0.3

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """``codewords`` and ``reliability`` are indexed [language, bit], ``weights`` [n-gram, bit]."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, features: Features) -> np.ndarray:
        """Return each bit classifier's margin: the log-odds that the bit is +1."""
        ngrams, values = features
        return values @ self.weights[ngrams]

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability, which decreases with its codeword's weighted loss."""
        distance = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        # Two codewords differ in half their bits, so twice the gap in mean loss is a log-odds.
        likelihood = np.exp(2 * (distance.min() - distance))
        return likelihood / likelihood.sum()


def train_language_model(
    docs: DataFrame,
    max_examples: int = 6000,
    sample_bytes: int = 16 * 2**20,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on rows with a non-null ``lang`` and at least one letter in ``text``.

    Training uses a deterministic sample balanced across languages, capped at ``max_examples`` full
    texts and roughly ``sample_bytes``. If no rows qualify, the model has no languages.
    """
    sample = _stratified_sample(docs, max_examples, sample_bytes, seed)
    languages = tuple(sorted({language for language, _ in sample}))
    rng = np.random.default_rng(seed)
    codewords = design_codewords(len(languages), rng)
    examples = [
        (languages.index(language), ngram_features(excerpt))
        for language, text in sample
        for excerpt in _with_excerpts(text, rng)
    ]
    weights = _fit_bit_classifiers(examples, codewords, rng)
    correct = np.ones(codewords.shape)
    for language, (ngrams, values) in examples:
        correct[language] += codewords[language] * (values @ weights[ngrams]) > 0
    return LanguageModel(
        languages, codewords, weights, correct / correct.sum(1, keepdims=True)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Add the ``lang_pred``, ``score`` (0 to 1), ``runner_up`` and ``ambiguous`` columns.

    Only ``text`` is read, without truncation. A prediction is ambiguous if its score exceeds the
    runner-up's by less than ``min_lead``; ties are broken alphabetically. Null texts and texts
    without letters get 'und' with score 0 and are ambiguous, as are all texts if the model has no
    languages. Existing columns with these four names are overwritten; the rest are preserved.
    """
    shared_model = PerWorker(docs.sparkSession, LanguageModel, *astuple(model))
    fields = {
        "lang_pred": "string",
        "score": "double",
        "runner_up": "string",
        "ambiguous": "bool",
    }
    prediction_type = pa.struct(
        {name: pa.type_for_alias(dtype) for name, dtype in fields.items()}
    )

    @arrow_udf("lang_pred string, score double, runner_up string, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        predict_one = partial(_predict, model=shared_model.get(), min_lead=min_lead)
        return pa.array(map(predict_one, iter_values(texts)), prediction_type)

    scored = docs.drop(*fields).select(
        struct("*").alias("row"), predict(sanitize_text()).alias("new")
    )
    return scored.select("row.*", "new.*")


def design_codewords(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build +1/-1 codewords: an exhaustive code up to six languages, else the best random draw."""
    if n_languages <= 6:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    balanced = np.resize([1, -1], n_languages)[:, None].repeat(
        math.ceil(8 * math.log2(n_languages)), 1
    )
    candidates = (rng.permuted(balanced, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def ngram_features(text: str) -> Features:
    """Return a text's hashed n-grams and the square roots of their relative frequencies."""
    data = np.frombuffer(
        f" {text} ".lower().encode().translate(_LETTERS_ONLY), np.uint8
    )
    is_space = data == ord(" ")
    data = data[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    if len(data) <= _BYTES_AT_ONCE:
        ngrams, counts = np.unique(_hash_ngrams(data, len(data)), return_counts=True)
    else:
        chunks = (data[start:] for start in range(0, len(data), _BYTES_AT_ONCE))
        hashed = (_hash_ngrams(chunk, _BYTES_AT_ONCE) for chunk in chunks)
        totals = sum(np.bincount(chunk, minlength=2**_HASH_BITS) for chunk in hashed)
        ngrams = np.flatnonzero(totals)
        counts = totals[totals > 0]
    return ngrams, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _hash_ngrams(data: np.ndarray, n_bytes: int) -> np.ndarray:
    """Hash the n-grams that start in the first ``n_bytes`` bytes."""
    ngrams = [data[:n_bytes].astype(np.uint32)]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        next_bytes = data[offset : offset + n_bytes]
        ngrams.append(ngrams[-1][: len(next_bytes)] << 8 | next_bytes)
    return np.concatenate(ngrams) * np.uint32(0x9E3779B1) >> (32 - _HASH_BITS)


def _stratified_sample(
    docs: DataFrame, max_examples: int, sample_bytes: int, seed: int
) -> list[tuple[str, str]]:
    """Sample (language, text) pairs. Sampling is by text hash, so duplicates count once."""
    labelled = docs.select("lang", sanitize_text().alias("text"))
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed = labelled.withColumn("draw", xxhash64(lit(seed), "text") / 2.0**64 + 0.5)
    stats = hashed.groupBy("lang").agg(
        count("*"), F.sum(octet_length("text")), F.min("draw")
    )
    strata = stats.limit(MAX_LANGUAGES + 1).collect()
    if len(strata) > min(MAX_LANGUAGES, max_examples):
        raise ValueError("the rows have more languages than the sample can cover")
    fractions = [
        (
            lang,
            min_draw,
            min(max_examples / n_rows, sample_bytes / n_bytes) / len(strata),
        )
        for lang, n_rows, n_bytes, min_draw in strata
    ]
    quotas = docs.sparkSession.createDataFrame(
        fractions, "lang string, lowest double, share double"
    )
    sort_key = (col("draw") - col("lowest")) / col("share")
    candidates = hashed.join(broadcast(quotas), "lang").select(
        sort_key.alias("turn"), "lang", "text"
    )
    sample = (
        candidates.filter("turn < 1")
        .distinct()
        .orderBy("turn", "lang")
        .limit(max_examples)
    )
    return [(row.lang, row.text) for row in sample.collect()]


def _with_excerpts(text: str, rng: np.random.Generator) -> Iterator[str]:
    yield text
    words = text.split()
    for max_words in _EXCERPT_WORDS:
        start = rng.integers(len(words))
        yield " ".join(words[start : start + 1 + rng.integers(max_words)])


def _fit_bit_classifiers(
    examples: list[tuple[int, Features]],
    codewords: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit one logistic regression per bit, training all of them in the same AdaGrad passes."""
    weights = np.zeros((2**_HASH_BITS, codewords.shape[1]), np.float32)
    grad_sq_sums = np.full_like(weights, 1e-3)
    targets = (codewords > 0).astype(np.float32)
    for _ in range(_EPOCHS):
        for index in rng.permutation(len(examples)):
            language, (ngrams, values) = examples[index]
            active_weights = weights.take(ngrams, axis=0)
            predicted = (1 + np.tanh(values @ active_weights / 2)) / 2
            gradient = np.outer(values, predicted - targets[language])
            grad_sq_sums[ngrams] = active_sq_sums = (
                grad_sq_sums.take(ngrams, axis=0) + gradient**2
            )
            weights[ngrams] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                active_sq_sums
            )
    return weights


def _predict(text: str, model: LanguageModel, min_lead: float) -> tuple:
    if not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, None, True
    if len(model.languages) == 1:
        return model.languages[0], 1.0, None, False
    probabilities = model.decode(model.margins(ngram_features(text)))
    best, runner_up = np.argsort(-probabilities, kind="stable")[:2]
    ambiguous = bool(probabilities[best] - probabilities[runner_up] < min_lead)
    return (
        model.languages[best],
        float(probabilities[best]),
        model.languages[runner_up],
        ambiguous,
    )
