"""A toxicity classifier trained to reduce bias against mentions of identity groups.

The model is a logistic regression over words and word prefixes. Abuse often names its target, so
such models learn to treat identity terms as toxic. To counter this, identity terms are swapped in
the labelled sentences and any change in log-odds is penalised (counterfactual logit pairing;
Garg et al., 2019). Weights are non-negative, so harmless words cannot offset abusive ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    log,
    when,
    xxhash64,
)

from stopclock.llm.identity_terms import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    build_substitutions,
)
from stopclock.llm.tables import sanitize_text
from stopclock.llm.tasks import (
    code_points,
    iter_values,
    find_true_runs,
    iter_text_slices,
)
from stopclock.session import checkpoint

THRESHOLD = 0.5

_PREFIX_LENGTHS = np.arange(3, 9)
# A term's hash is the sum of its code points, each weighted by the multiplier for its position.
_POSITION_MULTIPLIERS = np.random.default_rng(0).integers(-(2**63), 2**63, size=64)
_PREFILTER_BITS = 16
# Minimum G statistic for a term to be a lexicon candidate.
_MIN_G_STATISTIC = 5.0
_TRAINING_STEPS = 400
_FEATURES_SCHEMA = "slots array<int>, values array<double>"


@dataclass(frozen=True)
class Lexicon:
    """A model's vocabulary as sorted term hashes, with a fast membership prefilter."""

    terms: np.ndarray
    sieve: np.ndarray

    @classmethod
    def of(cls, terms: Sequence[int]) -> Lexicon:
        """Build a lexicon from term hashes."""
        sorted_terms = np.sort(np.array(terms, np.int64))
        prefilter = np.zeros(2**_PREFILTER_BITS, bool)
        prefilter[sorted_terms >> (64 - _PREFILTER_BITS)] = True
        return cls(sorted_terms, prefilter)

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse indices and values: a frequency and a presence feature per known term."""
        terms, num_words = text_terms(text)
        terms = terms[self.sieve[terms >> (64 - _PREFILTER_BITS)]]
        indices = np.searchsorted(self.terms, terms, side="right") - 1
        indices, counts = np.unique(
            indices[self.terms[indices] == terms], return_counts=True
        )
        frequency = _scaled_term_frequency(counts, num_words)
        presence = np.minimum(counts, 2) / 2
        return np.append(indices, indices + len(self.terms)).astype(
            np.int32
        ), np.append(frequency, presence)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def probability(self, text: str) -> float:
        """Return the probability that ``text`` is toxic."""
        indices, values = self.lexicon.features(text)
        return float(_sigmoid(self.bias + values @ self.weights[indices]))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    fairness: float = 1.0,
    l1_penalty: float = 0.05,
    max_per_class: int = 10_000,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Training uses a deterministic sample of up to ``max_per_class`` documents per class, and up to
    as many distinct counterfactual feature deltas. ``fairness`` weights the mean squared logit
    change under a swap against the mean loss; ``l1_penalty`` is relative to the summed loss.
    All terms associated with the toxic class in the sample are used, with no vocabulary limit.

    Null labels and ids are ignored, and conflicting labels resolve to toxic. If either class is
    missing, every text scores the smoothed toxic rate, which is low if there are no toxic examples.
    """
    sample, class_counts = _sample_per_class(docs, labels, max_per_class)
    sample_counts = dict(sample.groupBy("toxic").count().collect())
    if len(sample_counts) < 2:
        odds = (class_counts.get(1, 0) + 0.5) / (class_counts.get(0, 0) + 1)
        return ToxicityModel(Lexicon.of([]), np.zeros(0), float(np.log(odds)))
    lexicon = _select_toxic_terms(sample, sample_counts[1], sample_counts[0])
    examples = sample.mapInArrow(
        partial(_featurise, lexicon=lexicon), f"toxic int, {_FEATURES_SCHEMA}"
    )
    compute_deltas = partial(
        _counterfactual_deltas,
        lexicon=lexicon,
        swaps=build_substitutions(identity_terms),
    )
    deltas = (
        sample.mapInArrow(compute_deltas, _FEATURES_SCHEMA)
        .groupBy("slots", "values")
        .count()
    )
    deltas = deltas.orderBy(xxhash64("slots", "values")).limit(max_per_class)
    # Weight each class by its inverse sampling rate to account for unsampled documents.
    class_weights = np.array(
        [class_counts[label] / sample_counts[label] for label in (0, 1)]
    )
    return _fit(
        lexicon,
        examples.toArrow(),
        class_weights,
        deltas.toArrow(),
        fairness,
        l1_penalty,
    )


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score the full text from 0 to 1. Null is treated as an empty string."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.probability, iter_values(texts)), pa.float64())

    return score(sanitize_text(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    Only ``text`` is read. Duplicate rows and other columns are preserved; existing columns with
    these two names are overwritten. Null and empty texts get the model's minimum score.
    """
    scored = docs.withColumn("score", toxicity_score(model, col("text")))
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that ``score_toxicity`` predicts as non-toxic, with columns unchanged."""
    return docs.filter(toxicity_score(model, col("text")) < THRESHOLD)


def text_terms(text: str) -> tuple[np.ndarray, int]:
    """Return the hashes of a text's lowercased words and word prefixes, and its word count."""
    char_codes = code_points(text.lower())
    is_alnum = np.strings.isalnum(char_codes.view("<U1"))
    starts, ends = find_true_runs(is_alnum)
    lengths = ends - starts
    offsets = np.cumsum(lengths) - lengths
    word_chars = char_codes[is_alnum]
    positions = np.arange(len(word_chars)) - np.repeat(offsets, lengths)
    sums = np.append(0, np.cumsum(word_chars * _POSITION_MULTIPLIERS[positions & 63]))
    prefix_hashes = (
        sums.take(offsets[:, None] + _PREFIX_LENGTHS, mode="clip") - sums[offsets, None]
    )
    word_hashes = ~(sums[offsets + lengths] - sums[offsets])
    return np.append(
        word_hashes, prefix_hashes[_PREFIX_LENGTHS <= lengths[:, None]]
    ), len(lengths)


def _sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[DataFrame, dict[int, int]]:
    """Return a stratified sample (``text``, ``toxic``) and labelled document counts per class."""
    valid_labels = checkpoint(
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    class_counts = dict(valid_labels.groupBy("toxic").count().collect())
    clean, toxic = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    sample = texts.join(broadcast(clean.union(toxic)), "doc_id")
    return (
        checkpoint(sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))),
        class_counts,
    )


def _select_toxic_terms(sample: DataFrame, num_toxic: int, num_clean: int) -> Lexicon:
    """Select all terms positively associated with the toxic class, using the G-test.

    A document counts fully towards a term only if the term is frequent in it, since long documents
    contain nearly every term by chance.
    """

    def log_likelihood(hits: Column, total: int) -> Column:
        return sum(
            n * log(greatest(n / total, lit(1e-12))) for n in (hits, total - hits)
        )

    toxic_hits = F.sum("in_toxic")
    clean_hits = F.sum("in_clean")
    per_class_ll = log_likelihood(toxic_hits, num_toxic) + log_likelihood(
        clean_hits, num_clean
    )
    g_stat = 2 * (
        per_class_ll - log_likelihood(toxic_hits + clean_hits, num_toxic + num_clean)
    )
    selected_terms = (
        sample.mapInArrow(_count_terms, "term long, in_toxic double, in_clean double")
        .groupBy("term")
        .agg(
            when(toxic_hits / num_toxic > clean_hits / num_clean, g_stat).alias(
                "evidence"
            )
        )
        .filter(col("evidence") >= _MIN_G_STATISTIC)
    )
    return Lexicon.of(selected_terms.select("term").toArrow()["term"].to_numpy())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        doc_terms, hits = [], []
        for terms, num_words in map(text_terms, iter_values(batch["text"])):
            unique_terms, counts = np.unique_counts(terms)
            doc_terms.append(unique_terms)
            hits.append(np.minimum(_scaled_term_frequency(counts, num_words), 1))
        terms, indices = np.unique_inverse(np.concatenate(doc_terms))
        toxic = np.repeat(batch["toxic"], list(map(len, doc_terms)))
        hits = np.concatenate(hits)
        in_toxic = np.bincount(indices, hits * toxic)
        in_clean = np.bincount(indices, hits * (1 - toxic))
        yield pa.record_batch(
            {"term": terms, "in_toxic": in_toxic, "in_clean": in_clean}
        )


def _featurise(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        indices, values = map(
            pa.array, zip(*map(lexicon.features, iter_values(batch["text"])))
        )
        yield pa.record_batch(
            {"toxic": batch["toxic"], "slots": indices, "values": values}
        )


def _counterfactual_deltas(
    batches: Iterator[pa.RecordBatch], lexicon: Lexicon, swaps: dict[str, list[str]]
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero feature deltas between each sentence and its counterfactuals."""
    for text in (text for batch in batches for text in iter_values(batch["text"])):
        indices, values = [], []
        for sentence_pair in generate_counterfactuals(text, swaps):
            original, swapped = (
                np.bincount(
                    *lexicon.features(sentence), minlength=2 * len(lexicon.terms)
                )
                for sentence in sentence_pair
            )
            if len(changed := np.flatnonzero(original != swapped)):
                indices.append(changed.astype(np.int32))
                values.append((original - swapped)[changed])
        if indices:
            yield pa.record_batch({"slots": indices, "values": values})


class _SparseRows:
    """A sparse matrix built from per-row lists of column indices (``slots``) and ``values``."""

    def __init__(self, table: pa.Table, num_cols: int):
        indices, values = (table[name].combine_chunks() for name in ("slots", "values"))
        self._row = np.repeat(np.arange(len(table)), indices.value_lengths())
        self._slot = indices.flatten().to_numpy()
        self._value = values.flatten().to_numpy()
        self._height, self._width = len(table), num_cols

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self._row, self._value * weights[self._slot], self._height)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._slot, self._value * row_weights[self._row], self._width
        )


def _fit(
    lexicon: Lexicon,
    examples: pa.Table,
    class_weights: np.ndarray,
    deltas: pa.Table,
    fairness: float,
    l1_penalty: float,
) -> ToxicityModel:
    """Minimise log loss plus fairness and L1 penalties with Adam, keeping weights non-negative."""
    num_features = 2 * len(lexicon.terms)
    feature_matrix = _SparseRows(examples, num_features)
    delta_matrix = _SparseRows(deltas, num_features)
    labels = examples["toxic"].to_numpy()
    delta_counts = deltas["count"].to_numpy()
    sample_weights = class_weights[labels]
    delta_weights = (
        fairness * sample_weights.sum() * delta_counts / max(delta_counts.sum(), 1)
    )
    lower_bounds = np.append(np.zeros(num_features), -np.inf)
    params, moment1, moment2 = np.zeros((3, num_features + 1))
    params[-1] = np.log(
        sample_weights[labels == 1].sum() / sample_weights[labels == 0].sum()
    )
    for step in range(1, _TRAINING_STEPS + 1):
        weights, bias = params[:-1], params[-1]
        error = sample_weights * (
            _sigmoid(bias + feature_matrix.times(weights)) - labels
        )
        fairness_gradient = 2 * delta_matrix.transposed_times(
            delta_weights * delta_matrix.times(weights)
        )
        gradient = np.append(
            feature_matrix.transposed_times(error) + fairness_gradient + l1_penalty,
            error.sum(),
        )
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.9 * moment2 + 0.1 * gradient**2
        learning_rate = 0.2 * (1 - step / _TRAINING_STEPS)
        params = np.maximum(
            params - learning_rate * moment1 / (np.sqrt(moment2) + 1e-2), lower_bounds
        )
    return ToxicityModel(lexicon, params[:-1], float(params[-1]))


def _scaled_term_frequency(counts: np.ndarray, num_words: int) -> np.ndarray:
    """Return log-scaled term frequency per 100 words, smoothed for very short texts."""
    return np.log1p(100 * counts / (num_words + 50))


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
