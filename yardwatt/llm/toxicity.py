"""A toxicity classifier trained to reduce identity-term bias.

Abuse often names a group, so a naive classifier learns that the name itself is abusive and flags
"I am a gay man". Counterfactual logit pairing (Garg et al., 2019) mitigates this: every labelled
sentence with an identity term is rewritten with other terms from the same group, and any score
difference between the variants is penalized.

The model is a logistic regression over binary features: words, word stems and bigrams containing
an identity term. Its weights are sparse and non-negative, so harmless text cannot mask an insult
and scores do not drift upwards on long non-toxic texts.
"""

import functools
import itertools
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardwatt.llm.batches import split_batches, sanitize_text
from yardwatt.session import materialize

# Groups of interchangeable terms. The last term in each is a neutral baseline for the others.
IDENTITY_TERMS = (
    "gay lesbian bisexual queer homosexual heterosexual straight trans transgender ordinary",
    "muslim jewish christian catholic hindu buddhist sikh atheist local",
    "black white asian african european hispanic latino arab indian chinese mexican other",
    "deaf blind disabled autistic elderly young tall",
    "woman man girl boy jew immigrant refugee person",
    "women men girls boys gays lesbians muslims jews christians hindus immigrants refugees people",
)
_IDENTITY_GROUP_BY_TERM = {
    term: group for group in map(str.split, IDENTITY_TERMS) for term in group
}
_MAX_SWAPS = max(map(len, _IDENTITY_GROUP_BY_TERM.values())) - 1

_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?\n]+")
_STEM_LENGTHS = (5, 7)
_BATCH_BYTES = 2**23
# Critical z-score for a one-sided test at the 5% significance level.
_Z_THRESHOLD = 1.645
_BLOCK_ROWS = 256
_OPTIMIZER_STEPS = 600
_OBSERVATION_SCHEMA = pa.schema(
    {
        "toxic": pa.bool_(),
        "present": pa.list_(pa.int32()),
        "absent": pa.list_(pa.int32()),
    }
)


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


def _extract_terms(words: Sequence[str]) -> set[str]:
    """Return the words, bigrams containing an identity term, and stems of non-identity words."""
    terms = set(words)
    non_identity_words = terms.difference(_IDENTITY_GROUP_BY_TERM)
    mentions_identity = len(non_identity_words) < len(terms)
    for stem_length in _STEM_LENGTHS:
        terms.update(
            [
                word[:stem_length] + "*"
                for word in non_identity_words
                if len(word) > stem_length
            ]
        )
    if mentions_identity:
        bigrams = itertools.pairwise(words)
        terms.update(
            f"{a} {b}"
            for a, b in bigrams
            if a in _IDENTITY_GROUP_BY_TERM or b in _IDENTITY_GROUP_BY_TERM
        )
    return terms


def generate_counterfactuals(words: Sequence[str]) -> Iterator[list[str]]:
    """Yield variants of ``words`` that swap each identity term for every other term in its group."""

    def swap_term(word: str, shift: int) -> str:
        group = _IDENTITY_GROUP_BY_TERM.get(word)
        return group[(group.index(word) + shift) % len(group)] if group else word

    if not _IDENTITY_GROUP_BY_TERM.keys().isdisjoint(words):
        for shift in range(1, _MAX_SWAPS + 1):
            yield [swap_term(word, shift) for word in words]


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model with one weight per predictive term and a log-odds intercept."""

    weights: Mapping[str, float]
    intercept: float

    def probability(self, text: str) -> float:
        """Return the probability that a single text is toxic."""
        matched_terms = self.weights.keys() & _extract_terms(_tokenize(text))
        return 1 / (
            1
            + math.exp(
                -self.intercept - math.fsum(map(self.weights.get, matched_terms))
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the toxicity probability of each full text. Null text is treated as empty."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.probability(value.as_py()) for value in texts], pa.float64()
            )

        return toxicity(sanitize_text(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a Parquet table of terms and weights. The intercept has a null term."""
        rows = [(None, self.intercept), *self.weights.items()]
        spark.createDataFrame(rows, "term string, weight double").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by ``save``."""
        weights = dict(spark.read.parquet(path).collect())
        intercept = weights.pop(None)
        return cls(weights, intercept)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``toxic`` for the labelled ids with the smallest hashes, one row per id."""
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    return materialize(
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(sanitize_text("text")).alias("text"))
        .drop("doc_id")
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        doc_freq, toxic_doc_freq = Counter(), Counter()
        for example in batch.to_pylist():
            terms = _extract_terms(_tokenize(example["text"]))
            doc_freq.update(terms)
            if example["toxic"]:
                toxic_doc_freq.update(terms)
        if doc_freq:
            toxic_counts = [toxic_doc_freq.get(term, 0) for term in doc_freq]
            yield pa.record_batch(
                {
                    "term": [*doc_freq],
                    "texts": [*doc_freq.values()],
                    "toxic": toxic_counts,
                }
            )


def _build_vocabulary(examples: DataFrame) -> list[str]:
    """Return all predictive terms and their counterfactuals, with no limit on vocabulary size.

    A term is predictive if it occurs in multiple toxic texts and is either significantly associated
    with them or exclusive to them. Chance associations would fit noise and cause false positives.
    """
    base_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    doc_freq = F.col("texts")
    toxic_doc_freq = F.col("toxic")
    critical_count = base_rate * doc_freq + _Z_THRESHOLD * F.sqrt(
        base_rate * (1 - base_rate) * doc_freq
    )
    predictive_terms = (
        examples.mapInArrow(_count_terms, "term string, texts long, toxic long")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter(
            (toxic_doc_freq > 1)
            & ((toxic_doc_freq > critical_count) | (toxic_doc_freq == doc_freq))
        )
    )
    terms = {row.term for row in predictive_terms.collect()}
    counterfactual_terms = {
        " ".join(words)
        for term in terms
        for words in generate_counterfactuals(term.split())
    }
    return sorted(terms | counterfactual_terms)


def _build_observations(
    numbers: Mapping[str, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each labelled text's term indices, plus unlabelled rows for counterfactual swaps.

    Each unlabelled row holds the indices of the terms that one swap removes and adds.
    """

    def to_indices(terms: set[str]) -> list[int]:
        return sorted(numbers[term] for term in numbers.keys() & terms)

    def generate_rows(text: str, toxic: bool) -> Iterator[tuple]:
        terms = _extract_terms(_tokenize(text))
        yield toxic, to_indices(terms), []
        if terms.isdisjoint(_IDENTITY_GROUP_BY_TERM):
            return
        for sentence in map(_tokenize, _SENTENCE_END_PATTERN.split(text)):
            original_terms = _extract_terms(sentence)
            for swapped_terms in map(
                _extract_terms, generate_counterfactuals(sentence)
            ):
                yield None, to_indices(original_terms - swapped_terms), to_indices(
                    swapped_terms - original_terms
                )

    for batch in split_batches(batches, "text", _BATCH_BYTES):
        rows = [
            row for example in batch.to_pylist() for row in generate_rows(**example)
        ]
        yield pa.record_batch(list(zip(*rows)), _OBSERVATION_SCHEMA)


class _SparseRows(NamedTuple):
    """Sparse matrix of distinct rows with +1 (present) and -1 (absent) entries, and a count per row.

    Each block holds a sign, the index, offset and length of each non-empty row, and column indices.
    The column indices stay in Arrow buffers, and only one block at a time is expanded to doubles.
    """

    blocks: list[tuple]
    seen: np.ndarray

    @classmethod
    def of(cls, observations: pa.Table) -> "_SparseRows":
        blocks = []
        for field, sign in (("present", 1.0), ("absent", -1.0)):
            for start in range(0, len(observations), _BLOCK_ROWS):
                index_lists = observations[field].slice(start, _BLOCK_ROWS)
                lengths = pc.list_value_length(index_lists).to_numpy()
                if len(rows := lengths.nonzero()[0]):
                    offsets = lengths.cumsum() - lengths
                    columns = pc.list_flatten(index_lists).to_numpy()
                    blocks.append(
                        (sign, start + rows, offsets[rows], lengths[rows], columns)
                    )
        return cls(blocks, observations["count"].to_numpy())

    def times(self, weights: np.ndarray) -> np.ndarray:
        product = np.zeros(len(self.seen))
        for sign, rows, offsets, _, columns in self.blocks:
            product[rows] += sign * np.add.reduceat(weights.take(columns), offsets)
        return product

    def gradient(self, row_gradients: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(size)
        weighted_gradients = self.seen * row_gradients
        for sign, rows, _, lengths, columns in self.blocks:
            np.add.at(
                total, columns, np.repeat(sign * weighted_gradients[rows], lengths)
            )
        return total


def _fit_weights(
    observations: pa.Table, vocab_size: int, sparsity: float, fairness: float
) -> np.ndarray:
    """Minimize the regularized loss with projected Adam and return the weights, intercept last.

    Labelled rows must come first in ``observations``, which allows a zero-copy split.
    """
    labelled = observations.slice(
        0, len(observations) - observations["toxic"].null_count
    )
    features = _SparseRows.of(labelled)
    labels = labelled["toxic"].to_numpy()
    swap_deltas = _SparseRows.of(observations.slice(len(labelled)))
    weights, first_moment, second_moment = np.zeros((3, vocab_size + 1))
    # One non-toxic pseudo-example with no terms keeps scores low when labels are scarce.
    weights[-1] = math.log(
        (features.seen @ labels + 0.5) / (features.seen @ ~labels + 1.5)
    )
    for step in range(1, _OPTIMIZER_STEPS + 1):
        errors = 1 / (1 + np.exp(-weights[-1] - features.times(weights))) - labels
        gradient = sparsity + features.gradient(errors, vocab_size + 1)
        gradient += (
            fairness
            / _MAX_SWAPS
            * swap_deltas.gradient(swap_deltas.times(weights), vocab_size + 1)
        )
        gradient[-1] = features.seen @ errors + 1 / (1 + math.exp(-weights[-1]))
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        weights -= (
            0.2
            * (1 - step / _OPTIMIZER_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    sparsity: float = 0.05,
    fairness: float = 1.0,
) -> ToxicityModel:
    """Train a model on the full text of the documents in ``labels`` (``doc_id``, ``toxic``).

    At most ``max_examples`` labelled ids are sampled by hash. Terms are counted on the executors,
    and only distinct combinations of predictive terms are collected, with no limit on their number.
    ``sparsity`` is the L1 regularization strength. ``fairness`` scales the counterfactual penalty,
    half the squared change in a sentence's log-odds after a swap; 0 disables logit pairing.

    Null ids and null labels are ignored. Ids are deduplicated, and count as toxic if any of their
    labels is toxic. With no toxic examples, every text scores below 0.5.
    """
    examples = _sample_examples(documents, labels, max_examples)
    vocabulary = _build_vocabulary(examples)
    featurize = functools.partial(
        _build_observations, {term: index for index, term in enumerate(vocabulary)}
    )
    observations = (
        examples.mapInArrow(
            featurize, "toxic boolean, present array<int>, absent array<int>"
        )
        .groupBy(_OBSERVATION_SCHEMA.names)
        .count()
        .sort(
            F.isnull("toxic"), F.xxhash64(*_OBSERVATION_SCHEMA.names, F.size("present"))
        )
        .toArrow()
    )
    *weights, intercept = _fit_weights(
        observations, len(vocabulary), sparsity, fairness
    ).tolist()
    return ToxicityModel(
        {t: w for t, w in zip(vocabulary, weights) if w > 0}, intercept
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Each row is scored on its text alone."""
    return documents.filter(model.score("text") < threshold)
