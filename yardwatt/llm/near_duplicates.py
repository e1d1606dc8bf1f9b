"""Near-duplicate detection by min-max hashing, verified on full shingle sets.

Min-max hashing (Ji, Li, Yan, Tian and Zhang, 2013) keeps both the minimum and the maximum of a set
under each permutation. Each matches between two sets with a probability equal to their Jaccard
similarity, so a signature needs half the permutations of plain MinHash. The two extremes are drawn
without replacement, which also slightly lowers the variance.

Documents with identical shingle sets are deduplicated first. Those that share an LSH band and
enough other signature values form candidate groups. Texts are only compared within these groups.
"""

import functools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardwatt.llm.batches import split_batches, select_texts
from yardwatt.llm.joins import broadcast_join_if_small
from yardwatt.llm.linking import link_within_groups
from yardwatt.session import materialize

# These limits bound task memory. They affect how work is partitioned, never the result.
SKETCHES_PER_BLOCK = 512
TEXTS_PER_BLOCK = 256
SHINGLES_PER_BLOCK = 2**19
_BATCH_BYTES = 2**23
_SHINGLE_BATCH_SIZE = 4096
_SKETCH_BATCH_SIZE = 32

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SIGNATURE_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint binary, bands array<long>, sketch binary"
)


def _combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Combine equal-length arrays into one array of element-wise hashes. Input order matters."""
    combined = np.zeros(1, np.uint64)
    for part in parts:
        combined = (combined ^ part) * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying their incidence matrices."""
    items = np.concatenate(sets)
    order = np.argsort(items, kind="stable")
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    is_duplicate = np.zeros(len(items), bool)
    is_duplicate[1:] = np.diff(items[order]) == 0
    # An item found in only one set contributes to no intersection, so it needs no column.
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    sizes = np.zeros((left.sum(), right.sum()), np.int64)
    for first_column in range(0, columns.max(initial=-1) + 1, _SHINGLE_BATCH_SIZE):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _SHINGLE_BATCH_SIZE]
        )
        incidence = np.zeros(
            (len(sets), columns[end - 1] - first_column + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] - first_column] = 1
        sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes


@dataclass(frozen=True)
class MinMaxHash:
    """Similarity settings and min-max hash signatures for near-duplicate detection.

    With the defaults, the probability that a pair shares no band is 3 in a million exactly at the
    threshold, and 7 in a billion at a similarity of 0.85. A lower threshold needs more or narrower
    bands. ``sketch_miss`` is the accepted false-negative rate of the sketch filter: the probability
    that a pair at the threshold is rejected for having too few matching signature values.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 80
    band_width: int = 5
    sketch_miss: float = 1e-7
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word."
            )
        if self.permutations % self.band_width:
            raise ValueError("The permutations must fill whole bands.")

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of the text's shingles."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(words):
            return words
        width = min(self.shingle_words, len(words))
        count = len(words) - width + 1
        hashes = np.sort(_combine_hashes(words[i : i + count] for i in range(width)))
        return hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's per-permutation minima followed by its maxima, so no band mixes them."""
        rng = np.random.default_rng(self.seed)
        multipliers, offsets = rng.integers(
            0, 2**32, (2, self.permutations, 1), np.uint32
        )
        # An odd multiplier with any offset is a permutation of the 32-bit integers.
        multipliers |= 1
        minima = np.full((len(shingle_sets), self.permutations), 2**32 - 1, np.uint32)
        maxima = np.zeros_like(minima)
        for shingles, set_min, set_max in zip(shingle_sets, minima, maxima):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[
                    start : start + _SHINGLE_BATCH_SIZE
                ].astype(np.uint32)
                permuted += offsets
                np.minimum(set_min, permuted.min(axis=1), out=set_min)
                np.maximum(set_max, permuted.max(axis=1), out=set_max)
        return np.hstack([minima, maxima])

    def sign(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute each text's shingle count, 128-bit set fingerprint, band hashes and sketch.

        The sketch holds one byte per signature value.
        """
        for batch in split_batches(batches, "payload", _BATCH_BYTES):
            shingle_sets = [
                self.shingles(text) for text in batch["payload"].to_pylist()
            ]
            signatures = self.signatures(shingle_sets)
            values = signatures.reshape(
                len(shingle_sets), -1, self.band_width
            ).transpose(2, 0, 1)
            band_indices = np.arange(values.shape[2], dtype=np.uint64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "bands": list(
                        _combine_hashes([band_indices, *values]).view(np.int64)
                    ),
                    "sketch": [row.tobytes() for row in signatures.astype(np.uint8)],
                }
            )

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature values required of a candidate pair.

        A pair at the threshold falls below this with a probability of at most ``sketch_miss``.
        """
        size, cdf = 2 * self.permutations, 0.0
        for num_matches in range(size):
            probability = self.threshold**num_matches * (1 - self.threshold) ** (
                size - num_matches
            )
            cdf += math.comb(size, num_matches) * probability
            if cdf > self.sketch_miss:
                return num_matches
        return size

    def texts_match(
        self, texts: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose exact Jaccard similarity meets the threshold."""
        shingle_sets = [self.shingles(text) for text in texts]
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersection = _intersection_sizes(shingle_sets, left, right)
        union = sizes[left, None] + sizes[right] - intersection
        threshold = Fraction(self.threshold).limit_denominator(10_000)
        return (intersection > 0) & (
            intersection * threshold.denominator >= union * threshold.numerator
        )


def _sketches_match(
    least: int, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    values = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
    left_values = values[left]
    right_values = values[right]
    match_counts = np.empty((len(left_values), len(right_values)), np.uint16)
    for start in range(0, len(left_values), _SKETCH_BATCH_SIZE):
        chunk = slice(start, start + _SKETCH_BATCH_SIZE)
        match_counts[chunk] = (left_values[chunk, None] == right_values).sum(
            axis=2, dtype=np.uint16
        )
    return match_counts >= least


def _lsh_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of shared LSH buckets, deduplicating buckets with identical members."""
    bands = signatures.select("doc_id", "n_shingles", F.explode("bands").alias("group"))
    buckets = materialize(
        bands.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.min("doc_id").alias("first_id"),
            F.bit_xor(F.xxhash64("doc_id")).alias("member_hash"),
        )
        .filter("size > 1")
        .groupBy("size", "first_id", "member_hash")
        .agg(F.min("group").alias("group"))
        .select("group", "size")
    )
    return materialize(broadcast_join_if_small(bands, buckets, "group"))


def _candidate_group_members(signatures: DataFrame, hasher: MinMaxHash) -> DataFrame:
    """Return near-duplicate candidates, each grouped with all documents it may be linked to."""
    candidates = _lsh_bucket_members(signatures)
    candidate_groups = link_within_groups(
        candidates.withColumns(
            {"weight": F.lit(1 / SKETCHES_PER_BLOCK), "centrality": F.lit(0)}
        ),
        signatures.select("doc_id", F.col("sketch").alias("payload")),
        functools.partial(_sketches_match, hasher.least_agreement()),
    )
    block_fraction = F.least(F.max("n_shingles") / SHINGLES_PER_BLOCK, F.lit(0.5))
    endpoints = F.explode(F.array("doc_id", "component_id")).alias("doc_id")
    return materialize(
        candidates.unionByName(
            candidate_groups.select(endpoints, "component_id"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            F.max("component_id").alias("group"),
            F.greatest(block_fraction, F.lit(1 / TEXTS_PER_BLOCK)).alias("weight"),
            # An original collides with more of its copies than any copy does.
            F.sum("size").alias("centrality"),
        )
        .filter("group IS NOT NULL")
    )


def find_near_duplicates(
    documents: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle
    size forms a single shingle; a null or blank text has none and matches nothing. Documents are
    linked if their Jaccard similarity meets the threshold. ``component_id`` is the smallest id in
    the connected component, and the document with that id is kept.

    Rows that share an id are treated as one document with the union of their edges. A row with a
    null id matches nothing, has no component and is kept.
    """
    texts = select_texts(documents).select(
        "doc_id", F.col("text").cast("binary").alias("payload")
    )
    signatures = materialize(texts.mapInArrow(hasher.sign, _SIGNATURE_SCHEMA))
    valid_signatures = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    unique_sets = materialize(
        valid_signatures.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")),
        )
    )
    duplicated_sets = unique_sets.filter("copies > 1").select(
        "fingerprint", F.col("doc_id").alias("other_id")
    )
    exact_edges = broadcast_join_if_small(
        valid_signatures, duplicated_sets, "fingerprint"
    ).select("doc_id", "other_id")

    members = _candidate_group_members(unique_sets, hasher)
    member_texts = materialize(
        broadcast_join_if_small(texts, members.select("doc_id"), "doc_id", "left_semi")
    )
    components = link_within_groups(
        members, member_texts, hasher.texts_match, known=exact_edges
    )

    component_id = F.coalesce("component_id", "doc_id")
    return broadcast_join_if_small(signatures, components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, hasher: MinMaxHash = MinMaxHash()
) -> DataFrame:
    """Drop near duplicates, preserving all columns. Rows with the same id and text are kept once."""
    flagged_ids = materialize(
        find_near_duplicates(documents, hasher)
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    repeated_ids = flagged_ids.filter("kept").select("doc_id")
    deduplicated = broadcast_join_if_small(
        documents, flagged_ids.select("doc_id"), "doc_id", "left_anti"
    )
    if repeated_ids.count():
        repeated_rows = broadcast_join_if_small(
            documents, repeated_ids, "doc_id", "left_semi"
        )
        deduplicated = deduplicated.union(
            repeated_rows.dropDuplicates(["doc_id", "text"])
        )
    return deduplicated.to(documents.schema)
