"""MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Standard banding computes separate minhashes for every hash table. Here each document gets ``m`` half keys of a few
minhashes each, and every pair of half keys forms one table's key. This yields ``m (m - 1) / 2`` tables from only
``m`` half keys: at a similarity of 0.85, 190 tables of 8 minhashes each from 80 minhashes in total.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwatch.llm.ragged import Ragged
from tierwatch.llm.words import Words, mix64


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the distinct word shingles of each text as signed 64-bit hashes."""
    sets = Words.between_white_space(texts).shingles(shingle_size).distinct()
    return Ragged(sets.values.view(np.int64), sets.offsets)


def compute_set_digests(sets: Ragged) -> pa.Array:
    """Compute an order-independent 16-byte digest for each set."""
    sums = np.column_stack(
        [
            sets.reduce(np.add, terms.view(np.uint64))
            for terms in (sets.values, mix64(sets.values))
        ]
    )
    return Ragged(
        sums.view(np.uint8).ravel(), np.arange(len(sets) + 1) * 16
    ).to_binary()


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters: the number of half keys per document and minhashes per half key."""

    halves: int
    hashes_per_half: int = 4

    @classmethod
    def for_threshold(cls, threshold: float, max_miss_rate: float) -> "Banding":
        """Return the cheapest banding whose false negative rate at ``threshold`` is at most ``max_miss_rate``."""
        if not 0 < threshold <= 1 or max_miss_rate <= 0:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the miss rate above 0"
            )
        hashes_per_half = max(
            [
                1,
                *(
                    num_hashes
                    for num_hashes in (2, 3, 4)
                    if threshold**num_hashes >= 1 / 3
                ),
            ]
        )
        return next(
            banding
            for halves in count(2)
            if (banding := cls(halves, hashes_per_half)).miss_rate(threshold)
            <= max_miss_rate
        )

    def miss_rate(self, similarity: float) -> float:
        """Return the false negative rate at this Jaccard similarity: the probability of under two half key matches."""
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** self.halves + self.halves * match_prob * (
            1 - match_prob
        ) ** (self.halves - 1)

    def half_keys(self, sets: Ragged) -> Ragged:
        """Compute the half keys of each set. Keys are seeded by position so different positions do not match."""
        shingles = sets.values.astype(np.uint32)
        multipliers = (
            mix64(np.arange(1, self.halves * self.hashes_per_half + 1)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.column_stack(
            [
                sets.reduce(np.minimum, shingles * multiplier)
                for multiplier in multipliers
            ]
        )
        keys = mix64(np.tile(np.arange(1, self.halves + 1), len(sets)))
        for column in minhashes.reshape(-1, self.hashes_per_half).T:
            keys = mix64(keys + column)
        return Ragged(keys.view(np.int64), np.arange(len(sets) + 1) * self.halves)


def build_lsh_keys(half_keys: Column) -> Column:
    """Build an LSH bucket key for each pair in a sorted array of half keys."""
    return F.flatten(
        F.transform(
            half_keys,
            lambda key, i: F.transform(
                F.slice(half_keys, 1, i), lambda prev_key: F.xxhash64(prev_key, key)
            ),
        )
    )
