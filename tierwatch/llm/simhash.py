"""Windowed SimHash fingerprints (Charikar, 2002) and multi-index Hamming search (Norouzi et al., 2012)."""

from itertools import combinations, pairwise

import numpy as np

from tierwatch.llm.ragged import concat_ranges

FINGERPRINT_BITS = 64


class SimHashPrefixSums:
    """Prefix sums of weighted hash bits, used to compute any window's fingerprint with a single subtraction."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        signs = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .view(np.int8)
            * 2
            - 1
        )
        self._sums = np.zeros((len(hashes) + 1, FINGERPRINT_BITS), np.int32)
        np.cumsum(signs * weights.astype(np.int32)[:, None], axis=0, out=self._sums[1:])

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute each window's fingerprint by a weighted majority vote on each bit."""
        return np.packbits(self._sums[ends] - self._sums[starts] > 0).view(np.uint64)


class HammingIndex:
    """An index for finding all stored fingerprints within Hamming distance ``radius`` of a query.

    Fingerprints are split into ``blocks``. Any two within the radius differ by at most ``radius // blocks`` bits in
    some block, so each is indexed under all block values within that distance, and a query needs one lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, blocks: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._borders = [
            FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)
        ]
        index_keys = []
        for keys, (low, high) in zip(
            self._block_keys(fingerprints), pairwise(self._borders)
        ):
            bit_flips = (
                bits
                for n in range(radius // blocks + 1)
                for bits in combinations(range(high - low), n)
            )
            index_keys.append(
                keys
                ^ np.array(
                    [sum(1 << bit for bit in bits) for bits in bit_flips], np.uint32
                )[:, None]
            )
        index_keys = np.concatenate(index_keys)
        order = np.argsort(index_keys, axis=None)
        self._keys = index_keys.ravel()[order]
        self._owners = (order % len(fingerprints)).astype(np.int32)

    def within_radius(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, stored fingerprint index and distance of each unique match, in sorted order."""
        pairs = []
        for keys in self._block_keys(queries):
            starts = np.searchsorted(self._keys, keys)
            counts = np.searchsorted(self._keys, keys, "right") - starts
            query_indices = np.repeat(np.arange(len(queries)), counts)
            stored_indices = self._owners[concat_ranges(starts, counts)]
            is_match = (
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[stored_indices]
                )
                <= self._radius
            )
            pairs.append(
                query_indices[is_match] * len(self._fingerprints)
                + stored_indices[is_match]
            )
        query_indices, stored_indices = np.divmod(
            np.unique(np.concatenate(pairs)), len(self._fingerprints)
        )
        return (
            query_indices,
            stored_indices,
            np.bitwise_count(
                queries[query_indices] ^ self._fingerprints[stored_indices]
            ),
        )

    def _block_keys(self, fingerprints: np.ndarray) -> list[np.ndarray]:
        """Return the value of each block, tagged with its block index."""
        return [
            (fingerprints >> low & (1 << high - low) - 1).astype(np.uint32)
            ^ np.uint32(block << 26)
            for block, (low, high) in enumerate(pairwise(self._borders))
        ]
