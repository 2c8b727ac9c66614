"""Detect benchmark items in documents, including reformatted or lightly edited copies.

Each item is compared with a sliding window of the same length, using the weighted Jaccard similarity of their
shingles. A window is pruned if it has none of the item's rarest shingles (a prefix filter, Chaudhuri et al., 2006)
or shares too little shingle weight with the item. Such windows cannot reach the threshold, so there are no false
negatives. Pruning skips nearly all of a clean corpus. Documents are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.batches import with_arrow_columns, unique_column_name, sanitize_text
from tierwatch.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tierwatch.llm.simhash import SimHashPrefixSums
from tierwatch.llm.words import HashPrefilter, Words, to_code_point_offsets
from tierwatch.operators.joins import KeyBloomFilter
from tierwatch.storage import materialize

# Target amount of text per benchmark shard. Each shard produces an index of roughly 100 MB.
SHARD_BYTES = 4 << 20
# Fixed overhead per item, since its id and entries use index memory regardless of text length.
_ITEM_OVERHEAD_BYTES = 200
_MAX_WORD_WEIGHT = 12
_WINDOWS_AT_ONCE = 65_536
_MATCHES_SCHEMA = "array<struct<item_id: string, start: bigint, end: bigint, similarity: double, distance: int>>"


@dataclass(frozen=True)
class MatchConfig:
    """Fuzzy matching settings. A window matches an item if their similarity is at least ``threshold``.

    Items with fewer than ``min_words`` words require an exact phrase match anywhere in the text, because partial
    matches would occur by chance. A single-word item therefore matches every text that contains the word.
    """

    shingle_words: int = 2
    threshold: float = 0.6
    min_words: int = 6

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 1 <= self.shingle_words <= self.min_words):
            raise ValueError(
                "need a threshold in (0, 1], and shingles no longer than min_words"
            )


def weighted_shingles(words: Words, width: int) -> tuple[Ragged, np.ndarray]:
    """Return shingles weighted by their words' capped byte lengths, since long words are rarer and more informative."""
    shingles = words.shingles(width)
    first_words = concat_ranges(words.offsets[:-1], shingles.lengths)
    cum_weights = lengths_to_offsets(np.minimum(words.lengths, _MAX_WORD_WEIGHT))
    return (
        shingles,
        cum_weights[
            np.minimum(
                first_words + width, np.repeat(words.offsets[1:], shingles.lengths)
            )
        ]
        - cum_weights[first_words],
    )


def _build_weighted_multiset(hashes: np.ndarray, weights: np.ndarray) -> Counter:
    multiset = Counter()
    for shingle, weight in zip(hashes.tolist(), weights.tolist()):
        multiset[shingle] += weight
    return multiset


def _weighted_jaccard(window: Counter, item: Counter) -> float:
    overlap = (window & item).total()
    return overlap / (window.total() + item.total() - overlap)


def _compute_simhash(hashes: np.ndarray, weights: np.ndarray) -> int:
    return SimHashPrefixSums(hashes, weights).fingerprints([0], [len(hashes)]).item()


def _anchors(shingles: Ragged, weights: np.ndarray, threshold: float) -> Ragged:
    """Select enough of each item's rarest shingles that the remaining weight alone cannot reach ``threshold``."""
    _, inverse, counts = np.unique(
        shingles.values, return_inverse=True, return_counts=True
    )
    item_indices = shingles.owners
    order = np.lexsort((-weights, counts[inverse], item_indices))
    cum_weights = lengths_to_offsets(weights[order])
    start = cum_weights[shingles.offsets[item_indices]]
    end = cum_weights[shingles.offsets[item_indices + 1]]
    is_anchor = (end - cum_weights[:-1]) / (end - start) >= threshold
    return Ragged(shingles.values[order], shingles.offsets).where(is_anchor).distinct()


class _PhraseIndex:
    """An exact-match index of the items with exactly ``length`` words, keyed by the hash of their word sequence."""

    def __init__(self, ids: list[str], words: Words, length: int):
        items = np.flatnonzero(np.diff(words.offsets) == length)
        hashes = words.shingles(length).take(items).values
        self._length = length
        self._known = HashPrefilter(hashes)
        self._ids = {}
        for phrase_hash, item in zip(hashes.tolist(), items.tolist()):
            self._ids.setdefault(phrase_hash, []).append(ids[item])

    def occurrences(self, words: Words) -> Iterator[tuple[int, str, int, int]]:
        """Yield (text index, item id, first word index, last word index) for each exact phrase match."""
        shingles = words.shingles(self._length)
        positions = np.flatnonzero(self._known.passes(shingles.values))
        rows = shingles.owners[positions]
        first_words = words.offsets[rows] + positions - shingles.offsets[rows]
        for phrase_hash, row, first_word in zip(
            shingles.values[positions].tolist(), rows.tolist(), first_words.tolist()
        ):
            for item_id in self._ids.get(phrase_hash, ()):
                yield row, item_id, first_word, first_word + self._length - 1


class BenchmarkIndex:
    """Benchmark item shingles with an inverted index by anchor. Every match contains one of its item's anchor shingles."""

    def __init__(self, ids: list[str], texts: pa.Array, matching: MatchConfig):
        words = Words.alphanumeric(texts)
        self._ids, self._matching = ids, matching
        self._shingles, weights = weighted_shingles(words, matching.shingle_words)
        self._weights, self._known = Ragged(
            weights, self._shingles.offsets
        ), HashPrefilter(self._shingles.values)
        self._sizes, self._totals = self._shingles.lengths, self._shingles.reduce(
            np.add, weights
        )
        self._pairs = np.unique(
            self._shingles.values + self._shingles.owners.view(np.uint64)
        )
        word_counts = np.diff(words.offsets)
        self._phrases = [
            _PhraseIndex(ids, words, n)
            for n in np.unique(word_counts).tolist()
            if 0 < n < matching.min_words
        ]
        anchors = _anchors(self._shingles, weights, matching.threshold)
        anchors = anchors.where(word_counts[anchors.owners] >= matching.min_words)
        order = np.argsort(anchors.values)
        self._anchors = anchors.values[order]
        self._anchor_items = anchors.owners[order]
        self._anchor_windows = lengths_to_offsets(self._sizes[self._anchor_items])

    def matches(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's best match per item as (item id, start, end, similarity, Hamming distance)."""
        words = Words.alphanumeric(texts)
        best_matches = self._best_windows(words)
        for phrase_index in self._phrases:
            for row, item_id, first_word, last_word in phrase_index.occurrences(words):
                match = -1.0, first_word, last_word, 0
                best_matches[row, item_id] = min(
                    match, best_matches.get((row, item_id), match)
                )
        matches_by_row = [[] for _ in range(len(texts))]
        for (row, item_id), (
            neg_similarity,
            first_word,
            last_word,
            distance,
        ) in best_matches.items():
            span = (
                np.array(
                    [
                        words.starts[first_word],
                        words.starts[last_word] + words.lengths[last_word],
                    ]
                )
                - words.text.offsets[row]
            )
            lowercase_bytes = Ragged.of_bytes(
                pc.utf8_lower(texts[row : row + 1])
            ).values
            matches_by_row[row].append(
                (
                    item_id,
                    *to_code_point_offsets(lowercase_bytes, span - 1).tolist(),
                    -neg_similarity,
                    distance,
                )
            )
        return matches_by_row

    def _best_windows(self, words: Words) -> dict[tuple, tuple]:
        """Map (text index, item id) to its best match: (negated similarity, first word, last word, Hamming distance)."""
        shingles, weights = weighted_shingles(words, self._matching.shingle_words)
        shingle_rows, best_matches = shingles.owners, {}
        for start, end, item, upper_bound in self._candidates(shingles, weights):
            row = shingle_rows[start]
            first_word = words.offsets[row] + start - shingles.offsets[row]
            last_word = (
                min(
                    first_word + end - start + self._matching.shingle_words - 1,
                    words.offsets[row + 1],
                )
                - 1
            )
            key = row, self._ids[item]
            if (
                key in best_matches
                and (-upper_bound, first_word) > best_matches[key][:2]
            ):
                continue
            window_shingles = shingles.values[start:end], weights[start:end]
            item_shingles = self._shingles[item], self._weights[item]
            if (
                similarity := _weighted_jaccard(
                    _build_weighted_multiset(*window_shingles),
                    _build_weighted_multiset(*item_shingles),
                )
            ) >= self._matching.threshold:
                match = (
                    -similarity,
                    first_word,
                    last_word,
                    (
                        _compute_simhash(*window_shingles)
                        ^ _compute_simhash(*item_shingles)
                    ).bit_count(),
                )
                best_matches[key] = min(match, best_matches.get(key, match))
        return best_matches

    def _candidates(
        self, shingles: Ragged, weights: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield each candidate window as (start shingle, exclusive end shingle, item index, similarity upper bound)."""
        is_known = self._known.passes(shingles.values)
        cum_weights = lengths_to_offsets(weights)
        cum_known_weights = lengths_to_offsets(weights * is_known)
        for starts, ends, items in self._anchored_windows(
            shingles, np.flatnonzero(is_known)
        ):
            combined_weights = (
                cum_weights[ends] - cum_weights[starts] + self._totals[items]
            )
            # Overlap with the whole benchmark is a looser bound than overlap with the item, but is cheaper to compute.
            max_overlap = np.minimum(
                cum_known_weights[ends] - cum_known_weights[starts], self._totals[items]
            )
            is_candidate = (
                max_overlap / (combined_weights - max_overlap)
                >= self._matching.threshold
            )
            starts, ends, items, combined_weights = (
                starts[is_candidate],
                ends[is_candidate],
                items[is_candidate],
                combined_weights[is_candidate],
            )
            max_overlap = np.minimum(
                self._weight_in_item(shingles, weights, starts, ends, items),
                self._totals[items],
            )
            upper_bounds = max_overlap / (combined_weights - max_overlap)
            order = np.argsort(-upper_bounds, kind="stable")[
                : np.count_nonzero(upper_bounds >= self._matching.threshold)
            ]
            yield from zip(
                *(
                    column[order].tolist()
                    for column in (starts, ends, items, upper_bounds)
                )
            )

    def _anchored_windows(
        self, shingles: Ragged, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (starts, ends, items) batches of windows around anchors at ``positions``, each sorted by item and start."""
        anchor_starts, anchor_ends = (
            np.searchsorted(self._anchors, shingles.values[positions], side)
            for side in ("left", "right")
        )
        batch_ids = (
            np.cumsum(
                self._anchor_windows[anchor_ends] - self._anchor_windows[anchor_starts]
            )
            // _WINDOWS_AT_ONCE
        )
        for low, high in pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(positions)]
        ):
            counts = anchor_ends[low:high] - anchor_starts[low:high]
            items = self._anchor_items[concat_ranges(anchor_starts[low:high], counts)]
            order = np.argsort(items, kind="stable")
            items = items[order]
            hit_positions = np.repeat(positions[low:high], counts)[order]
            rows = np.searchsorted(shingles.offsets, hit_positions, "right") - 1
            text_starts = shingles.offsets[rows]
            text_ends = shingles.offsets[rows + 1]
            window_sizes = np.minimum(self._sizes[items], text_ends - text_starts)
            min_starts = np.maximum(hit_positions - window_sizes + 1, text_starts)
            max_starts = np.minimum(hit_positions, text_ends - window_sizes)
            # Deduplicate: a window with several anchors of the same item is emitted only for the first anchor.
            min_starts[1:] = np.maximum(
                min_starts[1:], (max_starts[:-1] + 1) * (items[1:] == items[:-1])
            )
            window_counts = max_starts - min_starts + 1
            starts = concat_ranges(min_starts, window_counts)
            yield starts, starts + np.repeat(window_sizes, window_counts), np.repeat(
                items, window_counts
            )

    def _weight_in_item(
        self,
        shingles: Ragged,
        weights: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        items: np.ndarray,
    ) -> np.ndarray:
        """Sum the weights of each window's shingles that occur in its item. Overlapping windows of an item share lookups."""
        lookup_counts = ends - starts
        lookup_counts[:-1] = np.where(
            items[1:] == items[:-1],
            np.minimum(np.diff(starts), lookup_counts[:-1]),
            lookup_counts[:-1],
        )
        window_offsets = lengths_to_offsets(lookup_counts)[:-1]
        positions = concat_ranges(starts, lookup_counts)
        pair_keys = shingles.values[positions] + np.repeat(items, lookup_counts).view(
            np.uint64
        )
        is_shared = (
            self._pairs.take(np.searchsorted(self._pairs, pair_keys), mode="clip")
            == pair_keys
        )
        cum_shared_weights = lengths_to_offsets(weights[positions] * is_shared)
        return (
            cum_shared_weights[window_offsets + ends - starts]
            - cum_shared_weights[window_offsets]
        )


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into one or more shards of about ``shard_bytes``."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    ).distinct()
    total_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0]
        or 1
    )
    num_shards = -(-total_bytes // shard_bytes)
    return [
        items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
        )
        for shard_id in range(num_shards)
    ]


def _search_shards(
    docs: DataFrame,
    shards: list[DataFrame],
    text_col: str,
    found: str,
    matching: MatchConfig,
) -> DataFrame:
    """Add the matches from all ``shards`` as column ``found``, materializing between shards so a task holds one index."""
    shard_matches_col = unique_column_name(docs, "further")
    result_df = docs.withColumn(found, F.array().cast(_MATCHES_SCHEMA))
    for shard_id, shard in enumerate(shards):
        if len(items := shard.toArrow()):
            index = BenchmarkIndex(
                items["item_id"].to_pylist(), items["text"].combine_chunks(), matching
            )
            result_df = materialize(result_df) if shard_id else result_df
            result_df = with_arrow_columns(
                result_df,
                sanitize_text(text_col),
                lambda texts, benchmark_index=index: [benchmark_index.matches(texts)],
                f"{shard_matches_col} {_MATCHES_SCHEMA}",
            )
            result_df = result_df.withColumn(
                found, F.concat(found, shard_matches_col)
            ).drop(shard_matches_col)
    return result_df


def _search_with_prefilter(
    docs: DataFrame,
    shards: list[DataFrame],
    text_col: str,
    found: str,
    matching: MatchConfig,
) -> DataFrame:
    """Search like ``_search_shards``, but materialize only the candidate documents.

    Candidates are selected with a Bloom filter of matching text hashes, built from one scan per shard.
    """
    text = sanitize_text(text_col)
    matched_dfs = (
        _search_shards(docs, [shard], text_col, found, matching).where(
            F.size(found) > 0
        )
        for shard in shards
    )
    bloom_filter = KeyBloomFilter(
        reduce(
            lambda acc, df: acc.union(df),
            (
                materialize(matched_df.select(F.xxhash64(text)))
                for matched_df in matched_dfs
            ),
        )
    )
    clean_df = _search_shards(
        bloom_filter.impossible(docs, F.xxhash64(text)), [], text_col, found, matching
    )
    return clean_df.union(
        _search_shards(
            bloom_filter.possible(docs, F.xxhash64(text)),
            shards,
            text_col,
            found,
            matching,
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    output_col: str = "matches",
    matching: MatchConfig = MatchConfig(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add a column of the ``benchmark`` items (``item_id``, ``text``) found anywhere in each document, sorted by id.

    Each match has the ``item_id`` as a string, the ``start`` and ``end`` code point offsets of the most similar window
    (the earliest on a tie), its ``similarity``, and the Hamming ``distance`` between its SimHash and the item's, which
    is informational only. Matching ignores case and punctuation. A text shorter than an item is treated as a single
    window. Null or empty documents and items never match, and an empty benchmark yields no matches. Items are
    deduplicated, and duplicate documents get the same matches.

    A benchmark larger than ``shard_bytes`` requires one scan of the documents per shard. Clean documents are
    never materialized or shuffled.
    """
    matches_col = unique_column_name(docs, "found")
    shards = _shard_benchmark(benchmark, shard_bytes)
    result_df = (_search_shards if len(shards) == 1 else _search_with_prefilter)(
        docs, shards, text_col, matches_col, matching
    )
    return (
        result_df.withColumn(matches_col, F.sort_array(matches_col))
        .drop(output_col)
        .withColumnRenamed(matches_col, output_col)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match. All other rows are returned unchanged."""
    matches_col = unique_column_name(docs, "matches")
    return (
        find_contamination(docs, benchmark, text_col, matches_col, matching)
        .where(F.size(matches_col) == 0)
        .drop(matches_col)
    )
