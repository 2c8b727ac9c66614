"""Near-duplicate detection using MinHash LSH candidates verified against their full shingle sets.

Only connectivity matters, so no step enumerates all pairs in a bucket:

1. Collapse documents with identical shingle sets into one representative.
2. Drop half keys that are unique to one document, since they cannot form a shared LSH key. Most documents are
   left with fewer than two half keys and are filtered out; sets are built and shuffled only for the rest.
3. Compare each candidate with its buckets' pivots (the documents with the minimum id). This connects even a
   very large cluster of near duplicates at a cost linear in its size.
4. Pool the LSH buckets that still span multiple components by their largest component (the anchor), and compare
   every document outside the anchor with the whole pool, in tiles of bounded size. Each tile emits one edge per
   merge. A candidate pair is skipped only if it is already connected or an exact bound rules it out.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.batches import with_arrow_columns, sanitize_text
from tierwatch.llm.grouping import filter_kept_documents, salted_join, with_group_stats
from tierwatch.llm.minhash import (
    Banding,
    compute_set_digests,
    compute_shingle_sets,
    build_lsh_keys,
)
from tierwatch.llm.ragged import Ragged
from tierwatch.models.components import connected_components, find_local_roots
from tierwatch.operators.joins import KeyBloomFilter
from tierwatch.storage import materialize

# Maximum shingles per tile side. Each document adds ``_ROW_COST`` of overhead, which also bounds the row count.
TILE_SHINGLES = 500_000
_ROW_COST = 250
_BATCHES_PER_CONTRACTION = 100


def _meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check Jaccard similarity against the threshold in integer arithmetic, on Spark columns or NumPy arrays."""
    return (
        overlap * threshold.denominator
        >= (size + other_size - overlap) * threshold.numerator
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute each row's shingle count ``n``, half keys and ``twin``, the minimum id with an identical set."""

    def sketch_batch(batch: pa.Array) -> tuple:
        shingle_sets = compute_shingle_sets(batch, shingle_words)
        return (
            shingle_sets.lengths,
            compute_set_digests(shingle_sets),
            banding.half_keys(shingle_sets).to_lists(),
        )

    sketches = with_arrow_columns(
        texts,
        F.col("text"),
        sketch_batch,
        "n bigint, digest binary, halves array<bigint>",
    ).drop("text")
    return materialize(
        with_group_stats(
            materialize(sketches), "digest", "id", F.min("id").alias("twin")
        ).drop("digest")
    )


def _candidates(texts: DataFrame, sketches: DataFrame, shingle_words: int) -> DataFrame:
    """Return documents that share at least two half keys, with those keys, each key's pivot and the shingle set."""
    half_keys = sketches.where("id = twin AND n > 0").select(
        "id", F.explode("halves").alias("half")
    )
    shared_keys = (
        with_group_stats(
            half_keys, "half", "id", F.min("id").alias("pivot"), min_size=2
        )
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_set("half")).alias("halves"),
            F.collect_list("pivot").alias("pivots"),
        )
    )
    shared_keys = materialize(shared_keys.where("size(halves) >= 2"))

    def shingle_batch(batch: pa.Array) -> tuple:
        shingle_sets = compute_shingle_sets(batch, shingle_words)
        return shingle_sets.lengths, shingle_sets.to_lists()

    candidate_texts = (
        KeyBloomFilter(shared_keys.select("id"))
        .possible(texts, "id")
        .join(shared_keys, "id")
    )
    return materialize(
        with_arrow_columns(
            candidate_texts,
            F.col("text"),
            shingle_batch,
            "n bigint, shingles array<bigint>",
        ).drop("text")
    )


def _find_pivot_edges(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return verified edges from documents to pivots that share two half keys with them, and thus an LSH bucket."""
    repeated_pivots = "filter(array_distinct(pivots), p -> p != id AND size(filter(pivots, q -> q = p)) >= 2)"
    pairs = candidates.selectExpr(
        "id AS high", "n", "shingles", f"explode({repeated_pivots}) AS low"
    )
    pivots = candidates.selectExpr(
        "id AS low", "n AS pivot_n", "shingles AS pivot_shingles"
    )
    overlap = F.size(F.array_intersect("shingles", "pivot_shingles")).cast("bigint")
    is_similar = _meets_jaccard_threshold(
        overlap, F.col("n"), F.col("pivot_n"), threshold
    )
    return (
        salted_join(pairs, pivots, "low", ["high"])
        .where(is_similar)
        .select("high", "low")
    )


def _build_candidate_pools(candidates: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of multi-component buckets, once per ``anchor`` (a bucket's largest component)."""
    labelled = candidates.join(components.toDF("id", "root"), "id", "left")
    labelled = materialize(
        labelled.selectExpr("id", "coalesce(root, id) AS label", "n", "halves")
    )
    members = labelled.select(
        "id", "label", "n", F.explode(build_lsh_keys(F.col("halves"))).alias("bucket")
    )
    buckets = (
        members.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            F.expr("min_by(label, struct(-`count`, label)) AS anchor"),
            F.count("*").alias("labels"),
        )
    )
    pooled = salted_join(members, buckets.where("labels > 1"), "bucket", ["id"])
    return materialize(
        pooled.select(
            "anchor", "id", "label", (F.col("n") + _ROW_COST).alias("cost")
        ).distinct()
    )


def _prune_candidate_pools(
    pools: DataFrame, candidates: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Drop members of large pools that have too many unique shingles to meet the threshold with any other member.

    Texts that only share a passage can fill a bucket. Counting shingles prunes them before pairwise comparison.
    """
    large_pools = materialize(
        pools.groupBy("anchor")
        .agg((F.sum("cost") > tile_shingles).alias("large"))
        .where("large")
    )
    if not large_pools.count():
        return pools
    flagged = materialize(salted_join(pools, large_pools, "anchor", ["id"], "left"))
    shingles = candidates.join(flagged.where("large"), "id", "left_semi").selectExpr(
        "id", "n", "explode(shingles) AS s"
    )
    doc_freqs = shingles.groupBy("s").agg(
        F.min("id").alias("id"), F.min("n").alias("n"), F.count("*").alias("holders")
    )
    max_overlap = F.col("n") - F.col("count")
    unique_counts = doc_freqs.where("holders = 1").groupBy("id", "n").count()
    below_threshold = unique_counts.where(
        ~_meets_jaccard_threshold(max_overlap, F.col("n"), max_overlap, threshold)
    )
    excluded = below_threshold.selectExpr(
        "id", f"n + {_ROW_COST} AS cost", "true AS large"
    )
    return materialize(
        flagged.join(excluded, ["id", "cost", "large"], "left_anti").drop("large")
    )


def _split_into_tiles(
    pools: DataFrame, candidates: DataFrame, tile_shingles: int
) -> DataFrame:
    """Split each pool into a grid of tiles. Rows partition the non-anchor members; columns partition all members."""
    height = F.expr(
        f"ceil(sum(IF(label = anchor, 0, cost)) / {tile_shingles}) AS height"
    )
    width = F.expr(f"ceil(sum(cost) / {tile_shingles}) AS width")
    sized_pools = with_group_stats(pools, "anchor", "id", height, width).where(
        "height > 0"
    )
    assigned = sized_pools.selectExpr(
        "*", "pmod(xxhash64(id), height) AS own_y", "pmod(xxhash64(id), width) AS own_x"
    )
    assigned = assigned.join(candidates.select("id", "shingles"), "id")
    column_tiles = (
        "transform(sequence(0L, height - 1), y -> named_struct('y', y, 'x', own_x))"
    )
    row_tiles = (
        "transform(sequence(0L, width - 1), x -> named_struct('y', own_y, 'x', x))"
    )
    replicated = assigned.selectExpr(
        "*",
        f"inline(IF(label = anchor, {column_tiles}, array_union({column_tiles}, {row_tiles})))",
    )
    side_flags = ["label != anchor AND y = own_y AS asks", "x = own_x AS answers"]
    return replicated.selectExpr("anchor", "y", "x", "label", "shingles", *side_flags)


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return a spanning forest over the component labels that the tile's similar pairs connect."""
    labels, label_indices = np.unique(tile["label"].to_numpy(), return_inverse=True)
    is_query = tile["asks"].to_numpy()
    is_target = tile["answers"].to_numpy()
    shingle_sets = Ragged.of_lists(tile["shingles"].combine_chunks())
    _, shingle_ids, counts = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    # A shingle that occurs once is in no intersection, so a row's shared shingle count bounds its overlap with any other.
    shared = Ragged(shingle_ids, shingle_sets.offsets).where(counts[shingle_ids] > 1)
    sizes = shingle_sets.lengths
    max_overlap = shared.lengths
    query_mask = np.zeros(len(counts), np.int32)
    roots = np.arange(len(labels))
    for row in np.flatnonzero(is_query):
        can_match = _meets_jaccard_threshold(
            np.minimum(max_overlap, max_overlap[row]), sizes, sizes[row], threshold
        )
        targets = np.flatnonzero(
            is_target & can_match & (roots[label_indices] != roots[label_indices[row]])
        )
        if not targets.size:
            continue
        target_shingles = shared.take(targets)
        query_mask[shared[row]] = 1
        overlap = target_shingles.reduce(np.add, query_mask[target_shingles.values])
        query_mask[shared[row]] = 0
        merged_roots = roots[
            label_indices[
                np.append(
                    targets[
                        _meets_jaccard_threshold(
                            overlap, sizes[targets], sizes[row], threshold
                        )
                    ],
                    row,
                )
            ]
        ]
        roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return _build_root_edges(labels, roots)


def _build_root_edges(node_ids: np.ndarray, roots: np.ndarray) -> pa.Table:
    is_child = roots != np.arange(len(node_ids))
    return pa.table({"high": node_ids[is_child], "low": node_ids[roots[is_child]]})


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components. Each task contracts its edges locally first, which saves most iterations."""

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, _BATCHES_PER_CONTRACTION)):
            table = pa.Table.from_batches(buffered)
            node_ids, endpoints = np.unique(
                [table["high"].to_numpy(), table["low"].to_numpy()], return_inverse=True
            )
            yield from _build_root_edges(
                node_ids, find_local_roots(len(node_ids), endpoints.reshape(2, -1))
            ).to_batches()

    contracted = edges.hint("rebalance", "high").mapInArrow(
        contract_edges, "high bigint, low bigint"
    )
    return connected_components(contracted.distinct())


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-5,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Cluster near duplicates and return each row's integer id, ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingles are its distinct n-grams of
    ``shingle_words`` words, without truncation; a shorter text is a single shingle. Documents with a Jaccard
    similarity of at least ``threshold`` are linked. ``miss_rate`` is the false negative rate for pairs exactly at
    the threshold; it is far lower for more similar pairs. ``component_id`` is the minimum id in the connected
    component, and that document is marked ``kept``.

    Rows with a null id, a null text or no words are never linked and are always kept. Duplicate rows are returned
    once per occurrence, and an id with multiple texts can be linked through any of them. Other columns are
    ignored.
    """
    banding = Banding.for_threshold(threshold, miss_rate)
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), sanitize_text(text_col).alias("text")
    )
    sketches = _compute_sketches(texts, shingle_words, banding)
    candidates = _candidates(texts, sketches, shingle_words)
    pivot_components = _find_connected_components(
        _find_pivot_edges(candidates, threshold_ratio)
    )
    pools = _prune_candidate_pools(
        _build_candidate_pools(candidates, pivot_components),
        candidates,
        threshold_ratio,
        tile_shingles,
    )
    tiles = _split_into_tiles(pools, candidates, tile_shingles).groupBy(
        "anchor", "y", "x"
    )
    tile_edges = tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold_ratio), "high bigint, low bigint"
    )
    components = _find_connected_components(
        pivot_components.toDF("high", "low").union(tile_edges)
    ).toDF("twin", "root")
    component_id = F.expr("IF(n = 0 OR id IS NULL, id, coalesce(root, twin))")
    return salted_join(
        sketches.drop("halves"), components, "twin", ["id"], "left"
    ).select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns, deduplicated by id and text."""
    return filter_kept_documents(
        docs,
        find_near_duplicates(docs, id_col, text_col, shingle_words, threshold),
        id_col,
        text_col,
    )
