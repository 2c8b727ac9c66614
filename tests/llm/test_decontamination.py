"""Tests for decontamination against a brute-force sliding window. Items and their perturbed copies are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_documents_df, generate_words, text
from tests.support.frames import create_df, read_rows, collect_tuples
from tierwatch.llm import decontamination, queries
from tierwatch.llm.decontamination import (
    BenchmarkIndex,
    MatchConfig,
    drop_contaminated,
    find_contamination,
    weighted_shingles,
)
from tierwatch.llm.simhash import HammingIndex
from tierwatch.llm.words import Words
from tierwatch.storage import materialize

BENCHMARK_SCHEMA = "item_id bigint, text string"


def get_weighted_shingles(content: str) -> list[tuple[int, int]]:
    shingles, weights = weighted_shingles(
        Words.alphanumeric(pa.array([content])), MatchConfig.shingle_words
    )
    return list(zip(shingles.values.tolist(), weights.tolist()))


def reference_simhash(shingles: list[tuple[int, int]]) -> np.ndarray:
    signed_weights = [
        [weight if shingle >> bit & 1 else -weight for bit in range(64)]
        for shingle, weight in shingles
    ]
    return np.sum(signed_weights, axis=0) > 0


def best_window_similarity(doc_shingles: list, item_shingles: list) -> float:
    """Return the highest weighted Jaccard similarity of any window, or 0 if none meets the threshold."""
    item_counts = Counter(
        shingle for shingle, weight in item_shingles for _ in range(weight)
    )
    max_similarity = 0
    for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
        window = doc_shingles[start : start + len(item_shingles)]
        window_counts = Counter(
            shingle for shingle, weight in window for _ in range(weight)
        )
        similarity = (window_counts & item_counts).total() / (
            window_counts | item_counts
        ).total()
        if similarity >= MatchConfig.threshold:
            max_similarity = max(max_similarity, similarity)
    return max_similarity


def test_flags_sample_documents_containing_benchmark_items(spark, sample):
    def normalize_text(content: str) -> str:
        return " ".join(re.findall(r"\w+", content.lower()))

    items = [normalize_text(content) for _, content in read_rows(sample, "benchmark")]
    texts = {
        doc_id: normalize_text(content)
        for doc_id, content, *_ in read_rows(sample, "documents")
    }
    expected = {
        doc_id: any(item in content for item in items)
        for doc_id, content in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_tuples(
                queries.benchmark_contamination(spark, sample), "doc_id", "contaminated"
            )
        )
        == expected
    )


def test_window_pruning_matches_brute_force():
    rng = random.Random(0)
    items = [generate_words(size, size) for size in (8, 14, 15, 30, 55)]
    texts = []
    for doc_idx in range(120):
        words = rng.choice(items)[rng.choice([0, 0, 3]) :]
        words = [
            rng.choice(["x", "", f"{w} y"]) if rng.random() < doc_idx / 600 else w
            for w in words
        ]
        texts.append(
            " ".join(
                [
                    text(-doc_idx, doc_idx % 3 * 9),
                    *words,
                    text(-doc_idx - 999, doc_idx % 2 * 9),
                ]
            )
        )
    index = BenchmarkIndex(list("01234"), pa.array(map(" ".join, items)), MatchConfig())
    actual = {
        (doc_idx, int(match[0])): match[3]
        for doc_idx, matches in enumerate(index.matches(pa.array(texts)))
        for match in matches
    }
    expected = {
        (doc_idx, item_idx): similarity
        for doc_idx, content in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (
            similarity := best_window_similarity(
                get_weighted_shingles(content), get_weighted_shingles(" ".join(item))
            )
        )
    }
    assert actual == pytest.approx(expected) and 60 < len(actual) < 120


def test_finds_edited_items_regardless_of_simhash_distance():
    items = [generate_words(f"item {n}", 15) for n in range(100)]
    edited_texts = [
        " ".join(
            "x" if position in (4, 10) else word for position, word in enumerate(item)
        )
        for item in items
    ]
    index = BenchmarkIndex(
        [str(n) for n in range(100)], pa.array(map(" ".join, items)), MatchConfig()
    )
    expected = []
    for item_idx, (item, edited_text) in enumerate(zip(items, edited_texts)):
        window = get_weighted_shingles(edited_text)
        item_shingles = get_weighted_shingles(" ".join(item))
        similarity = best_window_similarity(window, item_shingles)
        distance = (reference_simhash(window) != reference_simhash(item_shingles)).sum()
        expected.append(
            [(str(item_idx), 0, len(edited_text), similarity, distance)]
            if similarity
            else []
        )
    assert (
        index.matches(pa.array(edited_texts)) == expected
        and sum(map(len, expected)) > 50
    )


@pytest.mark.parametrize("windows_at_once", [7, 1 << 20])
def test_matches_items_with_shared_and_repeated_shingles(monkeypatch, windows_at_once):
    monkeypatch.setattr(decontamination, "_WINDOWS_AT_ONCE", windows_at_once)
    rng = random.Random(1)
    words = ["a", "of", "kalomi", "sowahikeputena"]
    items = [" ".join(rng.choices(words, k=rng.randint(6, 20))) for _ in range(15)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(60)]
    index = BenchmarkIndex([str(n) for n in range(15)], pa.array(items), MatchConfig())
    actual = {
        (doc_idx, int(match[0])): match[3]
        for doc_idx, matches in enumerate(index.matches(pa.array(texts)))
        for match in matches
    }
    expected = {
        (doc_idx, item_idx): similarity
        for doc_idx, content in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (
            similarity := best_window_similarity(
                get_weighted_shingles(content), get_weighted_shingles(item)
            )
        )
    }
    assert actual == expected and len(actual) > 30


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_handles_edge_cases_and_reports_match_offsets(spark, shard_bytes):
    first_item = text("first", 20, "bb")
    second_item = text("second", 33)
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (1, first_item),
            (1, first_item),
            (2, second_item),
            (3, None),
            (4, ""),
            (5, "too short"),
        ],
    )
    uppercase_item = ",\n".join(first_item.upper().split())
    texts = [
        None,
        "",
        "too short",
        f"İ字 “{uppercase_item}” {first_item}",
        f"{text(1, 100_000)} {second_item}. {first_item}",
        text(2),
    ]
    docs = create_documents_df(spark, [(None, content) for content in texts])
    result_rows = collect_tuples(
        find_contamination(docs, benchmark_df, shard_bytes=shard_bytes),
        "text",
        "matches",
    )
    matches_by_text = {
        content: [(m.item_id, content[m.start : m.end], m.similarity) for m in matches]
        for content, matches in result_rows
        if matches
    }
    assert matches_by_text == {
        texts[2]: [("5", "too short", 1)],
        texts[3]: [("1", uppercase_item, 1)],
        texts[4]: [("1", first_item, 1), ("2", second_item, 1)],
    }
    clean_df = drop_contaminated(docs, benchmark_df)
    assert (
        clean_df.dtypes == docs.dtypes
        and collect_tuples(clean_df, "matches") == [("mine",)] * 3
    )


def test_sharded_benchmark_does_not_materialize_clean_documents(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(decontamination, "materialize", materialize_spy)
    items = [(n, text(f"item {n}", 20)) for n in range(6)]
    docs = create_documents_df(
        spark, [(n, f"{text(n)} {items[n][1] if n < 6 else ''}") for n in range(300)]
    )
    result_df = find_contamination(
        docs, create_df(spark, BENCHMARK_SCHEMA, items), shard_bytes=1_000
    ).select("doc_id", "matches.item_id")
    assert sorted(collect_tuples(result_df)) == [
        (n, [str(n)] * (n < 6)) for n in range(300)
    ]
    assert materialized_dfs and max(df.count() for df in materialized_dfs) <= 6


def test_finds_item_in_text_without_spaces():
    index = BenchmarkIndex(["1"], pa.array(["下列哪一個數字是質數"]), MatchConfig())
    assert index.matches(pa.array(["他問我ABC下列哪一個數字是質數之後就走了"])) == [
        [("1", 6, 16, 1, 0)]
    ]


@pytest.mark.parametrize("length", range(1, MatchConfig.min_words))
def test_finds_standalone_and_embedded_short_items(length):
    item = text("short", length, "bb")
    prefix = text("before")
    index = BenchmarkIndex(
        ["1", "2", "3"], pa.array([item, f"{item}?", "?!"]), MatchConfig()
    )
    actual = index.matches(
        pa.array(["", item, f"{prefix} {item.upper()}, {item}", prefix, "?!"])
    )
    standalone_matches, embedded_matches = (
        [(item_id, start, start + len(item), 1, 0) for item_id in "12"]
        for start in (0, len(prefix) + 1)
    )
    assert actual == [[], standalone_matches, embedded_matches, [], []]


def test_short_item_requires_exact_word_match():
    index = BenchmarkIndex(["1"], pa.array(["kalo mina pute sowa hi"]), MatchConfig())
    texts = [
        "kalo mina pute sowa",
        "hi",
        "kalo mina pute sowa hike",
        "mina kalo pute sowa hi",
    ]
    assert index.matches(pa.array(texts)) == [[]] * 4


def test_handles_empty_benchmark_or_corpus(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, text(1))] * 2),
            create_df(spark, BENCHMARK_SCHEMA, []),
        ).count()
        == 2
    )
    assert drop_contaminated(
        create_documents_df(spark, []),
        create_df(spark, BENCHMARK_SCHEMA, [(None, text(1))]),
    ).isEmpty()


@pytest.mark.parametrize(
    ("radius", "blocks"), [(0, 3), (3, 4), (5, 3), (14, 5), (15, 8)]
)
def test_hamming_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = np.random.default_rng(radius)
    indexed_hashes = rng.integers(0, 2**64, 50, np.uint64)
    flip_mask = rng.permuted(
        np.arange(64) < rng.integers(0, radius + 3, (2000, 1)), axis=1
    )
    query_hashes = np.tile(indexed_hashes, 40) ^ np.packbits(flip_mask).view(np.uint64)
    expected = np.argwhere(
        np.bitwise_count(query_hashes[:, None] ^ indexed_hashes) <= radius
    )
    assert np.array_equal(
        np.column_stack(
            HammingIndex(indexed_hashes, radius, blocks).within_radius(query_hashes)[:2]
        ),
        expected,
    )
