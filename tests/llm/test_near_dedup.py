"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    run_duckdb_query,
    create_documents_df,
    generate_words,
    text,
)
from tests.support.frames import assert_same_rows, collect_tuples
from tests.support.steps import pairs_all_rows, recorded_steps
from tierwatch.llm import queries, sql
from tierwatch.llm.minhash import Banding, compute_shingle_sets
from tierwatch.llm.near_dedup import find_near_duplicates


def brute_force_dedup(
    rows, shingle_words: int = 5, threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    words_by_id = {
        doc_id: (content or "").encode().lower().split() for doc_id, content in rows
    }
    shingles = {
        doc_id: {
            tuple(w[i : i + shingle_words])
            for i in range(max(len(w) - shingle_words + 1, bool(w)))
        }
        for doc_id, w in words_by_id.items()
    }
    clusters = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(
        [doc_id for doc_id in shingles if shingles[doc_id] and doc_id is not None], 2
    ):
        if clusters[a] is not clusters[b] and len(
            shingles[a] & shingles[b]
        ) >= threshold * len(shingles[a] | shingles[b]):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id, _ in rows
    ]


def replace_random_words(words: list[str], num_edits: int, rng: random.Random) -> str:
    positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"new{rng.randrange(3)}" if i in positions else word
        for i, word in enumerate(words)
    )


def test_sample_matches_reference_sql(spark, sample):
    columns, expected = run_duckdb_query(sample, "documents", sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(
        collect_tuples(queries.near_duplicate_groups(spark, sample), *columns), expected
    )


def test_handles_edge_cases_and_similarity_threshold_boundary(spark):
    words = generate_words("edge", 104)
    other_words = generate_words("other", 104)
    long_doc_words = generate_words("long", 60_000)
    texts = [
        None,
        "",
        " \n",
        "",
        "one",
        "ONE ",
        "one two",
        "Ä",
        "ä",
        " ".join(words),
        " ".join(words[:84]),
    ]
    texts += [
        " ".join(other_words),
        " ".join(other_words[:83]),
        " ".join(long_doc_words),
        " ".join(long_doc_words[9_000:]),
        " ".join(long_doc_words[:30_000]),
    ]
    rows = [*enumerate(texts, -3), (1, "one"), (None, "one")]
    actual = collect_tuples(find_near_duplicates(create_documents_df(spark, rows)))
    assert_same_rows(actual, brute_force_dedup(rows))
    assert {row[0] for row in actual if not row[3]} == {2, 7, 11}


def test_small_tiles_match_brute_force_on_sparse_cluster_chain_and_shared_passage(
    spark, as_if_large
):
    rng = random.Random(1)
    base_words = generate_words("base", 150)
    chain_words = generate_words("chain", 400)
    texts = [
        replace_random_words(base_words, rng.randint(1, 6), rng) for _ in range(160)
    ] + [text("copy")] * 40
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [f"{text('passage', 80)} {text(seed, 20)}" for seed in range(60)]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))
    with recorded_steps() as steps:
        assert_same_rows(
            collect_tuples(
                find_near_duplicates(
                    create_documents_df(spark, rows), tile_shingles=12_000
                )
            ),
            brute_force_dedup(rows),
        )
    assert not list(filter(pairs_all_rows, steps))


def test_handles_empty_input(spark):
    assert collect_tuples(find_near_duplicates(create_documents_df(spark, []))) == []


def test_lsh_miss_rate_matches_banding_estimate():
    words_by_pair = [
        [f"{pair_idx}.{word_idx}" for word_idx in range(100)]
        for pair_idx in range(3_000)
    ]
    shingle_sets = compute_shingle_sets(
        pa.array(
            [
                " ".join(words[start : start + 80])
                for words in words_by_pair
                for start in (0, 20)
            ]
        ),
        1,
    )
    banding = Banding(halves=12)
    keys = banding.half_keys(shingle_sets).values.reshape(-1, 2, banding.halves)
    observed_miss_rate = np.mean((keys[:, 0] == keys[:, 1]).sum(axis=1) < 2)
    assert observed_miss_rate == pytest.approx(banding.miss_rate(0.6), abs=0.03)
    assert Banding.for_threshold(0.85, 1e-5) == Banding(halves=20, hashes_per_half=4)
