"""Tests for exact deduplication against a reference that groups by the full text."""

import re
from collections import defaultdict

from tests.llm.support import run_duckdb_query, create_documents_df
from tests.support.frames import assert_same_rows, collect_tuples
from tierwatch.llm import queries, sql
from tierwatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

LONG_TEXT = "x" * 300_000
TEXTS = [
    None,
    "",
    " ",
    "\t\n",
    "a b",
    "a \r\n\x0b\x0cb",
    " a b",
    "a\xa0b",
    "A b",
    "é",
    "e\u0301",
    "a\0",
    "a",
]
TEXTS += [
    *("y" * length for length in (127, 128, 128, 129, 129)),
    LONG_TEXT + "1",
    LONG_TEXT + "1",
    LONG_TEXT + "2",
    LONG_TEXT,
]
ROWS = [*enumerate(TEXTS), (4, "a b"), (-5, "a"), (None, "a b"), (None, "alone")]
ROWS += [
    (0, "p" * 200),
    (50, "p" * 200),
    (0, "q" * 128 + "p" * 72),
    (51, "q" * 128 + "p" * 72),
]


def brute_force_dedup(rows) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub("[ \t-\r]+", " ", text or "")].append(doc_id)
    min_ids = {
        text: min(set(ids) - {None}, default=None) for text, ids in ids_by_text.items()
    }
    return [
        (doc_id, min_ids[text], len(ids), doc_id in (None, min_ids[text]))
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_sample_matches_reference_sql(spark, sample):
    columns, expected = run_duckdb_query(
        sample, "documents", sql.EXACT_DUPLICATE_GROUPS
    )
    assert_same_rows(
        collect_tuples(queries.exact_duplicate_groups(spark, sample), *columns),
        expected,
    )


def test_handles_edge_cases_and_radix_digit_boundaries(spark):
    assert_same_rows(
        collect_tuples(find_exact_duplicates(create_documents_df(spark, ROWS))),
        brute_force_dedup(ROWS),
    )


def test_handles_small_digit_width_and_skewed_group(spark, as_if_large):
    rows = [(n, "字字字" if n % 3 else f"字字{n % 7}") for n in range(600)]
    assert_same_rows(
        collect_tuples(
            find_exact_duplicates(create_documents_df(spark, rows), digit_widths=[4])
        ),
        brute_force_dedup(rows),
    )


def test_drops_duplicates_and_preserves_columns(spark):
    docs = create_documents_df(
        spark, [(2, "a"), (1, "a"), (1, "a"), (3, "b"), (None, "b"), (4, None), (5, "")]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    expected = [
        (1, "a", "mine"),
        (3, "b", "mine"),
        (None, "b", "mine"),
        (4, None, "mine"),
    ]
    assert_same_rows(collect_tuples(deduped_df, "doc_id", "text", "kept"), expected)


def test_handles_empty_input(spark):
    assert collect_tuples(find_exact_duplicates(create_documents_df(spark, []))) == []
