"""End-to-end tests for the corpus pipeline on a synthetic corpus that exercises each stage."""

from unittest import mock

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import create_documents_df, text
from tests.support.frames import create_arrow_table, collect_tuples

SCHEMA = "doc_id bigint, text string, lang string"
BENCHMARK_ITEM = text("item", 25)
CLEAN_ROWS = [
    (n, text(n, 80, language), language)
    for n, language in enumerate(["aa", "bb", "dd"] * 20)
]
CLEAN_ROWS += [
    (60, text(60), None),
    (None, text(61), "aa"),
    (62, text(62, 50_000), "aa"),
]
DROPPED_ROWS_BY_STAGE = {
    "language_id": [(100, None, None), (101, "", "aa"), (102, "12 34", "bb")],
    "exact_dedup": [(110, CLEAN_ROWS[0][1].replace(" ", "\n "), "aa"), CLEAN_ROWS[1]],
    "near_dedup": [
        (120, CLEAN_ROWS[0][1] + " kalo", "aa"),
        (121, CLEAN_ROWS[3][1].upper(), "aa"),
    ],
    "decontamination": [(130, f"{text(130)} {BENCHMARK_ITEM}", "aa")],
    "sentencepiece_encoding": [],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows):
        create_documents_df(spark, rows, SCHEMA).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        pq.write_table(
            create_arrow_table("item_id bigint, text string", [(1, BENCHMARK_ITEM)]),
            tmp_path / "benchmark.parquet",
        )
        with mock.patch.object(
            corpus_pipeline, "work_folder", return_value=f"{tmp_path}/stages"
        ):
            return corpus_pipeline.run(spark, str(tmp_path))

    return run_pipeline


def test_each_stage_drops_only_expected_rows(spark, tmp_path, run):
    rows = CLEAN_ROWS + [
        row for dropped_rows in DROPPED_ROWS_BY_STAGE.values() for row in dropped_rows
    ]
    encoded_df = run(rows)
    input_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    for stage_name, _ in corpus_pipeline.STAGES:
        for row in DROPPED_ROWS_BY_STAGE[stage_name]:
            rows.remove(row)
        stage_df = spark.read.parquet(f"{tmp_path}/stages/{stage_name}")
        assert sorted(collect_tuples(stage_df, "doc_id"), key=str) == sorted(
            (row[:1] for row in rows), key=str
        )
        assert stage_df.dtypes == input_dtypes or stage_name == "sentencepiece_encoding"
    assert all(
        n_tokens > 50 and round_trips
        for n_tokens, round_trips in collect_tuples(
            encoded_df, "n_tokens", "round_trips"
        )
    )


def test_handles_empty_corpus(run):
    assert collect_tuples(run([])) == []
