"""Tests for the skew-handling helpers that spread a hot key across partitions."""

import pytest
from pyspark.sql import functions as F

from tests.support.frames import create_df, collect_tuples
from tierwatch.llm.grouping import bounded_sample, salted_join, with_group_stats

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    return spark.range(900).selectExpr("id", "IF(id < 600, 0, id div 2) AS key")


def get_hot_key_partitions(df) -> set[int]:
    return {
        partition_id
        for key, partition_id in collect_tuples(
            df.select("key", F.spark_partition_id())
        )
        if key == 0
    }


def test_adds_group_stats_to_each_row_and_spreads_hot_key(rows):
    stats_df = with_group_stats(
        rows.where("id <> 899"), "key", "id", F.max("id").alias("top"), min_size=2
    )
    assert dict(collect_tuples(stats_df, "id", "top")) == {
        n: 599 if n < 600 else n | 1 for n in range(898)
    }
    assert len(get_hot_key_partitions(stats_df)) == 8


def test_salted_join_spreads_hot_key_across_partitions(spark, rows):
    lookup_df = create_df(spark, "key bigint, name string", [(0, "hot"), (7, "unused")])
    joined_df = salted_join(rows, lookup_df, "key", ["id"], "left")
    assert sorted(collect_tuples(joined_df, "id", "name")) == [
        (n, "hot" if n < 600 else None) for n in range(900)
    ]
    assert len(get_hot_key_partitions(joined_df)) == 8


def test_sample_is_bounded_and_independent_of_partitioning(rows):
    samples = [
        set(collect_tuples(bounded_sample(df, 50, "id")))
        for df in (rows, rows.repartition(5))
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50
