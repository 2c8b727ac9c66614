"""Group statistics, joins and sampling that tolerate heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.batches import unique_column_name
from tierwatch.operators.joins import KeyBloomFilter
from tierwatch.storage import materialize

NUM_SALTS = 1024


def compute_salt(*salt_cols: str) -> Column:
    """Hash columns that vary within a group to a salt in ``[0, NUM_SALTS)``. Deterministic across task retries."""
    return F.pmod(F.xxhash64(*salt_cols), F.lit(NUM_SALTS)).cast("smallint")


def with_group_stats(
    df: DataFrame,
    group_key: str,
    salt_source_col: str,
    *stats: Column,
    min_size: int = 1
) -> DataFrame:
    """Add group-level ``stats`` to each row, keeping only groups with at least ``min_size`` rows.

    Unlike a window function, this never sends a whole group to one task: statistics are partially aggregated
    before the shuffle, then replicated for each salt in the group and joined back.
    """
    salted_df = df.withColumn("salt", compute_salt(salt_source_col))
    stats_df = salted_df.groupBy(group_key).agg(
        *stats, F.count("*").alias("members"), F.collect_set("salt").alias("salt")
    )
    salted_stats_df = stats_df.where(F.col("members") >= min_size).withColumn(
        "salt", F.explode("salt")
    )
    return salted_df.join(salted_stats_df, [group_key, "salt"]).drop("salt", "members")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join on a skewed key by salting ``df`` and replicating lookup rows for each salt used."""
    salt_name = unique_column_name(df, "salt")
    salted_df = df.withColumn(salt_name, compute_salt(*salt_cols))
    key_salts_df = salted_df.groupBy(join_key).agg(
        F.collect_set(salt_name).alias(salt_name)
    )
    return salted_df.join(
        key_salts_df.join(lookup_df, join_key).withColumn(
            salt_name, F.explode(salt_name)
        ),
        [join_key, salt_name],
        how,
    ).drop(salt_name)


def hash_fraction(*key_cols: Column | str) -> Column:
    """Hash ``key_cols`` to a deterministic pseudorandom value in ``[0, 1)``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("draw"), *key_cols), 11) / float(
        1 << 53
    )


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample up to ``max_rows`` rows whose keys have the lowest ``hash_fraction``, independent of partitioning."""
    fraction = (1.2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(hash_fraction(*key_cols) < fraction)
        .orderBy(hash_fraction(*key_cols))
        .limit(max_rows)
    )


def filter_kept_documents(
    docs: DataFrame, decisions_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the documents whose id is marked ``kept`` in any row of ``decisions_df``, deduplicated by id and text.

    A Bloom filter of dropped and repeated ids lets the remaining rows bypass the shuffle.
    """
    id_stats_df = decisions_df.groupBy(F.col(id_col).alias("id")).agg(
        F.max("kept").alias("kept"), F.count("*").alias("n")
    )
    affected_df = materialize(id_stats_df.where("NOT kept OR n > 1"))
    bloom_filter = KeyBloomFilter(affected_df.select("id"))
    dropped_df = affected_df.where("NOT kept").select(F.col("id").alias(id_col))
    deduped_df = (
        bloom_filter.possible(docs, id_col)
        .join(dropped_df, id_col, "left_anti")
        .dropDuplicates([id_col, text_col])
    )
    return bloom_filter.impossible(docs, id_col).unionByName(deduped_df)
