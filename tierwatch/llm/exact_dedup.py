"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

All documents start in one bucket. Each pass splits every unresolved bucket on the next bytes of text (the radix
digit). A bucket is resolved once it holds a single document or its texts are fully consumed, so equality is
decided by comparing bytes, never hashes. The digit width grows with each pass: most documents differ within
their first 128 bytes, and three passes cover 135 KB.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.grouping import filter_kept_documents, compute_salt
from tierwatch.operators.joins import KeyBloomFilter
from tierwatch.storage import materialize

RADIX_WIDTHS = (128, 4 << 10, 128 << 10, 4 << 20)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\s{2,}|[\t-\r]", " ")


def _split_buckets(df: DataFrame, width: int) -> DataFrame:
    """Split each bucket on the next ``width`` bytes, setting ``rest`` to null for resolved rows."""
    digits_df = df.withColumns(
        {
            "digit": F.substring("rest", 1, width),
            "rest": F.substr("rest", F.lit(width + 1)),
            "salt": compute_salt("id"),
        }
    )
    bucket_stats_df = digits_df.groupBy("bucket", "digit").agg(
        F.min("id").alias("least"),
        F.count("*").alias("size"),
        F.collect_set("salt").alias("salt"),
    )
    shared_buckets_df = materialize(
        bucket_stats_df.where("size > 1").withColumn(
            "child", F.monotonically_increasing_id()
        )
    )
    # Null out the text bytes of rows the Bloom filter proves unique to reduce shuffle size.
    flagged_df = KeyBloomFilter(shared_buckets_df.select("bucket", "digit")).mark(
        digits_df, "has_company", "bucket", "digit"
    )
    pruned_df = flagged_df.withColumns(
        {name: F.when(F.col("has_company"), F.col(name)) for name in ("digit", "rest")}
    )
    return pruned_df.join(
        shared_buckets_df.withColumn("salt", F.explode("salt")),
        ["bucket", "digit", "salt"],
        "left",
    ).selectExpr(
        "id",
        "carried",
        "child AS bucket",
        "coalesce(least, id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        f"IF(size > 1 AND length(digit) = {width}, rest, NULL) AS rest",
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
    digit_widths: Sequence[int] = RADIX_WIDTHS,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and the narrow passthrough columns in ``carry``.

    Texts are compared after ``normalize_whitespace``; null and empty texts form one group. ``keep_id`` is the
    group's minimum id and ``group_size`` is its row count. Repeated rows are counted and returned once per
    occurrence. Rows with a null id are always ``kept`` and never represent other rows. Other columns are ignored.
    Texts of any length are compared in full: the last value in ``digit_widths`` is reused as needed.
    """
    pending_df = docs.select(
        F.col(id_col).alias("id"),
        F.struct(*carry).alias("carried"),
        F.lit(0).cast("bigint").alias("bucket"),
        normalize_whitespace(F.col(text_col)).cast("binary").alias("rest"),
    )
    passes: list[DataFrame] = []
    while not passes or pending_df.count():
        passes.append(
            materialize(
                _split_buckets(
                    pending_df, digit_widths[min(len(passes), len(digit_widths) - 1)]
                )
            )
        )
        pending_df = passes[-1].where("rest IS NOT NULL")
    resolved_df = reduce(lambda a, b: a.union(b), passes).where("rest IS NULL")
    is_kept = F.expr("id IS NULL OR id = keep_id").alias("kept")
    return resolved_df.select(
        F.col("id").alias(id_col), "keep_id", "group_size", is_kept, "carried.*"
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates`` with all their columns, deduplicated by id and text."""
    return filter_kept_documents(
        docs, find_exact_duplicates(docs, id_col, text_col), id_col, text_col
    )
