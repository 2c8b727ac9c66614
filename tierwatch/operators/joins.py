"""Join utilities for inputs of unknown size and for skewed join keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.operators.sizing import repartition_by_hash

MAX_BROADCAST_BYTES = 64 << 20
ROWS_PER_SALT = 50_000
# Any key outside the 10,000 most frequent accounts for at most 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# With 8 million keys, this many words gives a false positive rate of 3 percent.
BLOOM_FILTER_WORDS = 1 << 20


def fits_broadcast(rows: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether ``rows`` fits in ``max_bytes`` (``MAX_BROADCAST_BYTES`` by default). Requires a flat schema.

    Spark estimates an intermediate result from the size of its inputs, so it may shuffle a large table to join
    only a few rows. Measuring recomputes ``rows``, so it should be cheap to compute or materialized.
    """
    byte_lengths = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype in ("string", "binary")
    ]
    size_bytes = (
        rows.agg(F.sum(sum(byte_lengths, F.lit(8 + 8 * len(rows.columns))))).first()[0]
        or 0
    )
    return size_bytes <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes)


def broadcast_if_small(rows: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``rows`` if its measured size is within the limit; otherwise a join will shuffle."""
    return F.broadcast(rows) if fits_broadcast(rows, max_bytes) else rows


def broadcast_or_repartition(
    lookup: DataFrame, rows: DataFrame, *keys: Column | str
) -> DataFrame:
    """Broadcast ``lookup`` if small; otherwise repartition it by ``keys`` with enough partitions for both join sides.

    Spark shuffles ``rows`` to match. Both inputs are counted, so they should be cheap, stored or materialized.
    """
    return (
        F.broadcast(lookup)
        if fits_broadcast(lookup)
        else repartition_by_hash(lookup, rows.count() + lookup.count(), *keys)
    )


class KeyBloomFilter:
    """A Bloom filter built from ``keys``, used to drop wide rows at scan time rather than after a shuffle.

    Each key sets four bits in one 64-bit word. Only nonzero words are broadcast, so the filter is small for few
    keys and never exceeds ``BLOOM_FILTER_WORDS`` rows. The false positive rate grows with the key count, and an
    exact join must always follow. Columns are matched to those of ``keys`` by position and must have the same types.
    """

    def __init__(self, keys: DataFrame):
        word_index, bitmask = self._place([keys[name] for name in keys.columns])
        self._words = F.broadcast(
            keys.groupBy(word_index.alias("_filter_word")).agg(
                F.bit_or(bitmask).alias("_filter_bits")
            )
        )

    def possible(self, rows: DataFrame, *key: Column | str) -> DataFrame:
        """Return the rows whose key might be in the filter, including false positives."""
        return self._join(rows, key, "left_semi")

    def impossible(self, rows: DataFrame, *key: Column | str) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(rows, key, "left_anti")

    def mark(self, rows: DataFrame, flag_column: str, *key: Column | str) -> DataFrame:
        """Add a boolean ``flag_column`` that is true where the key might be in the filter."""
        word_index, bitmask = (self._words[name] for name in self._words.columns)
        return (
            self._join(rows, key, "left")
            .withColumn(flag_column, word_index.isNotNull())
            .drop(word_index, bitmask)
        )

    def _join(
        self, rows: DataFrame, key: Sequence[Column | str], how: str
    ) -> DataFrame:
        word_index, bitmask = self._place(key)
        all_bits_set = (self._words["_filter_word"] == word_index) & (
            self._words["_filter_bits"].bitwiseAND(bitmask) == bitmask
        )
        return rows.join(self._words, all_bits_set, how)

    @staticmethod
    def _place(key: Sequence[Column | str]) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*key)
        one = F.lit(1).cast("bigint")
        bit_positions = (
            F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
            for shift in (32, 40, 48, 56)
        )
        bitmask = reduce(
            lambda a, b: a.bitwiseOR(b),
            (F.call_function("shiftleft", one, pos) for pos in bit_positions),
        )
        return key_hash.bitwiseAND(BLOOM_FILTER_WORDS - 1), bitmask


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a salted inner or left join of distinct ``rows`` to a ``lookup`` that has few rows per key.

    Each hot key's rows are distributed over a number of salts proportional to their count, and its lookup
    rows are replicated to each salt. Spark's built-in skew join handling is not reliable here: it skips
    any join whose lookup was just aggregated by the join key.
    """
    salt_counts = (
        rows.groupBy(*on)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .where("_salts > 1")
    )
    top_salt_counts = salt_counts.orderBy(F.desc("_salts"), *on).limit(MAX_HOT_KEYS)
    hot_keys = F.broadcast(
        top_salt_counts.select(F.struct(*on).alias("_key"), "_salts")
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.withColumn("_key", F.struct(*on)).join(hot_keys, "_key", "left")
        return joined_df.selectExpr(*df.columns, f"{salt_expr} AS _salt")

    salted_rows = add_salt(
        rows, f"pmod(xxhash64({', '.join(rows.columns)}), coalesce(_salts, 1))"
    )
    replicated_lookup = add_salt(
        lookup, "explode(sequence(0, coalesce(_salts, 1) - 1))"
    )
    return salted_rows.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")
