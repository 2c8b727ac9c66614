"""Parse raw string rows into typed rows, and filter and deduplicate typed rows."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.functions.cells import clean_text, parse_date, parse_columns
from tierwatch.functions.evaluation import drop_null, pushdown_barrier
from tierwatch.functions.headers import HISTORY_HEADERS
from tierwatch.functions.labels import is_summary
from tierwatch.levels import ADJUSTMENT_LEVEL, MEASURE_COLUMNS, SERIES_KEY
from tierwatch.operators.joins import KeyBloomFilter

# Government bonds are published alongside stocks, under codes with this prefix.
BOND_PREFIX = "Y"

# A list of security codes, or a DataFrame with distinct codes in its ``stock_id`` column.
Codes = DataFrame | Sequence[str]
# Above this limit, evaluating one predicate per code on every row costs more than row group pruning saves.
_MAX_PUSHED_CODES = 50


def drop_missing_keys(df: DataFrame) -> DataFrame:
    """Parse the code and date of raw rows, and drop rows where either is null."""
    return drop_null(parse_columns(df, *SERIES_KEY), SERIES_KEY)


def get_rows_missing_keys(df: DataFrame) -> DataFrame:
    """Return the raw rows that ``drop_missing_keys`` drops, with a ``reason`` of ``no_code`` or ``no_date``."""
    reason = F.when(clean_text("stock_id").isNull(), "no_code").when(
        parse_date("data_date").isNull(), "no_date"
    )
    return df.select("*", pushdown_barrier(reason).alias("reason")).dropna(
        subset="reason"
    )


def prefilter_by_codes(df: DataFrame, codes: Codes | None) -> DataFrame:
    """Filter raw rows by security code at scan time. ``None`` keeps all rows.

    A list is matched exactly, and a short list also adds a pushdown predicate for Parquet row group pruning.
    A DataFrame of codes is applied as a Bloom filter, so a few false positives may remain.
    """
    if codes is None:
        return df
    if isinstance(codes, DataFrame):
        return KeyBloomFilter(codes.select("stock_id")).possible(
            df, clean_text("stock_id")
        )
    if len(codes) <= _MAX_PUSHED_CODES:
        df = df.where(reduce(or_, map(F.col("stock_id").contains, codes), F.lit(False)))
    return df.where(clean_text("stock_id").isin(list(codes)))


def parse_snapshots(df: DataFrame, codes: Codes | None = None) -> DataFrame:
    """Parse raw snapshot rows, dropping those without a code or date. For ``codes``, see ``prefilter_by_codes``."""
    return parse_columns(
        drop_missing_keys(prefilter_by_codes(df, codes)), "level_no", *MEASURE_COLUMNS
    )


def typed_history(df: DataFrame, codes: Codes | None = None) -> DataFrame:
    """Parse raw history rows, dropping those without a code or date. For ``codes``, see ``prefilter_by_codes``.

    Accepts the published headers. Raises ``ValueError`` if the code, label, holders or percent column is missing.
    """
    valid_df = drop_missing_keys(
        prefilter_by_codes(HISTORY_HEADERS.resolve_columns(df), codes)
    )
    return parse_columns(valid_df, "level_label", "seq_no", *MEASURE_COLUMNS)


def is_bond(prefix: str = BOND_PREFIX) -> Column:
    """Return a predicate that matches government bonds."""
    return F.col("stock_id").startswith(prefix)


def drop_bonds(df: DataFrame, prefix: str = BOND_PREFIX) -> DataFrame:
    """Drop government bonds."""
    return df.where(~is_bond(prefix))


def drop_adjustment_level(df: DataFrame) -> DataFrame:
    """Drop the adjustment level, keeping totals and rows with a null level."""
    return df.where(~F.col("level_no").eqNullSafe(ADJUSTMENT_LEVEL))


def drop_summary_rows(history: DataFrame) -> DataFrame:
    """Drop total and adjustment rows, keeping rows with a null label."""
    return history.where(~is_summary("level_label"))


def select_levels(df: DataFrame, levels: Iterable[int]) -> DataFrame:
    """Filter to the given levels."""
    return df.where(f"level_no IN ({', '.join(str(level) for level in levels)})")


def code_table(spark: SparkSession, codes: Codes) -> DataFrame:
    """Return the codes as a DataFrame with a single ``stock_id`` column."""
    if isinstance(codes, DataFrame):
        return codes.select("stock_id")
    return spark.createDataFrame(
        pa.table({"stock_id": pa.array(sorted(set(codes)), pa.string())})
    )


def select_securities(df: DataFrame, codes: Codes | None) -> DataFrame:
    """Filter to the given securities, or keep all for ``None``. A list is pushed down to the scan as a filter."""
    if codes is None:
        return df
    if isinstance(codes, DataFrame):
        return df.join(codes, "stock_id", "left_semi").selectExpr(*df.columns)
    return df.where(F.col("stock_id").isin(list(codes)))


def keep_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` per key, preserving its nulls, along with ``extra_aggs``.

    Rows that tie on ``order_by`` must be exact duplicates. Unlike a window function, this deduplicates before
    the shuffle, so a key that is loaded repeatedly does not cause skew.
    """
    value_columns = [column for column in df.columns if column not in keys]
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    return df.groupBy(*keys).agg(
        *(F.expr(f"max_by({name}, {sort_key}) AS {name}") for name in value_columns),
        *extra_aggs,
    )
