"""Parse and format holding-level labels. Unlike row numbers, labels are stable when a page has an adjustment row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwatch.functions.cells import WHITESPACE, parse_count

# The words for "total", "adjustment" and "and above" in published labels.
TOTAL_WORD = "合計"
ADJUSTMENT_WORD = "調整"
OPEN_RANGE_WORD = "以上"
# The total row's label as it appears on source pages.
TOTAL_LABEL = "合\N{IDEOGRAPHIC SPACE}計"


def _has_word(column: str, word: str) -> Column:
    pattern = f"{WHITESPACE}*".join(word)
    return F.expr(
        f"(contains({column}, '{word[0]}') AND {column} RLIKE r'{pattern}') IS TRUE"
    )


def is_total(column: str) -> Column:
    """Return whether the label marks the total row, ignoring whitespace inside the word."""
    return _has_word(column, TOTAL_WORD)


def is_adjustment(column: str) -> Column:
    """Return whether the label marks the adjustment row, which reconciles the levels with the total."""
    return _has_word(column, ADJUSTMENT_WORD)


def is_summary(column: str) -> Column:
    """Return whether the label marks a total or adjustment row. Returns false for a null label."""
    return is_total(column) | is_adjustment(column)


def format_bucket_label(min_shares: str, max_shares: str) -> Column:
    """Format a bucket's bounds as the label used by the source. A null maximum gives an open-ended range."""
    suffix = F.coalesce(
        F.concat(F.lit("-"), F.format_number(max_shares, 0)), F.lit(OPEN_RANGE_WORD)
    )
    return F.concat(F.format_number(min_shares, 0), suffix)


def bucket_lower_bound(column: str) -> Column:
    """The smallest holding under a label such as ``400,001-600,000`` or ``1,000,001以上``; otherwise 0."""
    lower_bound_expr = (
        f"substring_index(substring_index({column}, '-', 1), '{OPEN_RANGE_WORD}', 1)"
    )
    return F.coalesce(parse_count(lower_bound_expr), F.lit(0))
