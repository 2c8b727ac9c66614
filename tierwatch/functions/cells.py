"""Parse formatted cells into codes, numbers and dates. Invalid values become null and never raise an error.

Each parser takes the name of a string column. Parsers run on every input row, so a fast path detects the
common format by its first and last byte and casts it directly; only other values fall back to a regex. They
use SQL strings because sending one string to the JVM is much faster than the equivalent ``Column`` calls.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.evaluation import isolate_codegen

# Unlike ``trim`` and ``\s``, this covers tabs, no-break spaces and ideographic spaces.
WHITESPACE = r"\p{IsWhite_Space}"
# Casts trim ASCII whitespace automatically, but not these characters.
_NON_ASCII_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x80, 0x3001))))

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_EXPONENT = r"(?:[eE][+-]?\d++)?"
# Allow up to 15 significant digits, which covers every integer below 10^15 and fits a double without precision loss.
_PRECISION_LOOKAHEAD = r"(?=[+-]?+[0.]*+(?:\d\.?){0,15}+[0.]*+(?!\d))"
_INTEGER_PATTERN = (
    rf"^{WHITESPACE}*+{_PRECISION_LOOKAHEAD}{_MANTISSA}{_EXPONENT}{WHITESPACE}*+\z"
)
_DECIMAL_PATTERN = rf"^{WHITESPACE}*+{_MANTISSA}{_EXPONENT}{WHITESPACE}*+\z"
# Distinguishes a value that underflows a double from a true zero.
_NONZERO_PATTERN = "^[^eE]*?[1-9]"

_DATE_FORMAT_LOOKAHEAD = r"(?=\d{8}(?![-/])|\d{4}-\d\d-\d\d|\d{4}/\d\d?/\d)"
_DATE_PATTERN = rf"^{WHITESPACE}*+{_DATE_FORMAT_LOOKAHEAD}((?:19|2\d)\d\d)[-/]?(\d\d?)[-/]?(\d\d?){WHITESPACE}*+\z"


def _last_byte(expr: str) -> str:
    return f"substr(binary({expr}), -1)"


def _ends_are_visible_ascii(expr: str) -> str:
    return f"{expr} >= '!' AND {expr} < '~' AND {_last_byte(expr)} BETWEEN binary('!') AND binary('~')"


def _ends_are_digits(expr: str) -> str:
    return f"{expr} >= '0' AND {expr} < ':' AND contains('0123456789', string({_last_byte(expr)}))"


def clean_text(column: str) -> Column:
    """Trim surrounding whitespace from a code or label, returning null if it is blank."""
    trimmed = f"rtrim({column})"
    return F.expr(
        rf"""
        CASE WHEN {_ends_are_visible_ascii(trimmed)} THEN {trimmed}
             WHEN {column} RLIKE r'(?U)\S' THEN regexp_extract({column}, r'(?Us)\S(?:.*\S)?', 0) END"""
    )


def _parse_integer(column: str, digits: int) -> Column:
    without_commas = f"replace({column}, ',', '')"
    use_fast_path = f"octet_length({column}) <= {digits} AND {_ends_are_digits(column)} AND NOT contains({column}, '.')"
    as_double = (
        f"try_cast(translate({column}, ',{_NON_ASCII_WHITESPACE}', '') AS DOUBLE)"
    )
    is_valid_integer = f"{without_commas} RLIKE r'{_INTEGER_PATTERN}' AND {as_double} % 1 = 0 AND abs({as_double}) < 1e{digits}"
    is_valid_integer += (
        f" AND ({as_double} <> 0 OR NOT {column} RLIKE '{_NONZERO_PATTERN}')"
    )
    return F.expr(
        f"coalesce(try_cast(IF({use_fast_path}, {without_commas}, NULL) AS BIGINT), bigint(IF({is_valid_integer}, {as_double}, NULL)))"
    )


def parse_count(column: str) -> Column:
    """Parse a holder or share count: an integer of magnitude below 10^15, such as ``1,234``, ``12.0`` or ``1.2E+07``."""
    return _parse_integer(column, digits=15)


def parse_ordinal(column: str) -> Column:
    """Parse a level or row number: an integer of magnitude below 10^9."""
    return _parse_integer(column, digits=9).cast("int")


def parse_percent(column: str) -> Column:
    """Parse a published percentage as ``decimal(7,2)`` so that sums are exact. Ties round away from zero.

    Casting to decimal expands an exponent digit by digit, so extreme magnitudes are screened as doubles first.
    """
    without_commas = f"replace({column}, ',', '')"
    cleaned = f"translate({column}, ',{_NON_ASCII_WHITESPACE}', '')"
    use_fast_path = f"instr({column}, '.') = greatest(octet_length({column}) - 2, 1) AND {_ends_are_digits(column)}"
    return F.expr(rf"""try_cast(
        CASE WHEN {use_fast_path} THEN {without_commas}
             WHEN NOT {without_commas} RLIKE r'{_DECIMAL_PATTERN}' THEN NULL
             WHEN abs(try_cast({cleaned} AS DOUBLE)) < 1e-3 THEN '0'
             WHEN abs(try_cast({cleaned} AS DOUBLE)) < 1e6 THEN {cleaned} END
        AS DECIMAL(7, 2))""")


def parse_date(column: str) -> Column:
    """Parse a valid date in the years 1900 to 2999, formatted as ``yyyyMMdd``, ``yyyy-MM-dd`` or ``yyyy/M/d``."""
    fast_path = f"""
        CASE WHEN NOT (startswith({column}, '2') AND {_ends_are_digits(column)}) THEN NULL
             WHEN octet_length({column}) = 8 AND NOT contains({column}, '/')
             THEN concat(substr({column}, 1, 4), '-', substr({column}, 5, 2), '-', substr({column}, 7))
             WHEN octet_length({column}) = 10 AND instr({column}, '-') = 5 AND locate('-', {column}, 6) = 8
             THEN {column} END"""
    regex_fallback = rf"IF({column} RLIKE r'{_DATE_PATTERN}', regexp_replace({column}, r'{_DATE_PATTERN}', '$1-$2-$3'), NULL)"
    return F.expr(f"try_cast(coalesce({fast_path}, {regex_fallback}) AS DATE)")


def date_pushdown_filter(column: str, dates: Iterable[date]) -> Column:
    """Build a Parquet pushdown predicate for a few ``dates``. It may match extra values but never misses a match."""
    substrings = {
        day.strftime(fmt)
        for day in dates
        for fmt in ("%Y%m%d", "%Y-%m-%d", "%Y/%m/", f"%Y/{day.month}/")
    }
    return F.expr(
        " OR ".join(
            f"contains({column}, '{substring}')" for substring in sorted(substrings)
        )
        or "false"
    )


PARSERS = {
    "stock_id": clean_text,
    "data_date": parse_date,
    "level_no": parse_ordinal,
    "level_label": clean_text,
    "seq_no": parse_ordinal,
    "holders": parse_count,
    "shares": parse_count,
    "pct": parse_percent,
}


def parse_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Replace each of the given string columns with its parsed value."""
    return df.withColumns(
        {column: isolate_codegen(PARSERS[column](column)) for column in columns}
    )
