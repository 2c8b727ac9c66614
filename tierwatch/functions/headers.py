"""Map source columns to canonical fields by header, since header spelling and order vary between files."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _row_order(df: DataFrame) -> Column:
    """Return a non-null sort key for source row order: ``row_id`` if present, else the row's position in its file."""
    if "row_id" in df.columns:
        return F.coalesce(F.col("row_id").cast("bigint"), F.lit(-(2**63)))
    file_position = F.struct("_metadata.file_path", "_metadata.row_index")
    try:
        df.select(file_position)
    except AnalysisException:
        return F.monotonically_increasing_id()
    return file_position


@dataclass(frozen=True)
class HeaderRules:
    """Header regexes for each field, in priority order. Each pattern selects the leftmost header containing a match."""

    patterns: Mapping[str, tuple[str, ...]]
    required: tuple[str, ...]

    def positions(self, headers_col: str) -> Column:
        """Return a struct of each field's zero-based index in an array column of headers, or -1 if it is missing."""
        return F.struct(
            *(
                self._position(headers_col, field).alias(field)
                for field in self.patterns
            )
        )

    def _position(self, headers_col: str, field: str) -> Column:
        match_exprs = ", ".join(
            f"transform({headers_col}, h -> h RLIKE r'{pattern}')"
            for pattern in self.patterns[field]
        )
        first_match = f"nullif(array_position(concat({match_exprs}), true), 0) - 1"
        return F.expr(f"coalesce(int(try_mod({first_match}, size({headers_col}))), -1)")

    def complete(self, positions_col: str) -> Column:
        """Return whether a struct column produced by ``positions`` has all required fields."""
        return F.expr(
            " AND ".join(
                f"({positions_col}.{field} >= 0) IS TRUE" for field in self.required
            )
        )

    def resolve_columns(self, df: DataFrame) -> DataFrame:
        """Select the columns of ``df`` as strings under their canonical names. A canonical name always matches.

        Includes ``row_id`` as a sort key. Raises ``ValueError`` listing the headers if ``stock_id`` or a required
        field has no matching column.
        """
        header_by_field = {
            field: self._header(df.columns, field) for field in self.patterns
        }
        missing = [
            field
            for field in header_by_field
            if field in ("stock_id", *self.required) and header_by_field[field] is None
        ]
        if missing:
            raise ValueError(
                f"no column for {', '.join(missing)} among the headers {df.columns}"
            )
        quoted = {
            header: "`" + header.replace("`", "``") + "`" for header in df.columns
        }
        columns = (
            F.expr(f"string({quoted.get(header, 'NULL')}) AS {field}")
            for field, header in header_by_field.items()
        )
        return df.select(_row_order(df).alias("row_id"), *columns)

    def _header(self, headers: list[str], field: str) -> str | None:
        patterns = (f"^{field}$", *self.patterns[field])
        return next(
            (
                name
                for pattern in patterns
                for name in headers
                if re.search(pattern, name.strip())
            ),
            None,
        )


_FIRST_COLUMN = "^"

# Exact headers of the market-wide feed: stock code, level, holders, shares and percentage (two spellings).
FEED_HEADERS = HeaderRules(
    {
        "stock_id": ("^證券代號$",),
        "data_date": (_FIRST_COLUMN,),
        "level_no": ("^持股分級$",),
        "holders": ("^人數$",),
        "shares": ("^股數$",),
        "pct": ("^占集保庫存數比例%$", "^佔集保庫存數比例%$"),
    },
    required=("stock_id", "level_no", "holders", "shares", "pct"),
)

# Headers of the securities list: stock code and name, in English or as published.
LIST_HEADERS = HeaderRules(
    {
        "stock_id": ("stock_id|證券代號",),
        "stock_name": ("stock_name|股票名稱|證券名稱",),
    },
    required=("stock_id", "stock_name"),
)

# Header keywords for snapshot files. A "shares held" header that also contains "ratio" is a percentage column.
SNAPSHOT_HEADERS = HeaderRules(
    {
        "stock_id": ("stock_id|證券代號",),
        "level_no": ("持股分級",),
        "holders": ("人數",),
        "shares": ("(?s)^(?!.*比例).*持有股數",),
        "pct": ("比例",),
    },
    required=("stock_id", "level_no", "shares"),
)

# Header keywords for a page's holdings table: range, row number, holders, shares and percentage.
PAGE_HEADERS = HeaderRules(
    {
        "level_label": ("持股|級",),
        "seq_no": ("序",),
        "holders": ("人數|股東",),
        "shares": ("股數",),
        "pct": ("比例",),
    },
    required=("level_label", "holders", "pct"),
)

# History has the columns of a page's table plus the date and stock code.
HISTORY_HEADERS = HeaderRules(
    {
        "stock_id": ("stock_id|證券代號",),
        "data_date": ("(?i)date", _FIRST_COLUMN),
        **PAGE_HEADERS.patterns,
    },
    required=PAGE_HEADERS.required,
)
