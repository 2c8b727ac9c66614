"""Split CSV lines whose field count and order vary with the data, since ``from_csv`` requires a fixed schema."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# An unterminated quoted field extends to the end of the line.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?'


def strip_bom(text: Column | str) -> Column:
    """Remove a leading byte order mark."""
    return F.regexp_replace(text, f"^{BOM}", "")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, f"^{_QUOTED_FIELD_PATTERN}", "$1"),
        F.lit('""'),
        F.lit('"'),
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted field values."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*)"), 1
    )
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )
