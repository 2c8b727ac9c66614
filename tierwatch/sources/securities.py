"""Read and clean the reference list of securities and the user requests that refer to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.functions.cells import parse_columns
from tierwatch.functions.csv import split_fields, strip_bom
from tierwatch.functions.headers import LIST_HEADERS
from tierwatch.operators.joins import broadcast_if_small
from tierwatch.sources.lines import scan_lines
from tierwatch.storage import materialize


def scan_securities(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV as a lookup table with one name per code. Raise ``ValueError`` if either column is missing."""
    lines_df = scan_lines(spark, path).withColumn(
        "fields", split_fields(strip_bom("line_text"))
    )
    layout = LIST_HEADERS.positions("fields").alias("layout")
    headers_df = materialize(
        lines_df.where("line_id = 0").select("file_path", "line_text", layout)
    )
    header_check = (
        headers_df.withColumn("complete", LIST_HEADERS.complete("layout"))
        .orderBy("complete")
        .first()
    )
    if not (header_check and header_check.complete):
        raise ValueError(
            f"{path} needs the columns stock_id and stock_name, and has {header_check and header_check.line_text!r}"
        )
    column_exprs = [
        "get(fields, layout.stock_id) AS stock_id",
        "nullif(get(fields, layout.stock_name), '') AS stock_name",
    ]
    records_df = lines_df.where("line_id > 0").join(
        broadcast_if_small(headers_df.drop("line_text")), "file_path"
    )
    return get_latest_names(
        records_df.selectExpr("struct(file_path, line_id) AS line_id", *column_exprs)
    )


def _clean_stock_ids(df: DataFrame) -> DataFrame:
    return parse_columns(df, "stock_id").dropna(subset="stock_id")


def get_latest_names(securities_df: DataFrame) -> DataFrame:
    """Return ``stock_id, stock_name`` from the last line for each code, so joins never fan out."""
    return (
        _clean_stock_ids(securities_df)
        .groupBy("stock_id")
        .agg(F.max_by("stock_name", "line_id").alias("stock_name"))
    )


def security_names(securities_df: DataFrame) -> DataFrame:
    """Return the same names as ``get_latest_names``, plus the line count and distinct name count per code."""
    grouped_by_name = _clean_stock_ids(securities_df).groupBy("stock_id", "stock_name")
    return (
        grouped_by_name.agg(
            F.max("line_id").alias("line_id"), F.count("*").alias("lines")
        )
        .groupBy("stock_id")
        .agg(
            F.max_by("stock_name", "line_id").alias("stock_name"),
            F.sum("lines").alias("line_count"),
            F.count("stock_name").alias("name_count"),
        )
    )


def get_distinct_stock_ids(df: DataFrame) -> DataFrame:
    """Return the distinct trimmed, non-null codes in the string column ``stock_id``."""
    return _clean_stock_ids(df).select("stock_id").distinct()


def clean_requests(requests_df: DataFrame) -> DataFrame:
    """Trim security codes and deduplicate redelivered requests."""
    return parse_columns(requests_df, "stock_id").distinct()
