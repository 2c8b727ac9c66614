"""Output tables that are fully overwritten on each run."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierwatch import storage

# Matches Spark's part files, success markers and checksums, including those in temporary or partition directories.
_OUTPUT_FILE_PATTERN = re.compile(
    r"((_temporary|\.spark-staging-).*/)?(name=[^/]*/)?\.?(part-\d+-[0-9a-f-]{36}[^/]*\.(csv|parquet)|_SUCCESS)(\.crc)?"
)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


def claim_output(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as an output directory, or raise ``FileExistsError`` if it contains anything but prior output.

    Spark's overwrite mode clears the directory first, so this guards against a mistaken path deleting a store, an
    input or unrelated files. The marker file is a sibling of the directory, so it survives an interrupted write.
    """
    parent, _, name = storage.qualify_path(spark, path).rpartition("/")
    marker_path = f"{parent}/.{name}.output"
    has_marker = storage.exists(spark, marker_path)
    for file in storage.list_files_recursive(spark, path):
        if not (has_marker and _OUTPUT_FILE_PATTERN.fullmatch(file)):
            raise FileExistsError(
                f"refusing to replace {path}: {file or name} is not part of an earlier output"
            )
    if not has_marker:
        storage.touch(spark, marker_path)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame that reads the written files."""
    claim_output(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
