"""Read text files of any size as lines with ordered IDs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the UTF-8 files at ``path`` as ``file_path, modified_at, line_id, line_text``.

    ``line_id`` starts at 0 in each file and increases monotonically, with gaps. It is the byte offset of the input
    split plus the line's position within that split, so a large file can be numbered in parallel.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line_text"),
    )
    position_in_split = F.row_number().over(
        Window.partitionBy("file_path", "split_start").orderBy("read_order")
    )
    is_first_split = (F.col("split_start") == 0).cast("int")
    line_id = F.col("split_start") + position_in_split - is_first_split
    return lines_df.select(
        "file_path", "modified_at", line_id.alias("line_id"), "line_text"
    )
