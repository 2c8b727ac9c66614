"""Read and write spreadsheet-compatible CSV (UTF-8 with a byte order mark) that round-trips unchanged."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierwatch.functions.csv import BOM
from tierwatch.operators.sizing import task_count
from tierwatch.sinks.tables import claim_output

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An unquoted empty field always reads as null. A Unicode noncharacter as the null marker keeps "" an empty string.
_NULL_MARKER = "\uffff"


def _write(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_others: bool = False,
) -> None:
    claim_output(df.sparkSession, path)
    first_column = df.columns[0]
    bom_df = df.withColumnRenamed(first_column, BOM + first_column)
    options = {
        **_DIALECT,
        "partitionOverwriteMode": "dynamic" if keep_others else "static",
    }
    bom_df.write.partitionBy(list(partition_by)).options(**options).csv(
        path, mode="overwrite"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files that preserves row order when read in filename order."""
    _write(df, path)


def _folder_name(key: str) -> Column:
    """Return the key's value if it is a portable directory name, otherwise its SHA-256 hash."""
    return F.when(
        F.col(key).rlike(r"^[A-Za-z0-9][\w.-]{0,59}\z"), F.col(key)
    ).otherwise(F.sha2(key, 256))


def write_csv_per(
    df: DataFrame,
    path: str,
    key: str,
    sort_by: Sequence[str],
    split: bool = False,
    keep_others: bool = False,
    max_rows: int = 0,
) -> None:
    """Write CSV partitioned by ``key`` into ``name=<value>`` directories, each sorted by ``sort_by``.

    Each partition has one file by default. Set ``split`` if a key may have too many rows for a single task.
    ``keep_others`` enables dynamic partition overwrite, preserving partitions absent from ``df``. ``max_rows`` is
    an upper bound on the row count, used only to add tasks when the session's shuffle partitions would be too large.
    """
    # Opening files costs more than writing rows here, so Spark must not coalesce partitions by size.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(tasks, task_count(df.sparkSession, max_rows))
    keyed_df = df.withColumn("name", _folder_name(key))
    output_df = (
        keyed_df.repartitionByRange(tasks, "name", *sort_by)
        if split
        else keyed_df.repartition(tasks, "name")
    )
    _write(
        output_df.sortWithinPartitions("name", *sort_by), path, ["name"], keep_others
    )


@contextmanager
def _listing_parallelism(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Temporarily set file listing parallelism unless already configured. The default is one task per directory."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with ExitStack() as stack:
        if spark.conf.get(config_key, None) is None:
            spark.conf.set(config_key, tasks)
            stack.callback(spark.conf.unset, config_key)
        yield


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV written by this module. An explicit schema is required because inference strips leading zeros."""
    reader = spark.read.schema(schema).options(
        **_DIALECT, multiLine=True, nullValue=_NULL_MARKER
    )
    with _listing_parallelism(spark, 4 * spark.sparkContext.defaultParallelism):
        return reader.csv(path, recursiveFileLookup=True)
