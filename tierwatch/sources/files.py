"""Read directories of snapshot and history CSV files with mixed encodings, headers and column orders.

Each file is loaded as one row, so a single scan can parse every file using its own encoding and header.
Spark's CSV reader would apply one encoding to all files and resolve their columns by position.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwatch import storage
from tierwatch.functions.cells import WHITESPACE, parse_date, parse_columns
from tierwatch.functions.csv import BOM, split_fields, strip_bom
from tierwatch.functions.evaluation import drop_null, pushdown_barrier
from tierwatch.functions.headers import HISTORY_HEADERS, SNAPSHOT_HEADERS, HeaderRules
from tierwatch.levels import MEASURE_COLUMNS, SERIES_KEY
from tierwatch.operators.concentration import tier_sums
from tierwatch.operators.joins import KeyBloomFilter
from tierwatch.sinks.tables import empty_table

FILES_SCHEMA = "file_path string, modified_at timestamp, file_bytes binary"

# Snapshot file names contain the date; history file names contain the security code.
SNAPSHOT_NAME_PATTERN = r"(?:^|/)stock_dist_(\d{8})\.csv\z"
HISTORY_NAME_PATTERN = r"(?U)(?:^|/){prefix}_\s*+([^/]*?)\s*+_history\.csv\z"
HISTORY_PREFIX = "dep"


def _listed_paths(source_df: DataFrame) -> DataFrame:
    """Return the input file paths as a DataFrame, formatted like Spark's ``path`` column. They stay in the JVM."""
    spark = source_df.sparkSession
    jvm = source_df.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(source_df._jdf.inputFiles()).toSeq()
    listing_jdf = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    path = _decode_uri(F.regexp_replace("value", r"^(\w+):///", "$1:/"))
    return DataFrame(listing_jdf, spark).select(path.alias("file_path"))


def _decode_uri(uri: Column | str) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def scan_files(
    spark: SparkSession,
    *patterns: str,
    codes: Sequence[str] | None = None,
    prefix: str = HISTORY_PREFIX,
) -> DataFrame:
    """Recursively load files from globs or directories, with full paths. The result is empty if nothing matches.

    If ``codes`` is given, history files for other securities are pruned by file name and never opened.
    """
    matched_patterns = [
        pattern for pattern in patterns if storage.glob_exists(spark, pattern)
    ]
    if not matched_patterns:
        return empty_table(spark, FILES_SCHEMA)
    source_df = spark.read.load(
        matched_patterns, "binaryFile", recursiveFileLookup=True
    )
    paths_df = _listed_paths(source_df)
    if codes is not None:
        source_df = source_df.where(
            file_code(prefix, _decode_uri("_metadata.file_name")).isin("", *codes)
        )
        paths_df = paths_df.where(file_code(prefix).isin("", *codes))
    files_df = source_df.selectExpr(
        "path AS file_path", "modificationTime AS modified_at", "content AS file_bytes"
    )
    # Spark lists zero-byte files but returns no rows for them. Add them back so an empty latest snapshot is detected.
    return files_df.unionByName(
        paths_df.join(files_df, "file_path", "left_anti"), allowMissingColumns=True
    )


def scan_folder(
    spark: SparkSession, root: str, codes: Sequence[str] | None = None
) -> DataFrame:
    """Load files like ``scan_files``, with paths relative to ``root``. The first path segment is the desk."""
    start_position = F.lit(len(storage.qualify_path(spark, root).rstrip("/")) + 2)
    return scan_files(spark, root, codes=codes).withColumn(
        "file_path", F.substr("file_path", start_position)
    )


def file_desk() -> Column:
    """Extract the desk from the first segment of a file's relative path."""
    return F.substring_index("file_path", "/", 1).alias("desk")


def _file_date() -> Column:
    return parse_date(f"regexp_extract(file_path, r'{SNAPSHOT_NAME_PATTERN}', 1)")


def file_code(prefix: str = HISTORY_PREFIX, path: Column | str = "file_path") -> Column:
    """Extract the security code from a history file name, or an empty string for any other file."""
    return F.regexp_extract(
        path, HISTORY_NAME_PATTERN.format(prefix=re.escape(prefix)), 1
    )


def _file_kind(history_prefix: str) -> Column:
    kind = F.when(_file_date().isNotNull(), "snapshot").when(
        file_code(history_prefix) != "", "history"
    )
    return kind.otherwise("other")


def filter_by_kind(
    files_df: DataFrame, kind: str, history_prefix: str = HISTORY_PREFIX
) -> DataFrame:
    """Filter files by the kind inferred from their names: ``snapshot``, ``history`` or ``other``."""
    return files_df.where(_file_kind(history_prefix) == kind)


def snapshot_catalog(files_df: DataFrame) -> DataFrame:
    """Deduplicate snapshot files by desk and date, keeping the path that sorts last regardless of content.

    ``copies`` counts the files per desk and date. ``recency`` ranks each desk's dates, with 1 as the latest.
    """
    return (
        files_df.select(
            "file_path", file_desk(), pushdown_barrier(_file_date()).alias("file_date")
        )
        .dropna()
        .groupBy("desk", "file_date")
        .agg(F.max("file_path").alias("file_path"), F.count("*").alias("copies"))
        .withColumn(
            "recency",
            F.row_number().over(
                Window.partitionBy("desk").orderBy(F.desc("file_date"))
            ),
        )
    )


def _decode_content(content: Column) -> Column:
    """Decode bytes as UTF-8, falling back to cp950 (which covers Big5), or return null if both fail.

    Spark supports cp950 only through session-wide legacy settings, so non-UTF-8 content alone is sent to a UDF.
    """

    def try_decode_cp950(data: bytes | None) -> str | None:
        try:
            return None if data is None else data.decode("cp950")
        except UnicodeDecodeError:
            return None

    @F.arrow_udf("string")
    def decode_cp950(contents: pa.Array) -> pa.Array:
        return pa.array(map(try_decode_cp950, contents.to_pylist()), pa.string())

    utf8_text = content.cast("string")
    is_utf8 = F.is_valid_utf8(utf8_text)
    return F.when(is_utf8, utf8_text).otherwise(decode_cp950(F.when(~is_utf8, content)))


def classify_files(
    files_df: DataFrame, history_prefix: str = HISTORY_PREFIX
) -> DataFrame:
    """Add each file's ``kind``, ``status`` and ``encoding``, and replace its bytes with the decoded ``text``.

    The kind (``snapshot``, ``history`` or ``other``) is inferred from the file name. The status is the first match
    among ``ignored``, ``undecodable``, ``empty``, ``missing_columns`` and ``ok``. Malformed content never raises.
    """
    content = F.when(F.col("kind") != "other", F.col("file_bytes"))
    decoded_df = (
        files_df.select("*", pushdown_barrier(_file_kind(history_prefix)).alias("kind"))
        .select(
            "*", pushdown_barrier(strip_bom(_decode_content(content))).alias("text")
        )
        .withColumn("headers", split_fields(F.substring_index("text", "\n", 1)))
        .withColumn("as_snapshot", SNAPSHOT_HEADERS.positions("headers"))
        .withColumn("as_history", HISTORY_HEADERS.positions("headers"))
    )
    status = (
        F.when(F.col("kind") == "other", "ignored")
        .when(F.col("file_bytes").isNull(), "empty")
        .when(F.col("text").isNull(), "undecodable")
        .when(~F.col("text").rlike(f"[^{WHITESPACE}{BOM}]"), "empty")
        .when(
            (F.col("kind") == "snapshot") & SNAPSHOT_HEADERS.complete("as_snapshot"),
            "ok",
        )
        .when(
            (F.col("kind") == "history") & HISTORY_HEADERS.complete("as_history"), "ok"
        )
        .otherwise("missing_columns")
    )
    encoding = F.when(
        F.is_valid_utf8(F.col("file_bytes").cast("string")), "utf-8"
    ).otherwise("cp950")
    return decoded_df.select("*", pushdown_barrier(status).alias("status")).select(
        *(column for column in files_df.columns if column != "file_bytes"),
        "kind",
        "status",
        F.when(F.col("status").isin("ok", "missing_columns"), encoding).alias(
            "encoding"
        ),
        "text",
    )


def get_rejected_files(classified_df: DataFrame) -> DataFrame:
    """``file_path, kind, reason`` for the snapshot and history files that cannot be loaded."""
    rejected_df = classified_df.where("status NOT IN ('ok', 'ignored')")
    return rejected_df.selectExpr("file_path", "kind", "status AS reason")


def _parse_text_cells(
    classified_df: DataFrame, kind: str, rules: HeaderRules, keep_files: bool = False
) -> DataFrame:
    """Split each non-empty data line into string columns. The header counts as ``line_no`` 1.

    With ``keep_files``, every file of this kind, even if unreadable, also emits a header row with null fields.
    """
    files_df = classified_df.where(F.col("kind") == kind)
    passthrough_columns = files_df.drop("kind", "encoding", "text").columns
    lines = F.split(
        F.replace(F.expr("IF(status = 'ok', text, '')"), F.lit("\r\n"), F.lit("\n")),
        "\n",
    )
    return (
        files_df.withColumn("headers", split_fields(F.substring_index("text", "\n", 1)))
        .withColumn("layout", rules.positions("headers"))
        .select(
            *passthrough_columns, "layout", F.posexplode(lines).alias("index", "line")
        )
        .where(f"IF(index = 0, {keep_files}, line <> '')")
        .withColumn("fields", F.when(F.col("index") > 0, split_fields(F.col("line"))))
        .select(
            *passthrough_columns,
            (F.col("index") + 1).alias("line_no"),
            *(
                F.get("fields", F.col(f"layout.{column}")).alias(column)
                for column in rules.patterns
            ),
        )
    )


def _parse_snapshot_cells(
    classified_df: DataFrame, keep_files: bool = False
) -> DataFrame:
    return _parse_text_cells(
        classified_df.withColumn("file_date", _file_date()),
        "snapshot",
        SNAPSHOT_HEADERS,
        keep_files,
    )


def _to_snapshot_rows(lines_df: DataFrame) -> DataFrame:
    snapshot_df = lines_df.withColumns(
        {"row_id": F.col("line_no").cast("bigint"), "data_date": F.col("file_date")}
    )
    return parse_columns(snapshot_df, "level_no", *MEASURE_COLUMNS)


def parse_snapshot_files(classified_df: DataFrame) -> DataFrame:
    """Every line of the readable snapshot files, typed, with the ``file_date`` in its file's name."""
    return parse_columns(
        _parse_snapshot_cells(classified_df), *SNAPSHOT_HEADERS.patterns
    )


def extract_snapshot_rows(classified_df: DataFrame) -> DataFrame:
    """Parse snapshot lines that have a code. ``data_date`` is the file date and ``row_id`` is the line number."""
    return _to_snapshot_rows(
        drop_null(
            parse_columns(_parse_snapshot_cells(classified_df), "stock_id"),
            ["stock_id"],
        )
    )


def sum_tiers_by_file(
    files_df: DataFrame, codes: DataFrame | None = None, once_each: bool = False
) -> DataFrame:
    """Compute ``tier_sums`` per snapshot file, aggregating map-side so that file contents are never shuffled.

    Every file, even if unreadable, also has exactly one row with a null code that reports its ``status``. If
    ``codes`` is given, a Bloom filter first drops the lines of other securities, apart from a few false positives.

    Set ``once_each`` if a file may be delivered twice; its parsed rows are then deduplicated, which adds a shuffle.
    """
    lines_df = parse_columns(
        _parse_snapshot_cells(
            classify_files(filter_by_kind(files_df, "snapshot")), keep_files=True
        ),
        "stock_id",
    )
    if codes is not None:
        lines_df = (
            KeyBloomFilter(codes)
            .mark(lines_df, "wanted", "stock_id")
            .where("wanted OR stock_id IS NULL")
        )
    group_keys = ["file_path", "modified_at", "status", *SERIES_KEY]
    snapshot_df = _to_snapshot_rows(lines_df).select(
        *group_keys, "row_id", "level_no", "shares"
    )
    return tier_sums(
        snapshot_df.distinct() if once_each else snapshot_df, keys=group_keys
    )


def parse_history_files(
    classified_df: DataFrame, prefix: str = HISTORY_PREFIX
) -> DataFrame:
    """Every dated line of the readable history files, typed.

    The code comes from the file's name, because spreadsheets strip leading zeros from the one inside.
    """
    raw_df = _parse_text_cells(
        classified_df.withColumn("file_code", file_code(prefix)),
        "history",
        HISTORY_HEADERS,
    )
    keyed_df = raw_df.withColumns(
        {"stock_id": F.col("file_code"), "data_date": parse_date("data_date")}
    )
    valid_df = drop_null(keyed_df.drop("file_code"), ["data_date"])
    return parse_columns(valid_df, "level_label", "seq_no", *MEASURE_COLUMNS)
