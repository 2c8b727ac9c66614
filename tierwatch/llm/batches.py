"""Apply NumPy functions to a DataFrame column in chunks of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierwatch.functions.evaluation import pushdown_barrier

# Intermediate arrays are many times larger than the input text. This chunk size keeps them in the CPU cache.
CHUNK_BYTES = 512 << 10


def sanitize_text(col_name: str) -> Column:
    """Cast the column to a valid UTF-8 string, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of a string or list array, each about ``chunk_size`` bytes or elements. Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    chunk_ids = np.cumsum(lengths.to_numpy() + 1, dtype=np.int64) // chunk_size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(values)]
    ):
        yield slice(start, end)


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, which ``compute`` must return in schema order for each chunk of ``input_col``.

    Only ``input_col``, which must not be null, is sent to the Python workers. There is no shuffle, and filtering on
    the new columns does not evaluate the UDF twice.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    @F.arrow_udf(result_type)
    def compute_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch, chunk_size):
                columns = zip(compute(batch[chunk]), fields, strict=True)
                yield pa.StructArray.from_arrays(
                    [pa.array(data, field.type) for data, field in columns],
                    fields=fields,
                )
            # Python workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    result_col = unique_column_name(df, "result")
    new_columns = {name: F.col(result_col)[name] for name in result_type.names}
    return (
        df.withColumn(result_col, pushdown_barrier(compute_in_chunks(input_col)))
        .withColumns(new_columns)
        .drop(result_col)
    )


def count_features(
    samples_df: DataFrame,
    extract_features: Callable[[pa.Array], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Build a class-by-feature count matrix from rows with a ``text`` and a class index ``label``.

    ``extract_features`` returns the feature indices that occur in an array of texts. Each task pre-aggregates its
    counts, and the data collected to the driver is bounded by ``shape``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_label: dict[int, np.ndarray] = {}
        for batch in batches:
            for label in pc.unique(batch["label"]).to_pylist():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for chunk in iter_chunk_slices(texts):
                    counts_by_label[label] = counts_by_label.get(
                        label, 0
                    ) + np.bincount(extract_features(texts[chunk]), minlength=shape[1])
        for label, label_counts in counts_by_label.items():
            feature_indices = np.flatnonzero(label_counts)
            yield pa.record_batch(
                {
                    "cell": feature_indices + label * shape[1],
                    "n": label_counts[feature_indices],
                }
            )

    partial_counts_df = samples_df.select("label", "text").mapInArrow(
        count_partition, "cell bigint, n bigint"
    )
    cell_counts = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    return counts
