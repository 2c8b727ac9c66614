"""Helpers for building synthetic test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.frames import create_df

DOCS_SCHEMA = "doc_id bigint, text string"
# Intermediate and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = "id n salt bucket digit rest label result found further matches kept ambiguous secrets evidence a.b".split()
_SYLLABLES = {
    "aa": "ka lo mi na pu te so wa hi ke".split(),
    "bb": "sch ung ber eit zel dorf ach ig ü ver".split(),
    "cc": "до ра ви ска ль не го ту ем ож".split(),
    "dd": "eau oi que ré ch ent ette aux ç ier".split(),
}


def generate_words(seed: object, num_words: int, language: str = "aa") -> list[str]:
    """Generate a sequence of synthetic words with almost no repeated word trigrams."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def text(seed: object, num_words: int = 60, language: str = "aa") -> str:
    return " ".join(generate_words(seed, num_words, language))


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with an extra sentinel column for each name in ``CONFLICTING_COLUMNS``."""
    return (
        create_df(spark, schema, rows)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    )


def run_duckdb_query(
    data_dir: Path | str, table_name: str, query: str
) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against one Parquet table and return the column names and rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        cursor = connection.execute(query)
        return [column[0] for column in cursor.description], cursor.fetchall()
