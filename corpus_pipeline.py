"""Corpus preprocessing: language ID, exact and near deduplication, benchmark decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
only filter ``docs``, preserving its schema and values. Null and empty texts are dropped in the first stage, and
duplicate rows in the second. Rows with a null ID are never dropped as duplicates. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tierwatch.llm.decontamination import drop_contaminated
from tierwatch.llm.exact_dedup import drop_exact_duplicates
from tierwatch.llm.language import drop_unidentified, train_language_model
from tierwatch.llm.near_dedup import drop_near_duplicates
from tierwatch.llm.piece_model import PieceModel
from tierwatch.llm.queries import read_table
from tierwatch.llm.tokenization import encode
from tierwatch.storage import work_folder


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang`` and drop documents with no letters or an ambiguous language."""
    return drop_unidentified(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the document with the lowest ID."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each cluster of documents linked by Jaccard similarity >= 0.8 on five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sentencepiece_encoding(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Tokenize each document with the model in TOKENIZER_DIR and flag whether its IDs decode to the original text."""
    encoded_df = encode(docs, PieceModel.load(), check_round_trip=True)
    return encoded_df.select("doc_id", "token_ids", "n_tokens", "round_trips")


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("sentencepiece_encoding", sentencepiece_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to shared storage and reading it back for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = work_folder(spark, "corpus")
    for stage_name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{stage_name}")
        docs = spark.read.parquet(f"{work_dir}/{stage_name}")
    return docs
