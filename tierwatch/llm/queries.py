"""Queries that apply each corpus operator to a full table. A query takes ``(spark, data_dir)``.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.llm import chat, secrets
from tierwatch.llm.decontamination import find_contamination
from tierwatch.llm.exact_dedup import find_exact_duplicates, normalize_whitespace
from tierwatch.llm.grouping import salted_join
from tierwatch.llm.language import identify_language, train_language_model
from tierwatch.llm.main_text import extract_main_text
from tierwatch.llm.near_dedup import find_near_duplicates
from tierwatch.llm.piece_model import PieceModel
from tierwatch.llm.tokenization import encode
from tierwatch.llm.toxicity import score_toxicity, train_toxicity_model
from tierwatch.llm.urls import ALLOW, BLOCK, classify_urls, extract_path

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_holdout() -> Column:
    """Return a predicate for the 20% of documents held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document the minimum id among its exact duplicates, plus a text checksum for auditing."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_sha256", F.sha2(normalize_whitespace(F.col("text")), 256)
    )
    return find_exact_duplicates(docs, carry=["text_sha256"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with the nearest labelled examples as evidence."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~_is_holdout())
    )
    score = F.col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id",
        _is_holdout().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        F.to_json("evidence").alias("evidence"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively cluster documents whose three-word shingles have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def token_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document with a SentencePiece model and report whether its ids decode to the original text."""
    encoded = encode(
        read_table(spark, data_dir, "documents"),
        PieceModel.load(model_path),
        check_round_trip=True,
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document and flag ambiguous predictions."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, train_language_model(docs.where(~_is_holdout()))
    )
    score = F.col("lang_score").alias("score")
    return predictions.select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", score, "ambiguous"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using ``URL_RULES``, falling back to its host's rate of bad documents.

    The trailing number in a page's path is its document id. A labelled document is bad if it is toxic or
    low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        extract_path(F.col("url")), r"/(\d+)(\.html|/)?$", 1
    ).try_cast("bigint")
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS bad"
    )
    labelled_pages = salted_join(
        pages.withColumn("doc_id", doc_id), labels, "doc_id", ["page_id"]
    )
    classified = classify_urls(pages, labelled_pages, URL_RULES)
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "labelled_pages",
        "bad_rate",
        "bad_rate_bound",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and compute checksums of the re-parsed turns and the text included in the loss."""
    parsed_turns = F.col("read")
    serialized_turns = F.transform(
        parsed_turns,
        lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")),
    )
    loss_texts = F.transform(
        F.filter("segments", lambda segment: segment.loss),
        lambda s: chat.unescape_text(s.text),
    )
    formatted = chat.format_conversations(turns).withColumns(
        {
            "read": chat.parse_turns(F.col("formatted")),
            "learned": F.array_join(loss_texts, ""),
        }
    )
    return formatted.select(
        "conv_id",
        F.size(parsed_turns).cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "status",
        "valid_turns",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a checksum of the regex matches.

    Regex spans cover the full match, so an assignment span runs from the name to the end of the value.
    """

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    model = secrets.train_secret_model(secrets.build_training_samples(docs))
    return secrets.find_secrets(docs, model, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secrets.PATTERNS
        ),
        F.sha2(serialize_spans(filter_by_kind(*secrets.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with the match count and locations."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "CAST(size(matches) AS BIGINT) AS n_items",
        "coalesce(array_max(matches.similarity), 0D) AS similarity",
        "to_json(matches) AS matches",
    )
