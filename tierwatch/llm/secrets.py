"""Detect credentials in text, using regexes for known formats and a randomness score for everything else.

Two second-order character Markov models are trained on labelled samples: one on random strings and one on ordinary
words and identifiers. A long token is flagged as a secret if it is much more likely under the random model.
"""

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwatch.llm.batches import with_arrow_columns, count_features, sanitize_text
from tierwatch.llm.grouping import hash_fraction
from tierwatch.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tierwatch.llm.words import (
    Words,
    build_translation_table,
    to_code_point_offsets,
    translate_and_pad,
)
from tierwatch.storage import materialize

# Secret kind -> (regex, capture group containing the secret, minimum length of that group).
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*PATTERNS, RANDOM_KIND)

# Token characters, grouped into classes with similar statistics.
_CHAR_CLASSES = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "AEIOU",
    "BCDFGHJKLMNPQRSTVWXYZ",
    string.digits,
    "+/_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
# Symbol 0 is the start-of-token padding.
_NUM_SYMBOLS = 1 + len(_ALPHABET)
_BYTE_TO_SYMBOL = np.array([_ALPHABET.find(chr(code)) + 1 for code in range(256)])
_TOKEN_DELIMITERS = build_translation_table(
    bytes(code for code in range(256) if not _BYTE_TO_SYMBOL[code])
)
# Common key alphabets: hex, base32, base36, base62, and standard and URL-safe base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)


def _extract_token_trigrams(
    texts: pa.Array, min_length: int
) -> tuple[Words, np.ndarray, Ragged]:
    """Return all tokens, plus the indices and character trigrams of those at least ``min_length`` long."""
    words = Words.of(translate_and_pad(texts, _TOKEN_DELIMITERS))
    token_indices = np.flatnonzero(words.lengths >= min_length)
    positions = concat_ranges(words.starts[token_indices], words.lengths[token_indices])
    prev2, prev1, current = (
        _BYTE_TO_SYMBOL[words.text.values[positions - lag]] for lag in (2, 1, 0)
    )
    trigrams = (prev2 * (prev1 > 0) * _NUM_SYMBOLS + prev1) * _NUM_SYMBOLS + current
    return (
        words,
        token_indices,
        Ragged(trigrams, lengths_to_offsets(words.lengths[token_indices])),
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate log P(symbol | previous two), smoothing trigrams with bigrams and character-class trigrams."""

    def smooth(
        observed: np.ndarray, prior: np.ndarray | float, weight: float
    ) -> np.ndarray:
        return (observed + weight * prior) / (
            observed.sum(axis=-1, keepdims=True) + weight
        )

    trigrams = counts.reshape(_NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS)
    class_sizes = np.array([1, *map(len, _CHAR_CLASSES)])
    class_indices = np.ix_(*[np.repeat(np.arange(len(class_sizes)), class_sizes)] * 3)
    class_counts = np.zeros((len(class_sizes),) * 3)
    np.add.at(class_counts, class_indices, trigrams)
    class_probs = (
        0.98 * smooth(class_counts, class_sizes / _NUM_SYMBOLS, 10) / class_sizes
        + 0.02 / _NUM_SYMBOLS
    )[class_indices]
    symbol_probs = smooth(trigrams, smooth(trigrams.sum(axis=0), class_probs, 50), 50)
    return np.log(0.6 * symbol_probs + 0.4 * class_probs).ravel()


@dataclass(frozen=True)
class SecretModel:
    """Per-trigram log-likelihood ratios of random versus ordinary text."""

    ratios: np.ndarray

    def random_spans(
        self, texts: pa.Array, min_length: int, min_ratio: float
    ) -> list[list[tuple[int, int]]]:
        """Return, per text, the code point spans of long tokens whose summed ratio is at least ``min_ratio``."""
        words, token_indices, trigrams = _extract_token_trigrams(texts, min_length)
        hits = token_indices[
            trigrams.reduce(np.add, self.ratios[trigrams.values]) >= min_ratio
        ]
        hits = Ragged(hits, np.searchsorted(hits, words.offsets))
        text_bytes = Ragged.of_bytes(texts)
        spans = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(hits.lengths):
            starts = to_code_point_offsets(
                text_bytes[row], words.starts[hits[row]] - words.text.offsets[row] - 1
            )
            spans[row] = list(
                zip(starts.tolist(), (starts + words.lengths[hits[row]]).tolist())
            )
        return spans


def generate_random_keys(spark: SparkSession, num_keys: int) -> DataFrame:
    """Generate ``num_keys`` 32-character strings in ``text``, sampled uniformly from common key alphabets."""
    alphabet = F.get(
        F.lit(list(_KEY_ALPHABETS)), (F.col("id") % len(_KEY_ALPHABETS)).cast("int")
    )
    chars_expr = "transform(sequence(1, 32), i -> substr(alphabet, 1 + pmod(xxhash64(id, i), length(alphabet)), 1))"
    return (
        spark.range(num_keys)
        .withColumn("alphabet", alphabet)
        .selectExpr(f"array_join({chars_expr}, '') AS text")
    )


def build_training_samples(
    docs: DataFrame,
    text_col: str = "text",
    num_docs: int = 2_000,
    num_keys: int = 20_000,
) -> DataFrame:
    """Build labelled samples (``text``, ``is_random``) from about ``num_docs`` texts of an unlabelled corpus.

    Positives are regex-matched access keys and hex strings, plus ``num_keys`` synthetic keys. Negatives are the
    texts with all regex matches removed, both as is and reformatted as common identifiers and separator lines.
    """
    texts = docs.select(sanitize_text(text_col).alias("text"))
    texts = materialize(
        texts.where(hash_fraction("text") < num_docs / max(docs.count(), 1)).distinct()
    )
    matches = [
        F.regexp_extract_all("text", F.lit(PATTERNS[kind][0]), 0)
        for kind in ("access", "hex")
    ]
    positives = texts.select(F.explode(F.concat(*matches)).alias("text")).union(
        generate_random_keys(docs.sparkSession, num_keys)
    )
    unmatched_text = F.regexp_replace(
        "text", "|".join(f"(?:{pattern})" for pattern, _, _ in PATTERNS.values()), " "
    )
    camel_case = F.replace(F.initcap("text"), F.lit(" "))
    number = F.pmod(F.hash("text"), F.lit(2100)).cast("string")
    padded_text = F.replace("text", F.lit("\n"), F.lit(" " * 12))
    variants = F.array(
        camel_case,
        F.replace(camel_case, F.lit(","), number),
        F.translate(F.upper("text"), " ", "_"),
        *(F.translate(padded_text, " ", separator) for separator in "_-/"),
    )
    augmented = F.get(
        variants, F.pmod(F.hash("text", F.lit("style")), F.size(variants))
    )
    negatives = texts.select(unmatched_text.alias("text")).select(
        F.explode(F.array("text", augmented)).alias("text")
    )
    return positives.withColumn("is_random", F.lit(True)).union(
        negatives.withColumn("is_random", F.lit(False))
    )


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train on all tokens in the ``text`` column, with ``is_random`` as the label. Rows with nulls are ignored."""
    labelled = samples.select(
        F.expr("int(boolean(is_random)) AS label"), sanitize_text("text").alias("text")
    ).dropna()
    counts = count_features(
        labelled,
        lambda texts: _extract_token_trigrams(texts, 1)[2].values,
        (2, _NUM_SYMBOLS**3),
    )
    ordinary_log_probs, random_log_probs = map(_log_probabilities, counts)
    return SecretModel((random_log_probs - ordinary_log_probs).astype(np.float32))


def _find_pattern_spans(
    texts: pa.Array, whole_matches: bool
) -> list[list[tuple[str, int, int]]]:
    """Find the leftmost non-overlapping matches of each kind. Arrow prefilters the texts that Python searches."""
    spans = [[] for _ in range(len(texts))]
    for kind, (pattern, group, min_length) in PATTERNS.items():
        span_group = 0 if whole_matches else group
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = re.finditer(pattern, texts[row].as_py(), re.ASCII)
            spans[row] += [
                (kind, *match.span(span_group))
                for match in matches
                if len(match[group]) >= min_length
            ]
    return spans


def _merge_spans(
    known: list[tuple[str, int, int]], random: list[tuple[int, int]]
) -> list[tuple[str, int, int]]:
    """Combine spans in order of start and kind, dropping random spans fully contained in another span."""
    merged, max_end = [], 0
    for span in sorted(
        known + [(RANDOM_KIND, *span) for span in random], key=lambda span: span[1]
    ):
        if span[0] != RANDOM_KIND or span[2] > max_end:
            merged.append(span)
            max_end = max(max_end, span[2])
    return merged


def find_secrets(
    docs: DataFrame,
    model: SecretModel,
    text_col: str = "text",
    min_length: int = 16,
    min_ratio: float = 12.0,
    whole_matches: bool = False,
) -> DataFrame:
    """Scan each full text and add a ``secrets`` array of ``kind``, ``start`` and ``end`` (code point offsets).

    Spans are sorted by start, then by kind in ``SECRET_KINDS`` order. Regex spans may overlap each other. A
    ``random`` span is a token of at least ``min_length`` characters with a log-likelihood ratio of at least
    ``min_ratio`` that no regex span covers. Null or empty texts have no secrets; duplicate rows get the same result.

    An ``assign`` span covers the assigned value. With ``whole_matches`` it starts at the name, as in ``token = "value``.
    """

    def scan_batch(texts: pa.Array) -> list:
        pattern_spans = _find_pattern_spans(texts, whole_matches)
        return [
            list(
                map(
                    _merge_spans,
                    pattern_spans,
                    model.random_spans(texts, min_length, min_ratio),
                )
            )
        ]

    return with_arrow_columns(
        docs,
        sanitize_text(text_col),
        scan_batch,
        "secrets array<struct<kind: string, start: bigint, end: bigint>>",
    )
