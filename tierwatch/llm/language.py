"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 values. Each bit splits the languages into two classes and has its own
naive Bayes classifier over hashed byte n-grams. The predicted language is the one whose codeword minimizes the
loss, with each bit weighted by its measured reliability for that language (the loss-weighted decoding of
Escalera, Pujol and Radeva, 2010). Large Hamming distances between codewords allow for a few misclassified bits.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.batches import (
    with_arrow_columns,
    count_features,
    unique_column_name,
    sanitize_text,
)
from tierwatch.llm.grouping import hash_fraction
from tierwatch.llm.ragged import Ragged
from tierwatch.llm.words import SPACE, normalize_texts
from tierwatch.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_BUCKET_BITS = 16
# One odd hash multiplier per n-gram length.
_NGRAM_HASH_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
# N-gram count at which a text gets half the margin of a long text.
_HALF_CONFIDENCE = 12
# Log-odds that a classifier assigns to a long, typical text.
_TYPICAL_MARGIN = 4.0


def _hash_ngrams(texts: pa.Array) -> Ragged:
    """Hash each n-gram to a bucket. Digits are treated as spaces, and all-space n-grams map to bucket 0."""
    normalized = normalize_texts(texts)
    data = np.append(
        (normalized.values ^ SPACE) * (normalized.values > ord("9")),
        np.zeros(3, np.uint8),
    )
    windows = np.ndarray(len(normalized.values), "<u4", data, strides=(1,)).copy()
    windows[normalized.offsets[1:, None] - np.arange(1, 4)] = 0
    buckets = np.empty((len(windows), len(_NGRAM_HASH_MULTIPLIERS)), np.intp)
    for column, (order, multiplier) in enumerate(_NGRAM_HASH_MULTIPLIERS.items()):
        buckets[:, column] = (windows & np.uint32(256**order - 1)) * np.uint32(
            multiplier
        ) >> (32 - _BUCKET_BITS)
    return Ragged(buckets.ravel(), normalized.offsets * len(_NGRAM_HASH_MULTIPLIERS))


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 row per language: an exhaustive code for up to six, otherwise the best of 200 random codes."""
    if num_languages <= 6:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(num_languages)
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2 - 1, int(10 * np.log2(num_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


@dataclass(frozen=True)
class LanguageModel:
    """ECOC classifier. ``code`` and ``reliability`` have shape (languages, bits); ``weights`` has (bits, buckets)."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log-odds of each bit being +1, with shape (texts, bits)."""
        ngrams = _hash_ngrams(texts)
        sums = np.zeros((len(texts), len(self.weights)))
        for bit, weights in enumerate(self.weights):
            sums[:, bit] = ngrams.reduce(np.add, weights.take(ngrams.values))
        return (
            sums
            / (ngrams.reduce(np.add, ngrams.values > 0) + _HALF_CONFIDENCE)[:, None]
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword."""
        losses = sum(
            np.logaddexp(0, -sign * margins)
            @ (self.reliability * (self.code == sign)).T
            for sign in (1, -1)
        )
        odds = np.exp(-_TYPICAL_MARGIN * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)

    def identify(
        self, texts: pa.Array, min_prob_gap: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language, probability and ambiguity flag (top-two gap below ``min_prob_gap``)."""
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        probs = self.decode(self.margins(texts)) * has_letter[:, None]
        second_prob, top_prob = np.sort(np.pad(probs, ((0, 0), (0, 1))))[:, -2:].T
        predictions = np.where(
            has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        return (
            predictions,
            top_prob,
            ~has_letter | (top_prob - second_prob < min_prob_gap),
        )


def _compute_bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute per-bit log-likelihood ratios, centered between the two classes and scaled to a common margin."""
    frequencies = counts[:, 1:] / np.maximum(
        counts[:, 1:].sum(axis=1, keepdims=True), 1
    )
    smoothed = (
        frequencies + 0.02 * frequencies.sum(axis=0) / max(len(frequencies), 1) + 1e-6
    )
    weights = np.zeros((code.shape[1], counts.shape[1]), np.float32)
    for bit, is_positive in enumerate(code.T > 0):
        log_ratios = np.log(
            smoothed[is_positive].mean(axis=0) / smoothed[~is_positive].mean(axis=0)
        )
        expected_scores = frequencies @ log_ratios
        midpoint = (
            expected_scores[is_positive].min() + expected_scores[~is_positive].max()
        ) / 2
        half_gap = max(
            (expected_scores[is_positive].mean() - expected_scores[~is_positive].mean())
            / 2,
            1e-3,
        )
        weights[bit, 1:] = (
            (log_ratios - midpoint)
            * frequencies.any(axis=0)
            * _TYPICAL_MARGIN
            / half_gap
        )
    return weights


def _estimate_bit_reliability(sample_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's above-chance accuracy on each language's examples, normalized to sum to 1 per language."""
    signs_df = with_arrow_columns(
        sample_df,
        F.col("text"),
        lambda texts: [(model.margins(texts) > 0).tolist()],
        "plus array<boolean>",
    )
    bits_df = signs_df.select("label", F.posexplode("plus").alias("bit", "plus"))
    reliability = np.full(model.code.shape, 0.01)
    for label, bit, positive_rate in (
        bits_df.groupBy("label", "bit").agg(F.avg(F.col("plus").cast("int"))).collect()
    ):
        reliability[label, bit] += max(
            (2 * positive_rate - 1) * model.code[label, bit], 0
        )
    return reliability / reliability.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    examples_per_language: int = 3_000,
) -> LanguageModel:
    """Train a classifier on about ``examples_per_language`` full texts for each language in ``lang_col``.

    Examples are sampled by text hash and deduplicated, so the model is independent of partitioning and duplicates
    count once. Rows with a null language are skipped. If no labelled rows remain, the model has no languages.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled_df = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        sanitize_text(text_col).alias("text"),
    )
    labelled_df = labelled_df.where("lang IS NOT NULL")
    lang_counts = dict(
        sorted(
            labelled_df.groupBy("lang")
            .count()
            .orderBy("lang")
            .limit(MAX_LANGUAGES + 1)
            .collect()
        )
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has more than {MAX_LANGUAGES} different values")
    label = (
        F.array_position(F.lit(list(lang_counts)).cast("array<string>"), F.col("lang"))
        - 1
    ).cast("int")
    fractions = F.lit(
        [examples_per_language / count for count in lang_counts.values()]
    ).cast("array<double>")
    stratified_df = labelled_df.where(hash_fraction("text") < F.get(fractions, label))
    sample_df = materialize(
        stratified_df.select(label.alias("label"), "text").distinct()
    )
    ngram_counts = count_features(
        sample_df,
        lambda texts: _hash_ngrams(texts).values,
        (len(lang_counts), 1 << _BUCKET_BITS),
    )
    code = build_codewords(len(lang_counts))
    model = LanguageModel(
        tuple(lang_counts),
        code,
        _compute_bit_weights(ngram_counts, code),
        np.ones(code.shape),
    )
    return replace(model, reliability=_estimate_bit_reliability(sample_df, model))


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_prob_gap: float = 0.2,
) -> DataFrame:
    """Classify each full text independently, adding ``lang_pred``, its probability ``lang_score``, and ``ambiguous``.

    A text is ambiguous if its top two probabilities differ by less than ``min_prob_gap``; ties resolve to the first
    language by name. Null texts and texts without letters get ``und`` with score 0 and are marked ambiguous, as are
    all texts if the model has no languages. Duplicate rows get the same result.
    """
    schema = "lang_pred string, lang_score double, ambiguous boolean"
    return with_arrow_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: model.identify(texts, min_prob_gap),
        schema,
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_prob_gap: float = 0.2,
) -> DataFrame:
    """Drop the rows that ``identify_language`` marks as ambiguous, leaving the rest unchanged.

    A model with no languages cannot assess ambiguity, so in that case only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(sanitize_text(text_col).rlike(r"\p{L}"))
    flag_col = unique_column_name(docs, "ambiguous")
    flagged_df = with_arrow_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: model.identify(texts, min_prob_gap)[2:],
        f"{flag_col} boolean",
    )
    return flagged_df.where(~F.col(flag_col)).drop(flag_col)
