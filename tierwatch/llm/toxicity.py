"""Toxicity scoring by exact k-nearest-neighbour search over labelled examples, using TF-IDF cosine similarity.

Toxicity depends on a few words, so neighbours over the full vocabulary would only share a topic. Features are
therefore limited to terms associated with the toxic label, selected by a likelihood-ratio test. Terms include words
and stems, so inflected forms match. Votes are weighted by similarity. Cosine similarity cannot distinguish an isolated
mention from sustained abuse, so neighbours with a similar term density get more weight. A logistic curve fitted to
leave-one-out votes calibrates the toxic vote share to a probability. The neighbours are returned as evidence.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwatch.llm.batches import (
    with_arrow_columns,
    iter_chunk_slices,
    count_features,
    sanitize_text,
)
from tierwatch.llm.blockmax import BlockMaxIndex
from tierwatch.llm.grouping import bounded_sample
from tierwatch.llm.ragged import Ragged, lengths_to_offsets
from tierwatch.llm.words import HashPrefilter, Words, mix64
from tierwatch.storage import materialize

_STEM_BYTES = range(4, 9)
_TERMS_PER_WORD = 1 + len(_STEM_BYTES)
# Per-document cap on term frequency during feature selection, so one document alone cannot qualify a term.
_MAX_TERM_FREQUENCY = 4
# Minimum G statistic for selecting a term. About 1 in 16,000 terms reaches it by chance.
_MIN_G_STATISTIC = 16.0
# Minimum toxic-to-clean frequency ratio, needed because even a weak association is significant in a large sample.
_MIN_LIFT = 4
# Smoothing weight added to every vote's denominator to limit the influence of a few distant neighbours.
_ABSTENTION = 0.5
# Density is measured over the densest window of this many words, so surrounding clean text does not dilute it.
_PASSAGE_WORDS = 400
_EVIDENCE_SCHEMA = "array<struct<example_id: bigint, toxic: boolean, cosine: double>>"


def _hash_terms(texts: pa.Array) -> Ragged:
    """Hash each word and its prefix stems, using 0 where the word is shorter than the stem."""
    words = Words.alphanumeric(texts)
    stems = [
        mix64(words.heads(width)) * (words.lengths >= width) for width in _STEM_BYTES
    ]
    return Ragged(
        np.column_stack([words.hashes().values, *stems]).ravel(),
        words.offsets * _TERMS_PER_WORD,
    )


class Vectors(NamedTuple):
    """Sparse TF-IDF vectors: the term ids, L2-normalized weights and term density of each text."""

    terms: Ragged
    weights: Ragged
    densities: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Vectors":
        """Build vectors from the table's ``terms``, ``weights`` and ``densities`` columns."""
        terms, weights = (
            Ragged.of_lists(table[name].combine_chunks())
            for name in ("terms", "weights")
        )
        return cls(terms, weights, table["densities"].to_numpy())


class Vocabulary:
    """Maps the selected terms to ids and counts their occurrences in texts."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = np.sort(hashes.view(np.uint64))
        self._sieve = HashPrefilter(hashes)

    def __len__(self) -> int:
        return len(self._hashes)

    def find(self, texts: pa.Array) -> tuple[Ragged, np.ndarray, np.ndarray]:
        """Return the matched term ids per text, each match's word position in the batch, and word counts per text."""
        terms = _hash_terms(texts)
        candidates = np.flatnonzero(self._sieve.passes(terms.values))
        term_ids = np.searchsorted(self._hashes, terms.values[candidates]).clip(
            max=len(self) - 1
        )
        is_match = self._hashes[term_ids] == terms.values[candidates]
        hits = Ragged(
            term_ids[is_match], np.searchsorted(candidates[is_match], terms.offsets)
        )
        return (
            hits,
            candidates[is_match] // _TERMS_PER_WORD,
            terms.lengths // _TERMS_PER_WORD,
        )

    def vectors(self, texts: pa.Array, idf: np.ndarray) -> Vectors:
        """Compute L2-normalized ``(1 + ln count) * idf`` weights and densities (peak window IDF sum / sqrt(length))."""
        hits, positions, n_words = self.find(texts)
        doc_term_keys, counts = np.unique(
            hits.owners << 32 | hits.values, return_counts=True
        )
        terms = Ragged(
            doc_term_keys & 0xFFFFFFFF,
            np.searchsorted(doc_term_keys >> 32, np.arange(len(texts) + 1)),
        )
        weights = (1 + np.log(counts)) * idf[terms.values]
        weights /= np.sqrt(terms.reduce(np.add, weights**2))[terms.owners]
        # Integers keep the cumulative sum exact, so a text's density does not depend on earlier texts in the batch.
        cumulative_idf = lengths_to_offsets(
            np.rint(100 * idf[hits.values]).astype(np.int64)
        )
        window_ends = np.minimum(
            np.searchsorted(positions, positions + _PASSAGE_WORDS),
            hits.offsets[1:][hits.owners],
        )
        max_idf_sums = hits.reduce(
            np.maximum, cumulative_idf[window_ends] - cumulative_idf[:-1]
        )
        return Vectors(
            terms,
            Ragged(weights, terms.offsets),
            max_idf_sums / np.sqrt(n_words.clip(1, _PASSAGE_WORDS)),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed training examples with their ``ids``, labels and densities, plus the calibration intercept and slope."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    ids: np.ndarray
    toxic: np.ndarray
    densities: np.ndarray
    neighbours: int
    calibration: tuple[float, float] = (-3.0, 6.0)

    def vote(self, indices: np.ndarray, cosines: np.ndarray, density: float) -> float:
        """Return the weighted toxic vote share of the neighbours at ``indices``.

        Their total weight is the sum of squared cosine similarities. Within that total, a neighbour with twice or
        half the text's density gets a quarter of the relative weight.
        """
        similarity = cosines**2
        density_ratios = self.densities[indices] / density
        weights = similarity * np.minimum(density_ratios, 1 / density_ratios) ** 2
        if not weights.any():
            return 0.0
        return (
            np.average(self.toxic[indices], weights=weights)
            * similarity.sum()
            / (similarity.sum() + _ABSTENTION)
        )

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, list]:
        """Return the toxicity probability and nearest neighbours of each text."""
        terms, weights, densities = self.vocabulary.vectors(texts, self.idf)
        vote_shares = np.zeros(len(texts))
        evidence = [[]] * len(texts)
        for row in np.flatnonzero(terms.lengths):
            indices, cosines = self.index.nearest(
                terms[row], weights[row], self.neighbours
            )
            vote_shares[row] = self.vote(indices, cosines, densities[row])
            evidence[row] = list(
                zip(
                    self.ids[indices].tolist(),
                    self.toxic[indices].tolist(),
                    cosines.tolist(),
                )
            )
        intercept, slope = self.calibration
        return 1 / (1 + np.exp(-intercept - slope * vote_shares)), evidence


def _g_statistic(
    toxic_count: Column, clean_count: Column, toxic_total: Column, clean_total: Column
) -> Column:
    """Return the G statistic (twice the log-likelihood ratio) for a test of independence between term and label."""

    def loglik(*cells: Column) -> Column:
        return sum(
            F.when(cell > 0, cell * F.log(cell / sum(cells))).otherwise(0)
            for cell in cells
        )

    return 2 * (
        loglik(toxic_count, clean_count)
        + loglik(toxic_total - toxic_count, clean_total - clean_count)
        - loglik(toxic_total, clean_total)
    )


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts and deduplicate by label and MinHash, which removes most near-duplicates.

    Otherwise every word in a heavily duplicated text would appear to predict its label.
    """

    def compute_minhash(chunk: pa.Array) -> list:
        shingles = Words.between_white_space(chunk).shingles(5)
        return [shingles.reduce(np.minimum, shingles.values.view(np.int64))]

    sampled_labels = bounded_sample(
        labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic")),
        max_examples,
        "id",
    )
    labelled = (
        texts.join(F.broadcast(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    labelled = materialize(
        with_arrow_columns(labelled, F.col("text"), compute_minhash, "family bigint")
    )
    deduplicated_ids = (
        labelled.groupBy("family", "toxic").agg(F.min("id").alias("id")).select("id")
    )
    return labelled.join(F.broadcast(materialize(deduplicated_ids)), "id").drop(
        "family"
    )


def _select_vocabulary(examples: DataFrame) -> Vocabulary:
    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["toxic"].to_numpy(zero_copy_only=False)
            for chunk in iter_chunk_slices(batch["text"], 1 << 20):
                terms = _hash_terms(batch["text"][chunk]).distinct(_MAX_TERM_FREQUENCY)
                for label in (False, True):
                    mask = (labels[chunk][terms.owners] == label) & (terms.values != 0)
                    hashes, counts = np.unique(
                        terms.values[mask].view(np.int64), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "term": hashes,
                            "toxic": counts * label,
                            "clean": counts * (not label),
                        }
                    )

    partial_counts = examples.select("toxic", "text").mapInArrow(
        count_terms, "term bigint, toxic bigint, clean bigint"
    )
    sums = [F.sum(name).cast("double").alias(name) for name in ("toxic", "clean")]
    term_counts = materialize(partial_counts.groupBy("term").agg(*sums))
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    toxic_total, clean_total = (
        F.lit(total or 0.0) for total in term_counts.agg(*sums).first()
    )
    is_candidate = (toxic_count > _MAX_TERM_FREQUENCY) & (
        toxic_count * clean_total >= _MIN_LIFT * clean_count * toxic_total
    )
    g_statistic = _g_statistic(toxic_count, clean_count, toxic_total, clean_total)
    selected_terms = term_counts.where(
        is_candidate & (g_statistic >= _MIN_G_STATISTIC)
    ).select("term")
    return Vocabulary(selected_terms.toArrow()["term"].to_numpy())


def _compute_idf(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute each term's smoothed IDF over ``texts``. An extra feature in every text provides the document count."""

    def extract_features(chunk: pa.Array) -> np.ndarray:
        return np.append(
            vocabulary.find(chunk)[0].distinct().values,
            np.full(len(chunk), len(vocabulary)),
        )

    (counts,) = count_features(
        texts.withColumn("label", F.lit(0)), extract_features, (1, len(vocabulary) + 1)
    )
    return 1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))


def _calibrate(vectors: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Fit Platt scaling to leave-one-out votes, with a weak prior centred on the default calibration."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, weights, densities = Vectors.of(pa.table(batch))
            ids = batch["id"].to_numpy()
            vote_shares = np.zeros(len(batch))
            for row in np.flatnonzero(terms.lengths):
                indices, cosines = model.index.nearest(
                    terms[row], weights[row], model.neighbours + 1
                )
                non_self = np.flatnonzero(model.ids[indices] != ids[row])[
                    : model.neighbours
                ]
                vote_shares[row] = model.vote(
                    indices[non_self], cosines[non_self], densities[row]
                )
            yield pa.record_batch(
                {"share": vote_shares.round(3), "toxic": batch["toxic"]}
            )

    votes = vectors.mapInArrow(score_leave_one_out, "share double, toxic boolean")
    bins = votes.groupBy("share").agg(F.count_if("toxic"), F.count("*")).collect()
    shares, toxic_counts, counts = np.array(sorted(bins), float).reshape(-1, 3).T
    features = np.column_stack([np.ones(len(shares)), shares])
    prior = np.array(model.calibration)
    reg_param = 0.1
    # Use an upper bound on the Hessian: this converges more slowly than Newton's method but cannot overshoot.
    step = np.linalg.inv((features.T * counts) @ features / 4 + reg_param * np.eye(2))
    coefs = prior
    for _ in range(2_000):
        expected = counts / (1 + np.exp(-features @ coefs))
        coefs = coefs + step @ (
            features.T @ (toxic_counts - expected) - reg_param * (coefs - prior)
        )
    return tuple(coefs.tolist())


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    neighbours: int = 15,
    max_examples: int = 30_000,
) -> ToxicityModel:
    """Train on up to ``max_examples`` documents labelled 0 or 1 in ``labels``, sampled by a hash of the integer id.

    IDF is computed over all of ``docs``. Every term associated with the toxic label is kept, so model size is bounded
    only by the examples. Labels with a null id, a null value or no matching document are ignored. Rows sharing an id
    form one example, which is toxic if any of its labels is, and duplicate texts count once. With no examples, every
    text scores 0.05.
    """
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), sanitize_text(text_col).alias("text")
    )
    doc_labels = labels.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).cast("boolean").alias("toxic"),
    )
    examples = _sample_training_examples(texts, doc_labels, max_examples)
    vocabulary = _select_vocabulary(examples)
    idf = _compute_idf(texts, vocabulary)

    def vectorize(chunk: pa.Array) -> tuple:
        terms, weights, densities = vocabulary.vectors(chunk, idf)
        return terms.to_lists(), weights.to_lists(), densities

    vectors = with_arrow_columns(
        examples,
        F.col("text"),
        vectorize,
        "terms array<int>, weights array<double>, densities double",
    )
    vectors = materialize(vectors.drop("text"))
    # Sort by highest-weighted term so similar examples share blocks, keeping the upper bounds of other blocks low.
    top_term = F.expr(
        "get(terms, array_position(weights, array_max(weights)) - 1) AS heaviest"
    )
    table = vectors.where("size(terms) > 0").select("*", top_term).toArrow()
    table = table.sort_by([("heaviest", "ascending"), ("id", "ascending")])
    terms, weights, densities = Vectors.of(table)
    index = BlockMaxIndex(terms, weights.values, len(vocabulary))
    ids = table["id"].to_numpy()
    toxic = table["toxic"].to_numpy()
    model = ToxicityModel(vocabulary, idf, index, ids, toxic, densities, neighbours)
    return replace(model, calibration=_calibrate(vectors, model))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` probability and ``evidence``: the nearest examples with their labels and cosine similarities.

    The score depends only on the full text, so duplicate rows get identical scores. A text that shares no terms with
    any example, including null or empty text, gets no evidence and the lowest score. Ties in similarity are broken
    by index order.
    """
    return with_arrow_columns(
        docs,
        sanitize_text(text_col),
        model.judge,
        f"toxicity double, evidence {_EVIDENCE_SCHEMA}",
    )
