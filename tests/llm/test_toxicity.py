"""Tests for toxicity scoring on held-out texts and for the index against brute-force search. Insults are synthetic."""

import random
import string

import numpy as np
import pytest

from tests.llm.support import create_documents_df, text
from tests.support.frames import create_df, read_rows, collect_tuples
from tierwatch.llm import queries
from tierwatch.llm.blockmax import BlockMaxIndex
from tierwatch.llm.ragged import Ragged, lengths_to_offsets
from tierwatch.llm.toxicity import score_toxicity, train_toxicity_model

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["blorgface", "snarfwit", "grubnoodle"]


@pytest.mark.parametrize(("scale", "recall"), [("sf0.01", 0.8), ("sf0.1", 0.9)])
def test_precision_recall_and_calibration_on_held_out_documents(
    spark, data_dir, scale, recall
):
    folder = str(data_dir / scale)
    labels = {doc_id: toxic for doc_id, _, toxic in read_rows(folder, "labels")}
    actual = collect_tuples(
        queries.toxicity_scores(spark, folder),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    toxic, score, predicted = np.array(
        [
            (labels[doc_id], *rest)
            for doc_id, held_out, *rest in actual
            if held_out and doc_id in labels
        ]
    ).T
    assert (
        toxic[predicted == 1].mean() >= 0.95 and predicted[toxic == 1].mean() >= recall
    )
    assert (
        score.mean() == pytest.approx(toxic.mean(), abs=0.02)
        and 0 <= score.min()
        and score.max() <= 1
    )


def test_scores_and_evidence_for_edge_case_rows(spark):
    rows = [
        (n, text(n) + (f" {INSULTS[n % 3]}!" if n % 4 == 0 else "")) for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (300, 0),
    ]
    docs_df = create_documents_df(spark, [*rows, rows[0], (300, None), (None, "x")])
    model = train_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    texts = [
        None,
        "",
        text("clean"),
        "SNARFWITS",
        text("long", 100_000) + " grubnoodle",
        "SNARFWITS",
    ]
    actual = collect_tuples(
        score_toxicity(
            create_documents_df(spark, [(None, text) for text in texts]), model
        ),
        "toxicity",
        "evidence",
    )
    assert [round(score) for score, _ in actual] == [0, 0, 0, 1, 1, 1] and actual[
        3
    ] == actual[5]
    assert actual[0][1] == [] and len(actual[3][1]) == 15
    assert all(
        example.toxic and "snarfwit" in rows[example.example_id][1]
        for example in actual[3][1]
    )


def test_toxic_near_duplicates_do_not_bias_benign_words(spark):
    rows = [(n, text(n) + " blorgface" * (n < 20)) for n in range(200)]
    rows += [(n, f"{text('copied', 300)} blorgface {n}") for n in range(200, 300)]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, int("blorgface" in content)) for n, content in rows]
    )
    model = train_toxicity_model(create_documents_df(spark, rows), labels_df)
    scores = collect_tuples(
        score_toxicity(
            create_documents_df(spark, [(1, text("copied", 200)), (2, "blorgface")]),
            model,
        ),
        "toxicity",
    )
    assert [round(score) for (score,) in scores] == [0, 1]


def test_distinguishes_repeated_insults_from_single_mention_regardless_of_document_length(
    spark,
):
    mention_counts = [8 if n % 10 == 0 else int(n % 10 == 1) for n in range(100)]
    rows = [
        (n, text(n, 300) + " blorgface" * count)
        for n, count in enumerate(mention_counts)
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(count > 1)) for n, count in enumerate(mention_counts)],
    )
    model = train_toxicity_model(create_documents_df(spark, rows), labels_df)
    texts = [
        (None, text("new", num_words) + " blorgface" * count)
        for num_words in (300, 50_000)
        for count in (1, 8)
    ]
    scores = collect_tuples(
        score_toxicity(create_documents_df(spark, texts), model), "toxicity"
    )
    assert [round(score) for (score,) in scores] == [0, 1, 0, 1]


def test_detects_rare_insult_among_many_frequent_insults(spark):
    rng = random.Random(0)
    # Random strings simulate a large vocabulary of insults.
    frequent_insults = [
        "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(500)
    ]
    rows = [
        (n, " ".join(rng.sample(frequent_insults, len(frequent_insults))))
        for n in range(20)
    ]
    rows += [(n, text(n, 200) + " snarfwit" * (n < 28)) for n in range(20, 400)]
    model = train_toxicity_model(
        create_documents_df(spark, rows),
        create_df(spark, LABELS_SCHEMA, [(n, int(n < 28)) for n in range(400)]),
    )
    ((score, evidence),) = collect_tuples(
        score_toxicity(create_documents_df(spark, [(1, "snarfwit")]), model),
        "toxicity",
        "evidence",
    )
    assert score > 0.5 and sorted(example.example_id for example in evidence) == list(
        range(20, 28)
    )


def test_empty_training_set_yields_low_toxicity(spark):
    model = train_toxicity_model(
        create_documents_df(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        collect_tuples(
            score_toxicity(create_documents_df(spark, [(1, "blorgface")]), model),
            "toxicity",
        )[0][0]
        < 0.1
    )
    assert score_toxicity(create_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_index_returns_exact_neighbours_and_breaks_ties_by_position(block_size):
    rng = random.Random(block_size)
    matrix = np.zeros((700, 40))
    for vector in matrix:
        vector[rng.choices(range(40), range(40, 0, -1), k=rng.randint(1, 4))] = 1
        vector *= rng.choices([1, 2], k=40)
        vector /= np.linalg.norm(vector)
    indexed_vectors = matrix[:600]
    query_vectors = matrix[600:]
    terms = Ragged(
        indexed_vectors.nonzero()[1],
        lengths_to_offsets(np.count_nonzero(indexed_vectors, axis=1)),
    )
    index = BlockMaxIndex(terms, indexed_vectors[indexed_vectors > 0], 40, block_size)
    for query in query_vectors:
        cosines = (indexed_vectors @ query).round(9)
        expected = [
            position
            for position in np.argsort(-cosines, kind="stable")[:7]
            if cosines[position]
        ]
        actual, actual_cosines = index.nearest(query.nonzero()[0], query[query > 0], 7)
        assert actual.tolist() == expected and actual_cosines == pytest.approx(
            cosines[expected]
        )
