"""Compare nearest peers, co-movement and connected components with brute force, using small cells to exercise pruning."""

from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.frames import assert_same_rows, create_df, collect_tuples
from tests.support.samples import week_date
from tierwatch.models import comovement
from tierwatch.models.components import connected_components, find_local_roots
from tierwatch.models.peers import find_nearest_peers
from tierwatch.models.proximity import find_pairs_within_radius
from tierwatch.operators.concentration import Market
from tierwatch.queries.models import similar_ownership


def assert_nearest(actual: list[tuple], shapes: dict[str, np.ndarray]) -> None:
    num_peers = min(5, len(shapes) - 1)
    assert (
        len(actual)
        == len({(stock_id, peer_id) for stock_id, _, peer_id, _ in actual})
        == num_peers * len(shapes)
    )
    matrix = np.array(list(shapes.values()))
    for stock_id, rank_no, peer_id, distance in actual:
        assert peer_id != stock_id
        assert distance == pytest.approx(
            np.linalg.norm(shapes[stock_id] - shapes[peer_id]), abs=1e-9
        )
        assert distance == pytest.approx(
            np.sort(np.linalg.norm(matrix - shapes[stock_id], axis=1))[rank_no],
            abs=1e-9,
        )
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], row[3], row[2]))


@pytest.mark.parametrize(("count", "copies"), [(1, 0), (3, 0), (0, 9), (700, 350)])
def test_nearest_peers_are_exact(spark, count, copies):
    vectors = [
        *np.random.default_rng(1).dirichlet([0.05] * 12 + [1] * 3, count),
        *[np.eye(15)[14]] * copies,
    ]
    shapes = {str(i): vector for i, vector in enumerate(vectors)}
    shapes_df = create_df(spark, "stock_id string, shape array<double>", shapes.items())
    assert_nearest(collect_tuples(find_nearest_peers(shapes_df, cell_size=32)), shapes)


def test_approximate_peers_are_mostly_within_tolerance(spark):
    vectors = np.random.default_rng(6).dirichlet([1] * 15, 2000)
    shapes_df = create_df(
        spark,
        "stock_id string, shape array<double>",
        [(str(i), vector) for i, vector in enumerate(vectors)],
    )
    exact_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[:6] for vector in vectors
    ]
    actual = collect_tuples(find_nearest_peers(shapes_df, cell_size=32, tolerance=0.1))
    ratios = np.array(
        [
            distance / exact_distances[int(stock_id)][rank_no]
            for stock_id, rank_no, _, distance in actual
        ]
    )
    assert (
        len(ratios) == 5 * 2000
        and ratios.max() > 1.001
        and (ratios <= 1.1).mean() >= 0.97
    )


def test_skewed_cell_is_tiled_without_missing_or_duplicate_pairs(spark):
    vectors = dict(zip(map(str, range(200)), np.random.default_rng(2).random((200, 2))))
    points_df = create_df(
        spark, "stock_id string, vector array<double>", vectors.items()
    )
    skewed_df = points_df.withColumns(
        {"reach": F.lit(0.1), "home": F.lit([0]), "visits": F.lit([0, 1])}
    )
    pairs = (
        (a, b, float(np.linalg.norm(vectors[a] - vectors[b])))
        for a in vectors
        for b in vectors
        if a != b
    )
    assert_same_rows(
        collect_tuples(find_pairs_within_radius(skewed_df, tile_size=5)),
        [pair for pair in pairs if pair[2] <= 0.1],
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain = [f"c{i:03}" for i in np.random.default_rng(3).permutation(120)]
    ring = ["r1", "r4", "r2", "r3", "r1"]
    edges = [
        *pairwise(chain),
        *pairwise(ring),
        *((f"h{i:02}", "hub") for i in range(40)),
    ]
    roots_df = connected_components(
        create_df(spark, "low string, high string", map(sorted, edges))
    )
    expected_roots = {"c": "c000", "r": "r1", "h": "h00"}
    non_root_nodes = {node for edge in edges for node in edge} - set(
        expected_roots.values()
    )
    assert_same_rows(
        collect_tuples(roots_df),
        [(node, expected_roots[node[0]]) for node in non_root_nodes],
    )


def test_local_roots_of_shuffled_chains():
    chains = np.split(np.random.default_rng(5).permutation(500), [1, 3, 200])
    roots = find_local_roots(
        500, np.array([edge for chain in chains for edge in pairwise(chain)]).T
    )
    assert all((roots[chain] == chain.min()).all() for chain in chains)


@pytest.mark.parametrize("weeks", [22, 45])
def test_co_movement_finds_all_correlated_pairs(spark, weeks):
    rng = np.random.default_rng(weeks)
    trends = rng.normal(size=(12, weeks))
    deltas = [
        trend + rng.normal(scale=0.33, size=weeks)
        for trend in trends
        for _ in range(20)
    ]
    deltas += [deltas[0]] * 70 + [np.ones(weeks), np.eye(weeks)[0]]
    changes_pdf = pd.DataFrame(
        {f"{i:03}": (20 * delta).round() for i, delta in enumerate(deltas)}
    )
    shares_pdf = 5000 + pd.concat([0 * changes_pdf[:1], changes_pdf]).cumsum()
    rows = [
        (stock_id, week_date(week), int(shares))
        for stock_id in shares_pdf
        for week, shares in enumerate(shares_pdf[stock_id])
    ]
    constant_columns = {
        "shares_400": 0,
        "shares_1000": 0,
        "bucket_shares": 0,
        "total_row_id": 0,
        "published_total": 10_000,
    }
    sums_df = create_df(
        spark, "stock_id string, data_date date, shares_100 bigint", rows
    )
    sums_df = sums_df.withColumns(
        {column: F.lit(value) for column, value in constant_columns.items()}
    )

    active_pdf = changes_pdf.loc[
        :, ((changes_pdf != 0).sum() >= 20) & (changes_pdf.nunique() > 1)
    ]
    correlations = active_pdf.corr("spearman").round(6)
    expected_pairs = [
        (a, b, float(correlations.at[a, b]))
        for a, b in combinations(active_pdf, 2)
        if correlations.at[a, b] >= 0.9
    ]
    degrees = Counter(stock_id for pair in expected_pairs for stock_id in pair[:2])
    groups = {stock_id: {stock_id} for stock_id in degrees}
    for a, b, _ in expected_pairs:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))

    market = Market(sums_df, [week_date(week) for week in range(weeks + 1)])
    approx_pairs = collect_tuples(
        comovement.co_moving_pairs(
            comovement.find_co_movement(market, cell_size=1, miss_rate=0.001)
        )
    )
    assert set(approx_pairs) <= set(expected_pairs) and len(set(approx_pairs)) == len(
        approx_pairs
    ) >= 0.99 * len(expected_pairs)

    exact_result = comovement.find_co_movement(market, cell_size=1)
    assert sum(0.9 <= correlation < 0.91 for *_, correlation in expected_pairs) > 100
    assert_same_rows(
        collect_tuples(comovement.co_moving_pairs(exact_result)), expected_pairs
    )
    assert_same_rows(
        collect_tuples(comovement.co_movement_groups(exact_result)),
        [
            (stock_id, min(group), len(group), degrees[stock_id])
            for stock_id, group in groups.items()
        ],
    )
