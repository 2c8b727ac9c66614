"""Find pairs and groups of securities whose large-holder changes have a high Spearman correlation.

The default search is exact but avoids an all-pairs comparison:

1. A security's ranked weekly changes, centred and normalised, form a unit vector. Two securities have a
   correlation of at least ``c`` if and only if the squared distance between their vectors is at most ``2 (1 - c)``.
2. A week where their signs differ contributes at least the sum of their two squares to the squared distance.
3. So if the weeks are split into ``m`` blocks, then in some block one vector's squares, summed over the weeks
   where the signs differ, are at most ``(1 - c) / m``. This is the sign-flip budget (``allowance``).
4. In each block, a vector is indexed by its sign signature (``home``) and probes every signature reachable by
   flipping signs within the budget (``visits``). By 3, one vector of every correlated pair probes the other's cell.

Signatures get longer as the market grows, which keeps the number of securities per cell stable but increases
the probes per vector. If rare false negatives are acceptable, banded random-hyperplane locality-sensitive hashing
(LSH; Charikar, 2002) replaces these steps and scales almost linearly with the market. Correlations stay exact.
"""

from math import acos, ceil, log, log2, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwatch.functions.percents import CHANGE_DECIMALS
from tierwatch.models.components import connected_components, find_local_roots
from tierwatch.models.matrices import as_matrix
from tierwatch.models.proximity import cogroup_by_tile
from tierwatch.operators.concentration import Market
from tierwatch.operators.joins import salted_join
from tierwatch.storage import materialize

# Shorter blocks add more probes than their smaller sign-flip budget saves.
_MIN_BLOCK_WEEKS = 10
_MAX_SIGNATURE_BITS = 24
# Random hyperplanes are not orthogonal, so it takes more than one to halve a cell.
_PLANES_PER_HALVING = 1.3
_COPIES_PER_TASK = 64


def _correlation_lower_bound(min_correlation: float) -> float:
    """Return a strict lower bound on the correlations that round to ``min_correlation`` at six decimals."""
    return min_correlation - 10.0**-CHANGE_DECIMALS


def _find_correlated_pairs(
    queries: pa.Table, index_points: pa.Table, min_correlation: float
) -> tuple[np.ndarray, ...]:
    """Return a tile's correlated pairs: query rows, index rows, correlations and whether the query has the lower ID."""
    ranks = as_matrix(queries["ranks"]), as_matrix(index_points["ranks"])
    query_vectors, index_vectors = (
        side / np.linalg.norm(side, axis=1, keepdims=True) for side in ranks
    )
    similarities = query_vectors @ index_vectors.T
    candidates = np.argwhere(similarities > _correlation_lower_bound(min_correlation))
    correlations = similarities[*candidates.T].round(CHANGE_DECIMALS)
    rows, columns = candidates[correlations >= min_correlation].T
    is_lower_id = pc.less(
        queries["stock_id"].take(rows), index_points["stock_id"].take(columns)
    ).to_numpy()
    return rows, columns, correlations[correlations >= min_correlation], is_lower_id


class _SignLSH(NamedTuple):
    """Exact multi-probe search over ``blocks`` blocks of ``signs`` weeks each.

    A cell ID is the block number followed by one sign bit per week.
    """

    min_correlation: float
    signs: int
    blocks: int

    def points(self, rankings: DataFrame) -> DataFrame:
        """Add the flip budget in squared integer ranks (``allowance``), index cells (``home``) and probes (``visits``)."""
        budget_fraction = (
            1 - _correlation_lower_bound(self.min_correlation)
        ) / self.blocks
        flip_budget = F.expr(
            f"floor({budget_fraction!r}d * aggregate(ranks, 0L, (total, r) -> total + r * r))"
        )
        # Branch on each week: keep its sign, or flip it if the budget allows. The path with no flips stays first.
        paths = F.expr(
            f"""transform(sequence(0, {self.blocks - 1}), block -> aggregate(
            slice(ranks, block * {self.signs} + 1, {self.signs}),
            array(named_struct('cell', bigint(block), 'spent', 0L)),
            (paths, r) -> concat(
                transform(paths, p -> named_struct('cell', 2 * p.cell + int(r >= 0), 'spent', p.spent)),
                transform(filter(paths, p -> p.spent + r * r <= allowance),
                          p -> named_struct('cell', 2 * p.cell + int(r < 0), 'spent', p.spent + r * r)))))"""
        )
        return (
            rankings.withColumnRenamed("ranking", "stock_id")
            .withColumn("allowance", F.explode(F.array(flip_budget)))
            .withColumn("paths", paths)
            .selectExpr(
                "* EXCEPT (paths)",
                "transform(paths, p -> p[0].cell) AS home",
                "flatten(paths).cell AS visits",
            )
        )

    def links(
        self, queries: pa.Table, index_points: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a tile's correlated pairs as query rows, index rows and correlations.

        A pair can collide in several blocks and in both directions. To emit it exactly once, keep it only in its
        first block and, if it collides in both directions there, only when the query has the lower stock ID.
        """
        rows, columns, correlations, is_lower_id = _find_correlated_pairs(
            queries, index_points, self.min_correlation
        )
        ranks = as_matrix(queries["ranks"]), as_matrix(index_points["ranks"])

        def check_probe_directions(block: int) -> tuple[np.ndarray, np.ndarray]:
            budgets = [
                queries["allowance"].to_numpy()[rows],
                index_points["allowance"].to_numpy()[columns],
            ]
            for week in range(block * self.signs, (block + 1) * self.signs):
                pair_ranks = np.stack([ranks[0][rows, week], ranks[1][columns, week]])
                budgets = budgets - pair_ranks**2 * (
                    (pair_ranks[0] < 0) != (pair_ranks[1] < 0)
                )
            return budgets[0] >= 0, budgets[1] >= 0

        current_block = queries["cell"][0].as_py() >> self.signs
        keep_mask = is_lower_id | ~check_probe_directions(current_block)[1]
        for block in range(current_block):
            keep_mask &= ~np.logical_or(*check_probe_directions(block))
        return rows[keep_mask], columns[keep_mask], correlations[keep_mask]


class _BandSearch(NamedTuple):
    """Banded random-hyperplane LSH, with ``planes`` of shape (bands, bits, weeks).

    A cell ID is the band number followed by one sign bit per hyperplane.
    """

    min_correlation: float
    planes: np.ndarray

    @classmethod
    def plan(
        cls, min_correlation: float, miss_rate: float, bits: int, weeks: int
    ) -> "_BandSearch":
        """Build a search with enough bands to miss a pair at the threshold with probability at most ``miss_rate``.

        Hyperplane coefficients are rounded to integers so that dot products are exact.
        """
        collision_prob = (
            1 - acos(max(_correlation_lower_bound(min_correlation), -0.99)) / pi
        ) ** bits
        bands = ceil(log(miss_rate) / log(1 - collision_prob))
        return cls(
            min_correlation,
            np.random.default_rng(0)
            .normal(scale=1000, size=(bands, bits, weeks))
            .round(),
        )

    def points(self, rankings: DataFrame) -> DataFrame:
        """Hash each ranking to one cell per band, used for both indexing (``home``) and probing (``visits``)."""

        @F.arrow_udf("array<bigint>")
        def hash_to_cells(ranks: pa.Array) -> pa.Array:
            band_cells = np.column_stack(
                [
                    self._cells(as_matrix(ranks), band)
                    for band in range(len(self.planes))
                ]
            )
            return pa.FixedSizeListArray.from_arrays(
                band_cells.ravel(), len(self.planes)
            ).cast(pa.list_(pa.int64()))

        hashed = rankings.withColumnRenamed("ranking", "stock_id").withColumn(
            "home", hash_to_cells("ranks")
        )
        return hashed.withColumn("visits", F.col("home"))

    def links(
        self, queries: pa.Table, index_points: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return pairs as ``_SignLSH.links`` does, keeping each only in the first band where it collides."""
        rows, columns, correlations, keep_mask = _find_correlated_pairs(
            queries, index_points, self.min_correlation
        )
        ranks = as_matrix(queries["ranks"]), as_matrix(index_points["ranks"])
        for band in range(queries["cell"][0].as_py() >> self.planes.shape[1]):
            keep_mask = keep_mask & (
                self._cells(ranks[0], band)[rows]
                != self._cells(ranks[1], band)[columns]
            )
        return rows[keep_mask], columns[keep_mask], correlations[keep_mask]

    def _cells(self, ranks: np.ndarray, band: int) -> np.ndarray:
        bits = self.planes.shape[1]
        return (ranks @ self.planes[band].T >= 0) @ (
            1 << np.arange(bits)
        ) | band << bits


class CoMovement(NamedTuple):
    """A correlation search over distinct weekly rank vectors, each identified by its lowest stock ID.

    Identical rankings are deduplicated, so each is searched only once. ``members`` has columns
    ``stock_id, ranking, copies`` and ``rankings`` has columns ``ranks, ranking, copies``.
    """

    members: DataFrame
    rankings: DataFrame
    search: _SignLSH | _BandSearch


def _ranked_changes(market: Market, min_moves: int) -> DataFrame:
    """Compute each security's ``ranks``: per week, the number of smaller changes minus the number of larger ones.

    This equals twice the centred average rank and is always an integer. Missing changes are treated as 0.
    """
    changes_by_date = F.map_from_entries(F.collect_list(F.struct("date_no", "change")))
    return (
        market.changes()
        .where("change <> 0")
        .groupBy("stock_id")
        .agg(changes_by_date.alias("moves"))
        .where(F.size("moves") >= min_moves)
        .withColumn(
            "changes",
            F.expr(
                f"transform(sequence(2, {len(market.dates)}), n -> coalesce(moves[n], 0d))"
            ),
        )
        .selectExpr(
            "stock_id",
            "changes",
            "sort_array(changes) AS up",
            "sort_array(changes, false) AS down",
        )
        .where("array_min(changes) < array_max(changes)")
        .selectExpr(
            "stock_id",
            "transform(changes, x -> array_position(up, x) - array_position(down, x)) AS ranks",
        )
    )


def find_co_movement(
    market: Market,
    min_correlation: float = 0.9,
    min_moves: int = 20,
    cell_size: int = 256,
    miss_rate: float = 0,
) -> CoMovement:
    """Prepare a search for pairs of securities with a correlation of at least ``min_correlation``.

    Only securities with at least ``min_moves`` non-zero changes are included. ``miss_rate`` is the false negative
    rate for pairs at the threshold; more strongly correlated pairs are missed less often.
    """
    ranked = materialize(_ranked_changes(market, min_moves))
    deduplicated = ranked.groupBy("ranks").agg(
        F.min("stock_id").alias("ranking"), F.count("*").alias("copies")
    )
    rankings = materialize(deduplicated)
    weeks = max(len(market.dates) - 1, 1)
    target_bits = max(log2(1 + rankings.count() / cell_size), 1)
    if miss_rate:
        search = _BandSearch.plan(
            min_correlation, miss_rate, round(_PLANES_PER_HALVING * target_bits), weeks
        )
    else:
        sign_bits = min(int(target_bits), weeks, _MAX_SIGNATURE_BITS)
        search = _SignLSH(
            min_correlation,
            sign_bits,
            blocks=max(1, weeks // max(sign_bits, _MIN_BLOCK_WEEKS)),
        )
    members = salted_join(ranked, rankings, ["ranks"]).select(
        "stock_id", "ranking", "copies"
    )
    return CoMovement(materialize(members), rankings, search)


def co_moving_pairs(co_movement: CoMovement) -> DataFrame:
    """Return ``stock_id_a, stock_id_b, correlation`` for each correlated pair, with the lower stock ID first.

    Securities that share a ranking are all perfectly correlated, so their pairs are output rows, not candidates
    to prune. Both sides are salted to spread this expansion across tasks.
    """
    members, rankings, search = co_movement

    def list_links(queries: pa.Table, index_points: pa.Table) -> list:
        rows, columns, correlations = search.links(queries, index_points)
        sides = ((queries, rows), (index_points, columns))
        return [
            *(
                side[name].take(indices)
                for side, indices in sides
                for name in ("stock_id", "copies")
            ),
            correlations,
        ]

    def join_members(links: DataFrame, ranking_col: str, member_col: str) -> DataFrame:
        num_salts_sql = f"ceil({ranking_col}_copies / {_COPIES_PER_TASK})"
        salted_members = members.toDF(
            member_col, ranking_col, f"{ranking_col}_copies"
        ).selectExpr(
            member_col,
            ranking_col,
            f"pmod(xxhash64({member_col}), {num_salts_sql}) AS part",
        )
        replicated_links = links.withColumn(
            "part", F.expr(f"explode(sequence(0, {num_salts_sql} - 1))")
        )
        return salted_join(
            replicated_links, salted_members, [ranking_col, "part"]
        ).drop("part")

    schema = "one string, one_copies bigint, other string, other_copies bigint, correlation double"
    self_links = rankings.where("copies > 1").selectExpr(
        "ranking", "copies", "ranking", "copies", "1d"
    )
    links = materialize(
        cogroup_by_tile(search.points(rankings), list_links, schema).union(self_links)
    )
    return (
        join_members(join_members(links, "one", "a"), "other", "b")
        .where("one <> other OR a < b")
        .selectExpr(
            "least(a, b) AS stock_id_a", "greatest(a, b) AS stock_id_b", "correlation"
        )
    )


def co_movement_groups(co_movement: CoMovement) -> DataFrame:
    """Return each linked security with its group ID (the group's lowest stock ID), group size and link count.

    Large groups have too many pairs to shuffle, so pairs are pre-aggregated within each tile. A tile emits one row
    per ranking: the number of securities linked to it in that tile, and its local component root.
    """
    members, rankings, search = co_movement

    def aggregate_tile(queries: pa.Table, index_points: pa.Table) -> list:
        rows, columns, _ = search.links(queries, index_points)
        points = pa.concat_tables(
            side.select(["stock_id", "copies"]) for side in (queries, index_points)
        )
        endpoints = np.stack([rows, len(queries) + columns])
        degrees = np.bincount(
            endpoints.ravel(),
            points["copies"].to_numpy()[endpoints[::-1].ravel()],
            len(points),
        )
        linked = np.flatnonzero(degrees)
        ids = points["stock_id"]
        return [
            ids.take(linked),
            ids.take(find_local_roots(len(points), endpoints)[linked]),
            degrees[linked].astype(np.int64),
        ]

    schema = "ranking string, root string, others bigint"
    tiles = materialize(
        cogroup_by_tile(search.points(rankings), aggregate_tile, schema)
    )
    edges = tiles.selectExpr(
        "least(ranking, root) AS low", "greatest(ranking, root) AS high"
    ).where("low < high")
    nodes = materialize(
        rankings.join(
            tiles.groupBy("ranking").agg(F.sum("others").alias("others")),
            "ranking",
            "left",
        )
        .withColumn("link_count", F.expr("zeroifnull(others) + copies - 1"))
        .where("link_count > 0")
        .join(
            connected_components(edges.distinct()).toDF("ranking", "root"),
            "ranking",
            "left",
        )
        .selectExpr(
            "ranking", "copies", "link_count", "coalesce(root, ranking) AS group_id"
        )
    )
    groups = salted_join(
        nodes,
        nodes.groupBy("group_id").agg(F.sum("copies").alias("group_size")),
        ["group_id"],
    )
    group_members = salted_join(members.drop("copies"), groups, ["ranking"])
    return group_members.select("stock_id", "group_id", "group_size", "link_count")
