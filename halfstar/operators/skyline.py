"""Skyline (Pareto front) queries: find the rows that no other row dominates.

Rows with equal criteria are collapsed into one weighted point. A grid splits each axis at its
quantiles and counts the points per cell. A whole cell is pruned once enough points lie in cells
that are higher on every axis. The remaining points are packed into tiles of bounded size and
pruned within each tile. This repeats, with the grid refitted, as long as each pass at least halves
the point count. Finally, each tile is compared only with tiles whose cells are at least as high on
every axis.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import is_finite, sum_columns
from halfstar.operators.quantiles import bucket_index
from halfstar.operators.skew import attach
from halfstar.session import get_shuffle_partitions
from halfstar.sources.scratch import materialize, materialize_with_metrics

# Bounds driver memory: the driver handles one row per cell and one per pair of cells.
MAX_CELLS = 4096

TILE_POINTS = 2_000


def skyline(
    rows: DataFrame,
    maximize: Sequence[str] = (),
    minimize: Sequence[str] = (),
    max_beaten_by: int = 0,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return the rows dominated by at most `max_beaten_by` others, with the count as `n_beaten_by`.

    A row dominates another if it is at least as good on every criterion and strictly better on one.
    Criteria are numeric columns, compared as doubles. Equal rows do not dominate each other, and
    each counts separately against a row they dominate. Rows with a null, NaN or infinite criterion
    are excluded. `rows` is scanned twice, so it should be materialized. `tile_points` controls the
    task size and does not affect the result.
    """
    signed_criteria = [
        *(f"0D + `{name}`" for name in maximize),
        *(f"0D - `{name}`" for name in minimize),
    ]
    if not signed_criteria:
        raise ValueError("Give at least one criterion")
    counter = _DominanceCounter(
        [f"x{i}" for i in range(len(signed_criteria))], max_beaten_by, tile_points
    )
    valid_rows = rows.filter(is_finite(*maximize, *minimize))
    points, metrics = materialize_with_metrics(
        valid_rows.groupBy(*map(F.expr, signed_criteria))
        .count()
        .toDF(*counter.axes, "weight"),
        n="count(1)",
    )
    n_before = math.inf
    while tile_points < metrics["n"] <= n_before / 2:
        n_before = metrics["n"]
        points, metrics = materialize_with_metrics(counter.heats(points), n="count(1)")
    # Encode each point as a string to get a single join key that can be salted.
    skyline_points = counter.final(points, metrics["n"]).selectExpr(
        f"string(array({', '.join(counter.axes)})) AS _point", "n_beaten_by"
    )
    keyed_rows = valid_rows.selectExpr(
        "*", f"string(array({', '.join(signed_criteria)})) AS _point"
    )
    return attach(keyed_rows, "inner", _point=materialize(skyline_points)).drop(
        "_point"
    )


@dataclass(frozen=True)
class Grid:
    """The unpruned grid cells and the `tiles` that hold their points.

    Cell i has grid coordinates `places[i]` and `n_tiles[i]` tiles, numbered consecutively across
    cells. A tile's `points` column is a flat array of point coordinates and weights.
    """

    places: np.ndarray
    n_tiles: np.ndarray
    tiles: DataFrame

    @staticmethod
    def of(
        points: DataFrame, n_cells: int, max_beaten_by: int, tile_points: int
    ) -> "Grid":
        """Build a grid of at most `n_cells` cells over the columns of `points` before `weight`."""
        axes = points.columns[: points.columns.index("weight")]
        n_bins = max(int(n_cells ** (1 / len(axes)) + 1e-9), 1)
        quantiles = points.approxQuantile(
            axes, [step / n_bins for step in range(n_bins)], 0.1 / n_bins
        )
        edges = [sorted(set(axis_quantiles[1:])) for axis_quantiles in quantiles]
        shape = [len(axis_edges) + 1 for axis_edges in edges]
        cell_id = F.lit(0)
        for axis, axis_edges in zip(axes, edges):
            cell_id = cell_id * (len(axis_edges) + 1) + bucket_index(axis, axis_edges)
        binned = points.withColumn("cell", cell_id)
        sizes, dominating_weights = np.zeros((2, *shape), np.int64)
        for cell, *totals in (
            binned.groupBy("cell").agg(F.count("*"), F.sum("weight")).collect()
        ):
            sizes.flat[cell], dominating_weights.flat[cell] = totals
        # Replace each cell's weight with the total weight of the cells higher on every axis.
        for axis in range(len(axes)):
            dominating_weights = dominating_weights.sum(
                axis, keepdims=True
            ) - dominating_weights.cumsum(axis)

        n_tiles = np.where(
            dominating_weights > max_beaten_by, 0, -(-sizes // tile_points)
        )
        tile_offsets = F.expr(f"array(0, {', '.join(map(str, n_tiles.cumsum()))})")
        first_tile = tile_offsets[F.col("cell")]
        n_cell_tiles = F.nullifzero(tile_offsets[F.col("cell") + 1] - first_tile)
        points_sql = (
            f"flatten(collect_list(array({', '.join(axes)}, double(weight)))) AS points"
        )
        tiles = (
            binned.withColumn(
                "tile", first_tile + F.pmod(F.xxhash64(*axes), n_cell_tiles)
            )
            .filter("tile IS NOT NULL")
            .groupBy("tile")
            .agg(F.expr(points_sql))
        )
        return Grid(np.argwhere(n_tiles), n_tiles[n_tiles > 0], tiles)

    def meetings(self) -> DataFrame:
        """Return the (`tile`, `rival`) pairs to compare, including each tile with itself.

        A tile is paired with every tile whose cell is at least as high on every axis.
        """
        spark = self.tiles.sparkSession
        last_tiles = self.n_tiles.cumsum() - 1
        cell_pairs = np.nonzero((self.places[:, None] <= self.places).all(axis=2))
        tile_bounds = [
            bound[cells]
            for cells in cell_pairs
            for bound in (last_tiles - self.n_tiles + 1, last_tiles)
        ]
        return (
            spark.createDataFrame(
                pa.table(tile_bounds, ["first", "last", "first_rival", "last_rival"])
            )
            .selectExpr(
                "explode(sequence(first, last)) AS tile", "first_rival", "last_rival"
            )
            .repartition(get_shuffle_partitions(spark), "tile", "first_rival")
            .selectExpr("tile", "explode(sequence(first_rival, last_rival)) AS rival")
        )


@dataclass(frozen=True)
class _DominanceCounter:
    """Counts dominators among points with the columns `axes` (higher is better) and `weight`.

    Dominance is transitive, so pruning a point with too many dominators is safe: any point it
    dominates still has enough other dominators to be pruned too.
    """

    axes: Sequence[str]
    max_beaten_by: int
    tile_points: int

    def heats(self, points: DataFrame) -> DataFrame:
        """Prune points by cell on a fine grid, then by comparing them within each tile."""
        tiles = Grid.of(points, MAX_CELLS, self.max_beaten_by, self.tile_points).tiles
        return self._survivors(
            tiles.selectExpr("*", "tile AS rival", "points AS rivals")
        )

    def final(self, points: DataFrame, n_points: int) -> DataFrame:
        """Return the global skyline points with `n_beaten_by`, using about one tile per cell."""
        n_cells = min(4 * n_points // self.tile_points, MAX_CELLS)
        grid = Grid.of(points, n_cells, self.max_beaten_by, self.tile_points)
        tiles = materialize(grid.tiles)
        other_tiles = tiles.toDF("rival", "rivals")
        return self._survivors(
            attach(grid.meetings(), "inner", tile=tiles, rival=other_tiles)
        )

    def _survivors(self, tile_pairs: DataFrame) -> DataFrame:
        schema = ", ".join(f"{axis} double" for axis in self.axes)
        partial_counts = tile_pairs.selectExpr(
            "points", "rivals", "tile = rival AS at_home"
        ).mapInArrow(
            partial(_count_dominators, self.axes),
            f"{schema}, weight bigint, n_beaten_by bigint",
        )
        totals = partial_counts.groupBy(*self.axes, "weight").agg(
            *sum_columns("n_beaten_by")
        )
        return totals.filter(F.col("n_beaten_by") <= self.max_beaten_by)


def _count_dominators(
    axes: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each point's weighted dominator count for each tile pair.

    Zero counts are emitted only when a tile is paired with itself, so non-dominated points appear
    exactly once.
    """
    for batch in batches:
        for *tiles, is_same_tile in zip(*batch.columns):
            points, other_points = (
                tile.values.to_numpy().reshape(-1, len(axes) + 1).T for tile in tiles
            )
            no_worse, better = True, False
            for values, other_values in zip(points[:-1, :, None], other_points[:-1]):
                no_worse = no_worse & (other_values >= values)
                better = better | (other_values > values)
            counts = (no_worse & better) @ other_points[-1]
            *coords, weights, counts = np.vstack([points, counts])[
                :, (counts > 0) | is_same_tile.as_py()
            ]
            columns = [*coords, weights.astype(np.int64), counts.astype(np.int64)]
            yield pa.record_batch(columns, [*axes, "weight", "n_beaten_by"])
