"""Exact isotonic regression: the non-decreasing step function of a score that best fits an outcome.

With rows sorted by score, the running count and running outcome sum form a cumulative sum diagram.
The fitted levels are the slopes of its lower convex hull (Barlow et al., 1972). A point that is not
on the hull of a subset cannot be on the global hull. The points are therefore partitioned into
blocks, and each block keeps only those on the hull of its own points plus the endpoints of all
blocks. This repeats until no more points are pruned. Only the endpoints are collected to the
driver, so both the number of distinct scores and the number of steps can be large.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns, is_finite, number
from halfstar.operators.quantiles import bucket_index
from halfstar.operators.running import SortedRanges, with_running_totals
from halfstar.sources.scratch import materialize, materialize_with_metrics

BLOCK_POINTS = 1_000_000

# Maximum number of steps to inline in a lookup expression. Larger fits use a sort-merge lookup.
INLINE_STEPS = 256

_POINT_COLUMNS = ["block", "x", "y", "score"]
_HULL_VERTEX_SCHEMA = "block long, x long, y double, score double, above double, n_rows long, level double"


@dataclass(frozen=True)
class StepFunction:
    """The materialized `steps` of an isotonic fit that took `n_rounds` pruning rounds.

    Each step covers the `n_rows` rows with scores in (`above`, `up_to`], and its `level` is their
    mean outcome. The first step starts at negative infinity, and levels are strictly increasing.
    """

    steps: DataFrame
    n_rounds: int = 0

    def apply(
        self,
        df: DataFrame,
        score: str,
        output_col: str,
        inline_steps: int = INLINE_STEPS,
    ) -> DataFrame:
        """Add the level for each row's score as `output_col`, extending the last step upward.

        The output is null if the score is null, NaN or infinite, or if there are no steps.
        `inline_steps` selects the query plan and does not affect the result.
        """
        local_steps = sorted(self.steps.select("up_to", "level").take(inline_steps + 1))
        if len(local_steps) > inline_steps:
            return self._merged(df, score, output_col)
        step_index = bucket_index(score, [up_to for up_to, _ in local_steps[:-1]])
        level = F.array(*(number(level) for _, level in local_steps), number(None))[
            step_index
        ]
        return df.withColumn(output_col, F.when(is_finite(score), level))

    def _merged(self, df: DataFrame, score: str, output_col: str) -> DataFrame:
        """Look up levels by sort-merge. Levels increase, so a running max gives each row's."""
        sort_key = F.when(is_finite(score), F.col(score).cast("double"))
        query_df = materialize(
            df.select(F.struct("*").alias("row"), sort_key.alias("at"))
        )
        combined_df = query_df.unionByName(
            self.steps.selectExpr("above AS at", "level"), True
        )
        order = ["at", "level"]
        ranges = SortedRanges.of(combined_df, order).with_running_max(
            order, "reached", F.col("level")
        )
        output_row = (
            F.col("row").withField(f"`{output_col}`", F.col("reached")).alias("row")
        )
        return ranges.rows.filter("level IS NULL").select(output_row).select("row.*")


def fit_isotonic(
    df: DataFrame, score: str, outcome: str, block_points: int = BLOCK_POINTS
) -> StepFunction:
    """Fit the non-decreasing function of `score` that minimizes the squared error on `outcome`.

    Tied scores share a level, and duplicate rows are each counted. Rows with a null, NaN or
    infinite score or outcome are excluded. `block_points` controls the task size and does not
    affect the result.
    """
    score_totals_df = materialize(
        df.filter(is_finite(score, outcome))
        .groupBy(F.col(score).cast("double") + 0.0)
        .agg(F.count("*"), F.sum(F.col(outcome).cast("double")))
        .toDF("score", "n", "total")
    )
    cumulative_df = with_running_totals(
        score_totals_df, ["score"], x=F.col("n"), y=F.col("total"), place=F.lit(1)
    )
    points_df = cumulative_df.withColumn(
        "block", F.expr(f"(place - 1) div {block_points}")
    )
    point_counts = [score_totals_df.count()]
    n_blocks = None
    while n_blocks != 1 and point_counts[-2:-1] != point_counts[-1:]:
        points_df, metrics = materialize_with_metrics(
            _block_hull_vertices(points_df.select(_POINT_COLUMNS)),
            n="count(1)",
            n_blocks="nvl(max(block), 0) + 1",
        )
        point_counts.append(metrics["n"])
        n_blocks = metrics["n_blocks"]
    steps_df = points_df.selectExpr("above", "score AS up_to", "n_rows", "level")
    return StepFunction(steps_df, len(point_counts) - 1)


def lower_hull(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the vertex indices of the lower convex hull of points sorted by ascending x."""
    # Vectorized passes prune most points. A monotone stack then finishes in linear time.
    candidates, n_before = np.arange(len(x)), np.inf
    while 2 < len(candidates) < 0.9 * n_before:
        slopes = np.diff(y[candidates]) / np.diff(x[candidates])
        n_before = len(candidates)
        candidates = candidates[np.concatenate([[True], np.diff(slopes) > 0, [True]])]
    vertices = []
    for index, point_x, point_y in zip(
        candidates.tolist(), x[candidates].tolist(), y[candidates].tolist()
    ):
        slope = -np.inf
        while vertices:
            _, last_x, last_y, last_slope = vertices[-1]
            if (slope := (point_y - last_y) / (point_x - last_x)) > last_slope:
                break
            vertices.pop()
        vertices.append((index, point_x, point_y, slope))
    return np.array([vertex[0] for vertex in vertices], np.int64)


def _block_hull_vertices(points_df: DataFrame) -> DataFrame:
    """Run one pruning round and return each block's hull vertices with the steps ending at them."""
    boundary_hull = _block_boundary_hull(points_df)

    def prune_block(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        other_endpoints = boundary_hull.filter(
            boundary_hull["block"].to_numpy() != block_id
        )
        hull = _lower_hull_points(
            pa.concat_tables([block.cast(boundary_hull.schema), other_endpoints])
        )
        block_ids, x, y, scores = (hull[name].to_numpy() for name in _POINT_COLUMNS)
        steps = {
            "above": scores[:-1],
            "n_rows": np.diff(x),
            "level": np.diff(y) / np.diff(x),
        }
        return pa.table(
            dict(zip(_POINT_COLUMNS, hull.slice(1).columns)) | steps
        ).filter(block_ids[1:] == block_id)

    return points_df.groupBy("block").applyInArrow(prune_block, _HULL_VERTEX_SCHEMA)


def _block_boundary_hull(points_df: DataFrame) -> pa.Table:
    """Return the lower hull of the origin and the first and last point of each block."""
    point_expr = f"struct({', '.join(_POINT_COLUMNS)})"
    endpoints_df = points_df.groupBy("block").agg(
        *sql_columns(f"min({point_expr}) AS a", f"max({point_expr}) AS z")
    )
    endpoints = endpoints_df.selectExpr("inline(array_distinct(array(a, z)))").toArrow()
    origin = pa.table([[-1], [0], [0.0], [-np.inf]], _POINT_COLUMNS)
    return _lower_hull_points(pa.concat_tables([origin, endpoints.cast(origin.schema)]))


def _lower_hull_points(points: pa.Table) -> pa.Table:
    points = points.sort_by("x")
    return points.take(lower_hull(points["x"].to_numpy(), points["y"].to_numpy()))
