"""Exact top-k maximum inner product search over vectors sharded by norm.

Each query is first scored against the shard with the largest norms. Its k-th best score there is a
lower bound, used to prune shards whose norms are too small. Queries are grouped into blocks, and
each (block, shard) pair is one tile for `halfstar.llm.norm_buckets`.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.llm.arrays import counts_to_group_ids, ranges
from halfstar.llm.norm_buckets import NO_SCORE_THRESHOLD, OVERFLOW, EPSILON, TileSearch
from halfstar.sources.scratch import materialize, materialize_with_metrics

# Target number of vector components per shard and per query block.
SHARD_CELLS = 1 << 20
BLOCK_CELLS = 1 << 18

HITS_SCHEMA = "query long, query_id long, vec_id long, score long"


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    scale: int = 1024,
    shard_cells: int = SHARD_CELLS,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Return the top `k` vectors by inner product for each query, excluding the query's own id.

    Both inputs have `vec_id` and `embedding`. Each component `x` is quantized to `floor(scale * x)`
    so that scores are exact integers. Returns `query_id`, `rank` (1-based), `vec_id` and `score`.
    Ties go to the smaller id, and a query with fewer than `k` candidates returns all of them.

    Rows with a null id, null vector, or null or non-finite component are dropped. The job fails if
    a scaled component or a returned score overflows 64 bits. Shorter vectors, including empty ones,
    are zero-padded. Duplicate rows are treated as separate queries and candidates. Other columns
    are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors, n_shards = _quantize_vectors(vectors, scale, shard_cells)
    queries, n_blocks = _quantize_vectors(queries, scale, block_cells)
    shards = materialize(
        vectors.repartitionByRange(n_shards, F.desc("norm"), "row").select(
            F.spark_partition_id().alias("shard"), "vec_id", "vector", "norm"
        )
    )
    block_expr = f"pmod(hash(row), {n_blocks}) AS block"
    queries = queries.selectExpr(
        "row AS query", "vec_id AS query_id", "vector", "norm", block_expr
    )

    def search_tiles(tile_queries: DataFrame, tile_vectors: DataFrame) -> DataFrame:
        by_tile = tile_queries.toDF(*tile_queries.columns).groupBy("shard", "block")
        return by_tile.cogroup(tile_vectors.groupBy("shard", "block")).applyInArrow(
            lambda query_table, vector_table: _search_tile(
                query_table, vector_table, k
            ),
            HITS_SCHEMA,
        )

    first_pass_queries = queries.withColumns(
        {"shard": F.lit(0), "floor": F.lit(None).cast("long")}
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    first_pass_vectors = shards.filter("shard = 0").withColumn("block", block_ids)
    first_pass_hits = materialize(search_tiles(first_pass_queries, first_pass_vectors))
    thresholds = first_pass_hits.groupBy("query").agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    queries = materialize(queries.join(thresholds, "query", "left"))
    second_pass_queries = queries.withColumn(
        "shard", F.explode(_candidate_shards(shards, n_shards))
    )
    second_pass_vectors = shards.join(
        second_pass_queries.select("shard", "block").distinct(), "shard"
    )
    hits = first_pass_hits.union(search_tiles(second_pass_queries, second_pass_vectors))

    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select(
        "query_id", "rank", "vec_id", _check_overflow(F.col("score"), "score")
    )


def _check_overflow(value: Column, name: str) -> Column:
    overflow_error = F.raise_error(
        f"A {name} does not fit 64 bits; use a smaller scale"
    )
    return F.when(F.abs(value) < OVERFLOW, value).otherwise(overflow_error).alias(name)


def _quantize_vectors(
    df: DataFrame, scale: int, cells_per_partition: int
) -> tuple[DataFrame, int]:
    """Return valid rows, quantized and materialized with a unique `row`, and a partition count."""
    embedding = F.col("embedding").cast("array<double>")
    # Also drops null components (the predicate is null) and NaN (greater than any number in Spark).
    valid_df = df.filter(
        F.isnotnull("vec_id") & F.forall(embedding, lambda x: F.abs(x) < math.inf)
    )
    quantized_vector = F.transform(
        embedding, lambda x: F.floor(_check_overflow(x * scale, "component"))
    )
    quantized_df = valid_df.select(
        F.col("vec_id").cast("long"), quantized_vector.alias("vector")
    )
    materialized_df, metrics = materialize_with_metrics(
        quantized_df.withColumn(
            "norm", F.sqrt(_squared_norm(F.col("vector").cast("array<double>")))
        ).withColumn("row", F.monotonically_increasing_id()),
        n_cells="count(*) * greatest(max(size(vector)), 16)",
    )
    return materialized_df, max(math.ceil(metrics["n_cells"] / cells_per_partition), 1)


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def _candidate_shards(
    shards: DataFrame, n_shards: int, max_bands: int = 1000
) -> Column:
    """Return the shards after the first whose norm bound can reach a query's score threshold."""
    shards_per_band = math.ceil(n_shards / max_bands)
    by_band = shards.groupBy(F.floor(F.col("shard") / shards_per_band))
    bands = sorted(
        by_band.agg(F.max("norm").alias("norm"), F.max("shard").alias("last")).collect()
    )
    n_bands = F.size(
        F.filter(
            F.lit([row.norm for row in bands]).cast("array<double>"),
            lambda norm: F.isnull("floor")
            | (norm * F.col("norm") * (1 + EPSILON) >= F.col("floor")),
        )
    )
    last_shard = F.element_at(F.lit([0, *(row.last for row in bands)]), n_bands + 1)
    return F.when(last_shard > 0, F.sequence(F.lit(1), last_shard))


def _search_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    lengths = [
        pc.list_value_length(table["vector"]).to_numpy() for table in (queries, vectors)
    ]
    n_dims = np.concatenate(lengths).max(initial=1)
    matrices = []
    for table, counts in zip((queries, vectors), lengths):
        matrices.append(np.zeros((len(table), n_dims), np.int64))
        matrices[-1][counts_to_group_ids(counts), ranges(0, counts)] = pc.list_flatten(
            table["vector"]
        )
    thresholds = queries["floor"].fill_null(NO_SCORE_THRESHOLD).to_numpy()
    searcher = TileSearch(matrices[0], queries["query_id"].to_numpy(), thresholds, k)
    query_indices, vec_ids, scores = searcher.search(
        matrices[1], vectors["vec_id"].to_numpy()
    )
    hits = queries.select(["query", "query_id"]).take(query_indices)
    return hits.append_column("vec_id", pa.array(vec_ids)).append_column(
        "score", pa.array(scores)
    )
