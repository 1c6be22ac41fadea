"""Ratings packed into user blocks, for iterative fits that send them one value per movie.

Each movie is hashed to a `home` partition, of which there are as many as blocks. A block sorts its
movies by home and id, and each home stores its part of these lists as a routing table. An iteration
exchanges one raw array each way per home and block, without reshuffling ratings, ids or routes.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sum_columns
from halfstar.operators.packed import (
    block_number,
    packed,
    packed_schema,
    slice_counts,
    unpacked,
)
from halfstar.session import partition_count_for_size
from halfstar.sources.scratch import materialize, scratch_path, write_bucketed
from halfstar.sources.tables import USER_MOVIE_KEY

# `codes` holds each rating's index into `movies`, grouped by user. The sums are of rating values.
_BLOCK_SCHEMA = packed_schema(
    "users", "lengths", "user_sums", "codes", "movies", "movie_sums", "home_starts"
)
_MESSAGE_SCHEMA = pa.schema(
    {"home": pa.int32(), "block": pa.int32(), "data": pa.binary()}
)
_MESSAGE_DDL = "home int, block int, data binary"
_USER_DDL = "user_id bigint, user_support bigint, rating_sum double, total double"


@dataclass(frozen=True)
class UserBlocks:
    """Rating `blocks`, their routing table (`routes`) and the users split across blocks (`sliced`).

    Movie DataFrames passed in must have `movie_id`, `home` and one row per rated movie.
    """

    blocks: DataFrame
    routes: DataFrame
    sliced: Mapping[int, int]
    n_blocks: int

    @classmethod
    def of(cls, ratings: DataFrame, rows_per_block: int) -> Self:
        """Build the blocks and routing table from ratings, which must not contain nulls."""
        spark = ratings.sparkSession
        n_blocks = partition_count_for_size(ratings.count(), rows_per_block)
        slices_per_user = slice_counts(ratings, "user_id", rows_per_block)
        # Salt with the input partition id to spread a sliced user's duplicate ratings over blocks.
        blocks = (
            ratings.withColumn("ticket", F.xxhash64("movie_id", F.spark_partition_id()))
            .withColumn(
                "block", block_number("user_id", "ticket", n_blocks, slices_per_user)
            )
            .select(*USER_MOVIE_KEY, "rating", "block")
            .repartitionById(n_blocks, "block")
            .withColumn("home", _home_partition(n_blocks))
            .mapInArrow(partial(_pack_block, n_blocks), _BLOCK_SCHEMA)
        )
        make_path = partial(scratch_path, spark)
        stored = write_bucketed(
            blocks, "block", make_path("blocks"), n_blocks, compression="zstd"
        )
        route_rows = stored.select("block", "movies", "home_starts").mapInArrow(
            _build_routes, _MESSAGE_DDL
        )
        by_home = route_rows.repartition(n_blocks, "home")
        routes = write_bucketed(
            by_home, "home", make_path("routes"), n_blocks, compression="zstd"
        )
        return cls(stored.drop("movies"), routes, slices_per_user, n_blocks)

    @property
    def home(self) -> Column:
        """The column expression that maps `movie_id` to its home partition."""
        return _home_partition(self.n_blocks)

    def store(self, movies: DataFrame) -> DataFrame:
        """Write `with_answers` output bucketed by `home`, so the next iteration avoids a shuffle."""
        path = scratch_path(movies.sparkSession, "movies")
        return write_bucketed(movies, "home", path, self.n_blocks)

    def with_answers(
        self,
        movies: DataFrame,
        value_col: str,
        block_func: Callable[[SimpleNamespace, np.ndarray], np.ndarray],
        output_col: str,
    ) -> DataFrame:
        """Apply `block_func` to each block and add the results, summed per movie, as `output_col`.

        `block_func` takes a block and its movies' `value_col` values, and returns one per movie.
        """

        def compute_replies(packed_block: pa.Table, messages: pa.Table) -> pa.Table:
            block = unpacked(packed_block)
            return _split_by_home_partition(
                block, block_func(block, _concat_messages(messages, "home"))
            )

        def append_totals(rows: pa.Table, totals: pa.Table) -> pa.Table:
            return rows.sort_by("movie_id").append_column(
                output_col, [_concat_messages(totals, "home")]
            )

        replies = _cogroup_apply(
            "block",
            self.blocks,
            self._sent(movies, value_col),
            compute_replies,
            _MESSAGE_DDL,
        )
        totals = _cogroup_apply(
            "home", self.routes, replies, _sum_replies, _MESSAGE_DDL
        )
        schema = movies.withColumn(output_col, F.lit(0.0)).schema.toNullable().toDDL()
        return _cogroup_apply("home", movies, totals, append_totals, schema)

    def user_totals(
        self, movies: DataFrame, value_col: str, only_sliced: bool = False
    ) -> DataFrame:
        """Aggregate ratings per user into `user_support`, `rating_sum` and a `total` of `value_col`."""
        sliced_ids = list(self.sliced)

        def aggregate_block(packed_block: pa.Table, messages: pa.Table) -> pa.Table:
            block = unpacked(packed_block)
            totals = sums_by_user(block, _concat_messages(messages, "home"))
            columns = [block.users, block.lengths, block.user_sums, totals]
            users = pa.table(
                columns, ["user_id", "user_support", "rating_sum", "total"]
            )
            return (
                users.filter(np.isin(block.users, sliced_ids)) if only_sliced else users
            )

        subtotals = _cogroup_apply(
            "block",
            self.blocks,
            self._sent(movies, value_col),
            aggregate_block,
            _USER_DDL,
        )
        if not sliced_ids:
            return subtotals
        subtotals = materialize(subtotals)
        is_sliced = F.col("user_id").isin(sliced_ids)
        merged = (
            subtotals.filter(is_sliced)
            .groupBy("user_id")
            .agg(*sum_columns(*subtotals.columns[1:]))
        )
        return subtotals.filter(~is_sliced).union(merged)

    def _sent(self, movies: DataFrame, value_col: str) -> DataFrame:
        values = movies.select(
            "home", "movie_id", F.col(value_col).cast("double").alias("value")
        )
        return _cogroup_apply(
            "home", self.routes, values, _build_block_messages, _MESSAGE_DDL
        )


def sums_by_user(block: SimpleNamespace, movie_values: np.ndarray) -> np.ndarray:
    """Sum `movie_values` over the ratings of each user in a block."""
    return np.add.reduceat(
        movie_values.take(block.codes), block.lengths.cumsum() - block.lengths
    )


def sums_by_movie(block: SimpleNamespace, user_values: np.ndarray) -> np.ndarray:
    """Sum `user_values` over the ratings of each movie in a block."""
    return np.bincount(block.codes, np.repeat(user_values, block.lengths))


def _home_partition(n_homes: int) -> Column:
    return F.pmod(F.xxhash64("movie_id"), n_homes).cast("int")


def _cogroup_apply(
    key: str,
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInArrow(func, schema)


def _pack_block(
    n_homes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (buffered := list(batches)):
        return
    rows = pa.Table.from_batches(buffered)
    users, movies = (
        rows[key].combine_chunks().dictionary_encode() for key in USER_MOVIE_KEY
    )
    user_codes = users.indices.to_numpy()
    movie_ids = movies.dictionary.to_numpy().astype(np.int64)
    home_partitions = np.empty(len(movie_ids), np.int32)
    home_partitions[movies.indices.to_numpy()] = rows["home"].to_numpy()
    order = np.lexsort((movie_ids, home_partitions))
    ratings = rows["rating"].to_numpy()
    movie_codes = order.argsort().astype(np.int32)[movies.indices.to_numpy()]
    yield from packed(
        rows["block"][0].as_py(),
        users=users.dictionary.to_numpy().astype(np.int64),
        lengths=np.bincount(user_codes),
        user_sums=np.bincount(user_codes, ratings),
        codes=np.sort(user_codes.astype(np.int64) << 32 | movie_codes).astype(np.int32),
        movies=movie_ids[order],
        movie_sums=np.bincount(movie_codes, ratings),
        home_starts=np.searchsorted(home_partitions[order], np.arange(n_homes + 1)),
    ).to_batches()


def _build_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in map(partial(unpacked, batch), range(len(batch))):
            yield from _split_by_home_partition(block, block.movies).to_batches()


def _split_by_home_partition(
    block: SimpleNamespace, movie_values: np.ndarray
) -> pa.Table:
    parts = enumerate(np.split(movie_values, block.home_starts[1:-1]))
    messages = [
        {"home": h, "block": block.block, "data": p.tobytes()}
        for h, p in parts
        if len(p)
    ]
    return pa.Table.from_pylist(messages, _MESSAGE_SCHEMA)


def _concat_messages(
    messages: pa.Table, sort_key: str, dtype: type = np.float64
) -> np.ndarray:
    return np.frombuffer(
        b"".join(messages.sort_by(sort_key)["data"].to_pylist()), dtype
    )


def _build_block_messages(routes: pa.Table, movies: pa.Table) -> pa.Table:
    sorted_movies = movies.sort_by("movie_id")
    movie_ids = sorted_movies["movie_id"].to_numpy()
    values = sorted_movies["value"].to_numpy()
    ids_per_route = (
        np.frombuffer(data, np.int64) for data in routes["data"].to_pylist()
    )
    data = [values[movie_ids.searchsorted(ids)].tobytes() for ids in ids_per_route]
    return pa.table([routes["home"], routes["block"], data], _MESSAGE_SCHEMA)


def _sum_replies(routes: pa.Table, replies: pa.Table) -> pa.Table:
    """Sum a home partition's replies into one message of per-movie totals, ordered by movie id."""
    _, movie_indices = np.unique(
        _concat_messages(routes, "block", np.int64), return_inverse=True
    )
    data = np.bincount(movie_indices, _concat_messages(replies, "block")).tobytes()
    return pa.Table.from_pylist(
        [{"home": routes["home"][0].as_py(), "data": data}], _MESSAGE_SCHEMA
    )
