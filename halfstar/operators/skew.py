"""Joins and fan-outs that keep partitions balanced when keys are skewed.

The catalogue and the user base grow with the ratings, so no lookup table is assumed to be small.
"""

from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from functools import cache, partial
from threading import Lock

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from halfstar.operators.frequent import approx_frequent_counts
from halfstar.operators.parcels import (
    BATCH_ROWS,
    iter_chunks,
    serialize_by_partition,
    deserialize_batches,
)
from halfstar.session import (
    estimate_input_partitions,
    get_shuffle_partitions,
    spread,
    estimate_shuffle_tasks,
)
from halfstar.sources.scratch import materialize, materialize_with_metrics

# Hot keys are detected from a sample. This only affects partitioning, never the results.
PROBE_SHARE = 0.01
MIN_SIGHTINGS = 5
MAX_HOT_KEYS = 10_000

# Salts are hashed to partitions; using several per partition evens out collisions.
SALTS_PER_PARTITION = 4

# Maximum number of copies of a row that `fan_out` generates at a time.
FAN_OUT_STEP = 10_000

# Maximum rows per batch that `map_sorted_partitions` passes to its function.
SORTED_BATCH_ROWS = 10_000

# KeyShares maps each hot key to its fraction of the rows; HotKeyShares holds one per column.
KeyShares = Mapping[Hashable, float]
HotKeyShares = Mapping[str, KeyShares]


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark puts the table's size within `spark.sql.autoBroadcastJoinThreshold`.

    The size of a stored table is that of its files. The result of a join is taken to be large;
    `materialize` it to have it measured.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def hot_keys(rows: DataFrame, *keys: str) -> dict[str, KeyShares]:
    """Find the values of each key column that would fill at least half a shuffle partition.

    Each value, which may be null, maps to its fraction of the rows. A single scan builds the
    frequency sketches for all columns.
    """
    max_keys = min(2 * _n_partitions(rows), MAX_HOT_KEYS)
    sample = rows.select(*keys).sample(PROBE_SHARE, seed=0)
    n_rows, counts_by_column = approx_frequent_counts(
        sample, keys, error=1 / (2 * max_keys)
    )
    min_count = max(n_rows / max_keys, MIN_SIGHTINGS)
    return {
        key: {
            value: count / n_rows
            for value, count in counts.most_common(max_keys)
            if count >= min_count
        }
        for key, counts in zip(keys, counts_by_column)
    }


class HotKeys(Mapping):
    """The `hot_keys` of a job's ratings, computed lazily and cached for reuse across joins."""

    def __init__(self, rows: DataFrame, keys: Sequence[str] = ("user_id", "movie_id")):
        self._keys, self._lock = keys, Lock()
        self._find = cache(partial(hot_keys, rows, *keys))

    def __getitem__(self, key: str) -> KeyShares:
        with self._lock:
            return self._find()[key]

    def __iter__(self) -> Iterator[str]:
        return iter(self._keys)

    def __len__(self) -> int:
        return len(self._keys)


def with_salt(rows: DataFrame, key: str, hot: KeyShares) -> DataFrame:
    """Add a `salt` column that spreads hot and null keys across partitions and is 0 otherwise.

    The salt is derived from the row's ID columns and, to separate exact duplicates, its input
    partition. Unlike a random salt it does not depend on row order, so a task retried after
    executor loss sends every row to the same partition as before.
    """
    id_cols = ", ".join(
        name for name in rows.columns if name == key or name.endswith("_id")
    )
    row_hash = F.expr(f"bigint(hash({id_cols})) + spark_partition_id()")
    return rows.withColumn(
        "salt", F.pmod(row_hash, _n_salts(rows, key, hot)).cast("int")
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot: KeyShares, how: str = "left"
) -> DataFrame:
    """Run a left or inner join, salting each `hot` key in proportion to its share of the rows."""
    if not hot:
        return spread(rows, key).join(lookup, key, how)
    salts = F.explode(F.sequence(F.lit(0), _n_salts(rows, key, hot) - 1))
    salted_lookup = lookup.where(F.isnotnull(key)).withColumn("salt", salts)
    salted_rows = spread(with_salt(rows, key, hot), key, "salt")
    return salted_rows.join(salted_lookup, [key, "salt"], how).drop("salt")


def _packed_join(
    rows: DataFrame, lookup: DataFrame, key: str, hot: KeyShares
) -> DataFrame:
    """Run a salted left join, shuffling both sides as serialized Arrow batches."""
    n_partitions = _n_partitions(rows)
    schema = rows.join(lookup, key, "left").schema
    empty_lookup = to_arrow_schema(lookup.schema).empty_table()

    def get_partition_id(salt: Column) -> Column:
        return F.pmod(F.xxhash64(key) % n_partitions + salt, n_partitions)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (input_batches := list(batches)):
            return
        serialized = pa.Table.from_batches(input_batches)
        lookup_batches = list(deserialize_batches(serialized["offers"]))
        lookup_table = (
            pa.Table.from_batches(lookup_batches) if lookup_batches else empty_lookup
        )
        for chunk in iter_chunks(deserialize_batches(serialized["rows"])):
            joined = chunk.combine_chunks().join(lookup_table, key, use_threads=False)
            yield from joined.select(schema.names).to_batches(BATCH_ROWS)

    # Several salts of a key can map to the same partition. Cap them so that each partition
    # receives the key's lookup rows only once.
    salts = F.sequence(
        F.lit(0), F.least(_n_salts(rows, key, hot), F.lit(n_partitions)) - 1
    )
    salted_lookup = lookup.where(F.isnotnull(key)).withColumn("salt", F.explode(salts))
    packed_rows = serialize_by_partition(
        with_salt(rows, key, hot), get_partition_id(F.col("salt")), rows.columns, "rows"
    )
    packed_lookup = serialize_by_partition(
        salted_lookup, get_partition_id(F.col("salt")), lookup.columns, "offers"
    )
    combined = packed_rows.unionByName(packed_lookup, allowMissingColumns=True)
    return combined.repartitionById(n_partitions, "part").mapInArrow(
        join_partition, schema
    )


def _n_partitions(rows: DataFrame) -> int:
    return max(
        get_shuffle_partitions(rows.sparkSession), estimate_shuffle_tasks(rows) or 0
    )


def _n_salts(rows: DataFrame, key: str, hot: KeyShares) -> Column:
    """Return the number of salts for each key, from a pool of a few salts per partition.

    Hot keys get their share rounded up to a power of two, nulls the whole pool, and others one.
    """
    total_salts = SALTS_PER_PARTITION * _n_partitions(rows)
    keys_by_salt_count = {}
    for value, share in hot.items():
        keys_by_salt_count.setdefault(
            1 << int(share * total_salts).bit_length(), []
        ).append(value)
    case_expr = F.when(F.isnull(key), total_salts)
    for salt_count, values in keys_by_salt_count.items():
        case_expr = case_expr.when(F.col(key).isin(values), salt_count)
    return case_expr.otherwise(1)


def attach(
    rows: DataFrame,
    how: str = "left",
    hot: HotKeyShares | None = None,
    **lookups: DataFrame,
) -> DataFrame:
    """Join lookup tables to a large table, using each keyword name as the join key.

    For example: `attach(ratings, movie_id=movies, user_id=users)`. Lookups within the broadcast
    threshold are broadcast. Larger ones use a shuffle join that salts the hot keys of `rows`.
    Pass precomputed `hot_keys` as `hot` to save a scan.
    """
    shuffle_keys = [
        key for key, lookup in lookups.items() if not fits_broadcast(lookup)
    ]
    if shuffle_keys and hot is None:
        hot = hot_keys(rows, *shuffle_keys)
    for key, lookup in lookups.items():
        if key in shuffle_keys:
            rows = salted_join(rows, lookup, key, hot[key], how)
        else:
            rows = rows.join(F.broadcast(lookup), key, how)
    return rows


def attach_packed(
    rows: DataFrame, hot: HotKeyShares | None = None, **lookups: DataFrame
) -> DataFrame:
    """Left join like `attach`, shuffling large tables as compressed Arrow batches without sorting.

    Spark cannot prune columns through this join, so select only the required ones first. Nested
    columns are not supported.
    """
    hot = HotKeys(rows, list(lookups)) if hot is None else hot
    is_large = estimate_input_partitions(rows) > 1
    for key, lookup in lookups.items():
        key_types_match = rows.schema[key].dataType == lookup.schema[key].dataType
        if is_large and key_types_match and not fits_broadcast(lookup):
            rows = _packed_join(rows, lookup, key, hot[key])
        else:
            rows = attach(rows, hot=hot, **{key: lookup})
    return rows


def map_sorted_partitions(
    rows: DataFrame,
    key: str,
    hot: KeyShares,
    columns: Sequence[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to `columns` with `mapInArrow`, after partitioning and sorting by `key`.

    Only `hot` and null keys are split across tasks. A large table is shuffled as compressed Arrow
    batches, and the task size does not grow with the table.
    """
    salted_rows = with_salt(rows, key, hot)
    if estimate_input_partitions(rows) <= 1:
        sorted_rows = salted_rows.repartition(key, "salt").sortWithinPartitions(key)
        return sorted_rows.select(*columns).mapInArrow(func, schema)
    n_partitions = _n_partitions(rows)
    batch_size = SORTED_BATCH_ROWS

    def sort_and_apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if row_batches := [
            row_batch
            for batch in batches
            for row_batch in deserialize_batches(batch["rows"])
        ]:
            sorted_table = (
                pa.Table.from_batches(row_batches).combine_chunks().sort_by(key)
            )
            yield from func(iter(sorted_table.to_batches(batch_size)))

    partition_id = F.pmod(F.xxhash64(key) % n_partitions + F.col("salt"), n_partitions)
    packed_rows = serialize_by_partition(
        salted_rows, partition_id, columns, "rows"
    ).repartitionById(n_partitions, "part")
    return packed_rows.mapInArrow(sort_and_apply, schema)


def fan_out(
    rows: DataFrame, count_col: str, index_col: str, step: int = FAN_OUT_STEP
) -> DataFrame:
    """Replicate each row `count_col` times (at least once) and materialize the result.

    Copies are numbered from 1 in `index_col`. The task that reads a row generates only its first
    `step` copies. If more are needed, those copies are repartitioned across all tasks, and each
    one generates every `step`-th copy after it.
    """
    initial_copies, metrics = materialize_with_metrics(
        rows.selectExpr(
            "*", f"explode(sequence(1L, least({count_col}, {step}))) AS {index_col}"
        ),
        n_unfinished=f"count_if({count_col} > {step})",
    )
    if not metrics["n_unfinished"]:
        return initial_copies
    stride = step * step
    remaining_indices = F.expr(
        f"explode(sequence(start, least(start + {stride - 1}, {count_col}), {step}L))"
    )
    remaining_copies = (
        initial_copies.where(f"{index_col} + {step} <= {count_col}")
        .repartition(get_shuffle_partitions(rows.sparkSession), index_col)
        .selectExpr(
            "*",
            f"explode(sequence({index_col} + {step}, {count_col}, {stride}L)) AS start",
        )
        .withColumn(index_col, remaining_indices)
        .drop("start")
    )
    return initial_copies.unionByName(materialize(remaining_copies))
