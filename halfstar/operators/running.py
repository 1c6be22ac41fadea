"""Running totals over groups of any size, including the whole table.

A window function sends each group to a single task. This module range-partitions the rows instead,
so a large group can span many tasks. Each range computes its local totals with a window. Only the
last group of a range can continue into the next, so one carry-over row per range is enough.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from halfstar.operators.past_totals import (
    supports_packed_shuffle,
    with_totals_by_parcels,
)
from halfstar.operators.ranking import Order
from halfstar.session import estimate_shuffle_tasks
from halfstar.sources.scratch import materialize, scratch_path, write_bucketed

_RANGE, _CARRY = "_range", "_carry"

# Maximum number of candidate ids to try when mapping each range to its own bucket.
MAX_TRIED_NUMBERS = 1 << 28


def with_running_totals(
    rows: DataFrame, order: Order, by: Sequence[str] = (), **values: Column
) -> DataFrame:
    """Add the running total of each named value within its group, including the current row.

    Ties are ordered arbitrarily. Null values count as 0, and null keys form a group.
    """
    return SortedRanges.of(rows, order, by).with_running_totals(order, **values).rows


def with_past_totals(
    rows: DataFrame,
    time: str,
    by: Sequence[str] = (),
    like: DataFrame | None = None,
    **values: Column,
) -> DataFrame:
    """Add the total of each named value over the rows of the group with a strictly smaller `time`.

    This is an as-of self-join. `time` must be a non-null integer column. Rows with the same `time`
    are excluded from each other's totals, even if they span several tasks.

    Large tables skip intermediate materialization (`halfstar.operators.past_totals`). If `rows` is
    expensive to compute, pass a cheap table with the same keys and times as `like` for sampling.
    """
    like = rows if like is None else like
    if supports_packed_shuffle(rows, like, by, values):
        return with_totals_by_parcels(rows, like, time, by, values, {"": None})
    return SortedRanges.of(rows, [time], by).with_past_totals(time, **values).rows


@dataclass(frozen=True)
class SortedRanges:
    """Range-partitioned rows stored in a bucketed table, so totals need no further shuffles."""

    stored: DataFrame
    by: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, order: Order, by: Sequence[str] = ()) -> Self:
        """Range-partition by group and then by `order`, breaking ties by input partition id.

        The number of ranges and buckets grows with the input, rather than their size.
        """
        n_ranges = estimate_shuffle_tasks(rows)
        path = scratch_path(rows.sparkSession, "ranges")
        range_id = (
            _range_bucket_id(rows.sparkSession, n_ranges)
            if n_ranges
            else F.spark_partition_id()
        )
        partitioned = (
            rows.withColumn(_RANGE, F.spark_partition_id())
            .repartitionByRange(*([n_ranges] if n_ranges else []), *by, *order, _RANGE)
            .withColumn(_RANGE, range_id)
        )
        return cls(write_bucketed(partitioned, _RANGE, path, n_ranges), by)

    @property
    def rows(self) -> DataFrame:
        """The rows with the totals added so far."""
        return self.stored.drop(_RANGE)

    def with_running_totals(self, order: Order, **values: Column) -> Self:
        """See `with_running_totals`. `order` must match the sort order of the ranges."""
        frame = self._window(order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._add(values, frame, F.lit(None).cast("long"))

    def with_past_totals(self, time: str, **values: Column) -> Self:
        """See `with_past_totals`. The ranges must be sorted by `time`."""
        frame = self._window([time]).rangeBetween(Window.unboundedPreceding, -1)
        return self._add(values, frame, F.col(time))

    def with_running_max(
        self, order: Order, output_col: str, value: Column, with_own: bool = True
    ) -> Self:
        """Add the group's running maximum of `value` (any orderable type), or null if none yet."""
        frame = self._window(order).rowsBetween(
            Window.unboundedPreceding, 0 if with_own else -1
        )
        # Groups are in ascending order, so the max (group, value) belongs to a range's last group.
        group_value = F.struct(self._group().alias("group"), value.alias("value"))
        range_maxima = self.stored.groupBy(_RANGE).agg(F.max(group_value).alias(_CARRY))
        preceding_ranges = Window.orderBy(_RANGE).rowsBetween(
            Window.unboundedPreceding, -1
        )
        carries = materialize(
            range_maxima.withColumn(_CARRY, F.max(_CARRY).over(preceding_ranges))
        )
        carried_max = F.when(
            self._group() == F.col(_CARRY)["group"], F.col(_CARRY)["value"]
        )
        joined = self.stored.join(F.broadcast(carries), _RANGE, "left")
        running_max = F.greatest(F.max(value).over(frame), carried_max)
        return replace(
            self, stored=joined.withColumn(output_col, running_max).drop(_CARRY)
        )

    def _window(self, order: Order) -> WindowSpec:
        return Window.partitionBy(_RANGE, *self.by).orderBy(*order)

    def _group(self) -> Column:
        return F.struct(*self.by) if self.by else F.lit(0)

    def _add(
        self, values: Mapping[str, Column], frame: WindowSpec, time: Column
    ) -> Self:
        carry = F.col(_CARRY)
        prior_totals = F.when(time == carry["time"], carry["before"]).otherwise(
            carry["total"]
        )
        carried_totals = F.when(self._group() == carry["group"], prior_totals)
        totals = {
            name: F.zeroifnull(F.sum(value).over(frame))
            + F.zeroifnull(carried_totals[name])
            for name, value in values.items()
        }
        joined = self.stored.join(
            F.broadcast(self._carries(values, time)), _RANGE, "left"
        )
        return replace(self, stored=joined.withColumns(totals).drop(_CARRY))

    def _carries(self, values: Mapping[str, Column], time: Column) -> DataFrame:
        """Return each range's carry-over: the last `group` and `time` before it, with totals."""

        def sum_where(condition: Column) -> Column:
            sums = {
                name: F.sum(F.when(condition, value)) for name, value in values.items()
            }
            return F.struct(
                *(F.zeroifnull(total).alias(name) for name, total in sums.items())
            )

        last_key = F.max(F.struct(self._group().alias("group"), time.alias("time")))
        range_ends = self.stored.groupBy(_RANGE).agg(last_key.alias(_CARRY))
        last_group_totals = (
            self.stored.join(F.broadcast(range_ends), _RANGE)
            .filter(self._group() == F.col(_CARRY)["group"])
            .groupBy(_RANGE, _CARRY)
            .agg(
                sum_where(F.lit(True)).alias("total"),
                sum_where(time < F.col(_CARRY)["time"]).alias("before"),
            )
            .select(_RANGE, f"{_CARRY}.*", "total", "before")
            .toArrow()
        )
        carries = []
        for previous, current in pairwise(
            last_group_totals.sort_by(_RANGE).to_pylist()
        ):
            carries.append(previous | {_RANGE: current[_RANGE]})
            if current["group"] == previous["group"]:
                prior_totals = previous[
                    "before" if current["time"] == previous["time"] else "total"
                ]
                for name in values:
                    current["total"][name] += previous["total"][name]
                    current["before"][name] += prior_totals[name]
        spark = self.stored.sparkSession
        return spark.createDataFrame(
            pa.Table.from_pylist(carries, last_group_totals.schema)
        ).select(_RANGE, F.struct("group", "time", "total", "before").alias(_CARRY))


def _range_bucket_id(spark: SparkSession, n_ranges: int) -> Column:
    """Return a range id that increases with the partition id and minimizes bucket collisions.

    Buckets are assigned by hash, so consecutive ids would put several ranges in one task.
    """
    ids_per_range = min(16 * n_ranges, MAX_TRIED_NUMBERS // n_ranges)
    candidates = spark.range(n_ranges * ids_per_range).selectExpr(
        f"id div {ids_per_range} AS part", "int(id) AS number"
    )
    matches = (
        candidates.filter(f"pmod(hash(number), {n_ranges}) = part")
        .groupBy("part")
        .min("number")
    )
    id_by_partition = dict(matches.collect())
    ids_sql = ", ".join(
        str(id_by_partition.get(partition, partition * ids_per_range))
        for partition in range(n_ranges)
    )
    return F.expr(f"array({ids_sql})[spark_partition_id()]")
