"""Time-based operators: as-of joins, trailing totals and sessionization.

An inequality join on time pairs every row with all earlier rows, and a window function sends a
whole group to one task. These operators range-partition the rows instead and carry one row from
each partition to the next (`halfstar.operators.running`), so they cost as much as a sort regardless
of key or timestamp skew. Times are integers, such as epoch seconds.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.operators.past_totals import (
    supports_packed_shuffle,
    with_totals_by_parcels,
)
from halfstar.operators.running import SortedRanges

DIRECTIONS = ("backward", "forward", "nearest")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    time: str,
    by: Sequence[str] = (),
    output_col: str = "match",
    direction: str = "backward",
    strict: bool = False,
    tolerance: int | None = None,
) -> DataFrame:
    """Return each left row once, with the right row in its group that is closest in `time`.

    `output_col` is a struct of the right row's columns other than `by`, or null if nothing matches.
    `direction` searches at or before the left row, at or after it, or both ways (the earlier row
    wins a tie). `strict` excludes equal timestamps, and `tolerance` is the maximum distance.

    Among right rows with the same time, the greatest is chosen, compared column by column. A null
    join key or time never matches.
    """
    if direction not in DIRECTIONS:
        raise ValueError(f"The direction has to be one of {DIRECTIONS}")

    def distance(match_col: str) -> Column:
        return F.abs(F.col(match_col)[time].cast("decimal(20)") - F.col(time))

    right = right.dropna(subset=[*by, time])
    if direction == "nearest":
        candidates = _directional_asof_join(
            left, right, time, by, "_earlier", False, strict
        )
        candidates = _directional_asof_join(
            candidates, right, time, by, "_later", True, strict
        )
        closer_later = F.when(
            distance("_later") < distance("_earlier"), F.col("_later")
        )
        joined = candidates.select(
            *left.columns,
            F.coalesce(closer_later, "_earlier", "_later").alias(output_col),
        )
    else:
        joined = _directional_asof_join(
            left, right, time, by, output_col, direction == "forward", strict
        )
    if tolerance is None:
        return joined
    return joined.withColumn(
        output_col, F.when(distance(output_col) <= tolerance, F.col(output_col))
    )


def with_trailing_totals(
    rows: DataFrame,
    time: str,
    spans: Mapping[str, int],
    by: Sequence[str] = (),
    like: DataFrame | None = None,
    **values: Column,
) -> DataFrame:
    """Add `<value>_<span>`: the sum over the group's rows that are 1 to `span` units older.

    Each value is added to a running total at its own time and subtracted one span later, so the
    cost is independent of span length. Sums of integers and half-star ratings are exact. `time`
    must not be null, null values count as 0, and null keys form a group.

    A large table is shuffled once for all spans. See `with_past_totals` for details and for `like`.
    """
    if not spans or min(spans.values()) < 1:
        raise ValueError("Give at least one span, each of 1 or more")
    like = rows if like is None else like
    if supports_packed_shuffle(rows, like, by, values):
        spans_by_suffix = {f"_{label}": span for label, span in spans.items()}
        return with_totals_by_parcels(rows, like, time, by, values, spans_by_suffix)
    amounts = F.struct(*(value.alias(name) for name, value in values.items()))
    delay = F.col("_delay")
    events = rows.withColumn(
        "_delay", F.explode(F.lit([0, *set(spans.values())]))
    ).select(
        *by,
        delay,
        (F.col(time).cast("long") + delay).alias("_moment"),
        amounts.alias("_amounts"),
        F.when(delay == 0, F.struct(*rows.columns)).alias("_row"),
    )
    deltas = {
        f"{name}_{label}": F.col("_amounts")[name]
        * F.when(delay == 0, 1).when(delay == span, -1)
        for label, span in spans.items()
        for name in values
    }
    totals = (
        SortedRanges.of(events, ["_moment"], by)
        .with_past_totals("_moment", **deltas)
        .rows
    )
    return totals.filter(delay == 0).select("_row.*", *deltas)


def with_sessions(
    rows: DataFrame, time: str, gap: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add `session_start`. A group starts a new session after inactivity longer than `gap`.

    Rows with the same time share a session. `time` must not be null, and null keys form a group.
    """
    if gap < 0:
        raise ValueError("The gap cannot be negative")
    current = F.col(time)
    previous = F.col("_previous")
    session_start = F.when(previous.isNull() | (current - previous > gap), current)
    return (
        SortedRanges.of(rows, [time], by)
        .with_running_max([time], "_previous", current.cast("long"), with_own=False)
        .with_running_max([time, "_previous"], "session_start", session_start)
        .rows.drop("_previous")
    )


def _directional_asof_join(
    left: DataFrame,
    right: DataFrame,
    time: str,
    by: Sequence[str],
    output_col: str,
    forward: bool,
    strict: bool,
) -> DataFrame:
    """Union and sort both sides, then match each left row to the greatest preceding right row."""
    timestamp = F.col(time).cast("long")
    # Unlike negation, bitwise NOT reverses the sort order without overflow.
    sort_key = (F.bitwise_not(timestamp) if forward else timestamp).alias("_moment")
    candidate = F.struct(sort_key, F.struct(*right.drop(*by).columns).alias("row"))
    rhs = right.select(
        *by, sort_key, F.lit(strict).alias("_last"), candidate.alias("_offer")
    )
    lhs = left.select(
        *by, sort_key, F.lit(not strict).alias("_last"), F.struct("*").alias("_row")
    )
    order = ["_moment", "_last"]
    ranges = SortedRanges.of(lhs.unionByName(rhs, allowMissingColumns=True), order, by)
    matched = ranges.with_running_max(order, "_best", F.col("_offer")).rows
    return matched.filter("_row IS NOT NULL").select(
        "_row.*", F.col("_best.row").alias(output_col)
    )
