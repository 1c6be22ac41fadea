"""Exact-size stratified sampling that is deterministic given the rows and a seed.

Each row is hashed on its values, its copy number and the seed, and the rows with the lowest hashes
form a stratum's sample. The hash cutoff is found with histograms, so the strata (five groups that
hold all the data) are never sorted or sent to a single task.
"""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns, is_finite
from halfstar.functions.scale import VALID_RATINGS
from halfstar.operators.quantiles import exact_quantiles, bucket_index
from halfstar.operators.skew import fan_out
from halfstar.session import spread
from halfstar.sources.tables import RATING_COLUMNS, create_local_table

TENTH = Fraction(1, 10)
QUANTILE_GROUPS = 5

# Row hashes lie in [0, TICKETS). Each histogram pass narrows the search by a factor of BUCKETS.
TICKETS = 2**62
BUCKETS = 4096
MAX_LOTTERIES = 8


@dataclass(frozen=True)
class Stratum:
    """The value range (`lower`, `upper`]. The first stratum also includes `lower`."""

    number: int
    lower: float
    upper: float
    size: int

    def quota(self, share: Fraction) -> int:
        """Return the number of rows to sample: `size * share`, rounded up."""
        return math.ceil(self.size * share)


def find_strata(
    rows: DataFrame, groups: int = QUANTILE_GROUPS, outcome: str = "rating"
) -> list[Stratum]:
    """Split a numeric column into strata bounded by its distinct exact quantiles.

    Equal values share a stratum, so ties can produce fewer strata of uneven size.
    """
    probabilities = [Fraction(step, groups) for step in range(groups + 1)]
    quantiles = exact_quantiles(
        rows,
        outcome,
        probabilities,
        likely=VALID_RATINGS if outcome == "rating" else (),
    )
    edges = list(dict.fromkeys(quantiles))
    bounds = list(pairwise(edges)) or [(edge, edge) for edge in edges]
    return [
        Stratum(
            i + 1, lower.value, upper.value, upper.n_up_to - (lower.n_up_to if i else 0)
        )
        for i, (lower, upper) in enumerate(bounds)
    ]


def stratum_number(strata: Sequence[Stratum], outcome: str = "rating") -> Column:
    """Return the 1-based stratum number for each row's `outcome` value."""
    return bucket_index(outcome, [stratum.upper for stratum in strata[:-1]]) + 1


def describe_strata(
    rows: DataFrame, outcome: str, groups: int, *aggregates: Column
) -> DataFrame:
    """Return the bounds and the given aggregates for each non-empty `stratum` of `outcome`."""
    strata = find_strata(rows, groups, outcome)
    bounds = create_local_table(
        rows.sparkSession,
        ((stratum.number, stratum.lower, stratum.upper) for stratum in strata),
        "stratum int, lower_bound double, upper_bound double",
    )
    stratum_expr = stratum_number(strata, outcome).alias("stratum")
    stratum_stats = (
        rows.filter(is_finite(outcome)).groupBy(stratum_expr).agg(*aggregates)
    )
    return bounds.join(stratum_stats, "stratum").orderBy("stratum")


def number_copies(ratings: DataFrame) -> DataFrame:
    """Number duplicate rows in a `copy` column so that each can be sampled independently."""
    grouped = spread(ratings, *RATING_COLUMNS).groupBy(*RATING_COLUMNS)
    distinct = grouped.agg(F.count("*").alias("n_copies"))
    return fan_out(distinct, "n_copies", "copy").drop("n_copies")


@dataclass(frozen=True)
class StratifiedDraw:
    """Column expressions for each input row's stratum and whether it was sampled."""

    stratum: Column
    drawn: Column


def draw(
    rows: DataFrame,
    seed: int,
    share: Fraction = TENTH,
    lottery: str = "sample",
    strata: Sequence[Stratum] | None = None,
    outcome: str = "rating",
    key: Sequence[str] = (*RATING_COLUMNS, "copy"),
) -> StratifiedDraw:
    """Sample exactly `share` of each stratum, rounded up, from the output of `number_copies`.

    `lottery` is a label that salts the hash; samples with a different seed or label are
    independent. Pass precomputed `strata` to save a scan. Any other table can be sampled too,
    given a finite `outcome` column to stratify by and a unique `key`.
    """
    # Convert via str so that 0.1 is exactly 1/10 rather than the nearest binary fraction.
    share = Fraction(str(share))
    if not 0 < share <= 1:
        raise ValueError(f"The share must be above 0 and at most 1, not {share}")
    strata = strata or find_strata(rows, outcome=outcome)
    if not strata:
        return StratifiedDraw(F.lit(1), F.lit(False))
    stratum = stratum_number(strata, outcome)
    # Retry with a new salt on a hash collision at the cutoff, which happens about once in a
    # million samples from a trillion rows.
    for attempt in range(MAX_LOTTERIES):
        salt = F.xxhash64(F.lit(f"{lottery}/{seed}/{attempt}"))
        row_hash = F.xxhash64(salt, *key).bitwiseAND(TICKETS - 1)
        hashes = rows.select(stratum.alias("stratum"), row_hash.alias("ticket"))
        cutoffs = find_sampling_cutoffs(hashes, strata, share)
        if cutoffs is not None:
            return StratifiedDraw(
                stratum, row_hash <= _lookup_by_stratum(cutoffs, stratum)
            )
    raise ValueError(f"The columns {list(key)} do not tell the rows apart")


def _lookup_by_stratum(values: Sequence[int], stratum: Column) -> Column:
    return F.element_at(
        F.expr(f"array({', '.join(f'{value}L' for value in values)})"), stratum
    )


def _estimate_cutoff_range(stratum: Stratum, share: Fraction) -> tuple[int, int]:
    """Return the hash range within five standard deviations of the expected cutoff."""
    centre = stratum.quota(share) / max(stratum.size, 1)
    margin = 5 * math.sqrt(centre * (1 - centre) / max(stratum.size, 1))
    return int(max(centre - margin, 0) * TICKETS), int(
        min(centre + margin, 1) * TICKETS
    )


def find_sampling_cutoffs(
    hashes: DataFrame, strata: Sequence[Stratum], share: Fraction
) -> list[int] | None:
    """Find the inclusive hash cutoff that selects exactly each stratum's quota.

    Return None if a hash collision at any cutoff makes that impossible.

    Each pass builds a histogram of a hash range, then narrows the range to the bucket where the
    quota is reached. One pass is enough for millions of rows, and three for trillions.
    """
    ranges = [_estimate_cutoff_range(stratum, share) for stratum in strata]
    cutoffs = [None if stratum.size else 0 for stratum in strata]
    while None in cutoffs:
        histogram = _count_buckets(hashes, ranges)
        for i, stratum in enumerate(strata):
            if cutoffs[i] is not None:
                continue
            buckets = [
                bucket for bucket in histogram if bucket.stratum == stratum.number
            ]
            cum_counts = list(accumulate(bucket.size for bucket in buckets))
            cutoff_idx = bisect_left(cum_counts, stratum.quota(share))
            bucket, n_excess = buckets[cutoff_idx], cum_counts[
                cutoff_idx
            ] - stratum.quota(share)
            if n_excess == 0:
                cutoffs[i] = bucket.highest
            elif bucket.lowest == bucket.highest:
                return None
            elif bucket.size == 2:
                cutoffs[i] = bucket.lowest
            ranges[i] = (bucket.lowest, bucket.highest)
    return cutoffs


def _count_buckets(hashes: DataFrame, ranges: Sequence[tuple[int, int]]) -> list[Row]:
    """Return a sorted histogram of each stratum's hashes.

    Each range has at most `BUCKETS` buckets, plus an underflow and an overflow bucket.
    """
    stratum = F.col("stratum")
    with_ranges = hashes.withColumns(
        {
            "start": _lookup_by_stratum([low for low, _ in ranges], stratum),
            "width": _lookup_by_stratum(
                [(high - low) // BUCKETS + 1 for low, high in ranges], stratum
            ),
        }
    )
    bucket_sql = f"if(ticket < start, -1, least((ticket - start) div width, {BUCKETS})) AS bucket"
    histogram = with_ranges.groupBy("stratum", F.expr(bucket_sql)).agg(
        *sql_columns(
            "count(1) AS size", "min(ticket) AS lowest", "max(ticket) AS highest"
        )
    )
    return sorted(histogram.collect())


def stratified_sample(
    ratings: DataFrame, seed: int, share: Fraction = TENTH
) -> DataFrame:
    """Return a stratified sample of the ratings with a `stratum` column."""
    numbered = number_copies(ratings)
    sample = draw(numbered, seed, share)
    return numbered.filter(sample.drawn).select(
        *RATING_COLUMNS, sample.stratum.alias("stratum")
    )


def balanced_panel(
    members: DataFrame, key: str, outcome: str, seed: int, share: Fraction, groups: int
) -> DataFrame:
    """Sample an exact fraction of each `stratum` of a continuous outcome.

    `members` should be a materialized table with a unique `key`. Rows whose outcome is null, NaN
    or infinite are never sampled.
    """
    members = members.filter(is_finite(outcome))
    strata = find_strata(members, groups, outcome)
    sample = draw(members, seed, share, "panel", strata, outcome, [key])
    return members.filter(sample.drawn).withColumn("stratum", sample.stratum)
