"""Poisson bootstrap to assess whether the RMSE gain from regularization is significant.

Each test row gets a Poisson(1) weight per resample, so all resamples are drawn in one pass with no
coordination between tasks. Weights depend on the seed and the row's values, not its position, so
the result is unaffected by input order and task retries.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns, sum_columns
from halfstar.operators.skew import HotKeyShares
from halfstar.session import spread, estimate_shuffle_tasks
from halfstar.sources.tables import USER_MOVIE_KEY

N_RESAMPLES = 200

_TOTAL_COLUMNS = ("n_rows", "plain", "regularized")
_TOTALS_SCHEMA = "resample bigint, " + ", ".join(
    f"{name} double" for name in _TOTAL_COLUMNS
)

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_SPLITMIX_CONSTANTS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def bootstrap_gain(
    scored: DataFrame,
    seed: int,
    resamples: int = N_RESAMPLES,
    hot: HotKeyShares | None = None,
) -> DataFrame:
    """Compute the `plain` and `regularized` RMSEs and their difference's standard error, `gain_se`.

    Duplicates are counted in partitions of bounded size. If `hot` contains no users, the data is
    partitioned by user, which avoids another shuffle after a join on `user_id`.
    """
    if estimate_shuffle_tasks(scored):
        scored = spread(
            scored, *(USER_MOVIE_KEY if hot is None or hot["user_id"] else ["user_id"])
        )
    deduplicated = (
        scored.groupBy("user_id", "movie_id", "rating")
        .agg(
            *sql_columns(
                "count(1) AS n_copies",
                "max(pow(plain - rating, 2)) AS plain",
                "max(pow(regularized - rating, 2)) AS regularized",
            )
        )
        .withColumn("key", F.xxhash64(F.lit(seed), "user_id", "movie_id", "rating"))
        .select("key", "n_copies", "plain", "regularized")
    )
    return (
        deduplicated.mapInArrow(partial(_resample_totals, resamples), _TOTALS_SCHEMA)
        .groupBy("resample")
        .agg(*sum_columns(*_TOTAL_COLUMNS))
        .where("n_rows > 0")
        .selectExpr("*", "sqrt(plain / n_rows) AS a", "sqrt(regularized / n_rows) AS b")
        .selectExpr(
            "bigint(coalesce(max(n_rows) FILTER (WHERE resample = 0), 0)) AS n_test",
            "max(a) FILTER (WHERE resample = 0) AS plain_rmse",
            "max(b) FILTER (WHERE resample = 0) AS regularized_rmse",
            "stddev(a - b) FILTER (WHERE resample > 0) AS gain_se",
        )
    )


def _resample_totals(
    resamples: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's row counts and squared errors per resample; 0 is the original sample."""
    totals = np.zeros((resamples + 1, len(_TOTAL_COLUMNS)))
    for batch in batches:
        n_copies = batch["n_copies"].to_numpy()
        squared_errors = [
            batch[name].to_numpy(zero_copy_only=False) for name in _TOTAL_COLUMNS[1:]
        ]
        values = np.array([np.ones(len(n_copies)), *squared_errors])
        totals[0] += values @ n_copies
        draws = poisson_weights(
            batch["key"].to_numpy().view(np.uint64), n_copies, resamples
        )
        for resample, weights in enumerate(draws, start=1):
            totals[resample] += values @ weights
    columns = {
        name: pa.array(total, from_pandas=True)
        for name, total in zip(_TOTAL_COLUMNS, totals.T)
    }
    yield pa.record_batch({"resample": np.arange(resamples + 1), **columns})


def poisson_weights(
    keys: np.ndarray, n_copies: np.ndarray, resamples: int
) -> Iterator[np.ndarray]:
    """Yield Poisson(`n_copies`) row weights for each resample, seeded only by each row's key.

    Uses inverse transform sampling: a SplitMix64 sequence seeded with the key produces uniform
    values, which are looked up in the CDF for the row's duplicate count. Nearly all rows occur
    once and use a faster precomputed lookup table.
    """
    unit_lookup = np.searchsorted(
        _poisson_cdf_table(1)[1] * 2**16, np.arange(2**16) + 0.5
    ).astype(float)
    duplicate_indices = np.flatnonzero(n_copies > 1)
    means, table_indices = np.unique(
        np.append(n_copies[duplicate_indices], 1), return_inverse=True
    )
    cdf_tables = [_poisson_cdf_table(mean) for mean in means]
    # Offset CDF i to the range [i, i + 1] so that one searchsorted call covers all rows.
    values = np.concatenate([counts for counts, _ in cdf_tables])
    offset_cdfs = np.concatenate([i + cdf for i, (_, cdf) in enumerate(cdf_tables)])
    state = keys
    for _ in range(resamples):
        state = state + _SPLITMIX_CONSTANTS[0]
        mixed = (state ^ (state >> 30)) * _SPLITMIX_CONSTANTS[1]
        mixed = (mixed ^ (mixed >> 27)) * _SPLITMIX_CONSTANTS[2]
        weights = unit_lookup[(mixed >> 48).view(np.int64)]
        uniform = ((mixed[duplicate_indices] >> 40) + 0.5) / 2**24
        weights[duplicate_indices] = values[
            np.searchsorted(offset_cdfs, table_indices[:-1] + uniform)
        ]
        yield weights


def _poisson_cdf_table(mean: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the counts within eight standard deviations of the mean, and their CDF values."""
    half_width = int(8 * mean**0.5) + 4
    counts = np.arange(max(mean - half_width, 0), mean + half_width)
    unnormalized_pmf = np.cumprod(np.append(1.0, mean / counts[1:]))
    return counts, np.cumsum(unnormalized_pmf) / unnormalized_pmf.sum()
