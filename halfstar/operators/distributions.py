"""Exact two-sample distribution comparisons for any number of groups of any size.

Rows are aggregated to counts per distinct value and range-partitioned, with a header row per group
holding its two sample sizes. Running totals over the ranges give both empirical CDFs at every
value, and each statistic is a sum or a maximum over those. Values are not binned, and no task has
to hold a whole group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import sql_columns, is_finite
from halfstar.operators.running import SortedRanges
from halfstar.sources.scratch import materialize

# Survival function of the Kolmogorov distribution. Below 0.2 it equals 1 to twelve decimal places.
_KS_P_VALUE_SQL = """if(scaled < 0.2D, 1D, aggregate(
    sequence(1, 25), 0D, (total, k) -> total - 2 * pow(-1, k) * exp(-2 * pow(k * scaled, 2))))"""


def compare_samples(
    df: DataFrame, value_col: str, is_second_sample: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compare the distribution of the numeric `value_col` between two samples.

    Returns one row per group with:

    - `n_first` and `n_second`: the sample sizes;
    - `ks_distance`: the Kolmogorov-Smirnov statistic, the maximum gap between the two CDFs;
    - `ks_at`: the smallest value at which that gap occurs;
    - `ks_p_value`: the asymptotic p-value for independent samples, conservative if there are ties;
    - `mover_distance`: the Wasserstein distance (area between the CDFs), in the value's own unit;
    - `superiority`: the probability that a value from the second sample exceeds one from the
      first, with ties counting half. For a score and two classes this is the ROC AUC;
    - `rank_z`: the tie-corrected Mann-Whitney z-score of `superiority` against 0.5.

    Rows with a null sample flag or a null, NaN or infinite value are ignored, and null keys form a
    group. If a group is missing one sample, only its sizes are populated.
    """
    keys = [f"key_{i}" for i in range(len(by))]
    value_counts = materialize(
        df.filter(is_finite(value_col) & is_second_sample.isNotNull())
        .groupBy(*by, F.col(value_col).cast("double") + 0.0)
        .agg(F.count_if(~is_second_sample), F.count_if(is_second_sample))
        .toDF(*keys, "value", "own_first", "own_second")
    )
    sample_sizes = value_counts.groupBy(keys).agg(
        *sql_columns("sum(own_first) AS a", "sum(own_second) AS b")
    )
    source_cols = {
        "n_first": "a",
        "n_second": "b",
        "first": "own_first",
        "second": "own_second",
    }
    cumulative_counts = (
        SortedRanges.of(
            value_counts.unionByName(sample_sizes, allowMissingColumns=True),
            ["value"],
            keys,
        )
        .with_running_totals(
            ["value"], **{name: F.col(source) for name, source in source_cols.items()}
        )
        .with_running_max(["value"], "previous", F.col("value"), with_own=False)
        .rows.filter("value IS NOT NULL")
    )
    previous_gap_sql = _scaled_cdf_gap_sql("first - own_first", "second - own_second")
    totals = cumulative_counts.groupBy(*keys, "n_first", "n_second").agg(
        *sql_columns(
            f"max(struct({_scaled_cdf_gap_sql('first', 'second')} AS gap, -value AS negated)) AS widest",
            f"sum(double({previous_gap_sql}) * nvl(value - previous, 0)) AS area",
            "sum(own_second * (first - own_first / 2)) AS wins",
            "sum(pow(own_first + own_second, 3)) AS cubed_ties",
        )
    )
    group_cols = (F.col(key).alias(name) for key, name in zip(keys, by))
    return _with_scale_factors(totals).select(*group_cols, *_test_statistic_columns())


def compare_columns(
    df: DataFrame, columns: Sequence[str], is_second_sample: Column
) -> DataFrame:
    """Run `compare_samples` on several columns in one pass, one row each, keyed by `measure`."""
    values = (F.col(name).cast("double") for name in columns)
    wide_df = df.select(is_second_sample.alias("_in_second"), *values)
    long_df = wide_df.unpivot("_in_second", list(columns), "measure", "value")
    return compare_samples(long_df, "value", F.col("_in_second"), ["measure"])


def _scaled_cdf_gap_sql(first_count: str, second_count: str) -> str:
    """Return SQL for the CDF gap times both sample sizes. It is exact, so equal gaps always tie."""
    first_count, second_count = (
        f"cast({count} AS decimal(18))" for count in (first_count, second_count)
    )
    return f"abs({first_count} * n_second - {second_count} * n_first)"


def _with_scale_factors(totals: DataFrame) -> DataFrame:
    variance_sql = "n_pairs * (pow(n, 3) - cubed_ties) / (12 * n * greatest(n - 1, 1))"
    return totals.selectExpr(
        "*",
        "nullifzero(double(n_first) * n_second) AS n_pairs",
        "double(n_first + n_second) AS n",
    ).selectExpr(
        "*",
        "double(widest.gap) / sqrt(n_pairs * n) AS scaled",
        f"sqrt({variance_sql}) AS wins_error",
    )


def _test_statistic_columns() -> list[Column]:
    return sql_columns(
        "n_first",
        "n_second",
        "double(widest.gap) / n_pairs AS ks_distance",
        "nvl2(n_pairs, -widest.negated, NULL) AS ks_at",
        f"{_KS_P_VALUE_SQL} AS ks_p_value",
        "area / n_pairs AS mover_distance",
        "wins / n_pairs AS superiority",
        "try_divide(wins - n_pairs / 2, wins_error) AS rank_z",
    )
