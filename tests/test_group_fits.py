"""Test per-group fits, influence diagnostics and ridge regression against explicit dense refits."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from halfstar.models import dated
from halfstar.models.group_fits import _align_batches_to_groups, fit_by_group
from halfstar.models.influence import with_influence
from halfstar.models.least_squares import QRFactor
from halfstar.models.ridge import ridge_path
from halfstar.plans import profiles, regressions
from halfstar.sources.tables import create_local_table
from tests.support import (
    load_valid_ratings,
    reference_effects,
    rmse,
    session_settings,
    write_tables,
)
from tests.test_least_squares import (
    assert_close,
    load_dated_train_test,
    fit_reference_ols,
)

TERMS = ["one", "x", "twice", "year", "rare"]


def sample(n_rows):
    """Generate data with `twice` = 2 * `x`, a near-constant `year` and `rare` set only in row 0."""
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"one": 1, "x": rng.normal(size=n_rows)})
    pdf = pdf.assign(twice=2 * pdf.x, year=rng.uniform(1998, 2011, n_rows))
    pdf["rare"] = (pdf.index == 0).astype(float)
    return pdf.assign(y=pdf.x + 0.1 * pdf.year + rng.normal(size=n_rows))


def assert_group_fits(actual, pdf, key, terms, outcome):
    actual = actual.set_index(key)
    assert (
        actual.n_rows.to_dict() == pdf.groupby(key).size().to_dict()
        and actual.index.is_unique
    )
    for key_value, group in pdf.groupby(key):
        with np.errstate(all="ignore"):
            fit = fit_reference_ols(group, terms, outcome)
        std_errors = fit.std_error * (
            1 if len(group) > fit.coefficient.count() else np.nan
        )
        estimates = actual.loc[
            key_value, [*terms, *(f"{term}_se" for term in terms)]
        ].astype(float)
        np.testing.assert_allclose(
            estimates, [*fit.coefficient, *std_errors], rtol=1e-5, atol=1e-7
        )


@pytest.mark.parametrize("batch_rows", ["7", "10000"])
def test_group_fits_match_reference_ols(spark, many_partitions, batch_rows):
    pdf, rng = sample(1500), np.random.default_rng(3)
    pdf["key"] = [
        rng.choice(["hot", "hot", None, str(rng.integers(80))]) for _ in pdf.index
    ]
    dirty_pdf = pd.concat([pdf, pdf[:9].assign(y=np.nan), pdf[:9].assign(x=np.inf)])
    df = spark.createDataFrame(pa.Table.from_pandas(dirty_pdf, preserve_index=False))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        keyed_df = df.repartition(5).selectExpr("*", "length(key) AS size")
        actual = fit_by_group(keyed_df, ["size", "key"], TERMS, "y").toPandas()
    assert_group_fits(
        actual.fillna({"key": "none"}), pdf.fillna({"key": "none"}), "key", TERMS, "y"
    )


def test_large_group_reduces_to_one_triangular_factor_per_task():
    pdf = sample(5000).astype(float)
    table = pa.table({"key": [1] * 5000, "n_rows": [1] * 5000, **pdf.to_dict("list")})
    (groups,) = _align_batches_to_groups(iter(table.to_batches(100)), n_keys=1)
    r_factor = groups.condensed().to_pandas()
    assert len(r_factor) == len(pdf.columns) and r_factor.n_rows.sum() == 5000
    assert_close(r_factor[pdf.columns].T @ r_factor[pdf.columns], pdf.T @ pdf)


def aggregate_pairs_with_other_effects(ratings, deviations, key):
    """Aggregate by user and movie, adding the key's `support` and leave-pair-out effect `others`."""
    mean_aggs = {name: (name, "mean") for name in ("rating", "rated_at")}
    grouped = ratings.assign(own=deviations).groupby(
        ["user_id", "movie_id"], as_index=False
    )
    pairs = grouped.agg(n=("own", "size"), own=("own", "sum"), **mean_aggs)
    support, total = (
        pairs.groupby(key)[name].transform("sum") for name in ("n", "own")
    )
    return pairs.assign(
        support=support, others=(total - pairs.own) / (support - pairs.n + 5)
    )


def test_user_taste_regressions(spark, odd_dir, no_broadcast):
    ratings = load_valid_ratings(odd_dir)
    pairs = aggregate_pairs_with_other_effects(
        ratings, ratings.rating - ratings.rating.mean(), "movie_id"
    )
    pairs = pairs.assign(
        intercept=1, consensus=pairs.others, popularity=np.log10(pairs.support)
    )
    actual = profiles.user_taste_regressions(spark, odd_dir).toPandas()
    assert_group_fits(
        actual, pairs, "user_id", ["intercept", "consensus", "popularity"], "rating"
    )


def test_repeat_ratings_of_a_movie_count_as_one_observation(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, ratings=[(1, 1, 2.0, 10), (1, 1, 5.0, 20), (2, 1, 3.0, 30)]
    )
    actual = (
        profiles.user_taste_regressions(spark, data_dir).where("user_id = 1").first()
    )
    assert (actual.n_rows, actual.intercept, actual.consensus) == (1, 3.5, None)


def test_movie_rating_trends(spark, odd_dir, no_broadcast):
    ratings = load_valid_ratings(odd_dir)
    mean, movie_effect, _ = reference_effects(ratings, ratings, 5, 5)
    pairs = aggregate_pairs_with_other_effects(
        ratings, ratings.rating - mean - movie_effect, "user_id"
    )
    seconds = pairs.rated_at - pairs.movie_id.map(
        ratings.groupby("movie_id").rated_at.mean()
    )
    pairs = pairs.assign(
        level=1, generosity=pairs.others, per_year=seconds / 86_400 / 365.2425
    )
    actual = profiles.movie_rating_trends(spark, odd_dir).toPandas()
    assert_group_fits(
        actual, pairs, "movie_id", ["level", "generosity", "per_year"], "rating"
    )


def test_influence_matches_leave_one_out_refits(spark):
    pdf = sample(60)
    df = spark.createDataFrame(pdf.reset_index()).repartition(3)
    actual = with_influence(df, QRFactor.of(df, [*TERMS, "y"]), "y").toPandas()
    actual = actual.set_index("index")[
        ["left_out_residual", "studentized", "cooks_distance"]
    ]
    x = pdf[["one", "x", "year", "rare"]].to_numpy()
    y = pdf.y.to_numpy()
    weights, (rss,), *_ = np.linalg.lstsq(x, y)
    assert len(actual) == 60 and actual.loc[0].isna().all()
    for i in range(1, 60):
        loo_x = np.delete(x, i, axis=0)
        loo_weights, (loo_rss,), *_ = np.linalg.lstsq(loo_x, np.delete(y, i))
        residual = y[i] - x[i] @ loo_weights
        variance = (
            loo_rss / (59 - 4) * (1 + np.sum((x[i] @ np.linalg.pinv(loo_x)) ** 2))
        )
        cooks_distance = (
            np.sum((x @ (weights - loo_weights)) ** 2) / 4 / (rss / (60 - 4))
        )
        assert_close(
            actual.loc[i],
            [residual, residual / np.sqrt(variance), cooks_distance],
            rel=1e-6,
        )


def test_influence_is_undefined_for_perfect_fit(spark):
    df = create_local_table(
        spark, [(1, x, 0.1 * x) for x in range(5)], "one int, x int, y double"
    )
    actual = with_influence(df, QRFactor.of(df, df.columns), "y").sort("x").toPandas()
    assert_close(actual.leverage, [0.6, 0.3, 0.2, 0.3, 0.6])
    assert actual[["studentized", "cooks_distance"]].isna().all(axis=None)


def test_outlier_timestamps_have_highest_leverage(spark, odd_dir):
    train, _ = load_dated_train_test(odd_dir)
    actual = regressions.rating_influence(spark, odd_dir).toPandas()
    rank = fit_reference_ols(train, list(dated.TERMS), "rating").coefficient.count()
    assert len(actual) == len(train) and actual.leverage.sum() == pytest.approx(rank)
    assert actual.leverage[actual.rated_at <= 0].min() > actual.leverage.quantile(0.99)


def fit_reference_ridge(train, terms, outcome, penalty):
    """Fit ridge on standardized terms by augmented least squares and return a predict function."""
    terms = [term for term in terms if train[term].nunique() > 1]
    centre = train[terms].mean()
    scale = train[terms].std(ddof=0)
    intercept = train[outcome].mean()
    x = np.vstack(
        [(train[terms] - centre) / scale, np.sqrt(penalty) * np.eye(len(terms))]
    )
    weights = np.linalg.lstsq(
        x, [*(train[outcome] - intercept), *[0] * len(terms)], rcond=1e-10
    )[0]
    return lambda pdf: intercept + ((pdf[terms] - centre) / scale) @ weights


def test_ridge_splits_weight_across_collinear_terms(spark):
    pdf = sample(200).assign(constant=7.3)
    terms = [*TERMS, "constant"]
    ols_fit, ridge_fit = ridge_path(
        QRFactor.of(spark.createDataFrame(pdf), [*terms, "y"]), [0, 50]
    )
    assert (
        ols_fit.effective_terms == pytest.approx(4)
        and 1 < ridge_fit.effective_terms < 4
    )
    for fit, penalty in ((ols_fit, 0), (ridge_fit, 50)):
        assert fit.weights["x"] == pytest.approx(2 * fit.weights["twice"])
        assert fit.weights["constant"] == 0
        expected = fit_reference_ridge(pdf, terms, "y", penalty)(pdf)
        assert_close(pdf[terms] @ pd.Series(fit.weights), expected)


def test_ridge_sweep_matches_per_fold_refits(spark, small_dir):
    train, test = load_dated_train_test(small_dir)
    folds = train.rated_at.abs() // 10 % 5
    expected = []
    actual = regressions.linear_ridge_sweep(spark, small_dir).toPandas()
    for penalty in actual.penalty:
        cv_predictions = pd.concat(
            fit_reference_ridge(train[folds != n], dated.TERMS, "rating", penalty)(
                train[folds == n]
            )
            for n in range(5)
        )
        model = fit_reference_ridge(train, dated.TERMS, "rating", penalty)
        scored = (
            (model(train), train),
            (model(test), test),
            (cv_predictions[train.index], train),
        )
        expected.append([rmse(predictions, pdf.rating) for predictions, pdf in scored])
    assert_close(
        actual[["train_rmse", "test_rmse", "cv_rmse"]], np.array(expected), rel=1e-6
    )
    assert list(actual.index[actual.is_best]) == [np.array(expected)[:, 2].argmin()]
