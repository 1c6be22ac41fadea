"""Test the linear models and model comparison against NumPy least squares on individual ratings."""

import numpy as np
import pytest
from halfstar.plans import regressions
from tests.support import rmse, write_tables


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fit_least_squares(train, terms):
    """Return least-squares coefficients, dropping terms that are collinear with earlier ones."""
    independent_terms = []
    for term in terms:
        if np.linalg.matrix_rank(train[[*independent_terms, term]]) > len(
            independent_terms
        ):
            independent_terms.append(term)
    return dict(
        zip(
            independent_terms,
            np.linalg.lstsq(train[independent_terms], train.rating)[0],
        )
    )


def fitted(train, features, terms):
    return sum(
        features[term] * beta for term, beta in fit_least_squares(train, terms).items()
    )


def test_slope_is_null_for_single_training_year(spark, tmp_path):
    movies = [(1, "A (1990)", ""), (2, "B (2000)", "")]
    ratings = [(1, 1, 4.0, 10), (2, 3, 1.0, 20), (1, 2, 3.0, 11), (1, 3, 3.5, 12)]
    data_dir = write_tables(tmp_path, ratings=ratings, movies=movies)
    assert tuple(regressions.linear_year_model(spark, data_dir).first()) == (
        4.0,
        None,
        1,
        1,
        1.0,
    )
