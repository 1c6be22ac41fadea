"""Linear regression of ratings on movie features and the rating timestamp.

The timestamp varies per rating, so the model cannot be fitted from per-movie aggregates.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.clock import SECONDS_PER_DAY
from halfstar.functions.genres import GENRES
from halfstar.models.influence import with_influence
from halfstar.models.least_squares import QRFactor
from halfstar.models.ridge import cross_validate, ridge_path
from halfstar.operators.catalogue import movie_features
from halfstar.operators.skew import HotKeys, attach
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import RATING_COLUMNS, create_local_table

# The rating timestamp as a fractional year.
_YEAR_EXPR = f"(1970 + rated_at / {365.2425 * SECONDS_PER_DAY}D)"

# Terms in the order they enter the model. A missing release year has its own indicator.
TERMS = {
    "intercept": "1",
    **{
        genre: f"nvl(bit_get(genre_mask, {bit}), 0)" for bit, genre in enumerate(GENRES)
    },
    "year_unknown": "int(release_year IS NULL)",
    "release_year": "nvl(release_year, 0)",
    "rating_year": _YEAR_EXPR,
    "rating_year_squared": f"{_YEAR_EXPR} * {_YEAR_EXPR}",
    "log_movie_age": f"log1p(greatest({_YEAR_EXPR} - release_year, 0))",
}

_COEFFICIENTS_SCHEMA = (
    "term string, coefficient double, std_error double, movie_std_error double,"
    " explained double, n_train bigint, test_rmse double"
)
_STEPS_SCHEMA = "step int, term string, train_rmse double, test_rmse double, bic double, is_best boolean"
_PENALTIES_SCHEMA = (
    "penalty double, effective_terms double, train_rmse double, test_rmse double, cv_rmse double,"
    " is_best boolean"
)


def term_columns() -> list[str]:
    """Return SQL for the `TERMS` as named double columns, over ratings joined to movie features."""
    return [f"double({expr}) AS `{name}`" for name, expr in TERMS.items()]


@dataclass(frozen=True)
class TemporalRegression:
    """The training rows with their `TERMS`, and the QR factors of the training and test sets."""

    train_rows: DataFrame
    train: QRFactor
    test: QRFactor
    folds: Sequence[QRFactor]

    @classmethod
    def of(
        cls, ratings: DataFrame, in_train: Column, movies: DataFrame, n_folds: int = 1
    ) -> Self:
        """Compute the QR factors in one pass. Rows where `in_train` is false form the test set.

        Training rows are assigned to `folds` by timestamp, ignoring its last digit.
        """
        features = materialize(movie_features(movies))
        hot = HotKeys(ratings, ["movie_id"])

        def add_terms(df: DataFrame) -> DataFrame:
            joined = attach(
                df.withColumn("in_train", in_train), hot=hot, movie_id=features
            )
            return joined.selectExpr(*RATING_COLUMNS, "in_train", *term_columns())

        fold = F.expr(f"if(in_train, abs(rated_at div 10) % {n_folds}, NULL)")
        split_filters = [
            ~F.col("in_train"),
            *(fold == fold_id for fold_id in range(n_folds)),
        ]
        test_qr, *fold_qrs = QRFactor.of_parts(
            add_terms(ratings), [*TERMS, "rating"], split_filters
        )
        return cls(
            add_terms(ratings.filter(in_train)),
            QRFactor.pooled(fold_qrs),
            test_qr,
            fold_qrs,
        )

    def coefficients(self) -> DataFrame:
        """Return one row per term of the full model. Takes an extra pass over the training rows.

        `std_error` is the classical standard error, and `movie_std_error` is clustered by movie to
        account for correlated ratings. `explained` is the term's sequential sum of squares.
        """
        fit = self.train.fit("rating")
        clustered_fit = fit.clustered(self.train_rows, "movie_id")
        term_stats = (
            fit.coefficients,
            fit.std_errors,
            clustered_fit.std_errors,
            fit.explained,
        )
        model_stats = fit.n_rows, self.test.rmse("rating", fit.weights)
        rows = [
            (term, *(stat[term] for stat in term_stats), *model_stats) for term in TERMS
        ]
        return create_local_table(
            self.train_rows.sparkSession, rows, _COEFFICIENTS_SCHEMA
        )

    def selection(self) -> DataFrame:
        """Run forward selection from the intercept, returning the `term` added at each `step`.

        `is_best` flags the first step with the lowest Bayesian information criterion (BIC). BIC
        uses only the training rows, so the selected model's `test_rmse` has no selection bias.
        """
        rows, n = [], self.train.n_rows
        fits = (
            self.train.forward_selection("rating", list(TERMS), ["intercept"])
            if n
            else ()
        )
        for step, fit in enumerate(fits, start=1):
            train_rmse, test_rmse = (
                qr.rmse("rating", fit.weights) for qr in (self.train, self.test)
            )
            # Floor the RMSE so that rounding error in a perfect fit does not favor extra terms.
            bic = 2 * n * math.log(max(train_rmse, 1e-9)) + step * math.log(n)
            rows.append((step, list(fit.weights)[-1], train_rmse, test_rmse, bic))
        best_row = min(rows, key=lambda row: row[-1], default=None)
        flagged_rows = [(*row, row is best_row) for row in rows]
        return create_local_table(
            self.train_rows.sparkSession, flagged_rows, _STEPS_SCHEMA
        )

    def ridge_sweep(self, penalties: Sequence[float]) -> DataFrame:
        """Score each ridge `penalty` and flag the lowest `cv_rmse`; ties go to the smaller penalty."""
        rows = []
        penalties = sorted(set(map(float, penalties)))
        cv_scores = cross_validate(self.folds, penalties)
        for penalty, fit, cv_rmse in zip(
            penalties, ridge_path(self.train, penalties), cv_scores
        ):
            train_rmse, test_rmse = (
                qr.rmse("rating", fit.weights) for qr in (self.train, self.test)
            )
            rows.append((penalty, fit.effective_terms, train_rmse, test_rmse, cv_rmse))
        scored_rows = (row for row in rows if row[-1] is not None)
        best_row = min(scored_rows, key=lambda row: row[-1], default=None)
        flagged_rows = [(*row, row is best_row) for row in rows]
        return create_local_table(
            self.train_rows.sparkSession, flagged_rows, _PENALTIES_SCHEMA
        )

    def influence(self) -> DataFrame:
        """Return each training rating with its `with_influence` diagnostics for the full model."""
        return with_influence(self.train_rows, self.train, "rating").drop(
            "in_train", *TERMS
        )
