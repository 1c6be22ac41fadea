"""Per-row influence diagnostics for a least-squares fit (Cook, 1977), without refitting.

All leave-one-out statistics follow from a row's residual and leverage. The leverage is the squared
norm of the row after whitening with the fit's R factor. A single pass with no shuffle therefore
replaces one refit per row.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.measures import is_finite, number
from halfstar.models.least_squares import TOLERANCE, QRFactor

# A row whose leverage is this close to 1 fully determines a coefficient.
LEVERAGE_TOLERANCE = 1e-7


def with_influence(df: DataFrame, qr_factor: QRFactor, outcome: str) -> DataFrame:
    """Add influence diagnostics for regressing `outcome` on the other columns of `qr_factor`.

    `df` must hold the rows that `qr_factor` was computed from. The added columns are:

    - `fitted` and `leverage`: the fitted value, and the weight of the row's own outcome in it;
    - `left_out_residual`: the outcome minus the prediction from a fit on all other rows;
    - `studentized`: that residual divided by its standard error;
    - `cooks_distance`: the change in coefficients without the row, relative to their uncertainty.

    The last three are null for a row that fully determines a coefficient. The last two are also
    null when there is no residual variance to scale by.
    """
    fit = qr_factor.fit(outcome)
    terms, inverse = list(fit.weights), fit.inverse

    def add_leverage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([batch[term].to_numpy(False) for term in terms], float)
            whitened = inverse.T @ values.reshape(len(terms), len(batch))
            yield batch.append_column("leverage", pa.array((whitened**2).sum(axis=0)))

    rmse, outcome_rms = (
        qr_factor.rmse(outcome, w) or 0.0 for w in (fit.weights, {outcome: 0.0})
    )
    rss = number(rmse**2 * fit.n_rows if rmse > TOLERANCE * outcome_rms else None)
    dof = fit.n_rows - len(terms)

    fitted_df = df.filter(is_finite(*qr_factor.columns)).withColumn(
        "fitted", fit.prediction()
    )
    leverage_df = fitted_df.mapInArrow(
        add_leverage, fitted_df.withColumn("leverage", number(None)).schema
    )
    leverage = F.col("leverage")
    residual = F.col(outcome) - F.col("fitted")
    one_minus_leverage = F.when(1 - leverage > LEVERAGE_TOLERANCE, 1 - leverage)
    loo_residual = residual / one_minus_leverage
    loo_rss = rss - residual * loo_residual
    loo_variance = F.try_divide(
        F.when(loo_rss > TOLERANCE * rss, loo_rss), F.lit(dof - 1)
    )
    cooks_numerator = loo_residual * loo_residual * leverage * dof
    return leverage_df.withColumns(
        {
            "left_out_residual": loo_residual,
            "studentized": residual / F.sqrt(loo_variance * one_minus_leverage),
            "cooks_distance": F.try_divide(cooks_numerator, rss * len(terms)),
        }
    )
