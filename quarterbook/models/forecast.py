"""Forecast each filer's total for the latest quarter from earlier quarters, for comparison with the filed total.

Totals are modelled on a log scale. The baseline is the median of the filer's last four totals, which is robust
to a single mistyped amount. A regression over all filers then corrects it for common growth and for
how the latest total and the long-run mean differ from that median.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterbook.distributed.workspace import materialize
from quarterbook.functions.quarters import quarter_number
from quarterbook.operators.expenses import aggregate_positive_by_filer

MIN_HISTORY = 2

_RECENT_QUARTERS = 4

# Ridge penalty in pseudo-observations. It shrinks the correction towards zero, less so as the training set grows.
_PRIOR_CASES = 50


def forecast_latest_quarter(ledger: DataFrame) -> DataFrame:
    """Return one forecast per filer with positive totals in the latest quarter and at least two earlier ones.

    The latest quarter is held out of training. ``actual`` is the total filed for it, ``forecast`` the
    prediction, and ``last_total`` the most recent earlier total, which serves as the naive benchmark.
    """
    totals = _quarter_totals(ledger)
    latest_quarter = totals.agg(F.max("quarter")).first()[0]
    samples = materialize(
        _with_history(totals).where(F.col("history_quarters") >= MIN_HISTORY)
    )
    correction = _fit_correction(
        samples.where(F.col("quarter") < F.lit(latest_quarter))
    )
    return samples.where(F.col("quarter") == F.lit(latest_quarter)).select(
        "reg_id",
        "period_label",
        "history_quarters",
        F.col("total").alias("actual"),
        F.exp(F.col("median") + correction).alias("forecast"),
        F.exp("latest").alias("last_total"),
    )


def forecast_errors() -> dict[str, Column]:
    """Return aggregate expressions for the mean absolute log error of the model and the last-total benchmark."""

    def mean_abs_log_error(prediction_col):
        return F.avg(F.abs(F.log(F.col(prediction_col) / F.col("actual"))))

    return {
        "forecast_error": mean_abs_log_error("forecast"),
        "last_total_error": mean_abs_log_error("last_total"),
    }


def _quarter_totals(ledger: DataFrame) -> DataFrame:
    """Sum positive amounts by filer and period label. A line's year is ignored, as it may be missing or conflict."""
    totals = aggregate_positive_by_filer(ledger, ["period_label"])
    log_totals = totals.withColumns(
        {"quarter": quarter_number("period_label"), "level": F.log("total")}
    )
    return log_totals.where(F.col("quarter").isNotNull())


def _with_history(totals: DataFrame) -> DataFrame:
    """Add lag and rolling features from earlier quarters. Each filer's window partition has one row per quarter."""
    filer_window = Window.partitionBy("reg_id").orderBy("quarter")
    history_window = filer_window.rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumns(
        {
            "history_quarters": F.row_number().over(filer_window) - 1,
            "latest": F.lag("level").over(filer_window),
            "long_run": F.avg("level").over(history_window),
            "median": F.percentile("level", 0.5).over(
                filer_window.rowsBetween(-_RECENT_QUARTERS, -1)
            ),
        }
    )


def _fit_correction(samples: DataFrame) -> Column:
    """Fit the correction by ridge regression, building the normal equations in a single aggregation."""
    features = [
        F.lit(1.0),
        F.col("latest") - F.col("median"),
        F.col("long_run") - F.col("median"),
    ]
    target = F.col("level") - F.col("median")
    sums = samples.agg(
        *(F.sum(left * right) for left in features for right in (*features, target))
    ).first()
    products = np.array([total or 0.0 for total in sums]).reshape(len(features), -1)
    weights = np.linalg.solve(
        products[:, :-1] + _PRIOR_CASES * np.eye(len(features)), products[:, -1]
    )
    return sum(feature * float(weight) for feature, weight in zip(features, weights))
