"""Aggregate expressions that evaluate predictions against ground truth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.schemas import ERROR_SUMS


class ErrorMetrics:
    """Error metrics of ``prediction`` against ``truth``, each returned as an aggregate column.

    Rows are weighted by ``weight``. Rows with a null weight are excluded.
    """

    def __init__(self, prediction: str, truth: str, weight: Column | None = None):
        self._weight = F.lit(1) if weight is None else weight
        self._truth = F.when(self._weight.isNotNull(), F.col(truth).cast("double"))
        self._error = F.col(prediction).cast("double") - self._truth

    def _mean(self, value: Column) -> Column:
        return F.sum(value * self._weight) / self.count()

    def count(self) -> Column:
        """Return the weighted number of predictions."""
        return F.sum(self._weight)

    def bias(self) -> Column:
        """Return the mean error, which is positive if predictions are too high."""
        return self._mean(self._error)

    def mae(self) -> Column:
        """Return the mean absolute error."""
        return self._mean(F.abs(self._error))

    def mse(self) -> Column:
        """Return the mean squared error."""
        return self._mean(self._error * self._error)

    def rmse(self) -> Column:
        """Return the root mean squared error."""
        return F.sqrt(self.mse())

    def sums(self) -> list[Column]:
        """Return the ``ERROR_SUMS`` columns. Unlike means, they can be re-aggregated across groups."""
        terms = (F.lit(1), self._error, F.abs(self._error), self._error * self._error)
        return [
            F.sum(term * self._weight).alias(name)
            for term, name in zip(terms, ERROR_SUMS.names, strict=True)
        ]

    def r2(self) -> Column:
        """Return R-squared. If the ground truth is constant, return 1 for a perfect prediction and 0 otherwise."""
        variance = self._mean(self._truth * self._truth) - F.pow(
            self._mean(self._truth), 2
        )
        is_constant = F.min(self._truth) == F.max(self._truth)
        return F.when(is_constant, (self.mse() == 0).cast("double")).otherwise(
            1 - F.try_divide(self.mse(), variance)
        )


def pooled_error_metrics() -> list[Column]:
    """Aggregate ``ERROR_SUMS`` across groups and derive the pooled ``bias``, ``mae`` and ``rmse``."""
    count, error_sum, abs_error_sum, squared_error_sum = totals = [
        F.sum(name) for name in ERROR_SUMS.names
    ]
    metrics = {
        "bias": error_sum / count,
        "mae": abs_error_sum / count,
        "rmse": F.sqrt(squared_error_sum / count),
    }
    return [
        value.alias(name)
        for name, value in (
            *zip(ERROR_SUMS.names, totals, strict=True),
            *metrics.items(),
        )
    ]


def round_prediction(prediction: Column) -> Column:
    """Round half to even to an integer bike count. It is not clamped, so out-of-range forecasts stay visible."""
    return F.rint(prediction).cast("int")
