"""Backtest results: predictions as of a cutoff date and their evaluation metrics on the holdout period."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


@dataclass(frozen=True)
class BacktestResult:
    """A model's predictions, with holdout metrics for the model and a simple baseline.

    A metric is ``None`` if it cannot be computed from the holdout data, e.g. when the cutoff is today.
    """

    cutoff: date
    predictions: DataFrame
    quality: Mapping[str, float | None]

    def record(self, path: str) -> DataFrame:
        """Append the evaluation metrics to the JSON dataset at ``path`` and return the predictions."""
        metric_columns = [
            lit(value).cast("double").alias(name)
            for name, value in self.quality.items()
        ]
        metrics_df = self.predictions.sparkSession.range(1, numPartitions=1).select(
            lit(self.cutoff).alias("cutoff"), *metric_columns
        )
        metrics_df.write.mode("append").json(path)
        return self.predictions
