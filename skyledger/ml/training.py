"""Train a model on historical data, save it, and score new rows with the saved model."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

logger = logging.getLogger(__name__)

NUM_HASHED_FEATURES = 1024


@dataclass(frozen=True)
class HoldoutPeriod:
    """A time-based split. Models train on flights before ``start``; ``end`` is the last day with known outcomes."""

    start: date = date(2026, 1, 1)
    end: date = date(2026, 5, 31)

    @property
    def is_training(self) -> Column:
        return F.col("scheduled_date") < self.start

    @property
    def is_evaluated(self) -> Column:
        return F.col("scheduled_date").between(self.start, self.end)


def encode_cyclical_feature(
    name: str, value: Column, period: float
) -> dict[str, Column]:
    """Encode a cyclical value as sine and cosine features, so the end of the cycle is adjacent to its start."""
    angle = value * 2 * F.pi() / period
    return {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}


@dataclass(frozen=True)
class Predictor:
    """A linear model over named feature expressions. All other columns are excluded to prevent data leakage.

    String features are hashed, which avoids a pass to build a vocabulary. Null or unseen categories have no
    dedicated weight.
    """

    features: Mapping[str, Column]
    label: Column
    estimator: LinearRegression | LogisticRegression

    def train_and_score(
        self, training_df: DataFrame, scoring_df: DataFrame, model_dir: str
    ) -> DataFrame:
        """Fit on ``training_df``, save the model to ``model_dir`` (which must not exist), and score ``scoring_df``.

        If ``training_df`` is empty, no model is saved and the estimates match those of a model with all-zero weights.
        """
        label = self.label.cast("double").alias("label")
        labeled_df = (
            training_df.withColumns(self._inputs).select(*self._inputs, label).persist()
        )
        try:
            if not labeled_df.count():
                logger.warning(
                    "there are no rows to train the model for %s on", model_dir
                )
                return scoring_df.withColumn(
                    "estimate", F.lit(0.5 if self._is_classifier else 0.0)
                )
            hasher = FeatureHasher(
                inputCols=list(self._inputs),
                outputCol="features",
                numFeatures=NUM_HASHED_FEATURES,
            )
            Pipeline(stages=[hasher, self.estimator]).fit(labeled_df).save(model_dir)
        finally:
            labeled_df.unpersist()
        return self.score(scoring_df, model_dir)

    def score(self, df: DataFrame, model_dir: str) -> DataFrame:
        """Add a saved model's prediction as ``estimate``. For a classifier, this is the positive-class probability."""
        scored_df = PipelineModel.load(model_dir).transform(
            df.withColumns(self._inputs)
        )
        estimate = (
            vector_to_array(scored_df.probability)[1]
            if self._is_classifier
            else scored_df.prediction
        )
        return scored_df.select(*df.columns, estimate.alias("estimate"))

    @property
    def _is_classifier(self) -> bool:
        return isinstance(self.estimator, LogisticRegression)

    @property
    def _inputs(self) -> dict[str, Column]:
        return {f"feature_{name}": value for name, value in self.features.items()}
