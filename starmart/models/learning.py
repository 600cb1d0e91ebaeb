"""Train linear models on historical data, save them, and score with the saved models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmart.runtime import checkpoint

HASHED_FEATURES = 1 << 15


@dataclass(frozen=True)
class LinearModel:
    """Linear regression, or logistic regression if ``is_binary``. The label and features are SQL expressions.

    Feature hashing keeps the model size fixed regardless of seller or state cardinality, and
    values unseen in training have no effect. Each numeric feature has a missing-value
    indicator, so no rows need to be dropped.

    ``prior_rows`` sets the ridge penalty: the coefficient of a value seen in roughly this many
    rows is shrunk by half.
    """

    label: str
    numbers: Mapping[str, str]
    categories: Mapping[str, str]
    is_binary: bool = False
    prior_rows: float = 2.0

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add a column for each feature."""
        return df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in self._features().items())
        )

    def train(self, features_df: DataFrame, path: str) -> None:
        """Fit on the output of ``with_features`` and save the model to a new directory.

        If the label is constant, the saved model always predicts that value.
        """
        training_df = features_df.selectExpr(
            *self._features(), f"double({self.label}) AS label"
        )
        row_count, min_label, max_label = training_df.agg(
            count("*"), F.min("label"), F.max("label")
        ).first()
        if min_label == max_label:
            stages = [
                SQLTransformer(
                    statement=f"SELECT *, {min_label or 0.0}D AS prediction FROM __THIS__"
                )
            ]
        else:
            estimator_cls = LogisticRegression if self.is_binary else LinearRegression
            stages = [
                FeatureHasher(
                    inputCols=list(self._features()),
                    outputCol="features",
                    numFeatures=HASHED_FEATURES,
                ),
                estimator_cls(
                    regParam=self.prior_rows / row_count,
                    standardization=False,
                    maxIter=50,
                    tol=1e-4,
                ),
            ]
        Pipeline(stages=stages).fit(training_df).save(path)

    def score(self, features_df: DataFrame, path: str) -> DataFrame:
        """Add the saved model's ``score`` (predicted value or probability) to the output of ``with_features``."""
        scored = PipelineModel.load(path).transform(features_df)
        score = (
            vector_to_array("probability")[1]
            if "probability" in scored.columns
            else col("prediction")
        )
        return scored.select(*features_df.columns, score.alias("score"))

    def backtest(
        self, df: DataFrame, train_filter: str, test_filter: str, path: str
    ) -> DataFrame:
        """Train on rows matching ``train_filter``, save the model, and score rows matching ``test_filter`` with it."""
        features_df = checkpoint(self.with_features(df))
        self.train(features_df.filter(train_filter), path)
        return self.score(features_df.filter(test_filter), path)

    def _features(self) -> dict[str, str]:
        features = {
            f"category_{name}": f"string({expr})"
            for name, expr in self.categories.items()
        }
        for name, expr in self.numbers.items():
            features[f"number_{name}"] = f"nvl(double({expr}), 0)"
            features[f"missing_{name}"] = f"double(({expr}) IS NULL)"
        return features
