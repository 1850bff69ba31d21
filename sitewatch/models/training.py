"""Fit, save and evaluate logistic regression models. Shared by all three warehouse models."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from sitewatch.plans.warehouse import Warehouse
from sitewatch.session import run_in_parallel, materialize
from sitewatch.sources.tables import next_version

logger = logging.getLogger(__name__)

CATEGORY_BUCKETS = 256


@dataclass(frozen=True)
class Classifier:
    """A named binary classifier and its feature definitions.

    ``numbers`` maps numeric features to non-null SQL expressions of roughly unit scale.
    ``categories`` lists string columns, hashed to tolerate unseen values. ``shrinkage`` is the L2
    regularization strength, which only matters for small training sets. ``baseline`` is the SQL
    expression for the rule-based score that the model should outperform.
    """

    name: str
    numbers: Mapping[str, str]
    baseline: str
    categories: tuple[str, ...] = ()
    shrinkage: float = 1.0

    def fit(self, examples: DataFrame) -> tuple[PipelineModel, int]:
        """Fit on rows with a ``label`` of 0 or 1 and return the model and training row count."""
        train_df = materialize(
            self._with_numbers(examples).select(
                "label", *self.numbers, *self.categories
            )
        )
        row_count, positives = train_df.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        if not 0 < positives < row_count:
            train_df = self._base_rate_only(train_df)
        stages, input_cols = [], list(self.numbers)
        if self.categories:
            hasher = FeatureHasher(
                inputCols=self.categories, numFeatures=CATEGORY_BUCKETS
            )
            stages.append(hasher.setOutputCol("hashed"))
            input_cols.append("hashed")
        stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
        # With few features, Newton's method converges in a few passes; gradient descent needs 100.
        regression = GeneralizedLinearRegression(
            family="binomial",
            predictionCol="probability",
            regParam=self.shrinkage / max(row_count, 1),
            tol=1e-3,
        )
        return Pipeline(stages=[*stages, regression]).fit(train_df), row_count

    def predict(self, model: PipelineModel, df: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of label 1 to each row."""
        return model.transform(self._with_numbers(df)).select(
            *df.columns, "probability"
        )

    def train(
        self, warehouse: Warehouse, examples: DataFrame, held_out: DataFrame
    ) -> PipelineModel:
        """Fit a model, save it to the warehouse and log held-out metrics to ``model_reports``."""
        model, training_rows = self.fit(examples)
        path = next_version(warehouse.spark, f"{warehouse.root}/models/{self.name}")
        _, metrics = run_in_parallel(
            warehouse.spark,
            lambda: model.save(path),
            lambda: self.assess(model, held_out),
        )
        report = {
            "model": self.name,
            "path": path,
            "training_rows": training_rows,
            **metrics,
        }
        warehouse.model_reports.append_row(**report)
        logger.info("Trained a model: %s", report)
        return model

    def assess(
        self, model: PipelineModel, held_out: DataFrame
    ) -> dict[str, float | None]:
        """Return held-out metrics. Model and baseline ROC AUC are None unless both labels occur."""
        scored = materialize(
            self.predict(model, held_out).selectExpr(
                "label", "probability", f"double({self.baseline}) AS baseline"
            )
        )
        row_count, positives, mean_probability = scored.selectExpr(
            "count(*)", "count_if(label = 1)", "avg(probability)"
        ).first()

        def compute_auc(score_col: str) -> float | None:
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol=score_col, numBins=0
            )
            return evaluator.evaluate(scored) if 0 < positives < row_count else None

        return {
            "held_out_rows": row_count,
            "held_out_positives": positives,
            "mean_probability": mean_probability,
            "auc": compute_auc("probability"),
            "baseline_auc": compute_auc("baseline"),
        }

    def _base_rate_only(self, df: DataFrame) -> DataFrame:
        """Build an intercept-only, Laplace-smoothed training set for single-class or empty data."""
        pseudo_examples = df.sparkSession.range(2, numPartitions=1)
        return (
            df.select("label")
            .union(pseudo_examples)
            .selectExpr(
                "label",
                *(f"0D AS {name}" for name in self.numbers),
                *(f"string(NULL) AS {name}" for name in self.categories),
            )
        )

    def _with_numbers(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", *(f"double({sql}) AS {name}" for name, sql in self.numbers.items())
        )
