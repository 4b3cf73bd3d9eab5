"""Logistic regression over named feature columns: fit, save, reload, score and evaluate."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit

from wardlog.cluster import files
from wardlog.cluster.concurrency import run_concurrently

# Saved model kinds. Each is also the name of the marker file written when fitting completes.
LOGISTIC = "logistic"
BASELINE = "baseline"

_MAX_ITERATIONS = 1000
# Partial gradients are summed in task completion order; rounding hides the resulting floating-point noise.
_SCORE_DIGITS = 6


@dataclass(frozen=True)
class Classifier:
    """A binary classifier for the boolean column ``label``, saved with its quality report in ``folder``.

    Attributes:
        features: Numeric feature columns, which must not contain nulls.
        baseline: A column of baseline scores from 0 to 1 that the model is compared against.
    """

    folder: str
    features: Sequence[str]
    label: str
    baseline: str

    def fit(self, train_df: DataFrame) -> None:
        """Fit on labelled rows until convergence and save the model. An existing model is never overwritten.

        If either class is missing, the saved model falls back to the baseline score.
        """
        spark, kind = train_df.sparkSession, BASELINE
        if files.exists(spark, self._model_path):
            raise FileExistsError(f"{self.folder} already holds a model")
        if all(self._class_sizes(train_df)):
            estimator = LogisticRegression(
                labelCol="_target", regParam=0.01, maxIter=_MAX_ITERATIONS, tol=1e-4
            )
            model = estimator.fit(self._with_target(self._with_vector(train_df)))
            kind = LOGISTIC
            if model.summary.totalIterations >= _MAX_ITERATIONS:
                raise RuntimeError(
                    f"the model of {self.label} has not converged in {_MAX_ITERATIONS} iterations"
                )
            model.save(self._weights_path)
        files.touch(spark, f"{self._model_path}/{kind}")

    def saved_kind(self, spark: SparkSession) -> str:
        """Return the kind of model saved in ``folder``."""
        for kind in (LOGISTIC, BASELINE):
            if files.exists(spark, f"{self._model_path}/{kind}"):
                return kind
        raise FileNotFoundError(f"{self.folder} holds no fitted model")

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the saved model's positive-class probability as ``output_col``."""
        if self.saved_kind(df.sparkSession) == BASELINE:
            return df.withColumn(output_col, col(self.baseline))
        scored = LogisticRegressionModel.load(self._weights_path).transform(
            self._with_vector(df)
        )
        probability = F.round(vector_to_array(col("probability"))[1], _SCORE_DIGITS)
        return scored.select(*df.columns, probability.alias(output_col))

    def report(self, holdout_df: DataFrame, score_col: str) -> None:
        """Write a JSON report with the model kind, class counts and ROC AUC of ``score_col`` and the baseline."""
        spark = holdout_df.sparkSession
        positives, negatives = self._class_sizes(holdout_df)

        def compute_auc(column: str) -> float | None:
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol=column, labelCol="_target"
            )
            return (
                evaluator.evaluate(self._with_target(holdout_df))
                if positives and negatives
                else None
            )

        model_auc, baseline_auc = run_concurrently(
            spark, lambda: compute_auc(score_col), lambda: compute_auc(self.baseline)
        )
        spark.range(1, numPartitions=1).select(
            lit(self.saved_kind(spark)).alias("model"),
            lit(positives).alias("positives"),
            lit(negatives).alias("negatives"),
            lit(model_auc).cast("double").alias("auc"),
            lit(baseline_auc).cast("double").alias("baseline_auc"),
        ).write.json(f"{self.folder}/quality")

    @property
    def _model_path(self) -> str:
        return f"{self.folder}/model"

    @property
    def _weights_path(self) -> str:
        return f"{self._model_path}/weights"

    def _class_sizes(self, df: DataFrame) -> tuple[int, int]:
        return tuple(
            df.select(count_if(self.label), count_if(~col(self.label))).first()
        )

    def _with_vector(self, df: DataFrame) -> DataFrame:
        feature_array = array(*(col(name).cast("double") for name in self.features))
        return df.withColumn("features", array_to_vector(feature_array))

    def _with_target(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_target", col(self.label).cast("double"))
