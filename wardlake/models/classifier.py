"""Persisted logistic regression shared by the binary classification models."""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, try_divide, zeroifnull

from wardlake.operators.shaping import literal_dataframe
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize

_NUM_HASHED_FEATURES = 1 << 13
_MAX_ITERATIONS = 40
# Scores are rounded to this many decimals to bound the size of the ROC curve; equal rounded scores count as ties.
_SCORE_DECIMALS = 4


@dataclass(frozen=True)
class Classifier:
    """Binary classifier for a boolean ``label`` column. ``name`` is its table in the lake's ``models`` layer.

    Categorical features are hashed, so unseen categories need no retraining, and nulls are ignored. Numeric
    features should be coarsely binned and roughly unit scale: identical examples are aggregated into weighted rows,
    so each iteration runs over distinct feature combinations instead of input rows. ``penalty`` is the precision
    of a Gaussian prior on the weights (L2 regularization), which shrinks rare categories towards the mean.
    """

    name: str
    categorical: tuple[str, ...]
    numeric: tuple[str, ...]
    penalty: float

    def train(self, lake: Lake, examples: DataFrame) -> None:
        """Fit and persist the model. The previous version is replaced only after the new one is fully saved."""
        features = [*self.categorical, *self.numeric]
        weighted = materialize(
            examples.groupBy(
                *features, col("label").cast("long").alias("label")
            ).count()
        )
        example_count = weighted.agg(F.sum("count")).first()[0] or 0
        # Add one pseudo-example with null features per class, so the fit is well defined even if a class is absent.
        pseudo_examples = (
            lake.spark.range(2, numPartitions=1)
            .toDF("label")
            .withColumn("count", lit(1))
        )
        estimator = LogisticRegression(
            weightCol="count",
            regParam=self.penalty / (example_count + 2),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-5,
            family="binomial",
        )
        model = estimator.fit(
            self._hashed(
                weighted.unionByName(pseudo_examples, allowMissingColumns=True)
            )
        )

        table = lake.table(f"models.{self.name}")
        model_dir = f"fits/{uuid4().hex[:12]}"
        model.save(f"{table.path}/{model_dir}")
        table.replace(
            literal_dataframe(
                lake.spark, [{"examples": example_count}], "examples bigint"
            ),
            fit=model_dir,
        )

    def score(self, lake: Lake, df: DataFrame, output_col: str) -> DataFrame:
        """Add the persisted model's positive-class probability as ``output_col``."""
        table = lake.table(f"models.{self.name}")
        model = LogisticRegressionModel.load(f"{table.path}/{table.notes['fit']}")
        scored = model.transform(self._hashed(df))
        return scored.select(
            *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
        )

    def record_quality(
        self, lake: Lake, held_out: DataFrame, label: Column, score_col: str
    ) -> DataFrame:
        """Compute and persist ranking and calibration metrics on held-out rows."""
        return lake.table(f"models.{self.name}_quality").replace(
            evaluate_ranking(held_out, label, score_col)
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        features = [*self.categorical, *self.numeric]
        return FeatureHasher(
            inputCols=features, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
        ).transform(df)


def evaluate_ranking(df: DataFrame, label: Column, score_col: str) -> DataFrame:
    """Return a single row with the row count, positive rate, mean score and ROC AUC."""
    histogram = df.groupBy(F.round(score_col, _SCORE_DECIMALS).alias("level")).agg(
        count_if(label).alias("positives"),
        count_if(~label).alias("negatives"),
        F.sum(score_col).alias("scores"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("level")) - col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    return histogram.withColumn("beaten", negatives_below).agg(
        zeroifnull(positives + negatives).alias("held_out_rows"),
        (positives / (positives + negatives)).alias("positive_share"),
        (F.sum("scores") / (positives + negatives)).alias("mean_score"),
        try_divide(
            try_divide(expr("sum(positives * beaten)"), positives), negatives
        ).alias("roc_area"),
    )
