"""Binary classification of sequences, using the probabilities of mined patterns as features."""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.functions.evaluation import double
from fogtrail.functions.probability import Threshold
from fogtrail.learning.features import (
    build_feature_entries,
    index_features,
    with_feature_vector,
)
from fogtrail.operators.mining import DEFAULT_MAX_LENGTH, mine
from fogtrail.operators.sequences import SequenceDatabase
from fogtrail.operators.support import containment
from fogtrail.scaling.distribution import broadcast_if_small, create_local_df
from fogtrail.scaling.scratch import materialize


@dataclass(frozen=True)
class PatternClassifier:
    """A logistic regression on pattern probabilities.

    Attributes:
        weights: One row per mined ``pattern`` with its feature index (``slot``) and fitted ``weight``.
        intercept: The log-odds of a sequence that contains none of the patterns.
    """

    weights: DataFrame
    intercept: float

    @classmethod
    def fit(
        cls,
        training: SequenceDatabase,
        label: str,
        min_support: Threshold | float = Threshold(5, one_in=100),
        max_length: int = DEFAULT_MAX_LENGTH,
        reg_param: float = 0.01,
        max_iterations: int = 200,
    ) -> PatternClassifier:
        """Fit on a database whose key column ``label`` is 0 or 1.

        Each class is mined with its own threshold, so that minority-class patterns are not missed. Elastic-net
        regularization of strength ``reg_param`` zeroes out the many uninformative patterns. A model that has not
        converged after ``max_iterations`` is returned with a warning.
        """
        training = training.stored()
        features = materialize(
            index_features(
                mine(training, min_support, max_length, by=[label])
                .select("pattern")
                .distinct()
            )
        )
        n_features = features.count()
        n_positive = training.sizes.where(F.col(label) == 1).count()
        if not n_features or n_positive in (0, training.n_sequences):
            prior_log_odds = math.log(
                (n_positive + 1) / (training.n_sequences - n_positive + 1)
            )
            return cls(features.withColumn("weight", F.lit(0.0)), prior_log_odds)
        examples = materialize(
            with_feature_vector(
                build_feature_entries(training, features), n_features
            ).select(label, "features")
        )
        regression = LogisticRegression(
            labelCol=label, regParam=reg_param, elasticNetParam=0.5, tol=1e-4
        )
        model = regression.setMaxIter(max_iterations).fit(examples)
        if model.summary.totalIterations >= max_iterations:
            warnings.warn(
                f"the classifier has not converged in {max_iterations} iterations",
                stacklevel=2,
            )
        # The last digits depend on task completion order. Rounding makes the fit reproducible.
        weights = list(enumerate(model.coefficients.toArray().round(6)))
        weights_df = create_local_df(training.spark, weights, "slot int, weight double")
        return cls(features.join(weights_df, "slot"), round(model.intercept, 6))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PatternClassifier:
        return cls(
            spark.read.parquet(f"{path}/weights"),
            spark.read.parquet(f"{path}/intercept").first().intercept,
        )

    def save(self, path: str) -> None:
        self.weights.write.parquet(f"{path}/weights")
        intercept_df = create_local_df(
            self.weights.sparkSession, [(self.intercept,)], "intercept double"
        )
        intercept_df.write.parquet(f"{path}/intercept")

    def score(self, database: SequenceDatabase) -> DataFrame:
        """Return each sequence's keys and ``score``, the predicted probability of label 1."""
        keys = list(database.keys)
        weights = self.weights.where("weight != 0")
        terms = containment(database, weights).join(
            broadcast_if_small(weights), "pattern"
        )
        # Decimal sums are exact in any order, so identical sequences get identical scores.
        terms = terms.selectExpr(
            *keys, "cast(prob * weight AS decimal(28, 12)) AS term"
        )
        grouped = terms.unionByName(
            database.sizes.select(*keys), allowMissingColumns=True
        ).groupBy(*keys)
        return grouped.agg(
            F.expr(
                f"1 / (1 + exp(-{double(self.intercept)} - coalesce(sum(term), 0))) AS score"
            )
        )
