"""Calibration of reported probabilities against reviewed events."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.operators.reviews import latest_reviews
from fogtrail.operators.sequences import merge_events
from fogtrail.scaling.scratch import materialize


@dataclass(frozen=True)
class Calibration:
    """An isotonic (non-decreasing, least-squares) regression of review labels on reported probability.

    Attributes:
        counts: ``n_events`` and ``n_confirmed`` for each reported ``prob`` of the labelled events.
        model: The fitted model, or None if no event is labelled, in which case probabilities are unchanged.
    """

    counts: DataFrame
    model: IsotonicRegressionModel | None

    @classmethod
    def fit(cls, item_rows: DataFrame, reviews: DataFrame) -> Calibration:
        """Fit on valid item rows, labelling each event by its latest ``confirm`` or ``reject`` review.

        Events are counted per probability and pooled per partition, so only the pooled steps reach the driver.
        """
        labels = latest_reviews(reviews.where("verdict IN ('confirm', 'reject')"))
        events = (
            item_rows.join(labels, ["sid", "eid"])
            .groupBy("sid", "eid", "review")
            .agg(F.expr("max(prob) AS prob"))
        )
        agg_exprs = (
            F.expr("count(*) AS n_events"),
            F.expr("count_if(review.prob = 1) AS n_confirmed"),
        )
        counts = materialize(events.groupBy("prob").agg(*agg_exprs))
        if counts.isEmpty():
            return cls(counts, None)
        regression = IsotonicRegression(
            featuresCol="prob", weightCol="n_events", predictionCol="calibrated"
        )
        return cls(
            counts,
            regression.fit(
                counts.withColumn("label", F.expr("n_confirmed / n_events"))
            ),
        )

    def curve(self) -> DataFrame:
        """Return ``counts`` with the ``calibrated`` value of each probability."""
        return self._with_calibrated(self.counts)

    def apply(self, item_rows: DataFrame) -> DataFrame:
        """Merge item rows into events with calibrated probabilities, dropping events calibrated to 0.

        Probability is per event, so its items are kept or dropped together. Values between labelled probabilities
        are linearly interpolated.
        """
        calibrated = self._with_calibrated(merge_events(item_rows)).withColumn(
            "prob", F.col("calibrated")
        )
        return calibrated.drop("calibrated").where("prob > 0")

    def _with_calibrated(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("calibrated", F.col("prob"))
            if self.model is None
            else self.model.transform(df)
        )
