"""Prepare labelled training texts for classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fogtrail.llm.frames import sanitize_text
from fogtrail.scaling.distribution import prepare_join_side


def resolve_labels(labels: DataFrame, label_col: str, prevailing: int) -> DataFrame:
    """Return one ``doc_id, label`` row per id whose ``label_col`` is 0 or 1. Conflicts resolve to ``prevailing``."""
    valid_df = (
        labels.select("doc_id", F.col(label_col).try_cast("int").alias("label"))
        .dropna()
        .where("label IN (0, 1)")
    )
    return valid_df.groupBy("doc_id").agg(
        (F.max if prevailing else F.min)("label").alias("label")
    )


def get_labelled_texts(
    documents: DataFrame, labels: DataFrame, prevailing: int
) -> DataFrame:
    """Return each distinct ``text`` of the documents in ``labels``, with its ``hash`` and ``label``.

    Conflicting labels resolve to ``prevailing``. Texts are deduplicated within each task before the shuffle, so a
    heavily duplicated text cannot overload a task or dominate a model.
    """
    labelled_df = documents.select("doc_id", sanitize_text().alias("text")).join(
        prepare_join_side(labels), "doc_id"
    )
    label_agg = (F.max if prevailing else F.min)("label").alias("label")
    return labelled_df.groupBy(F.xxhash64("text").alias("hash")).agg(
        F.min("text").alias("text"), label_agg
    )
