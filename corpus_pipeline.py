"""Pipeline that turns raw documents into packed training sequences, writing each stage's output to Parquet.

Every stage requires only ``doc_id`` and ``text``, processes text of any length without truncation, and returns
empty output for empty input. All but the last pass other columns through, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.llm.decontamination import decontaminate
from fogtrail.llm.near_duplicates import drop_near_duplicates
from fogtrail.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from fogtrail.llm.pseudonyms import pseudonymize_column
from fogtrail.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    get_pseudonym_key,
)
from fogtrail.llm.tables import read_corpus_table
from fogtrail.llm.tokenizing import resolve_tokenizer_path
from fogtrail.llm.toxicity import ToxicityModel
from fogtrail.scaling.scratch import new_scratch_path
from fogtrail.sources.tables import write_table

# The vocabulary has fewer than 65,536 entries.
ID_BYTES = 2


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and keep all documents that score below the threshold.

    Null text is treated as empty. Duplicate rows count once in training and are kept or dropped together.
    """
    model = ToxicityModel.fit(docs, read_corpus_table(spark, sf_dir, "labels"))
    return docs.where(model.probability() < TOXICITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first of each group of exact and near duplicates.

    Null and empty texts form one group. Identical rows are reduced to one, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Keep the rest, including duplicates and null or empty text."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize personal data in ``text``, keeping every row, including duplicates. Null text stays null.

    The ``n_chars`` column is recomputed if present.
    """
    pseudonymized = docs.withColumn(
        "text", pseudonymize_column(F.col("text"), get_pseudonym_key(spark))
    )
    if "n_chars" not in docs.columns:
        return pseudonymized
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
    return pseudonymized.withColumn("n_chars", F.coalesce(n_chars, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with token ``ids`` as little-endian 16-bit integers and ``doc_ids``.

    Null or empty text produces only the end token id. Duplicate rows are each packed.
    """
    pieces = tokenize_and_split(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        PACKING_END_ID,
        SEQUENCE_TOKENS,
        ID_BYTES,
    )
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("pseudonyms", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table in ``sf_dir``, passing each stage's output to the next."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
