"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from __future__ import annotations

import os
import secrets
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fogtrail.llm.decontamination import find_leaks, filter_significant_leaks
from fogtrail.llm.language_model import LanguageModel
from fogtrail.llm.near_duplicates import with_duplicate_classes
from fogtrail.llm.packing import tokenize_and_split, pack_pieces
from fogtrail.llm.pseudonyms import pseudonymize
from fogtrail.llm.quality import QualityModel
from fogtrail.llm.repeats import deduplicate_substrings
from fogtrail.llm.tables import read_corpus_table
from fogtrail.llm.templates import extract_main_text
from fogtrail.llm.token_files import read_token_files, write_token_files
from fogtrail.llm.tokenizing import resolve_tokenizer_path
from fogtrail.llm.toxicity import ToxicityModel
from fogtrail.scaling.scratch import new_scratch_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 2
SEQUENCE_TOKENS = 1024
TOXICITY_THRESHOLD = GOOD_FROM = 0.3
KEY_SETTING = "spark.fogtrail.pseudonym_secret"
KEY_VARIABLE = "FOGTRAIL_PSEUDONYM_SECRET"


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each document piece."""
    return build_packing_layout(read_corpus_table(spark, data_dir, "documents"))


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Tokenize, split and pack ``documents``, replacing each piece's token ids with a checksum."""
    pieces_df = tokenize_and_split(
        documents,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        PACKING_END_ID,
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count, and item with the most matching bytes."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    ranked_leaks = F.expr(
        "transform(leaks, leak -> struct(leak.edits - leak.n_bytes AS rank, leak AS leak))"
    )
    return find_leaks(documents, benchmark).select(
        "doc_id",
        (F.size(filter_significant_leaks("leaks")) > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        *(
            F.array_min(ranked_leaks)["leak"][field].alias(field)
            for field in ("item_id", "edits", "n_bytes")
        ),
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with format-preserving pseudonyms."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(documents, get_pseudonym_key(spark))


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the key from the Spark config or environment. If unset, warn and generate one for the session."""
    if key := spark.conf.get(KEY_SETTING, None) or os.environ.get(KEY_VARIABLE):
        return key
    warnings.warn(
        f"{KEY_SETTING} is not set, so these pseudonyms will match no other session's",
        stacklevel=2,
    )
    spark.conf.set(KEY_SETTING, key := secrets.token_hex())
    return key


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of 75% of the ids and score all documents."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold(4) == 2
    scored_df = ToxicityModel.fit(documents, labels.where(~held_out)).score(
        documents, TOXICITY_THRESHOLD
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels of 80% of the ids and score all documents."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold(5) == 0
    scored_df = QualityModel.fit(documents, labels.where(~held_out)).score(
        documents, GOOD_FROM
    )
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def export_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in shared scratch storage, then read them back and checksum the token ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        documents, output_dir, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag all but the earliest document in each cluster."""
    clustered_df = with_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clustered_df.selectExpr(
        "doc_id", "class_id", "NOT doc_id <=> class_id AS is_duplicate"
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS bigint) AS n_chars"
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on 90% of the ids and return bigram and baseline log probabilities for all documents."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold(10) == 0
    model = LanguageModel.fit(documents.where(~held_out))
    train_tokens = F.lit(model.scorer.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document, and summarize what remains."""
    return deduplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _fold(n_folds: int) -> Column:
    """Assign a deterministic fold by hashing ``doc_id``. Null ids get no fold, so they are scored but not trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
