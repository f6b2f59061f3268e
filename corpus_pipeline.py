"""Prepare a corpus for training: five stages over the documents table.

Each stage takes (spark, docs, tables_dir) and returns the documents it
leaves, with the columns it got; the last one returns the mixed corpus.
Null and empty texts have no recognisable language and leave first. Repeated
rows are near-duplicates of each other, so one of them stays. Without documents
every stage returns an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm import (decontamination, language_id, near_duplicates, personal_data,
                           source_mixing)
from downfield.llm.common import stored, table
from downfield.llm.queries import label_weights

LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing ``lang``.
    Without any labelled document there is nothing to learn, and all stay."""
    model = language_id.fit(docs, language_id.vocabulary())
    if not model.languages:
        return docs
    found = docs.select(F.struct("*").alias("doc"),
                        language_id.identify(F.col("text"), model).alias("found"))
    kept = found.where((F.col("found.lang_pred") != language_id.UNKNOWN)
                       & (F.col("found.score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(*[F.coalesce("doc.lang", "found.lang_pred").alias(c) if c == "lang"
                         else F.col("doc")[c].alias(c) for c in docs.columns])


def without_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontamination.drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask personal data in every text."""
    return _measured(personal_data.mask_documents(docs))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return _measured(source_mixing.mixture(docs, label_weights(spark, tables_dir)))


def _measured(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language", known_language),
    ("near_duplicates", without_duplicates),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("mix", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in ``tables_dir``, each one's result
    written to the shared folder and read by the next."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
