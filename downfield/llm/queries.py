"""Corpus jobs over whole tables: each takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downfield.llm import (best_fit_packing, context_mixing, decontamination, exact_top_k,
                           language_id, near_duplicates, personal_data, source_mixing, toxicity,
                           warc)
from downfield.llm.common import fold, table


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, on a grid of 1/1024."""
    vectors = exact_top_k.integer_vectors(table(spark, tables_dir, "embeddings"),
                                          F.col("vec_id"), F.col("embedding"), 1024)
    return exact_top_k.top_k(vectors, vectors.where("id % 100 = 0"), k=10)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat ten or more words in a row of a benchmark item."""
    return decontamination.contaminated(table(spark, tables_dir, "documents"),
                                        table(spark, tables_dir, "benchmark"))


def label_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality weights for sampling: good documents 2, poor ones 0.5."""
    return table(spark, tables_dir, "labels").select(
        "doc_id", F.when(F.col("quality") == 1, 2.0).when(F.col("quality") == 0, 0.5)
        .alias("weight"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that each document gives to a mix of sources weighted 1, 2, 3."""
    return source_mixing.mix(table(spark, tables_dir, "documents"),
                             label_weights(spark, tables_dir))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probabilities of all documents; every fifth is held out."""
    held_out = fold(F.col("doc_id"), 5) == 1
    return (context_mixing.score_texts(table(spark, tables_dir, "documents"), ~held_out)
            .select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                    "train_tokens", "base_score", "score", "bits_per_byte"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; every fourth is held out from learning."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    model = language_id.fit(docs.where(~held_out), language_id.vocabulary())
    return (docs.select("doc_id", held_out.alias("held_out"),
                        language_id.identify(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; labels of every third are held out."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = toxicity.fit(docs, table(spark, tables_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        toxicity.toxicity(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.score",
                    (F.col("found.score") >= 0.7).cast("int").alias("predicted"),
                    "found.sentences"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document; counts and digest cover the fixed
    patterns, ``spans`` also what the learnt contexts add."""
    found = personal_data.find_spans(table(spark, tables_dir, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long").alias(f"n_{k}")
              for k in personal_data.KINDS]
    base = personal_data.span_text(F.col("base")).cast("binary")
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"),
                        personal_data.span_text(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    files = warc.write_archives(table(spark, tables_dir, "pages"))
    return (warc.with_originals(warc.read_archives(files, payloads=False))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of at most 1024 tokens, packed into sequences."""
    pieces = best_fit_packing.token_pieces(table(spark, tables_dir, "documents"), 1024)
    return best_fit_packing.pack(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 1024)
