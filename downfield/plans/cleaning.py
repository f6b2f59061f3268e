"""Cleaning jobs over the delivered play table."""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession

from downfield.operators import cleaning
from downfield.session import run_dir
from downfield.sources import tables
from downfield.sources.csv_files import cleaned_name, write_csv

log = logging.getLogger("downfield")


def clean_decision_plays(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Real play-call decisions with a known down, distance and field
    position, in the 40 decision columns; also written as a headed CSV named
    ``plays_cleaned.csv`` in the output folder."""
    plays = tables.plays(spark, tables_dir)
    cleaned = cleaning.clean_decisions(plays)
    target = posixpath.join(out_dir or run_dir(spark, "clean_decision_plays"),
                            cleaned_name("plays.csv"))
    write_csv(cleaned, target)
    log.info("clean_decision_plays wrote %s", target)
    return cleaned


def clean_situation_plays(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """The 16 situation columns with incomplete rows dropped, written to the
    output folder. The row counts before and after are logged and kept beside
    the table in ``counts``; counting whole Parquet tables reads no column."""
    plays = tables.plays(spark, tables_dir)
    rows = cleaning.clean_situations(plays)
    target = out_dir or run_dir(spark, "clean_situation_plays")
    rows.write.parquet(posixpath.join(target, "plays"))
    kept = spark.read.schema(rows.schema).parquet(posixpath.join(target, "plays"))
    before, after = plays.count(), kept.count()
    log.info("situation cleaning: %d rows before, %d after, %d columns",
             before, after, len(rows.columns))
    spark.createDataFrame([(before, after, len(rows.columns))],
                          "before bigint, after bigint, columns int") \
        .write.json(posixpath.join(target, "counts"))
    return kept


def run_outcome_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.run_outcomes(tables.plays(spark, tables_dir))


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(tables.plays(spark, tables_dir))


def first_plays(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    return cleaning.first_plays(tables.plays(spark, tables_dir), n)
