"""downfield: play-by-play football analytics on Spark.

The package loads landed league feeds (plays, personnel, snap counts and
tracking stats) into partitioned tables, cleans them into situation and
decision datasets, derives situational labels and drive context with
window functions, trains and evaluates play-call models with MLlib, and
keeps current tables up to date with Structured Streaming.

Layout:

* ``functions``  column expressions shared by every job (buckets, labels,
  null and NaN handling, seeded hashing).
* ``sources``    table loading, landed CSV parsing, partitioned ingest
  and CSV export.
* ``operators``  ``DataFrame -> DataFrame`` transforms: de-duplication,
  cleaning, labels, aggregates, windows, quality checks.
* ``models``     feature encoding and MLlib training and scoring.
* ``streaming``  restartable streaming jobs over delivery feeds.
* ``plans``      runnable jobs: each takes ``(spark, tables_dir)`` and
  returns a DataFrame, composing the layers above.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
