"""Runnable jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the league tables as ``<name>.parquet``.
Jobs that must write (cleaned CSV files, partitioned tables, models,
quarantine tables) take an optional output folder; by default they write to
a fresh folder under the session's shared output root (see
``downfield.session``).
"""
