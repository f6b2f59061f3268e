"""Reloading and revalidating tables that hold an earlier run's rows; folds."""

import os

from pyspark.sql import functions as F
from downfield.plans import quality
from downfield.plans.modeling import game_folds
from tests.conftest import tables_dir


def copied(spark, scratch_dir, name, condition):
    """A tables folder with the rows of one table that meet the condition."""
    rows = spark.read.parquet(f"{tables_dir('sf0.01')}/{name}.parquet").where(condition)
    folder = os.path.join(scratch_dir, name + "-tables")
    rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_quarantine_forgets_the_previous_run(spark, scratch_dir):
    out = os.path.join(scratch_dir, "checked")
    failures = quality.quarantine_invalid_plays(spark, tables_dir("sf0.01"), out)
    broken = failures.select("game_id").distinct().collect()
    assert broken
    clean = copied(spark, scratch_dir, "plays", ~F.col("game_id").isin([r[0] for r in broken]))
    assert quality.quarantine_invalid_plays(spark, clean, out).count() == 0


def test_no_fold_is_empty(spark):
    rows = spark.createDataFrame([(f"g{i}",) for i in (1, 2, 3, 3)], "game_id string")
    for seed in range(5):
        folds = [r._fold for r in game_folds(rows, 2, seed).collect()]
        assert len(folds) == 3 and set(folds) == {0, 1}
