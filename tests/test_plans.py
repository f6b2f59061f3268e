"""Physical plans: filters and columns reach the scan, shuffles only where
the question needs them, and no Python in the data path."""

from __future__ import annotations

from downfield.operators.cleaning import clean_decisions
from downfield.plans import analysis, quality
from downfield.sources import tables
from tests.conftest import tables_dir


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_decision_cleaning_is_one_scan_without_shuffle(spark):
    df = clean_decisions(tables.plays(spark, tables_dir("sf0.01")))
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "PushedFilters: [In(play_type" in plan or "PushedFilters: [IsNotNull(play_type)" in plan
    assert "ReadSchema" in plan and "desc:" not in plan


def test_current_play_reports_prune_columns(spark):
    plan = _plan(analysis.team_tendencies(spark, tables_dir("sf0.01")))
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    # Only the grouping, filter and measure columns are read.
    for wanted in ("game_id", "play_id", "feed_ts", "posteam", "season", "play_type"):
        assert wanted in read_schema
    for unused in ("desc", "weather", "stadium", "home_coach"):
        assert unused not in read_schema


def test_no_python_in_data_path(spark):
    folder = tables_dir("sf0.01")
    for df in (analysis.rank_play_calls(spark, folder), analysis.running_drive_context(spark, folder),
               analysis.next_score_points(spark, folder), quality.column_null_report(spark, folder),
               analysis.plays_with_personnel(spark, folder)):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_personnel_join_shuffles_each_side_once(spark):
    plan = _plan(analysis.plays_with_personnel(spark, tables_dir("sf0.01")))
    # Plays are shuffled once for de-duplication and the join reuses that
    # partitioning; the personnel side is shuffled once (or broadcast).
    assert plan.count("Exchange hashpartitioning") <= 2
