"""Jobs over stored tables: profiles, buckets, the daily refresh and scoring streams."""

import os

from pyspark.sql import functions as F
from downfield.operators.cleaning import clean_decisions
from downfield.plans import modeling, quality, refresh, streams
from downfield.sources import tables
from tests.conftest import tables_dir

SF = "sf0.001"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_profile_reads_new_files_only_and_equals_a_full_run(spark, scratch_dir):
    plays = tables.plays(spark, tables_dir("sf0.01"))
    landing = f"{scratch_dir}/tables/plays.parquet"
    store = f"{scratch_dir}/profile"
    part = F.pmod(F.xxhash64("game_id"), F.lit(3))
    for i in range(3):
        plays.where(part == i).coalesce(1).write.mode("append").parquet(landing)
        found = rows_of(quality.profile_play_feed(spark, f"{scratch_dir}/tables", store))
        assert spark.read.parquet(store).count() == i + 1
    assert found == rows_of(quality.profile_play_feed(spark, f"{scratch_dir}/tables", store + "-new"))
    assert spark.read.parquet(store).select("file_path").distinct().count() == 3
    assert [r[:4] for r in found] == rows_of(quality.column_null_report(spark, tables_dir("sf0.01")))
    games = next(r[4] for r in found if r[0] == "game_id")
    assert abs(games / plays.select("game_id").distinct().count() - 1) < 0.05
    gone = next(f for f in sorted(os.listdir(landing)) if f.endswith(".parquet"))
    os.rename(f"{landing}/{gone}", f"{scratch_dir}/{gone}")
    left = quality.profile_play_feed(spark, f"{scratch_dir}/tables", store)
    assert {r.row_count for r in left.collect()} == {spark.read.parquet(landing).count()}


def test_scoring_stream_scores_each_case_once(spark, scratch_dir):
    folder = tables_dir(SF)
    models = f"{scratch_dir}/models"
    for _ in range(2):
        scored = streams.stream_score_situations(spark, folder, max_depth=2, work=f"{scratch_dir}/work",
                                                 model_dir=models)
        cases = tables.situations(spark, folder).select("case_id")
        assert scored.count() == cases.count() == scored.join(cases, on="case_id").count()
    whole = modeling.score_situations(spark, folder, max_depth=2, model_dir=models)
    assert rows_of(scored) == rows_of(whole.select(*scored.columns))
    known = scored.where("predicted_call is not null")
    assert known.count() and known.where(
        "abs(p_pass + p_run - 1) > 1e-9 or (predicted_call = 'pass') != (p_pass >= p_run)").count() == 0
