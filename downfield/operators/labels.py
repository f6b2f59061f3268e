"""Per-play labels and derived situation columns over current plays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.functions.columns import KEY, MODEL_FEATURES


def label_calls(current: DataFrame) -> DataFrame:
    """Every current play with its named call (or null)."""
    return current.select(*KEY, "play_type", X.play_call().alias("call"))


def label_success(current: DataFrame) -> DataFrame:
    """Runs and passes with the down-distance success label."""
    return (current.filter(X.is_run_or_pass())
            .select(*KEY, "down", "ydstogo", "yards_gained",
                    X.success_label().alias("success_label")))


def bucket_situations(current: DataFrame) -> DataFrame:
    """Runs and passes placed in distance, zone, score and clock buckets."""
    return (current.filter(X.is_run_or_pass())
            .select(*KEY,
                    X.distance_bucket().alias("distance_bucket"),
                    X.field_zone().alias("field_zone"),
                    X.score_state().alias("score_state"),
                    X.two_minute().alias("two_minute")))


def team_state(current: DataFrame) -> DataFrame:
    """Both teams' scores and timeouts, also from the home and away view."""
    pos, home, away = F.col("posteam"), F.col("home_team"), F.col("away_team")
    ps, ds = F.col("posteam_score"), F.col("defteam_score")
    return current.select(
        *KEY, "posteam", "defteam", "posteam_score", "defteam_score",
        (ps - ds).alias("score_differential"),
        F.when(pos == home, ps).when(pos == away, ds).alias("home_score"),
        F.when(pos == home, ds).when(pos == away, ps).alias("away_score"),
        "posteam_timeouts_remaining", "defteam_timeouts_remaining")


def run_direction_set(current: DataFrame) -> DataFrame:
    """Runs with a known run_location, with the 17 model inputs."""
    return (current.filter((F.col("play_type") == "run") & F.col("run_location").isNotNull())
            .select(*KEY, *MODEL_FEATURES, "run_location"))


def pass_target_set(current: DataFrame) -> DataFrame:
    """Passes with known length and location, with the 17 model inputs."""
    return (current.filter((F.col("play_type") == "pass") & F.col("pass_length").isNotNull()
                           & F.col("pass_location").isNotNull())
            .select(*KEY, *MODEL_FEATURES, "pass_length", "pass_location"))
