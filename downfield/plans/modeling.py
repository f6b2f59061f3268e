"""Model jobs: feature sets, the play-call forest, scoring and other models."""

from __future__ import annotations

import hashlib
import logging
import posixpath
from concurrent.futures import ThreadPoolExecutor
from statistics import fmean

from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.functions.columns import KEY, MODEL_FEATURES
from downfield.models import clustering
from downfield.models import features as FE
from downfield.models import play_call as PC
from downfield.models.metrics import accuracy, classification_report
from downfield.operators import game_flow
from downfield.operators.current import current_plays
from downfield.session import checkpoint_dir, output_root, run_dir
from downfield.sources import tables

log = logging.getLogger("downfield")

FITS_AT_ONCE = 4


def _run_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.plays(spark, tables_dir).filter(X.is_run_or_pass())


# Feature sets ---------------------------------------------------------------

def complete_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run and pass plays with every numeric input and the label."""
    rows = _run_pass(spark, tables_dir).filter(FE.complete_numerics())
    return rows.select(*KEY, *MODEL_FEATURES, "play_type")


def split_plays(spark: SparkSession, tables_dir: str, seed: int = 42,
                test_fraction: float = 0.2) -> DataFrame:
    """Seeded train/test side of every distinct run or pass play version."""
    rows = _run_pass(spark, tables_dir).select("game_id", "play_id", "feed_ts").distinct()
    return rows.withColumn("side", FE.split_side(seed, test_fraction))


def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.category_levels(_run_pass(spark, tables_dir))


def feature_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = FE.collect_manifest(FE.category_levels(_run_pass(spark, tables_dir)))
    return manifest.to_frame(spark)


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring requests encoded with the levels of the run and pass plays."""
    manifest = FE.collect_manifest(FE.category_levels(_run_pass(spark, tables_dir)))
    return FE.encode_long(tables.situations(spark, tables_dir), manifest)


# Rule-made predictions --------------------------------------------------------

def _rule_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stand-in call for delivered run and pass plays: pass on 7+ to go."""
    rows = _run_pass(spark, tables_dir).filter(F.col("ydstogo").isNotNull())
    return rows.select("play_type", F.when(F.col("ydstogo") >= 7, F.lit("pass"))
                       .otherwise(F.lit("run")).alias("predicted"))


def play_call_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accuracy(_rule_predictions(spark, tables_dir), "play_type", "predicted")


def play_call_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classification_report(_rule_predictions(spark, tables_dir), "play_type", "predicted")


# The play-call forest ---------------------------------------------------------

# Models loaded or trained in this process, by the folder they are saved in.
_LOADED: dict[str, PC.TrainedModel] = {}


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path`` (names, sizes, modification
    times): it changes whenever the input does. Metadata only."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(p, True)
    entries = []
    while it.hasNext():
        st = it.next()
        entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(entries)).encode()).hexdigest()[:16]


def model_store(spark: SparkSession, tables_dir: str, params: PC.ForestParams) -> str:
    """Where the play-call model trained on this exact play table is kept."""
    fp = input_fingerprint(spark, tables.table_path(tables_dir, "plays"))
    return posixpath.join(output_root(spark), "models", "play_call",
                          f"{fp}-t{params.trees}-d{params.max_depth}-s{params.seed}")


def train_play_call_model(spark: SparkSession, tables_dir: str, max_depth: int = 10,
                          out_dir: str | None = None) -> DataFrame:
    """Train and evaluate the run-versus-pass forest; save it with its
    ordered feature list; return the hold-out classification report.

    Without ``out_dir`` the model goes to the model store keyed by the play
    table's fingerprint, where scoring jobs find it.
    """
    params = PC.ForestParams(max_depth=max_depth)
    trained, scored, sizes = PC.train_play_call(tables.plays(spark, tables_dir), params)
    for row in sizes.collect():
        log.info("play-call %s side: %d rows before cleaning, %d after",
                 row["side"], row["rows"], row["complete_rows"])
    target = out_dir or model_store(spark, tables_dir, params)
    trained.save(spark, target)
    _LOADED[target] = trained
    log.info("play-call model saved to %s", target)
    return PC.play_call_report(scored)


def trained_play_call_model(spark: SparkSession, tables_dir: str, max_depth: int = 10,
                            model_dir: str | None = None) -> PC.TrainedModel:
    """The saved model for this play table if there is one, else a newly
    trained one (which is then saved for later scoring)."""
    params = PC.ForestParams(max_depth=max_depth)
    model_dir = model_dir or model_store(spark, tables_dir, params)
    if model_dir in _LOADED:
        return _LOADED[model_dir]
    if PC.TrainedModel.is_saved(spark, model_dir):
        trained = PC.TrainedModel.load(spark, model_dir)
    else:
        trained, _, _ = PC.train_play_call(tables.plays(spark, tables_dir), params)
        trained.save(spark, model_dir)
    _LOADED[model_dir] = trained
    return trained


def score_situations(spark: SparkSession, tables_dir: str, max_depth: int = 10,
                     model_dir: str | None = None) -> DataFrame:
    """Every scoring request with the likelier call and both probabilities."""
    trained = trained_play_call_model(spark, tables_dir, max_depth, model_dir)
    return PC.score_situations(trained, tables.situations(spark, tables_dir))


# Direction and target models ---------------------------------------------------

def _fit_multiclass(rows: DataFrame, label: str, seed: int = 42, max_depth: int = 10):
    rows = PC.prepared_rows(rows, seed)
    train = rows.filter(F.col("side") == "train")
    trained, prior, weight = PC.fit_shrunk_classifier(
        train, label, PC.forest(PC.ForestParams(max_depth=max_depth)), seed)
    log.info("%s model: class shares %s, shrinkage weight %s", label, prior, weight)
    test = rows.filter((F.col("side") == "test") & FE.complete_numerics())
    return PC.blended(trained, test, list(KEY), prior, weight), trained.classes


def predict_run_direction(spark: SparkSession, tables_dir: str, max_depth: int = 10) -> DataFrame:
    """Held-out runs with the predicted direction and class probabilities."""
    current = current_plays(tables.plays(spark, tables_dir))
    rows = current.filter((F.col("play_type") == "run") & F.col("run_location").isNotNull()) \
        .select(*KEY, "feed_ts", *MODEL_FEATURES, "run_location")
    out, classes = _fit_multiclass(rows, "run_location", max_depth=max_depth)
    probs = [F.col(f"p_{c}") if c in classes else F.lit(0.0).alias(f"p_{c}")
             for c in ("left", "middle", "right")]
    return out.select(*KEY, F.col("predicted").alias("predicted_location"), *probs)


def predict_pass_target(spark: SparkSession, tables_dir: str, max_depth: int = 10) -> DataFrame:
    """Held-out passes with the predicted length_location and its probability."""
    current = current_plays(tables.plays(spark, tables_dir))
    rows = (current.filter((F.col("play_type") == "pass") & F.col("pass_length").isNotNull()
                           & F.col("pass_location").isNotNull())
            .select(*KEY, "feed_ts", *MODEL_FEATURES,
                    F.concat_ws("_", "pass_length", "pass_location").alias("target")))
    out, classes = _fit_multiclass(rows, "target", max_depth=max_depth)
    p_max = F.greatest(*[F.col(f"p_{c}") for c in classes])
    return out.select(*KEY, F.col("predicted").alias("predicted_target"),
                      p_max.alias("probability"))


# Regression and success models -------------------------------------------------

def _outcome_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_plays(tables.plays(spark, tables_dir))
    rows = current.filter(X.is_run_or_pass() & F.col("yards_gained").isNotNull()
                          & FE.complete_numerics())
    return PC.prepared_rows(rows.select(
        *KEY, "feed_ts", *MODEL_FEATURES, "yards_gained", "play_type",
        (F.col("play_type") == "pass").cast("double").alias("is_pass"),
        X.success_label().alias("success_label")))


def yards_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear regression of yards gained on situation and call; train and
    test error."""
    rows = _outcome_rows(spark, tables_dir)
    train = rows.filter(F.col("side") == "train")
    manifest = PC.training_levels(train)
    model = PC.fit_regression(train.withColumn("_y", F.col("yards_gained").cast("double")),
                              "_y", manifest, ["is_pass"], PC.linear_regression())
    scored = model.transform(rows.withColumn("_y", F.col("yards_gained").cast("double")))
    return (scored.groupBy("side")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sqrt(F.avg(F.pow(F.col("_y") - F.col("prediction"), 2))).alias("rmse"),
                 (F.lit(1.0) - F.try_divide(F.avg(F.pow(F.col("_y") - F.col("prediction"), 2)),
                                            F.var_pop("_y"))).alias("r2")))


def success_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out plays with the modelled chance of success."""
    rows = _outcome_rows(spark, tables_dir).filter(F.col("success_label").isNotNull())
    train = rows.filter(F.col("side") == "train")
    manifest = PC.training_levels(train)
    model = PC.fit_regression(train.withColumn("_y", F.col("success_label").cast("double")),
                              "_y", manifest, ["is_pass"], PC.logistic_regression())
    scored = model.transform(rows.filter(F.col("side") == "test"))
    from pyspark.ml.functions import vector_to_array
    return scored.select(*KEY, vector_to_array("probability")[1].alias("p_success"))


def game_folds(rows: DataFrame, folds: int, seed: int) -> DataFrame:
    """``game_id`` and ``_fold``: games in a seeded random order take the folds
    in turn, so no fold is empty while there are at least as many games.

    Games are numbered inside hash buckets, and each bucket goes on where the
    ones before it stopped.
    """
    draw = F.xxhash64(F.lit(seed), F.col("game_id"))
    games = rows.select("game_id").distinct().withColumns(
        {"_draw": draw, "_bucket": F.pmod(draw, F.lit(1024))})
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("_draw", "game_id"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = games.groupBy("_bucket").agg(F.count("*").alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    return (games.withColumn("_place", place).join(shifts, on="_bucket")
            .select("game_id", F.pmod(F.col("_place") + F.col("_shift"), F.lit(folds))
                    .cast("int").alias("_fold")))


def select_model_by_game_folds(spark: SparkSession, tables_dir: str, folds: int = 3,
                               seed: int = 42) -> DataFrame:
    """Cross-validate candidates with folds formed by game.

    Play call: random forest (two depths) against logistic regression (two
    penalties), by area under ROC. Yards: linear regression over a penalty
    grid, by RMSE. Returns one row per task, candidate and parameter set,
    with the mean fold metric and whether it was chosen.
    """
    rows = _outcome_rows(spark, tables_dir)
    checkpoint_dir(spark)
    rows = rows.join(game_folds(rows, folds, seed), on="game_id").withColumn(
        "_label", (F.col("play_type") == "run").cast("double")).withColumn(
        "_y", F.col("yards_gained").cast("double"))
    manifest = PC.training_levels(rows)
    enc = FE.encoder(manifest)
    assembled = VectorAssembler(inputCols=FE.vector_columns(manifest) + ["is_pass"],
                                outputCol="features_all", handleInvalid="keep")
    call_vec = VectorAssembler(inputCols=FE.vector_columns(manifest), outputCol="features",
                               handleInvalid="keep")
    rows = PC.dealt_out(rows.select(*MODEL_FEATURES, "is_pass", "_fold", "_label", "_y"))
    data = assembled.transform(call_vec.transform(enc.transform(rows)))
    data = data.select("_fold", "_label", "_y", "features", "features_all").checkpoint()

    results = []
    rf = PC.forest(PC.ForestParams(trees=30)).setFeaturesCol("features").setLabelCol("_label")
    lr = PC.logistic_regression().setFeaturesCol("features").setLabelCol("_label")
    auc = BinaryClassificationEvaluator(labelCol="_label", metricName="areaUnderROC")
    for name, est, grid in [
        ("random_forest", rf, ParamGridBuilder().addGrid(rf.maxDepth, [5, 10]).build()),
        ("logistic_regression", lr, ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.01]).build()),
    ]:
        for params, metric in zip(grid, _fold_metrics(data, folds, est, grid, auc)):
            results.append(("play_call", name, _describe(params), metric, "areaUnderROC"))
    lin = PC.linear_regression().setFeaturesCol("features_all").setLabelCol("_y")
    rmse = RegressionEvaluator(labelCol="_y", metricName="rmse")
    grid = ParamGridBuilder().addGrid(lin.regParam, [0.0, 0.1, 1.0]).build()
    for params, metric in zip(grid, _fold_metrics(data, folds, lin, grid, rmse)):
        results.append(("yards", "linear_regression", _describe(params), metric, "rmse"))

    table = spark.createDataFrame(results, "task string, model string, params string, "
                                           "metric double, metric_name string")
    best = F.when(F.col("metric_name") == "rmse", F.col("metric")).otherwise(-F.col("metric"))
    w = Window.partitionBy("task").orderBy(best, "model", "params")
    return table.withColumn("chosen", F.row_number().over(w) == 1)


def _fold_metrics(data: DataFrame, folds: int, estimator, grid: list[dict],
                  evaluator) -> list[float]:
    """Mean metric of every parameter set over the folds, several fits at a
    time. Only the comparison is wanted, so nothing is fitted on all rows."""
    def measure(case: tuple[dict, int]) -> float:
        params, fold = case
        model = estimator.fit(data.filter(F.col("_fold") != fold), params)
        return float(evaluator.evaluate(model.transform(data.filter(F.col("_fold") == fold))))

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        metrics = list(pool.map(measure, [(p, fold) for p in grid for fold in range(folds)]))
    return [fmean(metrics[i:i + folds]) for i in range(0, len(metrics), folds)]


def _describe(params: dict) -> str:
    return ", ".join(f"{p.name}={v}" for p, v in sorted(params.items(), key=lambda x: x[0].name))


def expected_points_model(spark: SparkSession, tables_dir: str, max_depth: int = 8) -> DataFrame:
    """Expected points from the net points of the next score in the half.

    A random-forest regressor over down, distance, field position, clock and
    score; returns train and test error beside the error of predicting the
    training mean.
    """
    current = current_plays(tables.plays(spark, tables_dir))
    rows = game_flow.with_next_score_points(current).filter(
        X.is_run_or_pass() & F.col("down").isNotNull() & F.col("ydstogo").isNotNull()
        & F.col("yardline_100").isNotNull() & F.col("game_seconds_remaining").isNotNull()
        & F.col("score_differential").isNotNull())
    inputs = ["down", "ydstogo", "yardline_100", "game_seconds_remaining",
              "half_seconds_remaining", "score_differential", "goal_to_go"]
    rows = PC.prepared_rows(rows.select(*KEY, "feed_ts", *inputs,
                                        F.col("next_score_points").cast("double").alias("_y")))
    vec = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    rf = RandomForestRegressor(featuresCol="features", labelCol="_y", numTrees=50,
                               maxDepth=max_depth, seed=42)
    train = rows.filter(F.col("side") == "train")
    model = rf.fit(vec.transform(PC.dealt_out(train)))
    scored = model.transform(vec.transform(rows))
    mean_y = train.agg(F.avg("_y")).first()[0] or 0.0
    err = F.col("_y") - F.col("prediction")
    return (scored.groupBy("side")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.sqrt(F.avg(F.pow(F.col("_y") - F.lit(mean_y), 2))).alias("baseline_rmse"),
                 F.avg("prediction").alias("mean_expected_points")))


def score_expected_points(spark: SparkSession, tables_dir: str, max_depth: int = 8,
                          out_dir: str | None = None) -> DataFrame:
    """The net points of the half's next score that the offence of each
    scoring request can expect; null where a numeric input is missing.

    The forest learns from all run and pass plays with known scores and is saved
    in ``out_dir`` for later scoring (see ``play_call.expected_points``).
    """
    current = current_plays(tables.plays(spark, tables_dir))
    rows = game_flow.with_next_score_points(current).filter(
        X.is_run_or_pass() & FE.complete_numerics()).select(
        *MODEL_FEATURES, F.col("next_score_points").cast("double").alias("_y"))
    manifest = PC.training_levels(rows)
    forest = RandomForestRegressor(numTrees=50, maxDepth=max_depth, seed=42)
    trained = PC.TrainedModel(PC.fit_regression(rows, "_y", manifest, [], forest), manifest, [])
    trained.save(spark, out_dir or run_dir(spark, "expected_points_model"))
    return PC.expected_points(trained, tables.situations(spark, tables_dir))


def cluster_situations(spark: SparkSession, tables_dir: str, k: int = 8,
                       seed: int = 42) -> DataFrame:
    """Run and pass situations grouped into k clusters (k-means, refined to
    a fixed point where every play is nearest its own cluster mean)."""
    current = current_plays(tables.plays(spark, tables_dir))
    inputs = ["down", "ydstogo", "yardline_100", "game_seconds_remaining", "score_differential"]
    rows = current.filter(X.is_run_or_pass())
    for c in inputs:
        rows = rows.filter(F.col(c).isNotNull())
    rows = rows.select(*KEY, *[F.col(c).cast("double").alias(c) for c in inputs])
    return clustering.kmeans_fixed_point(rows, KEY, inputs, k, seed)
