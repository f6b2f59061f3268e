"""How likely each defensive coverage is in a situation."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.models import features as FE
from downfield.models import play_call as PC

LABEL = "defense_coverage_type"
PENALTY = 300.0  # holds effects near 0 until thousands of plays speak for them


def fit_coverage(plays: DataFrame) -> PC.TrainedModel:
    """Learn from ``plays`` with complete numeric inputs and a known coverage.

    Regression rather than trees: its mean chance of each coverage equals that
    coverage's share of the plays.
    """
    model = LogisticRegression(family="multinomial", regParam=PENALTY / plays.count(), maxIter=200)
    return PC.fit_classifier(plays, LABEL, PC.training_levels(plays), PC.class_labels(plays, LABEL), model)


def coverage_chances(model: PC.TrainedModel, situations: DataFrame, *keep: str) -> DataFrame:
    """``keep`` and every coverage with its probability, for each situation with
    complete numeric inputs. Nothing is shuffled."""
    names = F.array(*[F.lit(c) for c in model.classes])
    scored = model.model.transform(situations.filter(FE.complete_numerics()))
    each = F.explode(F.arrays_zip(names.alias("name"), vector_to_array("probability").alias("p")))
    return scored.select(*keep, each.alias("_each")).select(
        *keep, F.col("_each.name").alias(LABEL), F.col("_each.p").alias("probability"))


def coverage_quality(model: PC.TrainedModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """Log loss on held-out plays, of the model and of the training shares alone.
    Returns plays, log_loss, share_log_loss."""
    shares = train.groupBy(LABEL).agg(F.count("*").alias("_n"))
    asked = test.withColumnRenamed(LABEL, "_made")
    made = coverage_chances(model, asked, "_made").filter(F.col(LABEL) == F.col("_made"))

    def loss(p):
        return -F.avg(F.ln(F.greatest(p, F.lit(1e-9))))

    total = train.count()
    return made.join(shares, on=LABEL).agg(
        F.count("*").alias("plays"), loss(F.col("probability")).alias("log_loss"),
        loss(F.col("_n") / total).alias("share_log_loss"))
