"""Classification and regression metrics as small DataFrames.

Metrics come from one grouped count of (label, prediction) pairs, so only a
handful of rows (classes squared) ever leave the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downfield.functions.expressions import safe_ratio


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """rows scored and the share predicted correctly (0 when no rows)."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col(label) == F.col(prediction)).alias("_hit")) \
        .select("rows", safe_ratio(F.col("_hit"), F.col("rows")).alias("accuracy"))


REPORT_SCHEMA = "class string, precision double, recall double, f1 double, support bigint"


def confusion_counts(df: DataFrame, label: str, prediction: str) -> dict[tuple, int]:
    """(true, predicted) -> rows; one aggregate of at most classes^2 rows."""
    pairs = df.groupBy(F.col(label).alias("t"), F.col(prediction).alias("p")).count()
    return {(r["t"], r["p"]): r["count"] for r in pairs.collect()}


def report_rows(counts: dict[tuple, int]) -> list[tuple]:
    """Classification report rows from confusion counts.

    Classes are the union of true and predicted labels (nulls left out);
    precision = TP / predicted, recall = TP / support,
    f1 = 2 TP / (predicted + support), a zero denominator giving 0. Then
    accuracy (in f1), the macro average and the support-weighted average,
    both summary rows carrying the total support.
    """
    def ratio(a: float, b: float) -> float:
        return a / b if b else 0.0

    classes = sorted({c for pair in counts for c in pair if c is not None})
    rows, total, hits = [], 0, 0
    for c in classes:
        tp = counts.get((c, c), 0)
        support = sum(n for (t, _), n in counts.items() if t == c)
        predicted = sum(n for (_, p), n in counts.items() if p == c)
        rows.append((c, ratio(tp, predicted), ratio(tp, support),
                     ratio(2 * tp, predicted + support), support))
        total += support
        hits += tp
    k = len(rows)
    macro = [sum(r[i] for r in rows) / k if k else 0.0 for i in (1, 2, 3)]
    weighted = [ratio(sum(r[i] * r[4] for r in rows), total) for i in (1, 2, 3)]
    return rows + [("accuracy", None, None, ratio(hits, total), total),
                   ("macro avg", *macro, total), ("weighted avg", *weighted, total)]


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and
    weighted averages, from one grouped count of (label, prediction)."""
    rows = report_rows(confusion_counts(df, label, prediction))
    return df.sparkSession.createDataFrame(rows, REPORT_SCHEMA)
