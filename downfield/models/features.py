"""Encoding the 17 situation inputs into a model's feature vector.

Categorical inputs become drop-first 0/1 indicators over the levels seen in
training, in sorted (code-point) order; numerics lead the vector in model
order. The ordered list of encoded names (the manifest) links training
and scoring: a situation is always encoded with the
training levels, so an unseen or null value gives zeros for that input and
a row's encoding never depends on the other rows of its batch.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.functions import expressions as X
from downfield.functions.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES, VERSION_KEY


def category_levels(rows: DataFrame, features: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, level, position): sorted distinct non-null levels.

    One aggregate over all inputs; the sets merge map-side and hold only
    distinct levels.
    """
    sets = rows.agg(*[F.sort_array(F.collect_set(F.col(c))).alias(c) for c in features])
    per_feature = sets.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("levels")) for c in features
    ])).alias("f"))
    return per_feature.select(
        F.col("f.feature").alias("feature"),
        F.posexplode("f.levels").alias("_pos", "level")
    ).select("feature", "level", (F.col("_pos") + 1).cast("int").alias("position"))


@dataclass(frozen=True)
class Manifest:
    """Ordered encoded features: numerics, then (feature, level) indicators."""

    numerics: tuple[str, ...]
    indicators: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return list(self.numerics) + [f"{f}_{lv}" for f, lv in self.indicators]

    @property
    def columns(self) -> list[str]:
        """Internal column names of the encoded values, in manifest order."""
        return list(self.numerics) + [f"_ind{i}" for i in range(len(self.indicators))]

    def to_frame(self, spark) -> DataFrame:
        rows = [(i + 1, n) for i, n in enumerate(self.names)]
        return spark.createDataFrame(rows, "position int, name string")


def collect_manifest(levels: DataFrame, numerics: list[str] = NUMERIC_FEATURES,
                     features: list[str] = CATEGORICAL_FEATURES) -> Manifest:
    """Bring the (small) level table to the Spark driver and drop each first level."""
    got = levels.collect()
    by_feature: dict[str, list[tuple[int, str]]] = {f: [] for f in features}
    for r in got:
        by_feature[r["feature"]].append((r["position"], r["level"]))
    return _manifest({f: [lv for _, lv in sorted(by_feature[f])] for f in features},
                     numerics, features)


def _manifest(levels: dict[str, list[str]], numerics: list[str],
              features: list[str]) -> Manifest:
    indicators = []
    for f in features:
        indicators.extend((f, level) for level in levels[f][1:])
    return Manifest(tuple(numerics), tuple(indicators))


def fit_manifest(rows: DataFrame, numerics: list[str] = NUMERIC_FEATURES,
                 features: list[str] = CATEGORICAL_FEATURES) -> Manifest:
    """The manifest of ``rows``: one aggregate of sorted distinct levels."""
    sets = rows.selectExpr(*[f"sort_array(collect_set(`{c}`)) AS `{c}`" for c in features]).first()
    return _manifest({f: list(sets[f] or []) for f in features}, numerics, features)


def sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def encoder(manifest: Manifest) -> SQLTransformer:
    """A pipeline stage adding the manifest's numeric and indicator columns."""
    parts = ["*"]
    for n in manifest.numerics:
        parts.append(f"CAST(`{n}` AS DOUBLE) AS `_num_{n}`")
    for i, (f, level) in enumerate(manifest.indicators):
        parts.append(f"CAST(coalesce(`{f}` = {sql_string(level)}, false) AS DOUBLE) AS `_ind{i}`")
    return SQLTransformer(statement=f"SELECT {', '.join(parts)} FROM __THIS__")


def vector_columns(manifest: Manifest) -> list[str]:
    return [f"_num_{n}" for n in manifest.numerics] + \
        [f"_ind{i}" for i in range(len(manifest.indicators))]


def encode_long(rows: DataFrame, manifest: Manifest, id_col: str = "case_id") -> DataFrame:
    """One row per id and manifest name with the encoded value.

    Built as one SQL expression, so the plan costs a few calls however many
    levels the manifest holds.
    """
    items = [f"named_struct('name', {sql_string(n)}, 'value', CAST(`{n}` AS DOUBLE))"
             for n in manifest.numerics]
    for f, level in manifest.indicators:
        hit = f"CAST(coalesce(`{f}` = {sql_string(level)}, false) AS DOUBLE)"
        items.append(f"named_struct('name', {sql_string(f + '_' + level)}, 'value', {hit})")
    return rows.selectExpr(f"`{id_col}`", f"inline(array({', '.join(items)}))")


def complete_numerics(numerics: list[str] = NUMERIC_FEATURES,
                      doubles: tuple[str, ...] = ("wp", "vegas_wp", "ep")) -> Column:
    """True when every numeric input is set (and not NaN)."""
    parts = [f"`{n}` IS NOT NULL" + (f" AND NOT isnan(`{n}`)" if n in doubles else "")
             for n in numerics]
    return F.expr(" AND ".join(parts) or "true")


def split_side(seed: int = 42, test_fraction: float = 0.2,
               key: list[str] = VERSION_KEY) -> Column:
    """'test' or 'train', fixed by the seed and the row's key alone."""
    return F.when(X.unit_hash(seed, *key) < F.lit(test_fraction), F.lit("test")) \
        .otherwise(F.lit("train"))


def exact_split_side(rows: DataFrame, key: list[str], seed: int = 42,
                     test_fraction: float = 0.2) -> Column:
    """'test' for exactly ``test_fraction`` of ``rows``, rounded up, else 'train'.

    ``key`` must be unique in ``rows`` and never null. Every key draws a number
    by a seeded hash, and the smallest draws are the test side, so neither order
    nor partitioning matters. The last draw that belongs to it is found from
    counts: of the draws' first 16 bits, then of the next 16 among those that
    share the first, which leaves a few rows to sort. No step sorts the table
    or brings more than 65,536 counts to the Spark driver. ``rows`` is read
    three times.
    """
    draw = F.xxhash64(F.lit(seed), *key)
    draws = rows.select(draw.alias("_draw"), *key)
    wanted = None
    for shift in (48, 32):
        counts = draws.groupBy(F.shiftright("_draw", shift).alias("_bits")).count().collect()
        if wanted is None:
            wanted = math.ceil(Fraction(str(test_fraction)) * sum(r["count"] for r in counts))
            if not wanted:
                return F.lit("train")
        for r in sorted(counts):
            if wanted <= r["count"]:
                draws = draws.filter(F.shiftright("_draw", shift) == r["_bits"])
                break
            wanted -= r["count"]
    last = draws.orderBy("_draw", *key).limit(wanted).collect()[-1]
    limit = F.struct(*[F.lit(last[f.name]).cast(f.dataType).alias(f.name) for f in draws.schema])
    return F.when(F.struct(draw.alias("_draw"), *key) <= limit, F.lit("test")).otherwise(F.lit("train"))


def complete_keys(features: DataFrame, labels: DataFrame, key: list[str], label: str,
                  numerics: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """Keys that have every numeric input in ``features`` and a label in
    ``labels``, each once."""
    return (features.filter(complete_numerics(numerics)).select(*key)
            .intersect(labels.filter(F.col(label).isNotNull()).select(*key)))


def keep_keys(df: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is among ``keys``; no row is repeated."""
    return df.join(keys, on=key, how="left_semi")
