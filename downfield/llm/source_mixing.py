"""Mix document sources to target weights by weighted random order.

Efraimidis-Spirakis sampling: every document draws an exponential key
divided by its quality weight. In the order of these keys, the documents of
a source fill the source's word budget. A budget beyond the source's size
first takes the whole source as often as it fits; only the rest is selected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.llm.common import join_checked, split_words, stored, unit_hash

BUCKET_ROWS = 20_000
BROADCAST_ROWS = 100_000


def text_size(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.size(split_words(text)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (``source``, ``source_size``).

    Sources in code point order, null last, take the weights in turn and
    share the total size by them. No target exceeds ``most`` times its
    source's size; the excess is shared among the others by weight until none
    exceeds it.
    """
    numbered = _numbered(sources)
    turn = F.pmod("number", F.lit(len(weights))) + 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))
    weighted = stored(numbered.select(
        "source", "source_size", weight.alias("weight"),
        (F.col("source_size") * F.lit(float(most))).alias("cap")), "source-weights")
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    share, capped = 0.0, -1
    while True:
        full = F.col("cap") <= F.col("weight") * F.lit(share)
        n, caps, open_weight = weighted.agg(
            F.count(F.when(full, 1)), F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        if n == capped or not open_weight:
            break
        share, capped = (total - caps) / open_weight, n
    return weighted.select("source", "source_size",
                           F.least("cap", F.col("weight") * F.lit(share)).alias("target"))


def _numbered(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 in order, null last. Ranges of the order are
    numbered apart and shifted by the rows of the ranges before them."""
    parts = max(1, -(-sources.count() // BUCKET_ROWS))
    ranged = stored(sources.repartitionByRange(parts, F.col("source").asc_nulls_last())
                    .withColumn("range", F.spark_partition_id()), "source-ranges")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (ranged.groupBy("range").agg(F.count("*").alias("rows"))
              .select("range", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("shift")))
    inside = Window.partitionBy("range").orderBy(F.col("source").asc_nulls_last())
    return (ranged.withColumn("place", F.row_number().over(inside)).join(shifts, on="range")
            .withColumn("number", F.col("place") - 1 + F.col("shift")))


def mix(docs: DataFrame, quality: DataFrame | None = None, seed: int = 7,
        weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """Words taken from each document for a mix of all sources.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``quality`` may give a
    positive ``weight`` per doc_id (1 where it is missing). Returns per
    document: doc_id, size, source_size, target (its source's words in the
    mix), taken. The document at the end of a budget gives only its first
    words, so every source meets its target to the word. Null and empty texts
    have size 0 and give nothing. A null source is a source of its own.
    The draw depends only on the seed, doc_id and text: reruns agree.
    """
    return mixed_rows(docs.select("doc_id", "text", "source"), quality, seed, weights, most) \
        .select("doc_id", "size", "source_size", "target", "taken")


def mixture(docs: DataFrame, quality: DataFrame | None = None, seed: int = 7,
            weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0) -> DataFrame:
    """The mixed corpus itself: a row of ``docs`` for every time a document is
    taken, with ``mix_epoch`` (from 1) and ``mix_words``.

    Texts are never cut: the document at the end of a source's budget enters
    whole or not at all, whichever is nearer to the target. Documents that give
    nothing, null and empty texts among them, are left out. Of repeated rows so
    many are taken, drawn by a hash, that together they give their share.
    """
    shares = (mixed_rows(docs, quality, seed, weights, most)
              .where("size > 0").groupBy(F.struct("doc_id", "text_key").alias("key"))
              .agg(F.first("size").alias("size"), F.count("*").alias("copies"),
                   (F.sum("taken") / F.sum("size")).alias("times")).where("times > 0"))
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                       F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("key"))
    upwards = F.when(F.col("copies") == 1, 0.5).otherwise(unit_hash(seed, F.col("row")))
    epochs = F.floor(F.col("times") + upwards).cast("int")
    taken = rows.join(shares, on="key").where(epochs > 0).select(
        "doc", F.explode(F.sequence(F.lit(1), epochs)).alias("mix_epoch"), F.col("size").alias("mix_words"))
    own = [c for c in docs.columns if c.lower() not in ("mix_epoch", "mix_words")]
    return taken.select(*[F.col("doc")[c].alias(c) for c in own], "mix_epoch", "mix_words")


def mixed_rows(docs: DataFrame, quality: DataFrame | None, seed: int,
               weights: tuple[float, ...], most: float) -> DataFrame:
    """As :func:`mix`, with the source and the text's hash (``text_key``)."""
    sized = docs.select("doc_id", "source", text_size(F.col("text")).alias("size"),
                        F.xxhash64("text").alias("text_key"))
    if quality is None:
        weighted = sized.withColumn("weight", F.lit(1.0))
    else:
        known = quality.where("doc_id is not null and weight > 0") \
            .groupBy("doc_id").agg(F.max("weight").cast("double").alias("weight"))
        weighted = sized.join(known, on="doc_id", how="left").fillna(1.0, ["weight"])
    draw = unit_hash(seed, F.col("doc_id"), F.col("text_key"))
    rows = stored(weighted.withColumn("key", -F.log(draw) / F.col("weight")), "mix-rows")

    sources = stored(rows.groupBy("source").agg(F.sum("size").alias("source_size"),
                                                F.count("*").alias("source_rows")), "mix-sources")
    targets = source_targets(sources.select("source", "source_size"), weights, most)
    targets = stored(targets.join(sources.select(F.col("source").alias("s"), "source_rows"),
                                  F.col("source").eqNullSafe(F.col("s"))).drop("s"), "mix-targets")
    n_sources = targets.count()

    # Keys are cut into buckets that keep their order, so that a large source
    # is summed by many tasks: sums of whole buckets first, then inside each.
    rank = F.lit(1.0) - F.exp(-F.col("key"))
    buckets = F.ceil(F.col("source_rows") / BUCKET_ROWS)
    keyed = _with_source(rows, targets, n_sources).withColumn(
        "bucket", F.floor(rank * buckets))
    before = Window.partitionBy("source").orderBy("bucket") \
        .rowsBetween(Window.unboundedPreceding, -1)
    sums = (keyed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
            .select(F.col("source").alias("s"), F.col("bucket").alias("b"),
                    F.coalesce(F.sum("words").over(before), F.lit(0)).alias("earlier")))
    inside = Window.partitionBy("source", "bucket").orderBy("key", "doc_id", "text_key") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (keyed.withColumn("upto", F.sum("size").over(inside))
              .join(sums, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b"))))
    epochs = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    left = rest - (F.col("earlier") + F.col("upto") - F.col("size"))
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", left))
    return placed.select("doc_id", "source", "text_key", "size", "source_size", "target",
                         taken.cast("long").alias("taken"))


def _with_source(rows: DataFrame, targets: DataFrame, n_sources: int) -> DataFrame:
    named = targets.select(F.struct("source").alias("named"), "source_size", "source_rows",
                           "target")
    return join_checked(rows.withColumn("named", F.struct("source")), named, "named", "inner",
                        n_sources, BROADCAST_ROWS).drop("named")
