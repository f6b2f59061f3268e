"""Find passages of benchmark items inside documents.

A prefix-filtered set join for exact containment. Every item is cut into
windows; of a window's tokens, ordered by how rare they are in the corpus,
only the rarest is needed to find candidates. Each place where a document
holds that token fixes where the window would have to start, so the words
around the place are enough to compare the whole window at once. Only these
few words meet the windows: texts stay where they are, whatever the size of
the corpus or the benchmark. Only built-in functions run, so no text leaves
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downfield.llm.common import join_checked, split_words, stored

# Between words: all of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_ROWS = 500_000
TOKENS_AT_ONCE = 20_000     # tokens looked up in one reading of the texts


def _words(text: Column) -> Column:
    return split_words(text, SEPARATORS)


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Mark the words of each document that repeat a benchmark passage.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``. A window is ``window`` consecutive words of an item, after
    lower-casing A-Z; a shorter item is one window, one without words has
    none. Returns per document: doc_id, n_words, n_hit (words inside any
    occurrence of a window), n_items, items_sha256 (of the item ids found,
    sorted as strings and joined by commas), contaminated (n_hit > 0).
    Null and empty texts have no words and hits; items without an id do not
    count. Repeated rows are reported once each.
    """
    found = stored(_matches(docs, benchmark, window), "benchmark-matches")
    hits = found.select("text_key", F.explode(F.sequence("start", F.col("start") + F.col("n") - 1))
                        .alias("at")).distinct().groupBy("text_key").agg(F.count("*").alias("n_hit"))
    items = found.select("text_key", F.explode("items").alias("item")).groupBy("text_key").agg(
        F.array_sort(F.collect_set("item")).alias("items"))
    texts = stored(hits.join(items, on="text_key"), "contaminated-texts")
    items = F.coalesce("items", F.array())
    return join_checked(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                    F.size(_words(F.col("text"))).cast("long").alias("n_words")),
        texts, "text_key", "left", texts.count(), BROADCAST_ROWS
    ).select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
             F.size(items).cast("long").alias("n_items"),
             F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
             F.col("n_hit").isNotNull().alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents that repeat a benchmark passage.

    Null and empty texts stay; all copies of a text are treated alike.
    """
    found = stored(_matches(docs, benchmark, window).select("text_key").distinct(),
                   "contaminated-texts")
    keyed = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_key"))
    return join_checked(keyed, found, "text_key", "left_anti", found.count(),
                        BROADCAST_ROWS).select("doc.*")


def _matches(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Every occurrence of a window: the hash of the text (``text_key``), the
    ``start`` and number ``n`` of its words, and the ``items`` that hold it."""
    windows = stored(_windows(benchmark, window), "benchmark-windows")
    anchors = stored(_anchors(docs, windows, window), "window-anchors")
    tokens = [r.token for r in anchors.select("token").distinct().orderBy("token").collect()]
    n = anchors.count()
    texts = docs.select(F.xxhash64("text").alias("text_key"), _words(F.col("text")).alias("words"))
    found = [_occurrences(texts, tokens[at:at + TOKENS_AT_ONCE], anchors, n, window)
             for at in range(0, max(1, len(tokens)), TOKENS_AT_ONCE)]
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionByName(more)
    return matches


def _anchors(docs: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Windows with their rarest ``token`` and its ``offset``."""
    tokens = windows.select(F.explode("tokens").alias("token")).distinct()
    words = docs.select(F.explode(_words(F.col("text"))).alias("word")).select(
        F.lower("word").alias("token"))
    seen = join_checked(words, tokens, "token", "left_semi", windows.count() * window,
                        BROADCAST_ROWS).groupBy("token").agg(F.count("*").alias("seen"))
    rarest = Window.partitionBy("window").orderBy("seen", "offset")
    return (windows.select("window", "n", "words", "items", F.posexplode("tokens").alias("offset", "token"))
            .join(seen, on="token")
            .withColumns({"rank": F.row_number().over(rarest),
                          "known": F.count("*").over(Window.partitionBy("window"))})
            # A window with a word that no document has occurs nowhere.
            .where("rank = 1 and known = n").select("token", "offset", "n", "words", "items"))


def _occurrences(texts: DataFrame, tokens: list[str], anchors: DataFrame, n_anchors: int,
                 window: int) -> DataFrame:
    """Windows found around the given tokens. Tokens consist of letters and
    digits, so they can stand in an expression as they are."""
    if not tokens:
        return texts.limit(0).join(anchors, F.lit(False)).select(
            "text_key", F.lit(0).alias("start"), "n", "items")
    known = ", ".join(f"'{t}'" for t in tokens)
    places = F.expr(f"filter(transform(words, (w, i) -> if(lower(w) IN ({known}), i, NULL)), i -> i IS NOT NULL)")

    def around(at: Column) -> Column:
        first = F.greatest(at - window + 1, F.lit(0))
        return F.struct(at.alias("at"), first.alias("first"), F.lower(F.get("words", at)).alias("token"),
                        F.slice("words", first + 1, F.lit(2 * window - 1)).alias("near"))

    # Exploding what surrounds each place, not the place beside the whole text,
    # keeps the work in proportion to the places.
    near = (texts.withColumn("places", places)
            .select("text_key", F.explode(F.transform("places", around)).alias("place"))
            .select("text_key", "place.*"))
    start = F.col("at") - F.col("offset")
    found = F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.col("n"))
    return (join_checked(near, anchors, "token", "inner", n_anchors, BROADCAST_ROWS)
            .where((start >= 0) & (F.col("words") == F.translate(F.array_join(found, " "), UPPER, LOWER)))
            .select("text_key", start.alias("start"), "n", "items"))


def _windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Distinct windows: ``words`` joined by blanks, the ``tokens`` to look
    them up by (lower-cased in every script), their number ``n`` and the
    ``items`` that hold them."""
    words = _words(F.translate("text", UPPER, LOWER))
    cut = F.transform(F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1))),
                      lambda start: F.slice("all", start, window))
    return (benchmark.where("item_id is not null")
            .select(F.col("item_id").cast("string").alias("item"), words.alias("all"))
            .where(F.size("all") > 0)
            .select("item", F.explode(cut).alias("cut"))
            .groupBy(F.array_join("cut", " ").alias("words"))
            .agg(F.collect_set("item").alias("items"), F.first("cut").alias("cut"))
            .select("words", "items", F.size("cut").alias("n"),
                    F.transform("cut", F.lower).alias("tokens"),
                    F.xxhash64("words").alias("window")))
