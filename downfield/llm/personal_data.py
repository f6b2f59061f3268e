"""Personal data in texts: fixed patterns, widened by the contexts they occur in.

Fixed patterns find e-mail and IP addresses, card and phone numbers. They
seed a bootstrap: the word before an entity is a lexical pattern, and
patterns and entities form a graph. Each round scores the patterns by how
many of the identifiers after them are known entities of one kind, and the
other identifiers by the patterns they follow. Identifiers after a pattern
that ends with a high score are personal data too, though no fixed pattern
fits them (``e-mail: jo(at)example.com``). Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.common import join_checked, stored

KINDS = ("email", "ip", "card", "phone")

# Leftmost matches without overlap. Possessive repeats, and starts only where
# a run begins or the last match ended, keep the search linear in the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # A run of digits with single blanks or hyphens between them, of 12 to 19 digits.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Other tokens that may identify someone: some digits or an odd mark inside.
IDENTIFIER = r"(?<!\S)(?=\S{6,64}(?!\S))(?=\S*?(?:[0-9]{3}|[\w.][(\[{]|@))\S++"
ROUNDS = 3
LEAST_SUPPORT = 5       # known entities that must follow a pattern
CONFIDENCE = 0.9
BROADCAST_ROWS = 1_000_000


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _luhn(x: Column) -> Column:
    digits = F.reverse(_digits(x))
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda acc, i: acc + F.when(
        i % 2 == 0, doubled.substr(i, F.lit(1))).otherwise(digits.substr(i, F.lit(1))).cast("int"))
    return total % 10 == 0


def _valid(kind: str, x: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(x, r"\."), lambda part: F.length(
            F.regexp_replace(part, "^0+", "")) <= 3) & F.forall(
            F.split(x, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)"), F.lit(0)) <= 255)
    if kind == "card":
        return _luhn(x)
    if kind == "phone":
        return F.length(_digits(x)).between(9, 15)
    return F.lit(True)


def _spans(matches: str, gaps: str) -> Column:
    """Start, end, text and preceding word of each match, from the matches and
    the text between them."""
    steps = F.arrays_zip(F.col(matches).alias("match"), F.slice(
        F.col(gaps), F.lit(1), F.size(matches)).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,end:int,match:string,before:string>>").alias("spans"))

    def add(acc: Column, step: Column) -> Column:
        begin = acc["at"] + F.length(step["gap"])
        end = begin + F.length(step["match"])
        before = F.lower(F.regexp_extract(F.right(step["gap"], F.lit(40)), r"(\S+)\s+$", 1))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), step["match"].alias("match"),
            before.alias("before")))).alias("spans"))

    return F.aggregate(steps, start, add, lambda acc: acc["spans"])


def find_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): doc_id, text_key (hash of the
    text), base and spans, both arrays of start, rank (of the kind), end, kind,
    sorted. Positions count code points, the end is exclusive.

    ``base`` holds what the fixed patterns find, ``spans`` also what the
    learnt contexts add. A null text is empty; repeated rows stay apart.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"))
    names = [*KINDS, "other"]
    patterns = PATTERNS | {"other": IDENTIFIER}
    hints = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    none = F.array().cast("array<string>")
    rows = rows.withColumns({f"m_{k}": F.when(
        hints.get(k, F.lit(True)), F.regexp_extract_all("text", F.lit(patterns[k]), F.lit(0)))
        .otherwise(none) for k in names})
    rows = rows.withColumns({f"g_{k}": F.when(
        F.size(f"m_{k}") > 0, F.split("text", patterns[k], -1)).otherwise(none) for k in names})
    rows = rows.select("doc_id", "text_key", *[_spans(f"m_{k}", f"g_{k}").alias(k) for k in names])
    base = F.array_sort(F.concat(*[F.transform(
        F.filter(k, lambda s: _valid(k, s["match"])),
        lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"),
            F.lit(k).alias("kind"), s["match"].alias("match"), s["before"].alias("before")))
        for rank, k in enumerate(KINDS)]))
    found = stored(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_key",
                               base.alias("base"), "other"), "entities")
    free = F.filter("other", lambda o: ~F.exists("base", lambda b: (b["start"] < o["end"])
                                                 & (o["start"] < b["end"])))
    others = stored(found.where(F.size("other") > 0).select("row", F.explode(free).alias("o"))
                    .where("o.before != ''").select("row", "o.*"), "identifiers")
    contexts = _contexts(found, others)
    added = (join_checked(others, contexts, "before", "inner", contexts.count(), BROADCAST_ROWS)
             .groupBy("row").agg(F.collect_list(F.struct("start", "rank", "end", "kind"))
                                 .alias("added")))
    plain = F.transform("base", lambda b: F.struct(b["start"], b["rank"], b["end"], b["kind"]))
    return (found.select("row", "doc_id", "text_key", plain.alias("base"))
            .join(added, on="row", how="left")
            .select("doc_id", "text_key", "base", F.array_sort(F.concat(
                "base", F.coalesce("added", F.array()))).alias("spans")))


def _contexts(found: DataFrame, others: DataFrame) -> DataFrame:
    """Words (``before``) that announce an entity of one ``kind``.

    Edges join each word to the distinct identifiers after it. A known entity
    counts 1 for its kind; others count what their best pattern is worth.
    """
    seeds = (found.where(F.size("base") > 0).select(F.explode("base").alias("b"))
             .where("b.before != ''").select("b.before", "b.match", "b.kind", "b.rank").distinct())
    edges = stored(seeds.unionByName(others.select(
        "before", "match", F.lit(None).cast("string").alias("kind"),
        F.lit(None).cast("int").alias("rank")).distinct()), "context-edges")
    total = edges.groupBy("before").agg(F.count("*").alias("after"))
    support = edges.where("kind is not null").groupBy("before", "kind", "rank") \
        .agg(F.count("*").alias("known")).where(F.col("known") >= LEAST_SUPPORT)
    patterns = stored(support.join(total, on="before").withColumn(
        "score", F.col("known") / F.col("after")), "contexts")
    unknown = edges.where("kind is null").select("before", "match")
    for _ in range(ROUNDS if not patterns.isEmpty() else 0):
        worth = (unknown.join(patterns.select("before", "kind", "score"), on="before")
                 .groupBy("match", "kind").agg(F.max("score").alias("worth")))
        gained = (unknown.join(worth, on="match").groupBy("before", "kind")
                  .agg(F.sum(F.col("worth") * F.col("worth")).alias("gained")))
        patterns = stored(
            patterns.drop("score").join(gained, on=["before", "kind"], how="left")
            .withColumn("score", (F.col("known") + F.coalesce("gained", F.lit(0.0)))
                        / F.col("after")).drop("gained"), "contexts")
    return patterns.where(F.col("score") >= CONFIDENCE).select("before", "kind", "rank")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask(text: Column, spans: Column) -> Column:
    """Replace every span by its kind in angle brackets; of overlapping spans
    the first names the kind and all are covered."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(acc: Column, s: Column) -> Column:
        apart = s["start"] >= acc["at"]
        piece = F.concat(text.substr(acc["at"] + 1, s["start"] - acc["at"]),
                         F.lit("<"), s["kind"], F.lit(">"))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.concat(acc["out"], F.when(apart, piece).otherwise("")).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, add, lambda acc: F.concat(
        acc["out"], text.substr(acc["at"] + 1, F.length(text))))).otherwise(text)


def mask_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` masked; other columns stay.
    Null and empty texts have none, and repeated rows are masked alike."""
    found = stored(find_spans(docs).where(F.size("spans") > 0).groupBy("text_key")
                   .agg(F.first("spans").alias("spans")), "text-spans")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_key"))
    joined = join_checked(rows, found, "text_key", "left", found.count(), BROADCAST_ROWS)
    masked = F.when(F.col("spans").isNotNull(), mask(F.col("doc.text"), F.col("spans"))) \
        .otherwise(F.col("doc.text"))
    return joined.select(*[masked.alias(c) if c == "text" else F.col("doc")[c].alias(c)
                           for c in docs.columns])
