"""Chat conversations as training examples, one for each reply.

Prefix-target expansion: every assistant turn becomes an example whose
context is all turns before it, and only that reply is trained on. Markers
delimit the turns; where a text contains such a marker itself, a backslash
inside it keeps the two apart, and reading takes the backslash out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Turns look like this: <s>assistant text</s>, [INST] user text [/INST],
# [TURN role] text of any other role [/TURN].
MARKER = r"([<\[])(\\*)(/?s>|/?INST\]|/?TURN[ \]])"
ESCAPED = r"([<\[])\\(\\*)(/?s>|/?INST\]|/?TURN[ \]])"
TURN = (r"(?s)<s>.*?</s>|\[INST\] .*? \[/INST\]|\[TURN [^\]]*\] .*? \[/TURN\]")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, MARKER, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _rendered(turn: Column) -> Column:
    text = escape(turn["text"])
    other = F.concat(F.lit("[TURN "), F.url_encode(turn["role"]), F.lit("] "), text,
                     F.lit(" [/TURN]"))
    return (F.when(turn["role"] == "assistant", F.concat(F.lit("<s>"), text, F.lit("</s>")))
            .when(turn["role"] == "user", F.concat(F.lit("[INST] "), text, F.lit(" [/INST]")))
            .otherwise(other))


def training_examples(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn of ``conversations`` (``conv_id``,
    ``turn``, ``role``, ``text``).

    Returns conv_id, example (place of its last turn, from 1), text,
    loss_start and loss_length (code points of the reply inside ``text``,
    without markers), complete (the example holds the whole conversation). If
    the last turn is not a reply, a final example without loss keeps it.
    Turns are in order of ``turn``, null first, then role and text; null roles
    and texts count as empty, repeated rows as repeated turns. An example
    holds its conversation's history, so a conversation must fit in a task.
    """
    turns = F.array_sort(F.collect_list(F.struct(
        F.coalesce("turn", F.lit(-1 << 63)).alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))))
    whole = conversations.select("conv_id", F.col("turn").cast("long"), "role", "text") \
        .groupBy("conv_id").agg(turns.alias("turns"))
    whole = whole.select("conv_id", F.transform("turns", lambda t: t["role"]).alias("roles"),
                         F.transform("turns", _rendered).alias("parts"))
    ends = F.filter(F.sequence(F.lit(1), F.size("roles")),
                    lambda i: (F.get("roles", i - 1) == "assistant") | (i == F.size("roles")))
    replies = F.element_at("roles", F.col("example")) == "assistant"
    last = F.length(F.element_at("parts", F.col("example")))
    return (whole.select("conv_id", "roles", "parts", F.explode(ends).alias("example"))
            .select("conv_id", "example",
                    F.array_join(F.slice("parts", F.lit(1), F.col("example")), "").alias("text"),
                    F.when(replies, last - len("<s></s>")).otherwise(0).alias("loss_length"),
                    (F.col("example") == F.size("roles")).alias("complete"))
            .select("conv_id", "example", "text",
                    (F.length("text") - len("</s>") - F.col("loss_length")).alias("loss_start"),
                    "loss_length", "complete"))


def read_back(examples: DataFrame) -> DataFrame:
    """Recover each conversation from the text of its examples.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline
    per turn), loss_chars and loss_sha256 (all text trained on, in order),
    formatted_chars (length of all examples).
    """
    def read(part: Column) -> Column:
        reply, asked = part.startswith("<s>"), part.startswith("[INST] ")
        role = F.when(reply, "assistant").when(asked, "user").otherwise(
            F.url_decode(F.regexp_extract(part, r"^\[TURN ([^\]]*)\]", 1)))
        head = F.when(reply, 3).when(asked, 7).otherwise(F.instr(part, "] ") + 1)
        tail = F.when(reply, 4).when(asked, 8).otherwise(8)
        text = part.substr(head + 1, F.length(part) - head - tail)
        return F.concat(role, F.lit("\n"), unescape(text), F.lit("\n"))

    parts = F.regexp_extract_all("text", F.lit(TURN), F.lit(0))
    target = unescape(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_length")))
    read_once = examples.select(
        "conv_id", "example", F.length("text").alias("chars"), target.alias("target"),
        F.when(F.col("complete"), parts).alias("parts"))
    digests = read_once.select(
        "conv_id", "example", "chars", "target", F.size("parts").alias("n"),
        F.sha2(F.array_join(F.transform("parts", read), "").cast("binary"), 256).alias("digest"))
    ordered = F.array_sort(F.collect_list(F.struct("example", "target")))
    return (digests.groupBy("conv_id").agg(
        F.max("n").cast("long").alias("n_turns"), F.max("digest").alias("turns_sha256"),
        F.array_join(F.transform(ordered, lambda t: t["target"]), "").alias("loss"),
        F.sum("chars").alias("formatted_chars"))
        .select("conv_id", "n_turns", "turns_sha256",
                F.length("loss").cast("long").alias("loss_chars"),
                F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
