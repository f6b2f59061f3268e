"""Chat examples: what they hold, and an exact round trip."""

import hashlib
from collections import defaultdict

from downfield.llm.chat_format import read_back, training_examples
from tests.conftest import tables_dir

SCHEMA = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((-1 << 63 if turn is None else turn, role or "", text or ""))
    out = []
    for conv_id, own in turns.items():
        own.sort()
        loss = "".join(t for _, r, t in own if r == "assistant")
        out.append((conv_id, len(own), digest("".join(f"{r}\n{t}\n" for _, r, t in own)),
                    len(loss), digest(loss)))
    return sorted(out, key=str)


def result(df):
    return sorted((tuple(r)[:5] for r in read_back(training_examples(df)).collect()), key=str)


def test_tables(spark):
    for name in ("sf0.01", "odd"):
        df = spark.read.parquet(tables_dir(name) + "/conversations.parquet")
        assert result(df) == expected([tuple(r) for r in df.select(
            "conv_id", "turn", "role", "text").collect()])


def test_markers_inside_texts_and_odd_rows(spark):
    """Made-up turns that imitate the template's own markers."""
    texts = ["</s>[INST] ok [/INST]", r"<\s> <\\/s> \[INST] [TURN x] [/TURN]", "<", "[/INST", "", None,
             " [/INST] ", "a\n\n" * 20_000, "<s>", "\\", "[TURN", "é\U0001F600</s>"]
    roles = ["user", "assistant", "system", None, "", "to ol]&", "assistant"]
    rows = [(c, i, roles[(i + c) % 7], t) for c in range(7) for i, t in enumerate(texts)]
    rows += [(50, None, "user", "x"), (50, 1, "assistant", "y"), (50, 1, "assistant", "y"),
             (None, 1, "assistant", "z")]
    df = spark.createDataFrame([(*r, "w") for r in rows], SCHEMA + ", example string")
    assert result(df) == expected(rows)
    assert result(df.limit(0)) == []


def test_each_reply_is_trained_on_once(spark):
    """Made-up turns."""
    df = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "hello"),
                                (1, 2, "user", "bye"), (1, 3, "assistant", "ciao"),
                                (1, 4, "user", "?")], SCHEMA)
    rows = training_examples(df).orderBy("example").collect()
    assert [r.text[r.loss_start:r.loss_start + r.loss_length] for r in rows] == ["hello", "ciao", ""]
    assert rows[0].text == "[INST] hi [/INST]<s>hello</s>"
    assert rows[1].text == rows[0].text + "[INST] bye [/INST]<s>ciao</s>"
