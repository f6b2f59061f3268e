"""Fixed patterns against plain regular expressions; learnt contexts; masking."""

import hashlib
import re

from pyspark.sql import functions as F

from downfield.llm.personal_data import find_spans, mask_documents, span_text
from downfield.llm.queries import personal_data_spans
from tests.conftest import tables_dir

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
         "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
                    for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind != "phone" or 9 <= len(digits) <= 15


def brute_force(text):
    spans = sorted((m.start(), rank, m.end(), kind) for rank, kind in enumerate(PLAIN)
                   for m in re.finditer(PLAIN[kind], text or "") if passes(kind, m[0]))
    counts = tuple(sum(s[3] == kind for s in spans) for kind in PLAIN)
    joined = ",".join(f"{k}:{a}:{b}" for a, _, b, k in spans)
    return *counts, hashlib.sha256(joined.encode()).hexdigest(), joined


def test_matches_plain_patterns_on_tables(spark):
    for name in ("sf0.01", "odd"):
        texts = {r.doc_id: r.text for r in
                 spark.read.parquet(tables_dir(name) + "/documents.parquet").collect()}
        rows = personal_data_spans(spark, tables_dir(name)).collect()
        assert len(rows) == len(texts)
        for r in rows:
            *digest, joined = brute_force(texts[r.doc_id])
            assert list(r[1:6]) == digest
            assert set(filter(None, joined.split(","))) <= set(r.spans.split(","))


def test_odd_texts(spark):
    """Made-up identifiers, many of them broken on purpose."""
    texts = [None, "", "a@b.co_x@d.com x@y@z.com a@b é@f.gh .@-.-", "1.2.3.4.5.6.7.8 999.1.1.1 1.2.3",
             "4111 1111-1111 1111 5 4111111111111112 0000000000000", "+1 (456) 555-2186. +1+2 3 4 5 6 7 8 9",
             "0000000000000000000001.2.3.4 +49", "1" * 3_000, "a" * 3_000 + "@", "1.1" * 1_000,
             "\U0001F600 jo@ex.org 4111111111111111-", "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 9 0",
             "a@b.c " * 300, "+" * 1000 + "1" + " " * 3_000]
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                               "doc_id long, text string, email string, start int")
    rows = find_spans(df).select("doc_id", span_text(F.col("base"))).collect()
    assert dict(map(tuple, rows)) == {i: brute_force(t)[-1] for i, t in enumerate(texts)}
    assert find_spans(df.limit(0)).count() == 0


def test_contexts_find_unseen_identifiers(spark):
    """Made-up addresses: 30 plain ones teach the word that announces them."""
    texts = [f"write to mailbox: user{i}@example.com soon" for i in range(30)]
    texts += ["write to mailbox: jo.doe(at)example soon", "see part x9981(b) of the manual"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_documents(df).collect()}
    assert masked[30] == "write to mailbox: <email> soon"
    assert masked[31] == texts[31]
    assert masked[3] == "write to mailbox: <email> soon"


def test_masking_keeps_rows_and_columns(spark):
    rows = [(1, "call +1 (456) 555-2186 or a.b@c.de!", "a"), (1, "call +1 (456) 555-2186 or a.b@c.de!", "a"),
            (None, None, None), (2, "1.2.3.4@x.org", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, text_key string")
    out = mask_documents(df)
    assert out.columns == df.columns
    assert sorted(map(str, (tuple(r) for r in out.collect()))) == sorted(map(str, [
        (1, "call <phone> or <email>!", "a"), (1, "call <phone> or <email>!", "a"),
        (None, None, None), (2, "<email>", "b")]))
