"""Packing: every token once, no gaps, few sequences."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from downfield.llm.best_fit_packing import pack, plan, token_pieces, tokenizer_file
from downfield.llm.byte_tokens import encoder
from tests.conftest import tables_dir

ODD_TEXTS = ["", " ", "a<|endoftext|>b", "tab\tand  blanks \n\n x", " " * 20_000 + "x", "é語\U0001F600 ½²",
             "x" * 30_000, "it's they'LL 12345 ...?!  y", "᠎\u0085\x1c z"]


@pytest.fixture(scope="module")
def reference():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def check(rows, texts, capacity, reference):
    """Pieces rebuild the ids of their documents; sequences have no gaps."""
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4
    assert set(documents) == set(texts)
    for doc_id, pieces in documents.items():
        pieces.sort()
        ids = [i for p in pieces for i in p[2]]
        assert ids == reference(texts[doc_id])
        assert [p[0] for p in pieces] == list(range(-(-len(ids) // capacity)))
        assert all(len(p[2]) == capacity for p in pieces[1:])
        assert [p[1] for p in pieces] == np.cumsum([0, *(len(p[2]) for p in pieces)])[:-1].tolist()
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_tables(spark, reference):
    docs = spark.read.parquet(tables_dir("sf0.01") + "/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = pack(token_pieces(docs)).collect()
    used = check(rows, texts, 1024, reference)
    assert used <= 1.01 * sum(r.length for r in rows) / 1024 + 1


def test_odd_texts_and_other_columns(spark, reference):
    texts = dict(enumerate([None, *ODD_TEXTS, *ODD_TEXTS]))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs = docs.withColumns({"ids": F.lit(1), "length": F.lit("x"), "row": F.lit(None)})
    pieces = token_pieces(docs, capacity=16).withColumns({"size": F.lit(0), "rank": F.lit("r")})
    check(pack(pieces, 16).collect(), texts, 16, reference)
    assert pack(token_pieces(docs.limit(0))).count() == 0


def test_repeated_rows_are_packed_once_each(spark):
    docs = spark.createDataFrame([(None, "same")] * 40, "doc_id long, text string")
    rows = pack(token_pieces(docs, 8), 8).select("sequence_id", "offset").collect()
    assert len(set(rows)) == 40


def test_lengths_out_of_range(spark):
    for bad in (None, 0, 9):
        with pytest.raises(ValueError):
            pack(spark.createDataFrame([(bad,)], "length long"), 8)


def test_other_tokenizer_files(reference):
    """A file whose ids do not follow its merges is read by its own library."""
    path = os.path.join(os.path.dirname(tokenizer_file()), "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encode = encoder(file.read())
    own = Tokenizer.from_file(path)
    own.encode_special_tokens = True
    for text in ODD_TEXTS:
        assert encode(text).tolist() == own.encode(text, add_special_tokens=False).ids


def test_plan_uses_every_piece():
    draw = np.random.default_rng(1)
    cases = [{1: 10 ** 6, 3: 7}, {600: 1000, 300: 1500, 124: 400}, {513: 10, 511: 3}, {},
             {int(s): int(draw.integers(1, 10 ** 9)) for s in draw.integers(1, 1024, 300)}]
    for counts in cases:
        used = defaultdict(int)
        for filling, times in plan(counts, 1024):
            assert sum(filling) <= 1024 and times > 0
            for size in filling:
                used[size] += times
        assert used == counts


def test_plan_fills_gaps_exactly():
    """One, two and three lengths complete the longest piece."""
    for counts in ({700: 5, 324: 5}, {700: 5, 200: 5, 124: 5}, {700: 5, 200: 5, 100: 5, 24: 5}):
        assert plan(counts, 1024) == [(sorted(counts, reverse=True), 5)]
