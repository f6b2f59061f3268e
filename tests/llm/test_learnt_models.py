"""Learnt models on held-out documents, and their results for odd rows."""

import math
import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from downfield.llm import context_mixing, language_id, toxicity
from downfield.llm.common import table
from downfield.llm.queries import document_languages, document_toxicity, text_scores
from tests.conftest import tables_dir

ODD = [(1, None), (2, ""), (3, "12 34 !?"), (None, "the " * 20_000), (4, "x" * 100_000), (4, "Été")]


def test_toxicity(spark):
    labels = table(spark, tables_dir("sf0.01"), "labels")
    rows = document_toxicity(spark, tables_dir("sf0.01")).where("held_out") \
        .join(labels, on="doc_id").select("toxic", "predicted").collect()
    assert sum(r.predicted for r in rows if r.toxic == 0) <= 1
    assert sum(r.predicted for r in rows if r.toxic == 1) >= 0.5 * sum(r.toxic for r in rows)
    model = toxicity.SentenceModel(-5.0, {"awful": 9.0})  # made up for the test
    df = spark.createDataFrame([*ODD, (9, "Fine. Awful! Ok")], "doc_id long, text string")
    found = df.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("t")).collect()
    assert all(0 <= r.t.score <= 1 for r in found)
    assert [(s.start, s.end) for s in found[-1].t.sentences] == [(5, 11)]


def test_languages(spark):
    docs = table(spark, tables_dir("sf0.01"), "documents").select("doc_id", "lang")
    rows = document_languages(spark, tables_dir("sf0.01")).where("held_out").join(docs, on="doc_id")
    assert rows.where("lang = lang_pred").count() > 0.98 * rows.where("lang is not null").count()
    model = language_id.PieceModel(["a"], {"▁x": (0.5,)}, 2)
    df = spark.createDataFrame(ODD, "doc_id long, text string")
    found = [r.f.lang_pred for r in
             df.select(language_id.identify(F.col("text"), model).alias("f")).collect()]
    assert found == ["und", "und", "und", "a", "a", "a"]
    signs = df.limit(1).select(language_id.identify(F.lit("½ ² Ⅷ"), model).alias("f")).first()
    assert signs.f.lang_pred == "und" and language_id.words("a½b") == ["▁a", "▁b"]


def test_text_scores_of_odd_rows(spark):
    df = spark.createDataFrame(ODD, "doc_id long, text string")
    rows = context_mixing.score_texts(df, F.col("doc_id") < 4).collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 2, 2, 4, 20_001]
    assert all(r.score < 0 and r.base_score < 0 for r in rows)
    assert context_mixing.score_texts(df.limit(0), F.lit(True)).count() == 0


def test_text_scores_count_tokens_exactly(spark):
    """Counts and unigram scores against Python's own."""
    for name in ("sf0.001", "odd"):
        docs = [(r.doc_id, (r.text or "").encode().lower().split() + [None], zlib.crc32(str(r.doc_id).encode()) % 5 != 1)
                for r in table(spark, tables_dir(name), "documents").collect() if r.doc_id is not None]
        seen = Counter(t for _, tokens, training in docs for t in tokens if training)
        total = sum(seen.values())
        expected = sorted((doc_id, not training, len(tokens), sum(seen[t] > 0 for t in tokens), total,
                           round(sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (len(seen) + 1))) for t in tokens), 4))
                          for doc_id, tokens, training in docs)
        rows = text_scores(spark, tables_dir(name)).where("doc_id is not null").collect()
        assert sorted((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4))
                      for r in rows) == expected


def test_text_scores_depend_on_the_order_of_words(spark):
    """Made-up sentences of a fixed pattern, and their words in reverse."""
    rng = random.Random(4)
    parts = [["the", "a"], ["red", "old", "big"], ["cat", "dog", "bird"], ["sees", "likes"], ["it", "her"]]
    texts = [" ".join(rng.choice(p) for _ in range(8) for p in parts) for _ in range(400)]
    texts += [" ".join(reversed(t.split())) for t in texts[300:]]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.score for r in context_mixing.score_texts(df, F.col("doc_id") < 300).collect()}
    assert all(rows[i] > rows[i + 100] + 5 for i in range(300, 400))


def test_text_scores_beat_word_frequencies(spark):
    """On held-out documents of the largest tables, where few words are new."""
    sums = text_scores(spark, tables_dir("sf0.1")).where("held_out").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > 0.98 * sums[1]


def test_word_tree_without_other_contexts_gives_frequencies():
    """The forks behind a word's first bytes multiply to its share, whether its
    part of the tree is cut or not."""
    rng = random.Random(5)
    words = sorted({bytes(rng.choices(b"abcd\xc3", k=rng.randint(2, 9))) + b" " for _ in range(3000)})
    counts = np.array([rng.randint(1, 50) for _ in words], float)
    sums = np.append(0, counts.cumsum())
    for depth in (1, 2):
        shared = [w[:depth] for w in words]
        share = np.ones(len(words))
        for low, middle, high, _, _, own, fork, bit in context_mixing._forks(words, np.array(shared, object)):
            ones = (sums[high] - sums[middle]) / (sums[high] - sums[low])
            np.multiply.at(share, own, np.where(bit == 1, ones[fork], 1 - ones[fork]))
        total = Counter()
        for beginning, n in zip(shared, counts):
            total[beginning] += n
        assert np.allclose(share, counts / [total[b] for b in shared])


def test_text_scores_predict_new_words_from_known_beginnings(spark, monkeypatch):
    """Made-up words of two letters, so that only a long beginning tells how one
    goes on. New words that begin like known ones are likelier than others."""
    monkeypatch.setattr(context_mixing, "GROUP_WORDS", 500)
    rng = random.Random(6)
    stems = ["".join(rng.choices("ab", k=24)) for _ in range(40)]
    texts = [" ".join(rng.choice(stems) + "".join(rng.choices("ab", k=8)) for _ in range(50)) for _ in range(200)]
    texts += [" ".join(rng.choice(stems) + "".join(rng.choices("ab", k=12)) for _ in range(50)),
              " ".join("".join(rng.choices("ab", k=36)) for _ in range(50))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.score for r in context_mixing.score_texts(df, F.col("doc_id") < 200).collect()}
    # A beginning is one of 40, or 24 letters of one bit each.
    assert rows[200] > rows[201] + 50 * 10 * math.log10(2)


def test_text_scores_know_rare_words_of_a_large_vocabulary(spark, monkeypatch):
    """Words seen a few times are told apart from each other among 60,000."""
    monkeypatch.setattr(context_mixing, "CLASSES", 1)  # all texts are of one kind
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20)) for _ in range(60_000)]
    texts = [" ".join(words[i:i + 200]) for most in (60_000, 40_000, 30_000, 20_000, 10_000)
             for i in range(0, most, 200)]
    texts.append(" ".join(rng.sample(words[:40_000], 500)))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = context_mixing.score_texts(df, F.col("doc_id") < len(texts) - 1).where("not training").first()
    # A word is one of 60,000, or 16 bits for 21 bytes.
    assert found.bits_per_byte < 1.5 * 16 / 21


def test_text_scores_learn_from_every_document(spark):
    """Five texts in another script among 6000 get a class of their own."""
    rows = [(i, f"one two three {i}") for i in range(6000)]
    rows += [(6000 + i, "один два три четыре") for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("training", F.lit(True))
    classes = context_mixing._fit_classes(df)
    common, rare = (classes.of(t.encode()) for t in ("one two three", "один два три четыре"))
    assert common != rare
    assert abs(10 ** classes.shares[rare] - 6 / 6005) < 1e-4


def test_words_sum_over_all_segmentations():
    pieces = {"▁a": (0.2, 0.1), "▁": (0.1, 0.3), "a": (0.3, 0.1), "ab": (0.05, 0.2), "b": (0.1, 0.4)}
    model = language_id.PieceModel(["one", "two"], pieces, 2)

    def total(word, language):
        if not word:
            return 1.0
        return sum(pieces[word[:i]][language] * total(word[i:], language)
                   for i in range(1, len(word) + 1) if word[:i] in pieces)

    long_word = "▁" + "aab" * 30
    sums = np.zeros((len(long_word) + 1, 2))
    sums[0] = 1
    for end in range(1, len(long_word) + 1):
        for size in (1, 2):
            sums[end] += sums[end - size] * pieces.get(long_word[max(0, end - size):end], 0) if end >= size else 0
    one = language_id._WordScores(model).log_probabilities(["▁a", long_word])
    assert np.allclose(one[1], np.log(sums[-1]))
    words = ["▁a", "▁abab", "▁b", "▁aab"]
    found = np.exp(language_id._WordScores(model).log_probabilities([*words, "▁é"]))
    assert np.allclose(found[:-1], [[total(w, 0), total(w, 1)] for w in words])
    assert np.allclose(found[-1], np.array(pieces["▁"]) * language_id.UNSEEN)
