"""Toxicity of documents by multiple-instance learning.

Only whole documents are labelled, but toxicity sits in sentences. Each
sentence gets a logistic score from its words; a document is toxic if any of
its sentences is, so their scores are combined by noisy-or. Training fits the
sentence scores to the document labels through that combination, and the same
scores then point at the offending sentences.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.common import unit_hash

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
DOCUMENTS_PER_LABEL = 4000
EVIDENCE = 12.0             # G statistic from which a word is tied to the label
STEPS = 400


@dataclass
class SentenceModel:
    bias: float
    weights: dict[str, float]


def fit(docs: DataFrame, labels: DataFrame,
        per_label: int = DOCUMENTS_PER_LABEL) -> SentenceModel:
    """Learn from ``labels`` (doc_id, toxic 0/1) and the texts of ``docs``.

    About ``per_label`` documents of each label are drawn by a hash and
    weighted by the share drawn. Null ids, null labels and labels without a
    document are ignored; if a document has several labels the largest counts.
    Without any labelled text every document scores near 0.
    """
    known = (labels.where("doc_id is not null and toxic is not null")
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    rates = known.groupBy("toxic").agg(
        F.least(F.lit(1.0), F.lit(float(per_label)) / F.count("*")).alias("rate"))
    drawn = (known.join(rates, on="toxic").where(unit_hash(8, F.col("doc_id")) < F.col("rate"))
             .select("doc_id", "toxic", "rate"))
    # Bounded by the sample size, so its texts fit the driver.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), on="doc_id").toPandas()
    return _train(sample["text"], sample["toxic"].to_numpy(float),
                  1 / sample["rate"].to_numpy(float))


def _train(texts: pd.Series, toxic: np.ndarray, importance: np.ndarray) -> SentenceModel:
    split = [[WORD.findall(s.lower()) for s in SENTENCE.findall(t or "")] for t in texts]
    split = [[s for s in sentences if s] for sentences in split]
    place = {w: i for i, w in enumerate(_telling_words(split, toxic))}
    docs = np.array([d for d, sentences in enumerate(split) for _ in sentences], np.int64)
    pairs = [(i, place[w]) for i, s in enumerate(s for sentences in split for s in sentences)
             for w in s if w in place]
    if not pairs:
        return SentenceModel(-10.0, {})
    sentence, word = np.array(pairs, np.int64).T
    importance = importance / importance.sum()
    weights = np.zeros(len(place) + 1)  # the last is the bias
    weights[-1] = -5.0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        odds = weights[-1] + np.bincount(sentence, weights[word], len(docs))
        clean = np.bincount(docs, np.logaddexp(0, odds), len(split))  # -log P(no toxic sentence)
        pull = np.where(toxic == 1, -1 / np.expm1(np.clip(clean, 1e-9, 500)), 1.0) * importance
        slope = pull[docs] / (1 + np.exp(-odds))
        gradient = np.append(np.bincount(word, slope[sentence], len(place)), slope.sum())
        gradient[:-1] += 1e-6 * weights[:-1]
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient ** 2 - square)
        weights -= 0.1 * (mean / (1 - 0.9 ** step)) / (
            np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel(float(weights[-1]),
                         {w: float(weights[i]) for w, i in place.items() if abs(weights[i]) > 0.01})


def _telling_words(split: list[list[list[str]]], toxic: np.ndarray) -> list[str]:
    """Words that occur more often in toxic documents than chance explains,
    by a G test on documents: rare words alone would fit any label."""
    own = [Counter(), Counter()]
    for sentences, label in zip(split, toxic):
        own[int(label)].update({w for s in sentences for w in s})
    share = max(1, toxic.sum()) / max(1, len(toxic))

    def evidence(word: str) -> float:
        bad, good = own[1][word], own[0][word]
        n = bad + good
        if bad <= n * share:
            return 0.0
        return 2 * (bad * math.log(bad / (n * share))
                    + (good * math.log(good / (n * (1 - share))) if good else 0.0))

    return sorted(w for w in own[1] if evidence(w) >= EVIDENCE)


def toxicity(text: Column, model: SentenceModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``sentences``: start, end and score of
    each sentence that is more likely toxic than not. Null and empty texts
    score 0."""
    @F.pandas_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([_score(t or "", model) for t in texts],
                               columns=["score", "sentences"])

    return predict(text)


def _score(text: str, model: SentenceModel) -> tuple[float, list[dict]]:
    clean, found, weight = 0.0, [], model.weights.get
    for match in SENTENCE.finditer(text):
        words = WORD.findall(match[0].lower())
        if words:
            odds = model.bias + sum(weight(w, 0.0) for w in words)
            clean += math.log1p(math.exp(odds)) if odds < 30 else odds
            if odds > 0:
                found.append({"start": match.start(), "end": match.end(),
                              "score": 1 / (1 + math.exp(-odds))})
    return -math.expm1(-clean), found
