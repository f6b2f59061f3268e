"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public
vocabulary. A word's probability is the sum over all ways to cut it into
pieces, computed by a forward pass; piece probabilities are learnt from
labelled texts by expectation maximisation over the same sums.
"""

from __future__ import annotations

import os
import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.common import join_checked, stored, unit_hash
from downfield.llm.shingles import mix, text_slices

LETTERS = re.compile(r"[^\W\d_]+")
BEGIN = "▁"            # the vocabulary's mark for the begin of a word
LONGEST_RUN = 24            # words up to this length are scored side by side
UNSEEN = 1e-8               # probability of a letter that no piece covers
UNKNOWN = "und"
DOCUMENTS_PER_LANGUAGE = 1000
ROUNDS = 3
CACHED_CHARACTERS = 2_000_000
BROADCAST_ROWS = 100_000


@dataclass
class PieceModel:
    """``pieces`` maps each piece to its probability in every language."""

    languages: list[str]
    pieces: dict[str, tuple[float, ...]]
    longest: int


def vocabulary(model_file: str | None = None) -> list[str]:
    """Lower-case pieces of letters in a sentencepiece model file; by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    from sentencepiece import SentencePieceProcessor

    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p for p in pieces
                   if p.removeprefix(BEGIN).isalpha() and p == p.lower()})


def words(text: str | None) -> list[str]:
    """Runs of letters in lower case, each with the mark of its begin."""
    runs = LETTERS.findall((text or "").lower())
    # The pattern also takes signs that stand for numbers, such as fractions.
    if not all(map(str.isalpha, runs)):
        runs = "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()
    return [BEGIN + w for w in runs]


def fit(docs: DataFrame, pieces: list[str],
        per_language: int = DOCUMENTS_PER_LANGUAGE) -> PieceModel:
    """Learn from ``text`` and ``lang`` of about ``per_language`` documents of
    each language, drawn by a hash. Rows without a language are ignored. For
    learning alone, very long words count as several."""
    known = docs.select("doc_id", "text", "lang").where("lang is not null")
    rates = stored(known.groupBy("lang").agg(
        (F.lit(float(per_language)) / F.count("*")).alias("rate")), "language-rates")
    drawn = join_checked(known, rates, "lang", "inner", rates.count(), BROADCAST_ROWS) \
        .where(unit_hash(5, F.col("doc_id")) < F.col("rate"))
    counts = stored(drawn.select("lang", "text")
                    .mapInPandas(_count_words, "lang string, word string, n long")
                    .groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = [r.lang for r in counts.select("lang").distinct().orderBy("lang").collect()]
    start = 1.0 / max(1, len(pieces))
    model = PieceModel(languages, dict.fromkeys(pieces, (start,) * len(languages)),
                       max(map(len, pieces), default=1))
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    for _ in range(ROUNDS if languages else 0):
        expected = (counts.repartition(tasks).mapInPandas(lambda batches, m=model: _expected(batches, m),
                                                          "piece string, language int, n double")
                    .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas())
        table = np.full((len(pieces), len(languages)), 0.01)
        place = {p: i for i, p in enumerate(pieces)}
        table[expected["piece"].map(place), expected["language"]] += expected["n"]
        table /= table.sum(axis=0)
        model = PieceModel(languages, dict(zip(pieces, map(tuple, table.tolist()))), model.longest)
    return model


def identify(text: Column, model: PieceModel) -> Column:
    """Struct of ``lang_pred`` and ``score``, the language's share of the
    text's total probability. Null texts, texts without letters and models
    without languages give ``und`` with score 0."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _WordScores(model)
        for batch in batches:
            texts = [t or "" for t in batch]
            found = [row for some in text_slices(texts, 1 << 19)
                     for row in scores.best(texts[some])]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    # Spark repeats other functions wherever their result is used or filtered.
    return predict.asNondeterministic()(text)


def _count_words(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = Counter()
        for lang, text in zip(batch["lang"], batch["text"]):
            counts.update((lang, w[i:i + LONGEST_RUN]) for w in words(text)
                          for i in range(0, len(w), LONGEST_RUN))
        yield pd.DataFrame([(*key, n) for key, n in counts.items()], columns=["lang", "word", "n"])


def _expected(batches: Iterable[pd.DataFrame], model: PieceModel) -> Iterator[pd.DataFrame]:
    """Expected number of times each piece is used, over all segmentations."""
    number = {lang: i for i, lang in enumerate(model.languages)}
    used = Counter()
    for batch in batches:
        for lang, word, n in zip(batch["lang"], batch["word"], batch["n"]):
            which, end = number[lang], len(word)
            arcs = []
            forward, backward = [1.0] + [0.0] * end, [0.0] * end + [1.0]
            for j in range(1, end + 1):
                for i in range(max(0, j - model.longest), j):
                    if p := model.pieces.get(word[i:j]):
                        arcs.append((i, j, p[which]))
                        forward[j] += forward[i] * p[which]
                forward[j] = forward[j] or forward[j - 1] * UNSEEN
            for j in range(end, 0, -1):
                if not any(a[1] == j for a in arcs[-model.longest:]):
                    backward[j - 1] += backward[j] * UNSEEN
                while arcs and arcs[-1][1] == j:
                    i, _, p = arcs.pop()
                    backward[i] += backward[j] * p
                    used[word[i:j], which] += n * forward[i] * p * backward[j] / forward[end]
    yield pd.DataFrame([(*key, n) for key, n in used.items()], columns=["piece", "language", "n"])


class _WordScores:
    """Log probabilities of words in every language. Words are scored many at
    once and kept: ``places`` maps a word to its row in ``table``."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.longest = max(map(len, model.pieces), default=0)
        self.pieces = pd.Index(_item_hashes(_code_points(model.pieces), self.longest)
                               if model.pieces else np.zeros(0, np.uint64))
        self.probabilities = np.array(list(model.pieces.values())).reshape(
            len(model.pieces), len(model.languages))
        self.places: dict[str, int] = {}
        self.characters = 0
        self.table = np.empty((0, len(model.languages)))

    def best(self, texts: list[str]) -> list[tuple[str, float]]:
        """The likeliest language of each text and its share."""
        found = [words(text) for text in texts]
        flat = list(chain.from_iterable(found))
        if not flat or not self.model.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        if self.characters > CACHED_CHARACTERS:
            self.places, self.table, self.characters = {}, self.table[:0].copy(), 0
        if new := list(set(flat).difference(self.places)):
            self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
            self.characters += sum(map(len, new))
            self.table = np.concatenate([self.table, self.log_probabilities(new)])
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        full = np.flatnonzero(lengths)
        rows = np.fromiter(map(self.places.__getitem__, flat), np.int64, len(flat))
        totals = np.add.reduceat(self.table[rows], (np.cumsum(lengths) - lengths)[full], axis=0)
        shares = np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        results = [(UNKNOWN, 0.0)] * len(texts)
        for at, language, share in zip(full.tolist(), totals.argmax(axis=1).tolist(),
                                       shares.tolist()):
            results[at] = (self.model.languages[language], 1 / share)
        return results

    def log_probabilities(self, new: list[str]) -> np.ndarray:
        """Log probability of each word in every language."""
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        table = np.empty((len(new), len(self.model.languages)))
        short = np.flatnonzero(lengths <= LONGEST_RUN)
        if len(short):
            table[short] = self._side_by_side([new[i] for i in short.tolist()])
        for i in np.flatnonzero(lengths > LONGEST_RUN).tolist():
            table[i] = self._long_word(new[i])
        return table

    def _long_word(self, word: str) -> np.ndarray:
        """A forward pass over a word of any length. It keeps the sums that a
        piece can still start from, the latest first, and scales them up
        before they vanish."""
        sums = deque([np.ones(len(self.model.languages))], maxlen=max(1, self.longest))
        scale = 0.0
        for end in range(1, len(word) + 1):
            total = 0.0
            for size, before in enumerate(sums, 1):
                if piece := self.model.pieces.get(word[end - size:end]):
                    total = total + before * piece
            sums.appendleft(total if np.any(total) else sums[0] * UNSEEN)
            if end % 8 == 0:
                most = np.max(sums, axis=0)
                scale = scale + np.log(most)
                sums = deque([s / most for s in sums], maxlen=sums.maxlen)
        return np.log(sums[0]) + scale

    def _side_by_side(self, new: list[str]) -> np.ndarray:
        """A forward pass over many words at once. Every character is a
        node, and so is the blank after each word; a piece leads from its
        first character to the node behind it."""
        codes = _code_points(new)
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        starts = np.cumsum(lengths + 1) - lengths - 1
        offset = np.arange(len(codes)) - np.repeat(starts, lengths + 1)
        left = np.repeat(lengths, lengths + 1) - offset
        arcs = {}
        nodes, hashes = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for size in range(1, self.longest + 1):
            inside = left[nodes] >= size
            nodes, hashes = nodes[inside], hashes[inside]
            hashes = _extend(hashes, codes[nodes + size - 1])
            piece = self.pieces.get_indexer(hashes)
            hit = np.flatnonzero(piece >= 0)
            hit = hit[np.argsort(offset[nodes[hit]], kind="stable")]
            begins = np.searchsorted(offset[nodes[hit]], np.arange(LONGEST_RUN + 3))
            arcs[size] = nodes[hit], piece[hit], begins
        forward = np.zeros((len(codes), len(self.model.languages)))
        forward[starts] = 1.0
        for end in range(1, int(lengths.max()) + 1):
            for size in range(1, min(end, self.longest) + 1):
                nodes, piece, begins = arcs[size]
                own = slice(begins[end - size], begins[end - size + 1])
                forward[nodes[own] + size] += forward[nodes[own]] * self.probabilities[piece[own]]
            reached = starts[lengths >= end] + end
            bare = reached[~forward[reached].any(axis=1)]
            forward[bare] = forward[bare - 1] * UNSEEN
        return np.log(forward[starts + lengths])


def _code_points(items: Iterable[str]) -> np.ndarray:
    """Characters of all items as numbers, with a 0 after each item."""
    return np.frombuffer("".join(i + "\0" for i in items).encode("utf-32-le"), np.uint32)


def _extend(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings that are one character longer."""
    return mix(hashes + codes.astype(np.uint64) + np.uint64(1))


def _item_hashes(codes: np.ndarray, longest: int) -> np.ndarray:
    """Hash of each whole item in the result of :func:`_code_points`."""
    ends = np.flatnonzero(codes == 0)
    starts = np.append(0, ends[:-1] + 1)
    hashes = np.zeros(len(ends), np.uint64)
    for i in range(longest):
        longer = np.flatnonzero(starts + i < ends)
        hashes[longer] = _extend(hashes[longer], codes[starts[longer] + i])
    return hashes
