"""Score texts with bit predictors mixed by online logistic regression.

A text is coded as its class (texts are grouped by the letters they use,
which tells languages apart), then the bytes of its words, each closed by a
blank, then an end sign, all bit by bit. Each bit is predicted from several
contexts, which count how often it was 0 and 1 there. For the first byte of a
word the contexts are the word before and the class; after it, the two letters
before, the byte before in texts of the class, and the whole word so far, in all
texts and in those of the class. A logistic mixer combines the predictions with
one set of weights per gate (how often the two narrowest contexts were seen), and
an adaptive map corrects its probabilities where they are off.

New words are coded like all others: where they leave the known ones, nothing was
seen after the word so far, and the mixer has weights of its own for that.

A word costs the same wherever its first byte does, so each distinct word is
coded once. Sorted words are a tree of their bits. It grows with the text and is
cut where few enough words begin alike, so that many tasks share it. What lies
above the cuts, and the letter counts, stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downfield.llm.common import group_bounds, stored, unit_hash, whole_groups
from downfield.llm.shingles import text_slices, word_hashes

CLASSES = 8
CLASS_ROUNDS = 20
FIRST_BITS = 8               # bits of a word that are predicted from the word before: its first byte
FIRST = 1 << FIRST_BITS
END = np.uint64(0x5DEECE66D1234568)     # the end token's place among the hashes
COUNTS = (0.5, 1.5, 3.5, 15.5, 255.5)   # limits between levels of "how often"
GATES = (len(COUNTS) + 1) ** 2
MIXER_ROUNDS = 2
STEPS = 48                   # cells of the adaptive map between -LIMIT and LIMIT
LIMIT = 12.0
PRIOR = 0.4
FREQUENT = 1 << 18           # at most so many frequent words are looked up without a join
GROUP_WORDS = 20_000         # at most so many words lie below a cut of the tree
TASK_WORDS = 100_000         # about so many words of the tree make a task
FORKS = 1 << 17              # about so many forks of the tree are looked at together
WORDS, PAIRS = range(2)      # what a count belongs to
SYMBOLS = 64
# White space is 0, letters have a symbol of their own, other bytes share some.
SYMBOL = np.array([b - 96 if 97 <= b <= 122 else 27 + b % 37 for b in range(256)])
SYMBOL[[0x20, *range(0x09, 0x0E)]] = 0


@dataclass
class TextClasses:
    """Centres of letter frequencies and the log10 share of each class."""

    centres: np.ndarray
    shares: np.ndarray

    def of(self, text: bytes) -> int:
        return int(((self.centres - _letters(text)) ** 2).sum(axis=1).argmin())


@dataclass
class Mixer:
    """Weights of the contexts per gate, and the adaptive map."""

    weights: np.ndarray
    refined: np.ndarray

    @classmethod
    def first(cls, contexts: int) -> Mixer:
        centres = (np.arange(STEPS) + 0.5) / STEPS * 2 * LIMIT - LIMIT
        return cls(np.full((GATES, contexts), 1 / contexts),
                   np.tile(1 / (1 + np.exp(-centres)), (GATES, 1)))

    def mixed(self, odds: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds after mixing, and the cell of the adaptive map."""
        sums = np.clip(np.einsum("cn,nc->n", odds, self.weights[gate]), -LIMIT, LIMIT - 1e-9)
        return sums, ((sums + LIMIT) * (STEPS / (2 * LIMIT))).astype(np.int64)

    def chance_of_one(self, zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
        """Of each bit, from the counts of its contexts (a row for each)."""
        odds, gate = _evidence(zeros, ones)
        sums, cell = self.mixed(odds, gate)
        return (1 / (1 + np.exp(-sums)) + self.refined[gate, cell]) / 2


def _evidence(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    often = np.searchsorted(COUNTS, (zeros + ones)[-2:])
    odds = ((ones + PRIOR) / (zeros + PRIOR)).astype(np.float32)    # its logarithm is much faster
    return np.log(odds).astype(np.float64), often[0] * (len(COUNTS) + 1) + often[1]


class Learner:
    """Updates the weights bit by bit, with steps that shrink as it learns.
    Sums of several learners give the mean of what they learnt, weighted by how
    much each has seen."""

    def __init__(self, mixer: Mixer):
        self.mixer, self.learnt = mixer, Mixer(mixer.weights.copy(), mixer.refined)
        contexts = mixer.weights.shape[1]
        self.curvature = np.tile(np.eye(contexts), (GATES, 1, 1))
        self.hits, self.counts = np.zeros((2, GATES * STEPS))

    def learn(self, zeros: np.ndarray, ones: np.ndarray, bit: np.ndarray, weight: np.ndarray) -> None:
        """The counts already hold the bit itself, so one occurrence is taken
        out before it is predicted; else rare words would look certain."""
        odds, gate = _evidence(np.maximum(zeros - (bit == 0), 0), np.maximum(ones - (bit == 1), 0))
        cell = gate * STEPS + self.mixer.mixed(odds, gate)[1]
        self.hits += np.bincount(cell, weight * bit, len(self.hits))
        self.counts += np.bincount(cell, weight, len(self.counts))
        one = 1 / (1 + np.exp(-self.learnt.mixed(odds, gate)[0]))
        pull, bend = weight * (bit - one), weight * np.maximum(one * (1 - one), 0.01)
        order = np.argsort(gate.astype(np.int8), kind="stable")
        gate, odds, pull, bend = gate[order], odds[:, order], pull[order], bend[order]
        bounds = group_bounds(gate)
        for begin, end in zip(bounds[:-1], bounds[1:]):
            g, own = gate[begin], odds[:, begin:end]
            self.curvature[g] += (own * bend[begin:end]) @ own.T
            self.learnt.weights[g] += np.linalg.solve(self.curvature[g], own @ pull[begin:end])

    def sums(self) -> np.ndarray:
        curvature = self.curvature - np.eye(self.curvature.shape[1])
        return np.concatenate([curvature.ravel(), np.einsum(
            "gij,gj->gi", curvature, self.learnt.weights).ravel(), self.hits, self.counts])


def _merged(mixer: Mixer, sums: np.ndarray) -> Mixer:
    """The mixer after learners that started from it returned ``sums``."""
    n = mixer.weights.shape[1]
    curvature, pull, hits, counts = np.split(
        sums, np.cumsum([GATES * n * n, GATES * n, GATES * STEPS]))
    curvature = curvature.reshape(GATES, n, n) + np.eye(n)
    weights = np.linalg.solve(curvature, (pull.reshape(GATES, n) + mixer.weights)[:, :, None])
    refined = (Mixer.first(n).refined * 20 + hits.reshape(GATES, STEPS)) / (
        20 + counts.reshape(GATES, STEPS))
    return Mixer(weights[:, :, 0], refined)


@dataclass
class Letters:
    """How often a byte came after two letters in all texts, and after a byte in
    texts of a class. The last axis holds the beginnings of a byte's bits, with a
    1 before them."""

    after_two: np.ndarray
    after_one: np.ndarray


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """log10 probabilities of whole texts.

    ``docs`` needs ``doc_id`` and ``text``; ``training`` marks the rows to
    learn from. Words are runs of non-white-space after lower-casing A-Z.
    Returns per row: doc_id, training, n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (smoothed unigram frequencies), score
    (the bit model), bits_per_byte. A null text is an empty one: just the end
    token. Repeated rows are scored alike. Without training rows every context
    is unseen. Words are told apart by 61 bits of their hash.
    """
    spark = docs.sparkSession
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                       F.coalesce(training, F.lit(False)).alias("training"))
    classes = _fit_classes(rows)
    columns = [f"c{k}" for k in range(len(classes.shares))]
    counts = stored(
        rows.select("text", "training").mapInPandas(
            lambda batches: _count(batches, classes), "kind int, key long, word binary, class int, n long")
        .groupBy("kind", "key", "word").agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1), F.col("class"))).alias("used"),
            *[F.coalesce(F.sum(F.when(F.col("class") == k, F.col("n"))), F.lit(0)).alias(c)
              for k, c in enumerate(columns)]), "text-counts")
    words = counts.where(F.col("kind") == WORDS).drop("kind").withColumn("seen", sum(map(F.col, columns)))
    places, distinct, tokens = words.agg(
        F.count("*"), F.count_if(F.col("seen") > 0), F.coalesce(F.sum("seen"), F.lit(0))).first()
    pairs = _pair_scores(_pair_counts(counts, columns))
    frequency = F.log10((F.col("seen") + 0.5) / F.lit(tokens + 0.5 * (distinct + 1)))
    scored = stored(_word_scores(words, columns, places).withColumn("base", frequency), "scored-words")
    top = _most_frequent(scored).toArrow().sort_by("key")
    shared = spark.sparkContext.broadcast((
        classes, pairs, top["key"].to_numpy(), top["base"].to_numpy(),
        top["scores"].combine_chunks().flatten().to_numpy().reshape(-1, len(columns))))
    parts = stored(rows.mapInPandas(
        lambda batches: _score_rows(batches, *shared.value),
        "row long, doc_id long, training boolean, bytes long, key long, class int, n long,"
        " known long, base double, score double"), "scored-parts")
    rare = (parts.where("key is not null").select("row", "key", "class")
            .join(scored.select("key", "seen", "base", "scores"), on="key")
            .select("row", (F.col("seen") > 0).cast("long").alias("known"), "base",
                    F.get("scores", F.col("class")).cast("double").alias("score"),
                    *[F.lit(None).cast(t).alias(c) for c, t in (
                        ("doc_id", "long"), ("training", "boolean"), ("bytes", "long"), ("n", "long"))]))
    whole = parts.where("key is null").drop("key", "class").unionByName(rare) \
        .groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), F.max("training").alias("training"),
            F.max("n").alias("n_tokens"), F.sum("known").alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"),
            F.sum("score").alias("score"), F.max("bytes").alias("bytes"))
    bits = -F.col("score") * F.lit(math.log2(10)) / F.greatest("bytes", F.lit(1))
    return whole.withColumn("bits_per_byte", bits).drop("row", "bytes")


def _most_frequent(scored: DataFrame) -> DataFrame:
    """Up to ``FREQUENT`` words, all that reach some frequency. It is found
    from a few hundred counts, so no task has to sort the words."""
    step = F.floor(F.log2("seen") * 8)
    least, total = 1000, 0
    scored = scored.where("seen > 0")
    for r in sorted(scored.groupBy(step.alias("step")).count().collect(), reverse=True):
        total += r["count"]
        if total > FREQUENT:
            break
        least = r["step"]
    return scored.where(step >= least)


def _letters(text: bytes) -> np.ndarray:
    """Shares of letters and of bytes beyond ASCII."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)[97:].astype(np.float64)
    return np.sqrt(counts / max(1.0, counts.sum()))


def _lower(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _summed(df: DataFrame, sums, size: int) -> np.ndarray:
    """Sum of the arrays that ``sums`` makes of the batches of each partition."""
    def places(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = sums(batches)
        used = np.flatnonzero(values)
        yield pd.DataFrame({"place": used, "value": values[used]})

    found = (df.mapInPandas(places, "place long, value double")
             .groupBy("place").agg(F.sum("value").alias("value")).toPandas())
    total = np.zeros(size)
    total[found["place"]] = found["value"]
    return total


def _fit_classes(rows: DataFrame) -> TextClasses:
    """Centres by k-means over all training rows. Each first centre is drawn
    with a chance that grows with its distance from those before it."""
    def letters(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"draw": batch["draw"], "letters": [
                _letters(_lower(t)).astype(np.float32).tobytes() for t in batch["text"]]})

    draw = unit_hash(1, F.col("doc_id"), F.col("text"))
    points = stored(rows.where("training").select("text", draw.alias("draw"))
                    .mapInPandas(letters, "draw double, letters binary"), "text-letters")
    centres = np.zeros((0, 159))
    while len(centres) < CLASSES:
        def farthest(batches: Iterable[pd.DataFrame], known=centres) -> Iterator[pd.DataFrame]:
            for batch in batches:
                apart = _distances(_points(batch), known).min(axis=1) if len(known) else 1.0
                turn = (batch["draw"] * (len(known) + 1) * 7919.5) % 1.0
                batch = batch.assign(key=-np.log(turn + 1e-12) / np.maximum(apart, 1e-12),
                                     apart=apart)
                yield batch[batch["apart"] > 1e-6].nsmallest(1, "key")[["key", "letters"]]

        found = points.mapInPandas(farthest, "key double, letters binary") \
            .agg(F.min(F.struct("key", "letters")).alias("next")).first()["next"]
        if found is None:
            break
        centres = np.append(centres, [np.frombuffer(found["letters"], np.float32)], axis=0)
    if not len(centres):
        return TextClasses(np.zeros((1, 159)), np.zeros(1))
    for _ in range(CLASS_ROUNDS):
        def members(batches: Iterable[pd.DataFrame], known=centres) -> np.ndarray:
            sums = np.zeros((len(known), 160))
            for batch in batches:
                own = _points(batch)
                nearest = np.eye(len(known))[_distances(own, known).argmin(axis=1)]
                sums += nearest.T @ np.column_stack([own, np.ones(len(own))])
            return sums.ravel()

        sums = _summed(points, members, len(centres) * 160).reshape(-1, 160)
        sizes, before = sums[:, 159], centres
        centres = np.where(sizes[:, None] > 0, sums[:, :159] / np.maximum(sizes, 1)[:, None],
                           centres).round(9)
        if np.abs(centres - before).max() < 1e-4:
            break
    return TextClasses(centres, np.log10((sizes + 1) / (sizes + 1).sum()))


def _points(batch: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(batch["letters"]), np.float32).reshape(-1, 159).astype(float)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squares = (points ** 2).sum(axis=1)[:, None] + (centres ** 2).sum(axis=1)
    return np.maximum(squares - 2 * points @ centres.T, 0)


def _tokens(texts: list[bytes], classes: TextClasses):
    """Of all tokens: the hash without its last three bits, the first byte, some
    bits of the hash of the token before, and the text's class. Then the first
    token of each text, and the bytes of all tokens with each one's bounds."""
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    tokens = np.insert(words, ends, END) & ~np.uint64(7)
    data = np.frombuffer(b" ".join(texts) + b" \n", np.uint8).copy()
    space = SYMBOL[data] == 0
    data[:-1][space[:-1]] = 0x20
    edges = np.flatnonzero(np.diff(space[:-1], prepend=True))
    # A word takes the blank behind it along; the end sign is the last byte.
    begins = np.insert(edges[::2], ends, len(data) - 1)
    stops = np.insert(edges[1::2] + 1, ends, len(data))
    hashed = (tokens >> np.uint64(64 - FIRST_BITS)).astype(np.int64)
    # Before a text comes the end of another.
    before = np.append(int(END) >> 64 - FIRST_BITS, hashed[:-1])
    group = np.repeat([classes.of(t) for t in texts], counts + 1)
    return (tokens, data[begins].astype(np.int64), before, group,
            np.append(0, np.cumsum(counts + 1)[:-1]), data.tobytes(), begins, stops)


def _count(batches: Iterable[pd.DataFrame], classes: TextClasses) -> Iterator[pd.DataFrame]:
    """Counts of words and, summed over the partition, of pairs. Words of texts
    that are not for training come with a count of 0."""
    pairs = np.zeros(FIRST * FIRST * CLASSES, np.int64)
    for batch in batches:
        for training, rows in batch.groupby("training"):
            texts = [_lower(t) for t in rows["text"]]
            for some in text_slices(texts):
                tokens, first, before, group, _, data, begins, stops = _tokens(texts[some], classes)
                found, at, n = np.unique(tokens | group.astype(np.uint64), return_index=True, return_counts=True)
                yield pd.DataFrame({
                    "kind": WORDS, "key": (found & ~np.uint64(7)).view(np.int64),
                    "word": [data[a:b] for a, b in zip(begins[at].tolist(), stops[at].tolist())],
                    "class": (found & np.uint64(7)).astype(int), "n": n * int(training)})
                if training:
                    pairs += np.bincount((before * FIRST + first) * CLASSES + group, minlength=len(pairs))
    used = np.flatnonzero(pairs)
    yield pd.DataFrame({"kind": PAIRS, "key": used // CLASSES, "word": None, "class": used % CLASSES,
                        "n": pairs[used]})


def _pair_counts(counts: DataFrame, columns: list[str]) -> np.ndarray:
    """By class, word before and first byte."""
    table = counts.where(F.col("kind") == PAIRS).select("key", *columns).toPandas()
    pairs = np.zeros((FIRST * FIRST, len(columns)))
    pairs[table["key"].to_numpy(np.int64)] = table[columns].to_numpy(np.float64)
    return pairs.T.reshape(-1, FIRST, FIRST)


def _pair_scores(pairs: np.ndarray) -> np.ndarray:
    """log10 probability of a word's first byte by class and word before, from
    their counts in the same shape."""
    def contexts(level: int) -> np.ndarray:
        own = pairs.reshape(*pairs.shape[:2], 1 << level, 2, -1).sum(axis=-1)
        wider = (own.sum(axis=(0, 1), keepdims=True), own.sum(axis=1, keepdims=True),
                 own.sum(axis=0, keepdims=True), own)
        return np.stack([np.broadcast_to(w, own.shape) for w in wider]).reshape(4, -1, 2)

    mixer = Mixer.first(4)
    for _ in range(MIXER_ROUNDS):
        learner = Learner(mixer)
        for level in range(FIRST_BITS):
            seen = contexts(level)
            for bit in (0, 1):
                own = np.flatnonzero(seen[3, :, bit])
                if len(own):
                    learner.learn(seen[:, own, 0], seen[:, own, 1], np.full(len(own), bit),
                                  seen[3, own, bit])
        mixer = _merged(mixer, learner.sums())
    scores = np.zeros(pairs.shape)
    for level in range(FIRST_BITS):
        seen = contexts(level)
        one = mixer.chance_of_one(seen[:, :, 0], seen[:, :, 1])
        both = np.log10(np.stack([1 - one, one], axis=-1)).reshape(*pairs.shape[:2], -1)
        scores += np.repeat(both, FIRST >> level + 1, axis=2)
    return scores


def _before(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two letters before each place, as one number, and the byte before.
    ``data`` holds words with a blank behind each, so the last is one too."""
    return SYMBOL[data[at - 2]] * SYMBOLS + SYMBOL[data[at - 1]], data[at - 1].astype(np.int64)


def _letter_counts(words: DataFrame, columns: list[str]) -> Letters:
    """Of all bytes but the first of each word."""
    two = SYMBOLS ** 2 * 256

    def count(batches: Iterable[pd.DataFrame]) -> np.ndarray:
        sums = np.zeros(two + len(columns) * 256 * 256)
        for batch in batches:
            sizes = batch["word"].map(len).to_numpy(np.int64) + 1
            data = np.frombuffer(b" ".join(batch["word"]) + b" ", np.uint8)
            inside = np.ones(len(data), bool)
            inside[np.cumsum(sizes) - 1] = inside[np.cumsum(sizes) - sizes] = False
            letters, last = (x * 256 + data[inside] for x in _before(data, np.flatnonzero(inside)))
            seen = np.repeat(batch[columns].to_numpy(np.float64), sizes, axis=0)[inside]
            sums[:two] += np.bincount(letters, seen.sum(axis=1), two)
            for k in range(len(columns)):
                sums[two + k * 65536:][:65536] += np.bincount(last, seen[:, k], 65536)
        return sums

    sums = _summed(words.where("seen > 0").select("word", *columns), count, two + len(columns) * 65536)
    tables = []
    for own in (sums[:two].reshape(-1, 256), sums[two:].reshape(-1, 256)):
        levels = [own]
        while levels[0].shape[1] > 1:
            levels.insert(0, levels[0].reshape(len(own), -1, 2).sum(axis=2))
        tables.append(np.concatenate([levels[0] * 0, *levels], axis=1).astype(np.float32))
    return Letters(*tables)


def _cuts(words: DataFrame, columns: list[str]) -> tuple[pd.DataFrame, Column]:
    """The shortest beginnings that at most ``GROUP_WORDS`` words share, sorted,
    with sums over these words, and the beginning of a word among them."""
    tables, crowded = [], [[b""]]
    while crowded[-1]:
        size = len(crowded)
        found = words.where(F.substring("word", 1, size - 1).isin(crowded[-1]) if size > 1 else F.lit(True)) \
            .groupBy(F.substring("word", 1, size).alias("cut")).agg(
                F.count("*").alias("words"), F.bit_or("used").alias("used"),
                *[F.sum(c).alias(c) for c in columns]).toPandas()
        full = found["words"] > GROUP_WORDS
        tables.append(found[~full])
        crowded.append([bytes(c) for c in found["cut"][full]])
    cut = F.substring("word", 1, len(crowded) - 1)
    for size in range(len(crowded) - 2, 0, -1):
        own = F.substring("word", 1, size)
        cut = F.when(own.isin(crowded[size]), cut).otherwise(own)
    return pd.concat(tables).sort_values("cut", ignore_index=True), cut


def _word_scores(words: DataFrame, columns: list[str], places: int) -> DataFrame:
    """``key``, ``seen`` and ``scores``: by class, the log10 probability of the
    word once its first byte is known. ``places`` is the number of words."""
    spark = words.sparkSession
    letters = spark.sparkContext.broadcast(_letter_counts(words, columns))
    top, cut = _cuts(words, columns)
    starts = top["cut"].map(lambda c: c[:1])
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(places / TASK_WORDS))
    tree = words.withColumn("cut", cut).repartition(tasks, "cut").sortWithinPartitions("word")

    def learn(learner: Learner, frame: pd.DataFrame, word: str, shared: pd.Series) -> None:
        counts = frame[columns].to_numpy(np.float64)
        for _, zeros, ones, _ in _contexts(frame[word], shared, counts, counts > 0, letters.value):
            for bit, seen in enumerate((zeros[-1], ones[-1])):
                own = np.flatnonzero(seen)
                if len(own):
                    learner.learn(zeros[:, own], ones[:, own], np.full(len(own), bit), seen[own])

    def score(mixer: Mixer, frame: pd.DataFrame, word: str, shared: pd.Series) -> np.ndarray:
        counts = frame[columns].to_numpy(np.float64)
        used = frame["used"].to_numpy(np.int64)[:, None] >> np.arange(len(columns)) & 1 > 0
        scores = np.zeros(counts.shape)
        for forks, zeros, ones, at in _contexts(frame[word], shared, counts, used, letters.value):
            one = mixer.chance_of_one(zeros, ones)
            both = np.zeros((2, len(forks[0]), len(columns)))
            both[0][at], both[1][at] = np.log10(1 - one), np.log10(one)
            passed, fork, bit = forks[5:]
            for k in range(len(columns)):
                scores[:, k] += np.bincount(passed, both[bit, fork, k], len(frame))
        return scores

    mixer = Mixer.first(4)
    for _ in range(MIXER_ROUNDS):
        def learnt(batches: Iterable[pd.DataFrame], known: Mixer = mixer) -> np.ndarray:
            learner = Learner(known)
            for frame in whole_groups(batches, "cut"):
                learn(learner, frame, "word", frame["cut"])
            return learner.sums()

        above = Learner(mixer)
        learn(above, top, "cut", starts)
        mixer = _merged(mixer, above.sums() + _summed(
            tree.where("seen > 0"), learnt, GATES * (4 * 4 + 4 + 2 * STEPS)))
    above = spark.sparkContext.broadcast(dict(zip(top["cut"], score(mixer, top, "cut", starts))))

    def scored(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, "cut"):
            scores = score(mixer, frame, "word", frame["cut"]) + np.stack([above.value[c] for c in frame["cut"]])
            yield pd.DataFrame({"key": frame["key"], "seen": frame["seen"],
                                "scores": list(scores.astype(np.float32))})

    return tree.mapInPandas(scored, "key long, seen long, scores array<float>")


def _forks(words: list[bytes], shared: np.ndarray):
    """The forks that sorted words pass in the tree of their bits, behind the
    beginnings that they share with their neighbours (``shared``).

    Yields, of each fork, the first word below it, the first one there with a 1,
    the end of these words, where the byte is in the joined words, and which of
    its bits it is; then, of each word at a fork, the word, the fork and the bit.
    """
    if not words:
        return
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    begins = np.cumsum(sizes + 1) - sizes - 1
    bounds = group_bounds(shared)
    low, high = (np.repeat(b, np.diff(bounds)) for b in (bounds[:-1], bounds[1:]))
    depth = np.fromiter(map(len, shared), np.int64, len(words)) * 8
    own = np.arange(len(words))
    while len(own := own[high[own] - low[own] > 1]):
        at, level = begins[own] + (depth[own] >> 3), depth[own] & 7
        bit = data[at].astype(np.int64) >> 7 - level & 1
        first = np.flatnonzero(low[own] == own)
        fork = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(own))))
        lows, highs = low[own[first]], high[own[first]]
        middle = highs - np.add.reduceat(bit, first)
        yield lows, middle, highs, at[first], level[first], own, fork, bit
        low[own], high[own] = np.where(bit, middle[fork], lows[fork]), np.where(bit, highs[fork], middle[fork])
        depth[own] += 1
    # From here on every word is alone.
    ends = np.cumsum(sizes * 8 - depth)
    for begin in range(0, int(ends[-1]), FORKS):
        place = np.arange(begin, min(begin + FORKS, ends[-1]))
        own = np.searchsorted(ends, place, side="right")
        behind = sizes[own] * 8 - (ends[own] - place)
        at, level = begins[own] + (behind >> 3), behind & 7
        bit = data[at].astype(np.int64) >> 7 - level & 1
        yield own, own + 1 - bit, own + 1, at, level, own, place - begin, bit


def _gathered(levels):
    """Forks of several levels together, since most levels have few."""
    held, forks, passes = [], 0, 0
    for level in levels:
        held.append((*level[:6], level[6] + forks, level[7]))
        forks, passes = forks + len(level[0]), passes + len(level[5])
        if passes >= FORKS:
            yield tuple(map(np.concatenate, zip(*held)))
            held, forks, passes = [], 0, 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def _contexts(words: pd.Series, shared: pd.Series, counts: np.ndarray, used: np.ndarray, letters: Letters):
    """Forks, how often their contexts saw a 0 and a 1, for all classes that use
    a word below the fork, and the places of these in a table of forks and classes."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    sums, uses = (np.concatenate([x[:1] * 0, x.cumsum(axis=0)]) for x in (counts, used.astype(np.int64)))
    for forks in _gathered(_forks(list(words), shared.to_numpy())):
        low, middle, high, at, level = forks[:5]
        fork, group = np.nonzero(uses[high] - uses[low])
        node = 2 * (1 << level | data[at].astype(np.int64) >> 8 - level)[fork]
        two, last = (x[fork] for x in _before(data, at))
        zeros, ones = (np.stack([
            letters.after_two[two, node + bit], letters.after_one[group * 256 + last, node + bit],
            seen.sum(axis=1)[fork], seen[fork, group]])
            for bit, seen in enumerate((sums[middle] - sums[low], sums[high] - sums[middle])))
        yield forks, zeros, ones, (fork, group)


def _score_rows(batches: Iterable[pd.DataFrame], classes: TextClasses, pairs: np.ndarray, words: np.ndarray,
                frequency: np.ndarray, scores: np.ndarray) -> Iterator[pd.DataFrame]:
    """A row per text with the sums over its frequent words, and a row for
    each other word, which a join will score."""
    for batch in batches:
        texts = [_lower(t) for t in batch["text"]]
        for some in text_slices(texts):
            rows = batch.iloc[some]
            tokens, first, before, group, starts, *_ = _tokens(texts[some], classes)
            keys, known = tokens.view(np.int64), np.zeros(len(tokens), bool)
            base, score = np.zeros(len(tokens)), pairs[group, before, first]
            if len(words):
                at = np.minimum(np.searchsorted(words, keys), len(words) - 1)
                known = words[at] == keys
                base = np.where(known, frequency[at], 0)
                score = score + np.where(known, scores[at, group], 0)
            yield pd.DataFrame({
                "row": rows["row"], "doc_id": rows["doc_id"].astype("Int64"), "training": rows["training"],
                "bytes": list(map(len, texts[some])), "key": None, "class": None,
                "n": np.diff(np.append(starts, len(tokens))),
                "known": np.add.reduceat(known.astype(np.int64), starts),
                "base": np.add.reduceat(base, starts),
                "score": np.add.reduceat(score, starts) + classes.shares[group[starts]]})
            rare = np.flatnonzero(~known)
            row = rows["row"].to_numpy()[np.searchsorted(starts, rare, side="right") - 1]
            yield pd.DataFrame({
                "row": row, "doc_id": None, "training": None, "bytes": None, "key": keys[rare],
                "class": group[rare], "n": None, "known": None, "base": None, "score": None})
