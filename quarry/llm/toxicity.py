"""Toxicity classifier that is trained not to react to which group a text mentions.

Features say which words and word stems occur in a text: every distinct word, and for longer words each
start of ``STEMS`` letters, so compounds and inflections of a word share what is learnt about it.  The
features that tell toxic texts from others are chosen on a bounded sample of labelled rows, and a
logistic regression is fitted on that sample.

Counterfactual regularisation: in every labelled sentence that mentions an identity term, the term is
replaced by each other term of its kind and by a neutral word.  The loss adds the squared change of score
over these pairs, so a mention by itself moves no score, however often toxic labels go with it.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.words import WordCache, fold, gather, map_slices, record, split_words, sums
from quarry.sinks.tables import stage
from quarry.sources.tables import read_table

SAMPLE_ROWS = 5_000  # of each label
STEMS = range(3, 10)
FEATURES = 3_000
MIN_DEVIATION = 4.0
STEPS, RATE, L2, COUNTERFACTUAL = 400, 0.1, 2e-4, 1.0
#: Terms of one kind, interchangeable in a neutral sentence; the first is the neutral word.
IDENTITY_TERMS = [
    ["people", "muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists", "catholics", "immigrants", "refugees"],
    ["religious", "muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist", "catholic"],
    ["young", "gay", "lesbian", "bisexual", "transgender", "straight", "queer", "heterosexual", "homosexual"],
    ["tall", "black", "white", "asian", "african", "european", "latino", "hispanic", "arab", "american", "mexican", "chinese", "indian"],
    ["person", "woman", "man", "girl", "boy", "immigrant", "refugee"], ["persons", "women", "men", "girls", "boys"],
    ["busy", "blind", "deaf", "disabled", "autistic", "old", "elderly"],
]
KIND = {term: kind for kind in IDENTITY_TERMS for term in kind[1:]}


def word_features(word: str) -> list[str]:
    """The word without punctuation around it, and its stems, marked by a hyphen."""
    bare = word.strip(string.punctuation)
    return [bare, *(bare[:n] + "-" for n in STEMS if n < len(bare))] if bare else []


class KnownFeatures(WordCache):
    """Numbers of the chosen features that a word has."""

    def __init__(self, names: list[str]):
        super().__init__()
        self.numbers = {name: i for i, name in enumerate(names)}

    def __missing__(self, word: str) -> tuple[int, ...]:
        return self.keep(word, tuple(self.numbers[f] for f in word_features(word) if f in self.numbers))


def text_features(texts: pa.Array, known: KnownFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Chosen features present in each text, each once, and where each text's features start."""
    words, codes, offsets = split_words(texts)
    found = [known[w] for w in words]
    flat = np.array([f for features in found for f in features], dtype=np.int64)
    features, n = gather(flat, np.fromiter(map(len, found), np.int64, len(found)), codes)
    text = np.repeat(np.repeat(np.arange(len(texts)), np.diff(offsets)), n)
    count = max(len(known.numbers), 1)
    pairs = np.unique(text * count + features)
    return pairs % count, np.searchsorted(pairs // count, np.arange(len(texts) + 1))


def counterfactuals(text: str, known: KnownFeatures) -> list[tuple[list[int], list[int]]]:
    """(features lost, features gained) by every swap of an identity term in a sentence of ``text``."""
    pairs = []
    for sentence in re.split(r"[.!?\n]+", text.lower()):
        words = [w.strip(string.punctuation) for w in sentence.split()]
        for i, term in enumerate(words):
            if term in KIND:
                rest = {f for j, w in enumerate(words) if j != i for f in known[w]}
                pairs += [(sorted(set(known[term]) - rest), sorted(set(known[other]) - rest)) for other in KIND[term] if other != term]
    return [p for p in pairs if p[0] != p[1]]


@dataclass
class ToxicityModel:
    """Chosen features with their weights."""

    names: list[str]
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array, known: KnownFeatures) -> np.ndarray:
        features, offsets = text_features(texts, known)
        return 1 / (1 + np.exp(-np.clip(sums(self.weights[features], offsets) + self.intercept, -500, 500)))


def train(examples: list[tuple[np.ndarray, int]], pairs: list[tuple[list[int], list[int]]], features: int) -> tuple[np.ndarray, float]:
    """Logistic regression with an L2 and a counterfactual penalty, by Adam over the whole sample."""
    row = np.repeat(np.arange(len(examples)), [len(x) for x, _ in examples])
    column = np.concatenate([np.zeros(0, np.int64), *(x for x, _ in examples)]).astype(np.int64)
    label = np.array([y for _, y in examples], dtype=float)
    moved = np.repeat(np.arange(len(pairs)), [len(a) + len(b) for a, b in pairs]).astype(np.int64)
    change = np.array([f for a, b in pairs for f in (*a, *b)], dtype=np.int64)
    sign = np.array([s for a, b in pairs for s in (*[-1.0] * len(a), *[1.0] * len(b))])
    w, mean, square = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    for step in range(1, STEPS + 1):
        odds = w[-1] + np.bincount(row, w[column], len(examples))
        error = (1 / (1 + np.exp(-np.clip(odds, -500, 500))) - label) / len(examples)
        g = np.append(np.bincount(column, error[row], features) + L2 * w[:-1], error.sum())
        if pairs:
            shift = np.bincount(moved, sign * w[change], len(pairs))
            g[:-1] += np.bincount(change, 2 * COUNTERFACTUAL * sign * shift[moved] / len(pairs), features)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        w -= RATE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
    return w[:-1], float(w[-1])


def fit(texts: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on up to about ``SAMPLE_ROWS`` rows of each label of ``labels`` (doc_id, toxic), drawn by hash.

    With one kind of label only, every text scores that label's side of one half; without labels, zero.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel([], np.zeros(0), 5.0 if 1 in counts else -500.0)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = labels.filter(draw < F.when(F.col("toxic") == 1, SAMPLE_ROWS / counts[1]).otherwise(SAMPLE_ROWS / counts[0]))
    sample = stage(texts.join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "labelled-texts")
    sizes = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel([], np.zeros(0), -5.0)

    def count(batch):
        words, codes, offsets = split_words(batch.column("text"))
        toxic = np.repeat(batch.column("toxic").to_numpy(), np.diff(offsets))
        text = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
        once = np.unique(codes.astype(np.int64) * (batch.num_rows + 1) + text, return_index=True)[1]
        found: dict[str, set] = {}
        for word, t, mark in zip(codes[once].tolist(), text[once].tolist(), toxic[once].tolist()):
            for f in word_features(words[word]):
                found.setdefault(f, set()).add(2 * t + mark)
        marks = [sum(m & 1 for m in seen) for seen in found.values()]
        return record({"feature": pa.array(list(found), pa.string()), "toxic": np.array(marks, np.int64),
                       "clean": np.array([len(s) - m for s, m in zip(found.values(), marks)], np.int64)})

    seen = map_slices(sample, count, "feature string, toxic bigint, clean bigint").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rate = (F.col("toxic") + F.col("clean")) / (sizes[0] + sizes[1])
    deviation = (F.col("toxic") / sizes[1] - F.col("clean") / sizes[0]) / F.sqrt(rate * (1 - rate + 1e-9) * (1 / sizes[0] + 1 / sizes[1]))
    terms = [*KIND, *(kind[0] for kind in IDENTITY_TERMS)]
    chosen = seen.withColumn("deviation", deviation).filter((F.col("deviation") > MIN_DEVIATION) | F.col("feature").isin(terms))
    names = [r[0] for r in chosen.orderBy(F.desc("deviation"), "feature").limit(FEATURES).select("feature").collect()]

    def examine(batch):
        known = KnownFeatures(names)
        features, offsets = text_features(batch.column("text"), known)
        swaps = [counterfactuals(t or "", known) for t in batch.column("text").to_pylist()]
        return record({"toxic": batch.column("toxic").cast(pa.int64()), "features": pa.array([features[a:b] for a, b in zip(offsets, offsets[1:])], pa.list_(pa.int64())),
                       "lost": pa.array([[p[0] for p in s] for s in swaps], pa.list_(pa.list_(pa.int64()))),
                       "gained": pa.array([[p[1] for p in s] for s in swaps], pa.list_(pa.list_(pa.int64())))})

    rows = sorted(map_slices(sample, examine, "toxic bigint, features array<bigint>, lost array<array<bigint>>, gained array<array<bigint>>").collect())
    pairs = [p for r in rows for p in zip(r["lost"], r["gained"])]
    return ToxicityModel(names, *train([(np.array(r["features"], np.int64), r["toxic"]) for r in rows], pairs, len(names)))


def score(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace ``text`` in ``texts`` by ``score``, from 0 to 1; a null text scores as an empty one."""
    names, types = [c for c in texts.columns if c != "text"], dict(texts.dtypes)
    known: list[KnownFeatures] = []  # made once by each worker process's copy of the function

    def run(batch):
        if not known:
            known.append(KnownFeatures(model.names))
        return record({**{c: batch.column(c) for c in names}, "score": model.score(batch.column("text"), known[0])})

    return map_slices(texts, run, ", ".join([*(f"`{c}` {types[c]}" for c in names), "score double"]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that did not see the labels of the held-out fifth."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", (fold("doc_id", 5) == 0).alias("held_out"))
    labels = read_table(spark, folder, "labels").filter(fold("doc_id", 5) != 0)
    model = fit(documents.select("doc_id", "text"), labels)
    return score(documents, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
