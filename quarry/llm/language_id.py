"""Language identification by sparse multinomial logistic regression on character n-grams.

Features are hashed runs of ``SIZES`` characters, lower-cased (A-Z), with TF-IDF weights: the share of
the text's n-grams times ``log((1 + rows) / (1 + rows that have it)) + 1``.  Document frequencies cover
the whole texts of all training rows.  The regression is fitted on a bounded sample of labelled rows,
about ``PER_LANGUAGE`` of each language, by follow-the-regularised-leader with elastic-net penalties
(McMahan et al., 2013), which leaves most weights at exactly zero.  A temperature fitted on a fifth of
the sample that training did not see calibrates the scores.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.words import fold, map_slices, record, sums
from quarry.sources.tables import read_table

SIZES = (2, 3, 4)
BUCKET_BITS = 15
PER_LANGUAGE = 800
PASSES = 3
ALPHA, BETA, L1, L2 = 0.5, 1.0, 1e-4, 1e-4
#: TF-IDF shares are tiny; this brings them to a scale where the penalties and step sizes above fit.
SCALE = 30.0
NO_LANGUAGE = "und"


def ngrams(texts: pa.Array):
    """Yield, for each n-gram size, the bucket of every n-gram of all texts and where each text's n-grams start."""
    texts = pc.ascii_lower(pc.fill_null(texts, ""))
    data = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
    offsets = np.concatenate(([0], np.cumsum(pc.utf8_length(texts).to_numpy().astype(np.int64))))
    for n in SIZES:
        last = np.maximum(offsets[1:] - (n - 1), offsets[:-1])
        inside = np.zeros(len(data) + 1, dtype=np.int8)
        np.add.at(inside, offsets[:-1], 1)
        np.add.at(inside, last, -1)
        key = np.full(max(len(data) - n + 1, 0), n, dtype=np.uint32)
        for i in range(n):
            key = key * np.uint32(1_000_003) + data[i:i + len(key)]
        valid = np.cumsum(inside[:-1], dtype=np.int8)[:len(key)] > 0
        buckets = (key[valid] * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
        yield buckets, np.concatenate(([0], np.cumsum(last - offsets[:-1])))


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of ``texts`` each bucket occurs."""

    def count(batch):
        found = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        grams = list(ngrams(batch.column("text")))
        for i in range(batch.num_rows):
            seen = np.zeros(1 << BUCKET_BITS, dtype=bool)
            for buckets, offsets in grams:
                seen[buckets[offsets[i]:offsets[i + 1]]] = True
            found += seen
        some = np.flatnonzero(found)
        return record({"bucket": some, "n": found[some]})

    total = np.zeros(1 << BUCKET_BITS)
    rows = map_slices(texts.select("text"), count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total[rows["bucket"].to_numpy(np.int64)] = rows["n"].to_numpy()
    return total


@dataclass
class LanguageModel:
    """Weights by bucket and language (IDF included), intercepts, and the temperature of the scores."""

    languages: list[str]
    weights: np.ndarray
    intercepts: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        total, n = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for buckets, offsets in ngrams(texts):
            n += np.diff(offsets)
            for k in range(len(self.languages)):
                total[:, k] += sums(self.weights[k][buckets], offsets)
        return SCALE * total / np.maximum(n, 1)[:, None] + self.intercepts


def chances(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray, int]], classes: int) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal over (buckets, values, class) examples; returns weights by class and intercepts."""
    z, n = np.zeros((1 + (1 << BUCKET_BITS), classes)), np.zeros((1 + (1 << BUCKET_BITS), classes))

    def weights(rows):
        shrunk = np.sign(z[rows]) * np.maximum(np.abs(z[rows]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[rows])) / ALPHA + L2)

    rng = np.random.default_rng(3)
    for _ in range(PASSES):
        for i in rng.permutation(len(examples)):
            buckets, values, label = examples[i]
            rows, x = np.append(buckets, len(z) - 1), np.append(values, 1.0)
            w = weights(rows)
            error = chances(x @ w)
            error[label] -= 1
            g = x[:, None] * error
            z[rows] += g - (np.sqrt(n[rows] + g * g) - np.sqrt(n[rows])) / ALPHA * w
            n[rows] += g * g
    w = weights(np.arange(len(z)))
    return w[:-1].T, w[-1]


def fit(labelled: DataFrame) -> LanguageModel | None:
    """Train on ``labelled`` (doc_id, text, lang); None when no row has both a text and a language."""
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages, total = sorted(counts), sum(counts.values())
    inverse = np.log((1 + total) / (1 + document_frequencies(labelled))) + 1
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    share = F.element_at(F.create_map(*(x for lang in languages for x in (F.lit(lang), F.lit(PER_LANGUAGE / counts[lang])))), F.col("lang"))

    def features(batch):
        grams = list(ngrams(batch.column("text")))
        rows = []
        for i in range(batch.num_rows):
            buckets, n = np.unique(np.concatenate([b[o[i]:o[i + 1]] for b, o in grams]), return_counts=True)
            rows.append((buckets.astype(np.int32), (SCALE * n / max(n.sum(), 1)).astype(np.float32)))
        return record({"lang": batch.column("lang"), "buckets": pa.array([b.tobytes() for b, _ in rows], pa.binary()),
                       "shares": pa.array([v.tobytes() for _, v in rows], pa.binary())})

    sample = map_slices(labelled.filter(draw < share).select("lang", "text"), features, "lang string, buckets binary, shares binary").collect()
    examples = []
    for lang, buckets, shares in sorted(sample):
        b = np.frombuffer(buckets, np.int32)
        examples.append((b, np.frombuffer(shares, np.float32) * inverse[b], languages.index(lang)))
    kept_out = np.arange(len(examples)) % 5 == 4
    weights, intercepts = follow_the_leader([e for e, out in zip(examples, kept_out) if not out], len(languages))
    model = LanguageModel(languages, (weights * inverse).astype(np.float32), intercepts)
    held = [(intercepts + x @ weights[:, b].T, label) for (b, x, label), out in zip(examples, kept_out) if out]
    if held:
        logits, labels = np.array([h[0] for h in held]), np.array([h[1] for h in held])
        loss = lambda t: -np.log(np.maximum(chances(logits / t)[np.arange(len(labels)), labels], 1e-12)).mean()
        model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    return model


def predict(texts: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Replace ``text`` in ``texts`` by ``lang_pred`` and ``score``, the calibrated chance of that language.

    Texts that are null or have no letter, and all texts when there is no model, are ``und`` with score 0.
    """
    names = [c for c in texts.columns if c != "text"]
    types = dict(texts.dtypes)
    lettered = texts.withColumn("lettered", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(model is not None))

    def run(batch):
        known = batch.column("lettered").to_numpy(zero_copy_only=False)
        chance = chances(model.logits(batch.column("text")) / model.temperature) if model else np.zeros((batch.num_rows, 1))
        best = chance.argmax(1)
        return record({**{c: batch.column(c) for c in names}, "score": np.where(known, chance.max(1), 0.0),
                       "lang_pred": pa.array([model.languages[k] if ok else NO_LANGUAGE for k, ok in zip(best, known)], pa.string())})

    return map_slices(lettered, run, ", ".join([*(f"`{c}` {types[c]}" for c in names), "score double, lang_pred string"]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from a model that did not see the held-out quarter."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang", (fold("doc_id", 4) == 2).alias("held_out"))
    model = fit(documents.filter(~F.col("held_out")).select("doc_id", "text", "lang"))
    return predict(documents.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")
