"""Text quality by hierarchical empirical Bayes: what a text shows, weighed with where it comes from.

* A logistic regression on a few shares (symbols, capitals, digits, repeated neighbouring words, ...)
  gives each document a chance of being good.  Spark fits it over all labelled rows.
* Sites form levels, a host and the paths below it.  A site's share of good documents is the mean of
  their chances, shrunk toward its parent's share as if the parent had added ``strength`` documents.  The
  strength follows from how much the sites of a level differ (method of moments), so levels that tell
  little are ignored and sparse sites stay close to the global share.
* A document's score moves its own log odds by how far its site's log odds lie from the global ones.

Sites are summarised by partial aggregates, so a site with most of all documents costs no more than others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.words import map_slices, record, split_words, sums
from quarry.sinks.tables import stage
from quarry.sources.tables import read_table

SIGNS = {
    "capitals": bytes(range(65, 91)), "digits": b"0123456789", "symbols": b"#$%&*+/<=>@\\^_`{|}~", "marks": b"!?",
    "stops": b".,;:", "spaces": b" \t\n\r\v\f",
}
FEATURES = [*SIGNS, "repeats", "word_length", "brevity"]
MIN_SCORE = 0.5
CLEAR = 1e-6


def text_signs(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` for each text; a null or empty text has zeros but for its brevity."""
    words, codes, offsets = split_words(texts, lower=False)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    size, n = np.maximum(np.diff(bounds), 1), np.diff(offsets)
    columns = []
    for chars in SIGNS.values():
        member = np.zeros(256, dtype=bool)
        member[list(chars)] = True
        columns.append(sums(member[data], bounds - bounds[0]) / size)
    same = np.zeros(len(codes), dtype=bool)
    same[1:] = codes[1:] == codes[:-1]
    same[offsets[:-1][n > 0]] = False
    return np.stack([*columns, sums(same, offsets) / np.maximum(n, 1), np.diff(bounds) / np.maximum(n, 1) / 20, 1 / (1 + n)], axis=1)


def with_signs(texts: DataFrame) -> DataFrame:
    """Replace ``text`` in ``texts`` by ``signs``, an array of ``FEATURES``."""
    names, types = [c for c in texts.columns if c != "text"], dict(texts.dtypes)

    def run(batch):
        signs = text_signs(batch.column("text"))
        return record({**{c: batch.column(c) for c in names},
                       "signs": pa.FixedSizeListArray.from_arrays(signs.ravel(), signs.shape[1]).cast(pa.list_(pa.float64()))})

    return map_slices(texts, run, ", ".join([*(f"`{c}` {types[c]}" for c in names), "signs array<double>"]))


@dataclass
class Evidence:
    """Log odds of a good text as a linear function of its signs."""

    weights: list[float]
    intercept: float

    def log_odds(self, signs: Column) -> Column:
        return sum((signs[i] * w for i, w in enumerate(self.weights)), F.lit(self.intercept))


def fit_evidence(labelled: DataFrame) -> Evidence:
    """Fit on all rows of ``labelled`` (signs, quality); with one kind of label only, every text is even odds."""
    rows = labelled.filter(F.col("quality").isin(0, 1)).select(array_to_vector("signs").alias("features"), F.col("quality").cast("double").alias("label"))
    if rows.select("label").distinct().count() < 2:
        return Evidence([0.0] * len(FEATURES), 0.0)
    model = LogisticRegression(maxIter=40, regParam=1e-4).fit(rows)
    return Evidence([float(w) for w in model.coefficients], float(model.intercept))


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(CLEAR)), F.lit(1 - CLEAR))
    return F.log(p / (1 - p))


def site_shares(chances: DataFrame, levels: list[str]) -> DataFrame:
    """Posterior share of good documents for each site of the deepest level.

    ``chances`` has the columns ``levels``, outermost first, and ``chance``.  Null is a site of its own.
    Adds ``share`` (the site's) and ``overall`` (the global one) to the level columns.
    """
    sites = stage(chances.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("chance").alias("good"), F.sum(F.col("chance") * F.col("chance")).alias("square")), "sites")
    n, good, square = sites.agg(F.sum("n"), F.sum("good"), F.sum("square")).first()
    overall = good / n if n else 0.5
    shares = sites.select(*levels, F.lit(overall).alias("share"))
    for depth in range(1, len(levels) + 1):
        names = levels[:depth]
        level = sites.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("square").alias("square"))
        mean = F.col("good") / F.col("n")
        count, inner, between = level.agg(F.count("*"), F.sum(F.col("square") - F.col("n") * mean * mean), F.sum(F.col("n") * (mean - overall) ** 2)).first()
        noise = max(inner or 0.0, 0.0) / max((n or 0) - (count or 0), 1)
        spread = max((between or 0.0) - (count or 0) * noise, 0.0) / max(n or 0, 1)
        strength = noise / spread if spread > 0 else None
        own = (F.col("good") + F.col("share") * F.lit(strength)) / (F.col("n") + F.lit(strength)) if strength is not None else F.col("share")
        level = level.select(*(F.col(c).alias(f"_{c}") for c in names), "n", "good")
        match = [shares[c].eqNullSafe(level[f"_{c}"]) for c in names]
        shares = shares.join(level, match).select(*levels, own.alias("share"))
    return shares.withColumn("overall", F.lit(overall))


def quality_scores(documents: DataFrame, labels: DataFrame, levels: list[str]) -> DataFrame:
    """Replace ``text`` in ``documents`` (doc_id, text, *levels, ...) by ``evidence`` and ``score``, both from 0 to 1.

    ``labels`` (doc_id, quality) may cover any part of the documents; repeated labels count as often as
    they occur.  Null and empty texts are scored by their signs like any other.
    """
    signs = stage(with_signs(documents), "text-signs")
    labelled = signs.join(labels.select("doc_id", "quality"), "doc_id").select("signs", "quality")
    evidence = fit_evidence(labelled)
    judged = signs.withColumn("odds", evidence.log_odds(F.col("signs"))).withColumn("evidence", 1 / (1 + F.exp(-F.col("odds"))))
    shares = site_shares(judged.select(*levels, F.col("evidence").alias("chance")), levels)
    sites = shares.select(*(F.col(c).alias(f"_{c}") for c in levels), (_log_odds(F.col("share")) - _log_odds(F.col("overall"))).alias("shift"))
    placed = judged.join(sites, [judged[c].eqNullSafe(sites[f"_{c}"]) for c in levels])
    return placed.withColumn("score", 1 / (1 + F.exp(-F.col("odds") - F.col("shift")))).select(
        *(c for c in documents.columns if c != "text"), "evidence", "score")


def good_documents(documents: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``documents`` that score at least ``min_score``; columns stay the same."""
    keys = documents.select("doc_id", "text", "source", "lang", F.xxhash64("text").alias("_text"))
    poor = quality_scores(keys, labels, ["source", "lang"]).filter(F.col("score") < min_score).select(
        F.col("doc_id").alias("_id"), F.col("_text").alias("_poor")).distinct()
    return documents.join(poor, documents["doc_id"].eqNullSafe(poor["_id"]) & (F.xxhash64(documents["text"]) == poor["_poor"]), "left_anti")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; its source is the host and its language the path below it."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    scored = quality_scores(documents, read_table(spark, folder, "labels"), ["source", "lang"])
    return scored.select("doc_id", "evidence", "score", (F.col("score") >= MIN_SCORE).alias("kept"))
