"""A small word-level language model that continues a prompt on the prompt's own subject, counted by Spark.

Three counts make up the model: how often each word occurs, which word follows which, and which words go with
which prompts.  For the last, the words of prompts are hashed into ``SUBJECTS`` subjects, so the table stays small
however many different words prompts hold.  The model knows the ``WORDS`` most frequent words and the ``PAIRS`` most
frequent pairs, which bounds its size for any corpus; followers outside these pairs stay possible, because part of
the draws, as large as their share of the counts, takes any known word.

The draw is seeded with the prompt, so a prompt always gets the same continuation.
"""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS, PAIRS, SUBJECTS = 50_000, 500_000, 64
START, END = "", "</s>"
# How many occurrences a word needs before its own subjects weigh as much as those of all words.
DOUBT = 5.0


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"\s+"), lambda w: w != "")


def subject_of(word: str) -> int:
    """The subject of a prompt's word: the same hash that Spark's ``xxhash64`` gives."""
    return xxhash.xxh64_intdigest(word, seed=42) % SUBJECTS


def count_followers(texts: DataFrame, text: str) -> DataFrame:
    """word, next, n: the most frequent pairs; ``START`` is the word before the first, ``END`` the one after the last."""
    chain = F.concat(F.array(F.lit(START)), _words(F.col(text)), F.array(F.lit(END)))
    pairs = (texts.filter(F.col(text).isNotNull()).select(chain.alias("w"))
             .select(F.explode(F.arrays_zip(F.slice("w", 1, F.size("w") - 1).alias("word"), F.slice("w", 2, F.size("w") - 1).alias("next"))).alias("p")))
    return pairs.groupBy("p.word", "p.next").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "word", "next").limit(PAIRS)


def count_subjects(texts: DataFrame, prompt: str, text: str) -> DataFrame:
    """word, n, subjects: the most frequent words of ``text`` and how often each came with prompts on each subject."""
    subjects = F.array_distinct(F.transform(_words(F.coalesce(F.col(prompt), F.lit(""))), lambda w: F.pmod(F.xxhash64(w), F.lit(SUBJECTS)).cast("int")))
    rows = (texts.filter(F.col(text).isNotNull())
            .select(F.concat(F.array(F.lit(-1)), subjects).alias("s"), F.explode(F.concat(_words(F.col(text)), F.array(F.lit(END)))).alias("word"))
            .select("word", F.explode("s").alias("subject")))
    counts = rows.groupBy("word", "subject").agg(F.count(F.lit(1)).alias("n"))
    return (counts.groupBy("word").agg(F.max(F.when(F.col("subject") == -1, F.col("n"))).alias("n"),
                                       F.map_from_entries(F.collect_list(F.struct("subject", "n"))).alias("subjects"))  # one entry a subject
            .orderBy(F.col("word") != END, F.desc("n"), "word").limit(WORDS))


class NextWordModel:
    """Continues prompts; the output holds the prompt, the continuation and the end token."""

    special_tokens = (END,)

    def __init__(self, words: list[tuple[str, int, dict[int, int]]], pairs: list[tuple[str, str, int]]):
        """``words`` and ``pairs`` are the rows of ``count_subjects`` and ``count_followers``."""
        self.words = [word for word, _, _ in words]
        self.counts = np.array([n for _, n, _ in words], dtype=float)
        seen = np.array([[subjects.get(s, 0) for s in range(SUBJECTS)] for _, _, subjects in words], dtype=float).reshape(-1, SUBJECTS)
        usual = (seen.sum(axis=0) + 1) / (seen.sum() + SUBJECTS)
        # How much more often a word comes with a subject than words do on the whole.
        self.pull = ((seen + DOUBT * usual) / (seen.sum(axis=1, keepdims=True) + DOUBT) / usual).astype(np.float32)
        number = {word: i for i, word in enumerate(self.words)}
        self.totals = {START: self.counts[number[END]] if number else 0.0} | dict(zip(self.words, self.counts))
        followers: dict[str, list[tuple[int, int]]] = {}
        for word, after, n in pairs:
            if after in number:
                followers.setdefault(word, []).append((number[after], n))
        self.followers = {word: np.array(found).T for word, found in followers.items()}

    def generate(self, prompts: list[str]) -> list[str]:
        return [f"{prompt} {' '.join(self._continue(prompt))}" for prompt in prompts]

    def next_words(self, prompt: str, word: str) -> dict[str, float]:
        """The probability of each known word after ``word`` in a text that continues ``prompt``."""
        anywhere, near, ids, rest = self._chances(word, self._closeness(prompt))
        chances = anywhere * (rest / anywhere.sum())
        if len(ids):
            chances[ids] += near * ((1 - rest) / near.sum())
        return dict(zip(self.words, chances.tolist()))

    def _closeness(self, prompt: str) -> np.ndarray:
        subjects = sorted({subject_of(word) for word in prompt.split()})
        return self.pull[:, subjects].mean(axis=1) if subjects else np.ones(len(self.words))

    def _chances(self, word: str, closeness: np.ndarray):
        """Weights of all words and of the known followers, the followers' numbers, and the share of draws from all words."""
        ids, counts = self.followers.get(word, np.zeros((2, 0), dtype=int))
        unlisted = max(self.totals.get(word, 0.0) - counts.sum(), 0.0) + 1
        return self.counts * closeness, counts * closeness[ids], ids, unlisted / (unlisted + counts.sum())

    def _continue(self, prompt: str) -> list[str]:
        draw, closeness, words = random.Random(prompt), self._closeness(prompt), [START]
        while self.words and words[-1] != END:
            anywhere, near, ids, rest = self._chances(words[-1], closeness)
            listed = draw.random() >= rest
            steps = np.cumsum(near if listed else anywhere)
            place = min(int(np.searchsorted(steps, draw.random() * steps[-1], side="right")), len(steps) - 1)
            words.append(self.words[ids[place] if listed else place])
        return words[1:] or [END]
