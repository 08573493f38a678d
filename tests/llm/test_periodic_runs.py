"""Periodic runs against a version that tries every period at every place."""

import random

import pytest

from quarry.llm.periodic_runs import MIN_WORDS, periodic_runs


def plain_runs(words):
    """(start, length, period) of every run, its smallest period only."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(MIN_WORDS, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    """Random words over few and many letters, some stretches repeated, and texts that are odd on purpose."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", "word", "a " * 11, "a " * 12, " a\x0bb\r\n" * 40, "ä ß " * 9 + "\x1c", "x " * 5_000]
    for _ in range(150):
        words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            part = [str(rng.randrange(50)) for _ in range(rng.randrange(1, 9))]
            words += (part * 9)[:rng.randrange(1, 40)]
        texts.append("  ".join(words))
    return texts


def test_runs_and_collapsed_texts(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, start int")
    found = {r["doc_id"]: r for r in periodic_runs(rows).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        wanted = plain_runs(words) if len(words) < 1_000 else [(0, len(words), 1)]
        assert [tuple(r) for r in found[i]["runs"]] == wanted, text
        assert found[i]["collapsed"] == without_repeats(words, wanted)
        assert found[i]["start"] == i


@pytest.mark.parametrize("rows", [[], [(None, "a b " * 10), (None, "a b " * 10)]])
def test_empty_tables_and_repeated_rows(spark, rows):
    found = periodic_runs(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert [[tuple(run) for run in r["runs"]] for r in found] == [[(0, 20, 2)] for _ in rows]
