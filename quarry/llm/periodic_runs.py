"""Finding every periodic run of words in a text: stretches such as menus, refrains and stuck generators.

A run is a stretch of words that repeats with some smallest period, holds at least two periods and
``MIN_WORDS`` words, and cannot be extended on either side.  A text of n words has fewer than n runs, and
each of them shows at a *Lyndon root*: a rotation of the period that is smaller than all its own endings.

1. Ukkonen's algorithm builds the suffix trees of the words and of their reversal in linear time.
2. A tour of a tree, with the minima of all power-of-two stretches of it, answers in constant time how far
   two places read alike: that is the depth of their leaves' lowest common ancestor.
3. The longest Lyndon word at each place, under the order of the words and under its reverse, proposes a
   period.  It is extended both ways by the two trees, and kept if it holds two periods.

Every word of a run lies in a passage of ``PASSAGE_WORDS`` words that the text repeats (a run holds at least
as many words beyond its first period), so the trees are built of those stretches only, each closed by a
mark of its own.  Time is linear in the text; memory is about one kilobyte for each word in such stretches.

Null and empty texts have no runs.  Every row of the input gives one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm.repeats import in_repeated_passages
from quarry.llm.words import map_slices, split_words

MIN_WORDS = 12
PASSAGE_WORDS = MIN_WORDS // 2
RUN = "struct<start: bigint, length: bigint, period: bigint>"


class SuffixTree:
    """Suffix tree of a list of small integers, of which the last occurs nowhere else."""

    def __init__(self, text: list[int]):
        width = max(text) + 1
        # A node is a number; its edge from its parent reads text[start:end], and first is the suffix it was made for.
        start, end, first, link, child, leaves = [0], [0], [0], [0], {}, []
        node = length = waiting = edge = 0
        endless = len(text)
        for i, letter in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = i
                key = node * width + text[edge]
                below = child.get(key)
                if below is None:
                    parent = node
                    child[key] = len(start)
                else:
                    reach = end[below] - start[below]
                    if length >= reach:
                        node, edge, length = below, edge + reach, length - reach
                        continue
                    at = start[below] + length
                    if text[at] == letter:
                        if unlinked:
                            link[unlinked] = node
                        length += 1
                        break
                    parent = len(start)
                    start.append(start[below])
                    end.append(at)
                    first.append(first[below])
                    link.append(0)
                    child[key] = parent
                    child[parent * width + text[at]] = below
                    start[below] = at
                    child[parent * width + letter] = len(start)
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent
                first.append(len(leaves))
                leaves.append(len(start))
                start.append(i)
                end.append(endless)
                link.append(0)
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        self._tour(np.fromiter(child.keys(), np.int64, len(child)) // width, np.fromiter(child.keys(), np.int64, len(child)),
                   np.fromiter(child.values(), np.int64, len(child)), np.array(start) - np.array(first), np.array(leaves))

    def _tour(self, parents: np.ndarray, keys: np.ndarray, children: np.ndarray, depth_above: np.ndarray, leaves: np.ndarray) -> None:
        """Number the nodes depth first, children by their first letter, and index the depths met on the way."""
        order = np.argsort(-keys, kind="stable")  # the last child first, as a stack returns them
        children, parents = children[order].tolist(), parents[order]
        nodes = len(depth_above)
        begin = np.searchsorted(-parents, -np.arange(nodes), side="left").tolist()
        stop = np.searchsorted(-parents, -np.arange(nodes), side="right").tolist()
        stack, tour = [0], []
        while stack:
            node = stack.pop()
            tour.append(node)
            if begin[node] < stop[node]:
                stack += children[begin[node]:stop[node]]
        tour = np.array(tour)
        place = np.empty(nodes, dtype=np.int64)
        place[tour] = np.arange(nodes)
        #: Rank of each suffix among all, with gaps.
        self.rank = place[leaves]
        self.minima = [depth_above[tour].astype(np.int32)]
        while 2 << len(self.minima) - 1 <= nodes:
            last, half = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def alike(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters the suffixes at ``a`` and ``b`` have in common; no pair may be equal."""
        x, y = self.rank[a], self.rank[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        found = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level).tolist():
            here = level == k
            found[here] = np.minimum(self.minima[k][low[here]], self.minima[k][high[here] - (1 << k)])
        return found


def _next_smaller(values: list[int]) -> np.ndarray:
    """For each place the next one with a smaller value; beyond the last place if there is none."""
    found, open_ = [len(values)] * len(values), []
    for i, value in enumerate(values):
        while open_ and values[open_[-1]] > value:
            found[open_.pop()] = i
        open_.append(i)
    return np.array(found)


def find_runs(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs of at least two periods, by start and then period.

    ``words`` are numbers from 1; any that occur once can end runs but not lie in them.
    """
    n = len(words)
    if n < 2:
        return np.empty((0, 3), dtype=np.int64)
    ahead = SuffixTree([*words.tolist(), 0])
    ranks = ahead.rank[:n]
    starts = np.tile(np.arange(n), 2)
    nexts = np.concatenate([_next_smaller(ranks.tolist()), _next_smaller((-ranks).tolist())])
    right = ahead.alike(starts, nexts)
    del ahead
    back = SuffixTree([*words[::-1].tolist(), 0])
    left = np.zeros(2 * n, dtype=np.int64)
    inner = starts > 0
    left[inner] = back.alike(n - starts[inner], n - nexts[inner])
    periods = nexts - starts
    kept = left + right >= periods
    runs = np.unique(np.stack([starts - left, left + periods + right, periods], axis=1)[kept], axis=0)
    # Words at the very end of the text may also propose a multiple of a run's period.
    runs = runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _text_runs(codes: np.ndarray, suspect: np.ndarray) -> np.ndarray:
    """Runs of at least ``MIN_WORDS`` words of one text, looked for among its ``suspect`` words."""
    places = np.flatnonzero(suspect)
    breaks = np.flatnonzero(np.diff(places) > 1) + 1
    numbers = np.unique(codes[places], return_inverse=True)[1] + 1
    # each stretch ends with a mark that no other place holds
    marks = numbers.max() + 1 + np.arange(len(breaks))
    runs = find_runs(np.insert(numbers, breaks, marks))
    runs = runs[runs[:, 1] >= MIN_WORDS]
    runs[:, 0] = np.insert(places, breaks, -1)[runs[:, 0]]
    return runs


def _repeats(runs: np.ndarray, n: int) -> np.ndarray:
    """Whether each of ``n`` words lies in a run after its first period."""
    begin, end = runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1]
    return np.cumsum(np.bincount(begin, minlength=n + 1)[:n] - np.bincount(end, minlength=n + 1)[:n]) > 0


def periodic_runs(texts: DataFrame) -> DataFrame:
    """Replace ``text`` in ``texts`` by ``runs`` and ``collapsed``.

    ``runs`` lists (start, length, period) in words, by start and then period; ``collapsed`` is the text's
    words, joined by single spaces, without those that only repeat a run's first period.  The other columns
    are passed on.
    """
    names = [c for c in texts.columns if c != "text"]
    types = dict(texts.dtypes)

    def run(batch):
        _, codes, offsets = split_words(batch.column("text"), lower=False)
        suspect = in_repeated_passages(codes, offsets, PASSAGE_WORDS)
        runs, collapsed = [], []
        for text, a, b in zip(batch.column("text"), offsets, offsets[1:]):
            words = (text.as_py() or "").encode().split()
            found = _text_runs(codes[a:b], suspect[a:b]) if suspect[a:b].any() else np.empty((0, 3), dtype=np.int64)
            if len(found):
                words = [words[i] for i in np.flatnonzero(~_repeats(found, b - a)).tolist()]
            runs.append(found)
            collapsed.append(b" ".join(words))
        flat = np.concatenate(runs)
        ends = np.cumsum([0, *map(len, runs)])
        spans = pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], ["start", "length", "period"])
        return pa.record_batch({**{c: batch.column(c) for c in names}, "runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), spans),
                                "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string())})

    return map_slices(texts, run, ", ".join([*(f"`{c}` {types[c]}" for c in names), f"runs array<{RUN}>, collapsed string"]))


def run_summaries(documents: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and hashes of all runs and of the collapsed text."""
    found = periodic_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n")))
    rows = found.select("doc_id", F.size("runs").cast("bigint").alias("n_runs"), longest.alias("longest"),
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return rows.select("doc_id", "n_runs", (-F.col("longest.before")).alias("start"), length.alias("length"), period.alias("period"),
                       F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
