"""Splitting texts into words, a slice of an Arrow batch at a time.

A word is a maximal run of characters other than the six ASCII white-space characters (space, tab,
line feed, vertical tab, form feed, carriage return).  Arrow splits and numbers the words, so Python
only handles each *distinct* word of a slice.
"""

from __future__ import annotations

import ctypes
import functools
import string
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from quarry.session import ship_package

SLICE_BYTES = 4 << 20
#: Memory that remembered words may take, their fixed cost in Python included.
CACHE_BYTES = 64 << 20
ENTRY_BYTES = 250


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds about ``SLICE_BYTES`` of text, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(part)]):
            yield batch.slice(a, b - a)


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """Let a task's function on batches give its free memory back when it ends.

    Spark keeps Python workers for later tasks, and the allocators of C and Arrow keep what those freed.
    """
    @functools.wraps(run)
    def tidied(batches):
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
            if trim:
                trim(0)

    return tidied


def map_slices(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
               column: str = "text") -> DataFrame:
    """Apply ``function`` to every slice of ``df``'s rows, on the executors."""
    ship_package(df.sparkSession)

    def run(batches):
        for part in text_slices(batches, column):
            yield function(part)

    return df.mapInArrow(tidy(run), schema)


def record(columns: dict) -> pa.RecordBatch:
    """A batch whose numpy integers and floats are 64 bits wide, as Spark's bigint and double expect."""
    wide = {"i": np.int64, "u": np.int64, "f": np.float64}
    return pa.record_batch({name: x.astype(wide.get(x.dtype.kind, x.dtype)) if isinstance(x, np.ndarray) else x
                            for name, x in columns.items()})


def split_words(texts: pa.Array, lower: bool = True) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, each text's words as numbers into them, and where each text's words start.

    The last array has one entry more than there are texts.  A null text has no words.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    numbered = lists.flatten().dictionary_encode()
    words = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
    codes = numbered.indices.to_numpy()
    if "" in words:  # white space at the ends of a text leaves empty strings
        kept = codes != words.index("")
        offsets = np.concatenate(([0], np.cumsum(kept)))[offsets]
        codes = codes[kept]
    return words, codes, offsets


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each run of ``values`` between neighbouring offsets; an empty run gives zero."""
    if not len(values):
        return np.zeros(len(offsets) - 1, dtype=np.int64)
    totals = np.cumsum(values, dtype=np.int32 if values.dtype == bool and len(values) < 1 << 31 else None)
    return np.diff(np.where(offsets > 0, totals[offsets - 1], 0).astype(np.int64 if totals.dtype.kind in "bi" else totals.dtype))


def gather(flat: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay out the pieces of each code one after another; ``flat`` holds every code's pieces in order.

    Returns the pieces and, for each code, how many it has.
    """
    starts = np.cumsum(lengths) - lengths
    n = lengths[codes]
    ends = np.cumsum(n)
    return flat[np.repeat(starts[codes] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)], n


def word_hash(word: str) -> int:
    """Signed XXH64 with seed 42, the value of Spark's ``xxhash64``."""
    h = xxhash.xxh64_intdigest(word, 42)
    return h - (1 << 64) if h >> 63 else h


class WordCache(dict):
    """Remembers something about each word; starts anew once it holds ``CACHE_BYTES``."""

    held = 0

    def keep(self, word: str, value):
        if self.held > CACHE_BYTES:
            self.clear()
            self.held = 0
        self.held += 4 * len(word) + ENTRY_BYTES
        self[word] = value
        return value


class WordPieces:
    """Encodes words by a subword vocabulary, remembering up to ``CACHE_BYTES`` of them.

    Vocabularies of byte-pair encoding never merge a letter or digit with a mark after it, so a word and
    the marks at its end are encoded apart and "word", "word." and "word," share an entry.  ``prefix`` goes
    before each word; ``any_case`` says that the vocabulary ignores case.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], prefix: str = "", any_case: bool = False):
        self.encode, self.prefix, self.any_case, self.known, self.held = encode, prefix, any_case, {}, 0

    def _parts(self, word: str) -> tuple[str, str]:
        core = word.rstrip(string.punctuation)
        # Vocabularies lower and compose letters first, and some letters then end in a mark of their own.
        last = core[-1:] if core[-1:].isascii() else unicodedata.normalize("NFC", core[-1].lower())[-1]
        if not last.isalnum() or "<|" in word:  # the latter may be the name of a special token
            return self.prefix + word, ""
        return self.prefix + (core.lower() if self.any_case and core.isascii() else core), word[len(core):]

    def of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All pieces of ``words`` in order, and the number of pieces of each word."""
        parts = [part for word in words for part in self._parts(word)]
        if self.held > CACHE_BYTES:
            self.known, self.held = {}, 0
        new = list({part for part in parts if part not in self.known})
        for a in range(0, len(new), 10_000):
            some = new[a:a + 10_000]
            self.known.update((w, np.array(ids, dtype=np.int32).tobytes()) for w, ids in zip(some, self.encode(some)))
            self.held += sum(4 * len(w) + len(self.known[w]) + ENTRY_BYTES for w in some)
        found = [self.known[part] for part in parts]
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), dtype=np.int32), lengths.reshape(-1, 2).sum(1)


def fold(key: str | Column, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of its key's text, modulo ``folds``; a null key is in no fold (-1)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(-1))
