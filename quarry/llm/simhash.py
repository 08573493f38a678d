"""Near-duplicate texts by SimHash fingerprints, linked through a popcount embedding.

A fingerprint is split into 32 segments of two bits; counting the set bits of each gives a point whose
Manhattan distance to another never exceeds the number of differing fingerprint bits.  Segments form
eight groups of four.  Two fingerprints that differ in at most four bits have equal points in at least
four groups, so the grid whose cells are "these four groups have these counts" brings every such pair
together in some cell.  Pairs in a cell are tested by Manhattan distance, then by the exact number of
differing bits, and reported by one cell only.

A cell with more than ``FULL_CELL`` distinct fingerprints would cost time quadratic in its size.  Its
fingerprints are linked instead through midpoints: two fingerprints differ in at most four bits exactly
when some 64-bit value differs from both in at most two, and likewise for fewer bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.links import components
from quarry.llm.words import map_slices
from quarry.sinks.tables import stage
from quarry.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
FULL_CELL = 5_000
#: Each fingerprint goes into 70 cells, so tasks take this many of them at a time.
TASK_PRINTS = 20_000
LOW_BITS = 0x5555555555555555
#: The four groups (bytes of the packed point) that each cell of the grid compares.
CELLS = list(combinations(range(8), 4))
#: For each set of equal groups, the cell that reports the pair: the one of its four lowest groups.
REPORTING_CELL = [CELLS.index(tuple(low)) if len(low := [g for g in range(8) if equal >> g & 1][:4]) == 4 else -1
                  for equal in range(256)]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; a text without words gives zero.

    A bit is set if it is set in more than half of the shingles' XXH64 values (seed 42), repeats
    included.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    last = ends[shingle_words - 1:] or ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], 42) for a, b in zip([0, *ends], last)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for a in range(0, len(hashes), 1 << 16):
        part = hashes[a:a + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(texts: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The columns of ``texts`` but ``text``, and ``print``, the fingerprint of each whole text."""
    names = [c for c in texts.columns if c != "text"]

    def run(batch):
        prints = [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]
        return pa.record_batch({**{c: batch.column(c) for c in names}, "print": pa.array(prints, pa.int64())})

    types = dict(texts.dtypes)
    return map_slices(texts, run, ", ".join([*(f"`{c}` {types[c]}" for c in names), "print bigint"]))


def _point(fp: Column) -> Column:
    """Bit counts of the 32 segments, packed two bits each."""
    half = F.shiftrightunsigned(fp, 1)
    return fp.bitwiseXOR(half).bitwiseAND(LOW_BITS).bitwiseOR(F.shiftleft(fp.bitwiseAND(half).bitwiseAND(LOW_BITS), 1))


def _near(x: Column, y: Column, max_bits: int) -> Column:
    """Manhattan distance of the points as a lower bound, then the exact number of differing bits."""
    differ = _point(x).bitwiseXOR(_point(y))
    odd, even = differ.bitwiseAND(LOW_BITS), F.shiftrightunsigned(differ, 1).bitwiseAND(LOW_BITS)
    bound = F.bit_count(odd) + 2 * F.bit_count(even.bitwiseAND(F.bitwise_not(odd)))
    return (bound <= max_bits) & (F.bit_count(x.bitwiseXOR(y)) <= max_bits)


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS, full_cell: int = FULL_CELL) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of ``prints`` differing in up to ``max_bits`` bits.

    Every link joins two such fingerprints.  ``max_bits`` may be at most four.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the grid finds pairs of up to four differing bits")
    prints = prints.select("print").repartition(-(-prints.count() // TASK_PRINTS) or 1, "print")
    masks = [sum(255 << 8 * g for g in groups) for groups in CELLS]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    cells = prints.select("print", _point(F.col("print")).alias("point")).select(
        "print", F.posexplode(F.transform(F.array(*map(F.lit, signed)), lambda m: F.col("point").bitwiseAND(m)))).select(
        "print", F.col("pos").alias("cell"), F.col("col").alias("place"))
    full = stage(cells.groupBy("cell", "place").count().filter(F.col("count") > full_cell), "full-cells")
    crowded = full.limit(1).count() > 0
    if crowded:
        hot = stage(cells.join(full, ["cell", "place"]).select("print").distinct(), "crowded")
        cells = cells.join(full, ["cell", "place"], "left_anti")
    x, y = cells.alias("x"), cells.alias("y")
    a, b = F.col("x.print"), F.col("y.print")
    differ = _point(a).bitwiseXOR(_point(b))
    equal = sum((F.when(F.shiftright(differ, 8 * g).bitwiseAND(255) == 0, 1 << g).otherwise(0) for g in range(8)), F.lit(0))
    reports = F.element_at(F.array(*map(F.lit, REPORTING_CELL)), equal + 1) == F.col("x.cell")
    # Spark judges a table by its stored size and would take the 70 rows of each fingerprint for one small enough to send everywhere.
    pairs = x.join(y.hint("merge"), (F.col("x.cell") == F.col("y.cell")) & (F.col("x.place") == F.col("y.place")) & (a < b)
                   & _near(a, b, max_bits) & reports).select(a.alias("a"), b.alias("b"))
    return pairs.union(_midpoint_links(hot, max_bits)) if crowded else pairs


def _midpoint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Link the fingerprints around each midpoint to the smallest of its inner ones; work is linear in the rows.

    Inner ones differ from the midpoint in up to half of ``max_bits``, rounded down, the others in up to half, rounded
    up.  So no link spans more than ``max_bits``, and every near pair has a midpoint that one of the two is an inner one of.
    """
    flips = [0, *(1 << i for i in range(64)), *((1 << i) | (1 << j) for i, j in combinations(range(64), 2))]
    reach = [m - (1 << 64) if m >> 63 else m for m in flips if m.bit_count() <= (max_bits + 1) // 2]
    around = prints.select("print", F.explode(F.array(*map(F.lit, reach))).alias("flip")).select(
        "print", F.col("print").bitwiseXOR(F.col("flip")).alias("middle"), (F.bit_count("flip") <= max_bits // 2).alias("inner"))
    smallest = around.groupBy("middle").agg(F.min(F.when(F.col("inner"), F.col("print"))).alias("b"), F.count("*").alias("n")).filter("n > 1")
    # Like the cells, midpoints are many more than the stored table's size suggests.
    return around.join(smallest.hint("merge"), "middle").filter(F.col("print") != F.col("b")).select(F.col("print").alias("a"), "b").distinct()


def near_duplicate_groups(texts: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Replace ``text`` in ``texts`` (doc_id, text, ...) by ``print``, ``component`` and ``component_id``.

    ``component`` names the group by a fingerprint, ``component_id`` by the smallest ``doc_id`` that
    links of up to ``max_bits`` differing bits reach.  Equal texts share a fingerprint and are grouped
    before any pairing.  A null ``doc_id`` never names a group unless all ids in it are null.
    """
    prints = stage(fingerprints(texts, shingle_words), "fingerprints")
    distinct = stage(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    grouped = components(near_pairs(distinct, max_bits))
    roots = distinct.join(grouped.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("component", "print").alias("component"))
    names = roots.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(roots.join(names, "component").select("print", "component", "component_id"), "print")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest id, nulls last.

    Rows that share id and text are copies of each other, and one of them stays.
    """
    text_hash = F.xxhash64("text")
    groups = near_duplicate_groups(documents.select("doc_id", "text", text_hash.alias("text_hash")))
    kept = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_text"))
    rows = documents.select("doc_id", text_hash.alias("text_hash"), F.struct(*documents.columns).alias("row"))
    return rows.join(kept, (F.col("text_hash") == F.col("kept_text")) & F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi") \
        .dropDuplicates(["doc_id", "text_hash"]).select("row.*")
