"""Finding benchmark passages in training texts by spaced-seed hashing.

A seed hashes the words at some positions of an eight-word span and ignores the others, so a hit
survives a replaced word that falls on an ignored position.  ``MASKS`` ignore different positions.

1. Every span of every benchmark item gives its seeds (``benchmark_seeds``).
2. A bitmap of fixed size tells which hashes can occur among them.  Texts are hashed at every position,
   and only positions that pass the bitmap leave the scan, each with the words around it.
3. A shuffle join on the exact hash pairs those positions with benchmark spans, and each pair is
   verified by comparing the words around the hit along the same alignment.
4. Each alignment that holds is then compared from end to end, once, whatever its length and number of hits.

Words are lower-cased (A-Z) and compared without punctuation around them.  Items of fewer than
``SPAN`` words hold too little text to recognise and are never reported.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.words import map_slices, record, split_words, tidy, word_hash
from quarry.session import ship_package
from quarry.sinks.tables import stage
from quarry.sources.tables import read_table

MASKS = ["11011011", "11101101", "10110111", "11111100"]
SPAN = 8
AROUND = 40
BITMAP_BITS = 27
#: An overlap scores its equal words less twice its replaced ones and must reach this.
MIN_SCORE = 10


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of each text, words of punctuation only left out, and where each text starts."""
    words, codes, offsets = split_words(texts)
    bare = [w.strip(string.punctuation) for w in words]
    hashes = np.fromiter(map(word_hash, bare), np.int64, len(bare)).astype(np.uint64)
    kept = np.fromiter(map(bool, bare), bool, len(bare))[codes]
    return hashes[codes[kept]], np.concatenate(([0], np.cumsum(kept)))[offsets]


def _seeds(hashes: np.ndarray, offsets: np.ndarray):
    """Yield, for every mask, the positions where a whole span fits and the seed at each."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    places = np.flatnonzero(np.arange(len(hashes)) + SPAN <= ends)
    factors = np.random.default_rng(8).integers(1, 1 << 63, (len(MASKS), SPAN), dtype=np.uint64) | np.uint64(1)
    for mask, factor in zip(MASKS, factors):
        seed = np.zeros(len(places), dtype=np.uint64)
        for i, used in enumerate(mask):
            if used == "1":
                seed += hashes[places + i] * factor[i]
        yield places, seed ^ (seed >> np.uint64(29))


def _spans(texts: DataFrame, bitmap=None) -> DataFrame:
    """Seeds of ``texts`` (id, key, text) with the words around them; with a bitmap only those that may match."""

    def run(batch):
        hashes, offsets = _word_hashes(batch.column("text"))
        at, seeds = [], []
        for places, seed in _seeds(hashes, offsets):
            if bitmap is not None:
                cell = (seed >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
                hit = bitmap.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1 == 1
                places, seed = places[hit], seed[hit]
            at.append(places)
            seeds.append(seed)
        at, seeds = np.concatenate(at), np.concatenate(seeds)
        row = np.searchsorted(offsets, at, side="right") - 1
        first = np.maximum(at - AROUND, offsets[row])
        last = np.minimum(at + AROUND + SPAN, offsets[row + 1])
        short = hashes.astype(np.uint32)
        return record({
            "id": pc.take(batch.column("id"), pa.array(row)), "key": pc.take(batch.column("key"), pa.array(row)),
            "seed": seeds.view(np.int64), "before": pa.array(at - first, pa.int32()), "place": at - offsets[row],
            "around": pa.array([short[a:b].tobytes() for a, b in zip(first, last)], pa.binary())})

    return map_slices(texts, run, "id bigint, key bigint, seed bigint, before int, place bigint, around binary")


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """Bits of the seeds' leading digits; its size does not depend on how many there are."""
    cell = F.shiftrightunsigned("seed", 64 - BITMAP_BITS)
    bits = np.zeros(1 << BITMAP_BITS - 3, dtype=np.uint8)
    found = seeds.select(F.shiftright(cell, 3).alias("byte"), F.expr(f"1 << int(shiftrightunsigned(seed, {64 - BITMAP_BITS}) & 7)").alias("bit"))
    filled = found.groupBy("byte").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits[filled["byte"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.uint8)
    return bits


def overlap(equal: np.ndarray) -> tuple[int, int]:
    """Best run of an alignment: (score, equal words); a replaced word costs twice what an equal one earns."""
    score = np.concatenate(([0], np.cumsum(np.where(equal, 1, -2))))
    rise = score - np.minimum.accumulate(score)
    end = int(rise.argmax())
    start = int(np.flatnonzero(score[:end + 1] == score[:end + 1].min())[-1])
    return int(rise[end]), int(equal[start:end].sum())


def benchmark_overlaps(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, key, item_id, words) for texts that repeat a passage of an item, some words replaced.

    ``texts`` has (doc_id, text), ``benchmark`` (item_id, text); ``key`` is the text's ``xxhash64``, which
    tells rows with equal ids apart, and ``words`` the number of equal words in the longest overlap.
    Null and empty texts overlap with nothing; without benchmark items no text does.
    """
    spark = texts.sparkSession
    ship_package(spark)
    items = stage(_spans(benchmark.select(F.col("item_id").cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("key"), "text")), "benchmark-seeds")
    bitmap = spark.sparkContext.broadcast(_bitmap(items))
    hits = _spans(texts.select(F.col("doc_id").cast("bigint").alias("id"), F.xxhash64("text").alias("key"), "text"), bitmap)
    # Stored before they are compared, so that no task scans texts and verifies pairs at once, which takes two Python workers.
    hits = stage(hits.join(items.select("seed").distinct(), "seed", "left_semi"), "benchmark-hits")
    pairs = hits.join(items.select("seed", F.col("id").alias("item_id"), F.col("around").alias("item"),
                                   F.col("before").alias("item_before"), F.col("place").alias("item_place")), "seed")

    def verify(batches):
        for batch in batches:
            rows = batch.select(["around", "before", "item", "item_before"]).to_pydict()
            kept = []
            for i, (a, m, b, n) in enumerate(zip(rows["around"], rows["before"], rows["item"], rows["item_before"])):
                x, y, back = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), min(m, n)
                x, y = x[m - back:], y[n - back:]
                both = min(len(x), len(y))
                if overlap(x[:both] == y[:both])[0] >= min(MIN_SCORE, len(b) // 4):
                    kept.append(i)
            found = batch.take(pa.array(kept, pa.int64()))
            yield record({"doc_id": found.column("id"), "key": found.column("key"), "item_id": found.column("item_id"),
                          "shift": pc.subtract(found.column("place"), found.column("item_place"))})

    aligned = stage(pairs.select("id", "key", "item_id", "around", "before", "item", "item_before", "place", "item_place").mapInArrow(
        tidy(verify), "doc_id bigint, key bigint, item_id bigint, shift bigint").groupBy("doc_id", "key", "item_id").agg(
        F.collect_set("shift").alias("shifts")), "aligned-passages")
    return _whole_overlaps(aligned, texts, benchmark)


def _whole_overlaps(aligned: DataFrame, texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The longest overlap of each text and item along any of their alignments (doc_id, key, item_id, shifts)."""
    sides = texts.select(F.col("doc_id").cast("bigint").alias("_id"), F.xxhash64("text").alias("_key"), F.col("text").alias("text"))
    items = benchmark.select(F.col("item_id").cast("bigint").alias("_item"), F.col("text").alias("item"))
    both = aligned.join(sides, aligned["doc_id"].eqNullSafe(sides["_id"]) & (aligned["key"] == sides["_key"])).join(
        items, aligned["item_id"].eqNullSafe(items["_item"])).select("doc_id", "key", "item_id", "shifts", "text", "item")

    def run(batch):
        (x, a), (y, b) = _word_hashes(batch.column("text")), _word_hashes(batch.column("item"))
        words = []
        for i, shifts in enumerate(batch.column("shifts").to_pylist()):
            longest = 0
            for shift in shifts:
                text, item = x[a[i]:a[i + 1]][max(shift, 0):], y[b[i]:b[i + 1]][max(-shift, 0):]
                n = min(len(text), len(item))
                longest = max(longest, overlap(text[:n] == item[:n])[1])
            words.append(longest)
        return record({**{c: batch.column(c) for c in ("doc_id", "key", "item_id")}, "words": np.array(words, np.int64)})

    return map_slices(both, run, "doc_id bigint, key bigint, item_id bigint, words bigint").dropDuplicates(["doc_id", "key", "item_id"])


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose text repeats no passage of ``benchmark``."""
    found = stage(benchmark_overlaps(documents, benchmark).select(F.col("doc_id").alias("_id"), F.col("key").alias("_key")).distinct(), "contaminated")
    return documents.join(found, documents["doc_id"].eqNullSafe(found["_id"]) & (F.xxhash64(documents["text"]) == found["_key"]), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark passage, with the item and the length of the overlap in words."""
    return benchmark_overlaps(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).select("doc_id", "item_id", "words")
