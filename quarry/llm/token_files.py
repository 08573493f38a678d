"""Token-id files: whole texts as subword ids in word-aligned Simple-8b code.

Format.  A file set is a Parquet table, so every store that Spark writes to can hold it and a retried
task replaces its own files only.  Each row is a segment: consecutive documents in the order of the set,
by ``doc_id`` or by shard and place.  Columns:

* ``shard``: the shard that all documents of the segment are in; a shard's segments follow each other.
  Null in sets without shards.
* ``segment``: position of the segment in the set, from 0; ``first``: ids in all segments before it.
* ``doc_ids``, ``lengths``: per document its id and its number of ids, the end id included.
* ``words``: the ids as little-endian 64-bit words.  The top four bits select how many ids share the
  other 60 bits (``COUNTS``), lowest bits first.  Selector 15 is an escape: the word holds one id as is.
* ``offsets``: the word at which every block of ``BLOCK`` ids starts.  Blocks are coded apart from each
  other, so a reader decodes many at once or only the ones it needs.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.words import WordPieces, gather, map_slices, record, split_words, sums, text_slices, tidy
from quarry.session import ship_package, work_path
from quarry.sources.tables import read_table

SUBWORD_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK = 256
BLOCKS_AT_ONCE = 1_000
#: How many ids a word holds under selectors 0 to 13; each then takes 60 // count bits.
COUNTS = [60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1]
ESCAPE = 15
SEGMENT_SCHEMA = ("part bigint, number bigint, shard bigint, doc_ids array<bigint>, lengths array<bigint>, words binary, "
                  "offsets array<bigint>, n bigint")


def encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Simple-8b words of non-negative ids below 2**60, and the word at which each block starts."""
    words, offsets, before = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)], 0
    for a in range(0, len(ids), BLOCK * BLOCKS_AT_ONCE):
        coded, starts = _encode_blocks(ids[a:a + BLOCK * BLOCKS_AT_ONCE])
        words.append(coded)
        offsets.append(starts + before)
        before += len(coded)
    return np.concatenate(words), np.concatenate(offsets)


def _encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack all blocks side by side: every round writes one word of each unfinished block."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    table = np.zeros((blocks, BLOCK + COUNTS[0]), dtype=np.uint64)
    padded = np.zeros(blocks * BLOCK, dtype=np.uint64)
    padded[:n] = ids
    table[:, :BLOCK] = padded.reshape(blocks, BLOCK)
    sizes = np.minimum(BLOCK, n - BLOCK * np.arange(blocks))
    # the first selector whose ids from a position on all fit
    choice = np.full((blocks, BLOCK), ESCAPE - 1, dtype=np.int64)
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = COUNTS[selector]
        wide = np.cumsum(table >> np.uint64(60 // count) > 0, axis=1, dtype=np.int16)
        before = np.pad(wide, ((0, 0), (1, 0)))[:, :BLOCK]
        choice[wide[:, count - 1:count - 1 + BLOCK] == before] = selector
    at, row, out, owner = np.zeros(blocks, dtype=np.int64), np.arange(blocks), [], []
    while len(row):
        selector = choice[row, at[row]]
        counts = np.array([*COUNTS, 1])[selector]
        word = np.where(selector < len(COUNTS), selector, ESCAPE).astype(np.uint64) << np.uint64(60)
        for i in range(int(counts.max())):
            more = counts > i
            bits = (i * (60 // counts[more])).astype(np.uint64)
            word[more] |= table[row[more], at[row[more]] + i] << bits
        out.append(word)
        owner.append(row)
        at[row] += counts
        row = row[at[row] < sizes[row]]
    owners = np.concatenate(owner)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(out)[order], np.searchsorted(owners[order], np.arange(blocks))


def decode(words: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that ``encode`` packed into ``words``."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array([*COUNTS, 1, 1])[selector]
    block = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    ends = np.cumsum(counts)
    starts = ends - counts
    place = starts - starts[offsets][block] + block * BLOCK if len(words) else starts
    ids = np.zeros(-(-n // BLOCK) * BLOCK + COUNTS[0], dtype=np.uint64)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        count = int(counts[rows[0]])
        width = 60 // count
        for i in range(count):
            at = place[rows] + i
            inside = at < (block[rows] + 1) * BLOCK
            ids[at[inside]] = words[rows[inside]] >> np.uint64(i * width) & np.uint64((1 << width) - 1)
    return ids[:n]


@functools.lru_cache(maxsize=1)
def _pieces(path: str) -> WordPieces:
    """Encoder of single words; no word of this vocabulary's texts spans white space.

    A worker keeps it for its later tasks, which then encode only words that are new to the worker.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    return WordPieces(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], any_case=True)


def _shard_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches where a new shard starts."""
    for batch in batches:
        shards = batch.column("shard").fill_null(-1).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shards)) + 1).tolist(), len(shards)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def write_token_files(documents: DataFrame, target: str, tokenizer: str, end_id: int = END_ID, sharded: bool = False) -> None:
    """Encode every whole text of ``documents`` (doc_id, text) and write the token files to ``target``.

    Documents are in the order of their ids or, if ``sharded``, of their columns ``shard`` and ``place``.
    A null text gives only the end id.  Null ids come first; rows with equal ids follow each other in
    the order of their texts' hashes.  Texts cross the network once, to be in order; they are encoded
    after that, so the order's sampling pass reads keys only.
    """
    spark = documents.sparkSession
    ship_package(spark)
    places, shard = (["shard", "place"], F.col("shard")) if sharded else ([], F.lit(None))
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("key"), *places)
    ordered = keyed.repartitionByRange(*places, "doc_id", "key").sortWithinPartitions(*places, "doc_id", "key")

    def run(batches):
        part, pieces = TaskContext.get().partitionId(), _pieces(tokenizer)
        for number, batch in enumerate(text_slices(_shard_slices(batches))):
            words, codes, offsets = split_words(batch.column("text"), lower=False)
            flat, per_word = pieces.of(words)
            ids, each = gather(flat, per_word, codes)
            lengths = sums(each, offsets)
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            coded, starts = encode(ids)
            one = lambda x, kind: pa.array([x], kind)
            yield pa.record_batch({
                "part": one(part, pa.int64()), "number": one(number, pa.int64()), "shard": batch.column("shard").slice(0, 1),
                "doc_ids": pa.ListArray.from_arrays([0, batch.num_rows], batch.column("doc_id").cast(pa.int64())),
                "lengths": one(lengths + 1, pa.list_(pa.int64())), "words": one(coded.astype("<u8").tobytes(), pa.binary()),
                "offsets": one(starts, pa.list_(pa.int64())), "n": one(len(ids), pa.int64())})

    parts = f"{target.rstrip('/')}/segments"
    ordered.select("doc_id", "text", shard.cast("bigint").alias("shard")).mapInArrow(tidy(run), SEGMENT_SCHEMA).write.parquet(parts)
    # the place of each segment follows from the totals of the partitions, then from those within one
    found = spark.read.parquet(parts).select("part", "number", "n")
    totals = found.groupBy("part").agg(F.sum("n").alias("ids"), F.count("*").alias("segments"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    bases = totals.select("part", F.coalesce(F.sum("ids").over(before), zero).alias("ids"),
                          F.coalesce(F.sum("segments").over(before), zero).alias("segments"))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    found.join(bases, "part").select(
        "part", "number", (F.col("segments") + F.col("number")).alias("segment"),
        (F.col("ids") + F.coalesce(F.sum("n").over(within), zero)).alias("first")).write.parquet(f"{target.rstrip('/')}/index")


def read_token_files(spark: SparkSession, target: str) -> DataFrame:
    """The segments of a file set with their place (``segment``, ``first``)."""
    base = target.rstrip("/")
    return spark.read.parquet(f"{base}/segments").join(spark.read.parquet(f"{base}/index"), ["part", "number"])


def document_digests(segments: DataFrame) -> DataFrame:
    """Decode segments; per document its place among all ids, its length and a CRC-32 of its ids."""
    ship_package(segments.sparkSession)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode(np.frombuffer(row["words"], "<u8"), np.array(row["offsets"], np.int64), row["n"]).astype("<u4")
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                yield record({"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["first"] + ends - lengths, "n_tokens": lengths,
                              "ids_crc32": np.array([zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)], np.int64)})

    return segments.select("doc_ids", "lengths", "words", "offsets", "n", "first").mapInArrow(
        tidy(run), "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def encode_documents(documents: DataFrame, tokenizers: str | None = None, sharded: bool = False) -> DataFrame:
    """Write token files of ``documents`` to shared storage and report what they hold, read back from them."""
    spark = documents.sparkSession
    target = work_path(spark, "token-files")
    write_token_files(documents, target, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], SUBWORD_FILE), sharded=sharded)
    return document_digests(read_token_files(spark, target))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents: where each document's ids start, how many there are, and their checksum."""
    return encode_documents(read_table(spark, folder, "documents"))
