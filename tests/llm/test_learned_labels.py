"""Languages, quality and shards of a mix on rows that the models did not learn from."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import language_id, mixing, quality
from quarry.sources.tables import read_table

from ..conftest import data_dir


def test_ngrams_are_runs_of_characters():
    texts = ["日本語", None, "Né", "né", "a"]
    for size, (buckets, offsets) in zip(language_id.SIZES, language_id.ngrams(pa.array(texts))):
        assert [int(n) for n in offsets[1:] - offsets[:-1]] == [max(len(t or "") - size + 1, 0) for t in texts]
        parts = [buckets[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
        assert parts[2] == parts[3]


def test_held_out_languages(spark):
    documents = read_table(spark, data_dir("sf0.01"), "documents").select("doc_id", "lang")
    found = language_id.document_languages(spark, data_dir("sf0.01")).filter("held_out").join(documents, "doc_id").filter("lang IS NOT NULL AND lang_pred <> 'und'")
    right = Counter(r["lang"] == r["lang_pred"] for r in found.collect())
    assert right[True] > 100 and right[False] <= 0.03 * right.total()


def test_held_out_quality(spark):
    documents = read_table(spark, data_dir("sf0.1"), "documents").select("doc_id", "text", "source", "lang")
    labels = read_table(spark, data_dir("sf0.1"), "labels")
    learned = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    kept = {r["doc_id"] for r in quality.good_documents(documents, labels.filter(learned)).select("doc_id").collect()}
    right = Counter((r["doc_id"] in kept) == (r["quality"] == 1) for r in labels.filter(~learned).filter("quality IS NOT NULL").join(documents, "doc_id").collect())
    assert right[True] > 500 and right[False] <= 0.03 * right.total()


def test_shards_hold_the_same_mix(spark):
    rows = [(i, "w " * 10, "abc"[i % 3], f"own {i}", i) for i in range(3_000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, shard string, place int")
    assert {r["shard"] for r in mixing.mix_sources(documents).collect()} <= {r[3] for r in rows}  # the documents' own column
    dealt = Counter((r["shard"], r["source"]) for r in mixing.dealt_mix(documents).collect())
    shards = {shard for shard, _ in dealt}
    assert len(shards) == mixing.LEAST_SHARDS
    assert len(dealt) == 3 * len(shards)
    totals = [sum(dealt[shard, source] for source in "abc") for shard in shards]  # each shard gets equally many blocks
    assert min(totals) > 0.7 * max(totals)
