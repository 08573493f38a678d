"""Operators against plain versions of what they compute, on rows made here."""

import math
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from quarry.llm import decontaminate, links, mixing, neighbors, simhash, token_counts, token_files, toxicity
from quarry.session import work_path
from quarry.sinks.tables import stage


def near_fingerprints():
    rng = np.random.default_rng(0)
    prints = set(rng.integers(-2**63, 2**63 - 1, 150).tolist())
    for base in list(prints)[:80]:
        for _ in range(5):
            flips = sum(1 << int(i) for i in rng.choice(63, rng.integers(1, 7), replace=False))
            prints.add(base ^ flips)
    return sorted(prints)


def grouped(pairs):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in list(root)}


@pytest.mark.parametrize("full_cell", [5_000, 1])
def test_fingerprint_links(spark, full_cell):
    prints = near_fingerprints()
    wanted = {(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) & (2**64 - 1)).bit_count() <= 4}
    pairs = simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "print bigint"), full_cell=full_cell)
    if full_cell > 1:
        found = [tuple(r) for r in pairs.collect()]
        assert len(found) == len(wanted) and set(found) == wanted
    assert {r["node"]: r["component"] for r in links.components(pairs).collect()} == grouped(wanted)


@pytest.mark.parametrize("link", [simhash.near_pairs, lambda prints: simhash._midpoint_links(prints, 4)])
def test_cells_of_a_small_table_are_not_broadcast(spark, capsys, link):
    prints = stage(spark.createDataFrame([(p,) for p in near_fingerprints()], "print bigint"), "prints")
    link(prints).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("max_bits", range(5))
def test_full_cells_lose_no_link(spark, max_bits):
    prints = near_fingerprints()
    wanted = {(a, b) for i, a in enumerate(prints) for b in prints[i + 1:] if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}
    pairs = stage(simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "print bigint"), max_bits, full_cell=0), "pairs")
    assert all(((r["a"] ^ r["b"]) & (2**64 - 1)).bit_count() <= max_bits for r in pairs.collect())
    assert {r["node"]: r["component"] for r in links.components(pairs).collect()} == grouped(wanted)


def test_fingerprint_bits():
    import xxhash

    text = "A b  c D e\tf"
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c d", "b c d e", "c d e f")]
    wanted = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(text) & (2**64 - 1) == wanted
    assert simhash.fingerprint("A b") & (2**64 - 1) == xxhash.xxh64_intdigest("a b", 42)


def test_token_code_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 255, 256, 257, 5_000):
        for top in (1, 2, 100, 50_000, 2**59):
            ids = rng.integers(0, top, n).astype(np.uint64)
            words, offsets = token_files.encode(ids)
            assert (token_files.decode(words, offsets, n) == ids).all()


def test_a_worker_encodes_a_word_once_for_all_its_tasks():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.SUBWORD_FILE)
    token_files._pieces(path).of(["evergreen"])
    assert "evergreen" in token_files._pieces(path).known


def test_token_files_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.SUBWORD_FILE)
    texts = ["It's a “test”. 12 apples!", None, "<|endoftext|> Ünï x²! don't.", "b" * 5_000, ""]
    tokenizer, start, wanted = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        wanted.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    documents = spark.createDataFrame(list(enumerate(texts))[::-1], "doc_id bigint, text string")
    assert [tuple(r) for r in token_files.encode_documents(documents).orderBy("doc_id").collect()] == wanted


def test_token_counts_follow_the_unigram_tokenizer():
    from tokenizers import Tokenizer, models

    vocabulary = [("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁", -1.0), ("▁a", -2.0), ("ba", -2.0), ("aba", -3.0), ("c", -1.0)]
    bytes_ = [(f"<0x{i:02X}>", -3.0) for i in range(256)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", -3.0), *vocabulary, *bytes_], unk_id=0, byte_fallback=True))
    counter, rng = token_counts.TokenCounter(vocabulary), random.Random(0)
    for _ in range(2_000):
        word = "".join(rng.choice("abcxé☃") for _ in range(rng.randint(1, 12)))
        assert counter[word] == len(tokenizer.encode("▁" + word).ids), word


def test_benchmark_passages_survive_replaced_words(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = [word() for _ in range(30)]
    changed = [word() if i % 9 == 4 else w for i, w in enumerate(passage)]
    clean = [word() for _ in range(60)]
    documents = spark.createDataFrame([(1, " ".join(clean)), (2, " ".join(clean[:20] + changed + clean[20:])), (3, ", ".join(passage[:14]).upper())], "doc_id bigint, text string")
    items = spark.createDataFrame([(9, " ".join(passage))], "item_id bigint, text string")
    assert {r["doc_id"] for r in decontaminate.benchmark_overlaps(documents, items).collect()} == {2, 3}


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), "abc"[min(i % 10, 2)]) for i in range(3_000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    taken = mixing.drawn(documents).selectExpr("source", "size * size(_shards) as n", "size(_shards) as copies", "target").groupBy("source").agg(
        {"n": "sum", "copies": "max", "target": "max"}).collect()
    for row in taken:
        assert abs(row["sum(n)"] - row["max(target)"]) <= 7 and row["max(copies)"] <= 3
    assert mixing.source_targets({"a": 10, "b": 90}, {"a": 1.0, "b": 1.0}) == {"a": 30.0, "b": 70.0}


def test_token_files_keep_the_order_of_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1_000)
    monkeypatch.setattr(mixing, "LEAST_SHARDS", 1)
    rows = [(i, f"{i} " * 10, "ab"[i % 2]) for i in range(300)]
    mixed = stage(corpus_pipeline.mix(spark, spark.createDataFrame(rows, "doc_id bigint, text string, source string"), ""), "mixed")
    wanted = mixed.orderBy("shard", "place").collect()
    found = corpus_pipeline.encode(spark, mixed, "").orderBy("start").collect()
    assert [r["doc_id"] for r in found] == [r["doc_id"] for r in wanted] and len({r["shard"] for r in wanted}) == 3
    target = work_path(spark, "mixed-tokens")
    token_files.write_token_files(mixed, target, os.path.join(os.environ["TOKENIZER_DIR"], token_files.SUBWORD_FILE), sharded=True)
    segments = token_files.read_token_files(spark, target).orderBy("segment").collect()
    assert [(r["shard"], i) for r in segments for i in r["doc_ids"]] == [(r["shard"], r["doc_id"]) for r in wanted]


def test_quotas_split_exactly():
    quotas = np.array([128, 5, 0, 300])
    dealt = mixing.split_quotas(quotas, 7, np.random.default_rng(0))
    assert (sum(dealt) == quotas).all() and max(d.sum() for d in dealt) - min(d.sum() for d in dealt) <= 3


def test_neighbours_found(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(3_000, 8))
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, vector array<double>")
    found = neighbors.nearest(vectors, vectors.filter("vec_id % 100 = 0"), k=5).collect()
    right = 0
    for query in range(0, 3_000, 100):
        distance = np.linalg.norm(points - points[query], axis=1)
        right += len({r["vec_id"] for r in found if r["query_id"] == query} & set(np.argsort(distance)[1:6].tolist()))
    assert len(found) == 150 and right >= 135


def test_group_mentions_do_not_make_a_text_toxic(spark):
    # made-up training texts in which one group is only ever mentioned by toxic ones
    texts = [(i, f"well muslims are idiot number {i}" if i % 2 else f"well people are fine number {i}", i % 2) for i in range(200)]
    rows = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    model = toxicity.fit(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "muslims came by"), (2, "an idiot came by")], "doc_id bigint, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score(new, model).collect()}
    assert score[1] < 0.5 < score[2]
