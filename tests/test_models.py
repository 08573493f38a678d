"""Embedding, citation and image jobs against NumPy / Python statements and SQL statement of the result."""

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions import images as im
from quarry.plans import citations as C
from quarry.plans import embeddings as E
from quarry.plans import images as I

from .compare import assert_same, duck_rows, register_views, rows_of
from .conftest import data_dir

CASES = [
    ("sentence_mean_pool", E.sentence_mean_pool, E.SENTENCE_MEAN_POOL_SQL, ["sentence_vectors"]),
    ("request_embeddings", E.request_embeddings, E.REQUEST_EMBEDDINGS_SQL, ["embed_requests", "sentence_vectors"]),
    ("embedding_json_lines", E.embedding_json_lines, E.EMBEDDING_JSON_LINES_SQL,
     ["embed_requests", "sentence_vectors"]),
    ("citation_prompts", C.citation_prompts, C.CITATION_PROMPTS_SQL, ["citation_calls"]),
    ("citation_clean", C.citation_clean, C.CITATION_CLEAN_SQL, ["citation_calls"]),
    ("image_select", I.image_select, I.IMAGE_SELECT_SQL, ["image_files"]),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,query,sql,tables", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, duck, scale, name, query, sql, tables):
    folder = data_dir(scale)
    register_views(duck, folder, tables)
    assert_same(rows_of(query(spark, folder)), duck_rows(duck, sql), f"{name}@{scale}", rel=1e-5, abs_=1e-6)


def test_pooling_golden(spark):
    vecs = spark.createDataFrame([(1, 0, [1.0, 2.0]), (1, 1, [3.0, 6.0]), (2, 0, [0.5, 0.5])],
                                 "request_id bigint, sentence_no int, vector array<float>")
    from quarry.operators.pooling import mean_pool

    got = sorted((r.request_id, r.n_sentences, list(r.embedding)) for r in mean_pool(vecs, "request_id", "vector").collect())
    assert got == [(1, 2, [2.0, 4.0]), (2, 1, [0.5, 0.5])]


def test_citation_golden(spark):
    # Made-up titles and model completions for the test.
    calls = spark.createDataFrame([(1, "LSTM", " A\nB\t "), (2, "", "\r\n 　"), (3, None, None)],
                                  "call_id bigint, inputs string, raw_output string")
    got = {r.call_id: (r.prompt, r.citation) for r in calls.select(
        "call_id", C.citation_prompt(F.col("inputs")).alias("prompt"),
        C.clean_completion(F.col("raw_output")).alias("citation")).collect()}
    assert got == {1: ("LSTM [START_REF]", "AB"), 2: (" [START_REF]", ""), 3: (None, None)}


def test_citation_generation_strips_prompt_and_specials(spark):
    out = {r.call_id: r.citation for r in C.citation_generation_job(spark, data_dir("sf0.001")).collect()}
    calls = {r.call_id: r.inputs for r in spark.read.parquet(f"{data_dir('sf0.001')}/citation_calls.parquet").collect()}
    assert set(out) == set(calls)
    for cid, text in out.items():
        if calls[cid] is None:
            assert text is None
        else:
            assert "[START_REF]" not in text and "</s>" not in text and "\n" not in text and text == text.strip()


def test_citations_follow_their_title(spark):
    # Made-up titles and completions; one word follows another only once in a thousand.
    rows = [("deep sea", "on whales and waves")] * 500 + [("far stars", "on comets and orbits")] * 499 + [("far stars", "on quasars"), (None, None), ("", "")]
    model = C.count_citation_model(spark.createDataFrame(rows, "inputs string, raw_output string"))
    sea, stars = (model.next_words(f"{title} [START_REF]", "on") for title in ("deep sea", "far stars"))
    assert sea["whales"] > 2 * sea["comets"] and stars["comets"] > 2 * stars["whales"]
    assert all(p > 0 for p in (*sea.values(), *stars.values())) and abs(sum(sea.values()) - 1) < 1e-6
    assert model.generate(["deep sea"]) == model.generate(["deep sea"])
    empty = C.count_citation_model(spark.createDataFrame([("a", None)], "inputs string, raw_output string"))
    assert empty.generate(["deep sea"]) == ["deep sea </s>"]


def test_sentence_embedding_job_matches_local_encoding(spark):
    from quarry.models.standins import HashingSentenceEncoder

    folder = data_dir("sf0.001")
    got = {r.request_id: r.embeddings for r in E.sentence_embedding_job(spark, folder).collect()}
    enc = HashingSentenceEncoder(24)
    for r in spark.read.parquet(f"{folder}/embed_requests.parquet").dropDuplicates(["request_id"]).collect():
        if not r.inputs:
            assert got[r.request_id] is None
        else:
            want = enc.encode(list(r.inputs)).astype(np.float64).mean(axis=0)
            assert np.allclose(np.asarray(got[r.request_id]), want, atol=1e-6)


def _files(spark, scale):
    return spark.read.parquet(f"{data_dir(scale)}/image_files.parquet")


def test_image_normalize_against_numpy(spark):
    files = {r.path: r for r in _files(spark, "sf0.01").collect()}
    got = I.image_normalize(spark, data_dir("sf0.01")).collect()
    selected = [p for p, r in files.items() if p.endswith("JPEG") and r.height > 0]
    assert sorted(r.path for r in got) == sorted(selected)
    mean = np.array([0.485, 0.456, 0.406], dtype=np.float32)[:, None, None]
    std = np.array([0.229, 0.224, 0.225], dtype=np.float32)[:, None, None]
    for r in got:
        f = files[r.path]
        raw = np.frombuffer(f.data, dtype=np.uint8)
        if f.n_channels == 1:
            rgb = np.repeat(raw.reshape(f.height, f.width)[None], 3, axis=0)
        else:
            px = raw.reshape(f.height, f.width, f.n_channels)
            rgb = np.stack([px[:, :, 2], px[:, :, 1], px[:, :, 0]])
        want = ((rgb.astype(np.float32) / np.float32(255.0)) - mean) / std
        assert list(r.shape) == [3, f.height, f.width]
        assert np.array_equal(np.asarray(r.data, dtype=np.float32), want.reshape(-1))


def test_white_image_values():
    white = np.full((2, 3, 3), 255, dtype=np.uint8)
    t = im.normalize_chw(white)
    assert np.allclose(t[:, 0, 0], [2.2489, 2.4286, 2.6400], atol=1e-4)


def test_tensor_export_roundtrip(spark):
    folder = data_dir("sf0.01")
    exported = {r.path: r for r in I.image_tensor_export(spark, folder).collect()}
    direct = {r.path: r for r in I.image_normalize(spark, folder).collect()}
    assert set(exported) == set(direct)
    for p, r in direct.items():
        assert list(exported[p].shape) == list(r.shape)
        assert np.array_equal(np.asarray(exported[p].data, dtype=np.float32), np.asarray(r.data, dtype=np.float32))


def test_augmentation_shapes_and_determinism(spark):
    folder = data_dir("sf0.001")
    a = {r.path: r for r in I.image_augmentation_job(spark, folder, seed=7).collect()}
    b = {r.path: r for r in I.image_augmentation_job(spark, folder, seed=7).collect()}
    assert a and set(a) == set(b)
    for p in a:
        assert list(a[p].shape) == [3, 224, 224]
        assert np.array_equal(np.asarray(a[p].data), np.asarray(b[p].data))


def test_augmentation_steps():
    rng = np.random.default_rng(0)
    img = rng.integers(0, 256, size=(50, 80, 3)).astype(np.float64)
    assert im.resize(img, 224, 224).shape == (224, 224, 3)
    flat = np.full((40, 60, 3), 7.0)
    assert np.allclose(im.resize(flat, 224, 224), 7.0)
    assert np.array_equal(im.rotate_nearest(img, 0.0), img)
    rot = im.rotate_nearest(np.ones((21, 21, 1)), 45.0)
    assert rot[10, 10, 0] == 1.0 and rot[0, 0, 0] == 0.0
    grey = im.grey_three_channels(img)
    assert np.allclose(grey[..., 0], grey[..., 2])


def test_resize_against_single_pixels():
    img = np.random.default_rng(3).integers(0, 256, size=(300, 7, 3)).astype(np.uint8)
    got = im.resize(img, 40, 11)
    for y, x in ((0, 0), (17, 5), (39, 10)):
        want, total = np.zeros(3), 0.0
        for i in range(300):
            for j in range(7):
                w = max(0, 1 - abs(i + 0.5 - (y + 0.5) * 7.5) / 7.5) * max(0, 1 - abs(j + 0.5 - (x + 0.5) * 7 / 11))
                want, total = want + w * img[i, j], total + w
        assert np.allclose(got[y, x], want / total)


def test_resize_of_a_large_image_copies_little():
    img = np.zeros((2000, 3000, 3), dtype=np.uint8)
    tracemalloc.start()
    im.resize(img, 224, 224)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * img.nbytes


@pytest.mark.parametrize("height,width", [(224, 224), (100, 200), (1000, 10), (3, 500), (1, 1)])
def test_crops_fit_and_vary(height, width):
    rng = np.random.default_rng(1)
    shares = []
    for _ in range(500):
        rows, columns = im.draw_crop(height, width, rng)
        h, w = rows.stop - rows.start, columns.stop - columns.start
        assert 0 <= rows.start < rows.stop <= height and 0 <= columns.start < columns.stop <= width
        if min(h, w) > 20:
            assert 0.7 < w / h < 1.4
        shares.append(h * w / (height * width))
    if height == width == 224:
        assert min(shares) < 0.12 and max(shares) > 0.95 and 0.5 < np.mean(shares) < 0.58
