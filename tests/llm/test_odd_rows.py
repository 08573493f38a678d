"""Every operator on rows that are null, empty, very long, repeated or carry clashing column names."""

import os

import pytest

from quarry.llm import (decontaminate, language_id, mixing, neighbors, quality, simhash
                        )

SCHEMA = "doc_id bigint, text string, lang string, source string, size string, _id int, key string, score int"
#: Made-up rows.
ROWS = [
    (1, "the cat sat on the mat and looked at the dog for a while", "en", "a", "x", 1, "k", 1),
    (1, "the cat sat on the mat and looked at the dog for a while", "en", "a", "x", 1, "k", 1),
    (2, None, "en", "a", None, None, None, None),
    (3, "", None, None, "", 0, "", 0),
    (4, " \t\n ", "fr", "b", "y", 2, "k", 2),
    (None, "une phrase sans numero de document", "fr", "b", "y", 2, "k", 2),
    (5, "word " * 60_000, "en", None, "z", 3, "k", 3),
    (6, "!!! ... ???", None, "c", "z", 3, "k", 3),
]
LABELS = "doc_id bigint, quality int, toxic int"
ITEMS = "item_id bigint, text string"


@pytest.fixture(params=["rows", "empty"])
def documents(spark, request):
    return spark.createDataFrame(ROWS if request.param == "rows" else [], SCHEMA)


def rows_of(df):
    return len(df.collect())


def test_filters_keep_columns(spark, documents):
    labels = spark.createDataFrame([(1, 1, 0), (5, 0, 1)], LABELS)
    items = spark.createDataFrame([(1, None), (2, ""), (3, "the cat sat on the mat and looked at the dog for a while")], ITEMS)
    kept = decontaminate.without_benchmark_passages(documents, items)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["doc_id"] for r in documents.collect()} - {1}
    distinct = simhash.without_near_duplicates(documents)
    assert distinct.columns == documents.columns
    if documents.count():
        # null, empty and blank texts have the same fingerprint, and the repeated row is its own copy
        assert sorted(r["doc_id"] or 0 for r in distinct.collect()) == [0, 1, 2, 5, 6]
    assert quality.good_documents(documents, labels).columns == documents.columns
    assert mixing.mix_sources(documents).columns == documents.columns
    mixing.mix_sources(documents).collect()


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    vectors = spark.createDataFrame(
        [(0, [1.0, 0.0]), (1, None), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, [1.0, 0.0]),
         (7, [0.0, 1.0]), (8, [1.0]), (None, [1.0, 1.0]), (7, [0.0, 1.0])], "vec_id bigint, vector array<float>")
    usable = neighbors.usable(vectors)
    found = neighbors.nearest(usable, usable.filter("vec_id = 0"))
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 6, 0.0), (0, 2, 7, 2 ** 0.5)]
    assert neighbors.nearest(usable.limit(0), usable.limit(0)).count() == 0
