"""Length of benchmark overlaps, and words whose closing marks are encoded apart."""

import os
import random

import numpy as np
import pytest

from quarry.llm import decontaminate
from quarry.llm.decontaminate import benchmark_overlaps
from quarry.llm.token_files import SUBWORD_FILE, _pieces
from quarry.sinks.tables import stage


def test_overlaps_of_any_length(spark):
    rng = random.Random(1)

    def words(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]

    item, chorus = words(300), "la li lu le lo la lam lom".split() * 40
    texts = {1: words(50) + item + words(20), 2: words(500), 3: words(3) + item[100:140] + words(9), 4: item[:20] + ["other"] + item[21:60],
             5: chorus}
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(6, None), (None, " ".join(item[5:30])), (1, " ".join(texts[1]))]
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, " ".join(chorus[:100]))], "item_id int, text string")
    found = benchmark_overlaps(spark.createDataFrame(rows, "doc_id int, text string"), items).collect()
    assert {(r["doc_id"], r["item_id"]): r["words"] for r in found} == {(1, 7): 300, (3, 7): 40, (4, 7): 59, (5, 9): 100, (None, 7): 25}
    assert len(found) == 5


@pytest.mark.parametrize("mark", [",", "!"])
def test_every_letter_before_a_closing_mark(mark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], SUBWORD_FILE)
    words = [f"a{chr(c)}{mark}" for c in range(33, 0x3000) if chr(c).isalnum()]
    flat, lengths = _pieces(path).of(words)
    found = [ids.tolist() for ids in np.split(flat, np.cumsum(lengths)[:-1])]
    assert found == [e.ids for e in Tokenizer.from_file(path).encode_batch(words, add_special_tokens=False)]


def test_a_task_compares_no_passages_while_it_scans_texts(spark, monkeypatch):
    passes = {}

    def noted(df, name):
        passes[name] = df._jdf.queryExecution().executedPlan().toString().count("MapInArrow ")
        return stage(df, name)

    monkeypatch.setattr(decontaminate, "stage", noted)
    texts = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven")], "doc_id int, text string")
    assert benchmark_overlaps(texts, texts.withColumnRenamed("doc_id", "item_id")).count() == 1
    assert len(passes) > 1 and max(passes.values()) == 1
