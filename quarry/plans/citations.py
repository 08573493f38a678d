"""Citation generation over ``citation_calls``: prompt, generate, strip, clean.

Prompt building and cleaning are JVM expressions; only generation runs in
Python, in Arrow batches against a per-worker cached model.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import citation_prompt, clean_completion
from quarry.models import cached_model
from quarry.models.ngrams import NextWordModel, count_followers, count_subjects
from quarry.session import ship_package
from quarry.sources.tables import read_table

PROMPTS_PER_CALL = 64


def _calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "citation_calls")


def citation_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """call_id, prompt: the input followed by a space and the reference-start marker."""
    return _calls(spark, folder).select("call_id", citation_prompt(F.col("inputs")).alias("prompt"))


def citation_clean(spark: SparkSession, folder: str) -> DataFrame:
    """call_id, citation: stored completions with line breaks and tabs deleted, then trimmed."""
    return _calls(spark, folder).select("call_id", clean_completion(F.col("raw_output")).alias("citation"))


def strip_prompt_and_specials(full: str, prompt: str, specials: tuple[str, ...]) -> str:
    """The generated continuation: the prompt prefix and special tokens removed."""
    text = full[len(prompt):] if full.startswith(prompt) else full
    for tok in specials:
        text = text.replace(tok, "")
    return text


def _generate_batches(batches: Iterator[pd.DataFrame], loader: Callable, key: str) -> Iterator[pd.DataFrame]:
    model = cached_model(key, loader)
    specials = tuple(getattr(model, "special_tokens", ()))
    for pdf in batches:
        if pdf.empty:
            continue
        prompts = pdf["prompt"].tolist()
        live = [p for p in prompts if p is not None]
        outs = (text for a in range(0, len(live), PROMPTS_PER_CALL) for text in model.generate(live[a:a + PROMPTS_PER_CALL]))
        raw = [None if p is None else strip_prompt_and_specials(next(outs), p, specials) for p in prompts]
        yield pd.DataFrame({"call_id": pdf["call_id"].to_numpy(), "raw_output": raw})


def generate_citations(calls: DataFrame, loader: Callable, loader_key: str) -> DataFrame:
    """call_id, citation for each call (null input gives null citation)."""
    ship_package(calls.sparkSession)
    prompts = calls.select("call_id", citation_prompt(F.col("inputs")).alias("prompt"))
    fn = functools.partial(_generate_batches, loader=loader, key=loader_key)
    generated = prompts.mapInPandas(fn, "call_id bigint, raw_output string")
    return generated.select("call_id", clean_completion(F.col("raw_output")).alias("citation"))


def count_citation_model(calls: DataFrame) -> NextWordModel:
    """The next-word model of the stored completions and the titles they were written for; its size is bounded."""
    texts = calls.select(F.col("inputs").alias("title"), "raw_output")
    return NextWordModel([tuple(r) for r in count_subjects(texts, "title", "raw_output").collect()],
                         [tuple(r) for r in count_followers(texts, "raw_output").collect()])


def citation_generation_job(spark: SparkSession, folder: str) -> DataFrame:
    """A cleaned citation for every call, on the subject of its title."""
    calls = _calls(spark, folder)
    sent = spark.sparkContext.broadcast(count_citation_model(calls))
    return generate_citations(calls, lambda: sent.value, f"next-words-{uuid.uuid4().hex}")


# ---- SQL statement of the result (DuckDB) ---------------------------------------------------------------------

def _whitespace_sql() -> str:
    from quarry.functions.numeric import PYTHON_WHITESPACE

    return " || ".join(f"chr({ord(c)})" for c in PYTHON_WHITESPACE)


CITATION_PROMPTS_SQL = "SELECT call_id, inputs || ' [START_REF]' AS prompt FROM citation_calls"

CITATION_CLEAN_SQL = (
    "SELECT call_id, trim(replace(replace(replace(raw_output, chr(10), ''), chr(9), ''), chr(13), ''), "
    + _whitespace_sql() + ") AS citation FROM citation_calls")
