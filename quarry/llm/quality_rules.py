"""Rules that tell prose from junk, kept as a ledger of failed rules that any policy can be read from.

``ledger`` measures every text once and stores, beside the measurements, one bit for each rule that the text
fails.  A policy is a set of rules; judging by it, comparing two policies or asking what one rule adds are
bit operations on the stored ledger and never read the texts again.

Bits are never given to another rule, so a stored ledger stays readable: new rules go at the end of
``RULES`` and a changed set of rules becomes a new entry of ``POLICIES``.

A null text counts as empty; an empty text fails ``few_words`` alone.  Every row of the input gives one row, repeated rows and
null ids included, and columns beside ``text`` are passed on.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.repeats import in_repeated_passages
from quarry.llm.words import map_slices, record, split_words, sums
from quarry.sources.tables import read_table

#: Words of a passage that counts as repeated when the text holds it twice.
PASSAGE_WORDS = 3
MEASURES = ["n_words", "word_chars", "n_symbols", "n_letters", "n_capitals", "n_letter_words", "n_dup_lines", "dup_line_chars",
            "n_repeat_words"]
#: When a text fails each rule; the place of a rule is its bit.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * dup_line_chars > 3 * word_chars",
    "short_words": "word_chars < 2 * n_words",
    "few_letters": "10 * n_letter_words < 7 * n_words",
    "capitals": "2 * n_capitals > n_letters",
}
#: The rules of each version of the policy.
POLICIES = {
    1: ["few_words", "repeated_words"],
    2: ["few_words", "repeated_words", "symbols", "repeated_lines", "short_words", "few_letters", "capitals"],
}


def _repeated_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each text, how many lines with a word repeat an earlier line, and the characters of those lines."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    text = np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy()))
    numbered = lines.flatten().dictionary_encode()
    with_word = pc.match_substring_regex(numbered.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)
    lengths = pc.utf8_length(numbered.dictionary).to_numpy().astype(np.int64)
    codes = numbered.indices.to_numpy()
    kept = with_word[codes]
    distinct, copies = np.unique(text[kept] * len(with_word) + codes[kept], return_counts=True)
    text, code, copies = distinct // max(len(with_word), 1), distinct % max(len(with_word), 1), copies - 1
    return tuple(np.bincount(text, weights=w, minlength=len(texts)).astype(np.int64) for w in (copies, copies * lengths[code]))


def _measures(texts: pa.Array) -> dict[str, np.ndarray]:
    words, codes, offsets = split_words(texts, lower=False)
    words = pa.array(words, pa.string())

    def total(of_word: pa.Array) -> np.ndarray:
        return sums(of_word.to_numpy(zero_copy_only=False).astype(np.int64)[codes], offsets)

    letters = pc.count_substring_regex(words, r"\pL")
    n_dup_lines, dup_line_chars = _repeated_lines(texts)
    return {"n_words": np.diff(offsets), "word_chars": total(pc.utf8_length(words)),
            "n_symbols": total(pc.count_substring_regex(words, "[#*$%&|<>]")), "n_letters": total(letters),
            "n_capitals": total(pc.count_substring_regex(words, r"\p{Lu}")), "n_letter_words": total(pc.greater(letters, 0)),
            "n_dup_lines": n_dup_lines, "dup_line_chars": dup_line_chars,
            "n_repeat_words": sums(in_repeated_passages(codes, offsets, PASSAGE_WORDS), offsets)}


def mask(rules: list[str]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(texts: DataFrame) -> DataFrame:
    """Replace ``text`` in ``texts`` by ``MEASURES`` and ``failed``, the bits of the rules that it fails.

    The other columns of ``texts`` must not have these names; pack them into one column if they might.
    """
    names = [c for c in texts.columns if c != "text"]
    types = dict(texts.dtypes)

    def run(batch):
        return record({**{c: batch.column(c) for c in names}, **_measures(batch.column("text"))})

    measured = map_slices(texts, run, ", ".join([*(f"`{c}` {types[c]}" for c in names), *(f"{m} bigint" for m in MEASURES)]))
    bits = [F.when(F.expr(fails), F.lit(1 << i)).otherwise(0).cast("bigint") for i, fails in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]))


def fails(policy: int) -> Column:
    """Whether a row of the ledger fails any rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def kept_documents(documents: DataFrame, policy: int = max(POLICIES)) -> DataFrame:
    """The rows of ``documents`` whose text passes every rule of a policy."""
    return ledger(documents.select("text", F.struct(*documents.columns).alias("row"))).filter(~fails(policy)).select("row.*")


def ablations(stored: DataFrame) -> DataFrame:
    """What each rule does in each policy: (policy, rule, n_failed, n_rejected, n_only).

    ``n_failed`` texts fail the rule, ``n_rejected`` fail the policy, and ``n_only`` fail the policy by this
    rule alone, so would be kept without it.  ``stored`` is a ledger; its rows are first counted by their
    bits, of which there are few, whatever the number of texts.
    """
    rules = [(policy, rule, mask([rule]), mask(used)) for policy, used in POLICIES.items() for rule in used]
    by_bits = stored.groupBy("failed").agg(F.count("*").alias("n"))
    each = by_bits.withColumn("r", F.explode(F.array(*(
        F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(b).alias("bit"), F.lit(m).alias("mask")) for p, r, b, m in rules))))
    hit = F.col("failed").bitwiseAND(F.col("r.mask"))

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return each.groupBy("r.policy", "r.rule").agg(
        count(hit.bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"), count(hit != 0).alias("n_rejected"),
        count(hit == F.col("r.bit")).alias("n_only"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements of every document, and whether the first and the latest policy keep it."""
    found = ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", fails(1).alias("base_failed"),
                        (~fails(1) & ~fails(max(POLICIES))).alias("kept"), "failed")
