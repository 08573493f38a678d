"""The rule ledger against a plain reading of its rules, and what policies and ablations make of it."""

import re
from collections import Counter

import pytest

from quarry.llm import quality_rules as rules

PROSE = ("The keeper of the lighthouse wrote down each ship that passed before noon and sent the list to the harbour, where a clerk "
         "compared it with the captains' letters. On quiet days nobody came, so he painted the railing, fed the gulls and read old "
         "almanacs until the lamp had to be lit again for those who were still far out at sea.")
TEXTS = [
    PROSE, None, "", "  \n\t", "Too short.", PROSE.upper(), " | ".join(PROSE.split()), "buy now " * 60,
    "\n".join([PROSE] + ["Share this page", " ", "Share this page"] * 30), "\n".join(f"{i} {i * i} {i ** 3} {i + 7}" for i in range(100, 160)),
    " ".join("abcdefghijklmnopqrstuvwxyz" * 3), "<b>&</b> a\x0bb\r\nc a b\nc a b", "word " * 50_000,
]


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_letters": sum(c.isalpha() for w in words for c in w), "n_capitals": sum(c.isupper() for w in words for c in w),
            "n_letter_words": sum(any(c.isalpha() for c in w) for w in words), "n_dup_lines": len(lines) - len(set(lines)),
            "dup_line_chars": sum(map(len, lines)) - sum(map(len, set(lines))), "n_repeat_words": len(repeated)}


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [(i, t, i) for i, t in enumerate(TEXTS)] + [(None, PROSE, 1), (0, PROSE, 0)]
    return rules.ledger(spark.createDataFrame(rows, "doc_id int, text string, extra int")).collect()


def test_measurements(ledger):
    assert len(ledger) == len(TEXTS) + 2
    for row in ledger:
        wanted = plain(PROSE if row["doc_id"] is None else TEXTS[row["doc_id"]])
        assert {m: row[m] for m in rules.MEASURES} == wanted, row


def test_failed_rules(ledger):
    failed = {r["doc_id"]: {name for i, name in enumerate(rules.RULES) if r["failed"] >> i & 1} for r in ledger}
    assert failed[0] == failed[None] == set()
    assert failed[1] == failed[2] == failed[3] == failed[4] == {"few_words"}
    assert failed[5] == {"capitals"} and failed[6] == {"symbols"} | ({"few_letters"} & failed[6])
    assert "repeated_words" in failed[7] and "repeated_lines" in failed[8] and "few_letters" in failed[9] and "short_words" in failed[10]


def test_policies_and_ablations(spark, ledger):
    stored = spark.createDataFrame(ledger)
    counts = {(r["policy"], r["rule"]): (r["n_failed"], r["n_rejected"], r["n_only"]) for r in rules.ablations(stored).collect()}
    for policy, used in rules.POLICIES.items():
        hits = [r["failed"] & rules.mask(used) for r in ledger]
        assert stored.filter(rules.fails(policy)).count() == sum(map(bool, hits))
        for rule in used:
            bit = rules.mask([rule])
            assert counts[policy, rule] == (sum(h & bit > 0 for h in hits), sum(map(bool, hits)), hits.count(bit))
    assert rules.ablations(stored.limit(0)).count() == 0


def test_kept_rows_keep_their_columns(spark):
    documents = spark.createDataFrame([(1, PROSE, 2, "x"), (2, "short", 0, "y"), (None, None, None, None)], "doc_id int, text string, n_words int, row string")
    kept = rules.kept_documents(documents)
    assert kept.columns == documents.columns and [tuple(r) for r in kept.collect()] == [(1, PROSE, 2, "x")]
    assert rules.kept_documents(documents.limit(0)).count() == 0
