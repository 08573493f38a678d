"""The Merkle manifest against a version that builds the whole tree in memory."""

from hashlib import sha256

import pytest

from quarry.llm import manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars int, text string, arrived string, place int, tree string"


def h(text):
    return sha256(text.encode()).hexdigest()


def leaf(row, text):
    fields = [row[0], row[1], row[2], row[3], text]
    return h("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def plain_tree(leaves, width):
    """(top, siblings of each leaf as (left, right) per level)"""
    beside = [[] for _ in leaves]
    nodes, under = leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        for i, below in enumerate(under):
            run = i - i % width
            for k in below:
                beside[k].append(("".join(nodes[run:i]), "".join(nodes[i + 1:run + width])))
        nodes = [h("".join(nodes[i:i + width])) for i in range(0, len(nodes), width)]
        under = [sum(under[i:i + width], []) for i in range(0, len(under), width)]
    return nodes[0], beside


def plain_proofs(rows, width=16):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))) for s in sources}
    tops = {s: plain_tree([leaf(r, r[4]) for r in trees[s]], width) for s in sources}
    root, above = plain_tree([tops[s][0] for s in sources], width)
    found = []
    for s, up in zip(sources, above):
        for r, beside in zip(trees[s], tops[s][1]):
            path, node = beside + up, leaf(r, r[5])
            for left, right in path:
                node = h(left + node + right)
            found.append((r[0], leaf(r, r[4]), tops[s][0], root, h("".join(a + b for a, b in path)), node, node == root))
    return found


def made_up_rows(n):
    rows = [(i * 7 % 1_000_003, "hot" if i % 3 else f"site{i % 41}é", "en", i, f"Text {i}", f"Text {i}" if i % 5 else f"text {i}", i, "x")
            for i in range(n)]
    return rows + [(5, None, None, None, None, None, None, None), (6, None, None, None, "", "", 0, ""), (6, None, None, None, "", "", 0, ""),
                   (None, "hot", "en", 3, "No id", "no id", 0, ""), (9, "alone", "en", 1, "A", "a", 0, "")]


@pytest.mark.parametrize("n", [0, 60, 7_000])
def test_proofs(spark, n):
    rows = made_up_rows(n)
    found = manifest.delivered_rows(spark.createDataFrame(rows, SCHEMA), "arrived").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, plain_proofs(rows)))


def test_versions_share_all_other_nodes(spark):
    rows = made_up_rows(5_000)
    found = manifest.prove_rows(spark.createDataFrame(rows, SCHEMA), "arrived")
    changed = found.filter("leaf is not null and copied is not null").collect()
    assert len(changed) == sum(leaf(r, r[4]) != leaf(r, r[5]) for r in rows)
    assert all(r["copied"][-1] == r["folded_root"] != r["root"] and len(r["copied"]) <= 6 for r in changed)
    assert not set(changed[0]["copied"]) & set(changed[1]["copied"])


@pytest.mark.parametrize("rows", [[], [(1, "a", "en", 1, "A", "A", 0, "")]])
def test_smallest_tables(spark, rows):
    found = manifest.delivered_rows(spark.createDataFrame(rows, SCHEMA), "arrived").collect()
    assert [tuple(r) for r in found] == [(1, leaf(r, "A"), leaf(r, "A"), leaf(r, "A"), h(""), leaf(r, "A"), True) for r in rows]
