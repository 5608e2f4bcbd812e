"""The trie of a few made-up conversations against a plain Python version."""

import hashlib
from collections import Counter, defaultdict

from arribo.llm import prefix_trie

# Invented turns: long and short conversations with a common beginning, copies,
# ties, nulls, a repeated row, a conversation of one turn, and one without an id.
DEEP = [(c, t, "user" if t % 2 else "assistant", f"turn {t if t < 70 else (c, t)} of many")
        for c in (5, 6, 1 << 40) for t in range(75)]
TURNS = DEEP + [
    (1, 0, "user", "hello there"), (1, 1, "assistant", "hello"), (2, 0, "user", "hello there"),
    (2, 1, "assistant", "hello"), (2, 2, "user", "bye now"), (3, None, "user", None), (3, None, None, "x y"),
    (3, 4, "user", "b"), (3, 4, "user", "a"), (3, 4, "user", "a"), (4, 9, "user", ""), (None, 0, "user", "nobody"),
    (7, 0, "us", "erhello there")]


def plain_trie(turns, others=()):
    talks = defaultdict(list, {c: [] for c in others})
    for c, t, role, text in turns:
        if c is not None:
            talks[c].append((t is not None, t or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in talks.items()}
    members = defaultdict(list)
    for c in sorted(talks):
        for depth in range(len(talks[c]) + 1):
            members[talks[c][:depth]].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].split()) if node else 0
    return sorted((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(str(c) for c in ids if talks[c] == node).encode()).hexdigest())
                  for node, ids in members.items())


def built(spark, turns, others=None):
    schema = "conv_id long, turn long, role string, text string, depth int"
    others = None if others is None else spark.createDataFrame([(c,) for c in others], "conv_id long")
    rows = prefix_trie.build(spark.createDataFrame([(*t, 1) for t in turns], schema), others).collect()
    return sorted(map(tuple, rows), key=lambda r: r[:2])


def test_trie_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE_BITS", 3)
    assert built(spark, TURNS, [1, 8, None, 9]) == plain_trie(TURNS, [8, 9])


def test_no_conversations(spark):
    assert built(spark, []) == []
    assert built(spark, [], [3]) == plain_trie([], [3])
