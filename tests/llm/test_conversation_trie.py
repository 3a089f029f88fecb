"""The prefix trie against one built from plain tuples."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from lotlens.llm.conversation_trie import prefix_trie

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    rows = set()
    for path, convs in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(WORD.findall(p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(path))
        rows.add((convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return rows


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Invented turns: shared openings, equal conversations, one very long one, empty turns."""
    draw = random.Random(7)
    turns = [("user", "how do I"), ("user", "how  do\tI"), ("assistant", "how do I"), ("", ""), ("usera", "b"), ("user", "ab")]
    found = {draw.randrange(10**12): draw.choices(turns, [9, 2, 3, 1, 1, 1], k=draw.randrange(6)) for _ in range(300)}
    return found | {7: turns * 20, 8: turns * 20, -5: [], 9: turns * 19}


def test_nodes_match_plain_tuples(spark):
    conversations = made_up_conversations()
    rows = [(c, i if i else None, r or None, t or None, 1, b"") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, b"")], "conv_id long, turn int, role string, text string, depth int, key binary")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    for shard in (3, 4096):
        found = [tuple(r) for r in prefix_trie(turns, ids, shard).collect()]
        assert len(found) == len(set(found))
        assert set(found) == plain_trie(conversations)


def test_order_of_repeated_turns_and_rows_does_not_matter(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "a"), (2, 0, "user", "b"), (2, 0, "user", "a"), (2, 0, "user", "a")]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert sorted((r.conv_id, r.depth, r.n_convs, r.n_children) for r in found) == [(1, 0, 2, 1), (1, 1, 2, 1), (1, 2, 2, 1), (1, 3, 2, 0)]


def test_an_empty_table_has_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
