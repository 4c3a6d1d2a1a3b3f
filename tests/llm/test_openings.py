"""The conversations' prefix trie against a plain dictionary of all openings."""

import hashlib
import random

from tidemark.llm import jobs, prefixtrie


def expected_openings(conversations):
    """One row per opening from {conv_id: [(role, text)]}."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children, leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, cs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(cs) - 1) * len(path[-1][1].split()) if path else 0
    return {(min(cs), len(path), min(members[path[:-1]]) if path else None, len(cs), children[path], leaves[path], saved[path],
             hashlib.sha256(",".join(str(c) for c in sorted(cs) if len(conversations[c]) == len(path)).encode()).hexdigest())
            for path, cs in members.items()}


def openings(spark, conversations):
    rows = [(c, t, *turn, "extra") for c, turns in conversations.items() for t, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    got = jobs.conversation_openings(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string"),
                                     spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    return [tuple(r) for r in got.collect()]


def chats():
    # conversations made up for the test
    rng = random.Random(3)
    turn = lambda k: (rng.choice(["user", "assistant"]), " ".join(["word"] * rng.randint(0, 4)) + f" {rng.randint(0, k)}")
    out = {c: [turn(2) for _ in range(rng.randint(0, 5))] for c in range(400)}
    out |= {c: [("user", "hello")] + [turn(300)] for c in range(5000, 5400)}
    out |= {c: [("user", "same"), ("assistant", "always the same")] for c in range(9000, 19000, 7)}
    return out | {70_000: [("user", "on and on")] * 120, 70_001: [("user", "on and on")] * 119 + [("user", "")]}


def test_openings_equal_a_dictionary_of_all(spark):
    conversations = chats()
    expected = expected_openings(conversations)
    got = openings(spark, conversations)
    assert len(got) == len(expected) and set(got) == expected


def test_openings_that_lie_on_borders_between_ranges_add_up(spark, monkeypatch):
    conversations, whole = chats(), prefixtrie.prefix_nodes
    monkeypatch.setattr(prefixtrie, "prefix_nodes", lambda paths: whole(paths, turns_per_tree=60))
    got = openings(spark, conversations)
    expected = expected_openings(conversations)
    assert len(got) == len(expected) and set(got) == expected


def test_radix_tree_holds_every_key_in_all_layouts():
    rng = random.Random(4)
    keys = {bytes(rng.choice(range(r)) for _ in range(n)) for r in (2, 12, 40, 256) for n in (0, 1, 2, 4) for _ in range(700)}
    root = prefixtrie.Branch(b"")
    for key in keys:
        root.insert(key, [key])
    found, below, sizes = [], [(b"", root)], set()
    while below:
        start, node = below.pop()
        sizes.add((len(node.keys), len(node.places)))
        if node.entry:
            found.append((start + node.prefix, *node.entry))
        below += [(start + node.prefix + bytes([byte]), child) for byte, child in node.children()]
        assert all(node.child(byte) is child for byte, child in node.children())
    assert sorted(found) == sorted((k, k) for k in keys)
    assert any(k == p > 4 for k, p in sizes) and any(k == 256 > p for k, p in sizes) and (0, 256) in sizes


def test_odd_turns_and_no_conversations(spark):
    schema = "conv_id long, turn int, role string, text string"
    turns = spark.createDataFrame([(1, 1, "a", "x y"), (1, None, None, None), (2, None, "", ""), (2, None, "", "")], schema)
    rows = {tuple(r)[:7] for r in jobs.conversation_openings(turns).collect()}
    assert rows == {(1, 0, None, 2, 1, 2, 0), (1, 1, 1, 2, 2, 2, 0), (1, 2, 1, 1, 0, 1, 0), (2, 2, 1, 1, 0, 1, 0)}
    assert jobs.conversation_openings(turns.limit(0)).collect() == []
