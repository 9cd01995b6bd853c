"""The trie of conversations against a brute-force version. All conversations are made up."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from tally.llm.prefix_trie import find_close, prefix_trie, turn_keys

SCHEMA = "conv_id long, turn int, role string, text string, depth string"


def brute_force(rows):
    """Every node from all beginnings of all conversations."""
    convs = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        convs[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(ts)) for c, ts in convs.items()}
    nodes = defaultdict(set)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            nodes[path[:d]].add(c)
    out = set()
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in nodes if m)]
        saving = sum((len(nodes[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(members) if paths[c] == node)
        out.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members),
                 sum(1 for n in nodes if n and n[:-1] == node), len(leaves), saving, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def made_up(seed, conversations):
    rng = random.Random(seed)
    rows = []
    for c in range(conversations):
        for turn in range(rng.choice([1, 2, 2, 3, 5, 9])):
            text = rng.choice(["", None, "é", "hello there", "yes", f"only {c}" if turn > 1 else "no"])
            rows.append((c * 7, turn or None, rng.choice(["user", "user", None]), text, "clash"))
    return rows + [(-5, i, "user", "hello there", "clash") for i in range(40)]


@pytest.mark.parametrize("range_turns", [1, 20, 100_000])
def test_nodes_match_brute_force(spark, range_turns):
    rows = made_up(range_turns, 150)
    found = prefix_trie(turn_keys(spark.createDataFrame(rows, SCHEMA).repartition(4)), range_turns).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert set(map(tuple, found)) == brute_force(rows)


def test_copies_repeated_turns_and_conversations_without_turns(spark):
    rows = [(c, 0, "user", "same", "") for c in range(3000)] + [(9, 0, "user", "same", "")]
    convs = turn_keys(spark.createDataFrame(rows, SCHEMA))
    none = spark.createDataFrame([(-1,), (None,)], "conv_id long").selectExpr("conv_id", "array() turns")
    found = {(r.conv_id, r.depth): r for r in prefix_trie(convs.unionByName(none.select("conv_id", none.turns.cast(convs.schema["turns"].dataType).alias("turns"))), 1).collect()}
    assert set(found) == {(-1, 0), (0, 1), (9, 2)}
    assert (found[-1, 0].n_convs, found[-1, 0].ends_sha256) == (3001, hashlib.sha256(b"-1").hexdigest())
    assert found[0, 1].ends_sha256 == hashlib.sha256(",".join(str(c) for c in range(3000) if c != 9).encode()).hexdigest()
    assert (found[0, 1].n_leaves, found[0, 1].saved_tokens, found[9, 2].parent_conv_id) == (1, 2999 * 4, 0)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(turn_keys(spark.createDataFrame([], SCHEMA))).collect() == []


def test_closing_parentheses_are_found():
    rng = np.random.default_rng(2)
    signs, depth = [], 0
    for _ in range(20_000):
        step = 1 if depth == 0 or rng.random() < 0.52 else -1
        depth += step
        signs.append(step)
    signs += [-1] * depth
    stack, close = [], {}
    for place, sign in enumerate(signs):
        if sign == 1:
            stack.append(place)
        else:
            close[stack.pop()] = place
    opens = np.flatnonzero(np.array(signs) == 1)
    assert find_close(np.cumsum(signs), opens).tolist() == [close[i] for i in opens.tolist()]
