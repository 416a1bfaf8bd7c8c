import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pricebook.llm import prefix_trie
from pricebook.llm.prefix_trie import build_trie, number_turns

SCHEMA = "conv_id long, turn int, role string, text string"


def trie_by_hand(rows, ids=()):
    """The nodes of the trie, from a dictionary of all prefixes."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: () for c in ids} | {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    members = defaultdict(list)
    for c, own in talks.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(c)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, nodes = {}, {}, set()
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = sum(saved[c] for c in children[p]) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
        ends = ",".join(str(c) for c in sorted(members[p]) if len(talks[c]) == len(p))
        nodes.add((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), leaves[p],
                   saved[p], hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


# Chat turns made up for the test.
SMALL = [
    (1, 1, "user", "hello"), (1, 2, "bot", "hi"), (1, 3, "user", "bye"),
    (2, 1, "user", "hello"), (2, 2, "bot", "hi"), (2, 3, "user", "more"), (2, 4, "bot", "größe"),
    (3, 1, "user", "hello"), (4, None, None, None), (4, 1, "user", "hello"), (4, 1, "user", "hello"),
    (5, 7, "user", ""), (6, 1, "bot", "hello"), (None, 1, "user", "lost"),
]


def test_nodes_equal_a_dictionary_of_prefixes(spark):
    found = build_trie(spark.createDataFrame(SMALL, SCHEMA), spark.createDataFrame([(9,), (10,), (1,)], "conv_id long"))
    rows = found.collect()
    assert {tuple(r) for r in rows} == trie_by_hand(SMALL, (9, 10, 1))
    assert len(rows) == len({tuple(r) for r in rows})


def test_deep_shared_conversations_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "IDS_PER_PIECE", 7)
    rows = [(c, t, "user", f"{t}" if t < c % 40 else f"{c % 7} {t}") for c in range(60) for t in range(c % 3 * 33 + 1)]
    rows += [(c, 1, "user", "the same") for c in range(100, 200)]
    found = build_trie(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert {tuple(r) for r in found.collect()} == trie_by_hand(rows)


def test_no_turns_and_further_columns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert build_trie(none).count() == 0
    assert [tuple(r)[:6] for r in build_trie(none, spark.createDataFrame([(3,)], "conv_id long")).collect()] == [(3, 0, None, 1, 0, 1)]
    clash = spark.createDataFrame(SMALL, SCHEMA).withColumns({c: F.lit("x") for c in ("a", "b", "position", "length", "depth", "node", "_row")})
    assert {tuple(r) for r in build_trie(clash).collect()} == trie_by_hand(SMALL)


@pytest.mark.parametrize("parts", [1, 6])
def test_turns_are_numbered_across_partitions(spark, parts):
    rows = spark.range(0, 900).selectExpr("id % 2 * (id % 7) as conv_id", "900 - id as turn").repartition(parts)
    for conv_id, own in rows.toPandas().groupby("conv_id"):
        got = number_turns(rows, "turn").where(F.col("conv_id") == conv_id).orderBy("position").collect()
        assert [r["turn"] for r in got] == sorted(own["turn"])
        assert [r["position"] for r in got] == list(range(1, len(own) + 1))
        assert {r["length"] for r in got} == {len(own)}
        break
