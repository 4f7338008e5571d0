"""Tries are compared with a dictionary of all prefixes. All turns are made up."""

import hashlib
import random
from collections import defaultdict

from courtline.llm.prefix_trie import (conversation_paths, prefix_ends, prefix_nodes, sorted_ranges,
                                       trie_digests)

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def plain_trie(talks):
    members = defaultdict(list)
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved, ends = (defaultdict(int) for _ in range(4))
    for node, convs in members.items():
        if node:
            children[node[:-1]] += 1
        ends[node] = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted((min(convs), len(node), min(members[node[:-1]]) if node else -1, len(convs),
                   children[node], leaves[node], saved[node],
                   hashlib.sha256(ends[node].encode()).hexdigest()) for node, convs in members.items())


def table(spark, talks):
    rows = [(conv, turn, role, text, "x", 1) for conv, turns in talks.items()
            for turn, (role, text) in enumerate(turns)]
    return (spark.createDataFrame(rows, SCHEMA),
            spark.createDataFrame([(c,) for c in talks], "conv_id long"))


def found(nodes):
    return sorted(tuple(-1 if v is None else v for v in row) for row in nodes.collect())


def some_talks():
    draw = random.Random(5)
    talks = {i: [(draw.choice(["user", "assistant"]), draw.choice(["", "a", "bé😀"]))
                 for _ in range(draw.randrange(7))] for i in range(300)}
    # a third of all are equal, and one is long
    talks |= {i: [("user", "hello"), ("assistant", "hello"), ("user", "bye")] for i in range(300, 450)}
    return talks | {450: [("user", "again")] * 400}


def test_equals_a_dictionary_of_prefixes(spark):
    talks = some_talks()
    assert found(trie_digests(*table(spark, talks))) == plain_trie(talks)


def test_nodes_may_cross_any_number_of_ranges(spark):
    talks = some_talks()
    ranges = sorted_ranges(conversation_paths(*table(spark, talks)), range_conversations=25)
    assert ranges.select("range").distinct().count() > 10
    nodes = prefix_nodes(ranges)
    assert found(nodes.drop("node").select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                                           "n_leaves", "saved_chars")) == [
        row[:-1] for row in plain_trie(talks)]
    ends = nodes.join(prefix_ends(ranges).withColumnRenamed("conv_id", "member"), "node")
    assert {r["member"]: r["depth"] for r in ends.collect()} == {c: len(t) for c, t in talks.items()}


def test_nulls_and_ties(spark):
    rows = [(1, None, "user", "first", "x", 1), (1, 0, None, None, "x", 1), (1, 0, "", "", "x", 1),
            (None, 0, "user", "nobody's", "x", 1), (2, 5, "user", "first", "x", 1)]
    talks = {1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first")]}
    assert found(trie_digests(spark.createDataFrame(rows, SCHEMA))) == plain_trie(talks)


def test_without_turns_or_rows(spark):
    assert found(trie_digests(*table(spark, {3: [], 4: []}))) == plain_trie({3: [], 4: []})
    assert found(trie_digests(spark.createDataFrame([], SCHEMA))) == []
