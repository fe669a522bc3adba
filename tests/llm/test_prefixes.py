"""The prefix tree against a plain grouping of all prefixes.  All conversations are made up for the test."""

import random
from collections import defaultdict

import pytest

from dimflow.llm.prefixes import conversation_tree

KIND = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def plain_tree(convs):
    """{first turns: (conv_id, depth, parent, convs, children, leaves, saved, ids of those that end here)}"""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in convs:
        turns = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
        ends[turns].append(conv_id)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    leaf = {p for p in members if len(below[p]) == 1}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else None, len(m),
                   sum(len(q) == len(p) + 1 for q in below[p]), sum(q in leaf for q in below[p]),
                   sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[p] if q), sorted(ends[p]))
                  for p, m in members.items())


def found_tree(nodes, ends):
    ids = defaultdict(list)
    for r in ends.collect():
        ids[r["ending"]].append(r["conv_id"])
    return sorted((*r[:7], sorted(ids[r["ending"]])) for r in nodes.collect())


@pytest.mark.parametrize("container_turns", [1_000_000, 40, 3])
def test_tree_matches_a_grouping_of_all_prefixes(spark, container_turns):
    rng = random.Random(7)
    texts = ["", None, "hi", "héllo", "x" * 50]
    convs = [(i * 3 + 2**40, [(rng.choice(["user", "bot", None]), rng.choice(texts)) for _ in range(rng.randint(0, 5))])
             for i in range(150)]
    convs += [(i, [("user", "hi"), ("bot", "same")]) for i in range(40)] + [(900, None), (901, [("user", "hi")])]
    rng.shuffle(convs)
    df = spark.createDataFrame([(*c, "extra") for c in convs], KIND)
    assert found_tree(*conversation_tree(df, container_turns=container_turns)) == plain_tree(convs)


def test_rows_without_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(None, [("user", "hi")], None), (5, None, None), (5, None, None)], KIND)
    assert found_tree(*conversation_tree(df)) == [(5, 0, None, 2, 0, 1, 0, [5, 5])]
    nodes, ends = conversation_tree(df.limit(0))
    assert nodes.count() == ends.count() == 0
