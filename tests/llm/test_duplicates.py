"""Exact and near duplicates against brute-force versions on small rows."""

import hashlib
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dimflow.llm.components import components
from dimflow.llm.exact_dedup import drop_duplicates, mark_duplicates
from dimflow.llm.simhash import drop_near_duplicates, fingerprint, join_tries, near_duplicates

SCHEMA = "doc_id long, text string, source string, salt int, digest string"
LONG = "word " * 40_000
TEXTS = [(1, "same text"), (2, "same text"), (3, None), (4, ""), (5, " "), (6, "Same text"), (7, LONG), (8, LONG),
         (9, "same text"), (10, "same text "), (11, "é"), (12, "é")]


def docs(spark, rows=TEXTS):
    return spark.createDataFrame([(i, t, "s", 3, "x") for i, t in rows], SCHEMA)


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    return {(i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]),
             hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows}


def test_mark_duplicates(spark):
    found = mark_duplicates(docs(spark)).collect()
    assert len(found) == len(TEXTS)
    assert {tuple(r) for r in found} == expected(TEXTS)


def test_texts_with_one_digest_are_told_apart(spark):
    found = mark_duplicates(docs(spark), digest=lambda text: F.length(text).cast("string")).collect()
    assert {tuple(r)[:4] for r in found} == {r[:4] for r in expected(TEXTS)}


def test_drop_duplicates_keeps_whole_rows(spark):
    rows = TEXTS + [(9, "same text"), (7, "other")]
    kept = drop_duplicates(docs(spark, rows))
    assert kept.columns == ["doc_id", "text", "source", "salt", "digest"]
    got = sorted((r["doc_id"], r["text"] or "") for r in kept.collect())
    largest = {}
    for i, t in rows:
        largest[t or ""] = max(i, largest.get(t or "", 0))
    assert got == sorted((i, t) for t, i in largest.items())


@pytest.mark.parametrize("job", [mark_duplicates, drop_duplicates, near_duplicates, drop_near_duplicates])
def test_empty_table(spark, job):
    assert job(docs(spark, [])).count() == 0


def reference_fingerprint(text, width=4):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + width]), seed=42) for i in range(len(words) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \n", "one", "Two Words", "A b c d", "a b c d e f\tg\x0bh  i", "É é É é É",
                                  "a b c", "x " * 70_000])
def test_fingerprint(text):
    assert fingerprint(text) % (1 << 64) == reference_fingerprint(text)


def brute_components(rows, limit=4):
    codes = [(i, reference_fingerprint(t)) for i, t in rows]
    parent = {i: i for i, _ in codes}
    moved = True
    while moved:
        moved = False
        for i, a in codes:
            for j, b in codes:
                if (a ^ b).bit_count() <= limit and parent[j] < parent[i]:
                    parent[i], moved = parent[j], True
    return parent


def test_near_duplicates(spark):
    draw = random.Random(5)
    base = [[draw.choice("abcdefghijklmnop") * 3 + str(draw.randrange(50)) for _ in range(400)] for _ in range(6)]
    rows = [(100, None), (101, ""), (102, "short"), (103, "SHORT")]
    for i in range(60):
        words = list(draw.choice(base))
        for _ in range(draw.randrange(4)):
            words[draw.randrange(400)] = "changed"
        rows.append((i, " ".join(words)))
    found = near_duplicates(docs(spark, rows)).collect()
    want = brute_components(rows)
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    assert any(i != c for i, c in want.items() if i < 60)
    kept = drop_near_duplicates(docs(spark, rows + rows[:5]))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({c for c in want.values()})


def test_near_duplicates_keep_documents_without_an_id_or_with_a_shared_one(spark):
    big = 2 ** 53 + 1
    rows = [(None, "a text whose id is missing"), (None, "a text whose id is missing"), (5, "one text of five"),
            (5, "quite another text of the same id"), (big, "copied words"), (None, "copied words")]
    found = near_duplicates(docs(spark, rows)).collect()
    assert sorted(((r["doc_id"], r["component_id"]) for r in found), key=str) == sorted(
        [(None, None), (None, None), (5, 5), (5, 5), (big, big), (None, big)], key=str)
    kept = [(r["doc_id"], r["text"]) for r in drop_near_duplicates(docs(spark, rows)).collect()]
    assert sorted(kept, key=str) == sorted([rows[0], rows[2], rows[3], rows[4]], key=str)


def test_trie_join_equals_comparing_all_pairs():
    draw = np.random.default_rng(3)
    code = [draw.integers(0, 1 << 63) for _ in range(60)]
    for _ in range(240):
        code.append(int(code[draw.integers(len(code))]) ^ 1 << int(draw.integers(64)) ^ 1 << int(draw.integers(64)))
    code = np.sort(np.array([int(c) % (1 << 64) for c in code], np.uint64))
    for limit in (0, 1, 4):
        group = np.arange(len(code))
        while True:
            new = np.array([group[np.bitwise_count(code ^ c) <= limit].min() for c in code])
            if (new == group).all():
                break
            group = new
        assert (join_tries(np.zeros(len(code), int), code, limit) == group).all()


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = components(spark.createDataFrame(edges + [(None, 5), (5, None)], "a long, b long")).collect()
    want = {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert len(found) == len(want) and {r["node"]: r["component"] for r in found} == want
