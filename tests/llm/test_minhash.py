"""Near-duplicates by shingle sets against a comparison of all pairs."""

import random

from dimflow.llm import minhash
from dimflow.llm.minhash import similar_sets


def shingles(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").replace(
        "\t", " ").replace("\n", " ").split(" ") if w]
    width = min(2, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def all_pairs(rows):
    """(doc_id, set size, smallest linked id) with every pair compared."""
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]) and group[i] != group[j]:
                group = [group[i] if g == group[j] else g for g in group]
    least = {}
    for g, (doc_id, _) in zip(group, rows):
        least[g] = min(least.get(g, doc_id), doc_id)
    return sorted((doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group))


def documents(seed=5):
    rng = random.Random(seed)
    texts = ["", None, " \t\n", "one", "One", "two words", "TWO\twords ", "other Ünit", "other ünit"]
    for _ in range(25):
        words = [rng.choice("abcdefghijklmnop") + str(rng.randrange(60)) for _ in range(rng.randint(2, 300))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(int(len(words) * rng.choice([0, 0.02, 0.05, 0.15]))):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(999)}"
            texts.append(" ".join(copy))
    rng.shuffle(texts)
    return [(i * 7 + 2**50, t) for i, t in enumerate(texts)]


def test_components_match_a_comparison_of_all_pairs(spark, monkeypatch):
    rows = documents()
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, shingles string")
    want = all_pairs(rows)
    assert sorted(tuple(r) for r in similar_sets(df).collect()) == want
    assert len({w[2] for w in want}) < len(want) - 50
    # Crowded regions and clusters are compared in parts.
    monkeypatch.setattr(minhash, "_REGION_ROWS", 3)
    monkeypatch.setattr(minhash, "_CLUSTER_ROWS", 4)
    assert sorted(tuple(r) for r in similar_sets(df).collect()) == want


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(3, "a b c"), (3, "a b c"), (None, "a b c"), (None, "x y"), (4, None), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in similar_sets(df).collect()), key=repr)
    assert got == sorted([(3, 2, 3), (3, 2, 3), (None, 2, 3), (None, 1, None), (4, 0, 4), (None, 0, None)], key=repr)
    assert similar_sets(df.limit(0)).count() == 0


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = b" ".join(b"W%d" % (i % 700) for i in range(5000))
    whole = minhash.shingle_set(text, 2, minhash._WordCodes())
    monkeypatch.setattr(minhash, "_PIECE", 50)
    assert len(whole) == 700 and (minhash.shingle_set(text, 2, minhash._WordCodes()) == whole).all()
