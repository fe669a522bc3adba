"""Probable duplicates against a comparison of all pairs."""

import random
import unicodedata

from dimflow.functions.positions import with_positions
from dimflow.operators import duplicates
from dimflow.operators.duplicates import probable_duplicates


def plain(*texts):
    text = unicodedata.normalize("NFD", " ".join(texts))
    return " ".join("".join(c for c in text if not unicodedata.combining(c)).lower().split())


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, last + (x != y))
    return row[-1]


def test_matches_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(duplicates, "_BLOCK", 40)
    rng = random.Random(1)
    # Made-up customers; some are registered again with typing errors, accents or other blanks.
    rows = []
    for _ in range(120):
        name, town = rng.choice(["José Þorn", "Ana  Müller", "bo li"]), rng.choice(["Øster", "York"])
        street = f"{rng.randrange(9999)} {rng.choice(['Ash', 'Elm', 'Oak'])} St"
        rows.append((name, street, town))
        for _ in range(rng.choice([0, 0, 1, 2])):
            at = rng.randrange(len(street))
            rows.append((name.upper() + " ", street[:at] + rng.choice(["", "q"]) + street[at + 1:], town))
    rows = [(f"C{i:04}", *r) for i, r in enumerate(rows)] + [("D1", None, "1 Ash St", "York"), (None, "a", "b", "c")]
    got = probable_duplicates(spark.createDataFrame(rows, "id string, name string, street string, town string"), "id",
                              ["name", "street", "town"], neighbours=20)
    texts = [(r[0], plain(*r[1:])) for r in rows[:-2]]
    want = []
    for key, text in texts:
        best = min((edits(text, other), match) for match, other in texts if match != key)
        if best[0] <= 2:
            want.append((key, best[1], best[0]))
    got = [tuple(r) for r in got.collect()]
    assert len(want) > 100 and len(set(got) & set(want)) >= 0.99 * len(want)
    assert {r[0] for r in got} <= {r[0] for r in want}


def test_positions_follow_the_order(spark):
    df = spark.range(1000).selectExpr("id * 7 % 1000 AS v").repartition(7)
    assert all(r.v == r.position for r in with_positions(df, ["v"]).collect())
    assert with_positions(df.limit(0), ["v"]).count() == 0
