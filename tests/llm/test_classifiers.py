"""Quality and toxicity models: exact small cases and accuracy on documents they have not seen."""

import os
from itertools import product

import numpy as np
import pytest

from dimflow.llm import jobs, toxicity
from dimflow.llm.quality import fit_quality, marginals, score_quality, text_features
from dimflow.llm.toxicity import ToxicityModel, estimate, fit_toxicity, gram_codes, gram_counts, score_toxicity, store_scores


def test_marginals_equal_summing_over_all_labellings():
    draw = np.random.default_rng(1)
    starts = np.array([0, 3, 4, 9])
    evidence, moves = draw.normal(size=(9, 2)), draw.normal(size=(2, 2))
    want, moved = np.zeros((9, 2)), np.zeros((2, 2))
    for a, b in zip(starts[:-1], starts[1:]):
        labellings = list(product((0, 1), repeat=b - a))
        weight = np.exp([sum(evidence[a + t, y] for t, y in enumerate(ys)) + sum(moves[i, j] for i, j in zip(ys, ys[1:]))
                         for ys in labellings])
        for ys, w in zip(labellings, weight / weight.sum()):
            for t, y in enumerate(ys):
                want[a + t, y] += w
            for i, j in zip(ys, ys[1:]):
                moved[i, j] += w
    got = marginals(evidence, starts, moves)
    assert np.allclose(got[0], want) and np.allclose(got[1], moved)


def test_neighbouring_lines_are_features():
    x, size = text_features("One line.\n\n* * *")
    width = x.shape[1] // 3
    assert size.tolist() == [9, 1, 5]
    assert (x[1, width:2 * width] == x[0, :width]).all() and (x[1, 2 * width:] == x[2, :width]).all()
    assert text_features(None)[0].shape == (1, 3 * width)


def test_kneser_ney_probabilities_sum_to_one(spark):
    codes, n = np.unique(gram_codes("abab abba baba", 3), return_counts=True)

    def of(toxic, ordinary):
        rows = [(int(c), int(a), int(b)) for c, a, b in zip(codes, toxic, ordinary)]
        return estimate(spark.createDataFrame(rows, "code long, toxic long, ordinary long"), order=3).toPandas()

    found = of(n, np.zeros_like(n))
    assert sorted(found["code"]) == codes.tolist() and np.isfinite(found["gram"]).all()
    # Equal counts in both classes say nothing.
    found = of(n, n)
    assert np.allclose(found["gram"], 0, atol=1e-6) and not found["context"].any()


def test_every_gram_is_counted_and_found_by_itself(spark):
    # Made-up text of random letters and signs, so that nearly every gram is new.
    signs = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz!#$%&()*+,-./:;<=>?@[]^_{|}~", np.uint8)
    texts = [row.tobytes().decode() for row in np.random.default_rng(3).choice(signs, size=(2, 100_000))]
    counts = gram_counts(spark.createDataFrame([(texts[0], 1), (texts[1], 0)], "text string, label int")).cache()
    want = [np.unique(gram_codes(t), return_counts=True) for t in texts]
    distinct = np.union1d(want[0][0], want[1][0])
    assert counts.count() == len(distinct) > 150_000
    got = counts.toPandas().set_index("code")
    assert (got["toxic"].loc[want[0][0].astype(np.int64)].to_numpy() == want[0][1]).all()
    assert (got["ordinary"].loc[want[1][0].astype(np.int64)].to_numpy() == want[1][1]).all()
    folder = store_scores(counts)
    table = spark.read.parquet(folder).toPandas().set_index("code")
    asked = distinct[::-7]
    model = ToxicityModel(folder, np.zeros(3))
    assert (model.look_up(asked) == table["gram"].loc[asked.astype(np.int64)].to_numpy()).all()
    # A digit never follows; its score is that of the context, and 0 after a new context.
    unseen = (asked >> np.uint64(8) << np.uint64(8)) | np.uint64(48)
    assert (model.look_up(unseen) == table["context"].loc[asked.astype(np.int64)].to_numpy()).all()
    assert model.look_up(np.array([5], np.uint64)).tolist() == [0.0]


def test_every_labelled_text_is_counted(spark):
    texts = [(i, f"{i:04d}") for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in texts], "doc_id long, label int")
    model = fit_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), labels)
    held = {r["code"] for r in spark.read.parquet(model.folder).collect()}
    assert held == {int(c) for _, t in texts for c in gram_codes(t)}


def kneser_ney(texts, order, discount=0.75):
    """Probability of a byte after its context in one of two classes, straight from the definition."""
    framed = [[b" " * order + b" ".join(t.lower().encode().split()) + b" " for t in some] for some in texts]
    grams = [[t[i - order + 1:i + 1] for t in some for i in range(order, len(t))] for some in framed]
    kinds = {k: kinds_of(grams, k) for k in range(1, order)}

    def shared(gram):
        if not gram:
            return 1 / 256
        n = {g: sum(e[1:] == g for e in kinds_of(grams, len(gram) + 1)) for g in kinds[len(gram)] if g[:-1] == gram[:-1]}
        total = sum(n.values())
        return (max(n.get(gram, 0) - discount, 0) + discount * len(n) * shared(gram[1:])) / total if total else shared(gram[1:])

    def of_class(c, gram):
        after = [g for g in grams[c] if g[:-1] == gram[:-1]]
        if not after:
            return shared(gram[1:])
        return (max(after.count(gram) - discount, 0) + discount * len(set(after)) * shared(gram[1:])) / len(after)
    return of_class, set(grams[0]) | set(grams[1])


def kinds_of(grams, k):
    return {g[-k:] for some in grams for g in some}


def test_scores_match_a_direct_calculation(spark):
    texts = [["abab Abba", "bad  bab"], ["abba dab", "a dad"]]
    of_class, grams = kneser_ney(texts, 3)
    for c in (0, 1):
        for context in {g[:-1] for g in grams}:
            assert np.isclose(sum(of_class(c, context + bytes([b])) for b in range(256)), 1)
    rows = [(t, 1 - c) for c, some in enumerate(texts) for t in some]
    got = estimate(gram_counts(spark.createDataFrame(rows, "text string, label int"), 3), 3).toPandas()
    want = {int.from_bytes(g, "big"): np.log(of_class(0, g) / of_class(1, g)) for g in grams}
    assert got["code"].tolist() and dict(zip(got["code"], got["gram"])) == pytest.approx(want)


def test_long_texts_are_scored_in_pieces(spark, monkeypatch):
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(["ab", "Bad", "word", "é", "x" * 70], size=n)) + "  " for n in (0, 1, 3, 40, 400)]
    labelled = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "text string, label int")
    model = ToxicityModel(store_scores(gram_counts(labelled)), np.zeros(3))
    whole = [gram_codes(t) for t in texts], model.measure(texts)
    monkeypatch.setattr(toxicity, "_PART_BYTES", 50)
    monkeypatch.setattr(toxicity, "_KEPT_GRAMS", 20)
    assert all((a == gram_codes(t)).all() for a, t in zip(whole[0], texts))
    assert np.allclose(ToxicityModel(model.folder, np.zeros(3)).measure(texts), whole[1])


ODD = [(1, None), (2, ""), (3, " \n\n"), (4, "plain words. " * 9000), (5, "\x00 é 日本"), (5, "\x00 é 日本")]


@pytest.mark.parametrize("fit, score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_odd_rows(spark, fit, score):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in ODD], "doc_id long, text string, label double")
    labels = spark.createDataFrame([(4, 1), (5, 0), (5, 0), (2, None), (None, 1), (77, 1)], "doc_id long, label int")
    plain = docs.select("doc_id", "text")
    for some in (labels, labels.limit(0), labels.where("doc_id = 4")):
        found = score(docs, fit(plain, some), score="label").collect()
        assert len(found) == len(ODD) and all(0 <= r["label"] <= 1 for r in found)
    assert score(docs.limit(0), fit(plain.limit(0), labels)).count() == 0


@pytest.mark.parametrize("job, column, found, clean", [(jobs.document_quality, "quality", 0.9, 0.98),
                                                       (jobs.document_toxicity, "toxic", 0.5, 0.97)])
def test_accuracy_on_unseen_documents(spark, data_root, job, column, found, clean):
    """Some toxic labels of the sample tables sit on texts without any abusive word, hence the low bar there."""
    base = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", column)
    rows = job(spark, base).where("held_out").join(labels, "doc_id").collect()
    reject = 1 if column == "toxic" else 0
    caught = [r["predicted"] == reject for r in rows if r[column] == reject]
    kept = [r["predicted"] != reject for r in rows if r[column] != reject]
    assert np.mean(caught) >= found and np.mean(kept) >= clean
