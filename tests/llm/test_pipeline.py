"""Documents of every kind followed through all stages.  All texts are made up for the test."""

import random

import corpus_pipeline


def words(rng, n):
    return ["".join(rng.choice(["ka", "lo", "mi", "ren", "su", "tav", "o", "el"]) for _ in range(rng.randint(1, 4)))
            for _ in range(n)]


def prose(rng, n=400, insult=None):
    """Sentences on lines of their own; with ``insult`` every other sentence holds that word."""
    lines = []
    for i in range(n // 10):
        line = words(rng, 10)
        if insult and i % 2:
            line[rng.randrange(10)] = insult
        lines.append(" ".join(line).capitalize() + ".")
    return "\n".join(lines)


def junk(rng):
    return "\n".join(rng.choice(["| | |", "$$$ 404 $$$", "menu > login > help", "{{x}} ### [0]", "*** *** 77 %%"])
                     for _ in range(40))


def test_planted_documents_end_where_they_should(spark, tmp_path):
    rng = random.Random(11)
    kinds = {"clean": [prose(rng) for _ in range(120)], "toxic": [prose(rng, insult="zzgrukh") for _ in range(60)],
             "junk": [junk(rng) for _ in range(60)]}
    copied, altered = prose(rng, 600), prose(rng, 2000)
    kinds |= {"copy": [copied] * 5, "near copy": [altered, altered + " Elka.", altered + " Sumi tav."]}
    rows = [(kind, text) for kind, texts in kinds.items() for text in texts]
    rng.shuffle(rows)
    kind_of = {i: kind for i, (kind, _) in enumerate(rows)}
    docs = [(i, text, "xx", "made-up", len(text)) for i, (_, text) in enumerate(rows)]
    labels = [(i, int(kind != "junk"), int(kind == "toxic")) for i, kind in kind_of.items() if "copy" not in kind]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {kind: {r.doc_id for r in packed if kind_of[r.doc_id] == kind} for kind in kinds}
    assert not left["toxic"] and not left["junk"]
    assert left["clean"] == {i for i, kind in kind_of.items() if kind == "clean"}
    assert len(left["copy"]) == 1 and len(left["near copy"]) == 1
    # Pieces fill their sequences without gaps or overlaps.
    filled = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 4096


def test_stages_keep_the_columns_of_documents(spark, tmp_path):
    docs = spark.createDataFrame([(1, "Some words here.", "xx", "made-up", 16), (2, None, None, None, None)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
