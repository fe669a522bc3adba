"""Web archives, URL verdicts and nearest neighbours on small rows."""

import base64
import glob
import hashlib
import random
import struct

import numpy as np
import pytest
import zstandard

from dimflow.llm import nearest
from dimflow.llm.nearest import nearest_neighbours
from dimflow.llm.url_filter import automaton, judge_urls, read_vocabulary, readable, rejected
from dimflow.llm.warc import archive_pages, read_archives, write_archives

PAGES = [(1, "http://a.com/x y\n", "<p>one</p>"), (2, None, "<p>one</p>"), (3, "http://b", None), (4, "", ""),
         (5, "u", "été " * 60_000), (6, "u", "\r\n\r\nWARC/1.1\r\n"), (7, "u", "<p>one</p>")]


def pages(spark, rows=PAGES):
    return spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "page_id long, url string, html string, digest string, salt int")


def test_archive_round_trip(spark):
    found = {r["page_id"]: r for r in archive_pages(pages(spark)).collect()}
    first = {}
    for i, _, html in PAGES:
        first.setdefault(html or "", i)
    for i, _, html in PAGES:
        raw = (html or "").encode()
        want = (i, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(),
                "response" if first[html or ""] == i else "revisit", None if first[html or ""] == i else first[html or ""])
        assert tuple(found[i]) == want


def test_small_payloads_are_always_archived_in_full(spark):
    found = archive_pages(pages(spark), least_bytes=11).collect()
    assert {r["record_type"] for r in found} == {"response"} and len(found) == len(PAGES)


def test_archives_open_with_their_own_dictionary(spark, tmp_path):
    rows = [(i, f"http://h/{i}", f"<html><p>page number {i}, much like the others</p></html>") for i in range(400)]
    archives = write_archives(pages(spark, rows).coalesce(1), str(tmp_path))
    assert read_archives(archives).count() == 400
    files = glob.glob(f"{tmp_path}/*.warc.zst")
    assert len(files) == archives.count()
    raw = open(files[0], "rb").read()
    magic, size = struct.unpack("<II", raw[:8])
    assert magic == 0x184D2A5D
    words = zstandard.ZstdCompressionDict(raw[8:8 + size])
    one = zstandard.ZstdDecompressor(dict_data=words).decompressobj().decompress(raw[8 + size:])
    assert one.startswith(b"WARC/1.1\r\n") and one.count(b"WARC/1.1") == 1


@pytest.mark.parametrize("count", [1, 2, 4])
def test_small_archives_have_a_standard_dictionary(spark, tmp_path, count):
    archives = write_archives(pages(spark, PAGES[:count]).coalesce(1), str(tmp_path))
    assert read_archives(archives).count() == count
    for file in glob.glob(f"{tmp_path}/*.warc.zst"):
        assert open(file, "rb").read()[8:12] == struct.pack("<I", 0xEC30A437)


def test_large_and_missing_page_ids(spark):
    big = 2 ** 53 + 1
    rows = [(None, None, "same"), (big, "u", "same"), (big + 2, "u", "same"), (None, "u", "other")]
    found = archive_pages(pages(spark, rows).coalesce(1)).collect()
    got = [(r["page_id"], r["record_type"], r["refers_to"]) for r in found]
    assert sorted(got, key=str) == sorted([(None, "response", None), (None, "response", None), (big, "response", None),
                                           (big + 2, "revisit", big)], key=str)


def test_no_pages(spark):
    assert archive_pages(pages(spark, [])).count() == 0


@pytest.mark.parametrize("url, want", [
    ("http://a.com/porn/1", True), ("http://a.com/popcorn", False), ("http://essex.uk/casinova", False),
    ("http://a.com/casino", False), ("http://casino.com/casino?casino", False), ("http://casino.com/poker", True), ("", False)])
def test_words_in_urls(url, want):
    assert rejected(url, automaton(read_vocabulary())) is want


@pytest.mark.parametrize("url, want", [
    ("http://a.com/free%20porn", True), ("http://a.com/?q=%22porn%22", True), ("http://a.com/%50orn", True),
    ("http://a.com/?to=http%3A%2F%2Fb.com%2Ffree%2520porn", True), ("http://a.com/%C3%A9porn", False),
    ("http://a.com/pop%63orn", False), ("http://a.com/100%25", False), ("http://a.com/%zz%", False)])
def test_escaped_words_in_urls(url, want):
    assert rejected(url, automaton(read_vocabulary())) is want


@pytest.mark.parametrize("url, want", [
    ("http://a.org/free-hot-springs", False), ("http://a.org/cheap/girls-shoes", False),
    ("http://a.org/serial-port/free-driver", False), ("http://a.org/sex-education/free", False),
    ("http://a.org/freeporn", True), ("http://pornhub.org", True), ("http://a.org/sexe-gratuit/nue", True),
    ("http://a.org/Fotos/desnudas_sexo", True), ("http://a.org/%C3%A9rotique/nues", True),
    ("http://a.org/nackte+erotik", True), ("http://a.org/pornichet", False), ("http://a.org/expertsexchange", False),
    ("http://a.org/middlesex/adult", False), ("http://a.org/sex-education/porn", True)])
def test_words_of_several_languages_and_joined_words(url, want):
    assert rejected(url, automaton(read_vocabulary())) is want


def _rejected_word_by_word(url, vocabulary):
    """Each word of the URL is cut into terms in every possible way; phrases are looked for in the whole text."""
    text = "-" + readable(url).strip("-") + "-"
    for phrase in (t for t, weight in vocabulary.items() if weight == "harmless"):
        while f"-{phrase}-" in text:
            text = text.replace(f"-{phrase}-", "-", 1)

    def cuts(word):
        if not word:
            yield []
        for n in range(1, len(word) + 1):
            if word[:n] in vocabulary:
                yield from ([word[:n], *rest] for rest in cuts(word[n:]))
    hits = {term for word in text.split("-") for cut in cuts(word) for term in cut}
    return (any(vocabulary[t] == "strict" for t in hits) or sum(vocabulary[t] == "soft" for t in hits) >= 2)


def test_search_equals_cutting_every_word():
    vocabulary = {"bad": "strict", "ba": "part", "d": "soft", "ab": "soft", "a": "part", "dab": "soft", "b-a": "harmless"}
    draw, terms = random.Random(5), automaton(vocabulary)
    verdicts = []
    for _ in range(5000):
        url = "".join(draw.choice("aabdd-/c") for _ in range(draw.randint(0, 9)))
        if "b-a" in readable(url):
            continue  # a phrase may also lie inside joined words, which the plain search does not cut
        verdicts.append(rejected(url, terms))
        assert verdicts[-1] == _rejected_word_by_word(url, vocabulary), url
    assert sum(verdicts) > 100


def test_own_vocabulary(spark, tmp_path):
    path = tmp_path / "words.csv"
    path.write_text("weight,language,terms\nstrict,en,weeds\nsoft,de,gift kraut\n", encoding="utf-8")
    table = spark.createDataFrame([("http://a.org/weeds",), ("http://a.org/gift/kraut",), ("http://a.org/porn",)], "url string")
    assert [r.verdict for r in judge_urls(table, vocabulary=str(path)).collect()] == ["block", "block", "allow"]
    assert read_vocabulary(str(path), ["en"]) == {"weeds": "strict"}
    path.write_text("weight,language,terms\nbad,en,weeds\n", encoding="utf-8")
    with pytest.raises(ValueError):
        read_vocabulary(str(path))


def test_escapes_stay_in_host_and_path(spark):
    table = spark.createDataFrame([("http://a.com/Free%20porn?q=%22",)], "url string")
    assert [tuple(r) for r in judge_urls(table).collect()] == [
        ("http://a.com/Free%20porn?q=%22", "a.com", "/Free%20porn", None, "block")]


def test_host_rules(spark):
    rules = [("com", "/", "allow"), ("bad.com", "/en/", "block"), ("www.bad.com", "/en/", "allow")]
    rows = [("http://WWW.Bad.com/en/x?q=/a", "www.bad.com", "/en/x", "www.bad.com/en/", "allow"),
            ("https://m.bad.com/en/#a", "m.bad.com", "/en/", "bad.com/en/", "block"),
            ("http://notbad.com/en/porn", "notbad.com", "/en/porn", "com/", "allow"),
            ("http://bad.com", "bad.com", "", None, "allow"), ("http://x.org?porn", "x.org", "", None, "block"),
            ("bad.com/en/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow")]
    table = spark.createDataFrame([(r[0], "old", i) for i, r in enumerate(rows)], "url string, host string, page_id long")
    found = sorted(judge_urls(table, rules).collect(), key=lambda r: r["page_id"])
    assert [(r["url"], r["host"], r["path"], r["rule"], r["verdict"]) for r in found] == rows


def brute(vectors, every, k):
    good = {i: np.array(v, float) for i, v in vectors
            if v and None not in v and np.isfinite(v).all() and np.any(np.array(v, float) != 0)}
    out = []
    for q, x in good.items():
        if q % every == 0:
            far = sorted((float(np.sqrt(((y - x) ** 2).sum())), i) for i, y in good.items() if i != q)[:k]
            out += [(q, n, i, d) for n, (d, i) in enumerate(far, 1)]
    return sorted(out)


def test_few_vectors_give_all_neighbours(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, None), (4, [1.0, None]), (5, [float("nan"), 1.0]),
            (6, [float("inf"), 1.0]), (7, [3.0, 4.0]), (8, []), (100, [1.0, 0.0]), (9, [1.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, leaf int")
    found = sorted(tuple(r) for r in nearest_neighbours(table).collect())
    assert found == brute(rows, 100, 10)
    assert nearest_neighbours(table.where("vec_id in (2, 3)")).count() == 0


def test_vectors_of_other_lengths_are_searched_apart(spark):
    # Made up: the first vector is cut short, and a few come from a model with fewer dimensions.
    draw = np.random.default_rng(2)
    sizes = {0: 1} | {i: 3 for i in range(1, 60)} | {i: 2 for i in range(60, 75)}
    rows = [(i, draw.normal(size=n).tolist()) for i, n in sizes.items()]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), every=10).collect()
    want = [r for n in (1, 2, 3) for r in brute([v for v in rows if len(v[1]) == n], 10, 10)]
    assert sorted(tuple(r) for r in found) == sorted(want)


def test_rarer_lengths_are_searched_by_a_tree_as_well(spark, monkeypatch):
    draw = np.random.default_rng(8)
    rows = [(i, draw.normal(size=3 if i % 3 else 2).tolist()) for i in range(3000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")

    def search():
        return {(r[0], r[2]) for r in nearest_neighbours(table, every=20).collect()}

    want = {(q, i) for n in (2, 3) for q, _, i, _ in brute([r for r in rows if len(r[1]) == n], 20, 10)}
    in_a_task = search()
    monkeypatch.setattr(nearest, "_PART_ROWS", 500)  # both lengths are now spread over tasks
    for found in (in_a_task, search()):
        assert len(found) == len(want) and 0.9 * len(want) <= len(found & want) < len(want)


def test_recall_of_the_tree(spark):
    draw = np.random.default_rng(4)
    x = (draw.normal(size=(12, 16))[draw.integers(12, size=3000)] * 2 + draw.normal(size=(3000, 16))).astype(np.float32)
    x[500:900] = x[500]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = {(r[0], r[2]): r[3] for r in
             nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), every=20).collect()}
    want = {(q, i): d for q, _, i, d in brute(rows, 20, 10)}
    assert len(found) == len(want)
    assert len(found.keys() & want.keys()) >= 0.9 * len(want)
    assert all(found[p] == want[p] for p in found.keys() & want.keys())


def test_visits_are_set_by_vectors_the_tree_was_not_fitted_on(spark, monkeypatch):
    fitted, tried = [], []
    fit, compare = nearest.fit_tree, nearest.nearest_by_comparing_all
    monkeypatch.setattr(nearest, "fit_tree", lambda x, *a: fitted.extend(map(tuple, x)) or fit(x, *a))
    monkeypatch.setattr(nearest, "nearest_by_comparing_all",
                        lambda rows, some, k: tried.extend(map(tuple, some["vector"])) or compare(rows, some, k))
    x = np.random.default_rng(5).normal(size=(1200, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert nearest_neighbours(table).count() == 120
    assert len(tried) >= 100 and fitted and not set(tried) & set(fitted)
