"""Periodic runs against a search of all stretches."""

import random

import pytest

from dimflow.llm.repeats import find_runs, runs_of, text_runs


def all_runs(words, least_words, least_repeats):
    """Every maximal stretch for every period, kept if no smaller period fits it."""
    found, n = [], len(words)
    for period in range(1, n):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(least_words, least_repeats * period) and not any(
                    all(words[i] == words[i - p] for i in range(start + p, end)) for p in range(1, period)):
                found.append((start, length, period))
            start = max(start + 1, end - period + 1)
    return sorted(set(found))


@pytest.mark.parametrize("least_words,least_repeats", [(2, 2), (6, 3), (24, 3), (5, 2)])
def test_runs_match_a_search_of_all_stretches(least_words, least_repeats):
    rng = random.Random(least_words)
    for _ in range(300):
        words = []
        while len(words) < rng.randint(0, 90):
            part = [rng.randrange(rng.choice([2, 3, 40])) for _ in range(rng.randint(1, 12))]
            words += (part * rng.randint(1, 6))[:rng.randint(1, 60)]
        want = all_runs(words, least_words, least_repeats)
        assert runs_of(words, least_words, least_repeats) == want
        assert text_runs([b"w%d" % w for w in words], least_words, least_repeats) == want


def test_long_periods_and_long_texts():
    words = [b"%d" % i for i in range(5000)]
    assert text_runs(words * 3 + words[:7]) == [(0, 15007, 5000)]
    assert text_runs([b"a"] * 100_000) == [(0, 100_000, 1)]
    assert text_runs(words) == []


def test_collapsed_texts_and_odd_rows(spark):
    song = "row row " + "tra la la " * 9 + "end"
    rows = [(1, song, "x"), (1, song, "x"), (2, None, "y"), (None, " \t", None), (2**60 + 1, "one two " * 30, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()), key=repr)
    once = (1, [(2, 27, 3)], "row row tra la la end")
    assert got == sorted([once, once, (2, [], ""), (None, [], ""), (2**60 + 1, [(0, 30, 1)], "one two")], key=repr)
    assert find_runs(docs.limit(0)).count() == 0
