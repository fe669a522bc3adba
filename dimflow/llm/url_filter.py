"""Filtering of web pages by their URL: host rules first, then weighted words in the URL.

An Aho-Corasick automaton finds all terms of the vocabulary in one pass.  One strict term, or several different
soft ones, reject a URL.  A term counts only between boundaries, so a town or a surname that contains one passes.
A boundary is any character but a letter or digit, or the edge of another term, as in ``freeporn`` and ``pornhub``.

The vocabulary is a CSV file with the columns ``weight``, ``language`` and ``terms`` (divided by blanks).  A hyphen in
a term stands for anything between two words.  The weights:

* ``strict`` -- rejects a URL alone;
* ``soft`` -- an ambiguous term, which rejects together with others;
* ``part`` -- an everyday word that weighs nothing but is often written together with the others;
* ``harmless`` -- a phrase in which terms do not count, such as ``sex-education``.
"""

from __future__ import annotations

import csv
import re
import unicodedata
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOCABULARY = str(Path(__file__).with_name("url_words.csv"))
WEIGHTS = ("part", "soft", "strict", "harmless")  # of a term listed twice, the later weight holds
SOFT_HITS = 2

_NESTED = re.compile("%(?:25)+(?=[0-9a-fA-F]{2})")  # an escape that was escaped again, as in a URL inside another
_BETWEEN = re.compile(r"[\W_]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_vocabulary(path: str = VOCABULARY, languages: list[str] | None = None) -> dict[str, str]:
    """Terms and their weights, of all languages or of those named and ``any``."""
    with open(path, encoding="utf-8", newline="") as file:
        rows = [r for r in csv.DictReader(file) if languages is None or r["language"] in ("any", *languages)]
    unknown = {r["weight"] for r in rows} - set(WEIGHTS)
    if unknown:
        raise ValueError(f"{path} has unknown weights {sorted(unknown)}")
    rows.sort(key=lambda r: WEIGHTS.index(r["weight"]))
    return {plain(term): r["weight"] for r in rows for term in r["terms"].split()}


def automaton(vocabulary: dict[str, str]) -> ahocorasick.Automaton:
    """The vocabulary ready for search, each term with its weight."""
    terms = ahocorasick.Automaton()
    for term, weight in vocabulary.items():
        terms.add_word(term, (term, weight))
    terms.make_automaton()
    return terms


def plain(text: str) -> str:
    """Lower-case text without accents, with one hyphen for all that lies between two words."""
    letters = unicodedata.normalize("NFKD", text.lower())
    return _BETWEEN.sub("-", "".join(c for c in letters if not unicodedata.combining(c)))


def readable(url: str) -> str:
    """A URL as :func:`plain` text with its percent escapes decoded, however often they were escaped."""
    return plain(unquote(_NESTED.sub("%", url)))


def terms_between_boundaries(text: str, terms: ahocorasick.Automaton) -> list[tuple[int, int, str, str]]:
    """Start, end, term and weight of the terms in ``text`` that have a boundary on both sides."""
    found = [(end + 1 - len(term), end + 1, term, weight) for end, (term, weight) in terms.iter(text)]
    # Terms come by their end, so all that could lie before one are known when it is reached.
    edges, open_left = set(), []
    for hit in found:
        if hit[0] == 0 or text[hit[0] - 1] == "-" or hit[0] in edges:
            edges.add(hit[1])
            open_left.append(hit)
    edges, both = set(), []
    for hit in sorted(open_left, reverse=True):
        if hit[1] == len(text) or text[hit[1]] == "-" or hit[1] in edges:
            edges.add(hit[0])
            both.append(hit)
    return both


def rejected(url: str, terms: ahocorasick.Automaton, soft_hits: int = SOFT_HITS) -> bool:
    """Whether a URL has one strict term or ``soft_hits`` different soft ones outside harmless phrases."""
    found = terms_between_boundaries(readable(url), terms)
    covered = {i for start, end, _, weight in found if weight == "harmless" for i in range(start, end)}
    counted = {(term, weight) for start, _, term, weight in found if start not in covered}
    return (any(weight == "strict" for _, weight in counted)
            or sum(weight == "soft" for _, weight in counted) >= soft_hits)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = (), url: str = "url",
               vocabulary: str = VOCABULARY, soft_hits: int = SOFT_HITS) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` ("allow" or "block"); clashing columns are replaced.

    ``rules`` are (host, path, verdict).  A rule fits its host and all subdomains where the URL's
    path starts with the rule's, and the longest that fits decides; else the terms in the URL do, and only such URLs
    are searched.  ``vocabulary`` is a file that Spark's driver reads; its terms travel with the tasks.
    A URL that is null or has no ``://`` has an empty host and path, and its words are still judged.
    """
    weights = read_vocabulary(vocabulary)

    @F.pandas_udf("boolean")
    def by_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = automaton(weights)
        for urls in batches:
            yield pd.Series([bool(u) and rejected(u, terms, soft_hits) for u in urls], dtype=bool)

    address = F.coalesce(F.col(url), F.lit(""))
    after = F.when(F.instr(address, "://") > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    parts = pages.withColumn("_url", address).withColumn("_after", after)
    parts = parts.withColumn("host", F.translate(F.regexp_extract("_after", r"^([^/?#]*)", 1), _UPPER, _LOWER))
    parts = parts.withColumn("path", F.regexp_extract("_after", r"^[^/?#]*([^?#]*)", 1))
    rule = verdict = F.lit(None).cast("string")
    for host, path, said in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):  # the longest is asked first
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, said).otherwise(verdict)
    words = F.when(by_words(F.when(verdict.isNull(), F.col("_url"))), "block").otherwise("allow")
    return parts.withColumns({"rule": rule, "verdict": F.coalesce(verdict, words)}).drop("_url", "_after")
