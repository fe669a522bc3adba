"""Stretches in which a text repeats itself: the same words again and again with a fixed period.

A run is a stretch of consecutive words that a period fits and that no neighbouring word extends.
Runs are found by a suffix automaton that takes in one word at a time.  Every state remembers
where its words last ended.  The states that a new word ends form a path to the root, which
falls into segments with the same earlier end; a link-cut tree recolours them segment by segment.
Where the distance between the earlier and the new end is no longer than a segment's longest
state, the text repeats itself at that distance, and the state's length says how far back.

The automaton reads only stretches in which every short gram of words occurs again.  Words outside
them cannot be part of a run, so nothing is lost, and ordinary prose costs little.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import written_id

LEAST_WORDS = 24
LEAST_REPEATS = 3
_MIX = np.uint64(0x9E3779B97F4A7C15)


def repetitive_stretches(codes: np.ndarray, width: int, least: int) -> list[tuple[int, int]]:
    """Longest stretches (start, end) of ``least`` or more words whose every gram of ``width`` words recurs in them.

    ``codes`` holds a 64-bit number per word.  Two grams that share a hash can only widen a stretch.
    """
    if len(codes) < least:
        return []
    grams = np.zeros(len(codes) - width + 1, np.uint64)
    for i in range(width):
        grams = (grams ^ codes[i:i + len(grams)]) * _MIX
        grams ^= grams >> np.uint64(29)
    at, stretch = np.arange(len(grams)), np.zeros(len(grams), np.uint64)
    while len(at):
        mixed = grams[at] + stretch * _MIX
        ordered = np.sort(mixed)
        repeated = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(repeated):
            return []
        recurs = repeated[np.minimum(np.searchsorted(repeated, mixed), len(repeated) - 1)] == mixed
        kept, stretch = at[recurs], stretch[recurs]
        apart = (np.diff(kept) > 1) | (stretch[1:] != stretch[:-1])
        first = np.flatnonzero(np.concatenate(([True], apart))[:len(kept)])
        sizes = np.diff(np.append(first, len(kept)))
        long_enough = np.repeat(sizes + width - 1 >= least, sizes)
        settled = len(kept) == len(at) and long_enough.all()
        at, stretch = kept[long_enough], np.repeat(np.arange(len(first), dtype=np.uint64), sizes)[long_enough]
        if settled:
            return [(int(kept[a]), int(kept[a]) + int(size) + width - 1) for a, size in zip(first, sizes)]
    return []


class _LastEnds:
    """Link-cut tree over automaton states in which every state knows where its words last ended.

    States from the root to the one visited last form a splay tree ordered by depth; its root holds
    the end that all of them share.  State 0 stands for none.
    """

    def __init__(self) -> None:
        self.left, self.right, self.up, self.end = (array("i", [0, 0]) for _ in range(4))

    def add(self, above: int) -> None:
        for column, value in ((self.left, 0), (self.right, 0), (self.up, above), (self.end, -1)):
            column.append(value)

    def splay(self, x: int) -> None:
        left, right, up = self.left, self.right, self.up
        while True:
            y = up[x]
            if not y or (left[y] != x and right[y] != x):
                return
            z = up[y]
            if z and (left[z] == y or right[z] == y):
                self.end[x] = self.end[z]
                self._rotate(y if (left[z] == y) == (left[y] == x) else x)
            else:
                self.end[x] = self.end[y]
            self._rotate(x)

    def _rotate(self, x: int) -> None:
        left, right, up = self.left, self.right, self.up
        y = up[x]
        z = up[y]
        if left[y] == x:
            moved = left[y] = right[x]
            right[x] = y
        else:
            moved = right[y] = left[x]
            left[x] = y
        if moved:
            up[moved] = y
        up[y], up[x] = x, z
        if z:
            if left[z] == y:
                left[z] = x
            elif right[z] == y:
                right[z] = x

    def insert_above(self, state: int) -> None:
        """Put the newest state between ``state`` and the one above it; both ended at the same word."""
        new = len(self.up)
        self.splay(state)
        self.add(state)
        above = self.left[new] = self.left[state]
        if above:
            self.up[above] = new
        self.left[state] = new

    def visit(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Let all words of ``state``'s path end at ``end``; gives (deepest state, earlier end) of each segment."""
        right, up, ends = self.right, self.up, self.end
        below, at = 0, state
        while at:
            self.splay(at)
            earlier = ends[at]
            if right[at]:
                ends[right[at]] = earlier
            right[at] = below
            if below:
                yield at, earlier
            below, at = at, up[at]
        ends[below] = end
        self.splay(state)


def runs_of(words: list[int], least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS
            ) -> list[tuple[int, int, int]]:
    """All runs (start, length, smallest period) of a sequence, by start and period.

    A run has at least ``least_words`` words and ``least_repeats`` (2 or more) periods.
    """
    # Most states have one following word, kept in `word` and `to`; the others' are in `more`.
    size, link, word, to, more = array("i", [0, 0]), array("i", [0, 0]), array("i", [-1, -1]), array("i", [0, 0]), {}
    ends, last, found = _LastEnds(), 1, {}
    for at, w in enumerate(words):
        new, p, q = len(size), last, 0
        size.append(at + 1), link.append(0), word.append(-1), to.append(0)
        while p:
            q = to[p] if word[p] == w else more[p].get(w, 0) if p in more else 0
            if q:
                break
            if word[p] < 0:
                word[p], to[p] = w, new
            else:
                more.setdefault(p, {})[w] = new
            p = link[p]
        if not q:
            link[new] = 1
        elif size[q] == size[p] + 1:
            link[new] = q
        ends.add(link[new])
        if not link[new]:
            copy = len(size)
            size.append(size[p] + 1), link.append(link[q]), word.append(word[q]), to.append(to[q])
            if q in more:
                more[copy] = dict(more[q])
            ends.insert_above(q)
            link[q] = link[new] = ends.up[new] = copy
            while p:
                if word[p] == w:
                    if to[p] != q:
                        break
                    to[p] = copy
                elif p in more and more[p].get(w) == q:
                    more[p][w] = copy
                else:
                    break
                p = link[p]
        for state, earlier in ends.visit(new, at):
            period, shared = at - earlier, size[state]
            if shared >= period and shared + period >= max(least_words, least_repeats * period):
                found[at - shared - period + 1, period] = at + 1
        last = new
    return sorted((start, end - start, period) for (start, period), end in found.items())


def text_runs(words: list[bytes], least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS
              ) -> list[tuple[int, int, int]]:
    """Runs of a text's words, as :func:`runs_of` finds them."""
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    # A gram no wider than a run's length less two periods, plus one, occurs again one period on or back.
    width = max(1, least_words - -(-2 * least_words // least_repeats))
    found = []
    for start, end in repetitive_stretches(codes, width, least_words):
        numbers: dict[bytes, int] = {}
        part = [numbers.setdefault(w, len(numbers)) for w in words[start:end]]
        found += [(start + a, length, period) for a, length, period in runs_of(part, least_words, least_repeats)]
    return found


def find_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS,
              least_repeats: int = LEAST_REPEATS) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row of ``docs``.

    Words end at ASCII blanks and are numbered from 0.  ``runs`` lists start, length and smallest period of
    every run of at least ``least_words`` words and ``least_repeats`` (2 or more) periods, by start and period.
    ``collapsed`` is the text with each run cut down to its first period, its words joined by one
    space.  A missing or empty text has no runs and collapses to an empty one.  Rows are treated one
    by one, so repeated rows and ids come back as they are, and other columns play no part.
    """
    if least_repeats < 2:
        raise ValueError("a run needs at least two periods")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, collapsed = [], []
            for raw in batch["text"]:
                words = raw.split() if raw else []
                found = text_runs(words, least_words, least_repeats)
                runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
                if found:
                    stays = np.ones(len(words), bool)
                    for start, length, period in found:
                        stays[start + period:start + length] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                collapsed.append(b" ".join(words))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": runs, "collapsed": collapsed})

    rows = docs.select(written_id(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    found = rows.mapInPandas(run, "doc_id string, runs array<struct<start: long, length: long, period: long>>, "
                                  "collapsed binary")
    return found.select(F.col("doc_id").cast(docs.schema[doc_id].dataType), "runs",
                        F.col("collapsed").cast("string").alias("collapsed"))
