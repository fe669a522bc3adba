"""Frequent words with their token ids, as a minimal acyclic transducer.

Words that end alike share their last states.  Each arc carries how many words come before
it in sorted order, so the sum along a word's path is its number, which points at its ids.
The automaton is one flat array in a file: Spark hands the file to every executor, whose
Python workers map it into memory and share its pages.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.bpe import Encoder
from dimflow.llm.common import stored

LEXICON_WORDS = 1 << 16


def frequent_words(docs: DataFrame, text: str = "text", k: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words made of letters, over all texts: ``k`` at most, in alphabetical order.

    Words are taken by steps of frequency, each about a tenth lower than the one before, as long as a
    whole step fits.  So the driver gets one small table of steps and then the chosen words.
    """
    words = docs.select(F.explode(F.split(F.lower(F.col(text)), r"\s+")).alias("word"))
    counts = words.groupBy("word").count().where(F.col("word").rlike(r"^\p{L}+$"))
    counts = stored(counts.select("word", F.floor(F.log2("count") * 8).alias("step")), "word_counts")
    left, lowest = k, None
    for row in sorted(counts.groupBy("step").count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        lowest = row["step"]
    return [] if lowest is None else sorted(r["word"] for r in counts.where(F.col("step") >= lowest).collect())


@dataclass
class Lexicon:
    """Arrays of the transducer; ``arcs`` holds ``state << 8 | byte`` in order."""

    arcs: np.ndarray
    target: np.ndarray
    output: np.ndarray
    final: np.ndarray
    first: np.ndarray     # where each word's ids start, one more at the end
    ids: np.ndarray

    def find(self, words: list[bytes], size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the words the lexicon holds, all their ids in a row, and how many each has.

        All words walk side by side, one byte per step; a word leaves when it has no arc.
        """
        none = np.zeros(0, np.int64)
        rows = np.flatnonzero(size > 0)
        if not len(self.arcs) or not len(rows):
            return none, none, none
        raw = np.frombuffer(b"".join(words), np.uint8)
        start = (np.cumsum(size) - size)[rows]
        left, state, number = size[rows], np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        found, numbers, step = [], [], 0
        while len(rows):
            key = state << 8 | raw[start + step]
            at = np.minimum(np.searchsorted(self.arcs, key), len(self.arcs) - 1)
            on = self.arcs[at] == key
            rows, start, left, at = rows[on], start[on], left[on], at[on]
            state, number = self.target[at], number[on] + self.output[at]
            step += 1
            ended = left == step
            hit = ended & (self.final[state] == 1)
            found.append(rows[hit])
            numbers.append(number[hit])
            on = ~ended
            rows, start, left, state, number = rows[on], start[on], left[on], state[on], number[on]
        found, numbers = np.concatenate(found), np.concatenate(numbers)
        count = self.first[numbers + 1] - self.first[numbers]
        at = np.repeat(self.first[numbers] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        return found, self.ids[at], count

    def save(self, path: str) -> None:
        parts = [self.arcs, self.target, self.output, self.final, self.first, self.ids]
        np.save(path, np.concatenate([[len(p) for p in parts], *parts]).astype(np.int64))

    @staticmethod
    def load(path: str) -> Lexicon:
        """Map a saved lexicon into memory."""
        flat = np.load(path, mmap_mode="r")
        cuts = np.cumsum(np.concatenate(([6], flat[:6])))
        return Lexicon(*(flat[a:b] for a, b in zip(cuts[:-1], cuts[1:])))


def compile_lexicon(words: list[str], encoder: Encoder) -> Lexicon:
    """Build the transducer from distinct words, sharing equal endings as soon as they are complete."""
    words = sorted(w.encode() for w in set(words) if w)
    ids, count = encoder.encode_words(words)
    register: dict[tuple, int] = {}
    nodes: list[tuple] = []            # (final, ((byte, state), ...)) of each complete state
    path: list[list] = [[False, []]]   # the states along the last word, still open

    def close(depth: int, last: bytes) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            node = (final, tuple(arcs))
            if node not in register:
                register[node] = len(nodes)
                nodes.append(node)
            path[-1][1].append((last[len(path) - 1], register[node]))

    last = b""
    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared, last)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(0, last)
    nodes.append((path[0][0], tuple(path[0][1])))

    # States complete before those that lead to them; the start is the last.  Renumber it to 0.
    held = np.zeros(len(nodes), np.int64)
    rows = []
    for state, (final, arcs) in enumerate(nodes):
        before = int(final)
        for byte, target in arcs:
            rows.append(((len(nodes) - 1 - state) << 8 | byte, len(nodes) - 1 - target, before))
            before += int(held[target])
        held[state] = before
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    final = np.array([int(n[0]) for n in nodes[::-1]], np.int64)
    return Lexicon(table[:, 0], table[:, 1], table[:, 2], final, np.concatenate(([0], np.cumsum(count))),
                   ids.astype(np.int64))


def share_lexicon(spark: SparkSession, lexicon: Lexicon) -> str:
    """Give every executor the lexicon's file; returns the name to open it by.

    Executors that join later fetch it from Spark's driver as well.
    """
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    lexicon.save(path)
    spark.sparkContext.addFile(path)
    return name


def open_lexicon(name: str) -> Lexicon:
    return Lexicon.load(SparkFiles.get(name))
