"""Packing of documents into as few fixed-capacity training sequences as possible.

Which lengths share a sequence depends only on how many pieces have each length, and there
are at most ``capacity`` lengths.  So that small table is planned first: lengths that
exactly fill the gap beside a long piece, alone, as a pair or as three, are used up together, and
what is left goes where it fits best.  The pieces then find their places by number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.common import stored
from dimflow.llm.tokens import map_tokens

CAPACITY = 4096
END_ID = 1
_BUCKET_ROWS = 5_000  # pieces numbered by one task at a time

PIECES = "piece int, start long, length long, ids_crc32 long"


def _exact_fills(count: np.ndarray, capacity: int, most: int):
    """Yield (lengths, times) that fill sequences exactly, and take them from ``count``.

    Up to ``most`` (1 to 3) lengths go beside the longest.

    ``pair_sums`` marks which totals two lengths can make.  Counts only fall, so an entry is
    struck out once it turns out to be used up.
    """
    present = (count > 0).astype(float)
    spectrum = np.fft.rfft(present, 2 * len(present))
    pair_sums = np.fft.irfft(spectrum * spectrum)[:len(present)] > 0.5

    def pair(total: int, beside: tuple) -> tuple | None:
        if total < 2 or not pair_sums[total]:
            return None
        a = np.arange((total + 1) // 2, total)
        left = a[(count[a] > (2 * a == total)) & (count[total - a] > 0)][::-1]
        pair_sums[total] = len(left) > 0
        for large in left:
            found = (int(large), total - int(large))
            if enough(beside + found):
                return found
        return None

    def enough(lengths: tuple) -> bool:
        return all(count[n] >= lengths.count(n) for n in set(lengths))

    def fill(first: int) -> tuple | None:
        gap = capacity - first
        if gap == 0:
            return (first,)
        if enough((first, gap)):
            return first, gap
        if most > 1 and (found := pair(gap, (first,))):
            return (first, *found)
        if most < 3:
            return None
        large = np.arange(gap - 2, 0, -1)
        for a in large[(count[large] > 0) & pair_sums[gap - large]].tolist():
            if enough((first, a)) and (found := pair(gap - a, (first, a))):
                return (first, a, *found)
        return None

    for first in range(capacity, 0, -1):
        while count[first] > 0 and (lengths := fill(first)):
            times = int(min(count[n] // lengths.count(n) for n in set(lengths)))
            for n in lengths:
                count[n] -= times
            yield sorted(lengths, reverse=True), times


def plan_packing(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple]:
    """The plan with the fewest sequences, trying exact fills by up to three, two or one lengths."""
    return min((_plan(lengths, capacity, most) for most in (3, 2, 1)), key=lambda plan: plan[0])[1]


def _plan(lengths: dict[int, int], capacity: int, most: int) -> tuple[int, list[tuple]]:
    """Plan from the number of pieces of each length (1 to ``capacity``).

    Returns the number of sequences and rows (length, first, until, copies, sequence, offset).  Of the pieces of one
    length, numbered from 0, number ``first + k`` is in sequence ``sequence + k // copies``, at
    ``offset + k % copies * length``.  Only the number of different lengths bounds the plan's size.
    """
    count = np.zeros(capacity + 1, np.int64)
    for n, pieces in lengths.items():
        count[n] = pieces
    patterns = [([(n, 1) for n in found], times) for found, times in _exact_fills(count, capacity, most)]

    gaps: list[int] = []                 # of open sequences, in order
    open_by_gap: dict[int, list] = {}

    def put(pattern: list, times: int, gap: int) -> None:
        if times and gap:
            if gap not in open_by_gap:
                open_by_gap[gap] = []
                insort(gaps, gap)
            open_by_gap[gap].append((pattern, times))
        elif times:
            patterns.append((pattern, times))

    for n in range(capacity, 0, -1):
        left = int(count[n])
        while left:
            at = bisect_left(gaps, n)
            gap = gaps[at] if at < len(gaps) else capacity
            pattern, times = open_by_gap[gap].pop() if at < len(gaps) else ([], left)
            if at < len(gaps) and not open_by_gap[gap]:
                del open_by_gap[gap], gaps[at]
            copies = min(gap // n, left)
            used = min(times, left // copies)
            put(pattern + [(n, copies)], used, gap - copies * n)
            if pattern:
                put(pattern, times - used, gap)
            left -= used * copies
    patterns += [group for groups in open_by_gap.values() for group in groups]

    rows, sequence, numbered = [], 0, dict.fromkeys(lengths, 0)
    for pattern, times in patterns:
        offset = 0
        for n, copies in pattern:
            first = numbered[n]
            numbered[n] += times * copies
            rows.append((n, first, numbered[n], copies, sequence, offset))
            offset += n * copies
        sequence += times
    return sequence, rows


def _cut(capacity: int, end_id: int, coder, ids: np.ndarray) -> list[tuple]:
    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
    return [(i, at, len(part), zlib.crc32(part.tobytes()))
            for i, at in enumerate(range(0, len(ids), capacity)) for part in [ids[at:at + capacity]]]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every row of ``pieces`` (``doc_id, piece, length``, more may follow) a place.

    Adds ``sequence_id`` and ``offset``; lengths lie between 1 and ``capacity``.  ``pieces`` must
    be stored, since it is read more than once.  Repeated rows each get their own place.
    """
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    buckets = 1 + sum(lengths.values()) // _BUCKET_ROWS
    spark = pieces.sparkSession
    plan = spark.createDataFrame(plan_packing(lengths, capacity), "length long, first long, until long, copies long, "
                                                                  "sequence long, place long")
    rows = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = rows.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    numbered = (rows.withColumn("number", F.row_number().over(inside) - 1).join(sizes, ["length", "bucket"])
                .withColumn("number", F.col("number") + F.col("before")))
    step = F.col("number") - F.col("first")
    placed = numbered.join(F.broadcast(plan), (numbered["length"] == plan["length"])
                           & F.col("number").between(F.col("first"), F.col("until") - 1)).drop(plan["length"])
    return placed.select(*pieces.columns, (F.col("sequence") + F.floor(step / F.col("copies"))).alias("sequence_id"),
                         (F.col("place") + step % F.col("copies") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID,
                   vocabulary: str | None = None) -> DataFrame:
    """Encode documents, end each with ``end_id``, and pack them into sequences of ``capacity`` tokens.

    Only documents longer than a sequence are cut.  A null or empty text is its end id alone.
    Returns one row per piece: where it starts in its document, its length, a CRC-32 of its
    ids, its sequence and its offset there.
    """
    return pack_pieces(stored(map_tokens(docs, partial(_cut, capacity, end_id), PIECES, vocabulary=vocabulary),
                              "pieces"), capacity)
