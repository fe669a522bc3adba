"""Near-duplicate documents by SimHash: fingerprints that differ in a few bits are linked.

Fingerprints are joined with themselves as a binary trie.  Pairs of nodes are followed
together from the root; a pair's differing bits add up on the way, and it is given up as soon
as they exceed the limit.

To share the work out, each fingerprint is entered in ``bits + 1`` tries, each led by another
block of its bits.  Fingerprints within the limit agree in at least one block, so they meet
below one node of that trie, and each such node can be joined by a different task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from dimflow.llm.common import attach, salt, salts_seen, stored, written_id
from dimflow.llm.components import components

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
_TASK_ROWS = 50_000     # trie entries joined by one task, on average
_NODE_ROWS = 200_000    # entries below one node beyond which it is joined in parts
_OPEN_PAIRS = 200_000   # node pairs followed at a time
_PAIR_SIZE = 32         # node pairs with no more leaf pairs than this are compared directly


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII blanks.  A text with fewer words than a shingle
    is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    spans = list(zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist()))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(spans), 1 << 14):
        raw = b"".join([xxh64_digest(joined[a:b], SEED) for a, b in spans[at:at + (1 << 14)]])
        ones += np.unpackbits(np.frombuffer(raw, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``text_hash`` of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["doc_id", "text_hash"]].assign(fingerprint=[fingerprint(t, width) for t in batch["text"]])

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(written_id(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(text).alias("text_hash"))
    return (rows.mapInPandas(run, "doc_id string, text_hash long, fingerprint long")
            .withColumn("doc_id", F.col("doc_id").cast(kind)))


def _connect(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair; every entry points straight at its group's first entry."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while True:
            up = parent[parent]
            if (up == parent).all():
                break
            parent = up


def join_tries(trie: np.ndarray, code: np.ndarray, limit: int) -> np.ndarray:
    """Group entries of the same trie that are linked by steps of at most ``limit`` bits.

    ``trie`` and the unsigned ``code`` must be sorted together.  Returns the first entry of each
    entry's group.  Node pairs that already belong to one group are not followed further, so
    a dense cluster costs little more than its size.
    """
    n = len(code)
    parent = np.arange(n)
    if n < 2:
        return parent
    next_to = np.flatnonzero((trie[1:] == trie[:-1]) & (np.bitwise_count(code[1:] ^ code[:-1]) <= limit))
    parent = _connect(parent, next_to, next_to + 1)
    ones: dict[int, np.ndarray] = {}
    starts = np.concatenate(([0], np.flatnonzero(trie[1:] != trie[:-1]) + 1))
    ends = np.append(starts[1:], n)
    stack = [(0, np.column_stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        depth, pairs = stack.pop()
        if len(pairs) > _OPEN_PAIRS:
            stack.append((depth, pairs[_OPEN_PAIRS:]))
            pairs = pairs[:_OPEN_PAIRS]
        breaks = np.concatenate(([0], np.cumsum(parent[1:] != parent[:-1])))
        a0, a1, b0, b1, _ = pairs.T
        one_group = ((breaks[a1 - 1] == breaks[a0]) & (breaks[b1 - 1] == breaks[b0]) & (parent[a0] == parent[b0]))
        pairs = pairs[~one_group]
        a0, a1, b0, b1, differ = pairs.T
        few = (a1 - a0) * (b1 - b0) <= _PAIR_SIZE
        if depth == 64:
            few[:] = True  # only equal codes are left below a node
        a, b = _leaf_pairs(pairs[few])
        near = np.bitwise_count(code[a] ^ code[b]) <= limit
        parent = _connect(parent, a[near], b[near])
        if few.all():
            continue
        if depth not in ones:
            bit = (code >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.concatenate(([0], np.cumsum(bit.astype(np.int64))))
        a0, a1, b0, b1, differ = pairs[~few].T
        a_cut, b_cut = a1 - (ones[depth][a1] - ones[depth][a0]), b1 - (ones[depth][b1] - ones[depth][b0])
        below = [np.column_stack([a0, a_cut, b0, b_cut, differ]), np.column_stack([a_cut, a1, b_cut, b1, differ]),
                 np.column_stack([a0, a_cut, b_cut, b1, differ + 1])]
        apart = a0 != b0
        below.append(np.column_stack([a_cut, a1, b0, b_cut, differ + 1])[apart])
        below = np.concatenate(below)
        stack.append((depth + 1, below[(below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3])
                                       & (below[:, 4] <= limit)]))
    return parent


def _leaf_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    a0, a1, b0, b1, _ = pairs.T
    wide = b1 - b0
    count = (a1 - a0) * wide
    k = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    wide = np.repeat(wide, count)
    return np.repeat(a0, count) + k // wide, np.repeat(b0, count) + k % wide


def near_links(codes: DataFrame, limit: int = MOST_BITS) -> DataFrame:
    """Edges (a, b) that connect all linked fingerprints, at most one per trie entry.

    ``codes`` holds distinct ``fingerprint`` values and must be stored.
    """
    blocks = limit + 1
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    tries = F.explode(F.array(*[F.struct(
        F.lit(i).alias("trie"),
        F.expr(f"shiftleft(fingerprint, {at}) | shiftrightunsigned(fingerprint, {64 - at})" if at else "fingerprint")
        .alias("code"), F.expr(f"shiftrightunsigned(fingerprint, {64 - end}) & {(1 << end - at) - 1}L").alias("node"))
        for i, (at, end) in enumerate(zip(cuts[:-1], cuts[1:]))]))
    entries = codes.select(F.col("fingerprint").alias("id"), tries.alias("t")).select("id", "t.*")
    # At most blocks * 2^(64 / blocks + 1) nodes, whatever the corpus: small enough to broadcast.
    sizes = entries.groupBy("trie", "node").agg(F.ceil(F.count("*") / _NODE_ROWS).cast("int").alias("parts"))
    entries = entries.join(F.broadcast(sizes), ["trie", "node"])
    # The entries of a large node are dealt into parts, and each pair of parts is joined on its own.
    part = F.pmod(F.xxhash64("code"), F.col("parts")).cast("int")
    entries = entries.withColumn("part", part).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    entries = entries.withColumn("place", F.xxhash64("trie", "node", F.least("part", "other"),
                                                     F.greatest("part", "other")))
    tasks = 1 + codes.count() * blocks // _TASK_ROWS

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        place, code, ids = rows["place"].to_numpy(), rows["code"].to_numpy().view(np.uint64), rows["id"].to_numpy()
        order = np.lexsort((code, place))
        place, code, ids = place[order], code[order], ids[order]
        first = join_tries(place, code, limit)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"a": ids[linked], "b": ids[first[linked]]})

    return (entries.select("place", "code", "id", F.pmod("place", F.lit(tasks)).alias("task"))
            .groupBy("task").applyInPandas(run, "a long, b long"))


def _grouped(docs: DataFrame, doc_id: str, text: str, width: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """All rows with their fingerprints, and all fingerprints with their component and first row.

    Rows are ordered by ``doc_id``, null last, then by text.
    """
    marked = stored(fingerprints(docs, doc_id, text, width).withColumn("salt", salt("doc_id")), "fingerprints")
    row = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")
    codes = stored(marked.groupBy("fingerprint").agg(F.min(row).alias("first"), salts_seen().alias("salts")),
                   "distinct_fingerprints")
    found = components(near_links(codes, limit))
    return marked, codes.join(found, codes["fingerprint"] == found["node"], "left").select(
        "fingerprint", "first", "salts", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                    limit: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Fingerprints link at ``limit`` or fewer differing bits, and a component is all that links
    reach; its id is its smallest ``doc_id``, or null if no row of it has one.  Texts without words
    link like any other.  Repeated rows are returned as often as they come.
    """
    marked, codes = _grouped(docs, doc_id, text, width, limit)
    codes = codes.withColumn("salt", salt("fingerprint"))
    least = codes.groupBy("component").agg(F.min("first")["doc_id"].alias("component_id"), salts_seen().alias("salts"))
    groups = attach(codes.select("fingerprint", "component", "salt", F.col("salts").alias("row_salts")), least,
                    "component").select("fingerprint", "component_id", F.col("row_salts").alias("salts"))
    return attach(marked, groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                         limit: int = MOST_BITS) -> DataFrame:
    """One row of ``docs`` for each component, with all its columns: the one with the smallest ``doc_id``.

    A row without an id stays only if no other row of its component has one.  Different texts
    that share an id are different documents.
    """
    codes = _grouped(docs, doc_id, text, width, limit)[1]
    first = codes.groupBy("component").agg(F.min("first").alias("first"))
    # Ids are wrapped in a struct, so that a missing one equals itself in the join.
    kept = first.select(F.struct("first.doc_id").alias("_row_id"), F.col("first.text_hash").alias("_text_hash"))
    rows = docs.withColumns({"_row_id": F.struct(F.col(doc_id).alias("doc_id")), "_text_hash": F.xxhash64(text)})
    keys = ["_row_id", "_text_hash"]
    return rows.join(kept, keys, "left_semi").dropDuplicates(keys).select(*docs.columns)
