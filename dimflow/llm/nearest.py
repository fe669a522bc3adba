"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is filed under one of its leaves.  A
query opens nodes from a priority queue, the closest centre first, and so visits leaves in the
order in which they promise neighbours.  How many leaves are enough is measured: for some
vectors outside that sample, which have not drawn a centre towards them, the true neighbours are
found by comparing all, and visits are widened until the wanted share of them lies in the visited leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.common import stored

BRANCHES = 12
LEAF_ROWS = 256          # wanted vectors per leaf
MOST_LEAVES = 4096
SAMPLE = 40_000          # vectors the tree is fitted on, at most
TRIALS = 200             # vectors whose true neighbours set the number of visits, at most
WANTED_RECALL = 0.95
_PART_ROWS = 20_000      # vectors or queries of neighbouring leaves that meet in one task


@dataclass
class Node:
    centre: np.ndarray
    leaf: int = -1
    children: list[Node] = field(default_factory=list)
    centres: np.ndarray | None = None


def _k_means(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        nearest = _nearest(x, centres)
        filled = np.unique(nearest)
        new = np.stack([x[nearest == i].mean(axis=0) for i in filled])
        if len(new) == len(centres) and np.allclose(new, centres):
            break
        centres = new
    return centres, _nearest(x, centres)


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def fit_tree(x: np.ndarray, leaves: int, seed: int = 0) -> tuple[Node, int]:
    """A tree with about ``leaves`` leaves over the sample, and how many it has."""
    rng, count = np.random.default_rng(seed), 0
    wanted = max(1, len(x) // max(leaves, 1))

    def grow(rows: np.ndarray) -> Node:
        nonlocal count
        node = Node(rows.mean(axis=0))
        if len(rows) > 1.5 * wanted and (rows != rows[0]).any():
            k = int(min(BRANCHES, max(2, round(len(rows) / wanted))))
            centres, at = _k_means(rows, k, rng)
            if len(np.unique(at)) > 1:
                node.children = [grow(rows[at == i]) for i in np.unique(at)]
                node.centres = np.stack([c.centre for c in node.children])
                return node
        node.leaf, count = count, count + 1
        return node

    return grow(x), count


def file_under(tree: Node, x: np.ndarray) -> np.ndarray:
    """Leaf of each vector: the closest centre at every level."""
    out = np.zeros(len(x), np.int64)
    todo = [(tree, np.arange(len(x)))]
    while todo:
        node, rows = todo.pop()
        if not node.children:
            out[rows] = node.leaf
            continue
        at = _nearest(x[rows], node.centres)
        todo += [(child, rows[at == i]) for i, child in enumerate(node.children) if (at == i).any()]
    return out


def leaves_by_promise(tree: Node, query: np.ndarray) -> Iterator[int]:
    """Leaves in best-bin-first order."""
    queue, ticket = [(0.0, 0, tree)], 0
    while queue:
        _, _, node = heapq.heappop(queue)
        if not node.children:
            yield node.leaf
            continue
        for far, child in zip(((node.centres - query) ** 2).sum(axis=1).tolist(), node.children):
            ticket += 1
            heapq.heappush(queue, (far, ticket, child))


def leaves_to_visit(tree: Node, query: np.ndarray, visits: int, sizes: dict[int, int], k: int) -> list[int]:
    """The first ``visits`` leaves by promise, and more until over ``k`` vectors are met."""
    found, met = [], 0
    for leaf in leaves_by_promise(tree, query):
        if len(found) >= visits and met > k:
            break
        met += sizes.get(leaf, 0)
        found.append(leaf)
    return found


def visits_needed(tree: Node, trials: Iterator[tuple[np.ndarray, list[int]]], recall: float) -> int:
    """Leaves to visit so that they hold a share of ``recall`` of the trials' true neighbours, whose leaves are given."""
    needed = []
    for query, homes in trials:
        order = {leaf: n for n, leaf in enumerate(leaves_by_promise(tree, query), 1)}
        needed += [order[leaf] for leaf in homes]
    needed.sort()
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def closest(x: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and distances of the ``k`` rows nearest to a query other than itself, ties to the smaller id."""
    far = np.sqrt(((x - query) ** 2).sum(axis=1))
    far[ids == own] = np.inf
    rows = np.arange(len(far)) if len(far) <= k else np.flatnonzero(far <= np.partition(far, k - 1)[k - 1])
    rows = rows[np.isfinite(far[rows])]
    rows = rows[np.lexsort((ids[rows], far[rows]))][:k]
    return rows, far[rows]


def closest_in_leaves(x: np.ndarray, ids: np.ndarray, leaf: np.ndarray, queries: Iterator[tuple[int, np.ndarray, list[int]]],
                      k: int) -> pd.DataFrame:
    """Nearest rows to each query (id, vector, leaves to visit) among those filed under its leaves."""
    order = np.argsort(leaf, kind="stable")
    x, ids, leaf = x[order], ids[order], leaf[order]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for own, query, leaves in queries:
        starts, ends = np.searchsorted(leaf, leaves), np.searchsorted(leaf, leaves, "right")
        rows = np.concatenate([np.arange(a, b) for a, b in zip(starts, ends)])
        at, far = closest(x[rows], ids[rows], query, own, k)
        found.append((np.full(len(at), own), ids[rows[at]], far))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def usable(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of vectors that can be compared.

    Null, zero, empty and non-finite vectors are left out.  Of rows that repeat an id, the smallest
    vector counts.
    """
    x = F.transform(F.col(vector), lambda v: v.cast("double"))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), x.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.coalesce(F.exists("vector", lambda v: v != 0), F.lit(False))
        & F.forall("vector", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False))))
    return rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))


_FOUND = "query_id long, vec_id long, score double"


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def nearest_by_comparing_all(rows: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """True neighbours of a few queries: each task compares its rows with all of them."""
    shared = rows.sparkSession.sparkContext.broadcast((queries["vec_id"].tolist(), _matrix(queries["vector"])))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, ids = _matrix(batch["vector"]), batch["vec_id"].to_numpy()
            for own, query in zip(*shared.value):
                at, far = closest(x, ids, query, own, k)
                yield pd.DataFrame({"query_id": own, "vec_id": ids[at], "score": far})

    return _best(rows.select("vec_id", "vector").mapInPandas(run, _FOUND), k)


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10, vec_id: str = "vec_id",
                       vector: str = "embedding", recall: float = WANTED_RECALL) -> DataFrame:
    """The ``k`` nearest found to each vector whose id is divisible by ``every``, among all others.

    Returns ``query_id, rank`` (from 1), ``vec_id, score`` (Euclidean distance), nearest first
    and ties to the smaller id.  With fewer than ``k`` other vectors, all are returned.  Vectors that
    :func:`usable` leaves out take no part.  Only vectors with the same number of dimensions are
    compared, so each number of dimensions is searched by itself.
    """
    rows = stored(usable(vectors, vec_id, vector), "vectors")
    size = F.size("vector")
    counts = {r["size"]: r["count"] for r in rows.groupBy(size.alias("size")).count().collect()}
    if not counts:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usual = max(counts, key=lambda n: (counts[n], n))
    large = [n for n in counts if n == usual or counts[n] > _PART_ROWS]
    found = [_nearest_by_tree(rows.where(size == n), counts[n], every, k, recall) for n in large]
    if len(large) < len(counts):
        found.append(_nearest_in_small_groups(rows.where(~size.isin(large)), every, k, recall))
    return reduce(DataFrame.union, found)


def _nearest_in_small_groups(rows: DataFrame, every: int, k: int, recall: float) -> DataFrame:
    """Neighbours among vectors of equal length, of which there are few enough to build their tree in one task."""
    def search(held: pd.DataFrame) -> pd.DataFrame:
        x, ids = _matrix(held["vector"]), held["vec_id"].to_numpy()
        drawn = np.random.default_rng(0).permutation(len(x))
        trials = drawn[:min(TRIALS, len(x) // 4)]
        tree, leaves = fit_tree(x[drawn[len(trials):]], max(1, len(x) // LEAF_ROWS))
        leaf = file_under(tree, x)
        visits = 1 if leaves == 1 else visits_needed(
            tree, ((x[t], leaf[closest(x, ids, x[t], ids[t], k)[0]].tolist()) for t in trials), recall)
        sizes = dict(zip(*map(np.ndarray.tolist, np.unique(leaf, return_counts=True))))
        return closest_in_leaves(x, ids, leaf, ((ids[q], x[q], leaves_to_visit(tree, x[q], visits, sizes, k))
                                                for q in np.flatnonzero(ids % every == 0)), k)

    found = rows.groupBy(F.size("vector")).applyInPandas(search, _FOUND)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def _nearest_by_tree(rows: DataFrame, total: int, every: int, k: int, recall: float) -> DataFrame:
    """Neighbours among ``total`` vectors of one length, found by visiting the leaves of a tree."""
    spark = rows.sparkSession
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE + TRIALS).toPandas()
    trials = drawn.head(min(TRIALS, len(drawn) // 4))
    sample = drawn.iloc[len(trials):]
    tree, leaves = fit_tree(_matrix(sample["vector"]), min(MOST_LEAVES, max(1, total // LEAF_ROWS)))
    shared = spark.sparkContext.broadcast(tree)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaf=file_under(shared.value, _matrix(batch["vector"])))

    filed = stored(rows.mapInPandas(assign, "vec_id long, vector array<double>, leaf long"), "filed_vectors")
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # at most one per leaf

    visits = 1
    if leaves > 1:
        true = nearest_by_comparing_all(rows, trials, k).join(filed.select("vec_id", "leaf"), "vec_id")
        homes = {r["query_id"]: r["leaves"] for r in true.groupBy("query_id").agg(F.collect_list("leaf").alias("leaves")).collect()}
        visits = visits_needed(tree, ((np.asarray(x), homes.get(i, [])) for i, x in zip(trials["vec_id"], trials["vector"])),
                               recall)

    # Leaves are numbered so that close ones follow each other.  A query is sent once to each group of them.
    grouped = max(1, _PART_ROWS * leaves // total)

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for own, query in zip(batch["vec_id"], batch["vector"]):
                found = pd.Series(leaves_to_visit(shared.value, query, visits, sizes, k))
                out += [(own, query, group, some.tolist()) for group, some in found.groupby(found // grouped)]
            yield pd.DataFrame(out, columns=["query_id", "query", "leaf_group", "leaves"])

    queries = filed.where(F.col("vec_id") % every == 0).select("vec_id", "vector")
    visited = stored(queries.mapInPandas(visit, "query_id long, query array<double>, leaf_group long, leaves array<long>"),
                     "visited_leaves")
    filed = filed.withColumn("leaf_group", F.floor(F.col("leaf") / grouped))

    # A large group, or one that many queries visit, is compared part by part.
    def parts(counts: DataFrame, name: str) -> DataFrame:
        return counts.select("leaf_group", F.ceil(F.col("count") / _PART_ROWS).cast("int").alias(name))

    split = parts(filed.groupBy("leaf_group").count(), "row_parts").join(
        parts(visited.groupBy("leaf_group").count(), "query_parts"), "leaf_group")

    def spread(table: DataFrame, own: str, by: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64(by), F.col(f"{own}s")).cast("int")
        return (table.join(F.broadcast(split), "leaf_group").withColumn(own, part)
                .withColumn(other, F.explode(F.expr(f"sequence(0, {other}s - 1)")))
                .withColumn("part", F.xxhash64("row_part", "query_part")).select(*table.columns, "part"))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return closest_in_leaves(_matrix(held["vector"]), held["vec_id"].to_numpy(), held["leaf"].to_numpy(),
                                 zip(asked["query_id"], asked["query"], asked["leaves"]), k)

    found = (spread(visited, "query_part", "query_id", "row_part").groupBy("leaf_group", "part")
             .cogroup(spread(filed, "row_part", "vec_id", "query_part").groupBy("leaf_group", "part"))
             .applyInPandas(compare, _FOUND))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
