"""Near-duplicate documents by shared word shingles, found with an LSH forest.

Every document is signed with MinHash values.  Each tree of the forest sorts the documents by values of
its own, so that similar ones stand near each other below a long common prefix.  Documents below one
prefix form a region: four values deep, and deeper only where a region is crowded.  In a region,
neighbours in sorted order are compared by their whole signatures first, then whatever is not yet
connected.  That gives clusters that hold every likely link; their full shingle sets then decide.

Regions and clusters too large for one task are dealt into parts, and each pair of parts is compared
on its own, so nothing is left out.  A link with a similarity of exactly 0.8 is missed with a
probability of 1 in 50,000 in sparse regions and 1 in 400 in the most crowded ones, and a closer one
far more rarely; a path through other copies mostly makes up for it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dimflow.llm.common import attach, salt, salts_seen, stored, written_id
from dimflow.llm.components import components

SHINGLE_WORDS = 2
LEAST_PERCENT = 80
TREES = 20
DEPTHS = (4, 5, 6)       # values that a region's documents share, the most for crowded regions
_BELOW = 0.15            # how far an estimate may lie below the wanted similarity: four standard deviations
_REGION_ROWS = 1_000     # documents compared at a time in a region
_CLUSTER_ROWS = 400      # documents compared at a time in a cluster, and their characters
_CLUSTER_CHARS = 8_000_000
_PIECE = 1 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLANK = re.compile(rb"[\x20\x09-\x0D]")
_FACTORS = np.random.default_rng(42).integers(0, 1 << 63, TREES * DEPTHS[-1], np.uint64) * np.uint64(2) + np.uint64(1)


class _WordCodes(dict):
    """64-bit hashes of words, computed once each."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1 << 20:
            self.clear()
        code = self[word] = xxh64_intdigest(word)
        return code


def shingle_set(text: bytes | None, width: int, codes: _WordCodes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles; A-Z are lower-cased and words end at ASCII blanks.

    A text with fewer words than a shingle is one shingle, one without words has none.
    """
    parts, at, text = [], 0, text or b""
    while at < len(text):
        blank = _BLANK.search(text, at + _PIECE)
        end = blank.start() if blank else len(text)
        words = text[at:end].lower().split()
        parts.append(np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)))
        at = end
    words = np.concatenate(parts) if parts else np.empty(0, np.uint64)
    width = min(width, len(words))
    if not width:
        return words
    hashes = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        hashes = (hashes ^ words[i:i + len(hashes)]) * _MIX
        hashes ^= hashes >> np.uint64(32)
    return np.unique(hashes)


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the least hash under each of the forest's permutations."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 512):
        np.minimum(least, np.multiply.outer(hashes[at:at + 512], _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(24)).astype(np.uint16)


def _signed(docs: DataFrame, doc_id: str, text: str, width: int) -> DataFrame:
    """Every row with the size, hash (null if empty) and signature of its shingle set."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes = _WordCodes()
        for batch in batches:
            sets = [shingle_set(t, width, codes) for t in batch["text"]]
            yield batch[["doc_id", "text_hash"]].assign(
                n_shingles=[len(s) for s in sets],
                shingles=pd.array([np.uint64(xxh64_intdigest(s.tobytes())).astype(np.int64) if len(s) else None
                                   for s in sets], "Int64"),
                signature=[signature(s).tobytes() if len(s) else None for s in sets])

    rows = docs.select(written_id(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"),
                       F.xxhash64(text).alias("text_hash"))
    signed = rows.mapInPandas(run, "doc_id string, text_hash long, n_shingles long, shingles long, signature binary")
    return signed.withColumn("doc_id", F.col("doc_id").cast(docs.schema[doc_id].dataType)).withColumn("salt", salt("doc_id"))


def spanning_links(signs: np.ndarray, least: float, confirm: Callable[[int, int], bool] | None = None
                   ) -> list[tuple[int, int]]:
    """Links between rows whose signatures agree in a share of ``least`` or more, enough to connect all linked rows.

    ``confirm`` decides on each link; the likeliest are tried first, and none between rows already connected.
    """
    n, group, links = len(signs), np.arange(len(signs)), []
    wanted = int(np.ceil(least * signs.shape[1]))

    def link(a: int, b: int) -> None:
        links.append((a, b))
        group[group == group[b]] = group[a]

    if confirm is None:
        for b in np.flatnonzero((signs[1:] == signs[:-1]).sum(axis=1) >= wanted) + 1:
            link(b - 1, b)
        for a in range(n - 1):
            others = a + 1 + np.flatnonzero(group[a + 1:] != group[a])
            for b in others[(signs[others] == signs[a]).sum(axis=1) >= wanted]:
                if group[a] != group[b]:
                    link(a, b)
        return links
    agree = np.zeros((n, n), np.int16)
    for a in range(n - 1):
        agree[a, a + 1:] = (signs[a + 1:] == signs[a]).sum(axis=1)
    for count in range(signs.shape[1], wanted - 1, -1):
        left, right = np.nonzero(agree == count)
        apart = group[left] != group[right]
        for a, b in zip(left[apart].tolist(), right[apart].tolist()):
            if group[a] != group[b] and confirm(a, b):
                link(a, b)
    return links


def _in_parts(rows: DataFrame, key: str, parts: str) -> DataFrame:
    """Deal each group's rows into ``parts`` and repeat them so that each pair of parts meets in one ``place``."""
    part = F.pmod(F.xxhash64("shingles"), F.col(parts)).cast("int")
    dealt = rows.withColumn("part", part).withColumn("other", F.explode(F.expr(f"sequence(0, int({parts}) - 1)")))
    return dealt.withColumn("place", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other"))).drop(
        "part", "other", parts)


def _regions(sets: DataFrame) -> DataFrame:
    """Regions of all trees with two documents or more: ``region``, ``parts`` and ``shingles`` of each member."""
    width, found = 2 * DEPTHS[-1], []
    trees = sets.select("shingles", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    rows = trees.select("shingles", "tree", F.substring("signature", F.col("tree") * width + 1, F.lit(width)).alias("order"),
                        salt("shingles").alias("salt"))
    for depth in DEPTHS:
        rows = rows.withColumn("region", F.xxhash64("tree", F.substring("order", 1, 2 * depth)))
        sizes = rows.groupBy("region").agg(F.count("*").alias("members"), salts_seen().alias("salts")).where("members > 1")
        rows = stored(attach(rows, sizes, "region"), "forest_regions")
        last = depth == DEPTHS[-1]
        ready = rows if last else rows.where(F.col("members") <= _REGION_ROWS)
        found.append(ready.select("region", F.ceil(F.col("members") / _REGION_ROWS).alias("parts"), "shingles"))
        rows = rows.where(F.col("members") > _REGION_ROWS).drop("region", "members")
    return found[0].unionByName(found[1]).unionByName(found[2])


def _clusters(sets: DataFrame, least: float) -> DataFrame:
    """Groups of shingle sets that signatures connect: ``node`` and ``component``."""
    places = _in_parts(_regions(sets), "region", "parts").join(sets.select("shingles", "signature"), "shingles")
    tasks = 1 + sets.count() * TREES // (20 * _REGION_ROWS)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, place in rows.groupby("place"):
            signs = np.frombuffer(b"".join(place["signature"]), np.uint16).reshape(len(place), -1)
            order, ids = np.lexsort(signs.T[::-1]), place["shingles"].to_numpy()
            out += [(ids[order[a]], ids[order[b]]) for a, b in spanning_links(signs[order], least)]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return components(places.withColumn("task", F.pmod("place", F.lit(tasks))).groupBy("task")
                      .applyInPandas(run, "a long, b long"))


def _confirmed(docs: DataFrame, sets: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """Links between shingle sets that share enough, as many as connect all that are linked."""
    found = stored(_clusters(sets, percent / 100 - _BELOW).join(
        sets.withColumnRenamed("shingles", "node"), "node").withColumn("salt", salt("node")), "likely_clusters")
    parts = F.greatest(F.ceil(F.count("*") / _CLUSTER_ROWS), F.ceil(F.sum("chars") / _CLUSTER_CHARS))
    sizes = found.groupBy("component").agg(parts.alias("parts"), salts_seen().alias("salts"))
    rows = attach(found.drop("salts"), sizes, "component").select(
        F.col("node").alias("shingles"), "component", "parts", "signature", "chars", F.struct("first.doc_id").alias("row_id"),
        F.col("first.text_hash").alias("text_hash"))
    tasks = 1 + int((rows.agg(F.sum(F.col("chars") * F.col("parts"))).first()[0] or 0) // _CLUSTER_CHARS)
    texts = docs.select(F.struct(F.col(doc_id).alias("doc_id")).alias("row_id"), F.xxhash64(text).alias("text_hash"),
                        F.col(text).cast("binary").alias("text"))
    places = _in_parts(rows.join(texts, ["row_id", "text_hash"]), "component", "parts")

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        out, codes = [], _WordCodes()
        for _, place in rows.drop_duplicates(["place", "shingles"]).groupby("place"):
            own = [shingle_set(t, width, codes) for t in place["text"]]

            def enough(a: int, b: int) -> bool:
                small, large = sorted((own[a], own[b]), key=len)
                if 100 * len(small) < percent * len(large):
                    return False
                at = np.minimum(np.searchsorted(large, small), len(large) - 1)
                shared = int((large[at] == small).sum())
                return 100 * shared >= percent * (len(small) + len(large) - shared)

            signs = np.frombuffer(b"".join(place["signature"]), np.uint16).reshape(len(place), -1)
            ids = place["shingles"].to_numpy()
            out += [(ids[a], ids[b]) for a, b in spanning_links(signs, percent / 100 - _BELOW, enough)]
        return pd.DataFrame(out, columns=["a", "b"], dtype="int64")

    return (places.select("place", "shingles", "signature", "text", F.pmod("place", F.lit(tasks)).alias("task"))
            .groupBy("task").applyInPandas(run, "a long, b long"))


def similar_sets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = SHINGLE_WORDS,
                 percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Documents link when the shingles that both have are at least ``percent`` of those that either has, counted
    once each.  A component is all that links reach; its id is its smallest ``doc_id``, or null if no row of it
    has one.  Texts without words, missing ones too, link with nothing.  Repeated rows are returned as
    often as they come, and other columns play no part.
    """
    signed = stored(_signed(docs, doc_id, text, width), "signatures")
    row = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_hash")
    sets = stored(signed.where("shingles IS NOT NULL").groupBy("shingles").agg(
        F.min(row).alias("first"), F.min("signature").alias("signature"), (8 * F.min("n_shingles")).alias("chars"),
        salts_seen().alias("salts")), "shingle_sets")
    links = components(_confirmed(docs, sets, doc_id, text, width, percent))
    codes = sets.join(links, sets["shingles"] == links["node"], "left").select(
        "shingles", "first", F.col("salts").alias("row_salts"), F.coalesce("component", "shingles").alias("component"),
        salt("shingles").alias("salt"))
    least = codes.groupBy("component").agg(F.min("first")["doc_id"].alias("component_id"), salts_seen().alias("salts"))
    groups = attach(codes, least, "component").select("shingles", "component_id", F.col("row_salts").alias("salts"))
    empty = signed.where("shingles IS NULL").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return attach(signed, groups, "shingles").select("doc_id", "n_shingles", "component_id").unionByName(empty)
