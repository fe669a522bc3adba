"""Exact de-duplication of whole texts that no frequent text can slow down.

Equal texts are combined three times: within each task, then per digest and salt, so the
copies of one text meet in many places, and last over the few salt winners.  Every time the
full texts are compared, not only their digests.  A null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import attach, salt, salts_seen, stored


def sha256(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def _rows(docs: DataFrame, doc_id: str, text: str, digest: Callable[[Column], Column]) -> DataFrame:
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.select("doc_id", "text", digest(F.col("text")).alias("digest"), salt("doc_id").alias("salt"))


def _groups(rows: DataFrame) -> DataFrame:
    """One row per distinct text: the largest id, the number of rows, and the salts they have."""
    local = rows.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    return local.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"),
                                               salts_seen().alias("salts"))


def mark_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row: the id that stays for its text, how many rows share the text, and its digest.

    Of equal texts the largest ``doc_id`` stays.  Rows that repeat one id and text cannot be told
    apart and are all marked as kept; :func:`drop_duplicates` leaves one of them.  An empty
    table gives an empty result.  Other columns are not read.
    """
    rows = _rows(docs, doc_id, text, digest)
    groups = _groups(rows)
    small = stored(groups.drop("text"), "text_groups")
    keys = ["digest"]
    if not small.groupBy("digest").count().where("count > 1").isEmpty():
        keys = ["digest", "text"]  # different texts share a digest: tell them apart by content
        small = groups
    members = rows.select("doc_id", "salt", *keys)
    if keys == ["digest"]:
        joined = attach(members, small, "digest")
    else:
        joined = members.join(small.drop("salts"), keys)
    return joined.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def drop_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` per distinct text, with all its columns: the one with the largest ``doc_id``.

    Null and empty texts are equal.  Where the id that stays has several rows with the same
    text, one of them is returned.
    """
    groups = _groups(_rows(docs, doc_id, text, sha256)).select(
        F.col("digest").alias("_digest"), F.col("keep_id").alias("_keep_id"), F.col("text").alias("_whole"))
    others = docs.withColumns({"_digest": sha256(F.coalesce(F.col(text), F.lit(""))),
                               "_null": F.col(text).isNull(), "_keep_id": F.col(doc_id)}).drop(text)
    others = others.dropDuplicates(["_keep_id", "_digest"]).hint("shuffle_hash")
    kept = groups.join(others, (groups["_digest"] == others["_digest"])
                       & groups["_keep_id"].eqNullSafe(others["_keep_id"]))
    return kept.withColumn(text, F.when(~F.col("_null"), F.col("_whole"))).select(*docs.columns)
