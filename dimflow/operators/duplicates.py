"""Records that are probably registered twice: equal texts but for case, accents, blanks and a few typing errors.

Sorted-neighbourhood search: texts are sorted forwards, backwards and from their middle word on, and each is
compared with the few before it.  An error leaves at least one of these beginnings intact, so both
texts end up close to each other.  Equal texts are found by grouping and enter the search as one.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StringType

from dimflow.functions.positions import with_positions
from dimflow.session import new_folder

NEIGHBOURS = 12
_BLOCK = 5_000  # sorted texts whose neighbours one window looks up


@F.pandas_udf(StringType())
def _without_marks(texts: pd.Series) -> pd.Series:
    """Texts after canonical decomposition, without combining marks."""
    return texts.map(lambda t: t and "".join(c for c in unicodedata.normalize("NFD", t)
                                             if not unicodedata.category(c).startswith("M")))


def comparable_text(*columns: str) -> Column:
    """The columns joined by blanks, without accents, in lower case and with single blanks."""
    text = F.concat_ws(" ", *columns)
    foreign = F.when(text.rlike(r"[^\x00-\x7F]"), text)
    plain = F.coalesce(_without_marks(foreign), text)
    return F.trim(F.regexp_replace(F.lower(plain), r"(?U)\s+", " "))


def _near_pairs(texts: DataFrame, beginning: Column, most_edits: int, neighbours: int) -> DataFrame:
    """Pairs of ``texts`` that stand near each other when sorted by ``beginning``, and their edit distance."""
    sorted_texts = with_positions(texts.withColumn("_begin", beginning), ["_begin"]).drop("_begin")
    # Blocks are a fixed number of texts long, whatever the texts are; each also has the last ones of the block before.
    at = F.col("position")
    blocks = F.array_distinct(F.array((at / _BLOCK).cast("long"), ((at + neighbours) / _BLOCK).cast("long")))
    rows = sorted_texts.withColumn("block", F.explode(blocks))
    before = Window.partitionBy("block").orderBy("position").rowsBetween(-neighbours, -1)
    near = rows.select("text", "first", F.collect_list(F.struct("text", "first")).over(before).alias("others"))
    pairs = near.select("text", "first", F.explode("others").alias("other"))
    edits = F.levenshtein("text", "other.text", most_edits)
    return pairs.withColumn("edits", edits).where("edits >= 0")


def probable_duplicates(records: DataFrame, key: str, columns: Sequence[str], most_edits: int = 2,
                        neighbours: int = NEIGHBOURS) -> DataFrame:
    """Each record with another one at most ``most_edits`` away: ``key``, ``match_id`` and ``edits``.

    The match is the record with the fewest edits, then the smallest key.  Edits are characters to insert,
    delete or replace in :func:`comparable_text` of ``columns``.  Records with a null among ``columns`` or
    without a key are left out; keys must be unique.  Texts with a record more alike among their ``neighbours``
    in none of the three orders can be missed; equal texts never are.

    Plan: one aggregate to distinct texts, then three sorts of those.  Every window holds a fixed number
    of texts, so no name or town, however common, is compared in full.
    """
    whole = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [key, *columns]])
    path = new_folder(records.sparkSession, "comparable_texts")
    records.where(whole).select(F.col(key).alias("id"), comparable_text(*columns).alias("text")).write.parquet(path)
    listed = records.sparkSession.read.parquet(path)
    texts = listed.groupBy("text").agg(F.min("id").alias("first"))
    words = F.split("text", " ")
    middle = F.floor(F.size(words) / 2).cast("int")
    from_middle = F.array_join(F.concat(F.slice(words, middle + 1, F.size(words)), F.slice(words, F.lit(1), middle)), " ")
    pairs = reduce(DataFrame.unionByName, [_near_pairs(texts, order, most_edits, neighbours)
                                           for order in (F.col("text"), F.reverse("text"), from_middle)])
    both = pairs.select("text", F.struct("edits", F.col("other.first").alias("match_id")).alias("match")).unionByName(
        pairs.select("other.text", F.struct("edits", F.col("first").alias("match_id")).alias("match")))
    near = both.groupBy("text").agg(F.min("match").alias("near"))
    copies = listed.join(texts, "text").where("id <> first")
    second = copies.groupBy("text").agg(F.min("id").alias("second"))
    found = (listed.join(texts, "text").join(second, "text", "left").join(near, "text", "left")
             .withColumn("same", F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first"))))
    return found.where("same IS NOT NULL OR near IS NOT NULL").select(
        F.col("id").alias(key), F.coalesce("same", "near.match_id").alias("match_id"),
        F.when(F.col("same").isNotNull(), 0).otherwise(F.col("near.edits")).alias("edits"))
