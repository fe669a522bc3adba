"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` documents with their labels, the same ones on every run.

    ``labels`` has ``doc_id`` and ``label``; only the sampled ones are broadcast.  A document with
    several labels counts once, with the smallest.
    """
    chosen = (labels.groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(most))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
