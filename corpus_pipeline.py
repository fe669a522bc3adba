"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept, and is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.llm.common import read_table, stored
from dimflow.llm.exact_dedup import drop_duplicates
from dimflow.llm.jobs import GOOD_FROM, TOXIC_FROM, training_labels
from dimflow.llm.packing import pack_documents
from dimflow.llm.quality import fit_quality, score_quality
from dimflow.llm.simhash import drop_near_duplicates
from dimflow.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the toxicity model does not reject."""
    model = fit_toxicity(docs, training_labels(spark, sf_dir, "toxic"))
    return score_toxicity(docs, model, score="_toxicity").where(f"_toxicity < {TOXIC_FROM}").drop("_toxicity")


def drop_bad(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality model accepts."""
    model = fit_quality(docs, training_labels(spark, sf_dir, "quality"))
    return score_quality(docs, model, score="_quality").where(f"_quality >= {GOOD_FROM}").drop("_quality")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each exact text."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents that are left in training sequences."""
    return pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("quality", drop_bad), ("exact duplicates", drop_copies),
          ("near duplicates", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
