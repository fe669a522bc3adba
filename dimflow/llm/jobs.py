"""Ready-made corpus jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.common import read_table, training_row
from dimflow.llm.exact_dedup import mark_duplicates
from dimflow.llm.minhash import similar_sets
from dimflow.llm.nearest import nearest_neighbours
from dimflow.llm.packing import pack_documents
from dimflow.llm.quality import fit_quality, score_quality
from dimflow.llm.simhash import near_duplicates
from dimflow.llm.token_shards import materialise
from dimflow.llm.tokens import token_digests
from dimflow.llm.toxicity import fit_toxicity, score_toxicity
from dimflow.llm.url_filter import judge_urls
from dimflow.llm.warc import archive_pages

GOOD_FROM = 0.5
TOXIC_FROM = 0.7

# Hosts that are let through or turned away whatever their words.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def training_labels(spark: SparkSession, base_dir: str, column: str) -> DataFrame:
    """Labels that models may learn from: ``doc_id`` and ``label``."""
    labels = read_table(spark, base_dir, "labels")
    return labels.where(training_row()).select("doc_id", F.col(column).alias("label"))


def _scored(docs: DataFrame, score: str, least: float) -> DataFrame:
    score = F.col(score)
    return docs.select("doc_id", (~training_row()).alias("held_out"), score.alias("score"),
                       (score >= least).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, training_labels(spark, base_dir, "quality"))
    return _scored(score_quality(docs, model), "quality", GOOD_FROM)


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document stays for each exact text."""
    found = mark_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all web pages and list what the archives hold."""
    return archive_pages(read_table(spark, base_dir, "pages"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, training_labels(spark, base_dir, "toxic"))
    return _scored(score_toxicity(docs, model), "toxicity", TOXIC_FROM)


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which web pages their URLs let through."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def training_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids in training order and list where each sequence lies."""
    return materialise(read_table(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document."""
    return token_digests(read_table(spark, base_dir, "documents"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    written = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", written.alias("fingerprint"), "component_id")


def documents_sharing_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents with nearly the same word pairs, and which document of each stays."""
    found = similar_sets(read_table(spark, base_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into full-length training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest neighbours of one in a hundred vectors."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"))
