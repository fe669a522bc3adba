"""Token ids of whole documents, computed in Spark tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.bpe import Encoder, read_vocabulary
from dimflow.llm.common import written_id
from dimflow.llm.lexicon import compile_lexicon, frequent_words, open_lexicon, share_lexicon

PART_CHARACTERS = 2_000_000  # characters encoded at once, which bounds a task's memory


@lru_cache(maxsize=1)
def encoder(vocabulary: str, lexicon: str | None = None) -> Encoder:
    """The encoder of this Python worker, kept from task to task."""
    return Encoder(vocabulary, open_lexicon(lexicon) if lexicon else None)


def encoded(coder: Encoder, texts: list) -> Iterator[tuple[int, np.ndarray]]:
    """Each text's place in the list and its ids."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= PART_CHARACTERS or i == len(texts) - 1:
            ids, ends = coder.encode(texts[start:i + 1])
            begin = 0
            for j, end in enumerate(ends.tolist(), start):
                yield j, ids[begin:end]
                begin = end
            start, size = i + 1, 0


def map_tokens(docs: DataFrame, derive: Callable[[Encoder, np.ndarray], list[tuple]], schema: str,
               doc_id: str = "doc_id", text: str = "text", vocabulary: str | None = None,
               lexicon: str | None = None) -> DataFrame:
    """Rows that ``derive(encoder, ids)`` makes from each document's token ids, after its ``doc_id``.

    ``schema`` describes the derived columns.  Null and empty texts have no ids.  Other columns of
    ``docs`` are not read.
    """
    vocabulary = vocabulary or read_vocabulary()
    names = ["doc_id", *(c.split()[0] for c in schema.split(","))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoder(vocabulary, lexicon)
        for batch in batches:
            keys = batch["doc_id"].tolist()
            rows = [(keys[i], *r) for i, ids in encoded(coder, batch["text"].tolist()) for r in derive(coder, ids)]
            yield pd.DataFrame(rows, columns=names)

    kind = docs.schema[doc_id].dataType
    return (docs.select(written_id(doc_id).alias("doc_id"), F.col(text).alias("text"))
            .mapInPandas(run, f"doc_id string, {schema}").withColumn("doc_id", F.col("doc_id").cast(kind)))


def _round_trip(coder: Encoder, ids: np.ndarray) -> list[tuple]:
    written = " ".join(map(str, ids.tolist())).encode()
    return [(len(ids), hashlib.sha256(written).hexdigest(),
             hashlib.sha256(coder.decode(ids).encode()).hexdigest())]


def token_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens per document, with digests of its ids and of the text decoded from them.

    The corpus's most frequent words are looked up in a transducer, all others are merged.
    One row per row of ``docs``, repeats included.
    """
    vocabulary = vocabulary or read_vocabulary()
    lexicon = share_lexicon(docs.sparkSession, compile_lexicon(frequent_words(docs), Encoder(vocabulary)))
    return map_tokens(docs, _round_trip, "n_tokens long, ids_sha256 string, decoded_sha256 string",
                      vocabulary=vocabulary, lexicon=lexicon)
