"""Token ids on disk in training order.

All documents are encoded and cut into sequences of one length.  A keyed permutation gives
every sequence its slot in the training order, and each file holds a fixed range of slots at
a fixed stride.  So a reader that knows a step's number goes straight to its place, reads on
from there, and needs no index, and the order is random but the same for the same key.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.bpe import read_vocabulary
from dimflow.llm.common import open_folder, stored, written_id
from dimflow.llm.tokens import encoded, encoder
from dimflow.session import new_folder

SEQUENCE_TOKENS = 1024
SHARD_SEQUENCES = 8192
END_ID = 1
KEY = 20_240_229
_ROUNDS = 6
_BATCH_SEQUENCES = 2_000


def permute(index: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """Slot of each index, both from 0 to ``total - 1``: a Feistel network over the next even
    power of two, walked on until it lands inside."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for r in range(_ROUNDS):
            mixed = (right + np.uint64((key * 31 + r) % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mixed >> np.uint64(29)) & mask)
        return left << half | right

    slot = once(np.asarray(index, np.uint64))
    while (outside := slot >= np.uint64(total)).any():
        slot[outside] = once(slot[outside])
    return slot.astype(np.int64)


def cut_sequences(docs: DataFrame, length: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                  vocabulary: str | None = None) -> DataFrame:
    """All documents' ids, each ended by ``end_id``, as sequences of ``length`` tokens.

    A task joins its documents end to end, so only its last sequence is padded (with
    ``end_id``).  Columns: ``task, number, tokens`` (without padding), ``doc_ids`` (as text),
    and ``ids`` (unsigned, 16 or 32 bits each).
    """
    vocabulary = vocabulary or read_vocabulary()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = encoder(vocabulary)
        kind = np.dtype("<u2" if len(coder.names) <= 1 << 16 else "<u4")
        task, number, rows = TaskContext.get().partitionId(), 0, []
        parts, owners, size = [], [], 0  # of the sequence that is being filled

        def finish() -> None:
            nonlocal number, parts, owners, size
            ids = np.full(length, end_id, kind)
            ids[:size] = np.concatenate(parts)
            rows.append((task, number, size, owners, ids.tobytes()))
            number, parts, owners, size = number + 1, [], [], 0

        def table() -> pd.DataFrame:
            return pd.DataFrame(rows, columns=["task", "number", "tokens", "doc_ids", "ids"])

        for batch in batches:
            keys = batch["doc_id"].tolist()
            for i, ids in encoded(coder, batch["text"].tolist()):
                ids = np.append(ids, np.uint32(end_id))
                while len(ids):
                    part, ids = ids[:length - size], ids[length - size:]
                    parts.append(part)
                    owners.append(keys[i])
                    size += len(part)
                    if size == length:
                        finish()
                if len(rows) >= _BATCH_SEQUENCES:
                    yield table()
                    rows = []
        if size:
            finish()
        yield table()

    return docs.select(written_id("doc_id").alias("doc_id"), "text").mapInPandas(
        run, "task long, number long, tokens int, doc_ids array<string>, ids binary")


def write_shards(docs: DataFrame, folder: str, length: int = SEQUENCE_TOKENS, shard_sequences: int = SHARD_SEQUENCES,
                 key: int = KEY, end_id: int = END_ID, vocabulary: str | None = None) -> DataFrame:
    """Write every sequence of ``docs`` to its slot; returns one row per sequence.

    Columns: ``slot, shard, byte_offset, tokens, doc_ids`` and ``ids_crc32``, a checksum of the
    stored bytes.  ``folder`` gets the shards and ``order.json``, which :func:`read_sequences` needs.
    A null or empty text is its end id alone; an empty table gives no shards.
    """
    vocabulary = vocabulary or read_vocabulary()
    cut = stored(cut_sequences(docs, length, end_id, vocabulary), "sequences")
    sizes = cut.groupBy("task").count()  # one row per task
    total = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    width = 2 if len(encoder(vocabulary).names) <= 1 << 16 else 4
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            slot = permute(batch.pop("index").to_numpy(), total, key)
            yield batch.assign(slot=slot, shard=slot // shard_sequences, ids=[pack.compress(b) for b in batch["ids"]])

    def write(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("slot", ignore_index=True)
        unpack, shard = zstandard.ZstdDecompressor(), int(rows["shard"][0])
        files, root = open_folder(folder)
        files.create_dir(root, recursive=True)
        attempt, sums = f"{root}/{uuid.uuid4().hex}.part", []
        with files.open_output_stream(attempt, compression=None) as out:
            for packed in rows["ids"]:
                raw = unpack.decompress(packed)
                sums.append(zlib.crc32(raw))
                out.write(raw)
        files.move(attempt, f"{root}/{shard:08d}.ids")  # complete or absent, also when a task is repeated
        return rows.drop(columns="ids").assign(byte_offset=(rows["slot"] % shard_sequences) * length * width,
                                               ids_crc32=sums)

    numbered = cut.join(F.broadcast(starts), "task").select((F.col("start") + F.col("number")).alias("index"), "tokens",
                                                            "doc_ids", "ids")
    placed = numbered.mapInPandas(place, "slot long, shard long, tokens int, doc_ids array<string>, ids binary")
    columns = "slot long, shard long, byte_offset long, tokens int, doc_ids array<string>, ids_crc32 long"
    written = placed.groupBy("shard").applyInPandas(write, columns)
    index = stored(written.withColumn("doc_ids", F.col("doc_ids").cast("array<long>")), "shard_index")
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    with files.open_output_stream(f"{root}/order.json", compression=None) as out:
        out.write(json.dumps({"sequences": total, "length": length, "shard_sequences": shard_sequences,
                              "id_bytes": width}).encode())
    return index


def read_sequences(folder: str, start: int = 0) -> Iterator[np.ndarray]:
    """Sequences in training order from slot ``start`` on, read one after another."""
    files, root = open_folder(folder)
    with files.open_input_stream(f"{root}/order.json", compression=None) as source:
        order = json.loads(source.read())
    stride = order["length"] * order["id_bytes"]
    while start < order["sequences"]:
        shard, inside = divmod(start, order["shard_sequences"])
        with files.open_input_file(f"{root}/{shard:08d}.ids") as source:
            source.seek(inside * stride)
            while raw := source.read(stride):
                yield np.frombuffer(raw, f"<u{order['id_bytes']}")
                start += 1


def materialise(docs: DataFrame) -> DataFrame:
    """Write all documents in training order to a new folder in the cluster's shared storage."""
    return write_shards(docs, new_folder(docs.sparkSession, "token_shards"))
