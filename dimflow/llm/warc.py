"""Web archives in the WARC format, compressed record by record with a shared dictionary.

Every archive starts with a skippable Zstandard frame that holds a dictionary built from its
own records, followed by one frame per record, so readers need nothing but the file and can
start at any record.  A page whose content was archived already becomes a ``revisit`` record
without a payload that refers to the first.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.common import attach, open_folder, salt, salts_seen, stored, written_id
from dimflow.session import new_folder

DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 6 << 20          # records held back to build an archive's dictionary
_DICTIONARY_FRAME = 0x184D2A5D  # marks a skippable frame as a dictionary
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = "1970-01-01T00:00:00Z"


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None,
           captured: str = CAPTURED) -> bytes:
    """One WARC record; with ``refers_to``, a revisit that leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id or ''}>", f"WARC-Date: {captured}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\s\x00-\x1f\x7f]", lambda m: quote(m[0]), url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary for records like these; training takes a certain number, so a few are given repeatedly."""
    for times in (1, 4, 16, 64):
        try:
            return zstandard.train_dictionary(DICTIONARY_BYTES, records * times).as_bytes()
        except zstandard.ZstdError as problem:
            error = problem
    raise error


def compress(records: Iterator[bytes]) -> Iterator[bytes]:
    """The archive's bytes, piece by piece."""
    held, size = [], 0
    for one in records:
        held.append(one)
        size += len(one)
        if size >= SAMPLE_BYTES:
            break
    if not held:
        return
    words = build_dictionary(held)
    yield struct.pack("<II", _DICTIONARY_FRAME, len(words)) + words
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(words))
    for one in held:
        yield packer.compress(one)
    held.clear()
    for one in records:
        yield packer.compress(one)


def read_records(archive) -> Iterator[tuple[dict[str, str], bytes]]:
    """WARC headers and block of each record in an open archive, one at a time."""
    magic, size = struct.unpack("<II", archive.read(8))
    if magic != _DICTIONARY_FRAME:
        raise ValueError("the archive does not start with a dictionary")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(archive.read(size)))
    with io.BufferedReader(unpacker.stream_reader(archive, read_across_frames=True), 1 << 20) as lines:
        while lines.readline():
            head = {}
            while (line := lines.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode("utf-8").partition(":")
                head[name] = value.strip()
            block = lines.read(int(head["Content-Length"]))
            lines.read(4)
            yield head, block


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages; null where a page's payload is archived in full.

    Of equal payloads of at least ``least_bytes`` bytes the smallest ``page_id`` is archived.
    """
    rows = pages.select("page_id", F.sha2(F.col("payload"), 256).alias("digest"), salt("page_id").alias("salt"),
                        F.length("payload").alias("size"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"), salts_seen().alias("salts"))
    again = (F.col("size") >= least_bytes) & (F.col("first") != F.col("page_id"))
    return attach(rows, first, "digest").select("page_id", "digest", F.when(again, F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) into ``folder``; returns the archives' ``path`` and ``records``.

    A null ``html`` is an empty payload, and a page without an id is archived in full.  Rows that repeat one page are archived as often.  A task
    that is run again writes a new file, and only files of finished tasks are returned.
    """
    pages = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    links = find_revisits(pages, least_bytes).where("refers_to is not null").dropDuplicates(["page_id", "digest"])
    pages = pages.withColumn("digest", F.sha2("payload", 256)).join(links, ["page_id", "digest"], "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = open_folder(folder)
        count = 0

        def records() -> Iterator[bytes]:
            nonlocal count
            for batch in batches:
                for page, url, payload, first in zip(batch["page_id"], batch["url"], batch["payload"],
                                                     batch["refers_to"]):
                    count += 1
                    yield record(page, url, bytes(payload), first)

        parts = compress(records())
        if (start := next(parts, None)) is None:
            return
        name = f"{uuid.uuid4().hex}.warc.zst"
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            out.write(start)
            for part in parts:
                out.write(part)
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "records": [count]})

    written = pages.select(written_id("page_id").alias("page_id"), "url", "payload",
                           written_id("refers_to").alias("refers_to")).mapInPandas(run, "path string, records long")
    return stored(written, "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives listed in ``path``.

    Sizes and digests of responses are taken from the payload that was read, and those of
    revisits from their headers.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        for batch in batches:
            for path in batch["path"]:
                files, place = open_folder(path)
                with files.open_input_stream(place, compression=None) as archive:
                    rows = []
                    for head, block in read_records(archive):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                        if head["WARC-Type"] == "revisit":
                            size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                            digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        first = head.get("WARC-Refers-To")
                        rows.append((head["WARC-Record-ID"][10:-1] or None, size, digest, head["WARC-Type"],
                                     first[10:-1] if first else None))
                        if len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=names)
                            rows = []
                    yield pd.DataFrame(rows, columns=names)

    found = archives.repartition(max(1, archives.count())).mapInPandas(
        run, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return found.withColumns({name: F.col(name).cast("long") for name in ("page_id", "refers_to")})


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write all pages to new archives in the cluster's shared folder and read them back."""
    return read_archives(write_archives(pages, new_folder(pages.sparkSession, "warc"), least_bytes))
