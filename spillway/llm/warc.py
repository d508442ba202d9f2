"""Zstandard-compressed WARC archives, written and read in Spark tasks.

An archive begins with a skippable frame that holds the compression dictionary;
each record follows as one frame of its own, so a reader needs one record in
memory at a time. Archives are named by the task attempt that wrote them and
count only once their names are listed, so a repeated task adds nothing.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spillway.llm.tables import sampled, settled, utf8
from spillway.session import new_run_dir

#: The magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
VERSION = b"WARC/1.1"
CHUNK = 1 << 16


class ArchiveError(ValueError):
    """An archive that breaks the format, or a record that contradicts its own headers."""


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(headers: dict[str, str], block: bytes) -> bytes:
    """A record as bytes; the headers get the length of its block."""
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in {**headers, "Content-Length": str(len(block))}.items())]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and block of a record; raises ArchiveError unless version, headers, length and digest hold."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not gap or version != VERSION:
        raise ArchiveError(f"not a {VERSION.decode()} record")
    headers = {}
    for line in lines:
        name, colon, value = line.decode().partition(": ")
        if not colon:
            raise ArchiveError(f"header without a value: {name[:80]}")
        headers[name] = value
    if missing := {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} - headers.keys():
        raise ArchiveError(f"headers missing: {sorted(missing)}")
    length = int(headers["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"block of {len(rest) - 4} bytes where {length} were announced")
    block = rest[:length]
    if headers["WARC-Type"] == "response" and headers.get("WARC-Payload-Digest") != f"sha1:{digest(block)}":
        raise ArchiveError("payload and digest differ")
    return headers, block


def write_archive(out, dictionary: bytes, records: Iterator[bytes]) -> None:
    """Write the dictionary frame and one frame for each record to an open file."""
    out.write(struct.pack("<II", DICTIONARY_FRAME, len(dictionary)) + dictionary)
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None, write_checksum=True)
    for data in records:
        out.write(packer.compress(data))


def read_archive(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an open archive, one at a time."""
    head = source.read(8)
    if len(head) < 8 or struct.unpack("<II", head)[0] != DICTIONARY_FRAME:
        raise ArchiveError("no dictionary frame at the start")
    size = struct.unpack("<II", head)[1]
    dictionary = source.read(size)
    if len(dictionary) != size:
        raise ArchiveError("dictionary cut short")
    if dictionary.startswith(zstandard.FRAME_HEADER):
        # the frame may hold the dictionary compressed, without one of its own
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    rest = b""
    while rest or (rest := source.read(CHUNK)):
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not rest and not (rest := source.read(CHUNK)):
                raise ArchiveError("last record cut short")
            parts.append(frame.decompress(rest))
            rest = frame.unused_data if frame.eof else b""
        yield parse(b"".join(parts))


def train(pages: DataFrame, n: int = 500, size: int = 32_768) -> bytes:
    """A dictionary for pages (page_id, html), from a sample of `n`; none where there are too few to train on."""
    rows = sampled(pages.where(F.octet_length("html").between(1, 100_000)), "page_id", n).select(utf8("html").alias("html")).collect()
    try:
        return zstandard.train_dictionary(size, [bytes(r.html) for r in rows]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages (page_id, url, html) as archives and return their names: (path, n_records).

    Of pages with the same payload of at least `least_bytes` bytes, the one of
    the largest page_id is a response and the others are revisits that refer to
    it without repeating the payload. A null html is an empty payload, a null
    url an empty address. Rows with equal page_id and payload are all responses
    where they are the largest. Other columns are not written.
    """
    spark = pages.sparkSession
    folder = new_run_dir(spark, "archives")
    dictionary = spark.sparkContext.broadcast(train(pages))
    html = F.coalesce(utf8("html"), F.lit(b""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    first = pages.where(F.octet_length("html") >= least_bytes).groupBy("sha1").agg(F.max("page_id").alias("first"))
    pages = pages.join(first, "sha1", "left").drop("sha1")

    def save(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        written = 0

        def records() -> Iterator[bytes]:
            nonlocal written
            for frame in frames:
                for page, url, body, original in zip(frame["page_id"], frame["url"], frame["html"], frame["first"], strict=True):
                    again = original == original and original is not None and original != page
                    headers = {
                        "WARC-Type": "revisit" if again else "response",
                        "WARC-Record-ID": f"<urn:page:{page}>",
                        "WARC-Date": "1970-01-01T00:00:00Z",
                        "WARC-Target-URI": " ".join((url or "").split()),
                        "WARC-Payload-Digest": f"sha1:{digest(body)}",
                        "Payload-Length": str(len(body)),
                    }
                    if again:
                        headers["WARC-Refers-To"] = f"<urn:page:{int(original)}>"
                        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                    written += 1
                    yield record(headers, b"" if again else body)

        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith(("/", "file:")) else f"/{folder}")
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            write_archive(out, dictionary.value, records())
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "n_records": [written]})

    return settled(pages.mapInPandas(save, "path string, n_records long"), "archive-names")


def read_pages(archives: DataFrame) -> DataFrame:
    """The records of archives (path), one row each, checked against their own headers.

    Returns page_id, url, record_type, refers_to, payload_digest, payload_bytes
    (both of the full payload) and payload, which is null for a revisit.
    """

    def load(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
        for frame in frames:
            for path in frame["path"]:
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as source:
                    for headers, block in read_archive(source):
                        again = headers["WARC-Type"] == "revisit"
                        number = [int(headers[k][len("<urn:page:") : -1]) if k in headers else None for k in ("WARC-Record-ID", "WARC-Refers-To")]
                        rows.append((number[0], headers["WARC-Target-URI"], headers["WARC-Type"], number[1], headers["WARC-Payload-Digest"][5:], int(headers["Payload-Length"]), None if again else block))
                        size += len(block)
                        if size > 16_000_000:
                            yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})
                            rows, size = [], 0
                yield pd.DataFrame(rows, columns=columns).astype({"refers_to": "Int64"})

    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    n = max(1, archives.count())
    return archives.select("path").repartition(n).mapInPandas(load, schema)
