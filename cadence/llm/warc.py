"""Web archives: WARC files whose records are compressed one by one with a shared dictionary."""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from io import BufferedReader

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.text import saved
from cadence.session import scratch_path

#: Start of the skippable frame that holds an archive's dictionary.
DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
DICTIONARY_BYTES = 64 * 1024
#: Records gathered for the dictionary before the first of them is compressed, in bytes.
TRAINING_BYTES = 6_000_000
#: An empty skippable frame, which may stand anywhere between frames. Spark's text writer puts it
#: after every value, so the file is an archive and not lines.
BETWEEN_FRAMES = "P*M\x18\0\0\0\0"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def dictionary(records: list[bytes]) -> bytes:
    """A Zstandard dictionary built from these records; with too few to train one, their own text."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[-DICTIONARY_BYTES:]


def archive(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: the dictionary in a skippable frame, then a frame for each record."""
    first: list[bytes] = []
    size = 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= TRAINING_BYTES:
            break
    if not first:
        return
    shared = dictionary(first)
    yield DICTIONARY_MAGIC + len(shared).to_bytes(4, "little") + shared
    compress = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared)).compress
    yield from map(compress, first)
    first.clear()
    yield from map(compress, records)


def record(page_id: object, url: str | None, html: str | None, digest: str, refers_to: object, date: str) -> bytes:
    """One WARC record: a response with the page, or a revisit of the page that had the same payload."""
    payload = (html or "").encode()
    name = "" if page_id is None else page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{name}")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{key}: {value}\r\n" for key, value in fields.items())
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a WARC record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in the folder ``path``.

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads the one with the smallest id is
    archived as a response, larger ids refer to it as revisits without a payload; rows that share
    the smallest id, and rows without an id, are responses. A null url becomes a name made from the id.

    Each task writes one archive through Spark's own file commit, so a lost task leaves nothing
    behind and the folder can be in any store that Spark reaches.
    """
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest")
    digests = saved(pages.select("page_id", digest), "page-digests")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    rows = pages.select("page_id", "url", "html", digest).join(revisits, ["page_id", "digest"], "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def written(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (record(*row.values(), date) for batch in source for part in _few(batch) for row in part.to_pylist())
        for frame in archive(records):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["value"])

    frames = rows.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(written, "value binary")
    frames.select(F.col("value").cast("string")).write.option("lineSep", BETWEEN_FRAMES).text(path)


def _few(batch: pa.RecordBatch, rows: int = 100) -> Iterator[pa.RecordBatch]:
    return (batch.slice(start, rows) for start in range(0, batch.num_rows, rows))


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of each record in an archive."""
    if not content:
        return
    start = 8 + int.from_bytes(content[4:8], "little")
    shared = zstandard.ZstdCompressionDict(content[8:start])
    reader = zstandard.ZstdDecompressor(dict_data=shared).stream_reader(memoryview(content)[start:], read_across_frames=True)
    stream = BufferedReader(reader, 1 << 17)
    while stream.readline():
        fields = {}
        while line := stream.readline().strip():
            key, _, value = line.decode().partition(": ")
            fields[key] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of all archives in a folder: ``(page_id, url, payload_bytes, payload_digest,
    record_type, refers_to, payload)``, ids as strings.

    Size and digest are those of the full payload, for revisits too. A response whose payload
    doesn't match its digest raises an error. ``payload`` is null for revisits, and throughout
    if ``payloads`` is false. An archive is read as a whole, so it must fit in a task's memory.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def page(reference: str | None) -> str | None:
        return reference[len("<urn:page:") : -1] or None if reference else None

    def row(fields: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        response = fields["WARC-Type"] == "response"
        if response and b32encode(sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
        size = int(http.rpartition(b": ")[2])
        kept = payload if response and payloads else None
        return page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], size, digest, fields["WARC-Type"], page(fields.get("WARC-Refers-To")), kept

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.binary()]
        for batch in source:
            for content in batch.column(0):
                rows: list[tuple] = []
                for fields, block in records(content.as_py()):
                    rows.append(row(fields, block))
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], names)

    schema = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string, payload binary"
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report from the archives what became of each."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = scratch_path(spark, "archives")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    found = read_archives(spark, path, payloads=False)
    return found.select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )
