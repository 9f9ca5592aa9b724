"""Read and write web pages as dictionary-compressed WARC files.

I/O uses Spark's built-in reader and writer, so any Spark-supported file system works, and failed
or duplicate task attempts leave no orphaned files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, make_valid_utf8, sha2, struct, unhex, when

from ebbwatch.llm import warc_format
from ebbwatch.llm.rows import text_bytes
from ebbwatch.llm.tasks import CHUNK_BYTES, spark_to_arrow_schema, ship_library
from ebbwatch.runtime.files import Folder
from ebbwatch.runtime.scratch import Workspace

SUFFIX = ".warc.zst"
RECORD_SCHEMA = (
    "archive string, offset bigint, length bigint, record_type string, record_id string, "
    "page_id bigint, url string, refers_to_record string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)
_ROWS_PER_BATCH = 256
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


@dataclass(frozen=True)
class CompressionSettings:
    """Zstandard settings. Each task trains a dictionary on its first ``sample_bytes`` of records.

    Tasks roll over to a new file after ``archive_bytes``. Each file is held in memory while it is
    written or read.
    """

    level: int = 6
    dictionary_bytes: int = 112 << 10
    sample_bytes: int = 4 << 20
    archive_bytes: int = 32 << 20


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    compression: CompressionSettings = CompressionSettings(),
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    The payload is the UTF-8 HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the highest ID becomes a response, and the
    rest become revisits that reference it and store no payload. Rows tied for that ID are all
    responses, and null IDs sort lowest. Null URLs are omitted; spaces and control characters in
    URLs are percent-encoded. Other columns are ignored. Empty input produces a directory with no
    records.
    """
    spark = pages.sparkSession
    captured_at = (captured_at or datetime.now()).astimezone(timezone.utc)
    df = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))
    ship_library(spark)
    with Workspace(spark) as workspace:
        by_digest = df.filter(F.length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        groups = by_digest.agg(
            count("*").alias("n"), F.max(struct("page_id", "url")).alias("kept")
        )
        df = df.join(
            workspace.table(groups.filter("n > 1").drop("n")), "content", "left"
        )
        original = when(~col("page_id").eqNullSafe(col("kept.page_id")), col("kept"))
        build_archives = partial(
            _build_archives, captured_at.strftime("%Y-%m-%dT%H:%M:%SZ"), compression
        )
        df = df.withColumn("original", original).drop("kept")
        archives = df.mapInArrow(build_archives, "file binary")
        # The text writer passes bytes through and ends each row with a frame that readers skip.
        writer = archives.select(col("file").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(path, compression="none", lineSep=warc_format.EMPTY_FRAME.decode())
    folder = Folder(spark, path)
    for name in folder.names("part-*.txt"):
        folder.rename(name, name.removesuffix(".txt") + SUFFIX)


def _build_record_id(page: dict, content_hash: bytes) -> str:
    name = f"{page['page_id']} {page['url']} {content_hash.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _escape_header_url(url: str | None) -> str | None:
    return url and _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(page, page["content"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _build_record_id(original, page["content"]),
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    response = warc_format.serialize_message(
        "HTTP/1.1 200 OK", headers, b"" if original else payload
    )
    return warc_format.serialize_record(fields, response)


def _build_archives(
    date: str, compression: CompressionSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_page_record(page, date)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
        for page in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
    )
    sample = list(_take_until_size(records, compression.sample_bytes, len))
    if not sample:
        return
    dictionary = warc_format.train_dictionary(sample, compression.dictionary_bytes)
    compressor = zstandard.ZstdCompressor(
        compression.level, dictionary, write_checksum=True
    )
    frames = map(compressor.compress, chain(sample, records))
    dictionary_frame = warc_format.build_dictionary_frame(dictionary)
    while archive_frames := list(
        _take_until_size(frames, compression.archive_bytes, len)
    ):
        yield pa.record_batch({"file": [b"".join([dictionary_frame, *archive_frames])]})


def _take_until_size(items: Iterator, limit: int, size_func) -> Iterator:
    """Yield items until their total size reaches ``limit``, leaving the rest unconsumed."""
    for item in items:
        yield item
        limit -= size_func(item)
        if limit <= 0:
            return


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from the archives under ``path`` as ``RECORD_SCHEMA``.

    ``offset`` and ``length`` locate a record's frame in its ``archive``. ``payload_bytes`` and the
    hex SHA-1 ``payload_digest`` describe the full payload, even for revisits, whose ``payload`` is
    null. A corrupt frame or a payload digest mismatch fails the job.
    """
    ship_library(spark)
    files = spark.read.load(path, "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    read_archives = partial(_read_archives, spark_to_arrow_schema(RECORD_SCHEMA))
    return files.select("path", "content").mapInArrow(read_archives, RECORD_SCHEMA)


def _read_archives(
    schema: pa.Schema, files: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in files
        for path, content in zip(batch["path"].to_pylist(), batch["content"])
        for row in _read_archive(path, memoryview(content.as_buffer()))
    )
    while chunk := list(
        _take_until_size(
            rows, CHUNK_BYTES, lambda row: 512 + len(row["payload"] or b"")
        )
    ):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _read_archive(path: str, archive: memoryview) -> Iterator[dict]:
    for offset, length, content in warc_format.iter_frames(archive):
        fields, block = warc_format.parse_record(content)
        if fields["warc-type"] not in ("response", "revisit"):
            continue
        headers, payload = warc_format.parse_message(block)
        algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(
            ":"
        )
        expected_digest = (
            base64.b32decode(expected_digest).hex() if algorithm == "sha1" else None
        )
        if fields["warc-type"] == "revisit":
            size = _parse_int_field(headers, "content-length")
            digest = expected_digest
            payload = None
        else:
            size = len(payload)
            digest = hashlib.sha1(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"the payload at byte {offset} of {path} contradicts its digest"
            )
        yield {
            "archive": path,
            "offset": offset,
            "length": length,
            "record_type": fields["warc-type"],
            "record_id": fields.get("warc-record-id"),
            "page_id": _parse_int_field(fields, "page-id"),
            "url": fields.get("warc-target-uri"),
            "refers_to_record": fields.get("warc-refers-to"),
            "refers_to": _parse_int_field(fields, "refers-to-page-id"),
            "payload_bytes": size,
            "payload_digest": digest,
            "payload": payload,
        }


def _parse_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html``, joining each revisit to its original payload."""
    responses, revisits = (
        records.filter(f"record_type = '{t}'") for t in ("response", "revisit")
    )
    originals = responses.select(col("record_id").alias("refers_to_record"), "payload")
    originals = originals.dropDuplicates(["refers_to_record"])
    restored = revisits.drop("payload").join(originals, "refers_to_record", "left")
    html = col("payload").cast("string").alias("html")
    return responses.unionByName(restored).select("page_id", "url", html)
