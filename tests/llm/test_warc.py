"""Tests for WARC archives: lossless round trips and file layout as seen by external readers."""

import struct
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import pytest
import zstandard

from ebbwatch.llm import warc_format
from ebbwatch.llm.warc import CompressionSettings, read_warc, restore_pages, write_warc
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, records

# Synthetic test pages. The last URL attempts a header injection.
PAGE_TEMPLATE = (
    "<html><head><title>Shop</title></head><body><nav>"
    + generate_text(0, 120)
    + "</nav><p>{}</p>"
)
ROWS = [
    *[
        (n, PAGE_TEMPLATE.format(generate_text(n, 30)), f"http://example.test/{n}")
        for n in range(100, 300)
    ],
    *[(n, "é" * 500, f"http://example.test/{n}") for n in (1, 3, 2, None)],
    *[(n, "e" * 999, "http://example.test/é") for n in (4, 5)],
    *[(6, "f" * 1000, "http://example.test/twice")] * 2,
    *EDGE_CASE_ROWS,
    (7, "\r\n\r\nWARC/1.1\r\n\r\n", "http://example.test/ \r\nWARC-Type: revisit"),
]


def make_pages(spark, rows):
    column_mapping = {
        "doc_id": "page_id",
        "text": "html",
        "source": "url",
        "size": "payload",
    }
    return documents(spark, rows).withColumnsRenamed(column_mapping)


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> Path:
    path = tmp_path_factory.mktemp("warc") / "crawl"
    captured_at = datetime(2024, 5, 6, tzinfo=timezone.utc)
    small_file_settings = CompressionSettings(archive_bytes=10_000)
    write_warc(
        make_pages(spark, ROWS), str(path), captured_at, compression=small_file_settings
    )
    return path


@pytest.fixture(scope="module")
def found(spark, archives) -> list[dict]:
    return records(read_warc(spark, str(archives)))


def test_round_trip_restores_all_pages(spark, archives):
    restored_df = restore_pages(read_warc(spark, str(archives))).select(
        "page_id", "html", "url"
    )
    encoded_url = "http://example.test/%20%0D%0AWARC-Type:%20revisit"
    expected = [
        (n, html or "", encoded_url if n == 7 else url) for n, html, url in ROWS
    ]
    assert Counter(map(tuple, restored_df.collect())) == Counter(expected)


def test_duplicate_1000_byte_payloads_become_revisit_records_of_max_id(found):
    revisits = [row for row in found if row["record_type"] == "revisit"]
    assert {(row["page_id"], row["refers_to"]) for row in revisits} == {
        (1, 3),
        (2, 3),
        (None, 3),
    }
    (response,) = [row for row in found if row["page_id"] == 3]
    for row in revisits:
        assert (row["payload"], row["payload_bytes"]) == (None, 1000)
        assert row["payload_digest"] == response["payload_digest"]


def test_records_support_random_access_with_embedded_dictionary(archives, found):
    assert len(list(archives.glob("*.warc.zst"))) > 3
    bytes_without_dict = bytes_with_dict = 0
    for row in found:
        content = (archives / Path(row["archive"]).name).read_bytes()
        magic, size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + size])
        )
        frame = content[row["offset"] : row["offset"] + row["length"]]
        assert magic == 0x184D2A5D
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        record = zstandard.ZstdDecompressor(dictionary).decompress(frame)
        assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
        assert b"\r\nWARC-Date: 2024-05-06T00:00:00Z\r\n" in record
        if row["page_id"] in range(100, 300):
            bytes_without_dict += len(zstandard.compress(record, 6))
            bytes_with_dict += len(frame)
    assert bytes_with_dict < 0.6 * bytes_without_dict


def test_truncated_or_corrupt_archive_raises(archives):
    # Simulate corruption by truncating copies of an archive or flipping a bit.
    content = max((file.read_bytes() for file in archives.glob("*.warc.zst")), key=len)
    bit_flipped = content[:-10] + bytes([content[-10] ^ 1]) + content[-9:]
    for corrupted in (content[:-20], content[:-3], bit_flipped):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(warc_format.iter_frames(memoryview(corrupted)))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)]], ids=["no rows", "one empty page"]
)
def test_handles_empty_input_and_empty_page(spark, tmp_path, rows):
    write_warc(make_pages(spark, rows), f"{tmp_path}/crawl")
    assert read_warc(spark, f"{tmp_path}/crawl").count() == len(rows)
