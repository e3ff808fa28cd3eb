"""Tests for WARC bundles: lossless round trips, format compatibility and corruption handling."""

import base64
import hashlib
import random
import struct
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit

from callmetrics.llm.jobs import archived_pages
from callmetrics.llm.seekable import CorruptArchiveError
from callmetrics.llm.warc_records import Capture, parse_records, encode_response
from callmetrics.llm.web_archive import ArchiveLayout, WebArchive, resolve_revisits
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    get_sample_dir,
    read_sample_rows,
)
from tests.support.compare import assert_same_rows, frame, to_tuples

RNG = random.Random(11)
NOON = datetime(2026, 2, 2, 12)
SMALL_LAYOUT = ArchiveLayout(frame_bytes=4000, bundle_bytes=6000)

# Synthetic pages. One body mimics a WARC record, and one URL attempts header injection.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
TEXTS = [" ".join(generate_random_words(RNG, 100)) for _ in range(120)]
BODIES = [
    *TEXTS,
    *[TEXTS[0]] * 70,
    *EDGE_CASE_TEXTS * 2,
    FAKE_WARC_HEADER,
    "é" * 3_000_000,
]
PAGES = [(n - 5, f"https://example.test/{n}", html) for n, html in enumerate(BODIES)]
PAGES += [(2**60, None, "a"), (2**60, "", "b"), (900, "/ü x\r\nPage-ID: 1", "c")]


def create_pages_df(spark, rows):
    pages_df = frame(
        spark, "page_id bigint, url string, html string", rows
    ).repartition(3)
    conflicting_columns = [
        "payload",
        "sha1",
        "sha256",
        "original",
        "rows",
        "frame",
        "record_id",
    ]
    return pages_df.withColumns(dict.fromkeys(conflicting_columns, lit("clash")))


def iter_expected_records(
    rows: list[tuple], min_revisit_bytes: int = 0
) -> Iterator[tuple]:
    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    max_id_by_payload = {payload: page_id for page_id, payload in sorted(payloads)}
    for page_id, payload in payloads:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if max_id_by_payload[payload] == page_id or len(payload) < min_revisit_bytes:
            yield page_id, len(payload), digest, "response", None
        else:
            yield page_id, len(payload), digest, "revisit", max_id_by_payload[payload]


@pytest.fixture
def archive(spark, tmp_path) -> WebArchive:
    web_archive = WebArchive(spark, f"{tmp_path}/an archive")
    web_archive.write(create_pages_df(spark, PAGES), NOON, layout=SMALL_LAYOUT)
    return web_archive


@pytest.fixture
def bundles(archive, tmp_path) -> Path:
    return tmp_path / "an archive" / "bundles"


def test_archived_pages_match_reference_on_sample_data(spark):
    rows = read_sample_rows("page_id", "url", "html", table="pages")
    assert_same_rows(
        archived_pages(spark, get_sample_dir()), iter_expected_records(rows)
    )


@pytest.mark.parametrize("from_bytes", [0, 10])
def test_duplicate_payloads_become_revisits_of_max_page_id(
    spread, tmp_path, from_bytes
):
    rows = [
        *PAGES,
        *PAGES[:9],
        *PAGES[180:200],
        (None, "https://example.test/", TEXTS[1]),
    ]
    create_pages_df(spread, rows).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = archived_pages(spread, str(tmp_path), revisit_from_bytes=from_bytes)
    assert_same_rows(result_df, iter_expected_records(PAGES, from_bytes))


def test_pages_round_trip_and_orphaned_bundles_are_ignored(archive, bundles):
    orphan_bytes = next(bundles.iterdir()).read_bytes()
    (bundles / "00000-lost-attempt.warc.zst").write_bytes(orphan_bytes)
    encoded_urls = {None: "about:blank", "": "about:blank"}
    encoded_urls[PAGES[-1][1]] = "/%C3%BC%20x%0D%0APage-ID:%201"
    expected = [
        (page_id, encoded_urls.get(url, url), (html or "").encode())
        for page_id, url, html in PAGES
    ]
    records_df = resolve_revisits(archive.records(), "payload")
    assert_same_rows(records_df.select("page_id", "url", "payload"), expected)


def test_index_and_seek_tables_locate_all_records_with_standard_zstd_decoder(
    archive, bundles
):
    frames = {}
    for path in bundles.iterdir():
        data = path.read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", data[-9:])
        assert magic == 0x8F92EAB1 and path.name.endswith(".warc.zst")
        frames[path.name], start = [], 0
        for compressed_size, decompressed_size, _ in struct.iter_unpack(
            "<III", data[-9 - 12 * num_frames : -9]
        ):
            frames[path.name].append(
                zstandard.decompress(data[start : start + compressed_size])
            )
            assert len(frames[path.name][-1]) == decompressed_size
            start += compressed_size
        reader = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        assert reader.read() == b"".join(frames[path.name])

    entries = archive.index().collect()
    assert 3 < len(frames) < sum(map(len, frames.values())) < len(entries) == len(PAGES)
    for entry in entries:
        record = frames[entry.bundle][entry.frame][entry.offset :][: entry.length]
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert f"WARC-Record-ID: <{entry.record_id}>".encode() in header
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_lookup_decompresses_only_needed_frames_and_full_scan_reports_corruption(
    spark, archive, bundles
):
    target_entry = archive.index().filter("frame = 1").first()
    for path in bundles.iterdir():
        data = bytearray(path.read_bytes())
        data[40] ^= 0xFF
        path.write_bytes(data)
    ids_df = frame(
        spark,
        "record_id string",
        [(target_entry.record_id,)] * 2 + [("unknown",), (None,)],
    )
    assert to_tuples(archive.records(ids_df).select("page_id")) == [
        (target_entry.page_id,)
    ]
    with pytest.raises(PythonException, match=r"warc\.zst: the frame at byte 0"):
        archive.records().collect()


@pytest.mark.parametrize(
    "spoil", [lambda r: r[:-5], lambda r: r.replace(b"body", b"bodY")]
)
def test_rejects_truncated_or_modified_record(spoil):
    capture = Capture(
        1, "https://example.test/", hashlib.sha1(b"body").digest(), "2026"
    )
    with pytest.raises(CorruptArchiveError):
        list(parse_records(spoil(encode_response(capture, b"body"))))


def test_empty_input_creates_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    empty_archive = WebArchive(spark, str(tmp_path))
    empty_archive.write(create_pages_df(spark, []), NOON)
    assert empty_archive.records().isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        empty_archive.write(create_pages_df(spark, PAGES[:1]), NOON)
