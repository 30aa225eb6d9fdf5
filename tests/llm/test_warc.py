"""Archived pages come back byte for byte, and copies are stored once."""

from __future__ import annotations

import base64
import hashlib

import pytest
import zstandard
from pyarrow import fs

from wardflow.llm import warc

PAGES = [(1, "http://a/x y\r\nWARC-Type: evil", "<p>é</p>", "o"), (2, None, "<p>é</p>", "o"),
         (3, "http://a", None, None), (4, "", "", "o"), (5, "http://b", "once\r\n\r\n", "o"),
         (6, "http://c", "long " * 600_000, "o"), (5, "http://b", "once\r\n\r\n", "o")]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string, bundle string")


def sha(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_round_trip(spark, pages, tmp_path):
    index = warc.write_archive(pages, f"file://{tmp_path}/archive")
    got = {r.page_id: r for r in warc.read_archive(index).collect()}
    for page_id, _, html, _ in PAGES:
        row = got[page_id]
        assert (row.payload_digest, row.payload_bytes) == (sha(html), len((html or "").encode()))
        if row.record_type == "response":
            assert bytes(row.payload).decode() == (html or "")
    assert {k: r.refers_to for k, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, 6: None}
    assert index.count() == len(PAGES)


def test_small_payloads_are_never_revisits(pages, tmp_path):
    index = warc.write_archive(pages, f"file://{tmp_path}/archive", min_revisit_bytes=5)
    assert {r.page_id for r in warc.read_archive(index).collect() if r.record_type == "revisit"} == {1}


def test_bundles_are_ordinary_zstandard_files(pages, tmp_path):
    index = warc.write_archive(pages.coalesce(1), f"file://{tmp_path}/archive")
    (path,) = {r.bundle for r in index.collect()}
    store, inner = fs.FileSystem.from_uri(path)
    with store.open_input_file(inner) as file, zstandard.ZstdDecompressor().stream_reader(
            file, read_across_frames=True) as unpacked:
        data = unpacked.read()
    assert data.count(b"WARC/1.1\r\nWARC-Type: ") == len(PAGES)
    assert max(r.frame for r in index.collect()) > 0


def test_empty_table(pages, tmp_path):
    index = warc.write_archive(pages.limit(0), f"file://{tmp_path}/archive")
    assert warc.read_archive(index).count() == 0
