"""Tests that WARC archives round-trip exactly and their indexes let standard gzip readers seek to each record."""

import base64
import gzip
import hashlib
import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table
from wagelake.files import Folder
from wagelake.llm import blobs, warc
from wagelake.llm.warc_records import CorruptArchiveError, split_records

PAGES_SCHEMA = "page_id long, url string, html string"


def record(record_id: int, block: bytes) -> bytes:
    """Build a synthetic WARC record that mimics the output of a third-party tool."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_indexed_records(archive_dir: Path) -> list[bytes]:
    """Read every record by seeking to its indexed offset, using only the standard library."""
    records = []
    for index_file in sorted(archive_dir.glob("*.index.json.gz")):
        for entry in map(
            json.loads, gzip.decompress(index_file.read_bytes()).splitlines()
        ):
            with (archive_dir / entry["archive"]).open("rb") as archive:
                archive.seek(entry["offset"])
                records.append(gzip.decompress(archive.read(entry["length"])))
    return records


def test_normalise_splits_stream_into_gzip_members_and_preserves_bytes(spark, tmp_path):
    randbytes = random.Random(0).randbytes
    blocks = [
        b"",
        b"\r\n\r\n\r\n\r",
        b"\xff\xfe\x00",
        record(9, b"inner"),
        b"z" * (17 << 20),
        *map(randbytes, [900] * 40),
    ]
    records = [record(record_id, block) for record_id, block in enumerate(blocks)]
    source, target = tmp_path / "in", tmp_path / "out"
    (source / "deep").mkdir(parents=True)
    (source / "deep" / "a crawl.warc.gz").write_bytes(
        gzip.compress(b"".join(records[:-2]) + b"\r\n")
    )
    (source / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[-2:])))
    (source / "empty.warc.gz").write_bytes(gzip.compress(b""))
    warc.normalise_archives(spark, str(source), str(target), archive_bytes=20_000)

    archives = sorted(target.glob("*.warc.gz"))
    assert len(archives) > 3 and all(file.stat().st_size <= 20_000 for file in archives)
    assert b"".join(
        gzip.decompress(file.read_bytes()) for file in archives
    ) == b"".join(records)
    assert read_indexed_records(target) == records

    actual = (
        warc.read_records(spark, str(target))
        .select("record_id", "payload_bytes", "payload_digest")
        .collect()
    )
    assert set(actual) == {
        (f"<urn:x:{n}>", len(block), digest(block)) for n, block in enumerate(blocks)
    }
    entries_df = warc.read_index(spark, str(target)).filter(
        F.col("record_id").isin("<urn:x:2>", "<urn:x:30>")
    )
    fetched_df = warc.fetch_records(str(target), entries_df.union(entries_df)).select(
        "record_id", "payload"
    )
    assert sorted(fetched_df.collect()) == [
        ("<urn:x:2>", blocks[2]),
        ("<urn:x:30>", blocks[30]),
    ]


@pytest.mark.parametrize("min_revisit_bytes", [0, 10])
def test_pages_round_trip_and_duplicates_become_revisit_records(
    spark, tmp_path, both_plans, min_revisit_bytes
):
    texts = [*EDGE_CASE_TEXTS, prose(0, 60_000), "one", *[prose(1, 50)] * 30]
    rows = [(100 - i, f"http://example.org/{i}", text) for i, text in enumerate(texts)]
    rows += [
        (-1, None, "no url"),
        (-2, "http://example.org/\r\n\r\nx", "bad url"),
        (None, None, texts[-1]),
        rows[3],
    ]
    pages_df = table(
        spark, [(*row, "clash") for row in rows], f"{PAGES_SCHEMA}, payload string"
    )
    warc.export_pages(pages_df, str(tmp_path), min_revisit_bytes=min_revisit_bytes)

    def build_expected_record(page_id: int | None, payload: bytes) -> tuple:
        original_id = min(
            row[0] for row in rows if row[0] and (row[2] or "").encode() == payload
        )
        if page_id and page_id > original_id and len(payload) >= min_revisit_bytes:
            return page_id, "revisit", original_id, len(payload), digest(payload), None
        return page_id, "response", None, len(payload), digest(payload), payload

    records_df = warc.read_records(spark, str(tmp_path)).select(
        warc.parse_page_id("record_id"),
        "record_type",
        warc.parse_page_id("refers_to"),
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    expected = [
        build_expected_record(page_id, (html or "").encode())
        for page_id, _, html in rows
    ]
    assert sorted(map(tuple, records_df.collect()), key=str) == sorted(
        expected, key=str
    )
    index_entries = warc.read_index(spark, str(tmp_path)).collect()
    assert sorted(row.payload_digest for row in index_entries) == sorted(
        row[4] for row in expected
    )
    assert {"about:blank", "http://example.org/    x"} <= {
        row.target_uri for row in index_entries
    }


def test_fetch_scans_archives_only_without_direct_storage_access(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "a b%")
    pages = [(page_id, None, prose(page_id, 500)) for page_id in range(20)]
    warc.export_pages(table(spark, pages, PAGES_SCHEMA), path)
    entry_df = warc.read_index(spark, path).filter(warc.parse_page_id("record_id") == 7)
    for scans_archives in (False, True):
        fetched_df = warc.fetch_records(path, entry_df)
        assert [row.payload.decode() for row in fetched_df.collect()] == [pages[7][2]]
        assert (
            any(file.endswith(".warc.gz") for file in fetched_df.inputFiles())
            == scans_archives
        )
        monkeypatch.setattr(blobs, "direct_access", lambda *_: None)


@pytest.mark.parametrize("arrow_opens_store", [True, False])
def test_driver_renames_files_only_without_direct_storage_access(
    spark, tmp_path, monkeypatch, arrow_opens_store
):
    if arrow_opens_store:
        monkeypatch.setattr(
            Folder, "move", lambda *_: pytest.fail("The application renamed a file")
        )
    else:
        monkeypatch.setattr(blobs, "_open", lambda *_: None)
    contents = {f"{i}.bin": bytes([i, 0]) for i in range(30)}
    blobs.write_files(
        table(
            spark, [(name, 0, contents[name]) for name in contents], blobs.CHUNK_SCHEMA
        ),
        str(tmp_path),
    )
    assert {file.name: file.read_bytes() for file in tmp_path.glob("[!.]*")} == {
        **contents,
        "_SUCCESS": b"",
    }


def test_rename_is_idempotent_but_fails_on_missing_file(tmp_path):
    (tmp_path / "stage" / "file=a").mkdir(parents=True)
    (tmp_path / "stage" / "file=a" / "part-0").write_text("content")
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    list(
        blobs._rename_in_task(
            filesystem, "stage", [pa.record_batch({"part": ["file=a/part-0"]})] * 2
        )
    )
    assert (tmp_path / "a").read_text() == "content"
    with pytest.raises(OSError):
        list(
            blobs._rename_in_task(
                filesystem, "stage", [pa.record_batch({"part": ["file=b/part-0"]})]
            )
        )


def test_exporting_empty_table_writes_no_records(spark, tmp_path):
    warc.export_pages(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert (
        warc.read_records(spark, str(tmp_path)).collect()
        == warc.read_index(spark, str(tmp_path)).collect()
        == []
    )


def test_records_are_parsed_across_chunk_boundaries():
    records = [record(0, b"a\r\n\r\nb"), record(1, b"")]
    stream = b"".join(records)
    for chunk_size in range(1, 40):
        chunks = (
            stream[start : start + chunk_size]
            for start in range(0, len(stream), chunk_size)
        )
        assert [parsed.raw for parsed in split_records(chunks, "test")] == records


# Each stream is deliberately corrupted.
@pytest.mark.parametrize(
    "stream",
    [
        b"<html>",
        record(0, b"abcdef")[:-7],
        record(0, b"abc").replace(b": 3", b": 2"),
        b"WARC/1.0\r\nA: b\r\n\r\n\r\n\r\n",
    ],
)
def test_rejects_corrupt_stream(stream):
    with pytest.raises(CorruptArchiveError):
        list(split_records([record(1, b"sound"), stream], "test"))


def test_corrupt_archive_fails_with_file_name_and_writes_no_output(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record(0, b"x" * 50)[:-20]))
    with pytest.raises(Exception, match="cut.warc.gz"):
        warc.normalise_archives(
            spark, str(tmp_path / "cut.warc.gz"), str(tmp_path / "out")
        )
    assert not list((tmp_path / "out").iterdir())
