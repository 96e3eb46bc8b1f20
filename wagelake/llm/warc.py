"""Write, index and read web archives (WARC).

An archive compressed as a single gzip stream can only be read sequentially. ``normalise_archives``
decompresses the stream once, rewrites each record as its own gzip member, and writes a sidecar offset index
for each file. This allows random access to records and keeps each file small enough for a single task.
"""

import base64
import hashlib
import json
import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelake.files import ScratchFolder
from wagelake.llm import blobs
from wagelake.llm.inputs import (
    repartition_small_input,
    configure_workers,
    sanitize_text,
)
from wagelake.llm.warc_records import (
    BLANK_LINE,
    Record,
    ensure_trailing_zero_byte,
    gzip_member,
    decompress_members,
    split_records,
)
from wagelake.operators.joins import lookup_join
from wagelake.scratch import materialize, create_scratch_folder

ARCHIVE_BYTES = 32 << 20
INDEX_SCHEMA = (
    "archive string, offset long, length long, record_type string, record_id string, "
    "target_uri string, payload_digest string"
)

_RECORD_FIELDS = {
    "archive": (pa.string(), "string"),
    "offset": (pa.int64(), "long"),
    "length": (pa.int64(), "long"),
    "record_type": (pa.string(), "string"),
    "record_id": (pa.string(), "string"),
    "refers_to": (pa.string(), "string"),
    "target_uri": (pa.string(), "string"),
    "payload_digest": (pa.string(), "string"),
    "payload_bytes": (pa.int64(), "long"),
    "payload": (pa.binary(), "binary"),
}
_RECORD_SCHEMA = ", ".join(
    f"{name} {spark_type}" for name, (_, spark_type) in _RECORD_FIELDS.items()
)
_ARCHIVE, _INDEX = ".warc.gz", ".index.json.gz"
_ROWS_PER_BATCH = 256
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 alphabets used by Spark and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_pages(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row to the new directory ``path``, each file as a single gzip stream.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest id is written as the response and the other ids as
    revisit records, which keep the HTTP header but omit the body. Duplicate rows each produce a record.

    A row with a null id is always a response. A null URL becomes ``about:blank``, and control characters
    in a URL become spaces. Other columns are ignored, large pages are never split, and empty input
    produces an archive with no records.
    """
    rows = repartition_small_input(pages).select(
        F.col(id_column).cast("long").alias("id"),
        F.regexp_replace(
            F.coalesce(F.col(url_column), F.lit("about:blank")), r"\p{Cntrl}", " "
        ).alias("url"),
        sanitize_text(html_column).alias("payload"),
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    rows = rows.withColumn("content", F.unhex(F.sha2("payload", 256)))
    can_deduplicate = F.col("id").isNotNull() & (
        F.octet_length("payload") >= min_revisit_bytes
    )
    canonical_ids = (
        rows.filter(can_deduplicate)
        .groupBy("content")
        .agg(F.min("id").alias("owner"), F.max("id").alias("last"))
    )
    canonical_ids = materialize(
        canonical_ids.filter(F.col("owner") < F.col("last")).drop("last")
    )
    rows = lookup_join(rows, canonical_ids, "content")

    is_revisit = F.coalesce(F.col("id") > F.col("owner"), F.lit(False))
    http_header = _format_header_block(
        F.lit("HTTP/1.1 200 OK"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        _format_header_field("Content-Length", F.octet_length("payload")),
    )
    rows = rows.withColumns(
        {
            "block": F.concat(
                http_header, F.when(is_revisit, "").otherwise(F.col("payload"))
            ),
            "sha1": F.sha1("payload"),
        }
    )
    warc_header = _format_header_block(
        F.lit("WARC/1.1"),
        _format_header_field(
            "WARC-Type", F.when(is_revisit, "revisit").otherwise("response")
        ),
        _format_header_field(
            "WARC-Record-ID",
            F.coalesce(
                _format_record_id("id"), F.format_string("<urn:sha1:%s>", "sha1")
            ),
        ),
        _format_header_field("WARC-Date", F.lit(date)),
        _format_header_field("WARC-Target-URI", F.col("url")),
        _format_header_field(
            "WARC-Payload-Digest", F.concat(F.lit("sha1:"), _sha1_to_base32("sha1"))
        ),
        F.when(
            is_revisit,
            _format_header_field("WARC-Refers-To", _format_record_id("owner")),
        ),
        F.when(
            is_revisit, _format_header_field("WARC-Profile", F.lit(_REVISIT_PROFILE))
        ),
        F.lit("Content-Type: application/http; msgtype=response"),
        _format_header_field("Content-Length", F.octet_length("block")),
    )
    options = {
        "lineSep": BLANK_LINE.decode(),
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
    }
    rows.select(F.concat(warc_header, "block")).write.options(**options).text(path)


def _format_header_field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value.cast("string"))


def _format_header_block(*lines: Column) -> Column:
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(BLANK_LINE.decode()))


def _format_record_id(page_id_column: str) -> Column:
    return F.concat(
        F.lit("<urn:page:"), F.col(page_id_column).cast("string"), F.lit(">")
    )


def parse_page_id(record_id_column: str) -> Column:
    """Extract the page id from a record id generated by ``write_pages``. Return null for other formats."""
    return F.regexp_extract(record_id_column, r"^<urn:page:(-?\d+)>$", 1).try_cast(
        "long"
    )


def _sha1_to_base32(sha1_column: str) -> Column:
    groups = [
        F.lpad(F.conv(F.substring(sha1_column, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(F.concat(*groups), _SPARK_DIGITS, _BASE32_DIGITS)


def normalise_archives(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 6,
) -> None:
    """Rewrite the ``.gz`` archives under ``source`` as seekable, indexed archives in the new directory ``target``.

    Record bytes and order are preserved. Each source file is split into ``NAME-HASH-PART.warc.gz`` files
    of at most ``archive_bytes`` (unless a single record is larger), each with an ``.index.json.gz`` sidecar.
    A source file is streamed by one task, can be any size, and may already have multiple gzip members.
    An empty file produces no output. A corrupt file fails the job with an error naming it, and no output
    is committed.
    """
    configure_workers(spark)
    # The text source decompresses on read and passes bytes through unchanged, so it works as a byte stream.
    segments = spark.read.text(
        source,
        lineSep=BLANK_LINE.decode(),
        pathGlobFilter="*.gz",
        recursiveFileLookup=True,
    )
    segments = segments.select(
        F.col("_metadata.file_path").alias("source"),
        F.col("value").cast("binary").alias("piece"),
    )
    blobs.write_files(
        segments.mapInArrow(
            partial(_rewrite, archive_bytes, level), blobs.CHUNK_SCHEMA
        ),
        target,
    )


def _rewrite(
    archive_bytes: int, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["source"].to_pylist(), batch["piece"])
    )
    for source, segments in groupby(rows, itemgetter(0)):
        records = split_records(
            (segment.as_py() + BLANK_LINE for _, segment in segments), source
        )
        chunks = _iter_members_and_indexes(source, records, archive_bytes, level)
        while batch_rows := list(islice(chunks, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                list(map(list, zip(*batch_rows))), ["file", "position", "chunk"]
            )


def _iter_members_and_indexes(
    source: str, records: Iterator[Record], archive_bytes: int, level: int
) -> Iterator[tuple[str, int, bytes]]:
    stem = re.sub(
        r"[^A-Za-z0-9]+", "-", source.rpartition("/")[2].partition(".")[0]
    ).strip("-")
    stem = (
        f"{stem[:100] or 'archive'}-{hashlib.sha256(source.encode()).hexdigest()[:16]}"
    )
    part, offset, entries = 0, 0, []

    def build_index_chunk() -> tuple[str, int, bytes]:
        return (
            f"{stem}-{part:05d}{_INDEX}",
            0,
            ensure_trailing_zero_byte(gzip_member("".join(entries).encode(), level)),
        )

    for record in records:
        member = gzip_member(record.raw, level)
        if entries and offset + len(member) > archive_bytes:
            yield build_index_chunk()
            part, offset, entries = part + 1, 0, []
        archive_name = f"{stem}-{part:05d}{_ARCHIVE}"
        entry = {
            "archive": archive_name,
            "offset": offset,
            "length": len(member),
            **_get_record_metadata(record),
        }
        entries.append(json.dumps(entry) + "\n")
        yield archive_name, offset, (chunk := ensure_trailing_zero_byte(member))
        offset += len(chunk)
    if entries:
        yield build_index_chunk()


def _get_record_metadata(record: Record) -> dict[str, str | None]:
    digest = record.fields.get("warc-payload-digest")
    return {
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "target_uri": record.fields.get("warc-target-uri"),
        "payload_digest": digest and digest.removeprefix("sha1:"),
    }


def export_pages(
    pages: DataFrame, path: str, *, archive_bytes: int = ARCHIVE_BYTES, **write_options
) -> None:
    """Write pages as seekable, indexed archives. ``write_options`` are passed to ``write_pages``."""
    spark = pages.sparkSession
    staging_dir = ScratchFolder(spark, create_scratch_folder(spark, "warc"), "streams")
    try:
        write_pages(pages, f"{staging_dir.path}/files", **write_options)
        normalise_archives(
            spark, f"{staging_dir.path}/files", path, archive_bytes=archive_bytes
        )
    finally:
        staging_dir.remove()


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's location and metadata from the sidecar indexes written by ``normalise_archives``."""
    blobs.require_complete(spark, path)
    return spark.read.json(
        path, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{_INDEX}"
    )


def read_records(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Read every record written by ``normalise_archives``, with its location and, optionally, its ``payload``.

    ``payload_digest`` (base-32 SHA-1) and ``payload_bytes`` are computed from the payload that was read.
    Revisit records have a null payload and take both values from their headers, which describe the
    original payload.
    """
    configure_workers(spark)
    files = blobs.read_files(spark, path, f"*{_ARCHIVE}").withColumn("offset", F.lit(0))
    return files.mapInArrow(partial(_read_members, payloads), _RECORD_SCHEMA)


def fetch_records(path: str, entries: DataFrame) -> DataFrame:
    """Fetch the distinct records referenced by rows of ``read_index``, without decompressing any others.

    Tasks seek to each gzip member and read only its bytes. If the storage is only accessible through Spark,
    whose readers cannot seek, they fall back to loading the referenced archives in full.
    """
    spark = entries.sparkSession
    configure_workers(spark)
    if (filesystem := blobs.direct_access(spark, path)) is not None:
        locations = (
            entries.select("archive", "offset", "length")
            .distinct()
            .sortWithinPartitions("archive", "offset")
        )
        return locations.mapInArrow(
            lambda batches: _read_members(
                True, _read_members_at_offsets(filesystem, batches)
            ),
            _RECORD_SCHEMA,
        )

    entries_by_file = entries.groupBy(F.col("archive").alias("file"))
    locations = materialize(
        entries_by_file.agg(F.collect_set(F.struct("offset", "length")).alias("places"))
    )
    # Spark still lists every file in the scan, but only opens those that match this filter.
    archive_names = [row.file for row in locations.select("file").collect()]
    files = (
        blobs.read_files(spark, path, f"*{_ARCHIVE}")
        .filter(F.col("file").isin(archive_names))
        .join(locations, "file")
    )

    def extract_member(location: Column) -> Column:
        content = F.substring("content", location.offset + 1, location.length)
        return F.struct(location.offset.alias("offset"), content.alias("content"))

    members = files.select("file", F.inline(F.transform("places", extract_member)))
    return members.mapInArrow(partial(_read_members, True), _RECORD_SCHEMA)


def _read_members_at_offsets(
    filesystem: fs.FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for name, locations in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("archive")
    ):
        with filesystem.open_input_file(name) as archive:
            for location in locations:
                content = archive.read_at(location["length"], location["offset"])
                yield pa.record_batch(
                    {
                        "file": [name],
                        "offset": [location["offset"]],
                        "content": [content],
                    }
                )


def _read_members(
    payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        {
            "archive": name,
            "offset": base_offset + offset,
            "length": length,
            **_record_to_row(Record.parse(raw), payloads),
        }
        for batch in batches
        for name, base_offset, content in zip(
            batch["file"].to_pylist(), batch["offset"].to_pylist(), batch["content"]
        )
        for offset, length, raw in decompress_members(memoryview(content.as_buffer()))
    )
    schema = pa.schema(
        {name: arrow_type for name, (arrow_type, _) in _RECORD_FIELDS.items()}
    )
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _record_to_row(record: Record, with_payload: bool) -> dict:
    http_fields, payload = record.http_and_payload()
    row = {
        **_get_record_metadata(record),
        "refers_to": record.fields.get("warc-refers-to"),
    }
    if row["record_type"] == "revisit":
        content_length = http_fields.get("content-length", "")
        return {
            **row,
            "payload_bytes": (
                int(content_length) if content_length.isdecimal() else None
            ),
        }
    row["payload_digest"] = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        **row,
        "payload_bytes": len(payload),
        "payload": payload if with_payload else None,
    }
