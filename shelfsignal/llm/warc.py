"""Read and write web archives (WARC 1.1) compressed with a Zstandard dictionary.

The layout follows "Zstandard Compression for WARC Files": a skippable frame with the dictionary,
then one frame per record, so that each record can be read independently. I/O goes through Spark's
file sources, so archives use Spark's commit protocol and work on any file system it supports.
"""

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.pandas.types import from_arrow_schema

from shelfsignal.llm.arrays import split_batches
from shelfsignal.llm.records import Batches
from shelfsignal.llm.tables import bounded_sample, deduplicate_by_key, stored
from shelfsignal.operators.joins import broadcast_if_small
from shelfsignal.storage.paths import SharedPath

ARCHIVE_SUFFIX = ".warc.zst"
DICTIONARY_MAGIC = 0x184D2A5D

_FRAME_HEADER_FORMAT = "<II"
_FRAME_HEADER_BYTES = struct.calcsize(_FRAME_HEADER_FORMAT)
# Spark's text writer appends a line separator to each value, so use an empty skippable frame.
_END_FRAME = struct.pack(_FRAME_HEADER_FORMAT, 0x184D2A50, 0).decode("ascii")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_READ_BATCH_BYTES = 2**22

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 2**25,
    dictionary_bytes: int = 2**16,
    sample_bytes: int = 2**22,
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest
    id becomes a response record and the others become revisit records. The dictionary is trained
    on at most ``sample_bytes`` of payload and is omitted if there are too few records. A task rolls
    over to a new archive after ``archive_bytes``.

    Null html is written as an empty payload, and payloads are never truncated. A missing URL
    becomes ``about:blank``, and invalid URL characters are percent-encoded. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input produces a
    directory with no records.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    pages = deduplicate_by_key(pages.select("page_id", "url", payload), "page_id")
    digests = stored(
        pages.selectExpr(
            "page_id", "length(payload) AS bytes", "unhex(sha2(payload, 256)) digest"
        )
    )
    revisits = broadcast_if_small(_find_revisits(digests, min_revisit_bytes))
    records = pages.join(revisits, "page_id", "left")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    sample_ids = bounded_sample(
        digests.drop("digest"), "page_id", sample_bytes // 2**10, sample_bytes
    )
    sample = (
        records.join(sample_ids, "page_id").toArrow().sort_by("page_id").to_pylist()
    )
    dictionary = _train_dictionary(
        [_serialize_record(date, **row) for row in sample], dictionary_bytes
    )

    archives = records.mapInArrow(
        partial(_pack_archives, date, dictionary, archive_bytes), "value binary"
    )
    writer = archives.select(col("value").cast("string")).write
    writer.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep=_END_FRAME
    )
    _rename_archives(SharedPath(pages.sparkSession, output_dir))


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the response and revisit records in a directory, failing on a payload digest mismatch.

    Returns ``page_id``, ``record_id``, ``record_type``, ``url``, ``payload_digest`` (base32 SHA-1),
    and either ``payload`` or ``refers_to``, the id of the record that holds the payload.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(input_dir)
    )
    return files.select("content").mapInArrow(
        _unpack_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def _find_revisits(digests: DataFrame, min_bytes: int) -> DataFrame:
    """Map the ``page_id`` of each duplicate page to the ``response`` page holding its payload."""
    responses = (
        digests.where(col("bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response"), count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates = digests.join(stored(responses), "digest").where("page_id <> response")
    return stored(duplicates.select("page_id", "response"))


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(date: str, page_id: int) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}').urn}>"


def _serialize_record(
    date: str, page_id: int, url: str | None, payload: bytes, response: int | None
) -> bytes:
    warc_headers = {
        "WARC-Type": "response" if response is None else "revisit",
        "WARC-Record-ID": _record_id(date, page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_headers)
    if response is None:
        block += payload
    else:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, response),
        }
    return (
        _serialize_header("WARC/1.1", warc_headers | {"Content-Length": len(block)})
        + block
        + b"\r\n\r\n"
    )


def _serialize_header(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items()]
    return "\r\n".join([start_line, *lines, "\r\n"]).encode()


def _train_dictionary(records: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, records, k=1024, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _pack_archives(
    date: str, dictionary: bytes, limit: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    compressor = zstandard.ZstdCompressor(dict_data=zstd_dict, write_checksum=True)
    frame_header = struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_MAGIC, len(dictionary))
    dictionary_frame = frame_header + dictionary if zstd_dict else b""
    frames = bytearray()
    for batch in split_batches(batches, "payload"):
        for row in batch.to_pylist():
            frames += compressor.compress(_serialize_record(date, **row))
            if len(frames) >= limit:
                yield pa.record_batch({"value": [dictionary_frame + frames]})
                frames.clear()
    if frames:
        yield pa.record_batch({"value": [dictionary_frame + frames]})


def _rename_archives(directory: SharedPath) -> None:
    for name in directory.names():
        if name.endswith(".txt"):
            archive = directory / (name.removesuffix(".txt") + ARCHIVE_SUFFIX)
            if not directory.file_system.rename(
                (directory / name).hadoop_path, archive.hadoop_path
            ):
                raise OSError(f"could not create {archive.uri}")


def _unpack_archives(batches: Batches) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for archive in batch["content"]:
            for headers, block in _parse_records(memoryview(archive.as_buffer())):
                if headers["warc-type"] in ("response", "revisit"):
                    records.append(_record_to_row(headers, block))
                    buffered_bytes += len(block)
                if buffered_bytes >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_records(archive: memoryview) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers, keyed by lowercase name, and its content block."""
    dictionary = None
    if (
        archive
        and (frame_header := struct.unpack_from(_FRAME_HEADER_FORMAT, archive))[0]
        == DICTIONARY_MAGIC
    ):
        end = _FRAME_HEADER_BYTES + frame_header[1]
        dictionary = zstandard.ZstdCompressionDict(
            bytes(archive[_FRAME_HEADER_BYTES:end])
        )
        archive = archive[end:]
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        archive, read_across_frames=True
    )
    stream = io.BufferedReader(reader)
    while stream.readline():
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers['warc-record-id']} is cut off")
        yield headers, block


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    payload = (
        block.partition(b"\r\n\r\n")[2] if headers["warc-type"] == "response" else None
    )
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if payload is not None and _payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {headers['warc-record-id']} does not match its digest"
        )
    return {
        "page_id": int(headers["warc-page-id"]) if "warc-page-id" in headers else None,
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "refers_to": headers.get("warc-refers-to"),
        "url": headers["warc-target-uri"],
        "payload_digest": digest,
        "payload": payload,
    }
