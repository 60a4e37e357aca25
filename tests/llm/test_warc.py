"""Test WARC archive round trips and the on-disk format."""

import random
import struct

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from shelfsignal.llm.warc import DICTIONARY_MAGIC, read_archives, write_archives
from tests.llm.corpora import collect_by_id, generate_words, make_dirty_input

SCHEMA = "page_id long, url string, html string"


def generate_pages(count):
    rng = random.Random(1)
    menu = " ".join(generate_words(rng, 100))
    bodies = [
        f"<nav>{menu}</nav><p>{' '.join(generate_words(rng, 40))}</p>"
        for _ in range(count)
    ]
    return [
        (page_id, f"http://pages.example/{page_id}", rng.choice(bodies))
        for page_id in range(count)
    ]


def test_payloads_round_trip_and_duplicates_refer_to_last_response(spark, tmp_path):
    pages = generate_pages(300)
    archive_dir = str(tmp_path / "archives")
    write_archives(
        spark.createDataFrame(pages, SCHEMA).coalesce(2),
        archive_dir,
        archive_bytes=20_000,
    )
    assert len(list(tmp_path.glob("archives/*.warc.zst"))) > 2
    records = {row.page_id: row for row in read_archives(spark, archive_dir).collect()}
    last_id_by_html = {html: page_id for page_id, _, html in pages}
    for page_id, url, html in pages:
        record = records[page_id]
        response = records[last_id_by_html[html]]
        assert record.url == url and response.payload == html.encode()
        assert record.refers_to == (None if record == response else response.record_id)
        assert record.payload_digest == response.payload_digest


def test_archive_starts_with_dictionary_and_has_one_frame_per_record(spark, tmp_path):
    pages_df = spark.createDataFrame(generate_pages(300), SCHEMA)
    write_archives(pages_df.coalesce(1), str(tmp_path / "a"))
    (archive,) = (path.read_bytes() for path in tmp_path.glob("a/*.warc.zst"))
    magic, dict_size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + dict_size])
    remaining = archive[8 + dict_size :]
    assert magic == DICTIONARY_MAGIC
    assert (
        zstandard.get_frame_parameters(remaining).dict_id == dictionary.dict_id() != 0
    )

    size_with_dict = len(remaining)
    size_without_dict = 0
    for _ in range(300):
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        record = decompressor.decompress(remaining)
        remaining = decompressor.unused_data
        assert (
            record.startswith(b"WARC/1.1\r\n") and record.count(b"WARC-Record-ID") == 1
        )
        size_without_dict += len(zstandard.compress(record))
    assert (
        struct.unpack("<II", remaining) == (0x184D2A50, 0)
        and size_with_dict < size_without_dict / 2
    )


def test_handles_edge_case_rows(spark, tmp_path):
    long_html = "é" * 3_000_000
    header_like_html = "\r\n\r\nWARC/1.1\r\n\0"
    pages = [(0, None, None), (1, "a b\r\nX: é", ""), (-3, "", header_like_html)]
    pages += [(4, "u", long_html), (6, "u", long_html)]
    pages_df = make_dirty_input(spark.createDataFrame(pages, SCHEMA), "page_id")
    write_archives(pages_df, f"{tmp_path}/a", min_revisit_bytes=1)
    assert collect_by_id(
        read_archives(spark, f"{tmp_path}/a"), "url", "record_type", "payload"
    ) == {
        0: ("about:blank", "response", b""),
        1: ("a%20b%0D%0AX:%20%C3%A9", "response", b""),
        -3: ("about:blank", "response", header_like_html.encode()),
        4: ("u", "revisit", None),
        6: ("u", "response", long_html.encode()),
    }


def test_empty_input_writes_no_records_and_existing_path_raises(spark, tmp_path):
    empty_df = spark.createDataFrame([], SCHEMA)
    archive_dir = str(tmp_path / "archives")
    write_archives(empty_df, archive_dir)
    assert read_archives(spark, archive_dir).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(empty_df, archive_dir)


def test_payload_digest_mismatch_raises(spark, tmp_path):
    pages_df = spark.createDataFrame([(1, "u", "genuine")], SCHEMA)
    write_archives(pages_df.coalesce(1), f"{tmp_path}/a")
    (archive,) = tmp_path.glob("a/*.warc.zst")
    # Corrupt the payload so it no longer matches the stored digest.
    corrupted_record = zstandard.decompress(archive.read_bytes()).replace(
        b"genuine", b"changed"
    )
    (tmp_path / "b.warc.zst").write_bytes(zstandard.compress(corrupted_record))
    with pytest.raises(PythonException, match="does not match its digest"):
        read_archives(spark, str(tmp_path)).collect()
