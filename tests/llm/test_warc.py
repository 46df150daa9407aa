import base64
import hashlib
import struct

import pytest
import zstandard

from cohortwise.llm import binary_files, warc_format
from cohortwise.llm.tables import SCHEMAS, read_corpus_table
from cohortwise.llm.warc import read_archives, write_archives
from tests.llm.support import EDGE_CASE_TEXTS, table

DATE = "2025-01-01T00:00:00Z"


def round_trip(pages, folder, **options):
    write_archives(pages, f"{folder}/archives", **options)
    return (
        read_archives(pages.sparkSession, f"{folder}/archives")
        .filter("record_type != 'warcinfo'")
        .collect()
    )


def test_archives_start_with_dictionary_and_records_decompress_independently(
    spark, data_root, tmp_path
):
    pages = read_corpus_table(spark, str(data_root / "sf0.01"), "pages").coalesce(1)
    records = round_trip(pages, tmp_path, archive_bytes=150_000, dictionary_records=150)
    assert {(r.page_id, r.url, r.payload.decode()) for r in records} == set(
        map(tuple, pages.collect())
    )

    files = sorted(tmp_path.glob("archives/*.warc.zst"))
    assert len(files) > 1
    bytes_with_dict = bytes_without_dict = 0
    for file in files:
        content = file.read_bytes()
        magic, dict_size = struct.unpack_from("<II", content)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + dict_size])
        )
        assert magic == 0x184D2A5D and dictionary.dict_id()
        bytes_with_dict += len(content) - dict_size
        for record in (
            record for record in records if record.archive.endswith(file.name)
        ):
            assert (
                zstandard.get_frame_parameters(content[record.offset :]).dict_id
                == dictionary.dict_id()
            )
            decompressed = zstandard.ZstdDecompressor(dictionary).decompress(
                content[record.offset :]
            )
            assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
                record.payload + b"\r\n\r\n"
            )
            bytes_without_dict += len(zstandard.compress(decompressed))
    assert bytes_with_dict < 0.85 * bytes_without_dict


def test_edge_case_pages_and_duplicate_payloads_round_trip(
    spark, either_size, tmp_path
):
    # Synthetic inputs: a payload that looks like a WARC record, and a URL that attempts header injection.
    htmls = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        "<p>long</p>" * 600_000,
    ]
    htmls = [*htmls, *["copy"] * 300, *htmls]
    urls = [
        None,
        "",
        "http://example.com/é x\r\nWARC-Type: request",
        "http://example.com/a?b=%20",
    ]
    rows = [(1000 - n, urls[n % 4], html) for n, html in enumerate(htmls)]
    pages = table(spark, rows, SCHEMAS["pages"]).selectExpr(
        "*", "1 AS payload", "1 AS content"
    )
    records = {record.page_id: record for record in round_trip(pages, tmp_path)}
    assert len(records) == len(rows)
    canonical_id_by_html = {html or "": page_id for page_id, _, html in rows}
    for page_id, _, html in rows:
        record, payload, canonical_id = (
            records[page_id],
            (html or "").encode(),
            canonical_id_by_html[html or ""],
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (record.payload_bytes, record.payload_digest) == (len(payload), digest)
        if page_id == canonical_id:
            assert (record.record_type, record.refers_to, record.payload) == (
                "response",
                None,
                payload,
            )
        else:
            assert (record.record_type, record.refers_to, record.payload) == (
                "revisit",
                canonical_id,
                None,
            )
            assert record.refers_to_record == records[canonical_id].record_id


def test_handles_ties_null_ids_and_small_payloads(spark, tmp_path):
    rows = [
        (1, "u", "same"),
        (1, "u", "same"),
        (None, "u", "same"),
        (None, "u", "own"),
        (2, "u", "x"),
        (3, "u", "x"),
    ]
    records = round_trip(
        table(spark, rows, SCHEMAS["pages"]), tmp_path, revisit_min_bytes=2
    )
    actual = sorted((r.page_id or 0, r.refers_to or 0) for r in records)
    assert actual == [(0, 0), (0, 1), (1, 0), (1, 0), (2, 0), (3, 0)]


def test_duplicate_rows_get_unique_record_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(binary_files, "change_suffixes", None)
    rows = [
        (1, "u", "same"),
        (1, "v", "same"),
        (2, "u", "same"),
        (None, "u", "own"),
        (3, "u", "x"),
    ] * 20
    records = round_trip(
        table(spark, rows, SCHEMAS["pages"]),
        tmp_path / "with space",
        revisit_min_bytes=2,
    )
    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == len(records) == len(rows)
    (referenced_id,) = {
        record.refers_to_record for record in records if record.record_type == "revisit"
    }
    assert (
        records_by_id[referenced_id].page_id,
        records_by_id[referenced_id].payload,
    ) == (1, b"same")


def test_records_round_trip_on_hadoop_only_filesystem(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(binary_files, "full_uri", lambda *_: "unknown://host/archives")
    records = round_trip(
        table(spark, [(1, "u", "é"), (2, "v", "é")], SCHEMAS["pages"]), tmp_path
    )
    assert sorted((r.page_id, r.refers_to, r.payload) for r in records) == [
        (1, None, "é".encode()),
        (2, 1, None),
    ]


def test_incomplete_write_cannot_be_read_or_overwritten(spark, tmp_path):
    def build_then_fail(_):
        yield b""
        raise OSError("stopped")

    folder = str(tmp_path / "archives")
    for message in ("stopped", "already exists"):
        with pytest.raises(Exception, match=message):
            binary_files.write_files(
                spark.range(0, 1, numPartitions=1),
                build_then_fail,
                folder,
                ".warc.zst",
                " ",
            )
    with pytest.raises(OSError, match="incomplete"):
        read_archives(spark, folder)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_tables_too_small_to_train_dictionary(spark, tmp_path, rows):
    assert len(round_trip(table(spark, rows, SCHEMAS["pages"]), tmp_path)) == len(rows)


def test_corrupt_or_truncated_data_raises():
    # A synthetic record, deliberately corrupted below.
    record = warc_format.build_page_record(
        DATE, 1, b"http://example.com/", b"<p>payload</p>"
    )
    with pytest.raises(ValueError, match="digest"):
        warc_format.parse_record(record.replace(b"<p>", b"<b>"))
    with pytest.raises(ValueError, match="length"):
        warc_format.parse_record(record[:-6])
    (archive,) = warc_format.compress_archives(
        [record], warc_format.train_dictionary([record]), DATE, 10_000, 3
    )
    with pytest.raises(ValueError, match="ends inside"):
        list(warc_format.iter_archive_records(memoryview(archive[:-3])))
