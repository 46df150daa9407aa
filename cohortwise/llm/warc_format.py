"""Serialize and parse WARC 1.1 records and the Zstandard frames that contain them."""

import base64
import hashlib
import string
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote_from_bytes

import zstandard

# Magic numbers and field values defined by the Zstandard and WARC specifications.
SKIPPABLE_MAGIC = 0x184D2A50
DICTIONARY_MAGIC = 0x184D2A5D
VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
BLANK_LINE = b"\r\n\r\n"

_FRAME_HEADER = "<II"
EMPTY_FRAME = struct.pack(_FRAME_HEADER, SKIPPABLE_MAGIC, 0)
DICTIONARY_BYTES = 110 << 10
_MIN_DICTIONARY_SAMPLES = 16
_READ_BYTES = 8 << 10


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_page_record(
    date: str,
    page_id: int | None,
    url: bytes,
    payload: bytes,
    original_id: int | None = None,
    original_url: bytes | None = None,
    repeat_no: int | None = None,
) -> bytes:
    """Serialize a page as a response record, or as a revisit with only HTTP headers if ``original_id`` is given.

    ``repeat_no`` gives duplicate pages distinct record ids. It must be ``None`` for the record that revisits reference.
    """
    digest = payload_digest(payload)
    target_uri = _target(url)
    is_revisit = original_id is not None
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(date, page_id, target_uri, digest, repeat_no),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": HTTP_RESPONSE,
    }
    if not is_revisit:
        return _build_record(fields, http_headers + payload)
    revisit_fields = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, original_id, _target(original_url), digest, None
        ),
        "WARC-Refers-To-Target-URI": _target(original_url),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original_id,
    }
    return _build_record(fields | revisit_fields, http_headers)


def parse_record(record: bytes) -> dict:
    """Parse a record into its fields and payload, validating the declared length and digest."""
    fields, block = _parse_headers(record)
    if len(block) != int(fields["content-length"]) + len(BLANK_LINE):
        raise ValueError(
            f"Record {fields.get('warc-record-id')} does not have its declared length."
        )
    payload = block[: -len(BLANK_LINE)]
    http_headers = {}
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _parse_headers(payload)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    if fields["warc-type"] == "revisit":
        payload = None
        size = _parse_optional_int(http_headers.get("content-length"))
        digest = declared_digest
    else:
        size = len(payload)
        digest = payload_digest(payload)
    if algorithm == "sha1" and digest != declared_digest:
        raise ValueError(
            f"Record {fields.get('warc-record-id')} does not have its declared digest."
        )
    return {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_optional_int(fields.get("warc-page-id")),
        "refers_to": _parse_optional_int(fields.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def train_dictionary(records: list[bytes]) -> bytes:
    """Train a Zstandard dictionary on sample records, repeating them if there are too few for the trainer."""
    if not records:
        return b""
    samples = records * -(-_MIN_DICTIONARY_SAMPLES // len(records))
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=256, d=8, split_point=1.0
    ).as_bytes()


def compress_archives(
    records: Iterable[bytes], dictionary: bytes, date: str, size: int, level: int
) -> Iterator[bytes]:
    """Compress records individually into archives of about ``size`` bytes, each starting with the dictionary."""
    records = iter(records)
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    for first_record in records:
        compress = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True
        ).compress
        compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary
        )
        archive = bytearray(
            struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
        archive += compress(_build_warcinfo_record(date, first_record)) + compress(
            first_record
        )
        while len(archive) < size and (record := next(records, None)):
            archive += compress(record)
        yield bytes(archive)


def iter_archive_records(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield each record's frame offset and content. The dictionary may be compressed, uncompressed or absent."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from(_FRAME_HEADER, archive, offset)
        if magic & ~0xF != SKIPPABLE_MAGIC:
            record, end = _read_frame(decompressor, archive, offset)
            yield offset, record
            offset = end
            continue
        offset += len(EMPTY_FRAME) + size
        if magic == DICTIONARY_MAGIC:
            dictionary = bytes(archive[offset - size : offset])
            if dictionary.startswith(zstandard.FRAME_HEADER):
                dictionary, _ = _read_frame(
                    zstandard.ZstdDecompressor(), memoryview(dictionary), 0
                )
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )


def _read_frame(
    decompressor: zstandard.ZstdDecompressor, data: memoryview, offset: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    reader, chunks = decompressor.decompressobj(), []
    while not reader.eof:
        if offset == len(data):
            raise ValueError("The archive ends inside a record.")
        chunks.append(reader.decompress(data[offset : offset + _READ_BYTES]))
        offset = min(offset + _READ_BYTES, len(data))
    return b"".join(chunks), offset - len(reader.unused_data)


def _build_warcinfo_record(date: str, first_record: bytes) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(payload_digest(first_record)),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _build_record(
        fields, b"software: cohortwise\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    return b"".join(
        [
            _format_headers(VERSION, {**fields, "Content-Length": len(block)}),
            block,
            BLANK_LINE,
        ]
    )


def _format_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _record_id(*parts: object) -> str:
    """Return a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _target(url: bytes) -> str:
    """Return the target URI for a URL, percent-encoding any bytes that could break a header line."""
    return quote_from_bytes(url, string.punctuation) or "about:blank"


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
