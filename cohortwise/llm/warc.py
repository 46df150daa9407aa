"""Read and write web pages as dictionary-compressed WARC archives (``.warc.zst``).

An archive starts with a skippable Zstandard frame containing a dictionary trained on records from the same crawl.
Each record is compressed as a separate frame, which allows random access by offset while still exploiting redundancy
across pages. The layout follows the IIPC's "Zstandard Compression for WARC Files".

File I/O runs in Spark tasks on any Hadoop file system, and an executor failure leaves no partially written archive.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.llm import warc_format
from cohortwise.llm.batches import CHUNK_BYTES, limit_arrow_batch_size
from cohortwise.llm.binary_files import require_complete_write, write_files
from cohortwise.llm.columns import column, text_of
from cohortwise.operators.frames import derive_columns, project, summarize
from cohortwise.operators.joins import lookup_join
from cohortwise.sources.storage import checkpoint

SUFFIX = ".warc.zst"
SAMPLED_PAYLOAD_BYTES = 32 << 10
RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, refers_to_record string, date string, "
    "url string, page_id bigint, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    revisit_min_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = 16 << 20,
    dictionary_records: int = 1000,
    level: int = 3,
) -> None:
    """Write one WARC record per row to archives in a new folder. The payload is the UTF-8 encoded HTML.

    Payloads of at least ``revisit_min_bytes`` are deduplicated: the page with the smallest integer id is written as a
    ``response`` and its duplicates as ``revisit`` records that reference it. The dictionary is trained on a hash-based
    sample of at most ``dictionary_records`` records, with payloads truncated to ``SAMPLED_PAYLOAD_BYTES``; it affects
    only the compression ratio. The writer rolls over to a new archive once the current one reaches ``archive_bytes``.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Rows tied for the smallest id are all
    written as responses. A page with a null id can be a revisit of a page that has an id, but is never referenced.
    Record ids are unique, even for duplicate rows. Each page is a single record regardless of size and is held in
    memory while it is written. Empty input produces a folder with no archives. Fails if the folder already exists.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        column(id_col).cast("bigint").alias("page_id"),
        text_of(url_col).cast("binary").alias("url"),
        text_of(html_col).cast("binary").alias("payload"),
    )
    samples = [
        warc_format.build_page_record(date, *page)
        for page in _sample_pages(pages, dictionary_records)
    ]
    build_fn = partial(
        _build_archives,
        dictionary=warc_format.train_dictionary(samples),
        date=date,
        size=archive_bytes,
        level=level,
    )
    sorted_df = _with_originals(pages, revisit_min_bytes).sortWithinPartitions(
        "page_id", "url", "payload", "repeat_no"
    )
    write_files(
        sorted_df,
        build_fn,
        folder,
        SUFFIX,
        padding=warc_format.EMPTY_FRAME.decode("ascii"),
    )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read a folder of archives into one ``RECORD_SCHEMA`` row per record. ``payloads=False`` leaves ``payload`` null.

    For a response, the size and digest are computed from the stored payload, and a mismatch with the declared digest
    raises an error. A revisit has no payload and reports the size and digest of the original payload.
    Also raises an error if ``write_archives`` did not finish writing the folder.
    """
    require_complete_write(spark, folder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, record in warc_format.iter_archive_records(
                    memoryview(content.as_buffer())
                ):
                    row = {
                        "archive": path,
                        "offset": offset,
                        **warc_format.parse_record(record),
                    }
                    rows.append(row if payloads else row | {"payload": None})
                    buffered_bytes += len(record)
                    if buffered_bytes >= CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    limit_arrow_batch_size(spark)
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return files_df.select("path", "content").mapInArrow(parse_archives, RECORD_SCHEMA)


def _sample_pages(pages: DataFrame, size: int) -> list[tuple]:
    fraction = size / max(pages.count(), 1)
    sample_df = derive_columns(
        pages, lot="pmod(xxhash64(page_id, url), 1000000000000) / 1e12"
    ).where(col("lot") < fraction)
    sample_df = project(
        sample_df,
        "page_id",
        "url",
        "lot",
        payload=f"substring(payload, 1, {SAMPLED_PAYLOAD_BYTES})",
    )
    return [
        (row.page_id, bytes(row.url), bytes(row.payload))
        for row in sample_df.orderBy("lot").limit(size).collect()
    ]


def _with_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Append the id and URL of each revisit's original page, and a ``repeat_no`` that distinguishes duplicate rows."""
    pages = derive_columns(pages, content="unhex(sha2(payload, 256))")
    duplicates_df = summarize(
        summarize(
            pages,
            ["content", "page_id", "url"],
            n_rows="count(*)",
            size="max(length(payload))",
        ),
        ["content"],
        original=f"min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL AND size >= {min_bytes})",
        has_repeats="max(n_rows) > 1",
        n_copies="sum(n_rows)",
    )
    duplicates_df = checkpoint(duplicates_df.where("n_copies > 1").drop("n_copies"))
    pages = derive_columns(
        lookup_join(pages, duplicates_df, ["content"], "left"), repeat_no="bigint(NULL)"
    )
    if not duplicates_df.where("has_repeats").isEmpty():
        pages = pages.where("has_repeats IS NOT TRUE").union(
            _number_duplicates(pages.where("has_repeats"))
        )
    pages = derive_columns(
        pages, original="if(page_id <=> original.page_id, NULL, original)"
    )
    original_cols = {"original_id": "original.page_id", "original_url": "original.url"}
    return project(pages, "page_id", "url", "payload", "repeat_no", **original_cols)


def _number_duplicates(pages: DataFrame) -> DataFrame:
    """Assign a unique ``repeat_no``, leaving it null on one row per original so revisits can derive its record id."""
    pages = checkpoint(derive_columns(pages, repeat_no="monotonically_increasing_id()"))
    first_rows_df = summarize(
        pages.where("struct(page_id, url) = original"),
        ["content"],
        first_no="min(repeat_no)",
    )
    return derive_columns(
        lookup_join(pages, first_rows_df, ["content"], "left"),
        repeat_no="nullif(repeat_no, first_no)",
    ).drop("first_no")


def _build_archives(
    batches: Iterator[pa.RecordBatch],
    dictionary: bytes,
    date: str,
    size: int,
    level: int,
) -> Iterator[bytes]:
    records = (
        warc_format.build_page_record(date, **page)
        for batch in batches
        for page in batch.to_pylist()
    )
    return warc_format.compress_archives(records, dictionary, date, size, level)
