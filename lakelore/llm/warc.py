"""Read and write directories of WARC archives."""

import base64
import math
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    octet_length,
    pmod,
    sha1,
    struct,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakelore.execution import materialize
from lakelore.llm.corpus import limit_arrow_batches, utf8_bytes
from lakelore.llm.warc_records import encode_record, read_records
from lakelore.operators.joins import LookupTable
from lakelore.sources import folders

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = """file string, offset long, record_type string, record_id string, url string,
    headers map<string, string>, payload binary, error string"""
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HEADER_BYTES = 512
_BATCH_BYTES = 4 * 2**20


def read_warc(
    spark: SparkSession,
    path: str,
    streamed: bool = False,
    max_record_bytes: int = 2**28,
) -> DataFrame:
    """Read the ``*.warc.gz`` files under a path, one row per record. Each file is read by one task.

    Returns file, offset, record_type, record_id, url, ``headers`` (names lowercased), ``payload``
    (without HTTP headers) and ``error``. Lengths and digests are verified. Corrupt data produces a
    row with an error, without failing the job or dropping later records. Empty files and
    directories produce no rows.

    By default, Spark loads each file into memory, from any storage it supports. With ``streamed``,
    tasks open the files through Arrow instead and keep one record in memory at a time, which suits
    archives of a gigabyte or more.
    """
    limit_arrow_batches(spark)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row_index, file in enumerate(batch["path"].to_pylist()):
                if streamed:
                    file_system, location = _resolve_filesystem(file)
                    archive = file_system.open_input_file(location)
                else:
                    archive = pa.BufferReader(batch["content"][row_index].as_buffer())
                with archive:
                    for record in read_records(archive, max_record_bytes):
                        yield record._asdict() | {
                            "file": file,
                            "record_type": record.headers.get("warc-type"),
                            "record_id": record.headers.get("warc-record-id"),
                            "url": record.headers.get("warc-target-uri"),
                        }

    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    files = reader.format("binaryFile").load(path)
    files = files.select("path") if streamed else files.select("path", "content")
    return files.mapInArrow(
        lambda batches: _to_record_batches(iter_rows(batches), schema), _RECORD_SCHEMA
    )


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row and return the files written.

    The output directory must be new or empty. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the row with the highest page_id becomes a response record and the others
    become revisit records. Files hold about ``file_bytes`` before compression. They are renamed
    into place only when complete, and a retried task writes identical bytes.

    Null html is treated as empty, a null URL becomes ``about:blank``, and null ids sort first. Ties
    on id are broken by URL, and among exact duplicate rows the first is the response. Other columns
    are ignored.
    """
    spark = pages.sparkSession
    if folders.children(spark, path):
        raise FileExistsError(f"{path} is not empty")
    limit_arrow_batches(spark)
    output_dir = folders.qualify_path(spark, path)
    file_system, location = _resolve_filesystem(output_dir)
    file_system.create_dir(location)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    url = coalesce("url", lit("about:blank"))
    page = struct(col("page_id").cast("long").alias("id"), url.alias("url"))
    hashed_pages = pages.select(
        page.alias("page"), utf8_bytes("html").alias("payload")
    ).withColumns({"digest": sha1("payload"), "size": octet_length("payload")})
    payload_stats = materialize(
        hashed_pages.groupBy("digest", "size").agg(
            F.max("page").alias("original"), count("*").alias("n")
        )
    )
    should_deduplicate = (col("n") > 1) & (col("size") >= min_revisit_bytes)
    stored_bytes = when(should_deduplicate, 1).otherwise(col("n")) * col("size")
    total_bytes = (
        payload_stats.agg(F.sum(stored_bytes + col("n") * _HEADER_BYTES)).first()[0]
        or 1
    )
    num_files = math.ceil(total_bytes / file_bytes)

    originals = LookupTable.of(
        payload_stats.where(should_deduplicate).select("digest", "original")
    )
    is_response = isnull("original") | (col("original") == col("page"))
    return materialize(
        originals.join(hashed_pages, {"digest": col("digest")}, salt=col("page"))
        .withColumn("payload", when(is_response, col("payload")))
        .withColumn("file", pmod(xxhash64("page", "digest"), num_files))
        .repartition(num_files, "file")
        .sortWithinPartitions("file", "page", "digest")
        .mapInArrow(
            lambda batches: _write(batches, output_dir, date),
            "file string, records long",
        )
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Index the responses and revisits from :func:`read_warc`, resolving revisits to their source.

    Returns page_id, payload_bytes and payload_digest (both for the full payload), record_type,
    ``refers_to`` (the page_id of a revisit's response), url and error. Unreadable records and
    revisits whose response is missing are included with an error.
    """
    get_header = col("headers").getItem
    is_revisit = col("record_type") == "revisit"
    is_page = col("record_type").isin("response", "revisit") | col("error").isNotNull()
    index = materialize(
        records.where(is_page).select(
            get_header("page-id").try_cast("long").alias("page_id"),
            octet_length("payload").cast("long").alias("size"),
            substring_index(get_header("warc-payload-digest"), ":", -1).alias(
                "payload_digest"
            ),
            when(is_revisit, get_header("warc-refers-to")).alias("target"),
            *["record_type", "record_id", "url", "error"],
        )
    )
    referenced_ids = index.select(col("target").alias("record_id")).distinct()
    sources = index.join(referenced_ids, "record_id", "semi").groupBy("record_id")
    sources = LookupTable.of(
        sources.agg(F.max(struct("page_id", "size")).alias("source"))
    )
    orphan_error = when(is_revisit & isnull("source"), "revisited record is missing")
    return sources.join(
        index, {"record_id": col("target")}, salt=col("record_id")
    ).select(
        "page_id",
        when(is_revisit, col("source.size"))
        .otherwise(col("size"))
        .alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("source.page_id").alias("refers_to"),
        "url",
        coalesce("error", orphan_error).alias("error"),
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += len(row["payload"] or b"") + _HEADER_BYTES
        if size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)


def _record_id(page: dict, digest: str, duplicate_index: int = 0) -> str:
    name = f"{page['id']} {digest} {duplicate_index} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), page["url"])


def _encode_page_record(row: dict, duplicate_index: int, date: str) -> bytes:
    page, original = row["page"], row["original"]
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page, row["digest"], duplicate_index),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or (original == page and not duplicate_index):
        return encode_record(headers, _HTTP_HEAD % row["size"] + row["payload"])
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, row["digest"]),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers, _HTTP_HEAD % row["size"])


def _write(
    batches: Iterable[pa.RecordBatch], output_dir: str, date: str
) -> Iterator[pa.RecordBatch]:
    file_system, location = _resolve_filesystem(output_dir)
    rows = (row for batch in batches for row in batch.to_pylist())
    for file_index, file_rows in groupby(rows, itemgetter("file")):
        name = f"pages-{file_index:06d}.warc.gz"
        record_count = 0
        temp_path = f"{location}/.{name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, None, _BATCH_BYTES) as archive:
            for _, duplicate_rows in groupby(file_rows, itemgetter("page", "digest")):
                for duplicate_index, row in enumerate(duplicate_rows):
                    archive.write(_encode_page_record(row, duplicate_index, date))
                    record_count += 1
        file_system.move(temp_path, f"{location}/{name}")
        yield pa.record_batch(
            {"file": [f"{output_dir}/{name}"], "records": [record_count]}
        )
