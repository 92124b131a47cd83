"""Write pages as WARC 1.1 archives with payload deduplication.

Each task writes its input pages to its own archive (see ``archive_files``). Payloads are not shuffled
as long as the lookup table of duplicates is small enough to broadcast. Above that limit, only pages
that match a Bloom filter of the table are shuffled.
"""

import base64
import re
import uuid
import zlib
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    explode,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha1,
    sha2,
    struct,
    unhex,
    when,
)

from tabforge.functions.columns import col
from tabforge.limits import GROUP_ROWS, SHUFFLE_PARTITIONS
from tabforge.llm.columns import sanitize_text
from tabforge.llm.verdicts import join_verdicts
from tabforge.llm.warc.archive_files import ArchiveFolder, resolve_folder
from tabforge.runtime import materialize

# The field of the metadata record that holds the page's key.
KEY_FIELD = "page-id"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_HOST_AND_TARGET = re.compile(r"(?:.*?://([^/?#]*)([^#]*))?")


def write_archives(
    pages: DataFrame,
    folder: str | ArchiveFolder,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write a request, a response or revisit, and a metadata record per row to ``.warc.gz`` files in a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest key
    (then URL; nulls lowest) becomes the response, and all others, including exact duplicates of that row,
    become revisits. Null HTML is written as an empty payload, a null or empty URL becomes ``about:blank``,
    and a null key is omitted from the metadata. Other columns are ignored. Each record is compressed
    separately regardless of size. Empty input produces a folder with no archives.

    If Arrow cannot open the storage from its path alone, pass an :class:`ArchiveFolder` with an explicit file system.
    """
    if isinstance(folder, str):
        folder = resolve_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page = struct(col(key).alias("key"), sanitize_text(url).alias("url"))
    df = pages.select(
        page.alias("page"), sanitize_text(html).cast("binary").alias("payload")
    )
    df = _with_copy_index(df.withColumn("digest", sha1("payload")), min_revisit_bytes)

    # Record IDs are name-based UUIDs. A revisited response is named by payload hash so its revisits can derive the ID.
    content_name = concat(lit(f"{folder.path}#"), F.hex("content"))
    unique_name = concat_ws(
        "#", lit(folder.path), "page.key", "digest", monotonically_increasing_id()
    )
    is_revisit = F.col("copy") > 0
    captures = df.select(
        when(F.col("copy") == 0, content_name).otherwise(unique_name).alias("name"),
        when(is_revisit, content_name).alias("original"),
        F.col("page.key").cast("string").alias("key"),
        "page.url",
        unhex("digest").alias("digest"),
        when(is_revisit, lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    folder.write(captures, partial(_serialize_capture, date))


def _with_copy_index(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``copy``: null if the payload is not deduplicated, 0 for the canonical row, and positive for revisits."""
    # Compare payloads by SHA-256, since SHA-1 is vulnerable to collision attacks.
    df = df.withColumn(
        "content",
        when(length("payload") >= min_revisit_bytes, unhex(sha2("payload", 256))),
    )
    page_counts = (
        df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content", "page")
        .count()
    )
    canonical = F.max(struct("page", "count")).alias("top")
    payload_counts = page_counts.groupBy("content").agg(
        canonical, F.sum("count").alias("rows")
    )
    duplicates = materialize(payload_counts.filter("rows > 1").drop("rows"))

    joined = join_verdicts(df, duplicates, ["content"])
    is_canonical = F.col("page") == F.col("top.page")
    indexed = joined.withColumn(
        "copy", when(is_canonical, 0).when(~is_canonical, 1).cast("bigint")
    )
    if duplicates.filter("top.count > 1").count():
        # Exact duplicates of the canonical row have no tie-breaker, so deduplicate them and explode into indexed copies.
        is_tied = (is_canonical & (F.col("top.count") > 1)).eqNullSafe(True)
        indexed = indexed.filter(~is_tied).unionByName(
            _explode_copies(joined.filter(is_tied).dropDuplicates(["content"]))
        )
    return indexed


def _explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``top.count`` times with a zero-based ``copy`` index, spreading large counts across tasks."""
    chunk_size = GROUP_ROWS.of(df)
    last_index = F.col("top.count") - 1
    chunks = df.withColumn(
        "first", explode(sequence(lit(0), last_index, lit(chunk_size)))
    )
    copy_index = explode(
        sequence("first", least(F.col("first") + chunk_size - 1, last_index))
    )
    return (
        chunks.repartition(SHUFFLE_PARTITIONS.of(df), "content", "first")
        .withColumn("copy", copy_index)
        .drop("first")
    )


def _serialize_capture(
    date: str,
    name: str,
    original: str | None,
    key: str | None,
    url: str,
    digest: bytes,
    payload: bytes,
) -> bytes:
    """Serialize one page as compressed request, response (or revisit) and metadata records."""
    target_uri = quote(url, _URL_PUNCTUATION) or "about:blank"
    host, resource = _HOST_AND_TARGET.match(target_uri).groups("")
    response_id = _record_id(name)
    common_headers = f"WARC-Date: {date}\r\nWARC-Target-URI: {target_uri}\r\n"
    related_headers = f"{common_headers}WARC-Concurrent-To: {response_id}\r\n"
    response_headers = f"{common_headers}WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}\r\n"
    if original is not None:
        response_headers += f"WARC-Profile: {_IDENTICAL_PAYLOAD_PROFILE}\r\nWARC-Refers-To: {_record_id(original)}\r\n"

    request = (
        f"GET /{resource.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )
    response = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + payload
    )
    metadata = b"" if key is None else f"{KEY_FIELD}: {quote(key)}\r\n".encode()
    record_type = "response" if original is None else "revisit"
    return (
        _serialize_record(
            "request",
            _record_id(f"{name}#request"),
            related_headers,
            "application/http; msgtype=request",
            request,
        )
        + _serialize_record(
            record_type,
            response_id,
            response_headers,
            "application/http; msgtype=response",
            response,
        )
        + _serialize_record(
            "metadata",
            _record_id(f"{name}#metadata"),
            related_headers,
            "application/warc-fields",
            metadata,
        )
    )


def _serialize_record(
    record_type: str,
    record_id: str,
    extra_headers: str,
    content_type: str,
    block: bytes,
) -> bytes:
    header = (
        f"WARC/1.1\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: {record_id}\r\n{extra_headers}"
        f"Content-Type: {content_type}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return zlib.compress(
        header.encode() + block + b"\r\n\r\n", level=4, wbits=_GZIP_WBITS
    )


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
