"""Write pages to WARC 1.1 archives with a capture index, and read them back by URL or domain.

Each record is a separate gzip member, so it can be fetched with a single range read. Payloads of at least
`min_revisit_bytes` are deduplicated: the page with the lowest `page_id` is stored as a `response`, and the others as
`revisit` records that refer to it. File names are unique per task attempt. A file only becomes part of the collection
once it is indexed, so orphaned files from failed tasks are never read.

Edge cases: null html is stored as an empty payload. A null URL or id is omitted from the record and read back as null;
a page with a null id is a response only if no page with an id has the same payload. Every row produces one record, and
among exact duplicate rows, one is the response. Empty input produces an empty collection. Other columns are ignored.
"""

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rainfare.llm.batches import rows_to_batches, iter_rows, text_or_empty
from rainfare.llm.capture_index import (
    BLOCK_LINES,
    CAPTURE_SCHEMA,
    CaptureIndex,
    url_key,
)
from rainfare.operators.lookup import join_lookup
from rainfare.session import get_shuffle_partitions
from rainfare.sources.scratch import materialize
from rainfare.sources.storage import Location, TaskFolder
from rainfare.tasks import RecordBatches, map_batches

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1_000_000_000

# `payload_bytes` and `payload_digest` (hex SHA-256) describe the full payload. `payload` is null for revisit records.
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_LEVEL = 3
_END_OF_HEADERS = b"\r\n\r\n"
# Captures in the same archive byte range of this size are fetched by one task and held in memory together.
_READ_SPAN = 4 << 20


class WebArchive:
    """A directory of `.warc.gz` files, with their capture index in a subdirectory."""

    def __init__(self, location: Location):
        self.spark = location.spark
        self.location = location
        self.index = CaptureIndex(location / "index")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        archive_bytes: int = ARCHIVE_BYTES,
        block_lines: int = BLOCK_LINES,
    ) -> None:
        """Archive and index rows of `page_id`, `url` and `html`. The directory must not already contain an index.

        `captured_at` defaults to the current time. Files roll over once they reach `archive_bytes`. Pages are shuffled
        only if there are too many duplicate payloads to broadcast their digests.
        """
        if self.index.exists():
            raise FileExistsError(self.index.location.uri)
        payload = text_or_empty("html").cast("binary")
        payloads = pages.select(
            col("page_id").cast("long"),
            col("url").cast("string"),
            payload.alias("payload"),
        )
        records = _mark_revisits(
            payloads.withColumn("digest", sha2("payload", 256)), min_revisit_bytes
        )
        warc_date = (
            f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        writer = _Writer(
            self.location.for_tasks(), uuid.uuid4(), warc_date, archive_bytes
        )
        captures = map_batches(
            records.withColumn("key", url_key("url")),
            writer.write,
            from_arrow_schema(CAPTURE_SCHEMA),
        )
        self.index.write(materialize(captures), block_lines)

    def read_urls(self, urls: DataFrame) -> DataFrame:
        """Read all captures of the URLs in the `url` column as `RECORD_SCHEMA` rows."""
        return self.read(self.index.find_urls(urls))

    def read_domains(self, domains: DataFrame) -> DataFrame:
        """Read all captures from the hosts in the `domain` column and their subdomains as `RECORD_SCHEMA` rows."""
        return self.read(self.index.find_domains(domains))

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the records for the given index entries as `RECORD_SCHEMA` rows, failing on a digest mismatch."""
        partitioned = captures.repartition(
            get_shuffle_partitions(self.spark),
            "file",
            floor(col("offset") / _READ_SPAN),
        )
        read_partition = partial(_read_records, self.location.for_tasks())
        return map_batches(
            partitioned.sortWithinPartitions("file", "offset"),
            read_partition,
            from_arrow_schema(RECORD_SCHEMA),
        )


def _mark_revisits(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the `original` page for each duplicated payload and an `is_revisit` flag for each row."""
    page_key = struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    page_counts = (
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest", page_key.alias("original"))
        .count()
    )
    first_page = F.min(struct("original", "count")).alias("least")
    digest_stats = page_counts.groupBy("digest").agg(
        first_page, F.sum("count").alias("pages")
    )
    originals = materialize(digest_stats.where("pages > 1").select("digest", "least.*"))
    marked = join_lookup(pages, originals, "digest", spread_by="page_id")
    marked = marked.withColumn(
        "is_revisit", coalesce(page_key != col("original"), lit(False))
    )
    if originals.where("count > 1").isEmpty():
        return marked

    # Exact duplicates of an original row are indistinguishable, so materialize them with a unique id to break the tie.
    is_tied = coalesce(col("count") > 1, lit(False)) & ~col("is_revisit")
    tied = materialize(
        marked.where(is_tied).withColumn("number", monotonically_increasing_id())
    )
    resolved = join_lookup(
        tied,
        tied.groupBy("digest").agg(F.min("number").alias("first")),
        "digest",
        spread_by="number",
    )
    resolved = resolved.withColumn("is_revisit", col("number") != col("first")).select(
        marked.columns
    )
    return marked.where(~is_tied).union(resolved)


@dataclass(frozen=True)
class _Writer:
    folder: TaskFolder
    collection: uuid.UUID
    date: str
    archive_bytes: int

    def write(self, batches: RecordBatches) -> RecordBatches:
        return rows_to_batches(self._write_archives(iter_rows(batches)), CAPTURE_SCHEMA)

    def _write_archives(self, pages: Iterator[dict]) -> Iterator[tuple]:
        for first_page in pages:
            filename = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}.warc.gz"
            with self.folder.create(filename) as output:
                headers = {
                    "WARC-Filename": filename,
                    "Content-Type": "application/warc-fields",
                }
                offset = output.write(
                    self._record(
                        "warcinfo",
                        filename,
                        headers,
                        b"format: WARC File Format 1.1\r\n",
                    )
                )
                for page in chain([first_page], pages):
                    length = output.write(
                        self._page_record(page, place=f"{filename}:{offset}")
                    )
                    yield page["key"], filename, offset, length
                    if (offset := offset + length) >= self.archive_bytes:
                        break

    def _page_record(self, page: dict, place: str) -> bytes:
        """Serialize a page as a response or revisit record.

        The record id is derived from `place` (file name and offset). The original of a duplicated payload uses its
        digest instead, so that its revisits can compute the same id.
        """
        http_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        http_headers = http_template % len(page["payload"])
        original = page["original"]
        headers = {
            "WARC-Target-URI": _percent_encode_url(page["url"]),
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "Content-Type": "application/http; msgtype=response",
        }
        if not page["is_revisit"]:
            return self._record(
                "response",
                page["digest"] if original else place,
                headers,
                http_headers + page["payload"],
            )
        revisit_headers = {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": self._record_id(page["digest"]),
            "WARC-Refers-To-Target-URI": _percent_encode_url(original["url"]),
            "WARC-Refers-To-Date": self.date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
        return self._record("revisit", place, headers | revisit_headers, http_headers)

    def _record_id(self, name: str) -> str:
        return f"<{uuid.uuid5(self.collection, name).urn}>"

    def _record(
        self, record_type: str, name: str, headers: dict[str, object], block: bytes
    ) -> bytes:
        required_headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": self._record_id(name),
            "WARC-Date": self.date,
        }
        headers = required_headers | headers | {"Content-Length": len(block)}
        header_text = "\r\n".join(
            [
                "WARC/1.1",
                *(
                    f"{field}: {value}"
                    for field, value in headers.items()
                    if value is not None
                ),
            ]
        )
        return gzip.compress(
            header_text.encode() + _END_OF_HEADERS + block + _END_OF_HEADERS,
            _GZIP_LEVEL,
            mtime=0,
        )


def _percent_encode_url(url: str | None) -> str | None:
    """Percent-encode whitespace, control characters and non-ASCII characters in a URL."""
    return None if url is None else quote(url, safe=punctuation)


def _read_records(folder: TaskFolder, batches: RecordBatches) -> RecordBatches:
    for (filename, _), captures in groupby(
        iter_rows(batches), lambda row: (row["file"], row["offset"] // _READ_SPAN)
    ):
        with folder.open(filename) as file:
            members = (
                file.read_at(capture["length"], capture["offset"])
                for capture in captures
            )
            yield from rows_to_batches(
                (_parse(gzip.decompress(member)) for member in members), RECORD_SCHEMA
            )


def _split_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_END_OF_HEADERS)
    return (
        dict(line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]),
        body,
    )


def _parse(record: bytes) -> tuple:
    headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(headers["Content-Length"])])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if headers["WARC-Type"] == "revisit":
        size = int(http_headers["Content-Length"])
        payload = None
    elif hashlib.sha256(payload).hexdigest() == digest:
        size = len(payload)
    else:
        raise ValueError(
            f"the payload of record {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[f]) if f in headers else None
        for f in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return (
        page_id,
        headers.get("WARC-Target-URI"),
        headers["WARC-Type"],
        refers_to,
        size,
        digest,
        payload,
    )
