"""Write pages to WARC archives and read archives back as one nested row per capture.

A crawler stores a fetch as separate request, response and metadata records, linked by
``WARC-Concurrent-To``. These need not be adjacent or even in the same file, so the reader parses
files independently and reassembles the captures with joins.

Tasks access the archives through PyArrow file systems: a shared mount, HDFS or an object store.
"""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, sha1, struct
from pyspark.sql.pandas.types import from_arrow_schema

from natalis.llm import warc_format
from natalis.llm.batches import SLICE_BYTES, small_batches
from natalis.llm.frames import checkpoint_and_cleanup
from natalis.operators.grouping import aggregate
from natalis.operators.joins import skew_join
from natalis.sources.files import Location

_COMPRESSION_LEVEL = 1
_GZIP_FORMAT = 31
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_IS_RESPONSE = "type IN ('response', 'revisit', 'resource')"
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_head": pa.string(),
        "fields": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "digest_ok": pa.bool_(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> int:
    """Archive pages (``page_id``, ``url``, ``html``) in a new directory and return the page count.

    Each page produces a request, a response and a metadata record holding its id, each a separate
    gzip member. Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    largest id (then URL; nulls sort lowest) gets the response, and the others get a revisit record
    that refers to it. Null HTML becomes an empty payload, a null URL or id is omitted, and
    duplicate rows produce duplicate records. Files are renamed to their final path only once
    complete, so tasks are safe to retry.
    """
    location = Location(pages.sparkSession, output_dir)
    if location.exists():
        raise FileExistsError(f"{output_dir} exists already")
    uri = location.make_folder()
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    pages = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS BINARY) AS payload"
    )
    pages = pages.withColumn("digest", sha1("payload"))
    originals = aggregate(
        pages.where(length("payload") >= min_revisit_bytes),
        ["digest"],
        "max(struct(page_id, url)) AS original",
        "count(*) AS copies",
    )
    originals = checkpoint_and_cleanup(originals.where("copies > 1").drop("copies"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _file_system(uri)
        temp_path = f"{path}/_attempt-{uuid4().hex}"
        page_count = 0
        with fs.open_output_stream(temp_path, buffer_size=SLICE_BYTES) as out:
            for batch in small_batches(batches, "payload"):
                page_count += len(batch)
                for page in batch.to_pylist():
                    for record in _format_page_records(page, timestamp):
                        out.write(
                            zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_FORMAT)
                        )
        if page_count:
            fs.move(
                temp_path, f"{path}/part-{TaskContext.get().partitionId():06}.warc.gz"
            )
        else:
            fs.delete_file(temp_path)
        yield pa.record_batch({"pages": [page_count]})

    with_originals = skew_join(
        pages, originals, ["digest"], "left", spread_by="page_id, url"
    )
    return (
        with_originals.mapInArrow(write_partition, "pages long")
        .agg(F.sum("pages"))
        .first()[0]
        or 0
    )


def read_records(
    spark: SparkSession, input_dir: str, payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a directory, one row per record.

    ``payload_digest`` is the SHA-1 of the payload as read, and ``digest_ok`` says whether it
    matches the header; revisits carry only the header's digest. ``fields`` holds the parsed lines
    of a metadata block. If ``payloads`` is false, payloads are omitted but their size and digest
    are still computed. A corrupt file fails the job.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for record in _read_warc_file(uri):
                rows.append(_record_to_row(record, payloads))
                buffered_bytes += len(record.block) + 500
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return (
        reader.load(input_dir)
        .select("path")
        .mapInArrow(parse_files, from_arrow_schema(_RECORD_SCHEMA))
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group records into one row per capture.

    Each row has a ``capture_id``, the ``response`` (or revisit, or resource) record, its number of
    ``copies``, and sorted arrays of its ``requests`` and ``metadata`` records.

    A record matches a response if either references the other, both reference the same id, or it
    references a record matched in one of these ways. If several responses match, the smallest id
    wins. An unmatched record becomes its own capture, with a null response. Duplicate records
    appear once. Other record types, such as ``warcinfo``, are ignored.
    """
    records = records.where(f"{_IS_RESPONSE} OR type IN ('request', 'metadata')")
    records = checkpoint_and_cleanup(records)
    link_keys = records.selectExpr(
        "record_id", "type", "explode(array_append(concurrent_to, record_id)) AS handle"
    )
    non_response_keys = link_keys.where(f"NOT {_IS_RESPONSE}").drop("type")

    def assign_owners(owners: DataFrame, record_keys: DataFrame) -> DataFrame:
        linked = skew_join(record_keys, owners, ["handle"], spread_by="record_id")
        return checkpoint_and_cleanup(
            aggregate(linked, ["record_id"], "min(owner) AS owner")
        )

    response_keys = aggregate(
        link_keys.where(_IS_RESPONSE), ["handle"], "min(record_id) AS owner"
    )
    owners = assign_owners(response_keys, non_response_keys)
    unmatched = checkpoint_and_cleanup(
        non_response_keys.join(owners, "record_id", "left_anti")
    )
    if not unmatched.isEmpty():
        owners = owners.union(assign_owners(owners.toDF("handle", "owner"), unmatched))

    packed = records.select("record_id", "type", struct("*").alias("record"))
    return aggregate(
        packed.join(owners, "record_id", "left"),
        ["coalesce(owner, record_id) AS capture_id"],
        f"min(record) FILTER (WHERE {_IS_RESPONSE}) AS response",
        f"count_if({_IS_RESPONSE}) AS copies",
        "sort_array(collect_set(record) FILTER (WHERE type = 'request')) AS requests",
        "sort_array(collect_set(record) FILTER (WHERE type = 'metadata')) AS metadata",
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``: the ``response`` and ``metadata`` of the capture that a revisit refers to.

    The column is null for non-revisits and when the referenced capture is missing from the input.
    """
    captures = checkpoint_and_cleanup(captures.drop("original"))
    keyed = captures.withColumn("referred", col("response.refers_to"))
    revisits = keyed.where("referred IS NOT NULL")
    originals = captures.selectExpr(
        "capture_id AS referred", "struct(response, metadata) AS original"
    )
    resolved = skew_join(
        revisits, originals, ["referred"], "left", spread_by="capture_id"
    )
    non_revisits = keyed.where("referred IS NULL")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).drop("referred")


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _record_id(kind: str, page: dict, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr((kind, page['page_id'], page['url'], digest))).urn}>"


def _format_page_records(page: dict, timestamp: str) -> Iterator[bytes]:
    """Yield a page's serialised request, response (or revisit) and metadata records."""
    url = page["url"]
    digest = page["digest"]
    original = page["original"]
    response_id = _record_id("answer", page, digest)

    def build_record(
        record_type: str,
        record_id: str,
        media_subtype: str,
        block: bytes,
        extra_headers: dict,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": timestamp,
        }
        fields |= {
            "WARC-Target-URI": url,
            **extra_headers,
            "Content-Type": f"application/{media_subtype}",
        }
        return warc_format.format_record(fields, block)

    def build_concurrent_record(
        record_type: str, media_subtype: str, text: str
    ) -> bytes:
        link_header = {"WARC-Concurrent-To": response_id}
        return build_record(
            record_type,
            _record_id(record_type, page, digest),
            media_subtype,
            text.encode(),
            link_header,
        )

    host_and_path = (
        warc_format.sanitize_header_value(url or "")
        .partition("#")[0]
        .partition("://")[2]
    )
    host, _, path = host_and_path.partition("/")
    yield build_concurrent_record(
        "request",
        "http; msgtype=request",
        f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n",
    )

    http_head = _HTTP_HEAD.format(len(page["payload"])).encode()
    extra_headers = {"WARC-Payload-Digest": warc_format.labelled_sha1(digest)}
    if (
        original
        and (original_id := _record_id("answer", original, digest)) != response_id
    ):
        extra_headers |= {
            "WARC-Profile": warc_format.REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": timestamp,
        }
        yield build_record(
            "revisit", response_id, "http; msgtype=response", http_head, extra_headers
        )
    else:
        yield build_record(
            "response",
            response_id,
            "http; msgtype=response",
            http_head + page["payload"],
            extra_headers,
        )

    metadata = "" if page["page_id"] is None else f"page-id: {page['page_id']}\r\n"
    yield build_concurrent_record("metadata", "warc-fields", metadata)


def _read_warc_file(uri: str) -> Iterator[warc_format.Record]:
    fs, path = _file_system(uri.removeprefix("file:"))
    with fs.open_input_stream(path, compression=None) as raw:
        stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
        yield from warc_format.parse_records(io.BufferedReader(stream, SLICE_BYTES))


def _record_to_row(record: warc_format.Record, include_payload: bool) -> dict:
    record_type = record.get("warc-type")
    declared_digest = record.declared_sha1()
    http_head, payload = record.http_parts()
    row = {
        "record_id": record.get("warc-record-id"),
        "type": record_type,
        "concurrent_to": record.fields.get("warc-concurrent-to", []),
        "refers_to": record.get("warc-refers-to"),
        "url": record.get("warc-target-uri"),
        "date": record.get("warc-date"),
        "http_head": http_head,
        "payload_digest": declared_digest,
    }
    if row["record_id"] is None:
        raise ValueError(f"The {record_type} record of {row['url']} has no id")
    if record.get("content-type") == "application/warc-fields":
        lines = (
            line.partition(":")
            for line in payload.decode(errors="replace").splitlines()
        )
        row["fields"] = [(name, value.strip()) for name, _, value in lines if name]
    if record_type != "revisit":
        digest = hashlib.sha1(payload).hexdigest()
        row["payload"] = payload if include_payload else None
        row |= {"payload_bytes": len(payload), "payload_digest": digest}
        row["digest_ok"] = (
            None if declared_digest is None else declared_digest == digest
        )
    return row
