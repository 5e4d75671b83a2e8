"""Read WARC archives, and write web pages to them with payload deduplication."""

import datetime as dt
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chatterlake.llm import arrays, warc_format
from chatterlake.llm.frames import store
from chatterlake.operators.lookup import lookup
from chatterlake.sources.location import Location

# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured: dt.datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    level: int = 4,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per page to an empty folder; return each file's ``path`` and ``n_records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response record, and the others become revisit records that refer to it. The
    extension fields ``Page-ID`` and ``Refers-To-Page-ID`` hold the ids. Output rolls over to a new
    file once the current one reaches ``file_bytes``.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and URL characters that
    are invalid in a header are percent-encoded. Null ids sort lowest. Rows tied for the largest id
    are all written as responses, and duplicate rows are kept. Other columns are ignored, and empty
    input produces no files.

    Writes are idempotent: files appear only once complete, and a retried task produces the same
    file names and bytes.
    """
    target = Location(pages.sparkSession, folder)
    if target.glob("*"):
        raise FileExistsError(f"{folder} is not empty")
    payload = F.coalesce(F.col(html).cast("binary"), F.lit(b""))
    df = pages.select(
        F.struct(
            F.col(page_id).cast("bigint").alias("id"), F.col(url).alias("url")
        ).alias("page"),
        F.unhex(F.sha2(payload, 256)).alias("key"),
        payload.alias("payload"),
    )
    originals, metrics = store(
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.max("page").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n"),
        "originals",
        bytes=F.sum(96 + F.coalesce(F.octet_length("original.url"), F.lit(0))),
    )
    df = lookup(
        df,
        originals,
        ["key"],
        "left",
        spread_by="page",
        dimension_bytes=metrics.bytes or 0,
    ).sortWithinPartitions("page", "key")

    date = f"{(captured or dt.datetime.now()).astimezone(dt.UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write, folder=target.arrow_uri, date=date, file_bytes=file_bytes, level=level
    )
    files, _ = store(df.mapInArrow(write, "path string, n_records bigint"), "archives")
    return files


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``*.warc.gz`` file in a folder."""
    reader = spark.read.format("binaryFile").options(recursiveFileLookup=True)
    location = Location(spark, folder)
    files = reader.load(location.pattern, pathGlobFilter="*.warc.gz")
    scheme_and_host = "^[^/]*(?://[^/]*)?"
    prefix_len = len(re.sub(scheme_and_host, "", location.qualified))
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"{scheme_and_host}.{{{prefix_len}}}", ""
    )
    return files.select(
        F.concat(F.lit(location.arrow_uri), relative_path).alias("path")
    )


def read_archives(files: DataFrame) -> DataFrame:
    """Read each file in the ``path`` column sequentially and return one row per record.

    Files are streamed through Arrow file systems, so memory use scales with the largest record.
    For storage that only Spark can access, pass a ``binaryFile`` DataFrame, and its ``content``
    column is read instead.

    Each row has the record's ``path``, ``offset``, ``record_type``, ``target_uri``, all header
    ``fields`` keyed by lower-case name, and the ``payload`` with its ``payload_bytes`` and verified
    ``payload_digest``. Revisit records have a null payload, with the size and digest of the payload
    they refer to. A corrupt record yields only ``path``, ``offset`` and ``error``, and subsequent
    records are still read. Empty files and null paths yield no rows. Paths are not deduplicated.
    """
    if "content" in files.columns:
        files = files.select("path", "content").dropna()
    else:
        files = files.select("path").dropna()
        files = files.repartition(files.count() or 1)
    return files.mapInArrow(_read, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in revisit payloads in the output of :func:`read_archives` from matching responses.

    The payload stays null if no response matches the revisit's digest.
    """
    records, _ = store(records, "records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    payloads = (
        records.where("record_type = 'response'")
        .join(
            revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
        )
        .groupBy("payload_digest")
        .agg(F.first("payload").alias("payload"))
    )
    record_key = F.struct("path", "offset")
    resolved = lookup(
        revisits, payloads, ["payload_digest"], "left", spread_by=record_key
    )
    return records.where(~is_revisit).unionByName(resolved)


def _write(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    task = TaskContext.get()
    file_system, directory = FileSystem.from_uri(folder)
    rows = (
        row for chunk in arrays.chunks(batches, "payload") for row in chunk.to_pylist()
    )
    members = (
        warc_format.encode_record(*_build_page_record(**row, date=date), level)
        for row in rows
    )
    for file_index, first_member in enumerate(members):
        name = f"part-{task.partitionId():05}-{file_index:05}.warc.gz"
        temp_path = f"{directory}/_{name}.{task.taskAttemptId()}.open"
        file_system.create_dir(directory)
        n_records = 0
        with file_system.open_output_stream(temp_path, compression=None) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                n_records += 1
                if archive.tell() >= file_bytes:
                    break
        file_system.move(temp_path, f"{directory}/{name}")
        yield pa.record_batch({"path": [f"{folder}/{name}"], "n_records": [n_records]})


def _build_page_record(
    key: bytes, page: dict, payload: bytes, original: dict | None, date: str
) -> tuple[dict[str, Any], bytes]:
    """Build the WARC header fields and content block for a page."""

    def encode_uri(page_ref: dict) -> str:
        return quote(page_ref["url"] or "about:blank", safe=punctuation)

    def build_record_id(page_ref: dict) -> str:
        name = f"{encode_uri(page_ref)} {date} {page_ref['id']} {key.hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": warc_format.digest(payload),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["id"],
    }
    http_header = _HTTP_HEADER % len(payload)
    if original is None or original["id"] == page["id"]:
        return fields, http_header + payload
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": encode_uri(original),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["id"],
    }
    return fields | revisit_fields, http_header


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open(**file) as archive:
            for offset, member in warc_format.read_members(archive):
                rows.append(
                    {"path": file["path"], "offset": offset, **_member_to_row(member)}
                )
                n_bytes += len(member or b"")
                if n_bytes >= arrays.CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open(path: str, content: bytes | None = None) -> io.BytesIO | pa.NativeFile:
    if content is not None:
        return io.BytesIO(content)
    file_system, fs_path = FileSystem.from_uri(path)
    return file_system.open_input_file(fs_path)


def _member_to_row(member: bytes | None) -> dict[str, Any]:
    if member is None:
        return {"error": "broken gzip member"}
    try:
        fields, http_fields, payload = warc_format.parse_record(member)
    except warc_format.CorruptRecordError as error:
        return {"error": str(error)}
    is_revisit = fields.get("warc-type") == "revisit"
    declared_digest = fields.get("warc-payload-digest")
    return {
        "record_type": fields.get("warc-type"),
        "target_uri": fields.get("warc-target-uri"),
        "fields": fields,
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            warc_format.parse_length(http_fields) if is_revisit else len(payload)
        ),
        "payload_digest": (
            declared_digest
            if declared_digest or is_revisit
            else warc_format.digest(payload)
        ),
    }
