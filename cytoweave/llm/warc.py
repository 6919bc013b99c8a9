"""WAT- and WET-style metadata and plain-text derivatives of web archives.

Every `response` record yields a `metadata` record, with the source's WARC and HTTP headers, title and
links as JSON, and, if it holds HTML or plain text, a `conversion` record with that text. Both reference the
response in WARC-Refers-To, copy its URI, date and digests, and have their own digests; the conversion also
references its metadata record. Ids are derived from the source, so reruns produce identical bytes.

Records are processed in the task that reads them, with no shuffle, and are emitted in batches of bounded size.
"""

import gzip
import io
import json
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring_index
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytoweave.llm.html_text import Page, decode_text, parse_html
from cytoweave.llm.warc_format import (
    GZIP_MAGIC,
    RECORD_END,
    CorruptRecordError,
    Message,
    get_content_block,
    content_length,
    has_digest_mismatch,
    decode_payload,
    digest,
)

RECORD_SCHEMA = "file string, offset bigint, record binary"
DERIVATIVE_SCHEMA = """warc_type string, record_id string, refers_to string, target_uri string, source_digest string,
    block_digest string, content_length bigint, record binary, problem string"""

# Files up to this size are loaded as a single row. Larger files are opened and streamed within the task.
WHOLE_FILE_BYTES = 32 * 2**20

# Maps Hadoop URI schemes to Arrow's, for the file systems that Arrow can stream from.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

_BATCH_BYTES = 8 * 2**20
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}


def read_warc(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the plain or gzipped WARC files at `path` into rows of (file, uncompressed offset, record).

    After unreadable bytes, reading resumes at the next record. Each skipped byte range or corrupt gzip stream
    yields a row with a null record. An empty file or directory yields no rows.

    Files larger than `whole_file_bytes` are streamed by Arrow, using credentials from the executor's environment,
    and produce the same rows. On file systems that only Spark can open, each file is loaded into memory, up to 2 GB.
    """
    files = spark.read.format("binaryFile").load(path)
    # Spark only skips reading a file's content when the filter is on its metadata columns.
    scheme = substring_index("_metadata.file_path", ":", 1)
    is_streamed = (col("_metadata.file_size") > whole_file_bytes) & scheme.isin(
        *_ARROW_SCHEMES
    )
    whole_file_records = _flat_map_rows(
        files.where(~is_streamed).select("path", "content"),
        _split_content,
        RECORD_SCHEMA,
    )
    streamed_paths = files.where(is_streamed).select("path", "_metadata.file_path")
    return whole_file_records.union(
        _flat_map_rows(streamed_paths, _split_file, RECORD_SCHEMA)
    )


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the non-null values of `record` as one WARC file per partition; `compression` may also be `none`."""
    trimmed = expr(
        f"substring(record, 1, octet_length(record) - {len(RECORD_END)})"
    ).cast("string")
    lines = records.where(col("record").isNotNull()).select(trimmed)
    lines.write.text(path, compression=compression, lineSep=RECORD_END.decode())


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build derivatives of the WARC records in the `record` column, with their main header fields as columns.

    Non-response records are skipped, and duplicate records yield duplicate derivatives. A null or corrupt
    record yields one row with only `problem` set. A response with a digest mismatch is converted and flagged
    in `problem`; one whose payload cannot be decoded is flagged and yields only its metadata record.
    """
    return _flat_map_rows(
        records.select(col("record").cast("binary")), _derive_records, DERIVATIVE_SCHEMA
    )


def _flat_map_rows(
    df: DataFrame, map_fn: Callable[..., Iterable[dict]], ddl: str
) -> DataFrame:
    """Flat-map each row with `map_fn(*row)`. Each output row may contain a `record`."""
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for batch in batches:
            for values in zip(*batch.columns):
                for row in map_fn(*[value.as_py() for value in values]):
                    rows.append(row)
                    n_bytes += 256 + len(row.get("record", b""))
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.mapInArrow(flat_map_batches, schema)


def _split_content(name: str, content: bytes) -> Iterator[dict]:
    return _split_stream(name, io.BufferedReader(io.BytesIO(content)))


def _split_file(name: str, uri: str) -> Iterator[dict]:
    scheme, _, rest = uri.partition(":")
    file_system, file_path = FileSystem.from_uri(f"{_ARROW_SCHEMES[scheme]}:{rest}")
    with file_system.open_input_file(file_path) as input_file:
        yield from _split_stream(name, io.BufferedReader(input_file, _BATCH_BYTES))


def _split_stream(name: str, reader: io.BufferedReader) -> Iterator[dict]:
    stream = (
        gzip.GzipFile(fileobj=reader)
        if reader.peek().startswith(GZIP_MAGIC)
        else reader
    )
    offset, in_corrupt_range = 0, False
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                in_corrupt_range = False
                yield {
                    "file": name,
                    "offset": offset,
                    "record": _read_record(line, stream),
                }
            elif line.strip() and not in_corrupt_range:
                in_corrupt_range = True
                yield {"file": name, "offset": offset}
            offset = stream.tell()
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield {"file": name, "offset": offset}


def _read_record(first_line: bytes, stream: io.IOBase) -> bytes:
    """Read the record starting with `first_line`. If it is corrupt, return only the bytes known to belong to it."""
    lines = [first_line]
    while lines[-1].strip():
        lines.append(stream.readline())
    header = b"".join(lines)
    try:
        length = content_length(Message.parse(header, "WARC"))
    except CorruptRecordError:
        return header
    block = stream.read(length)
    return header + block + (RECORD_END if len(block) == length else b"")


def _derive_records(data: bytes | None) -> list[dict]:
    try:
        source = Message.parse(data, "WARC")
        block = get_content_block(source)
    except CorruptRecordError as exc:
        return [{"problem": str(exc)}]
    if source.get("WARC-Type").lower() != "response":
        return []
    if not source.get("WARC-Record-ID"):
        return [{"problem": "no record id"}]

    metadata, page, problem = _parse_response(source, block)
    block_digest = source.get("WARC-Block-Digest") or digest(block)
    derivatives = [
        _build_derivative_row(
            "metadata", source, block_digest, json.dumps(metadata).encode()
        )
    ]
    if page is not None:
        text = page.text.encode(errors="replace")
        derivatives.append(
            _build_derivative_row(
                "conversion",
                source,
                block_digest,
                text,
                sibling=derivatives[0]["record_id"],
            )
        )
    return [row | {"problem": problem} for row in derivatives]


def _parse_response(
    source: Message, block: bytes
) -> tuple[dict, Page | None, str | None]:
    """Parse a response into (metadata, page or None, error message or None), preserving header order and duplicates."""
    metadata = {"warc_version": source.first_line, "warc_headers": source.fields}
    try:
        response = Message.parse(block, "HTTP")
        metadata |= {
            "http_status": response.first_line,
            "http_headers": response.fields,
        }
        payload = decode_payload(response)
    except CorruptRecordError as exc:
        return metadata, None, str(exc)

    content_type = response.get("Content-Type") or source.get(
        "WARC-Identified-Payload-Type"
    )
    media_type = content_type.partition(";")[0].strip().lower()
    page = None
    metadata |= {"media_type": media_type, "payload_length": len(payload)}
    if media_type in _HTML_TYPES:
        page = parse_html(decode_text(payload, content_type))
        metadata |= {"title": page.title, "links": page.links}
    elif media_type == "text/plain":
        page = Page(decode_text(payload, content_type))
    digest_mismatch = has_digest_mismatch(source.get("WARC-Block-Digest"), block)
    return metadata, page, "wrong block digest" if digest_mismatch else None


def _build_derivative_row(
    warc_type: str, source: Message, source_digest: str, block: bytes, sibling: str = ""
) -> dict:
    refers_to = source.get("WARC-Record-ID")
    target_uri = source.get("WARC-Target-URI")
    date = source.get("WARC-Date")
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{warc_type} {refers_to} {source_digest}').urn}>"
    block_digest = digest(block)
    fields = [
        ("WARC-Type", warc_type),
        ("WARC-Record-ID", record_id),
        ("WARC-Date", date),
        ("WARC-Target-URI", target_uri),
        ("WARC-Refers-To", refers_to),
        ("WARC-Concurrent-To", sibling),
        ("WARC-Source-Block-Digest", source_digest),
        ("WARC-Source-Payload-Digest", source.get("WARC-Payload-Digest")),
        ("WARC-Block-Digest", block_digest),
        ("Content-Type", _CONTENT_TYPES[warc_type]),
        ("Content-Length", str(len(block))),
    ]
    return {
        "warc_type": warc_type,
        "record_id": record_id,
        "refers_to": refers_to,
        "target_uri": target_uri or None,
        "source_digest": source_digest,
        "block_digest": block_digest,
        "content_length": len(block),
        "record": Message("WARC/1.1", fields, block).to_bytes() + RECORD_END,
    }
