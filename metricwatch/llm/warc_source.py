"""Spark data source for WARC archives, with the format name ``warc``. See the ``warc`` module for the public API.

Executors open files through PyArrow, so storage credentials must be configured for PyArrow.
"""

import gzip
import io
import logging
import operator
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from metricwatch.llm.warc_format import (
    Record,
    compress_record,
    serialize_headers,
    parse_headers,
    scan_records,
)

HEADER_SCHEMA = (
    "record_type string, record_id string, target_uri string, date string, refers_to string, payload_digest string, "
    "content_type string, content_length bigint, headers map<string,string>, archive string"
)
BLOCK_SCHEMA = "http_status int, http_headers map<string,string>, payload binary"
_BLOCK_COLUMNS = ("http_status", "http_headers", "payload")
_COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "date": "WARC-Date",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_HTTP_RESPONSE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_BUFFER_BYTES = 4 << 20
_ROW_BYTES = 1024


class WarcSource(api.DataSource):
    """Reads a file, or all ``.warc`` and ``.warc.gz`` files under a directory; appends new files to a directory."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return f"{HEADER_SCHEMA}, {BLOCK_SCHEMA}"

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, to_arrow_schema(schema))

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or write to a new folder"
            )
        return WarcWriter(self.options)


@dataclass
class WarcPartition(api.InputPartition):
    """The files that one task reads."""

    paths: list[str]


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """The final names of one task's output files, applied when the job commits."""

    names: list[str]


class WarcReader(api.DataSourceReader):
    """Evaluates pushed filters on a record's headers, and reads its block only if it matches and the schema needs it.

    Options: ``partition_bytes`` is the target input size per task (files are never split); ``skip_damaged`` logs a
    corrupt archive and keeps the records read so far instead of failing.
    """

    def __init__(self, options: dict, schema: pa.Schema):
        self._location = options["path"]
        self._schema = schema
        self._partition_bytes = int(options.get("partition_bytes", 16 << 20))
        self._skip_damaged = options.get("skip_damaged", "false").lower() == "true"
        self._tests = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        predicates = [_build_header_predicate(condition) for condition in filters]
        self._tests = [predicate for predicate in predicates if predicate]
        return [
            condition
            for condition, predicate in zip(filters, predicates)
            if not predicate
        ]

    def partitions(self) -> list[WarcPartition]:
        filesystem, path = _resolve_file_system(self._location)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file
                and re.fullmatch(r"[^._].*\.warc(\.gz)?", file.base_name)
            ]
        partitions, current_bytes = [WarcPartition([])], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if current_bytes and current_bytes + file.size > self._partition_bytes:
                partitions.append(WarcPartition([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            n_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if n_bytes >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, path: str) -> Iterator[dict]:
        needs_block = any(name in _BLOCK_COLUMNS for name in self._schema.names)
        try:
            with io.BufferedReader(
                _resolve_file_system(self._location)[0].open_input_file(path),
                _BUFFER_BYTES,
            ) as file:
                for record in scan_records(file):
                    row = {
                        column: record.headers.get(name.lower())
                        for column, name in _COLUMN_TO_HEADER.items()
                    }
                    row.update(
                        content_length=int(record.headers["content-length"]),
                        archive=path,
                    )
                    if all(predicate(row) for predicate in self._tests):
                        yield row | {"headers": record.headers} | (
                            _parse_block_columns(record) if needs_block else {}
                        )
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            if not self._skip_damaged:
                raise ValueError(f"{path} is damaged: {error}") from error
            logging.getLogger(__name__).warning(
                "skipping the rest of %s: %s", path, error
            )


class WarcWriter(api.DataSourceArrowWriter):
    """Writes rows in the reader's schema. A row with an ``http_status`` is wrapped as an HTTP response.

    Tasks write hidden staging files that are renamed on commit, so readers never see output from failed attempts.
    Options: ``archive_bytes`` is the size at which a task rolls over to a new file; ``level`` is the gzip level.
    """

    def __init__(self, options: dict):
        self._location = options["path"]
        self._archive_bytes = int(options.get("archive_bytes", 128 << 20))
        self._level = int(options.get("level", 4))
        self._now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _resolve_file_system(self._location)
        filesystem.create_dir(output_dir)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, len(batch), 256)
        )
        members = (self._member(row) for chunk in chunks for row in chunk.to_pylist())
        file_names = []
        for first_member in members:
            file_names.append(f"{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                f"{output_dir}/.{file_names[-1]}", None, _BUFFER_BYTES
            ) as file:
                size = file.write(first_member)
                while size < self._archive_bytes and (member := next(members, None)):
                    size += file.write(member)
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, output_dir = _resolve_file_system(self._location)
        filesystem.create_dir(output_dir)
        for name in (name for message in messages for name in message.names):
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

    def _member(self, row: dict) -> bytes:
        headers = {name: row.get(column) for column, name in _COLUMN_TO_HEADER.items()}
        block = row.get("payload") or b""
        is_http = row.get("http_status") is not None
        if is_http:
            block = (
                serialize_headers(
                    f"HTTP/1.1 {row['http_status']} ",
                    dict(row.get("http_headers") or ()),
                )
                + block
            )
        defaults = {
            "WARC-Type": "response" if is_http else "resource",
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
            "WARC-Date": self._now,
            "WARC-Profile": (
                _IDENTICAL_PAYLOAD_PROFILE
                if headers["WARC-Type"] == "revisit"
                else None
            ),
            "Content-Type": _HTTP_RESPONSE if is_http else "application/octet-stream",
        }
        extra_headers = {
            name.lower(): value for name, value in row.get("headers") or ()
        }
        for name in (*headers, "WARC-Profile", "Content-Length"):
            candidates = (
                headers.get(name),
                extra_headers.pop(name.lower(), None),
                defaults.get(name),
            )
            headers[name] = next(
                (value for value in candidates if value is not None), None
            )
        return compress_record(headers | extra_headers, block, self._level)


def _resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def _build_header_predicate(
    condition: api.Filter,
) -> Callable[[dict], bool | None] | None:
    """Convert a filter to a header predicate with SQL null semantics, or return None if it cannot be pushed down."""
    if isinstance(condition, api.Not):
        child_predicate = _build_header_predicate(condition.child)
        return child_predicate and (
            lambda row: None if (result := child_predicate(row)) is None else not result
        )
    column = ".".join(condition.attribute)
    if column not in (*_COLUMN_TO_HEADER, "content_length", "archive"):
        return None
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return lambda row: (row[column] is None) == isinstance(condition, api.IsNull)
    compare = _COMPARISONS.get(type(condition))
    return compare and (
        lambda row: (
            None if row[column] is None else compare(row[column], condition.value)
        )
    )


def _parse_block_columns(record: Record) -> dict:
    """Parse a block into its payload and any HTTP status and headers. Transfer and content encodings are not decoded."""
    block = record.read_block()
    if not record.headers.get("content-type", "").startswith("application/http"):
        return {"payload": block}
    raw_headers, payload = (*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b"")[:2]
    first_line, headers = parse_headers(raw_headers)
    status_match = re.match(r"HTTP/\S+ +(\d{3})", first_line)
    return {
        "http_status": status_match and int(status_match[1]),
        "http_headers": headers,
        "payload": payload,
    }
