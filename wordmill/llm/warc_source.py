"""The ``warc`` data source for reading and writing web archives (ISO 28500), uncompressed or gzipped per record."""

import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, pairwise
from posixpath import basename, dirname
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as source
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# WARC header fields that have a dedicated column. All others go into the `headers` map.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
SCHEMA = (
    "record_type string, record_id string, date string, target_uri string, refers_to string, payload_digest string,"
    " content_type string, content_length long, headers map<string,string>, http_head string, payload binary,"
    " file string"
)

_HEADER_TO_COLUMN = {name.lower(): column for column, name in HEADER_COLUMNS.items()}
_FILTER_PREDICATES: dict[type, Callable[[object, source.Filter], bool]] = {
    source.IsNotNull: lambda value, _: True,
    source.IsNull: lambda value, _: False,
    source.EqualTo: lambda value, predicate: value == predicate.value,
    source.In: lambda value, predicate: value in predicate.value,
    source.GreaterThan: lambda value, predicate: value > predicate.value,
    source.GreaterThanOrEqual: lambda value, predicate: value >= predicate.value,
    source.LessThan: lambda value, predicate: value < predicate.value,
    source.LessThanOrEqual: lambda value, predicate: value <= predicate.value,
    source.StringStartsWith: lambda value, predicate: value.startswith(predicate.value),
    source.StringEndsWith: lambda value, predicate: value.endswith(predicate.value),
    source.StringContains: lambda value, predicate: predicate.value in value,
}
_MIB = 1024 * 1024
_BATCH_BYTES, _BATCH_ROWS = 8 * _MIB, 10_000
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n")
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f]|^ | \Z")


class WarcFormatError(ValueError):
    """Raised when a file is truncated or is not a valid WARC archive."""


class WarcDataSource(source.DataSource):
    """Data source with one row per WARC record and the columns in ``SCHEMA``.

    The content block of an ``application/http`` record is split into ``http_head``, up to and including the blank
    line, and ``payload``. For other records, the whole block is the payload.

    The reader accepts a file or a directory of ``.warc`` and ``.warc.gz`` files on any filesystem PyArrow supports.
    ``partitionBytes`` (default 32 MiB) sets the partition size: small files are combined, and a large file is split
    at the record offsets in its ``.offsets`` sidecar file, or read by one task if it has none. With ``pushFilters``,
    comparisons on header columns are evaluated before the block is read; ``read_warc`` sets that option safely.
    The block is skipped if they do not match, or if the read schema has neither ``http_head`` nor
    ``payload``. A corrupt archive raises :class:`WarcFormatError`.

    The writer appends files of about ``fileBytes`` (default 1 GiB) with their offsets; ``compression`` is ``gzip`` or
    ``none``. Files are staged and only renamed on job commit, so failed or retried tasks add no extra records. Null
    headers are omitted, and control characters in the others are percent-encoded.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        reader_cls = (
            FilteringWarcReader
            if self.options.get("pushFilters") == "true"
            else WarcReader
        )
        return reader_cls(
            self.options["path"],
            schema,
            int(self.options.get("partitionBytes", 32 * _MIB)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        compression = self.options.get("compression", "gzip")
        if overwrite or compression not in ("gzip", "none"):
            raise ValueError(
                "archives are written in mode append, with compression gzip or none"
            )
        return WarcWriter(
            self.options["path"],
            compression == "gzip",
            int(self.options.get("fileBytes", 1024 * _MIB)),
        )


@dataclass(frozen=True)
class FileSplit:
    """A byte range of one file, aligned to record boundaries."""

    file: str
    start: int
    end: int


class WarcReader(source.DataSourceReader):
    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        self._path = path
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._filters: list[source.Filter] = []

    def partitions(self) -> list[source.InputPartition]:
        split_groups, n_bytes = [[]], 0
        for split in self._stretches():
            if (
                split_groups[-1]
                and n_bytes + split.end - split.start > self._partition_bytes
            ):
                split_groups.append([])
                n_bytes = 0
            n_bytes += split.end - split.start
            if split_groups[-1] and split_groups[-1][-1].file == split.file:
                split = FileSplit(split.file, split_groups[-1].pop().start, split.end)
            split_groups[-1].append(split)
        return [source.InputPartition(splits) for splits in split_groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        n_bytes = 0
        for record in chain.from_iterable(map(self._records, partition.value)):
            rows.append(record)
            n_bytes += len(record.get("payload", b""))
            if n_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _stretches(self) -> Iterator[FileSplit]:
        filesystem, path = _resolve_filesystem(self._path)
        root = filesystem.get_file_info(path)
        file_infos = (
            [root]
            if root.is_file
            else filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        )
        archives = (
            info
            for info in file_infos
            if root.is_file or info.path.endswith((".warc", ".warc.gz"))
        )
        for info in sorted(
            filter(lambda info: info.size, archives), key=lambda info: info.path
        ):
            offsets = [0]
            if (
                info.size > self._partition_bytes
                and filesystem.get_file_info(f"{info.path}.offsets").is_file
            ):
                with filesystem.open_input_stream(
                    f"{info.path}.offsets"
                ) as offsets_file:
                    offsets = list(map(int, offsets_file.read().split()))
            yield from (
                FileSplit(info.path, start, end)
                for start, end in pairwise([*offsets, info.size])
            )

    def _records(self, split: FileSplit) -> Iterator[dict]:
        needs_block = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        with _resolve_filesystem(self._path)[0].open_input_file(
            split.file
        ) as file, _translate_gzip_errors(split.file):
            raw = file.get_stream(split.start, split.end - split.start)
            decompressed = (
                pa.CompressedInputStream(raw, "gzip")
                if split.file.endswith(".gz")
                else raw
            )
            stream = io.BufferedReader(decompressed, _MIB)
            while record := _read_headers(stream, split.file):
                is_match = all(
                    _matches_filter(record, predicate) for predicate in self._filters
                )
                chunks = _read_block(stream, record["content_length"], split.file)
                if is_match and needs_block:
                    record |= _split_block(
                        b"".join(chunks), record.get("content_type", "")
                    )
                else:
                    sum(map(len, chunks))
                if is_match:
                    yield record


class FilteringWarcReader(WarcReader):
    def pushFilters(self, filters: list[source.Filter]) -> Iterable[source.Filter]:
        self._filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]


@dataclass
class StagedFiles(source.WriterCommitMessage):
    """Commit message listing the final paths of the files that a task staged."""

    files: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    def __init__(self, path: str, is_gzipped: bool, file_bytes: int):
        self._path = path
        self._is_gzipped = is_gzipped
        self._file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedFiles:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        output_paths = []
        for first_record in records:
            path = f"{output_dir}/part-{uuid.uuid4().hex}.warc{'.gz' if self._is_gzipped else ''}"
            offsets = [0]
            with filesystem.open_output_stream(
                _staging_path(path), compression=None, buffer_size=_MIB
            ) as archive:
                for record in chain([first_record], records):
                    if archive.tell() >= offsets[-1] + _MIB:
                        offsets.append(archive.tell())
                    archive.write(record)
                    if archive.tell() >= self._file_bytes:
                        break
            with filesystem.open_output_stream(
                _staging_path(f"{path}.offsets")
            ) as offsets_file:
                offsets_file.write(
                    "".join(f"{offset}\n" for offset in offsets).encode()
                )
            output_paths += [f"{path}.offsets", path]
        return StagedFiles(output_paths)

    def commit(self, messages: list[StagedFiles | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self._path)
        filesystem.create_dir(output_dir)
        for path in (
            path for message in filter(None, messages) for path in message.files
        ):
            filesystem.move(_staging_path(path), path)

    def abort(self, messages: list[StagedFiles | None]) -> None:
        filesystem, _ = _resolve_filesystem(self._path)
        for path in (
            path for message in filter(None, messages) for path in message.files
        ):
            filesystem.delete_file(_staging_path(path))

    def _encode(self, row: dict) -> bytes:
        block = (row.get("http_head") or "").encode("latin-1", "replace") + (
            row.get("payload") or b""
        )
        row["content_length"] = len(block)
        extra_fields = (
            field
            for field in row.get("headers") or []
            if field[0].lower() not in _HEADER_TO_COLUMN
        )
        fields = chain(
            ((name, row.get(column)) for column, name in HEADER_COLUMNS.items()),
            extra_fields,
        )
        lines = "".join(
            f"{_escape(name)}: {_escape(str(value))}\r\n"
            for name, value in fields
            if value is not None
        )
        record = b"".join(
            [b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"\r\n\r\n"]
        )
        return zlib.compress(record, 1, _GZIP_WBITS) if self._is_gzipped else record


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", path), safe=":/@?=&"))


def _staging_path(name: str) -> str:
    return f"{dirname(name)}/_{basename(name)}.draft"


def _escape(text: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), text)


def _is_header_filter(predicate: source.Filter) -> bool:
    condition = predicate.child if isinstance(predicate, source.Not) else predicate
    has_null = isinstance(condition, source.In) and None in condition.value
    return (
        type(condition) in _FILTER_PREDICATES
        and condition.attribute[0] in HEADER_COLUMNS
        and not has_null
    )


def _matches_filter(record: dict, predicate: source.Filter) -> bool:
    is_negated = isinstance(predicate, source.Not)
    condition = predicate.child if is_negated else predicate
    value = record.get(condition.attribute[0])
    if value is None:
        return isinstance(condition, source.IsNotNull if is_negated else source.IsNull)
    return _FILTER_PREDICATES[type(condition)](value, condition) != is_negated


@contextmanager
def _translate_gzip_errors(file: str) -> Iterator[None]:
    """Raise WarcFormatError for corrupt gzip data. Arrow uses OSError for both this and retryable filesystem errors."""
    try:
        yield
    except OSError as error:
        if "zlib" in str(error) or "compressed stream" in str(error):
            raise WarcFormatError(
                f"{file} is cut off or no gzip file: {error}"
            ) from error
        raise


def _read_headers(stream: io.BufferedReader, file: str) -> dict | None:
    """Parse the next record's headers into columns, leaving the stream at its content block. Return None at EOF."""
    while (line := stream.readline(_MIB)).isspace():
        pass
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise WarcFormatError(f"{file} has {line[:40]!r} where a record should start")
    fields = []
    while (line := stream.readline().decode(errors="replace")) not in ("\r\n", "\n"):
        if not line:
            raise WarcFormatError(f"{file} ends inside a record's header")
        if line[0] in " \t" and fields:
            fields[-1] += f" {line.strip()}"
        else:
            fields.append(line.rstrip("\r\n"))
    record = {"headers": {}, "file": file}
    for name, _, value in (field.partition(":") for field in fields):
        column = _HEADER_TO_COLUMN.get(name.lower())
        (record if column else record["headers"]).setdefault(
            column or name, value.strip(" \t")
        )
    if not record.get("content_length", "").isdecimal():
        raise WarcFormatError(f"{file} has a record without a valid Content-Length")
    return record | {"content_length": int(record["content_length"])}


def _read_block(stream: io.BufferedReader, n_bytes: int, file: str) -> Iterator[bytes]:
    while n_bytes:
        chunk = stream.read(min(n_bytes, _MIB))
        if not chunk:
            raise WarcFormatError(f"{file} ends inside a record's block")
        n_bytes -= len(chunk)
        yield chunk


def _split_block(block: bytes, content_type: str) -> dict:
    head_end = content_type.lower().startswith(
        "application/http"
    ) and _HTTP_HEAD_END.search(block)
    if not head_end:
        return {"payload": block}
    return {
        "http_head": block[: head_end.end()].decode("latin-1"),
        "payload": block[head_end.end() :],
    }
