"""A Python data source that reads and writes uncompressed or gzipped WARC files.

The reader packs small files into partitions and splits large indexed ones. Predicates on header
columns are pushed down and evaluated before a record's content is read. Predicates on HTTP status
and media type are evaluated before the body is decoded. If the schema contains only WARC headers,
no content is decoded.

Paths are opened with PyArrow file systems, so local, HDFS, S3 and GCS paths are supported.
"""

from __future__ import annotations

import io
import operator
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthcast.llm.http_bodies import decoded_body, parse_media_type, parse_status_code
from hearthcast.llm.warc_files import INDEX_SUFFIX, FileSplit, as_uri, plan_partitions
from hearthcast.llm.warc_records import read_records, serialize_record, split_http
from hearthcast.sources.schemas import SourceError, to_ddl

HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_METADATA_COLUMNS = dict.fromkeys([*HEADER_COLUMNS, "path"], "string") | {
    "content_length": "bigint"
}
_HTTP_MESSAGE_COLUMNS = {"http_headers": "map<string,string>", "payload": "binary"}
_CONTENT_COLUMNS = _HTTP_MESSAGE_COLUMNS | {
    "http_status": "int",
    "media_type": "string",
    "body": "binary",
}
DEFAULT_COLUMNS = (
    _METADATA_COLUMNS | {"headers": "map<string,string>"} | _HTTP_MESSAGE_COLUMNS
)
_ALL_COLUMNS = DEFAULT_COLUMNS | _CONTENT_COLUMNS

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, in_list: value in in_list
    or (None if None in in_list else False),
}
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096
_MAX_CONCURRENT_MOVES = 32


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(DEFAULT_COLUMNS),
    fields: Sequence[str] = (),
    **options: object,
) -> DataFrame:
    """Read a WARC file, or all ``.warc`` and ``.warc.gz`` files in a folder, one row per record.

    ``headers`` contains every field, keyed by lowercase name; missing fields are null. ``payload``
    is the body for HTTP messages and the full content otherwise. Empty files and folders produce no
    rows, and a corrupt file raises ``SourceError``. ``maxPartitionBytes`` sets the partition size.

    ``columns`` may also include ``http_status``, ``media_type`` and ``body``, which is the
    dechunked and decompressed payload. ``body`` is null if it cannot be decoded or decompresses to
    more than ``maxBodyBytes`` (128 MB); the row and its payload are still returned.

    ``fields`` lists additional headers to read as string columns, which also support predicate
    pushdown. For example, ``WARC-IP-Address`` becomes ``warc_ip_address``.

    Spark keeps one pushed-down scan per loaded DataFrame. If a query joins or unions differently
    filtered records, load each side separately.
    """
    register(spark)
    extra_columns = {field.lower().replace("-", "_"): "string" for field in fields}
    if conflicts := sorted(extra_columns.keys() & _ALL_COLUMNS.keys()):
        raise ValueError(
            f"these fields would hide columns of the same name: {conflicts}"
        )
    schema = to_ddl(
        {name: _ALL_COLUMNS[name] for name in [*columns, "path"]} | extra_columns
    )
    records_df = (
        spark.read.format(WarcSource.name())
        .schema(schema)
        .options(**options)
        .load(path)
    )
    # Force Spark to redo filter pushdown for every query instead of reusing the previous filters.
    return records_df.where(col("path").isNotNull()).select(*columns, *extra_columns)


def write_warc(records_df: DataFrame, folder: str, **options: object) -> None:
    """Append rows with a ``headers`` map and a binary ``block`` to a folder as WARC files.

    Null headers are omitted, and a null block is written as empty. Files are committed only if all
    tasks succeed. ``compression`` is ``gzip`` or ``none``, and files roll over at ``maxFileBytes``.
    Each file's index has a split point roughly every ``indexStepBytes``; smaller files have no index.
    """
    register(records_df.sparkSession)
    writer = records_df.select("headers", "block").write.format(WarcSource.name())
    writer.options(**options).mode("append").save(folder)


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(ds.DataSource):
    """Data source for the ``warc`` format."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return to_ddl(DEFAULT_COLUMNS)

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to: use the mode 'append'")
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    """Reads the columns in ``schema`` from the records that match the pushed-down filters."""

    def __init__(self, schema: StructType, options: Mapping[str, str]) -> None:
        self.schema = to_arrow_schema(schema)
        self.path = as_uri(options["path"])
        extra_fields = {
            name: name.replace("_", "-")
            for name in schema.names
            if name not in _ALL_COLUMNS
        }
        self.fields = {
            name: field.lower()
            for name, field in (HEADER_COLUMNS | extra_fields).items()
        }
        self.partition_bytes = int(options.get("maxPartitionBytes", 32 << 20))
        self.body_bytes = int(options.get("maxBodyBytes", 128 << 20))
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        self.filters = [f for f in filters if _supports_pushdown(f)]
        return [f for f in filters if not _supports_pushdown(f)]

    def partitions(self) -> list[ds.InputPartition]:
        split_groups = plan_partitions(self.path, self.partition_bytes)
        return [ds.InputPartition(splits) for splits in split_groups]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for row in (row for split in partition.value for row in self._rows(split)):
            rows.append(row)
            n_bytes += len(row.get("payload", b"")) + len(row.get("body") or b"")
            if n_bytes >= _BATCH_BYTES or len(rows) == _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, split: FileSplit) -> Iterator[dict[str, Any]]:
        needs_content = not _CONTENT_COLUMNS.keys().isdisjoint(self.schema.names)
        needs_body = "body" in self.schema.names
        file_system = fs.FileSystem.from_uri(self.path)[0]
        path = split.path
        with io.BufferedReader(file_system.open_input_file(path), 1 << 20) as file:
            try:
                for headers, read_content in read_records(
                    file, *split.record_range(file_system)
                ):
                    row = {
                        name: headers.get(field) for name, field in self.fields.items()
                    }
                    row |= {
                        "path": path,
                        "content_length": int(headers["content-length"]),
                    }
                    if needs_content and self._may_pass(row):
                        row |= _parse_content_columns(headers, read_content())
                    if not self._may_pass(row):
                        continue
                    if needs_body:
                        http_headers = row["http_headers"] or {}
                        row["body"] = decoded_body(
                            http_headers, row["payload"], self.body_bytes
                        )
                    yield row | {"headers": headers}
            except (SourceError, EOFError, OSError, zlib.error) as error:
                raise SourceError(f"{path}: {error}") from error

    def _may_pass(self, row: Mapping[str, Any]) -> bool:
        """Return whether the row matches all filters on the columns read so far."""
        return all(
            _evaluate_filter(f, row)
            for f in self.filters
            if _get_filter_column(f) in row
        )


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    """Names of the files a task wrote. On disk they have an underscore prefix until commit."""

    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    """Writes hidden staging files and renames those from successful tasks on job commit."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.folder = as_uri(options["path"])
        self.file_bytes = int(options.get("maxFileBytes", 256 << 20))
        self.step_bytes = int(options.get("indexStepBytes", 1 << 20))
        self.compress = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        file_system, folder = fs.FileSystem.from_uri(self.folder)
        file_system.create_dir(folder)
        records = (record for batch in iterator for record in self._records(batch))
        names = []
        for first_record in records:
            names.append(f"part-{uuid.uuid4().hex}.warc{'.gz' * self.compress}")
            offsets = [0]
            with file_system.open_output_stream(
                f"{folder}/_{names[-1]}", None, 1 << 20
            ) as file:
                n_bytes = file.write(first_record)
                while n_bytes < self.file_bytes and (record := next(records, None)):
                    if n_bytes - offsets[-1] >= self.step_bytes:
                        offsets.append(n_bytes)
                    n_bytes += file.write(record)
            if offsets[1:]:
                names.append(names[-1] + INDEX_SUFFIX)
                with file_system.open_output_stream(
                    f"{folder}/_{names[-1]}"
                ) as index_file:
                    index_file.write(
                        "".join(f"{offset}\n" for offset in offsets[1:]).encode()
                    )
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        file_system, folder = fs.FileSystem.from_uri(self.folder)
        file_system.create_dir(folder)
        names = [name for message in messages for name in message.names]
        staged_paths, final_paths = (
            [f"{folder}/{prefix}{name}" for name in names] for prefix in ("_", "")
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(file_system.move, staged_paths, final_paths))

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        file_system, folder = fs.FileSystem.from_uri(self.folder)
        for name in (name for message in messages if message for name in message.names):
            file_system.delete_file(f"{folder}/_{name}")

    def _records(self, batch: pa.RecordBatch) -> Iterator[bytes]:
        for fields, block in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch)
        ):
            headers = {name: value for name, value in fields or () if value is not None}
            yield serialize_record(headers, block or b"", self.compress)


def _parse_content_columns(headers: Mapping[str, str], block: bytes) -> dict[str, Any]:
    is_http = parse_media_type(headers) == "application/http"
    http_headers, payload = split_http(block) if is_http else (None, block)
    return {
        "http_headers": http_headers,
        "payload": payload,
        "http_status": parse_status_code(http_headers or {}),
        "media_type": parse_media_type(http_headers or headers),
    }


def _get_filter_column(condition: ds.Filter) -> str:
    return (
        _get_filter_column(condition.child)
        if isinstance(condition, ds.Not)
        else condition.attribute[0]
    )


def _supports_pushdown(condition: ds.Filter) -> bool:
    if isinstance(condition, ds.Not):
        return _supports_pushdown(condition.child)
    is_supported = type(condition) in (*_COMPARISONS, ds.IsNull, ds.IsNotNull)
    return is_supported and condition.attribute[0] not in (
        "headers",
        "body",
        *_HTTP_MESSAGE_COLUMNS,
    )


def _evaluate_filter(condition: ds.Filter, row: Mapping[str, Any]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(condition, ds.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(condition, ds.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
