"""Parse downloaded CSV files in bulk, quarantining malformed files and lines.

The input has one file per row, from a downloads table or :func:`read_download_folder`. Malformed
input never fails a run: each error is recorded as a reason on the affected file or line.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    get,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    substring_index,
    transform,
    url_decode,
    when,
    xxhash64,
    zip_with,
)

from hearthcast.functions.csv_text import (
    field_text,
    parse_date,
    parse_identifier,
    parse_number,
    split_fields,
    split_lines,
)
from hearthcast.functions.dates import to_utc_timestamp_ntz
from hearthcast.sources.schemas import DATE_HEADER, REGION_HEADER_TO_COLUMN
from hearthcast.sources.storage import list_input_files

_FILE_COLUMNS = ("file_id", "file_name", "fetched_at")
_LINES_PER_BLOCK = 64


def read_download_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``*.csv`` files recursively into a downloads table. ``file_id`` is a hash of the path."""
    files_df = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    scanned_df = files_df.select(
        _strip_uri_scheme("_metadata.file_path"),
        to_utc_timestamp_ntz("modificationTime").alias("fetched_at"),
        make_valid_utf8(col("content").cast("string")).alias("csv_text"),
    )
    # The scan skips zero-byte files, which failed downloads leave behind, so add them back.
    listed_df = list_input_files(files_df).select(_strip_uri_scheme("uri"))
    empty_files_df = listed_df.join(scanned_df.select("path"), "path", "left_anti")
    encoded_name = replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
    return scanned_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        xxhash64("path").alias("file_id"),
        url_decode(encoded_name).alias("file_name"),
        "fetched_at",
        "csv_text",
    )


def _strip_uri_scheme(uri_col: str) -> Column:
    return regexp_replace(uri_col, r"^[^/]*/+", "").alias("path")


def _split_body_into_blocks(lines: Column) -> Column:
    """Split the lines after the header into blocks.

    Avoids ``slice``, which would copy the whole file for each block.
    """

    def get_block(start: Column) -> Column:
        positions = sequence(start, start + _LINES_PER_BLOCK - 1)
        return array_compact(
            transform(positions, lambda position: get(lines, position))
        )

    last_index = greatest(size(lines) - 1, lit(1))
    return transform(sequence(lit(1), last_index, lit(_LINES_PER_BLOCK)), get_block)


def _fields(line: Column) -> Column:
    return transform(split_fields(line), field_text)


def _parse_cell(day: Column, text: Column) -> Column:
    return struct(day.alias("obs_date"), parse_number(text).alias("reading"))


class CsvFiles(ABC):
    """Base class for parsing downloaded CSV files of a single layout, line by line.

    ``lines`` has one row per data line, plus one row with a null ``line_no`` for each file without
    data lines. Raw text is retained only for malformed lines. Cache ``lines`` when computing more
    than one output.
    """

    layout: str
    labels: tuple[str, ...]

    def __init__(self, files_df: DataFrame) -> None:
        parsed_df = self._parse(self._numbered_lines(files_df))
        is_accepted = (
            col("line").isNotNull() & coalesce("file_fault", "line_fault").isNull()
        )
        self.lines = parsed_df.select(
            *_FILE_COLUMNS,
            "file_fault",
            "line_no",
            when(col("line_fault").isNotNull(), col("line")).alias("line"),
            "line_fault",
            *self.labels,
            when(is_accepted, col("cells")).alias("cells"),
        )

    @abstractmethod
    def _accepts(self, header: Column, header_dates: Column) -> Column:
        """Return whether the header is valid for this layout."""

    @abstractmethod
    def _parse(self, lines_df: DataFrame) -> DataFrame:
        """Add ``line_fault``, the :attr:`labels` columns and a ``cells`` array of dated readings."""

    def readings(self) -> DataFrame:
        """Return one row per reading in the accepted lines. Unparseable values are null."""
        return self.lines.select(
            *_FILE_COLUMNS, "line_no", *self.labels, inline("cells")
        )

    def rejects(self) -> DataFrame:
        """Return one row per rejected file and per rejected line of a valid file, with the reason."""
        is_valid_file = col("file_fault").isNull()
        is_first_row = coalesce("line_no", lit(1)) == 1
        is_invalid_line = col("line").isNotNull()
        return self.lines.filter(
            when(is_valid_file, is_invalid_line).otherwise(is_first_row)
        ).select(
            "file_id",
            "file_name",
            when(is_valid_file, col("line_no")).alias("line_no"),
            when(is_valid_file, col("line")).alias("line"),
            coalesce("file_fault", "line_fault").alias("reason"),
        )

    def verdicts(self) -> DataFrame:
        """Return each file's validation status, line and reading counts, and date range."""
        cells = col("cells")
        null_cells = F.filter(cells, lambda cell: cell["reading"].isNull())
        aggregations = {
            "n_lines": count("line_no"),
            "n_rejected": count("line_no") - count(cells),
            "n_readings": coalesce(F.sum(array_size(cells)), lit(0)),
            "n_missing": coalesce(F.sum(array_size(null_cells)), lit(0)),
            "first_date": F.min(array_min(cells["obs_date"])),
            "last_date": F.max(array_max(cells["obs_date"])),
        }
        status = (
            when(col("file_fault").isNotNull(), col("file_fault"))
            .when(col("n_readings") == 0, "no_rows")
            .when(col("n_rejected") > 0, "partial")
            .otherwise("ok")
        )
        return (
            self.lines.groupBy("file_id", "file_name", "file_fault")
            .agg(*(agg_expr.alias(name) for name, agg_expr in aggregations.items()))
            .withColumns({"layout": lit(self.layout), "verdict": status})
            .select("layout", "file_id", "file_name", "verdict", *aggregations)
        )

    def _numbered_lines(self, files_df: DataFrame) -> DataFrame:
        """Validate each header once, then explode the files into numbered lines.

        Lines are repartitioned by block so that a large file is spread across tasks.
        """
        lines = col("lines")
        header = col("header")
        file_error = when(size(lines) == 0, "empty").when(
            ~self._accepts(header, col("header_dates")), "bad_header"
        )
        file_level_cols = [*_FILE_COLUMNS, "header", "header_dates", "file_fault"]
        return (
            files_df.select(*_FILE_COLUMNS, split_lines("csv_text").alias("lines"))
            .withColumn("header", _fields(get(lines, 0)))
            .withColumn("header_dates", transform(header, parse_date))
            .withColumn("file_fault", file_error)
            .select(
                *file_level_cols,
                posexplode(_split_body_into_blocks(lines)).alias("block_no", "block"),
            )
            .repartition("file_id", "block_no")
            .select(
                *file_level_cols,
                "block_no",
                posexplode_outer("block").alias("offset", "line"),
            )
            .withColumn(
                "line_no", col("block_no") * _LINES_PER_BLOCK + col("offset") + 1
            )
            .withColumn("fields", _fields(col("line")))
        )


class SeriesCsvFiles(CsvFiles):
    """Long files: a date column and one value column, which the header names."""

    layout = "series"
    labels = ("series_code",)

    def _accepts(self, header: Column, header_dates: Column) -> Column:
        return (
            (size(header) == 2)
            & (get(header, 0) == DATE_HEADER)
            & (get(header, 1) != "")
        )

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        day = col("day")
        line_error = when(size("fields") != 2, "field_count").when(
            day.isNull(), "bad_date"
        )
        return lines_df.withColumn("day", parse_date(get("fields", 0))).withColumns(
            {
                "line_fault": line_error,
                "series_code": get("header", 1),
                "cells": array(_parse_cell(day, get("fields", 1))),
            }
        )


class SheetCsvFiles(CsvFiles):
    """Wide-format files: one line per region, with metadata and date columns in any order."""

    layout = "sheet"
    labels = ("region_id", "region_name", "state_name")

    def _accepts(self, header: Column, header_dates: Column) -> Column:
        n_dates = size(array_compact(header_dates))
        n_metadata = size(array_intersect(header, lit(list(REGION_HEADER_TO_COLUMN))))
        return (
            array_contains(header, "RegionID")
            & array_contains(header, "RegionName")
            & (n_dates > 0)
            & (n_dates + n_metadata == size(header))
            & (size(array_distinct(header)) == size(header))
        )

    def _parse(self, lines_df: DataFrame) -> DataFrame:
        def get_field(header_name: str) -> Column:
            index = array_position("header", header_name).cast("int") - 1
            return nullif(get("fields", index), lit(""))

        line_error = when(size("fields") != size("header"), "field_count").when(
            col("region_id").isNull(), "bad_region_id"
        )
        cells = zip_with("header_dates", "fields", _parse_cell)
        return lines_df.withColumn(
            "region_id", parse_identifier(get_field("RegionID"))
        ).withColumns(
            {
                "line_fault": line_error,
                "region_name": get_field("RegionName"),
                "state_name": get_field("StateName"),
                "cells": F.filter(cells, lambda cell: cell["obs_date"].isNotNull()),
            }
        )
