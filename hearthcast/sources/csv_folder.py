"""Read the eight sources from CSV files: four wide-format sheets and four long-format national series.

Unlike batch ingestion of downloads, a run requires every source, so it fails fast on a missing
file, an invalid header or a malformed line. Non-numeric values are parsed as null.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    trim,
    when,
)

from hearthcast.concurrency import map_concurrently
from hearthcast.functions.csv_text import (
    field_text,
    parse_date,
    parse_identifier,
    parse_number,
    split_fields,
    unquote,
)
from hearthcast.operators.joins import union_all
from hearthcast.settings import MACRO_SERIES, MEASURES
from hearthcast.sources import storage
from hearthcast.sources.schemas import (
    DATE_HEADER,
    REGION_HEADER_TO_COLUMN,
    REGION_METADATA_SCHEMA,
    SourceError,
)
from hearthcast.sources.sheets import Sheet
from hearthcast.sources.tables import Sources

FILE_NAMES = {source: f"{source}.csv" for source in (*MEASURES, *MACRO_SERIES)}

_ISO_DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def read_series_csv(spark: SparkSession, path: str, series: str) -> DataFrame:
    """Read a long-format CSV file into the columns ``series``, ``obs_date`` and ``reading``.

    The value column may have any name. Every line must have a valid date and exactly one more field.
    """
    header, lines_df = _read_lines(spark, path)
    if len(header) != 2 or header[0] != DATE_HEADER:
        raise SourceError(
            f"{path}: expected {DATE_HEADER} and one value column, found {header}"
        )
    obs_date = parse_date(field_text(get("fields", 0))).alias("obs_date")
    _validate_lines(path, lines_df, len(header), obs_date, "date")
    reading = parse_number(field_text(get("fields", 1))).alias("reading")
    return lines_df.select(lit(series).alias("series"), obs_date, reading)


def read_sheet_csv(spark: SparkSession, path: str, measure: str) -> Sheet:
    """Read a wide-format CSV file as a sheet. Non-metadata column names must be yyyy-mm-dd dates.

    Every line must have a region id and one field per column. Whitespace in text metadata is kept.
    """
    header, lines_df = _read_lines(spark, path)
    metadata_cols, value_exprs = {}, []
    for index, header_name in enumerate(header):
        if header_name in header[:index]:
            raise SourceError(f"{path}: heading {header_name!r} is repeated")
        if col_name := REGION_HEADER_TO_COLUMN.get(header_name):
            field, dtype = get("fields", index), REGION_METADATA_SCHEMA[col_name]
            numeric_value = parse_identifier(field_text(field)).try_cast(dtype)
            metadata_cols[col_name] = (
                unquote(field) if dtype == "string" else numeric_value
            )
        elif _ISO_DATE.fullmatch(header_name):
            value_exprs.append(f"numbers[{index}] AS d_{header_name.replace('-', '_')}")
        else:
            raise SourceError(
                f"{path}: heading {header_name!r} is neither metadata nor a date"
            )
    numbers = transform("fields", lambda field: parse_number(field_text(field)))
    parsed_df = lines_df.withColumns(metadata_cols | {"numbers": numbers})
    sheet = Sheet.of(measure, parsed_df.selectExpr(*metadata_cols, *value_exprs))
    _validate_lines(
        path, lines_df, len(header), metadata_cols["region_id"], "region id"
    )
    return sheet


def read_csv_sources(
    spark: SparkSession, input_dir: str, file_names: Mapping[str, str] = FILE_NAMES
) -> Sources:
    """Read all eight sources. ``file_names`` overrides the default file name of a measure or series."""
    paths = {
        source: f"{input_dir}/{name}"
        for source, name in {**FILE_NAMES, **file_names}.items()
    }
    sheets = map_concurrently(
        spark, lambda m: read_sheet_csv(spark, paths[m], m), MEASURES
    )
    series_dfs = map_concurrently(
        spark, lambda s: read_series_csv(spark, paths[s], s), MACRO_SERIES
    )
    return Sources(dict(zip(MEASURES, sheets)), union_all(series_dfs))


def check_regions_are_unique(sources: Sources) -> None:
    """Raise :class:`SourceError` if a sheet repeats a region, which would duplicate its weekly rows."""
    regions_df = union_all(
        sheet.rows.select(lit(measure).alias("measure"), "region_id")
        for measure, sheet in sources.sheets.items()
    )
    duplicate = (
        regions_df.groupBy("measure", "region_id")
        .count()
        .filter(col("count") > 1)
        .first()
    )
    if duplicate:
        raise SourceError(
            f"{duplicate.measure} sheet: region {duplicate.region_id} is listed twice"
        )


def _read_lines(spark: SparkSession, path: str) -> tuple[list[str], DataFrame]:
    """Return the header and each data ``line`` with its ``fields``. Repeated header lines are dropped."""
    if not storage.exists(spark, path):
        raise SourceError(f"missing file: {path}")
    line = regexp_replace("value", r"\A\x{FEFF}", "").alias("line")
    lines_df = spark.read.text(path).select(line).filter(trim("line") != "")
    lines_df = lines_df.withColumn("fields", split_fields("line"))
    header_row = lines_df.select(
        "line", transform("fields", field_text).alias("headings")
    ).first()
    if header_row is None:
        raise SourceError(f"{path}: the file is empty")
    return header_row.headings, lines_df.filter(col("line") != header_row.line)


def _validate_lines(
    path: str, lines_df: DataFrame, n_fields: int, key_col: Column, key_name: str
) -> None:
    error_reason = when(size("fields") != n_fields, f"expected {n_fields} fields")
    error_reason = error_reason.when(key_col.isNull(), f"no valid {key_name}").alias(
        "fault"
    )
    if invalid_row := lines_df.select("line", error_reason).dropna().first():
        raise SourceError(
            f"{path}: {invalid_row.fault} in the line {invalid_row.line[:80]!r}"
        )
