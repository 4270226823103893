"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SchemaSpec = Mapping[str, str]

MACRO_SCHEMA: SchemaSpec = {"series": "string", "obs_date": "date", "reading": "double"}
RELEASES_SCHEMA: SchemaSpec = {
    "release_id": "bigint",
    "region_id": "bigint",
    "measure": "string",
    "obs_date": "date",
    "reading": "double",
    "published_at": "timestamp_ntz",
}
FORECASTS_SCHEMA: SchemaSpec = {
    "forecast_id": "bigint",
    "model_name": "string",
    "region_id": "bigint",
    "obs_date": "date",
    "p_up": "double",
    "issued_at": "timestamp_ntz",
}
DOWNLOADS_SCHEMA: SchemaSpec = {
    "file_id": "bigint",
    "file_name": "string",
    "fetched_at": "timestamp_ntz",
    "csv_text": "string",
}
REGION_METADATA_SCHEMA: SchemaSpec = {
    "region_id": "bigint",
    "size_rank": "int",
    "region_name": "string",
    "region_type": "string",
    "state_name": "string",
}

# Headers that publishers use in long- and wide-format CSV files, and the columns they map to.
DATE_HEADER = "observation_date"
REGION_HEADER_TO_COLUMN = {
    "RegionID": "region_id",
    "SizeRank": "size_rank",
    "RegionName": "region_name",
    "RegionType": "region_type",
    "StateName": "state_name",
}


class SourceError(ValueError):
    """Raised when an input is missing or does not match its expected schema."""


def to_ddl(schema: SchemaSpec) -> str:
    """Convert a schema spec to a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())


def validate_schema(table_name: str, actual: SchemaSpec, expected: SchemaSpec) -> None:
    """Raise :class:`SourceError` listing every expected column that is missing or of the wrong type."""
    errors = [
        f"{name} is {actual.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected.items()
        if actual.get(name) != dtype
    ]
    if errors:
        raise SourceError(f"{table_name}: {'; '.join(errors)}")


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so reads need no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
