"""Wide-format regional sheets: one row per region, one column per date."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, posexplode

from hearthcast.functions.columns import double_array
from hearthcast.functions.dates import date_array
from hearthcast.functions.numeric import finite_or_null
from hearthcast.sources.schemas import (
    REGION_METADATA_SCHEMA,
    SourceError,
    validate_schema,
)

_DATE_COLUMN = re.compile(r"d_([0-9]{4})_([0-9]{2})_([0-9]{2})")


def _parse_column_date(table_name: str, column: str) -> date:
    date_match = _DATE_COLUMN.fullmatch(column)
    if date_match is None:
        raise SourceError(
            f"{table_name}: column {column!r} is neither metadata nor d_YYYY_MM_DD"
        )
    try:
        return date(*map(int, date_match.groups()))
    except ValueError as error:
        raise SourceError(
            f"{table_name}: column {column!r} names no real date"
        ) from error


@dataclass(frozen=True)
class Sheet:
    """A wide table of one measure by region. ``columns`` maps ascending dates to column names."""

    measure: str
    rows: DataFrame
    columns: Mapping[date, str]

    @classmethod
    def of(cls, measure: str, df: DataFrame) -> Sheet:
        """Create a sheet from a wide table, validating its schema and parsing its date columns.

        ``region_id`` is the only required metadata column.
        """
        table_name = f"{measure} sheet"
        actual = dict(df.dtypes)
        date_columns = {
            _parse_column_date(table_name, name): name
            for name in actual
            if name not in REGION_METADATA_SCHEMA
        }
        expected = {
            name: REGION_METADATA_SCHEMA.get(name, "double")
            for name in ("region_id", *actual)
        }
        validate_schema(table_name, actual, expected)
        return cls(measure, df, dict(sorted(date_columns.items())))

    @property
    def dates(self) -> list[date]:
        """The sheet's dates in ascending order."""
        return list(self.columns)

    def cells(self) -> Column:
        """Return each region's values as an array column, ordered by :attr:`dates`."""
        return double_array(list(self.columns.values()))

    def named(self, region_name: str) -> Sheet:
        """Filter to the regions whose name exactly matches ``region_name``."""
        return replace(self, rows=self.rows.filter(col("region_name") == region_name))

    def until(self, end_date: date) -> Sheet:
        """Restrict the sheet to dates on or before ``end_date``."""
        return replace(
            self, columns={d: name for d, name in self.columns.items() if d <= end_date}
        )

    def unpivot(self) -> DataFrame:
        """Unpivot to one row per region and date, keeping nulls. ``pos`` is the 0-based date index."""
        return self._unpivot(self.rows, self.cells())

    def unpivot_leading(self) -> DataFrame:
        """Unpivot only the region with the lowest ``size_rank``, breaking ties by lowest ID."""
        packed_df = self.rows.select(
            "size_rank", "region_id", self.cells().alias("cells")
        )
        return self._unpivot(
            packed_df.orderBy("size_rank", "region_id").limit(1), col("cells")
        )

    def _unpivot(self, df: DataFrame, cells: Column) -> DataFrame:
        # DataFrame.unpivot would plan one projection per date; an exploded array needs only one.
        return df.select("region_id", posexplode(cells).alias("pos", "cell")).select(
            "region_id",
            lit(self.measure).alias("measure"),
            get(date_array(self.dates), "pos").alias("obs_date"),
            "pos",
            finite_or_null("cell").alias("reading"),
        )
