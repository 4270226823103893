"""Merge weekly, monthly and quarterly sources into one row per region and date.

All regions share one calendar, so anything that depends only on the date is computed there once:
the set of dates, the macro values, and the *slot* (array index) of each date in each wide sheet.
The sheets are joined while each region is still a single row of arrays, and only then exploded
over the calendar. Downstream windows by region reuse the partitioning from that one small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    get,
    inline,
    posexplode,
    raise_error,
    struct,
    when,
)

from hearthcast.concurrency import get_shuffle_partitions
from hearthcast.functions.columns import all_not_null
from hearthcast.functions.numeric import finite_or_null
from hearthcast.functions.series import (
    global_date_window,
    forward_backward_fill,
    forward_fill,
    series_window,
)
from hearthcast.operators.joins import MAX_BROADCAST_ROWS, with_shuffle_hint
from hearthcast.operators.macro import pivot_macro_by_date
from hearthcast.settings import MACRO_SERIES, PANEL_COLUMNS, ROW_KEY, SHIFTED_SERIES
from hearthcast.sources.schemas import create_small_df
from hearthcast.sources.tables import Sources

# Tasks per input split of the price sheet, whose row count multiplies when it is exploded.
_TASKS_PER_SPLIT = 8


def build_filled_panel(sources: Sources) -> DataFrame:
    """Build the standard panel over the union of price weeks and macro release days.

    Each week gets the home value for its month. Rent, inventory and unemployment are joined on
    exact dates only. All columns except price and home value are then forward-filled, and
    backfilled before a series starts, so a late-starting source does not remove early training years.
    """
    region_window = series_window("region_id")
    monthly_measures = [
        name for name in ("rent", "inventory") if name in sources.sheets
    ]
    return _explode_to_panel(sources, _build_filled_calendar(sources)).withColumns(
        {name: forward_backward_fill(name, region_window) for name in monthly_measures}
    )


def get_priced_dates(sources: Sources) -> DataFrame:
    """Return the dates on which :func:`build_filled_panel` has a real price, without building it."""
    sheet = sources.price
    cells_df = sheet.rows.select(posexplode(sheet.cells()).alias("price_slot", "cell"))
    slots_df = (
        cells_df.filter(finite_or_null("cell").isNotNull())
        .select("price_slot")
        .distinct()
    )
    valid_cpi_df = _build_filled_calendar(sources.prices_only()).filter(col("cpi") != 0)
    return valid_cpi_df.join(with_shuffle_hint(slots_df), "price_slot").select(
        "obs_date"
    )


def build_point_in_time_panel(
    sources: Sources, n_tasks: int | None = None
) -> DataFrame:
    """Build a panel without look-ahead: price weeks only, with the latest values as of each week.

    If ``n_tasks`` is given, regions are distributed across that many partitions.
    """
    date_window = global_date_window()
    region_window = series_window("region_id")
    has_slot = coalesce(*(f"{measure}_slot" for measure in sources.sheets)).isNotNull()
    calendar_df = (
        _build_calendar(sources, value_by_month=False)
        .withColumns({name: forward_fill(name, date_window) for name in MACRO_SERIES})
        .filter(has_slot)
    )
    low_freq_measures = [measure for measure in sources.sheets if measure != "price"]
    return (
        _explode_to_panel(sources, calendar_df, keep=["is_week"], n_tasks=n_tasks)
        .withColumns(
            {name: forward_fill(name, region_window) for name in low_freq_measures}
        )
        .filter("is_week")
        .drop("is_week")
    )


def build_sparse_panel(sources: Sources) -> DataFrame:
    """Build the legacy panel, which does not fill nulls after the merge.

    Release days are included once interest, vacancy and cpi have all started, and those columns
    are null on all other dates. Weeks and regions missing from the home value sheet are excluded.
    """
    date_window = global_date_window()
    has_home_value_slot = col("home_value_slot").isNotNull()
    is_release = col("is_release_day") & all_not_null(SHIFTED_SERIES)
    calendar_df = (
        _build_calendar(sources, value_by_month=True)
        .withColumns({name: forward_fill(name, date_window) for name in SHIFTED_SERIES})
        .filter(has_home_value_slot | is_release)
        .withColumns({name: when(is_release, col(name)) for name in SHIFTED_SERIES})
        .withColumn("price_slot", when(has_home_value_slot, col("price_slot")))
    )
    panel_df = _explode_to_panel(sources, calendar_df, required=["home_value"])
    has_matching_weeks = bool(_value_slots_by_month(sources))
    return panel_df if has_matching_weeks else panel_df.limit(0)


def build_observed_panel(sources: Sources) -> DataFrame:
    """Build a panel with every observation on its own date, without dropping or filling values.

    ``is_week`` flags price weeks and ``is_kept`` flags the dates in :func:`build_filled_panel`.
    """
    calendar_df = _build_calendar(sources, value_by_month=False)
    return _explode_to_panel(sources, calendar_df, keep=["is_week", "is_kept"])


def _value_slots_by_month(sources: Sources) -> dict[date, int]:
    """Map each price week to the slot of the last home value date in the same month."""
    slot_by_month = {
        d.replace(day=1): slot
        for slot, d in enumerate(sources.sheets["home_value"].dates)
    }
    week_months = ((week, week.replace(day=1)) for week in sources.price.dates)
    return {
        week: slot_by_month[month]
        for week, month in week_months
        if month in slot_by_month
    }


def _build_calendar(sources: Sources, *, value_by_month: bool) -> DataFrame:
    """Build one row per source date, with macro values and a ``<measure>_slot`` column per sheet."""
    slots = {
        measure: {day: slot for slot, day in enumerate(sheet.dates)}
        for measure, sheet in sources.sheets.items()
    }
    if value_by_month and "home_value" in slots:
        slots["home_value"] = _value_slots_by_month(sources)
    days = sorted(set().union(*slots.values()))
    slots_df = create_small_df(
        sources.macro.sparkSession,
        (
            [day, *(slot_by_day.get(day) for slot_by_day in slots.values())]
            for day in days
        ),
        "obs_date date, " + ", ".join(f"{measure}_slot int" for measure in slots),
    )
    is_week = col("price_slot").isNotNull()
    return slots_df.join(
        pivot_macro_by_date(sources.macro), "obs_date", "full"
    ).withColumns(
        {
            "is_week": is_week,
            "is_kept": is_week | col("is_release_day").eqNullSafe(True),
        }
    )


def _build_filled_calendar(sources: Sources) -> DataFrame:
    filled_cols = {
        name: forward_backward_fill(name, global_date_window()) for name in MACRO_SERIES
    }
    return (
        _build_calendar(sources, value_by_month=True)
        .filter("is_kept")
        .withColumns(filled_cols)
    )


def _explode_to_panel(
    sources: Sources,
    calendar_df: DataFrame,
    required: Sequence[str] = (),
    keep: Sequence[str] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Return one row per calendar date for each price region present in all ``required`` sheets."""
    n_tasks = n_tasks or _get_panel_partition_count(sources)
    array_dfs = {
        measure: sheet.rows.select(
            "region_id", sheet.cells().alias(measure)
        ).repartition(n_tasks, "region_id")
        for measure, sheet in sources.sheets.items()
    }
    regions_df = array_dfs.pop("price")
    for measure, measure_df in array_dfs.items():
        how = "inner" if measure in required else "left"
        regions_df = regions_df.join(with_shuffle_hint(measure_df), "region_id", how)

    measure_cols = {
        measure: finite_or_null(get(measure, f"{measure}_slot"))
        for measure in sources.sheets
    }
    columns = [
        name for name in PANEL_COLUMNS if name in MACRO_SERIES or name in measure_cols
    ]
    return (
        regions_df.select(
            "region_id", *sources.sheets, inline(_calendar_as_array(calendar_df))
        )
        .withColumns(measure_cols)
        .select(*ROW_KEY, *columns, *keep)
    )


def _calendar_as_array(calendar_df: DataFrame) -> Column:
    """Return the calendar as a scalar array sent to every task. The limit allows centuries of days."""
    days = collect_list(struct(*calendar_df.columns))
    size_error = raise_error(
        f"the sources have more than {MAX_BROADCAST_ROWS} distinct dates"
    )
    return calendar_df.agg(
        when(count("*") > MAX_BROADCAST_ROWS, size_error).otherwise(days)
    ).scalar()


def _get_panel_partition_count(sources: Sources) -> int:
    """Return a fixed partition count, since AQE would size partitions from the unexploded rows."""
    spark = sources.macro.sparkSession
    n_input_splits = sources.price.rows.select("region_id").rdd.getNumPartitions()
    target_partitions = max(
        spark.sparkContext.defaultParallelism, n_input_splits * _TASKS_PER_SPLIT
    )
    return min(target_partitions, get_shuffle_partitions(spark))
