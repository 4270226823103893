"""Audit per-region data coverage and the effects of the standard pipeline's approximations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lead,
    lit,
    struct,
    when,
)

from hearthcast.functions.columns import all_not_null
from hearthcast.functions.series import (
    forward_backward_fill,
    forward_fill,
    series_window,
)
from hearthcast.operators.alignment import (
    build_filled_panel,
    build_observed_panel,
    build_point_in_time_panel,
)
from hearthcast.operators.features import (
    filter_priced_rows,
    with_real_prices,
    with_row_offset_label,
)
from hearthcast.operators.joins import with_shuffle_hint
from hearthcast.plans.inputs import build_standard_features, with_folds
from hearthcast.settings import (
    HORIZON_WEEKS,
    LABEL,
    PREDICTORS,
    ROW_KEY,
    BacktestSchedule,
)
from hearthcast.sources.tables import read_sources

_EXACT_DATE_MEASURES = ("rent", "inventory")


def dataset_summary(
    spark: SparkSession, data_dir: str, schedule: BacktestSchedule = BacktestSchedule()
) -> DataFrame:
    """Summarize each region's date ranges and its counts of loaded, priced and backtest rows."""
    sources = read_sources(spark, data_dir)
    has_price = col("adj_price").isNotNull()
    priced_date = when(has_price, col("obs_date"))
    summary_df = (
        with_folds(build_standard_features(sources), sources, schedule)
        .groupBy("region_id")
        .agg(
            count("*").alias("n_loaded"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            count_if(has_price).alias("n_kept"),
            F.min(priced_date).alias("first_priced"),
            F.max(priced_date).alias("last_priced"),
            count_if(all_not_null(PREDICTORS)).alias("n_complete"),
            count_if(has_price & col("fold").isNotNull()).alias("n_backtest"),
            count_if(col(LABEL) == 1).alias("n_up"),
        )
    )
    return sources.price.rows.select("region_id", "region_name").join(
        with_shuffle_hint(summary_df), "region_id"
    )


def alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the monthly values dropped by the exact-date join, and the backward-filled rows.

    ``n_different`` counts the weeks on which the standard and point-in-time panels differ.
    """
    region_window = series_window("region_id")
    is_kept = col("is_kept")

    def build_fill_variants(measure: str) -> Column:
        matched_value = when(is_kept, col(measure))
        return struct(
            col(measure).alias("observed"),
            forward_fill(measure, region_window).alias("as_of"),
            forward_fill(matched_value, region_window).alias("carried"),
            forward_backward_fill(matched_value, region_window).alias("filled"),
        )

    def build_audit_counts(measure: str) -> Column:
        variants = col(measure)
        is_backfilled = variants["carried"].isNull() & variants["filled"].isNotNull()
        is_different = ~variants["filled"].eqNullSafe(variants["as_of"])
        return struct(
            lit(measure).alias("measure"),
            count(variants["observed"]).alias("n_observed"),
            count_if(variants["observed"].isNotNull() & ~is_kept).alias("n_lost"),
            count_if(is_kept & is_backfilled).alias("n_backfilled"),
            count_if(col("is_week") & is_different).alias("n_different"),
        )

    return (
        build_observed_panel(
            read_sources(spark, data_dir, ["price", *_EXACT_DATE_MEASURES])
        )
        .withColumns(
            {measure: build_fill_variants(measure) for measure in _EXACT_DATE_MEASURES}
        )
        .groupBy("region_id")
        .agg(array(*map(build_audit_counts, _EXACT_DATE_MEASURES)).alias("audits"))
        .select("region_id", inline("audits"))
    )


def label_audit(
    spark: SparkSession, data_dir: str, horizon: int = HORIZON_WEEKS
) -> DataFrame:
    """Compare the row-offset label with a true quarterly label, and count how often it defaults to 0.

    The standard panel has national release dates between its weekly rows, so 13 rows span less
    than 13 weeks and may end on a date without a price.
    """
    sources = read_sources(spark, data_dir, ["price"])
    horizon_days = datediff(
        lead("obs_date", horizon).over(series_window("region_id")), "obs_date"
    )
    standard_df = with_row_offset_label(
        with_real_prices(build_filled_panel(sources)), horizon, unknown=0
    )
    weekly_df = with_row_offset_label(
        with_real_prices(build_point_in_time_panel(sources)), horizon
    )
    true_labels_df = weekly_df.select(*ROW_KEY, col(LABEL).alias("true_label")).dropna()
    return (
        filter_priced_rows(standard_df.withColumn("reach", horizon_days))
        .join(with_shuffle_hint(true_labels_df), list(ROW_KEY), "left")
        .groupBy("region_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("next_quarter").isNull()).alias("n_forced"),
            F.min("reach").alias("min_days"),
            F.max("reach").alias("max_days"),
            count("true_label").alias("n_comparable"),
            count_if(col("true_label") != col(LABEL)).alias("n_flipped"),
        )
    )
