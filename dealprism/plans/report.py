"""Build the in-campaign vs. out-of-campaign report from the daily rollup.

Each window partition holds the rollup rows of one deal-day. Even for a popular deal, that is at
most one row per header, campaign and taxonomy name.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    dense_rank,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from dealprism.functions.dates import in_months
from dealprism.operators.rowsets import delete_where, update_where
from dealprism.operators.split import split_in_out
from dealprism.plans.columns import (
    COUNT_SPLITS,
    DEAL_DAY_KEY,
    LABELLED_SCHEMA,
    MONEY_SPLITS,
    REPORT_SCHEMA,
)
from dealprism.plans.rollup import taxonomy_rollup
from dealprism.plans.stripes import salted_deal_day_key, aggregate_with_salt
from dealprism.rules import NO_CAMPAIGN, REPORT_MONTHS, SEARCH_HEADER
from dealprism.sources.raw import Sources


def is_search_anomaly() -> Column:
    """Match search rows with a campaign. These are tracking errors, as search has no campaigns."""
    return (col("browse_header") == SEARCH_HEADER) & col("page_campaign").isNotNull()


def needs_label(months: Collection[int]) -> Column:
    """Match rows with a null campaign in the given calendar months."""
    return col("page_campaign").isNull() & in_months("log_date", months)


def with_null_campaign_count(rollup: DataFrame) -> DataFrame:
    """Add a null `page_campaign_count` column to be populated later."""
    return rollup.withColumn("page_campaign_count", lit(None).cast("int"))


def labelled_rollup(
    rollup: DataFrame, months: Collection[int] = REPORT_MONTHS
) -> DataFrame:
    """Drop search anomalies, label null campaigns in the given months and deduplicate."""
    cleaned = delete_where(rollup, is_search_anomaly())
    labelled = update_where(
        cleaned, {"page_campaign": lit(NO_CAMPAIGN)}, needs_label(months)
    )
    return with_null_campaign_count(aggregate_with_salt(labelled, labelled.columns))


def campaign_counts(labelled: DataFrame) -> DataFrame:
    """Count the distinct non-null campaigns per deal-day."""
    count = size(collect_set("page_campaign"))
    return labelled.groupBy(*DEAL_DAY_KEY).agg(count.alias("campaign_count"))


def exposed_deals(rollup: DataFrame, label: str = NO_CAMPAIGN) -> DataFrame:
    """Filter to deal-days with campaign exposure and add `page_campaign_count`.

    Search anomalies are dropped first, while missing campaigns are still null. Nulls are then
    filled with `label`, which counts as one campaign, and deal-days with no other are dropped.
    """
    labelled = delete_where(rollup, is_search_anomaly()).fillna(
        {"page_campaign": label}
    )
    deal_day_window = Window.partitionBy(*salted_deal_day_key(labelled))
    campaign_rank = dense_rank().over(deal_day_window.orderBy("page_campaign"))
    window_columns = {
        "page_campaign_count": F.max(campaign_rank).over(deal_day_window),
        "is_exposed": bool_or(col("page_campaign") != label).over(deal_day_window),
    }
    # The count, deduplication and downstream split share one shuffle, by salted deal or deal-day.
    exposed = (
        labelled.withColumns(window_columns).filter("is_exposed").drop("is_exposed")
    )
    return aggregate_with_salt(exposed, exposed.columns)


def split_campaign_measures(
    exposed: DataFrame, extra_columns: Collection[str] = ()
) -> DataFrame:
    """Split measures into in/out/total per deal-day; select report columns and `extra_columns`."""
    split_df = split_in_out(
        exposed, salted_deal_day_key(exposed), COUNT_SPLITS + MONEY_SPLITS
    )
    return split_df.select(*REPORT_SCHEMA.names, *extra_columns)


def out_amount_repairs() -> dict[str, Column]:
    """Build expressions that fill null out-of-campaign amounts with the deal-day total."""
    return {
        split.outside: coalesce(split.outside, split.total) for split in MONEY_SPLITS
    }


def count_repairable_amounts() -> Column:
    """Count the null out-of-campaign amounts in a row that `repair_out_amounts` would fill."""
    fillable_flags = (
        isnull(split.outside) & isnotnull(split.total) for split in MONEY_SPLITS
    )
    count = sum(is_fillable.cast("int") for is_fillable in fillable_flags)
    return when(col("out_campaign_orders") != 0, count).otherwise(0)


def repair_out_amounts(split_df: DataFrame) -> DataFrame:
    """Fill null out-of-campaign amounts where other rows of the deal-day have orders."""
    return update_where(split_df, out_amount_repairs(), col("out_campaign_orders") != 0)


def exposed_to_report(
    exposed: DataFrame, extra_columns: Collection[str] = ()
) -> DataFrame:
    """Convert exposed deals to final report rows, with `extra_columns` appended."""
    return repair_out_amounts(split_campaign_measures(exposed, extra_columns))


def report_to_exposed(report_df: DataFrame) -> DataFrame:
    """Convert report rows back to exposed deals. The input must include `page_campaign_count`."""
    renames = {split.inside: split.measure for split in COUNT_SPLITS + MONEY_SPLITS}
    return report_df.withColumnsRenamed(renames).select(*LABELLED_SCHEMA.names)


def build_report(
    sources: Sources, label: str = NO_CAMPAIGN, coded: bool = False
) -> DataFrame:
    """Build the final report as a single query plan. See `taxonomy_rollup` for `coded`."""
    return exposed_to_report(exposed_deals(taxonomy_rollup(sources, coded), label))
