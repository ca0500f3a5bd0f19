"""Deal impression distribution, spike detection and co-occurrence, from distinct impressions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    count_distinct,
    get,
    length,
    lit,
    shiftright,
    size,
    sort_array,
)

from dealprism.functions.dates import day_range_window, month_start
from dealprism.functions.measures import safe_divide
from dealprism.operators.cooccurrence import top_partners
from dealprism.operators.ranking import with_ordered_ids
from dealprism.plans.columns import DEAL_DAY_KEY, VIEW_KEY
from dealprism.scratch import materialize, release

# A spike must reach this impression count and exceed this multiple of the deal's trailing median.
SPIKE_MIN_IMPRESSIONS = 10
SPIKE_FACTOR = 3

# A deal is active if it had impressions on at least MIN_ACTIVE_DAYS of the preceding RECENT_DAYS.
RECENT_DAYS = 14
MIN_ACTIVE_DAYS = 7


def count_daily_impressions(impressions: DataFrame) -> DataFrame:
    """Count impressions per deal and day."""
    return impressions.groupBy(*DEAL_DAY_KEY).agg(count("*").alias("impressions"))


def deal_impression_bins(impressions: DataFrame) -> DataFrame:
    """Build a monthly histogram of deal-days by impression count, using power-of-two bins."""
    bins = (
        count_daily_impressions(impressions)
        .withColumn("bin_low", _floor_power_of_two("impressions"))
        .withColumn("bin_high", col("bin_low") * 2 - 1)
        .groupBy(month_start("log_date"), "bin_low", "bin_high")
        .agg(
            count("*").alias("deal_days"),
            count_distinct("content_name").alias("deals"),
            F.sum("impressions").alias("impressions"),
        )
    )
    month_total = F.sum("impressions").over(Window.partitionBy("month_start"))
    return bins.withColumn("impression_share", safe_divide("impressions", month_total))


def deal_impression_spikes(impressions: DataFrame) -> DataFrame:
    """Return the days on which an active deal's impressions spiked above its trailing median."""
    lookback_window = day_range_window(["content_name"], "log_date", -RECENT_DAYS, -1)
    sorted_counts = sort_array("prior")
    num_days = size("prior")
    median = (
        get(sorted_counts, shiftright(num_days - 1, 1))
        + get(sorted_counts, shiftright(num_days, 1))
    ) / 2
    return (
        count_daily_impressions(impressions)
        .withColumn("prior", collect_list("impressions").over(lookback_window))
        .filter(
            (col("impressions") >= SPIKE_MIN_IMPRESSIONS)
            & (num_days >= MIN_ACTIVE_DAYS)
        )
        .select(
            *DEAL_DAY_KEY,
            "impressions",
            num_days.alias("prior_days"),
            median.alias("prior_median")
        )
        .filter(col("impressions") > SPIKE_FACTOR * col("prior_median"))
    )


def deals_shown_together(impressions: DataFrame, k: int = 5) -> DataFrame:
    """Return each deal's top `k` co-occurring deals by shared pages, with no cap on page size.

    There are several times more pairs than impressions, so pairs use integer IDs instead of names.
    """
    impressions = materialize(impressions)
    pages_per_deal = impressions.groupBy("content_name").agg(count("*").alias("pages"))
    deals = with_ordered_ids(pages_per_deal, "content_name", "member")
    memberships = materialize(
        impressions.join(deals, "content_name").select(*VIEW_KEY, "member")
    )
    release(impressions)
    partners = materialize(top_partners(memberships, VIEW_KEY, k))
    release(memberships)
    partner_names = deals.select(
        col("member").alias("partner"), col("content_name").alias("other_name")
    )
    return (
        partners.join(deals, "member")
        .join(partner_names, "partner")
        .select(
            "content_name",
            "partner_rank",
            "other_name",
            col("shared").alias("shared_pages"),
            safe_divide("shared", "pages").alias("page_share"),
        )
    )


def _floor_power_of_two(count_col: str) -> Column:
    """Round a positive count down to a power of two. A bit shift is exact, unlike a logarithm."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), length(F.bin(count_col)) - 1
    )
