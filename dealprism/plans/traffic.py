"""Page views, their campaigns and deal impressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from dealprism.operators.joins import (
    join_in_blocks,
    join_with_shared_shuffle,
    join_skewed,
)
from dealprism.operators.rowsets import union_all, filter_not_null
from dealprism.plans.columns import IMPRESSION_KEY, PLACEMENT_COLUMNS, VIEW_KEY
from dealprism.rules import DEAL_CONTENT_TYPE, HUMAN_FLAG
from dealprism.sources.raw import Sources


def rename_view_key(df: DataFrame) -> DataFrame:
    """Rename a feed's date and view ID columns to match the widget log and the report."""
    return df.withColumnsRenamed(
        {
            "event_date": "log_date",
            "page_view_id": "page_id",
            "parent_page_view_id": "page_id",
        }
    )


def join_views(df: DataFrame, views: DataFrame, how: str = "inner") -> DataFrame:
    """Join `df` to `views` on date and page view ID.

    Both sides grow with traffic and compress so well that file sizes underestimate them, so force
    a sort-merge join, which can spill to disk, instead of a broadcast join.
    """
    return join_skewed(df, rename_view_key(views).hint("merge"), VIEW_KEY, how)


def filter_human_clicks(clicks: DataFrame) -> DataFrame:
    """Keep clicks flagged as human, dropping those with a null date or bot flag."""
    return clicks.filter((col("bot_ind") == HUMAN_FLAG) & col("event_date").isNotNull())


def human_views(sources: Sources) -> DataFrame:
    """Return distinct human page views."""
    return (
        filter_human_clicks(sources.clicks)
        .select("event_date", "page_view_id")
        .distinct()
    )


def campaign_views(sources: Sources) -> DataFrame:
    """Map each human page view to its campaigns, treating null as a separate campaign."""
    clicks = filter_human_clicks(sources.clicks)
    return clicks.select("event_date", "page_view_id", "page_campaign").distinct()


def view_arms(sources: Sources) -> DataFrame:
    """Map each human page view to its non-null campaigns, or to null if it has none."""
    views = rename_view_key(campaign_views(sources))
    no_campaign_views = (
        views.groupBy(*VIEW_KEY)
        .agg(count("page_campaign").alias("named"))
        .filter("named = 0")
    )
    return union_all(
        [filter_not_null(views, ["page_campaign"]), no_campaign_views.drop("named")]
    )


def routed_pages(sources: Sources) -> DataFrame:
    """Return the distinct page types and headers of each view, with their source extract."""
    return sources.pages.select(
        "event_date", "page_view_id", *PLACEMENT_COLUMNS, "source_name"
    ).distinct()


def view_placements(sources: Sources) -> DataFrame:
    """Return the distinct placements (page type and header) of each view."""
    return sources.pages.select(
        "event_date", "page_view_id", *PLACEMENT_COLUMNS
    ).distinct()


def extracted_views(sources: Sources) -> DataFrame:
    """Return the distinct views present in the page extract for their date."""
    return sources.pages.select("event_date", "page_view_id").distinct()


def page_info(sources: Sources) -> DataFrame:
    """Return every combination of placement and campaign for each human page view."""
    joined = with_campaigns(view_placements(sources), sources)
    return joined.select(
        "event_date", "page_view_id", *PLACEMENT_COLUMNS, "page_campaign"
    )


def with_campaigns(pages: DataFrame, sources: Sources) -> DataFrame:
    """Join distinct page rows to human page views, producing one row per campaign.

    Both sides are deduplicated, so duplicates of a hot view key cannot fan out in the join.
    """
    return join_in_blocks(
        campaign_views(sources), pages, ["page_view_id", "event_date"]
    )


def filter_deal_widgets(widgets: DataFrame) -> DataFrame:
    """Keep the widget rows that show a deal rather than a banner, link or card."""
    return widgets.filter(col("content_type") == DEAL_CONTENT_TYPE)


def filter_deal_slots(widgets: DataFrame) -> DataFrame:
    """Keep deal widgets with a non-null date, view and deal, without deduplicating."""
    return filter_not_null(filter_deal_widgets(widgets), IMPRESSION_KEY)


def shown_deals(sources: Sources) -> DataFrame:
    """Return distinct deal impressions.

    Deduplication runs before any join: duplicates are combined map-side, and the shuffle key
    includes both deal and view, so neither a hot deal nor a hot view causes skew.
    """
    return filter_deal_slots(sources.widgets).select(*IMPRESSION_KEY).distinct()


def shown_deals_for_views(sources: Sources, views: DataFrame) -> DataFrame:
    """Return distinct deal impressions for the given views.

    The widget log is shuffled by view once, and that shuffle is reused by all calls in a plan, by
    deduplication and by downstream joins on view. Duplicates are dropped before they can fan out.
    """
    slots = filter_deal_slots(sources.widgets).select(*IMPRESSION_KEY)
    view_keys = rename_view_key(views).select(*VIEW_KEY).hint("merge")
    return join_with_shared_shuffle(slots, view_keys, VIEW_KEY, "left_semi").distinct()


def join_impressions_to_views(sources: Sources, views: DataFrame) -> DataFrame:
    """Join human deal impressions to `views` on the view key."""
    impressions = shown_deals_for_views(sources, campaign_views(sources))
    return join_with_shared_shuffle(
        impressions, rename_view_key(views).hint("merge"), VIEW_KEY
    )


def human_impressions(sources: Sources) -> DataFrame:
    """Return human deal impressions, including those with an unknown page or deal."""
    return join_views(shown_deals(sources), human_views(sources))


def campaign_impressions(sources: Sources) -> DataFrame:
    """Return one row per human deal impression and campaign, including null campaigns."""
    return join_impressions_to_views(sources, campaign_views(sources))
