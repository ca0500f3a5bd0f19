"""Impression-level features for the order-rate models."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, xxhash64

from dealprism.operators.joins import join_skewed
from dealprism.plans.codes import DealCodes
from dealprism.plans.columns import DEAL_CODE, PLACEMENT_COLUMNS
from dealprism.plans.deals import raw_deal_links
from dealprism.plans.details import shown_deal_outcomes
from dealprism.sources.raw import Sources

# Ordered from coarse to fine, so a deal's factor captures only what its category cannot explain.
# Each prior is the number of orders a feature value needs before its own data outweighs the prior.
FEATURE_PRIORS = {
    "placement": 5.0,
    "taxonomy": 5.0,
    "page_campaign": 10.0,
    "content_name": 4.0,
}


def cross_features(*columns: str) -> Column:
    """Hash columns into a compact feature cross, with null flags since the hash skips nulls."""
    return xxhash64(*columns, *map(isnull, columns))


def pick_placement() -> Column:
    """Return an aggregate that deterministically selects one of a view's placements."""
    return F.min(cross_features(*PLACEMENT_COLUMNS)).alias("placement")


def build_impression_features(sources: Sources, views: DataFrame) -> DataFrame:
    """Enrich impressions of known deals with their outcome, view columns and one `taxonomy`."""
    taxonomies = sources.deal_attributes.groupBy("deal_key").agg(
        F.min("txnmy_pds_v3_name").alias("taxonomy")
    )
    deals = (
        join_skewed(raw_deal_links(sources), taxonomies, "deal_key", "left")
        .groupBy("content_name")
        .agg(F.min("taxonomy").alias("taxonomy"))
    )
    codes = DealCodes(sources)
    outcomes = shown_deal_outcomes(codes.sources, views)
    enriched = join_skewed(outcomes, codes.lookup(deals), "content_name")
    return codes.decoded(enriched).drop(DEAL_CODE)


def aggregate_by_features(impressions: DataFrame, features: Iterable[str]) -> DataFrame:
    """Return the `impressions` and `orders` counts and `last_day` for each feature combination."""
    return impressions.groupBy(*features).agg(
        count("*").alias("impressions"),
        count_if("ordered").alias("orders"),
        F.max("log_date").alias("last_day"),
    )
