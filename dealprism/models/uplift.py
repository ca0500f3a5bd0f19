"""Estimate the incremental orders a deal receives from being featured in a campaign."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    coalesce,
    col,
    collect_list,
    datediff,
    desc,
    explode,
    inline,
    isnull,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from dealprism.models.factors import RateModel
from dealprism.models.features import (
    FEATURE_PRIORS,
    cross_features,
    build_impression_features,
    aggregate_by_features,
    pick_placement,
)
from dealprism.operators.joins import join_nulls_equal, join_skewed
from dealprism.operators.ranking import top_per_group, with_running_totals
from dealprism.operators.rowsets import filter_not_null
from dealprism.plans.columns import VIEW_KEY
from dealprism.plans.traffic import join_views, rename_view_key, view_arms
from dealprism.scratch import materialize
from dealprism.sources.raw import Sources

BASELINE_PRIORS = {
    name: FEATURE_PRIORS[name] for name in ("placement", "taxonomy", "content_name")
}

# Campaign interactions with a taxonomy or deal have stronger priors, so they need more evidence.
LIFT_PRIORS = {"page_campaign": 10.0, "campaign_taxonomy": 50.0, "campaign_deal": 50.0}

# A deal is eligible if it was shown within this many days of the latest impression date.
RUNNING_WITHIN_DAYS = 14

_TREATMENT_KEY = ["page_campaign", "taxonomy", "content_name"]


def aggregate_uplift_features(sources: Sources) -> DataFrame:
    """Count `impressions` and `orders` per combination of the uplift model's features."""
    placements = rename_view_key(sources.pages).groupBy(*VIEW_KEY).agg(pick_placement())
    impressions = build_impression_features(
        sources, join_views(view_arms(sources), placements)
    )
    return aggregate_by_features(impressions, FEATURE_PRIORS)


class UpliftModel:
    """A baseline order rate model combined with a multiplicative campaign lift model.

    Lift is measured against the expected orders for the same deals and placements without a
    campaign, which controls for deal and placement quality. It does not control for unobserved
    confounders, such as a campaign reaching users with higher purchase intent.
    """

    def __init__(self, sources: Sources, sweeps: int = 2):
        self._cells = materialize(aggregate_uplift_features(sources))
        self._campaign_cells = filter_not_null(self._cells, ["page_campaign"])
        control_cells = self._cells.filter(isnull("page_campaign"))
        self._baseline = RateModel.fit(control_cells, BASELINE_PRIORS, sweeps)
        self._featured = materialize(self._with_baseline_orders(self._campaign_cells))
        # Use baseline orders as the exposure so that the fitted rate is the lift.
        exposures = self._featured.withColumn("impressions", col("baseline_orders"))
        self._lifts = RateModel.fit(
            _with_feature_crosses(exposures), LIFT_PRIORS, sweeps=1
        )

    def with_rate(self, cells: DataFrame) -> DataFrame:
        """Add expected orders per impression as `rate` to `aggregate_uplift_features` rows."""
        scored = self._baseline.with_rate(
            self._lifts.with_rate(_with_feature_crosses(cells), "lift")
        )
        lift = when(isnull("page_campaign"), 1).otherwise(col("lift"))
        return scored.select(*cells.columns, (col("rate") * lift).alias("rate"))

    def featured_deals(self) -> DataFrame:
        """Estimate the incremental orders for each campaign and each deal it has featured."""
        return self._with_gains(self._featured)

    def picks(self, k: int = 10) -> DataFrame:
        """Rank each campaign's top `k` running deals by incremental orders, which may be negative.

        All running deals are eligible, featured or not, and use the campaign's placement mix.
        """
        uplift = 1000 * col("rate") * col("placement_factor") * (col("lift") - 1)
        candidates = self._contenders(k).select(
            "page_campaign",
            "content_name",
            uplift.alias("extra_orders_per_thousand"),
            "lift",
        )
        order_by = [desc("extra_orders_per_thousand"), "content_name"]
        return top_per_group(candidates, ["page_campaign"], order_by, k, "pick").select(
            "page_campaign", "pick", "content_name", "extra_orders_per_thousand", "lift"
        )

    def _contenders(self, k: int) -> DataFrame:
        """Return candidate running deals for each campaign's top `k`, with `rate` and `lift`.

        Previously featured deals have their own lift and are always included. The other deals in
        a taxonomy share one lift, so their gain or loss is proportional to their baseline rate,
        and only the `k` highest and `k` lowest by rate need to be considered.
        """
        deals = self._running_deals_by_appeal()
        campaigns = self._placement_factors()
        pairs = self._featured.select("page_campaign", "content_name")
        pairs = join_skewed(pairs, deals, "content_name")
        pair_features = _with_feature_crosses(
            join_skewed(pairs, campaigns, "page_campaign")
        )
        featured = materialize(self._lifts.with_rate(pair_features, "lift"))
        rank_ranges = deals.groupBy("taxonomy").agg(
            F.min("place").alias("low"), F.max("place").alias("high")
        )
        rank_ranges_array = rank_ranges.agg(collect_list(struct("*"))).scalar()
        segments = (
            campaigns.withColumn("spans", rank_ranges_array)
            .select(*campaigns.columns, inline("spans"))
            .withColumn(
                "campaign_taxonomy", cross_features("page_campaign", "taxonomy")
            )
        )
        shared_factors = {
            name: self._lifts.factors[name]
            for name in LIFT_PRIORS
            if name in segments.columns
        }
        segments = RateModel(self._lifts.base_rate, shared_factors).with_rate(
            segments, "lift"
        )

        segment_key = ["page_campaign", "taxonomy"]
        featured_ranks = featured.groupBy(*segment_key).agg(
            collect_list("place").alias("taken")
        )
        excluded_ranks = coalesce("taken", array())
        max_offset = least(size(excluded_ranks) + k - 1, col("high") - col("low"))
        candidate_ranks = array_union(
            sequence("low", col("low") + max_offset),
            sequence(col("high") - max_offset, "high"),
        )
        rank = explode(array_except(candidate_ranks, excluded_ranks)).alias("place")
        campaign_cols = [*campaigns.columns, "lift"]
        candidates = join_nulls_equal(
            segments, featured_ranks, segment_key, "left"
        ).select(*campaign_cols, rank)
        unfeatured = join_skewed(candidates, deals, "place").select(
            *campaign_cols, "content_name", "rate"
        )
        return unfeatured.union(featured.select(*unfeatured.columns))

    def _placement_factors(self) -> DataFrame:
        """Compute each campaign's impression-weighted mean `placement_factor`.

        The baseline is multiplicative, so the same factor applies to all deals.
        """
        placements = self._campaign_cells.groupBy("page_campaign", "placement").agg(
            F.sum("impressions").alias("impressions")
        )
        scored = RateModel(
            1.0, {"placement": self._baseline.factors["placement"]}
        ).with_rate(placements)
        weighted_mean = F.sum(col("impressions") * col("rate")) / F.sum("impressions")
        return materialize(
            scored.groupBy("page_campaign").agg(weighted_mean.alias("placement_factor"))
        )

    def _running_deals_by_appeal(self) -> DataFrame:
        """Assign running deals a global rank, `place`, by taxonomy and descending baseline rate."""
        last_day = self._cells.agg(F.max("last_day")).first()[0]
        running = self._cells.filter(
            datediff(lit(last_day), "last_day") < RUNNING_WITHIN_DAYS
        )
        deals = running.select(
            "content_name", "taxonomy", lit(0).alias("placement")
        ).distinct()
        scored = materialize(self._baseline.with_rate(deals))
        order_by = ["taxonomy", desc("rate"), "content_name"]
        ranked = with_running_totals(scored, order_by, {"place": lit(1)})
        rank = col("running_place").alias("place")
        return materialize(ranked.select(*_TREATMENT_KEY[1:], "rate", rank))

    def _with_baseline_orders(self, cells: DataFrame) -> DataFrame:
        return (
            self._baseline.with_rate(cells)
            .groupBy(*_TREATMENT_KEY)
            .agg(
                F.sum("impressions").alias("impressions"),
                F.sum("orders").alias("orders"),
                F.sum(col("impressions") * col("rate")).alias("baseline_orders"),
            )
        )

    def _with_gains(self, treatments: DataFrame) -> DataFrame:
        extra_orders = col("baseline_orders") * (col("lift") - 1)
        return self._lifts.with_rate(_with_feature_crosses(treatments), "lift").select(
            "page_campaign",
            "content_name",
            "impressions",
            "orders",
            (col("baseline_orders") * col("lift")).alias("expected_orders"),
            "baseline_orders",
            extra_orders.alias("extra_orders"),
            (1000 * extra_orders / col("impressions")).alias(
                "extra_orders_per_thousand"
            ),
            "lift",
        )


def _with_feature_crosses(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "campaign_taxonomy": cross_features("page_campaign", "taxonomy"),
            "campaign_deal": cross_features("page_campaign", "content_name"),
        }
    )
