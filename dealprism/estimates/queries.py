"""Entry points for approximate queries over a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from dealprism.estimates import distributions, reach
from dealprism.estimates.sampling import ViewSample
from dealprism.scratch import new_scratch_path
from dealprism.sources.raw import Sources


def approx_campaign_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct page views and deals per campaign."""
    return reach.estimate_campaign_reach(Sources.from_folder(spark, input_dir))


def approx_taxonomy_reach(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write daily sketches per taxonomy name and estimate distinct views from them alone."""
    sketch_table = reach.get_sketch_table(
        spark, new_scratch_path(spark, "reach-summaries")
    )
    sketch_table.overwrite(
        reach.build_daily_sketches(Sources.from_folder(spark, input_dir))
    )
    return reach.estimate_taxonomy_reach(sketch_table.read())


def approx_order_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order values per campaign."""
    return distributions.order_value_quantiles(
        Sources.of_report_period(spark, input_dir)
    )


def approx_heavy_deals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the deals that account for a large share of each month's deal slots."""
    return distributions.find_heavy_hitter_deals(Sources.from_folder(spark, input_dir))


def sampled_campaign_impressions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Store a 10% sample of page views and use it to estimate impressions per campaign."""
    sources = Sources.from_folder(spark, input_dir)
    sample = ViewSample(spark, new_scratch_path(spark, "view-sample"))
    sample.draw(sources)
    return sample.campaign_impressions(sources)
