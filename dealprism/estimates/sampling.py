"""Estimates from a deterministic sample of page views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, sqrt, xxhash64

from dealprism.plans.traffic import campaign_impressions
from dealprism.sources.layouts import PartitionLayout, by_month
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import BIGINT, CLICKS, DATE, WIDGETS, make_schema
from dealprism.sources.table import Table


class ViewSample:
    """A 1-in-`one_in` sample of page views with all their rows, backed by a table of view IDs.

    Sampling is based on a hash of the view ID, so it is consistent across feeds and reruns.
    """

    def __init__(self, spark: SparkSession, path: str, one_in: int = 10):
        schema = make_schema(page_view_id=BIGINT, event_date=DATE)
        self.view_ids = Table(
            spark, path, schema, PartitionLayout(by_month("event_date"))
        )
        self.one_in = one_in

    def draw(self, sources: Sources) -> None:
        """Append the sampled view IDs that are not already stored."""
        clicks = self._drawn(sources.clicks, "page_view_id")
        self.view_ids.append(clicks.select("page_view_id", "event_date"))

    def campaign_impressions(self, sources: Sources) -> DataFrame:
        """Estimate impressions per campaign from the stored sample, with standard errors.

        Whole views are sampled, so the variance uses per-view totals (Horvitz and Thompson, 1952).
        """
        # Pre-filter both feeds by hash at scan time; the stored IDs determine the final sample.
        clicks = self._drawn(sources.clicks, "page_view_id")
        sampled_tables = {
            WIDGETS: self._drawn(sources.widgets, "page_id"),
            CLICKS: clicks.join(self.view_ids.read(), "page_view_id", "left_semi"),
        }
        impressions = campaign_impressions(sources.with_tables(sampled_tables))
        variance = self.one_in * (self.one_in - 1) * F.sum(F.pow("count", 2))
        return (
            impressions.groupBy("page_campaign", "page_id")
            .count()
            .groupBy("page_campaign")
            .agg(
                count("*").alias("sampled_views"),
                (self.one_in * F.sum("count")).alias("estimated_impressions"),
                sqrt(variance).alias("standard_error"),
            )
        )

    def _drawn(self, df: DataFrame, view_id_column: str) -> DataFrame:
        """Keep rows whose view ID hashes into the lowest 1/`one_in` of the signed 64-bit range."""
        return df.filter(
            xxhash64(view_id_column) <= -(2**63) + (2**64 - 1) // self.one_in
        )
