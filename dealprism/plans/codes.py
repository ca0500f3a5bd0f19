"""Encode deal names as compact codes to reduce the shuffle size of impressions.

The name accounts for most of an impression's size. Its 64-bit hash replaces it as the join and
grouping key after a collision check. If any hashes collide, the names themselves are used as codes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, when, xxhash64

from dealprism.plans.columns import DEAL_CODE
from dealprism.plans.deals import raw_deal_links
from dealprism.plans.traffic import filter_deal_slots
from dealprism.sources.raw import Sources
from dealprism.sources.schemas import DEALS, WIDGETS


class DealCodes:
    """Eagerly checks for hash collisions and exposes `sources` with encoded deal slots and deals."""

    def __init__(self, sources: Sources):
        slots = filter_deal_slots(sources.widgets)
        names = slots.select("content_name").union(
            raw_deal_links(sources).select("content_name")
        )
        collisions = (
            names.distinct()
            .groupBy(_hashed("content_name"))
            .count()
            .filter("count > 1")
        )
        self._code = _hashed if collisions.isEmpty() else col
        self.sources = sources.with_tables(
            {
                WIDGETS: slots.withColumn("content_name", self._code("content_name")),
                DEALS: sources.deals.withColumn("permalink", self._code("permalink")),
            }
        )

    def lookup(self, deals: DataFrame) -> DataFrame:
        """Encode `content_name` in a deal lookup table, keeping the original for `decoded`."""
        name_cols = {
            "_name": col("content_name"),
            "content_name": self._code("content_name"),
        }
        return deals.withColumns(name_cols)

    def decoded(self, df: DataFrame) -> DataFrame:
        """Restore the names of rows joined to a `lookup`, keeping the code as `deal_code`."""
        with_code = df.withColumnRenamed("content_name", DEAL_CODE)
        return with_code.withColumnRenamed("_name", "content_name")


def _hashed(name: str) -> Column:
    return when(isnotnull(name), xxhash64(name))
