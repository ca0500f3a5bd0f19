"""Date-based salting that lets aggregations, deal lookups and deal-day windows share one shuffle.

Partitioning by deal alone is skewed by popular deals, and partitioning by deal-day cannot be reused
to join the deal dimension. Instead, each deal is salted by date and its dimension rows are
replicated to every salt bucket. Downstream steps reuse the shuffle if their keys include the salt.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, sequence, unix_date

from dealprism.operators.joins import sort_for_compression
from dealprism.plans.columns import DEAL_CODE, DEAL_DAY_KEY

_SALT_BUCKETS = 16


def salted_deal_day_key(df: DataFrame) -> list[str | Column]:
    """Return the deal-day key plus its salt and any deal code; neither changes the grouping."""
    return [*DEAL_DAY_KEY, _date_salt(), *{DEAL_CODE}.intersection(df.columns)]


def aggregate_with_salt(
    df: DataFrame, group_columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by columns that include deal and day; without `agg_exprs`, return distinct keys."""
    keys = [*group_columns, _date_salt().alias("_stripe")]
    aggregated = (
        df.groupBy(*keys).agg(*agg_exprs) if agg_exprs else df.select(*keys).distinct()
    )
    return aggregated.drop("_stripe")


def aggregate_and_join_deals(
    df: DataFrame, deals: DataFrame, group_columns: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate by columns that include deal and day, then join `deals` on `content_name`."""
    salted = sort_for_compression(df, "content_name").repartition(
        "content_name", _date_salt()
    )
    replicated_deals = deals.withColumnRenamed("content_name", "_deal").withColumn(
        "_stripe", explode(sequence(lit(0), lit(_SALT_BUCKETS - 1)))
    )
    join_condition = [
        col("content_name") == col("_deal"),
        _date_salt() == col("_stripe"),
    ]
    totals = aggregate_with_salt(salted, group_columns, *agg_exprs)
    return totals.join(replicated_deals.hint("merge"), join_condition).drop(
        "_deal", "_stripe"
    )


def _date_salt() -> Column:
    return pmod(unix_date("log_date"), lit(_SALT_BUCKETS))
