"""Cluster deals by traffic and conversion metrics using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, log, stddev_pop, struct

from dealprism.functions.measures import safe_divide, sum_if
from dealprism.rules import SEARCH_HEADER
from dealprism.scratch import materialize

# k-means can converge to a poor local optimum. Refit with a new seed, up to this many fits in
# total, if a cluster is empty or the unexplained variance ratio exceeds the target.
NUM_RESTARTS = 5
TARGET_UNEXPLAINED_VARIANCE_RATIO = 0.5


def cluster_deals(rollup: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Cluster deals by reach, campaign and search traffic shares, and order rate."""
    numerators = {
        "campaign_share": sum_if(
            F.col("page_campaign").isNotNull(), "deal_impressions"
        ),
        "search_share": sum_if(
            F.col("browse_header") == SEARCH_HEADER, "deal_impressions"
        ),
        "order_rate": F.sum("orders"),
    }
    impressions = F.sum("deal_impressions")
    ratios = (
        safe_divide(numerator, impressions).alias(name)
        for name, numerator in numerators.items()
    )
    deal_metrics = rollup.groupBy("content_name").agg(
        impressions.alias("impressions"), *ratios
    )
    deals = materialize(deal_metrics)

    scaled_features = _standardise_measures(
        deals, [log("impressions"), *map(F.col, numerators)]
    )
    if not scaled_features:
        return deals.withColumn("segment", lit(0))
    features_df = deals.withColumn("point", array_to_vector(array(*scaled_features)))
    return (
        _fit(features_df, num_clusters, len(scaled_features))
        .transform(features_df)
        .drop("point")
    )


def _standardise_measures(df: DataFrame, measures: list[Column]) -> list[Column]:
    """Scale measures to zero mean and unit variance, dropping any that are constant."""
    stats = df.agg(*(struct(avg(col), stddev_pop(col)) for col in measures)).first()
    return [
        (col - mean) / stddev for col, (mean, stddev) in zip(measures, stats) if stddev
    ]


def _fit(features_df: DataFrame, num_clusters: int, num_features: int) -> KMeansModel:
    models_by_score = {}
    for seed in range(NUM_RESTARTS):
        kmeans = KMeans(
            k=num_clusters, seed=seed, featuresCol="point", predictionCol="segment"
        )
        model = kmeans.setTol(0.01).fit(features_df)
        cluster_sizes = model.summary.clusterSizes
        unexplained_ratio = model.summary.trainingCost / (
            sum(cluster_sizes) * num_features
        )
        models_by_score[cluster_sizes.count(0), unexplained_ratio] = model
        if (
            all(cluster_sizes)
            and unexplained_ratio <= TARGET_UNEXPLAINED_VARIANCE_RATIO
        ):
            break
    return models_by_score[min(models_by_score)]
