"""Model order rates as a base rate multiplied by one factor per feature value.

This is a Poisson regression with a gamma prior on every factor, fitted one feature at a time.
Factors are stored in DataFrames rather than a vector to support high-cardinality features like deals.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from dealprism.functions.measures import zero_if_null, safe_divide
from dealprism.operators.joins import join_nulls_equal
from dealprism.scratch import cached, materialize, release


@dataclass(frozen=True)
class RateModel:
    """A base rate and, for each feature, a table of `impressions`, `orders` and `factor` by value."""

    base_rate: float
    factors: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, counts: DataFrame, priors: Mapping[str, float], sweeps: int
    ) -> RateModel:
        """Fit the model on materialized counts with feature columns, `impressions` and `orders`.

        `priors` maps features to prior strengths, in the order each sweep updates them. The prior is
        a pseudocount added to observed and expected orders, shrinking rare values' factors towards 1.
        """
        base_rate = counts.agg(
            zero_if_null(safe_divide(F.sum("orders"), F.sum("impressions")))
        ).first()[0]
        factors: dict[str, DataFrame] = {}
        with cached(counts):
            for feature, prior in list(priors.items()) * sweeps:
                if feature in factors:
                    release(factors.pop(feature))
                predictions = cls(base_rate, factors).with_rate(counts)
                factors[feature] = materialize(
                    _fit_feature_factors(predictions, feature, prior)
                )
        return cls(base_rate, factors)

    def with_rate(self, df: DataFrame, output_col: str = "rate") -> DataFrame:
        """Add expected orders per impression. Null is its own category; unseen values get factor 1."""
        predictions = df.withColumn(output_col, lit(self.base_rate))
        for feature, factor_df in self.factors.items():
            predictions = join_nulls_equal(
                predictions, factor_df.select(feature, "factor"), [feature], "left"
            )
            rate = col(output_col) * coalesce("factor", lit(1.0))
            predictions = predictions.withColumn(output_col, rate).drop("factor")
        return predictions


def _fit_feature_factors(
    predictions: DataFrame, feature: str, prior: float
) -> DataFrame:
    expected_orders = F.sum(col("impressions") * col("rate"))
    return predictions.groupBy(feature).agg(
        F.sum("impressions").alias("impressions"),
        F.sum("orders").alias("orders"),
        ((F.sum("orders") + prior) / (expected_orders + prior)).alias("factor"),
    )
