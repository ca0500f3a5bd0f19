"""Bot detection for page views, using logistic regression on the content they loaded."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2, when

from dealprism.functions.measures import zero_if_null, sum_if
from dealprism.models.holdout import role
from dealprism.operators.rowsets import filter_not_null
from dealprism.plans.columns import PLACEMENT_COLUMNS
from dealprism.rules import BOT_FLAG, HUMAN_FLAG
from dealprism.scratch import materialize
from dealprism.sources.raw import Sources

BOT_FEATURES = [*PLACEMENT_COLUMNS, "has_campaign", "size_class"]

# Features are hashed into this many buckets so that unexpected headers cannot grow the model.
NUM_HASHED_FEATURES = 1 << 14


def score_bots(sources: Sources) -> DataFrame:
    """Return each view's `role`, `known_bot` label (if its flags agree) and bot probability.

    Views have few distinct feature combinations, so the model trains on those, weighted by view
    count, and scores each combination once.
    """
    views = materialize(_build_view_features(sources))
    view_counts = materialize(views.groupBy(*BOT_FEATURES, "role", "known_bot").count())
    scores = _fit_and_score(
        view_counts.filter(col("role") == "train"),
        view_counts.select(*BOT_FEATURES).distinct(),
    )
    return views.join(scores, BOT_FEATURES).select(
        "page_view_id", "role", "known_bot", "score"
    )


def _build_view_features(sources: Sources) -> DataFrame:
    """Build each view's label and features. Features are non-null and do not use the bot flag."""
    is_bot = when(col("bot_ind").isin(HUMAN_FLAG, BOT_FLAG), col("bot_ind") == BOT_FLAG)
    clicks = sources.clicks.groupBy("page_view_id").agg(
        when(F.min(is_bot) == F.max(is_bot), F.min(is_bot)).alias("known_bot"),
        (count("page_campaign") > 0).alias("has_campaign"),
    )
    pages = sources.pages.groupBy("page_view_id").agg(
        *(F.min(name).alias(name) for name in PLACEMENT_COLUMNS)
    )
    widgets = filter_not_null(sources.widgets, ["page_id"])
    item_counts = widgets.groupBy(col("page_id").alias("page_view_id")).count()
    return (
        clicks.join(pages, "page_view_id", "left")
        .join(item_counts, "page_view_id", "left")
        .fillna("", PLACEMENT_COLUMNS)
        # Bucket the item count on a log scale: three buckets per doubling, and 0 for no items.
        .withColumn("size_class", floor(3 * log2(zero_if_null("count") + 1)))
        .select(
            "page_view_id",
            role("known_bot", "page_view_id"),
            "known_bot",
            *BOT_FEATURES
        )
    )


def _fit_and_score(train_df: DataFrame, features_df: DataFrame) -> DataFrame:
    is_bot = col("known_bot")
    num_bots, num_humans = train_df.agg(
        sum_if(is_bot, "count"), sum_if(~is_bot, "count")
    ).first()
    if not (num_bots and num_humans):
        return features_df.withColumn(
            "score", lit((num_bots + 1) / (num_bots + num_humans + 2))
        )

    hasher = FeatureHasher(
        inputCols=BOT_FEATURES,
        categoricalCols=BOT_FEATURES,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    # This L2 penalty is equivalent to a standard normal prior on each coefficient.
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (num_bots + num_humans),
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    model = regression.fit(
        hasher.transform(train_df.withColumn("label", is_bot.cast("double")))
    )
    scored = model.transform(hasher.transform(features_df))
    return materialize(
        scored.select(*BOT_FEATURES, vector_to_array("probability")[1].alias("score"))
    )
