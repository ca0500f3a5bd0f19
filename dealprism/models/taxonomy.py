"""Predict a deal's taxonomy name from the words in its permalink using naive Bayes.

Word counts stay in a DataFrame and are joined, so the vocabulary can scale with the catalogue.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    min_by,
    regexp_extract_all,
    size,
    struct,
    translate,
    when,
)

from dealprism.models.holdout import role
from dealprism.operators.joins import join_skewed
from dealprism.operators.rowsets import filter_not_null
from dealprism.scratch import materialize
from dealprism.sources.raw import Sources

# Additive smoothing: the pseudocount for every (word, class) pair.
SMOOTHING = 0.5


def impute_taxonomy(sources: Sources) -> DataFrame:
    """Return each permalink with its `role`, `known_name` (if any) and `predicted_name`."""
    deals = materialize(_labelled_permalinks(sources))
    train_df = deals.filter(col("role") == "train")
    class_counts = materialize(
        train_df.groupBy("known_name").agg(
            count("*").alias("deals"), F.sum(size(_words())).alias("name_words")
        )
    )
    word_counts = materialize(
        train_df.withColumn("word", explode(_words()))
        .groupBy("word", "known_name")
        .count()
    )
    majority_class = class_counts.agg(_argmax_name(col("deals"))).first()[0]
    predictions = _predict_names(deals, class_counts, word_counts)
    return deals.join(predictions, "permalink", "left").withColumn(
        "predicted_name", coalesce("predicted_name", lit(majority_class))
    )


def _labelled_permalinks(sources: Sources) -> DataFrame:
    """Return all permalinks, labelling those with exactly one taxonomy name across their deal keys."""
    taxonomy_col = "txnmy_pds_v3_name"
    name_bounds = sources.deal_attributes.groupBy("deal_key").agg(
        F.min(taxonomy_col).alias("least"), F.max(taxonomy_col).alias("greatest")
    )
    unique_name = when(F.min("least") == F.max("greatest"), F.min("least"))
    return (
        join_skewed(
            filter_not_null(sources.deals, ["permalink"]),
            name_bounds,
            "deal_key",
            "left",
        )
        .groupBy("permalink")
        .agg(F.min("deal_key").alias("first_key"), unique_name.alias("known_name"))
        .select("permalink", role("known_name", "first_key"), "known_name")
    )


def _predict_names(
    deals: DataFrame, class_counts: DataFrame, word_counts: DataFrame
) -> DataFrame:
    """Predict the most likely class that shares a word with each permalink, ignoring unseen words."""
    vocabulary = word_counts.select("word").distinct()
    words = deals.select("permalink", explode(_words()).alias("word"))
    doc_lengths = join_skewed(words, vocabulary, "word").groupBy("permalink").count()
    word_scores = (
        join_skewed(words, word_counts, "word")
        .groupBy("permalink", "known_name")
        .agg(F.sum(log1p(col("count") / SMOOTHING)).alias("evidence"))
        .join(doc_lengths, "permalink")
    )
    log_denominator = log(col("name_words") + SMOOTHING * vocabulary.count())
    log_score = log("deals") + col("evidence") - col("count") * log_denominator
    candidates = join_skewed(word_scores, class_counts, "known_name")
    return candidates.groupBy("permalink").agg(
        _argmax_name(log_score).alias("predicted_name")
    )


def _words() -> Column:
    slug = translate("permalink", ascii_uppercase, ascii_lowercase)
    return array_distinct(regexp_extract_all(slug, lit(r"[\p{L}\p{M}]+"), 0))


def _argmax_name(score: Column) -> Column:
    return min_by("known_name", struct(-score, "known_name"))
