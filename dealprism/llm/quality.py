"""Quality filtering with heuristic rules, followed by an isolation forest over text statistics.

The forest needs no per-statistic thresholds. It assigns one anomaly score to the combined
statistics, and the rejection threshold for that score is calibrated on labelled documents.
"""

import string
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from dealprism.llm.columns import text_or_empty, with_fields
from dealprism.llm.isolation_forest import IsolationForest
from dealprism.llm.tasks import make_arrow_udf
from dealprism.operators.joins import join_skewed
from dealprism.scratch import materialize, staged

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# Scores are quantized to this many bins so that their histogram has a fixed size.
_SCORE_SCALE = 10_000


class TextStatistics(NamedTuple):
    """Per-text counts used for quality filtering. Words are delimited by ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_punctuation: int
    n_capital_words: int
    top_word_count: int

    def fails_rules(self):
        """Return whether a heuristic rule fails. Fields may be scalars, arrays or columns."""
        too_repetitive = 100 * self.n_repeat_words > MAX_REPEATED_PERCENT * self.n_words
        return (self.n_words < MIN_WORDS) | too_repetitive


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Settings for training the isolation forest and calibrating its threshold.

    Low-quality documents form clusters, which mask them as anomalies unless each tree is trained on
    a small subsample. `sample_rows` caps the labelled rows collected to the driver for training.
    The threshold is calibrated on all labelled rows; rejecting a good document costs
    `rejection_cost` times as much as keeping a bad one.
    """

    trees: int = 200
    tree_points: int = 64
    sample_rows: int = 20_000
    rejection_cost: int = 2
    seed: int = 1


@dataclass(frozen=True)
class QualityModel:
    """A trained isolation forest and the maximum anomaly score to accept."""

    forest: IsolationForest
    threshold: float

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add `kept` and `anomaly_score` to the output of `with_statistics`."""
        score = _anomaly_score(stats_df, self.forest)
        is_kept = ~col("base_failed") & (score <= self.threshold)
        return stats_df.withColumns({"kept": is_kept, "anomaly_score": score})

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows `judge` would keep, computing `text` statistics and scores in one UDF."""
        filter_udf = make_arrow_udf(docs.sparkSession, self._keeps, "boolean")
        return docs.filter(filter_udf(text_or_empty()))

    def _keeps(self, texts: pa.Array) -> pa.Array:
        stats = TextStatistics(
            *map(np.asarray, _compute_batch_statistics(texts).flatten())
        )
        return pa.array(
            ~stats.fails_rules()
            & (_compute_scores(self.forest, *stats) <= self.threshold)
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, statistics, `base_failed`, `kept` and `anomaly_score`.

    `labels` has `doc_id` and `quality` (1 for good, 0 for bad). Other values are ignored, and the
    lowest label is used if a document has several. Without bad examples, only the heuristic rules
    reject documents. Null or empty text has no words and fails. Long texts are not truncated,
    duplicate rows are preserved, and rows with a null `doc_id` are scored normally.
    """
    stats_df = materialize(with_statistics(docs.select("doc_id", "text")).drop("text"))
    return fit_quality_model(stats_df, labels, config).judge(stats_df)


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> DataFrame:
    """Return the rows that `score_quality` marks as kept, preserving the input schema.

    The texts are read twice, once to fit and once to filter, to avoid shuffling them.
    """
    stats_df = with_statistics(docs.select("doc_id", "text"))
    return fit_quality_model(stats_df, labels, config).filter(docs)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `TextStatistics` columns for `text`, and `base_failed` to flag rule failures."""
    schema = ", ".join(f"{name} long" for name in TextStatistics._fields)
    # Mark as nondeterministic so Spark does not inline the UDF into filters and evaluate it twice.
    stats_udf = make_arrow_udf(
        docs.sparkSession, _compute_batch_statistics, schema
    ).asNondeterministic()
    stats_df = with_fields(docs, stats_udf(text_or_empty()), *TextStatistics._fields)
    return stats_df.withColumn(
        "base_failed", TextStatistics(*map(col, TextStatistics._fields)).fails_rules()
    )


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train and calibrate a forest on the labelled documents that pass the heuristic rules."""
    doc_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.min("quality") == 1).alias("good"))
    )
    passed_df = stats_df.filter(~col("base_failed")).select(
        "doc_id", *TextStatistics._fields
    )
    with staged(
        stats_df.sparkSession, join_skewed(passed_df, doc_labels, "doc_id")
    ) as labelled_df:
        sample_key = xxhash64(lit(config.seed), "doc_id")
        sample_df = labelled_df.orderBy(sample_key, *TextStatistics._fields).limit(
            config.sample_rows
        )
        features = _build_features(
            *sample_df.select(*TextStatistics._fields).toArrow().columns
        )
        forest = IsolationForest.grow(
            features, config.trees, config.tree_points, config.seed
        )
        return QualityModel(
            forest, _find_min_cost_threshold(labelled_df, forest, config.rejection_cost)
        )


def compute_text_statistics(text: str) -> TextStatistics:
    """Compute the quality statistics for a single text."""
    encoded = text.encode()
    words = encoded.split()
    lines = [line for line in encoded.split(b"\n") if line.strip()]
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text) - _count_occurrences(encoded, string.whitespace.encode()),
        n_symbols=_count_occurrences(encoded, SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_words_in_repeated_trigrams(words),
        n_punctuation=_count_occurrences(encoded, string.punctuation.encode()),
        n_capital_words=sum(map(bytes.isupper, words)),
        top_word_count=max(Counter(words).values(), default=0),
    )


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    stats_type = pa.struct(dict.fromkeys(TextStatistics._fields, pa.int64()))
    return pa.array(
        [compute_text_statistics(text.as_py()) for text in texts], stats_type
    )


def _count_occurrences(encoded: bytes, characters: bytes) -> int:
    return len(encoded) - len(encoded.translate(None, characters))


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), int, len(trigrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))


def _build_features(n_words: ArrayLike, *counts: ArrayLike) -> np.ndarray:
    """Convert counts to log-scaled per-word rates, so that length alone is never an anomaly."""
    return np.log1p(np.column_stack(counts) / np.maximum(n_words, 1)[:, None])


def _compute_scores(forest: IsolationForest, *stats: ArrayLike) -> np.ndarray:
    return np.rint(forest.scores(_build_features(*stats)) * _SCORE_SCALE) / _SCORE_SCALE


def _anomaly_score(stats_df: DataFrame, forest: IsolationForest) -> Column:
    score_udf = make_arrow_udf(
        stats_df.sparkSession,
        lambda *stats: pa.array(_compute_scores(forest, *stats)),
        "double",
    )
    return score_udf(*TextStatistics._fields)


def _find_min_cost_threshold(
    labelled_df: DataFrame, forest: IsolationForest, rejection_cost: int
) -> float:
    """Return the median threshold of minimum misclassification cost, or 1 if keeping all is best."""
    score_bin = F.round(_anomaly_score(labelled_df, forest) * _SCORE_SCALE).cast("int")
    histogram = (
        labelled_df.select(score_bin.alias("step"), "good")
        .groupBy("step", "good")
        .count()
    )
    gain_if_kept = np.zeros(_SCORE_SCALE + 1)
    for score_bin, is_good, doc_count in histogram.collect():
        gain_if_kept[score_bin] += doc_count * (rejection_cost if is_good else -1)
    cumulative_gains = np.cumsum(gain_if_kept)
    best_bins = np.flatnonzero(cumulative_gains == cumulative_gains.max())
    return (
        1.0
        if best_bins[-1] == _SCORE_SCALE
        else int(best_bins[len(best_bins) // 2]) / _SCORE_SCALE
    )
