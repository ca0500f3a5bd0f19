"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

1. Compute each source's target word count from its weight and the repetition cap.
2. Rank each source's blocks by the quotients target / 1, target / 3, target / 5, ... and fill the
   shards in descending quotient order, so each shard preserves the source proportions.
3. Shuffle each source's documents with a seed, repeat them once per allowed pass and split them
   into blocks. Seeded sampling fills the quotas, exhausting each pass before starting the next.

Only tables with one row per source go through a single task. Everything runs in Spark SQL.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from dealprism.llm.offsets import with_offsets
from dealprism.operators.joins import join_nulls_equal
from dealprism.scratch import materialize
from dealprism.session import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MAX_SEQUENCE_LENGTH = 1024


@dataclass(frozen=True)
class MixConfig:
    """Settings to sample `share` times the corpus's words, each at most `max_passes` times."""

    share: float = 1.5
    max_passes: int = 2
    block_words: int = 128
    shard_blocks: int = 8192
    seed: int = 1


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    `targets` has `source`, `source_size` and `target`. `quotas` has the block `quota` per `shard`
    and `source`. `lineup` has each input row's `size` and word offset (`place`) within its source.
    `spans` lists the document spans in each shard: `words` words starting at `first_word`.
    `offers` lists the spans of all blocks, sampled or not, with their sampling rank (`seat`).
    """

    recipe: MixConfig
    targets: DataFrame
    quotas: DataFrame
    lineup: DataFrame
    spans: DataFrame
    offers: DataFrame

    def words_taken(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, `target`, `taken` and `source`.

        Each source's sampled word count is within about one block of its target.
        """
        join_keys = ["source", "place", "size"]
        sampled_words = self.spans.groupBy(*join_keys).agg(
            F.sum("words").alias("taken")
        )
        doc_counts = join_nulls_equal(
            self.lineup, sampled_words, join_keys, "left"
        ).fillna({"taken": 0})
        return join_nulls_equal(doc_counts, self.targets, ["source"]).select(
            "document.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the plan's input rows, each repeated as many times as it is sampled.

        Documents are never split: each is sampled with the block containing its middle word, until
        its source's quotas are filled. Each source is therefore within half a document plus about
        one block of its target. Documents with no words are never sampled.
        """
        midpoint = floor(col("size") / 2)
        sort_keys = ["seat", "pass", "place"]
        midpoint_spans = self.offers.filter(
            (midpoint - col("first_word")).between(0, col("words") - 1)
        )
        midpoint_spans = midpoint_spans.select("document", "source", "size", *sort_keys)
        candidates = with_offsets(
            midpoint_spans, "before", col("size"), sort_keys, by=["source"]
        )
        word_budget = (F.sum("quota") * self.recipe.block_words).alias("room")
        sample_counts = (
            join_nulls_equal(
                candidates, self.quotas.groupBy("source").agg(word_budget), ["source"]
            )
            .filter(col("before") + midpoint < col("room"))
            .groupBy("document")
            .count()
        )
        # Cast to the stored key's exact type so deduplication and the join share one shuffle.
        doc_key = _document_key().cast(sample_counts.schema["document"].dataType)
        keyed_docs = docs.select(doc_key.alias("document"), struct("*").alias("row"))
        return (
            keyed_docs.dropDuplicates(["document"])
            .join(sample_counts, "document")
            .select("row", explode(sequence(lit(1), "count")))
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    config: MixConfig = MixConfig(),
) -> MixPlan:
    """Build a deterministic mix plan for documents with `doc_id`, `text` and `source`.

    `weight_fn` adds a `weight` column to a table of `source` and `source_size`. Null is treated as
    its own source, and sources without a positive weight are not sampled. Null or empty texts have
    size 0, and long texts span multiple blocks. Duplicate rows count separately, and `doc_id` may
    be null. Quotient ties go to the source that sorts first. Other columns are ignored.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    doc_sizes = materialize(
        docs.select(
            _document_key().alias("document"), "source", word_count.alias("size")
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(compute_capped_targets(weight_fn(sources), config))
    quotas = compute_shard_quotas(targets, config)
    sort_keys = [xxhash64(lit(config.seed), "document"), "document"]
    doc_offsets = materialize(
        with_offsets(doc_sizes, "place", col("size"), sort_keys, by=["source"])
    )
    block_spans = _split_into_blocks(doc_offsets, targets, config)
    sampling_order = _assign_sampling_order(targets, config)
    sampled_spans = join_nulls_equal(
        block_spans,
        _assign_blocks_to_shards(sampling_order, quotas),
        ["source", "block"],
    )
    candidate_spans = join_nulls_equal(block_spans, sampling_order, ["source", "block"])
    return MixPlan(config, targets, quotas, doc_offsets, sampled_spans, candidate_spans)


def cycled_weights(weights: Sequence[float]) -> Callable[[DataFrame], DataFrame]:
    """Return a function that cycles `weights` over sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lambda sources: sources.withColumn(
        "weight", lit(list(weights))[source_index % len(weights)]
    )


def compute_capped_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by `weight`, redistributing any excess over a source's cap.

    Sources reach their caps in order of cap / weight. If the first few are capped, the rest get
    (budget - their caps) / (remaining weight) per unit of weight. The actual rate is the maximum
    of these candidate rates.
    """
    weight = when(col("weight") > 0, col("weight").cast("double")).otherwise(0.0)
    cap = col("source_size") * config.max_passes
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(cap, weight).asc_nulls_last(), "source"
    )
    word_budget = F.sum("source_size").over(global_window) * config.share
    capped_words = (
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, 0))
        - cap
    )
    remaining_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    rates = sources.withColumn(
        "rate",
        when(weight > 0, try_divide(word_budget - capped_words, remaining_weight)),
    )
    target = least(cap, weight * zeroifnull(F.max("rate").over(global_window)))
    return rates.select("source", "source_size", target.alias("target"))


def compute_shard_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Return the block `quota` and first sampling rank (`first_seat`) per `shard` and `source`."""
    total_blocks = F.round(
        F.sum("target").over(Window.partitionBy()) / config.block_words
    )
    eligible_sources = targets.withColumn("house", total_blocks).filter(
        col("target") > 0
    )
    candidates = _replicate_rows(eligible_sources, _available_blocks(config), "seat")
    quotient = col("target") / (2 * col("seat") + 1)
    ranked = with_offsets(
        candidates, "rank", lit(1), [quotient.desc(), asc_nulls_last("source")]
    )
    return (
        ranked.filter(col("rank") < col("house"))
        .groupBy(floor(col("rank") / config.shard_blocks).alias("shard"), "source")
        .agg(F.count("*").alias("quota"), F.min("seat").alias("first_seat"))
    )


def _document_key() -> Column:
    """Build a content-based row key. Rows with the same key are interchangeable."""
    return struct("doc_id", "source", xxhash64("text").alias("digest"))


def _available_blocks(config: MixConfig) -> Column:
    return ceil(col("source_size") * config.max_passes / config.block_words)


def _replicate_rows(df: DataFrame, count: Column, index_col: str) -> DataFrame:
    """Repeat each row `count` times, indexed from 0. Explode in two steps to avoid large arrays."""
    chunk_starts = sequence(lit(0), count - 1, lit(_MAX_SEQUENCE_LENGTH))
    indices = sequence(
        index_col, least(col(index_col) + _MAX_SEQUENCE_LENGTH, count) - 1
    )
    return (
        df.filter(count > 0)
        .withColumn(index_col, explode(chunk_starts))
        .repartition(get_shuffle_partitions(df.sparkSession), "source", index_col)
        .withColumn(index_col, explode(indices))
    )


def _assign_sampling_order(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Assign each `block` a seeded sampling rank (`seat`) within its `source`."""
    blocks = _replicate_rows(targets.drop("target"), _available_blocks(config), "block")
    first_pass, last_pass = (
        floor((col("block") * config.block_words + offset) / col("source_size"))
        for offset in (0, config.block_words - 1)
    )
    sort_keys = [
        first_pass,
        last_pass,
        xxhash64(lit(config.seed), "source", "block"),
        "block",
    ]
    return with_offsets(blocks, "seat", lit(1), sort_keys, by=["source"]).drop(
        "source_size"
    )


def _assign_blocks_to_shards(sampling_order: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return `source`, `block` and `shard` for blocks whose sampling rank is within the quotas."""
    ranks = sequence("first_seat", col("first_seat") + col("quota") - 1)
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    shard_slots = quotas.select("shard", "source", explode(ranks).alias("seat")).hint(
        "merge"
    )
    return join_nulls_equal(sampling_order, shard_slots, ["source", "seat"]).select(
        "source", "block", "shard"
    )


def _split_into_blocks(
    doc_offsets: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Split each document into one span per `block` it overlaps, across all passes."""
    doc_start = col("place") + col("pass") * col("source_size")
    doc_end = doc_start + col("size")
    blocks = sequence(
        *(floor(offset / config.block_words) for offset in (doc_start, doc_end - 1))
    )
    span_start = greatest(doc_start, col("block") * config.block_words)
    span_end = least(doc_end, (col("block") + 1) * config.block_words)
    return (
        join_nulls_equal(doc_offsets.filter(col("size") > 0), targets, ["source"])
        .withColumn("pass", explode(sequence(lit(0), lit(config.max_passes - 1))))
        .withColumn("block", explode(blocks))
        .select(
            *doc_offsets.columns,
            "pass",
            "block",
            (span_start - doc_start).alias("first_word"),
            (span_end - span_start).alias("words"),
        )
    )
