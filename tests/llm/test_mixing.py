"""Test that source mixing meets its targets and shard quotas match sequential block allocation."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from dealprism.llm.mixing import (
    MixConfig,
    compute_capped_targets,
    cycled_weights,
    mix_sources,
    compute_shard_quotas,
)
from dealprism.llm.offsets import with_offsets
from dealprism.session import session_settings
from tests.compare import assert_rows_equal, assert_dataframes_equal
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.plan_shapes import LARGE_INPUT_CONFIG
from tests.tables import make_df

SCHEMA = "doc_id long, text string, source string"
RECIPE = MixConfig(block_words=16, shard_blocks=100)
ROWS = [
    *(
        (n, generate_text(n, 1 + n % 40), ["hot", "hot", "B", "a", "é", None][n % 6])
        for n in range(900)
    ),
    *[(900, generate_text(1, 30), "a")] * 2,
    (None, generate_text(2, 30), "a"),
    (901, generate_text(3, 2000), "B"),
    (902, None, "a"),
    (903, " ", "wordless"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return add_conflicting_columns(
        make_df(spark, SCHEMA, *ROWS), "size", "document", "row", "count"
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, cycled_weights([3, 1, 2]), RECIPE)


def test_redistributes_excess_from_capped_sources(spark):
    sources = [
        ("a", 10, 3),
        ("b", 200, 2),
        ("c", 500, 1),
        ("d", 250, 1),
        ("e", 40, None),
    ]
    sources_df = make_df(spark, "source string, source_size long, weight int", *sources)
    for share, targets in ((1.2, [20, 400, 390, 390, 0]), (5, [20, 400, 1000, 500, 0])):
        expected = [
            (*source[:2], float(target)) for source, target in zip(sources, targets)
        ]
        assert_rows_equal(
            compute_capped_targets(sources_df, MixConfig(share=share)), expected
        )


def test_shard_quotas_match_sainte_lague_allocation(spark):
    targets = {"a": 30_000.0, "b": 10_000.0, "c": 10_000.0, "d": 77.0, "e": 0.0}
    allocated_blocks, quotas = Counter(), Counter()
    for rank in range(round(sum(targets.values()) / RECIPE.block_words)):
        source = max(
            targets, key=lambda name: targets[name] / (2 * allocated_blocks[name] + 1)
        )
        allocated_blocks[source] += 1
        quotas[rank // RECIPE.shard_blocks, source] += 1
    rows = ((source, 20_000, target) for source, target in targets.items())
    targets_df = make_df(spark, "source string, source_size long, target double", *rows)
    actual_df = compute_shard_quotas(targets_df, RECIPE).drop("first_seat")
    assert_rows_equal(actual_df, [(*key, quota) for key, quota in quotas.items()])


def test_sources_meet_targets_and_repeat_only_when_exhausted(mix):
    rows = mix.words_taken().collect()
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in ROWS)
    targets = {row.source: row.target for row in rows}
    assert (
        targets["hot"] == pytest.approx(2 * targets["a"])
        and targets["a"] == targets["é"]
    )
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=2 * RECIPE.block_words
        )
        for row in source_rows:
            full_epochs = int(target > row.source_size)
            assert full_epochs * row.size <= row.taken <= (full_epochs + 1) * row.size


def test_shards_are_full(mix):
    words_per_shard = dict(mix.spans.groupBy("shard").sum("words").collect())
    assert len(words_per_shard) > 10 and {
        words_per_shard[shard] for shard in range(5)
    } == {1600}


def test_whole_document_sampling_meets_targets_within_half_a_document(docs, mix):
    sampled_rows = mix.whole_documents(docs).collect()
    assert {tuple(row) for row in sampled_rows} < {
        (*row, *["other"] * 4) for row in ROWS
    }
    doc_counts = Counter(row.doc_id for row in sampled_rows)
    assert doc_counts.pop(900, 0) <= 4 and max(doc_counts.values()) == 2
    for source, _, target in mix.targets.collect():
        word_count = sum(
            len(row.text.split()) for row in sampled_rows if row.source == source
        )
        max_doc_words = max(
            len((text or "").split())
            for _, text, doc_source in ROWS
            if doc_source == source
        )
        assert word_count == pytest.approx(target, rel=0.1)
        assert word_count == pytest.approx(
            target, abs=max_doc_words / 2 + RECIPE.block_words
        )


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    shuffled_df = make_df(spark, SCHEMA, *reversed(ROWS)).repartition(7)
    rerun_mix = mix_sources(shuffled_df, cycled_weights([3, 1, 2]), RECIPE)
    assert_dataframes_equal(rerun_mix.words_taken(), mix.words_taken())


def test_offsets_accumulate_across_range_partitions_of_skewed_group(spark):
    df = spark.range(600).withColumn("group", when(col("id") % 3 == 0, "third"))
    no_coalesce_config = {
        **LARGE_INPUT_CONFIG,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, no_coalesce_config):
        actual_df = with_offsets(df, "before", col("id"), ["id"], by=["group"]).drop(
            "group"
        )
    expected_offsets = [
        sum(m for m in range(n) if (m % 3 == 0) == (n % 3 == 0)) for n in range(600)
    ]
    assert_rows_equal(actual_df, enumerate(expected_offsets))


def test_empty_input_returns_empty_mix(spark):
    assert_rows_equal(
        mix_sources(make_df(spark, SCHEMA), cycled_weights([1])).words_taken(), []
    )
