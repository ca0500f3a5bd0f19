"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from dealprism.llm import probminhash
from dealprism.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.tables import make_df


def plain_shingles(text):
    words = text.lower().encode().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def reference_similarity(left, right):
    weights = Counter(
        (left[shingle], right[shingle]) for shingle in left.keys() | right.keys()
    )
    return sum(
        count / sum(n * max(x_j / x, y_j / y) for (x_j, y_j), n in weights.items())
        for (x, y), count in weights.items()
        if x and y
    )


def reference_clusters(texts):
    shingles = {
        doc_id: plain_shingles(text)
        for doc_id, text in enumerate(texts)
        if text is not None
    }
    cluster_ids = list(range(len(texts)))
    for (left_id, x), (right_id, y) in combinations(shingles.items(), 2):
        if not x.keys().isdisjoint(y) and reference_similarity(x, y) >= 0.8 - 1e-9:
            min_id, max_id = sorted((cluster_ids[left_id], cluster_ids[right_id]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("seed", range(5))
def test_signatures_approximate_probability_jaccard(seed):
    rng = random.Random(seed)
    lines = [generate_text(i, 6) for i in range(4)]
    texts = [" ".join(rng.choices(lines, [9, 3, 1, 1], k=size)) for size in (12, 30)]
    shingles = [probminhash.weighted_shingles(text, 5) for text in texts]
    exact_similarity = probminhash.probability_jaccard(*shingles)
    assert exact_similarity == pytest.approx(
        reference_similarity(*map(plain_shingles, texts))
    )
    left_signature, right_signature = probminhash.compute_signatures(shingles, 4000)
    assert (left_signature == right_signature).mean() == pytest.approx(
        exact_similarity, abs=0.03
    )


def test_signatures_are_independent_of_batching():
    shingles = [
        probminhash.weighted_shingles(generate_text(n, n), 5) for n in (1, 40, 9000)
    ]
    unbatched_signatures = np.vstack(
        [
            probminhash.compute_signatures([doc_shingles], 280)
            for doc_shingles in shingles
        ]
    )
    assert (probminhash.compute_signatures(shingles, 280) == unbatched_signatures).all()


def test_clusters_match_brute_force(spark):
    rng = random.Random(1)
    shared_prefix = generate_text(1, 120)
    edit_chain = [generate_text(2, 100)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    threshold_pair = [generate_text(4, 84), generate_text(4, 104)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 200, rng).upper(),
        generate_text(0, 3000) + " " + generate_text(5, 3000),
        *threshold_pair,
        *edit_chain,
        *(
            apply_random_edits(generate_text(3, 200), rng.randrange(8), rng)
            for _ in range(60)
        ),
        *(
            f"{shared_prefix} {generate_text(100 + n, rng.randrange(8, 40))}"
            for n in range(40)
        ),
        *[generate_text(6, 60)] * 70,
    ]
    rng.shuffle(texts)
    docs_df = documents(spark, texts, "node", "digest", "class_id", "buckets")
    assert_rows_equal(
        cluster_near_duplicates(docs_df, block_rows=8), reference_clusters(texts)
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 100)
    rows = [
        (3, text),
        (2, f"{text} more"),
        (5, "b"),
        (5, None),
        (None, "c"),
        (6, None),
        (7, None),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, "doc_id int, text string", *rows, rows[2]), "kept"
    )
    expected = [("other", *rows[i]) for i in (1, 2, 4, 5, 6)]
    assert_rows_equal(
        drop_near_duplicates(docs_df.select("kept", "doc_id", "text")), expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows_equal(cluster_near_duplicates(documents(spark, [])), [])


def test_rejects_band_count_exceeding_bucket_key_capacity():
    with pytest.raises(ValueError):
        SimilarityConfig(bands=128)
