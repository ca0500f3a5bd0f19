"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Deduplicate identical texts into one node, and assign each node to one bucket per sketch band.
2. Verify each node against its hub, the most central node it shares a bucket with. This resolves
   a group of near duplicates of any size with one comparison per member.
3. Compare buckets that still contain multiple clusters in tiles, skipping pairs within the largest
   cluster. The result is the same as verifying every pair in every bucket.
"""

import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    isnotnull,
    isnull,
    lit,
    min_by,
    sha2,
    struct,
    unhex,
    when,
)

from dealprism.llm.columns import sanitize_utf8
from dealprism.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from dealprism.llm.tasks import make_arrow_udf, slice_by_bytes
from dealprism.llm.tiles import (
    block_count,
    assign_hash_block,
    unpack_candidate_pairs,
    screen_tiles,
)
from dealprism.operators.components import connected_components
from dealprism.operators.joins import join_skewed
from dealprism.operators.rowsets import filter_not_null
from dealprism.scratch import materialize, release

# A bucket key is 64 bits: one byte from each of seven components, plus the band as the high byte.
BAND_ROWS = 7
_SLICE_BYTES = 1 << 18
_SLICE_ROWS = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With 40 bands, the false negative rate is 1 in 12,000 at similarity 0.8 and 1 in five million
    at 0.85. Lower thresholds need more bands, up to a maximum of 127.
    """

    threshold: float = 0.8
    words_per_shingle: int = 5
    bands: int = 40

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and self.words_per_shingle > 0
            and 0 < self.bands < 128
        ):
            raise ValueError(f"out of range: {self}")

    def shingles(self, text: str) -> Shingles:
        return weighted_shingles(text, self.words_per_shingle)

    def links(self, left: Shingles, right: Shingles) -> bool:
        return probability_jaccard(left, right) >= self.threshold - 1e-9

    @property
    def least_agreement(self) -> float:
        """Return the minimum matching components: five standard deviations below the threshold."""
        num_components = self.bands * BAND_ROWS
        return num_components * self.threshold - 5 * math.sqrt(
            num_components * self.threshold * (1 - self.threshold)
        )


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_rows: int = 512,
) -> DataFrame:
    """Return `doc_id`, `class_id` and `kept` for each distinct integer `doc_id`.

    Two texts match if the probability Jaccard similarity of their lowercased word shingles,
    weighted by count, meets the threshold. Clusters are the connected components of these matches.
    `class_id` is the smallest `doc_id` in the cluster, and that document is the one kept.

    Null texts never match. Texts shorter than a shingle, including empty ones, match if they have
    the same words. Long texts are not truncated. Rows sharing a `doc_id` count as one document,
    using the text with the lowest digest. Rows with a null `doc_id` and other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_utf8().alias("text"))
    texts = filter_not_null(texts, ["doc_id"]).withColumn("digest", _text_digest())
    sketches = materialize(_compute_sketches(texts, config))
    nodes = (
        filter_not_null(sketches, ["digest"])
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), first("buckets").alias("buckets"))
    )
    members = materialize(_find_shared_buckets(nodes))
    candidates = materialize(
        _with_texts(nodes.join(members, "node", "left_semi"), texts)
    )

    hub_clusters = connected_components(
        _link_to_hubs(members, candidates, config), "node", "root"
    )
    tiles = _build_unresolved_tiles(members, hub_clusters, block_rows)
    edges = hub_clusters.unionByName(_find_tile_links(tiles, candidates, config))
    roots = connected_components(edges, "node", "root")
    release(members, candidates)

    doc_nodes = join_skewed(
        sketches.drop("buckets"), nodes.drop("buckets"), "digest", "left"
    )
    clusters = join_skewed(doc_nodes, roots, "node", "left")
    cluster_id = coalesce("root", "node", "doc_id")
    return clusters.select(
        "doc_id",
        cluster_id.alias("class_id"),
        (cluster_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from `cluster_near_duplicates`, preserving all columns.

    Among rows sharing a `doc_id`, keep the one whose text was compared. Rows with a null `doc_id`
    are not clustered and are all kept.
    """
    kept_ids = cluster_near_duplicates(docs, config).filter("kept").select("doc_id")
    canonical_row = min_by(struct("*"), struct(isnull("text"), _text_digest()))
    deduplicated = (
        docs.join(kept_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(canonical_row.alias("row"))
    )
    return docs.filter(isnull("doc_id")).unionByName(deduplicated.select("row.*"))


def _text_digest() -> Column:
    return unhex(sha2(sanitize_utf8(), 256))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each document's `digest` and `buckets`, both null if its text is null."""
    buckets_udf = make_arrow_udf(
        texts.sparkSession, partial(_compute_lsh_buckets, config), "array<long>"
    )
    sketch = when(isnotnull("digest"), struct("digest", "buckets"))
    return (
        texts.withColumn("buckets", buckets_udf(coalesce("text", lit(""))))
        .groupBy("doc_id")
        .agg(F.min(sketch).alias("sketch"))
        .select("doc_id", "sketch.*")
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets. A node's `centrality` sums its buckets' sizes."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return join_skewed(members, shared_buckets, "bucket").select(
        "bucket", "node", centrality.alias("centrality")
    )


def _with_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    joined = nodes.join(texts.withColumnRenamed("doc_id", "node"), ["node", "digest"])
    return joined.dropDuplicates(["node", "digest"]).drop("digest")


def _link_to_hubs(
    members: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Link each node to its hub (`root`) if their texts are near duplicates."""
    hubs = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).alias("hub")
    )
    pairs = (
        join_skewed(members, hubs, "bucket")
        .groupBy("node")
        .agg(F.max("hub")["node"].alias("root"))
        .filter(col("node") != col("root"))
    )
    hub_texts = candidates.select(
        col("node").alias("root"), col("text").alias("hub_text")
    )
    text_pairs = join_skewed(
        pairs.join(candidates.select("node", "text"), "node"), hub_texts, "root"
    )
    is_match_udf = make_arrow_udf(
        members.sparkSession, partial(_are_near_duplicates, config), "boolean"
    )
    return materialize(
        text_pairs.filter(is_match_udf("text", "hub_text")).select("node", "root")
    )


def _build_unresolved_tiles(
    members: DataFrame, clusters: DataFrame, block_rows: int
) -> DataFrame:
    """Split multi-cluster buckets into blocks, giving the largest cluster its own blocks.

    Blocks of the other clusters are numbered first and compared with all blocks. Blocks of the
    largest cluster are compared only with those of the other clusters.
    """
    labelled = members.join(clusters, "node", "left").select(
        "bucket", "node", coalesce("root", "node").alias("label")
    )
    largest_cluster = F.max(struct("count", "label"))
    layouts = (
        labelled.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            largest_cluster["label"].alias("main_label"),
            block_count(largest_cluster["count"], block_rows).alias("main_blocks"),
            block_count(F.sum("count") - largest_cluster["count"], block_rows).alias(
                "outside_blocks"
            ),
        )
        .filter(col("outside_blocks") > 0)
    )
    main_blocks = col("main_blocks")
    other_blocks = col("outside_blocks")
    return join_skewed(labelled, layouts, "bucket").select(
        col("bucket").alias("group"),
        "node",
        "label",
        _when_main_cluster(
            other_blocks + assign_hash_block(main_blocks),
            assign_hash_block(other_blocks),
        ).alias("block"),
        _when_main_cluster(other_blocks, other_blocks + main_blocks).alias("meets"),
    )


def _when_main_cluster(main_value: Column, other_value: Column) -> Column:
    return when(col("label") == col("main_label"), main_value).otherwise(other_value)


def _find_tile_links(
    tiles: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    tile_sketches = tiles.join(candidates.select("node", "buckets"), "node")
    screened_tiles = screen_tiles(
        tile_sketches, partial(_select_candidate_pairs, config)
    )
    return (
        join_skewed(screened_tiles, candidates.select("node", "text"), "node")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _find_spanning_links(config, tile), "node long, root long"
        )
    )


def _compute_lsh_buckets(config: SimilarityConfig, texts: pa.Array) -> pa.Array:
    signatures = [
        compute_signatures(
            [
                config.shingles(text)
                for text in batch[start : start + _SLICE_ROWS].to_pylist()
            ],
            config.bands * BAND_ROWS,
        ).astype(np.uint8)
        for batch in slice_by_bytes(texts, _SLICE_BYTES)
        for start in range(0, len(batch), _SLICE_ROWS)
    ]
    keys = np.empty((len(texts), config.bands, BAND_ROWS + 1), np.uint8)
    keys[:, :, :BAND_ROWS] = np.concatenate(signatures).reshape(
        len(texts), -1, BAND_ROWS
    )
    keys[:, :, BAND_ROWS] = np.arange(config.bands)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * config.bands
    return pa.ListArray.from_arrays(offsets, keys.view("<i8").ravel())


def _are_near_duplicates(
    config: SimilarityConfig, texts: pa.Array, hub_texts: pa.Array
) -> pa.Array:
    get_hub_shingles = lru_cache(maxsize=64)(config.shingles)
    matches = [
        config.links(config.shingles(text.as_py()), get_hub_shingles(hub_text.as_py()))
        for text, hub_text in zip(texts, hub_texts)
    ]
    return pa.array(matches, pa.bool_())


def _select_candidate_pairs(
    config: SimilarityConfig, left: pa.Table, right: pa.Table
) -> np.ndarray:
    """Select cross-cluster pairs with enough matching components and no earlier band collision."""
    band = left["tile"][0]["group"].as_py() >> (8 * BAND_ROWS)
    left_buckets, right_buckets = (
        block["buckets"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        for block in (left, right)
    )
    candidate_mask = left["label"].to_numpy()[:, None] != right["label"].to_numpy()
    for row in np.flatnonzero(candidate_mask.any(axis=1)):
        columns = np.flatnonzero(candidate_mask[row])
        differences = right_buckets[columns] ^ left_buckets[row]
        mismatch_counts = np.count_nonzero(differences.view(np.uint8), axis=1)
        is_similar = (
            config.bands * BAND_ROWS - mismatch_counts >= config.least_agreement
        )
        candidate_mask[row, columns] = is_similar & differences[:, :band].all(axis=1)
    return candidate_mask


def _find_spanning_links(config: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Verify a tile's candidate pairs, skipping those already connected by earlier matches."""
    tile, left_indices, right_indices = unpack_candidate_pairs(tile)
    shingles = [config.shingles(text.as_py()) for text in tile["text"]]
    nodes = tile["node"].to_numpy()
    roots = nodes.copy()
    for i, j in zip(left_indices, right_indices):
        if roots[i] != roots[j] and config.links(shingles[i], shingles[j]):
            roots[roots == roots[j]] = roots[i]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)
