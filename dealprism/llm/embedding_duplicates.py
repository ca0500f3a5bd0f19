"""Near-duplicate embedding detection, screened on binary codes and verified in double precision.

Identical vectors are deduplicated into one node. Random-hyperplane LSH partitions each label's
nodes into cells, which are screened in tiles that contain only quantized codes. Full vectors are
fetched for candidate pairs whose confidence bound reaches the threshold, in the first cell they
share. Each tile returns a count and one edge per node rather than all matching pairs.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    first,
    forall,
    isnotnull,
    lit,
    min_by,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from dealprism.llm.binary_codes import QuantizedVectors, encode, may_reach_threshold
from dealprism.llm.cells import HyperplanePartitioner
from dealprism.llm.columns import with_fields
from dealprism.llm.tasks import make_arrow_udf, binary_to_matrix
from dealprism.llm.tiles import (
    block_count,
    assign_hash_block,
    unpack_candidate_pairs,
    screen_tiles,
)
from dealprism.operators.components import connected_components
from dealprism.operators.joins import join_skewed
from dealprism.operators.rowsets import filter_not_null
from dealprism.scratch import materialize

_CODE_SCHEMA = "signs binary, correction double, probe binary, step double"
_MAX_VALUES_PER_BATCH = 1 << 18


def find_embedding_duplicates(
    embeddings_df: DataFrame,
    threshold: float = 0.93,
    deviations: float = 6.0,
    block_rows: int = 1024,
    seed: int = 1,
    miss: float = 1e-9,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each distinct integer `vec_id`.

    Two rows are linked if they share a `label` and their `embedding` cosine similarity is at least
    `threshold`. Each connected component is identified by its smallest `vec_id`, which is the row
    kept. Pairs below the threshold are never linked. A pair above it is rejected by screening with
    probability 1e-9 at `deviations=6` standard deviations, and is missed by LSH with probability
    at most `miss`, regardless of how many rows have its label.

    Rows with a null label, or a vector that is null, empty, zero, or has a null or non-finite
    element, are never linked. Neither are vectors of different lengths. Rows are deduplicated by
    `vec_id`, keeping the valid value with the lowest digest. Rows with a null `vec_id` and any
    extra columns are ignored.
    """
    partitioner = HyperplanePartitioner(threshold, miss, seed)
    vectors_df = _deduplicate_by_id(embeddings_df)
    nodes_df = materialize(_build_encoded_nodes(vectors_df, seed))
    cells_df = partitioner.deal(
        nodes_df.select("group", "node", *QuantizedVectors._fields), block_rows
    )
    candidates_df = screen_tiles(
        _split_cells_into_blocks(cells_df, block_rows),
        partial(_select_candidate_pairs, partitioner, deviations),
    )
    verified_df = materialize(
        join_skewed(
            candidates_df, nodes_df.select("node", "copies", "value.embedding"), "node"
        )
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _verify_candidate_pairs(threshold, tile),
            "node long, links long, root long",
        )
    )
    link_counts_df = verified_df.groupBy("node").agg(F.sum("links").alias("links"))
    node_results_df = (
        nodes_df.select("digest", "node", "copies")
        .join(link_counts_df, "node", "left")
        .join(connected_components(verified_df, "node", "root"), "node", "left")
    )
    component_id = coalesce("root", "node", "vec_id")
    return join_skewed(vectors_df, node_results_df, "digest", "left").select(
        "vec_id",
        (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _deduplicate_by_id(embeddings_df: DataFrame) -> DataFrame:
    """Return each ID's label and vector as `value`, with a 128-bit `digest` (null if invalid)."""
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = isnotnull("label") & is_finite & exists("embedding", lambda x: x != 0)
    digest = struct(
        *(xxhash64(lit(half), "value").alias(half) for half in ("high", "low"))
    )
    return (
        filter_not_null(embeddings_df, ["vec_id"])
        .withColumn("value", struct("label", "embedding"))
        .withColumn("digest", when(is_valid, digest))
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("digest").alias("digest"), min_by("value", "digest").alias("value"))
    )


def _build_encoded_nodes(vectors_df: DataFrame, seed: int) -> DataFrame:
    encode_udf = make_arrow_udf(
        vectors_df.sparkSession, partial(_encode_batch, seed), _CODE_SCHEMA
    )
    return (
        filter_not_null(vectors_df, ["digest"])
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            first("value").alias("value"),
        )
        .transform(
            with_fields, encode_udf("value.embedding"), *QuantizedVectors._fields
        )
        .withColumn(
            "group", struct("value.label", size("value.embedding").alias("length"))
        )
    )


def _split_cells_into_blocks(cells_df: DataFrame, block_rows: int) -> DataFrame:
    """Split cells into blocks. Nodes in singleton cells are not compared with any block.

    The outer join prevents Spark from broadcasting `cells_df`, whose size it underestimates.
    """
    cell_sizes_df = cells_df.groupBy("group").count().filter(col("count") > 1)
    block_counts_df = cell_sizes_df.select(
        "group", block_count(col("count"), block_rows).alias("meets")
    )
    members_df = join_skewed(cells_df, materialize(block_counts_df), "group", "left")
    return members_df.withColumn("block", assign_hash_block(col("meets")))


def _encode_batch(seed: int, vectors: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(vectors).to_numpy()
    encoded_groups = []
    for length in np.unique(lengths):
        matrix = _to_scaled_matrix(vectors.filter(lengths == length))
        codes = encode(matrix / np.linalg.norm(matrix, axis=1, keepdims=True), seed)
        columns = [
            [row.tobytes() for row in field] if field.ndim == 2 else field
            for field in codes
        ]
        encoded_groups.append(
            pa.StructArray.from_arrays(columns, QuantizedVectors._fields)
        )
    return pa.concat_arrays(encoded_groups).take(
        np.argsort(np.argsort(lengths, kind="stable"))
    )


def _select_candidate_pairs(
    partitioner: HyperplanePartitioner,
    deviations: float,
    left: pa.Table,
    right: pa.Table,
) -> np.ndarray:
    """Flag pairs that may reach the threshold, skipping earlier collisions to count each once."""
    left_codes = _extract_codes(left)
    right_codes = _extract_codes(right)
    is_candidate = may_reach_threshold(
        left_codes, right_codes, partitioner.threshold, deviations
    )
    is_candidate &= left["node"].to_numpy()[:, None] != right["node"].to_numpy()
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    already_seen = partitioner.met_before(
        left["tile"][0]["group"],
        left_codes.probe[row_mask],
        right_codes.probe[col_mask],
    )
    is_candidate[np.ix_(row_mask, col_mask)] &= ~already_seen
    return is_candidate


def _extract_codes(block: pa.Table) -> QuantizedVectors:
    signs = binary_to_matrix(block["signs"], np.uint8)
    probe = binary_to_matrix(block["probe"], np.int8)
    return QuantizedVectors(
        signs, block["correction"].to_numpy(), probe, block["step"].to_numpy()
    )


def _verify_candidate_pairs(threshold: float, tile: pa.Table) -> pa.Table:
    """Return each linked node's count of matching vectors and its component root within a tile."""
    tile, left_idx, right_idx = unpack_candidate_pairs(tile)
    is_match = (
        _compute_cosine_similarities(
            _to_scaled_matrix(tile["embedding"].combine_chunks()), left_idx, right_idx
        )
        >= threshold
    )
    src = np.concatenate([left_idx[is_match], right_idx[is_match]])
    dst = np.concatenate([right_idx[is_match], left_idx[is_match]])
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, tile["copies"].to_numpy()[dst])
    roots = np.arange(len(tile))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    nodes = tile["node"].to_numpy()
    return pa.table({"node": nodes, "links": link_counts, "root": nodes[roots]}).filter(
        link_counts > 0
    )


def _compute_cosine_similarities(
    matrix: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    num_batches = 1 + len(left_idx) * matrix.shape[1] // _MAX_VALUES_PER_BATCH
    dot_products = [
        np.einsum("ij,ij->i", matrix[left], matrix[right])
        for left, right in zip(
            np.array_split(left_idx, num_batches),
            np.array_split(right_idx, num_batches),
        )
    ]
    norms = np.linalg.norm(matrix, axis=1)
    return np.concatenate(dot_products) / (norms[left_idx] * norms[right_idx])


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack vectors as doubles, each scaled by a power of two so that its norm cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
