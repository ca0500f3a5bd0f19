"""Find the largest overlaps among members of large groups without enumerating all pairs.

Members are indexed and assigned to blocks. Two blocks that co-occur in a group form a tile, whose
overlaps are the product of two incidence matrices. Each tile reads its groups in batches and
returns only its top pairs and the requested pairs, so its memory use and output size do not grow
with the groups.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, collect_list, lit, struct

from dealprism.operators.joins import join_in_blocks, join_skewed
from dealprism.operators.ranking import with_ordered_ids
from dealprism.session import add_library_to_worker_path

TILE_SIZE = 512
_GROUP_BATCH_SIZE = 2048


def top_overlaps(
    memberships: DataFrame,
    group_cols: Sequence[str],
    k: int,
    requested_pairs: DataFrame,
) -> DataFrame:
    """Return pairs of integer `member` and `partner` IDs with their shared group count, `overlap`.

    The result includes at least each member's top `k` partners (including itself, with ties broken
    by smallest partner) and the `requested_pairs`. Pairs that share no group are omitted.
    """
    # Members with the same first group tend to co-occur, so this ordering leaves most tiles empty.
    first_groups = memberships.groupBy("member").agg(
        F.min(struct(*group_cols, "member")).alias("first")
    )
    member_indices = with_ordered_ids(first_groups, "first", "number").drop("first")
    partner_indices = member_indices.toDF("partner", "partner_number")

    member_blocks = (
        join_skewed(memberships, member_indices, "member")
        .groupBy(*group_cols, _block("number").alias("block"))
        .agg(collect_list(_tile_entry("member", "number")).alias("members"))
    )
    partner_blocks = member_blocks.toDF(*group_cols, "partner_block", "partners")
    block_pairs = join_in_blocks(member_blocks, partner_blocks, group_cols).drop(
        *group_cols
    )

    pair = struct(
        _tile_entry("member", "number").alias("one"),
        _tile_entry("partner", "partner_number").alias("other"),
    )
    tile_requests = (
        join_skewed(
            join_skewed(requested_pairs.distinct(), member_indices, "member"),
            partner_indices,
            "partner",
        )
        .groupBy(
            _block("number").alias("block"),
            _block("partner_number").alias("partner_block"),
        )
        .agg(collect_list(pair).alias("pairs"))
        .withColumns({"members": col("pairs.one"), "partners": col("pairs.other")})
        .drop("pairs")
    )

    def compute_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _tile_overlaps(batches, k)

    add_library_to_worker_path(memberships.sparkSession)
    return (
        block_pairs.withColumn("asked", lit(False))
        .unionByName(tile_requests.withColumn("asked", lit(True)))
        .groupBy("block", "partner_block")
        .applyInArrow(compute_tile, "member long, partner long, overlap long")
    )


def _block(index_col: str) -> Column:
    return call_function("div", index_col, lit(TILE_SIZE))


def _tile_entry(member_col: str, index_col: str) -> Column:
    return struct(
        col(member_col).alias("name"), (col(index_col) % TILE_SIZE).alias("slot")
    )


def _tile_overlaps(batches: Iterator[pa.RecordBatch], k: int) -> pa.RecordBatch:
    overlaps = np.zeros((TILE_SIZE, TILE_SIZE), np.int64)
    output_mask = np.zeros_like(overlaps, bool)
    ids = {side: np.zeros(TILE_SIZE, np.int64) for side in ("members", "partners")}
    for batch in batches:
        for side, side_ids in ids.items():
            side_ids[_flatten_slots(batch[side])] = batch[side].flatten().field("name")
        is_request = np.asarray(batch["asked"])
        requests = batch.filter(is_request)
        groups = batch.filter(~is_request)
        output_mask[
            _flatten_slots(requests["members"]), _flatten_slots(requests["partners"])
        ] = True
        for start in range(0, len(groups), _GROUP_BATCH_SIZE):
            chunk = groups[start : start + _GROUP_BATCH_SIZE]
            overlaps += (
                _incidence_matrix(chunk["members"]).T
                @ _incidence_matrix(chunk["partners"])
            ).astype(int)

    partner_order = np.argsort(ids["partners"])
    top_k_slots = partner_order[
        np.argsort(-overlaps[:, partner_order], axis=1, kind="stable")[:, :k]
    ]
    np.put_along_axis(output_mask, top_k_slots, True, axis=1)
    rows, columns = np.nonzero(output_mask & (overlaps > 0))
    arrays = [ids["members"][rows], ids["partners"][columns], overlaps[rows, columns]]
    return pa.record_batch(arrays, ["member", "partner", "overlap"])


def _flatten_slots(entry_lists: pa.ListArray) -> np.ndarray:
    return entry_lists.flatten().field("slot").to_numpy()


def _incidence_matrix(entry_lists: pa.ListArray) -> np.ndarray:
    matrix = np.zeros((len(entry_lists), TILE_SIZE), np.float32)
    matrix[
        np.repeat(np.arange(len(entry_lists)), entry_lists.value_lengths()),
        _flatten_slots(entry_lists),
    ] = 1
    return matrix
