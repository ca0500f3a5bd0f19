"""Tiled pairwise comparison within a group, without collecting it or materializing its pairs.

Each group is split into bounded-size blocks, and a tile pairs a block with another or with itself.
The first pass screens each tile using compact sketches and stores a bitmap of candidate pairs. Only
members of a candidate pair fetch their full value, once per tile, for the exact second pass.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from dealprism.session import add_library_to_worker_path


def block_count(group_size: Column, block_rows: int) -> Column:
    """Return the number of blocks needed to average at most `block_rows` rows per block."""
    return ceil(group_size / block_rows)


def assign_hash_block(n_blocks: Column) -> Column:
    """Assign each `node` to one of `n_blocks` blocks by hash."""
    return pmod(xxhash64("node"), n_blocks)


def screen_tiles(
    members: DataFrame, prefilter: Callable[[pa.Table, pa.Table], np.ndarray]
) -> DataFrame:
    """Return the members of each tile that belong to at least one candidate pair.

    `members` has `group`, `node`, `block`, `meets` and any columns `prefilter` reads. Each member
    is replicated to the tiles that pair its block with its group's blocks 0 to `meets` - 1.
    `prefilter` takes two blocks and returns a boolean matrix of candidate pairs. The result has
    `tile` and `node`, plus `slot` and `partners`, which `unpack_candidate_pairs` decodes to pairs.
    """
    add_library_to_worker_path(members.sparkSession)
    tile_key = struct(
        "group",
        least("block", "met").alias("low"),
        greatest("block", "met").alias("high"),
    )
    tiled_df = (
        members.withColumn("met", explode(sequence(lit(0), col("meets") - 1)))
        .withColumn("tile", tile_key)
        .drop("group", "meets", "met")
    )
    schema = StructType([tiled_df.schema["tile"]])
    schema.add("node", "long").add("slot", "long").add("partners", "binary")
    return tiled_df.groupBy("tile").applyInArrow(
        lambda tile: _select_candidates(tile, prefilter), schema
    )


def unpack_candidate_pairs(tile: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a screened tile sorted by `slot`, and the two row indices of each candidate pair."""
    tile = tile.sort_by("slot")
    bitmap = np.frombuffer(b"".join(tile["partners"].to_pylist()), np.uint8)
    return tile, *np.nonzero(np.unpackbits(bitmap.reshape(len(tile), -1), axis=1))


def _select_candidates(
    tile: pa.Table, prefilter: Callable[[pa.Table, pa.Table], np.ndarray]
) -> pa.Table:
    tile = tile.sort_by([("block", "ascending"), ("node", "ascending")])
    tile_key = tile["tile"][0]
    pair_mask = np.zeros((len(tile), len(tile)), bool)
    if tile_key["low"] == tile_key["high"]:
        pair_mask = np.triu(prefilter(tile, tile), 1)
    elif (
        0
        < (n_low_rows := pc.sum(pc.equal(tile["block"], tile_key["low"])).as_py())
        < len(tile)
    ):
        pair_mask[:n_low_rows, n_low_rows:] = prefilter(
            tile[:n_low_rows], tile[n_low_rows:]
        )
    candidate_indices = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
    bitmaps = np.packbits(
        pair_mask[np.ix_(candidate_indices, candidate_indices)], axis=1
    )
    return (
        tile.select(["tile", "node"])
        .take(candidate_indices)
        .append_column("slot", pa.array(np.arange(len(candidate_indices))))
        .append_column(
            "partners", pa.array([row.tobytes() for row in bitmaps], pa.binary())
        )
    )
