"""Random-hyperplane locality-sensitive hashing (LSH) for partitioning groups of vectors.

Only vectors in the same cell (LSH bucket) need to be compared. A random hyperplane through the
origin separates two vectors with probability angle / pi. A hashing round (the `cut` column) with
several hyperplanes therefore separates most pairs but rarely a similar one. Rounds are repeated
with new hyperplanes so that each similar pair collides with high probability. See Charikar,
"Similarity Estimation Techniques from Rounding Algorithms" (2002).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    log2,
    posexplode_outer,
    sequence,
    struct,
)

from dealprism.llm.tasks import make_arrow_udf, binary_to_matrix, lengths_to_offsets
from dealprism.llm.tiles import block_count
from dealprism.operators.joins import join_skewed
from dealprism.scratch import materialize

_MAX_HYPERPLANES = 40
# Quantizing a vector to int8 changes its direction by less than half of this angle.
_ROUNDING_ANGLE = 0.02


@dataclass(frozen=True)
class HyperplanePartitioner:
    """LSH partitioner with a false-negative rate of at most `miss` at cosine `threshold`.

    The bound holds for any group size; the number of hyperplanes only affects the cost.
    """

    threshold: float
    miss: float = 1e-9
    seed: int = 1

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.miss < 1):
            raise ValueError(
                f"the threshold and the miss must lie between 0 and 1: {self}"
            )

    def cuts(self, num_planes: int) -> int:
        """Return the number of hashing rounds required with `num_planes` hyperplanes per round."""
        p_collision = (
            1 - (math.acos(self.threshold) + _ROUNDING_ANGLE) / math.pi
        ) ** num_planes
        return (
            math.ceil(math.log(self.miss) / math.log1p(-p_collision))
            if num_planes
            else 1
        )

    def deal(self, vectors_df: DataFrame, block_rows: int) -> DataFrame:
        """Replicate each row per round, replacing `group` with the cell key for its `probe`."""
        planned_df = join_skewed(
            vectors_df, materialize(self._cheapest(vectors_df, block_rows)), "group"
        )
        cell_ids = self._cell_lists(vectors_df, col("planes"), col("cuts"))
        return (
            planned_df.select("*", posexplode_outer(cell_ids).alias("cut", "cell"))
            .withColumn("group", struct("group", "planes", "cut", "cell"))
            .select(*vectors_df.columns)
        )

    def met_before(
        self, cell: pa.StructScalar, left_probes: np.ndarray, right_probes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the probe pairs in a cell that collided in an earlier round."""
        lsh_params = cell["planes"].as_py(), cell["cut"].as_py()
        collided = np.zeros((len(left_probes), len(right_probes)), bool)
        for left, right in zip(
            self._cells(left_probes, *lsh_params),
            self._cells(right_probes, *lsh_params),
        ):
            if collided.all():
                break
            collided |= left[:, None] == right
        return collided

    def _cheapest(self, vectors_df: DataFrame, block_rows: int) -> DataFrame:
        """Choose the `planes` and `cuts` for each group that minimize the rows sent to tiles.

        The cost is measured on the first round because hyperplanes cannot split a cluster of
        near-duplicates, so extra rounds would only repeat its comparisons. Each cell has a minimum
        cost of one eighth of a block.
        """
        max_planes = 2 * ceil(log2(block_count(count("*"), block_rows)))
        limits_df = vectors_df.groupBy("group").agg(
            least(max_planes, lit(_MAX_HYPERPLANES)).alias("most")
        )
        round_counts = lit(
            [float(self.cuts(num_planes)) for num_planes in range(_MAX_HYPERPLANES + 1)]
        )
        cell_size = col("count")
        cell_cost = greatest(cell_size, lit(block_rows / 8)) * block_count(
            cell_size, block_rows
        )
        return (
            join_skewed(vectors_df.select("group", "probe"), limits_df, "group")
            .withColumn("finest", self._cell_lists(vectors_df, col("most"), lit(1))[0])
            .withColumn("planes", explode(sequence(lit(0), col("most").cast("int"))))
            .groupBy("group", "planes", col("finest") % F.pow(2, "planes").cast("long"))
            .count()
            .groupBy("group", "planes")
            .agg(F.sum(cell_cost).alias("rows"))
            .withColumn("cuts", round_counts[col("planes")])
            .groupBy("group")
            .agg(
                F.min(struct(col("rows") * col("cuts"), "planes", "cuts")).alias("best")
            )
            .select("group", "best.planes", col("best.cuts").cast("long").alias("cuts"))
        )

    def _cell_lists(
        self, vectors_df: DataFrame, num_planes: Column, num_rounds: Column
    ) -> Column:
        cell_ids_udf = make_arrow_udf(
            vectors_df.sparkSession, self._cell_batch, "array<long>"
        )
        return cell_ids_udf("probe", num_planes, num_rounds)

    def _cell_batch(
        self, probes: pa.Array, num_planes: pa.Array, num_rounds: pa.Array
    ) -> pa.Array:
        shapes = np.column_stack([pc.binary_length(probes), num_planes, num_rounds])
        offsets = lengths_to_offsets(num_rounds.to_numpy())
        cell_ids = np.empty(offsets[-1], np.int64)
        for shape in np.unique(shapes, axis=0):
            row_idx = np.flatnonzero((shapes == shape).all(axis=1))
            matrix = binary_to_matrix(probes.take(row_idx), np.int8)
            for round_idx, round_cell_ids in enumerate(self._cells(matrix, *shape[1:])):
                cell_ids[offsets[row_idx] + round_idx] = round_cell_ids
        return pa.ListArray.from_arrays(offsets.astype(np.int32), cell_ids)

    def _cells(
        self, probes: np.ndarray, num_planes: int, num_rounds: int
    ) -> Iterator[np.ndarray]:
        """Yield the probes' cell IDs for each round, with one bit per hyperplane."""
        matrix = probes.astype(np.float64)
        for round_idx in range(num_rounds):
            sign_bits = (
                matrix
                @ _generate_hyperplane_normals(self.seed, round_idx, probes.shape[1])[
                    :num_planes
                ].T
                > 0
            )
            yield sign_bits @ (1 << np.arange(num_planes))


@lru_cache(maxsize=1024)
def _generate_hyperplane_normals(
    seed: int, round_idx: int, dimensions: int
) -> np.ndarray:
    """Generate a round's normals as integers so that hashes are identical on every machine."""
    normals = np.random.default_rng([seed, round_idx, 1]).standard_normal(
        (_MAX_HYPERPLANES, dimensions)
    )
    return np.rint(24 * normals).clip(-127, 127).astype(np.int8)
