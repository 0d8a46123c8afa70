"""Near-duplicate detection for embeddings, using cross-polytope LSH with fast Hadamard rotations.

Each hash function rotates a vector and returns the nearest signed axis. A table's bucket key combines
several hashes, and multi-probing also assigns each vector to its next-closest buckets.
"""

from __future__ import annotations

import math
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.measures import row_count
from forumlake.llm.arrays import GOLDEN_RATIO_64, RaggedArray, mix, to_numpy
from forumlake.llm.inputs import is_finite_vector, deduplicate_by_id
from forumlake.llm.links import BLOCK_SIZE, Signatures, find_similarity_groups

_ROTATION_STEPS = 3
# In fewer dimensions, sign flips and Hadamard transforms produce too few distinct rotations.
_MIN_WIDTH = 32
_CALIBRATION_PAIRS = 2048


def find_near_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.98,
    group_col: str | None = "label",
    recall: float = 0.99999,
    probes: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Link vectors with the same ``group_col`` value and a cosine similarity of at least ``threshold``.

    Returns each ``vec_id`` with its ``n_links``, its ``component_id`` (the smallest ID in its connected
    component) and ``kept`` (whether it has that ID). A pair at the threshold is found with probability
    ``recall``, and every link is verified in double precision. A row is never linked if its ``group_col``
    is null or its ``embedding`` is null, empty, all zeros or has a null or non-finite element. Vectors of
    different lengths are not compared. IDs are handled by ``deduplicate_by_id``; other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    group = F.col(group_col).cast("string") if group_col else F.lit("")
    is_valid = (
        is_finite_vector(vector)
        & F.exists(vector, lambda x: x != 0)
        & group.isNotNull()
    )
    items = embeddings.select(
        F.col("vec_id").alias("id"),
        F.when(is_valid, vector).alias("vector"),
        F.xxhash64(group, F.size(vector)).alias("group"),
    )
    items = deduplicate_by_id(items, "id")
    total, dimensions = items.agg(row_count(), F.max(F.array_size("vector"))).first()
    lsh = CrossPolytopeLSH(total, dimensions or 1, threshold, recall, probes)
    components = find_similarity_groups(items, lsh, block_size).withColumnRenamed(
        "id", "vec_id"
    )
    return components.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. Column length must be a power of two."""
    width, num_columns = columns.shape
    result = np.ascontiguousarray(columns / math.sqrt(width))
    for level in range(width.bit_length() - 1):
        upper, lower = result.reshape(
            width >> level + 1, 2, num_columns << level
        ).transpose(1, 0, 2)
        upper[:], lower[:] = upper + lower, upper - lower
    return result


class CrossPolytopeLSH:
    """Hash vectors into LSH buckets and verify candidate pairs by exact cosine similarity.

    Each table combines enough hashes to keep random collisions rare among ``total`` vectors. The number of
    tables is derived from one table's collision rate on synthetic pairs that lie exactly at the threshold.
    """

    def __init__(
        self, total: int, dimensions: int, threshold: float, recall: float, probes: int
    ):
        self._threshold = threshold
        self._probes = probes
        self._width = max(_MIN_WIDTH, 1 << (dimensions - 1).bit_length())
        num_hashes = math.ceil(math.log(max(total, 2) * probes**2, 2 * self._width)) + 1
        rng = np.random.default_rng(0)

        def generate_table() -> np.ndarray:
            return rng.choice(
                np.float32([-1, 1]), (num_hashes, _ROTATION_STEPS, self._width, 1)
            )

        miss_rate = 1 - self._collision_rate(generate_table(), rng)
        self._tables = [
            generate_table() for _ in range(math.ceil(math.log(1 - recall, miss_rate)))
        ]

    def sign(self, items: pa.RecordBatch) -> Signatures:
        is_valid, groups = to_numpy(items["vector"].is_valid()), to_numpy(
            items["group"]
        ).view(np.uint64)
        vectors = self._padded(items["vector"])
        digests = [
            (
                blake2b(vector, digest_size=16, salt=group.tobytes()).digest()
                if valid
                else None
            )
            for vector, group, valid in zip(vectors, groups, is_valid)
        ]
        columns, groups = vectors[is_valid].T.astype(np.float32), groups[is_valid]
        buckets = np.hstack(
            [
                self._probe(columns, groups + i, table)
                for i, table in enumerate(self._tables)
            ]
        )
        bucket_lists = RaggedArray.of_sizes(
            buckets.ravel().view(np.int64), is_valid * buckets.shape[1]
        )
        return Signatures(digests, np.full(len(items), self._width), bucket_lists)

    def verify(
        self, left: pa.Table, right: pa.Table, distance_scale: float = 1
    ) -> np.ndarray:
        left_vectors, right_vectors = (
            self._padded(side["vector"].combine_chunks()) for side in (left, right)
        )
        cosines = (
            left_vectors
            @ right_vectors.T
            / np.outer(
                np.linalg.norm(left_vectors, axis=1),
                np.linalg.norm(right_vectors, axis=1),
            )
        )
        min_cosine = (
            self._threshold
            if distance_scale == 1
            else math.cos(distance_scale * math.acos(self._threshold))
        )
        return (cosines >= min_cosine) & np.equal.outer(
            to_numpy(left["group"]), to_numpy(right["group"])
        )

    def _padded(self, vectors: pa.Array) -> np.ndarray:
        """Return one zero-padded row per vector.

        Rows are scaled by a power of two, which is exact and avoids overflow and underflow when squaring.
        """
        ragged = RaggedArray.from_arrow(vectors)
        matrix = np.zeros((len(vectors), self._width))
        matrix[ragged.owners, ragged.places] = ragged.values
        return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])

    def _probe(
        self, columns: np.ndarray, seeds: np.ndarray, table: np.ndarray
    ) -> np.ndarray:
        """Return the lowest-cost bucket keys for each column in one table.

        The cost of an axis is the squared difference between its magnitude and the largest magnitude.
        """
        keys = mix(seeds)[None]
        costs = np.zeros((1, len(seeds)), np.float32)
        for rotation in table:
            rotated = columns
            for signs in rotation:
                rotated = hadamard_transform(rotated * signs)
            axes = np.argpartition(-np.abs(rotated), self._probes - 1, axis=0)[
                : self._probes
            ]
            top_coords = np.take_along_axis(rotated, axes, 0)
            shape = len(keys) * self._probes, len(seeds)
            keys = mix(
                keys[:, None] * GOLDEN_RATIO_64
                + (2 * axes + (top_coords < 0)).astype(np.uint64)
            ).reshape(shape)
            costs = (
                costs[:, None]
                + (np.abs(top_coords).max(axis=0) - np.abs(top_coords)) ** 2
            ).reshape(shape)
            best_indices = np.argsort(costs, axis=0, kind="stable")[: self._probes]
            keys = np.take_along_axis(keys, best_indices, 0)
            costs = np.take_along_axis(costs, best_indices, 0)
        return keys.T

    def _collision_rate(self, table: np.ndarray, rng: np.random.Generator) -> float:
        """Estimate the collision rate conservatively, three standard deviations below the measured rate."""
        anchors, orthogonal = rng.standard_normal((2, self._width, _CALIBRATION_PAIRS))
        anchors /= np.linalg.norm(anchors, axis=0)
        orthogonal -= anchors * (anchors * orthogonal).sum(axis=0)
        neighbors = self._threshold * anchors + math.sqrt(
            1 - self._threshold**2
        ) * orthogonal / np.linalg.norm(orthogonal, axis=0)
        left_keys, right_keys = (
            self._probe(side, np.zeros(_CALIBRATION_PAIRS, np.uint64), table)
            for side in (anchors, neighbors)
        )
        collisions = (
            (left_keys[:, :, None] == right_keys[:, None]).any(axis=(1, 2)).sum()
        )
        if collisions < 16:
            raise ValueError(
                f"A cosine of {self._threshold} is too low to be found by hashing"
            )
        return (collisions - 3 * math.sqrt(collisions)) / _CALIBRATION_PAIRS
