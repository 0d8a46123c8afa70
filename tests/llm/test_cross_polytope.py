import math

import numpy as np

from forumlake.llm.cross_polytope import hadamard_transform, find_near_duplicate_groups
from tests.llm import plain

SCHEMA = "vec_id long, embedding array<double>, label int"


def get_duplicate_groups(df, **options):
    return {
        row.vec_id: (row.n_links, row.component_id)
        for row in find_near_duplicate_groups(df, **options).collect()
    }


def test_fast_transform_matches_hadamard_matrix():
    hadamard_matrix = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.array_equal(hadamard_transform(np.eye(16)), np.array(hadamard_matrix) / 4)


def test_clusters_near_threshold_match_brute_force(frame):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((60, 48))[np.minimum(rng.integers(90, size=700), 59)]
    vectors = centres + rng.standard_normal(centres.shape) * rng.choice(
        [0, 0.05, 0.13, 0.16], (700, 1)
    )
    rows = [
        (vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors.tolist())
    ]
    expected = plain.cosine_groups(rows)
    assert sum(degree for degree, _ in expected.values()) > 10_000
    assert get_duplicate_groups(frame(rows, SCHEMA), block_size=15_000) == expected


def test_invalid_vectors_are_unmatched_and_matching_is_scale_invariant(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        ([3.0, 4.0], 1),
        ([3e-200, 4e-200], 1),
        ([3e200, 4e200], 1),
        ([3.0, 4.0], 2),
        ([3.0, 4.0, 0.0], 1),
    ]
    unmatched_rows = [
        ([-3.0, -4.0], 1),
        ([3.0, 4.0], None),
        ([3.0, 4.0], None),
        *[(vector, 1) for vector in invalid_vectors],
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(valid_rows + unmatched_rows)]
    actual = get_duplicate_groups(
        frame([*rows, rows[0], (None, [3.0, 4.0], 1)], SCHEMA)
    )
    assert actual == {
        vec_id: (2, 0) if vec_id < 3 else (0, vec_id) for vec_id in range(len(rows))
    }


def test_empty_table(frame):
    assert get_duplicate_groups(frame([], SCHEMA)) == {}
