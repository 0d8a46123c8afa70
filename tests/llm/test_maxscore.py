import math
import random

import numpy as np
import pytest

from forumlake.llm.arrays import RaggedArray
from forumlake.llm.maxscore import InvertedIndex, quantize, search_top_k
from tests.llm import plain
from tests.support import collect_sorted_rows

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<long>, weights array<long>"


def generate_sparse_vectors(seed, count, min_weight):
    rng = random.Random(seed)
    return [
        {
            term: rng.randint(min_weight, 3)
            for term in rng.sample(range(25), rng.randrange(12))
        }
        for _ in range(count)
    ]


def build_index(vectors):
    terms = RaggedArray.of_sizes(
        np.array([term for vector in vectors for term in vector], int),
        list(map(len, vectors)),
    )
    return InvertedIndex(
        terms,
        np.array([weight for vector in vectors for weight in vector.values()], int),
    )


@pytest.mark.parametrize("lowest, sign", [(1, 1), (-3, 1), (1, -1)])
def test_search_is_exact_with_ties_and_negative_weights(lowest, sign):
    vectors = generate_sparse_vectors(lowest, 300, lowest)
    index = build_index(vectors)
    for query in vectors[:100]:
        scores = [
            sign * sum(weight * vector.get(term, 0) for term, weight in query.items())
            for vector in vectors
        ]
        expected_rows = sorted(range(300), key=lambda row: -scores[row])[:5]
        actual_rows, actual_scores = index.search(
            np.array(list(query), int), sign * np.array(list(query.values()), int), 5
        )
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            expected_rows,
            [scores[row] for row in expected_rows],
        )


def test_avoids_scanning_postings_of_non_essential_terms():
    vectors = [
        {0: 1, 1: 1 + row % 2} | ({2: 50 + row, 3: 40} if row % 100 == 0 else {})
        for row in range(10_000)
    ]
    index = build_index(vectors)
    assert index.search(np.arange(4), np.ones(4, int), 2)[0].tolist() == [9_900, 9_800]
    assert index.postings_read < 500


def test_results_merged_across_shards_and_query_blocks_match_brute_force(frame):
    vectors = dict(enumerate(generate_sparse_vectors(7, 400, -3), -50))
    vectors_df = frame(
        [
            (vec_id, list(vector), list(vector.values()))
            for vec_id, vector in vectors.items()
        ],
        SPARSE_VECTOR_SCHEMA,
    )
    result_df = search_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 10 = 0"),
        k=7,
        shard_rows=90,
        block_queries=15,
    )
    assert collect_sorted_rows(result_df) == plain.top_k(
        vectors, range(-50, 350, 10), 7
    )


def test_handles_invalid_vectors_duplicate_rows_and_fewer_than_k_candidates(frame):
    embeddings = [
        [1.0, -0.0001],
        [1.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [-math.inf],
        [1e15, 0.0],
        [-1.0, 1.0],
    ]
    vectors_df = quantize(
        frame(
            [*enumerate(embeddings), (1, [1.0]), (None, [9.0])],
            "vec_id long, embedding array<double>",
        )
    )
    assert collect_sorted_rows(
        search_top_k(vectors_df, vectors_df.filter("vec_id IN (0, 3)"))
    ) == [
        (0, 1, 7, 2**63 - 1),
        (0, 2, 1, 1024**2),
        (0, 3, 2, 0),
        (0, 4, 8, -1024 * 1025),
    ]


def test_handles_empty_tables_and_vectors_without_terms(frame):
    empty_df = frame([], SPARSE_VECTOR_SCHEMA)
    no_terms_df = frame([(1, None, None), (2, [], [])], SPARSE_VECTOR_SCHEMA)
    assert (
        search_top_k(empty_df, no_terms_df).collect()
        == search_top_k(no_terms_df, empty_df).collect()
        == []
    )
    assert collect_sorted_rows(search_top_k(no_terms_df, no_terms_df)) == [
        (1, 1, 2, 0),
        (2, 1, 1, 0),
    ]
