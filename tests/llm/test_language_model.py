import math
import random

import numpy as np
import pytest

from forumlake.llm.arrays import RaggedArray
from forumlake.llm.language_model import score, train
from forumlake.llm.maxent import CLASSES, MEMBERS, MaxEntModel
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.support import collect_sorted_rows


def test_conditional_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    num_outcomes = CLASSES * MEMBERS
    model = MaxEntModel(
        rng.integers(50, size=num_outcomes),
        rng.standard_normal((256, MEMBERS), np.float32),
    )
    texts = RaggedArray.of_sizes(
        np.tile(np.uint64([11, 12, 13]), num_outcomes), np.full(num_outcomes, 3)
    )
    outcome_ids = np.array(
        [[5, 700, outcome] for outcome in range(num_outcomes)]
    ).ravel()
    assert model.masses @ 10 ** model.log10_per_count(texts, outcome_ids)[
        2::3
    ] == pytest.approx(1, abs=1e-5)


def test_learns_word_order_and_skip_gram_context(frame):
    rng = random.Random(1)

    def generate_paired_text(shift):
        pair_ids = [rng.randrange(8) for _ in range(40)]
        return " ".join(
            f"open{pair_id} any{rng.randrange(300)} close{(pair_id + shift) % 8}"
            for pair_id in pair_ids
        )

    model = train(frame((doc_id, generate_paired_text(0)) for doc_id in range(600)))
    in_distribution_text = generate_paired_text(0)
    eval_texts = [
        in_distribution_text,
        generate_paired_text(1),
        " ".join(rng.sample(in_distribution_text.split(), 120)),
    ]
    gains = [
        row.score - row.base_score
        for row in sorted(score(frame(enumerate(eval_texts)), model).collect())
    ]
    assert (
        gains[0] > gains[1] + 20
        and gains[1] > gains[2]
        and gains[0] > 50
        and gains[2] < 0
    )


def test_counts_are_exact_for_edge_case_rows_and_non_broadcast_tokens(frame):
    training_rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_text(1, 100_000))]),
        *[(50, "One two")] * 2,
    ]
    rows = [*training_rows, (60, "ONE unseen ÜNÏCÖDÉ Ünïcödé")]
    reference_model = plain.UnigramModel(text for _, text in training_rows)
    scored_rows = collect_sorted_rows(
        score(frame(rows), train(frame(training_rows), table_bits=3))
    )
    for (doc_id, text), actual in zip(rows, scored_rows, strict=True):
        assert (
            actual[:5] == pytest.approx((doc_id, *reference_model.describe(text)))
            and -math.inf < actual[5] < 0
        )


def test_empty_tables(frame):
    model = train(frame([]))
    assert score(frame([]), model).collect() == []
    ((*counts, log_probability),) = collect_sorted_rows(
        score(frame([(1, "a b")]), model)
    )
    assert counts == [1, 3, 0, 0, 0.0] and -math.inf < log_probability < 0
