"""Tests for toxicity scoring. All insults and their obfuscated forms are synthetic test data."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forumlake.llm.deobfuscation import Lattice, viterbi
from forumlake.llm.letter_model import advance_contexts, to_code_points, to_letter_codes
from forumlake.llm.toxicity import THRESHOLD, train
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_labelled_comments,
    generate_comment,
)
from tests.support import collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, text string, toxic int"
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "m0r0n": "moron",
    "l o s e r": "loser",
    "stuuuuupid": "stupid",
    "p.a.t.h.e.t.i.c": "pathetic",
    "$ t u p 1 d": "stupid",
    "id*ot": "idiot",
    "lo$$$er": "loser",
    "mo0o0ron": "moron",
    "i. d. i. o. t": "idiot",
    "stu\N{ZERO WIDTH SPACE}pid": "stupid",
}


@pytest.fixture(scope="module")
def model(spark):
    labelled_df = spark.createDataFrame(generate_labelled_comments(), LABELLED_SCHEMA)
    return train(labelled_df, labelled_df)


def values(frame, texts, column):
    return [
        row[1] for row in collect_sorted_rows(frame(enumerate(texts)), "doc_id", column)
    ]


def test_deobfuscates_insults_and_leaves_plain_text_unchanged(frame, model):
    plain_texts = [
        "Look, a good book!!",
        "call 555-0100 at 10:45",
        "all the small trees\n\n  see",
        "what a day",
    ]
    texts = [f"you {obfuscated}, see" for obfuscated in OBFUSCATED_INSULTS]
    expected = [f"you {original}, see" for original in OBFUSCATED_INSULTS.values()]
    assert (
        values(frame, texts + plain_texts, model.restored()) == expected + plain_texts
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([*"iostd10$* .", "er l", "oo"]), max_size=7).map("".join)
)
def test_viterbi_finds_minimum_cost_path(model, text):
    letter_costs = model.letter_costs.value
    lattice = Lattice(to_code_points(pa.array([text])).values)
    candidates = [
        dict(zip(*lattice.readings(np.array([position]))[1:]))
        for position in range(len(lattice.written))
    ]
    paths = np.array([viterbi(lattice, letter_costs), *product(*candidates)])
    contexts, costs = np.zeros((2, len(paths)), int)
    for symbols, channel_costs in zip(paths.T, candidates):
        codes = to_letter_codes(symbols)
        is_emitted = symbols >= 0
        costs += [channel_costs[symbol] for symbol in symbols] + letter_costs[
            contexts, codes
        ] * is_emitted
        contexts = np.where(is_emitted, advance_contexts(contexts, codes), contexts)
    assert costs[0] == costs.min()


def test_detects_obfuscated_insults_not_seen_in_training(frame, model):
    toxic_texts = [
        generate_comment(1_000 + seed, [obfuscated] * 2)
        for seed, obfuscated in enumerate(OBFUSCATED_INSULTS)
    ]
    scores = values(
        frame,
        toxic_texts + [generate_comment(seed) for seed in range(2_000, 2_050)],
        model.score(),
    )
    assert [score >= THRESHOLD for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * 50


def test_edge_case_texts_score_low_and_long_texts_are_not_truncated(frame, model):
    long_text = " ".join(generate_comment(seed) for seed in range(2_000))
    *clean_scores, toxic_score = values(
        frame,
        [
            *EDGE_CASE_TEXTS * 2,
            "a 1 " * 5_000,
            long_text,
            long_text + " idiot moron" * 200,
        ],
        model.score(),
    )
    assert all(0 <= score < 0.1 for score in clean_scores) and toxic_score >= THRESHOLD


def test_training_handles_edge_case_rows_and_respects_max_examples(frame):
    edge_case_rows = [
        (None, "no id", 1),
        (1, None, 0),
        (2, "unlabelled", None),
        (3, "twice", 0),
        (3, "twice", 1),
    ]
    labelled_df = frame(
        edge_case_rows
        + [(doc_id, text, 0) for doc_id, text in enumerate(EDGE_CASE_TEXTS, 10)],
        LABELLED_SCHEMA,
    )
    assert (
        values(frame, ["twice"], train(labelled_df, labelled_df).score())[0] < THRESHOLD
    )
    labelled_df = frame(generate_labelled_comments(), LABELLED_SCHEMA)
    assert not len(train(labelled_df, labelled_df, max_examples=3).lexicon.cues)


def test_empty_tables(frame):
    empty_df = frame([], LABELLED_SCHEMA)
    score_col = train(empty_df, empty_df).score()
    assert (values(frame, [], score_col), values(frame, ["any t3xt"], score_col)) == (
        [],
        [0.5],
    )
