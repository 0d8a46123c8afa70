import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forumlake.llm.substrings import remove_duplicate_substrings
from forumlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text


def longest_matching_suffix_length(text, haystack):
    return max(
        size for size in range(len(text) + 1) if text[len(text) - size :] in haystack
    )


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=15), max_size=5), st.text("abcd", max_size=20))
def test_automaton_computes_matching_statistics(passages, query):
    automaton, indexed_text = SuffixAutomaton(), ""
    for passage in passages:
        expected = [
            longest_matching_suffix_length(
                passage[: end + 1], indexed_text + passage[:end]
            )
            for end in range(len(passage))
        ]
        assert automaton.add(passage) == expected
        indexed_text += passage + "|"
    expected = [
        longest_matching_suffix_length(query[: end + 1], indexed_text)
        for end in range(len(query))
    ]
    assert (
        SuffixAutomaton.from_bytes(automaton.to_bytes()).matching_statistics(query)
        == expected
    )


def assert_equals_brute_force(frame, texts, window_size, **options):
    rows_by_id = {
        row.doc_id: row
        for row in remove_duplicate_substrings(
            frame(texts.items()), window_size, **options
        ).collect()
    }
    assert {
        doc_id: plain.words(row.text) for doc_id, row in rows_by_id.items()
    } == plain.remove_duplicate_windows(texts, window_size)
    for doc_id, row in rows_by_id.items():
        assert row.n_words - row.n_removed == len(plain.words(row.text))
        assert row.n_removed == sum(end - start for start, end in row.spans)
        assert row.n_removed or row.text == texts[doc_id]
    return rows_by_id


@pytest.mark.parametrize("broadcast_bytes", [0, 5_000])
def test_dense_overlaps_across_many_shards(frame, broadcast_bytes):
    rng = random.Random(broadcast_bytes)
    texts = {
        rng.randrange(-(2**63), 2**63): " ".join(
            rng.choices("abc", k=rng.randrange(60))
        )
        for _ in range(150)
    }
    assert_equals_brute_force(
        frame, texts, 8, anchor_words=4, shard_words=60, broadcast_bytes=broadcast_bytes
    )


def test_handles_edge_case_long_and_duplicate_texts(frame):
    shared_words = generate_text(1, 60)
    long_words = generate_text(2, 150_000)
    word_lists = [
        shared_words,
        [*generate_text(3, 5), *shared_words[:19], *generate_text(4, 5)],
        [*generate_text(5, 5), *shared_words[30:50], *generate_text(6, 5)],
        ["echo"] * 3_000,
        long_words + long_words[70_000:70_100],
        *[
            [*generate_text(seed, 10), *shared_words, *generate_text(-seed, 3)]
            for seed in range(10, 300)
        ],
    ]
    texts = dict(
        enumerate(
            [
                *map(" ".join, word_lists),
                "first\n" + "\t \n".join(shared_words) + "\n\nlast",
                *EDGE_CASE_TEXTS * 2,
            ]
        )
    )
    rows_by_id = assert_equals_brute_force(
        frame, texts, 20, shard_words=1_000, broadcast_bytes=0
    )
    assert [rows_by_id[doc_id].n_removed for doc_id in range(5)] == [
        0,
        0,
        20,
        2_999,
        100,
    ]
    assert rows_by_id[len(word_lists)].text == "first\nlast"


def test_duplicate_rows_are_treated_as_one_document(frame):
    text = " ".join(generate_text(1, 30))
    (row,) = remove_duplicate_substrings(
        frame([(1, text), (1, text), (None, text)])
    ).collect()
    assert (row.doc_id, row.text, row.rest.spans) == (1, text, "extra")


def test_empty_table(frame):
    assert remove_duplicate_substrings(frame([])).collect() == []
