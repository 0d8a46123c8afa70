from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forumlake.llm import packing
from forumlake.llm.inputs import resolve_tokenizer_path
from forumlake.llm.packing_plan import best_fit_decreasing, plan_sequences
from forumlake.llm.queries import PACKING_TOKENIZER
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text

histograms = st.dictionaries(st.integers(1, 40), st.integers(1, 30))


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path(PACKING_TOKENIZER)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(str(vocabulary))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return packing.ByteLevelEncoder(vocabulary.read_text("utf-8"))


@settings(deadline=None)
@given(histograms)
def test_plan_uses_every_piece_once(counts):
    used_counts = Counter()
    for runs, gap, num_sequences in plan_sequences(counts, 40):
        assert (
            num_sequences > 0
            and 0 <= gap == 40 - sum(length * copies for length, copies in runs) < 40
        )
        for length, copies in runs:
            used_counts[length] += copies * num_sequences
    assert used_counts == counts


@settings(deadline=None)
@given(histograms)
def test_histogram_best_fit_matches_naive_best_fit(counts):
    gaps = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        if max(gaps, default=0) < length:
            gaps.append(40)
        gaps[gaps.index(min(gap for gap in gaps if gap >= length))] -= length
    assert [
        pattern.gap
        for pattern in best_fit_decreasing(counts, 40)
        for _ in range(pattern.sequences)
    ] == sorted(gaps)


@pytest.mark.parametrize("lengths", [(40, 30, 30), (34, 22, 22, 22)])
def test_exact_fit_patterns_outperform_best_fit_at_scale(lengths):
    counts = {length: copies * 10**12 for length, copies in Counter(lengths).items()}
    assert sum(pattern.sequences for pattern in plan_sequences(counts, 100)) == 10**12
    assert (
        sum(pattern.sequences for pattern in best_fit_decreasing(counts, 100))
        > 1.1 * 10**12
    )


@settings(deadline=None, max_examples=500)
@given(
    st.text()
    | st.lists(
        st.sampled_from([*"   \n\t\x1c\x85\xa0 　'stl.1éà漢", "<|endoftext|>"])
    ).map("".join)
)
def test_chunked_encoding_matches_reference_tokenizer(encoder, library, text):
    assert (
        encoder.encode(pa.array([text])).values.tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def test_sequences_preserve_all_tokens_of_edge_case_long_and_duplicate_rows(
    frame, vocabulary, library, tiny_slices
):
    boundary_texts = [" a" * length for length in (62, 63, 64, 127)]
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *boundary_texts, " ".join(generate_text(1, 5_000))]
        ),
        (None, "no id"),
        *[(99, "same")] * 300,
    ]
    expected = Counter()
    for doc_id, text in rows:
        ids = (*library.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, ids[max(end - 64, 0) : end]) for end in range(len(ids), 0, -64)
        )
    actual = Counter()
    for sequence in packing.assemble_sequences(
        packing.pack_pieces(packing.tokenize_and_split(frame(rows), vocabulary, 64), 64)
    ).collect():
        *pieces, remainder = np.split(
            np.frombuffer(sequence.ids, "<u4"), np.cumsum(sequence.lengths)
        )
        assert sum(sequence.lengths) <= 64 and not len(remainder)
        actual.update(zip(sequence.doc_ids, map(tuple, pieces)))
    assert actual == expected


def test_rejects_piece_longer_than_sequence_length(frame):
    with pytest.raises(ValueError):
        packing.pack_pieces(
            frame([(1, 0, 65)], "doc_id long, piece int, length long"), 64
        )


def test_empty_table(frame, vocabulary):
    assert packing.compute_packing_layout(frame([]), vocabulary).collect() == []
