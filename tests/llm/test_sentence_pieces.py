from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from forumlake.llm import sentence_pieces
from forumlake.llm.arrays import RaggedArray
from forumlake.llm.chunks import ChunkEncoder
from forumlake.llm.inputs import resolve_tokenizer_path
from forumlake.llm.prefix_table import PrefixTable
from forumlake.llm.queries import SENTENCEPIECE_MODEL
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model():
    return resolve_tokenizer_path(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model))


@pytest.fixture(scope="module")
def codec(model):
    return sentence_pieces.SentencePieceCodec(model.read_bytes())


@settings(deadline=None, max_examples=500)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 3)),
    st.text("aabbc", max_size=30),
)
def test_prefix_table_matches_naive_bpe_for_any_scores_and_ties(scores, text):
    tokens = list(text)
    while merges := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(pairwise(tokens))
        if a + b in scores
    ]:
        index = min(merges)[1]
        tokens[index : index + 2] = ["".join(tokens[index : index + 2])]
    assert PrefixTable({"a": 0, "b": 0, **scores}).split(text) == tokens


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.text("    ▁ethainso.=-\n\té漢", max_size=80),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_matches_reference_tokenizer(codec, library, texts):
    assert codec.encode(pa.array(texts)).to_arrow().to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.sampled_from([0, 1, 35, 28705]), max_size=8),
        min_size=1,
        max_size=4,
    )
)
@example([[197, 1, 131], [197, 131]])
def test_decoding_arbitrary_ids_matches_reference_tokenizer(codec, library, id_lists):
    assert codec.decode(
        RaggedArray.from_arrow(pa.array(id_lists, pa.list_(pa.int32())))
    ) == [library.decode(ids) for ids in id_lists]


def test_cache_overflow_does_not_affect_results():
    encoder = ChunkEncoder(
        np.ones((256, 256), bool),
        lambda chunks: [chunk + bytes(3) for chunk in chunks],
        400,
    )
    for text in ("abcdefgh", "hgfxyz", "a"):
        assert encoder(pa.array([text])).values.tolist() == list(text.encode())


def test_handles_edge_case_long_and_duplicate_rows(frame, model, library):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, " ".join(generate_text(1, 50_000))]),
        (99, "twice"),
        (99, "twice"),
    ]
    expected = [
        (doc_id, ids := library.encode(text or ""), library.decode(ids))
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_rows(sentence_pieces.encode_and_decode(frame(rows), model))
        == expected
    )
    decoded_df = sentence_pieces.decode(
        sentence_pieces.encode(frame(rows), model), model
    )
    assert collect_sorted_rows(decoded_df) == [
        (doc_id, text) for doc_id, _, text in expected
    ]


def test_null_and_out_of_range_ids_decode_as_unknown(frame, model):
    encoded_df = frame(
        [(1, None), (2, [None, -1, 10**6])], "doc_id long, ids array<int>"
    )
    assert collect_sorted_rows(sentence_pieces.decode(encoded_df, model)) == [
        (1, ""),
        (2, " ⁇ " * 3),
    ]


def test_empty_table(frame, model):
    assert sentence_pieces.encode_and_decode(frame([]), model).collect() == []
