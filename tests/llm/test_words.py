import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forumlake.llm.inputs import deduplicate_by_id
from forumlake.llm.words import Words
from tests.llm import plain
from tests.support import collect_sorted_rows

texts = st.lists(st.none() | st.text("aaaaaaab\0é \t\x1c", max_size=60), max_size=6)


@settings(deadline=None)
@given(texts, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_words_are_equal(batch, ngram_size):
    word_lists = [plain.words(text) for text in batch]
    ngrams = [
        tuple(doc_words[start : start + ngram_size])
        for doc_words in word_lists
        for start in range(len(doc_words) - ngram_size + 1)
    ]
    words = Words(pa.array(["sliced off", *batch], pa.string())[1:])
    hashes = words.gram_hashes(ngram_size).values.tolist()
    assert words.counts.tolist() == list(map(len, word_lists))
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_deduplicates_by_id_and_drops_null_ids(spark):
    df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (1, None), (None, "c"), (2, None)], "id long, text string"
    )
    assert collect_sorted_rows(deduplicate_by_id(df, "id")) == [(1, "b"), (2, None)]
