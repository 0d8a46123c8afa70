import random

import pyarrow as pa
import pytest

from forumlake.llm import links
from forumlake.llm.minhash import MinHashLSH, choose_banding, find_jaccard_groups
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text


def get_duplicate_groups(df, **options):
    rows = find_jaccard_groups(df, **options).collect()
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: (row.n_links, row.class_id) for row in rows}


def test_banding_maximizes_rows_per_band_for_target_recall():
    assert choose_banding(0.8, 0.999999, 192) == (35, 5)
    assert choose_banding(0.8, 0.99, 128) == (16, 6)
    with pytest.raises(ValueError):
        choose_banding(0.1, 0.999999, 20)


def test_pairs_at_threshold_collide_at_expected_rate():
    texts = [
        " ".join(generate_text(seed, 104)[:length])
        for seed in range(500)
        for length in (104, 84)
    ]
    buckets = (
        MinHashLSH(5, 0.8, 35, 5)
        .sign(pa.record_batch({"text": texts}))
        .buckets.values.reshape(500, 2, 35)
    )
    collisions = buckets[:, 0] == buckets[:, 1]
    assert (
        collisions.mean() == pytest.approx(0.8**5, abs=0.015)
        and collisions.any(axis=1).all()
    )


def test_large_near_duplicate_group_is_counted_exactly_across_blocks(frame):
    rng, original, word_lists = random.Random(1), generate_text(1, 120), []
    for copy_index in range(260):
        edited_positions = rng.sample(range(120), rng.randrange(4))
        word_lists.append(
            [
                f"edit{copy_index % 150}" if i in edited_positions else word
                for i, word in enumerate(original)
            ]
        )
    chain_words = generate_text(2, 600)
    word_lists += [chain_words[start : start + 100] for start in range(0, 500, 8)]
    rng.shuffle(word_lists)
    texts = {doc_id - 100: " ".join(words) for doc_id, words in enumerate(word_lists)}
    assert get_duplicate_groups(
        frame(texts.items()), block_size=30_000
    ) == plain.jaccard_groups(texts)


def test_near_identical_documents_avoid_all_pairs_comparison(frame, monkeypatch):
    page = generate_text(1, 200)
    original_visits = links._visits
    visit_counts = []
    monkeypatch.setattr(
        links,
        "_visits",
        lambda cells: visit_counts.append(original_visits(cells).count())
        or original_visits(cells),
    )
    texts = [" ".join([*page, f"stamp{i}"]) for i in range(3_000)] + [
        " ".join(page[:170]),
        " ".join(page[:150]),
    ]
    groups = get_duplicate_groups(
        frame(enumerate([*texts, texts[5]])), block_size=20_000
    )
    assert [groups.pop(doc_id) for doc_id in (3_000, 3_001)] == [(3_002, 0), (1, 0)]
    assert set(groups.values()) == {(3_001, 0)} and visit_counts[0] < 3 * len(texts)


def test_handles_threshold_boundary_edge_case_texts_and_duplicate_rows(frame):
    base_words = generate_text(1, 104)
    long_words = generate_text(2, 200_000)
    word_lists = [
        base_words,
        base_words[:84],
        base_words[21:],
        long_words,
        long_words[500:],
    ]
    texts = dict(
        enumerate([*map(" ".join, word_lists), *EDGE_CASE_TEXTS * 2, "two\nwords"])
    )
    groups = get_duplicate_groups(
        frame([*texts.items(), (0, texts[0]), (None, texts[0])])
    )
    assert groups == plain.jaccard_groups(texts)
    assert [groups[doc_id] for doc_id in range(6)] == [
        (1, 0),
        (1, 0),
        (0, 2),
        (1, 3),
        (1, 3),
        (0, 5),
    ]


def test_empty_table(frame):
    assert get_duplicate_groups(frame([])) == {}
