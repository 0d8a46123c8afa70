"""End-to-end tests of the built-in corpus queries against brute-force implementations and reference tokenizers."""

import math
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forumlake.llm import queries
from forumlake.llm.inputs import resolve_tokenizer_path
from tests.llm import plain
from tests.support import collect_sorted_rows


def digest(text):
    return sha256(text.encode()).hexdigest()


def read_table_rows(folder, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def test_substring_dedup(spark, corpus, corpus_texts):
    expected = [
        (
            doc_id,
            n_words := len(plain.words(corpus_texts[doc_id])),
            n_words - len(retained_words),
            digest(" ".join(retained_words)),
        )
        for doc_id, retained_words in plain.remove_duplicate_windows(
            corpus_texts, 20
        ).items()
    ]
    assert collect_sorted_rows(queries.substring_dedup(spark, corpus)) == expected


def test_null_text_is_hashed_as_empty_string(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1, 2, 3], "text": [None, "", "\ta \n b\xa0 "]}),
        tmp_path / "documents.parquet",
    )
    folder, empty_digest = str(tmp_path), digest("")
    deduplicated = collect_sorted_rows(queries.substring_dedup(spark, folder))
    assert deduplicated == [
        (1, 0, 0, empty_digest),
        (2, 0, 0, empty_digest),
        (3, 2, 0, digest("a b\xa0")),
    ]
    assert collect_sorted_rows(queries.sentencepiece_round_trip(spark, folder))[0] == (
        1,
        0,
        empty_digest,
        empty_digest,
    )
    assert collect_sorted_rows(queries.rendezvous_sharding(spark, folder))[0][:3] == (
        1,
        1,
        0,
    )


def test_embedding_near_dedup(spark, corpus):
    groups = plain.cosine_groups(read_table_rows(corpus, "embeddings"))
    expected = sorted(
        (vec_id, n_links, group_id, vec_id == group_id)
        for vec_id, (n_links, group_id) in groups.items()
    )
    assert collect_sorted_rows(queries.embedding_near_dedup(spark, corpus)) == expected


def test_url_filter(spark, corpus):
    classified_rows = queries.url_filter(spark, corpus).collect()
    assert sorted(row.page_id for row in classified_rows) == sorted(
        row[0] for row in read_table_rows(corpus, "pages")
    )
    assert {row.verdict for row in classified_rows if row.mined_tokens} == {
        "allow",
        "block",
    }


def test_sentencepiece_round_trip(spark, corpus, corpus_texts):
    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path("piece_bpe_32k.model"))
    )
    expected = [
        (
            doc_id,
            len(ids),
            digest(",".join(map(str, ids))),
            digest(tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(
            corpus_texts, tokenizer.encode(list(corpus_texts.values()))
        )
    ]
    assert collect_sorted_rows(
        queries.sentencepiece_round_trip(spark, corpus)
    ) == sorted(expected)


def test_best_fit_packing(spark, corpus, corpus_texts):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in corpus_texts.items()
    }
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    pieces = queries.best_fit_packing(spark, corpus).collect()
    for piece in sorted(pieces):
        assert piece.start == doc_lengths[piece.doc_id] and (
            piece.piece == 0 or piece.length == 2048
        )
        doc_lengths[piece.doc_id] += piece.length
        assert piece.ids_crc32 == zlib.crc32(
            np.array(
                ids_by_doc[piece.doc_id][piece.start : doc_lengths[piece.doc_id]], "<u4"
            )
        )
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= 2048 and len(
        sequence_lengths
    ) <= 1.01 * math.ceil(sum(doc_lengths.values()) / 2048)


def test_rendezvous_sharding(spark, corpus, corpus_texts):
    assignments = queries.rendezvous_sharding(spark, corpus).collect()
    encoded_texts = {doc_id: text.encode() for doc_id, text in corpus_texts.items()}
    expected = [
        (key, len(data) + 1, zlib.crc32(data), "key")
        for key, data in sorted(encoded_texts.items())
    ]
    assert sorted(row[:4] for row in assignments) == expected
    assert all(row.grown_shard in (row.shard, 16) for row in assignments)
    for shard in range(16):
        slots = sorted(row.slot for row in assignments if row.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > len(assignments) / 32


def test_maxscore_search(spark, corpus):
    vectors = {
        vec_id: {dim: math.floor(1024 * x) for dim, x in enumerate(vector)}
        for vec_id, vector, _ in read_table_rows(corpus, "embeddings")
    }
    expected = plain.top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    assert collect_sorted_rows(queries.maxscore_search(spark, corpus)) == expected


def test_ngram_jaccard_join(spark, corpus, corpus_texts):
    groups = plain.jaccard_groups(corpus_texts)
    expected = sorted(
        (doc_id, group_id, n_links, doc_id == group_id)
        for doc_id, (n_links, group_id) in groups.items()
    )
    assert collect_sorted_rows(queries.ngram_jaccard_join(spark, corpus)) == expected


def test_maxent_scoring(spark, corpus, corpus_texts):
    scored_rows = sorted(queries.maxent_scoring(spark, corpus).collect())
    assert [row.held_out for row in scored_rows] == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in sorted(corpus_texts)
    ]
    unigram_model = plain.UnigramModel(
        corpus_texts[row.doc_id] for row in scored_rows if not row.held_out
    )
    for row in scored_rows:
        assert row[2:6] == pytest.approx(
            unigram_model.describe(corpus_texts[row.doc_id]), rel=1e-12
        )
    held_out_rows = [row for row in scored_rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.15 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_toxicity_scoring(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = {doc_id: toxic for doc_id, _, toxic in read_table_rows(folder, "labels")}
    scored_rows = queries.toxicity_scoring(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scored_rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.88 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.005 * confusion_matrix[0, 0]
