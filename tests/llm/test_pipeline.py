import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    generate_labelled_comments,
    generate_text,
    generate_comment,
)
from tests.support import collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ORIGINAL = generate_text(1, 200)
PASSAGE = generate_text(2, 60)
# Synthetic test data, including the insults.
INJECTED_DOCUMENTS = {
    1_000: generate_comment(1, ["1d10t", "m o r o n", "loser"]),
    1_001: " ".join(ORIGINAL),
    1_002: " ".join(ORIGINAL),
    1_003: " ".join([*ORIGINAL[:100], "edited", *ORIGINAL[101:]]),
    1_004: " ".join(generate_text(3, 100) + PASSAGE),
    1_005: " ".join(PASSAGE + generate_text(4, 100)),
    1_006: " ".join(PASSAGE[:30]),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    ids, texts, labels = zip(*generate_labelled_comments())
    pq.write_table(pa.table({"doc_id": ids, "toxic": labels}), path / "labels.parquet")
    documents = pa.table(
        {
            "doc_id": [*ids, *INJECTED_DOCUMENTS],
            "text": [*texts, *INJECTED_DOCUMENTS.values()],
        }
    )
    pq.write_table(documents, path / "documents.parquet")
    return str(path)


def run_stages(spark, docs_df, folder, tmp_path):
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        yield docs_df


def test_each_stage_removes_targeted_content_and_keeps_edge_case_rows(
    spark, frame, folder, tmp_path
):
    edge_cases = dict(enumerate([*EDGE_CASE_TEXTS, " ".join(generate_text(5, 30_000))]))
    rows = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in (edge_cases | INJECTED_DOCUMENTS).items()
    ]
    docs_df = frame([*rows, rows[4], (None, "no id", "en", "web", 5)], DOCUMENT_SCHEMA)
    clean_df, deduplicated_df, trimmed_df, packed_df = run_stages(
        spark, docs_df, folder, tmp_path
    )
    assert (
        clean_df.dtypes == deduplicated_df.dtypes == trimmed_df.dtypes == docs_df.dtypes
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        docs_df.filter("NOT doc_id <=> 1000")
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        clean_df.filter("doc_id NOT IN (1002, 1003)").distinct()
    )
    retained_texts = edge_cases | {
        1_001: INJECTED_DOCUMENTS[1_001],
        1_004: INJECTED_DOCUMENTS[1_004],
        1_005: " ".join(generate_text(4, 100)),
    }
    expected = [
        (doc_id, text, text and len(text) or None)
        for doc_id, text in retained_texts.items()
    ]
    assert collect_sorted_rows(trimmed_df, "doc_id", "text", "n_chars") == expected
    assert {row.doc_id for row in packed_df.collect()} == retained_texts.keys()


def test_run_packs_documents_that_pass_all_stages(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    non_toxic_ids = [
        doc_id for doc_id, _, toxic in generate_labelled_comments() if not toxic
    ]
    assert collect_sorted_rows(packed_df, "doc_id") == [
        (doc_id,) for doc_id in (*non_toxic_ids, 1_001, 1_004, 1_005)
    ]


def test_empty_table_passes_every_stage(spark, frame, folder, tmp_path):
    assert [
        df.count()
        for df in run_stages(spark, frame([], DOCUMENT_SCHEMA), folder, tmp_path)
    ] == [0] * 4
