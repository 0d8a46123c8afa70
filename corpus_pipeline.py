"""Filter toxic text, remove near-duplicates and duplicate substrings, then pack documents into training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve their input
columns, including any extra ones, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm import minhash, packing, substrings, toxicity
from forumlake.llm.inputs import deduplicate_by_id, read_table, resolve_tokenizer_path
from forumlake.llm.queries import PACKING_TOKENIZER, toxicity_model
from forumlake.sources.scratch import materialize, release_materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic from their text alone, using a model of the labelled documents in ``sf_dir``."""
    return docs.filter(toxicity_model(spark, sf_dir).score() < toxicity.THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group.

    Texts with no words are ungrouped and kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_id(docs, "doc_id")
    return docs.join(
        minhash.find_jaccard_groups(docs).filter(~F.col("kept")), "doc_id", "left_anti"
    ).to(docs.schema)


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that duplicate earlier text, and update ``n_chars``.

    Documents with all their words removed are dropped; documents that had no words are left unchanged.
    """
    is_changed = F.col("n_removed") > 0
    cleaned = substrings.remove_duplicate_substrings(docs).filter(
        ~is_changed | (F.col("n_removed") < F.col("n_words"))
    )
    updates = {
        "text": F.col("text"),
        "n_chars": F.when(is_changed, F.length("text")).otherwise(
            F.col("rest.n_chars")
        ),
    }
    return cleaned.select(
        *[updates.get(name, F.col("rest")[name]).alias(name) for name in docs.columns]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a 2,048-token sequence. Null or empty text becomes a single EOS token."""
    return packing.compute_packing_layout(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        stage_output = materialize(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = stage_output
    return docs
