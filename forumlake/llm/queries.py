"""Queries that run each corpus operator with production settings over a full table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm import (
    cross_polytope,
    language_model,
    maxscore,
    minhash,
    packing,
    sentence_pieces,
    sharding,
    substrings,
    toxicity,
    urls,
)
from forumlake.llm.inputs import (
    in_fold,
    read_table,
    resolve_tokenizer_path,
    sanitized_text,
)

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
# (number of folds, fold held out from training) for each model.
LANGUAGE_MODEL_HOLDOUT = 7, 2
TOXICITY_HOLDOUT = 3, 1
NUM_SHARDS = 16
URL_RULES = (
    urls.ListedRule(urls.ALLOW, "com", "/"),
    urls.ListedRule(urls.BLOCK, "example.com", "/en/"),
    urls.ListedRule(urls.ALLOW, "www.example.com", "/en/"),
    urls.ListedRule(urls.BLOCK, "net", "/es/"),
    urls.ListedRule(urls.BLOCK, "net", "/fr/"),
)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word spans seen earlier in the corpus, returning word counts and a digest of the remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(sanitized_text(), r"[\t-\r ]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings that share a label and have a cosine similarity of at least 0.98."""
    return cross_polytope.find_near_duplicate_groups(
        read_table(spark, folder, "embeddings")
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page with ``URL_RULES``, falling back to association rules mined from their verdicts."""
    classified = urls.filter_urls(read_table(spark, folder, "pages"), URL_RULES)
    return classified.withColumn("mined_tokens", F.array_join("mined_tokens", " "))


def sentencepiece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its SentencePiece ids and decoded text."""
    model_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL, tokenizer_dir)
    return sentence_pieces.encode_and_decode(
        read_table(spark, folder, "documents"), model_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's sequence and offset."""
    return packing.compute_packing_layout(
        read_table(spark, folder, "documents"),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )


def maxent_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on six of seven corpus folds."""
    documents = read_table(spark, folder, "documents")
    is_held_out = in_fold("doc_id", *LANGUAGE_MODEL_HOLDOUT)
    scored = language_model.score(
        documents, language_model.train(documents.filter(~is_held_out))
    )
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), *scored.drop("doc_id").columns
    )


def rendezvous_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot across 16 equally weighted shards, and its shard after adding a 17th."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(records, "doc_id", [1] * NUM_SHARDS)
    return sharded.withColumn(
        "grown_shard",
        sharding.rendezvous_shard(F.col("doc_id"), [1] * (NUM_SHARDS + 1)),
    )


def maxscore_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 matches among all embeddings for each embedding whose id is divisible by 100."""
    vectors = maxscore.quantize(read_table(spark, folder, "embeddings"))
    return maxscore.search_top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the folder's documents, excluding the labels in the held-out fold (one of three)."""
    train_labels = read_table(spark, folder, "labels").filter(
        ~in_fold("doc_id", *TOXICITY_HOLDOUT)
    )
    return toxicity.train(read_table(spark, folder, "documents"), train_labels)


def toxicity_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    is_held_out = in_fold("doc_id", *TOXICITY_HOLDOUT)
    score = toxicity_model(spark, folder).score()
    scored = read_table(spark, folder, "documents").select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose sets of five-word shingles have a Jaccard similarity of at least 0.8."""
    return minhash.find_jaccard_groups(read_table(spark, folder, "documents"))
