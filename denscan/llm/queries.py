"""The operators applied to a folder of tables: (spark, tables_dir) -> DataFrame.

Tokenizer files are looked up in the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from denscan.llm import (
    embedding_duplicates,
    fill_in_middle,
    hard_negatives,
    mixing,
    packing,
    personal_data,
    quality_rules,
    sharding,
    simhash,
    token_counts,
    toxicity,
    vector_search,
)
from denscan.sources.points import read_table

SEQUENCE_TOKENS = 2048
SHARDS = 24
TOXIC_SCORE = 0.7
#: Key of the surrogates; whoever publishes the result uses a secret one.
SURROGATE_KEY = "change me"


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 2048 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, tokenizer_path(), SEQUENCE_TOKENS)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents over 24 equal shards by their ids, and where a 25th shard would put them."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit("")).cast("binary")
    records = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded = sharding.assign_shards(records, "doc_id", [1.0] * SHARDS, added=1.0)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document and whether they exceed one sequence."""
    counts = token_counts.prefix_token_counts(read_table(spark, tables_dir, "documents"), tokenizer_path())
    tokens = token_counts.total_tokens(F.col("prefix_tokens"))
    return counts.select("doc_id", "n_bytes", tokens.alias("n_tokens"), (tokens > SEQUENCE_TOKENS).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints of 3-word shingles are at most 3 bits apart."""
    labels = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=3)
    return labels.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of at least 0.98."""
    return embedding_duplicates.vector_duplicates(read_table(spark, tables_dir, "embeddings"), similarity=0.98)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th embedding with all others."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    vectors = vector_search.quantized(embeddings, 256, "vec_id", "embedding")
    return vector_search.highest_products(vectors, vectors.where(F.col("id") % 50 == 0), 5)


def held_out() -> Column:
    """True for the documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    labels = read_table(spark, tables_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    return toxicity.learn(docs.select("doc_id", "text").join(labels, "doc_id"))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with labels learned from two thirds of them."""
    docs = read_table(spark, tables_dir, "documents")
    scores = toxicity.score_toxicity(docs, toxicity_model(spark, tables_dir, docs))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def mask_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return personal_data.replace_personal_data(read_table(spark, tables_dir, "documents"), SURROGATE_KEY)


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the mix takes from every document, with its source's size and target."""
    mix, documents = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, line and symbol counts of every document and whether its quality suffices."""
    rated = quality_rules.rate_quality(read_table(spark, tables_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rated.select("doc_id", *counts, "base_failed", "kept", "class_distance", "word_distance")


def rearrange_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut into lines to fill in its middle, with digests of the result and of the text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(read_table(spark, tables_dir, "documents"))
    restored = fill_in_middle.restored(F.col("output"), F.col("form"))
    return cut.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def hard_negatives_of(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every 50th of the labelled ``embeddings``."""
    labels = embeddings.select(F.col("vec_id").alias("id"), "label")
    vectors = vector_search.quantized(embeddings, 256, "vec_id", "embedding").join(labels, "id")
    return hard_negatives.hard_negatives(vectors, vectors.where(F.col("id") % 50 == 0))
