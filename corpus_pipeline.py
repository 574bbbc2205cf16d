"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that
the one before it kept.  All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from denscan.llm import mixing, packing, personal_data, queries, simhash, toxicity
from denscan.session import materialize
from denscan.sources.points import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that score as toxic."""
    model = queries.toxicity_model(spark, tables_dir, docs)
    return toxicity.without_toxic(docs, model, queries.TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return simhash.first_of_each(docs, simhash.near_duplicates(docs, shingle_words=3, radius=3))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets."""
    return personal_data.replace_personal_data(docs, queries.SURROGATE_KEY)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take from every source its share of words; a document may be taken in part or repeatedly."""
    mix, _ = mixing.mix_sources(docs)
    return mixing.mixed_texts(docs, mix)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of fixed length."""
    return packing.pack_documents(docs, queries.tokenizer_path(), queries.SEQUENCE_TOKENS, ids=True)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
