"""Every operator on a table without rows, and on one whose other columns have names that operators use themselves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from denscan.llm import embedding_duplicates, fill_in_middle, mixing, packing, personal_data, quality_rules, sharding, simhash, token_counts, toxicity, vector_search

TEXT = "doc_id long, text string, source string, lang string"
#: Made-up rows: repeated, null, empty and one-word texts.
ROWS = [(i, t, s, "en") for i, (t, s) in enumerate([
    ("Mrs Ada Lin wrote to ada@lin.example about it", "a"), ("Mrs Ada Lin wrote to ada@lin.example about it", "b"),
    (None, None), ("", "a"), ("word", "b"), ("you are a fool\nand a liar\n", None),
])]
TAKEN = ["id", "size", "words", "n", "w", "block", "piece", "start", "length", "ids", "offset", "shard", "slot", "score", "label",
         "target", "taken", "fingerprint", "component_id", "component", "part", "tokens", "kept", "form", "output", "key", "value", "pos", "col"]


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(docs):
    labelled = docs.sparkSession.createDataFrame([(100 + i, t, i % 2) for i, t in enumerate(["nice day", "you fool"] * 4)], "doc_id long, text string, toxic int")
    return toxicity.score_toxicity(docs, toxicity.learn(labelled)).select("doc_id", F.round("score", 9))


TEXT_OPERATORS = {
    "mixing": lambda d: mixing.mixed_texts(d, mixing.mix_sources(d)[0]).select("doc_id", "text"),
    "toxicity": toxicity_scores,
    "packing": lambda d: packing.pack_documents(d, tokenizer(), 512).select("doc_id", "piece", "length", "ids_crc32"),
    "sharding": lambda d: sharding.assign_shards(d, "doc_id", [1.0] * 3, added=1.0).select("doc_id", "shard", "grown_shard"),
    "token_counts": lambda d: token_counts.prefix_token_counts(d, tokenizer()).select("doc_id", "n_bytes", "prefix_tokens"),
    "personal_data": lambda d: personal_data.replace_personal_data(d, "key").select("doc_id", "text"),
    "simhash": lambda d: simhash.near_duplicates(d, shingle_words=3, radius=3).select("doc_id", "fingerprint", "component_id"),
    "quality_rules": lambda d: quality_rules.rate_quality(d).select("doc_id", "n_words", "base_failed", "kept"),
    "fill_in_middle": lambda d: fill_in_middle.fill_in_middle(d).select("doc_id", "form", "output"),
}


@pytest.mark.parametrize("name", TEXT_OPERATORS)
def test_text_operators_on_no_rows_and_on_clashing_names(spark, name):
    operator = TEXT_OPERATORS[name]
    docs = spark.createDataFrame(ROWS, TEXT)
    assert operator(docs.where("doc_id < 0")).collect() == []
    crowded = docs.select("*", *[F.lit(7).alias(c) for c in TAKEN])
    plain, same = (sorted(map(repr, operator(d).collect())) for d in (docs, crowded))
    assert plain == same and plain


VECTOR_OPERATORS = {
    "embedding_duplicates": lambda v: embedding_duplicates.vector_duplicates(v, similarity=0.98),
    "vector_search": lambda v: (lambda q: vector_search.highest_products(q, q, 2))(vector_search.quantized(v, 256, "vec_id", "embedding")),
}


@pytest.mark.parametrize("name", VECTOR_OPERATORS)
def test_vector_operators_on_no_rows_and_on_clashing_names(spark, name):
    rows = [(i, [1.0, i / 9.0, 0.5] if i else None, i % 2) for i in range(9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert VECTOR_OPERATORS[name](vectors.where("vec_id < 0")).collect() == []
    crowded = vectors.select("*", *[F.lit(7).alias(c) for c in TAKEN if c != "label"])
    plain, same = (sorted(map(repr, VECTOR_OPERATORS[name](v).collect())) for v in (vectors, crowded))
    assert plain == same and plain
