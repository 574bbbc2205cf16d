"""Preparing text and vectors for language-model training.

Toxicity scoring, near-duplicate detection, masking of personal data,
source mixing, sequence packing, chat formatting, sharding, token counts
and exact vector search.  Every operator takes and returns DataFrames;
``queries`` applies them to a folder of tables.
"""
