"""Exact token counts at the prefixes of a text.

The count of a prefix is that of the prefix one word shorter plus the tokens
of its last word, so one pass over a text counts all of its prefixes.  The
stored counts then say how long a text is, what a cut at any word costs and
how many words fit a budget, without encoding anything again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from denscan.llm.tokens import portions, word_ids


def prefix_token_counts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``prefix_tokens`` of every text.

    ``prefix_tokens[k]`` is the exact token count of the text up to the end
    of its word k; words are runs without ASCII white space.  ``tokenizer``
    is the path of a tokenizer file that drops white space.  Empty and null
    texts have no prefixes and 0 bytes; repeated rows are counted each.
    """
    schema = StructType([docs.schema[key]])
    schema = schema.add("prefix_tokens", ArrayType(IntegerType())).add("n_bytes", "long")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_ids(tokenizer)
        for part in chain.from_iterable(portions(batch, 1) for batch in batches):
            words, slots = cache.look_up(part.column(1))
            ends = np.concatenate([[0], np.cumsum(words)])
            total = np.concatenate([[0], np.cumsum(cache.sizes[slots])])
            prefixes = total[1:] - np.repeat(total[ends[:-1]], words)
            lists = pa.ListArray.from_arrays(ends.astype(np.int32), prefixes.astype(np.int32))
            yield pa.record_batch([part.column(0), lists, part.column(2)], names=[key, "prefix_tokens", "n_bytes"])

    rows = docs.select(key, text, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, schema)


def total_tokens(prefix_tokens: Column) -> Column:
    """Tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def tokens_of_first(prefix_tokens: Column, words: int) -> Column:
    """Tokens left when the text is cut after so many words."""
    return F.when(F.size(prefix_tokens) <= words, total_tokens(prefix_tokens)).otherwise(
        F.try_element_at(prefix_tokens, F.lit(words)).cast("long") if words else F.lit(0)
    )


def words_within(prefix_tokens: Column, budget: int) -> Column:
    """The most leading words whose tokens fit the budget."""
    return F.size(F.filter(prefix_tokens, lambda tokens: tokens <= budget))
