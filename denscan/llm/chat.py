"""Conversations as training text with a loss mask on the assistant's words.

A conversation is rendered whole and encoded once, with the characters each
token covers.  The mask follows from the characters of the assistant's turns:
binary search finds the first and last token of each.  Turn marks are special
tokens of their own, so no token reaches from a mark into a text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    """Without ``<|``, so that no text can hold a mark: one more backslash inside."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The text of a conversation and where the assistant's texts start and end."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant" and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``render`` was given."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(formatted)]


@lru_cache(maxsize=2)
def chat_tokenizer(path: str) -> Tokenizer:
    """The byte-level tokenizer of ``path`` with a token for each mark."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def loss_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """True for the tokens that lie in one of the sorted spans."""
    first = np.searchsorted(offsets[:, 1], spans[:, 0], "right")
    after = np.searchsorted(offsets[:, 0], spans[:, 1], "left")
    change = np.zeros(len(offsets) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, after, -1)
    return np.cumsum(change[:-1]) > 0


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id``, ``formatted``, ``ids``, ``loss`` (whether a token
    counts for the loss) and ``starts`` and ``ends`` (the characters of each
    token).  Turns follow ``turn``, then role and text, null first; a null
    role or text is empty and repeated rows are turns of their own.
    """
    ordered = F.array_sort(F.collect_list(F.struct(F.coalesce("turn", F.lit(-(2**63))), "role", "text")))
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    whole = turns.select("conv_id", "turn", role, text).groupBy("conv_id").agg(ordered.alias("turns"))
    schema = StructType([turns.schema["conv_id"]])
    schema = StructType.fromDDL(
        f"{schema.toDDL()}, formatted string, ids array<int>, loss array<boolean>, starts array<int>, ends array<int>"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_tokenizer(tokenizer)
        for batch in batches:
            conversations = batch.column(1).to_pylist()
            rendered = [render([(turn["role"], turn["text"]) for turn in turns]) for turns in conversations]
            for low in range(0, len(rendered), 64):
                part = rendered[low : low + 64]
                encoded = encoder.encode_batch([text for text, _ in part], add_special_tokens=False)
                offsets = [np.array(e.offsets, np.int32).reshape(-1, 2) for e in encoded]
                loss = [loss_tokens(token, spans) for token, (_, spans) in zip(offsets, part)]
                bounds = np.cumsum([0, *map(len, offsets)], dtype=np.int32)
                lists = [np.concatenate([np.array(e.ids, np.int32) for e in encoded]), np.concatenate(loss)]
                lists += [np.concatenate(offsets)[:, 0], np.concatenate(offsets)[:, 1]]
                columns = [batch.column(0).slice(low, len(part)), pa.array([text for text, _ in part])]
                columns += [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in lists]
                yield pa.record_batch(columns, names=schema.names)

    return whole.mapInArrow(run, schema)


def loss_text(formatted: str, spans: list[tuple[int, int]]) -> str:
    """The characters that tokens cover, each once, as they were before escaping.

    Tokens can share a character, when they hold parts of its bytes.
    """
    parts, done = [], 0
    for start, end in spans:
        if parts and start > done:
            parts.append(END)  # another turn: escapes don't join across
        parts.append(formatted[max(start, done) : end])
        done = max(done, end)
    return "".join(map(unescape, "".join(parts).split(END)))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text and mask.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline,
    text, newline for each turn), ``loss_chars`` and ``loss_sha256`` (of the
    text under the mask) and ``formatted_chars``.
    """
    key = StructType([formatted.schema["conv_id"]]).toDDL()
    schema = f"{key}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, loss, starts, ends in zip(*(batch.column(i).to_pylist() for i in range(1, 5))):
                turns = parse(text)
                learned = loss_text(text, [(a, b) for a, b, counts in zip(starts, ends, loss) if counts])
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((len(turns), sha(said), len(learned), sha(learned), len(text)))
            columns = [pa.array(x) for x in zip(*rows)] if rows else []
            if rows:
                yield pa.record_batch([batch.column(0), *columns], names=names)

    return formatted.select("conv_id", "formatted", "loss", "starts", "ends").mapInArrow(run, schema)
