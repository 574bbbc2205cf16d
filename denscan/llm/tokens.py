"""Token ids of whole texts through a cache of their words.

A byte-pair tokenizer that drops white space encodes every word on its own,
so the ids of a text are the ids of its words, one after the other.  Each
distinct word is encoded once by the library and then looked up, which is
several times faster than encoding running text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Words kept per worker; a full cache starts anew before the next texts.
CACHE_WORDS = 1_000_000
#: Bytes of text whose words are looked up together.
TOGETHER = 1 << 22

#: Precomposed Latin letters, which need no normalising beyond lower case.
LETTERS = "[A-Za-zÀ-ÖØ-öø-ÿ]+"
#: ASCII punctuation.
MARKS = "[!-/:-@\\[-`{-~]*"


def gather(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """So many ids from each start, one run after the other."""
    before = np.cumsum(sizes) - sizes
    return ids[np.repeat(starts - before, sizes) + np.arange(sizes.sum())]


def strings(words: pa.Array) -> list[str]:
    """The words as Python strings, made all at once, which is faster than one by one."""
    return words.to_numpy(zero_copy_only=False).tolist()


class WordIds:
    """The ids of all words met so far: ``sizes[slot]`` ids from ``starts[slot]`` in ``ids``."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.whole = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.whole.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(" ", "removed"), byte_level])
        vocabulary = self.whole.get_vocab()
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.clear()

    def clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.empty(0, np.uint32)
        self.starts = self.sizes = np.empty(0, np.int64)

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of words of each text, and the slots of all words.

        Words are runs without ASCII white space.  Other white space may split
        a word further, which the tokenizer does by itself.  Slots hold until
        the next call.
        """
        trimmed = pc.ascii_trim_whitespace(texts)
        words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
        coded = words.flatten().dictionary_encode()
        counts = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        return counts, self._slots_of(coded.dictionary)[coded.indices.to_numpy()]

    def _slots_of(self, words: pa.Array) -> np.ndarray:
        if len(self.slots) > CACHE_WORDS:
            self.clear()
        names = strings(words)
        slots = np.fromiter(map(self.slots.get, names, repeat(-1)), np.int64, len(names))
        new = slots < 0
        if new.any():
            plain = pc.match_substring_regex(words, f"^{LETTERS}{MARKS}$").to_numpy(zero_copy_only=False)
            for chosen, encode in ((new & plain, self._encode_plain), (new & ~plain, self._encode_other)):
                slots[chosen] = np.arange(len(self.sizes), len(self.sizes) + chosen.sum())
                self._add(*encode(words.filter(pa.array(chosen))))
            self.slots.update(zip(compress(names, new.tolist()), slots[new].tolist()))
        return slots

    def _add(self, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, ids])

    def _encode_other(self, words: pa.Array, letters: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words, and how many each has."""
        tokenizer = self.letters if letters else self.whole
        each = [e.ids for e in tokenizer.encode_batch_fast(strings(words), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(each), np.uint32), np.fromiter(map(len, each), np.int64, len(each))

    def _encode_letters(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of small letters: as one text, cut after the tokens that end a word."""
        text = " ".join(strings(words))
        ids = np.array(self.letters.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words) or len(ends) and ends[-1] != len(ids):
            return self._encode_other(words, letters=True)
        return ids, np.diff(ends, prepend=0)

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for letters with punctuation after them, which are encoded apart."""
        stems = pc.utf8_lower(pc.replace_substring_regex(words, f"{MARKS}$", "")).dictionary_encode()
        marks = pc.replace_substring_regex(words, f"^{LETTERS}", "").dictionary_encode()
        stem_ids, stem_sizes = self._encode_letters(stems.dictionary)
        mark_ids, mark_sizes = self._encode_other(marks.dictionary)
        stem, mark = stems.indices.to_numpy(), marks.indices.to_numpy() + len(stem_sizes)
        sizes = np.concatenate([stem_sizes, mark_sizes])
        parts = np.stack([stem, mark], axis=1)
        ids = gather(np.concatenate([stem_ids, mark_ids]), (np.cumsum(sizes) - sizes)[parts.ravel()], sizes[parts.ravel()])
        return ids, sizes[parts].sum(axis=1)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The cache of this worker for a tokenizer file."""
    return WordIds(path)


def portions(batch: pa.RecordBatch, text: int = 0) -> Iterator[pa.RecordBatch]:
    """A batch in parts of at most ``TOGETHER`` bytes of text, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    low = 0
    while low < len(ends):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + TOGETHER, "right")))
        yield batch.slice(low, high - low)
        low = high
