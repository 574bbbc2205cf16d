"""Near-duplicate texts by SimHash fingerprints a few bits apart.

Fingerprints are compared bit-sliced.  64 of them make a lane: word b of a
lane holds bit b of each.  One exclusive-or then updates 64 distances, which
are counted in carry-save bits, and a lane is left as soon as all of its
fingerprints are too far away.

Candidates need no sampling: at most r differing bits touch at most r of the
r + 3 parts of a fingerprint, so two fingerprints within the radius agree in
three whole parts.  Every choice of three parts is one way to group them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from denscan.llm.blocks import compare_blocks, unite
from denscan.operators.components import connected_components
from denscan.session import materialize

SEED = 42
BITS = 64
#: Parts two fingerprints within the radius agree in.
AGREE = 3
#: Bit planes between two looks at which lanes are still near.
PLANES = 8
#: Comparisons of a fingerprint with a lane that are held at once.
HELD = 1 << 17


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, repeats included.

    Words are runs without ASCII white space, A-Z lower-cased; a text with
    fewer words than a shingle is one shingle.  A bit is 1 if it is set in
    over half of the shingles' hashes.  A text without words has 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ahead = [words[i:] for i in range(min(shingle_words, len(words)))]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(shingle), SEED) for shingle in zip(*ahead)], "<u8")
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (64 bits as a signed long) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], names=[key, "fingerprint"])

    return docs.select(key, text).mapInArrow(run, StructType([docs.schema[key]]).add("fingerprint", "long"))


def part_masks(radius: int) -> list[int]:
    """A mask for every choice of ``AGREE`` of the ``radius + AGREE`` parts."""
    edges = np.linspace(0, BITS, radius + AGREE + 1).round().astype(int).tolist()
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = np.array([sum(chosen) for chosen in combinations(parts, AGREE)], np.uint64)
    return masks.view(np.int64).tolist()


def near_pairs(prints: np.ndarray, starts: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group whose fingerprints differ in at most ``radius`` bits.

    ``starts`` holds the groups' first rows and the end.  Each pair comes in
    both orders, in portions of bounded size.
    """
    sizes = np.diff(starts)
    lanes = -(-sizes // BITS)
    first = np.cumsum(lanes) - lanes
    group = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(starts[0], starts[-1]) - starts[group]
    slot = first[group] * BITS + place  # of each row among all lanes
    row_at = np.full(lanes.sum() * BITS, -1)
    row_at[slot] = np.arange(len(prints))
    bits = np.zeros((len(row_at), BITS), np.uint8)
    bits[slot] = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    turned = np.ascontiguousarray(bits.reshape(-1, BITS, BITS).transpose(2, 0, 1))
    planes = np.packbits(turned, axis=2, bitorder="little").view("<u8")[:, :, 0]  # bit, lane
    unused = ~np.packbits((row_at >= 0).reshape(-1, BITS), axis=1, bitorder="little").view("<u8")[:, 0]

    many = lanes[group]
    ends = np.cumsum(many)
    low = 0
    while low < len(prints):  # rows low to high meet all lanes of their groups
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + HELD, "right")))
        n = many[low:high]
        row = np.repeat(np.arange(low, high), n)
        lane = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[group[row]]
        yield from _near_lanes(prints, planes, unused, row_at, row, lane, radius)
        low = high


def _near_lanes(prints, planes, unused, row_at, row, lane, radius) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ones = np.uint64(2**64 - 1)
    counters = (radius + 1).bit_length() if (radius + 1) & radius else radius.bit_length()
    ahead = (1 << counters) - radius - 1  # counting from here, a carry out means over the radius
    count = [np.full(len(row), ones if ahead >> i & 1 else np.uint64(0)) for i in range(counters)]
    far = unused[lane]
    for bit in range(BITS):
        own = (prints[row] >> np.uint64(bit)) & np.uint64(1)
        carry = planes[bit][lane] ^ (np.uint64(0) - own)
        for i in range(counters):
            count[i], carry = count[i] ^ carry, count[i] & carry
        far |= carry
        if bit % PLANES == PLANES - 1:
            near = far != ones
            row, lane, far, count = row[near], lane[near], far[near], [c[near] for c in count]
            if not len(row):
                return
    hit, inside = np.nonzero(np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    one, other = row[hit], row_at[lane[hit] * BITS + inside]
    yield one[one != other], other[one != other]


def linked_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """Edges that join all fingerprints within ``radius`` bits.

    ``prints`` has distinct ``fingerprint`` values with an ``id``.  Returns
    ``src`` and ``dst``, ids of one component; each id is joined to the first
    of its component in a block instead of to every near one.
    """
    masks = F.array(*[F.lit(mask) for mask in part_masks(radius)])
    rows = prints.select("id", "fingerprint", F.posexplode(masks).alias("way", "mask")).select(
        "id", "fingerprint", "way", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("parts")
    )

    def run(table: pa.Table, starts: np.ndarray) -> Iterator[pa.RecordBatch]:
        several = np.diff(starts) > 1
        if not several.any():
            return
        keep = np.repeat(several, np.diff(starts))
        ids, values = (table.column(c).to_numpy()[keep] for c in ("id", "fingerprint"))
        starts = np.concatenate([[0], np.cumsum(np.diff(starts)[several])])
        root = np.arange(len(ids))
        for one, other in near_pairs(values.view(np.uint64), starts, radius):
            unite(root, one, other)
        moved = root != np.arange(len(ids))
        yield pa.record_batch([pa.array(ids[moved]), pa.array(ids[root[moved]])], names=["src", "dst"])

    return compare_blocks(rows, None, ["way", "parts"], "fingerprint", run, "src long, dst long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``fingerprint`` (signed long) and ``component_id`` of every document.

    Fingerprints at most ``radius`` bits apart are linked, and so are all
    texts of one fingerprint; ``component_id`` is the smallest key reachable
    by links.  Texts without words share fingerprint 0 and are linked like
    any other.  ``key`` is a long without nulls.
    """
    prints = materialize(fingerprints(docs, shingle_words, key, text), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("id")), "distinct_fingerprints")
    components = connected_components(linked_fingerprints(distinct, radius))
    labels = distinct.join(components.withColumnRenamed("vertex", "id"), "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(labels, "fingerprint").select(key, "fingerprint", "component_id")


def first_of_each(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents that have the smallest key of their component."""
    return docs.join(labels.where(F.col(key) == F.col("component_id")).select(key), key, "left_semi")
