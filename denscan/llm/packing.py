"""Pack tokenized documents into as few fixed-length sequences as possible.

A grouping genetic algorithm: a solution is a set of sequences, each a group
of pieces.  Crossover puts the fullest sequences of one solution whole into
another, drops the sequences there that share a piece with them, and puts the
pieces this displaces where they fit best.  The search goes on until no packing
can have fewer sequences, or until many children in a row bring nothing better.

The pieces are dealt into districts of bounded size.  Each district is solved
by several islands with populations of their own, and between epochs every
island hands its best solution to the next one.  Districts and islands are
Spark groups, so any number of them runs side by side.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from denscan.functions.keys import join_on
from denscan.llm.tokens import gather, portions, word_ids
from denscan.session import materialize

#: Pieces of a district, on average.
DISTRICT = 2048
ISLANDS = 2
EPOCHS = 2
POPULATION = 16
#: Children in a row without a better solution after which an island rests.
PATIENCE = 100

#: The id after every document.
END = 0


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, keys: list[str], text: str = "text", ids: bool = False
) -> DataFrame:
    """Documents as token ids ending in id 0, cut where longer than ``capacity``.

    Returns ``keys``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers) and, if asked for, the ``ids``.  A null or empty text is
    the single id 0.
    """
    schema = StructType([docs.schema[key] for key in keys])
    for name, kind in (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids_crc32", "long")):
        schema = schema.add(name, kind)
    if ids:
        schema = schema.add("ids", ArrayType(IntegerType()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = word_ids(tokenizer)
        for part in chain.from_iterable(map(portions, batches)):
            counts, slots = cache.look_up(part.column(0))
            sizes = cache.sizes[slots]
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
            encoded = np.insert(gather(cache.ids, cache.starts[slots], sizes), ends, END)
            total = np.diff(ends, prepend=0) + 1
            pieces = -(-total // capacity)
            row = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            lengths = np.minimum(capacity, total[row] - piece * capacity)
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            data = memoryview(encoded.astype("<u4").tobytes())
            columns = [
                *[column.take(pa.array(row)) for column in part.columns[1:]],
                pa.array(piece.astype(np.int32)),
                pa.array(piece * capacity),
                pa.array(lengths),
                pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in pairwise(bounds.tolist())], pa.int64()),
            ]
            if ids:
                columns.append(pa.ListArray.from_arrays(bounds.astype(np.int32), encoded.astype(np.int32)))
            yield pa.record_batch(columns, names=schema.names)

    return docs.select(text, *keys).mapInArrow(cut, schema)


class Sequences:
    """One solution: numbered groups of pieces, and the room left in each, sorted."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.groups: dict[int, tuple[int, ...]] = {}
        self.home = [-1] * len(lengths)
        self.room: list[tuple[int, int]] = []
        self.next = 0

    def add_group(self, pieces: tuple[int, ...], left: int | None = None) -> None:
        """A new group of pieces; ``left`` is the room in it where that is known."""
        if left is None:
            left = self.capacity - sum(map(self.lengths.__getitem__, pieces))
        insort(self.room, (left, self.next))
        self.groups[self.next] = pieces
        for piece in pieces:
            self.home[piece] = self.next
        self.next += 1

    def best_fit(self, pieces: list[int]) -> None:
        """Put each piece, the longest first, where it leaves the least room."""
        lengths, room, groups, home = self.lengths, self.room, self.groups, self.home
        for piece in sorted(pieces, key=lengths.__getitem__, reverse=True):
            length = lengths[piece]
            at = bisect_left(room, (length,))
            if at == len(room):
                self.add_group((piece,), self.capacity - length)
                continue
            left, group = room.pop(at)
            groups[group] += (piece,)
            home[piece] = group
            insort(room, (left - length, group), 0, at)

    def without(self, groups: set[int]) -> Sequences:
        """A copy that lacks some groups."""
        rest = Sequences(self.lengths, self.capacity)
        rest.groups = {group: pieces for group, pieces in self.groups.items() if group not in groups}
        rest.room = [entry for entry in self.room if entry[1] not in groups]
        rest.home, rest.next = self.home.copy(), self.next
        return rest

    def fitness(self) -> float:
        """Fewer sequences, then fuller ones: the mean of squared fills."""
        filled = [self.capacity - left for left, _ in self.room]
        return sum(x * x for x in filled) / (max(1, len(filled)) * self.capacity**2) - len(filled)


def crossover(one: Sequences, other: Sequences, rng: np.random.Generator) -> Sequences:
    """Some whole well-filled sequences of ``other`` among those of ``one``."""
    fullest = max(1, len(other.room) // 2)
    picked = rng.integers(fullest, size=-(-fullest // 2))
    injected = [(other.groups[group], left) for left, group in map(other.room.__getitem__, set(picked.tolist()))]
    taken = {p for group, _ in injected for p in group}
    dropped = {one.home[p] for p in taken}
    child = one.without(dropped)
    for group, left in injected:
        child.add_group(group, left)
    child.best_fit([p for group in dropped for p in one.groups[group] if p not in taken])
    return child


def least_sequences(lengths: list[int], capacity: int) -> int:
    """A number of sequences that no packing can go below.

    Pieces over half the capacity need a sequence each.  Pieces of at least k
    tokens can share one only with pieces up to ``capacity - k``; whatever does
    not fit beside those needs more.  The best k counts.
    """
    sizes = np.sort(np.asarray(lengths, np.int64))
    total = np.concatenate([[0], np.cumsum(sizes)])
    k = np.unique(np.append(sizes[sizes <= capacity // 2], 0))
    half = np.searchsorted(sizes, capacity // 2, "right")
    lone = np.searchsorted(sizes, capacity - k, "right")
    small = total[half] - total[np.searchsorted(sizes, k)]
    room = (lone - half) * capacity - (total[lone] - total[half])
    return int((len(sizes) - half + np.maximum(0, -((room - small) // capacity))).max())


def evolve(lengths: list[int], capacity: int, known: list[np.ndarray], seed: int) -> np.ndarray:
    """The best sequence number of each piece, starting from known solutions."""
    rng = np.random.default_rng(seed)
    population = []
    for numbers in known:
        solution = Sequences(lengths, capacity)
        order = np.argsort(numbers, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1):
            solution.add_group(tuple(group.tolist()))
        population.append(solution)
    least = least_sequences(lengths, capacity)
    while len(population) < POPULATION and all(len(solution.groups) > least for solution in population):
        solution = Sequences(lengths, capacity)
        first = rng.permutation(len(lengths))[: len(lengths) // 8 * len(population)]
        for part in np.array_split(first, max(1, len(first) // 256)):
            solution.best_fit(part.tolist())
        solution.best_fit(np.setdiff1d(np.arange(len(lengths)), first).tolist())
        population.append(solution)
    ranked = sorted(((solution.fitness(), i, solution) for i, solution in enumerate(population)), reverse=True)
    barren = 0
    for number in count(len(ranked)):
        best = ranked[0][0]
        if len(ranked[0][2].groups) <= least or barren == PATIENCE:
            break
        one, other = rng.choice(len(ranked), 2, replace=False)
        child = crossover(ranked[one][2], ranked[other][2], rng)
        ranked = sorted([*ranked, (child.fitness(), number, child)], reverse=True)[:POPULATION]
        barren = 0 if ranked[0][0] > best else barren + 1
    numbers = np.empty(len(lengths), np.int32)
    for number, group in enumerate(ranked[0][2].groups.values()):
        numbers[list(group)] = number
    return numbers


def pack_pieces(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Give every piece its sequence: adds ``sequence_id`` and ``offset``.

    ``pieces`` has ``key``, ``piece`` and ``length`` (at most ``capacity``);
    ``key`` and ``piece`` together are unique.  Offsets in a sequence run from
    0 without gaps.  Reruns agree, whatever the partitions.
    """
    name = [key, "piece"]
    kind = pieces.schema[key].dataType.simpleString()
    solved = f"district int, island int, `{key}` {kind}, piece int, length int, sequences array<int>"
    districts = max(1, pieces.count() // DISTRICT)
    state = pieces.select(
        F.pmod(F.xxhash64(*name), F.lit(districts)).cast("int").alias("district"),
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        *name,
        F.col("length").cast("int").alias("length"),
        F.array().cast("array<int>").alias("sequences"),
    )

    def epoch(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(column, "ascending") for column in name])
        known = list(rows["sequences"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).T)
        seed = [rows["district"][0].as_py(), rows["island"][0].as_py(), len(known)]
        best = evolve(rows["length"].to_pylist(), capacity, known, seed)
        one_each = pa.ListArray.from_arrays(np.arange(len(best) + 1, dtype=np.int32), best)
        return rows.drop_columns("sequences").append_column("sequences", one_each)

    group = ["district", "island", *name, "length"]
    for number in range(EPOCHS):
        state = materialize(state.groupBy("district", "island").applyInArrow(epoch, solved), "packing")
        if number < EPOCHS - 1:  # every island also gets the best solution of the one before it
            guests = state.withColumn("island", (F.col("island") + 1) % ISLANDS)
            both = state.withColumn("guest", F.lit(0)).unionByName(guests.withColumn("guest", F.lit(1)))
            solutions = F.array_sort(F.collect_list(F.struct("guest", "sequences")))
            state = both.groupBy(*group).agg(F.flatten(solutions.getField("sequences")).alias("sequences"))

    number = F.col("sequences")[0]
    counts = state.groupBy("district", "island").agg(F.max(number).alias("last"))
    best = counts.groupBy("district").agg(F.min(F.struct("last", "island")).getField("island").alias("island"))
    earlier = Window.partitionBy("district", number).orderBy(*name).rowsBetween(Window.unboundedPreceding, -1)
    placed = state.join(best, ["district", "island"]).select(
        *name,
        (F.shiftleft(F.col("district").cast("long"), 32) + number).alias("sequence_id"),
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"),
    )
    return join_on(pieces.drop("sequence_id", "offset"), placed, name)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int, key: str = "doc_id", ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` and pack their pieces: see ``tokenized_pieces`` and ``pack_pieces``.

    ``key`` may repeat, as it does after mixing; every row is a document.
    """
    rows = docs.select(key, "text").withColumn("row", F.monotonically_increasing_id())
    pieces = materialize(tokenized_pieces(rows, tokenizer, capacity, [key, "row"], ids=ids), "pieces")
    return pack_pieces(pieces, capacity, "row").drop("row")
