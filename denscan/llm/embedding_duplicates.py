"""Near-duplicate vectors through spherical-cap filters.

Filters are random directions with a product structure: each half of a
direction is one of a few codewords, so the products of a vector with all
filters follow from its products with the codewords.  A vector lives in the
filter where its product is highest, its home, and visits every filter that
it exceeds almost as much.  A near vector of one at home has nearly the same
products, so the visitors of a home hold the links of its vectors; each link
is then checked by its exact cosine.  As a vector has one home, all of its
links meet there and can be counted on the spot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from denscan.functions.keys import join_on
from denscan.llm.blocks import compare_blocks, unite
from denscan.llm.vectors import complete, matrix
from denscan.operators.components import connected_components
from denscan.session import materialize

#: Vectors for each filter; the number of codewords follows from it.
HOME_ROWS = 512
#: How far below its best product a vector still visits filters, in standard
#: deviations of the difference that a near vector's product can have.  With 4,
#: under 2 of 10,000 pairs at the least similarity miss each other.
REACH = 4.0
#: Products that are held at once.
HELD = 1 << 22
#: Vectors whose filters are listed at once.
LISTED = 2048


def codebooks(dimension: int, codewords: int) -> list[np.ndarray]:
    """Codewords for either half of a vector, the same in every task."""
    rng = np.random.default_rng([dimension, codewords])
    words = [rng.standard_normal((codewords, n)) for n in (dimension // 2, dimension - dimension // 2)]
    return [w / np.maximum(np.linalg.norm(w, axis=1, keepdims=True), 1e-300) / np.sqrt(2) for w in words]


def filters_of(units: np.ndarray, codewords: int, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, filters and whether it is the home, for all filters unit vectors are in.

    The list is decoded from the products with the codewords: each one of the
    first half is paired with those of the second half, best first, until the
    sum is too low.  So the work grows with the filters listed, not with all.
    """
    low, high = codebooks(units.shape[1], codewords)
    first, second = units[:, : low.shape[1]] @ low.T, units[:, low.shape[1] :] @ high.T
    order = np.argsort(-second, axis=1, kind="stable")
    second = np.take_along_axis(second, order, 1)
    reach = REACH * np.sqrt(max(0.0, 1 - similarity**2) / units.shape[1])
    least = first.max(1) + second[:, 0] - reach
    home = first.argmax(1) * codewords + order[:, 0]
    row, word = np.nonzero(first + second[:, :1] >= least[:, None])
    rows, filters = [row], [word * codewords + order[row, 0]]
    for place in range(1, codewords):
        near = first[row, word] + second[row, place] >= least[row]
        row, word = row[near], word[near]
        if not len(row):
            break
        rows.append(row)
        filters.append(word * codewords + order[row, place])
    row, where = np.concatenate(rows), np.concatenate(filters)
    return row, where, home[row] == where


def _in_filters(vectors: DataFrame, codewords: int, similarity: float) -> DataFrame:
    """``vectors`` (id, label, copies, vector) once for each filter they are in."""
    schema = "id long, label int, copies long, vector array<double>, dimension int, filter int, at_home boolean"
    kinds = dict(vectors.dtypes)
    schema = schema.replace("label int", f"label {kinds['label']}").replace("array<double>", kinds["vector"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(3)).to_numpy()
            for dimension in np.unique(lengths).tolist():
                same = batch.filter(pa.array(lengths == dimension))
                for start in range(0, same.num_rows, LISTED):
                    part = same.slice(start, LISTED)
                    units = matrix(part.column(3)).astype(float)
                    units /= np.linalg.norm(units, axis=1, keepdims=True)
                    row, where, home = filters_of(units, codewords, similarity)
                    columns = [c.take(pa.array(row)) for c in part.columns]
                    columns += [pa.array(np.full(len(row), dimension, np.int32)), pa.array(where.astype(np.int32))]
                    yield pa.record_batch([*columns, pa.array(home)], names=names)

    names = ["id", "label", "copies", "vector", "dimension", "filter", "at_home"]
    return vectors.select(names[:4]).mapInArrow(run, schema)


def _count_links(table: pa.Table, starts: np.ndarray, similarity: float) -> Iterator[pa.RecordBatch]:
    """Links of each home with the guests of its group: src, dst of its component, links."""
    ids, copies, home = (table.column(c).to_numpy() for c in ("id", "copies", "home"))
    for start, end in zip(starts[:-1], starts[1:]):
        at_home = np.flatnonzero(home[start:end])
        visiting = np.flatnonzero(~home[start:end])
        if not len(at_home) or not len(visiting):
            continue
        vectors = matrix(table.column("vector").slice(start, end - start)).astype(float)
        norms = np.linalg.norm(vectors, axis=1)
        group, weight = ids[start:end], copies[start:end]
        found, place = np.unique(group, return_inverse=True)
        root, links = np.arange(len(found)), np.zeros(len(at_home), np.int64)
        for low in range(0, len(at_home), step := max(1, HELD // len(visiting))):
            part = at_home[low : low + step]
            cosines = vectors[part] @ vectors[visiting].T / (norms[part][:, None] * norms[visiting])
            one, other = np.nonzero(cosines >= similarity)
            apart = group[part[one]] != group[visiting[other]]
            one, other = one[apart], visiting[other[apart]]
            np.add.at(links, low + one, weight[other])
            unite(root, place[part[one]], place[other])
        moved = np.flatnonzero(root != np.arange(len(found)))
        yield pa.record_batch(
            [
                pa.array(np.concatenate([group[at_home], found[moved]])),
                pa.array(np.concatenate([group[at_home], found[root[moved]]])),
                pa.array(np.concatenate([links, np.zeros(len(moved), np.int64)])),
            ],
            names=["src", "dst", "links"],
        )


def vector_duplicates(
    vectors: DataFrame, similarity: float, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``similarity``.

    Returns one row for each input row: ``key`` (a unique long), ``n_links``
    (others linked directly), ``component_id`` (the smallest key reachable by
    links, the row's own included) and ``kept`` (whether that is its own).
    Vectors that are null, empty or zero or have missing or non-finite
    components, and rows without a label, link with nothing.  Equal vectors
    are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    usable = complete("vector") & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    distinct = materialize(
        rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "distinct_vectors",
    )
    codewords = max(4, round((distinct.count() / HOME_ROWS) ** 0.5))
    placed = materialize(_in_filters(distinct, codewords, similarity), "filters")
    keys = ["label", "dimension", "filter"]
    found = materialize(
        compare_blocks(
            placed.where("at_home").drop("at_home"),
            placed.drop("at_home"),
            keys,
            "id",
            lambda table, starts: _count_links(table, starts, similarity),
            "src long, dst long, links long",
        ),
        "vector_links",
    )
    components = connected_components(found.where("src != dst")).withColumnRenamed("vertex", "id")
    links = found.groupBy(F.col("src").alias("id")).agg(F.sum("links").alias("links"))
    labelled = distinct.join(links, "id", "left").join(components, "id", "left").select(
        "label",
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    known = join_on(rows.where(usable), labelled, ["label", "vector"]).select("id", "n_links", "component_id")
    alone = rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return known.unionByName(alone).select(
        F.col("id").alias(key), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
