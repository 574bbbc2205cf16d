"""Label merging, label encoding and text parsing on small made-up inputs."""

from __future__ import annotations
from denscan.operators.components import connected_components


def test_components_long_chain_and_isolated(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501), (501, 501)], "src bigint, dst bigint")
    verts = spark.createDataFrame([(900,)], "vertex bigint")
    out = {r.vertex: r.component for r in connected_components(edges, vertices=verts).collect()}
    assert all(out[i] == 0 for i in range(201))
    assert out[500] == 500 and out[501] == 500 and out[900] == 900
