"""Connected components of an edge table, as an iterative Spark job.

Each vertex carries a label, initially the smallest of itself and its
neighbours.  A round

1. sends every vertex's label across each edge (one join of the edges with
   the labels) and keeps the smallest label arriving per vertex
   (aggregation with map-side partial min);
2. jumps pointers: a vertex takes the label of the vertex its label names
   (one join of the labels with themselves), so labels travel
   exponentially far along chains instead of one hop per round.

Labels only decrease and always name a vertex of the same component; when
a round changes no label, every component carries its smallest vertex.  The
only data at the driver is one count per round.

Components never cross the optional group ``keys``: vertex ids need only be
unique within a group.  Each round's labels are written as parquet to a
state folder (by default a fresh one under the shared checkpoint folder),
so lineage stays one round long, a lost executor recomputes at most one
round, and a stopped job resumes from its last finished round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from denscan.functions.keys import join_on
from denscan.session import is_complete, new_work_dir, newest_complete, path_exists


def undirected_edges(edges: DataFrame, keys: list[str], src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge without self-loops or repeats: keys, u, v."""
    e = edges.select(*keys, F.col(src).alias("u"), F.col(dst).alias("v")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    )
    both = e.unionByName(e.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))
    return both.distinct()


def _initial_labels(e: DataFrame, keys: list[str], vertices: DataFrame | None) -> DataFrame:
    first = e.groupBy(*keys, "u").agg(F.min("v").alias("m")).select(
        *keys, F.col("u").alias("vertex"), F.least(F.col("u"), F.col("m")).alias("label")
    )
    if vertices is None:
        return first
    lone = vertices.select(*keys, "vertex").distinct()
    lone = join_on(lone, first.select(*keys, "vertex"), keys + ["vertex"], "left_anti")
    return first.unionByName(lone.withColumn("label", F.col("vertex")))


def _round(e: DataFrame, labels: DataFrame, keys: list[str]) -> DataFrame:
    """One round: propagate, hook, jump; adds ``changed``.

    * propagate: a vertex takes the smallest label among its neighbours;
    * hook: the vertex its old label names (its parent) is offered the same
      label, so whole trees merge at once instead of vertex by vertex;
    * jump: a vertex takes its new parent's new label.
    """
    msgs = join_on(
        e, labels.select(*keys, F.col("vertex").alias("v"), F.col("label").alias("lv")), keys + ["v"]
    )
    best = msgs.groupBy(*keys, "u").agg(F.min("lv").alias("m")).withColumnRenamed("u", "vertex")
    j = join_on(labels, best, keys + ["vertex"], "left")
    own = j.select(*keys, "vertex", F.least(F.col("label"), F.coalesce(F.col("m"), F.col("label"))).alias("lbl"),
                   F.col("label").alias("old"))
    hook = j.where(F.col("m") < F.col("label")).select(
        *keys, F.col("label").alias("vertex"), F.col("m").alias("lbl"), F.lit(None).cast("bigint").alias("old")
    )
    step = own.unionByName(hook).groupBy(*keys, "vertex").agg(
        F.min("lbl").alias("label"), F.max("old").alias("old")
    )
    parent = step.select(*keys, F.col("vertex").alias("label"), F.col("label").alias("plabel"))
    jumped = join_on(step, parent, keys + ["label"], "left")
    new = F.least(F.col("label"), F.coalesce(F.col("plabel"), F.col("label")))
    return jumped.select(*keys, "vertex", new.alias("label"), (new != F.col("old")).alias("changed"))


def connected_components(
    edges: DataFrame,
    keys: list[str] | None = None,
    src: str = "src",
    dst: str = "dst",
    vertices: DataFrame | None = None,
    state_dir: str | None = None,
) -> DataFrame:
    """Label every vertex with the smallest vertex of its component.

    ``edges``: keys, src, dst (undirected; repeats, reversed copies,
    self-loops and null ends are ignored).  ``vertices`` (keys, vertex)
    adds vertices without edges.  Returns keys, vertex, component.

    With ``state_dir`` every round is written there as parquet, and a later
    call with the same folder and the same edges and vertices resumes from the
    last finished round with the same result.  Other input starts anew.
    """
    keys = list(keys or [])
    spark = edges.sparkSession
    if state_dir is None:
        state_dir = new_work_dir(spark, "components")
    else:
        parts = [edges.select(*keys, src, dst), *([] if vertices is None else [vertices.select(*keys, "vertex")])]
        state_dir = "/".join([state_dir.rstrip("/"), "-".join(["input", *map(_fingerprint, parts)])])
    e = _materialize_edges(spark, undirected_edges(edges, keys, src, dst), state_dir)

    start, labels = _resume(spark, state_dir)
    if labels is None:
        labels = _initial_labels(e, keys, vertices)
        labels = _save(spark, labels, state_dir, 0)
    for rnd in count(start + 1):  # labels only decrease, so this ends
        nxt = _save(spark, _round(e, labels, keys), state_dir, rnd)
        labels = nxt.drop("changed")
        if not _any_changed(spark, state_dir, rnd):
            break
    return labels.withColumnRenamed("label", "component")


def _fingerprint(rows: DataFrame) -> str:
    """The number of rows and the sum of their hashes, whatever their order."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    n, hashes = rows.agg(F.count("*"), F.coalesce(total, F.lit(0))).first()
    return f"{n}.{int(hashes) % 2**64:x}"


def _materialize_edges(spark: SparkSession, e: DataFrame, state_dir: str) -> DataFrame:
    path = f"{state_dir}/edges"
    if not is_complete(spark, path):
        e.write.mode("overwrite").parquet(path)
    return spark.read.schema(e.schema).parquet(path)


def _save(spark: SparkSession, df: DataFrame, state_dir: str, rnd: int) -> DataFrame:
    path = f"{state_dir}/labels/round_{rnd}"
    if "changed" in df.columns:
        # Partitioning by the flag lets the loop see whether anything changed
        # from the folder names alone, without another job.
        df.write.mode("overwrite").partitionBy("changed").parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _any_changed(spark: SparkSession, state_dir: str, rnd: int) -> bool:
    return path_exists(spark, f"{state_dir}/labels/round_{rnd}/changed=true")


def _resume(spark: SparkSession, state_dir: str) -> tuple[int, DataFrame | None]:
    rnd = newest_complete(spark, f"{state_dir}/labels", "round_")
    if rnd is None:
        return 0, None
    df = spark.read.parquet(f"{state_dir}/labels/round_{rnd}")
    return rnd, df.drop("changed") if "changed" in df.columns else df
