"""Reading point tables and reducing deliveries to the current point set.

Points arrive as deliveries: a point_id can be delivered again unchanged, or
corrected with moved coordinates and a later ``ingested_at``.  The current
version of a point is its latest delivery; ties on ``ingested_at`` go to the
largest x, then the largest y (nulls lowest), then the remaining columns, so
the choice never depends on row order.  The reduction is one grouped
``max`` over a struct: a single shuffle on point_id with map-side partial
aggregation, so repeated deliveries are collapsed before they move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from denscan.session import is_folder

POINT_COLUMNS = ["point_id", "dataset", "x", "y", "group_key", "observed_at", "ingested_at", "note"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_stream(spark: SparkSession, folder: str, schema: T.StructType, file_filter: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The parquet files of ``folder`` as a stream, those yet to come included.

    ``file_filter`` picks one table of the folder by its name.  A table is one
    file, or a folder of files, which is then the source itself: a file stream
    matches the names of files, never that of the folder they are in.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_filter and is_folder(spark, table := f"{folder.rstrip('/')}/{file_filter}"):
        folder = table
    elif file_filter:
        reader = reader.option("pathGlobFilter", file_filter)
    return reader.parquet(folder)


def latest_versions(points: DataFrame, with_versions: bool = False) -> DataFrame:
    """One row per point_id: its latest delivery.

    The free text ``note`` is read, compared and returned only with
    ``with_versions``; without it the scan leaves that column out.

    With ``with_versions`` a ``versions`` column counts the rows of the point,
    so ``points`` should hold each of them once.
    """
    order = ["ingested_at", "x", "y", *(["note"] if with_versions else []), "dataset", "group_key", "observed_at"]
    aggs = [F.max(F.struct(*order)).alias("v")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    out = points.groupBy("point_id").agg(*aggs)
    cols = [F.col("point_id")] + [F.col(f"v.{c}").alias(c) for c in POINT_COLUMNS[1:] if c in order]
    if with_versions:
        cols.append(F.col("versions"))
    return out.select(*cols)


def clean_points(points: DataFrame) -> DataFrame:
    """Current valid points: latest version per point_id with x and y present.

    A point whose latest version lacks a coordinate is dropped; an older
    complete version is not used instead (see ``missing_coordinates``).
    """
    return (
        latest_versions(points)
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .select("point_id", "dataset", "x", "y", "group_key", "observed_at")
    )


def missing_coordinates(latest: DataFrame) -> DataFrame:
    """Quarantine list: the ``latest`` versions of points that lack x, y or both."""
    missing = (
        F.when(F.col("x").isNull() & F.col("y").isNull(), F.lit("xy"))
        .when(F.col("x").isNull(), F.lit("x"))
        .when(F.col("y").isNull(), F.lit("y"))
    )
    return (
        latest.withColumn("missing", missing)
        .where(F.col("missing").isNotNull())
        .select("point_id", "dataset", "missing", "ingested_at")
    )


def first_param_sets(param_sets: DataFrame) -> DataFrame:
    """Per dataset the parameter row with the smallest param_id."""
    best = param_sets.groupBy("dataset").agg(
        F.min(F.struct("param_id", "eps", "min_pts", "grid_unit")).alias("p")
    )
    return best.select(
        "dataset",
        F.col("p.param_id").alias("param_id"),
        F.col("p.eps").alias("eps"),
        F.col("p.min_pts").alias("min_pts"),
        F.col("p.grid_unit").alias("grid_unit"),
    )


def with_first_params(points: DataFrame, param_sets: DataFrame) -> DataFrame:
    """Attach eps, min_pts, grid_unit and param_id of the dataset's first set.

    Datasets without a parameter set are skipped (inner join).  The
    parameter table has one row per dataset after reduction; Spark sizes the
    join and broadcasts it only below its broadcast threshold.
    """
    return points.join(first_param_sets(param_sets), "dataset", "inner")


def event_points(events: DataFrame) -> DataFrame:
    """Events seen as points: minutes since 2024-01-01 versus value in cents.

    x = whole minutes from 2024-01-01 00:00:00 to ts (truncated toward
    zero), y = value * 100 rounded half away from zero.  Rows with null ts
    or value are dropped; points are the distinct (event_id, x, y), keeping
    ``event_type`` when asked for.
    """
    x = F.expr("timestampdiff(MINUTE, TIMESTAMP_NTZ'2024-01-01 00:00:00', ts)").cast("bigint")
    y = F.round(F.col("value") * 100).cast("bigint")
    return events.where(F.col("ts").isNotNull() & F.col("value").isNotNull()).select(
        F.col("event_id"), F.col("event_type"), x.alias("x"), y.alias("y")
    )
