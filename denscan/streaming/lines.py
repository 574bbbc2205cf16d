"""Streaming ingestion of raw point text lines.

Lines arrive as a file stream (file_name, line_no, value) with a declared
schema.  Each micro-batch is parsed with the same column expressions as
the batch reader; valid points are appended to a points table and bad
lines, with their text, to a quarantine table.

Exactly-once without unbounded streaming state: every micro-batch writes
its own partition ``batch_id=<n>`` with overwrite, so a batch replayed
after a failure replaces its earlier partial output instead of adding to
it; and rows already landed by earlier batches (a file delivered twice)
are removed by an anti-join against the landed table itself, so the
duplicate check lives in the table, not in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from denscan.session import path_exists
from denscan.sources.points import table_stream
from denscan.sources.text import parsed_columns

LINE_STREAM_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

LINE_KEY = ["file_name", "line_no", "value"]

# What has landed; declared, since a batch without good or bad lines writes no file.
LANDED_SCHEMA = "file_name string, line_no bigint, value string, x bigint, y bigint, batch_id bigint"


def _land(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    spark = batch.sparkSession
    lines = batch.select(*LINE_KEY).where(F.col("file_name").isNotNull() & F.col("line_no").isNotNull())
    lines = lines.distinct()
    for name in ("points", "quarantine"):
        path = f"{out_dir}/{name}"
        if path_exists(spark, path):
            seen = spark.read.schema(LANDED_SCHEMA).parquet(path).where(F.col("batch_id") < batch_id).select(*LINE_KEY)
            lines = lines.join(seen, LINE_KEY, "left_anti")
    parsed = parsed_columns(lines)
    parsed = parsed.persist()
    try:
        good = parsed.where(F.col("valid")).select(*LINE_KEY, "x", "y")
        bad = parsed.where(~F.col("valid")).select(*LINE_KEY, "blank")
        opts = {"partitionOverwriteMode": "dynamic"}
        good.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").options(**opts) \
            .partitionBy("batch_id").parquet(f"{out_dir}/points")
        bad.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").options(**opts) \
            .partitionBy("batch_id").parquet(f"{out_dir}/quarantine")
    finally:
        parsed.unpersist()


def start_line_ingest(spark: SparkSession, source: str, out_dir: str, available_now: bool = True,
                      max_files_per_trigger: int | None = None, file_filter: str | None = None):
    """Start the ingestion stream from the parquet line files in the folder
    ``source`` (only the table ``file_filter`` when given)
    into ``out_dir`` (points/, quarantine/, _checkpoint/).  Returns the
    streaming query; with ``available_now`` it stops after what exists."""
    stream = table_stream(spark, source, LINE_STREAM_SCHEMA, file_filter, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: _land(df, bid, out_dir)).option(
        "checkpointLocation", f"{out_dir}/_checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def landed_points(spark: SparkSession, out_dir: str) -> DataFrame:
    """The points landed so far: file_name, line_no, x, y."""
    return spark.read.schema(LANDED_SCHEMA).parquet(f"{out_dir}/points").select("file_name", "line_no", "x", "y")
