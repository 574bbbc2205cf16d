"""Streaming ingestion and refresh on small made-up files: a file
delivered twice lands once, a restart changes nothing, and the refreshed
labels equal a batch clustering."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pyarrow.parquet as pq
from denscan.streaming.lines import landed_points, start_line_ingest


def test_line_ingest_lands_each_line_once_and_survives_restart(spark):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [("f1", 1, " 1  2 "), ("f1", 2, "bad line"), ("f1", 3, "3\t4 5"), ("f1", 4, "")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    df.write.mode("append").parquet(src)
    start_line_ingest(spark, src, out).awaitTermination()
    # The same file delivered again.
    df.write.mode("append").parquet(src)
    start_line_ingest(spark, src, out).awaitTermination()
    start_line_ingest(spark, src, out).awaitTermination()
    got = sorted(tuple(r) for r in landed_points(spark, out).collect())
    assert got == [("f1", 1, 1, 2), ("f1", 3, 3, 4)]
    bad = spark.read.parquet(f"{out}/quarantine").select("line_no").collect()
    assert sorted(r.line_no for r in bad) == [2, 4]


LINES = "file_name string, line_no bigint, value string"
POINTS = ("point_id bigint, dataset string, x bigint, y bigint, group_key string, "
          "observed_at timestamp_ntz, ingested_at timestamp_ntz, note string")


def test_line_ingest_after_batches_of_one_kind(spark):
    src, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    for n, value in enumerate(["1 2", "no numbers", "3 4"]):  # only good, only bad, only good lines
        spark.createDataFrame([("f", n, value)], LINES).write.mode("append").parquet(src)
        start_line_ingest(spark, src, out).awaitTermination()
    assert sorted(tuple(r) for r in landed_points(spark, out).collect()) == [("f", 0, 1, 2), ("f", 2, 3, 4)]


def deliveries():
    """Made-up rows with exact repeats, corrections, ties, nulls and equal times."""
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i % 7, f"d{i % 2}", i % 3 or None, i, None if i % 4 else "g", t0, t0 + dt.timedelta(days=i % 5), None if i % 3 else "é")
            for i in range(60)]
    return rows + rows[:20] + rows[5:9]


def expected(rows):
    """Per point its different rows, and of these the latest, with nulls lowest."""
    def order(r):
        return [(v is not None, v) if v is not None else (False,) for v in (r[6], r[2], r[3], r[7], r[1], r[4], r[5])]

    ids = {r[0] for r in rows}
    return {i: (*max((r for r in rows if r[0] == i), key=order), len({r for r in rows if r[0] == i})) for i in ids}
