"""Shared inputs of the point queries: clean points with their parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from denscan.session import materialize
from denscan.sources.points import clean_points, read_table, with_first_params


def clean_points_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current valid points of ``<tables_dir>/points.parquet``."""
    return clean_points(read_table(spark, tables_dir, "points"))


def clustering_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean points with eps, min_pts, grid_unit and param_id of the
    dataset's first parameter set (datasets without one are skipped)."""
    return with_first_params(clean_points_of(spark, tables_dir), read_table(spark, tables_dir, "param_sets"))


def clustering_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``clustering_input`` written out once, for plans that read it several times."""
    return materialize(clustering_input(spark, tables_dir), "clean_points")
