"""Shared helpers of the example project's jobs: loading input tables and parameters."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablestage.operators.steps import load_params

SHOP_PROJECT = "shopfloor"
FLOWER_PROJECT = "petals"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def params(spark: SparkSession, data_dir: str, project: str) -> dict[str, Any]:
    """The parameters of ``project`` from the ``step_params`` table."""
    return load_params(table(spark, data_dir, "step_params"), project)
