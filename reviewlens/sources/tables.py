"""Locating the input tables.

The jobs read Parquet tables by name from one folder: ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_LINES = "review_tsv"
DUMP_LINES = "review_dump_lines"
CATEGORY_LINES = "category_dump_lines"
CATALOG = "category_catalog"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
