"""Readers for the Parquet tables, always with the declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orgyard import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (``<folder>/<name>.parquet``)."""
    if "://" in folder:
        return folder.rstrip("/") + f"/{name}.parquet"
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan because the
    result is a plain lazy scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def read_emp(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "emp")


def read_dept(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dept")


def read_posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def read_rec_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rec_requests")


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landed_lines")
