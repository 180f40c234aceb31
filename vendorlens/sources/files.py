"""Readers for the Parquet tables the jobs consume.

Each reader applies the declared schema, so Catalyst can prune columns and
push filters into the scan, and a file whose types do not match is an error
instead of a silent cast.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendorlens.schemas import DECLARED


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _check_schema(df: DataFrame, declared: T.StructType, path: str) -> None:
    found = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in found:
            raise ValueError(f"{path}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise ValueError(
                f"{path}: column {field.name} is {found[field.name].simpleString()},"
                f" declared {field.dataType.simpleString()}")


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    The file's own schema (from the Parquet footer, no data scan) is checked
    against the declaration first; a mismatch raises.
    """
    path = table_path(data_dir, name)
    declared = DECLARED.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if check:
        _check_schema(spark.read.parquet(path), declared, path)
    return spark.read.schema(declared).parquet(path)


def register_table(spark: SparkSession, data_dir: str, name: str, database: str) -> str:
    """Name the Parquet files of a table in the catalog, where they lie, and return that name."""
    table = f"{database}.{name}"
    spark.catalog.createTable(table, path=table_path(data_dir, name), source="parquet")
    return table


def shared_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines built from the shared order tables.

    ``lineitem`` joined to ``supplier`` and ``part``: the supplier name is the
    vendor and the part name the product description. Every line counts.
    Both dimension tables are small and fixed per line, so the planner is free
    to broadcast them; no filter is applied.
    """
    lineitem = spark.read.parquet(table_path(data_dir, "lineitem")).select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey")
    supplier = spark.read.parquet(table_path(data_dir, "supplier")).select(
        F.col("s_suppkey"), F.col("s_name").alias("VENDOR_NAME"))
    part = spark.read.parquet(table_path(data_dir, "part")).select(
        F.col("p_partkey"), F.col("p_name").alias("PSG_Description"))
    return (lineitem
            .join(supplier, lineitem.l_suppkey == supplier.s_suppkey)
            .join(part, lineitem.l_partkey == part.p_partkey)
            .select("l_orderkey", "l_linenumber", "VENDOR_NAME", "PSG_Description"))
