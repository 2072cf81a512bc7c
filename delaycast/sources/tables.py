"""Parquet tables of a data folder, one file or folder per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def table_mark(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A mark of the table's files, which changes whenever one is added, removed or written anew.

    Only the files' names, sizes and times are read, not their content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{tables_dir.rstrip('/')}/{name}.parquet")
    one = F.xxhash64("path", "length", "modificationTime")
    count, mark = files.select(one.alias("one")).agg(F.count("*"), F.bit_xor("one")).first()
    return f"{count}-{mark}"
