"""Typed readers for the trip tables.

Every reader applies the declared schema instead of inferring one, so a scan
reads only the columns a plan needs (Parquet column pruning) and filters reach
the file statistics (predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmetrics.sources.schemas import SCHEMAS

NULL_MARKER = "\u0001"


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where a table of a folder of tables lives: ``<data_dir>/<name>.<fmt>``."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def csv_schema(spark: SparkSession, path: str) -> T.StructType:
    """The columns that the header of the CSV files at ``path`` names, as text."""
    names = spark.read.option("header", True).csv(path).columns
    return T.StructType([T.StructField(name, T.StringType()) for name in names])


def typed_by_name(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``rows`` (text columns) with the columns of ``schema``, found by name; absent or unreadable values are NULL."""
    return rows.select(*[(F.col(f.name).try_cast(f.dataType) if f.name in rows.columns else F.lit(None).cast(f.dataType))
                         .alias(f.name) for f in schema])


def load_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan one of the eight tables at ``path`` (a file or a folder) with its declared schema.

    ``fmt`` is ``parquet`` or ``csv``; CSV files carry a header line and times are
    read in the session time zone (UTC).
    """
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        # With the default null marker (the empty string) Spark also reads a quoted empty
        # field as NULL. A marker that never occurs in data keeps "" and NULL apart:
        # unquoted empty fields stay NULL, quoted ones are empty strings.
        rows = (spark.read.schema(csv_schema(spark, path)).option("header", True).option("mode", "PERMISSIVE")
                .option("nullValue", NULL_MARKER).csv(path))
        return typed_by_name(rows, schema)
    raise ValueError(f"unsupported format {fmt!r}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan ``name`` from a folder holding one file or folder per table."""
    return load_table(spark, name, table_path(data_dir, name, fmt), fmt)


class Tables:
    """Lazy accessors for the tables of one folder: ``Tables(spark, dir).trips``."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        self.spark, self.data_dir, self.fmt = spark, data_dir, fmt

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name, self.fmt)
