"""Table readers: Parquet tables of a data folder, CSV and TSV exports, JDBC.

Every reader returns a lazy DataFrame, so filters and column selections made
later reach the scan (Parquet pushdown, JDBC predicate pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, sep: str = ",", multi_line: bool = True
) -> DataFrame:
    """Headered CSV; quoted fields may span lines.

    One task then reads each file whole. Where no field spans lines, turn
    ``multi_line`` off, and large files are split among tasks.

    A leading unnamed column (an index written by a data-frame library) is
    dropped. Without a schema the types are inferred, which costs one extra
    pass over the files; pass a schema for large inputs.
    """
    reader = spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"').option("sep", sep)
    if schema is not None:
        df = reader.schema(schema).csv(path)
    else:
        df = reader.option("inferSchema", True).csv(path)
    first = df.columns[0] if df.columns else None
    if first is not None and (first == "" or first.startswith("_c0") or first.startswith("Unnamed")):
        df = df.drop(first)
    return df


def read_tsv(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Tab-separated export with a header row."""
    return read_csv(spark, path, schema=schema, sep="\t", multi_line=multi_line)


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """A warehouse table or ``(SELECT ...) q`` subquery over JDBC.

    With a numeric ``partition_column`` and bounds the read is split into
    ``num_partitions`` range queries that run in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def run_sql(spark: SparkSession, template: str, **params) -> DataFrame:
    """Run one SQL text with named parameters (``:as_of``) bound safely, not pasted."""
    return spark.sql(template, args=params)
