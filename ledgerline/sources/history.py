"""History tables and report files.

History tables are Parquet folders partitioned by their period column. A run
overwrites the periods it stands for, so rerunning a period replaces its rows
instead of appending duplicates, also when the rerun has no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..session import materialize


def replace_periods(df: DataFrame, path: str, period_col: str, periods: list) -> None:
    """Replace the given periods of the history table at ``path`` by the rows of
    ``df``; a period without rows becomes empty. The rows are computed first,
    as they may depend on the table's other periods."""
    rows = materialize(df)
    for period in periods:
        of_period = rows.where(F.col(period_col) == F.lit(period)).drop(period_col)
        of_period.write.mode("overwrite").parquet(f"{path}/{period_col}={period}")


def write_history(df: DataFrame, path: str, period_cols: list[str]) -> None:
    """Write ``df`` into the history table at ``path``, replacing the periods that it has rows of."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*period_cols)
        .parquet(path)
    )


def read_history(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The history table at ``path``, or None when nothing was written yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def write_report_tsv(df: DataFrame, root: str, report_date, name: str) -> str:
    """Unquoted tab-separated file with a header under ``<root>/<yyyy>/<MM Mon>/<name>``.

    Report tables are small (one row per store or associate), so the output is
    coalesced into one file per report.
    """
    year = report_date.strftime("%Y")
    month = report_date.strftime("%m %b")
    path = f"{root.rstrip('/')}/{year}/{month}/{name}"
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .option("sep", "\t")
        .option("header", True)
        .option("quote", "")
        .option("escape", "")
        .csv(path)
    )
    return path


def load_audit(df: DataFrame, file_col: str = "file_name") -> DataFrame:
    """One row per loaded file with its row count and the load time."""
    return df.groupBy(file_col).agg(F.count(F.lit(1)).alias("rows_loaded")).withColumn(
        "loaded_at", F.current_timestamp()
    )
