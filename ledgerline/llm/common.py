"""Text and storage helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import ensure_checkpoint_dir

#: Characters that separate words: space and the ASCII controls from tab to carriage return.
SPACES = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z only, so that no other character changes its length."""
    return F.translate(text, UPPER, UPPER.lower())


def words_of(text: Column) -> Column:
    """Array of the words of a text; a null or blank text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Without this the optimizer may copy the expression into a lambda, where it
    would be computed again for every element.
    """
    return F.transform(F.array(value), body)[0]


def shingle_hashes(words: Column, size: int) -> Column:
    """XXH64 (seed 42) of every run of ``size`` words joined by spaces, repeats included.

    Fewer words give one shingle of them all; no words give an empty array.
    """

    def hashes(w: Column) -> Column:
        every = F.transform(
            F.sequence(F.lit(0), F.size(w) - size),
            lambda i: F.xxhash64(F.concat_ws(" ", *(F.get(w, i + k) for k in range(size)))),
        )
        return (
            F.when(F.size(w) == 0, F.array().cast("array<bigint>"))
            .when(F.size(w) < size, F.array(F.xxhash64(F.concat_ws(" ", w))))
            .otherwise(every)
        )

    return let(words, hashes)


def new_path(spark: SparkSession) -> str:
    """A path in the shared checkpoint folder that nothing has used yet."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"


def remove_stored(spark: SparkSession, path: str) -> None:
    """Deletes a table that this run stored at a ``new_path`` and doesn't read any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Writes a table to the shared checkpoint folder (or a new path in it) and reads it back.

    Later steps then start from compressed files that every executor can read,
    whatever becomes of the executors that computed them, and the planner knows
    the table's size.
    """
    spark = df.sparkSession
    path = path or new_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_buckets(df: DataFrame, key: str) -> DataFrame:
    """Stores a table in buckets of a key, so that grouping by the key moves no rows; the rows of a key come from one task."""
    spark = df.sparkSession
    name = f"buckets_{uuid.uuid4().hex}"
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    found = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # forgets the name; the files stay
    return found


def text_blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Rows of a task in blocks of about ``most`` bytes of text, which is the second column."""
    waiting, size = [], 0
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(ends):  # a batch may hold several blocks
            before = (ends[first - 1] if first else 0) - size
            end = min(int(np.searchsorted(ends, before + most)) + 1, len(ends))
            waiting.append(batch.slice(first, end - first))
            size, first = int(ends[end - 1] - before), end
            if size >= most:
                yield pa.Table.from_batches(waiting)
                waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)
