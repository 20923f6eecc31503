"""Quality rules on documents and on the lines they share.

A line that many documents of one host carry is boilerplate: a menu, a notice,
a footer. Such lines are removed, and documents that consist of little else
are rejected. Lines are compared by a hash of their words in lower case.

Copies of one document must not make its lines look like boilerplate. So
documents of a host with the same lines in the same order count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACES, documents, lower_ascii, stored, words_of

MIN_WORDS = 10
#: Highest share of words, in percent, that may lie in repeated windows of ``WINDOW_WORDS`` words.
MAX_REPEATED = 20
WINDOW_WORDS = 5
#: A line is removed if more different documents of its host have it than this share of them, and than this number.
MAX_LINE_SHARE = 0.01
MIN_LINE_DOCUMENTS = 5
#: Documents keep at least this share of their words, or are rejected.
MIN_LEFT = 0.2
SYMBOLS = b"#*$%&|<>"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words in windows that occur twice or more, the first occurrence included."""
    first: dict[tuple, int] = {}
    covered = bytearray(len(words))
    mark = b"\1" * WINDOW_WORDS
    for at, window in enumerate(zip(*(words[k:] for k in range(WINDOW_WORDS)))):
        seen = first.setdefault(window, at)
        if seen != at:
            covered[seen : seen + WINDOW_WORDS] = mark
            covered[at : at + WINDOW_WORDS] = mark
    return sum(covered)


def measure(text: str) -> tuple[int, int, int, int, int, list[tuple[int, int]]]:
    """The numbers in ``MEASURES``, then hash and words of each line that has a word."""
    octets = text.encode("utf-8", "replace")
    words = octets.split()
    spaces = len(octets) - len(octets.translate(None, SPACES.encode()))
    symbols = len(octets) - len(octets.translate(None, SYMBOLS))
    seen, repeats, lines = set(), 0, []
    for line in octets.split(b"\n"):
        own = line.lower().split()
        if own:
            repeats += line in seen
            seen.add(line)
            digest = xxhash.xxh64_intdigest(b" ".join(own), seed=42)
            lines.append((digest - (digest >> 63 << 64), len(own)))
    return len(words), len(text) - spaces, symbols, repeats, repeated_words(words), lines


def _measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [measure(text.as_py() or "") for text in batch.column(3)]
        columns = [pa.array([f[i] for f in found], pa.int64()) for i in range(5)]
        lines = pa.array([[{"line": h, "words": n} for h, n in f[5]] for f in found], pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())])))
        yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), *columns, lines], names=["doc_id", "row_hash", "host", *MEASURES, "lines"])


def line_hash(line: Column) -> Column:
    """The hash by which ``measure`` knows a line."""
    return F.xxhash64(lower_ascii(F.concat_ws(" ", words_of(line))))


def common_lines(measured: DataFrame) -> DataFrame:
    """``host`` and ``line`` of the lines that too many different documents of the host have."""
    copy = F.xxhash64("lines.line").alias("copy")
    each = measured.select("host", copy, F.explode(F.array_distinct("lines.line")).alias("line")).distinct()
    counts = each.groupBy("host", "line").agg(F.count("*").alias("n"))
    hosts = measured.select("host", copy).distinct().groupBy("host").agg(F.count("*").alias("documents"))
    return (
        counts.where(F.col("n") > MIN_LINE_DOCUMENTS).alias("c")
        .join(hosts.alias("h"), F.expr("c.host <=> h.host"))
        .where(F.col("n") > F.col("documents") * MAX_LINE_SHARE)
        .select("c.host", "line")
    )


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "source", "text")


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measures and verdict of each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source`` (the host; null is a host
    of its own). Returns ``doc_id``, ``row_hash``, the ``MEASURES``,
    ``base_failed`` (too short or too repetitive), ``removed`` (hashes of the
    document's common lines, null if none) and ``kept``. A null text has no
    words and fails. Repeated rows get the same verdict; an empty table gives
    no rows.
    """
    columns = "doc_id long, row_hash long, host string, " + ", ".join(f"{m} long" for m in MEASURES)
    measured = stored(
        docs.select(F.col("doc_id").cast("long"), _row_hash().alias("row_hash"), F.col("source").cast("string").alias("host"), F.col("text").cast("string"))
        .mapInArrow(_measures, columns + ", lines array<struct<line: long, words: long>>")
    )
    common = stored(common_lines(measured))
    found = (
        measured.select("row_hash", "host", F.explode("lines.line").alias("line")).alias("m")
        .join(common.alias("c"), F.expr("m.line = c.line and m.host <=> c.host"))
        .groupBy("row_hash")
        .agg(F.collect_set("m.line").alias("removed"))
    )
    judged = measured.join(found, "row_hash", "left")
    left = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + F.when(F.array_contains("removed", x["line"]), 0).otherwise(x["words"]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    depleted = F.col("removed").isNotNull() & (left < MIN_LEFT * F.col("n_words"))
    return judged.select("doc_id", "row_hash", *MEASURES, failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "removed")


def line_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document and whether the rules keep it."""
    return judge_documents(documents(spark, data_dir)).select("doc_id", *MEASURES, "base_failed", "kept")


def documents_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the rules keep, without their hosts' common lines; ``n_chars`` follows the text."""
    verdicts = judge_documents(docs).where("kept").select("row_hash", "removed").dropDuplicates(["row_hash"])
    rows = docs.select(F.struct("*").alias("row"), _row_hash().alias("row_hash"))
    lines = F.filter(F.split("row.text", "\n"), lambda line: ~F.array_contains("removed", line_hash(line)))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return rows.join(verdicts, "row_hash").select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))
