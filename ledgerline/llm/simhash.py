"""Near-duplicate documents by SimHash fingerprints, compared at anchor points.

The anchors are the words of a covering code: every fingerprint lies within
the code's covering radius of one anchor, its home. Two fingerprints that
differ in at most ``MAX_BITS`` bits meet at the first one's home if the second
is also sent to every anchor within that radius plus ``MAX_BITS``. So
fingerprints are compared only at common anchors, and no pair is missed.

The code puts two binary Golay codes side by side: 2^24 anchors over 46 of the
64 bits. The Golay code is perfect, with covering radius 3, so home is unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import documents, lower_ascii, shingle_hashes, stored, words_of
from ledgerline.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCK_BITS = 23
RADIUS = 3
#: Generator polynomial of the Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
#: Comparisons made at once at one anchor.
PAIRS_AT_ONCE = 1 << 22


def fingerprint(hashes: np.ndarray) -> int:
    """A bit is 1 if it is set in over half of the 64-bit hashes; of none it is 0."""
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 18):
        octets = hashes[at : at + (1 << 18)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = batch.column(2)
        values, ends = hashes.values.to_numpy(), hashes.offsets.to_numpy()
        prints = np.array([fingerprint(values[a:b]) for a, b in zip(ends[:-1], ends[1:])], dtype=np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints)], names=["doc_id", "text_hash", "print"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``print`` (the SimHash as a signed integer) of every document."""
    hashes = shingle_hashes(words_of(lower_ascii(F.col("text"))), SHINGLE_WORDS)
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), hashes.alias("hashes")).mapInArrow(
        _fingerprints, "doc_id long, text_hash long, print long"
    )


def syndromes(blocks: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words divided by the generator polynomial; 0 for words of the code."""
    rest = blocks.astype(np.int64)
    for bit in range(BLOCK_BITS - 1, BLOCK_BITS - 13, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


@cache
def _steps() -> list[np.ndarray]:
    """For each number of bits beyond the radius, the differences from a word to the anchors that far away.

    Rows are syndromes; unused places hold -1.
    """
    tables = []
    for beyond in range(MAX_BITS + 1):
        weights = range(RADIUS + 1) if beyond == 0 else [RADIUS + beyond]
        steps = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(BLOCK_BITS), w)], dtype=np.int64)
        rest = syndromes(steps)
        order = np.argsort(rest, kind="stable")
        rest, steps = rest[order], steps[order]
        first = np.searchsorted(rest, np.arange(1 << 11))
        table = np.full((1 << 11, int(np.bincount(rest).max())), -1, dtype=np.int64)
        table[rest, np.arange(len(rest)) - first[rest]] = steps
        tables.append(table)
    return tables


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every anchor within reach of each fingerprint: positions in ``prints`` and anchors, homes first."""
    low, high = prints & ((1 << BLOCK_BITS) - 1), prints >> BLOCK_BITS & ((1 << BLOCK_BITS) - 1)
    low_rest, high_rest = syndromes(low), syndromes(high)
    at, found = [], []
    for more_low in range(MAX_BITS + 1):
        for more_high in range(MAX_BITS + 1 - more_low):
            a = _steps()[more_low][low_rest][:, :, None]
            b = _steps()[more_high][high_rest][:, None, :]
            row, i, j = np.nonzero((a >= 0) & (b >= 0))
            at.append(row)
            found.append((low[row] ^ a[row, i, 0]) | (high[row] ^ b[row, 0, j]) << BLOCK_BITS)
    return np.concatenate(at), np.concatenate(found)


def _to_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        every = batch.column(0).to_numpy()
        for start in range(0, len(every), 4096):
            prints = every[start : start + 4096]
            at, anchor = anchors(prints)
            home = np.arange(len(at)) < len(prints)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(prints[at]), pa.array(home)], names=["anchor", "print", "home"])


def close_pairs(homes: np.ndarray, guests: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a home fingerprint and a larger one that differ in at most ``MAX_BITS`` bits."""
    rows = max(1, PAIRS_AT_ONCE // len(guests))
    for start in range(0, len(homes), rows):
        some = homes[start : start + rows, None]
        i, j = np.nonzero((np.bitwise_count((some ^ guests).view(np.uint64)) <= MAX_BITS) & (some < guests))
        yield some[i, 0], guests[j]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each anchor; rows come sorted by anchor."""
    rest = [np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0, dtype=bool)]

    def links(anchor, prints, home):
        starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        sizes = np.diff(np.r_[starts, len(anchor)])
        busy = (sizes > 1) & (np.add.reduceat(home, starts, dtype=np.int64) > 0)
        a, b = [], []
        for start, size in zip(starts[busy], sizes[busy]):
            own = slice(start, start + size)
            for x, y in close_pairs(prints[own][home[own]], prints[own]):
                a.append(x)
                b.append(y)
        if a:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    for batch in batches:
        new = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy(zero_copy_only=False)]
        rows = [np.concatenate(x) for x in zip(rest, new)]
        if not len(rows[0]):
            continue
        last = np.searchsorted(rows[0], rows[0][-1])  # this anchor may go on in the next batch
        rest = [x[last:] for x in rows]
        if last:
            yield from links(*(x[:last] for x in rows))
    if len(rest[0]):
        yield from links(*rest)


def near_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints (column ``print``) that differ in at most ``MAX_BITS`` bits."""
    return (
        prints.select("print")
        .mapInArrow(_to_anchors, "anchor long, print long, home boolean")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare, "a long, b long")
    )


def near_groups(docs: DataFrame) -> DataFrame:
    """The group of near-duplicates of each document.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``text_hash``,
    ``print``, ``component_id`` (the smallest ``doc_id`` that links reach; null
    if none of them has one) and ``first`` (the document of the group to keep:
    its ``doc_id`` and ``text_hash``). Null, empty and blank texts have
    fingerprint 0. Repeated rows share a fingerprint, so equal texts are
    compared once. An empty table gives no rows.
    """
    marked = stored(fingerprints(docs))
    by_print = stored(
        marked.groupBy("print").agg(
            F.min("doc_id").alias("least"), F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
        )
    )
    roots = components(near_links(by_print))
    rooted = by_print.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least", "first", F.coalesce("root", "print").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.min("first").alias("first"))
    members = stored(rooted.select("print", "root").join(groups, "root").drop("root"))
    return marked.join(members, "print").select("doc_id", "text_hash", "print", "component_id", "first")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_groups(documents(spark, data_dir)).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id."""
    firsts = near_groups(docs).select("first.doc_id", "first.text_hash").distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"))
    kept = rows.alias("r").join(firsts.alias("f"), F.expr("r.doc_id <=> f.doc_id and r.text_hash = f.text_hash"), "left_semi")
    copy = F.row_number().over(Window.partitionBy("doc_id", "text_hash").orderBy("text_hash"))
    return kept.withColumn("copy", copy).where("copy = 1").select("row.*")
