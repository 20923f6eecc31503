"""Exact search of the highest inner products by histograms of all scores.

Every pass scores all candidates for a batch of queries and counts, for each
query, how many scores fall into each bin of the range in which its k-th
highest score lies. The summed counts tell the bin that holds it, which the
next pass divides again, until one score is left. A last pass keeps the
candidates from that score up. Only counts and matches leave the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import stored
from ledgerline.llm.vectors import matrices, whole_vectors

TOP = 10
BINS = 1024
#: Components of the queries that are sent to all tasks at a time: 32 MB.
QUERY_COMPONENTS = 4_000_000
#: Counts that a task keeps at a time: 32 MB.
COUNTS = 8_000_000
SCORES_AT_ONCE = 4_000_000


class QueryBatch:
    """Some queries, and for each the lowest score and the width of the range that holds its k-th highest."""

    def __init__(self, rows: pa.Table, largest: float, k: int):
        """``largest`` is the largest absolute component of all candidates."""
        self.k = k
        self.ids, self.at, self.vectors = np.zeros(len(rows), dtype=np.int64), [], []
        done, bound = 0, np.zeros(len(rows))
        for ids, vectors in matrices(rows.column("id").combine_chunks(), rows.column("vector").combine_chunks()):
            at = np.arange(done, done := done + len(ids))
            self.ids[at], bound[at] = ids.to_numpy(), np.abs(vectors).sum(1) * largest
            self.at.append(at)
            self.vectors.append(vectors)
        if bound.max(initial=0) >= 2**53:
            raise ValueError("scores must be below 2^53, so that they are exact")
        self.low = -bound.astype(np.int64)
        self.width = 2 * bound.astype(np.int64) + 1
        self.above = np.zeros(len(rows), dtype=np.int64)

    def scores(self, ids: pa.Array, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Positions of queries, scores (a row for each) and whether each candidate counts for the query."""
        for at, queries in zip(self.at, self.vectors):
            if queries.shape[1] != vectors.shape[1]:
                continue
            step = max(1, SCORES_AT_ONCE // len(ids))
            for first in range(0, len(at), step):
                part = at[first : first + step]
                yield part, (queries[first : first + step] @ vectors.T).astype(np.int64), self.ids[part][:, None] != ids.to_numpy()

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many of a task's scores lie in each bin of each query's range."""
        step = -(-self.width // BINS)
        counts = np.zeros((len(self.ids), BINS), dtype=np.int64)
        for batch in batches:
            for ids, vectors in matrices(batch.column(0), batch.column(1)):
                for at, scores, other in self.scores(ids, vectors):
                    inside = scores - self.low[at][:, None]
                    query, candidate = np.nonzero(other & (inside >= 0) & (inside < self.width[at][:, None]))
                    found = inside[query, candidate] // step[at][query]
                    counts[at[0] : at[-1] + 1] += np.bincount(query * BINS + found, minlength=len(at) * BINS).reshape(-1, BINS)
        # Bins below those that hold k of a task's own scores can't hold the k-th highest of all.
        higher = counts[:, ::-1].cumsum(1)[:, ::-1] - counts
        query, found = np.nonzero((counts > 0) & (higher < self.k))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found), pa.array(counts[query, found])], names=["query", "bin", "n"])

    def narrow(self, counts: pa.Table) -> None:
        """Narrows each query's range to the bin of its k-th highest score (the lowest bin, if it has fewer)."""
        step = -(-self.width // BINS)
        query, found, n = (counts.column(c).to_numpy() for c in ("query", "bin", "n"))
        order = np.lexsort((-found, query))
        query, found, n = query[order], found[order], n[order]
        first = np.r_[True, query[1:] != query[:-1]][: len(query)]
        before = np.cumsum(n) - n
        before += self.above[query] - before[first][np.cumsum(first) - 1]
        holds = np.flatnonzero(before < self.k)  # the last of these bins of a query holds its k-th
        last = holds[np.r_[query[holds][1:] != query[holds][:-1], True][: len(holds)]]
        self.above[query[last]] = before[last]
        start = np.zeros(len(self.ids), dtype=np.int64)
        start[query[last]] = found[last] * step[query[last]]
        self.low += start
        self.width = np.minimum(step, self.width - start)

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's candidates from each query's k-th score up, without ties that k smaller ids beat."""
        kept = [np.zeros(0, dtype=np.int64)] * 3
        for batch in batches:
            for ids, vectors in matrices(batch.column(0), batch.column(1)):
                found = [kept]
                for at, scores, other in self.scores(ids, vectors):
                    query, candidate = np.nonzero(other & (scores >= self.low[at][:, None]))
                    found.append([at[query], scores[query, candidate], ids.to_numpy()[candidate]])
                query, score, of = (np.concatenate(c) for c in zip(*found))
                order = np.lexsort((of, -score, query))
                query, score, of = query[order], score[order], of[order]
                first = np.searchsorted(query, query)
                kept = [c[np.arange(len(query)) - first < self.k] for c in (query, score, of)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in kept], names=["query", "score", "match_id"])


def top_matches(candidates: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` candidates of highest inner product for each query, exactly.

    Both tables need ``id`` and ``vector`` of whole numbers without nulls (see
    ``whole_vectors``), whose products stay below 2^53. Returns ``query_id``, ``rank`` from 1, ``match_id`` and
    ``score``; ties go to the smaller id. A query has no rows with its own id
    or without an id as matches, only vectors of its own length, and fewer than
    ``k`` rows if there are no more. Repeated candidates count one by one; equal
    queries are answered once. Empty tables give no rows.
    """
    spark = candidates.sparkSession
    candidates = candidates.where("id is not null").select("id", "vector")
    queries = stored(queries.where("id is not null").select("id", "vector").distinct())
    components, most, longest = queries.agg(F.sum(F.size("vector")), F.count("*"), F.max(F.size("vector"))).first()
    largest = candidates.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0]
    results = []
    if most and largest is not None:
        # Dealt by hash, so that a batch holds about half of what is allowed.
        n_batches = 1 + max(2 * components // QUERY_COMPONENTS, 2 * most * BINS // COUNTS)
        for number in range(n_batches):
            batch = QueryBatch(queries.where(F.pmod(F.xxhash64("id", "vector"), F.lit(n_batches)) == number).toArrow(), largest, k)
            while len(batch.ids) and batch.width.max() > 1:
                counts = candidates.mapInArrow(batch.count, "query long, bin long, n long")
                batch.narrow(counts.groupBy("query", "bin").agg(F.sum("n").alias("n")).toArrow())
            results.append(best_of(candidates, batch))
    if not results:
        return spark.createDataFrame([], "query_id long, rank int, match_id long, score long")
    return reduce(DataFrame.unionAll, results)


def best_of(candidates: DataFrame, batch: QueryBatch) -> DataFrame:
    """Ranks the matches of all tasks; each has ``k`` for a query at most."""
    ids = batch.ids.tolist()
    found = candidates.mapInArrow(batch.matches, "query long, score long, match_id long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "match_id")))
    names = candidates.sparkSession.createDataFrame(list(enumerate(ids)), "query long, query_id long")
    return ranked.where(F.col("rank") <= batch.k).join(F.broadcast(names), "query").select("query_id", "rank", "match_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten closest other embeddings to each hundredth one."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), "vec_id", "embedding")
    found = top_matches(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("match_id").alias("vec_id"), "score")
