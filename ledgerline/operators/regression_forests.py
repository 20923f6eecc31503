"""Random forests that predict a number, grown where the rows of a node fit one task.

The first splits of a tree, whose nodes hold many rows, are chosen from sums
that Spark adds up over all its tasks. Once a node holds few rows, these are
brought together and one task grows the rest of the tree below it. So no task
holds many rows, however large the table is, unless their features are alike
and cannot split them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

#: Bins of a feature: one more than its cuts.
BINS = 32
#: A node of more drawn rows is split by sums over all tasks.
NODE_ROWS = 50_000
#: Sums that one task keeps at a time, about.
SUMS = 4_000_000
#: Trees whose nodes make up one task, about.
TREES_PER_TASK = 20
#: How often a row is drawn for a tree: shares of rows drawn at most 0, 1, 2 ... times.
DRAWN = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

Splits = dict[int, tuple[int, int]]


def _draws(keys: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often each row is drawn for a tree, told by its key alone (as if with replacement)."""
    x = keys.astype(np.uint64) + np.uint64((seed * 1_000_003 + tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(DRAWN, (x ^ (x >> np.uint64(31))) / 2.0**64).astype(np.uint8)


def _node(bins: np.ndarray, splits: Splits) -> np.ndarray:
    """The node of each row: the first is 1, and node i has the children 2i and 2i + 1."""
    node = np.ones(len(bins), dtype=np.int64)
    for i, (feature, cut) in sorted(splits.items()):
        here = np.flatnonzero(node == i)
        node[here] = 2 * i + (bins[here, feature] > cut)
    return node


def _grow(bins: np.ndarray, y: np.ndarray, drawn: np.ndarray, depth: int) -> np.ndarray:
    """For each row the mean of the drawn rows in its leaf of a tree of that depth."""
    known = np.flatnonzero(drawn)
    w = drawn[known].astype(float)
    middle = np.average(y[known], weights=w)
    wy = w * (y[known] - middle)
    columns = np.ascontiguousarray(bins[known].T)
    orders = list(columns.argsort(axis=1, kind="stable").astype(np.int32))  # by feature, the drawn rows by node and bin
    found, live, node = np.zeros(len(y)), np.arange(len(y)), np.zeros(len(y), dtype=np.uint16)
    for level in range(depth + 1):
        own = np.zeros(len(y), dtype=np.uint16)
        own[live] = node
        own = own[known]
        rows = orders[0]
        n, total = np.bincount(own[rows], w[rows]), np.bincount(own[rows], wy[rows])
        found[live] = (total / n)[node]
        if level == depth:
            break
        at = np.repeat(np.arange(len(n)), np.bincount(own[rows]))
        same = at[1:] == at[:-1]
        before_n, before = np.cumsum(n) - n, np.cumsum(total) - total
        best, feature, cut = total**2 / n * (1 + 1e-9) + 1e-9, np.full(len(n), -1), np.zeros(len(n), dtype=int)
        for f, column in enumerate(columns):
            orders[f] = rows = orders[f][own[orders[f]].argsort(kind="stable")]
            value = column[rows]
            ends = np.flatnonzero((value[1:] != value[:-1]) & same)
            if not len(ends):
                continue
            of = at[ends]
            left_n, left = w[rows].cumsum()[ends] - before_n[of], wy[rows].cumsum()[ends] - before[of]
            gain = left**2 / left_n + (total[of] - left) ** 2 / (n[of] - left_n)
            first = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
            top = best.copy()
            top[of[first]] = np.maximum.reduceat(gain, first)
            place = np.flatnonzero((gain == top[of]) & (gain > best[of]))[::-1]  # of equal cuts the lowest is kept
            best[of[place]], feature[of[place]], cut[of[place]] = gain[place], f, value[ends[place]]
        split = feature >= 0
        if not split.any():
            break
        going = split[own]
        orders = [rows[going[rows]] for rows in orders]
        live, node = live[split[node]], node[split[node]]
        child = 2 * (np.cumsum(split) - 1)
        node = (child[node] + (bins[live, feature[node]] > cut[node])).astype(np.uint16)
    return found + middle


def _best_split(sums: pd.DataFrame) -> pd.DataFrame:
    """The split of one node from its drawn rows (``n``) and their ``total`` by feature and bin; no row if none helps."""
    best = (0.0, None)
    for feature, own in sums.groupby("feature"):
        own = own.sort_values("bin")
        n, total = own.n.to_numpy(), own.total.to_numpy()
        left_n, left = n.cumsum()[:-1], total.cumsum()[:-1]
        gain = left**2 / left_n + (total.sum() - left) ** 2 / (n.sum() - left_n) - total.sum() ** 2 / n.sum()
        if len(gain) and gain.max() > best[0] + 1e-9 * (1 + abs(best[0])):
            i = gain.argmax()
            best = gain[i], (sums.place.iloc[0], feature, own.bin.iloc[i], left_n[i], n.sum() - left_n[i])
    return pd.DataFrame([best[1]] if best[1] else [], columns=["place", "feature", "cut", "left_rows", "right_rows"])


def forest_means(rows: DataFrame, trees: int = 200, depth: int = 12, seed: int = 42, node_rows: int = NODE_ROWS) -> DataFrame:
    """The rows that are ``asked``, with the ``prediction`` of their forest.

    ``rows`` have ``forest`` (an int from 0), ``key`` (a random long that decides
    for which trees the row is drawn), ``train`` (the forest learns from it),
    ``asked``, ``features`` (an array of numbers) and ``y``. Every split may use
    every feature. Each forest bins a feature at even shares of the rows that it
    learns from. Rows of a forest that has none to learn from are left out.
    """
    size, count = rows.agg(F.max(F.size("features")), F.count("*")).first()
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, count // NODE_ROWS)
    copy = F.row_number().over(Window.partitionBy("forest", "key").orderBy("key"))  # equal rows are drawn each on its own
    rows = rows.repartitionByRange(parts, "forest", "key").withColumn("key", F.xxhash64("key", copy))
    rows = materialize(rows.withColumn("row", F.monotonically_increasing_id()))
    shares = [i / (BINS - 1) for i in range(BINS - 1)]
    of_feature = [F.array_distinct(F.percentile_approx(F.get("features", F.lit(i)), shares)) for i in range(size)]
    told = rows.where("train").groupBy("forest").agg(F.count("*"), F.avg("y"), F.array(*of_feature)).collect()
    cuts = {forest: (mean, [np.array(c) for c in own]) for forest, _, mean, own in told}
    splits: dict[tuple[int, int], Splits] = {(forest, tree): {} for forest in cuts for tree in range(trees)}

    def by_forest(batches: Iterator[pd.DataFrame]):
        for batch in batches:
            for forest, part in batch.groupby("forest"):
                if forest in cuts:
                    values = np.stack(part.features.to_numpy())
                    yield forest, part, np.stack([np.searchsorted(c, values[:, i]) for i, c in enumerate(cuts[forest][1])], axis=1).astype(np.uint8)

    def summed(places: dict[tuple[int, int], dict[int, int]]) -> DataFrame:
        def add_up(batches):
            sums = np.zeros((2, sum(map(len, places.values())) * size * BINS))
            for forest, part, bins in by_forest(batches):
                learnt = part.train.to_numpy()
                bins, keys, y = bins[learnt], part.key.to_numpy()[learnt], part.y.to_numpy()[learnt] - cuts[forest][0]
                for tree in (t for f, t in places if f == forest):
                    drawn, node = _draws(keys, seed, tree), _node(bins, splits[forest, tree])
                    for i, place in places[forest, tree].items():
                        here = np.flatnonzero((node == i) & (drawn > 0))
                        at = (bins[here] + BINS * np.arange(size)).ravel()
                        own = slice(place * size * BINS, (place + 1) * size * BINS)
                        for k, amount in enumerate((drawn[here], drawn[here] * y[here])):
                            sums[k, own] += np.bincount(at, np.repeat(amount, size), size * BINS)
            used = np.flatnonzero(sums[0])
            yield pd.DataFrame({"place": used // (size * BINS), "feature": used // BINS % size, "bin": used % BINS, "n": sums[0, used], "total": sums[1, used]})

        sums = rows.mapInPandas(add_up, "place int, feature int, bin int, n double, total double")
        return sums.groupBy("place", "feature", "bin").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))

    large = [(forest, tree, 1) for forest, n, *_ in told if n > node_rows for tree in range(trees)]
    while large:
        now, large = large[: max(1, SUMS // (size * BINS))], large[max(1, SUMS // (size * BINS)) :]
        places: dict[tuple[int, int], dict[int, int]] = {}
        for place, (forest, tree, i) in enumerate(now):
            places.setdefault((forest, tree), {})[i] = place
        best = summed(places).groupBy("place").applyInPandas(_best_split, "place int, feature int, cut int, left_rows double, right_rows double")
        for place, feature, cut, *parts in best.collect():
            forest, tree, i = now[place]
            splits[forest, tree][i] = feature, cut
            large += [(forest, tree, 2 * i + k) for k, n in enumerate(parts) if n > node_rows and (2 * i).bit_length() <= depth]

    def deal(batches):
        for forest, part, bins in by_forest(batches):
            learnt, asked, keys, row, y = (part[c].to_numpy() for c in ("train", "asked", "key", "row", "y"))
            for tree in range(trees):
                drawn, node = _draws(keys, seed, tree) * learnt, _node(bins, splits[forest, tree])
                dealt = []
                for i in np.unique(node):
                    here = np.flatnonzero((node == i) & (asked | (drawn > 0)))
                    packed = (np.where(asked, row, -1)[here], y[here], drawn[here], bins[here])
                    dealt.append((forest, tree, i, *(a.tobytes() for a in packed)))
                yield pd.DataFrame(dealt, columns=["forest", "tree", "node", "row", "y", "drawn", "bins"])

    def finish(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        row, y, drawn, bins = (
            np.frombuffer(b"".join(parts[c]), kind) for c, kind in (("row", np.int64), ("y", float), ("drawn", np.uint8), ("bins", np.uint8))
        )
        asked = row >= 0
        if not asked.any():
            return pd.DataFrame({"row": [], "vote": []})
        votes = _grow(bins.reshape(len(row), size), y, drawn, depth + 1 - int(key[2]).bit_length())
        return pd.DataFrame({"row": row[asked], "vote": votes[asked]})

    dealt = rows.mapInPandas(deal, "forest int, tree int, node long, row binary, y binary, drawn binary, bins binary")
    tasks = max(1, math.ceil(len(splits) / TREES_PER_TASK))
    votes = dealt.repartition(tasks, "forest", "tree", "node").groupBy("forest", "tree", "node").applyInPandas(finish, "row long, vote double")
    return rows.where("asked").join(votes.groupBy("row").agg(F.avg("vote").alias("prediction")), "row").drop("row")
