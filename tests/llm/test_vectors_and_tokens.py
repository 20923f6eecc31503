"""Exact search, whitening and token alignment against plain computations, on small rows that the tests make up."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import token_alignment, top_matches, whitening
from ledgerline.llm.vectors import whole_vectors

VECTORS = "vec_id long, embedding array<float>, id string, vector int, rank int, n int"


@pytest.fixture(scope="module")
def rows():
    """Random vectors, many copies of one, and rows that can't take part; other columns clash with the operators' own."""
    draw = np.random.default_rng(3)
    found = [(i, draw.normal(size=6).round(2).tolist()) for i in range(120)]
    found += [(200 + i, found[7][1]) for i in range(40)]
    odd = [(300, None), (301, []), (302, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (303, [float("nan")] * 6), (304, [float("inf")] + [0.0] * 5), (None, [9.0] * 6)]
    return [*found, found[5], (400, [2.0, 1.0]), (401, [1.0, 1.0]), *odd]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    table = spark.createDataFrame([(i, v, "x", 1, 2, 3) for i, v in rows], VECTORS).repartition(5)
    return whole_vectors(table, "vec_id", "embedding")


def plain_vectors(rows):
    whole = [(i, np.floor(1024 * np.array(v, dtype=np.float32).astype(float))) for i, v in rows if v and None not in v]
    return [(i, v.astype(int)) for i, v in whole if np.isfinite(v).all() and np.abs(v).max() < 2**40]


@pytest.mark.parametrize("k", [1, 10, 500])
def test_matches_are_the_highest_products(vectors, rows, k):
    known = [(i, v) for i, v in plain_vectors(rows) if i is not None]
    want = []
    for query in {(i, tuple(v)) for i, v in known if i % 20 == 0 or i == 401}:
        scores = sorted((-int(v @ np.array(query[1])), i) for i, v in known if i != query[0] and len(v) == len(query[1]))
        want += [(query[0], rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    found = top_matches.top_matches(vectors, vectors.where("id % 20 = 0 or id = 401"), k)
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_batches_of_queries_give_the_same_matches(vectors, monkeypatch):
    whole = set(map(tuple, top_matches.top_matches(vectors, vectors).collect()))
    monkeypatch.setattr(top_matches, "QUERY_COMPONENTS", 500)
    assert set(map(tuple, top_matches.top_matches(vectors, vectors).collect())) == whole


def test_no_vectors_no_matches(vectors):
    nothing = vectors.where("false")
    assert top_matches.top_matches(vectors, nothing).count() == top_matches.top_matches(nothing, vectors).count() == 0


def test_whitened_rows_match_direct_eigenvectors(vectors, rows):
    known = [(i, v) for i, v in plain_vectors(rows) if len(v) == 6]
    x = np.array([v for _, v in known])
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = whitening.whitened(vectors, 4).toPandas().fillna({"id": -1}).sort_values("id", kind="stable")
    order = np.argsort([-1 if i is None else i for i, _ in known], kind="stable")
    got = found.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(np.abs(got), np.abs(want[order]), atol=1e-9)
    assert found.identity_error.max() < 1e-9
    assert np.allclose(found.explained[:4], values[::-1][:4] / values.sum())
    deviations = ((len(x) * x - x.sum(0)) ** 2).sum(1)
    assert found.deviation.to_numpy().reshape(-1, 4)[:, 0].tolist() == deviations[order].tolist()


@pytest.mark.parametrize("values", [[5.0] * 5 + [4.0] * 6 + [1.0] * 9, [3.0] * 12, [9.0, 8.0] + [0.0] * 8, [10.0**-i for i in range(11)], [2.0]])
def test_components_of_close_equal_and_missing_variances(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values), len(values))))[0]
    matrix = turn * values @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, directions = whitening.largest_components(matrix, 8)
    want = [v for v in sorted(values, reverse=True)[:8] if v]
    assert np.allclose(found, want, atol=1e-12)
    assert np.allclose(matrix @ directions, directions * found, atol=1e-11)
    assert np.allclose(directions.T @ directions, np.eye(len(want)), atol=1e-12)
    for cut in (0.5, 2.5, 4.5):
        assert whitening.eigenvalues_above(matrix, cut) == sum(v > cut for v in values)


def test_equal_vectors_have_no_components(spark, vectors):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "id long, vector array<double>")
    assert whitening.whitened(same).count() == whitening.whitened(vectors.where("false")).count() == 0


TEXTS = [
    "The quick brown fox, it's quick!", "the  quick\n\nbrown\tfox ", " leading", "trailing ", "\n", " ", "", None, "ça là — über naïve Straße",
    "日本語 の テキスト 🙂🙂 x", "a" * 5000, "ha" * 999 + " end", "12345 6789,0 == != <s> <|endoftext|> <unk> <0x41>", "the quick brown fox",
    "has a ▁ sign", "the quick   brown \x1c fox \x85 é", "the quick brown fox " * 300,
]


def test_alignment_matches_cuts_at_common_ends(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    docs = spark.createDataFrame([(i, t, 1, "g") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a int, groups string")
    with open(files[0], encoding="utf-8") as a, open(files[1], "rb") as b:
        both = token_alignment.TokenizerPair(a.read(), b.read())
    aligned, in_docs = {}, Counter()
    for i, text in enumerate(TEXTS):
        if not text or "▁" in text:
            aligned[i] = []
            continue
        ids = both.a.encode(" " + text, add_special_tokens=False).ids, both.b.encode(text)
        ends = [np.cumsum([len(spelt[t]) for t in side]).tolist() for spelt, side in zip(both.bytes, ids)]
        groups, last = [], 0
        for cut in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[t for t, e in zip(side, at) if last < e <= cut] for side, at in zip(ids, ends)])
            last = cut
        aligned[i] = groups
        in_docs.update({(a, b) for of_a, of_b in groups for a in of_a for b in of_b})
    most = defaultdict(int)
    for (a, _), n in in_docs.items():
        most[a] = max(most[a], n)
    want = set()
    for i, groups in aligned.items():
        links = [(a, b) for of_a, of_b in groups for a in of_a for b in of_b]
        told = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        sizes = (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links))
        want.add((i, *sizes, told, sum(in_docs[p] == most[p[0]] for p in links), sum(in_docs[p] for p in links)))
    found = token_alignment.align_tokens(docs.repartition(4), *files)
    assert set(map(tuple, found.collect())) == want
    assert token_alignment.align_tokens(docs.where("false"), *files).count() == 0
    short = token_alignment.align_tokens(docs, *files, digest=True).select("doc_id", "groups")
    assert set(map(tuple, short.collect())) == set(map(tuple, found.select("doc_id", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).collect()))


def test_long_blocks_are_aligned_in_portions(monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        both = token_alignment.TokenizerPair(a.read(), b.read())
    docs = pa.table({"doc_id": range(len(TEXTS)), "text": TEXTS})
    whole = pa.Table.from_batches(token_alignment.aligned_block(0, docs, both, False))
    monkeypatch.setattr(token_alignment, "WORDS_AT_ONCE", 7)
    monkeypatch.setattr(token_alignment, "WORDS_ALIGNED", 5)
    columns = ["doc_id", *token_alignment.SIZES, "groups", "words", "times", "pairs", "pair_docs"]
    assert pa.Table.from_batches(token_alignment.aligned_block(0, docs, both, False)).select(columns) == whole.select(columns)


def test_intervals_coalesce_where_none_overlap():
    draw = np.random.default_rng(8)
    starts = draw.integers(0, 300, 80)
    ends = starts + draw.integers(1, 6, 80)
    group = token_alignment.coalesced(starts, ends)
    covered = {x for s, e in zip(starts, ends) for x in range(s, e - 1)}  # positions that no cut may follow
    for i in range(80):
        for j in range(80):
            apart = any(x not in covered for x in range(min(starts[i], starts[j]), max(ends[i], ends[j]) - 1))
            assert (group[i] != group[j]) == apart
