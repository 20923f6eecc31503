"""A hidden Markov language model trained over a whole corpus.

Latent states follow one another through a text and emit its words. Expected
counts of every word in every state are kept in a table, which each Baum-Welch
round sums anew over all texts. Each word also counts as seen once more, in the
states that words with its ending are in; that is all there is to go by for
unknown words. So the model gives every text an exact probability, which the
scaled forward recursion computes over the whole text.

Documents are handled in blocks with a vocabulary each. Words are dealt into
shards by hash. In every round a block tells each shard how its words' places
are shared among the states, and each shard answers with the shares over all
blocks. Such a message is one row of 16-bit fractions; blocks and shards are
stored in buckets, so that nothing else moves between machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import SPACES, documents, in_buckets, new_path, remove_stored, stored, text_blocks

STATES = 6
#: Words are of one kind if their endings have the same hash; kind 0 is the end of a text.
KINDS = 256
ROUNDS = 5
BLOCK_BYTES = 24_000_000
#: Training keeps the states of so many tokens at a time.
TOKENS_AT_ONCE = 500_000
#: Words of a shard, counted once for each block.
SHARD_WORDS = 1_000_000
#: Stands for the end of a text in vocabularies; no word is white space.
END = b"\n"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BLOCKS = (
    "block long, doc_id long, learn boolean, tokens binary, "
    "words array<long>, word_kinds array<int>, seen array<int>"
)
BLOCK_ROWS = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.int64()), ("learn", pa.bool_()), ("tokens", pa.binary()),
    ("words", pa.list_(pa.int64())), ("word_kinds", pa.list_(pa.int32())), ("seen", pa.list_(pa.int32())),
])


def word_kind(word: bytes) -> int:
    return 0 if word == END else 1 + crc32(word[-3:]) % (KINDS - 1)


def encoded_block(block: int, docs: pa.Table) -> Iterator[pa.RecordBatch]:
    """Encodes texts by the positions of their words in the block's vocabulary, which follows them."""
    n = len(docs)
    texts = pc.ascii_trim(pc.ascii_lower(pc.fill_null(docs.column(1), "").combine_chunks()), characters=SPACES)
    texts = texts.filter(has_words := pc.not_equal(texts, ""))
    cut = pc.ascii_split_whitespace(texts)
    sizes = np.ones(n, dtype=np.int64)  # with the end
    sizes[has_words.to_numpy(zero_copy_only=False)] += cut.value_lengths().to_numpy()
    coded = cut.flatten().dictionary_encode()
    vocabulary, ends = len(coded.dictionary) + 1, np.cumsum(sizes)
    tokens = np.full(ends[-1], vocabulary - 1, dtype=np.int32)
    is_word = np.ones(len(tokens), dtype=bool)
    is_word[ends - 1] = False
    tokens[is_word] = coded.indices.to_numpy()

    kinds, words = np.empty(vocabulary, dtype=np.int32), np.empty(vocabulary, dtype=np.uint64)
    for at in range(0, vocabulary, 20_000):
        some = coded.dictionary[at : at + 20_000].cast(pa.binary()).to_pylist()
        some += [END] * (at + 20_000 >= vocabulary)
        kinds[at : at + 20_000] = list(map(word_kind, some))[: vocabulary - at]
        words[at : at + 20_000] = list(map(xxhash.xxh64_intdigest, some))[: vocabulary - at]
    learn = pc.fill_null(docs.column(2), False).combine_chunks()
    seen = np.bincount(tokens[np.repeat(learn.to_numpy(zero_copy_only=False), sizes)], minlength=vocabulary)

    offsets = pa.py_buffer(np.r_[0, 4 * ends].astype(np.int32))
    columns = {"doc_id": docs.column(0).combine_chunks(), "learn": learn, "tokens": pa.Array.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(tokens)])}
    own = {"words": [words.view(np.int64)], "word_kinds": [kinds], "seen": [seen.astype(np.int32)]}
    for rows, size in ((columns, n), (own, 1)):
        rows["block"] = np.full(size, block)
        yield pa.RecordBatch.from_arrays([pa.array(rows[f.name], f.type) if f.name in rows else pa.nulls(size, f.type) for f in BLOCK_ROWS], schema=BLOCK_ROWS)


def encoded_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 32
    for number, block in enumerate(text_blocks(batches, BLOCK_BYTES)):
        yield from encoded_block(first + number, block)


@dataclass
class HiddenMarkovModel:
    """Probabilities of first states, next states (row: from) and kinds of token (row: state)."""

    first: np.ndarray
    following: np.ndarray
    kinds: np.ndarray

    @classmethod
    def start(cls, kind_counts: np.ndarray, states: int = STATES) -> HiddenMarkovModel:
        """States that tend to last, each with the corpus's kinds in seeded random proportions."""
        shares = (kind_counts + 1) * np.random.default_rng(42).uniform(0.3, 1.7, (states, len(kind_counts)))
        following = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), following, shares / shares.sum(1, keepdims=True))

    @classmethod
    def from_counts(cls, counts: np.ndarray, states: int, kinds: int) -> HiddenMarkovModel:
        """The model that makes expected counts likeliest; a small count is added to each."""
        first, following, emitted = np.split(counts + 0.01, [states, states + states * states])
        following, emitted = following.reshape(states, states), emitted.reshape(states, kinds)
        return cls(first / first.sum(), following / following.sum(1, keepdims=True), emitted / emitted.sum(1, keepdims=True))

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural logarithm of each sequence's probability, by the scaled forward recursion."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        sizes = np.array([len(texts[i]) for i in order])
        values, starts = np.concatenate([texts[i] for i in order]), np.cumsum(sizes) - sizes
        emit, total = np.ascontiguousarray(self.kinds.T), np.zeros(len(texts))
        ahead, active = np.tile(self.first, (len(texts), 1)), len(texts)
        for t in range(sizes[0]):
            while sizes[active - 1] <= t:
                active -= 1
            now = ahead[:active] * emit[values[starts[:active] + t]]
            scale = now.sum(1)
            total[:active] += np.log(scale)
            ahead = (now / scale[:, None]) @ self.following
        out = np.empty(len(texts))
        out[order] = total
        return out

    def expected_counts(self, texts: list[np.ndarray]) -> np.ndarray:
        """Baum-Welch counts of first states, next states and kinds over whole texts.

        Texts too long to keep all states run twice: a first run keeps the
        states ahead of each span; spans are then run again from the last to
        the first, with all their states at hand.
        """
        states, n_kinds = self.kinds.shape
        texts = sorted(texts, key=len, reverse=True)
        sizes = np.array([len(t) for t in texts])
        tokens, starts = np.concatenate(texts), np.cumsum(sizes) - sizes
        active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # texts longer than t
        emit = np.ascontiguousarray(self.kinds.T, dtype=np.float32)
        following = self.following.astype(np.float32)

        def run(ahead: np.ndarray, first: int, end: int, keep: bool) -> tuple[np.ndarray, list]:
            kept = []
            for t in range(first, end):
                n = active[t]
                seen = tokens[starts[:n] + t]
                emitted = emit[seen]
                now = ahead[:n] * emitted
                scale = now.sum(1, keepdims=True)
                now /= scale
                ahead = now @ following
                if keep:
                    kept.append((seen, now, emitted / scale))
            return ahead, kept

        cuts = np.unique(np.r_[0, np.searchsorted(np.cumsum(active), np.arange(TOKENS_AT_ONCE, sizes.sum() - TOKENS_AT_ONCE // 2, TOKENS_AT_ONCE)), len(active)])
        spans = list(zip(cuts.tolist(), cuts[1:].tolist()))
        ahead = [np.tile(self.first.astype(np.float32), (len(texts), 1))]
        for span in spans[:-1]:
            ahead.append(run(ahead[-1], *span, keep=False)[0])

        moves, by_kind = np.zeros((states, states)), np.zeros((states, n_kinds))
        back, later = np.ones((len(texts), states), dtype=np.float32), None
        for span in reversed(spans):
            found = run(ahead.pop(), *span, keep=True)[1]
            weights = []
            for seen, now, scaled in reversed(found):
                if later is not None:
                    moves += now[: len(later)].T @ later
                    back[: len(later)] = later @ following.T
                weights.append(now * back[: len(now)])
                later = scaled * back[: len(now)]
            seen = np.concatenate([f[0] for f in reversed(found)])
            each = np.concatenate(weights)
            for s in range(states):
                by_kind[s] += np.bincount(seen, each[:, s], minlength=n_kinds)
        return np.concatenate([weights[-1].sum(0), (moves * self.following).ravel(), by_kind.ravel()])


def by_length(texts: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Texts of similar length together, some ``TOKENS_AT_ONCE`` at a time."""
    waiting, size = [], 0
    for text in sorted(texts, key=len, reverse=True):
        waiting.append(text)
        size += len(text)
        if size >= TOKENS_AT_ONCE:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


@dataclass
class WordStates:
    """What all blocks share: first and next states, the states of each kind (row: state), and all counts of each state."""

    first: np.ndarray
    following: np.ndarray
    leaning: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, model: HiddenMarkovModel, by_kind: np.ndarray, types: np.ndarray) -> WordStates:
        """``by_kind`` has the expected counts of each state's kinds, ``types`` the number of words of each kind."""
        leaning = (by_kind + 0.01) / (by_kind + 0.01).sum(0)
        return cls(model.first, model.following, leaning, by_kind.sum(1) + leaning @ (types + 1))  # one unknown word of each kind

    def over(self, kinds: np.ndarray, expected: np.ndarray) -> HiddenMarkovModel:
        """The model over a vocabulary, given its words' kinds and expected counts (row: word)."""
        return HiddenMarkovModel(self.first, self.following, (expected.T + self.leaning[:, kinds]) / self.totals[:, None])


ASKED = "shard int, block long, words binary, word_kinds binary, seen binary"
#: From blocks to shards: shares of a block's words. A block's row without a shard has its sums instead.
TOLD = "shard int, block long, shares binary, sums array<double>"
#: From shards to blocks: shares of the block's words over all blocks, and how often training texts have them.
ANSWERED = "of_shard int, of_block long, shares binary, n binary"


LEARNT = "learn or words is not null"


def packed_shares(expected: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Expected counts of words (rows) by state as 16-bit fractions of their places."""
    return np.rint(np.clip(expected / np.maximum(n, 1)[:, None], 0, 1) * 65535).astype(np.uint16)


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def by_shard(words: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of words in the order of their shards, the shards there are, and where each begins."""
    shard = words % shards
    order = np.argsort(shard, kind="stable")
    return order, *np.unique(shard[order], return_index=True)


def answers(asked: pa.Table, told: pa.Table | None, start: np.ndarray) -> pa.Table:
    """A shard's answers to all blocks. Before the first round, ``start`` has the shares of each kind (row: state)."""
    asked = asked.sort_by("block")
    words, seen = joined(asked.column("words"), np.int64), joined(asked.column("seen"), np.int32)
    if told is None:
        shares = start.T[joined(asked.column("word_kinds"), np.uint8)]
    else:
        shares = joined(told.sort_by("block").column("shares"), np.uint16).reshape(-1, STATES) / 65535
    different, at = np.unique(words, return_inverse=True)
    n = np.bincount(at, weights=seen, minlength=len(different))
    total = np.stack([np.bincount(at, weights=shares[:, s] * seen, minlength=len(different)) for s in range(STATES)], axis=1)
    packed, n = packed_shares(total, n)[at], n.astype(np.int64)[at]
    cuts = np.cumsum([len(w.as_py()) // 8 for w in asked.column("words")])[:-1]
    return pa.table({
        "of_shard": asked.column("shard"),
        "of_block": asked.column("block"),
        "shares": pa.array([x.tobytes() for x in np.split(packed, cuts)], pa.binary()),
        "n": pa.array([x.tobytes() for x in np.split(n, cuts)], pa.binary()),
    })


class Block:
    """A block's texts and vocabulary, with the counts of its words in the whole corpus."""

    def __init__(self, rows: pa.Table, answered: pa.Table, shards: int):
        own = rows.filter(rows.column("words").is_valid())
        self.number = own.column("block")[0].as_py()
        self.words, self.kinds, self.seen = (own.column(c).combine_chunks().flatten().to_numpy() for c in ("words", "word_kinds", "seen"))
        self.rows = rows.filter(rows.column("tokens").is_valid())
        self.order, self.shards, self.cuts = by_shard(self.words, shards)
        answered = answered.sort_by("of_shard")
        self.n, self.expected = np.empty(len(self.words), dtype=np.int64), np.empty((len(self.words), STATES))
        self.n[self.order] = joined(answered.column("n"), np.int64)
        self.expected[self.order] = joined(answered.column("shares"), np.uint16).reshape(-1, STATES) / 65535
        self.expected *= self.n[:, None]

    def texts(self, learn: bool = False) -> list[np.ndarray]:
        rows = self.rows.filter(self.rows.column("learn")) if learn else self.rows
        return [np.frombuffer(t.as_py(), dtype=np.int32) for t in rows.column("tokens")]

    def count(self, states: WordStates) -> pa.Table:
        """One round of Baum-Welch over the texts to learn from."""
        model = states.over(self.kinds, self.expected)
        total = np.zeros(STATES * (1 + STATES + len(self.words)))
        for texts in by_length(self.texts(learn=True)):
            total += model.expected_counts(texts)
        moves, by_word = np.split(total, [STATES * (1 + STATES)])
        by_word = by_word.reshape(STATES, -1)
        by_kind = [np.bincount(self.kinds, w, minlength=KINDS) for w in by_word]
        shares = np.split(packed_shares(by_word.T, self.seen)[self.order], self.cuts[1:])
        return pa.table({
            "shard": pa.array([*self.shards, None], pa.int32()),
            "block": pa.array([self.number] * (len(shares) + 1), pa.int64()),
            "shares": pa.array([*(x.tobytes() for x in shares), None], pa.binary()),
            "sums": pa.array([None] * len(shares) + [np.concatenate([moves, *by_kind])], pa.list_(pa.float64())),
        })


class Corpus:
    """Blocks of documents and shards of words, which answer each other."""

    def __init__(self, slim: DataFrame):
        self.spark = slim.sparkSession
        self.blocks = in_buckets(slim.mapInArrow(encoded_blocks, BLOCKS), "block")
        vocabularies = self.blocks.where("words is not null")
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        n_words = vocabularies.agg(F.coalesce(F.sum(F.size("words")), F.lit(0))).first()[0]
        self.shards = shards = parts * (1 + n_words // (parts * SHARD_WORDS))

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, *vocabulary in zip(*(batch.column(c) for c in ("block", "words", "word_kinds", "seen"))):
                    words, kinds, seen = (np.array(v.values) for v in vocabulary)
                    order, found, cuts = by_shard(words, shards)
                    parts = [[x.tobytes() for x in np.split(v[order], cuts[1:])] for v in (words, kinds.astype(np.uint8), seen)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found, pa.int32()), pa.array([block.as_py()] * len(found), pa.int64()), *(pa.array(p, pa.binary()) for p in parts)],
                        names=["shard", "block", "words", "word_kinds", "seen"],
                    )

        self.asked = in_buckets(vocabularies.mapInArrow(ask, ASKED).repartition(parts, "shard"), "shard")

        def count(rows: pa.Table) -> pa.Table:
            words, first, at = np.unique(joined(rows.column("words"), np.int64), return_index=True, return_inverse=True)
            kinds, n = joined(rows.column("word_kinds"), np.uint8)[first], np.bincount(at, joined(rows.column("seen"), np.int32))
            return pa.table({"kind": np.arange(KINDS), "n": np.bincount(kinds, n, KINDS), "types": np.bincount(kinds, n > 0, KINDS)})

        self.tokens, self.types = np.zeros(KINDS), np.zeros(KINDS)
        counts = self.asked.groupBy("shard").applyInArrow(count, "kind long, n double, types double")
        for kind, n, types in counts.groupBy("kind").agg(F.sum("n"), F.sum("types")).collect():
            self.tokens[kind], self.types[kind] = n, types

    def answered(self, told: DataFrame | None, start: np.ndarray) -> DataFrame:
        asked = self.asked.groupBy("shard")
        if told is None:
            return asked.applyInArrow(lambda rows: answers(rows, None, start), ANSWERED)
        told = told.where("shard is not null").select(F.col("shard").alias("of_shard"), "block", "shares")
        return asked.cogroup(told.groupBy("of_shard")).applyInArrow(lambda rows, found: answers(rows, found, start), ANSWERED)

    def each_block(self, answered: DataFrame, apply, schema: str, rows: str = "true") -> DataFrame:
        """``apply`` to each block with its answers."""
        shards = self.shards
        pairs = self.blocks.where(rows).groupBy("block").cogroup(answered.groupBy("of_block"))
        return pairs.applyInArrow(lambda rows, found: apply(Block(rows, found, shards)), schema)


def train(corpus: Corpus, rounds: int = ROUNDS) -> tuple[WordStates, DataFrame]:
    """Baum-Welch over the texts to learn from: what blocks share, and the shards' last answers.

    Each round's table replaces the one before, and its shuffle files go when it is stored.
    """
    spark = corpus.spark
    model = HiddenMarkovModel.start(corpus.tokens)
    start = model.kinds / model.kinds.sum(0)
    states, told, path = WordStates.of(model, corpus.tokens * start, corpus.types), None, None
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        for _ in range(rounds):
            last, path = path, new_path(spark)
            told = stored(corpus.each_block(corpus.answered(told, start), lambda block, states=states: block.count(states), TOLD, LEARNT), path)
            if last:
                remove_stored(spark, last)
            sums = np.zeros(STATES * (1 + STATES + KINDS))
            for at, total in told.select(F.posexplode("sums").alias("at", "x")).groupBy("at").agg(F.sum("x")).collect():
                sums[at] = total
            model = HiddenMarkovModel.from_counts(sums, STATES, KINDS)
            states = WordStates.of(model, sums[STATES * (1 + STATES) :].reshape(STATES, KINDS), corpus.types)
    finally:
        spark.conf.set(CLEANUP, before)
    return states, corpus.answered(told, start)


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probability of every whole text under a model of those that meet ``learn``.

    ``docs`` needs ``doc_id`` and ``text``. Returns ``doc_id``, ``learn``,
    ``n_tokens`` (words and the end), ``n_known`` (tokens that training texts
    have), ``train_tokens``, ``base_score`` (words drawn one by one by their
    counts, one added) and ``score``. A null text counts as an empty one, of
    which only the end is scored. Repeated rows are learnt from, and scored,
    one by one; an empty table gives no rows.
    """
    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(False)).alias("learn"))
    corpus = Corpus(slim)
    states, answered = train(corpus)
    all_tokens, all_types = int(corpus.tokens.sum()), int(corpus.types.sum())
    base = np.log10(all_tokens + all_types + 1)

    def score(block: Block) -> pa.Table:
        gains, texts = np.log10(block.n + 1), block.texts()
        sizes = np.array([len(t) for t in texts])
        return pa.table({
            "doc_id": block.rows.column("doc_id"),
            "learn": block.rows.column("learn"),
            "n_tokens": pa.array(sizes, pa.int64()),
            "n_known": pa.array([int((block.n[t] > 0).sum()) for t in texts], pa.int64()),
            "train_tokens": pa.array([all_tokens] * len(sizes), pa.int64()),
            "base_score": np.array([gains[t].sum() for t in texts]) - sizes * base,
            "score": states.over(block.kinds, block.expected).log_likelihoods(texts) / np.log(10),
        })

    return corpus.each_block(
        answered, score, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language model scores of every document; a seventh stays out of the training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(documents(spark, data_dir), ~held_out)
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
