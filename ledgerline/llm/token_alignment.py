"""Aligns the tokens that two tokenizers make of the same texts.

Tokens are byte ranges of a text. Sorted by start, they fall into groups where
a token starts at or after the furthest end so far; within a group every token
of one tokenizer is linked with every token of the other. How many documents
hold a pair of ids linked tells which tokens stand for each other.

Both tokenizers start anew at a single space between two words. So a block of
documents is aligned by its different words, each with the space before it.
Blocks are stored in buckets; only their id pairs and the pairs' counts move
between machines.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm.common import documents, in_buckets, text_blocks
from ledgerline.llm.packing import AFTER_LATIN, BYTE_LETTERS, PRINTABLE

BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: How the byte-level vocabulary parts a text before merging.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Text with white space beside a space, or a space at an end. Here \s means ASCII white space only.
NEAR_SPACE = r"(?:^|[\s\x0b\x1c-\x1f\x{85}\p{Z}]) | (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
BLOCK_BYTES = 4_000_000
WORDS_AT_ONCE = 50_000
WORDS_ALIGNED = 5_000
SIZES = ["n_a", "n_b", "n_groups", "n_links"]
#: Documents with their words as positions in the block's word list; a last row has each word's pairs.
BLOCKS = pa.schema([
    ("block", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in SIZES), ("groups", pa.string()),
    ("words", pa.list_(pa.int32())), ("times", pa.list_(pa.int32())),
    ("pairs", pa.list_(pa.int64())), ("pair_docs", pa.list_(pa.int32())),
    ("of_word", pa.list_(pa.int32())), ("pair_at", pa.list_(pa.int32())), ("pair_links", pa.list_(pa.int64())),
])
BLOCKS_DDL = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, words array<int>, times array<int>, "
    "pairs array<long>, pair_docs array<int>, of_word array<int>, pair_at array<int>, pair_links array<long>"
)


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of each interval's group; groups are as small as they can be without parting an overlap."""
    order = np.lexsort((ends, starts))
    furthest = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = starts[order][1:] >= furthest[:-1]
    group = np.empty(len(order), dtype=np.int64)
    group[order] = np.cumsum(opens) - 1
    return group


def different(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return ordered[np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)]]


def counted(group: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids of each group, and how often each occurs there."""
    keys, times = np.unique(group << 32 | token, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


def gathered(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of some ranges, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class TokenizerPair:
    """A byte-level tokenizer (A) and a piece tokenizer that puts a space before texts (B), with the bytes of their tokens.

    Words of Latin letters go to a faster encoder with A's merges and word
    pattern. Others don't, as libraries may know different Unicode versions.
    """

    def __init__(self, a: str, b: bytes):
        """Takes what the two vocabularies' files hold."""
        self.a, self.b = Tokenizer.from_str(a), SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True
        byte_of = {chr(b): b for b in PRINTABLE} | {chr(c): b for b, c in BYTE_LETTERS.items()}
        a_bytes = {bytes(map(byte_of.__getitem__, t)): i for t, i in self.a.get_vocab(with_added_tokens=False).items()}
        special = {t.content for t in self.a.get_added_tokens_decoder().values()}
        merged = {t: i for t, i in a_bytes.items() if t.decode("utf-8", "replace") not in special}  # ids are in the order of merges
        self.latin = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=merged, special_tokens={})
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        b_bytes = {i: bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces}
        self.bytes = [{i: t for t, i in a_bytes.items()}, b_bytes]

    def ids(self, words: list[str]) -> list[list[list[int]]]:
        """Ids of A and of B for each word with a space before it."""
        of_a = [
            self.latin.encode_ordinary(" " + w) if w.isascii() or max(w) < AFTER_LATIN else self.a.encode(" " + w, add_special_tokens=False).ids
            for w in words
        ]
        return [of_a, self.b.encode(words, num_threads=1)]


class WordAlignments:
    """Alignments of the different words of a block: sizes, groups as text, and linked id pairs."""

    def __init__(self, words: pa.Array, tokenizers: TokenizerPair):
        some = [SomeWords(words[at : at + WORDS_ALIGNED].to_pylist(), tokenizers) for at in range(0, len(words), WORDS_ALIGNED)]
        self.kept = np.concatenate([x.kept for x in some])
        self.sizes = np.concatenate([x.sizes for x in some], axis=1)
        self.groups = pa.concat_arrays([x.groups for x in some])
        # A word may have a pair in several groups; the entries then simply add up.
        self.of_word = np.concatenate([x.of_word + i * WORDS_ALIGNED for i, x in enumerate(some)])
        self.pair_links = np.concatenate([x.pair_links for x in some])
        self.pairs, self.pair_at = np.unique(np.concatenate([x.pairs for x in some]), return_inverse=True)
        self.n_pairs = np.bincount(self.of_word, minlength=len(words))
        self.first_pair = np.cumsum(self.n_pairs) - self.n_pairs


class SomeWords:
    """Alignments of so few words that all their tokens can be handled at once."""

    def __init__(self, words: list[str], tokenizers: TokenizerPair):
        n = len(words)
        ids = tokenizers.ids(words)
        tokens = [np.fromiter(chain.from_iterable(side), dtype=np.int64) for side in ids]
        counts = [np.fromiter(map(len, side), dtype=np.int64, count=n) for side in ids]
        spelt = [list(map(b.__getitem__, t.tolist())) for b, t in zip(tokenizers.bytes, tokens)]
        lengths = [np.fromiter(map(len, s), dtype=np.int64, count=len(s)) for s in spelt]
        word = [np.repeat(np.arange(n), c) for c in counts]

        # A word that a tokenizer spells otherwise than it stands has no tokens.
        whole = [b" " + w.encode() for w in words]
        size = np.fromiter(map(len, whole), dtype=np.int64, count=n)
        self.kept = np.logical_and.reduce([np.bincount(w, weights=x, minlength=n) == size for w, x in zip(word, lengths)])
        if not self.kept.all() or any(b"".join(s) != b"".join(whole) for s in spelt):
            cuts = [np.cumsum(c) - c for c in counts]
            for i in np.flatnonzero(self.kept):
                self.kept[i] = all(b"".join(s[at[i] : at[i] + c[i]]) == whole[i] for s, at, c in zip(spelt, cuts, counts))
            stays = [self.kept[w] for w in word]
            tokens, lengths, word = ([x[s] for x, s in zip(column, stays)] for column in (tokens, lengths, word))
            counts = [c * self.kept for c in counts]

        ends = [np.cumsum(x) for x in lengths]  # both tokenizers cover the same bytes, word by word
        group = coalesced(np.concatenate([e - x for e, x in zip(ends, lengths)]), np.concatenate(ends))
        groups = [group[: len(tokens[0])], group[len(tokens[0]) :]]
        n_groups = int(group.max(initial=-1)) + 1
        sizes = [np.bincount(g, minlength=n_groups) for g in groups]
        of_group = np.zeros(n_groups, dtype=np.int64)
        of_group[groups[0]] = word[0]
        links = np.bincount(of_group, weights=sizes[0] * sizes[1], minlength=n).astype(np.int64)
        self.sizes = np.stack([*counts, np.bincount(of_group, minlength=n), links])
        self.groups = self._told(tokens, groups, of_group, n)

        # Repeated ids of a group count together, so a long run of one character makes few pairs.
        (a_group, a, a_times), (b_group, b, b_times) = map(counted, groups, tokens)
        of_b = np.bincount(b_group, minlength=n_groups)
        partners = of_b[a_group]
        b_at = gathered((np.cumsum(of_b) - of_b)[a_group], partners)
        self.pairs = np.repeat(a, partners) << 32 | b[b_at]
        self.of_word, self.pair_links = np.repeat(of_group[a_group], partners), np.repeat(a_times, partners) * b_times[b_at]

    def _told(self, tokens: list[np.ndarray], groups: list[np.ndarray], of_group: np.ndarray, n: int) -> pa.Array:
        """Each word's groups as text, joined in one go: every id is followed by the sign that fits its place."""
        group, side = np.concatenate(groups), np.repeat([0, 1], [len(t) for t in tokens])
        order = np.argsort(2 * group + side, kind="stable")
        group, side = group[order], side[order]
        last = np.ones(len(order), dtype=bool)
        last[:-1] = 2 * group[1:] + side[1:] != 2 * group[:-1] + side[:-1]
        ends_word = np.ones(len(order), dtype=bool)
        ends_word[:-1] = of_group[group[1:]] != of_group[group[:-1]]
        parts = np.empty(2 * len(order), dtype=object)
        parts[::2] = list(map(str, np.concatenate(tokens)[order].tolist()))
        parts[1::2] = np.array([",", "|", ";", "\n"], dtype=object)[last * (1 + side) + ends_word]
        told = np.full(n, "", dtype=object)
        told[self.kept] = "".join(parts.tolist()).split("\n")[:-1]
        return pa.array(told, pa.string())


def words_of(texts: pa.Array) -> pa.ListArray:
    """Texts cut at single spaces between words."""
    cut = pc.split_pattern(texts, " ")
    uneven = pc.match_substring_regex(texts, NEAR_SPACE).to_numpy(zero_copy_only=False)
    if not uneven.any():
        return cut
    anew = pa.array([BETWEEN_WORDS.split(t) for t in texts.filter(pa.array(uneven)).to_pylist()], cut.type)
    at = np.arange(len(texts))
    at[uneven] = len(texts) + np.arange(len(anew))
    return pa.concat_arrays([cut, anew]).take(pa.array(at))


def lists(sizes: np.ndarray, values) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *sizes], dtype=np.int32), values)


def block_rows(block: int, **columns) -> pa.RecordBatch:
    """Rows of a block; columns that aren't given are null."""
    n = len(next(iter(columns.values())))
    columns["block"] = np.full(n, block)
    return pa.RecordBatch.from_arrays(
        [c.cast(f.type) if isinstance(c := columns.get(f.name, pa.nulls(n)), pa.Array) else pa.array(c, f.type) for f in BLOCKS], schema=BLOCKS
    )


def aligned_block(block: int, docs: pa.Table, tokenizers: TokenizerPair, digest: bool) -> Iterator[pa.RecordBatch]:
    texts = pc.fill_null(docs.column(1), "").combine_chunks()
    cut = words_of(texts)
    sizes, coded = cut.value_lengths().to_numpy(), cut.flatten().dictionary_encode()
    del cut
    found = WordAlignments(coded.dictionary, tokenizers)
    pair_docs = np.zeros(len(found.pairs), dtype=np.int64)
    starts = np.cumsum(sizes) - sizes
    cuts = np.unique(np.r_[np.searchsorted(starts, np.arange(0, len(coded), WORDS_AT_ONCE)), len(docs)])
    for first, end in zip(cuts, cuts[1:]):
        n, size = end - first, sizes[first:end]
        word, doc = coded.indices[starts[first] : starts[first] + size.sum()].to_numpy(), np.repeat(np.arange(n), size)
        whole = np.bincount(doc, weights=~found.kept[word], minlength=n) == 0  # an empty text has an empty word, which isn't kept
        word, doc, size = word[whole[doc]], doc[whole[doc]], size * whole

        keys, times = np.unique(doc << 32 | word, return_counts=True)
        of_doc, held = keys >> 32, keys & 0xFFFFFFFF
        pairs = found.pair_at[gathered(found.first_pair[held], found.n_pairs[held])]
        in_docs = different(np.repeat(of_doc, found.n_pairs[held]) << 32 | pairs)
        pair_docs += np.bincount(in_docs & 0xFFFFFFFF, minlength=len(pair_docs))

        groups = pc.binary_join(lists(size, found.groups.take(pa.array(word))), ";")
        if digest:
            groups = pa.array([sha256(g.encode()).hexdigest() if g else "" for g in groups.to_pylist()], pa.string())
        each = np.bincount(of_doc, minlength=n)
        yield block_rows(
            block,
            doc_id=docs.column(0).slice(first, n).combine_chunks(),
            **{c: np.bincount(of_doc, weights=x[held] * times, minlength=n).astype(np.int64) for c, x in zip(SIZES, found.sizes)},
            groups=groups,
            words=lists(each, held),
            times=lists(each, times),
        )
    of_pairs = {"pairs": found.pairs, "pair_docs": pair_docs, "of_word": found.of_word, "pair_at": found.pair_at, "pair_links": found.pair_links}
    yield block_rows(block, **{c: lists([len(x)], x) for c, x in of_pairs.items()})


def align_tokens(docs: DataFrame, a_file: str, b_file: str, digest: bool = False) -> DataFrame:
    """Aligns the tokens of two vocabularies over every whole text.

    ``docs`` needs ``doc_id`` and ``text``; ``a_file`` holds a byte-level and
    ``b_file`` a piece vocabulary. Returns ``doc_id``; the
    numbers of tokens ``n_a`` and ``n_b``, of ``n_groups`` and of ``n_links``;
    ``groups`` as text like ``a1,a2|b1;a3|b2,b3`` (with ``digest`` its SHA-256);
    ``n_best``, the links that no other partner of their A id beats by number
    of documents; and ``count_sum``, the sum of the links' numbers of documents.

    A text that is null or empty, or whose bytes a tokenizer doesn't keep, has
    no tokens: zeros and an empty ``groups``. Repeated rows are documents of
    their own; an empty table gives no rows.
    """
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        vocabularies = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, first = TokenizerPair(*vocabularies.value), TaskContext.get().partitionId() << 32
        for number, block in enumerate(text_blocks(batches, BLOCK_BYTES)):
            yield from aligned_block(first + number, block, tokenizers, digest)

    slim = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    blocks = in_buckets(slim.mapInArrow(blocks_of, BLOCKS_DDL), "block")
    asked = blocks.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "pair_docs")).alias("at", "p"))
    counts = asked.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.pair_docs").alias("docs"))
    # A row for each id of the first vocabulary at most.
    best = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("docs").alias("most"))
    known = (
        asked.select("block", "at", F.col("p.pairs").alias("pair"))
        .join(counts, "pair")
        .join(F.broadcast(best), F.shiftright("pair", 32) == F.col("a"))
        .select(F.col("block").alias("of_block"), "at", "docs", (F.col("docs") == F.col("most")).alias("best"))
    )

    def weigh(rows: pa.Table, known: pa.Table) -> pa.Table:
        is_doc = rows.column("pairs").is_null()
        of_word, pair_at, links = (
            rows.filter(rows.column("pairs").is_valid()).column(c).combine_chunks().flatten().to_numpy() for c in ("of_word", "pair_at", "pair_links")
        )
        rows, at = rows.filter(is_doc), known.column("at").to_numpy()
        words, times = (rows.column(c).combine_chunks() for c in ("words", "times"))
        doc = np.repeat(np.arange(len(rows)), words.value_lengths().to_numpy())
        words, times = words.flatten().to_numpy(), times.flatten().to_numpy()

        def summed(column: str) -> pa.Array:
            of_pair = np.zeros(len(at))
            of_pair[at] = known.column(column).to_numpy()
            of_each = np.bincount(of_word, weights=links * of_pair[pair_at], minlength=int(words.max(initial=0)) + 1)
            return pa.array(np.bincount(doc, weights=of_each[words] * times, minlength=len(rows)).astype(np.int64))

        return pa.table({**{c: rows.column(c) for c in ("doc_id", *SIZES, "groups")}, "n_best": summed("best"), "count_sum": summed("docs")})

    return blocks.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(
        weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"
    )


def token_alignment_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies align in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(documents(spark, data_dir), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", digest=True)
    return aligned.select("doc_id", *SIZES, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
