"""Packs tokenized documents into training sequences of one fixed length.

Each task packs the documents of its partition online. It keeps a fixed number
of open sequences, puts the next piece where it leaves the least room, and
closes the fullest sequence when none has room. What is open when the tasks
end is gathered from groups of tasks and packed again, until one task can
merge the rest.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.common import documents, stored

SEQUENCE_TOKENS = 2048
OPEN_SEQUENCES = 64
#: Tasks whose open sequences one task packs again.
MERGED_TASKS = 64
END_ID = 1
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, closed boolean, task int"


#: The vocabulary spells bytes as characters: printable Latin-1 ones as
#: themselves, the others as those from U+0100 on, in order.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
AFTER_LATIN = "\u0250"


ENDINGS = b".,;:!?|"


def packed_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids of words as little-endian unsigned 32-bit integers, computed on demand.

    The tokenizer splits at white space and every word stands for itself, so a
    text's ids are those of its words in a row. A word of Latin letters goes to
    the tokenizer's model directly, apart from the punctuation that ends it, as
    normalizing it means lower-casing alone. The table stops growing at ``most``
    entries, when the frequent words are in it.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 600_000):
        super().__init__()
        self.tokenizer, self.model, self.most = tokenizer, tokenizer.model, most

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(ENDINGS)
        letters = latin_letters(stem)
        if letters:
            ids = packed_ids([token.id for token in self.model.tokenize(letters)])
            if len(stem) < len(word):
                ids += self[word[len(stem) :]]
        else:
            ids = packed_ids(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids)
        if len(self) < self.most:
            self[word] = ids
        return ids


def latin_letters(stem: bytes) -> str | None:
    """A word in lower case as the vocabulary spells it, or None if it isn't of Latin letters alone."""
    if stem.isalpha():
        return stem.lower().decode()
    text = stem.decode("utf-8", "replace")
    if text.isalpha() and max(text) < AFTER_LATIN and text.lower().isalpha():
        return text.lower().encode().decode("latin-1").translate(BYTE_LETTERS)
    return None


class Packer:
    """Bounded-space best-fit packing of pieces (doc_id, start, length, doc_tokens, ids)."""

    def __init__(self, size: int, open_sequences: int):
        self.size, self.most = size, open_sequences
        self.open: list[list] = []  # [room, pieces]

    def add(self, piece: tuple) -> list | None:
        """Places a piece shorter than ``size``; returns the pieces of the sequence that this closes, if any."""
        length, closed = piece[2], None
        fitting = [s for s in self.open if s[0] >= length]
        if fitting:
            best = min(fitting, key=lambda s: s[0])
        else:
            if len(self.open) == self.most:
                fullest = min(range(self.most), key=lambda i: self.open[i][0])
                closed = self.open.pop(fullest)[1]
            best = [self.size, []]
            self.open.append(best)
        best[0] -= length
        best[1].append(piece)
        if best[0] == 0:
            self.open.remove(best)
            return best[1]
        return closed


def _rows(sequences: list[tuple[int, list, bool]], task: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(9)]
    for number, pieces, closed in sequences:
        offset = 0
        for doc_id, start, length, doc_tokens, ids in pieces:
            for column, value in zip(columns, (doc_id, start, length, doc_tokens, ids, (task << 36) + number, offset, closed, task)):
                column.append(value)
            offset += length
    kinds = [pa.int64()] * 4 + [pa.binary(), pa.int64(), pa.int64(), pa.bool_(), pa.int32()]
    names = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset", "closed", "task"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _pack(pieces: Iterator[tuple], size: int, open_sequences: int, first_task: int) -> Iterator[pa.RecordBatch]:
    packer, task = Packer(size, open_sequences), first_task + TaskContext.get().partitionId()
    number, done = 0, []
    for piece in pieces:
        closed = [piece] if piece[2] == size else packer.add(piece)
        if closed:
            done.append((number, closed, True))
            number += 1
            if len(done) == 500:
                yield _rows(done, task)
                done = []
    done += [(number + i, s[1], False) for i, s in enumerate(packer.open)]
    yield _rows(done, task)


def _document_pieces(batches: Iterator[pa.RecordBatch], table: WordIds, size: int) -> Iterator[tuple]:
    end = packed_ids([END_ID])
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            words = (text.as_py() or "").encode("utf-8", "replace").split()
            ids = b"".join(map(table.__getitem__, words)) + end
            tokens = len(ids) // 4
            for start in range(0, tokens, size):
                part = ids[4 * start : 4 * (start + size)]
                yield doc_id.as_py(), start, len(part) // 4, tokens, part


def _open_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(i).to_pylist() for i in range(5)))


def _fill(pieces: Iterator[tuple], size: int, task: int) -> Iterator[pa.RecordBatch]:
    """Lays pieces end to end and cuts them where a sequence is full."""
    number, sequence, room = 0, [], size
    for doc_id, start, length, doc_tokens, ids in pieces:
        while length:
            cut = min(length, room)
            sequence.append((doc_id, start, cut, doc_tokens, ids[: 4 * cut]))
            start, length, ids, room = start + cut, length - cut, ids[4 * cut :], room - cut
            if not room:
                yield _rows([(number, sequence, True)], task)
                number, sequence, room = number + 1, [], size
    yield _rows([(number, sequence, True)], task)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    size: int = SEQUENCE_TOKENS,
    open_sequences: int = OPEN_SEQUENCES,
) -> DataFrame:
    """Pieces of tokenized documents with their places in sequences of ``size`` tokens.

    ``docs`` needs ``doc_id`` and ``text``. Every document ends with the id
    ``END_ID``; a null text is an empty one. Returns ``doc_id``, ``start`` (the
    document's ids before the piece), ``length``, ``doc_tokens``, ``ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset``. Only
    documents longer than a sequence are cut, and those of the last merge.
    Repeated rows are packed one by one; an empty table gives no rows.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())

    def pack(batches):
        table = WordIds(Tokenizer.from_str(tokenizer.value))  # goes with the task, so that idle workers stay small
        return _pack(_document_pieces(batches, table, size), size, open_sequences, 0)

    packed = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES))
    done, rest = [packed.where("closed")], packed.where("not closed")
    while True:
        last, tasks = rest.agg(F.max("task"), F.count_distinct("task")).first()
        if not tasks or tasks <= MERGED_TASKS:
            break
        rest = rest.repartition(-(-tasks // MERGED_TASKS), "task")

        def again(batches, first=last + 1):
            return _pack(_open_pieces(batches), size, open_sequences, first)

        packed = stored(rest.mapInArrow(again, PIECES))
        done.append(packed.where("closed"))
        rest = packed.where("not closed")
    if tasks:

        def merge(batches, task=last + 1):
            return _fill(_open_pieces(batches), size, task)

        done.append(stored(rest.coalesce(1).mapInArrow(merge, PIECES)))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset")


def default_tokenizer() -> str:
    """The word-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed corpus, with a checksum of its ids."""
    return packed_documents(spark, documents(spark, data_dir), data_dir)


def packed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    packed = pack_documents(docs, default_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
