"""Document fingerprints that keep every shingle hash below a fixed fraction.

Such a sketch grows with its document. So the sketches of a sentence and of a
book tell how much of the sentence the book contains, and the sketch of two
texts together is the union of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.llm.common import let, lower_ascii, words_of

SHINGLE_WORDS = 5
#: One hash in so many is kept.
KEPT_OF = 4


def sketch(text: Column) -> Column:
    """Struct of ``whole`` (hash of the text) and ``hashes`` (the kept shingle hashes in order, 30 bits each).

    Shingles are runs of ``SHINGLE_WORDS`` words, A-Z in lower case; a shorter
    text is one shingle. A null text counts as an empty one, without shingles.
    """
    text = F.coalesce(text, F.lit(""))

    def kept(words: Column) -> Column:
        shingles = F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
            lambda at: F.shiftrightunsigned(F.xxhash64(*(F.get(words, at + k) for k in range(SHINGLE_WORDS))), 32),
        )
        below = F.filter(shingles, lambda h: h < (1 << 32) // KEPT_OF)
        return F.when(F.size(words) == 0, F.array()).otherwise(below).cast("array<int>")

    hashes = let(F.transform(words_of(lower_ascii(text)), lambda w: F.xxhash64(w)), kept)
    return F.struct(F.xxhash64(text).alias("whole"), F.array_sort(F.array_distinct(hashes)).alias("hashes"))


def sketch_text(of: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for the whole, then 8 for each kept hash."""
    digits = F.transform(of["hashes"], lambda h: F.lpad(F.hex(h.cast("long")), 8, "0"))
    return F.lower(F.concat(F.lpad(F.hex(of["whole"]), 16, "0"), F.array_join(digits, "")))


def merged(one: Column, other: Column) -> Column:
    """Kept hashes of two texts together."""
    return F.array_sort(F.array_union(one["hashes"], other["hashes"]))


def containment(one: Column, other: Column) -> Column:
    """Estimated share, from 0 to 1, of the smaller text's shingles that the larger one has.

    1 for equal texts; 0 if the texts differ and a sketch is empty, as those of
    texts of a few words may be.
    """
    common = F.size(F.array_intersect(one["hashes"], other["hashes"]))
    smaller = F.least(F.size(one["hashes"]), F.size(other["hashes"]))
    return F.when(one["whole"] == other["whole"], 1.0).when(smaller > 0, common / smaller).otherwise(0.0)
