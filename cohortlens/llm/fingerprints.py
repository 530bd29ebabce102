"""Short fingerprints of whole texts that tell how alike two texts are.

One-permutation MinHash: the hashes of a text's word shingles are dealt over
bins by their high bits, and each bin keeps its smallest one. An empty bin takes
over the value of a filled bin, picked by a hash of both bins, so equal sets of
filled bins pick alike. Only the low bits of the values are stored; the
chance that unequal values agree in them is taken out of the estimate.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.llm.text import let, lower_ascii, shingle_hashes, split_words

SHINGLE_WORDS = 5
# 2 ** BIN_BITS bins, each stored as one byte.
BIN_BITS = 7
KEPT_BITS = 8
BINS = 1 << BIN_BITS
# Bins that an empty one tries before it compares all filled ones.
PROBES = 12


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def _smallest_per_bin(hashes: Column) -> Column:
    """The smallest hash of every bin that has one."""
    return let(F.sort_array(hashes), lambda s: F.filter(
        s, lambda h, i: F.coalesce(_bin(h) != _bin(F.get(s, i - 1)), F.lit(True))))


def _stored_values(filled: Column) -> Column:
    """The low bits of every bin's value; an empty bin mixes its number into the value of a filled one.

    It tries bins in an order that only depends on its number, and if few are filled, takes the one with the smallest hash.
    """
    every = F.sequence(F.lit(0).cast("long"), F.lit(BINS - 1).cast("long"))

    def value(own: Column, values: Column) -> Column:
        tried = [F.get(values, F.pmod(F.xxhash64(own, F.lit(n)), F.lit(BINS)).cast("int")) for n in range(PROBES)]
        smallest = F.array_min(F.transform(filled, lambda h: F.struct(F.xxhash64(own, _bin(h)), h.alias("h"))))["h"]
        mine = F.get(values, own.cast("int"))
        return F.coalesce(mine, F.xxhash64(own, F.coalesce(*tried, smallest))).bitwiseAND(F.lit((1 << KEPT_BITS) - 1).cast("long"))

    by_bin = let(F.transform(filled, _bin), lambda bins: F.transform(
        every, lambda own: F.get(filled, (F.array_position(bins, own) - 1).cast("int"))))
    return let(by_bin, lambda values: F.transform(every, lambda own: value(own, values)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text's shingles of five words (A-Z taken as a-z), as two hex digits per bin.

    A text with fewer words has one shingle. NULL and texts without a word have an empty fingerprint. Equal texts have equal fingerprints.
    """
    def of_words(words: Column) -> Column:
        return F.when(F.size(words) < SHINGLE_WORDS, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(
            shingle_hashes(words, SHINGLE_WORDS))

    def packed(filled: Column) -> Column:
        return F.array_join(F.transform(_stored_values(filled), lambda v: F.lpad(F.hex(v), 2, "0")), "")

    words = split_words(lower_ascii(text))
    return F.lower(let(words, lambda w: F.when(F.size(w) == 0, F.lit("")).otherwise(let(_smallest_per_bin(of_words(w)), packed))))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, 0 to 1.

    Two texts without words are alike; one is unlike any text that has some.
    """
    equal = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: F.substring(a, 2 * i + 1, F.lit(2)) == F.substring(
        b, 2 * i + 1, F.lit(2)))) / F.lit(BINS)
    chance = 0.5 ** KEPT_BITS
    return F.when(a == b, F.lit(1.0)).when((a == "") | (b == ""), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), (equal - chance) / (1 - chance)))
