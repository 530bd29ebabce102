"""Column expressions over whole texts: words, lines and word shingles.

All of them run inside the JVM, take NULL as an empty text and use every
character of the text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
# Letters outside A-Z that have a lower-case form.
OTHER_CAPITALS = r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only.

    ``lower`` is much faster than ``translate`` and gives the same text unless
    it holds capitals of other alphabets, which only texts beyond ASCII can.
    """
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only | ~text.rlike(OTHER_CAPITALS), F.lower(text)).otherwise(
        F.translate(text, CAPITALS, CAPITALS.lower()))


def split_words(text: Column, separators: str = SPACE_RUN) -> Column:
    """The words between runs of separators; an empty array for NULL and for texts without a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")


def shingle_hashes(words: Column, n: int) -> Column:
    """One 64-bit hash per run of ``n`` words, in text order; empty if there are fewer words.

    ``words`` should be a lambda variable or a stored column (see :func:`let`).
    """
    starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(
        F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(n)]))
