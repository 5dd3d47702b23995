"""Fingerprints of texts: all shingle hashes below a fixed share of the hash range.

Because the same share is kept of every text, fingerprints of texts of very
different lengths can be compared, and the fingerprint of joined texts is the
union of theirs.  Everything here is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS = 5
#: One in so many shingle hashes is kept.
ONE_IN = 4
_LOWEST = -(2**63)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _is_kept(code: Column) -> Column:
    return code < _LOWEST + 2**64 // ONE_IN


def fingerprint(text: Column) -> Column:
    """The kept hashes of a text's five-word shingles, ascending and distinct.

    Case and the kind of white space don't matter.  Fewer than five words are one
    shingle.  A text of which no hash is low enough keeps its lowest one, so only
    null texts and texts without words have an empty fingerprint.
    """
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\s+", " ")), " ")
    hashes = F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))

    def shingles(codes: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(codes) - WORDS, F.lit(0)))
        return F.transform(places, lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(WORDS)]))

    def kept(codes: Column) -> Column:
        low = F.filter(codes, _is_kept)
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(codes)))

    return _let(hashes, lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>")).otherwise(_let(shingles(h), kept)))


def merged(*fingerprints: Column) -> Column:
    """The fingerprint of a text with the shingles of all the texts fingerprinted.

    A hash that a text keeps only for lack of lower ones counts if no text has any.
    """

    def union(codes: Column) -> Column:
        low = F.filter(codes, _is_kept)
        return F.when((F.size(low) > 0) | (F.size(codes) == 0), low).otherwise(F.slice(codes, 1, 1))

    return _let(F.array_sort(F.array_distinct(F.concat(*fingerprints))), union)


def containment(part: Column, whole: Column) -> Column:
    """The share of ``part``'s fingerprint that ``whole``'s has too, 0 to 1.

    An empty fingerprint is contained in an empty one only.
    """
    shared = F.size(F.array_intersect(part, whole)) / F.size(part)
    return F.when(F.size(part) > 0, shared).otherwise((F.size(whole) == 0).cast("double"))


def as_text(hashes: Column) -> Column:
    """A fingerprint as hexadecimal numbers with a space between two."""
    return F.array_join(F.transform(hashes, lambda h: F.hex(h)), " ")
