"""Document fingerprints that compare texts of very different lengths.

A fingerprint keeps every hash of the text's word shingles that lies below a fixed
fraction of the hash range (FracMinHash; Irber and others 2022).  It grows with the
text, so a short text found inside a long one is still recognised, and the fingerprint
of two texts together follows from their two fingerprints.  Texts with few hashes below
the threshold keep their smallest ones instead, so that short texts compare as well.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, functions as F

SHINGLE_WORDS = 5
#: One hash in so many is kept.
SCALE = 16
#: Fingerprints hold at least so many hashes, if the text has them.
LEAST = 64

HASH_SEED = 42
HASH_BITS = 63
THRESHOLD = 2 ** HASH_BITS // SCALE


def shingle_hashes(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 63-bit hashes of the text's runs of ``shingle_words`` words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A text of
    fewer words is one shingle; one without words, or null, has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.int64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(HASH_SEED)), np.uint64, len(words))
    length = min(shingle_words, len(words))
    runs = np.zeros(len(words) - length + 1, np.uint64)
    for i in range(length):  # a polynomial in the word hashes, so that their order counts
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + each[i:i + len(runs)]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # spread over all bits
        runs = (runs ^ (runs >> np.uint64(shift))) * np.uint64(factor)
    return np.unique((runs ^ (runs >> np.uint64(31))) >> np.uint64(64 - HASH_BITS)).view(np.int64)


def fingerprint(text: Column) -> Column:
    """The text's kept hashes, ascending; an empty array for null texts and those without words."""
    def batch(texts: pd.Series) -> pd.Series:
        hashes = map(shingle_hashes, texts)
        return pd.Series([h[:max(LEAST, int(np.searchsorted(h, THRESHOLD)))] for h in hashes], dtype=object)

    return F.pandas_udf(batch, "array<long>")(text)


def merged(a: Column, b: Column) -> Column:
    """The fingerprint that holds the shingles of both."""
    both = F.array_sort(F.array_union(a, b))
    return F.slice(both, F.lit(1), F.greatest(F.lit(LEAST), F.size(F.filter(both, lambda h: h < THRESHOLD))))


def _covered(print_: Column) -> Column:
    """The hash up to which a fingerprint holds all of its text's hashes."""
    return F.when(F.size(print_) < LEAST, 2 ** HASH_BITS - 1).otherwise(
        F.greatest(F.lit(THRESHOLD - 1), F.array_max(print_)))


def containment(a: Column, b: Column) -> Column:
    """The estimated share of the first text's shingles that the second one has too, from 0 to 1.

    Only hashes that both fingerprints cover are compared.  Equal texts give 1, two
    texts without words as well.  0 if no hash of the first lies in that range, which
    happens to a few short texts beside long ones.
    """
    def share(limit: Column) -> Column:
        own = F.filter(a, lambda h: h <= limit)
        return F.when(F.size(own) == 0, 0.0).otherwise(F.size(F.array_intersect(own, b)) / F.size(own))

    # An array of one element holds the limit, or Spark would work it out again for every hash.
    limit = F.array(F.least(_covered(a), _covered(b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(F.transform(limit, share)[0])


def hexadecimal(print_: Column) -> Column:
    """A fingerprint as text, 16 digits a hash."""
    return F.array_join(F.transform(print_, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
