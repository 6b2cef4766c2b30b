"""Fingerprints of documents by Lempel-Ziv phrases.

A text is parsed into phrases, each the shortest run of words that is not a
phrase yet. Texts that would compress each other well share many phrases, so the
likeness of two phrase sets stands in for compression distance. A fingerprint
holds the phrase set's minimum hashes, one byte each, and can be compared
without the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkwright.llm.word_hashes import text_slices, word_hashes

SLOTS = 128
#: Longer runs without white space are parsed in pieces of so many bytes.
LONGEST_WORD = 16

_RANDOM = np.random.default_rng(10)
_FACTORS = _RANDOM.integers(0, 2**32, SLOTS, dtype=np.uint32) | np.uint32(1)
_MASKS = _RANDOM.integers(0, 2**32, SLOTS, dtype=np.uint32)


def phrases(words: list[int]) -> set[int]:
    """Hashes of the phrases that a sequence of word hashes is parsed into."""
    seen: set[int] = set()
    phrase = 0
    for word in words:
        phrase = hash((phrase, word))
        if phrase not in seen:
            seen.add(phrase)
            phrase = 0
    return seen


def signature(found: set[int]) -> str:
    """The low byte of the smallest hash under each permutation, as hex; zeros for no phrase."""
    if not found:
        return "00" * SLOTS
    h = (np.fromiter(found, np.int64, len(found)).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
    best = np.full(SLOTS, 2**32 - 1, np.uint32)
    for at in range(0, len(h), 4096):
        best = np.minimum(best, ((h[at:at + 4096, None] ^ _MASKS) * _FACTORS).min(0))
    return (best * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).tobytes().hex()


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of its ``text`` column. Null counts as empty; equal texts get equal fingerprints."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text):
                words, ends = word_hashes(part.column(text), LONGEST_WORD)
                words, starts = words.view(np.int64).tolist(), [0, *ends.tolist()]
                prints = [signature(phrases(words[a:b])) for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(prints, pa.string())], [*part.schema.names, name])

    return docs.mapInArrow(read, T.StructType([*docs.schema.fields, T.StructField(name, T.StringType())]))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of phrases in common (0 to 1) of two fingerprints, chance agreement of a byte taken out."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(2 * SLOTS), F.lit(2)), lambda i: a.substr(i, F.lit(2)) == b.substr(i, F.lit(2)))) / SLOTS
    return F.greatest((same - 1 / 256) / (1 - 1 / 256), F.lit(0.0))
