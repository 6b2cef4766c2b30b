"""64-bit hashes of the words and word shingles of a batch of texts, computed on the batch's bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES = 4_000_000
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_IS_SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_slices(batch: pa.RecordBatch, column: str, limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive row slices whose texts hold about ``limit`` bytes, so long texts don't pile up in memory."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + limit, "right")))
        yield batch.slice(at, end - at)
        at = end


def mixed(h: np.ndarray) -> np.ndarray:
    """Avalanche 64-bit values (multiply and xor-shift)."""
    h = (h ^ (h >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U(29))) * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(32))


def word_hashes(texts: pa.Array, longest: int = 2**31) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, ends): a hash for each word of all texts, and where each text's words end.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased; null is empty. Runs of
    more than ``longest`` bytes are cut into words of that length.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if offsets[0] == offsets[-1]:
        return np.empty(0, _U), np.zeros(len(texts), np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, _U), np.zeros(len(texts), np.int64)
    data, inside = data[starts[0]:], inside[starts[0]:]
    place = np.arange(len(data)) - np.repeat(starts - starts[0], np.diff(np.append(starts - starts[0], len(data))))
    if len(place) and place[inside].max() >= longest:
        place %= longest
        starts = np.flatnonzero(inside & (place == 0)) + starts[0]
    powers = np.full(int(place.max()) + 1, _BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    values = (_LOWER[data].astype(_U) + _U(1)) * inside * powers[place]
    return mixed(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets[1:])


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Of each text, the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words is one shingle as a whole; one without words has none.
    """
    h, ends = word_hashes(texts)
    runs = h.copy()
    for k in range(1, words):
        runs[:len(h) - k] = mixed(runs[:len(h) - k] * _BASE + h[k:])
    sets, begin = [], 0
    for end in ends.tolist():
        if end - begin >= words:
            sets.append(np.unique(runs[begin:end - words + 1]))
        elif end > begin:
            whole = h[begin]
            for x in h[begin + 1:end]:
                whole = mixed(np.array([whole]) * _BASE + x)[0]
            sets.append(np.array([whole], _U))
        else:
            sets.append(np.empty(0, _U))
        begin = end
    return sets
