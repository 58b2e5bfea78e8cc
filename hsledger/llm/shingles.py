"""Word shingles of many texts at once, as 64-bit hashes computed on the text buffers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORDS = 5
_rng = np.random.default_rng(20240229)
_ODD = lambda n: _rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

# White space ends words; capital ASCII letters count as small ones.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = _ODD(256)
_LETTER[65:91] = _LETTER[97:123]
_LETTER[_SPACE] = 0
_BASE, _PLACE, _LENGTH = _ODD(1)[0], _ODD(WORDS), _ODD(1)[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The number of words of each text, and all words' hashes in order."""
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets -= offsets[0]
    if not len(raw):
        return np.zeros(len(texts), np.int64), np.zeros(0, np.uint64)
    inside = ~_SPACE[raw]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    at_text = offsets[:-1][offsets[:-1] < len(raw)]
    first[at_text] = inside[at_text]
    starts = np.flatnonzero(first)
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return counts, np.zeros(0, np.uint64)
    sizes = np.diff(np.append(starts, len(raw)))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _BASE))
    letters = _LETTER[raw[starts[0] :]] * powers[place]
    return counts, mixed(np.add.reduceat(letters, starts - starts[0]))


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The size of each text's set of shingles, and the sets one after the other, each in ascending order.

    A shingle is five words in a row; a text with fewer words has one shingle of
    all its words, a text without words none.
    """
    counts, words = word_hashes(texts)
    per_text = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(counts)), per_text)
    begin = np.cumsum(counts) - counts
    start = begin[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    words = np.append(words, np.zeros(WORDS, np.uint64))
    length = np.minimum(counts, WORDS)[owner].astype(np.uint64)
    total = length * _LENGTH
    for i in range(WORDS):
        total += np.where(i < length, words[start + i] * _PLACE[i], np.uint64(0))
    shingles = mixed(total)
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return np.bincount(owner[new], minlength=len(counts)), shingles[new]
