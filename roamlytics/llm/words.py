"""Word hashes and word shingles of Arrow text columns, computed on whole batches with numpy.

A word is a maximal run of letters, marks and digits; everything else separates words.  In scripts
written without spaces between words, each character is a word.  Texts are expected in lower case
(``lower`` in Spark).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
_FACTOR = 0x9E3779B97F4A7C15
_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
# Blocks of scripts without spaces: Thai and Lao, Burmese, Khmer, kana, and Chinese characters.
_UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF),
             (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x33FFF))
_LAST = 0x34000  # characters from here on, none of them letters, count as this one
_SEPARATOR, _IN_WORD, _OWN_WORD = range(3)
_powers: tuple[np.ndarray, np.ndarray] | None = None


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64."""
    global _powers
    if _powers is None or len(_powers[0]) < size:
        size = max(size, 1 << 16)
        _powers = tuple(np.multiply.accumulate(np.array([1] + [f] * size, np.uint64))
                        for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64-bit hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n+1 offsets of the texts in it."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@cache
def _kinds() -> np.ndarray:
    """What each character is to words: a separator, part of one, or one by itself."""
    kinds = np.array([_IN_WORD if unicodedata.category(chr(c))[0] in "LMN" else _SEPARATOR for c in range(_LAST + 1)], np.uint8)
    for low, high in _UNSPACED:
        kinds[low:high + 1][kinds[low:high + 1] == _IN_WORD] = _OWN_WORD
    return kinds


def _mark_characters(data: np.ndarray, is_word: np.ndarray, starts: np.ndarray) -> None:
    """Mark the bytes of all non-ASCII characters that belong to words, and where words of one character begin and end."""
    first = np.flatnonzero(data >= 0xC0)
    if not len(first):
        return
    sizes = 2 + (data[first] >= 0xE0) + (data[first] >= 0xF0)
    code = data[first].astype(np.int64) & (0x7F >> sizes)
    for k in range(1, 4):
        longer = sizes > k
        code[longer] = code[longer] << 6 | data[first[longer] + k] & 0x3F
    kinds = _kinds()[np.minimum(code, _LAST)]
    for k in range(4):
        is_word[first[(sizes > k) & (kinds != _SEPARATOR)] + k] = True
    own = kinds == _OWN_WORD
    after = first[own] + sizes[own]
    starts[first[own]] = True
    starts[after[after < len(data)]] = True


def slices(texts: pa.Array, most_bytes: int = 4 * PIECE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, cut into runs of at most ``most_bytes``; a longer text is a run of its own."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
        yield texts.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the n+1 offsets of the texts among them, and each word's first byte."""
    data, offsets = text_bytes(texts)
    is_word, breaks = _IS_WORD[data], np.zeros(len(data), bool)
    _mark_characters(data, is_word, breaks)
    breaks[offsets[:-1][offsets[:-1] < len(data)]] = True
    breaks[1:] |= is_word[1:] != is_word[:-1]
    starts = is_word & breaks
    ends = is_word.copy()
    ends[:-1] &= breaks[1:]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):  # a piece holds whole words, and at least one
        low = starts[done]
        until = max(done + 1, int(np.searchsorted(ends, low + PIECE_BYTES, "right")))
        high = ends[until - 1]
        powers, inverse = _power_tables(int(high - low) + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * powers[:high - low], out=sums[1:])
        s, e = starts[done:until] - low, ends[done:until] - low
        hashes[done:until] = mix((sums[e] - sums[s]) * inverse[s])
        done = until
    return hashes, np.searchsorted(starts, offsets), starts


def shingle_hashes(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the n+1 offsets of the texts among them.

    A text of fewer words, but at least one, has one shingle of all its words.
    """
    words, offsets, _ = word_hashes(texts)
    counts = np.diff(offsets)
    left = np.repeat(offsets[1:], counts) - np.arange(len(words))  # words from here to the text's end
    out = np.zeros(len(words), np.uint64)
    for k in range(size):
        out *= np.uint64(_FACTOR)
        out[:max(0, len(words) - k)] += np.where(left[:max(0, len(words) - k)] > k, words[k:], np.uint64(k))
    first = np.zeros(len(words), bool)
    first[offsets[:-1][counts > 0]] = True
    kept = (left >= size) | first
    return mix(out[kept]), np.concatenate(([0], np.cumsum(np.where(counts > 0, np.maximum(counts - size + 1, 1), 0))))
