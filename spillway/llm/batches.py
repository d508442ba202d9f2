"""Vectorised splitting and hashing of whole batches of texts.

The operators of this package look at every word, line or byte of a corpus.
These helpers do that with a few numpy passes over one batch of texts laid end
to end, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SPACES = b" \t\n\x0b\x0c\r"
#: Bytes that separate words when only white space does.
SPACE_SEPARATED = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
#: Bytes that separate words when every ASCII byte but letters and digits does.
ALNUM_SEPARATED = np.array([not (48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128) for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_POWER_STEP = 4096
#: Texts of so many bytes together are hashed at once; the arrays for them take some fifty times as much.
SLICE_BYTES = 500_000


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that any of their bits can serve as a hash."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    x ^= x >> np.uint64(33)
    return x


def powers(n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    out = np.full(n, _BASE, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = powers(_POWER_STEP)


def slices(texts: list[bytes | None], limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about `limit` bytes together (one text at least), to bound the arrays built at once."""
    start = size = 0
    for i, text in enumerate(texts):
        n = len(text or b"") + 1
        if size and size + n > limit:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[bytes | None], separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, A-Z lower-cased, and for each text the index of its first word.

    The second array has one more entry than there are texts: the number of words.
    Words of any length are hashed whole. None counts as an empty text.
    """
    data = np.frombuffer(b"\n".join(t or b"" for t in texts) + b"\n", np.uint8)
    inside = np.concatenate(([False], ~separators[data]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    text_ends = np.cumsum([len(t or b"") + 1 for t in texts])
    first = np.concatenate(([0], np.searchsorted(starts, text_ends)))
    if not len(starts):
        return np.zeros(0, np.uint64), first
    letters = np.flatnonzero(inside[1:])
    offsets = np.cumsum(lengths) - lengths
    place = np.arange(len(letters)) - np.repeat(offsets, lengths)
    table = _POWERS if lengths.max() <= _POWER_STEP else powers(int(lengths.max()))
    values = (mix(_LOWER)[data[letters]] | np.uint64(1)) * table[place]
    return mix(np.add.reduceat(values, offsets) + lengths.astype(np.uint64)), first


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n values from each position on; n - 1 fewer than there are values."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    table = powers(n)
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out += words[i : len(words) - n + 1 + i] * table[i]
    return mix(out)
