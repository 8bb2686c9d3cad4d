"""Vectorised word hashing shared by the text operators.

Texts are cut into words and hashed in numpy, many texts at a time, without a
Python object per word.  A word's hash is a polynomial over its UTF-8 bytes
modulo 2**64, taken from running sums, so the cost is a few passes over the
bytes whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C55
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

#: Bytes hashed at once; a longer text is hashed on its own.
BLOCK_BYTES = 1 << 20


def byte_table(separators: Sequence[int]) -> bytes:
    """A translation table: A-Z to lower case, separators to a space."""
    table = bytearray(range(256))
    table[65:91] = range(97, 123)
    for code in separators:
        table[code] = 32
    return bytes(table)


_WORDS = (np.arange(256) != 32).astype(np.uint8)
#: Words are what ASCII white space separates.
SPACED = byte_table([32, *range(9, 14)])
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_table([c for c in range(128) if not chr(c).isalnum()])


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.cumprod(factors)
    return known[:n]


def powers_of_base(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash's base and of its inverse."""
    return _powers_of(_BASE, n), _powers_of(_INVERSE, n)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def token_spans(data: bytes, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of every run of bytes of one kind; bytes of kind 0 separate them."""
    codes = np.frombuffer(data, np.uint8)
    of = np.zeros(len(codes) + 2, np.uint8)
    kinds.take(codes, out=of[1:-1], mode="clip")
    edges = np.flatnonzero(of[1:] != of[:-1])
    starts = edges[of[edges + 1] != 0]
    ends = edges[of[edges] != 0]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes + np.uint64(1)) * _powers_of(_BASE, len(codes)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers_of(_INVERSE, len(codes) + 1)[starts]), starts, ends


def hashed_words(texts: Sequence[str | None], table: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes of consecutive groups of texts, with each text's bounds in them.

    Text ``i`` of a group has the words ``hashes[bounds[i]:bounds[i + 1]]``.  A
    null text has no words.  Groups are cut by size; together they hold every text.
    """
    group: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").translate(table)
        if group and size + len(data) > BLOCK_BYTES:
            yield _hashed(group)
            group, size = [], 0
        group.append(data)
        size += len(data) + 1
    if group:
        yield _hashed(group)


def _hashed(group: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    hashes, starts, _ = token_spans(b" ".join(group), _WORDS)
    offsets = np.cumsum([0, *(len(data) + 1 for data in group)])
    return hashes, np.searchsorted(starts, offsets)


_PLACES = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)


def shingle_sets(hashes: np.ndarray, bounds: np.ndarray, size: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` consecutive words.

    A text of fewer words has its whole word sequence as its only shingle, and
    a text without words has none.
    """
    windows = max(0, len(hashes) - size + 1)
    summed = np.zeros(windows, np.uint64)
    for place in range(size):
        summed += hashes[place:place + windows] * _PLACES[place]
    summed = mix(summed)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= size:
            yield np.unique(summed[start:end - size + 1])
        elif end > start:
            yield mix((hashes[start:end] * _PLACES[:end - start]).sum(keepdims=True))
        else:
            yield np.empty(0, np.uint64)
