"""Word shingles of texts as 64-bit hashes, computed on whole batches of bytes at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from .worker_memory import remembered

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_CODE = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_CODE[ord("A"):ord("Z") + 1] = _CODE[ord("a"):ord("z") + 1]
#: An odd number and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text hashed at once, unless a single text is longer.
CHUNK = 1 << 21


def _powers(base: int, size: int) -> np.ndarray:
    """At least ``size`` powers of ``base``."""
    held = remembered("powers", dict)
    if len(held.get(base, ())) < size:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        held[base] = np.cumprod(factors, dtype=np.uint64)
    return held[base]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of non-separators."""
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~_SEPARATOR[raw]
    starts, ends = np.flatnonzero(np.diff(inside.view(np.int8))).reshape(-1, 2).T
    size = 1 << max(16, len(raw).bit_length())
    upto = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODE[raw] * _powers(BASE, size)[:len(raw)], out=upto[1:])
    return starts, scramble((upto[ends] - upto[starts]) * _powers(INVERSE, size)[starts] + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer than ``words`` words is one shingle, and one without words
    or text has none.
    """
    encoded = [(t or "").encode() for t in texts]
    first = 0
    while first < len(encoded):
        last, size = first, 0
        while last < len(encoded) and (last == first or size + len(encoded[last]) < CHUNK):
            size += len(encoded[last]) + 1
            last += 1
        group = encoded[first:last]
        starts, hashes = _word_hashes(b" ".join(group))
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in group)]))
        mixed = hashes[:max(0, len(hashes) - words + 1)].copy()
        for k in range(1, words):
            mixed = mixed * np.uint64(BASE) + hashes[k:k + len(mixed)]
        mixed = scramble(mixed)
        for a, b in zip(bounds, bounds[1:], strict=False):
            if b - a >= words:
                yield np.unique(mixed[a:b - words + 1])
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for h in hashes[a:b]:
                    whole = scramble(whole * np.uint64(INVERSE) + h)
                yield whole
            else:
                yield np.empty(0, np.uint64)
        first = last
