"""Hashes of words and word shingles for whole batches of texts.

A word is a run of bytes other than the ASCII white space 0x20 and
0x09-0x0D; A-Z count as a-z. Its hash is a polynomial over per-byte random
values modulo 2**64, so all words of a batch come out of a few numpy passes
over the bytes, with no Python loop per word. Hashes depend on the word alone:
they are equal on every executor and in every run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_SEGMENT = 1 << 20  # bytes hashed at once; longer texts are cut at white space


def _byte_values() -> np.ndarray:
    values = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=_U) * _U(2) + _U(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_VALUES = _byte_values()
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the life of the worker."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, _SEGMENT + 1), base, _U)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order looks random (splitmix64)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _segments(texts: Sequence[bytes]) -> Iterator[tuple[bytes, list[int], list[int]]]:
    """Join texts into buffers of about _SEGMENT bytes: (buffer, text numbers,
    their start positions). A longer text is cut after a space or line end."""
    parts: list[bytes] = []
    owners: list[int] = []
    starts: list[int] = []
    size = 0
    for i, text in enumerate(texts):
        at = 0
        while at < len(text):
            end = len(text)
            if end - at > _SEGMENT:
                cut = max(text.rfind(b" ", at, at + _SEGMENT), text.rfind(b"\n", at, at + _SEGMENT))
                end = cut + 1 if cut >= at else end
            if size and size + end - at > _SEGMENT:
                yield b" ".join(parts), owners, starts
                parts, owners, starts, size = [], [], [], 0
            parts.append(text[at:end])
            owners.append(i)
            starts.append(size)
            size += end - at + 1
            at = end
    if parts:
        yield b" ".join(parts), owners, starts


def word_spans(buffer: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes as numbers, word starts, word ends) of one buffer."""
    data = np.frombuffer(buffer, np.uint8)
    edge = np.flatnonzero(np.diff(_SPACE[data], prepend=True, append=True))
    return data, edge[0::2], edge[1::2]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per text the number of its words."""
    found, counts = [], np.zeros(len(texts), np.int64)
    for buffer, owners, starts in _segments(texts):
        data, begin, end = word_spans(buffer)
        total = np.zeros(len(data) + 1, _U)
        np.cumsum(_VALUES[data] * _power(_BASE, len(data)), out=total[1:])
        found.append(mix((total[end] - total[begin]) * _power(_INVERSE, len(data) + 1)[begin]))
        np.add.at(counts, owners, np.diff(np.searchsorted(begin, [*starts, len(data)])))
    return (np.concatenate(found) if found else np.zeros(0, _U)), counts


def shingle_sets(texts: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text: all hashes (ascending within a
    text) and per text the size of its set.

    A text of fewer than `width` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    words, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    owner = np.repeat(np.arange(len(texts)), counts)
    factors = _power(_BASE, width + 1)[1:]
    if len(words) >= width:
        joined = np.zeros(len(words) - width + 1, _U)
        for k in range(width):
            joined += words[k : len(words) - width + 1 + k] * factors[k]
        inside = owner[: len(joined)] == owner[width - 1 :]
        hashes, owners = mix(joined[inside]), owner[: len(joined)][inside]
    else:
        hashes, owners = np.zeros(0, _U), np.zeros(0, np.int64)
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        short = words[ends[i] - counts[i] : ends[i]]
        whole = mix(np.array([(short * factors[: len(short)]).sum() + _U(len(short))], _U))
        hashes, owners = np.append(hashes, whole), np.append(owners, i)
    if len(owners) > 1 and (np.diff(owners) < 0).any():
        order = np.argsort(owners, kind="stable")
        hashes, owners = hashes[order], owners[order]
    sizes = np.bincount(owners, minlength=len(texts))
    at = 0
    for size in sizes[sizes > 0]:
        hashes[at : at + size].sort()
        at += size
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[keep], np.bincount(owners[keep], minlength=len(texts))
