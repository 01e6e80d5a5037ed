"""Hashed sets of word n-grams, computed for many texts at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BASE = 0x100000001B3 | 1
_POWERS = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread hash of each 64-bit value."""
    x = values + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & (2**64 - 1))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2^64, and their inverses."""
    if len(_POWERS[0]) < length:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(length, base, dtype=np.uint64)
            factors[0] = 1
            _POWERS[k] = np.multiply.accumulate(factors)
    return _POWERS[0][:length], _POWERS[1][:length]


def word_hashes(text: str) -> np.ndarray:
    """A hash of each word; words end at blanks, tabs and line ends."""
    codes = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    inside = np.concatenate([[False], (codes != 32) & ((codes < 9) | (codes > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if not len(edges):
        return np.empty(0, dtype=np.uint64)
    powers, inverse = _powers(len(codes))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum((codes + np.uint64(1)) * powers, dtype=np.uint64)])
    starts, ends = edges[::2], edges[1::2]
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: str, words: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of so many words; a shorter text is one run."""
    hashes = word_hashes(text)
    if not len(hashes):
        return hashes
    run = min(words, len(hashes))
    total = np.zeros(len(hashes) - run + 1, dtype=np.uint64)
    for k in range(run):
        total = mix(total) + hashes[k : k + len(total)]
    return np.unique(mix(total, run))


#: Whether each of the first 65,536 characters belongs to a word's hash, and its lower case.
_ALNUM = np.array([chr(c).isalnum() for c in range(1 << 16)])
_LOWER = np.array([ord(chr(c).lower()) if len(chr(c).lower()) == 1 else c for c in range(1 << 16)], dtype=np.uint64)
_PUNCTUATION = np.isin(np.arange(1 << 16), [ord(c) for c in ".,;:!?|。，、；：！？"])


class Words(NamedTuple):
    """Words of a text: hashes without case and punctuation, offsets, and where units end."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ends_unit: np.ndarray


def word_runs(text: str) -> Words:
    """The words of a text; a unit ends with punctuation, a line or the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    inside = np.concatenate([[False], (codes != 32) & ((codes < 9) | (codes > 13)), [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return Words(np.empty(0, dtype=np.uint64), starts, ends, np.empty(0, dtype=bool))
    low = np.minimum(codes, 0xFFFF)
    counted = _ALNUM[low] | (codes > 0xFFFF)
    place = np.concatenate([[0], np.cumsum(counted)])
    powers, inverse = _powers(len(codes) + 1)
    letters = np.where(codes > 0xFFFF, codes, _LOWER[low]) + np.uint64(1)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(letters * powers[place[:-1]] * counted, dtype=np.uint64)])
    hashes = mix((sums[ends] - sums[starts]) * inverse[place[starts]])
    lines = np.concatenate([[0], np.cumsum(codes == 10)])
    ends_unit = _PUNCTUATION[low[ends - 1]]
    ends_unit[:-1] |= lines[starts[1:]] != lines[ends[:-1]]
    ends_unit[-1] = True
    return Words(hashes, starts, ends, ends_unit)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run ``starts[k]:ends[k]`` of words."""
    powers, inverse = _powers(len(hashes))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * inverse[starts], 6)
