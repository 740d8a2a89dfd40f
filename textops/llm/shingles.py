"""Sets of word shingles as sorted arrays of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

from textops.llm.common import utf8

WORDS = 5
_BLOCK = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_JOIN = np.uint64(0xC2B2AE3D27D4EB4F)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection, the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd base and of its inverse modulo 2**64, for all positions in a block."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.ones(_BLOCK, np.uint64), np.ones(_BLOCK, np.uint64)
    np.multiply.accumulate(np.full(_BLOCK - 1, _BASE), out=up[1:])
    np.multiply.accumulate(np.full(_BLOCK - 1, inverse), out=down[1:])
    return up, down


def _block_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of at most a block.  A word's hash is a difference of running sums, shifted to position 0."""
    space = np.ones(len(data) + 2, bool)
    space[1:-1] = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers()
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data] + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return starts, mixed((sums[ends] - sums[starts]) * down[starts])


def _long_word_hash(word: np.ndarray) -> np.ndarray:
    """Hash of one word that is longer than a block, from the sums of its blocks."""
    total, factor = 0, 1
    for at in range(0, len(word), _BLOCK):
        part = word[at:at + _BLOCK]
        total += factor * int(((_LOWER[part] + np.uint64(1)) * _powers()[0][:len(part)]).sum(dtype=np.uint64))
        factor = factor * pow(int(_BASE), _BLOCK, 1 << 64) % (1 << 64)
    return mixed(np.array([total % (1 << 64)], np.uint64))


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word in UTF-8 bytes; A-Z count as a-z.

    Works through blocks that end after white space, so that memory beyond
    the result stays the same for texts of any length.
    """
    found, at = [], 0
    while at < len(data):
        end = at + _BLOCK
        if end < len(data):
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            if not len(gaps):
                while end < len(data) and not _SPACE[data[end]]:
                    later = np.flatnonzero(_SPACE[data[end:end + _BLOCK]])
                    end += int(later[0]) if len(later) else min(_BLOCK, len(data) - end)
                found.append((np.array([at]), _long_word_hash(data[at:end])))
                at = end
                continue
            end = at + int(gaps[-1]) + 1
        starts, words = _block_hashes(data[at:end])
        found.append((starts + at, words))
        at = end
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _chunk_sets(texts: list[bytes], length: int) -> list[np.ndarray]:
    starts, words = word_hashes(np.frombuffer(b" ".join(texts), np.uint8))
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    edges = np.searchsorted(starts, bounds).tolist()
    joined = np.full(max(0, len(words) - length + 1), np.uint64(length))
    for k in range(length):
        joined = joined * _JOIN + words[k:k + len(joined)]
    joined = mixed(joined)
    sets = []
    for low, high in zip(edges, edges[1:], strict=False):
        if high - low >= length:
            own = np.sort(joined[low:high - length + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif high > low:
            whole = np.full(1, np.uint64(high - low))
            for word in words[low:high]:
                whole = whole * _JOIN + word
            sets.append(mixed(whole))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def shingle_sets(texts: Iterable[str | None], length: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingles of each text: runs of ``length`` words, or the whole text when it has fewer.

    Null and blank texts give empty sets.
    """
    waiting, size = [], 0
    for text in texts:
        waiting.append(utf8(text or ""))
        size += len(waiting[-1]) + 1
        if size > _BLOCK // 4:
            yield from _chunk_sets(waiting, length)
            waiting, size = [], 0
    if waiting:
        yield from _chunk_sets(waiting, length)
