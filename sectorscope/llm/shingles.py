"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
BLOCK = 4_000_000  # bytes of text hashed at once; a longer text is a block of its own
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(count: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(count - 1, 0), ODD)]), dtype=np.uint64)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of ``data`` and its first byte's position."""
    raw = np.frombuffer(data, np.uint8)
    inside = ~IS_SPACE[raw]
    change = np.diff(inside.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths  # of each word among the bytes that belong to words
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    values = (raw[inside].astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(values, first)), starts


def blocks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def shingle_sets(texts: list[bytes]) -> Iterator[np.ndarray]:
    """For each text its distinct shingles, sorted; a text of fewer than five words is one shingle, none if empty."""
    steps = powers(WORDS + 1)
    for a, b in blocks(texts):
        joined = b" ".join(texts[a:b]).translate(LOWER)
        words, starts = word_hashes(joined)
        borders = np.cumsum([0] + [len(t) + 1 for t in texts[a:b]])
        ends = np.searchsorted(starts, borders)
        count = max(len(words) - WORDS + 1, 0)
        rolled = np.zeros(count, np.uint64)
        for k in range(WORDS):
            rolled += words[k : k + count] * steps[k]
        rolled = mixed(rolled)
        for lo, hi in zip(ends.tolist(), ends[1:].tolist()):
            if hi - lo >= WORDS:
                found = np.sort(rolled[lo : hi - WORDS + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif hi > lo:
                marked = np.append(words[lo:hi], np.uint64(hi - lo)) * np.append(steps[: hi - lo], steps[WORDS])
                yield mixed(marked.sum(dtype=np.uint64, keepdims=True))
            else:
                yield np.zeros(0, np.uint64)
