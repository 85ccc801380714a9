"""Simple-8b: unsigned integers packed into 64-bit words.

The upper 4 bits of a word select how many values its lower 60 bits hold, and with how many bits each.
Values of 2^60 or more do not fit any selector. Such a value becomes an escape word, whose lower bits give
the value's place in a list that follows the words.

Values are coded in blocks of fixed length, each starting with a new word. Words are filled
and decoded by selector, all those with the same selector at once.
"""

from __future__ import annotations

import numpy as np

#: Values per word and bits per value, by selector. Selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], dtype=np.int64)
BITS = 60 // COUNTS
BLOCK = 1024


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, escapes, offsets): ``offsets`` holds the first word of each block of BLOCK values."""
    values, total = values.astype(np.uint64), len(values)
    blocks = -(-total // BLOCK)
    if not total:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # Bits of each value; zeros beyond a block's end let its last word hold fewer values than it could.
    bits = np.zeros((blocks, BLOCK + 60), dtype=np.uint8)
    flat = np.zeros(blocks * BLOCK, dtype=np.uint8)
    flat[:total] = np.frexp(values.astype(np.float64))[1]
    bits[:, :BLOCK] = flat.reshape(blocks, BLOCK)
    widest, choice, seen = bits[:, :BLOCK].copy(), np.zeros((blocks, BLOCK), dtype=np.int64), 1
    for selector in range(len(COUNTS) - 1, 0, -1):  # the densest selector that fits is set last
        for ahead in range(seen, COUNTS[selector]):
            np.maximum(widest, bits[:, ahead : ahead + BLOCK], out=widest)
        seen = max(seen, int(COUNTS[selector]))
        choice[widest <= BITS[selector]] = selector
    choice = choice.ravel()[:total]

    # The first value of every word, found in all blocks at once.
    live, starts = np.arange(blocks), []
    at, ends = live * BLOCK, np.minimum((live + 1) * BLOCK, total)
    while len(live):
        starts.append(at[live])
        at[live] += COUNTS[choice[at[live]]]
        live = live[at[live] < ends[live]]
    start = np.sort(np.concatenate(starts))
    offsets = np.searchsorted(start, np.arange(blocks) * BLOCK)

    selector, end = choice[start], np.minimum((start // BLOCK + 1) * BLOCK, total)
    words = selector.astype(np.uint64) << np.uint64(60)
    escaped = np.flatnonzero(selector == 0)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    for s in np.unique(selector[selector > 0]):
        rows = np.flatnonzero(selector == s)
        for i in range(COUNTS[s]):
            place = start[rows] + i
            inside = place < end[rows]
            words[rows[inside]] |= values[place[inside]] << np.uint64(i * BITS[s])
    return words, values[start[escaped]], offsets


def decode(words: np.ndarray, escapes: np.ndarray, offsets: np.ndarray, total: int) -> np.ndarray:
    """The ``total`` values that ``encode`` packed."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    before = np.cumsum(counts) - counts
    # Each block starts at a multiple of BLOCK, whatever room its predecessor's last word had left.
    sizes = np.diff(np.append(offsets, len(words)))
    start = before - np.repeat(before[offsets], sizes) + np.repeat(np.arange(len(offsets)) * BLOCK, sizes)
    end = np.repeat(np.minimum((np.arange(len(offsets)) + 1) * BLOCK, total), sizes)
    out = np.zeros(total, dtype=np.uint64)
    for s in np.unique(selector):
        rows = np.flatnonzero(selector == s)
        if s == 0:
            out[start[rows]] = escapes[(words[rows] & np.uint64((1 << 60) - 1)).astype(np.int64)]
            continue
        step = np.arange(COUNTS[s])
        value = (words[rows, None] >> (step * BITS[s]).astype(np.uint64)) & np.uint64((1 << int(BITS[s])) - 1)
        to = start[rows, None] + step
        kept = to < end[rows, None]
        out[to[kept]] = value[kept]
    return out
