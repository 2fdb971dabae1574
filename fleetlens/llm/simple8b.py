"""Simple-8b coding of unsigned integers in 64-bit words, encoded and decoded with array operations.

A word's top four bits select how many values its other 60 bits hold.  Values are coded in blocks; the
first word of every block is listed, so that any block can be decoded by itself.  A value of more than
60 bits is an escape: its word holds the value's place in a separate list.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLOCK = 512
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])  # by selector; 0 is the escape
WIDTHS = np.array([60, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BIT_LENGTHS = np.ceil(np.log2(np.arange(1, (1 << 16) + 1))).astype(np.uint8)  # of numbers below 2^16


class Coded(NamedTuple):
    words: np.ndarray  # unsigned 64-bit
    blocks: np.ndarray  # index of each block's first word
    escapes: np.ndarray  # values that do not fit in 60 bits


def encode(lists: list[np.ndarray]) -> list[Coded]:
    """Code each of ``lists`` (non-negative integers); together they take a few array passes."""
    sizes = np.array([len(values) for values in lists], dtype=np.int64)
    rows = -(-sizes // BLOCK)
    values = np.concatenate([np.zeros(0, dtype=np.uint64), *lists]).astype(np.uint64)
    owner = np.repeat(np.arange(len(lists)), sizes)
    place = np.arange(len(values)) - (np.cumsum(sizes) - sizes)[owner]
    first_row = np.cumsum(rows) - rows
    # A row for each block; zeros behind it fill up its last word.
    grid = np.zeros((int(rows.sum()), BLOCK + 60), dtype=np.uint64)
    grid[first_row[owner] + place // BLOCK, place % BLOCK] = values
    beyond = np.flatnonzero(values >> np.uint64(60))
    escapes, held = values[beyond], np.searchsorted(owner[beyond], np.arange(len(lists) + 1))
    flat = grid.reshape(-1)
    width = BIT_LENGTHS[flat & np.uint64(0xFFFF)]
    for shift in (16, 32, 48):
        upper = flat >> np.uint64(shift)
        if not upper.any():
            break
        upper = BIT_LENGTHS[upper & np.uint64(0xFFFF)]
        width = np.where(upper > 0, upper + np.uint8(shift), width)
    escaped = width > 60
    flat[escaped] = np.arange(len(escapes)) - held[owner[beyond]]

    # Largest width among the next c values, for growing c; the last selector that fits is the best.
    best = np.zeros(len(flat), dtype=np.uint8)
    widest, reach = width.copy(), 1
    for selector in range(len(COUNTS) - 1, 0, -1):
        while reach < COUNTS[selector]:
            step = min(reach, COUNTS[selector] - reach)
            widest[:-step] = np.maximum(widest[:-step], widest[step:])
            reach += step
        np.copyto(best, np.uint8(selector), where=widest <= np.uint8(WIDTHS[selector]))
    lengths = np.full(len(grid), BLOCK)
    some = rows > 0
    lengths[(first_row + rows - 1)[some]] = (sizes - (rows - 1) * BLOCK)[some]
    begins = np.arange(len(grid)) * (BLOCK + 60)
    at, ends = begins, begins + lengths
    chain = []
    while len(at):  # one word of every block at a time
        chain.append(at)
        at = at + COUNTS[best[at]]
        more = at < ends
        at, ends = at[more], ends[more]
    starts = np.sort(np.concatenate(chain)) if chain else np.zeros(0, dtype=np.int64)
    selectors = best[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        for k in range(COUNTS[selector]):
            words[mine] |= flat[starts[mine] + k] << np.uint64(k * WIDTHS[selector])
    blocks = np.append(np.searchsorted(starts, begins), len(words))
    return [
        Coded(words[blocks[r] : blocks[r + n]], blocks[r : r + n] - blocks[r], escapes[held[i] : held[i + 1]])
        for i, (r, n) in enumerate(zip(first_row.tolist(), rows.tolist()))
    ]


def decode(coded: list[Coded], sizes: list[int]) -> list[np.ndarray]:
    """The lists behind ``coded``, of the given sizes; whole blocks of a list can be decoded alone too."""
    words, blocks, escapes = (np.concatenate([np.zeros(0, dtype=np.uint64), *parts]) for parts in zip(*coded, strict=True))
    n_words, n_blocks, n_escapes = (np.array([len(c[k]) for c in coded]) for k in range(3))
    sizes = np.array(sizes, dtype=np.int64)
    blocks = blocks.astype(np.int64) + np.repeat(np.cumsum(n_words) - n_words, n_blocks)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selectors]
    if len(blocks):
        held = np.full(len(blocks), BLOCK)
        some = n_blocks > 0
        held[(np.cumsum(n_blocks) - 1)[some]] = (sizes - (n_blocks - 1) * BLOCK)[some]
        counts[np.append(blocks[1:], len(words)) - 1] -= np.add.reduceat(counts, blocks) - held
    starts = np.cumsum(counts) - counts
    first_escape = np.repeat(np.cumsum(n_escapes) - n_escapes, n_words)
    values = np.zeros(int(sizes.sum()), dtype=np.uint64)
    for selector in np.unique(selectors):
        mine = np.flatnonzero(selectors == selector)
        mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
        for k in range(COUNTS[selector]):
            full = mine[counts[mine] > k]
            value = words[full] >> np.uint64(k * WIDTHS[selector]) & mask
            values[starts[full] + k] = value if selector else escapes[value.astype(np.int64) + first_escape[full]]
    ends = np.cumsum(sizes)
    return [values[e - n : e] for e, n in zip(ends.tolist(), sizes.tolist())]
