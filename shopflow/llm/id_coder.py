"""Adaptive context-mixing range coder for blocks of token ids.

Three predictions are mixed for every id.  Order 0 counts the ids of the block so far.  Orders 1 and 2
name the id that last followed the same one or two ids.  Each of those two gets a share of the
probability that follows how often its predictions came true in slots of the same standing, and order
0 divides the rest, so every id stays possible.  The mixture drives a carry-less range coder of 64-bit
state that emits 16-bit words.

Every block starts from a fresh model over its own alphabet, the ids that occur in it, which precedes
the code words as compressed gaps.  Blocks therefore code independently, and this module codes
many at once: each numpy operation advances all blocks of a group by one id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Sequence

import numpy as np

GROUP_BLOCKS = 512
GAIN = 32
SHARES = 1024
MOST_SHARES = 960
CONTEXTS = 1 << 12
STANDING_BITS = 2
STANDINGS = 1 << STANDING_BITS
TOP, BOTTOM = np.uint64(1 << 48), np.uint64(1 << 32)
WORD, WORD_SHIFT = np.uint64(16), np.uint64(48)


class _Mixture:
    """The models of a group of blocks, which encoder and decoder advance alike.

    All tables are flat, one row per block, because flat look-ups are much faster in numpy.  A slot
    of the order-1 and order-2 tables holds the predicted id and, in its low bits, its standing.
    """

    def __init__(self, sizes: np.ndarray) -> None:
        blocks, self.vocabulary = len(sizes), int(sizes.max())
        rows = np.arange(blocks)
        self.counts = (np.arange(self.vocabulary) < sizes[:, None]).astype(np.int64)
        self.flat_counts = self.counts.ravel()
        # Each row is raised above the one before, so that one sorted search serves all rows.
        self.base = rows << 40
        self.below = np.zeros((blocks, self.vocabulary + 1), np.int64)
        self.flat_below = self.below.ravel()
        self.row, self.below_row = rows * self.vocabulary, rows * (self.vocabulary + 1)
        self.slot_rows = (self.row, rows * CONTEXTS)
        self.slots = [np.full(blocks * size, self.vocabulary * STANDINGS, np.int64) for size in (self.vocabulary, CONTEXTS)]
        self.share_row = rows * STANDINGS
        self.shares = [np.full(blocks * STANDINGS, SHARES // 4, np.int64) for _ in (0, 1)]
        self.one, self.two = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
        self.refresh()

    def refresh(self) -> None:
        """Take the ids counted since the last refresh into the order-0 prediction."""
        np.cumsum(self.counts, axis=1, out=self.below[:, 1:])
        self.total = self.below[:, -1].copy()
        self.below[:, 1:] += self.base[:, None]
        self.below[:, 0] = self.base

    def predict(self, n: int) -> None:
        """Look up the predictions and shares of the first ``n`` blocks."""
        one = self.one[:n]
        contexts = (one, (one * 31 + self.two[:n] * 40_503) & (CONTEXTS - 1))
        self.places = [row[:n] + context for row, context in zip(self.slot_rows, contexts)]
        found = [slots.take(places) for slots, places in zip(self.slots, self.places)]
        self.levels = [slot & (STANDINGS - 1) for slot in found]
        self.guess = [slot >> STANDING_BITS for slot in found]
        self.share_places = [self.share_row[:n] + level for level in self.levels]
        self.found_shares = [share.take(place) for share, place in zip(self.shares, self.share_places)]
        first, second = (share * (guess < self.vocabulary) for share, guess in zip(self.found_shares, self.guess))
        first = first * (SHARES - second) // SHARES
        self.rest = SHARES - first - second
        self.scaled = (first * self.total[:n], second * self.total[:n])

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each id in its block's distribution of ``SHARES * total``."""
        n = len(ids)
        place = self.below_row[:n] + ids
        low = self.flat_below.take(place)
        start, width = self.rest * (low - self.base[:n]), self.rest * (self.flat_below.take(place + 1) - low)
        for guess, scaled in zip(self.guess, self.scaled):
            start += scaled * (guess < ids)
            width += scaled * (guess == ids)
        return start, width

    def find(self, target: np.ndarray) -> np.ndarray:
        """The id whose interval holds each target."""
        n = len(target)
        swap, (one, two), (one_scaled, two_scaled) = self.guess[0] > self.guess[1], self.guess, self.scaled
        near, far = np.where(swap, two, one), np.where(swap, one, two)
        near_scaled, far_scaled = np.where(swap, two_scaled, one_scaled), np.where(swap, one_scaled, two_scaled)
        row, base = self.below_row[:n], self.base[:n]
        past_near = target - self.rest * (self.flat_below.take(row + near) - base)
        past_far = target - self.rest * (self.flat_below.take(row + far) - base) - near_scaled
        plain = target - near_scaled * (past_near >= near_scaled) - far_scaled * (past_far >= far_scaled)
        found = self.flat_below.searchsorted(plain // self.rest + base, "right") - 1 - row
        found = np.where((past_far >= 0) & (past_far < far_scaled), far, found)
        return np.where((past_near >= 0) & (past_near < near_scaled), near, found)

    def learn(self, ids: np.ndarray) -> None:
        n = len(ids)
        self.flat_counts[self.row[:n] + ids] += GAIN
        for k in (0, 1):
            hit, share = self.guess[k] == ids, self.found_shares[k]
            self.shares[k][self.share_places[k]] = share + ((hit * MOST_SHARES - share) >> 4)
            self.slots[k][self.places[k]] = (ids << STANDING_BITS) + np.minimum(self.levels[k] + 1, STANDINGS - 1) * hit
        self.two[:n] = self.one[:n]
        self.one[:n] = ids


def _run(lengths: np.ndarray, sizes: np.ndarray, step: Callable[[_Mixture, int, int], np.ndarray]) -> None:
    """Advance all blocks, longest first, id by id; order 0 is refreshed whenever the position doubles."""
    mixture = _Mixture(sizes)
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(lengths[0]), "right")
    for place, n in enumerate(active.tolist()):
        if place >= 64 and place & (place - 1) == 0:
            mixture.refresh()
        mixture.predict(n)
        mixture.learn(step(mixture, place, n))


def _shift(low: np.ndarray, width: np.ndarray, move: Callable[[np.ndarray], None]) -> None:
    """Drop settled leading words; ``move`` gets the indexes of the blocks that drop one."""
    while True:
        settled = (low ^ (low + width)) < TOP
        narrow = ~settled & (width < BOTTOM)
        moving = np.flatnonzero(settled | narrow)
        if not len(moving):
            return
        if narrow.any():
            width[narrow] = (~low[narrow] + np.uint64(1)) & (BOTTOM - np.uint64(1))
        move(moving)
        low[moving] <<= WORD
        width[moving] <<= WORD


def _encode_group(blocks: Sequence[np.ndarray]) -> list[bytes]:
    lengths = np.array([len(block) for block in blocks])
    ids, alphabets = np.zeros((lengths[0], len(blocks)), np.int64), []
    for k, block in enumerate(blocks):
        alphabet, ids[:len(block), k] = np.unique(block, return_inverse=True)
        alphabets.append(alphabet)
    low, width = np.zeros(len(blocks), np.uint64), np.full(len(blocks), ~np.uint64(0))
    words, used = np.zeros((len(blocks), 2 * lengths[0] + 8), np.uint16), np.zeros(len(blocks), np.int64)

    def step(mixture: _Mixture, place: int, n: int) -> np.ndarray:
        start, size = mixture.interval(ids[place, :n])
        unit = width[:n] // (mixture.total[:n] * SHARES).astype(np.uint64)
        low[:n] += unit * start.astype(np.uint64)
        width[:n] = unit * size.astype(np.uint64)

        def move(moving: np.ndarray) -> None:
            words[moving, used[moving]] = low[moving] >> WORD_SHIFT
            used[moving] += 1

        _shift(low[:n], width[:n], move)
        return ids[place, :n]

    _run(lengths, np.array([len(alphabet) for alphabet in alphabets]), step)
    codes = []
    for k, alphabet in enumerate(alphabets):
        gaps = zlib.compress(np.diff(alphabet, prepend=0).astype("<u4").tobytes())
        last = [int(low[k]) >> shift & 0xFFFF for shift in (48, 32, 16, 0)]
        codes.append(struct.pack("<I", len(gaps)) + gaps + np.append(words[k, :used[k]], last).astype("<u2").tobytes())
    return codes


def _decode_group(codes: Sequence[bytes], lengths: np.ndarray) -> list[np.ndarray]:
    words, alphabets = np.zeros((len(codes), max(map(len, codes)) // 2 + 8), np.uint64), []
    for k, code in enumerate(codes):
        start = 4 + struct.unpack_from("<I", code)[0]
        alphabets.append(np.cumsum(np.frombuffer(zlib.decompress(code[4:start]), "<u4"), dtype=np.uint32))
        words[k, :(len(code) - start) // 2] = np.frombuffer(code[start:], "<u2")
    low, width = np.zeros(len(codes), np.uint64), np.full(len(codes), ~np.uint64(0))
    value = words[:, 0] << WORD_SHIFT | words[:, 1] << np.uint64(32) | words[:, 2] << WORD | words[:, 3]
    used, ids = np.full(len(codes), 4), np.zeros((lengths[0], len(codes)), np.int64)

    def step(mixture: _Mixture, place: int, n: int) -> np.ndarray:
        total = mixture.total[:n] * SHARES
        unit = width[:n] // total.astype(np.uint64)
        target = np.minimum(((value[:n] - low[:n]) // unit).astype(np.int64), total - 1)
        found = mixture.find(target)
        start, size = mixture.interval(found)
        low[:n] += unit * start.astype(np.uint64)
        width[:n] = unit * size.astype(np.uint64)

        def move(moving: np.ndarray) -> None:
            value[moving] = value[moving] << WORD | words[moving, used[moving]]
            used[moving] += 1

        _shift(low[:n], width[:n], move)
        ids[place, :n] = found
        return found

    _run(lengths, np.array([len(alphabet) for alphabet in alphabets]), step)
    return [alphabets[k][ids[:length, k]] for k, length in enumerate(lengths)]


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """The code of every non-empty block of ids."""
    order = sorted(range(len(blocks)), key=lambda k: -len(blocks[k]))
    codes: dict[int, bytes] = {}
    for i in range(0, len(order), GROUP_BLOCKS):
        group = order[i:i + GROUP_BLOCKS]
        codes.update(zip(group, _encode_group([blocks[k] for k in group])))
    return [codes[k] for k in range(len(blocks))]


def decode_blocks(codes: Sequence[bytes], lengths: Sequence[int]) -> list[np.ndarray]:
    """The ids of every block, given its code and number of ids."""
    order = sorted(range(len(codes)), key=lambda k: -lengths[k])
    blocks: dict[int, np.ndarray] = {}
    for i in range(0, len(order), GROUP_BLOCKS):
        group = order[i:i + GROUP_BLOCKS]
        found = _decode_group([codes[k] for k in group], np.array([lengths[k] for k in group]))
        blocks.update(zip(group, found))
    return [blocks[k] for k in range(len(codes))]
