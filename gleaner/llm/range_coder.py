"""A context-mixing range coder for token ids, run over many blocks in step.

Every block starts from an empty model, so it can be decoded on its own.
For each id the model asks three contexts: the last two ids (order 2) and
the last id (order 1) each name the id that followed them before, with a
confidence learned from how often such guesses came true; order 0 knows how
often each group of ids has occurred. Their mixture splits the coder's
range. Encoder and decoder update the model alike. All blocks take their
n-th id at the same time, so each step is a few array operations.
"""

from __future__ import annotations

import numpy as np

#: Remembered contexts of each order, and how likely a guess of each confidence level is right.
SLOTS = 512
RIGHT = np.array([0, .3, .5, .65, .75, .82, .87, .9])
#: Steps between two rebuilds of the order-0 table.
REBUILD = 128
#: Order-0 shares are parts of this total, and the mixture's of the larger one.
TOTAL_0, TOTAL = 1 << 15, 1 << 16
LOW32 = np.uint64(0xFFFFFFFF)


def group_edges(vocabulary: int) -> np.ndarray:
    """First id of each order-0 group; groups widen with the id, as later ids are rarer."""
    edges = [0]
    while edges[-1] < vocabulary:
        edges.append(edges[-1] + max(1, edges[-1] // 64))
    return np.array(edges, np.int64)


class Coder:
    """The range coder's state for each block. Subclasses turn shares into words or words into shares."""

    def __init__(self, blocks: int):
        self.range = np.full(blocks, 1 << 48, np.uint64)
        self.at = np.zeros(blocks, np.int64)

    def narrow(self, who: np.ndarray | slice, start: np.ndarray, unit: np.ndarray, share: np.ndarray) -> None:
        """Keep the part of each block's range that stands for what was coded, and refill it."""
        self._shift(who, start * unit)
        self.range[who] = unit * share
        small = np.flatnonzero(self.range[who] <= LOW32)
        if len(small):
            self._refill(small if isinstance(who, slice) else who[small])


class Writer(Coder):
    def __init__(self, blocks: int, steps: int):
        super().__init__(blocks)
        self.low = np.zeros(blocks, np.uint64)
        self.words = np.zeros((3 * steps + 4, blocks), np.uint32)

    def _shift(self, who, by) -> None:
        self.low[who] += by

    def _refill(self, who) -> None:
        self.words[self.at[who], who] = self.low[who] >> np.uint64(32)
        self.low[who] = (self.low[who] & LOW32) << np.uint64(16)
        self.range[who] <<= np.uint64(16)
        self.at[who] += 1

    def finish(self) -> list[bytes]:
        """The words of each block, after carries have moved up."""
        everyone = np.arange(len(self.at))
        for _ in range(3):
            self._refill(everyone)
        for row in range(self.at.max(initial=1) - 1, 0, -1):
            self.words[row - 1] += self.words[row] >> 16
        return [column[:n].astype("<u2").tobytes() for column, n in zip(self.words.T, self.at, strict=True)]


class Reader(Coder):
    def __init__(self, data: list[bytes]):
        super().__init__(len(data))
        longest = max(map(len, data), default=0) // 2 + 4
        self.words = np.zeros((longest, len(data)), np.uint64)
        for k, block in enumerate(data):
            self.words[:len(block) // 2, k] = np.frombuffer(block, "<u2")
        self.code = (self.words[0] << np.uint64(32)) | (self.words[1] << np.uint64(16)) | self.words[2]
        self.at += 3

    def _shift(self, who, by) -> None:
        self.code[who] -= by

    def _refill(self, who) -> None:
        self.code[who] = (self.code[who] << np.uint64(16)) | self.words[self.at[who], who]
        self.range[who] <<= np.uint64(16)
        self.at[who] += 1


def mixture() -> np.ndarray:
    """Where the shares of both guesses end, by [they agree, level of order 1, level of order 2]."""
    one, two = RIGHT[:, None], RIGHT[None, :]
    apart = np.stack([two * (1 - one / 2), one * (1 - two)], axis=-1)
    agree = np.stack([one + two - one * two, np.zeros((8, 8))], axis=-1)
    return np.cumsum(np.stack([apart, agree]) * (0.96 * TOTAL), axis=-1).astype(np.int64).reshape(-1, 2)


class Model:
    """What each block has learned so far.

    A remembered context holds the id that followed it, times 8, plus the
    confidence in it.
    """

    ENDS = mixture()
    #: The next confidence level, by the last one and whether the guess was right (+ 8).
    NEXT = np.array([1, 1, 1, 1, 2, 2, 3, 3, 1, 2, 3, 4, 5, 6, 7, 7])

    def __init__(self, blocks: int, vocabulary: int):
        self.edges = group_edges(vocabulary)
        self.groups = len(self.edges) - 1
        self.rows = np.arange(blocks)
        self.memory = np.zeros(2 * blocks * SLOTS, np.int32)
        self.home = np.stack([self.rows, self.rows + blocks]) * SLOTS
        self.seen = np.ones((blocks, self.groups), np.int32)
        self.last = self.before = np.zeros(blocks, np.int64)
        self.rebuild()

    def rebuild(self) -> None:
        """Turn the order-0 counts into shares of TOTAL_0, at least one for each group."""
        upto = np.cumsum(self.seen, axis=1, dtype=np.int64)
        shares = np.zeros((len(upto), self.groups + 1), np.int64)
        shares[:, 1:] = upto * (TOTAL_0 - self.groups) // upto[:, -1:]
        shares += np.arange(self.groups + 1) + self.rows[:, None] * (TOTAL_0 + 1)
        self.shares = shares.ravel()

    def guesses(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids that order 1 and order 2 name for the first ``n`` blocks, and where the shares end."""
        one = self.last[:n] * 40503
        self.slot = np.stack([one >> 4, (one + self.before[:n] * 30011) >> 3]) % SLOTS + self.home[:, :n]
        kept = self.memory.take(self.slot)
        self.named, self.level = kept >> 3, kept & 7
        agree = self.named[0] == self.named[1]
        return self.named, self.ENDS.take(agree * 64 + self.level[0] * 8 + self.level[1], axis=0).T

    def learn(self, ids: np.ndarray) -> None:
        """Update guesses, confidences and the last ids of the first ``len(ids)`` blocks."""
        hit = self.named == ids
        kept = np.where(hit | (self.level > 1), self.named, ids)
        self.memory[self.slot] = kept * 8 + self.NEXT.take(self.level + 8 * hit)
        self.before, self.last = self.last, ids


def _u(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64)


def _run(coder: Coder, lengths: np.ndarray, vocabulary: int, ids: np.ndarray, decode: bool) -> None:
    """Code every block's ids (longest block first); ``ids`` is (steps, blocks), read or filled."""
    model = Model(len(lengths), vocabulary)
    for step in range(lengths.max(initial=0)):
        n = int(np.searchsorted(-lengths, -step))
        (first, second), (end, last) = model.guesses(n)
        unit = coder.range[:n] >> np.uint64(16)
        if decode:
            value = np.minimum(coder.code[:n] // unit, TOTAL - 1).astype(np.int64)
            sure, near = value < end, value < last
            now = np.where(sure, second, first).astype(np.int64)
        else:
            now = ids[step, :n]
            sure = (now == second) & (end > 0)
            near = sure | (now == first) & (last > end)
        start = np.where(sure, 0, np.where(near, end, last))
        coder.narrow(slice(0, n), _u(start), unit, _u(np.where(sure, end, np.where(near, last, TOTAL)) - start))
        rest = np.flatnonzero(~near)
        if len(rest):
            unit = coder.range[rest] >> np.uint64(15)
            if decode:
                value = np.minimum(coder.code[rest] // unit, TOTAL_0 - 1).astype(np.int64)
                place = np.searchsorted(model.shares, value + rest * (TOTAL_0 + 1), "right") - 1
                group = place - rest * (model.groups + 1)
            else:
                group = np.searchsorted(model.edges, now[rest], "right") - 1
                place = group + rest * (model.groups + 1)
            start = model.shares.take(place)
            coder.narrow(rest, _u(start - rest * (TOTAL_0 + 1)), unit, _u(model.shares.take(place + 1) - start))
            width = model.edges[group + 1] - model.edges[group]
            unit = coder.range[rest] // _u(width)
            if decode:
                value = np.minimum(coder.code[rest] // unit, _u(width - 1)).astype(np.int64)
                now[rest] = model.edges[group] + value
            else:
                value = now[rest] - model.edges[group]
            coder.narrow(rest, _u(value), unit, np.ones(len(rest), np.uint64))
            model.seen[rest, group] += 24
        if decode:
            ids[step, :n] = now
        model.learn(now)
        if step % REBUILD == REBUILD - 1 or step in (15, 47):
            model.rebuild()


def encode_blocks(ids: np.ndarray, block: int, vocabulary: int) -> list[bytes]:
    """Cut ``ids`` into blocks of ``block`` ids (the last may be shorter) and code each on its own."""
    if not len(ids):
        return []
    if int(ids.max()) >= vocabulary:
        raise ValueError(f"id {ids.max()} is outside the vocabulary of {vocabulary}")
    count = -(-len(ids) // block)
    lengths = np.full(count, block)
    lengths[-1] = len(ids) - block * (count - 1)
    table = np.zeros(count * block, np.int64)
    table[:len(ids)] = ids
    coder = Writer(count, int(lengths.max()))
    _run(coder, lengths, vocabulary, np.ascontiguousarray(table.reshape(count, block).T), decode=False)
    return coder.finish()


def decode_blocks(data: list[bytes], lengths: list[int], vocabulary: int) -> list[np.ndarray]:
    """The ids of each block. Blocks may come from anywhere, in any order."""
    sizes = np.array(lengths, np.int64)
    order = np.argsort(-sizes, kind="stable")
    ids = np.zeros((int(sizes.max(initial=0)), len(data)), np.int64)
    _run(Reader([data[k] for k in order]), sizes[order], vocabulary, ids, decode=True)
    out: list[np.ndarray] = [np.empty(0)] * len(data)
    for column, k in enumerate(order):
        out[k] = ids[:sizes[k], column].astype("<u4")
    return out
