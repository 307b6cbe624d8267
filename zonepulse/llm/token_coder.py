"""Compressing token ids: predictions from the last two ids drive a range coder.

A block of ids is laid out in lanes that are coded side by side, so every step
of model and coder is a few array operations. All lanes share one adaptive
model that starts empty with the block; a block can be read without any other.

Three predictions are mixed for the next id: the id that last followed the
same two ids (order 2), the one that last followed the same id (order 1), and
how often each id has occurred (order 0). Which of them holds is coded with
frequencies blended from how reliable both predictions have been. Everything
is integer arithmetic, so any machine decodes what another has written.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"TID2"
HEADER = struct.Struct("<4sIIII")  # magic, ids, vocabulary size, lanes, CRC-32 of the rest
MAX_LANES, LANE_IDS = 16384, 256
WORD, LOW = np.uint64(32), np.uint64(0xFFFFFFFF)
SLOTS = 1 << 18
REFRESH = 32
SHARE_BITS = 20
ONE = np.uint64(1)


class Model:
    """What is known of the ids so far, for all lanes together."""

    def __init__(self, vocabulary: int, lanes: int):
        self.after_two = np.zeros(SLOTS, np.int64)
        self.after_one = np.zeros(vocabulary, np.int64)
        self.counts = np.ones(vocabulary, np.int64)
        # Frequencies add up to a power of two, so that shifts do for divisions.
        self.bits = np.uint64(max(SHARE_BITS, vocabulary.bit_length() + 1))
        self.fresh: list[np.ndarray] = []
        self.step = 0
        self.outcomes = [np.ones((n, 3), np.int64) for n in (4, 4, 32)]
        self.last = self.before = np.zeros(lanes, np.int64)
        self._refresh()

    def _refresh(self) -> None:
        if self.fresh:
            self.counts += 8 * np.bincount(np.concatenate(self.fresh), minlength=len(self.counts))
            self.fresh = []
            if self.counts.sum() > 1 << 24:
                self.counts = (self.counts + 1) // 2
        spare = (1 << int(self.bits)) - len(self.counts)
        shares = self.counts * spare // self.counts.sum() + 1
        shares[self.counts.argmax()] += spare + len(shares) - shares.sum()
        self.starts = np.concatenate([[0], np.cumsum(shares)]).astype(np.uint64)
        self.owner = None

    def at_share(self, value: np.ndarray) -> np.ndarray:
        """The ids whose frequencies cover the given values."""
        if self.owner is None:
            self.owner = np.repeat(np.arange(len(self.counts), dtype=np.int32), np.diff(self.starts.astype(np.int64)))
        return self.owner[value]

    def predict(self) -> None:
        """Set both predicted ids, and the frequencies (of 65536) that order 2, order 1 or neither holds."""
        self.slot = (self.before * 0x9E3779B1 + self.last * 0x85EBCA77 >> 7) & (SLOTS - 1)
        self.two, self.one = self.after_two[self.slot], self.after_one[self.last]
        self.id_two, self.id_one = self.two >> 2, self.one >> 2
        trust_two, trust_one = self.two & 3, self.one & 3
        self.state = trust_two * 4 + trust_one + 16 * (self.id_two == self.id_one)
        parts = [(o * 16000 // o.sum(axis=1, keepdims=True)) for o in self.outcomes]
        n = np.arange(32)
        mixed = parts[0][n % 16 // 4] + parts[1][n % 4] + 2 * parts[2] + 100
        mixed[:, 2] += 65536 - mixed.sum(axis=1)
        self.mixed = mixed.astype(np.uint64)
        self.mixed_starts = np.cumsum(self.mixed, axis=1) - self.mixed

    def outcome(self, ids: np.ndarray) -> np.ndarray:
        return np.where(ids == self.id_two, 0, np.where(ids == self.id_one, 1, 2))

    def learn(self, ids: np.ndarray, outcome: np.ndarray) -> None:
        seen = np.bincount(self.state * 3 + outcome, minlength=96).reshape(2, 4, 4, 3)
        for table, new in zip(self.outcomes, (seen.sum(axis=(0, 2)), seen.sum(axis=(0, 1)), seen.reshape(32, 3))):
            table += new
            if table.max() > 1 << 20:
                table //= 2
                table += 1
        for table, place, entry, hit in (
            (self.after_two, self.slot, self.two, outcome == 0),
            (self.after_one, self.last, self.one, ids == self.id_one),
        ):
            trust = entry & 3
            table[place] = np.where(hit, entry + (trust < 3), np.where(trust > 1, entry - 1, ids * 4 + 1))
        self.fresh.append(ids[outcome == 2])
        self.before, self.last = self.last, ids
        self.step += 1
        if self.step % REFRESH == 0 or self.step in (1, 2, 4, 8, 16):
            self._refresh()


def _narrow(low: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which lanes have settled their upper 32 bits, and the interval after these are shifted out."""
    settled = (low ^ (low + size - ONE)) >> WORD == 0
    tight = ~settled & (size <= LOW)
    size = np.where(tight, LOW + ONE - (low & LOW), size)  # give up what lies past the next boundary
    moved = settled | tight
    return moved, np.where(moved, low << WORD, low), np.where(moved, size << WORD, size)


def encode_block(ids: np.ndarray) -> bytes:
    """A self-contained, checksummed block of one or more ids of at least 0."""
    n = len(ids)
    lanes = int(min(MAX_LANES, max(1, n // LANE_IDS)))
    steps = -(-n // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    vocabulary = int(table.max()) + 1
    model = Model(vocabulary, lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    owners, words = [], []
    everyone = np.arange(lanes)

    def put(who, part, start, width):
        a, s = low[who] + part * start, part * width
        moved, after, rest = _narrow(a, s)
        owners.append(who[moved].astype(np.uint16))
        words.append((a[moved] >> WORD).astype(np.uint32))
        low[who], size[who] = after, rest

    for row in table:
        model.predict()
        outcome = model.outcome(row)
        put(everyone, size >> np.uint64(16), model.mixed_starts[model.state, outcome], model.mixed[model.state, outcome])
        if len(rare := np.flatnonzero(outcome == 2)):
            wanted = row[rare]
            start = model.starts[wanted]
            put(rare, size[rare] >> model.bits, start, model.starts[wanted + 1] - start)
        model.learn(row, outcome)
    owners += [everyone.astype(np.uint16)] * 2
    words += [(low >> WORD).astype(np.uint32), (low & LOW).astype(np.uint32)]
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    body = np.bincount(owner, minlength=lanes).astype("<u4").tobytes() + np.concatenate(words)[order].astype("<u4").tobytes()
    return HEADER.pack(MAGIC, n, vocabulary, lanes, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """The ids of a block; raises ValueError where it is damaged."""
    magic, n, vocabulary, lanes, check = HEADER.unpack_from(block)
    body = memoryview(block)[HEADER.size :]
    if magic != MAGIC or zlib.crc32(body) != check:
        raise ValueError("damaged block of token ids")
    words = np.frombuffer(body, "<u4").astype(np.uint64)
    sizes, words = words[:lanes].astype(np.int64), np.append(words[lanes:], np.zeros(1, np.uint64))
    at = np.cumsum(sizes) - sizes
    code = words[at] << WORD | words[at + 1]
    at += 2
    model = Model(vocabulary, lanes)
    low, size = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    everyone = np.arange(lanes)
    steps = -(-n // lanes)
    table = np.empty((steps, lanes), np.int64)

    def take(who, part, start, width):
        moved, after, rest = _narrow(low[who] + part * start, part * width)
        low[who], size[who] = after, rest
        next_ones = who[moved]
        code[next_ones] = code[next_ones] << WORD | words[np.minimum(at[next_ones], len(words) - 1)]
        at[next_ones] += 1

    for row in table:
        model.predict()
        part = size >> np.uint64(16)
        value = np.minimum((code - low) // part, np.uint64(65535))
        starts = model.mixed_starts[model.state]
        outcome = (value >= starts[:, 1]).astype(np.int64) + (value >= starts[:, 2])
        take(everyone, part, starts[everyone, outcome], model.mixed[model.state, outcome])
        row[:] = np.where(outcome == 0, model.id_two, model.id_one)
        if len(rare := np.flatnonzero(outcome == 2)):
            part = size[rare] >> model.bits
            value = np.minimum((code[rare] - low[rare]) // part, (ONE << model.bits) - ONE)
            found = model.at_share(value)
            row[rare] = found
            take(rare, part, model.starts[found], model.starts[found + 1] - model.starts[found])
        model.learn(row, outcome)
    return table.T.reshape(-1)[:n]
