"""Byte-level BPE: texts to token ids by a rank file, and back."""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import read_table
from zonepulse.llm.tokenizing import tokenizer_path
from zonepulse.llm.words import SPACES, binary_array, byte_strings, numbered, slices, spread, text_bytes

# How texts are split before merging, as published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int32(2**31 - 1)
LONG = 128
CACHE_CHUNKS = 500_000
# First bytes of the characters that are white space but not ASCII.
WIDE_SPACE_LEADS = np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])


class PairRanks:
    """Hash table from a pair of adjacent tokens to the token that they merge into."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                if (a := ranks.get(token[:cut])) is not None and (b := ranks.get(token[cut:])) is not None:
                    pairs[a << 32 | b] = rank
        keys, merged = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        bits = max(4, int(len(keys)).bit_length() + 2)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.merged = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NONE)
        left, slots, self.probes = np.arange(len(keys)), self._slot(keys), 0
        while len(left):  # all keys try their slot at once; those that lose it move on by one
            free = self.keys[slots[left]] == -1
            self.keys[slots[left[free]]] = keys[left[free]]
            placed = self.keys[slots[left]] == keys[left]
            self.merged[slots[left[placed]]] = merged[left[placed]]
            left = left[~placed]
            slots[left] = (slots[left] + 1) & self.mask
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs; ``NONE`` where two tokens don't merge. Tokens below 0 stand for the end of a row."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64) & 0xFFFFFFFF
        slots = self._slot(keys)
        found = np.where(self.keys[slots] == keys, self.merged[slots], NONE)
        open_ = np.flatnonzero((self.keys[slots] != keys) & (self.keys[slots] != -1))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self.mask
            there = self.keys[slots[open_]]
            hit = there == keys[open_]
            found[open_[hit]] = self.merged[slots[open_[hit]]]
            open_ = open_[~hit & (there != -1)]
        return found


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.pairs = PairRanks(self.ranks)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.letters = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_bounds = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
        self.split = regex.compile(SPLIT)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def merge_rows(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge every row of a matrix of tokens (padded with -1) until no pair is left.

        Each round merges every row's leftmost pair of least rank; finished
        rows leave the matrix. Returns the merged matrix and the rows' lengths.
        """
        done, sizes = np.full_like(rows, -1), np.zeros(len(rows), np.int64)
        where = np.arange(len(rows))
        ranks = np.full(rows.shape, NONE)
        if rows.shape[1] > 1:
            ranks[:, :-1] = self.pairs(rows[:, :-1].ravel(), rows[:, 1:].ravel()).reshape(len(rows), -1)
        columns = np.arange(rows.shape[1])
        while len(where):
            each = np.arange(len(where))
            place = ranks.argmin(axis=1)
            least = ranks[each, place]
            ended = least == NONE
            if ended.any():
                done[where[ended], : rows.shape[1]] = rows[ended]
                sizes[where[ended]] = (rows[ended] >= 0).sum(axis=1)
                rows, ranks, where, place, least = rows[~ended], ranks[~ended], where[~ended], place[~ended], least[~ended]
                each = each[: len(where)]
                if not len(where):
                    break
            # Close the gap that the pair's second token leaves, then look up both new neighbours.
            move = columns[:-1] > place[:, None]
            rows = np.where(move, rows[:, 1:], rows[:, :-1])
            ranks = np.where(move, ranks[:, 1:], ranks[:, :-1])
            columns = columns[:-1]
            rows[each, place] = least
            after = np.where(place + 1 < rows.shape[1], rows[each, np.minimum(place + 1, rows.shape[1] - 1)], -1)
            ranks[each, place] = self.pairs(rows[each, place], after)
            inner = np.flatnonzero(place > 0)
            ranks[inner, place[inner] - 1] = self.pairs(rows[inner, place[inner] - 1], rows[inner, place[inner]])
        return done, sizes

    def merge_long(self, tokens: np.ndarray) -> np.ndarray:
        """Merge one long run of tokens; equal to single merges, as a merged token never has a lower rank than its parts.

        Each round merges all places of the least pair at once, from left to
        right; of overlapping places (``aaa``) every second one counts.
        """
        while len(tokens) > 1:
            ranks = self.pairs(tokens[:-1], tokens[1:])
            if (least := ranks.min()) == NONE:
                break
            first = int(ranks.argmin())
            at = np.flatnonzero((ranks == least) & (tokens[:-1] == tokens[first]) & (tokens[1:] == tokens[first + 1]))
            run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            tokens[at] = least
            tokens = np.delete(tokens, at + 1)
        return tokens

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of the split, and their bounds. Pieces of like length share a padded matrix."""
        data = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        starts = np.cumsum(sizes) - sizes
        tokens = self.of_byte[data]
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        counts = np.zeros(len(pieces), np.int64)
        low = 0
        for high in (2, 4, 6, 8, 10, 12, 16, 24, 48, LONG):
            group = np.flatnonzero((sizes > low) & (sizes <= high))
            low = high
            for part in np.array_split(group, max(1, len(group) * high >> 20)):
                if len(part):
                    columns = np.arange(high)
                    inside = columns < sizes[part, None]
                    rows = np.where(inside, tokens[np.minimum(starts[part, None] + columns, len(tokens) - 1)], -1)
                    merged, counts[part] = self.merge_rows(rows)
                    found.append((part, merged, merged >= 0))
        long_ones = {int(i): self.merge_long(tokens[starts[i] : starts[i] + sizes[i]].copy()) for i in np.flatnonzero(sizes > LONG)}
        for i, ids in long_ones.items():
            counts[i] = len(ids)
        bounds = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(bounds[-1], np.int32)
        for part, merged, real in found:
            out[(bounds[part][:, None] + np.arange(merged.shape[1]))[real]] = merged[real]
        for i, ids in long_ones.items():
            out[bounds[i] : bounds[i + 1]] = ids
        return out, bounds

    def _learn(self, chunks: list[bytes]) -> None:
        pieces = [self.split.findall(c.decode("utf-8", "replace")) for c in chunks]
        ids, bounds = self.encode_pieces([p.encode() for found in pieces for p in found])
        ends = bounds[np.cumsum([len(p) for p in pieces])]
        self.known.update(zip(chunks, range(len(self.known), len(self.known) + len(chunks))))
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the bounds of each text in them."""
        chunks = cut_before_spaces(texts)
        distinct = byte_strings(chunks.distinct)
        if len(self.known) + len(distinct) > CACHE_CHUNKS:
            self._forget()
        if new := [c for c in distinct if c not in self.known]:
            self._learn(new)
        places = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        ids, ends = spread(self.ids, self.bounds, places[chunks.codes])
        return ids, ends[chunks.bounds]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """The bytes of each run of ids between ``bounds``."""
        letters, ends = spread(self.letters, self.token_bounds, ids)
        return binary_array(letters, ends[bounds])


def cut_before_spaces(texts: pa.Array):
    """Cut texts before each single space between two other characters.

    The split pattern always starts a new piece there, so the chunks can be
    split one by one. Next to a character that might be white space outside
    ASCII no cut is made.
    """
    data, bounds = text_bytes(texts)
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        solid = ~SPACES[data] & (data > 0x1F) & (data != 0x7F)
        lead = WIDE_SPACE_LEADS[data]
        ends_wide = np.zeros(len(data), bool)
        ends_wide[1:] |= lead[:-1]
        ends_wide[2:] |= lead[:-2]
        cut[1:-2] = (data[1:-1] == 0x20) & (solid & ~ends_wide)[:-2] & (solid & ~lead)[2:]
    cut[bounds] = True
    return numbered(data, np.flatnonzero(cut), bounds)


_loaded: dict[str, ByteBpe] = {}


def load_bpe(path: str) -> ByteBpe:
    """The encoder for ``path``, built once per Python worker."""
    if path not in _loaded:
        _loaded[path] = ByteBpe(path)
    return _loaded[path]


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids``: every text's token ids as little-endian unsigned 32-bit integers, one row per input row.

    Null or empty texts have no ids; special tokens written out in a text are
    ordinary text; other columns are ignored.
    """

    def encode(batches):
        for rows in slices(batches):
            ids, bounds = load_bpe(ranks).encode(rows.column("text"))
            packed = binary_array(ids.astype("<u4").view(np.uint8), bounds * 4)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), packed], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``doc_id, ids, body``: ``encode_texts`` undone, with each text's UTF-8 bytes in ``body``."""

    def decode(batches):
        for rows in slices(batches, "ids"):
            data, bounds = text_bytes(rows.column("ids"))
            ids = np.frombuffer(data.tobytes(), "<u4").astype(np.int64)
            body = load_bpe(ranks).decode(ids, bounds // 4)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("ids"), body], names=["doc_id", "ids", "body"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, body binary")


def byte_bpe_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its number of tokens, and the SHA-256 of its ids and of the bytes decoded from them."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = decode_ids(encode_texts(read_table(spark, root, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("body", 256).alias("decoded_sha256"),
    )
