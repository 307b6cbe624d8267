"""Packing documents into fixed windows of tokens with little padding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import read_table
from zonepulse.llm.tokenizing import load_tokenizer, tokenizer_path
from zonepulse.llm.words import binary_array, slices

GROUP_IDS = 1 << 22


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree that finds the tightest fit."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.any_open = bytearray(2 * self.leaves)
        self.at = [[] for _ in range(window + 1)]

    def add(self, sequence: int, capacity: int) -> None:
        if capacity == 0:
            return
        self.at[capacity].append(sequence)
        node = self.leaves + capacity
        while node and not self.any_open[node]:
            self.any_open[node] = 1
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove the window with the least capacity of at least ``need``; returns it and its capacity."""
        node = self.leaves + need
        while not self.any_open[node]:
            while node & 1:  # a right child: what is larger lies beside an ancestor
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.any_open[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        sequence = self.at[capacity].pop()
        if not self.at[capacity]:
            while node:
                self.any_open[node] = 0
                if self.any_open[node ^ 1]:
                    break
                node >>= 1
        return sequence, capacity


def best_fit(sizes: np.ndarray, window: int) -> tuple[np.ndarray, int]:
    """Pack documents of ``sizes`` ids: rows of ``document, start, length, sequence, offset``, and the sequences used.

    Documents over ``window`` are first cut into full windows. What remains
    goes, longest first, into the open window with the least room that fits.
    """
    full = sizes // window
    documents = np.repeat(np.arange(len(sizes)), full)
    sequence = np.arange(len(documents))
    nth = sequence - np.repeat(np.cumsum(full) - full, full)
    whole = np.stack([documents, nth * window, np.full(len(nth), window), sequence, np.zeros_like(nth)], axis=1)
    rest, used = sizes % window, len(documents)
    order = np.argsort(-rest, kind="stable")
    pieces, windows = [], OpenWindows(window)
    for document, length in zip(order.tolist(), rest[order].tolist()):
        if length == 0:
            break
        found = windows.take(length)
        if found is None:
            found, used = (used, window), used + 1
        pieces.append((document, int(full[document]) * window, length, found[0], window - found[1]))
        windows.add(found[0], found[1] - length)
    return np.concatenate([whole, np.array(pieces, np.int64).reshape(-1, 5)]), used


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, group_ids: int = GROUP_IDS) -> DataFrame:
    """Token sequences of at most ``window`` ids: ``doc_id, start, ids, doc_tokens, sequence_id, offset``, one row per piece.

    Each text's ids, closed by ``end_id``, lie in one or more pieces; a
    sequence is its pieces by ``offset``, padded to ``window`` by its reader.
    ``ids`` are little-endian unsigned 32-bit integers. Null or empty texts
    consist of the end id. Repeated rows are packed each; other columns are ignored.

    Texts are packed where they are read, in groups of about ``group_ids`` ids,
    so nothing is shuffled and memory is bounded. A group leaves about one window part-filled.
    """

    def pack(batches):
        model = load_tokenizer(tokenizer)
        first = TaskContext.get().partitionId() << 33
        names, sizes, ids, held = [], [], [], 0

        def flush():
            lengths = np.concatenate(sizes)
            pieces, used = best_fit(lengths, window)
            order = np.lexsort((pieces[:, 1], pieces[:, 0]))  # by document and place, as the ids lie
            document, start, length, sequence, offset = pieces[order].T
            bounds = np.concatenate([[0], np.cumsum(length)]) * 4
            return used, pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays(names).take(pa.array(document)),
                    pa.array(start),
                    binary_array(np.concatenate(ids).astype("<u4").view(np.uint8), bounds).cast(pa.binary()),
                    pa.array(lengths[document]),
                    pa.array(first + sequence),
                    pa.array(offset),
                ],
                names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        for rows in slices(batches):
            found, bounds = model.encode(rows.column("text"), end_id)
            names.append(rows.column("doc_id"))
            sizes.append(np.diff(bounds))
            ids.append(found)
            held += len(found)
            if held >= group_ids:
                used, packed = flush()
                yield packed
                first, held, names, sizes, ids = first + used, 0, [], [], []
        if held:
            yield flush()[1]

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of the packed corpus with its place and the CRC-32 of its ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
