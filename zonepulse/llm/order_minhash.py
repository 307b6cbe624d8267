"""Document fingerprints that feel the order of words: Order MinHash."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonepulse.llm.tables import read_table
from zonepulse.llm.words import byte_strings, slices, split_words
from zonepulse.session import scratch_path

COMPONENTS, TUPLE, KMER = 64, 2, 3
CHUNK = 1 << 14
_seeds = np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, (2, COMPONENTS), dtype=np.uint32)
FLIPS, FACTORS = _seeds[0][:, None], _seeds[1][:, None] | np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers over all values."""
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


def _smallest(values: np.ndarray) -> np.ndarray:
    """Places of the ``TUPLE`` least values of each component, over all k-mers of a text."""
    rows = np.arange(COMPONENTS)
    best_values, best_places = [], []
    for at in range(0, len(values), CHUNK):
        hashed = (values[None, at : at + CHUNK] ^ FLIPS) * FACTORS
        for _ in range(min(TUPLE, hashed.shape[1])):
            place = hashed.argmin(axis=1)
            best_values.append(hashed[rows, place])
            best_places.append(place + at)
            hashed[rows, place] = 2**32 - 1
    found, places = np.stack(best_values, axis=1), np.stack(best_places, axis=1)
    if found.shape[1] > TUPLE:
        places = np.take_along_axis(places, np.argsort(found, axis=1, kind="stable")[:, :TUPLE], axis=1)
    return np.sort(places, axis=1)


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of ``COMPONENTS`` 16-bit numbers per text.

    A k-mer is ``KMER`` words in a row (all words of a shorter text), numbered
    by how often it has occurred before. Each component hashes the numbered
    k-mers its own way, selects the ``TUPLE`` least, and hashes these k-mers in
    text order. Texts without words have all components zero.
    """
    words = split_words(texts)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(w) for w in byte_strings(words.distinct)], np.uint64)[words.codes]
    sizes = np.diff(words.bounds)
    counts = np.where(sizes > 0, np.maximum(sizes - KMER + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(bounds[-1]) - bounds[owner] + words.bounds[owner]
    kmers = np.zeros(len(start), np.uint64)
    for i in range(KMER):
        there = start + i < words.bounds[owner + 1]
        kmers = _mix(kmers + np.where(there, hashes[np.minimum(start + i, max(0, len(hashes) - 1))], np.uint64(i + 1)))
    own = kmers ^ _mix(owner.astype(np.uint64))
    order = np.argsort(own, kind="stable")
    first = np.flatnonzero(np.diff(own[order], prepend=~own[order[:1]]) != 0)
    nth = np.empty(len(order), np.uint64)
    nth[order] = np.arange(len(order)) - np.repeat(first, np.diff(np.append(first, len(order))))
    numbered = (_mix(kmers + nth * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(sizes), COMPONENTS), np.uint16)
    for text in np.flatnonzero(counts):
        a, b = bounds[text], bounds[text + 1]
        chosen = kmers[a:b][_smallest(numbered[a:b])]
        joined = chosen[:, 0]
        for i in range(1, chosen.shape[1]):
            joined = _mix(joined) + chosen[:, i]
        out[text] = _mix(joined) >> np.uint64(48)
    return out


def _as_text(found: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in found.astype(">u2")], pa.string())


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint``: each text's Order MinHash signature in hexadecimal, one row per input row.

    The share of equal components of two fingerprints (4 digits each)
    estimates how alike the texts are as sequences: it falls when words are
    replaced and also when passages trade places. Equal texts have equal
    fingerprints. Null counts as empty; other columns are ignored.
    """

    def scan(batches):
        for rows in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), _as_text(signatures(rows.column("text")))], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, fingerprint string")


COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
    " near_edited double, near_next double"
)


def _compare(ids: list, texts: list[str], following: list[str]) -> list[pa.Array]:
    """Columns of ``COMPARED`` for texts and those that follow them."""
    halves = [len(t) // 2 for t in texts]
    edited = [t[: len(t) - h] + n[:h] for t, n, h in zip(texts, following, halves)]
    if texts[1:] == following[:-1]:
        both = signatures(pa.array(texts + following[-1:], pa.string()))
        own, after = both[:-1], both[1:]
    else:
        own, after = (signatures(pa.array(x, pa.string())) for x in (texts, following))
    changed = signatures(pa.array(edited, pa.string()))
    return [
        pa.array(ids, pa.int64()),
        pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
        _as_text(own),
        _as_text(changed),
        pa.array((own == changed).mean(axis=1)),
        pa.array((own == after).mean(axis=1)),
    ]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How alike each text's fingerprint is to that of an edited text, and to the next document's.

    The edited text has its last half replaced by the beginning of the next
    document by descending doc_id (the last one is followed by the first).
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``, one row per input row. Null texts count as empty; rows without
    a doc_id come last; rows that repeat one are ordered by a hash of their text.

    Texts are shuffled once, by ranges of doc_id. Each task compares neighbours
    as they pass and hands on only its first and last text; these few are
    matched up afterwards.
    """
    spark = docs.sparkSession
    names = [c.split()[0] for c in COMPARED.split(",")] + ["part", "edge", "text"]
    kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int32(), pa.string(), pa.string()]

    def scan(batches):
        part, held = TaskContext.get().partitionId(), None

        def edge(kind, doc_id, text):
            values = [doc_id, *[None] * 6, part, kind, text]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)

        for rows in slices(batches):
            ids, texts = rows.column("doc_id").to_pylist(), [t or "" for t in rows.column("text").to_pylist()]
            if held is None:
                yield edge("first", ids[0], texts[0])
            else:
                ids, texts = [held[0], *ids], [held[1], *texts]
            held = ids[-1], texts[-1]
            if len(texts) > 1:
                n = len(texts) - 1
                rest = [pa.nulls(n, k) for k in kinds[8:]]
                columns = [*_compare(ids[:-1], texts[:-1], texts[1:]), pa.array([part] * n, pa.int32()), *rest]
                yield pa.RecordBatch.from_arrays(columns, names=names)
        if held is not None:
            yield edge("last", *held)

    def join_up(batches):
        for rows in batches:
            if rows.num_rows:
                columns = _compare(*(rows.column(c).to_pylist() for c in ("doc_id", "text", "following")))
                yield pa.RecordBatch.from_arrays(columns, names=names[:7])

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
        .repartitionByRange(F.desc("doc_id"), "tie")
        .sortWithinPartitions(F.desc("doc_id"), "tie")
        .select("doc_id", "text")
    )
    path = scratch_path(spark, "neighbours")
    schema = f"{COMPARED}, part int, edge string, text string"
    ordered.mapInArrow(scan, schema).write.parquet(path)
    found = spark.read.schema(schema).parquet(path)
    # One row per task: each last text meets the first text of the next task that has rows.
    firsts = found.where("edge = 'first'").select("part", F.col("text").alias("following"))
    turn = Window.orderBy("part")
    whole = turn.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = firsts.select(
        F.coalesce(F.lag("part").over(turn), F.last("part").over(whole)).alias("part"), "following"
    )
    seams = found.where("edge = 'last'").select("part", "doc_id", "text").join(before, "part").drop("part")
    return found.where("edge is null").select(names[:7]).unionByName(seams.mapInArrow(join_up, COMPARED))


def fingerprint_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint, that of its edited text, and both likenesses."""
    return compare_with_edits(read_table(spark, root, "documents"))
