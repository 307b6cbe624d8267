"""Ranking all documents for a set of search texts by the rare terms they share.

Postings are searched in blocks of documents. Within a block every posting list
has range maxima, so the best score that any document of an interval could reach is a
sum of one maximum per term. The most promising interval is split at its document of
greatest impact, which is scored, until no interval left can reach the results.
"""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from zonepulse.llm.tables import read_table
from zonepulse.llm.words import LOWER, binary_array, byte_strings, slices, split_words, text_bytes
from zonepulse.session import materialize, scratch_path

TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
# A-Z lower-cased; ASCII characters that are no letters or digits become spaces.
TERM_BYTES = np.array([LOWER[c] if TERM.match(bytes([c])) else 32 for c in range(256)], np.uint8)
UNIT = 1_000_000_000
BLOCK_POSTINGS = 1 << 20
QUERY_BYTES = 16 << 20


def terms(text: str | None) -> list[bytes]:
    """Runs of letters, digits and non-ASCII characters, with A-Z lower-cased."""
    return [t.lower() for t in TERM.findall((text or "").encode())]


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: ``doc_id, length`` (terms with repeats), and its ``terms`` of the vocabulary with their ``counts``."""

    def scan(batches):
        size = len(vocabulary)
        for rows in slices(batches):
            data, bounds = text_bytes(rows.column("text"))
            words = split_words(binary_array(TERM_BYTES[data], bounds))
            number = np.fromiter((vocabulary.get(w, -1) for w in byte_strings(words.distinct)), np.int64, len(words.distinct))
            lengths = np.diff(words.bounds)
            term = number[words.codes]
            owner = np.repeat(np.arange(len(lengths)), lengths)[term >= 0]
            pairs, counts = np.unique(owner * size + term[term >= 0], return_counts=True)
            owner, term = np.divmod(pairs, max(1, size))
            cuts = pa.array(np.searchsorted(owner, np.arange(len(lengths) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    pa.array(lengths.astype(np.int64)),
                    pa.ListArray.from_arrays(cuts, pa.array(term.astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(counts.astype(np.int32))),
                ],
                names=["doc_id", "length", "terms", "counts"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, length long, terms array<int>, counts array<int>"
    )


@dataclass
class Queries:
    """Search texts as rows of term numbers with weights; shorter rows end in terms of weight zero."""

    term: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, found: list[Counter], weights: np.ndarray) -> Queries:
        """``found`` counts each text's term numbers; ``weights`` has each term's weight."""
        width = max(1, max(map(len, found), default=1))
        term, weight = np.zeros((2, len(found), width), np.int64)
        for row, counts in enumerate(found):
            for column, (t, n) in enumerate(sorted(counts.items())):
                term[row, column], weight[row, column] = t, n * weights[t]
        return cls(term, weight)


class PostingBlock:
    """Posting lists of some documents, one after another, with range maxima of their impacts.

    ``documents`` number the block's documents in the order that breaks ties.
    """

    def __init__(self, term: np.ndarray, document: np.ndarray, impact: np.ndarray, n_terms: int, n_documents: int):
        self.span = n_documents
        place = term.astype(np.int64) * n_documents + document
        order = np.argsort(place, kind="stable")
        self.place, self.impact = np.append(place[order], 2**62), np.append(impact[order], 0).astype(np.int64)
        self.starts = np.searchsorted(self.place, np.arange(n_terms + 1) * n_documents)
        longest = int(np.diff(self.starts).max(initial=1))
        # peaks[k][i]: where the greatest impact lies among the 2^k postings from i on.
        self.peaks = [np.arange(len(self.place), dtype=np.int32)]
        for k in range(longest.bit_length() - 1):
            low = self.peaks[-1]
            high = np.append(low[1 << k :], np.full(1 << k, len(low) - 1, np.int32))
            self.peaks.append(np.where(self.impact[high] > self.impact[low], high, low))
        self.peaks = np.stack(self.peaks)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of the greatest impact in each range of one posting list; empty ranges give the closing zero."""
        size = high - low
        level = np.frexp(np.maximum(size, 1))[1] - 1
        a, b = self.peaks[level, low], self.peaks[level, np.maximum(high - (1 << level), 0)]
        return np.where(size > 0, np.where(self.impact[b] > self.impact[a], b, a), len(self.place) - 1)

    def search(self, queries: Queries, top: int) -> list[list[tuple[int, int]]]:
        """Per query the ``top`` best ``(score, document)`` above zero, equal scores by ascending document.

        All queries take a step together, so that each step is a few array operations.
        """
        n, width = queries.term.shape
        base = queries.term * self.span
        found: list[list[tuple[int, int]]] = [[] for _ in range(n)]  # heaps of (score, -document), worst first
        waiting: list[list[tuple]] = [[] for _ in range(n)]  # heaps of (-bound, first document, ranges, cut)

        def wanted(q: int, bound: int, first: int) -> bool:
            return bound > 0 and (len(found[q]) < top or (bound, -first) > found[q][0])

        def add(query: list[int], first: list[int], low: np.ndarray, high: np.ndarray) -> None:
            peak = self.greatest(low, high)
            reach = queries.weight[query] * self.impact[peak]
            bounds = reach.sum(axis=1).tolist()
            cuts = (self.place[peak[np.arange(len(peak)), reach.argmax(axis=1)]] % self.span).tolist()
            for i, (q, bound) in enumerate(zip(query, bounds)):
                if wanted(q, bound, first[i]):
                    heapq.heappush(waiting[q], (-bound, first[i], i, cuts[i], low[i], high[i]))

        add(list(range(n)), [0] * n, self.starts[queries.term], self.starts[queries.term + 1])
        active = list(range(n))
        while active:
            steps = []
            for q in active:
                if waiting[q]:
                    step = heapq.heappop(waiting[q])
                    if wanted(q, -step[0], step[1]):
                        steps.append((q, step))
            active = [q for q, _ in steps]
            if not active:
                break
            cut = np.array([s[3] for _, s in steps])
            low, high = np.stack([s[4] for _, s in steps]), np.stack([s[5] for _, s in steps])
            sought = base[active] + cut[:, None]
            at = np.searchsorted(self.place, sought)
            there = (self.place[at] == sought) & (at < high)
            scores = (queries.weight[active] * self.impact[at] * there).sum(axis=1).tolist()
            for (q, step), score in zip(steps, scores):
                if score > 0:
                    entry = (score, -step[3])
                    if len(found[q]) < top:
                        heapq.heappush(found[q], entry)
                    elif entry > found[q][0]:
                        heapq.heapreplace(found[q], entry)
            middle = np.clip(at, low, high)
            add(
                active * 2,
                [s[1] for _, s in steps] + (cut + 1).tolist(),
                np.concatenate([low, middle + there]),
                np.concatenate([middle, high]),
            )
        return [[(score, -document) for score, document in sorted(f, reverse=True)] for f in found]


def search_block(ids, lengths, terms_of, counts_of, weights, corpus: tuple[int, int], queries: Queries, top: int):
    """Best documents of some rows of ``term_counts``: arrays of query number, doc_id and score."""
    n_documents, n_terms = corpus
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    sizes = np.diff(terms_of[1])
    document = np.repeat(rank, sizes)
    length = np.repeat(lengths, sizes)
    count = counts_of.astype(np.int64)
    share = 75 + 25 * length * n_documents // max(1, n_terms)
    impact = UNIT * count // (1000 * count + 12 * share)
    block = PostingBlock(terms_of[0], document, impact, len(weights), len(ids))
    found = [(q, ids[order[d]], score) for q, best in enumerate(block.search(queries, top)) for score, d in best]
    return [np.array(column, np.int64) for column in zip(*found)] if found else [np.empty(0, np.int64)] * 3


def _ranked(docs: DataFrame, items: list[tuple[int, str]], top: int, block_postings: int) -> DataFrame:
    """``search`` within each block of documents, for items held by the Spark driver; ``item`` numbers the items."""
    spark = docs.sparkSession
    found = [Counter(terms(text)) for _, text in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*found)))}
    path = scratch_path(spark, "term-counts")
    term_counts(docs, vocabulary).write.parquet(path)
    stored = spark.read.schema("doc_id long, length long, terms array<int>, counts array<int>").parquet(path)
    holding, total = stored.agg(F.count(F.when(F.col("length") > 0, 1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * holding + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    queries = Queries.of([Counter({vocabulary[t]: n for t, n in f.items()}) for f in found], weights)
    names = np.array([i for i, _ in items], np.int64)

    def scan(batches):
        held, postings = [], 0

        def flush():
            rows = pa.Table.from_batches(held).combine_chunks()
            lists = rows.column("terms").chunk(0)
            q, doc, score = search_block(
                rows.column("doc_id").to_numpy(),
                rows.column("length").to_numpy(),
                (lists.flatten().to_numpy(), lists.offsets.to_numpy()),
                rows.column("counts").chunk(0).flatten().to_numpy(),
                weights,
                (holding, total),
                queries,
                top,
            )
            return pa.RecordBatch.from_arrays(
                [pa.array(q), pa.array(names[q]), pa.array(doc), pa.array(score)], names=["item", "item_id", "doc_id", "score"]
            )

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                postings += len(batch.column("terms").flatten())
            if postings >= block_postings:
                yield flush()
                held, postings = [], 0
        if held:
            yield flush()

    return stored.where("doc_id is not null and size(terms) > 0").mapInArrow(
        scan, "item long, item_id long, doc_id long, score long"
    )


def search(
    docs: DataFrame, items: DataFrame, top: int = 20, query_bytes: int = QUERY_BYTES, block_postings: int = BLOCK_POSTINGS
) -> DataFrame:
    """The ``top`` best documents for each row of ``items`` (``item_id, text``): ``item_id, rank, doc_id, score``.

    Terms are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
    A document's score adds up, over the item's terms (repeats included), the
    term's rarity times how large a part of the document it makes up. Documents
    with score zero have no place; equal scores rank by ascending doc_id. Null
    texts have no terms. Rows without a doc_id count in the statistics but aren't
    ranked; items without an item_id are left out. Repeated documents rank each,
    repeated items once; different items of one item_id have a ranking each.

    Statistics cover the whole corpus. Each task searches its documents in
    blocks and hands on ``top`` rows per item and block. Items are searched
    ``query_bytes`` of text at a time, so what tasks are sent is bounded.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // query_bytes + 1
    best = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        found = _ranked(docs, [tuple(r) for r in chosen.collect()], top, block_postings).withColumn("part", F.lit(part))
        best = found if best is None else best.unionByName(found)
    turn = Window.partitionBy("part", "item").orderBy(F.desc("score"), "doc_id")
    ranked = materialize(spark, best).select("item_id", F.row_number().over(turn).alias("rank"), "doc_id", "score")
    return ranked.where(F.col("rank") <= top)


def search_report(spark: SparkSession, root: str) -> DataFrame:
    """For every benchmark item the 20 documents most like it, to find where benchmarks leaked into a corpus."""
    return search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
