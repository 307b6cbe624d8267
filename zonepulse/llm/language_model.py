"""Scoring texts with a log-bilinear language model, beside plain word frequencies.

The model predicts a word from the two before it. Frequent words have a unit of
their own; all others share units with words of the same ending, within which they
are told apart by how often they occur. So every text has a proper probability,
whatever words it holds, and the model stays small while the word counts behind it
cover the whole corpus.
"""

from __future__ import annotations

import hashlib
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import lower_ascii, read_table
from zonepulse.llm.words import byte_strings, slices, split_words, text_bytes
from zonepulse.session import materialize, scratch_path

OWN_UNITS, ENDINGS = 768, 256
UNITS = OWN_UNITS + ENDINGS
WIDTH, NOISE, BATCH = 32, 64, 2048
SENT_WORDS = 100_000
LONG_WORD = 32
END = b""
BUFFER = 1 << 18
UNIT_BYTES = 1 << 20
# Contexts whose scores for all units fit a processor's cache.
CONTEXTS = 256
# Parts of the training texts (of 32), each learned from the average of the part before.
ROUNDS = ((0, 1), (1, 5), (5, 32))
ENCODED = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, rest double,"
    " units binary, words array<string>, times array<int>"
)


def held_out(doc_id: Column) -> Column:
    """The seventh of all documents that the model doesn't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def word_name(word: bytes) -> bytes:
    """A word, or the MD5 of a long one, so that no word takes much room in a table."""
    return word if len(word) < LONG_WORD else hashlib.md5(word).hexdigest().encode()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, count`` over all texts; each text closes with one empty word."""
    words = F.array_append(F.array_remove(F.split(lower_ascii(F.col("text")), r"[\x20\x09-\x0D]+"), ""), "")
    word = F.col("word")
    name = F.when(F.octet_length(word) < LONG_WORD, word).otherwise(F.md5(word.cast("binary")))
    return docs.select(F.explode(words).alias("word")).groupBy(name.alias("word")).count()


@dataclass
class Vocabulary:
    """Counts of frequent words, and how words map to units.

    ``known`` numbers the frequent words, whose ``counts`` it holds; the first
    ``own`` have a unit each, the text's end being the first. ``sizes`` and ``kinds`` are
    the tokens and distinct words in each unit.
    """

    tokens: int
    words: int
    known: dict[bytes, int]
    counts: np.ndarray
    own: int
    sizes: np.ndarray
    kinds: np.ndarray

    def shared_unit(self, name: bytes) -> int:
        return OWN_UNITS + zlib.crc32(name[-3:]) % ENDINGS


def read_vocabulary(counts: DataFrame, most: int = SENT_WORDS) -> Vocabulary:
    """The vocabulary of a table of ``word_counts``; at most ``most`` frequent words are held in memory."""
    level = F.floor(F.log2("count") * 8)
    n_words = 0
    least = None
    for row in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect(), reverse=True):
        n_words += row["n"]
        if n_words > most:
            break
        least = row["level"]
    frequent = counts.where((F.col("word") == "") | (level >= least) if least is not None else F.col("word") == "").collect()
    ranked = sorted(((w.encode(), n) for w, n in frequent), key=lambda x: (x[0] != END, -x[1], x[0]))
    if not ranked:
        ranked = [(END, 0)]
    ending = (F.crc32(F.substring(F.col("word").cast("binary"), -3, 3)) % ENDINGS).cast("int")
    found = Vocabulary(
        0,
        0,
        {w: i for i, (w, _) in enumerate(ranked)},
        np.array([n for _, n in ranked], np.int64),
        min(OWN_UNITS, len(ranked)),
        np.zeros(UNITS, np.int64),
        np.zeros(UNITS, np.int64),
    )
    for place, tokens, kinds in counts.groupBy(ending).agg(F.sum("count"), F.count("*")).collect():
        found.sizes[OWN_UNITS + place], found.kinds[OWN_UNITS + place] = tokens, kinds
    found.tokens, found.words = int(found.sizes.sum()), int(found.kinds.sum())
    for i, (word, n) in enumerate(ranked[: found.own]):
        if n:
            found.sizes[found.shared_unit(word)] -= n
            found.kinds[found.shared_unit(word)] -= 1
        found.sizes[i], found.kinds[i] = n, 1
    return found


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Texts as units, with the parts of their scores that need no other table, and their rarer words to look up."""

    def scan(batches):
        v = vocabulary
        row = TaskContext.get().partitionId() << 33
        log_count = np.append(np.log10(v.counts + 1), 0.0)
        log_share = np.log10(v.sizes + v.kinds + 1)
        for rows in slices(batches):
            found = split_words(rows.column("text"), lower=True)
            names = [word_name(w) for w in byte_strings(found.distinct)] + [END]
            number = np.fromiter((v.known.get(w, -1) for w in names), np.int64, len(names))
            unit = np.fromiter((n if 0 <= n < v.own else v.shared_unit(w) for n, w in zip(number.tolist(), names)), np.int64, len(names))
            closed = np.insert(found.codes.astype(np.int64), found.bounds[1:], len(names) - 1)
            sizes = np.diff(found.bounds) + 1
            owner = np.repeat(np.arange(len(sizes)), sizes)
            sums = lambda values: np.bincount(owner, values[closed], len(sizes))
            shared = unit >= OWN_UNITS
            rare = number[closed] < 0
            pairs, times = np.unique(owner[rare] * len(names) + closed[rare], return_counts=True)
            holder, word = np.divmod(pairs, len(names))
            cuts = pa.array(np.searchsorted(holder, np.arange(len(sizes) + 1)), pa.int32())
            units, ends = unit[closed].astype("<u2"), np.concatenate([[0], np.cumsum(sizes)]).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + np.arange(len(sizes))),
                    rows.column("doc_id"),
                    rows.column("held_out"),
                    pa.array(sizes),
                    pa.array(sums((v.counts > 0)[number] & (number >= 0)).astype(np.int64)),
                    pa.array(sums(log_count[number]) - sizes * np.log10(v.tokens + v.words + 1)),
                    pa.array(sums(np.where(shared, log_count[number] - log_share[unit], 0))),
                    pa.array([units[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                    pa.ListArray.from_arrays(cuts, pa.array([names[w].decode() for w in word.tolist()], pa.string())),
                    pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32))),
                ],
                names=[c.split()[0] for c in ENCODED.split(", ")],
            )
            row += len(sizes)

    rows = docs.select(F.col("doc_id").cast("long"), held_out(F.col("doc_id")).alias("held_out"), "text")
    return rows.mapInArrow(scan, ENCODED)


def _contexts(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The unit before each one and the one before that; a text's end starts the next text afresh."""
    start = np.zeros(1, units.dtype)
    last = np.concatenate([start, units[:-1]])
    before = np.concatenate([start, last[:-1]])
    return last, np.where(last == 0, 0, before)


def _scatter(places: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the rows that go to each unit."""
    order = np.argsort(places.astype(np.uint16), kind="stable")  # a radix sort, for numbers this short
    ordered = places[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    out = np.zeros((UNITS, rows.shape[1]), np.float32)
    out[ordered[first]] = np.add.reduceat(rows[order], first, axis=0)
    return out


class LogBilinear:
    """Vectors of context units and of predicted units, one matrix per place before the word, and biases."""

    SHAPES = ((UNITS, WIDTH), (UNITS, WIDTH), (2, WIDTH, WIDTH), (UNITS, 1))

    def __init__(self, parameters: np.ndarray):
        ends = np.cumsum([int(np.prod(s)) for s in self.SHAPES])
        self.parameters = parameters
        self.seen, self.wanted, self.places, self.bias = (
            part.reshape(shape) for part, shape in zip(np.split(parameters, ends[:-1]), self.SHAPES)
        )

    @classmethod
    def untrained(cls, shares: np.ndarray) -> LogBilinear:
        """Predicts each unit by its share of all tokens, whatever comes before."""
        rng = np.random.default_rng(5)
        parts = [rng.normal(0, 0.1, s).astype(np.float32).ravel() for s in cls.SHAPES[:2]]
        parts += [np.stack([np.eye(WIDTH)] * 2).astype(np.float32).ravel(), np.log(shares).astype(np.float32)]
        return cls(np.concatenate(parts))

    def expected(self, last: np.ndarray, before: np.ndarray) -> np.ndarray:
        """The vector that each context predicts."""
        return self.seen[last] @ self.places[0] + self.seen[before] @ self.places[1]

    def nce_slope(self, last, before, unit, noise, log_shares) -> np.ndarray:
        """Slope of the noise-contrastive loss per word: telling each unit from ``noise`` ones shared by the batch."""
        h = self.expected(last, before)
        offset = self.bias[:, 0] - log_shares - np.log(len(noise)).astype(np.float32)
        own = 1 / (1 + np.exp(-((h * self.wanted[unit]).sum(axis=1) + offset[unit]))) - 1
        drawn = 1 / (1 + np.exp(-(h @ self.wanted[noise].T + offset[noise])))
        dh = own[:, None] * self.wanted[unit] + drawn @ self.wanted[noise]
        one = np.ones((len(h), 1), np.float32)
        wanted = _scatter(unit, own[:, None] * np.concatenate([h, one], axis=1))
        wanted += _scatter(noise, drawn.T @ np.concatenate([h, one], axis=1))
        by_place = np.stack([_scatter(last, dh), _scatter(before, dh)])
        seen = (by_place @ self.places.transpose(0, 2, 1)).sum(axis=0)
        places = self.seen.T @ by_place
        return np.concatenate([seen.ravel(), wanted[:, :-1].ravel(), places.ravel(), wanted[:, -1]]) / len(h)

    def log10_probabilities(self, units: np.ndarray) -> np.ndarray:
        """Normalised log10 probability of each unit of a run of texts; each distinct context is worked out once."""
        last, before = _contexts(units)
        keys = last * UNITS + before
        place = np.zeros(UNITS * UNITS, np.int32)
        place[keys] = 1
        contexts = np.flatnonzero(place)
        place[contexts] = np.arange(len(contexts))
        which = place[keys]
        h = self.expected(*np.divmod(contexts, UNITS))
        total = np.empty(len(h), np.float32)
        for at in range(0, len(h), CONTEXTS):
            scores = h[at : at + CONTEXTS] @ self.wanted.T
            scores += self.bias[:, 0]
            top = scores.max(axis=1)
            scores -= top[:, None]
            total[at : at + CONTEXTS] = top + np.log(np.exp(scores, out=scores).sum(axis=1))
        own = np.empty(len(units), np.float64)
        for at in range(0, len(units), BUFFER):
            part = slice(at, at + BUFFER)
            own[part] = (h[which[part]] * self.wanted[units[part]]).sum(axis=1) + self.bias[units[part], 0] - total[which[part]]
        return own / np.log(10)


def train_on(model: LogBilinear, buffers, shares: np.ndarray, rate: float) -> int:
    """Learn from arrays of units in place; returns how many words were seen."""
    rng = np.random.default_rng(9)
    log_shares, ladder = np.log(shares).astype(np.float32), np.cumsum(shares)
    squares = np.full(len(model.parameters), 1e-8, np.float32)
    n = 0
    for units in buffers:
        last, before = _contexts(units)
        order = rng.permutation(len(units))
        for at in range(0, len(order), BATCH):
            some = order[at : at + BATCH]
            noise = np.minimum(np.searchsorted(ladder, rng.random(NOISE)), UNITS - 1)
            slope = model.nce_slope(last[some], before[some], units[some], noise, log_shares)
            squares += slope * slope
            model.parameters -= rate * slope / np.sqrt(squares)
        n += len(units)
    return n


def _unit_runs(batches, least: int = BUFFER):
    """The units of all rows, in arrays of at least ``least`` but for the last."""
    held, size = [], 0
    for rows in slices(batches, "units", UNIT_BYTES):
        held.append(text_bytes(rows.column("units"))[0].view("<u2").astype(np.int64))
        size += len(held[-1])
        if size >= least:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def train_model(encoded: DataFrame, vocabulary: Vocabulary, rate: float = 0.05) -> LogBilinear:
    """Learn from all texts of ``encoded`` that aren't held out, each once.

    Tasks learn side by side from their own texts, starting from the same model; the
    average, weighted by words seen, is where the next, larger part of the texts begins.
    """
    shares = (vocabulary.sizes + 1) / (vocabulary.sizes + 1).sum()
    model = LogBilinear.untrained(shares)
    part = F.pmod(F.xxhash64("row"), F.lit(ROUNDS[-1][1]))
    for number, (start, stop) in enumerate(ROUNDS):

        def learn(batches, begun=model.parameters, rate=rate / (number + 1)):
            own = LogBilinear(begun.copy())
            n = train_on(own, _unit_runs(batches), shares, rate)
            if n:
                values = np.append(own.parameters.astype(float) * n, n)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], names=["place", "value"])

        texts = encoded.where(~F.col("held_out") & (part >= start) & (part < stop)).select("units")
        sums = texts.mapInArrow(learn, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        if sums.num_rows:
            values = np.empty(sums.num_rows)
            values[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
            model = LogBilinear((values[:-1] / values[-1]).astype(np.float32))
    return model


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of all texts: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    A text's tokens are its words (A-Z lower-cased, parted by ASCII white space)
    and one end. ``base_score`` takes each by its frequency in the texts that aren't held
    out, with one added to every count and one unseen word allowed for; ``score`` is
    that of the language model, which learned from the same texts. ``n_known``
    tokens occur there, of ``train_tokens`` in all.

    One row per input row, repeated rows included; null texts count as empty, rows
    without a doc_id aren't held out, and other columns are ignored. Without training
    texts every word is equally new.

    Counts are never gathered in one place: tasks are sent the most frequent words
    only, and look up all others by a join. What is left for the join is rare, so no word
    weighs on one task.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    counts = materialize(spark, word_counts(docs.where(~held_out(F.col("doc_id")))))
    vocabulary = read_vocabulary(counts)
    path = scratch_path(spark, "encoded-texts")
    encode_texts(docs, vocabulary).write.parquet(path)
    encoded = spark.read.schema(ENCODED).parquet(path)
    model = train_model(encoded, vocabulary)

    def scan(batches):
        for rows in slices(batches, "units"):
            data, bounds = text_bytes(rows.column("units"))
            found = model.log10_probabilities(data.view("<u2").astype(np.int32))
            sums = np.add.reduceat(found, bounds[:-1] // 2)
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(sums)], names=[*rows.schema.names[:-1], "modelled"])

    kept = "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, rest double"
    columns = [c.split()[0] for c in kept.split(", ")]
    scored = encoded.select(*columns, "units").mapInArrow(scan, f"{kept}, modelled double")
    looked_up = (
        encoded.select("row", F.inline(F.arrays_zip(F.col("words").alias("word"), F.col("times").alias("times"))))
        .join(counts, "word")
        .groupBy("row")
        .agg(F.sum("times").alias("found"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("logs"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(looked_up, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs).alias("base_score"),
        (F.col("modelled") + F.col("rest") + logs).alias("score"),
    )


def language_model_report(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is by word frequencies and by the language model, to find odd texts."""
    return score_texts(read_table(spark, root, "documents"))
