"""Finding toxic texts from confirmed examples and unlabelled text."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from zonepulse.llm.tables import read_table
from zonepulse.llm.words import binary_array, byte_strings, slices, split_words, spread, text_bytes

# A-Z lower-cased; ASCII characters that are no letters become spaces.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[:128] = [c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 else 32 for c in range(128)]


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


MANY = 3


def word_features(word: bytes) -> list[bytes]:
    """A word itself, and the beginnings it may share with related words."""
    return [word + b"$", *(word[:n] + b"*" for n in range(4, min(len(word), 9), 2))]


def count_features(texts: pa.Array, names: dict[bytes, int] | None = None) -> tuple[dict[bytes, int], np.ndarray, np.ndarray, np.ndarray]:
    """How many distinct words of each text have each feature, up to ``MANY``.

    Returns the numbers of the features, and the text, feature and count of each
    pair that occurs. Only features in ``names`` count, where given. Each
    distinct word of the batch is looked up once.
    """
    data, bounds = text_bytes(texts)
    words = split_words(binary_array(FOLD[data], bounds))
    distinct = byte_strings(words.distinct)
    if names is None:
        names = {}
        found = [[names.setdefault(f, len(names)) for f in word_features(w)] for w in distinct]
    else:
        beginnings = {f[:4] for f in names}
        found = [
            [names[f] for f in word_features(w) if f in names] if len(w) < 4 or w[:4] in beginnings else [] for w in distinct
        ]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    telling = (sizes > 0)[words.codes]
    text = np.repeat(np.arange(len(texts)), np.diff(words.bounds))[telling]
    text, word = np.divmod(np.unique(text * max(1, len(found)) + words.codes[telling]), max(1, len(found)))
    flat = np.fromiter((i for f in found for i in f), np.int64, sizes.sum())
    feature, cuts = spread(flat, np.concatenate([[0], np.cumsum(sizes)]), word)
    pairs, counts = np.unique(np.repeat(text, np.diff(cuts)) * (len(names) + 1) + feature, return_counts=True)
    text, feature = np.divmod(pairs, len(names) + 1)
    return names, text, feature, np.minimum(counts, MANY)


@dataclass
class WordModel:
    """A logistic score of which known features a text has, and how many of its words have them at least."""

    bias: float = -20.0
    weights: dict[tuple[bytes, int], float] = field(default_factory=dict)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """One score from 0 to 1 per text."""
        names = {f: i for i, f in enumerate(dict.fromkeys(f for f, _ in self.weights))}
        values = np.zeros((len(names) + 1, MANY + 1))
        for (name, n), weight in self.weights.items():
            values[names[name], n:] += weight
        _, text, feature, counts = count_features(texts, names)
        sums = np.bincount(text, values[feature, counts], len(texts))
        return 1 / (1 + np.exp(-np.clip(self.bias + sums, -30, 30)))


def fit_positive_unlabelled(
    positive: pa.Array, unlabelled: pa.Array, prior: float, most_features: int = 300, steps: int = 500
) -> WordModel:
    """Train by the non-negative positive-unlabelled risk, with the sigmoid loss.

    The risk of calling unlabelled texts positive holds the positives hidden
    among them, so their part, ``prior`` times the same risk over the known
    positives, is taken off. Where that leaves less than zero the model has begun to
    learn single unlabelled texts by heart, and the step goes the other way.

    Features are those clearly more frequent in positive texts than in unlabelled
    ones: by 4 standard errors, and in 3 texts or more.
    """
    n, m = len(positive), len(unlabelled)
    if not n or not m:
        return WordModel()
    numbers, text, feature, counts = count_features(pa.concat_arrays([positive, unlabelled]))
    found = []
    for least in range(1, MANY + 1):
        has = counts >= least
        ours = np.bincount(feature[has & (text < n)], minlength=len(numbers))
        theirs = np.bincount(feature[has & (text >= n)], minlength=len(numbers))
        pooled = (ours + theirs) / (n + m)
        error = np.sqrt(np.maximum(pooled * (1 - pooled), 1e-12) * (1 / n + 1 / m))
        z = (ours / n - theirs / m) / error
        found += [(-z[i], i, least) for i in np.flatnonzero((ours >= 3) & (z > 4)).tolist()]
    chosen = sorted(found)[:most_features]
    x = np.zeros((n + m, len(chosen) + 1), np.float32)
    x[:, -1] = 1
    order = np.argsort(feature, kind="stable")
    ends = np.searchsorted(feature[order], np.arange(len(numbers) + 1))
    for column, (_, i, least) in enumerate(chosen):
        own = order[ends[i] : ends[i + 1]]
        x[text[own[counts[own] >= least]], column] = 1
    spelled = {i: name for name, i in numbers.items()} if chosen else {}
    names = [(spelled[i], least) for _, i, least in chosen]

    p, u = x[:n], x[n:]
    w = np.zeros(len(names) + 1, np.float32)
    w[-1] = -1
    mean, square = np.zeros_like(w), np.zeros_like(w)
    decay = np.append(np.full(len(names), 1e-3, np.float32), 0)
    for step in range(1, steps + 1):
        at_p, at_u = 1 / (1 + np.exp(-p @ w)), 1 / (1 + np.exp(-u @ w))
        slope_p, slope_u = at_p * (1 - at_p) @ p / len(p), at_u * (1 - at_u) @ u / len(u)
        slope_negative = slope_u - prior * slope_p
        slope = slope_negative - prior * slope_p if at_u.mean() >= prior * at_p.mean() else -slope_negative
        slope = slope + decay * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        w -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        w[-1] = max(w[-1], -2)  # further down the loss is too flat for rare features to learn
    return WordModel(float(w[-1]), {name: float(x) for name, x in zip(names, w)})


def train_toxicity(docs: DataFrame, labels: DataFrame, max_positive: int = 1000, max_unlabelled: int = 3000) -> WordModel:
    """A model from at most ``max_positive`` toxic and ``max_unlabelled`` other texts, none of them held out.

    The sample is the texts with the least hash of their doc_id. The share of
    toxic rows among the labels that are not held out is the class prior. Without toxic examples nothing is toxic.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = usable.agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0] or 0.0
    texts = docs.select("doc_id", "text").where(~held_out(F.col("doc_id")) & F.col("text").isNotNull())
    pick = lambda rows, n: rows.orderBy(F.xxhash64("doc_id"), "text").select("text").limit(n).toArrow().column("text").combine_chunks()
    ids = lambda n: texts.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(n)
    positive = pick(texts.join(usable.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(max_positive), "doc_id"), max_positive)
    unlabelled = pick(texts.join(ids(max_unlabelled).distinct(), "doc_id"), max_unlabelled)
    return fit_positive_unlabelled(positive.unique(), unlabelled.unique(), min(max(prior, 0.001), 0.9))


def score_toxicity(docs: DataFrame, model: WordModel) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, in place of any column of that name. Null texts count as empty."""
    rest = [c for c in docs.columns if c != "toxicity"]
    kinds = docs.select(rest)
    schema = StructType([*kinds.schema.fields, StructField("toxicity", DoubleType())])

    def scan(batches):
        for rows in slices(batches):
            scores = pa.array(model.scores(rows.column("text")))
            yield pa.RecordBatch.from_arrays([*rows.columns, scores], names=[*rows.schema.names, "toxicity"])

    return kinds.mapInArrow(scan, schema)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score under ``threshold``, with the columns of ``docs``, one named ``toxicity`` included."""
    model = train_toxicity(docs, labels)
    own = next(f"toxicity_{n}" for n in range(len(docs.columns) + 1) if f"toxicity_{n}" not in docs.columns)
    kept = score_toxicity(docs.withColumnRenamed("toxicity", own), model).where(F.col("toxicity") < threshold)
    return kept.drop("toxicity").withColumnRenamed(own, "toxicity").select(docs.columns)


def toxicity_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its toxicity, the verdict, and whether it was kept from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity(docs, read_table(spark, root, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
