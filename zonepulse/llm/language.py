"""Labelling the language of every word in code-switched texts with a conditional random field."""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import read_table
from zonepulse.llm.toxicity import FOLD, held_out
from zonepulse.llm.words import binary_array, byte_strings, slices, split_words, text_bytes

UNKNOWN = "und"
SLOTS = 1 << 16
RUN = 64
AFFIXES = (1, 2, 3, 4)


def letter_words(texts: pa.Array):
    """Words of each text in lower case, without ASCII digits and marks."""
    data, bounds = text_bytes(texts)
    return split_words(binary_array(FOLD[data], bounds))


def word_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of each word and their bounds: byte bigrams and trigrams, prefixes and suffixes."""
    data, bounds = text_bytes(words)
    data, size = data.astype(np.int64), np.diff(bounds)
    start, stop = bounds[:-1], bounds[1:]
    owner = np.repeat(np.arange(len(size)), size)
    padded = np.concatenate([data, [0, 0]])
    place = np.arange(len(data))
    inside = lambda n: place + n < stop[owner]
    two = padded[place] * 257 + np.where(inside(1), padded[place + 1], 0)
    three = two * 257 + np.where(inside(2), padded[place + 2], 0)
    slots, owners = [two * 8 + 1, three * 8 + 2], [owner, owner]
    for n in AFFIXES:
        whole = np.flatnonzero(size >= n)
        for kind, at in ((3, start[whole]), (4, stop[whole] - n)):
            code = np.zeros(len(whole), np.int64)
            for i in range(n):
                code = code * 257 + data[at + i]
            slots.append((code * 8 + kind) * 8 + n)
            owners.append(whole)
    slots, owners = np.concatenate(slots), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    hashed = (slots[order].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int64)
    return hashed, np.searchsorted(owners[order], np.arange(len(size) + 1))


@dataclass
class LanguageField:
    """A linear-chain conditional random field over the languages of words."""

    languages: list[str]
    lexicon: dict[bytes, int]
    weights: np.ndarray  # slot of a word feature x language
    entries: np.ndarray  # language in whose lexicon a word is x language
    turns: np.ndarray  # language of a word x language of the next word

    def evidence(self, words: pa.Array) -> np.ndarray:
        """How much each word speaks for each language, at most 1."""
        if not len(words):
            return np.ones((0, len(self.languages)))
        slots, bounds = word_features(words)
        listed = np.array([self.lexicon.get(w, len(self.languages)) for w in byte_strings(words)])
        scores = np.add.reduceat(self.weights[slots], bounds[:-1], axis=0) + self.entries[listed]
        return np.maximum(np.exp(scores - scores.max(axis=1, keepdims=True)), 1e-9)

    def marginals(self, evidence: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each language for each word, given all words of its text (forward-backward).

        Texts are cut into runs of ``RUN`` words that are worked side by side. A
        run's effect on what comes before and after it is one small matrix;
        passing these along gives every run its exact start and end.
        """
        k, step = len(self.languages), np.exp(self.turns)
        step = step / step.max()
        sizes = np.diff(bounds)
        runs = -(-sizes // RUN)
        text = np.repeat(np.arange(len(sizes)), runs)
        first = np.cumsum(runs) - runs
        start = bounds[text] + (np.arange(len(text)) - first[text]) * RUN
        length = np.minimum(bounds[text + 1] - start, RUN)
        seen = [(start + i, length > i) for i in range(RUN)]
        part = lambda i: evidence[np.minimum(seen[i][0], len(evidence) - 1)]

        product = np.broadcast_to(np.eye(k), (len(text), k, k)).copy()
        for i in range(RUN):
            new = product @ step * part(i)[:, None, :]
            product = np.where(seen[i][1][:, None, None], new / new.max(axis=(1, 2), keepdims=True), product)
        enter, leave = np.ones((len(text), k)), np.ones((len(text), k))
        for i in range(1, int(runs.max(initial=0))):
            at = first[runs > i] + i
            x = np.einsum("ni,nij->nj", enter[at - 1], product[at - 1])
            enter[at] = x / x.sum(axis=1, keepdims=True)
            at = (first + runs)[runs > i] - i
            x = np.einsum("nij,nj->ni", product[at], leave[at])
            leave[at - 1] = x / x.sum(axis=1, keepdims=True)

        out = np.empty((len(evidence), k))
        state = enter
        for i in range(RUN):
            new = state @ step * part(i)
            state = np.where(seen[i][1][:, None], new / new.sum(axis=1, keepdims=True), state)
            out[seen[i][0][seen[i][1]]] = state[seen[i][1]]
        state = leave
        for i in reversed(range(RUN)):
            there = seen[i][1]
            out[seen[i][0][there]] *= state[there]
            new = (state * part(i)) @ step.T
            state = np.where(there[:, None], new / new.sum(axis=1, keepdims=True), state)
        return out / out.sum(axis=1, keepdims=True)

    def label_texts(self, texts: pa.Array) -> np.ndarray:
        """Each text's expected share of words in each language; zeros where it has no words."""
        words = letter_words(texts)
        if not len(words.codes):
            return np.zeros((len(texts), len(self.languages)))
        marginals = self.marginals(self.evidence(words.distinct)[words.codes], words.bounds)
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(marginals, axis=0)])
        return (sums[words.bounds[1:]] - sums[words.bounds[:-1]]) / np.maximum(np.diff(words.bounds), 1)[:, None]


def fit_language_field(
    texts: list[bytes], languages: list[str], sequences: int = 3000, words: int = 32, steps: int = 40, seed: int = 1
) -> LanguageField:
    """Learn from texts in one language each.

    Training sequences of ``words`` words join passages of 4 to 24 words from
    random texts, so the field learns how languages take turns. A word is in a
    language's lexicon if at least three of its texts have it and no other language has it as often.
    """
    names = sorted(set(languages))
    k = len(names)
    found = letter_words(pa.array(texts, pa.binary()))
    spelled = byte_strings(found.distinct)
    label = np.array([names.index(x) for x in languages])
    spread_of = defaultdict(Counter)
    for i, own in enumerate(label):
        for code in set(found.codes[found.bounds[i] : found.bounds[i + 1]].tolist()):
            spread_of[code][int(own)] += 1
    lexicon = {}
    for code, counts in spread_of.items():
        (own, most), *others = counts.most_common(2)
        if most >= 3 and (not others or others[0][1] < most):
            lexicon[spelled[code]] = own
    rng = np.random.default_rng(seed)
    sizes = np.diff(found.bounds)
    by_language = [np.flatnonzero((label == i) & (sizes > 0)) for i in range(k)]
    by_language = [texts_of for texts_of in by_language if len(texts_of)]
    codes, truth = np.zeros((sequences, words), np.int64), np.zeros((sequences, words), np.int64)
    for row in range(sequences):
        at = 0
        while at < words:
            text = rng.choice(by_language[rng.integers(len(by_language))])
            n = min(words - at, int(rng.integers(4, 25)), int(sizes[text]))
            begin = found.bounds[text] + rng.integers(0, sizes[text] - n + 1)
            codes[row, at : at + n], truth[row, at : at + n] = found.codes[begin : begin + n], label[text]
            at += n
    used, codes = np.unique(codes, return_inverse=True)
    codes = codes.reshape(truth.shape)
    slots, bounds = word_features(pa.array([spelled[i] for i in used], pa.binary()))
    owner = np.repeat(np.arange(len(used)), np.diff(bounds))
    field = LanguageField(names, lexicon, np.zeros((SLOTS, k)), np.zeros((k + 1, k)), np.zeros((k, k)))
    listed = np.array([lexicon.get(spelled[i], k) for i in used])
    tables = [field.weights, field.entries, field.turns]
    moments = [(np.zeros_like(t), np.zeros_like(t)) for t in tables]
    one_hot = np.eye(k)
    true_turns = np.einsum("sti,stj->ij", one_hot[truth[:, :-1]], one_hot[truth[:, 1:]])
    for step in range(1, steps + 1):
        scores = np.add.reduceat(field.weights[slots], bounds[:-1], axis=0) + field.entries[listed]
        evidence = np.maximum(np.exp(scores - scores.max(axis=1, keepdims=True)), 1e-9)[codes]
        turn = np.exp(field.turns)
        forward, backward = np.empty_like(evidence), np.ones_like(evidence)
        forward[:, 0] = evidence[:, 0] / evidence[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, words):
            x = forward[:, t - 1] @ turn * evidence[:, t]
            forward[:, t] = x / x.sum(axis=1, keepdims=True)
        for t in range(words - 2, -1, -1):
            x = (backward[:, t + 1] * evidence[:, t + 1]) @ turn.T
            backward[:, t] = x / x.sum(axis=1, keepdims=True)
        marginals = forward * backward
        marginals /= marginals.sum(axis=2, keepdims=True)
        pair = forward[:, :-1, :, None] * turn * (evidence * backward)[:, 1:, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        error = (marginals - one_hot[truth]).reshape(-1, k)
        by_word = np.stack([np.bincount(codes.ravel(), error[:, i], len(used)) for i in range(k)], axis=1)
        slopes = [
            np.stack([np.bincount(slots, by_word[owner, i], SLOTS) for i in range(k)], axis=1),
            np.stack([np.bincount(listed, by_word[:, i], k + 1) for i in range(k)], axis=1),
            pair.sum(axis=(0, 1)) - true_turns,
        ]
        for table, slope, (mean, square) in zip(tables, slopes, moments):
            slope = slope / sequences + 1e-4 * table
            mean *= 0.9
            mean += 0.1 * slope
            square *= 0.99
            square += 0.01 * slope**2
            table -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return field


def train_language_field(docs: DataFrame, per_language: int = 300) -> LanguageField | None:
    """Learn from at most ``per_language`` texts of each language, none of them held out; None without any.

    The sample is the texts with the least hash of their doc_id.
    """
    usable = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    languages = [r[0] for r in usable.select("lang").distinct().collect()]
    texts, labels = [], []
    for language in sorted(languages):
        own = usable.where(F.col("lang") == language)
        ids = own.select("doc_id").orderBy(F.xxhash64("doc_id")).limit(per_language).distinct()
        rows = own.join(ids, "doc_id").orderBy(F.xxhash64("doc_id"), "text").select("text").limit(per_language).toArrow()
        texts += [t.encode() for t in rows.column("text").to_pylist()]
        labels += [language] * len(rows)
    return fit_language_field(texts, labels) if any(FOLD[np.frombuffer(t, np.uint8)].tobytes().split() for t in texts) else None


def predict_language(docs: DataFrame, model: LanguageField | None) -> DataFrame:
    """``doc_id, lang_pred, score, shares``: the language of most words, one row per input row.

    ``shares`` holds each language's expected share of the words, which shows
    code-switching; ``score`` is the largest. Texts that are null or have no
    letter get ``und`` and 0. Other columns are ignored.
    """
    languages = model.languages if model else []

    def scan(batches):
        for rows in slices(batches):
            n = rows.num_rows
            shares = model.label_texts(rows.column("text")) if model else np.zeros((n, 0))
            best = shares.argmax(axis=1) if model else np.zeros(n, int)
            score = shares.max(axis=1) if model else np.zeros(n)
            named = pa.MapArray.from_arrays(
                pa.array(np.arange(n + 1) * len(languages), pa.int32()), pa.array(languages * n, pa.string()), pa.array(shares.ravel())
            )
            known = (score > 0) & rows.column("has_letter").to_numpy(zero_copy_only=False)
            label = pa.array([languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), label, pa.array(np.where(known, np.minimum(score, 1.0), 0.0)), named],
                names=["doc_id", "lang_pred", "score", "shares"],
            )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select(F.col("doc_id").cast("long"), "text", has_letter).mapInArrow(
        scan, "doc_id long, lang_pred string, score double, shares map<string, double>"
    )


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its predicted language, and whether it was kept from training."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    found = predict_language(docs, train_language_field(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
