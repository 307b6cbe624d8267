"""Token ids of whole texts with the tokenizers library, one encoding per distinct word."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from zonepulse.llm.words import byte_strings, split_words, spread

CACHE_WORDS = 1_000_000
JOINED = 256
# ASCII letters, digits and marks: no token spans two of them, but for an apostrophe with its letters.
KINDS = np.array(
    [0 if c <= 32 or c >= 127 or c == ord("'") else 1 if chr(c).isalpha() else 2 if chr(c).isdigit() else 3 for c in range(256)],
    np.uint8,
)


class WordTokenizer:
    """Encodes texts with a lower-case vocabulary whose tokens span neither white space nor ``KINDS``.

    Such a tokenizer gives a text the ids of its parts in turn, so each
    distinct part is encoded once and remembered (up to ``CACHE_WORDS``; then
    the memory starts anew, which changes no result). New words are encoded
    many at a time, parted by a word that has one id of its own.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self.model.encode_special_tokens = True  # special tokens written out in a text are ordinary text
        self.mark, self.mark_id = self._parting_word()
        vocabulary = self.model.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.bounds = np.empty(1 << 16, np.int32), np.zeros(1 << 14, np.int64)

    def _parting_word(self) -> tuple[str, int]:
        for token, _ in sorted(self.model.get_vocab().items(), key=lambda item: -item[1]):
            word = token.removesuffix("</w>")
            if len(word) > 3 and word.isascii() and word.isalpha() and len(ids := self._encode(word)) == 1:
                return word, ids[0]
        raise ValueError("the vocabulary has no word with an id of its own")

    def _encode(self, text: str) -> list[int]:
        return self.model.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words in turn, and how many each has."""
        texts = [w.decode("utf-8", "replace") for w in words]
        if words[0].isalpha():  # letters alone: the last id of each word, and no other, closes it
            ids = np.array(self._encode(" ".join(texts)), np.int32)
            ends = np.flatnonzero(self.closes[ids])
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=-1)
        ids = np.array(self._encode(f" {self.mark} ".join(texts)), np.int32)
        marks = np.flatnonzero(ids == self.mark_id)
        if len(marks) == len(words) - 1:
            sizes = np.diff(np.concatenate([[-1], marks, [len(ids)]])) - 1
            return np.delete(ids, marks), sizes
        each = [self._encode(t) for t in texts]  # the parting word itself occurs among them
        return np.array([i for e in each for i in e], np.int32), np.array([len(e) for e in each])

    def _learn(self, words: list[bytes]) -> None:
        letters = [w for w in words if w.isalpha()]
        others = [w for w in words if not w.isalpha()]
        for part in (group[at : at + JOINED] for group in (letters, others) for at in range(0, len(group), JOINED)):
            ids, sizes = self._encode_words(part)
            n, used = len(self.known), self.bounds[len(self.known)]
            while n + len(part) >= len(self.bounds):
                self.bounds = np.concatenate([self.bounds, np.zeros_like(self.bounds)])
            while used + len(ids) > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            self.ids[used : used + len(ids)] = ids
            self.bounds[n + 1 : n + 1 + len(part)] = used + np.cumsum(sizes)
            self.known.update(zip(part, range(n, n + len(part))))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each closed by ``end_id``, and the bounds of each text in them."""
        words = split_words(texts, lower=True, kinds=KINDS)
        distinct = byte_strings(words.distinct)
        if len(self.known) + len(distinct) > CACHE_WORDS:
            self._forget()
        self._learn([w for w in distinct if w not in self.known])
        places = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        ids, ends = spread(self.ids, self.bounds[: len(self.known) + 1], places[words.codes])
        text_ends = ends[words.bounds[1:]]
        bounds = np.concatenate([[0], text_ends + np.arange(1, len(text_ends) + 1)])
        closed = np.empty(bounds[-1], np.int32)
        closed[bounds[1:] - 1] = end_id
        inner = np.ones(len(closed), bool)
        inner[bounds[1:] - 1] = False
        closed[inner] = ids
        return closed, bounds


_loaded: dict[str, WordTokenizer] = {}


def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer at ``path``, loaded once per Python worker."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]


def tokenizer_path(name: str) -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
